"""Tests for reports with no SQL equivalent, a hand-computed example, and key query plans."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from forecourt.analytics import dashboard, sketches
from forecourt.analytics.identity import station_identity_clusters
from forecourt.analytics.leaders import follower_masks, price_leader_rank, rank_leaders
from forecourt.observations import read_observations
from forecourt.plans.gold import add_observation_lags
from forecourt.quality.suites import check_bronze_suite
from forecourt.statements import expand_statement_refs
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    get_physical_plan,
    collect_rows,
    make_typed_df,
    make_observation,
)


@pytest.fixture
def ask(rough_db):
    return lambda sql: collect_rows(rough_db.sql(expand_statement_refs(sql)))


def test_dashboard_matches_hand_computed_example(spark, tmp_path):
    observations_df = make_typed_df(
        spark,
        make_observation("03/01/2021", "4,50"),
        make_observation("04/01/2021", "4,60"),
        make_observation("06/01/2021", "4,80", station_id="002", brand="RAIZEN"),
        make_observation("01/07/2021", None, brand="RAIZEN"),
        make_observation(
            "02/07/2021",
            "3",
            station_id="003",
            state="PR",
            brand="VIBRA",
            product="GNV",
        ),
    )
    panels_df = dashboard.refresh_serving_tables(observations_df, str(tmp_path))

    def select_panel(name: str, *columns: str):
        return panels_df.filter(panels_df.panel == name).select(*columns)

    weekly_prices = [
        (date(2020, 12, 28), 4.5),
        (date(2021, 1, 4), 4.7),
        (date(2021, 6, 28), None),
    ]
    assert_same_rows(
        select_panel("weekly_avg_price", "period_start", "amount"), weekly_prices
    )
    assert_same_rows(
        select_panel("latest_weekly_price", "period_start", "amount"),
        [weekly_prices[1]],
    )
    brand_counts = [("BRANCA", 1.0), ("RAIZEN", 2.0)]
    assert_same_rows(
        select_panel("yearly_stations_by_brand", "label", "amount"), brand_counts
    )
    assert_same_rows(
        select_panel("stations_by_state", "state", "amount"), [("PR", 1.0), ("SP", 2.0)]
    )
    assert_same_rows(
        select_panel("brand_share", "label", "share_pct"), [("RAIZEN", 100.0)]
    )
    selectors_df = spark.read.parquet(f"{tmp_path}/selectors")
    assert_same_rows(selectors_df, dashboard.selector_choices(observations_df))


@pytest.mark.parametrize(
    "chart", [dashboard.weekly_avg_price, dashboard.yearly_stations_by_brand]
)
def test_charts_sort_by_period_and_push_down_filters(spark, data_dir, chart):
    assert "PushedFilters: [In(" in get_physical_plan(chart(spark, data_dir))
    periods = [row[0] or date.min for row in collect_rows(chart(spark, data_dir))]
    assert periods == sorted(periods)


def test_history_without_skew_uses_one_shuffle(spark, data_dir):
    assert (
        get_physical_plan(
            add_observation_lags(read_observations(spark, data_dir))
        ).count("Exchange")
        == 1
    )


def test_quality_suite_uses_one_scan_and_one_shuffle(spark, data_dir):
    plan = get_physical_plan(check_bronze_suite(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_filtered_reports_parse_each_value_once(spark, data_dir):
    assert (
        get_physical_plan(sketches.frequent_price_points(spark, data_dir)).count(
            "RLIKE"
        )
        == 2
    )


def test_station_identity_clusters(spark, rough_dir, ask):
    def extract_digits(text: str | None) -> str:
        return re.sub("[^0-9]", "", text or "")

    edges = []
    for station, postal_code, street, street_number in ask("""
        SELECT DISTINCT station_id, postal_code, street, street_number
        FROM survey_rows WHERE station_id IS NOT NULL"""):
        address = (
            extract_digits(postal_code),
            (street or "").strip(" ").upper(),
            extract_digits(street_number).lstrip("0"),
        )
        edges.append(
            (
                station,
                *(
                    match_key
                    for match_key in ((extract_digits(station),), address)
                    if all(match_key)
                ),
            )
        )
    clusters = [
        [node for node in nodes if isinstance(node, str)]
        for nodes in reference_connected_components(edges)
    ]
    expected = [(station, min(ids), len(ids)) for ids in clusters for station in ids]
    assert_same_rows(station_identity_clusters(spark, rough_dir), expected)


def reference_page_rank(run_query, iterations: int) -> list[tuple]:
    stations = [
        row[0]
        for row in run_query("SELECT DISTINCT station_id FROM {{district_changes}}")
    ]
    edges = run_query("{{follower_edges}}")
    out_weights = Counter()
    for follower, _, weight in edges:
        out_weights[follower] += weight
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(iterations):
        dangling_mass = sum(
            scores[station] for station in stations if not out_weights[station]
        )
        next_scores = dict.fromkeys(
            stations, (0.15 + 0.85 * dangling_mass) / len(stations)
        )
        for follower, leader, weight in edges:
            next_scores[leader] += (
                0.85 * scores[follower] * weight / out_weights[follower]
            )
        scores = next_scores
    follower_counts = Counter(leader for _, leader, _ in edges)
    return [
        (station, follower_counts[station], scores[station]) for station in stations
    ]


def test_price_leader_rank(spark, rough_dir, ask):
    assert_same_rows(price_leader_rank(spark, rough_dir), reference_page_rank(ask, 15))


def test_leader_rank_with_large_scale_plan(spark, rough_dir, ask, large_scale_plans):
    ranks_df = rank_leaders(read_observations(spark, rough_dir), iterations=2)
    assert_same_rows(ranks_df, reference_page_rank(ask, 2))


def test_approx_station_counts(spark, rough_dir, ask):
    exact_counts = ask("""
        SELECT year, brand, count(DISTINCT station_id) FROM {{typed_rows}}
        WHERE station_id IS NOT NULL AND brand IS NOT NULL AND year IS NOT NULL
        GROUP BY CUBE (year, brand)""")
    estimates = {
        r[:2]: r[2]
        for r in collect_rows(sketches.approx_station_counts(spark, rough_dir))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=2) for row in exact_counts
    }


def test_approx_price_quantiles(spark, rough_dir, ask):
    groups = ask("""
        SELECT product, month_start, list(sale_price ORDER BY sale_price) FROM {{priced_rows}}
        GROUP BY product, ROLLUP (month_start)""")
    estimates = {
        r[:2]: r[2:]
        for r in collect_rows(sketches.approx_price_quantiles(spark, rough_dir))
    }
    assert len(estimates) == len(groups)
    for product, month, prices in groups:
        count, *quantiles = estimates[product, month]
        assert count == len(prices) and set(quantiles) <= set(prices)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert bisect_left(prices, quantile) <= (probability + 0.005) * count + 1
            assert bisect_right(prices, quantile) >= (probability - 0.005) * count - 1


def test_frequent_price_points(spark, rough_dir, ask):
    exact_counts = ask("""
        SELECT product, year, sale_price, count(*),
               (sum(count(*)) OVER (PARTITION BY product, year))::BIGINT
        FROM {{priced_rows}} GROUP BY product, year, sale_price""")
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(sketches.frequent_price_points(spark, rough_dir))
    }
    for *key, count, total in exact_counts:
        if estimate := estimates.pop(tuple(key), None):
            assert count >= 0.005 * total
            assert estimate == (pytest.approx(count, abs=0.005 * total), total)
        else:
            assert count < 0.01 * total
    assert not estimates


def test_skewed_wave_is_distributed_across_all_partitions(spark):
    node_exprs = (
        "id AS node",
        "0L AS wave",
        "true AS leads",
        "true AS follows",
        "2048L AS leaders",
    )
    masks_df = follower_masks(spark.range(2048).selectExpr(*node_exprs))
    partition_sizes = collect_rows(
        masks_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        sum(size for _, size in partition_sizes) == 2048 * 32
        and len(partition_sizes) == 4
    )
