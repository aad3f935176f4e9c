"""Test each report's schema and rows against hand-computed results, including boundary cases."""

import hashlib
from datetime import date, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from forecourt.analytics import brands, competition, extracts, levels, series, stations
from forecourt.quality import overlaps, prices, values
from tests.support import CLEAN_ROW, assert_same_rows, make_observation

G, MONDAY = "GASOLINA", date(2021, 1, 4)
JAN = date(2021, 1, 1)
FEB = date(2021, 2, 1)
APR = date(2021, 4, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_observation_at(offset: int, price: str | None = "4", **overrides) -> dict:
    return make_observation(f"{day(offset):%d/%m/%Y}", price, **overrides)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a named query on bronze rows and asserts its schema and rows."""
    input_dirs = (tmp_path / str(number) for number in count())

    def assert_query_result(query, rows, schema, expected, where="true"):
        input_dir = next(input_dirs)
        input_dir.mkdir()
        bronze_schema = pa.schema(dict.fromkeys(["file_name", *CLEAN_ROW], pa.string()))
        bronze_rows = [{"file_name": "a.csv", **CLEAN_ROW, **row} for row in rows]
        pq.write_table(
            pa.Table.from_pylist(bronze_rows, bronze_schema),
            input_dir / "survey_rows.parquet",
        )
        result_df = query(spark, str(input_dir))
        assert (
            result_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        )
        assert_same_rows(result_df.filter(where), expected)

    return assert_query_result


def test_price_change_summary(check):
    check(
        series.price_change_summary,
        [
            make_observation_at(-300),
            make_observation_at(0, "5"),
            make_observation_at(0, "9"),
            make_observation_at(6, "5,0"),
            make_observation_at(7, "4,5"),
            make_observation_at(8, "3"),
            make_observation_at(9, "0"),
        ],
        "week_start date, product string, rises long, cuts long, holds long, avg_rise double, "
        "avg_cut double",
        [(day(0), G, 1, 0, 1, 1.0, None), (day(7), G, 0, 2, 0, None, 1.0)],
    )


def test_price_spells(check):
    check(
        series.price_spells,
        [
            make_observation_at(0),
            make_observation_at(90, "4,00"),
            make_observation_at(90, "7"),
            make_observation_at(91, "5"),
            make_observation_at(99),
        ],
        "station_id string, product string, first_date date, last_date date, sale_price double, "
        "observed_days long, next_price double, days_held int",
        [
            ("001", G, day(0), day(90), 4.0, 2, 5.0, 91),
            ("001", G, day(91), day(91), 5.0, 1, 4.0, 8),
            ("001", G, day(99), day(99), 4.0, 1, None, None),
        ],
    )


def test_survey_gap_is_long_only_above_28_days(check):
    check(
        series.survey_gaps,
        [
            make_observation_at(0),
            make_observation_at(0),
            make_observation_at(28, None),
            make_observation_at(57),
            make_observation_at(50, station_id="2"),
        ],
        "station_id string, product string, visits long, last_date date, median_gap double, "
        "max_gap int, long_gaps long, days_stale int",
        [
            ("001", G, 3, day(57), 28.5, 29, 1, 0),
            ("2", G, 1, day(50), None, None, 0, 7),
        ],
    )


def test_weekly_price_grid_forward_fills_up_to_four_weeks(check):
    forward_filled_rows = [("001", G, day(7 * week), 5.0, week) for week in range(5)]
    check(
        series.weekly_price_grid,
        [
            make_observation_at(0, "3"),
            make_observation_at(6, "5"),
            make_observation_at(6, "6"),
            make_observation_at(42, "7"),
        ],
        "station_id string, product string, week_start date, sale_price double, weeks_carried int",
        [*forward_filled_rows, ("001", G, day(42), 7.0, 0)],
    )


def test_moving_avg_window_includes_27_preceding_days(check):
    check(
        series.moving_avg_price,
        [
            make_observation_at(0, "3"),
            make_observation_at(27, "6"),
            make_observation_at(27, "6"),
            make_observation_at(28, "9"),
        ],
        "station_id string, product string, collected_on date, sale_price double, "
        "window_rows long, avg_28d double, min_28d double, max_28d double",
        [
            ("001", G, day(0), 3.0, 1, 3.0, 3.0, 3.0),
            *[("001", G, day(27), 6.0, 3, 5.0, 3.0, 6.0)] * 2,
            ("001", G, day(28), 9.0, 3, 7.0, 6.0, 9.0),
        ],
    )


def test_ethanol_parity_70_percent_threshold_and_14_day_lookback_are_inclusive(check):
    ethanol_prices = {-1: "1", 0: "2,80000000029", 14: "2,80000000028", 15: "1"}
    check(
        series.ethanol_parity,
        [
            make_observation_at(0, "4,0000000004"),
            *(
                make_observation_at(n, price, product="ETANOL")
                for n, price in ethanol_prices.items()
            ),
        ],
        "station_id string, collected_on date, ethanol_price double, gasoline_date date, "
        "gasoline_price double, price_ratio double, ethanol_pays boolean",
        [
            ("001", day(-1), 1.0, None, None, None, None),
            ("001", day(0), 2.80000000029, day(0), 4.0000000004, 0.7, False),
            ("001", day(14), 2.80000000028, day(0), 4.0000000004, 0.7, True),
            ("001", day(15), 1.0, None, None, None, None),
        ],
    )


def test_station_price_board(check):
    check(
        series.station_price_board,
        [
            make_observation_at(0, "1"),
            make_observation_at(9, "6"),
            make_observation_at(9, "5"),
            make_observation_at(3, "2", product="GNV"),
            make_observation_at(20, product="gnv"),
        ],
        "station_id string, diesel double, diesel_s10 double, etanol double, gasolina double, "
        "gasolina_aditivada double, gnv double, newest_date date, oldest_date date",
        [("001", None, None, None, 5.0, None, 2.0, day(9), day(3))],
    )


def test_price_bulletin(check):
    overall_stats = (3, 1, 4.0, 2.0, 6.0, 2.0)
    check(
        levels.price_bulletin,
        [
            make_observation_at(0, "2"),
            make_observation_at(6, "4"),
            make_observation_at(1, "6", city=None, station_id=None),
        ],
        "week_start date, product string, area_level string, region string, state string, "
        "city string, row_count long, stations long, avg_price double, min_price double, "
        "max_price double, stddev_price double",
        [
            (MONDAY, G, "country", None, None, None, *overall_stats),
            (MONDAY, G, "region", "SE", None, None, *overall_stats),
            (MONDAY, G, "state", "SE", "SP", None, *overall_stats),
            (MONDAY, G, "city", "SE", "SP", "CAMPINAS", 2, 1, 3.0, 2.0, 4.0, 2**0.5),
            (MONDAY, G, "city", "SE", "SP", None, 1, 0, 6.0, 6.0, 6.0, None),
        ],
    )


def test_price_percentiles(check):
    check(
        levels.price_percentiles,
        [
            make_observation_at(0, "1"),
            make_observation_at(1, "2"),
            make_observation_at(2, "2"),
            make_observation_at(27, "12"),
            make_observation_at(28, "7"),
        ],
        "state string, product string, month_start date, row_count long, p10 double, p25 double, "
        "p50 double, p75 double, p90 double",
        [("SP", G, JAN, 4, 1.3, 1.75, 2.0, 4.5, 9.0), ("SP", G, FEB, 1, *[7.0] * 5)],
    )


def test_price_ratios_are_null_when_comparison_month_is_missing(check):
    check(
        levels.year_over_year_price,
        [
            make_observation_at(0, "2"),
            make_observation_at(28, "3"),
            make_observation_at(90, "5"),
            make_observation_at(365, "6"),
        ],
        "state string, product string, month_start date, avg_price double, month_ratio double, "
        "year_ratio double",
        [
            ("SP", G, JAN, 2.0, None, None),
            ("SP", G, FEB, 3.0, 1.5, None),
            ("SP", G, APR, 5.0, None, None),
            ("SP", G, date(2022, 1, 1), 6.0, None, 3.0),
        ],
    )


def test_chained_index_uses_only_stations_priced_in_both_months(check):
    other_station = {"station_id": "2"}
    new_station = {"station_id": "3"}
    check(
        levels.chained_price_index,
        [
            make_observation_at(0, "1"),
            make_observation_at(0, **other_station),
            make_observation_at(28),
            make_observation_at(28, **other_station),
            make_observation_at(90, "6"),
            make_observation_at(90, "99", **new_station),
        ],
        "product string, month_start date, matched_stations long, link_ratio double, "
        "price_index double",
        [(G, JAN, 0, 1.0, 100.0), (G, FEB, 2, 2.0, 200.0), (G, APR, 1, 1.5, 300.0)],
    )


def test_retail_margins(check):
    check(
        levels.retail_margins,
        [
            *(
                make_observation_at(0, purchase_price=cost)
                for cost in ("2", "3", "4", "5", "0", None)
            ),
            make_observation_at(28),
        ],
        "brand string, product string, month_start date, row_count long, costed_rows long, "
        "avg_sale double, avg_purchase double, median_margin double, loss_rows long",
        [
            ("BRANCA", G, JAN, 6, 4, 4.0, 3.5, 0.5, 1),
            ("BRANCA", G, FEB, 1, 0, None, None, None, 0),
        ],
    )


REBRANDED_ROWS = [
    make_observation_at(n, brand=brand)
    for n, brand in zip((0, 5, 5, 9, 20, 30), "AABBAC")
]


def test_station_brand_history(check):
    check(
        brands.station_brand_history,
        REBRANDED_ROWS,
        "station_id string, version_no int, brand string, valid_from date, valid_to date, "
        "last_seen date, is_current boolean",
        [
            ("001", 1, "A", day(0), day(9), day(5), False),
            ("001", 2, "B", day(9), day(20), day(9), False),
            ("001", 3, "A", day(20), day(30), day(20), False),
            ("001", 4, "C", day(30), None, day(30), True),
        ],
    )


def test_brand_transitions(check):
    check(
        brands.brand_transitions,
        REBRANDED_ROWS,
        "year int, from_brand string, to_brand string, switches long, stations long, "
        "share_pct double",
        [
            (2021, *pair, 1, 1, share)
            for pair, share in (("AB", 50.0), ("BA", 100.0), ("AC", 50.0))
        ],
    )


def test_brand_premium_is_numerically_stable_with_extreme_price(check):
    check(
        brands.brand_premium,
        [
            make_observation_at(0, f"{10**18}"),
            make_observation_at(0),
            make_observation_at(6),
            make_observation_at(0, "5", brand="A"),
            make_observation_at(0, "5", brand="Z"),
            make_observation_at(7),
        ],
        "brand string, product string, year int, compared_rows long, median_ratio double",
        [("BRANCA", G, 2021, 3, 0.8)],
        where="brand = 'BRANCA'",
    )


def test_rebrand_price_effect_compares_56_days_before_and_after(check):
    check(
        brands.rebrand_price_effect,
        [
            make_observation_at(-57),
            make_observation_at(-56, "3"),
            make_observation_at(-56, "5", station_id=None),
        ]
        + [make_observation_at(offset, brand="A") for offset in (0, 55, 56)],
        "station_id string, switch_date date, from_brand string, to_brand string, "
        "rows_before long, ratio_before double, rows_after long, ratio_after double",
        [("001", day(0), "BRANCA", "A", 1, 0.75, 2, 1.0)],
    )


def test_stations_as_of_month(check):
    check(
        stations.stations_as_of_month,
        [
            make_observation_at(27),
            make_observation_at(27, brand=None),
            make_observation_at(90, station_id="2"),
            make_observation_at(120, brand="A"),
        ],
        "month_end date, state string, brand string, stations long, seen_in_month long",
        [
            (date(2021, 1, 31), "SP", "BRANCA", 1, 1),
            (date(2021, 4, 30), "SP", "BRANCA", 2, 1),
            (date(2021, 5, 31), "SP", "BRANCA", 1, 0),
            (date(2021, 5, 31), "SP", "A", 1, 1),
        ],
    )


def test_station_turnover(check):
    check(
        stations.station_turnover,
        [
            make_observation_at(86),
            make_observation_at(87),
            make_observation_at(0, station_id="2"),
            make_observation_at(200, station_id="2"),
        ],
        "state string, quarter_start date, active long, entered long, stayed long, returned long, "
        "last_seen long",
        [
            ("SP", JAN, 2, 2, 0, 0, 0),
            ("SP", APR, 1, 0, 1, 0, 1),
            ("SP", date(2021, 7, 1), 1, 0, 0, 1, 1),
        ],
    )


def test_hhi_counts_unbranded_stations_as_separate_competitors(check):
    station_brands = ["BRANCA", "BRANCA", "B", "B", "A", None]
    check(
        stations.city_brand_concentration,
        [
            make_observation_at(0, station_id=str(number), brand=brand)
            for number, brand in enumerate(station_brands)
        ],
        "state string, city string, stations long, unbranded long, hhi double, top_brand string",
        [("SP", "CAMPINAS", 5, 2, 3 * 20.0**2 + 40.0**2, "B")],
    )


def test_audit_samples_ten_percent_per_state_rounded_up(check):
    def make_hash_ordered_ids(state: str, num_stations: int) -> list[str]:
        ids = [f"{state}{number}" for number in range(num_stations)]
        return sorted(
            ids,
            key=lambda station_id: hashlib.sha256(
                f"audit|{station_id}".encode()
            ).digest(),
        )

    rj_ids = make_hash_ordered_ids("RJ", 10)
    sp_ids = make_hash_ordered_ids("SP", 11)
    check(
        stations.station_audit_sample,
        [
            make_observation_at(0, station_id=station_id, state=station_id[:2])
            for station_id in sorted(rj_ids + sp_ids)
        ],
        "station_id string, state string, draw_no int, state_stations long, weight double",
        [
            (rj_ids[0], "RJ", 1, 10, 10.0),
            (sp_ids[0], "SP", 1, 11, 5.5),
            (sp_ids[1], "SP", 2, 11, 5.5),
        ],
    )


def test_cheapest_stations(check):
    market_key = ("SP", "CAMPINAS", G, MONDAY)
    check(
        competition.cheapest_stations,
        [
            make_observation_at(6, price, station_id=station_id)
            for station_id, price in zip("dcbaa", "15559")
        ],
        "state string, city string, product string, week_start date, price_rank int, "
        "station_id string, sale_price double, stations long, city_avg_price double",
        [
            (*market_key, *ranked, 4, 4.0)
            for ranked in ((1, "d", 1.0), (2, "a", 5.0), (3, "b", 5.0))
        ],
    )


def test_uniform_pricing_requires_five_stations_within_one_percent_for_four_weeks(
    check,
):
    def make_week_rows(week: int, max_price: str, size: int = 5) -> list[dict]:
        return [
            make_observation_at(7 * week, "3,3" if n else max_price, station_id=str(n))
            for n in range(size)
        ]

    uniform_weeks = [make_week_rows(week, "3,333") for week in (0, 1, 2, 3, 5, 6, 7)]
    check(
        competition.uniform_pricing_screen,
        sum(
            uniform_weeks,
            make_week_rows(4, "3,3330000001") + make_week_rows(8, "3,3", size=4),
        ),
        "state string, city string, product string, first_week date, last_week date, weeks int, "
        "min_stations long",
        [("SP", "CAMPINAS", G, day(0), day(21), 4, 5)],
    )


def test_comovement_requires_twelve_shared_weeks_of_non_constant_changes(check):
    prices_by_station = {
        "a": [f"{4 + week % 2}" for week in range(13)],
        "b": [f"{3 + 2 * (week % 2)}" for week in range(13)],
        "short": [f"{4 + week % 2}" for week in range(12)],
        "steady": [f"{4 + week / 10:.1f}" for week in range(13)],
    }
    check(
        competition.price_comovement_pairs,
        [
            make_observation_at(7 * n, p, station_id=station_id)
            for station_id in prices_by_station
            for n, p in enumerate(prices_by_station[station_id])
        ],
        "state string, city string, district string, station_a string, station_b string, "
        "shared_weeks long, correlation double",
        [("SP", "CAMPINAS", "CENTRO", "a", "b", 12, 1.0)],
    )


def test_outliers_must_strictly_exceed_relative_and_mad_thresholds(check):
    relative_boundary = ["4,1"] * 4 + ["3,28", "4,92", "4,9200000001"]
    mad_boundary = ["0,1", "0,2", "0,2", "0,3", "0,4", "0,75"]
    small_sample = ["1", "1", "1", "9"]
    check(
        prices.price_outliers,
        [
            make_observation_at(7 * n, p)
            for n, week_prices in enumerate(
                [relative_boundary, mad_boundary, small_sample]
            )
            for p in week_prices
        ],
        "state string, product string, station_id string, collected_on date, sale_price double, "
        "median_price double, mad double",
        [("SP", G, "001", MONDAY, 4.9200000001, 4.1, 0.0)],
    )


def test_price_distribution_drift(check):
    check(
        prices.price_distribution_drift,
        [
            *(make_observation_at(0, price) for price in "1234"),
            make_observation_at(28, "2"),
            make_observation_at(28, "5"),
            make_observation_at(90),
        ],
        "product string, month_start date, row_count long, prev_row_count long, ks_distance double",
        [(G, FEB, 2, 4, 0.5)],
    )


def test_column_profile(check):
    check(
        values.column_profile,
        [{"city": city} for city in ("b", "b", " é😀", " é😀", "", None)],
        "file_name string, column_name string, row_count long, null_count long, padded_count long, "
        "distinct_count long, min_length int, max_length int, top_value string, top_count long",
        [
            ("a.csv", "city", 6, 1, 2, 3, 0, 3, " é😀", 2),
            ("a.csv", "address_extra", 6, 6, 0, 0, None, None, None, 0),
        ],
        where="column_name IN ('city', 'address_extra')",
    )


def test_unexpected_values(check):
    check(
        values.unexpected_values,
        [
            {"product": product}
            for product in (G, "gasolina", "gasolina", "GASOLINA ", None)
        ],
        "file_name string, column_name string, found_value string, row_count long, "
        "share_pct double",
        [
            ("a.csv", "product", "gasolina", 2, 50.0),
            ("a.csv", "product", "GASOLINA ", 1, 25.0),
        ],
    )


def test_code_consistency(check):
    check(
        values.code_consistency,
        [{"region": region} for region in ("SE", "SE", "N", "N", None, None, None)],
        "check_name string, code string, found_value string, usual_value string, row_count long, "
        "usual_count long",
        [("state_region", "SP", "SE", "N", 2, 2)],
    )


def test_canonical_city_names(check):
    canonical, variant = "SÃO PAULO", " são  paulo"
    check(
        values.canonical_city_names,
        [
            {"city": canonical},
            {"city": canonical},
            {"city": variant},
            {"city": variant, "state": "RJ"},
        ],
        "state string, city string, canonical_city string, row_count long",
        [
            ("SP", canonical, canonical, 2),
            ("SP", variant, canonical, 1),
            ("RJ", variant, variant, 1),
        ],
    )


def test_duplicate_observations(check):
    check(
        overlaps.duplicate_observations,
        [
            make_observation_at(0, "4,50"),
            make_observation_at(0, "4.5", file_name="b.csv"),
            make_observation_at(1),
            make_observation_at(1),
            make_observation_at(1, "5"),
            make_observation_at(2),
        ],
        "station_id string, product string, collected_on date, row_count long, variants long, "
        "file_count long, min_price double, max_price double, price_conflict boolean",
        [
            ("001", G, day(0), 2, 2, 2, 4.5, 4.5, False),
            ("001", G, day(1), 3, 2, 1, 4.0, 5.0, True),
        ],
    )


def test_shared_month_audit(check):
    check(
        overlaps.shared_month_audit,
        [
            make_observation(None),
            *[make_observation("4/1/2021", file_name="b.csv")] * 3,
            make_observation_at(0),
        ],
        "year int, month int, file_name string, row_count long, file_count long, share_pct double, "
        "survives boolean",
        [
            (None, None, "a.csv", 1, 2, 25.0, True),
            (None, None, "b.csv", 3, 2, 75.0, False),
        ],
    )


def test_street_number_zero_is_treated_as_null(check):
    check(
        extracts.street_numbers,
        [{"street_number": number} for number in ("0", "S/N", "SN", "12")],
        "station_id string, street string, street_number int, row_count long",
        [("001", "RUA UM", None, 3), ("001", "RUA UM", 12, 1)],
    )
