"""Tests that anomaly scores match across query plans and that ranking avoids a shuffle join."""

import statistics

from forecourt.models.anomalies import (
    DEVIATION_COLUMNS,
    fit_tail_distributions,
    compute_price_deviations,
    rank_anomalies,
)
from forecourt.operators.quantiles import add_median
from forecourt.operators.skew import SKEW_THRESHOLD_SETTING
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    make_typed_df,
)
from tests.test_operators import random_rows


def test_add_median_weights_values_by_row_count(spark):
    rows = random_rows(
        150, [None, *range(40)], [0.1, 1.0, 1.00001, 1.5, 30.0], [1, 1, 2, 3]
    )
    values_by_key = {
        key: [v for k, v, n in rows if k == key for _ in range(n)] for key, *_ in rows
    }
    expected = [
        (*row, len(values_by_key[row[0]]), statistics.median(values_by_key[row[0]]))
        for row in rows
    ]
    counts_df = spark.createDataFrame(rows, "key int, value double, row_count long")
    assert_same_rows(add_median(counts_df, ["key"], "value"), expected)


def test_skew_handling_preserves_price_deviations(spark, settings):
    choices = {
        "station_id": [*["chain"] * 4, *"abcdefgh"],
        "city": [*["LARGE"] * 8, "SMALL", None],
        "product": ["GASOLINA", "ETANOL"],
        "collected_on": ["04/01/2021", "05/01/2021", "12/01/2021", "20/01/2021"],
        "sale_price": ["4", "4,5", "5", "45"],
    }
    observations_df = make_typed_df(
        spark, *(dict(zip(choices, row)) for row in random_rows(300, *choices.values()))
    )
    baseline_df = compute_price_deviations(observations_df)
    assert "SortMergeJoin" not in get_physical_plan(baseline_df)
    with settings({SKEW_THRESHOLD_SETTING: "50"}):
        assert_same_rows(compute_price_deviations(observations_df), baseline_df)


def test_rank_anomalies_avoids_shuffle_join(spark, large_tables):
    deviations = [None, 0.0, 0.01, -0.5]
    rows = [(a, b, c) for a in deviations for b in deviations for c in deviations] * 2
    deviations_df = spark.createDataFrame(
        rows, ", ".join(f"{column} double" for column in DEVIATION_COLUMNS)
    )
    ranked_df = rank_anomalies(deviations_df, fit_tail_distributions(deviations_df))
    assert "SortMergeJoin" not in get_physical_plan(ranked_df)
    actual = collect_rows(ranked_df.select("anomaly_score", "review_rank"))
    assert len(actual) == len(rows)
    assert all(
        rank == 1 + sum(other_score > score for other_score, _ in actual)
        for score, rank in actual
    )
