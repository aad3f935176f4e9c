"""Tests for building a large price history with a single shuffle."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators.skew import SKEW_THRESHOLD_SETTING
from forecourt.operators.windows import add_lag_columns
from forecourt.plans.gold import write_history
from forecourt.session import OPEN_FILES_SETTING, concurrent_output_writers
from tests.support import assert_same_rows, make_typed_df, make_observation
from tests.test_operators import random_rows


def test_large_history_write_uses_one_shuffle(
    spark, tmp_path, large_tables, written_plans
):
    observations_df = make_typed_df(
        spark, make_observation("04/01/2021", "4"), make_observation("01/03/2021", "5")
    )
    history_df = write_history(observations_df, f"{tmp_path}/history")
    assert_same_rows(
        history_df.select("month", "prev_sale_price"), [(1, None), (3, 4.0)]
    )
    assert [plan.count("Exchange") for plan in written_plans] == [1]


@pytest.mark.parametrize("crowded_rows", ["5", "60", "140", "1000"])
def test_colocated_keys_have_independent_lags(spark, settings, crowded_rows):
    choices = (
        ["a", "a", None],
        ["p", None],
        [None, 1, 2, 5],
        [None, 1.0, 2.5],
        ["x", None],
    )
    rows = [
        *random_rows(500, *choices),
        ("rare", "p", 1, 1.0, "x"),
        ("rare", "p", 2, None, "x"),
    ]
    df = spark.createDataFrame(
        rows, "key string, part string, day int, price double, tie string"
    )
    window = Window.partitionBy("key", "part").orderBy("day", "price", "tie")
    expected = df.select("*", F.lag("day").over(window), F.lag("price").over(window))
    with settings({SKEW_THRESHOLD_SETTING: crowded_rows}):
        actual = add_lag_columns(
            df, ["key", "part"], "day", ["price"], ["tie"], together=["key"]
        )
        assert_same_rows(actual, expected)


def test_concurrent_output_writers_preserves_session_config(spark, settings):
    with concurrent_output_writers(spark):
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 0
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with settings({OPEN_FILES_SETTING: "3"}), concurrent_output_writers(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "3"
