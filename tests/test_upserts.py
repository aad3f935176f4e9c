"""Upserts whose key set is too large to broadcast."""

from forecourt.schema import MONTH_KEYS, SILVER_SCHEMA, VISIT_KEYS
from forecourt.sinks.parquet import upsert, write_snapshot
from forecourt.sources.tables import read_lake_table
from tests.support import assert_same_rows, make_typed_df, make_observation


def test_unaffected_rows_bypass_shuffle_join(
    spark, tmp_path, large_tables, written_plans
):
    path = f"{tmp_path}/silver"
    write_snapshot(
        make_typed_df(
            spark,
            make_observation("04/01/2021", "4"),
            make_observation("05/01/2021", "5"),
        ),
        path,
        MONTH_KEYS,
    )
    upsert(
        make_typed_df(
            spark,
            make_observation("04/01/2021", "7"),
            make_observation("06/01/2021", "6"),
        ),
        path,
        VISIT_KEYS,
        MONTH_KEYS,
    )
    prices_df = read_lake_table(spark, path, SILVER_SCHEMA).select("sale_price")
    assert_same_rows(prices_df, [(5.0,), (6.0,), (7.0,)])
    assert "LeftAnti, BuildRight" in written_plans[-1]
