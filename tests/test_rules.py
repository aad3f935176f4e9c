"""Test data quality suites with mismatched schemas and large rule sets."""

import pytest

from forecourt.quality.suites import check_bronze_suite, check_stored_suites
from forecourt.schema import SURVEY_COLUMNS
from forecourt.sources.tables import INPUT_SCHEMAS
from tests.support import assert_same_rows, make_bronze_df, make_observation


@pytest.mark.parametrize(
    ("columns", "also_failed"),
    [
        (SURVEY_COLUMNS[:-1], [("not_null", "brand")]),
        ((*SURVEY_COLUMNS, "1 AS extra"), []),
        (SURVEY_COLUMNS[::-1], []),
    ],
    ids=["missing", "extra", "swapped"],
)
def test_columns_rule_detects_stored_schema_mismatch(
    spark, tmp_path, columns, also_failed
):
    bronze_df = make_bronze_df(spark, make_observation("04/01/2021")).selectExpr(
        "file_name", *columns
    )
    bronze_df.write.parquet(f"{tmp_path}/survey_rows.parquet")
    failed_df = check_bronze_suite(spark, str(tmp_path)).filter(
        "NOT success AND rule <> 'row_count'"
    )
    assert_same_rows(
        failed_df.select("rule", "column_name"), [("columns", None), *also_failed]
    )


def test_stored_suites_handle_large_rule_sets(spark):
    rules = [
        (n, f"s{n % 2}", "price_range", "sale_price", None, None, float(n))
        for n in range(2_001)
    ]
    rules_df = spark.createDataFrame(rules, INPUT_SCHEMAS["quality_rules"])
    bronze_df = make_bronze_df(
        spark,
        make_observation("04/01/2021", "1"),
        make_observation("04/01/2021", "1"),
        make_observation(None, None),
    )
    outcomes_df = check_stored_suites(bronze_df, rules_df)
    assert_same_rows(
        outcomes_df.select(
            "rule_id", "success", "row_count", "unexpected_count", "suite_success"
        ),
        [(n, n > 0, 3, 0 if n else 2, n % 2 == 1) for n in range(2_001)],
    )
