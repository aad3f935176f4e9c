"""Rule suites applied to the bronze rows, file by file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.parsing import parse_decimal_comma
from forecourt.lake import Lake
from forecourt.operators.columns import add_batch_name
from forecourt.operators.quantiles import histogram
from forecourt.quality import rules
from forecourt.quality.history import record_outcomes
from forecourt.schema import SURVEY_COLUMNS
from forecourt.sources.tables import read_table, table_path

# Constant column added to every row, so that rules without a target column have a join key.
_WHOLE_ROW = "whole_row"


def check_stored_suites(bronze: DataFrame, definitions: DataFrame) -> DataFrame:
    """Validate every file against a table of rule definitions in a single scan.

    The rules are joined to each file's value counts. A rule that cannot be evaluated fails.
    """
    rule_type = F.col("rule")
    value = F.col("value")
    price = parse_decimal_comma("value")
    bounds = F.col("min_value"), F.col("max_value")
    violation_conditions = {
        "not_null": value.isNull(),
        "in_set": value.isNotNull()
        & ~F.array_contains("allowed", value).eqNullSafe(True),
        "price_range": value.isNotNull()
        & (price.isNull() | ~rules.is_within_bounds(price, *bounds)),
    }
    has_column = rule_type.isin(*violation_conditions) & F.col("column_name").isin(
        *SURVEY_COLUMNS
    )
    target_column = F.when(has_column, F.col("column_name")).otherwise(_WHOLE_ROW)
    definitions = definitions.withColumn("subject", target_column)
    target_columns = sorted(
        {_WHOLE_ROW, *definitions.agg(F.collect_set("subject")).first()[0]}
    )

    with_placeholder = bronze.withColumn(_WHOLE_ROW, F.lit(""))
    unpivoted = with_placeholder.unpivot(
        "file_name", target_columns, "subject", "value"
    )
    is_violation = F.coalesce(
        *(
            F.when(rule_type == name, condition)
            for name, condition in violation_conditions.items()
        )
    )
    unexpected_count = F.sum(
        F.when(has_column, is_violation.cast("long") * F.col("row_count"))
    )
    row_count_passes = (rule_type == rules.RowCount.name) & rules.is_within_bounds(
        F.col("row_count"), *bounds
    )
    outcomes = (
        histogram(unpivoted, *unpivoted.columns)
        .join(definitions, "subject")
        .groupBy("file_name", "rule_id", "suite", "rule", "column_name", *bounds)
        .agg(
            F.sum("row_count").alias("row_count"),
            unexpected_count.alias("unexpected_count"),
        )
        .withColumn(
            "success", F.coalesce(F.col("unexpected_count") == 0, row_count_passes)
        )
    )
    suite_success = F.bool_and("success").over(Window.partitionBy("file_name", "suite"))
    derived_columns = {
        "rule_no": F.col("rule_id").try_cast("int"),
        "suite_success": suite_success,
    }
    return add_batch_name(
        outcomes.withColumns(derived_columns).drop("min_value", "max_value")
    )


def run_rule_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every bronze file against the suites in `quality_rules` and store the outcomes."""
    bronze = read_table(spark, data_dir, "survey_rows")
    outcomes = check_stored_suites(bronze, read_table(spark, data_dir, "quality_rules"))
    return record_outcomes(outcomes, Lake.scratch(spark).outcomes).select(
        "file_name",
        "rule_id",
        "suite",
        "success",
        "row_count",
        "unexpected_count",
        "suite_success",
    )


def _check_bronze(
    spark: SparkSession, data_dir: str, suite: Sequence[rules.Rule]
) -> DataFrame:
    """Validate bronze using its stored schema, so missing, extra or reordered columns fail."""
    bronze = spark.read.parquet(table_path(data_dir, "survey_rows"))
    outcomes = add_batch_name(rules.run_suite(bronze, suite, ["file_name"]))
    return outcomes.select(
        "file_name", "batch", *rules.OUTCOME_COLUMNS, "batch_success"
    )


def check_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bronze file uses only valid product, region and state codes."""
    return _check_bronze(spark, data_dir, rules.CODE_RULES)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bronze file has no nulls in the ten required columns."""
    return _check_bronze(spark, data_dir, rules.NULL_RULES)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bronze file's row count is within the expected range."""
    return _check_bronze(spark, data_dir, [rules.ROW_COUNT_RULE])


def check_bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of all 15 bronze rules per file, with the file's overall result."""
    return _check_bronze(spark, data_dir, rules.BRONZE_SUITE)
