"""Audits of raw string values: column profiles, unexpected codes and spelling variants.

Each audit starts by counting distinct values, so even a heavily skewed value reduces to one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import percent
from forecourt.functions.parsing import parse_date, parse_decimal_comma
from forecourt.functions.text import strip_accents
from forecourt.operators.columns import filter_not_null
from forecourt.operators.quantiles import histogram, weighted_mode
from forecourt.operators.skew import null_safe_join
from forecourt.quality.rules import CODE_RULES
from forecourt.schema import SURVEY_COLUMNS
from forecourt.sources.tables import read_table
from forecourt.workspace import checkpoint

# Expected functional dependencies, as (check name, determinant column, dependent column).
_FUNCTIONAL_DEPENDENCIES = (
    ("state_region", "state", "region"),
    ("product_unit", "product", "unit"),
)


def value_counts(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each `value`, including null, per file and `column_name`."""
    unpivoted = bronze.unpivot("file_name", list(columns), "column_name", "value")
    return histogram(unpivoted, "file_name", "column_name", "value")


def profile_columns(
    bronze: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS
) -> DataFrame:
    """Compute null, padded and distinct counts, length range and mode per file and column."""
    value, count = F.col("value"), F.col("row_count")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, count).otherwise(0)

    return (
        value_counts(bronze, columns)
        .groupBy("file_name", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(row_count_if(value.isNull())).alias("null_count"),
            F.sum(row_count_if(value.startswith(" ") | value.endswith(" "))).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            weighted_mode(value, count).alias("top_value"),
            F.max(row_count_if(value.isNotNull())).alias("top_count"),
        )
    )


def find_unexpected_codes(bronze: DataFrame) -> DataFrame:
    """Return each invalid code per file, with its percentage of the column's non-null values."""
    code_structs = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).isNotNull().alias("is_filled"),
            F.when(rule.is_unexpected(F.col(rule.column)), F.col(rule.column)).alias(
                "found_value"
            ),
        )
        for rule in CODE_RULES
    ]
    group_keys = ["file_name", "column_name"]
    non_null_codes = bronze.select(
        "file_name", F.inline(F.array(*code_structs))
    ).filter("is_filled")
    counts = checkpoint(histogram(non_null_codes, *group_keys, "found_value"))
    totals = counts.groupBy(*group_keys).agg(F.sum("row_count").alias("filled"))
    return (
        null_safe_join(filter_not_null(counts, "found_value"), totals, group_keys)
        .withColumn("share_pct", percent(F.col("row_count"), F.col("filled")))
        .drop("filled")
    )


def _add_mode(
    counts: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's mode (`usual_value`) and its frequency (`usual_count`) to `counts`."""
    counts = checkpoint(counts)
    modes = counts.groupBy(*group_keys).agg(
        weighted_mode(F.col(value_col), F.col("row_count")).alias("usual_value"),
        F.max("row_count").alias("usual_count"),
    )
    return null_safe_join(counts, modes, group_keys)


def find_dependency_violations(bronze: DataFrame) -> DataFrame:
    """Return codes paired with a dependent value other than their most frequent one."""
    pairs = [
        F.struct(
            F.lit(check_name).alias("check_name"),
            F.col(determinant).alias("code"),
            F.col(dependent).alias("found_value"),
        )
        for check_name, determinant, dependent in _FUNCTIONAL_DEPENDENCIES
    ]
    non_null_pairs = filter_not_null(
        bronze.select(F.inline(F.array(*pairs))), "code", "found_value"
    )
    counts = histogram(non_null_pairs, "check_name", "code", "found_value")
    return (
        _add_mode(counts, ["check_name", "code"], "found_value")
        .filter(F.col("found_value") != F.col("usual_value"))
        .select(
            "check_name",
            "code",
            "found_value",
            "usual_value",
            "row_count",
            "usual_count",
        )
    )


def map_city_spellings(df: DataFrame) -> DataFrame:
    """Map each city spelling to its most frequent variant, ignoring case, accents and spacing."""
    normalized_city = F.regexp_replace(
        F.trim(F.upper(strip_accents("city"))), " +", " "
    )
    spellings = histogram(filter_not_null(df, "state", "city"), "state", "city")
    mapped = _add_mode(
        spellings.withColumn("folded", normalized_city), ["state", "folded"], "city"
    )
    return mapped.select(
        "state", "city", F.col("usual_value").alias("canonical_city"), "row_count"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of every bronze file."""
    return profile_columns(read_table(spark, data_dir, "survey_rows"))


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, region and state values that fail the code-list rules, per file."""
    return find_unexpected_codes(read_table(spark, data_dir, "survey_rows"))


def code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states with an inconsistent region and products with an inconsistent unit."""
    return find_dependency_violations(read_table(spark, data_dir, "survey_rows"))


def canonical_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to a canonical name, so variants do not split city aggregates."""
    return map_city_spellings(read_table(spark, data_dir, "survey_rows"))


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date string in bronze with its parsed date, to show what parsing loses."""
    bronze = read_table(spark, data_dir, "survey_rows")
    counts = histogram(bronze, F.col("collected_on").alias("raw_text"))
    return counts.select(
        "raw_text", parse_date("raw_text").alias("parsed_date"), "row_count"
    )


def price_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price string in bronze with its parsed number, to show what parsing loses."""
    bronze = read_table(spark, data_dir, "survey_rows")
    unpivoted = bronze.unpivot(
        [], ["sale_price", "purchase_price"], "column_name", "raw_text"
    )
    counts = histogram(unpivoted, "column_name", "raw_text")
    price = parse_decimal_comma("raw_text").alias("parsed_price")
    return counts.select("column_name", "raw_text", price, "row_count")
