"""Data-quality rules for untyped rows. Each suite is evaluated in a single aggregation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import null_safe_join
from forecourt.schema import CODE_LISTS, REQUIRED_COLUMNS, SURVEY_COLUMNS

OUTCOME_COLUMNS = ("rule", "column_name", "success", "row_count", "unexpected_count")


def is_within_bounds(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Check `value` against inclusive bounds, treating a null bound as unbounded."""
    return F.coalesce(value.between(F.lit(low), F.lit(high)), F.lit(True))


@dataclass(frozen=True)
class ColumnRule(ABC):
    """A rule that passes when `column` exists and has no unexpected values."""

    column: str

    @abstractmethod
    def is_unexpected(self, value: Column) -> Column:
        """Return whether a value violates the rule."""


@dataclass(frozen=True)
class NotNull(ColumnRule):
    """Require non-null values. Blank strings do not count as null."""

    name = "not_null"

    def is_unexpected(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class InSet(ColumnRule):
    """Require every non-null value to exactly match one of `allowed`."""

    name = "in_set"
    allowed: tuple[str, ...]

    def is_unexpected(self, value: Column) -> Column:
        return value.isNotNull() & ~value.isin(list(self.allowed))


class BatchRule(ABC):
    """A batch-level rule, with no target column and no count of unexpected values."""

    column = None

    @abstractmethod
    def passes(self, row_count: Column, columns: Column) -> Column:
        """Return whether a batch with the given row count and columns satisfies the rule."""

    @abstractmethod
    def observed(self, row_count: Column, header: Column) -> Column:
        """Return the batch's observed value for this rule as a string."""


@dataclass(frozen=True)
class RowCount(BatchRule):
    """Require a row count between `low` and `high`, inclusive."""

    name = "row_count"
    low: float | None = None
    high: float | None = None

    def passes(self, row_count: Column, columns: Column) -> Column:
        return is_within_bounds(row_count, self.low, self.high)

    def observed(self, row_count: Column, header: Column) -> Column:
        return row_count.cast("string")


@dataclass(frozen=True)
class ColumnsMatch(BatchRule):
    """Require exactly the `expected` columns, in order."""

    name = "columns"
    expected: tuple[str, ...]

    def passes(self, row_count: Column, columns: Column) -> Column:
        return columns == F.lit(list(self.expected))

    def observed(self, row_count: Column, header: Column) -> Column:
        return header


Rule = ColumnRule | BatchRule

CODE_RULES = tuple(InSet(column, codes) for column, codes in CODE_LISTS.items())
NULL_RULES = tuple(NotNull(column) for column in REQUIRED_COLUMNS)
# Expected row count range for a half-year file.
ROW_COUNT_RULE = RowCount(100_000, 1_000_000)
HEADER_RULE = ColumnsMatch(SURVEY_COLUMNS)
ROW_SUITE = (*CODE_RULES, *NULL_RULES, ROW_COUNT_RULE)
BRONZE_SUITE = (*ROW_SUITE, HEADER_RULE)


def run_suite(
    df: DataFrame,
    rules: Sequence[Rule],
    batch_keys: Sequence[str] = (),
    columns: Column | None = None,
    is_record: Column | None = None,
    header: Column | None = None,
) -> DataFrame:
    """Group rows into batches by `batch_keys` and validate each batch against every rule.

    Returns `batch_keys`, `rule_no` (the rule's index in `rules`), `OUTCOME_COLUMNS`,
    `batch_success` and, for batch rules, the `observed` value. Only one row of counters per batch
    and task is shuffled. `df` may be a streaming DataFrame.

    `columns` is an expression over `batch_keys` that lists a batch's original columns, defaulting
    to those of `df`, and `header` is the batch's raw header text. `is_record` marks the rows to
    count, so that a placeholder row can represent a possibly empty batch.
    """
    data_columns = [name for name in df.columns if name not in batch_keys]
    columns = F.lit(data_columns) if columns is None else columns
    header = F.array_join(columns, ";") if header is None else header
    is_record = F.lit(True) if is_record is None else is_record

    counters = [F.count_if(is_record).alias("row_count")]
    outcomes = []
    for rule_no, rule in enumerate(rules):
        success = F.lit(False)
        unexpected_count = F.lit(None)
        observed = F.lit(None)
        if isinstance(rule, BatchRule):
            success = rule.passes(F.col("row_count"), F.col("_columns"))
            observed = rule.observed(F.col("row_count"), header)
        elif rule.column in data_columns:
            counter_name = f"_unexpected_{rule_no}"
            is_violation = is_record & rule.is_unexpected(F.col(rule.column))
            counters.append(F.count_if(is_violation).alias(counter_name))
            unexpected_count = F.when(
                F.array_contains("_columns", rule.column), F.col(counter_name)
            )
            success = unexpected_count.eqNullSafe(0)
        outcomes.append(
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.lit(rule.name).alias("rule"),
                F.lit(rule.column).cast("string").alias("column_name"),
                success.alias("success"),
                unexpected_count.cast("long").alias("unexpected_count"),
                observed.cast("string").alias("observed"),
            )
        )

    batch_counts = (
        df.groupBy(*batch_keys).agg(*counters).withColumn("_columns", columns)
    )
    batches = batch_counts.withColumn("_outcomes", F.array(*outcomes))
    batch_success = F.array_min("_outcomes.success").alias("batch_success")
    exploded = batches.select(
        *batch_keys, "row_count", batch_success, F.inline("_outcomes")
    )
    return exploded.select(
        *batch_keys, "rule_no", *OUTCOME_COLUMNS, "observed", "batch_success"
    )


def findings(
    df: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule],
    batch_keys: Sequence[str],
    row_position: Column,
) -> DataFrame:
    """Return the observed values for each failed rule in the `outcomes` of `run_suite`.

    A column rule produces one row per distinct unexpected value (`observed`), with its
    `record_count` and minimum `row_position` (`place`). Any other failure produces one row.
    """
    column_checks = {
        rule_no: (
            rule.is_unexpected(F.col(rule.column)),
            F.col(rule.column).alias("value"),
        )
        for rule_no, rule in enumerate(rules)
        if rule.column in df.columns
    }
    violation_exprs = [
        F.when(is_violation, F.struct(F.lit(rule_no).alias("rule_no"), value))
        for rule_no, (is_violation, value) in column_checks.items()
    ]
    violations = (
        df.filter(F.coalesce(*violation_exprs).isNotNull())
        .select(
            *batch_keys,
            row_position.alias("place"),
            F.inline(F.array_compact(F.array(*violation_exprs))),
        )
        .groupBy(*batch_keys, "rule_no", "value")
        .agg(F.count("*").alias("record_count"), F.min("place").alias("place"))
    )
    # A rule whose column is missing has no unexpected count and must not join to any violations.
    failed = outcomes.filter("NOT success").withColumn(
        "rule_no", F.when(F.isnotnull("unexpected_count"), F.col("rule_no"))
    )
    observed = F.coalesce("value", "observed").alias("observed")
    return null_safe_join(failed, violations, [*batch_keys, "rule_no"], "left").select(
        *batch_keys, "rule", "column_name", observed, "record_count", "place"
    )
