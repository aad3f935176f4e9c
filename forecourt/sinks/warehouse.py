"""Publish tables to a relational warehouse through JDBC or the Spark catalog."""

import calendar
import hashlib
import json
import logging
import math
import os
import re
import string
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate, pairwise
from typing import Self
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from forecourt import filesystem, swaps
from forecourt.operators.columns import conform_columns
from forecourt.schema import PUBLISHED_HEADER_NAMES
from forecourt.sinks.parquet import folder_to_label, stage
from forecourt.workspace import make_scratch_path

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.forecourt.warehouse."
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_MAX_LOAD_ATTEMPTS = 3
_DEFAULT_OPTIONS = {"numPartitions": "32", "batchsize": "10000", "fetchsize": "10000"}
_SQL_WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_PARTITION_KEYS = ("folder_year", "folder_month")
_SCHEMA_FILE = "_schema.json"

# A (year, month) pair, or None for rows with a null date.
Month = tuple[int, int] | None


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"Not a plain table name: {table!r}")
    return table


def _date_literal(day: date) -> str:
    return f"CAST('{day.isoformat()}' AS DATE)"


def _build_month_predicate(column: str, months: Sequence[Month]) -> str:
    """Build a standard SQL predicate that matches dates in any of the given months."""

    def build_between_clause(year: int, month: int) -> str:
        month_end = date(year, month, calendar.monthrange(year, month)[1])
        return f"{column} BETWEEN {_date_literal(month_end.replace(day=1))} AND {_date_literal(month_end)}"

    return " OR ".join(
        build_between_clause(*month) if month else f"{column} IS NULL"
        for month in months
    )


def _build_date_range_predicates(
    column: str, daily_counts: dict[date | None, int], num_partitions: int
) -> list[str]:
    """Build predicates that partition a table at date quantiles, so outliers do not cause skew."""
    days = sorted(day for day in daily_counts if day)
    cumulative_counts = list(
        accumulate(
            (daily_counts[day] for day in days), initial=daily_counts.get(None, 0)
        )
    )
    partition_ids = [
        count * num_partitions // max(cumulative_counts[-1], 1)
        for count in cumulative_counts
    ]
    bounds = [
        _date_literal(day)
        for day, (prev_id, curr_id) in zip(days, pairwise([0, *partition_ids]))
        if curr_id > prev_id
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _build_first_digit_predicates(column: str, num_partitions: int) -> list[str]:
    """Build predicates that split a table into at most ten partitions by an ID's first digit."""
    digit_groups = [
        string.digits[i::num_partitions] for i in range(1, min(num_partitions, 10))
    ]
    predicates = [
        " OR ".join(f"{column} LIKE '{digit}%'" for digit in digits)
        for digits in digit_groups
    ]
    return [
        *predicates,
        f"{column} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})",
    ]


@dataclass(frozen=True)
class JdbcTarget:
    """A database with transactional DDL, such as PostgreSQL.

    `options` are Spark's JDBC options, such as `user`, `password` and `numPartitions` (the maximum
    number of concurrent connections). `rows_per_read` is the target row count per read partition.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_read: int = 100_000

    @property
    def address(self) -> str:
        """The JDBC URL that identifies this target."""
        return self.url

    @property
    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options}

    def replace(self, df: DataFrame, table: str) -> None:
        """Load a staging table and swap it in, so that readers never see a partial table."""
        staging_table = self._stage(df, table)
        df.limit(0).write.jdbc(self.url, table, "ignore", self._properties)
        self._transact(
            df.sparkSession, f"DROP TABLE {table}", self._rename(staging_table, table)
        )

    def replace_months(
        self, df: DataFrame, table: str, date_col: str, months: Sequence[Month]
    ) -> None:
        """Stage `df`, then overwrite the given months of `date_col` with it in one transaction."""
        staging_table = self._stage(df, table)
        month_predicate = _build_month_predicate(f'"{date_col}"', months)
        self._transact(
            df.sparkSession,
            f"DELETE FROM {table} WHERE {month_predicate}",
            f"INSERT INTO {table} SELECT * FROM {staging_table}",
            f"DROP TABLE {staging_table}",
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._query(
            spark, f"SELECT COUNT(*) AS n FROM {_validate_table_name(table)}"
        )[0][0]

    def read(self, spark: SparkSession, table: str, split_by: StructField) -> DataFrame:
        """Read a table in parallel, partitioned by balanced date ranges or an ID's first digit."""
        column = f'"{split_by.name}"'

        def get_num_partitions(row_count: int) -> int:
            return min(
                math.ceil(row_count / self.rows_per_read),
                int(self._properties["numPartitions"]),
            )

        if split_by.dataType == DateType():
            # The result has one row per day, so it is small enough to collect to the driver.
            daily_counts_sql = f"SELECT {column}, COUNT(*) AS n FROM {_validate_table_name(table)} GROUP BY {column}"
            daily_counts = dict(self._query(spark, daily_counts_sql))
            predicates = _build_date_range_predicates(
                column, daily_counts, get_num_partitions(sum(daily_counts.values()))
            )
        else:
            predicates = _build_first_digit_predicates(
                column, get_num_partitions(self.count(spark, table))
            )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties
        )

    def _stage(self, df: DataFrame, table: str) -> str:
        """Load `df` into the staging table for `table` and return the staging table's name.

        Tasks commit independently, so a task runs twice if its executor is lost just after the
        commit. To catch duplicates, the row count is validated and the load retried on a mismatch.
        """
        staging_table = f"{_validate_table_name(table)}_staging"
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            df.write.jdbc(self.url, staging_table, "overwrite", self._properties)
            if self.count(df.sparkSession, staging_table) == expected_count:
                return staging_table
            log.warning(
                "%s does not hold the expected %d rows", staging_table, expected_count
            )
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows; {table} is unchanged."
        )

    def _query(self, spark: SparkSession, sql: str) -> list[Row]:
        return spark.read.jdbc(
            self.url, f"({sql}) q", properties=self._properties
        ).collect()

    def _rename(self, old_name: str, new_name: str) -> str:
        unqualified_name = new_name.rpartition(".")[2]
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {unqualified_name}"
        return f"ALTER TABLE {old_name} RENAME TO {unqualified_name}"

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _find_first_date_column(schema: StructType) -> str | None:
    return next(
        (column.name for column in schema if column.dataType == DateType()), None
    )


def _parse_partition_month(folder: str) -> Month:
    year, month = folder_to_label(folder).split("/")
    return (int(year), int(month)) if month.isdigit() else None


def _stage_by_month(df: DataFrame, folder: str) -> None:
    """Stage `df` without a shuffle, partitioned by the month of its first date column, if any."""
    date_col = _find_first_date_column(df.schema)
    partition_exprs = (
        dict(zip(_PARTITION_KEYS, (F.year(f"`{date_col}`"), F.month(f"`{date_col}`"))))
        if date_col
        else {}
    )
    stage(
        df.withColumns(partition_exprs), folder, list(partition_exprs), rebalance=False
    )


@dataclass(frozen=True)
class CatalogTarget:
    """Tables in the session's SQL catalog, stored under the directory `address`.

    Each table is partitioned by the month of its first date column. The partition columns are not
    exposed in its schema.
    """

    address: str

    def replace(self, df: DataFrame, table: str) -> None:
        """Create or fully overwrite the table."""
        spark = df.sparkSession
        with swaps.table_transaction(spark, self._path(spark, table)) as txn:
            _stage_by_month(df, txn.folder)
            txn.note(_SCHEMA_FILE, df.schema.json())
            txn.superseded.add(swaps.WHOLE_TABLE)
        self._register(spark, table, df.schema)

    def replace_months(
        self, df: DataFrame, table: str, date_col: str, months: Sequence[Month]
    ) -> None:
        """Overwrite the given months of `date_col` with `df`, leaving other partitions untouched.

        Falls back to a full rewrite if the table is not partitioned by that date.
        """
        spark = df.sparkSession
        path = self._path(spark, table)
        existing_df = self.read(spark, table)
        partition_dirs = swaps.list_partition_dirs(spark, path, len(_PARTITION_KEYS))
        updates_df = conform_columns(df, existing_df.schema)
        if not partition_dirs or date_col != _find_first_date_column(
            existing_df.schema
        ):
            month_predicate = F.expr(
                _build_month_predicate(f"`{date_col}`", months)
            ).eqNullSafe(True)
            self.replace(existing_df.filter(~month_predicate).union(updates_df), table)
            return
        with swaps.table_transaction(spark, path) as txn:
            _stage_by_month(updates_df, txn.folder)
            txn.superseded.update(
                folder
                for folder in partition_dirs
                if _parse_partition_month(folder) in months
            )
        self._register(spark, table, existing_df.schema)

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count."""
        return self.read(spark, table).count()

    def read(
        self, spark: SparkSession, table: str, split_by: StructField | None = None
    ) -> DataFrame:
        """Read a table. `split_by` is ignored because Spark splits the files automatically."""
        path = self._path(spark, table)
        reader = spark.read
        swaps.finalize_commit(spark, path)
        if schema_json := filesystem.read_text(spark, f"{path}/{_SCHEMA_FILE}"):
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.parquet(path, recursiveFileLookup=True)

    def _path(self, spark: SparkSession, table: str) -> str:
        return filesystem.qualify_path(
            spark, f"{self.address}/{_validate_table_name(table)}"
        )

    def _register(self, spark: SparkSession, table: str, schema: StructType) -> None:
        path = self._path(spark, table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(
            table, path, "parquet", schema, recursiveFileLookup="true"
        )


def _get_shared_warehouse_dir(spark: SparkSession) -> str | None:
    """Return the SQL warehouse directory, or None if it may not be accessible to all executors.

    Spark's default is in the driver's working directory, which other nodes cannot access.
    """
    warehouse_dir = spark.conf.getAll.get(_SQL_WAREHOUSE_SETTING)
    if not warehouse_dir or spark.sparkContext.master.startswith("local"):
        return warehouse_dir
    uri = urlsplit(warehouse_dir)
    default_dir = spark._jvm.java.io.File("spark-warehouse").getCanonicalPath()
    return (
        None
        if uri.scheme == "file" and unquote(uri.path) == default_dir
        else warehouse_dir
    )


def create_embedded_database(spark: SparkSession, folder: str) -> JdbcTarget:
    """Set up an embedded Derby database in a local directory, accessible only from this JVM."""
    filesystem.make_folder(spark, f"file:{folder}")
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{folder}/derby.log")
    # Disable predicate pushdown: Derby stores unbounded strings as CLOBs, which it cannot compare.
    return JdbcTarget(
        f"jdbc:derby:{folder}/db;create=true", {"pushDownPredicate": "false"}
    )


@dataclass(frozen=True)
class Warehouse:
    """The publishing target and table names for the two gold tables.

    With `header_names`, columns use the source files' header names, for queries that expect them.
    """

    target: JdbcTarget | CatalogTarget
    history_table: str = "price_history"
    stations_table: str = "stations"
    header_names: bool = False

    def replace(self, df: DataFrame, table: str) -> None:
        """Create or fully overwrite a table."""
        self.target.replace(df.toDF(*map(self._column_name, df.columns)), table)

    def replace_months(
        self, df: DataFrame, table: str, date_col: str, months: Sequence[Month]
    ) -> None:
        """Overwrite the given months of `date_col` with `df`, clearing any it has no rows for."""
        renamed_df = df.toDF(*map(self._column_name, df.columns))
        self.target.replace_months(
            renamed_df, table, self._column_name(date_col), months
        )

    @property
    def history_id(self) -> str:
        """A hash that identifies the published history table without exposing its address."""
        hash_input = f"{self.target.address} {self.history_table} {self.header_names}"
        return hashlib.sha256(hash_input.encode()).hexdigest()

    def read(self, spark: SparkSession, table: str, split_by: StructField) -> DataFrame:
        """Read a published table in parallel, using `split_by` to partition JDBC reads."""
        published_field = StructField(
            self._column_name(split_by.name), split_by.dataType
        )
        return self.target.read(spark, table, published_field)

    def _column_name(self, name: str) -> str:
        return PUBLISHED_HEADER_NAMES.get(name, name) if self.header_names else name

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """Return the warehouse configured by the `spark.forecourt.warehouse.*` settings, if any.

        The recognised keys are `url` or `catalogFolder`, `historyTable`, `stationsTable` and
        `headerNames`. Any others are passed through as JDBC options.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        catalog_dir = settings.pop("catalogFolder", None)
        if not (url or catalog_dir):
            return None
        history_table = settings.pop("historyTable", cls.history_table)
        stations_table = settings.pop("stationsTable", cls.stations_table)
        header_names = settings.pop("headerNames", "false").lower() == "true"
        target = JdbcTarget(url, settings) if url else CatalogTarget(catalog_dir)
        return cls(target, history_table, stations_table, header_names)

    @classmethod
    def configured_or_scratch(cls, spark: SparkSession) -> Self:
        """Return the configured warehouse, or create a scratch database for a trial run.

        Local mode uses an embedded database. Separate executor processes cannot access one, so
        clusters use a database in the Spark catalog. Its files go in the SQL warehouse directory
        if that is known to be shared, and otherwise in the shared scratch directory.
        """
        if configured := cls.from_settings(spark):
            return configured
        scratch_dir = make_scratch_path(spark, "warehouse")
        scratch_uri = urlsplit(scratch_dir)
        is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if is_local_mode and scratch_uri.scheme in ("", "file"):
            log.warning(
                "%surl is not set: publishing to a scratch database", SETTINGS_PREFIX
            )
            return cls(
                create_embedded_database(spark, os.path.abspath(scratch_uri.path))
            )
        shared_dir = _get_shared_warehouse_dir(spark) or filesystem.qualify_path(
            spark, scratch_dir
        )
        db_name = f"forecourt_trial_{uuid.uuid4().hex}"
        location = f"{shared_dir.rstrip('/')}/{db_name}.db"
        log.warning(
            "%surl is not set: publishing to %s in Spark's catalog",
            SETTINGS_PREFIX,
            db_name,
        )
        spark.sql(f"CREATE DATABASE {db_name} LOCATION {{location}}", location=location)
        table_names = (
            f"{db_name}.{cls.history_table}",
            f"{db_name}.{cls.stations_table}",
        )
        return cls(CatalogTarget(location), *table_names)
