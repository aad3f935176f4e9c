"""Upsert current stations into the station dimension table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.lake import Lake
from forecourt.observations import (
    STATION_ATTRIBUTES,
    get_current_stations,
    read_observations,
)
from forecourt.operators.columns import filter_not_null
from forecourt.schema import STATION_COLUMNS, STATIONS_SCHEMA
from forecourt.sinks.sharded import ShardedTable
from forecourt.sources.tables import read_table
from forecourt.workspace import spill


def merge_stations(source: DataFrame, path: str) -> DataFrame:
    """Upsert stations into a sharded table and return the table with a `change_type` column.

    Its value is `inserted`, `updated`, `unchanged`, or `retained` for a station absent from
    `source`. Only shards containing inserted or updated stations are rewritten.
    """
    table = ShardedTable(source.sparkSession, path, STATIONS_SCHEMA)

    def pack_attributes(stations: DataFrame, struct_name: str) -> DataFrame:
        attributes = F.struct(*STATION_ATTRIBUTES).alias(struct_name)
        return filter_not_null(stations, "station_id").select("station_id", attributes)

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = spill(
        pack_attributes(table.read_near(source), "old")
        .join(pack_attributes(source, "new"), "station_id", "right")
        .select("station_id", "new.*", change_type.alias("change_type"))
    )
    table.replace_keys(merged.filter("change_type <> 'unchanged'"))
    stored = table.read().join(
        merged.select("station_id", "change_type"), "station_id", "left"
    )
    return stored.select(*STATION_COLUMNS, "change_type").fillna(
        {"change_type": "retained"}
    )


def merge_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current stations into a stored copy of `warehouse_stations`."""
    path = Lake.scratch(spark).stations
    target = filter_not_null(
        read_table(spark, data_dir, "warehouse_stations"), "station_id"
    )
    ShardedTable(spark, path, STATIONS_SCHEMA).write(target)
    return merge_stations(
        get_current_stations(read_observations(spark, data_dir)), path
    )
