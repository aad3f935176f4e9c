"""Entity resolution: find tax IDs that belong to the same station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import extract_digits, empty_to_null, strip_accents
from forecourt.operators.columns import filter_not_null
from forecourt.operators.graph import connected_components
from forecourt.operators.similarity import find_edit_distance_pairs
from forecourt.operators.skew import Lookup
from forecourt.sources.tables import read_table
from forecourt.workspace import checkpoint


def find_similar_names(df: DataFrame, max_edits: int = 3) -> DataFrame:
    """Find ID pairs in the same postal code whose normalized names are within `max_edits` edits."""
    columns = ("station_id", "station_name", "postal_code")
    normalized_name = F.regexp_replace(
        F.upper(strip_accents("station_name")), "[^A-Z0-9]+", ""
    )
    normalized = (
        filter_not_null(df, *columns)
        .select(*columns)
        .distinct()
        .select(
            "station_id",
            normalized_name.alias("name"),
            extract_digits("postal_code").alias("postal_code"),
        )
    )
    # The checkpoint blocks predicate pushdown, which would run the Python UDF on every input row.
    candidates = checkpoint(normalized).filter("name <> '' AND postal_code <> ''")
    pairs = find_edit_distance_pairs(
        candidates, ["postal_code"], "station_id", "name", max_edits
    )
    return pairs.toDF("station_a", "station_b", "distance")


def identity_clusters(df: DataFrame) -> DataFrame:
    """Cluster IDs that are transitively connected by identical digits or a shared address.

    IDs that share a match key are linked to the smallest of them rather than pairwise, so the
    number of edges stays linear even for a hot key.
    """
    columns = ("station_id", "postal_code", "street", "street_number")
    station_addresses = checkpoint(
        filter_not_null(df, "station_id").select(*columns).distinct()
    )
    address_key = F.concat(
        empty_to_null(extract_digits("postal_code")),
        F.lit("|"),
        empty_to_null(F.regexp_replace(extract_digits("street_number"), "^0+", "")),
        F.lit("|"),
        empty_to_null(F.upper(F.trim("street"))),
    )
    match_key = F.explode(
        F.array(empty_to_null(extract_digits("station_id")), address_key)
    ).alias("clue")
    match_keys = filter_not_null(
        station_addresses.select(F.col("station_id").alias("a"), match_key), "clue"
    )
    id_bounds = match_keys.groupBy("clue").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = Lookup(id_bounds.filter("b < last").drop("last"), ["clue"]).attach(
        match_keys
    )

    members = checkpoint(
        connected_components(edges).withColumnRenamed("node", "station_id")
    )
    clusters = members.groupBy("component").agg(
        F.min("station_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        station_addresses.select("station_id")
        .distinct()
        .join(Lookup(clusters, ["component"]).attach(members), "station_id", "left")
        .select(
            "station_id",
            F.coalesce("cluster_id", "station_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def similar_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with similar names in the same postal code: likely duplicates or successors."""
    return find_similar_names(read_table(spark, data_dir, "survey_rows"))


def station_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each station's IDs across formatting variants, ownership changes and relocations."""
    return identity_clusters(read_table(spark, data_dir, "survey_rows"))
