"""Price leadership: PageRank on the leader-follower graph of price increases.

A station that raises its price follows every other station in its district that did so the week
before. The edge count is quadratic in district size, so the edges are never materialized. Instead,
an intermediate node per district and week, called a *wave*, connects followers to leaders: it sums
its followers' score contributions, and each of its leaders receives that total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.competition import DISTRICT_KEYS, district_changes
from forecourt.observations import read_observations
from forecourt.operators.skew import Lookup
from forecourt.schema import GASOLINE
from forecourt.session import get_shuffle_partitions
from forecourt.workspace import checkpoint

_WAVE_KEYS = (*DISTRICT_KEYS, "week_start")


def _assign_node_ids(changes: DataFrame) -> Lookup:
    """Assign each station a `node` ID so that stations in the same district have adjacent IDs."""
    station_districts = changes.groupBy("station_id").agg(
        F.min(F.struct(*DISTRICT_KEYS)).alias("home")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return Lookup(
        station_districts.orderBy("home", "station_id").select("station_id", node_id),
        ["station_id"],
    )


def _wave_members(price_increases: DataFrame) -> DataFrame:
    """Return `leads` and `follows` flags per `wave` and `node`, with the wave's `leaders` count."""
    is_leader = F.col("leads")
    roles = checkpoint(
        price_increases.withColumn("leads", F.explode(F.lit([True, False])))
        .withColumn(
            "week_start", F.date_sub("week_start", F.when(is_leader, 0).otherwise(7))
        )
        .groupBy(*_WAVE_KEYS, "node")
        .agg(
            F.bool_or(is_leader).alias("leads"), F.bool_or(~is_leader).alias("follows")
        )
    )
    waves = (
        roles.groupBy(*_WAVE_KEYS)
        .agg(
            F.count_if(is_leader).alias("leaders"),
            F.bool_or("follows").alias("is_followed"),
        )
        .filter("leaders > 0 AND is_followed")
        .select(*_WAVE_KEYS, "leaders", F.monotonically_increasing_id().alias("wave"))
    )
    return checkpoint(Lookup(waves, _WAVE_KEYS).attach(roles).drop(*_WAVE_KEYS))


def follower_masks(members: DataFrame) -> DataFrame:
    """Join each leader `node` to its wave's follower bitmap, stored as a 64-bit `mask` per `word`.

    Large waves are salted by word index, with roughly one salt bucket per 64 leaders.
    """
    num_partitions = get_shuffle_partitions(members.sparkSession)
    members = members.withColumn(
        "ways", F.least(F.ceil(F.col("leaders") / 64), F.lit(8 * num_partitions))
    )
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("ways") - 1)).alias(
        "salt"
    )
    leaders = members.filter("leads").select("wave", "node", salts)
    masks = (
        members.filter("follows")
        .withColumn("word", F.shiftright("node", 6))
        .groupBy("wave", "word", F.pmod("word", "ways").alias("salt"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(node & 63 AS INT)))").alias("mask"))
    )
    # Set the partition count explicitly, because AQE only sees this join's small inputs.
    left, right = (
        df.repartition(num_partitions, "wave", "salt") for df in (leaders, masks)
    )
    return left.join(right, ["wave", "salt"])


def _count_followers(members: DataFrame) -> DataFrame:
    """Count each node's distinct `followers` from the bitwise OR of its waves' masks."""
    node_bit = F.expr("shiftleft(1L, CAST(node & 63 AS INT))")
    self_mask = F.when(F.col("word") == F.shiftright("node", 6), node_bit).otherwise(0)
    mask_without_self = F.col("mask").bitwiseAND(F.bitwise_not(self_mask))
    return (
        follower_masks(members)
        .groupBy("node", "word")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("node")
        .agg(F.sum(F.bit_count(mask_without_self)).alias("followers"))
    )


def _page_rank(
    nodes: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank `score`."""
    num_nodes = max(nodes.count(), 1)
    # Exclude self-loops: a node that both leads and follows a wave must not contribute to itself.
    degrees = (
        members.filter("follows")
        .groupBy("node")
        .agg(F.sum("leaders").alias("offered"), F.count_if("leads").alias("own_waves"))
        .select(
            "node",
            (F.col("offered") - F.col("own_waves")).alias("out_weight"),
            "own_waves",
        )
        .filter("out_weight > 0")
    )
    # Dangling nodes redistribute their score through a synthetic wave that all nodes lead.
    dangling_wave = nodes.withColumn("wave", F.lit(-1))
    contributors = (
        members.filter("follows")
        .join(degrees, "node", "left_semi")
        .select("node", "wave")
    )
    followers = checkpoint(
        contributors.union(dangling_wave.join(degrees, "node", "left_anti"))
    )
    leaders = members.filter("leads").select("node", "wave").union(dangling_wave)

    node_weights = nodes.join(degrees, "node", "left").fillna(
        {"out_weight": num_nodes, "own_waves": 0}
    )
    state = Lookup(node_weights.withColumn("score", F.lit(1 / num_nodes)), ["node"])
    wave_lookup = None
    contribution = F.col("score") / F.col("out_weight")
    for _ in range(iterations):
        wave_totals = (
            state.attach(followers)
            .groupBy("wave")
            .agg(F.sum(contribution).alias("received"))
        )
        wave_lookup = (
            wave_lookup.with_values(wave_totals)
            if wave_lookup
            else Lookup(wave_totals, ["wave"])
        )
        scores = (
            state.table.withColumn("received", -contribution * F.col("own_waves"))
            .unionByName(wave_lookup.attach(leaders), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("out_weight").alias("out_weight"),
                F.max("own_waves").alias("own_waves"),
                (damping * F.sum("received") + (1 - damping) / num_nodes).alias(
                    "score"
                ),
            )
        )
        state = state.with_values(checkpoint(scores))
    return state.table.select("node", "score")


def rank_leaders(
    observations: DataFrame,
    product: str = GASOLINE,
    iterations: int = 15,
    damping: float = 0.85,
) -> DataFrame:
    """Return each station's number of distinct `followers` and its leadership `score`."""
    changes = checkpoint(district_changes(observations, product))
    stations = _assign_node_ids(changes)
    members = _wave_members(stations.attach(changes.filter(F.col("change") > 0)))
    return (
        stations.table.join(_count_followers(members), "node", "left")
        .join(
            _page_rank(stations.table.select("node"), members, iterations, damping),
            "node",
        )
        .select(
            "station_id", F.coalesce("followers", F.lit(0)).alias("followers"), "score"
        )
    )


def price_leader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by how strongly their neighbours follow their gasoline price increases."""
    return rank_leaders(read_observations(spark, data_dir))
