"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

This is a distributed version of the matrix from LES3 (Li, Yu and Koudas, 2021):

1. Deduplicate identical texts, and prune those with too many private shingles to have a match.
2. Partition the remaining texts into size-bounded groups of similar texts.
3. Store each group with the union of its shingles. These are the rows of the matrix.
4. Probe the columns for each text's rarest shingles to find candidate groups.
5. Use the text's overlap with a group's union as an upper bound on its overlap with each member,
   and run the exact comparison only if that bound reaches the threshold.
6. Apply a lower bound to large near-duplicate clusters that span many groups. Members close to the
   same centre are guaranteed to match, so their links are counted without generating pairs.

Grouping affects performance only, never the result. Shingles are compared by their 64-bit hashes.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import token_groups
from forecourt.llm.batches import materialize, flat_map, map_texts
from forecourt.llm.corpus import read_documents
from forecourt.llm.private_shingles import count_private_shingles
from forecourt.llm.shingles import shingle_sets
from forecourt.operators.graph import connected_components
from forecourt.operators.skew import Lookup
from forecourt.operators.windows import first_per_key
from forecourt.session import get_shuffle_partitions
from forecourt.workspace import spill

_SKETCH_SIZE = 8
# Minimum weight per member, in shingles, so that a group's weight also bounds its member count.
_MEMBER_SHINGLES = 512
_GROUPS_PER_TASK = 16


def _text_key() -> Column:
    return F.substring(
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16
    ).alias("key")


def _build_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, text hash `key`, `n_shingles` and bottom-k shingle `sketch`."""

    def profile_texts(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, width)
        sketches = [
            hashes[:_SKETCH_SIZE].view("int64") for hashes in shingles.by_text()
        ]
        fields = {
            "n_shingles": shingles.sizes,
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    profile = map_texts(
        "text", profile_texts, "struct<n_shingles: long, sketch: array<long>>"
    )
    profiles = docs.select("doc_id", _text_key(), profile.alias("set"))
    return profiles.select("doc_id", "key", "set.*")


def _candidate_texts(
    docs: DataFrame, profiles: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return one row per distinct text that may have a match, with `copies` and `first_id`.

    A text cannot match if over `100 - percent` per cent of its shingles occur in no other document.
    Twice that fraction of the hash range is scanned for private shingles, and a text is pruned
    only if the count found there exceeds the limit.
    """
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    counts = count_private_shingles(
        docs, width, min(1.0, (100 - percent) / 50), total_shingles
    )
    # Counts for a duplicated doc_id cannot be attributed to one row, so are unsafe for pruning.
    pruned_docs = (
        profiles.select("doc_id", "n_shingles")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.count("n_shingles").alias("n_rows"),
            F.max("n_shingles").alias("n_shingles"),
            F.sum("n_private").alias("n_private"),
        )
        .filter(f"n_rows = 1 AND 100 * n_private > {100 - percent} * n_shingles")
    )
    return (
        profiles.filter("n_shingles > 0")
        .join(pruned_docs, "doc_id", "left_anti")
        .groupBy("key", "n_shingles", "sketch")
        .agg(
            F.count("*").alias("copies"), F.min("doc_id").cast("long").alias("first_id")
        )
    )


def _assign_anchors(texts: DataFrame) -> DataFrame:
    """Assign each text an `anchor` shingle to use as its grouping key.

    The anchor is the shingle in the sketch with the median frequency across sketches. This avoids
    rare shingles from edits and common ones from boilerplate, so near duplicates tend to share it.
    """
    columns = ["key", "n_shingles", "copies", "first_id"]
    sketch_tokens = texts.select(*columns, F.explode("sketch").alias("token"))
    ranked = F.col("ranked")
    median_count = ranked[F.shiftright(F.size(ranked), 1)]["count"]
    anchor = F.filter(ranked, lambda entry: entry["count"] == median_count)[0]["token"]
    return spill(
        Lookup(sketch_tokens.groupBy("token").count(), ["token"])
        .attach(sketch_tokens)
        .groupBy(*columns)
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ranked"))
        .select(*columns, anchor.alias("anchor"))
    )


def _assign_groups(texts: DataFrame, group_size: int) -> DataFrame:
    """Assign each text a `group` by anchor, salting skewed anchors (flagged as `is_crowded`)."""
    weight = F.sum(F.greatest("n_shingles", F.lit(_MEMBER_SHINGLES)))
    n_buckets = F.ceil(weight / (group_size * _MEMBER_SHINGLES)).alias("parts")
    skewed_anchors = texts.groupBy("anchor").agg(n_buckets).filter("parts > 1")
    group_id = F.xxhash64("anchor", F.pmod(F.xxhash64("key"), "parts"))
    return (
        Lookup(skewed_anchors, ["anchor"])
        .attach(texts, "left")
        .withColumns({"group": group_id, "is_crowded": F.col("parts").isNotNull()})
        .drop("anchor", "parts", "n_shingles")
    )


def _collect_members(texts: DataFrame) -> DataFrame:
    # Use collect_set so that each task deduplicates its rows before the shuffle.
    members = F.collect_set(F.struct("key", "copies", "first_id", "text"))
    return texts.groupBy("group", "centre").agg(F.sort_array(members).alias("members"))


def _regroup_by_centre(
    texts: DataFrame, width: int, percent: int, group_size: int
) -> DataFrame:
    """Reassign texts so that those close to the same `centre` get dedicated groups."""
    locate = partial(token_groups.locate_members, width=width, percent=percent)
    locations = materialize(
        flat_map(_collect_members(texts), locate, token_groups.LOCATION_SCHEMA)
    )
    group_lookup = Lookup(_assign_groups(locations, group_size), ["key"])
    return group_lookup.attach(texts.select("key", "copies", "first_id", "text"))


def _build_groups(
    docs: DataFrame, candidates: DataFrame, width: int, percent: int, group_size: int
) -> DataFrame:
    """Group the candidate texts and build one token-group matrix row per group."""
    group_lookup = Lookup(
        _assign_groups(_assign_anchors(candidates), group_size), ["key"]
    )
    texts = (
        group_lookup.attach(docs.select("doc_id", _text_key(), "text"))
        .filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .drop("doc_id")
        .withColumn("centre", F.lit(None).cast("long"))
    )
    if not group_lookup.table.filter("is_crowded").isEmpty():
        spilled = spill(texts)
        regrouped = _regroup_by_centre(
            spilled.filter("is_crowded"), width, percent, group_size
        )
        texts = spilled.filter("NOT is_crowded").unionByName(regrouped)
    build = partial(token_groups.build_group, width=width, percent=percent)
    return flat_map(_collect_members(texts), build, token_groups.GROUP_SCHEMA)


def _build_probes(groups: DataFrame, percent: int) -> DataFrame:
    """Build each group's probes from its members' rarest tokens that also occur in other groups.

    Tokens that occur in the same set of groups share a `pattern` and need only one lookup.
    """
    matrix = groups.select("group", F.explode("tokens").alias("token"))
    token_stats = matrix.groupBy("token").agg(
        F.count("*").alias("n_groups"), F.bit_xor("group").alias("pattern")
    )
    shared_tokens = (
        Lookup(token_stats.filter("n_groups > 1"), ["token"])
        .attach(matrix)
        .groupBy("group")
        .agg(F.collect_list(F.struct("token", "pattern", "n_groups")).alias("shared"))
    )
    candidate_groups = (
        groups.join(shared_tokens, "group")
        .filter(100 * F.size("shared") >= percent * F.array_min("sizes"))
        .select("group", "centre", "sizes", "tokens", "bits", "shared")
    )
    find_patterns = partial(token_groups.find_probe_patterns, percent=percent)
    return materialize(
        flat_map(candidate_groups, find_patterns, token_groups.PROBE_SCHEMA)
    )


def _candidate_pairs(probes: DataFrame) -> DataFrame:
    """Return group pairs `a` < `b` that share a probe pattern but not a centre.

    Groups with a pattern's most frequent centre appear on only one side of the join, so they are
    never paired with each other.
    """
    top_centres = (
        probes.dropna(subset="centre")
        .groupBy("pattern", "centre")
        .count()
        .groupBy("pattern")
        .agg(F.max(F.struct("count", "centre"))["centre"].alias("centre"))
    )
    n_partitions = F.lit(get_shuffle_partitions(probes.sparkSession))
    n_salts = F.least(F.ceil(F.col("n_groups") / _GROUPS_PER_TASK), n_partitions)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    payload = F.struct("group", F.coalesce("centre", "group").alias("clique"))
    others = probes.join(top_centres, ["pattern", "centre"], "left_anti")
    left = others.select("pattern", F.pmod("group", n_salts), payload).toDF(
        "pattern", "salt", "a"
    )
    right = probes.select("pattern", all_salts, payload).toDF("pattern", "salt", "b")
    return (
        left.join(right, ["pattern", "salt"])
        .filter("a.clique <> b.clique")
        .select(F.least("a.group", "b.group"), F.greatest("a.group", "b.group"))
        .toDF("a", "b")
        .distinct()
    )


def _cross_centre_links(groups: DataFrame, percent: int) -> DataFrame:
    """Find links between groups with no shared centre by comparing candidate pairs exactly."""
    pairs = _candidate_pairs(_build_probes(groups, percent))
    content = F.struct("keys", "roots", "copies", "sizes", "tokens", "bits")
    for side in "ab":
        side_df = groups.select(
            F.col("group").alias(side), content.alias("content")
        ).hint("merge")
        pairs = pairs.join(side_df, side).drop(side).withColumnRenamed("content", side)
    compare = partial(token_groups.compare_groups, percent=percent)
    return flat_map(pairs, compare, token_groups.LINK_SCHEMA)


def _same_centre_links(groups: DataFrame) -> DataFrame:
    """Count links between groups that share a centre, whose rows form a clique."""
    row_count = F.aggregate(
        "copies", F.lit(0).cast("long"), lambda acc, copies: acc + copies
    )
    centred = groups.dropna(subset="centre").select(
        "centre", "keys", F.col("roots")[0].alias("a"), row_count.alias("own_rows")
    )
    totals = centred.groupBy("centre").agg(
        F.sum("own_rows").alias("rows"), F.min("a").alias("b")
    )
    return (
        Lookup(totals, ["centre"])
        .attach(centred)
        .select(F.explode("keys"), F.col("rows") - F.col("own_rows"), "a", "b")
        .toDF("key", "n_links", "a", "b")
    )


def _linked_texts(
    docs: DataFrame, profiles: DataFrame, width: int, percent: int, group_size: int
) -> Lookup:
    """Build a lookup from each linked text's `key` to `n_links`, `component` and `component_id`."""
    if not 1 <= percent <= 100 or min(width, group_size) < 1:
        raise ValueError(
            "Need a percent from 1 to 100, and a positive width and group size."
        )
    candidates = materialize(_candidate_texts(docs, profiles, width, percent))
    groups = materialize(_build_groups(docs, candidates, width, percent, group_size))
    edges = materialize(
        _cross_centre_links(groups, percent).union(_same_centre_links(groups))
    )

    members = groups.select(
        F.inline(F.arrays_zip("keys", "roots", "first_ids", "n_links"))
    )
    link_counts = (
        members.toDF("key", "node", "first_id", "inside")
        .join(
            edges.groupBy("key").agg(F.sum("n_links").alias("outside")), "key", "left"
        )
        .withColumn("n_links", F.col("inside") + F.coalesce("outside", F.lit(0)))
        .filter("n_links > 0")
    )
    linked = spill(
        link_counts.join(
            connected_components(edges.select("a", "b")), "node", "left"
        ).select(
            "key",
            "first_id",
            "n_links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return Lookup(
        Lookup(component_ids, ["component"]).attach(linked).drop("first_id"), ["key"]
    )


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75, group_size: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Two rows are linked if their sets of `width`-word shingles, with A-Z lower-cased, have a Jaccard
    similarity of at least `percent`. `component_id` is the smallest id in the connected component.
    Exact duplicates, and near duplicates within half the allowed distance of a shared centre, are
    processed in linear time. Less similar texts are compared group by group across the cluster.

    A text with fewer than `width` words is a single shingle. Null texts and texts with no words
    never match. Duplicate rows count as separate documents and link to each other. `component_id`
    is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    profiles = materialize(_build_profiles(docs, width))
    return (
        _linked_texts(docs, profiles, width, percent, group_size)
        .attach(profiles, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, group_size: int = 512
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` component, preserving all input columns.

    The row with the smallest id is kept. Ties are broken by hash.
    """
    lookup = _linked_texts(
        docs, materialize(_build_profiles(docs, width)), width, percent, group_size
    )
    joined = lookup.attach(
        docs.select("doc_id", _text_key(), F.struct("*").alias("row")), "left"
    )
    min_id_rows = joined.filter("component IS NOT NULL AND doc_id <=> component_id")
    tiebreaker = F.xxhash64(F.col("row").cast("string"))
    deduplicated = first_per_key(min_id_rows, ["component"], ["key", tiebreaker])
    return (
        joined.filter("component IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and number of matching documents."""
    return jaccard_join(read_documents(spark, data_dir))
