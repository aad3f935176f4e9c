"""Deduplicate boilerplate: keep long lines shared by many documents in only one of them.

Implemented entirely with the DataFrame API. Use `dedup_batch` to process a crawl incrementally, or
`dedup_lines` to deduplicate a complete corpus using corpus-wide document frequencies.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.corpus import read_documents
from forecourt.llm.line_index import HASH_COLUMNS, LineIndex
from forecourt.operators.skew import Lookup, null_safe_join
from forecourt.workspace import make_scratch_path, spill

_WHITE_SPACE = " \t\n\v\f\r"


def _lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    # `lower` is much faster but also lowercases non-ASCII letters, so use it only on ASCII text.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def line_hashes(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return the hash and position of each normalized line with at least `min_chars` code points.

    Normalization trims surrounding whitespace and lowercases A-Z. `text_hash` distinguishes
    different texts with the same `doc_id`.
    """
    lines = F.posexplode(_lines("text")).alias("place", "line")
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .select("doc_id", "text_hash", lines)
        .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", _ascii_lower(F.col("line")))
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in HASH_COLUMNS})
        .drop("line")
    )


def drop_common_lines(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """Remove each common line from every document except its `owner` in the index.

    `lines` is the output of `line_hashes` for `docs`. Returns each input row as a `row` struct,
    along with `kept_text`, `n_lines` and `n_dropped`.
    """
    join_keys = ["doc_id", "text_hash"]
    dropped_positions = (
        Lookup(index.common_lines(), HASH_COLUMNS)
        .attach(lines)
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy(*join_keys)
        .agg(F.collect_set("place").alias("dropped"))
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    text_lines = F.col("split")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(text_lines) - 1), "dropped"
    )
    kept_text = F.array_join(
        F.transform(kept_positions, lambda pos: text_lines[pos]), "\n"
    )
    return (
        null_safe_join(keyed_docs, dropped_positions, join_keys, "left")
        .withColumn("split", _lines("row.text"))
        .select(
            "row",
            F.coalesce(kept_text, "row.text", F.lit("")).alias("kept_text"),
            F.size(text_lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )
    )


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = 40
) -> DataFrame:
    """Add a batch to a persistent index and deduplicate its lines against the updated index.

    Earlier batches are not reprocessed, so they keep lines that only became common later.
    """
    lines = spill(line_hashes(docs, min_chars))
    index.add(lines, batch_id)
    return drop_common_lines(docs, lines, index)


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Keep lines shared by at least `min_docs` documents only in the one with the largest `doc_id`.

    The corpus is loaded into a new index in `batches` id ranges, highest first, so a line is never
    stored again once it is common. Returns the output of `drop_common_lines`, which does not
    depend on the number of batches.

    Each input row produces one output row, and input column names cannot collide with output
    columns. Null text counts as one empty line. Rows with the same id count as one document and
    all keep the lines it owns; null ids sort lowest. Empty input returns no rows.
    """
    spark = docs.sparkSession
    lines = spill(line_hashes(docs, min_chars))
    index = LineIndex(spark, make_scratch_path(spark, "line-index"), min_docs)
    for batch_id, predicate in enumerate(_id_ranges(lines, batches)):
        index.add(lines.filter(predicate), batch_id)
    return drop_common_lines(docs, lines, index)


def _id_ranges(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split all rows into at most `num_ranges` id ranges, highest first."""
    doc_id = F.col("doc_id")
    quantiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    bounds = sorted(
        set(lines.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or [0])
    )
    upper_ranges = [
        (doc_id > low) & (doc_id <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [*reversed(upper_ranges), (doc_id <= bounds[0]) | doc_id.isNull()]


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the remaining text's SHA-256."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
