"""Pack documents into length-bucketed training batches that minimize padding."""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.batches import materialize
from forecourt.llm.corpus import read_documents, tokenizer_file
from forecourt.llm.token_counts import DEFAULT_TOKENIZER, Vocabulary, count_tokens
from forecourt.operators.windows import add_running_total

_SECTION_ROWS = 1_000_000
_MIN_SECTION_BITS = 8


def optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` bucket lengths that minimize total padding, in ascending order.

    `cost[j]` is the minimum padded size of the `j` shortest lengths using the buckets so far. The
    last bucket's optimal start is non-decreasing in `j`, so each bucket takes O(n log n).
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], np.int64
    )
    cost = np.append(0, lengths) * cum_counts
    starts = [np.zeros(len(cum_counts), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, cost, start = cost, np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, first, last = stack.pop()
            end = (low + high) // 2
            candidates = slice(first, min(last, end - 1) + 1)
            totals = (
                prev_cost[candidates]
                + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
            )
            best_start = first + int(totals.argmin())
            cost[end], start[end] = totals[best_start - first], best_start
            halves = (low, end - 1, first, best_start), (
                end + 1,
                high,
                best_start,
                last,
            )
            stack += [half for half in halves if half[0] <= half[1]]
        starts.append(start)

    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(int(lengths[end - 1]))
        end = starts.pop()[end]
    return bucket_lengths[::-1]


def _split_into_sequences(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    """Split each document into sequences of `max_length` tokens plus any remainder."""
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(max_length))
    length = F.least(F.col("size") - F.col("token_start"), F.lit(max_length))
    return (
        doc_sizes.filter("size > 0")
        .withColumn("token_start", F.explode(starts))
        .select("doc_id", "token_start", length.alias("n_tokens"))
    )


def pack_batches(
    docs: DataFrame,
    length_col: str = "n_tokens",
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all document tokens to batches of at most `batch_tokens` tokens.

    Each output row is a sequence: `n_tokens` tokens of `doc_id` starting at `token_start`, padded
    to `bucket_length`, in row `slot` of `batch_id`. Long documents are split into multiple
    sequences. Only the last batch in each bucket can be partial. Sequences are randomly ordered
    using `seed`, which also breaks ties, and ranked within hash ranges so that no single task has
    to process an entire bucket.

    A document with a null or non-positive length produces one row with 0 tokens and no batch.
    Duplicate rows and null ids are packed normally. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "Need 1 <= max_length <= batch_tokens, and at least one bucket."
        )
    doc_sizes = materialize(
        docs.select(
            "doc_id", F.coalesce(length_col, F.lit(0)).cast("long").alias("size")
        )
    )
    sequences = _split_into_sequences(doc_sizes, max_length)
    # Safe to collect: at most `max_length` rows, regardless of corpus size.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_lengths = optimal_buckets(histogram, buckets)
    sequence_counts = [
        sum(count for size, count in histogram.items() if low < size <= high)
        for low, high in zip([0, *bucket_lengths], bucket_lengths)
    ]
    rows_per_batch = [batch_tokens // length for length in bucket_lengths]
    batch_counts = [
        -(-count // rows) for count, rows in zip(sequence_counts, rows_per_batch)
    ]

    def get_bucket_value(values: list[int]):
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    shorter_buckets = F.filter(
        F.lit(bucket_lengths).cast("array<long>"),
        lambda length: length < F.col("n_tokens"),
    )
    bucketed = sequences.withColumns(
        {
            "bucket": F.size(shorter_buckets),
            "draw": F.xxhash64(F.lit(seed), *sequences.columns),
        }
    )
    prefix_bits = max(
        _MIN_SECTION_BITS,
        (max(sequence_counts, default=0) // _SECTION_ROWS).bit_length(),
    )
    ranked = add_running_total(
        bucketed,
        ["bucket"],
        ["draw", *sequences.columns],
        F.lit(1),
        F.shiftright("draw", 64 - prefix_bits),
    ).withColumn("batch_rows", get_bucket_value(rows_per_batch))
    first_batch_id = get_bucket_value([0, *accumulate(batch_counts)])
    assignments = ranked.select(
        *sequences.columns,
        get_bucket_value(bucket_lengths).alias("bucket_length"),
        (first_batch_id + F.expr("total_before div batch_rows")).alias("batch_id"),
        (F.col("total_before") % F.col("batch_rows")).alias("slot"),
    )
    zero = F.lit(0).cast("long")
    empty_docs = (
        doc_sizes.filter("size <= 0")
        .select("doc_id", zero, zero)
        .toDF(*sequences.columns)
    )
    return assignments.unionByName(empty_docs, allowMissingColumns=True)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each document's tokens and pack them with the defaults of `pack_batches`."""
    return pack_batches(count_tokens(docs.select("doc_id", "text"), vocabulary))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch id, slot and padded length of every sequence in the corpus."""
    vocabulary = Vocabulary.load(tokenizer_file(DEFAULT_TOKENIZER))
    return pack_documents(read_documents(spark, data_dir), vocabulary)
