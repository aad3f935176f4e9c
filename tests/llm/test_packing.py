import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from forecourt.llm.packing import optimal_buckets, pack_batches, training_batches
from forecourt.llm.token_counts import token_counts
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, collect_row_counts


def total_padding(histogram, boundaries):
    return sum(
        n * (min(b for b in boundaries if b >= length) - length)
        for length, n in histogram.items()
    )


def make_token_counts_df(spark, rows):
    conflicting_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name != "n_tokens"
    }
    return spark.createDataFrame(rows, "doc_id long, n_tokens long").withColumns(
        conflicting_columns
    )


def assert_packed(packed_rows, input_rows, max_length, batch_tokens):
    expected_spans = Counter(
        (doc_id, start, min(max_length, max(n_tokens or 0, 0) - start))
        for doc_id, n_tokens in input_rows
        for start in range(0, max(n_tokens or 0, 1), max_length)
    )
    assert Counter(row[:3] for row in packed_rows) == expected_spans
    batches = defaultdict(list)
    for row in packed_rows:
        assert (row.batch_id is None) == (row.n_tokens == 0)
        if row.n_tokens:
            batches[row.batch_id].append(row)
    boundaries = {row.bucket_length for row in packed_rows} - {None}
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_buckets = []
    for batch_rows in batches.values():
        (bucket_length,) = {row.bucket_length for row in batch_rows}
        assert all(
            bucket_length == min(b for b in boundaries if b >= row.n_tokens)
            for row in batch_rows
        )
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * bucket_length <= batch_tokens
        partial_batch_buckets += [bucket_length] * (
            (len(batch_rows) + 1) * bucket_length <= batch_tokens
        )
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_optimal_buckets_minimize_padding():
    rng = random.Random(11)
    for _ in range(300):
        lengths = rng.sample(range(1, 40), rng.randint(1, 10))
        histogram = {length: rng.choice([1, 1, 2, 50]) for length in lengths}
        max_buckets = rng.randint(1, 5)
        shorter_lengths = sorted(lengths)[:-1]
        candidates = (
            [*boundaries, max(lengths)]
            for boundaries in combinations(
                shorter_lengths, min(max_buckets - 1, len(shorter_lengths))
            )
        )
        actual = optimal_buckets(histogram, max_buckets)
        assert len(actual) <= max_buckets
        assert total_padding(histogram, actual) == min(
            total_padding(histogram, boundaries) for boundaries in candidates
        )


def test_packs_all_tokens_regardless_of_partitioning(spark):
    rng = random.Random(12)
    rows = [(n, rng.choice([7, 7, rng.randint(1, 300)])) for n in range(900)]
    rows += [
        (None, 5),
        (None, None),
        (1000, 0),
        (1001, -2),
        (1002, 64),
        (1003, 50_000),
        *rows[:9],
    ]
    settings = {"max_length": 64, "buckets": 4, "batch_tokens": 500}
    packed_df = pack_batches(make_token_counts_df(spark, rows), **settings)
    assert_packed(packed_df.collect(), rows, 64, 500)
    assert collect_row_counts(packed_df) == collect_row_counts(
        pack_batches(make_token_counts_df(spark, rows[::-1]).repartition(5), **settings)
    )


@pytest.mark.parametrize("rows", [[], [(1, 0)]], ids=["empty", "no tokens"])
def test_handles_input_without_tokens(spark, rows):
    assert_packed(
        pack_batches(make_token_counts_df(spark, rows)).collect(), rows, 2048, 65_536
    )


def test_rejects_batch_tokens_below_max_length(spark):
    with pytest.raises(ValueError, match="batch_tokens"):
        pack_batches(make_token_counts_df(spark, []), max_length=10, batch_tokens=9)


def test_query_packs_every_document_with_low_padding_overhead(spark, data_dir):
    doc_lengths = token_counts(spark, data_dir).select("doc_id", "n_tokens").collect()
    packed_rows = training_batches(spark, data_dir).collect()
    assert_packed(packed_rows, doc_lengths, 2048, 65_536)
    assert sum(row.bucket_length for row in packed_rows) < 1.1 * sum(
        row.n_tokens for row in packed_rows
    )
