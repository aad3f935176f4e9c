"""Sparse lookups avoid shuffling unaffected rows of a large table when only a few keys change."""

import pytest
from pyspark.sql import functions as F

from forecourt.operators import skew
from forecourt.operators.skew import SparseLookup, null_safe_join
from tests.support import assert_same_rows


@pytest.mark.parametrize(("words", "most_candidates"), [(2**20, 120), (2, 2_000)])
def test_sparse_lookup_matches_null_safe_join_for_any_filter_size(
    spark, large_tables, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(skew, "_MAX_FILTER_WORDS", words)
    df = spark.range(2_000).select("id", F.nullif("id", F.lit(7)).alias("key"))
    keys = (None, *range(0, 4_000, 20))
    lookup_df = spark.createDataFrame(
        [(key, "x") for key in keys], "key int, note string"
    )
    lookup = SparseLookup(lookup_df, ["key"])
    assert 101 <= lookup.candidates(df).count() <= most_candidates
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            lookup.attach(df, how), null_safe_join(df, lookup_df, ["key"], how)
        )
