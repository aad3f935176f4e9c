import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm.fingerprints import Chunker, as_hex, containment, fingerprint
from forecourt.llm.shingles import fixed_random
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text

GEAR = [value & 0xFFFF for value in fixed_random(256).tolist()]


def reference_chunks(text, min_size=16, target_size=48, max_size=256):
    """Split text using normalized content-defined chunking, one byte at a time."""
    chunks, chunk, rolling_hash = [], bytearray(), 0
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + GEAR[byte]) & 0xFFFF
        threshold = (
            65_536 // target_size // 2
            if len(chunk) <= target_size
            else 65_536 // target_size * 2
        )
        if len(chunk) == max_size or (
            len(chunk) >= min_size and rolling_hash < threshold
        ):
            chunks.append(bytes(chunk))
            chunk, rolling_hash = bytearray(), 0
    return [*chunks, bytes(chunk)] if chunk else chunks


def compute_containment_scores(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    scores_df = pairs_df.select("n", containment(fingerprint("a"), fingerprint("b")))
    return [score for _, score in sorted(scores_df.collect())]


def test_chunks_match_the_sequential_algorithm():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(seed, 7 * seed) for seed in range(60)
    ]
    assert list(Chunker().chunks(pa.array(texts))) == [
        reference_chunks(text) for text in texts
    ]
    large_chunks = Chunker(64, 200, 300).chunks(pa.array(texts))
    assert list(large_chunks) == [
        reference_chunks(text, 64, 200, 300) for text in texts
    ]


def test_containment_weights_distinct_chunks_by_length_and_is_shift_resistant(spark):
    text = random_text(1, 1000)
    other_text = random_text(2, 1000)
    pairs = [
        (text, "x" + text),
        (text, f"{other_text} {text} {other_text}"),
        (text, text[:3000] + "é" + text[3000:]),
        (f"{text} {other_text}", text),
        (text, other_text),
    ]
    scores = compute_containment_scores(spark, pairs)
    chunk_sets = [[set(reference_chunks(text)) for text in pair] for pair in pairs]
    assert scores == [
        pytest.approx(sum(map(len, a & b)) / sum(map(len, a))) for a, b in chunk_sets
    ]
    assert min(scores[:3]) > 0.95 and 0.45 < scores[3] < 0.55 and scores[4] == 0


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_containment_scores(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_equal_texts_have_equal_fingerprints_across_partitions(spark):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed) for seed in range(20))]
    docs_df = documents(spark, [(None, text) for text in texts * 3])
    fingerprint_rows = docs_df.select(
        F.coalesce("text", F.lit("")), as_hex(fingerprint("text"))
    ).collect()
    assert len(fingerprint_rows) == 3 * len(texts)
    assert (
        len(set(fingerprint_rows))
        == len({digest for _, digest in fingerprint_rows})
        == len(texts) - 1
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []
