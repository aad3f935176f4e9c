"""Count private shingles (those unique to one document) without a Spark row per shingle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.batches import BLOCK_BYTES, text_blocks
from forecourt.llm.shingles import shingle_sets

_SHARD_SHINGLES = 2_000_000
_MIN_SHARDS = 512
# Sentinel id for shingles in multiple documents. A document with this id gets no private shingles.
_SHARED = np.iinfo(np.int64).min


def _find_unique_owners(
    hashes: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash with its document id if it occurs once, or `_SHARED` otherwise."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    starts = np.flatnonzero(is_first[:-1])
    return hashes[starts], np.where(
        is_first[starts + 1], owner_ids[order[starts]], _SHARED
    )


def count_private_shingles(
    docs: DataFrame, width: int, fraction: float, total_shingles: int
) -> DataFrame:
    """Return partial `n_private` counts that sum to a lower bound on private shingles per `doc_id`.

    Only shingles in the lowest `fraction` of the hash range are compared. Each block of texts is
    deduplicated map-side, so a frequent shingle is shuffled once per block, and then emits one
    packed row per shard. Each shard holds about two million shingles and compares them by 32-bit
    hash; a collision can only make a private shingle appear shared.
    """
    num_shards = max(_MIN_SHARDS, int(fraction * total_shingles) // _SHARD_SHINGLES)
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].cast(pa.int64()).fill_null(_SHARED).to_numpy()
            for start, texts in text_blocks(batch["text"], 2 * BLOCK_BYTES):
                shingles = shingle_sets(texts, width)
                owner_ids = np.repeat(
                    doc_ids[start : start + len(texts)], shingles.sizes
                )
                in_sample = shingles.values <= max_hash
                yield _pack_shards(
                    *_find_unique_owners(
                        shingles.values[in_sample], owner_ids[in_sample]
                    ),
                    num_shards,
                )

    def count_private_in_shard(shard: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(shard["tokens"].to_pylist()), np.uint32)
        owner_ids = np.frombuffer(b"".join(shard["owners"].to_pylist()), np.int64)
        _, owner_ids = _find_unique_owners(hashes, owner_ids)
        doc_ids, counts = np.unique(owner_ids[owner_ids != _SHARED], return_counts=True)
        return pa.table({"doc_id": doc_ids, "n_private": counts})

    shard_schema = "shard long, tokens binary, owners binary"
    sharded = docs.select("doc_id", "text").mapInArrow(shard_shingles, shard_schema)
    return sharded.groupBy("shard").applyInArrow(
        count_private_in_shard, "doc_id long, n_private long"
    )


def _pack_shards(
    hashes: np.ndarray, owner_ids: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack entries into one row per shard, sorted by document id for better compression."""
    shard_ids = (hashes >> 32).astype(np.int64) % num_shards
    order = np.lexsort((owner_ids, shard_ids))
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    bounds = np.append(starts, len(order))

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(unique_shards), buffers)

    columns = {
        "shard": unique_shards,
        "tokens": pack_column(hashes.astype(np.uint32)),
        "owners": pack_column(owner_ids),
    }
    return pa.record_batch(columns)
