"""Text fingerprints based on content-defined chunking, robust to insertions and deletions.

A chunk ends where the gear hash of the last 16 bytes is below a threshold, so an edit only shifts
nearby boundaries. Chunking is normalised as in FastCDC (Xia et al., 2016): the threshold is
stricter before the target chunk size and looser after it, which reduces chunk size variance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forecourt.llm.batches import map_texts, utf8_bytes
from forecourt.llm.shingles import fixed_random

_GEAR = fixed_random(256).astype(np.uint16)
# Each chunk is packed into a non-negative long: a 47-bit digest followed by a 16-bit length.
_LENGTH_MASK = 0xFFFF
_DIGEST_MASK = 0x7FFF_FFFF_FFFF_0000


@dataclass(frozen=True)
class Chunker:
    """A chunker with min, target and max sizes in bytes. A text's last chunk may be smaller."""

    least: int = 16
    normal: int = 48
    greatest: int = 256

    def __post_init__(self):
        if not 16 <= self.least <= self.normal <= self.greatest <= 16_384:
            raise ValueError("Need 16 <= least <= normal <= greatest <= 16384.")

    def chunks(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the ordered list of chunks for each text in a block."""
        data, offsets = utf8_bytes(texts)
        hashes = _GEAR.take(data)
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        # The minimum chunk size covers the hash window, so no boundary depends on a previous text.
        threshold = 65_536 // self.normal
        strict = (hashes < threshold // 2).tobytes()
        loose = (hashes < threshold * 2).tobytes()
        raw = data.tobytes()
        for start, end in pairwise(offsets.tolist()):
            chunks = []
            while start < end:
                boundary = (
                    strict.find(1, start + self.least - 1, start + self.normal) + 1
                    or loose.find(1, start + self.normal, start + self.greatest) + 1
                    or start + self.greatest
                )
                chunks.append(raw[start : min(boundary, end)])
                start = boundary
            yield chunks


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Return the distinct chunk hashes of the full text as an ascending array of longs.

    The result depends only on the text, so identical texts have identical fingerprints and no
    shuffle is needed. Null or empty text yields an empty array, and long text yields about one
    chunk per 50 bytes. As a column expression, it needs no special handling for duplicate rows or
    empty DataFrames.
    """

    def hash_chunks(texts: pa.Array) -> pa.Array:
        fingerprints = [
            sorted(
                {
                    xxh3_64_intdigest(chunk) & _DIGEST_MASK | len(chunk)
                    for chunk in chunks
                }
            )
            for chunks in chunker.chunks(texts)
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    return map_texts(text, hash_chunks, "array<long>")


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction of bytes in `query` whose chunks also occur in `reference`.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against a non-empty one.
    """

    def count_bytes(chunks: Column) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
        )

    ratio = F.try_divide(
        count_bytes(F.array_intersect(query, reference)), count_bytes(query)
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def as_hex(chunks: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return F.concat_ws(
        "", F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0"))
    )
