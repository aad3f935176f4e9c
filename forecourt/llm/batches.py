"""Run NumPy code inside tasks on small blocks of rows, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.workspace import spill

BLOCK_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to 4 MB, instead of Spark's default 64 MB.

    Each batch is copied several times off-heap, and that memory is rarely released.
    """
    original_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, 4 * BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, original_limit)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame that uses Python UDFs to the shared folder, in small batches."""
    with small_batches(df.sparkSession):
        return spill(df)


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield `(start_index, block)` for blocks of about `block_bytes`, without splitting any text.

    Nulls become empty strings. Invalid UTF-8, which Spark does not reject, is replaced with U+FFFD.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = sizes_to_offsets(sizes)[:-1] // block_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    for start, end in pairwise(boundaries):
        yield start, _sanitize_utf8(
            pa.concat_arrays([texts[start:end]]).fill_null("").cast(pa.string())
        )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            raw.decode(errors="replace") for raw in texts.cast(pa.binary()).to_pylist()
        )
    return texts


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of non-null texts in an Arrow UDF, producing one value per text."""

    @F.arrow_udf(result_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in text_blocks(texts, block_bytes)]
        )

    return map_blocks((F.col(text) if isinstance(text, str) else text).cast("string"))


def flat_map(
    df: DataFrame, func: Callable[[pa.StructScalar], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each large row, such as a file, to zero or more rows, in batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                for result in func(row):
                    buffer.append(result)
                    buffer_bytes += sum(map(_estimate_bytes, result.values()))
                    if buffer_bytes >= 4 * BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_rows, schema)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, bytes | str):
        return len(value)
    return 8 * len(value) if isinstance(value, list | np.ndarray) else 32


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated UTF-8 bytes and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated code points and text offsets, analogous to `utf8_bytes`."""
    utf32_bytes = str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_at(texts: pa.Array, starts: np.ndarray) -> pa.Array:
    """Split a block's concatenated text into strings starting at the given code point offsets."""
    data, _ = utf8_bytes(texts)
    lead_byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    offsets = np.append(lead_byte_offsets[starts], len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by `offsets`; an empty segment sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
