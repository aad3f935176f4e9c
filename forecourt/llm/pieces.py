"""SentencePiece encoding and decoding, using one Viterbi pass over an Aho-Corasick automaton.

The automaton scans a text once and follows its output links to find every piece ending at each
position. Each match relaxes that position's best score. In a unigram model, a piece's score is its
log probability. BPE scores are merge priorities and cannot be summed, so a transition scores 0 if
BPE would keep the piece next to the previous one, and is invalid otherwise. The BPE encoding is the
only path with no invalid transition. Both model types thus produce the same ids as SentencePiece.
"""

import sys
from array import array
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forecourt.llm.batches import (
    BLOCK_BYTES,
    sizes_to_offsets,
    code_points,
    map_texts,
    concat_ranges,
    split_at,
)
from forecourt.llm.corpus import read_documents, tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX, _TRIM_SPACES = 3, 3, 3, 4
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5

_PAIR_SLOTS = 1 << 20
_MEMO_BYTES = 96 << 20
_DECODE_ROWS = 256
# Python decodes an invalid byte as a surrogate; SentencePiece decodes it as U+FFFD.
_BAD_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs."""
    offset, fields = 0, []

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.append((field_number, read_varint()))
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields.append((field_number, message[offset : offset + size]))
            offset += size
    return fields


def _pair_slots(codepoints: np.ndarray) -> np.ndarray:
    return (codepoints[:-1] * np.uint32(40_503) + codepoints[1:]) & (_PAIR_SLOTS - 1)


def _load_model_tables(path: str) -> dict:
    """Load the model's lookup tables for use in tasks. Their size is bounded by the vocabulary."""
    proto = Path(path).read_bytes()
    fields = _parse_protobuf_fields(proto)
    trainer, normalizer = (
        dict(_parse_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    piece_types = {
        dict(_parse_protobuf_fields(piece)).get(_PIECE_TYPE)
        for n, piece in fields
        if n == _PIECE
    }
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or piece_types & {_USER_DEFINED, _UNUSED}:
        raise ValueError(f"{path} is not a unigram or BPE model of ordinary pieces.")

    processor = SentencePieceProcessor(model_proto=proto)
    automaton = ahocorasick.Automaton()
    scores = {}
    byte_ids = {}
    surfaces = []
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[ord(surfaces[-1])] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            scores[piece] = processor.get_score(piece_id)
            automaton.add_word(piece, (piece, piece_id))
    automaton.make_automaton()

    is_piece = np.zeros(sys.maxunicode + 1, bool)
    is_pair = np.zeros(_PAIR_SLOTS, bool)
    is_piece[[ord(piece) for piece in scores if len(piece) == 1]] = True
    codepoints, bounds = code_points(pa.array(list(scores)))
    is_pair[np.delete(_pair_slots(codepoints), bounds[1:-1] - 1)] = True
    if not is_piece[codepoints].all():
        raise ValueError(
            f"{path} has pieces with characters that are no pieces themselves."
        )
    return {
        "library": processor,
        "is_bpe": model_type == _BPE,
        "has_prefix": normalizer.get(_DUMMY_PREFIX, 1)
        or normalizer.get(_TRIM_SPACES, 1),
        "automaton": automaton,
        "scores": scores,
        "byte_ids": byte_ids,
        "surfaces": pa.array(surfaces, pa.binary()),
        "is_piece": is_piece,
        "is_pair": is_pair,
    }


class _MergeOrder:
    """Check whether BPE keeps adjacent pieces separate by replaying their merge histories."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.histories: dict[str, list[tuple[str, str, float]]] = {}

    def history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge score) before each merge within `piece`."""
        if piece not in self.histories:
            symbols, steps = list(piece), []
            while not steps or steps[-1][2] > -inf:
                merge_scores = [
                    self.scores.get(a + b, -inf) for a, b in pairwise(symbols)
                ] or [-inf]
                pos = merge_scores.index(max(merge_scores))
                steps.append((symbols[0], symbols[-1], merge_scores[pos]))
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
            self.histories[piece] = steps
        return self.histories[piece]

    def allows(self, left: str, right: str) -> bool:
        """Check if `left + right` encodes as those two pieces. `left` is empty at start of text."""
        right_steps = self.history(right)
        if right_steps[-1][0] != right or not left:
            return right_steps[-1][0] == right
        left_steps, i, j = self.history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self.scores.get(tail + head, -inf)
            # Ties go to the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                j += 1
            elif left_score > -inf:
                i += 1
            else:
                return True


class PieceCodec:
    """A SentencePiece codec that broadcasts its model once. Each task's copy has its own caches."""

    def __init__(self, spark: SparkSession, path: str):
        self.shared = spark.sparkContext.broadcast(_load_model_tables(path))
        self.merge_order: _MergeOrder | None = None
        self._forget()

    def _forget(self) -> None:
        self.segments: dict[str, bytes] = {}
        self.allowed: dict[tuple[str, str], bool] = {}
        self.memo_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of texts as lists of piece ids.

        Two adjacent characters that no piece spans form a boundary in every segmentation, so texts
        are split there and each distinct segment is encoded only once.
        """
        model = self.shared.value
        self.merge_order = self.merge_order or _MergeOrder(model["scores"])
        if self.memo_bytes + 100 * len(self.allowed) > _MEMO_BYTES:
            self._forget()
        texts = pa.array(
            map(model["library"].normalize, texts.to_pylist()), pa.string()
        )
        codepoints, bounds = code_points(texts)
        in_vocab = model["is_piece"].take(codepoints)
        is_start = np.zeros(len(codepoints) + 1, bool)
        is_boundary = ~model["is_pair"].take(_pair_slots(codepoints))
        is_start[1:-1] = (in_vocab[:-1] != in_vocab[1:]) | (in_vocab[1:] & is_boundary)
        is_start[bounds] = True
        starts = np.flatnonzero(is_start[:-1])

        segments = split_at(texts, starts).dictionary_encode()
        get_cached = self.segments.get
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = [
            get_cached(segment) or self._learn(segment) for segment in unique_segments
        ]
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        segment_indices = segments.indices.to_numpy()
        positions = concat_ranges(
            sizes_to_offsets(sizes)[segment_indices], sizes[segment_indices]
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)[positions]
        offsets = sizes_to_offsets(sizes[segment_indices])[
            np.searchsorted(starts, bounds)
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _learn(self, segment: str) -> bytes:
        model = self.shared.value
        if segment[0] in model["scores"]:
            ids = self._best_path(segment)
        elif model["byte_ids"]:
            ids = [model["byte_ids"][byte] for byte in segment.encode()]
        else:
            ids = [model["library"].unk_id()]
        self.memo_bytes += 150 + len(segment) + 4 * len(ids)
        return self.segments.setdefault(segment, array("i", ids).tobytes())

    def _best_path(self, segment: str) -> list[int]:
        model = self.shared.value
        is_bpe = model["is_bpe"]
        scores = model["scores"]
        allowed = self.allowed
        best_scores = [0.0] + [-inf] * len(segment)
        backpointers = [("", 0)] * len(best_scores)
        for last_index, match in model["automaton"].iter(segment):
            piece, end = match[0], last_index + 1
            start = end - len(piece)
            score = best_scores[start] if is_bpe else best_scores[start] + scores[piece]
            if score <= best_scores[end]:
                continue
            if is_bpe:
                pair = backpointers[start][0], piece
                if pair not in allowed:
                    allowed[pair] = self.merge_order.allows(*pair)
                if not allowed[pair]:
                    continue
            best_scores[end], backpointers[end] = score, match

        ids, end = [], len(segment)
        while end:
            piece, piece_id = backpointers[end]
            ids.append(piece_id)
            end -= len(piece)
        return ids[::-1]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids into texts."""
        model = self.shared.value
        ids = id_lists.flatten()
        is_valid = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(model["surfaces"]))
        )
        ids = pc.if_else(is_valid.fill_null(False), ids, model["library"].unk_id())
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        surfaces = pa.ListArray.from_arrays(offsets, model["surfaces"].take(ids))
        prefix = _SPACE_MARK if model["has_prefix"] else ""
        texts = [
            _decode_utf8(raw).removeprefix(prefix).replace(_SPACE_MARK, " ")
            for raw in pc.binary_join(surfaces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_BAD_BYTES)


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, text_col: str = "text"
) -> DataFrame:
    """Add an `encoding` struct with the full text's `piece_ids` and a `round_trips` flag.

    A text fails to round-trip if normalization changes it, or if it contains an unknown character
    or the model's space marker. Null text is treated as empty and has no ids. Rows are encoded
    independently, without a shuffle, so duplicates are preserved. An existing `encoding` column is
    replaced. Unigram ties go to the path with the longer last piece. Empty input returns no rows.
    """

    def encode_block(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        fields = {"piece_ids": ids, "round_trips": pc.equal(codec.decode(ids), texts)}
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = "struct<piece_ids: array<int>, round_trips: boolean>"
    return docs.withColumn(
        "encoding", map_texts(text_col, encode_block, result_type, 2 * BLOCK_BYTES)
    )


def decode_pieces(
    df: DataFrame, codec: PieceCodec, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a `text` column, replacing any existing one.

    Null lists and control pieces decode to empty strings. Null and out-of-vocabulary ids decode to
    the unknown piece, and each invalid UTF-8 byte to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), _DECODE_ROWS)
        return pa.concat_arrays(
            [codec.decode(id_lists.slice(start, _DECODE_ROWS)) for start in starts]
        )

    return df.withColumn("text", decode_udf(ids_col))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec(spark, tokenizer_file(DEFAULT_MODEL))
    return encode_pieces(read_documents(spark, data_dir), codec).select(
        "doc_id",
        F.size("encoding.piece_ids").cast("long").alias("n_pieces"),
        "encoding.*",
    )
