"""Exact token counts for byte-level BPE, skipping merges for known single-token words.

BPE never merges across pre-tokens, so a text's count is the sum over its pre-tokens. Before the
job, each vocabulary string is encoded on its own to find those that yield a single token. During
the job, these pre-tokens are counted by lookup. The remaining pre-tokens in each batch are
deduplicated and merged in a vectorised loop, one merge per pre-token per iteration.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

from forecourt.llm.batches import (
    sizes_to_offsets,
    code_points,
    map_texts,
    run_sums,
    split_at,
    utf8_bytes,
)
from forecourt.llm.corpus import read_documents, tokenizer_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Suffixes that the byte-level pre-tokenizer keeps together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The byte-level alphabet maps these unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_ALPHABET = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_NO_MERGE = 1 << 30
# Vectorised merging is quadratic in a pre-token's byte length, so longer ones use `tokenizers`.
_SHORT_BYTES = 256


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. `whole` holds the strings verified to encode as one token.

    `pairs` packs each merge's two ids into one integer and `merged` holds its result, by rank.
    """

    definition: str
    whole: pa.Array
    special: tuple[str, ...]
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a `tokenizers` JSON file and precompute its single-token strings.

        Raises `ValueError` unless the tokenizer is plain byte-level BPE.
        """
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        model = Tokenizer.from_str(definition).model
        ids = spec["model"]["vocab"]
        strings = set(map(decoders.ByteLevel().decode, zip(ids)))
        special = (token["content"] for token in spec["added_tokens"])
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        merged = np.array([ids[left + right] for left, right in merges], np.int32)
        keep_mask = ~pairs.duplicated(keep="last")
        return cls(
            definition,
            pa.array(
                sorted(
                    string for string in strings if _merged_length(model, string) == 1
                )
            ),
            tuple(sorted(special, key=len, reverse=True)),
            np.array(
                [ids[chr(_BYTE_ALPHABET.get(byte, byte))] for byte in range(256)],
                np.int32,
            ),
            pairs[keep_mask],
            merged[keep_mask],
        )


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    boundary_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or spec["normalizer"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in boundary_flags
        )
    )


def _merged_length(model, pre_token: str) -> int:
    return len(
        model.tokenize(pre_token.encode().decode("latin-1").translate(_BYTE_ALPHABET))
    )


def _batch_merged_lengths(pre_tokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Count the tokens in each pre-token by repeatedly merging its leftmost lowest-rank pair."""
    data, bounds = utf8_bytes(pre_tokens)
    symbols, lengths = vocabulary.byte_ids.take(data), np.diff(bounds)

    def get_ranks(positions: np.ndarray, step: int) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols[positions + step]
        pair_ranks = vocabulary.pairs.get_indexer(pairs)
        return np.where(pair_ranks < 0, _NO_MERGE, pair_ranks)

    ranks = np.empty(len(symbols), np.int64)
    ranks[:-1] = get_ranks(np.arange(len(symbols) - 1), 1)
    ranks[bounds[1:] - 1] = _NO_MERGE
    active = np.arange(len(lengths))
    while len(active):
        bounds = sizes_to_offsets(lengths[active])
        best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
        can_merge = best >> 32 < _NO_MERGE
        pos = best[can_merge] & 0xFFFF_FFFF
        keep_mask = np.repeat(can_merge, lengths[active])
        symbols[pos], ranks[pos], keep_mask[pos + 1] = (
            vocabulary.merged[ranks[pos]],
            _NO_MERGE,
            False,
        )
        left = pos[pos > bounds[:-1][can_merge]] - 1
        right = pos[pos + 2 < bounds[1:][can_merge]]
        ranks[left], ranks[right] = get_ranks(left, 1), get_ranks(right, 2)
        keep_indices = np.flatnonzero(keep_mask)
        active = active[can_merge]
        symbols, ranks = symbols[keep_indices], ranks[keep_indices]
        lengths[active] -= 1
    return lengths


class _TokenCounter:
    """Counts tokens in batches of texts. Each task has its own instance."""

    def __init__(self, shared: Broadcast):
        self.shared = shared
        self.kinds = np.zeros(0, np.uint8)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The broadcast vocabulary."""
        return Vocabulary(**self.shared.value)

    @cached_property
    def model(self):
        """The `tokenizers` BPE model, loaded lazily because it is large."""
        return Tokenizer.from_str(self.vocabulary.definition).model

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self.vocabulary.special:
            return pa.array(self._ordinary_counts(texts))
        parts = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, self.vocabulary.special))
        )
        counts_with_separator = self._ordinary_counts(parts.flatten()) + 1
        return pa.array(run_sums(counts_with_separator, parts.offsets.to_numpy()) - 1)

    def _ordinary_counts(self, texts: pa.Array) -> np.ndarray:
        codes, bounds = code_points(texts)
        starts = _pre_token_starts(codes, self._kinds_of(codes), bounds)
        pre_tokens = split_at(texts, starts).dictionary_encode()
        lengths = self._lengths(pre_tokens.dictionary)
        return run_sums(
            lengths[pre_tokens.indices.to_numpy()], np.searchsorted(starts, bounds)
        )

    def _lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        is_single_token = pc.is_in(pre_tokens, self.vocabulary.whole).to_numpy(
            zero_copy_only=False
        )
        is_long = pc.binary_length(pre_tokens).to_numpy() > _SHORT_BYTES
        lengths = np.ones(len(pre_tokens), np.int64)
        batch_mask = ~is_single_token & ~is_long
        lengths[batch_mask] = _batch_merged_lengths(
            pre_tokens.filter(batch_mask), self.vocabulary
        )
        for index in np.flatnonzero(~is_single_token & is_long):
            lengths[index] = _merged_length(self.model, pre_tokens[index].as_py())
        return lengths

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Classify code points by probing `tokenizers`, since Unicode versions disagree on some."""
        n_missing = int(codes.max(initial=0)) + 1 - len(self.kinds)
        self.kinds = np.pad(self.kinds, (0, max(n_missing, 0)))
        classes = self.kinds.take(codes)
        if classes.all():
            return classes
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code in np.unique(codes[classes == _UNSEEN]).tolist():
            matches = (
                kind
                for kind, text in samples.items()
                if len(split(text + chr(code))) == 1
            )
            self.kinds[code] = next(matches, _SPACE)
        return self.kinds.take(codes)


def _pre_token_starts(
    codes: np.ndarray, classes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Find pre-token starts: character class changes, adjusted for spaces and contractions."""
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[bounds] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    is_space = classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (codes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_start[:-1])


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full text, without a shuffle.

    No BOS or EOS token is added, and a special token within a text counts as 1. Null or empty text
    counts as 0. All rows are preserved, including duplicates, and an existing `n_tokens` column is
    replaced. Empty input returns no rows.
    """
    counter = _TokenCounter(docs.sparkSession.sparkContext.broadcast(vars(vocabulary)))
    return docs.withColumn("n_tokens", map_texts(text_col, counter, "long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    vocabulary = Vocabulary.load(tokenizer_file(DEFAULT_TOKENIZER))
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
