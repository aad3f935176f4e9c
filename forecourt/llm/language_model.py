"""A naive Bayes language identification model over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import (
    sizes_to_offsets,
    map_texts,
    small_batches,
    text_blocks,
)

UNDETERMINED = "und"

_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS
# Fraction of a text's trigrams assumed to be noise, such as names, code and quotations.
_NOISE_WEIGHT = 0.1
_LETTERS = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def language_code(tag: Column | str) -> Column:
    """Extract the lower-case language code from a tag such as `pt-BR`, or null if it has none."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the trigram centred on each letter byte, and per-text offsets."""
    raw = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *raw, b""]).translate(_LETTERS), np.uint8)
    data_u32 = data.astype(np.uint32)
    centres = np.flatnonzero(data[1:-1] != ord(" "))
    codes = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:])[centres]
    slots = (codes * np.uint32(0x9E3779B1) >> (32 - _SLOT_BITS)).astype(np.intp)
    text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in raw], np.int64))
    return slots, np.searchsorted(centres, text_starts)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability ratios against random bytes, per language and trigram hash slot."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def scores(self, text: Column | str) -> Column:
        """Return each language's log-likelihood ratio against noise (0 if there are no letters)."""

        def score_texts(texts: pa.Array) -> pa.Array:
            slots, offsets = _trigrams(texts)
            non_empty = np.flatnonzero(np.diff(offsets))
            totals = np.zeros((len(texts), len(self.languages)))
            for language_index, weights in enumerate(self.log_odds):
                sums = np.add.reduceat(
                    weights.take(slots), offsets[non_empty], dtype=np.float64
                )
                # Each byte appears in three trigrams, so divide to avoid triple counting.
                totals[non_empty, language_index] = sums / 3
            return pa.array(list(totals), pa.list_(pa.float64()))

        return map_texts(text, score_texts, "array<double>")


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, texts in text_blocks(batch["text"]):
            slots, offsets = _trigrams(texts)
            labels = batch["language"].slice(start, len(texts)).dictionary_encode()
            label_indices = np.repeat(
                labels.indices.to_numpy().astype(np.intp), np.diff(offsets)
            )
            n_bins = len(labels.dictionary) * _SLOTS
            counts = np.bincount(label_indices << _SLOT_BITS | slots, minlength=n_bins)
            for language, row in zip(
                labels.dictionary.to_pylist(), counts.reshape(-1, _SLOTS)
            ):
                totals[language] = totals.get(language, 0) + row
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        columns = {
            "language": pa.repeat(language, len(seen)),
            "slot": seen,
            "count": counts[seen],
        }
        yield pa.record_batch(columns)


def train_language_model(examples: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Train a model on the `text` trigrams of rows with a language tag in `label_col`.

    Counts are pre-aggregated within each task. The model has 65,536 weights per language regardless
    of the training set size. Rows with no label or no letters are ignored.
    """
    labelled = examples.select(
        language_code(label_col).alias("language"), "text"
    ).dropna()
    partials = labelled.mapInArrow(
        _count_trigrams, "language string, slot long, count long"
    )
    with small_batches(examples.sparkSession):
        totals = (
            partials.groupBy("language", "slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    languages, language_indices = np.unique(
        totals["language"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), _SLOTS))
    counts[language_indices, totals["slot"].to_numpy()] = totals["count"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    log_odds = np.log((1 - _NOISE_WEIGHT) * probs * _SLOTS + _NOISE_WEIGHT)
    return LanguageModel(tuple(languages), log_odds.astype(np.float32))
