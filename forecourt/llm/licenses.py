"""Detect license notices anywhere in a text, including rewrapped or slightly reworded ones.

Words are case-insensitive runs of ASCII letters and digits, and a shingle is two words. Texts are
split into overlapping windows of shingles, and templates into windows with a stride of 1. A
template becomes a candidate when one of its windows shares a MinHash band with a text window.
Candidates are verified by exact containment: the fraction of their shingles in one short passage.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.batches import (
    BLOCK_BYTES,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    run_sums,
)
from forecourt.llm.corpus import read_documents
from forecourt.llm.license_templates import USAGES, Template, standard_templates
from forecourt.llm.shingles import (
    LETTERS_AND_DIGITS,
    Hashes,
    fixed_random,
    shingle_hashes,
)

_SHINGLE_WORDS = 2
_WINDOW, _STRIDE = 4, 2
_ROWS_PER_BAND = 2
_FILTER_BITS = 22
# Maximum length of a matching passage, as a multiple of the template length.
_SLACK = 1.25
_WORD = re.compile("[A-Za-z0-9]+")

_MATCH_FIELDS = {
    "license": pa.string(),
    "usage": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "containment": pa.float64(),
}
_MATCHES = "array<struct<license: string, usage: string, start: int, end: int, containment: double>>"


def bands_needed(
    num_shingles: int, min_matches: int, collision_probability: float
) -> int:
    """Return the band count needed to retrieve a template given `min_matches` in-order shingles.

    Missing shingles split the template into runs, at least one of which has the average length or
    more. Windows overlap, so one contains that run, or `_WINDOW - _STRIDE + 1` of its shingles.
    This gives a lower bound on its Jaccard similarity J to a template window, and each band
    collides with probability J ** rows.
    """
    run_length = math.ceil(min_matches / (num_shingles - min_matches + 1))
    overlap = min(run_length, _WINDOW - _STRIDE + 1)
    jaccard = overlap / (_WINDOW + min(_WINDOW, num_shingles) - overlap)
    return math.ceil(math.log(1 - collision_probability, 1 - jaccard**_ROWS_PER_BAND))


class _Windows(NamedTuple):
    """Text index, start position and hashes of each shingle window (one hash row per slot)."""

    texts: np.ndarray
    places: np.ndarray
    hashes: np.ndarray


def _build_windows(shingles: Hashes, stride: int) -> _Windows:
    """Build sliding windows over each text, padding the final window with its last shingle."""
    counts = np.maximum(-((_WINDOW - shingles.sizes) // stride) + 1, 1) * (
        shingles.sizes > 0
    )
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = shingles.bounds[text_ids] + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    indices = np.minimum(
        starts + np.arange(_WINDOW)[:, None], shingles.bounds[text_ids + 1] - 1
    )
    return _Windows(text_ids, starts, shingles.values[indices].astype(np.uint32))


def _band_keys(hashes: np.ndarray, bands: int) -> Iterator[np.ndarray]:
    """Yield the window keys for each LSH band. Multiplying by an odd number permutes the hashes."""
    multipliers = fixed_random(bands * _ROWS_PER_BAND).astype(np.uint32) | 1
    for band in multipliers.reshape(bands, _ROWS_PER_BAND):
        key = np.zeros(hashes.shape[1], np.uint32)
        for multiplier in band:
            key = (key + (hashes * multiplier).min(axis=0)) * np.uint32(0x9E3779B1)
        yield key


class _Passage(NamedTuple):
    """A verified template match from shingle `first` to `last`. Better matches sort higher."""

    evidence: int
    containment: float
    template: int
    first: int
    last: int


class LicenseScanner:
    """A template index that is serialized to tasks. Its size depends only on the templates.

    A passage matches if it contains at least `min_containment` of a template's distinct shingles.
    The band count is chosen so every template is retrieved with at least `collision_probability`.
    """

    def __init__(
        self,
        templates: Sequence[Template] | None = None,
        min_containment: float = 0.8,
        collision_probability: float = 0.999,
    ):
        if not (0 < min_containment <= 1 and 0 < collision_probability < 1):
            raise ValueError(
                "Containment must be in (0, 1] and the probability in (0, 1)."
            )
        self.templates = list(standard_templates() if templates is None else templates)
        shingles = _hash_shingles(
            pa.array([template.text for template in self.templates], pa.string())
        )
        if not self.templates or not shingles.sizes.all():
            raise ValueError("There must be templates, and each must have a word.")
        self.sets = [np.unique(hashes) for hashes in shingles.by_text()]
        self.needed = [
            math.ceil(round(min_containment * len(hashes), 9)) for hashes in self.sets
        ]
        self.spans = np.ceil(_SLACK * shingles.sizes).astype(np.int64)
        self.bands = max(
            bands_needed(len(hashes), min_matches, collision_probability)
            for hashes, min_matches in zip(self.sets, self.needed)
        )
        windows = _build_windows(shingles, stride=1)
        keys = np.concatenate(list(_band_keys(windows.hashes, self.bands)))
        entries = np.unique(
            np.stack([keys, np.tile(windows.texts, self.bands)]), axis=1
        )
        self.keys = entries[0].astype(np.uint32)
        self.owners = entries[1]

    def __call__(self, texts: pa.Array) -> pa.Array:
        shingles = _hash_shingles(texts)
        windows = _build_windows(shingles, _STRIDE)
        template_ids, hits = self._retrieve(windows)
        passages_by_text: dict[int, list[_Passage]] = {}
        for template_id in np.unique(template_ids).tolist():
            template_hits = hits[template_ids == template_id]
            for text_id, passage in self._verify(
                template_id, template_hits, windows, shingles
            ):
                passages_by_text.setdefault(text_id, []).append(passage)
        matches = [[] for _ in range(len(texts))]
        for text_id, passages in passages_by_text.items():
            matches[text_id] = self._matches(texts[text_id].as_py(), passages)
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _retrieve(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (template, window) pairs that share a band, in ascending order."""
        shift = 32 - _FILTER_BITS
        num_windows = len(windows.places)
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self.keys >> shift] = True
        pairs = []
        for keys in _band_keys(windows.hashes, self.bands):
            hits = np.flatnonzero(prefix_filter.take(keys >> shift))
            starts = np.searchsorted(self.keys, keys[hits])
            counts = np.searchsorted(self.keys, keys[hits], "right") - starts
            pairs.append(
                self.owners[concat_ranges(starts, counts)] * num_windows
                + np.repeat(hits, counts)
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(num_windows, 1))

    def _verify(
        self, template_id: int, hits: np.ndarray, windows: _Windows, shingles: Hashes
    ) -> Iterator[tuple[int, _Passage]]:
        """Yield the passages around candidate windows that meet the containment threshold."""
        template_hashes = self.sets[template_id]
        min_matches = self.needed[template_id]
        span = self.spans[template_id]
        text_ids = windows.texts[hits]
        positions = windows.places[hits]
        starts = np.maximum(positions - span, shingles.bounds[text_ids])
        ends = np.minimum(positions + _WINDOW + span, shingles.bounds[text_ids + 1])
        is_disjoint = starts[1:] >= ends[:-1]
        is_first = np.append(True, is_disjoint)
        is_last = np.append(is_disjoint, True)
        text_ids, starts, sizes = (
            text_ids[is_first],
            starts[is_first],
            ends[is_last] - starts[is_first],
        )

        positions = concat_ranges(starts, sizes)
        bounds = sizes_to_offsets(sizes)
        hashes = shingles.values[positions]
        in_template = (
            template_hashes.take(np.searchsorted(template_hashes, hashes), mode="clip")
            == hashes
        )
        for region in np.flatnonzero(run_sums(in_template, bounds) >= min_matches):
            region_slice = slice(bounds[region], bounds[region + 1])
            matched = hashes[region_slice][in_template[region_slice]].tolist()
            offsets = (
                positions[region_slice][in_template[region_slice]]
                - shingles.bounds[text_ids[region]]
            )
            for first, end in enumerate(
                np.searchsorted(offsets, offsets + span).tolist()
            ):
                first_seen = dict(
                    zip(reversed(matched[first:end]), range(end - 1, first - 1, -1))
                )
                if len(first_seen) >= min_matches:
                    score = 2 * len(first_seen) - len(template_hashes)
                    containment = len(first_seen) / len(template_hashes)
                    last = offsets[max(first_seen.values())]
                    yield int(text_ids[region]), _Passage(
                        score, containment, template_id, offsets[first], last
                    )

    def _matches(self, text: str, passages: list[_Passage]) -> list[tuple]:
        """Resolve overlapping passages, ranking them by matched minus missing shingles."""
        word_spans = [word.span() for word in _WORD.finditer(text)]
        covered = np.zeros(len(word_spans), bool)
        matches = []
        for _, containment, template_id, first, last in sorted(passages, reverse=True):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                end = word_spans[min(last + _SHINGLE_WORDS, len(word_spans)) - 1][1]
                matches.append(
                    (
                        *self.templates[template_id][:2],
                        word_spans[first][0],
                        end,
                        containment,
                    )
                )
        return sorted(matches, key=lambda match: match[2])


def _hash_shingles(texts: pa.Array) -> Hashes:
    return shingle_hashes(texts, _SHINGLE_WORDS, LETTERS_AND_DIGITS)


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `license_matches`: each notice's `license`, `usage`, `start`, `end` and `containment`.

    Offsets are zero-based code points, and `end` is exclusive. Null or empty text has no matches.
    Each row is scanned in full and independently, without a shuffle, so duplicates are preserved.
    Ties go to the later template. An existing `license_matches` column is replaced, and empty
    input returns no rows.
    """
    matches = map_texts(
        text_col, scanner or LicenseScanner(), _MATCHES, BLOCK_BYTES // 2
    )
    return docs.withColumn("license_matches", matches)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, most restrictive usage and match locations."""
    matches = F.col("license_matches")
    usages = F.filter(
        F.lit(list(USAGES)), lambda usage: F.array_contains(matches["usage"], usage)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        F.try_element_at(usages, F.lit(-1)).alias("usage"),
        matches,
    )
