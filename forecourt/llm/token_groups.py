"""Task-level operations for building and comparing groups of similar shingle sets.

A group is stored as the sorted union of its members' shingles (its tokens) and a token-by-member
bit matrix. Member and token counts are bounded, so per-group cost does not grow with the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from forecourt.llm.batches import run_sums
from forecourt.llm.shingles import shingle_sets

GROUP_SCHEMA = (
    "group long, centre long, keys array<binary>, roots array<binary>, first_ids array<long>, "
    "copies array<long>, sizes array<long>, n_links array<long>, tokens array<long>, bits binary"
)
LOCATION_SCHEMA = "key binary, n_shingles long, centre long, anchor long"
PROBE_SCHEMA = "group long, centre long, pattern long, n_groups long"
LINK_SCHEMA = "key binary, n_links long, a binary, b binary"

_STEP_TOKENS = 4096


class Group(NamedTuple):
    """The fields of a stored group needed for similarity comparisons."""

    sizes: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> Self:
        """Build a group from a stored row."""
        tokens = _field_to_numpy(row, "tokens")
        bits = np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(len(tokens), -1)
        return cls(_field_to_numpy(row, "sizes"), tokens, bits)

    def holders(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token-by-member matrix for the tokens at `indices`, unpacked in chunks."""
        for start in range(0, len(indices), _STEP_TOKENS):
            packed = self.bits[indices[start : start + _STEP_TOKENS]]
            yield np.unpackbits(packed, axis=1, count=len(self.sizes))


def _field_to_numpy(row: pa.StructScalar, name: str) -> np.ndarray:
    return row[name].values.to_numpy(zero_copy_only=False)


def _link_matrix(queries: Group, target: Group, percent: int) -> np.ndarray:
    """Return a boolean matrix of the query-target member pairs that meet the Jaccard threshold.

    A query's overlap with the target's union is an upper bound on its overlap with any member.
    Exact overlaps are computed only for queries whose upper bound can meet the threshold.
    """
    _, query_idx, target_idx = np.intersect1d(
        queries.tokens, target.tokens, True, return_indices=True
    )
    max_overlap = sum(
        chunk.sum(axis=0, dtype=np.int64) for chunk in queries.holders(query_idx)
    )
    candidates = np.flatnonzero(100 * max_overlap >= percent * queries.sizes)
    linked = np.zeros((len(queries.sizes), len(target.sizes)), bool)
    if len(candidates):
        overlap = sum(
            (
                left[:, candidates].T.astype(np.float32) @ right.astype(np.float32)
            ).astype(np.int64)
            for left, right in zip(
                queries.holders(query_idx), target.holders(target_idx)
            )
        )
        union_sizes = queries.sizes[candidates, None] + target.sizes - overlap
        linked[candidates] = 100 * overlap >= percent * union_sizes
    return linked


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's min index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def locate_members(row: pa.StructScalar, width: int, percent: int) -> Iterator[dict]:
    """Yield each member's `centre` (null if too far) and an `anchor` separating near from far.

    The centre is the set of shingles present in most members. It is identified by its hash, so
    groups from the same cluster agree on it without coordination. Jaccard distance is a metric, so
    any two sets within half the distance threshold of the same centre are linked.
    """
    members = row["members"].values
    sets = shingle_sets(members.field("text"), width)
    tokens, indices, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    in_centre = 2 * counts > len(members)
    overlap = run_sums(in_centre[indices], sets.bounds)
    is_close = 200 * overlap >= (100 + percent) * (
        sets.sizes + in_centre.sum() - overlap
    )
    centre_id = xxh3_64_intdigest(tokens[in_centre].tobytes()) >> 1
    for key, size, close in zip(members.field("key").to_pylist(), sets.sizes, is_close):
        centre, anchor = (centre_id, centre_id) if close else (None, ~centre_id)
        yield {"key": key, "n_shingles": size, "centre": centre, "anchor": anchor}


def build_group(row: pa.StructScalar, width: int, percent: int) -> Iterator[dict]:
    """Build a group's stored row, with each member's intra-group link count and component root."""
    members = row["members"].values
    sets = shingle_sets(members.field("text"), width)
    tokens, indices = np.unique(sets.values, return_inverse=True)
    bits = np.zeros((len(tokens), (len(members) + 7) // 8), np.uint8)
    for member, token_indices in enumerate(np.split(indices, sets.bounds[1:-1])):
        bits[token_indices, member // 8] |= 0x80 >> member % 8
    group = Group(sets.sizes, tokens, bits)
    linked = _link_matrix(group, group, percent)
    keys = members.field("key").to_pylist()
    copies = members.field("copies").to_numpy()
    yield {
        "group": row["group"].as_py(),
        "centre": row["centre"].as_py(),
        "keys": keys,
        "roots": [keys[root_idx] for root_idx in _component_roots(linked)],
        "first_ids": members.field("first_id").to_pylist(),
        "copies": copies,
        "sizes": sets.sizes,
        "n_links": linked @ copies - 1,
        "tokens": tokens.view(np.int64),
        "bits": bits.tobytes(),
    }


def find_probe_patterns(row: pa.StructScalar, percent: int) -> Iterator[dict]:
    """Yield the patterns of the `shared` tokens that fall in any member's rarest-first prefix.

    All groups sort tokens the same way: by group frequency, then by pattern. Under any fixed order,
    two linked sets share a token within the first `size - ceil(similarity * size) + 1` of each
    (prefix filtering). Boilerplate sorts last, so it generates no candidates.
    """
    group = Group.of(row)
    shared = row["shared"].values
    tokens, patterns, n_groups = (field.to_numpy() for field in shared.flatten())
    order = np.lexsort((tokens, patterns, n_groups))
    indices = np.searchsorted(
        group.tokens.view(np.uint64), tokens[order].view(np.uint64)
    )

    # Tokens unique to this group sort first, so shared tokens fill only the rest of each prefix.
    n_shared = sum(
        chunk.sum(axis=0, dtype=np.int64) for chunk in group.holders(indices)
    )
    prefix_remaining = n_shared + (-percent * group.sizes) // 100 + 1
    in_prefix = []
    for chunk in group.holders(indices):
        ranks = chunk.cumsum(axis=0, dtype=np.int32)
        in_prefix.append((chunk & (ranks <= prefix_remaining)).any(axis=1))
        prefix_remaining = prefix_remaining - ranks[-1]
    prefix_idx = order[np.concatenate(in_prefix)]
    group_fields = {name: row[name].as_py() for name in ("group", "centre")}
    for pattern, count in set(
        zip(patterns[prefix_idx].tolist(), n_groups[prefix_idx].tolist())
    ):
        yield {**group_fields, "pattern": pattern, "n_groups": count}


def compare_groups(row: pa.StructScalar, percent: int) -> Iterator[dict]:
    """Yield a link count and a root-to-root edge for each linked member of groups `a` and `b`.

    The edges give the same connected components as all linked pairs, without enumerating them.
    """
    a, b = row["a"], row["b"]
    linked = _link_matrix(Group.of(a), Group.of(b), percent)
    if not linked.any():
        return
    keys, roots, copies = (
        np.concatenate([_field_to_numpy(a, name), _field_to_numpy(b, name)])
        for name in ("keys", "roots", "copies")
    )
    adjacency = np.zeros((len(keys), len(keys)), bool)
    adjacency[: len(linked), len(linked) :] = linked
    adjacency |= adjacency.T
    for key, count, root, new_root in zip(
        keys, adjacency @ copies, roots, roots[_component_roots(adjacency)]
    ):
        if count:
            yield {"key": key, "n_links": count, "a": root, "b": new_root}
