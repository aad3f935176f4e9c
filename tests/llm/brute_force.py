"""Brute-force reference implementations of the operators, shared by several tests."""

from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.token_counts import DEFAULT_TOKENIZER
from tests.llm.samples import ascii_lower, split_words


def reference_token_counts(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or tokenizer_file(DEFAULT_TOKENIZER))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def reference_line_dedup(rows, min_docs=5):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        line: max(doc_ids - {None})
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(doc_ids) >= min_docs
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def reference_components(rows, width=5, percent=75):
    """Return each row's shingles, neighbors and connected component.

    Checks the Jaccard similarity of every pair of rows that share a shingle.
    """
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    adjacency = [set() for _ in rows]
    for i, j in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            adjacency[i].add(j)
            adjacency[j].add(i)
    components = [frozenset([row_index]) for row_index in range(len(rows))]
    for row_index, neighbors in enumerate(adjacency):
        merged = components[row_index].union(
            *(components[neighbor] for neighbor in neighbors)
        )
        for member in merged:
            components[member] = merged
    return shingle_sets, adjacency, components
