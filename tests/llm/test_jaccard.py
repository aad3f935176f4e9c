import random
from collections import Counter

import pytest

from forecourt.llm import token_groups
from forecourt.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.llm.brute_force import reference_components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    random_text,
    sql_row_counts,
)


def reference_similarity_join(rows, **kwargs):
    results = Counter()
    for (doc_id, _), shingles, neighbors, component in zip(
        rows, *reference_components(rows, **kwargs)
    ):
        doc_ids = {rows[member][0] for member in component} - {None}
        results[doc_id, len(shingles), min(doc_ids, default=None), len(neighbors)] += 1
    return results


def make_edge_case_rows():
    rng = random.Random(9)
    chain_words = random_text(1, 400).split()
    shared_header = random_text(2, 40)
    chain_texts = [
        " ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)
    ]
    near_duplicates = []
    for _ in range(70):
        words = random_text(3, 90).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(90)] = rng.choice(
                ["the", "of", random_text(rng.random(), 1)]
            )
        near_duplicates.append(" ".join(words))
    boilerplate = [f"{shared_header} {random_text(100 + n, n)}" for n in range(1, 30)]
    # 6 of 8 shingles is exactly the threshold, and 8 of 11 is just below it.
    boundary_texts = [
        random_text(4, 12),
        random_text(4, 10),
        random_text(5, 15),
        random_text(5, 12),
    ]
    short_texts = [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a b c d e",
        "a b c d e",
        "a\0",
        "a",
    ]
    texts = [
        *chain_texts,
        *near_duplicates,
        *boilerplate,
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (None, random_text(6)),
        (None, random_text(6)),
        (None, random_text(7)),
        (900, random_text(7) + " more"),
    ]
    id_edge_cases += [
        (901, random_text(8)),
        (901, random_text(9, 500)),
        (902, random_text(8) + " more"),
    ]
    return [
        *enumerate(texts, -3),
        *id_edge_cases,
        (903, random_text(10)),
        (903, random_text(10)),
    ]


def test_edge_cases_match_reference(spark):
    rows = make_edge_case_rows()
    assert collect_row_counts(
        jaccard_join(documents(spark, rows))
    ) == reference_similarity_join(rows)


def test_small_groups_and_large_scale_plans_match_reference(spark, large_scale_plans):
    rows = make_edge_case_rows()
    assert collect_row_counts(
        jaccard_join(documents(spark, rows), group_size=3)
    ) == reference_similarity_join(rows)


def test_custom_shingle_width_and_threshold_on_small_vocabulary(spark):
    rng = random.Random(10)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(1, 9))))
        for doc_id in range(150)
    ]
    result_df = jaccard_join(documents(spark, rows), width=2, percent=60, group_size=4)
    assert collect_row_counts(result_df) == reference_similarity_join(
        rows, width=2, percent=60
    )


def make_near_duplicates(seed, num_docs, max_edits, words=200):
    """Yield near-duplicates of one text, each with up to `max_edits` words replaced."""
    rng = random.Random(num_docs)
    for _ in range(num_docs):
        tokens = random_text(seed, words).split()
        for _ in range(rng.randint(1, max_edits)):
            tokens[rng.randrange(words)] = rng.choice(["the", "of", "and"])
        yield " ".join(tokens)


def test_dense_cluster_is_counted_without_pairwise_group_comparison(spark, monkeypatch):
    def fail_if_called(row, percent):
        raise AssertionError("Two groups were opened.")

    monkeypatch.setattr(token_groups, "compare_groups", fail_if_called)
    texts = [f"{random_text(11, 200)} {n % 300}" for n in range(400)]
    result_df = jaccard_join(documents(spark, enumerate(texts)), group_size=32)
    assert collect_row_counts(result_df) == Counter(
        (doc_id, 197, 0, 399) for doc_id in range(400)
    )


def test_sparse_and_overlapping_clusters_match_reference(spark):
    # The second cluster's base text is a prefix of the first's, so only some cross-cluster pairs match.
    rows = list(
        enumerate(
            [
                *make_near_duplicates(12, 150, 6),
                *make_near_duplicates(12, 120, 3, words=170),
                *make_near_duplicates(13, 60, 1),
            ]
        )
    )
    assert collect_row_counts(
        jaccard_join(documents(spark, rows), group_size=8)
    ) == reference_similarity_join(rows)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in set(reference_components(rows)[2])
    ]
    row_counts = collect_row_counts(deduplicated_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and row_counts <= collect_row_counts(docs_df)
    )
    assert Counter(row[0] for row in row_counts.elements()) == Counter(expected_ids)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, random_text(1))]], ids=["empty", "no links"]
)
def test_input_without_similar_pairs_matches_reference(spark, rows):
    assert collect_row_counts(
        jaccard_join(documents(spark, rows))
    ) == reference_similarity_join(rows)


def test_query_matches_sql(spark, data_dir):
    assert collect_row_counts(near_duplicate_groups(spark, data_dir)) == sql_row_counts(
        data_dir, "near_duplicate_groups"
    )
