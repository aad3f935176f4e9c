import random
import re
from collections import Counter

import numpy as np

from forecourt.llm.corpus import read_documents, read_labels
from forecourt.llm.decision_lists import Condition, Rule, learn_rules
from forecourt.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
    quality_verdicts,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    get_physical_plan,
    random_text,
    read_table_rows,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "b ", "#\n", " \n", "a\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)
    ]
    repetitive_text = f"{random_text(1, 15)} {random_text(2, 70)} {random_text(1, 15)}"
    boundary_texts = [
        random_text(3, 19),
        random_text(3, 20),
        repetitive_text,
        repetitive_text.replace(random_text(2, 70), random_text(2, 69)),
    ]
    texts = [*boundary_texts, *EDGE_CASE_TEXTS, *random_texts, random_text(4, 40_000)]
    verdicts_df = evaluate_quality(documents(spark, enumerate(texts)), []).select(
        "doc_id", "verdict"
    )
    actual = [
        (*verdict.counts[:5], verdict.base_failed)
        for _, verdict in sorted(verdicts_df.collect())
    ]
    assert actual == [reference_statistics(text) for text in texts]
    assert [row[-1] for row in actual[:4]] == [True, False, False, True]


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(6)

    def generate_examples(count):
        x, y, z = rng.random((3, count))
        return {"x": x, "y": y, "z": z}, (x > 0.85) | ((y <= 0.3) & (z > 0.6))

    train_features, true_labels = generate_examples(6000)
    rules = learn_rules(train_features, true_labels ^ (rng.random(6000) < 0.03))
    test_features, expected = generate_examples(6000)
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == expected
    ).mean() > 0.98
    assert len(rules) <= 6


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(7)
    features = {"x": rng.random(500).round(1)}
    for labels in (rng.random(500) < 0.1, np.ones(500, bool), np.zeros(500, bool)):
        assert learn_rules(features, labels) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule(
            (
                Condition("symbols_per_word", True, 0.5),
                Condition("digit_share", False, 0.0),
            )
        ),
        Rule((Condition("symbols_per_word", True, 0.1),)),
    ]
    texts = [
        random_text(1).replace(" ", "# "),
        random_text(1).replace(" ", "#1 "),
        random_text(1),
    ]
    verdicts_df = evaluate_quality(documents(spark, enumerate(texts)), rules)
    assert collect_row_counts(
        verdicts_df.select("doc_id", "verdict.rule", "verdict.kept")
    ).keys() == {
        (0, "symbols_per_word > 0.5 AND digit_share <= 0", False),
        (1, "symbols_per_word > 0.1", False),
        (2, None, True),
    }


def test_rules_generalize_to_held_out_documents(spark, data_dir):
    docs_df = read_documents(spark, data_dir)
    labels_df = read_labels(spark, data_dir)
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = evaluate_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        held_out_df.filter("NOT verdict.base_failed").select("quality", "verdict.kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= max(5, 8 * confusion_matrix[0, True])


def test_handles_null_conflicting_and_missing_labels(spark):
    low_quality_rows = [(n, random_text(n).replace(" ", " | ")) for n in range(6)]
    docs_df = documents(
        spark,
        [*low_quality_rows, *((n, random_text(n)) for n in range(6, 12)), (None, None)],
    )
    label_rows = [
        *((n, 1) for n in range(12)),
        *((n, 0) for n in range(6)),
        (None, 0),
        (7, None),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    filtered_df = filter_by_quality(
        docs_df.union(docs_df), learn_quality_rules(docs_df, labels_df)
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.union(docs_df).filter("doc_id >= 6")
    )
    assert learn_quality_rules(docs_df, labels_df.limit(0)) == []
    assert learn_quality_rules(docs_df.limit(0), labels_df) == []
    assert filter_by_quality(documents(spark, []), []).collect() == []


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, data_dir):
    result_df = quality_verdicts(spark, data_dir)
    docs = read_table_rows(data_dir, "documents")
    expected = sorted(
        (doc["doc_id"], *reference_statistics(doc["text"])) for doc in docs
    )
    assert sorted(row[:7] for row in result_df.collect()) == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
