"""Filter low-quality documents with two fixed rules and an interpretable, learned decision list.

Statistics and verdicts are native row-level Spark expressions, so evaluating a corpus takes one
scan, with no shuffle and no Python on the executors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.binding import let, evaluate_once
from forecourt.llm.corpus import read_documents, read_labels
from forecourt.llm.decision_lists import Rule, first_match, learn_rules
from forecourt.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Features available to rules, as (numerator, denominator). These ratios are independent of text
# length, so rules learned on short examples generalize to long documents.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def _features(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents similar to those labeled with a `quality` of 0.

    Training uses at most `max_examples` labeled documents, sampled by id hash; their features are
    collected to the driver, not their text. Labels with a null id or quality are ignored, and
    conflicts resolve to the lowest quality. No rules are learned unless both classes are present.
    """
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "is_bad",
            evaluate_once(text_statistics(F.col("text"))).alias("counts"),
        )
        .withColumns(_features(F.col("counts")))
        .orderBy(sample_key, *FEATURES)
        .select("is_bad", *FEATURES)
        .take(max_examples)
    )
    is_bad, *feature_values = np.array(examples, float).reshape(-1, 1 + len(FEATURES)).T
    return learn_rules(dict(zip(FEATURES, feature_values)), is_bad.astype(bool))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Add a `verdict` struct with the fields `counts`, `base_failed`, `rule` and `kept`.

    A text fails the base rules if it has fewer than 20 words or over 30% of them are in repeated
    windows, so null and empty texts fail. `rule` is the first learned rule that rejects it, if any.
    Rows are evaluated independently on their text alone, so duplicates get the same verdict. A
    value equal to a threshold does not exceed it. An existing `verdict` column is replaced, and
    empty input returns no rows.
    """

    def build_verdict(counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        matched_rule = first_match(rules, _features(counts))
        return F.struct(
            counts.alias("counts"),
            base_failed.alias("base_failed"),
            matched_rule.alias("rule"),
            (~base_failed & matched_rule.isNull()).alias("kept"),
        )

    return docs.withColumn(
        "verdict", evaluate_once(let(text_statistics(F.col(text_col)), build_verdict))
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with the input columns unchanged."""
    evaluated = evaluate_quality(
        docs.select(F.struct("*").alias("row")), rules, "row.text"
    )
    return evaluated.filter("verdict.kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, pass/fail flags and first matching learned rule."""
    docs = read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_labels(spark, data_dir))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(docs, rules).select(
        "doc_id",
        *(f"verdict.counts.{name}" for name in count_fields),
        "verdict.base_failed",
        "verdict.kept",
        "verdict.rule",
    )
