from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.llm.corpus import read_documents
from forecourt.workspace import spill
from tests.llm.brute_force import (
    reference_token_counts,
    reference_components,
    reference_line_dedup,
)
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, read_table_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="module")
def clean_texts(data_dir):
    """Return high-quality English texts that have no lines in common."""
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(data_dir, "labels")
        if label["quality"] == 1
    }
    texts, seen_lines = [], set()
    for doc in read_table_rows(data_dir, "documents"):
        lines = doc["text"].split("\n")
        is_long_and_unique = len(set(lines) - seen_lines) == len(lines) > 5
        if (
            doc["doc_id"] in high_quality_ids
            and doc["lang"] == "en"
            and is_long_and_unique
        ):
            texts.append(doc["text"])
        seen_lines.update(lines)
    return texts[:8]


def test_each_stage_removes_its_injected_bad_data(spark, data_dir, clean_texts):
    footer = "the footer that is on the end of all of the pages"
    texts = [f"{text}\n{footer}" for text in clean_texts]
    # Synthetic cases: low-quality text, non-English text, an exact duplicate and a near-duplicate.
    non_english_text = " ".join(f"сло{a}{b}" for a in "абвгде" for b in "жзиклм")
    injected_texts = [
        texts[0].replace(" ", "### "),
        non_english_text,
        texts[1],
        f"{texts[2]}\nand the rest",
    ]
    rows = [
        (doc_id, text, None, "site", len(text))
        for doc_id, text in enumerate(texts + injected_texts)
    ]
    docs_df = table(spark, rows)

    remaining_injected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = spill(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        remaining_injected_ids.append(
            sorted(row.doc_id for row in docs_df.collect())[8:]
        )
    assert remaining_injected_ids == [[9, 10, 11], [10, 11], [10, 11], []]
    assert sorted(row[:5] for row in docs_df.collect()) == [
        (doc_id, text, "en", "site", len(text))
        for doc_id, text in enumerate(clean_texts)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, clean_texts, name, stage
):
    texts = [None, "", " \n", "ꙮ" * 50_000, clean_texts[0]]
    rows = [(None, text, None, None, None) for text in texts] * 2
    result = stage(spark, table(spark, rows), data_dir).collect()
    if name == "packing":
        assert sum(row.n_tokens for row in result) == 2 * sum(
            reference_token_counts(texts)
        )
    else:
        expected_texts = {
            "line_dedup": texts * 2,
            "jaccard_join": texts + texts[:3],
        }.get(name, texts[4:] * 2)
        assert Counter(row.text for row in result) == Counter(expected_texts)
    assert stage(spark, table(spark, []), data_dir).collect() == []


def test_packed_token_counts_match_reference_dedup_of_filtered_texts(spark, data_dir):
    docs_df = read_documents(spark, data_dir)
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs_df = spill(stage(spark, docs_df, data_dir))
    cleaned_rows = sorted(
        row[:2]
        for row in reference_line_dedup(docs_df.select("doc_id", "text").collect())
    )
    deduplicated_rows = [
        cleaned_rows[min(component)]
        for component in set(reference_components(cleaned_rows)[2])
    ]
    expected = zip(
        (doc_id for doc_id, _ in deduplicated_rows),
        reference_token_counts(text for _, text in deduplicated_rows),
    )

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == dict(expected)
    assert len(deduplicated_rows) > 0.6 * len(read_table_rows(data_dir, "documents"))
