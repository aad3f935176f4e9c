import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import web
from forecourt.llm.corpus import read_documents
from forecourt.llm.language import (
    corpus_languages,
    document_evidence,
    identify_languages,
    is_accepted,
    filter_by_language,
)
from forecourt.llm.language_model import train_language_model
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    read_table_rows,
)

# Synthetic text for two languages. EITHER is equally likely in both.
ENGLISH = "the with that " * 9
FRENCH = "les avec pour " * 9
EITHER = "radio"
INPUT_SCHEMA = "key long, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (ENGLISH + EITHER, "en-GB"),
        (FRENCH + EITHER, "FR"),
        ("x", None),
        (None, "de"),
    ]
    return train_language_model(
        spark.createDataFrame(examples, "text string, lang string")
    )


def predict_languages(spark, model, rows):
    input_df = spark.createDataFrame(
        [(key, *row) for key, row in enumerate(rows)], INPUT_SCHEMA
    )
    input_df = input_df.withColumns(
        {name: F.lit(1) for name in CONFLICTING_COLUMN_NAMES if name != "key"}
    )
    return [row[1:] for row in sorted(identify_languages(input_df, model).collect())]


def test_each_evidence_type_resolves_ambiguous_text(spark, model, large_scale_plans):
    target_rows = [
        (EITHER, None, "fr-CA"),
        (EITHER, "new.example.fr", None),
        (EITHER, "unseen.french.org", None),
        (EITHER, "english.french.org", None),
        (ENGLISH, "www.french.org", "fr"),
    ]
    context_rows = [(FRENCH, "www.french.org", "fr")] * 40 + [
        (ENGLISH, "english.french.org", None)
    ] * 10
    context_rows += [(ENGLISH, "other.org", None)] * 40
    predictions = predict_languages(spark, model, target_rows + context_rows)[:5]
    assert [language for language, _ in predictions] == ["fr", "fr", "fr", "en", "en"]
    assert min(confidence for _, confidence in predictions) > 0.7


def test_language_tag_shared_by_all_rows_is_uninformative(spark, model):
    rows = [(EITHER, None, "en")] + [(ENGLISH, None, "en"), (FRENCH, None, "en")] * 100
    assert predict_languages(spark, model, rows)[0][1] == pytest.approx(0.5, abs=0.02)


def test_host_prior_matches_manual_calculation(spark, model):
    rows = [
        (EITHER, "a", None),
        *[(FRENCH, "a", None)] * 3,
        *[(ENGLISH, "b", None)] * 3,
    ]
    # The French prior is 0.5 for the corpus, (3 + 2.5) / 8 for the domain,
    # and (3 + 5 * domain prior) / 8 for the host.
    assert predict_languages(spark, model, rows)[0] == (
        "fr",
        pytest.approx((3 + 5 * 5.5 / 8) / 8),
    )


def test_handles_ties_and_undetermined_languages(spark, model):
    texts = [EITHER, "Привет, как дела", "12345 !!!", *EDGE_CASE_TEXTS]
    predictions = predict_languages(
        spark, model, [(text, None, None) for text in texts]
    )
    assert predictions == [("en", 0.5)] + [("und", 0.0)] * (len(texts) - 1)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert predict_languages(spark, empty_model, [(ENGLISH, "a.fr", "en")]) == [
        ("und", 0.0)
    ]


def test_filter_drops_rejected_rows_and_corrects_labels(spark, model):
    rows = [
        (1, ENGLISH),
        (1, ENGLISH),
        (1, FRENCH),
        (None, ENGLISH * 3000),
        (2, None),
        (3, "漢字"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {
            "lang": F.when(F.col("doc_id") == 1, "fr"),
            "source": F.lit(None).cast("string"),
        }
    )
    filtered_df = filter_by_language(docs_df, model, is_accepted(["en"]))
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.filter("text LIKE 'the%'").withColumn("lang", F.lit("en"))
    )


def test_extracts_url_and_html_fields(spark):
    pages = [
        (
            "HTTP://user@Shop.Example.CO.UK.:80/x?y=.fr",
            "<HTML class=a LANG='pt-BR'><script>a='</p>'</script><!-- b --><nav>c</nav>Olá&amp;",
        ),
        (
            "//10.0.0.1/",
            '<html><meta content="de" http-equiv="Content-Language">a < b<style>c',
        ),
        ("no address", None),
    ]
    host = web.extract_host("url")
    extracted_df = spark.createDataFrame(pages, "url string, html string").select(
        host,
        web.extract_registered_domain(host),
        web.extract_tld(host),
        web.extract_declared_language("html"),
        F.trim(web.extract_visible_text("html")),
    )
    assert list(map(tuple, extracted_df.collect())) == [
        ("shop.example.co.uk", "example.co.uk", "uk", "pt-BR", "Olá"),
        ("10.0.0.1", "10.0.0.1", None, "de", "a < b"),
        (None, None, None, None, None),
    ]


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = read_documents(spark, data_dir)
    trained_model = train_language_model(docs_df.filter("doc_id % 2 = 0"))
    held_out_df = document_evidence(docs_df.filter("doc_id % 2 = 1"), F.col("lang"))
    results = identify_languages(held_out_df, trained_model).collect()
    assert np.mean([row.key == row.language for row in results]) > 0.98


def test_query_covers_documents_and_pages(spark, data_dir):
    expected = {
        (doc["doc_id"], None): doc["lang"]
        for doc in read_table_rows(data_dir, "documents")
    }
    for page in read_table_rows(data_dir, "pages"):
        expected[None, page["page_id"]] = page["url"].split("/")[3]
    results = corpus_languages(spark, data_dir).collect()
    assert len(results) == len(expected)
    assert (
        np.mean([row.kept and row.language == expected[row[:2]] for row in results])
        > 0.98
    )
