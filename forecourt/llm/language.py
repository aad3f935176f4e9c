"""Identify each document's language from its text and source metadata.

    P(language | all) ~ P(text | language) * P(language | host)
                        * P(declared tag | language) * P(TLD | language)

Each text is scored first, producing a soft vote for each language. Votes are aggregated into a
language distribution per host, smoothed towards the domain's distribution, which is in turn
smoothed towards the corpus's. The same aggregates estimate the reliability of declared tags and
TLDs, so a tag that templates set on every page becomes uninformative. Aggregates are
leave-one-out to avoid counting a document's own vote twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.binding import let, evaluate_once
from forecourt.llm import web
from forecourt.llm.batches import materialize
from forecourt.llm.corpus import read_documents, read_pages
from forecourt.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    language_code,
    train_language_model,
)
from forecourt.operators.skew import Lookup

# Country-code TLDs, grouped by their dominant language.
SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Prior probability that a declared tag or TLD indicates the correct language.
_HINT_WEIGHT = 0.8


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return let(
            _total(values),
            lambda total: F.transform(values, lambda value: value / total),
        )

    return let(weights, divide_by_sum)


def _text_votes(scores: Column) -> Column:
    """Return the text-only posterior, or all zeros if no language scores higher than noise."""

    def softmax_or_zeros(max_score: Column) -> Column:
        probs = _normalise(F.transform(scores, lambda score: F.exp(score - max_score)))
        return F.when(max_score > 0, probs).otherwise(
            F.array_repeat(F.lit(0.0), F.size(scores))
        )

    return let(F.array_max(scores), softmax_or_zeros)


def _smoothed_distribution(key: str, prior: Column, strength: float) -> Column:
    """Return the leave-one-out language distribution for `key`, with a Dirichlet prior."""
    counts = F.zip_with(
        F.coalesce(f"{key}_votes", "votes"), "votes", lambda total, x: total - x
    )
    return _normalise(
        F.zip_with(
            counts, prior, lambda n, prob: F.greatest(n, F.lit(0.0)) + strength * prob
        )
    )


def _posterior(languages: Sequence[str], prior: Column, strength: float) -> Column:
    labels = F.lit(list(languages)).cast("array<string>")

    def likelihood(key: str, hint: Column) -> Column:
        """Return P(language | value) / P(language), proportional to P(value | language)."""

        def apply_hint(label: Column, prob: Column) -> Column:
            return (1 - _HINT_WEIGHT) * prob + F.when(
                label == hint, _HINT_WEIGHT
            ).otherwise(0.0)

        conditional = _smoothed_distribution(
            key, _normalise(F.zip_with(labels, prior, apply_hint)), strength
        )
        return F.zip_with(
            conditional, prior, lambda prob, prior_prob: prob / prior_prob
        )

    tld_language = F.coalesce(
        *(
            F.when(F.col("suffix").isin(tlds.split()), label)
            for label, tlds in SUFFIXES.items()
        )
    )
    weights = F.col("votes")
    for factor in (
        _smoothed_distribution(
            "host", _smoothed_distribution("domain", prior, strength), strength
        ),
        likelihood("declared", F.col("declared")),
        likelihood("suffix", tld_language),
    ):
        weights = F.zip_with(weights, factor, lambda weight, value: weight * value)
    return F.when(_total(F.col("votes")) > 0, _normalise(weights))


def identify_languages(
    df: DataFrame, model: LanguageModel, strength: float = 5.0
) -> DataFrame:
    """Return each row's `key` with its predicted `language` and posterior `confidence`.

    `df` must have `key` (of any type), `text`, `host` and the `declared` tag; other columns are
    ignored. `strength` is the weight of each prior as a pseudo-count of documents. Texts are scored
    once and never shuffled.

    A null host or tag contributes no evidence. Text that is null, has no letters or matches none of
    the model's languages is labelled `und` with confidence 0. Every input row, including
    duplicates, produces one output row and one vote. Ties between languages are broken
    alphabetically. Long texts are not truncated, and empty input returns no rows.
    """
    scored = materialize(
        df.select(
            "key",
            "host",
            language_code("declared").alias("declared"),
            model.scores("text").alias("votes"),
        ).withColumns(
            {
                "votes": _text_votes(F.col("votes")),
                "domain": web.extract_registered_domain("host"),
                "suffix": web.extract_tld("host"),
            }
        )
    )
    sum_exprs = [F.sum(F.col("votes")[index]) for index in range(len(model.languages))]
    vote_sums = F.array(*sum_exprs).cast("array<double>")
    totals = [
        1 + (votes or 0.0) for votes in scored.agg(vote_sums, F.count("*")).first()[0]
    ]
    prior = F.lit([votes / sum(totals) for votes in totals]).cast("array<double>")

    evidence = scored
    for key in ("declared", "suffix", "domain", "host"):
        group_votes = (
            scored.dropna(subset=key).groupBy(key).agg(vote_sums.alias(f"{key}_votes"))
        )
        evidence = Lookup(group_votes, [key]).attach(evidence, "left")

    posteriors = evidence.select(
        "key", evaluate_once(_posterior(model.languages, prior, strength)).alias("p")
    )
    confidence = F.array_max("p")
    labels = F.lit(list(model.languages)).cast("array<string>")
    language = F.try_element_at(labels, F.array_position("p", confidence).cast("int"))
    return posteriors.select(
        "key",
        F.coalesce(language, F.lit(UNDETERMINED)).alias("language"),
        F.coalesce(confidence, F.lit(0.0)).alias("confidence"),
    )


def page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Convert web pages to the input schema of `identify_languages`."""
    fields = (
        key,
        web.extract_visible_text("html"),
        web.extract_host("url"),
        web.extract_declared_language("html"),
    )
    return pages.select(*fields).toDF("key", "text", "host", "declared")


def document_evidence(docs: DataFrame, key: Column) -> DataFrame:
    """Convert documents to the input schema of `identify_languages`, using `source` as the host."""
    fields = key, "text", "source", F.lit(None).cast("string")
    return docs.select(*fields).toDF("key", "text", "host", "declared")


def is_accepted(
    allowed: Sequence[str] | None = None, min_confidence: float = 0.5
) -> Column:
    """Check that a language was detected with enough confidence and is in `allowed`, if given."""
    is_allowed = (
        F.col("language") != UNDETERMINED
        if allowed is None
        else F.col("language").isin(*allowed)
    )
    return is_allowed & (F.col("confidence") >= min_confidence)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, predicate: Column
) -> DataFrame:
    """Keep documents whose prediction satisfies `predicate` and set `lang` to that prediction.

    Other columns are preserved. Only rejections and label changes are joined back to the documents.
    """
    join_keys = ["doc_id", "row_hash"]
    row_hash = F.xxhash64(
        *(F.coalesce(name, F.lit("\0")) for name in ("text", "source", "lang"))
    )
    row_key = F.struct("doc_id", row_hash.alias("row_hash"), "lang")
    changes = (
        identify_languages(document_evidence(docs, row_key), model)
        .select("key.*", "language", predicate.alias("accepted"))
        .filter(~F.col("accepted") | ~F.col("lang").eqNullSafe(F.col("language")))
        .dropDuplicates(join_keys)
        .drop("lang")
    )
    keyed_docs = docs.select(
        "doc_id", row_hash.alias("row_hash"), F.struct("*").alias("row")
    )
    return (
        Lookup(changes, join_keys)
        .attach(keyed_docs, "left")
        .filter(F.coalesce("accepted", F.lit(True)))
        .select(
            F.col("row")
            .withField("lang", F.coalesce("language", "row.lang"))
            .alias("row")
        )
        .select("row.*")
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (`doc_id`) and web page (`page_id`).

    The documents' `lang` labels are used only to train the text model, not as inference features.
    """
    docs = read_documents(spark, data_dir)
    pages = read_pages(spark, data_dir)
    null_id = F.lit(None).cast("long")
    evidence = document_evidence(
        docs, F.struct("doc_id", null_id.alias("page_id"))
    ).union(page_evidence(pages, F.struct(null_id.alias("doc_id"), "page_id")))
    return identify_languages(evidence, train_language_model(docs)).select(
        "key.*", "language", "confidence", is_accepted().alias("kept")
    )
