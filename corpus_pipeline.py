"""Turn raw documents into training batches: filter, deduplicate and pack.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is written to Parquet and read back
by the next stage, so losing an executor only recomputes part of one stage. All stages but the last
preserve their input columns. Models are fitted on the tables in `sf_dir`, not on `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.corpus import read_documents, read_labels, tokenizer_file
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.language import is_accepted, filter_by_language
from forecourt.llm.language_model import train_language_model
from forecourt.llm.line_dedup import dedup_lines
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality import filter_by_quality, learn_quality_rules
from forecourt.llm.token_counts import DEFAULT_TOKENIZER, Vocabulary
from forecourt.workspace import spill


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base or learned quality rule, including null and empty texts."""
    rules = learn_quality_rules(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return filter_by_quality(docs, rules)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no recognized language and overwrite `lang` on the rest."""
    return filter_by_language(
        docs, train_language_model(read_documents(spark, sf_dir)), is_accepted()
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and update `n_chars`. No rows are dropped."""
    cleaned_row = F.col("row").withField("text", F.col("kept_text"))
    updated_row = cleaned_row.withField("n_chars", F.length("kept_text").cast("long"))
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return dedup_lines(docs).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training batches. A document without tokens gets a row but no batch."""
    return pack_documents(docs, Vocabulary.load(tokenizer_file(DEFAULT_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return their batch assignments."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
