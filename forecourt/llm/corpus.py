"""Read input tables and locate tokenizer files for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_VARIABLE = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: `doc_id`, `quality` (1 good, 0 bad) and `toxic`."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`.

    Only the driver opens the file. Its contents are broadcast to the executors.
    """
    folder = folder or os.environ.get(TOKENIZER_VARIABLE)
    if not folder:
        raise RuntimeError(f"Set {TOKENIZER_VARIABLE} to the folder that holds {name}.")
    return os.path.join(folder, name)
