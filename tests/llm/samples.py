"""Sample texts and tables for the corpus tests. All samples are synthetic."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.statements import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\v\f\r\n",
    "one",
    "It's  they'll 'd ''s x'\n'll 'S don't' ",
    "Ünï İi ß 漢字 かな 😀👩‍👩‍👧   x\u0085y\x1cz \x00 ٣٤ Ⅷ",
    "a<|endoftext|> b <|endoftext|><|endoftext|> <s></s><unk> <|endoftext",
    " " * 40 + "indent" + " " * 17,
    "x" * 30_000,
    "ab " * 20_000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key count value line place split owner dropped kept_text text_hash row_hash verdict "
    "n_tokens size draw bucket group token component component_id n_links language accepted "
    "encoding license_matches payload content _rank _right_key _right_doc_id"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int = 60) -> str:
    """Generate random words. Texts from different seeds share no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition (`doc_id`, `text`) DataFrame with extra columns to test name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        3
    )
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def sql_row_counts(data_dir: str, statement_name: str) -> Counter:
    """Run a reference SQL statement on the input documents and count each distinct result row."""
    with duckdb.connect() as db:
        db.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return Counter(db.sql(load_statement(statement_name)).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
