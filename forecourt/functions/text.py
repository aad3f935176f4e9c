"""String expressions for names, paths and codes."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_label(value: str) -> str:
    """Convert a pivot value to a column name: `DIESEL S10` becomes `diesel_s10`."""
    return "_".join(re.findall(r"\w+", value.lower()))


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def batch_name(file_name: Column | str) -> Column:
    """Return the part of a file name before the first dot."""
    return F.substring_index(file_name, ".", 1)


def file_type(path: Column | str) -> Column:
    """Return the file extension (the text after the last dot)."""
    return F.substring_index(path, ".", -1)


def unescape_line_breaks(text: Column) -> Column:
    r"""Unescape `\n`, `\r` and `\\` to a line feed, a carriage return and a backslash."""

    def unescape_part(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")
        )

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


@F.pandas_udf(StringType())
def _decompose(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: unicodedata.normalize("NFD", text), na_action="ignore"
    )


def strip_accents(text: Column | str) -> Column:
    """Strip accents by applying NFD normalisation and removing combining marks.

    Spark has no Unicode normalisation, so this uses a pandas UDF: apply it to distinct values.
    """
    return F.regexp_replace(_decompose(text), r"\p{M}+", "")
