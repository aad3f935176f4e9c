"""Strict parsers for locale-formatted text. Invalid input yields null, regardless of ANSI mode."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer part of more than 308 digits would overflow a double to infinity.
_DECIMAL = r"\A *[+-]?(?:\d{1,308}(?:[.,]\d*)?|[.,]\d+) *\z"
_QUOTED = r'"(?:[^"]++|"")*+"'


def parse_date(text: Column | str, pattern: str = "dd/MM/yyyy") -> Column:
    """Parse a valid date that exactly matches `pattern`, made of `dd`, `MM`, `yyyy` and separators.

    The fields are extracted by position and cast. That is about twice as fast as a date formatter
    and does not depend on the session's parser policy.
    """
    fields = ("yyyy", "MM", "dd")
    if sorted(filter(str.isalpha, pattern)) != sorted("".join(fields)):
        raise ValueError(
            f"A date pattern needs dd, MM and yyyy once each, not {pattern!r}."
        )
    date_regex = re.sub("dd|MM", r"\\d{2}", re.escape(pattern)).replace(
        "yyyy", r"(?!0000)\d{4}"
    )
    iso_date = F.concat_ws(
        "-", *(F.substring(text, pattern.index(f) + 1, len(f)) for f in fields)
    )
    return F.when(F.rlike(text, F.lit(rf"\A{date_regex}\z")), iso_date.try_cast("date"))


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse a decimal number with at most one comma or dot, ignoring surrounding spaces.

    Thousands separators, currency signs, exponents and `NaN` are treated as invalid.
    """
    normalised = F.replace(text, F.lit(","), F.lit("."))
    return F.when(F.rlike(text, F.lit(_DECIMAL)), normalised.try_cast("double"))


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split a delimited line into fields, keeping empty ones.

    A double-quoted field is unquoted and may contain the separator or an escaped (doubled) quote.
    Any other quote is literal. A lambda would disable code generation for the whole reader, so
    fields are instead separated by newlines and unquoted in a single pass.
    """
    sep_regex = re.escape(sep)
    field_regex = rf"{sep_regex}({_QUOTED}(?={sep_regex}|\z)|[^{sep_regex}]*)"
    field_lines = F.regexp_replace(F.concat(F.lit(sep), line), field_regex, "\n$1")
    # A quoted field is a sequence of quoted segments; keep one quote between adjacent segments.
    segment_regex = rf'(?:(?<=\n)(?={_QUOTED}(?:\n|\z))|\G)"([^"]*+)"(?=("?))'
    unquoted = F.substr(F.regexp_replace(field_lines, segment_regex, "$1$2"), F.lit(2))
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, sep_regex)
    )
