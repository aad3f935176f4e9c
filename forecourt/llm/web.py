"""Spark column expressions for extracting text and metadata from HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches comments, boilerplate elements with their content, all other tags, and HTML entities.
_NOT_PROSE = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
    r"|<[^<>]*>|&#?\w{1,10};"
)
# Patterns for a page's language declaration, most specific first.
_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<html\b[^<>]*?\sxml:lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
# A domain label plus its public suffix, which may have two labels, as in co.uk and com.br.
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"


def _extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip markup, scripts and navigation from an HTML page."""
    return F.regexp_replace(html, _NOT_PROSE, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Return the page's declared language tag, or null."""
    return F.coalesce(
        *(_extract_or_null(html, pattern) for pattern in _LANGUAGE_PATTERNS)
    )


def extract_host(url: Column | str) -> Column:
    """Return the URL's host in lower case, or null."""
    return _extract_or_null(F.lower(url), _HOST_PATTERN)


def extract_registered_domain(host: Column | str) -> Column:
    """Return the host's registered domain, or the host itself if it has no suffix."""
    return F.coalesce(_extract_or_null(host, _DOMAIN_PATTERN, 0), host)


def extract_tld(host: Column | str) -> Column:
    """Return the host's top-level domain, such as `fr` or `org`, or null."""
    return _extract_or_null(host, r"\.([a-z][^.]*)$")
