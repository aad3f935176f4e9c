"""Per-document text quality statistics, implemented as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.binding import let

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 8


def _window_hashes(items: Column, width: int = 1) -> Column:
    """Hash all `_WINDOW_WORDS`-word windows by recursively doubling `width`-word windows."""
    if width == _WINDOW_WORDS:
        return items
    count = F.greatest(F.size(items) - width, F.lit(0))
    halves = F.slice(items, 1, count), F.slice(items, width + 1, count)
    doubled = F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))
    return let(doubled, lambda hashes: _window_hashes(hashes, 2 * width))


def _repeated_places(by_hash: Column) -> Column:
    """Return the sorted start positions of duplicated windows, given windows sorted by hash."""

    def has_duplicate(window: Column, index: Column) -> Column:
        before = F.get(by_hash, index - 1)
        after = F.get(by_hash, index + 1)
        return (before["hash"] == window["hash"]) | (after["hash"] == window["hash"])

    return F.sort_array(F.filter(by_hash, has_duplicate)["place"])


def _covered_words(places: Column) -> Column:
    """Count the words covered by windows starting at `places`, counting overlaps once."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(F.get(places, index + 1) - start, F.lit(_WINDOW_WORDS))

    return F.aggregate(
        F.transform(places, count_new_words), F.lit(0), lambda total, n: total + n
    )


def _count_repeated_words(hashes: Column) -> Column:
    indexed = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("place"))
    )
    covered = let(let(F.sort_array(indexed), _repeated_places), _covered_words)
    return F.when(_count_duplicates(hashes) == 0, 0).otherwise(covered)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and lines without a word are ignored. `n_dup_lines`
    counts lines equal to an earlier line, `n_repeat_words` counts words in any repeated 8-word
    window, and `n_stutters` counts words equal to the previous word. Runs in O(n log n).
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        adjacent_repeats = F.filter(
            words, lambda word, index: word == F.get(words, index - 1)
        )
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_stutters": F.size(adjacent_repeats),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )
