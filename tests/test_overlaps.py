"""Test duplicate visit detection when there are too many duplicates to broadcast."""

from forecourt.operators import skew
from forecourt.quality.overlaps import find_duplicate_visits
from tests.support import (
    make_bronze_df,
    get_physical_plan,
    collect_rows,
    make_observation,
)


def test_finds_many_duplicates_without_shuffle_join(spark, large_tables, monkeypatch):
    # Shrink the filter so that non-duplicate visits pass it as false positives.
    monkeypatch.setattr(skew, "_MAX_FILTER_WORDS", 1)
    original_rows = [
        make_observation("04/01/2021", "4", station_id=str(n)) for n in range(100)
    ]
    duplicate_rows = [
        make_observation("04/01/2021", "5", station_id=str(n)) for n in range(40)
    ]
    duplicates_df = find_duplicate_visits(
        make_bronze_df(spark, *original_rows, *duplicate_rows)
    )
    assert "SortMergeJoin" not in get_physical_plan(duplicates_df)
    actual = collect_rows(
        duplicates_df.select("station_id", "row_count", "variants", "price_conflict")
    )
    assert sorted(actual) == sorted((str(n), 2, 2, True) for n in range(40))
