import random
import re

import pytest

from forecourt import filesystem
from forecourt.llm.line_dedup import (
    dedup_batch,
    dedup_lines,
    deduplicated_lines,
    drop_common_lines,
    line_hashes,
)
from forecourt.llm.line_index import LineIndex
from tests.llm.brute_force import reference_line_dedup
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    get_physical_plan,
    random_text,
    sql_row_counts,
)

FOOTER = "Subscribe to our newsletter for more of the same"


def collect_dedup_results(deduped_df):
    return collect_row_counts(
        deduped_df.select("row.doc_id", "kept_text", "n_lines", "n_dropped")
    )


def make_edge_case_rows():
    rng = random.Random(8)
    line_pool = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "",
        "short",
    ]
    line_pool += [
        f"É{FOOTER}",
        f"É{FOOTER.upper()}",
        *(random_text(seed, 12) for seed in range(40)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 7))) for _ in range(70)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -5))
    return [*rows, *rows[:3], (None, FOOTER), (None, FOOTER), (7, f"{FOOTER}\n" * 5000)]


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert collect_dedup_results(
        dedup_lines(documents(spark, rows), batches=1)
    ) == reference_line_dedup(rows)


def test_batching_and_large_scale_plans_preserve_results(spark, large_scale_plans):
    rows = make_edge_case_rows()
    assert collect_dedup_results(
        dedup_lines(documents(spark, rows), batches=5)
    ) == reference_line_dedup(rows)


def test_deduplicates_lines_in_at_least_five_documents(spark):
    infrequent_line = random_text(1, 12)
    rows = [
        (n, f"{FOOTER}\n{infrequent_line}\n{infrequent_line}") for n in range(4)
    ] + [(9, f"{FOOTER}\n{FOOTER}")]
    drop_counts_df = dedup_lines(documents(spark, rows), batches=2).select(
        "row.doc_id", "n_dropped"
    )
    assert dict(drop_counts_df.collect()) == {0: 1, 1: 1, 2: 1, 3: 1, 9: 0}


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_index_handles_out_of_order_ids_and_recovers_from_failed_compaction(
    spark, tmp_path, monkeypatch
):
    rows = [(n, f"{FOOTER}\n{random_text(n % 7, 12)}") for n in range(16)]
    batches = [rows[8:12], rows[:4], rows[12:], rows[4:8]]
    original_move = filesystem.move

    def open_index():
        return LineIndex(spark, str(tmp_path / "it's an index"), min_docs=3, fanout=2)

    def fail_on_compaction(spark, source, target):
        if "level-1" in target:
            raise OSError("stopped")
        original_move(spark, source, target)

    def process_batch(batch_id):
        return dedup_batch(documents(spark, batches[batch_id]), open_index(), batch_id)

    assert collect_dedup_results(process_batch(0)) == reference_line_dedup(
        batches[0], 3
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "move", fail_on_compaction)
        process_batch(1)
    index = open_index()
    assert [run.level for run in index.runs()] == [0, 0]
    # The first batch already marked the footer as common with a higher doc_id, so the second did not store it.
    assert spark.read.parquet(f"{index.path}/{index.runs()[1].name}").count() == 4

    for batch_id in (1, 2, 2, 3):
        process_batch(batch_id)
    assert [run[:3] for run in index.runs()] == [(0, 3, 2)]
    docs_df = documents(spark, rows)
    assert collect_dedup_results(
        drop_common_lines(docs_df, line_hashes(docs_df), index)
    ) == reference_line_dedup(rows, 3)
    assert "Exchange" not in get_physical_plan(index.common_lines())
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_query_matches_sql_without_python_udfs(spark, data_dir):
    result_df = deduplicated_lines(spark, data_dir)
    assert collect_row_counts(result_df) == sql_row_counts(
        data_dir, "deduplicated_lines"
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
