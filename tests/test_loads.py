"""End-to-end tests for loading fetched files: output rows, audit tables, reruns and recovery."""

import json
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest

from forecourt import cli, filesystem
from forecourt.lake import Lake
from forecourt.plans.load import (
    gated_ingest,
    ingest_passing_files,
    run_load,
    survey_etl_run,
)
from forecourt.plans.resume import (
    load_new_files,
    reconcile_files,
    stage_new_files,
    survey_etl_resume,
)
from forecourt.statements import expand_statement_refs
from forecourt.streaming.intake import stream_silver_ingest
from tests.plain_files import ReferenceFile, load_reference_files
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_csv_bytes,
    list_data_files,
    fetched,
    collect_rows,
    make_observation,
    make_zip_bytes,
)

FILES = {
    "a.csv": make_csv_bytes(
        make_observation("03/01/2021"), make_observation("04/01/2021", "4,60")
    ),
    "b.zip": make_zip_bytes(
        {
            "b.csv": make_csv_bytes(
                make_observation("20/01/2021", "5"),
                make_observation("01/07/2021", None),
            )
        }
    ),
    "broken.zip": b"PK",
    "narrow.csv": b"Produto\nGNV\n",
}


def connect_with_bronze_files(
    files: list[ReferenceFile], data_dir: str
) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB and replace the bronze view with the records of the loadable files."""
    rows = [
        {"file_name": f.path, **r} for f in files if f.is_loadable for r in f.records
    ]
    connection = connect_duckdb(data_dir)
    connection.from_arrow(pa.Table.from_pylist(rows)).create_view("survey_rows")
    return connection


def test_survey_etl_run(spark, rough_dir, rough_db):
    manifest_paths = set(
        collect_rows(
            rough_db.sql(expand_statement_refs("SELECT path FROM {{read_manifest}}"))
        )
    )
    db = connect_with_bronze_files(
        [f for f in load_reference_files(rough_dir) if (f.path,) in manifest_paths],
        rough_dir,
    )
    assert_same_rows(
        survey_etl_run(spark, rough_dir),
        db.sql(expand_statement_refs("{{publish_price_history}}")),
    )


def test_stream_silver_ingest(spark, rough_dir):
    db = connect_with_bronze_files(load_reference_files(rough_dir), rough_dir)
    expected_sql = expand_statement_refs(
        "SELECT * EXCLUDE (date_text, sale_text, purchase_text) FROM {{typed_rows}}"
    )
    assert_same_rows(stream_silver_ingest(spark, rough_dir), db.sql(expected_sql))


def test_survey_etl_resume(spark, rough_dir):
    files = load_reference_files(rough_dir)
    stats_sql = "SELECT file_name, count(*), min(collected_on), max(collected_on) FROM {{typed_rows}}"
    stats_rows = collect_rows(
        connect_with_bronze_files(files, rough_dir).sql(
            expand_statement_refs(f"{stats_sql} GROUP BY ALL")
        )
    )
    stats_by_file = {row[0]: row[1:] for row in stats_rows}
    expected = [
        (
            f.path,
            "loaded" if f.is_loadable else "skipped",
            1 if f.fetched_at < datetime(2020, 7, 1, tzinfo=UTC) else 3,
            *stats_by_file.get(f.path, (0, None, None)),
        )
        for f in files
    ]
    assert_same_rows(survey_etl_resume(spark, rough_dir), expected)


def test_gated_ingest(spark, rough_dir):
    expected = []
    for f in load_reference_files(rough_dir):
        failed_count = sum(
            not success for rule, _, success, _ in f.outcomes if rule != "row_count"
        )
        expected.append(
            (
                f.path,
                failed_count == 0,
                failed_count,
                0 if failed_count else len(f.lines),
            )
        )
    assert_same_rows(gated_ingest(spark, rough_dir), expected)


def test_skipped_files_are_listed_with_failed_rules(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    ingest_passing_files(fetched(spark, FILES), lake)
    skipped_files = dict(collect_rows(spark.read.parquet(lake.skipped_files)))
    assert skipped_files.keys() == {"b.zip", "broken.zip", "narrow.csv"}
    assert skipped_files["b.zip"] == "not_null:sale_price"


def test_load_reads_each_file_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = fetched(spark, FILES)
    run_load(
        files_df.mapInArrow(count_reads, files_df.schema), Lake.under(str(tmp_path))
    )
    assert read_count.value == len(FILES)


def test_resume_discards_interrupted_loads_and_preserves_committed_loads(
    spark, tmp_path, monkeypatch
):
    lake = Lake.under(f"{tmp_path}/stopped")
    reference_lake = Lake.under(f"{tmp_path}/straight")
    load_new_files(fetched(spark, {"a.csv": FILES["a.csv"]}), lake)
    first_load_files = list_data_files(lake.silver)

    stage_new_files(
        fetched(
            spark,
            {**FILES, "withdrawn.csv": make_csv_bytes(make_observation("01/03/2019"))},
        ),
        lake,
    )
    with monkeypatch.context() as commit_failure_patch:
        commit_failure_patch.setattr(filesystem, "touch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_new_files(fetched(spark, FILES), lake)
    load_new_files(fetched(spark, FILES), lake)
    load_new_files(fetched(spark, FILES), lake)

    run_load(fetched(spark, FILES), reference_lake)
    assert_same_rows(
        spark.read.parquet(lake.history), spark.read.parquet(reference_lake.history)
    )
    assert all(
        names <= list_data_files(lake.silver)[month]
        for month, names in first_load_files.items()
    )
    assert_same_rows(
        reconcile_files(spark, lake).select("path", "done_in_run", "silver_rows"),
        [("a.csv", 1, 2), ("b.zip", 2, 2), ("broken.zip", 2, 0), ("narrow.csv", 2, 0)],
    )


def test_cli_from_manifest_to_dashboard(spark, data_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    entries = {
        path: {"path": path, "name": f"{path.split('.')[0]}.csv"} for path in FILES
    }
    (tmp_path / "manifest.json").write_text(json.dumps(entries))
    fetched(spark, FILES).write.parquet(f"{tmp_path}/fetched")

    def run_cli(command: str) -> str:
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    assert run_cli("land @manifest.json @fetched @landing").count("landed") == 3
    assert run_cli("land @manifest.json @fetched @landing").count("present") == 3
    assert "narrow" in run_cli("load @landing @lake")
    assert "broken" in run_cli("run @manifest.json @fetched @direct_lake")
    assert run_cli("update @landing @ledger_lake").count("loaded") == 2
    run_cli("ingest @landing @plain_lake --out @totals")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/totals"),
        [
            ("a.csv", "a", 2021, 1, 2, 1, 2, 4.5, 4.6),
            ("b.csv", "b", 2021, 1, 1, 1, 1, 5.0, 5.0),
            ("b.csv", "b", 2021, 7, 1, 1, 0, None, None),
        ],
    )
    for lake in (
        Lake.under(f"{tmp_path}/ledger_lake"),
        Lake.under(f"{tmp_path}/plain_lake"),
    ):
        assert spark.read.parquet(lake.outcomes).count() == 3 * 15
        header_findings_df = spark.read.parquet(lake.findings).filter(
            "rule = 'columns'"
        )
        assert collect_rows(header_findings_df.select("observed")) == [("Produto",)]
    run_cli("dashboard @lake --products GASOLINA --out @panels")
    weekly_df = spark.read.parquet(f"{tmp_path}/panels").filter(
        "panel = 'weekly_avg_price'"
    )
    assert_same_rows(weekly_df.select("amount"), [(4.5,), (4.6,), (5.0,), (None,)])
    assert "BRANCA" in run_cli(f"query analytics.dashboard:brand_share {data_dir}")
