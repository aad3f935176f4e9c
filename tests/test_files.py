"""Tests for reading, validating and landing fetched files against a Python reference reader."""

import codecs
import hashlib
import re
from collections import defaultdict

import pytest

from forecourt.functions.text import base_name
from forecourt.operators.skew import BROADCAST_BYTES_SETTING
from forecourt.plans.landing import land_files, land_source_files
from forecourt.schema import CODE_LISTS
from forecourt.sources.folders import read_csv_folder, list_folder_files
from forecourt.sources.manifests import get_landed_names
from forecourt.sources.raw_files import (
    read_file_lines,
    read_file_records,
    join_files,
    read_delimited,
    read_source_files,
    read_zipped_csv,
    unpack_archives,
)
from forecourt.statements import load_statement
from tests.plain_files import ReferenceFile, load_reference_files, split
from tests.rough_data import BASE_TIMESTAMP, make_edge_case_files
from tests.support import (
    assert_same_rows,
    make_csv_bytes,
    fetched,
    get_physical_plan,
    collect_rows,
    make_observation,
    make_zip_bytes,
)


def get_size_and_checksum(data: bytes) -> tuple:
    return len(data), hashlib.sha256(data).hexdigest()


def test_read_delimited(spark, rough_dir):
    expected = [
        (f.path, *r.values())
        for f in load_reference_files(rough_dir, ".csv")
        for r in f.records
    ]
    assert_same_rows(read_delimited(spark, rough_dir), expected)


def test_read_zipped_csv(spark, rough_dir):
    files = load_reference_files(rough_dir, ".zip")
    expected = [(f.path, f.member_name, *r.values()) for f in files for r in f.records]
    assert_same_rows(read_zipped_csv(spark, rough_dir), expected)


def test_unreadable_archives_are_reported(spark, rough_dir, tmp_path):
    unpack_archives(read_source_files(spark, rough_dir, ".zip"), str(tmp_path))
    expected = [
        (f.path,) for f in load_reference_files(rough_dir, ".zip") if f.payload is None
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("path"), expected)


def test_lines_and_line_numbers_are_independent_of_block_size(spark, rough_dir):
    lines_df = read_file_lines(
        read_source_files(spark, rough_dir), block_bytes=100
    ).filter("is_record")
    expected = [
        (f.path, *line) for f in load_reference_files(rough_dir) for line in f.lines
    ]
    assert_same_rows(lines_df.select("path", "line_no", "line"), expected)


def test_land_source_files(spark, rough_dir, rough_db):
    files_by_path = {f.path: f for f in load_reference_files(rough_dir)}
    landed_names = {
        row[0].split("/")[-1] for row in collect_rows(rough_db.table("landing_listing"))
    }
    entries = rough_db.sql(
        f"""
        SELECT DISTINCT ON (name) name, path, file_type FROM ({load_statement("read_manifest")})
        WHERE name IS NOT NULL AND path IS NOT NULL ORDER BY manifest_id, period DESC"""
    )

    def get_expected_result(name: str, path: str, file_type: str) -> tuple:
        if name.endswith(".csv") and name in landed_names:
            return "present", None, None
        if file_type not in ("csv", "zip") or "/" in name:
            return "unsupported", None, None
        if path not in files_by_path:
            return "missing", None, None
        payload = files_by_path[path].payload
        return (
            ("unreadable", None, None)
            if payload is None
            else ("landed", *get_size_and_checksum(payload))
        )

    expected = [
        (*entry[:2], *get_expected_result(*entry)) for entry in collect_rows(entries)
    ]
    assert len({row[2] for row in expected}) == 5
    assert_same_rows(land_source_files(spark, rough_dir), expected)


def test_landing_prevents_path_traversal_and_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    files_df = fetched(
        spark,
        {"a.csv": b"plain", "b.zip": make_zip_bytes({"../../out.csv": b"member"})},
    )
    paths_by_name = {
        "a.csv.gz": "a.csv",
        "b.csv": "b.zip",
        "../c.csv": "a.csv",
        "..": "a.csv",
        "": "a.csv",
    }
    entries_df = spark.createDataFrame(
        [(1, name, path, name, path[-3:]) for name, path in paths_by_name.items()],
        "manifest_id long, period string, path string, name string, file_type string",
    )
    landing_dir.mkdir()
    empty_listing_df = get_landed_names(list_folder_files(spark, str(landing_dir)))

    def land_and_snapshot() -> dict:
        land_files(entries_df, files_df, empty_listing_df, f"file:{landing_dir}")
        file_paths = (path for path in tmp_path.rglob("*") if path.is_file())
        return {
            path: (path.read_bytes(), path.stat().st_mtime_ns) for path in file_paths
        }

    first_snapshot = land_and_snapshot()
    contents = {path: content for path, (content, _) in first_snapshot.items()}
    assert contents == {
        landing_dir / "a.csv.gz": b"plain",
        landing_dir / "b.csv": b"member",
    }
    assert land_and_snapshot() == first_snapshot


def test_read_csv_folder_maps_columns_by_name_and_splits_large_files(
    spark, settings, tmp_path
):
    edge_case_files = make_edge_case_files()
    files = {
        "large.csv": make_csv_bytes(
            *(make_observation("04/01/2021", f"{n},5", city=" A ") for n in range(3000))
        ),
        "a [1] + 50% é.csv": edge_case_files["odd/reversed.csv"],
        "marked.csv": codecs.BOM_UTF8
        + b'Cep;Other;Produto\r\n\r\n"a;b";x\r\n;;\r\n1;2;3;4',
        "header_only.csv": edge_case_files["odd/header_only.csv"],
        "empty.csv": b"",
    }
    for name, content in {
        **files,
        "ignored.tmp": edge_case_files["odd/good.v2.csv"],
    }.items():
        (tmp_path / name).write_bytes(content)
    reference_files = [
        ReferenceFile(name, BASE_TIMESTAMP, content) for name, content in files.items()
    ]
    with settings({"spark.sql.files.maxPartitionBytes": "32k"}):
        records_df = read_csv_folder(spark, str(tmp_path))
        lines_df = read_file_lines(list_folder_files(spark, str(tmp_path))).filter(
            "path LIKE '%large.csv'"
        )
        assert lines_df.select("part").distinct().count() > 8
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert_same_rows(
            records_df,
            [(f.path, *r.values()) for f in reference_files for r in f.records],
        )


def reference_findings(file: ReferenceFile) -> list[tuple]:
    findings, records = [], file.records
    for rule, column, success, unexpected in file.outcomes:
        file_level_values = {
            "row_count": str(len(records)),
            "columns": file.header_line,
        }
        if not success and not unexpected:
            findings.append((rule, column, file_level_values.get(rule), None, None))
        elif not success:
            lines_by_value = defaultdict(list)
            for (line_no, _), record in zip(file.lines, records):
                lines_by_value[record[column]].append(line_no)
            invalid_values = (
                lines_by_value.keys() - {None, *CODE_LISTS[column]}
                if rule == "in_set"
                else [None]
            )
            findings += [
                (rule, column, v, len(lines_by_value[v]), lines_by_value[v][0])
                for v in invalid_values
            ]
    return [(file.path, *finding) for finding in findings]


@pytest.mark.parametrize("broadcast_bytes", ["300", "1000000"])
def test_table_of_many_files_is_read_without_shuffle(
    spark, settings, tmp_path, broadcast_bytes
):
    contents = {
        f"{n}.csv": make_csv_bytes(make_observation("04/01/2021", str(n)))
        for n in range(40)
    }
    fetched(spark, contents).repartition(8).write.parquet(f"{tmp_path}/files")
    requested_paths_df = spark.range(10, 50).selectExpr("concat(id, '.csv') AS path")
    broadcast_conf = {
        BROADCAST_BYTES_SETTING: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(broadcast_conf):
        records_df = read_file_records(
            join_files(spark.read.parquet(f"{tmp_path}/files"), requested_paths_df)
        )
        assert not re.search(r"\bExchange", get_physical_plan(records_df))
        assert ("Union" in get_physical_plan(records_df)) == (broadcast_bytes == "300")
        assert_same_rows(
            records_df.select("sale_price"), [(str(n),) for n in range(10, 40)]
        )


def test_field_splitting_avoids_codegen_fallback(spark, rough_dir):
    assert "lambda" not in get_physical_plan(read_delimited(spark, rough_dir))


def test_landing_uses_filesystem_name_length_limit(spark, tmp_path):
    paths_by_name = {"x" * 200: "a.csv", "y" * 5000: "a.csv", "z" * 5000: "absent.csv"}
    entries_df = spark.createDataFrame(
        [(1, name, path, name, "csv") for name, path in paths_by_name.items()],
        "manifest_id long, period string, path string, name string, file_type string",
    )
    files_df = fetched(spark, {"a.csv": b"plain"})
    empty_listing_df = entries_df.select("name").limit(0)
    report_df = land_files(
        entries_df, files_df, empty_listing_df, str(tmp_path)
    ).orderBy("name")
    assert collect_rows(report_df.select("status")) == [
        ("landed",),
        ("unsupported",),
        ("unsupported",),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["x" * 200]
