"""End-to-end lake lifecycle tests: landing, loading, corrections, withdrawal and publishing."""

import json
from datetime import UTC, datetime

import pytest
from forecourt.plans.sync import land_and_load
from forecourt.statements import expand_statement_refs, load_statement
from tests.plain_files import ReferenceFile, load_reference_files
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    deliveries,
    fetched,
    collect_rows,
)


def connect_with_bronze_query(data_dir: str, sql: str):
    """Connect to DuckDB and replace the bronze view with the result of `sql` on the source data."""
    db = connect_duckdb(data_dir)
    db.from_arrow(db.sql(expand_statement_refs(sql)).to_arrow_table()).create_view(
        "survey_rows"
    )
    return db


@pytest.fixture(scope="module")
def corrected_db(rough_dir):
    return connect_with_bronze_query(
        rough_dir,
        """SELECT '' AS file_name, * EXCLUDE (delivery_no) REPLACE (
               strftime(collected_on, '%d/%m/%Y') AS collected_on,
               sale_price::VARCHAR AS sale_price, purchase_price::VARCHAR AS purchase_price)
           FROM {{upsert_corrections}}""",
    )


def test_land_and_load(spark, rough_dir, rough_db):
    files_by_path = {file.path: file for file in load_reference_files(rough_dir)}
    entries = rough_db.sql(
        f"""
        SELECT DISTINCT ON (name) name, path, file_type FROM ({load_statement("read_manifest")})
        WHERE name IS NOT NULL AND path IS NOT NULL ORDER BY manifest_id, period DESC"""
    )
    expected, landed_files = [], {}
    for name, path, file_type in collect_rows(entries):
        if file_type not in ("csv", "zip") or "/" in name:
            expected.append((name, path, "unsupported", *[None] * 5))
        elif path not in files_by_path or files_by_path[path].payload is None:
            status = "unreadable" if path in files_by_path else "missing"
            expected.append((name, path, status, *[None] * 5))
        else:
            run = (
                1
                if files_by_path[path].fetched_at < datetime(2021, 1, 1, tzinfo=UTC)
                else 2
            )
            landed_files[name, path, run] = ReferenceFile(
                "copy", None, files_by_path[path].payload
            )
    for run in (1, 2):
        loaded_files = [
            file
            for key, file in landed_files.items()
            if key[2] <= run and file.is_loadable
        ]
        station_ids = [
            record["station_id"] for file in loaded_files for record in file.records
        ]
        for (name, path, landing_run), file in landed_files.items():
            failed_count = sum(not outcome[2] for outcome in file.outcomes)
            status, row_count = (
                ("loaded", len(file.lines)) if file.is_loadable else ("skipped", 0)
            )
            if landing_run == run:
                expected.append(
                    (
                        name,
                        path,
                        status,
                        run,
                        failed_count,
                        row_count,
                        len(station_ids),
                        len(set(station_ids)),
                    )
                )
    assert_same_rows(land_and_load(spark, rough_dir), expected)
