"""Landing and reading files on a filesystem that PyArrow cannot access."""

import pytest

from forecourt.functions.text import base_name
from forecourt.plans.landing import land_files
from forecourt.sources.folders import list_folder_files
from forecourt.sources.tables import create_empty_df

# Synthetic file names and contents, including undecodable bytes.
FILE_CONTENTS = {
    "plain.csv": b"a;b\r\n1;2\n\n",
    "no line end 100%.csv": b"2;b\n1;22",
    "empty.csv": b"",
    "_hidden.csv": b"\xff\x00\xe9\n\xe9",
    ".preços[1].csv": b"\n",
    "long.csv": b"".join(b"%d\n" % i for i in range(500_000)),
}


def land(spark, contents: dict[str, bytes | None], folder: str) -> dict:
    manifest_df = spark.createDataFrame(
        [(1, "2021", name, name, name[-3:]) for name in contents],
        "manifest_id BIGINT, period STRING, path STRING, name STRING, file_type STRING",
    )
    files_df = spark.createDataFrame(
        list(contents.items()), "path STRING, content BINARY"
    )
    report_df = land_files(
        manifest_df, files_df, create_empty_df(spark, "name STRING"), folder
    )
    return {row.name: row for row in report_df.collect()}


def test_landing_preserves_bytes_and_matches_local_report(
    spark, spark_only_folder, tmp_path
):
    long_name_files = {"n" * 300 + ".csv": b"\n", "m" * 300 + ".csv": None}
    input_files = (
        FILE_CONTENTS
        | long_name_files
        | {"gone.csv": None, "broken.zip": b"no archive"}
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/plain.csv").write_bytes(b"outdated")
    report = land(spark, input_files, f"{spark_only_folder}/landing")
    assert report == land(spark, input_files, f"{tmp_path}/usual")
    assert {
        name: (tmp_path / "landing" / name).read_bytes() for name in FILE_CONTENTS
    } == FILE_CONTENTS


def test_rerun_does_not_rewrite_files(spark, spark_only_folder, tmp_path):
    def land_and_get_mtimes() -> dict:
        assert (
            land(spark, {"a.csv": b"a\n"}, spark_only_folder)["a.csv"].status
            == "landed"
        )
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    assert land_and_get_mtimes() == land_and_get_mtimes()


@pytest.mark.parametrize("contents", [FILE_CONTENTS, {}])
def test_reads_all_top_level_files(spark, spark_only_folder, tmp_path, contents):
    (tmp_path / "landing/year=2021").mkdir(parents=True)
    for name, content in (contents | {"year=2021/deeper.csv": b"x"}).items():
        (tmp_path / "landing" / name).write_bytes(content)
    files_df = list_folder_files(spark, f"{spark_only_folder}/landing")
    actual = files_df.select(base_name("path"), "size_bytes", "content").collect()
    assert sorted(actual) == sorted(
        (name, len(data), data) for name, data in contents.items()
    )
