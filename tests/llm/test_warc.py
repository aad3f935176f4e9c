"""Tests for WARC reading, writing and recovery. All archives and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forecourt.llm.warc import (
    archived_pages,
    quarantine_gaps,
    read_archives,
    resolve_revisits,
    salvage_archives,
    split_archives,
    write_archives,
)
from forecourt.llm.warc_records import Gap, Record, serialize_record, salvage_records
from forecourt.sources.folders import list_folder_files
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    random_text,
    read_table_rows,
)

MAX_BYTES = 1 << 20


def make_warc_record(number, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": number,
        "WARC-Date": "2020-01-01",
    }
    return serialize_record(headers, block or random_text(number, 30).encode())


def summary(archive_bytes):
    return [
        int(item.headers["warc-record-id"]) if isinstance(item, Record) else item.reason
        for item in salvage_records(io.BytesIO(archive_bytes), MAX_BYTES)
    ]


def reference_records(pages, min_bytes=0):
    page_ids_by_payload = defaultdict(list)
    for page_id, _, html in pages:
        page_ids_by_payload[(html or "").encode()].append(page_id)
    record_counts = Counter()
    for payload, page_ids in page_ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        page_ids.sort(
            key=lambda page_id: (page_id is not None, page_id or 0), reverse=True
        )
        for rank, page_id in enumerate(page_ids):
            is_revisit = rank and len(payload) >= min_bytes
            type_and_reference = (
                ("revisit", page_ids[0]) if is_revisit else ("response", None)
            )
            record_counts[page_id, len(payload), digest, *type_and_reference] += 1
    return record_counts


def make_pages_df(spark, pages):
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return pages_df.withColumns({name: F.lit(1) for name in CONFLICTING_COLUMN_NAMES})


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["gzip", "plain"])
def test_corrupt_record_does_not_affect_other_records(pack):
    rng = random.Random(14)
    members = [pack(make_warc_record(record_id)) for record_id in range(5)]
    for _ in range(400):
        corrupt_index = rng.randrange(5)
        member = members[corrupt_index]
        offset = len(member) - rng.randint(12, 100)
        garbage_bytes = rng.randbytes(9) + b"\x1f\x8b\x08WARC/1.0\r\n"
        corrupt_member = member[:offset] + rng.choice(
            [b"", garbage_bytes + member[offset:], member[offset + 3 :]]
        )
        archive = io.BytesIO(
            b"".join(
                [
                    *members[:corrupt_index],
                    corrupt_member,
                    *members[corrupt_index + 1 :],
                ]
            )
        )
        items = list(salvage_records(archive, MAX_BYTES))
        gap = items.pop(corrupt_index)
        assert isinstance(gap, Gap) and gap[:2] == (
            sum(map(len, members[:corrupt_index])),
            corrupt_member,
        )
        expected_blocks = [
            random_text(record_id, 30).encode()
            for record_id in range(5)
            if record_id != corrupt_index
        ]
        assert [item.block for item in items] == expected_blocks


def test_each_validation_check_reports_failure_reason():
    valid_record = make_warc_record(1)
    invalid_records_by_reason = {
        "no version line": b"garbage",
        "malformed header": valid_record.replace(b"WARC-Type:", b"WARC-Type"),
        "missing mandatory field": valid_record.replace(b"WARC-Date", b"WARC-Data"),
        "wrong content length": valid_record.replace(
            b"Content-Length: ", b"Content-Length: 9"
        ),
        "wrong block digest": valid_record[:-6] + b"!" + valid_record[-5:],
        "corrupt gzip member": gzip.compress(valid_record)[:-8] + bytes(8),
        "oversized gzip member": gzip.compress(make_warc_record(1, bytes(MAX_BYTES))),
        "oversized record": make_warc_record(1, bytes(MAX_BYTES + 1)),
    }
    for reason, data in invalid_records_by_reason.items():
        assert summary(
            make_warc_record(0) + data + gzip.compress(make_warc_record(2))
        ) == [0, reason, 2]
    assert summary(gzip.compress(valid_record)[:-1]) == ["truncated gzip member"]
    assert summary(b"") == []


def test_resynchronizes_after_gap_of_any_length():
    for length in range(8170, 8210):
        assert summary(bytes(length) + make_warc_record(1)) == ["no version line", 1]
    assert summary(bytes(17 << 20) + make_warc_record(1)) == ["no version line"] * 2 + [
        1
    ]


def test_handles_nested_archives_folded_headers_and_whole_file_gzip():
    nested_record = make_warc_record(
        1, make_warc_record(8) + gzip.compress(make_warc_record(9))
    )
    folded_header_record = make_warc_record(2).replace(
        b"WARC-Record-ID: ", b"warc-record-id:\r\n\t"
    )
    assert summary(nested_record + folded_header_record) == [1, 2]
    assert summary(gzip.compress(nested_record + b"??" + folded_header_record)) == [
        1,
        "no version line",
        2,
    ]


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, large_scale_plans, min_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        "x" * (17 << 20),
    ]
    pages = [
        (n, f"http://é.example/{n}\r\nWARC-Type: x", text)
        for n, text in enumerate(texts, -2)
    ]
    pages += [(None, None, "one"), (None, None, "alone"), *[(99, "u", "thrice")] * 3]
    archive_dir = tmp_path / "crawl"
    write_archives(make_pages_df(spark, pages), str(archive_dir), min_bytes)

    records_df = read_archives(spark, str(archive_dir))
    assert collect_row_counts(resolve_revisits(records_df)) == reference_records(
        pages, min_bytes
    )
    payloads = {
        bytes(row.payload)
        for row in records_df.filter("record_type <> 'revisit'").collect()
    }
    assert payloads == {(html or "").encode() for _, _, html in pages}
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: re") == len(pages)


def test_quarantines_gaps_and_retains_orphaned_revisits(spark, tmp_path):
    pages = [
        (1, "u", random_text(1)),
        (2, "u", random_text(1)),
        (3, "u", random_text(3)),
    ]
    write_archives(make_pages_df(spark, pages), str(tmp_path / "crawl"))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("crawl/*.gz")
    )
    corrupt_archive = decompressed.replace(
        random_text(1).encode(), random_text(1).upper().encode()
    )
    (tmp_path / "damaged.warc").write_bytes(corrupt_archive)

    records_df = salvage_archives(
        spark.read.load(str(tmp_path / "damaged.warc"), "binaryFile")
    )
    streamed_df = read_archives(spark, str(tmp_path))
    assert collect_row_counts(
        records_df.select("offset", "damage")
    ) == collect_row_counts(streamed_df.select("offset", "damage"))
    quarantine_gaps(records_df, str(tmp_path / "gaps"))
    (gap,) = spark.read.parquet(str(tmp_path / "gaps")).collect()
    assert gap.damage == "wrong block digest"
    assert gap.payload == corrupt_archive[gap.offset : gap.offset + gap.length]
    resolved_df = resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "record_type"
    )
    assert collect_row_counts(resolved_df).keys() == {
        (1, None, "revisit"),
        (3, len(random_text(3)), "response"),
    }


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(2)

    def maybe_truncate(member):
        return member if rng.random() < 0.7 else member[: rng.randrange(len(member))]

    inner_archive = b"".join(map(make_warc_record, range(100, 120)))
    archives = {
        "plain.warc": b"".join(
            maybe_truncate(make_warc_record(record_id)) for record_id in range(60)
        ),
        "members.warc.gz": b"".join(
            maybe_truncate(gzip.compress(make_warc_record(record_id)))
            for record_id in range(60)
        ),
        "long.warc": bytes(3000)
        + make_warc_record(1, b"x" * 5000)
        + bytes(4000)
        + make_warc_record(2)
        + bytes(2500),
        "nested.warc": inner_archive
        + make_warc_record(1, inner_archive)
        + inner_archive,
        "one_member.warc.gz": gzip.compress(inner_archive),
        "junk.warc": bytes(5000),
        "small.warc": make_warc_record(1),
        "empty.warc": b"",
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)

    def read_record_counts(**options):
        records_df = read_archives(spark, str(tmp_path), with_content=False, **options)
        return collect_row_counts(records_df.drop("headers"))

    assert read_record_counts(part_bytes=1000) == read_record_counts()
    splits = split_archives(
        list_folder_files(spark, str(tmp_path)), part_bytes=1000
    ).collect()
    split_counts = Counter(split.path.rpartition("/")[2] for split in splits)
    assert min(split_counts["plain.warc"], split_counts["members.warc.gz"]) > 10
    assert 1 < split_counts["nested.warc"] <= len(inner_archive) // 1000 + 3


def test_round_trip_through_hadoop_only_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.crawls.link./data", tmp_path.as_uri())
    archive_dir = "viewfs://crawls/data/crawl"
    pages = [
        (n, "u", text) for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ]
    write_archives(make_pages_df(spark, pages), archive_dir)
    assert collect_row_counts(
        resolve_revisits(read_archives(spark, archive_dir))
    ) == reference_records(pages)

    (tmp_path / "crawl" / "_late.warc").write_bytes(make_warc_record(1))
    with pytest.raises(ValueError, match="_late.warc"):
        read_archives(spark, archive_dir)


def test_handles_empty_input(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "crawl"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "crawl"))).collect() == []
    )


def test_query_matches_brute_force(spark, data_dir):
    pages = [tuple(page.values()) for page in read_table_rows(data_dir, "pages")]
    assert collect_row_counts(archived_pages(spark, data_dir)) == reference_records(
        pages
    )
