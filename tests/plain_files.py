"""Simple, unoptimized reference reader for fetched files, used to verify the Spark readers."""

import codecs
import io
import zipfile
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow.parquet as pq

from forecourt.schema import CODE_LISTS, HEADER_NAMES, REQUIRED_COLUMNS

EXPECTED_HEADER = list(HEADER_NAMES.values())


def split(line: str) -> list[str]:
    """Split a semicolon-delimited line into fields, parsing quotes character by character."""
    fields, start = [], 0
    while start <= len(line):
        end = start + 1
        while line[start:].startswith('"') and end < len(line):
            if line[end : end + 2] == '""':
                end += 2
            elif line[end] == '"':
                break
            else:
                end += 1
        if line[start:].startswith('"') and line[end : end + 2] in ('"', '";'):
            fields.append(line[start + 1 : end].replace('""', '"'))
            start = end + 2
        else:
            fields.append(line[start:].partition(";")[0])
            start += len(fields[-1]) + 1
    return fields


@dataclass
class ReferenceFile:
    path: str
    fetched_at: datetime
    content: bytes
    member_name: str | None = None
    payload: bytes | None = None
    header_line: str | None = None
    header: list[str] = field(default_factory=list)
    lines: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self):
        self.payload = self.content
        if self.path.endswith(".zip"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(self.content))
                self.member_name = archive.namelist()[0]
                self.payload = archive.read(self.member_name)
            except (zipfile.BadZipFile, IndexError):
                self.payload = None
                return
        escaped_text = self.payload.removeprefix(codecs.BOM_UTF8).decode(
            "utf-8", "surrogateescape"
        )
        text = "".join(
            "\ufffd" if "\udc80" <= c <= "\udcff" else c for c in escaped_text
        )
        numbered_lines = enumerate(text.replace("\r\n", "\n").split("\n"), 1)
        if non_empty_lines := [
            (line_number, line) for line_number, line in numbered_lines if line
        ]:
            self.header_line, self.lines = non_empty_lines[0][1], non_empty_lines[1:]
            self.header = split(self.header_line)

    @property
    def is_loadable(self) -> bool:
        return set(EXPECTED_HEADER) <= set(self.header)

    @property
    def records(self) -> list[dict]:
        raw_rows = [
            dict(reversed(list(zip(self.header, split(line)))))
            for _, line in self.lines
        ]
        return [
            {c: row.get(name) or None for c, name in HEADER_NAMES.items()}
            for row in raw_rows
        ]

    @property
    def outcomes(self) -> list[tuple]:
        """Return (rule, column, success, unexpected count) for each of the 15 bronze rules."""
        records = self.records
        unexpected_counts = {
            ("not_null", c): sum(r[c] is None for r in records)
            for c in REQUIRED_COLUMNS
        }
        for column, codes in CODE_LISTS.items():
            unexpected_counts["in_set", column] = sum(
                r[column] not in (None, *codes) for r in records
            )
        applicable_counts = {
            rule: n
            for rule, n in unexpected_counts.items()
            if HEADER_NAMES[rule[1]] in self.header
        }
        return [
            *(
                (*rule, applicable_counts.get(rule) == 0, applicable_counts.get(rule))
                for rule in unexpected_counts
            ),
            ("row_count", None, 100_000 <= len(records) <= 1_000_000, None),
            ("columns", None, self.header == EXPECTED_HEADER, None),
        ]


def load_reference_files(data_dir: str, *suffixes: str) -> list[ReferenceFile]:
    """Load the fetched files in `data_dir` that match any of `suffixes` (default: .csv and .zip)."""
    rows = pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    return [
        ReferenceFile(**row)
        for row in rows
        if row["path"].endswith(suffixes or (".csv", ".zip"))
    ]
