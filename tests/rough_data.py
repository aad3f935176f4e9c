"""Add synthetic edge-case rows to a copy of the input tables."""

import codecs
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources.tables import INPUT_SCHEMAS
from tests.support import (
    CLEAN_ROW,
    HEADER,
    make_csv_bytes,
    make_observation,
    make_zip_bytes,
)

BASE_TIMESTAMP = datetime(2022, 8, 1, 1, 30, tzinfo=UTC)

# Keep cardinality low so that ties, duplicates and exact threshold values occur often.
_COLUMN_VALUES = {
    "region": ["SE", "SE", "S", "se", None],
    "state": ["SP", "SP", "SP", "PR", "", None],
    "city": ["SÃO JOÃO", "SÃO JOÃO", "SA\u0303O JOA\u0303O", " sao  joao ", None],
    "station_name": [
        "POSTO ALFA",
        "Posto Álfa.",
        "POSTO BETA",
        "A",
        "AB C",
        "--",
        None,
    ],
    "station_id": [
        "1",
        "1",
        "1",
        "01",
        "0-1",
        "x",
        "",
        "\uff5e",
        "\U0001f600",
        " 1",
        None,
    ],
    "street": ["RUA UM", " rua um ", 'RUA "DOIS"; FUNDOS', None],
    "street_number": ["10", "010", "S/N", "0", " 7 ", None],
    "address_extra": [None, None, "", "A\nB", "C:\\"],
    "district": ["CENTRO", "CENTRO", "CENTRO", None],
    "postal_code": ["13000-001", "13000001", "-", None],
    "product": ["GASOLINA", "GASOLINA", "GASOLINA", "ETANOL", "gasolina", None],
    "sale_price": [
        "4",
        "4,00",
        "4.6",
        "3,4",
        "2,8",
        "4,04",
        " 4,8 ",
        "40",
        "0",
        "-4",
        "1e3",
        None,
    ],
    "purchase_price": ["2", "4", "4,1", "8", "0", "NaN", None, None],
    "unit": ["R$ / litro", "R$ / m³", None],
    "brand": ["BRANCA", "RAIZEN", "VIBRA", "Raizen", None],
}
_EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2021",
    "1/2/2021",
    "01/01/0000",
    "15/06/1900",
    "04/11/2018",
]

_MANIFESTS = [
    None,
    "",
    "null",
    '"text"',
    '[{"a": {"path": "p.csv", "name": "n.csv"}}]',
    '{"a": {"path": "p.csv", "name": "n.csv"}, "b": {"pa',
    '{"a": {"path": "p.csv", "name": "n.csv"}} left over',
    '{"a": {"path": "p.csv", "name": "n.csv"}}, {"end": ""}',
    "{'a': {'path': 'p.csv', 'name': 'n.csv'}}",
    '{"a": {"path": "old.csv", "name": "o.csv"}, "a": {"path": "new.zip", "name": "n.2.csv"}}',
    '{"a": {"path": "old.csv", "name": "o.csv"}, "a": 1, "b": null, "c": [], "d": "{}"}',
    '{"a": {"path": 5, "name": {"x": "y"}, "more": 1}, "b": {}, "": {"name": "only.csv"}}',
    r' { "é\"": {"path": "no_dot\\", "name": "\u00e9 \"q\".csv", "Path": "other"} } ',
]


def make_edge_case_files() -> dict[str, bytes]:
    """Return the contents of deliberately corrupt and unusual files, keyed by path."""
    base_csv = make_csv_bytes(
        make_observation("04/01/2021"),
        make_observation("04/01/2021"),
        make_observation("1/2/2021", "n/d"),
    )
    uncompressed_zip = make_zip_bytes({"a.csv": base_csv}, zipfile.ZIP_STORED)
    return {
        "odd/good.v2.csv": base_csv,
        "odd/empty.csv": b"",
        "odd/mark_only.csv": codecs.BOM_UTF8,
        "odd/header_only.csv": HEADER.encode(),
        "odd/late_header.csv": codecs.BOM_UTF8
        + b"\r\n\n"
        + base_csv.replace(b"\n", b"\r\n\r\n"),
        "odd/ragged.csv": base_csv + b";;;\n \n" + b"x;" * 20 + b"\nSE;SP\r",
        "odd/quotes.csv": base_csv + b'"a;b";"";"say ""hi""";5" pipe;"open;x\n"a"b;c\n',
        "odd/latin.csv": base_csv + "SE;SP;SÃO JOÃO;AÇÃO;1;R\xe3\xba".encode("latin-1"),
        "odd/reversed.csv": b"\n".join(
            b";".join(line.split(b";")[::-1]) for line in base_csv.split(b"\n")
        ),
        "odd/twice.csv": b'Cep;"Produto";Cep;\n1;2;3;4\n',
        "odd/nested.zip": make_zip_bytes({"../in/z.csv": base_csv, "a.csv": b"other"}),
        "odd/folder_first.zip": make_zip_bytes({"in/": b"", "in/a.csv": base_csv}),
        "odd/cut.zip": uncompressed_zip[:-30],
        "odd/bad_checksum.zip": uncompressed_zip.replace(b"n/d", b"n/x"),
        "odd/no_bytes.zip": b"",
    }


def _rows(rng: random.Random, count: int) -> list[dict]:
    def random_date() -> str | None:
        if rng.random() < 0.05:
            return rng.choice(_EDGE_CASE_DATES)
        return f"{date(2021, 10, 1) + timedelta(rng.randrange(0, 160, 2)):%d/%m/%Y}"

    rows = [
        {
            "collected_on": random_date(),
            **{name: rng.choice(values) for name, values in _COLUMN_VALUES.items()},
        }
        for _ in range(count)
    ]
    return [*rows, *rows[:100], *[CLEAN_ROW] * 50, {}, {}]


def _generate_runs(rng: random.Random) -> list[dict]:
    def random_result() -> dict | None:
        rule, column = rng.choice(
            [("not_null", "city"), ("row_count", None), (None, None)]
        )
        result = {
            "rule": rule,
            "column_name": column,
            "success": rng.choice([True, False, None]),
        }
        return result if rng.random() < 0.9 else None

    return [
        {
            "run_id": -run_id,
            "run_at": BASE_TIMESTAMP + timedelta(minutes=rng.randrange(0, 600, 20)),
            "batch": rng.choice(["busy", "busy", "Busy"]),
            "results": rng.choice(
                [None, [], *[[random_result() for _ in range(4)]] * 6]
            ),
        }
        for run_id in range(1, 200)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables from `source_dir` to `target_dir`, appending edge-case rows."""
    rng = random.Random(7)
    files = make_edge_case_files()
    manifest_entries = ", ".join(
        f'"{path}": {{"path": "{path}", "name": "{Path(path).stem}.csv"}}'
        for path in files
    )
    extra_rows = {
        "survey_rows": [
            {**row, "file_name": rng.choice(["odd.csv", "odd.2.csv", "_a b/c"])}
            for row in _rows(rng, 4000)
        ],
        "survey_updates": [
            {**row, "delivery_no": rng.randint(1, 7), "received_at": BASE_TIMESTAMP}
            for row in [
                *_rows(rng, 1500),
                *_rows(rng, 200),
                make_observation("01/08/2022"),
            ]
        ],
        "manifests": [
            {"manifest_id": -number, "body": body}
            for number, body in enumerate([*_MANIFESTS, f"{{{manifest_entries}}}"], 1)
        ],
        "source_files": [
            {
                "path": path,
                "fetched_at": BASE_TIMESTAMP.replace(year=2020 + n % 3),
                "content": content,
            }
            for n, (path, content) in enumerate(files.items())
        ],
        "landing_listing": [
            {"path": "only.csv", "size_bytes": 0, "modified_at": BASE_TIMESTAMP}
        ],
        "warehouse_stations": [
            {"brand": "BRANCA"},
            {"station_id": "x"},
            {"station_id": "gone"},
        ],
        "validation_runs": _generate_runs(rng),
        "quality_rules": [
            {"rule_id": -1, "suite": "odd", "rule": "in_set", "column_name": "unit"},
            {"rule_id": -2, "suite": "odd", "rule": "not_null", "column_name": "CITY"},
            {
                "rule_id": -3,
                "suite": "odd",
                "rule": "not_null",
                "column_name": "file_name",
            },
            {
                "rule_id": -4,
                "suite": "open",
                "rule": "row_count",
                "column_name": "nothing",
            },
            {
                "rule_id": -5,
                "suite": "odd",
                "rule": "price_range",
                "column_name": "street_number",
            },
        ],
        "dashboard_views": [
            {"view_id": -1, "products": [None], "brands": ["Raizen", "Raizen"]}
        ],
    }
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        augmented_table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(
            augmented_table, target_dir / f"{name}.parquet", row_group_size=20_000
        )
