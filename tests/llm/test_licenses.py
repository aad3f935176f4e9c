import random
import re

import pyarrow as pa
import pytest

from forecourt.llm.license_templates import Template, standard_templates
from forecourt.llm.licenses import LicenseScanner, license_scan, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    read_table_rows,
)


def scan(texts, scanner=None):
    return (scanner or LicenseScanner())(pa.array(texts)).to_pylist()


def test_detects_every_template_at_every_alignment():
    cases = [
        (template, offset) for template in standard_templates() for offset in range(5)
    ]
    texts = [
        f"{random_text(n, n)} é {template.text.upper()}\n{random_text(9, n)}"
        for template, n in cases
    ]
    for (template, _), text, matches in zip(cases, texts, scan(texts)):
        (match,) = matches
        assert (match["license"], match["containment"]) == (template.license, 1.0)
        assert text[match["start"] : match["end"]] == template.text.upper().rstrip(".")


def test_lsh_banding_matches_brute_force_on_edited_passages():
    rng = random.Random(13)
    templates = [
        Template(str(n), "permissive", random_text(n, rng.randint(3, 60)))
        for n in range(40)
    ]
    cases = []
    for i in range(3000):
        template = rng.choice(templates)
        words = template.text.split()
        edited_words = [word if rng.random() > 0.09 else "0" for word in words]
        n_shared_bigrams = len(
            set(zip(words, words[1:])) & set(zip(edited_words, edited_words[1:]))
        )
        n_bigrams = len(words) - 1
        expected = (
            [(template.license, n_shared_bigrams / n_bigrams)]
            if 5 * n_shared_bigrams >= 4 * n_bigrams
            else []
        )
        cases.append(
            (" ".join([random_text(100 + i, i % 9), *edited_words, "1 2"]), expected)
        )
    actual = scan([text for text, _ in cases], LicenseScanner(templates))
    assert [
        [(m["license"], m["containment"]) for m in matches] for matches in actual
    ] == [expected for _, expected in cases]


def test_ignores_scattered_words_and_incidental_mentions():
    scattered_text = f" {random_text(1, 9)} ".join(
        ["released under", "under the", "the MIT", "MIT License"]
    )
    assert scan(
        [scattered_text, "All rights of way are reserved", "a driving license"]
    ) == [[], [], []]


def test_spdx_tags_resolve_to_most_specific_license():
    expected_by_tag = {
        "MIT": ("MIT", "permissive"),
        "BSD-3-Clause": ("BSD", "permissive"),
        "GPL-2.0-or-later": ("GPL-2.0", "copyleft"),
        "GPL-1.0-only": ("GPL", "copyleft"),
        "CC-BY-NC-SA-4.0": ("CC-BY-NC-SA-4.0", "non-commercial"),
    }
    actual = scan(
        [
            f"/* SPDX-License-Identifier: {tag} */\nint main() {{}}"
            for tag in expected_by_tag
        ]
    )
    assert [(match["license"], match["usage"]) for (match,) in actual] == list(
        expected_by_tag.values()
    )
    assert scan(["# SPDX-License-Identifier: LicenseRef-Own"]) == [[]]


def test_rejects_invalid_settings():
    for settings in (
        {"templates": []},
        {"min_containment": 0},
        {"collision_probability": 1},
    ):
        with pytest.raises(ValueError):
            LicenseScanner(**settings)


def test_handles_edge_case_rows_and_notices_at_both_ends_of_long_text(spark):
    long_text = f"😀 All rights reserved. {random_text(1, 120_000)} Licensed under CC BY-NC-SA 4.0"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    results = (
        scan_licenses(documents(spark, rows))
        .select("doc_id", "license_matches")
        .collect()
    )
    assert len(results) == len(rows)
    for doc_id, matches in results:
        expected_notices = [
            ("All-Rights-Reserved", 21),
            ("CC-BY-NC-SA-4.0", len(long_text)),
        ]
        assert [(match.license, match.end) for match in matches] == expected_notices * (
            doc_id is None
        )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_notices_found_by_text_search(spark, data_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }
    result_df = license_scan(spark, data_dir)
    rows_by_doc_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_table_rows(data_dir, "documents"):
        row = rows_by_doc_id[doc["doc_id"]]
        assert {name for name in notices if notices[name] in doc["text"]} <= set(
            row.licenses
        )
        assert not row.licenses or re.search("(?i)license|rights|CC BY", doc["text"])
        assert (row.usage is None) == (not row.licenses)
    assert "Exchange" not in get_physical_plan(result_df)
