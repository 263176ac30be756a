import hashlib
import textwrap

from callweave.llm.jobs import find_licenses, read_table
from callweave.llm.known_licenses import LICENSE_TEXTS
from callweave.llm.licenses import scan_licenses
from tests.llm.made_up import to_multiset, table, with_edge_case_rows

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def collect_matches(spark, texts, catalog_df=None):
    results = sorted(
        scan_licenses(table(spark, enumerate(texts)), catalog_df).collect()
    )
    return [list(map(tuple, row.matches)) for row in results]


def test_detects_licenses_across_formatting_and_spelling_variants(spark):
    rewrapped = textwrap.indent(textwrap.fill(LICENSE_TEXTS["MIT"].upper(), 50), " * ")
    respelled = (
        LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
    )
    bulleted = LICENSE_TEXTS["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "(b) ")
    texts = [
        f"MIT License\r\n\r\nCopyright (c) 2031 Nobody Made-Up\r\n\r\n{LICENSE_TEXTS['MIT']}",
        f"/* © 2031 Nobody\n{rewrapped}\n */",
        respelled.replace('"', "“"),
        f"Copyright 2031 Nobody\nAll rights reserved.\n{bulleted.replace('holder', 'owner')}",
    ]
    matches = collect_matches(spark, texts)
    full_text_licenses = [
        [name for scope, _, name in doc_matches if scope == "text"]
        for doc_matches in matches
    ]
    assert full_text_licenses == [["MIT"], ["MIT"], ["MIT"], ["BSD-3-Clause"]]


def test_matches_at_widest_scope_and_rejects_altered_wording(spark):
    texts = [
        "prose\nReleased under the MIT licence\nprose",
        f"prose\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n" + "very long " * 200_000,
        "SPDX-License-Identifier: Apache-2.0",
        "Not released under the MIT License.",
        LICENSE_TEXTS["MIT"].replace("without restriction", "with restriction"),
    ]
    assert collect_matches(spark, texts) == [
        [("line", 1, "MIT")],
        [("paragraph", 1, "MPL-2.0")],
        [("text", 0, "Apache-2.0")],
        [],
        [],
    ]


def test_custom_license_catalog(spark):
    entries = [
        ("A", "Use at will."),
        ("B", "use at will"),
        ("C", None),
        ("D", "?"),
        (None, "x"),
    ]
    catalog_df = table(spark, entries, "name STRING, text STRING").selectExpr(
        "name license", "text"
    )
    matches = collect_matches(spark, ["USE AT WILL", None, "x"], catalog_df)
    assert matches == [[("text", 0, "A"), ("text", 0, "B")], [], []]


def test_preserves_edge_case_rows_and_handles_empty_table(spark):
    rows = with_edge_case_rows(["a", "b", "c"])
    results = scan_licenses(table(spark, rows)).collect()
    assert to_multiset((row.doc_id, row.licenses) for row in results) == to_multiset(
        (n, []) for n, _ in rows
    )
    [null_text_row] = [row for row in results if row.doc_id == 3]
    assert null_text_row.canonical_sha256 == hashlib.sha256().hexdigest()
    assert scan_licenses(table(spark, [])).collect() == []


def test_job_detects_license_notices(spark, sample_dir):
    rows = (
        find_licenses(spark, sample_dir)
        .join(read_table(spark, sample_dir), "doc_id")
        .collect()
    )
    assert any(row.licenses for row in rows)
    for row in rows:
        assert set(row.licenses) == set(map(NOTICES.get, row.text.split("\n"))) - {None}
