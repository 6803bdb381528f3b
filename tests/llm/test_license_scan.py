"""Tests for license detection across formatting variants. All copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_column,
    make_docs,
    generate_text,
)
from tests.support import assert_rows_equal, get_executed_plan
from wearwatch.llm import queries
from wearwatch.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    RESTRICTED,
    LICENSE_TEXTS,
    KnownDigest,
    KnownLicense,
)
from wearwatch.llm.license_scan import canonical_digest, scan_licenses

RESERVED_LICENSE_ID = ALL_RIGHTS_RESERVED.license_id

# Long licenses, keyed by their file names on a Debian system.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LONG_LICENSES = {
    "Artistic": "Artistic-1.0-Perl",
    **{
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
}


def as_comment(text: str) -> str:
    """Format text as a rewrapped, uppercase block comment with British spelling and a copyright header."""
    variant = (
        text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace('"', "“")
        .replace("1. ", "* ")
        .upper()
    )
    body = "\n\n".join(
        textwrap.fill(paragraph, 53) for paragraph in variant.split("\n\n")
    )
    full_text = f"Copyright (c) 2019-2024 Example Ltd\n© A. Author\nAll rights reserved.\n\n{body}"
    return (
        "/*\r\n" + "".join(f" * {line}\r\n" for line in full_text.split("\n")) + " */"
    )


def test_detects_reformatted_full_text_of_every_known_license(spark):
    result = scan_licenses(
        make_docs(spark, map(as_comment, LICENSE_TEXTS.values()))
    ).drop("category")
    assert_rows_equal(
        result,
        [
            (doc_id, [license_id], True)
            for doc_id, license_id in enumerate(LICENSE_TEXTS)
        ],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the licence texts of a Debian system",
)
def test_detects_full_text_of_long_licenses_with_and_without_appendix(spark):
    cases = {}
    for filename, license_id in LONG_LICENSES.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        variant = "Copyright 2024 Example Ltd\n" + textwrap.indent(
            text.replace("icense", "icence").upper(), "# "
        )
        cases |= dict.fromkeys([text, terms, variant], license_id)
    result = scan_licenses(make_docs(spark, cases)).drop("category")
    assert_rows_equal(
        result,
        [
            (doc_id, [license_id], True)
            for doc_id, license_id in enumerate(cases.values())
        ],
    )
    amended_docs = make_docs(
        spark, [f"{text}\nNot for commercial use." for text in cases]
    )
    assert scan_licenses(amended_docs).where("is_license_text").isEmpty()


def test_distinguishes_similar_licenses_embedded_in_longer_text(spark):
    docs = make_docs(
        spark,
        [
            f"{generate_text(1)}\n\n{as_comment(text)}\n\n{generate_text(2)}"
            for text in LICENSE_TEXTS.values()
        ],
    )
    assert_rows_equal(
        scan_licenses(docs).drop("category"),
        [
            (doc_id, [license_id], False)
            for doc_id, license_id in enumerate(LICENSE_TEXTS)
        ],
    )


def test_detects_embedded_notices_and_headers_and_ignores_near_matches(spark):
    cases = {
        f"The MIT License (MIT)\n\nCopyright 2020 Example\n\n{LICENSE_TEXTS['MIT']}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"{as_comment(LICENSE_TEXTS['Apache-2.0'])}\n\nint main() {{}}": (
            ["Apache-2.0"],
            "permissive",
            False,
        ),
        f"{LONG_TEXT}\n// SPDX-License-Identifier: MPL-2.0": (
            ["MPL-2.0"],
            "weak copyleft",
            False,
        ),
        f"{generate_text(1)}\nCopyright 2021 Example. All rights reserved.": (
            [RESERVED_LICENSE_ID],
            "restricted",
            False,
        ),
        "Released under the ISC licence.\nLicensed under CC BY-SA 4.0": (
            ["CC-BY-SA-4.0", "ISC"],
            "copyleft",
            False,
        ),
        "All rights reserved": ([RESERVED_LICENSE_ID], "restricted", True),
        "This work is not licensed under the MIT License.": ([], None, False),
        LICENSE_TEXTS["MPL-2.0"].replace("is subject", "is not subject"): (
            [],
            None,
            False,
        ),
    }
    assert_rows_equal(
        scan_licenses(make_docs(spark, cases)),
        [(n, *expected) for n, expected in enumerate(cases.values())],
    )


def test_query_detects_every_notice_without_python_udfs(
    spark, sample_dir, sample_texts
):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": RESERVED_LICENSE_ID,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (doc_id, "".join({notices.get(line, "") for line in text.split("\n")}))
        for doc_id, text in sample_texts.items()
    ]
    result = queries.licenses(spark, sample_dir)
    assert_rows_equal(result.select("doc_id", "licenses"), expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_supports_custom_catalog(spark):
    catalog = [
        KnownLicense(
            "LicenseRef-House", RESTRICTED, "For use within the organisation only."
        )
    ]
    docs = make_docs(
        spark, ["FOR USE WITHIN THE ORGANIZATION ONLY", LICENSE_TEXTS["MIT"]]
    )
    assert collect_column(scan_licenses(docs, catalog), "licenses") == [
        ["LicenseRef-House"],
        [],
    ]


def test_digest_match_takes_precedence_over_quoted_licenses(spark):
    text = "House terms. Do not mark files with\nSee the other terms."
    (digest,) = spark.range(1).select(canonical_digest(lit(text))).first()
    catalog = [
        KnownDigest("House", RESTRICTED, digest),
        KnownLicense("Other", RESTRICTED, "See the other terms."),
    ]
    docs = make_docs(spark, [text.upper(), f"Old {text}"])
    assert collect_column(scan_licenses(docs, catalog), "licenses") == [
        ["House"],
        ["Other"],
    ]
    assert collect_column(scan_licenses(docs, catalog[:1]), "licenses") == [
        ["House"],
        [],
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_rows_equal(
        scan_licenses(odd_docs),
        [(doc_id, [], None, False) for doc_id, _ in set(EDGE_CASE_ROWS)],
    )
    assert scan_licenses(no_docs).collect() == []
