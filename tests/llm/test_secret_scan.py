"""Tests for secret patterns and sliding-window entropy against brute-force references. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    digest,
    collect_column,
    make_docs,
)
from tests.support import assert_rows_equal
from wearwatch.llm import queries
from wearwatch.llm.secret_scan import (
    ALLOW_LIST,
    PATTERN_KINDS,
    scan_secrets,
    window_entropies,
)

FAKE_SECRET = "q7Zp2LmX9vRt4KbN8sYc3HwD"


def find_pattern_matches(text: str) -> list[tuple]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[0], PATTERN_KINDS.index(span[2])))


@given(st.text("abcXY01", max_size=60), st.integers(1, 24))
def test_incremental_entropy_matches_brute_force(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_secrets_query_reports_only_pattern_matches_in_prose(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = find_pattern_matches(text)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        counts = (sum(span[2] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (doc_id, *counts, digest(formatted_spans), ",".join(formatted_spans))
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secrets(spark, sample_dir), expected)


def test_pattern_spans_match_brute_force_on_fuzzed_text(spark):
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "token",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "ABCDEF",
        "a1" * 8,
        "é😀",
        "x",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(500)
    ]
    spans_per_doc = collect_column(scan_secrets(make_docs(spark, texts)), "spans")
    for text, spans in zip(texts, spans_per_doc, strict=True):
        assert [span[:3] for span in spans if span.found_by == "pattern"] == sorted(
            find_pattern_matches(text)
        )


def test_detects_random_keys_by_entropy(spark):
    rng = random.Random(5)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ]
    texts = [
        f"é {''.join(rng.choices(alphabet, k=32))}."
        for alphabet in alphabets
        for _ in range(100)
    ]
    assert (
        collect_column(scan_secrets(make_docs(spark, texts)), "redacted_text").count(
            "é [SECRET]."
        )
        >= 294
    )


def test_redacts_padded_and_trailing_keys_without_false_positives(spark):
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        f"sha384-{FAKE_SECRET}",
        "getUserAccountByEmailAddress",
        "src/main/java/org/apache/spark/sql/v2/DataFrameWriter",
        "thequickbrownfoxjumpsoverthelazydog",
        f"public_{FAKE_SECRET}",
        "Ab1" * 20,
    ]
    secret_texts = [
        f"{'A' * 200}{FAKE_SECRET}{'A' * 200}",
        f'token = "{"0f" * 20}"',
        f"{LONG_TEXT} {FAKE_SECRET}",
    ]
    scanned_df = scan_secrets(
        make_docs(spark, benign_texts + secret_texts),
        allow_list=[*ALLOW_LIST, "public_.*"],
    )
    assert collect_column(scanned_df, "redacted_text") == [
        *benign_texts,
        "[SECRET]",
        '[SECRET]"',
        f"{LONG_TEXT} [SECRET]",
    ]


def test_redacts_random_key_adjacent_to_pattern_match(spark):
    # All three keys are fake.
    access_key = "AKIA" + "Q7" * 8
    hex_key = "5f" * 16
    random_key = "q8Zr2LmX0vTb7KdW4nYc9HsJ3pGf6AeU"
    docs = make_docs(
        spark,
        [
            f"{access_key}/{random_key}",
            f"use {random_key}_{hex_key}_{random_key} now",
            f"builds/nightly/{hex_key}",
        ],
    )
    expected = [
        "[SECRET][SECRET]",
        "use [SECRET][SECRET][SECRET] now",
        "builds/nightly/[SECRET]",
    ]
    assert collect_column(scan_secrets(docs), "redacted_text") == expected


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    scanned_df = scan_secrets(odd_docs).select(
        "doc_id", "spans", "redacted_text", "kept"
    )
    assert_rows_equal(
        scanned_df, [(doc_id, [], text, "mine") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert scan_secrets(no_docs).collect() == []
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", f"concat(string(x'FF'), ' {FAKE_SECRET}') AS text"
    )
    assert collect_column(scan_secrets(invalid_utf8_df), "redacted_text") == [
        "� [SECRET]"
    ]
