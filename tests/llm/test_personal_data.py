"""Tests for PII patterns and decoding against brute force, and for the tagger on unseen text. All PII is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    peak_bytes_per_character,
    digest,
    make_df,
    collect_column,
    make_docs,
    generate_text,
)
from tests.support import assert_rows_equal
from wearwatch.llm import queries
from wearwatch.llm.blocks import TextBlock
from wearwatch.llm.personal_data import fit_tagger, scan_personal_data
from wearwatch.llm.personal_examples import build_weakly_labelled_examples
from wearwatch.llm.personal_patterns import KINDS, find_pattern_spans, is_plausible_pii
from wearwatch.llm.tagger import (
    STRIDE,
    Tagger,
    decode_best_path,
    compute_loss_and_gradient,
    predict_tags,
    init_tagger,
)

OBFUSCATED_PII = {
    "maria at example dot org": "[EMAIL]",
    "j.doe [at] example [dot] com": "[EMAIL]",
    "192[.]0[.]2[.]44": "[IP]",
    "4111.1111.1111.1111": "[CARD]",
    "(202) 555-0143": "[PHONE]",
}


def find_regex_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + n % 2), 10))
                for n, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        build_weakly_labelled_examples(
            make_docs(spark, [generate_text(seed) for seed in range(2000)])
        )
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é07",
                "25",
                "256",
                "1.2.",
                "a@b.c",
                "4111111111111111",
                "+1202555",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts)
    actual = [
        span[:3]
        for _, _, spans in find_pattern_spans(TextBlock(pa.array([text])))
        for span in spans
    ]
    assert actual == sorted(find_regex_matches(text))


def test_patterns_take_linear_time_on_long_runs():
    assert (
        list(
            find_pattern_spans(
                TextBlock(pa.array(["@" + "a" * 500_000, "1" * 500_000 + ".1.1.1"]))
            )
        )
        == []
    )


def test_common_tld_is_required_only_for_spelled_out_emails():
    addresses = [
        "maria at example dot org",
        "Maria at example.co.UK",
        "maria [at] example [dot] it",
        "m @ example.in",
    ]
    assert all(is_plausible_pii("email", value) for value in addresses)
    assert not any(
        is_plausible_pii("email", value)
        for value in ["Look at the dot on", "meet at noon.Then", "maria at org"]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = Tagger(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in init_tagger(2, hidden=3, embedded=2)
        )
    )
    symbols = rng.integers(97, 101, (6, 4))
    tags = rng.integers(0, 5, (6, 4))
    for name, gradient in (
        compute_loss_and_gradient(weights, symbols, tags)[1]._asdict().items()
    ):
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        weights_plus, weights_minus = (
            weights._replace(**{name: getattr(weights, name) + step})
            for step in (perturbation, -perturbation)
        )
        loss_delta = (
            compute_loss_and_gradient(weights_plus, symbols, tags)[0]
            - compute_loss_and_gradient(weights_minus, symbols, tags)[0]
        )
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-5
        )


@pytest.mark.parametrize("seed", range(20))
def test_skipping_non_pii_runs_and_batching_preserve_viterbi_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 3, (300, 5))
    transitions = rng.normal(0, 1, (5, 5))
    emissions[:, 0] += seed / 2
    best_scores, paths = transitions[0] + emissions[0], [[tag] for tag in range(5)]
    for emission in emissions[1:]:
        candidates = best_scores[:, None] + transitions
        best_scores, paths = candidates.max(axis=0) + emission, [
            [*paths[prev_tag], tag]
            for tag, prev_tag in enumerate(candidates.argmax(axis=0))
        ]
    for num_batches in (1, 7, 30):
        batches = np.array_split(
            emissions.reshape(30, 10, 5).transpose(1, 2, 0), num_batches, axis=2
        )
        actual = decode_best_path(batches, np.ones(300, bool), transitions)
        assert actual.tolist() == paths[(best_scores + transitions[:, 0]).argmax()]


def test_tagging_long_text_does_not_hold_all_scores_in_memory(tagger):
    assert (
        peak_bytes_per_character(lambda block: predict_tags(tagger, block.code_points))
        < 20
    )


def test_detects_obfuscated_pii_at_any_window_offset(spark, tagger):
    cases = [
        (generate_text(-n, 150)[:n] + "a", value)
        for n in range(0, 2 * STRIDE, 7)
        for value in OBFUSCATED_PII
    ]
    cases.append((LONG_TEXT, "(202) 555-0143"))
    scanned_df = scan_personal_data(
        make_docs(spark, [f"{prefix} {value} tura" for prefix, value in cases]), tagger
    )
    expected = [f"{prefix} {OBFUSCATED_PII[value]} tura" for prefix, value in cases]
    is_correct = [
        actual_text == expected_text
        for actual_text, expected_text in zip(
            collect_column(scanned_df, "redacted_text"), expected, strict=True
        )
    ]
    assert np.mean(is_correct) > 0.95 and is_correct[-1]


def test_avoids_false_positives_and_preserves_overlapping_pattern_spans(spark, tagger):
    non_pii_texts = [
        "We met at noon on 2024-01-05 at 12:30 and paid $1,250,000.00 for version 3.11.2 of it.",
        "Look at the dot on the map, at page 12, 14, 16, 18.",
        "Neither 4111 1111 1111 1112 nor 300.1.2.3 is real.",
    ]
    scanned_df = scan_personal_data(
        make_docs(spark, [*non_pii_texts, "é😀x@192.0.2.1!"]), tagger
    )
    assert collect_column(scanned_df, "redacted_text") == [
        *non_pii_texts,
        "é😀[EMAIL]!",
    ]
    assert collect_column(scanned_df, "spans")[-1] == [
        (2, 13, "email", "pattern"),
        (4, 13, "ip", "pattern"),
    ]


def test_tagger_learns_from_hand_labelled_spans(spark):
    rng = random.Random(2)
    rows = [
        (None, None),
        ("no spans", None),
        ("odd spans", [None, (None, 3, "ip"), (0, 3, "?")]),
    ]
    for seed in range(300):
        prefix = generate_text(seed, 5)
        value = f"{rng.randrange(1000, 9999)}/{rng.randrange(100_000, 999_999)}"
        rows.append(
            (
                f"{prefix} {value} {generate_text(-seed, 5)}",
                [(len(prefix) + 1, len(prefix) + 12, "phone")],
            )
        )
    examples = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int, kind: string>>"
    )
    scanned_df = scan_personal_data(
        make_df(spark, [(1, "kolu 5550/123456 meni")]), fit_tagger(examples, steps=100)
    )
    assert collect_column(scanned_df, "redacted_text") == ["kolu [PHONE] meni"]


def test_query_reports_pattern_matches_without_flagging_clean_text(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = find_regex_matches(text)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        counts = (sum(span[2] == kind for span in spans) for kind in KINDS)
        expected.append(
            (doc_id, *counts, digest(formatted_spans), ",".join(formatted_spans))
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.personal_data(spark, sample_dir), expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tagger):
    assert build_weakly_labelled_examples(odd_docs).count() == len(
        {text for _, text in EDGE_CASE_ROWS if text}
    )
    for model in (tagger, fit_tagger(build_weakly_labelled_examples(no_docs))):
        scanned_df = scan_personal_data(odd_docs, model).select(
            "doc_id", "spans", "redacted_text", "kept"
        )
        assert_rows_equal(
            scanned_df, [(doc_id, [], text, "mine") for doc_id, text in EDGE_CASE_ROWS]
        )
    assert scan_personal_data(no_docs, tagger).collect() == []
