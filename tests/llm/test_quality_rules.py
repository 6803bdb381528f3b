"""Tests for text counts against a brute-force reference, and for the n-gram model on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    peak_bytes_per_character,
    collect_column,
    make_docs,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal
from wearwatch.llm import quality_rules, queries
from wearwatch.llm.blocks import TextBlock
from wearwatch.llm.quality_rules import fit_ngram_model, score_quality
from wearwatch.llm.text_counts import text_counts

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text: str | None) -> tuple:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def undecided(odd_docs, odd_labels):
    return fit_ngram_model(odd_docs, odd_labels)


@given(st.lists(st.text("aA é\n\r#", max_size=40), min_size=1, max_size=5))
def test_counts_match_brute_force(texts):
    counts = text_counts(TextBlock(pa.array(texts)))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS), strict=True)) == list(
        map(counted, texts)
    )


@given(
    st.lists(st.text("abé \n", max_size=30), min_size=1, max_size=4), st.integers(1, 9)
)
def test_ngram_features_are_independent_of_block_size(texts, block_size):
    block = TextBlock(pa.array(texts))
    buckets, values = quality_rules._extract_features(block)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "BLOCK_SIZE", block_size)
        chunked_buckets, chunked_values = quality_rules._extract_features(block)
    assert chunked_buckets.to_arrow() == buckets.to_arrow() and np.array_equal(
        chunked_values, values
    )


def test_ngram_extraction_limits_peak_memory_on_long_text():
    assert peak_bytes_per_character(quality_rules._extract_features) < 20


def test_quality_query_returns_counts_for_every_document(
    spark, sample_dir, sample_texts
):
    rows = queries.quality_rules(spark, sample_dir).collect()
    assert_rows_equal(
        (row[:6] for row in rows),
        [(doc_id, *counted(text)) for doc_id, text in sample_texts.items()],
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_ngram_model(docs, labels.where("doc_id % 3 > 0"), max_bytes=400_000)
    scored_pdf = (
        score_quality(docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), model)
        .where("NOT base_failed")
        .toPandas()
    )
    assert (scored_pdf.kept == scored_pdf.quality).groupby(
        scored_pdf.quality
    ).mean().min() > 0.85
    assert ((scored_pdf.quality_probability - scored_pdf.quality) ** 2).mean() < 0.02


def test_thresholds_are_inclusive(spark, undecided):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(1, 25)}{' spam' * 25}",
        f"{generate_text(1, 25)}{' spam' * 26}",
    ]
    assert collect_column(
        score_quality(make_docs(spark, texts), undecided), "kept"
    ) == [False, True, True, False]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, odd_labels, undecided):
    scored_df = score_quality(odd_docs, undecided).select(
        "doc_id", *COUNT_COLUMNS, "quality_probability", "score", "`odd.name`"
    )
    assert_rows_equal(
        scored_df,
        [
            (doc_id, *counted(text), 0.5, "mine", "mine")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert score_quality(no_docs, fit_ngram_model(no_docs, odd_labels)).collect() == []
