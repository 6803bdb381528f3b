"""Tests for the unigram and context tree weighting language models against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_column,
    ascii_lower,
    make_docs,
    split_words,
)
from tests.support import assert_rows_equal
from wearwatch.llm import context_tree, queries
from wearwatch.llm.lm_scoring import score_texts

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def expected_unigram_rows(docs: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()

    def log_prob(tokens: list) -> float:
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            log_prob(tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


def bits_with_context(text: str, depth: int) -> list[tuple]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    byte_contexts = [
        (f"{data[pos]:08b}", data[pos - depth : pos][::-1])
        for pos in range(depth, len(data))
    ]
    return [
        (bits[:n], context, bits[n])
        for bits, context in byte_contexts
        for n in range(8)
    ]


def weighted(events: list[tuple]) -> Fraction:
    """Compute the weighted probability of a node's (context, bit) events using the recursive definition."""
    estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


@pytest.mark.parametrize(("depth", "broadcast"), [(2, 0), (3, 20), (4, 1_000)])
def test_scores_match_recursive_definition_for_any_broadcast_size(
    spark, monkeypatch, depth, broadcast
):
    monkeypatch.setattr(context_tree, "GRAMS_PER_GROUP", 5)
    texts = ["the cat, the hat", "That café", "aaaaaaaa", "", "the chat", "zq é😀"]
    trees = defaultdict(list)
    for prefix, context, bit in (
        step for text in texts[:4] for step in bits_with_context(text, depth)
    ):
        trees[prefix].append((context, bit))

    def log_prob(text: str) -> float:
        steps = bits_with_context(text, depth)
        return sum(
            math.log10(weighted([*trees[prefix], event]) / weighted(trees[prefix]))
            for prefix, *event in steps
        )

    scored_df = score_texts(
        make_docs(spark, texts), col("doc_id") < 4, depth, broadcast
    )
    assert collect_column(scored_df, "score") == pytest.approx(
        list(map(log_prob, texts)), rel=1e-9
    )
    assert_rows_equal(
        scored_df.select(*BASE_COLUMNS),
        expected_unigram_rows(list(enumerate(texts)), lambda doc_id: doc_id >= 4),
    )


def test_query_matches_unigram_reference_and_compresses_held_out_texts(
    spark, sample_dir, sample_texts
):
    scored_df = queries.language_model_scores(spark, sample_dir)
    expected = expected_unigram_rows(
        list(sample_texts.items()),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    assert_rows_equal(scored_df.select(*BASE_COLUMNS), expected)
    assert scored_df.where("held_out").agg(avg("bits_per_byte")).first()[0] < 3


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scored_df = score_texts(odd_docs, col("doc_id") < 7)
    assert_rows_equal(
        scored_df.select(*BASE_COLUMNS),
        expected_unigram_rows(
            EDGE_CASE_ROWS, lambda doc_id: doc_id is None or doc_id >= 7
        ),
    )
    assert_rows_equal(
        score_texts(odd_docs, lit(False)).select("bits_per_byte"),
        [(8.0,)] * len(EDGE_CASE_ROWS),
    )
    assert score_texts(no_docs, lit(True)).collect() == []
