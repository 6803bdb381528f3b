"""Tests that winnowing-based decontamination matches a brute-force comparison of every window."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    ascii_lower,
    make_docs,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, settings
from wearwatch.errors import UsageError
from wearwatch.llm import bloom, queries, queries_sql
from wearwatch.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    window_index = defaultdict(set)
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(item_words) - 9, 1)):
            window_index[item_words[start : start + 10]].add(item_id)
    window_sizes = set(map(len, window_index))
    rows = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matches = [
            (n, n + size)
            for size in window_sizes
            for n in range(len(words) - size + 1)
            if words[n : n + size] in window_index
        ]
        matched_positions = {pos for start, end in matches for pos in range(start, end)}
        item_ids = {
            item_id
            for start, end in matches
            for item_id in window_index[words[start:end]]
        } - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(item_ids),
                bool(matched_positions),
            )
        )
    return rows


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert result.where("contaminated").count() > 0


@pytest.mark.parametrize(
    ("gram", "slots"), [(1, bloom.MAX_SLOTS), (5, 1), (10, bloom.MAX_SLOTS)]
)
def test_two_word_vocabulary_matches_brute_force_for_any_ngram_and_filter_size(
    spark, monkeypatch, gram, slots
):
    monkeypatch.setattr(bloom, "MAX_SLOTS", slots)
    rng = random.Random(gram)

    def make_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é1"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(length)
        )

    docs = [(n, make_text(rng.randrange(40))) for n in range(300)]
    items = [
        (n % 12, make_text(length))
        for n, length in enumerate([0, 4, 7, 8, 9, 9, 10, 10, 11, *range(20, 26)])
    ]
    corpus = make_df(spark, docs)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    expected = brute_force_contamination(docs, items)
    assert_rows_equal(
        find_contamination(corpus, benchmark, gram=gram).select(*COLUMNS), expected
    )
    assert_rows_equal(
        drop_contaminated(corpus, benchmark, gram=gram),
        [docs[doc_id] for doc_id, *_, contaminated in expected if not contaminated],
    )


def test_shared_instruction_does_not_cause_join_explosion(spark):
    """A naive join would produce 21 windows x 10,000 occurrences x 20,000 items, over four billion rows."""
    instruction = generate_text("instruction", 30)
    items = [(n, f"{instruction} {n}") for n in range(20_000)] + [
        (-1, generate_text("other"))
    ]
    docs = list(
        enumerate(
            [
                f"{instruction} x " * 10_000,
                f"{instruction} 7 {generate_text('other')}",
                generate_text("clean"),
            ]
        )
    )
    corpus = make_df(spark, docs)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_contamination(corpus, benchmark).select(
            "doc_id", "n_hit", "item_ids"
        )
        assert_rows_equal(
            result,
            [
                (0, 300_000, list(range(20_000))),
                (1, 111, list(range(-1, 20_000))),
                (2, 0, []),
            ],
        )
        assert_rows_equal(drop_contaminated(corpus, benchmark), docs[2:])


@pytest.mark.parametrize("operator", [find_contamination, drop_contaminated])
def test_rejects_ngram_longer_than_window(spark, no_docs, operator):
    with pytest.raises(UsageError, match="gram"):
        operator(no_docs, make_df(spark, [], ITEMS_SCHEMA), window=4, gram=5)


def test_contamination_requires_ten_consecutive_words(spark):
    item_words = generate_text("item", 30).split()
    texts = map(
        " ".join,
        [
            item_words[3:12],
            ["x", *item_words[3:13], "y", *item_words[10:22]],
            item_words[:5],
            item_words[5:10],
        ],
    )
    rows = find_contamination(
        make_docs(spark, texts),
        make_df(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA),
    ).collect()
    assert {
        row.doc_id: list(map(tuple, row.passages)) for row in rows if row.n_hit
    } == {1: [(1, 11), (12, 24)]}


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = [
        (1, None),
        (2, "?!"),
        (None, "ONE"),
        (3, LONG_TEXT[-200:]),
        *[(4, generate_text(6))] * 2,
        (5, generate_text("no id")),
    ]
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    expected = brute_force_contamination(EDGE_CASE_ROWS, items)
    assert_rows_equal(
        find_contamination(odd_docs, benchmark).select(*COLUMNS), expected
    )
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    expected_clean = [
        row
        for row, (*_, contaminated) in zip(EDGE_CASE_ROWS, expected, strict=True)
        if not contaminated
    ]
    assert_rows_equal(clean_df.select("doc_id", "text"), expected_clean)
    assert drop_contaminated(no_docs, benchmark).collect() == []
    assert drop_contaminated(odd_docs, make_df(spark, [], ITEMS_SCHEMA)).count() == len(
        EDGE_CASE_ROWS
    )
