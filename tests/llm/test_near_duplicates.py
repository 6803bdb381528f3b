"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal
from wearwatch.llm import divided_buckets, near_duplicates, queries, queries_sql
from wearwatch.llm.arrays import Ragged, mix64
from wearwatch.llm.minmax_hash import SimilarityConfig, signatures
from wearwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def brute_force_near_duplicates(
    docs: list[tuple], threshold_pct: int = 80
) -> list[tuple]:
    tokenized_docs = [split_words(ascii_lower(text)) for _, text in docs]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_docs
    ]
    clusters = [{n} for n in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if n in merged else cluster for n, cluster in enumerate(clusters)
            ]
    min_ids = [
        min((docs[n][0] for n in cluster if docs[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (doc[0], len(shingles), min_id, doc[0] == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids, strict=True)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        sample_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    num_pairs = 20_000
    elements = mix64(np.arange(4 * num_pairs)).reshape(num_pairs, 4)
    left, right = (
        Ragged(side.ravel(), 3 * np.arange(num_pairs + 1))
        for side in (elements[:, :3], elements[:, 1:])
    )
    minmax_estimates = (signatures(left, 16) == signatures(right, 16)).mean(axis=0)
    minhash_estimates = (signatures(left, 32) == signatures(right, 32))[:32].mean(
        axis=0
    )
    assert (
        minmax_estimates.mean() == pytest.approx(0.5, abs=0.005)
        and minmax_estimates.var() < 0.8 * minhash_estimates.var()
    )


@pytest.mark.parametrize("tile_texts", [7, divided_buckets.TILE_TEXTS])
def test_clusters_of_incrementally_edited_copies_match_brute_force(
    spark, monkeypatch, tile_texts
):
    monkeypatch.setattr(divided_buckets, "TILE_TEXTS", tile_texts)
    rng = random.Random(tile_texts)
    texts = [generate_text(seed, 100) for seed in range(3)]
    for _ in range(150):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.choice([0, 1, 2, 2, 3]), rng)
        )
    docs = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    expected = brute_force_near_duplicates(docs)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 100
    assert_rows_equal(
        find_near_duplicates(make_df(spark, docs)).drop("digest"), expected
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        generate_text(1, 24),
        generate_text(1, 21),
        generate_text(2, 24),
        generate_text(2, 20),
        "a b",
        "A\t B",
        "b a",
        "a b a b a",
    ]
    result = find_near_duplicates(
        make_df(spark, enumerate(texts)), SimilarityConfig(percent=85)
    )
    assert_rows_equal(
        result.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 4, 6, 7])
    )


@pytest.fixture
def compared(monkeypatch) -> Counter:
    """Count the texts passed to the pivot and tiled comparison steps."""
    counts = Counter()
    for module, name in (
        (near_duplicates, "_pivot_links"),
        (divided_buckets, "_tile_links"),
    ):

        def count_and_compare(df, *args, compare=getattr(module, name), name=name):
            counts[name] += df.drop("bucket").distinct().count()
            return compare(df, *args)

        monkeypatch.setattr(module, name, count_and_compare)
    return counts


def test_comparisons_stay_linear_for_skewed_cluster(spark, compared):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text("hot", 300), n % 2, rng) for n in range(1000)
    ] + [generate_text(n, 20) for n in range(2000)]
    assert (
        find_near_duplicates(make_df(spark, enumerate(texts))).where("kept").count()
        == 2001
    )
    # Comparing all pairs of the cluster's 501 distinct texts would take 125,250 comparisons.
    assert compared["_pivot_links"] < 5 * 501 and compared["_tile_links"] == 0


@pytest.mark.parametrize("own_words", [15, 40])
def test_texts_sharing_only_a_template_skip_tiled_comparison(
    spark, compared, monkeypatch, own_words
):
    monkeypatch.setattr(divided_buckets, "TILE_TEXTS", 1)
    texts = [
        generate_text("template", 100)
        + "".join(f" own{n}-{k}" for k in range(own_words))
        for n in range(300)
    ]
    assert (
        find_near_duplicates(make_df(spark, enumerate(texts))).where("kept").count()
        == 300
    )
    assert compared["_pivot_links"] > 0 and compared["_tile_links"] == 0


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} more"),
        (None, generate_text(6)),
        (21, ""),
        (2, ""),
        (22, generate_text("no id")),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    expected = brute_force_near_duplicates(rows)
    assert_rows_equal(find_near_duplicates(docs).drop("digest"), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        row
        for row, (*_, is_canonical) in zip(rows, expected, strict=True)
        if is_canonical
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), canonical_rows)
    assert drop_near_duplicates(no_docs).collect() == []
