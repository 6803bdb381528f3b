"""Tests for text blocks, the Bloom filter and connected components."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpus import make_df, ascii_lower, split_words
from tests.support import assert_rows_equal, settings
from wearwatch.llm import bloom, components
from wearwatch.llm.blocks import BLOCK_SIZE, TextBlock, slice_by_size
from wearwatch.llm.components import connected_components
from wearwatch.llm.learning import labelled_sample
from wearwatch.llm.text_counts import text_counts
from wearwatch.sources.scratch import staging


@given(st.lists(st.text("aAb é\n\x00", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    word_hashes = TextBlock(pa.array(["before", *texts])[1:]).words()
    words = [word for text in texts for word in split_words(ascii_lower(text))]
    assert word_hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(word_hashes.values))
        == len(set(zip(words, word_hashes.values, strict=True)))
    )


def test_slice_by_size_bounds_blocks_without_splitting_rows():
    sizes = np.array([1, BLOCK_SIZE - 1, 1, 5 * BLOCK_SIZE, 0, 0])
    assert [(block.start, block.stop) for block in slice_by_size(sizes)] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps((text_counts, TextBlock))
    script = "count, block = pickle.load(sys.stdin.buffer); print(*count(block(pyarrow.array(['a b'])))['n_words'])"
    command = [
        sys.executable,
        "-c",
        f"import pickle, pyarrow, sys; sys.modules['wearwatch'] = None; {script}",
    ]
    assert (
        subprocess.run(
            command, input=pickled_task, cwd=tmp_path, capture_output=True, check=True
        ).stdout.strip()
        == b"2"
    )


def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10)
    assert 2_000 <= df.where(bloom.might_contain(keys_df, "id")).count() < 2_100
    monkeypatch.setattr(bloom, "MAX_SLOTS", 64)
    assert keys_df.where(bloom.might_contain(keys_df, "id")).count() == 2_000


def test_connected_components_resolves_chain_and_star_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 20)
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with settings(spark, small_batch_conf), staging(spark, "test") as stage:
        roots_df = connected_components(
            make_df(spark, edges, "a long, b long").repartition(8), stage
        )
        assert_rows_equal(
            roots_df,
            [
                *((n, 0) for n in range(1, 300)),
                *((n, 1000) for n in [*range(1001, 3000), 5000]),
            ],
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, odd_docs, odd_labels
):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    sample = labelled_sample(docs, labels, "quality", 10).collect()
    assert len(sample) == 10
    assert_rows_equal(
        labelled_sample(
            docs.union(docs).repartition(3), labels.union(labels), "quality", 10
        ),
        sample,
    )
    assert labelled_sample(odd_docs, odd_labels, "quality", 10).isEmpty()
