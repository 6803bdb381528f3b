"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Both models are tables mapping a key (a byte n-gram or a word hash) to a log probability. One pass counts keys over
the whole corpus, and a second sums log probabilities per document. The tables grow with the corpus, so only a
bounded number of the most frequent keys are broadcast. These resolve nearly all lookups map-side, and the rest use
a join. This keeps hot keys from skewing the join, and the result does not depend on the broadcast cutoff.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from wearwatch.errors import UsageError
from wearwatch.llm.arrays import Ragged, change_mask, tally
from wearwatch.llm.blocks import (
    TextBlock,
    annotate,
    limit_arrow_batch_size,
    text_blocks,
    sanitized_text,
)
from wearwatch.llm.context_tree import DEPTHS, byte_grams, gram_probabilities
from wearwatch.sources.scratch import compact_checkpoint, staging

COUNTS_IN_MEMORY = 1_500_000

# Word keys are negative and n-gram keys are non-negative. The end-of-text token has the smallest key.
_END_TOKEN = np.iinfo(np.int64).min


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    depth: int = 3,
    max_broadcast_keys: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score all rows. ASCII letters are lowercased first.

    Returns ``doc_id``, ``held_out`` and
    - ``score``, the log10 probability of the text's bytes and end marker, with up to ``depth`` bytes of context,
      and ``bits_per_byte``, the equivalent code length, counting the end marker as one byte;
    - ``base_score``, the log10 probability of its words and an end token under add-one smoothing, ``n_tokens``,
      ``n_known`` (the tokens seen in training) and ``train_tokens``.

    Null texts are treated as empty and scored on the end marker alone. Long texts are not truncated. Rows where
    ``learn_from`` is null are held out. Duplicate rows and rows with null ids are each counted and returned. Without
    training data, each byte costs eight bits. Other columns are ignored. Empty input gives empty output.
    """
    if depth not in DEPTHS:
        raise UsageError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    texts = docs.select(
        "doc_id",
        sanitized_text().alias("text"),
        (~learn_from.eqNullSafe(True)).alias("held_out"),
    )
    is_word = col("key") < 0
    with staging(docs.sparkSession, "language-model") as stage:
        counts = stage(_key_counts(texts, depth))
        word_counts = counts.where(is_word)
        train_tokens, vocab_size = (
            word_counts.where("count > 0")
            .agg(zeroifnull(F.sum("count")), count("*"))
            .first()
        )
        unigrams = word_counts.withColumn(
            "log_p", log10((col("count") + 1) / (train_tokens + vocab_size + 1))
        )
        log_probs = stage(
            unigrams.unionByName(
                gram_probabilities(counts.where(~is_word), depth, stage)
            )
        )

        frequent = docs.sparkSession.sparkContext.broadcast(
            _most_frequent_keys(log_probs, max_broadcast_keys)
        )
        partial = stage(
            _lookup_frequent_keys(texts, frequent, depth).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        frequent.unpersist()

        rare_keys = partial.select("row", explode("rare_keys").alias("key")).join(
            log_probs, "key"
        )
        rare_scores = rare_keys.groupBy("row").agg(
            count_if(is_word & (col("count") > 0)).alias("rest_n_known"),
            F.sum(when(is_word, col("log_p"))).alias("rest_base_score"),
            F.sum(when(~is_word, col("log_p"))).alias("rest_score"),
        )
        totals = {
            name: col(name) + zeroifnull(f"rest_{name}")
            for name in ("n_known", "base_score", "score")
        }
        scored = partial.join(rare_scores, "row", "left").withColumns(totals)
        report = scored.select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            (col("score") * -math.log2(10) / col("n_grams")).alias("bits_per_byte"),
        )
        return compact_checkpoint(report)


def _tokenize(block: TextBlock) -> Ragged:
    words = block.words()
    keys = np.insert(
        words.values.view(np.int64) | _END_TOKEN, words.offsets[1:], _END_TOKEN
    )
    return Ragged(keys, words.offsets + np.arange(len(words.offsets)))


def _key_counts(texts: DataFrame, depth: int) -> DataFrame:
    """Count each ``key`` in the training texts (``count``) and in all texts (``uses``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for weight, mask in enumerate(
                (batch["held_out"], pc.invert(batch["held_out"]))
            ):
                for block in text_blocks(batch["text"].filter(mask)):
                    keys, counts = tally(
                        np.concatenate(
                            [_tokenize(block).values, byte_grams(block, depth).values]
                        )
                    )
                    buffer.append((keys, weight * counts, counts))
                    buffer_size += len(keys)
                    if buffer_size >= COUNTS_IN_MEMORY:
                        yield _merge_counts(buffer)
                        buffer, buffer_size = [], 0
        if buffer:
            yield _merge_counts(buffer)

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_partition, "key long, count long, uses long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _merge_counts(partial_counts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = (np.concatenate(column) for column in zip(*partial_counts, strict=True))
    keys = next(columns)
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(change_mask(keys[order]))
    sums = [np.add.reduceat(column[order], group_starts) for column in columns]
    return pa.record_batch([keys[order[group_starts]], *sums], ["key", "count", "uses"])


def _most_frequent_keys(log_probs: DataFrame, limit: int) -> pd.DataFrame:
    """Collect up to ``limit`` of the most frequent keys, taking whole log-scale frequency bins (at most 256 exist)."""
    frequency_bin = floor(4 * log2("uses"))
    cutoff_bin, total = -1, 0
    for bin_index, n_keys in sorted(
        log_probs.groupBy(frequency_bin).agg(count("*")).collect(), reverse=True
    ):
        total += n_keys
        if total > limit:
            cutoff_bin = bin_index
            break
    frequent = log_probs.where(frequency_bin > cutoff_bin).select(
        "key", "log_p", (col("count") > 0).alias("known")
    )
    return frequent.toArrow().to_pandas().set_index("key")


def _lookup_frequent_keys(
    texts: DataFrame, frequent: Broadcast, depth: int
) -> DataFrame:
    """Compute each row's partial scores from the broadcast keys and return the remaining keys as ``rare_keys``."""

    def score_block(block: TextBlock) -> dict[str, object]:
        lookup, result, misses = frequent.value, {}, []
        tokens = _tokenize(block)
        ngrams = byte_grams(block, depth)
        for name, keys in (("base_score", tokens), ("score", ngrams)):
            indices = lookup.index.get_indexer(keys.values)
            hits = Ragged(indices, keys.offsets).where(indices >= 0)
            result[name] = hits.sums(lookup["log_p"].to_numpy()[hits.values])
            if keys is tokens:
                result["n_known"] = hits.sums(lookup["known"].to_numpy()[hits.values])
            misses.append(keys.where(indices < 0))
        values = np.concatenate([part.values for part in misses])
        rows = np.concatenate([part.rows for part in misses])
        rare_keys = Ragged.from_rows(values, rows, len(block)).to_arrow()
        return result | {
            "n_tokens": tokens.lengths,
            "n_grams": ngrams.lengths,
            "rare_keys": rare_keys,
        }

    schema = "n_tokens long, n_known long, n_grams long, base_score double, score double, rare_keys array<long>"
    return annotate(texts, schema, score_block).drop("text")
