"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions, each with its own context tree. A node counts the zeros and
ones that follow its context, and weights its Krichevsky-Trofimov (KT) estimate equally with the product of its
children. The resulting posterior weights mix the estimates from all depths into the probability of a bit.

An n-gram is packed into an integer: the predicted byte is least significant, followed by its context, most recent
byte first. Subtrees below the two most recent context bytes are independent and are weighted in parallel. The top
two levels have at most 65,536 byte pairs, regardless of corpus size.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    log10,
    pmod,
    shiftright,
    xxhash64,
)

from wearwatch.llm.arrays import Ragged
from wearwatch.llm.blocks import TextBlock
from wearwatch.sources.scratch import Stage

DEPTHS = range(2, 5)
GRAMS_PER_GROUP = 4000

# This byte never occurs in valid UTF-8. It marks the end of each text and pads the initial context.
BOUNDARY = 0xFF

_BITS = range(8)


def byte_grams(block: TextBlock, depth: int) -> Ragged:
    """Return each text's n-grams, one per byte plus one for the end marker, with A-Z lowercased."""
    offsets = block.bytes.offsets
    stream = np.insert(
        np.frombuffer(block.data.lower(), np.uint8),
        np.repeat(offsets, depth + 1),
        BOUNDARY,
    )
    grams = np.zeros(len(stream) - depth, np.int64)
    for position in range(depth + 1):
        grams <<= 8
        grams |= stream[position : position + len(grams)]
    ends = offsets[1:] + (depth + 1) * np.arange(len(block)) + 1
    is_target = stream[depth:] != BOUNDARY
    is_target[ends] = True
    return Ragged(grams[is_target], offsets + np.arange(len(offsets)))


def gram_probabilities(grams: DataFrame, depth: int, stage: Stage) -> DataFrame:
    """Add ``log_p``, the log10 probability of a byte given its context, to distinct (``key``, ``count``) rows.

    N-grams with a count of zero are scored but do not affect the model. Scans the input twice.
    """

    def weight_subtrees(group: pa.Table) -> pa.Table:
        partial, _, evidence = weight_tree_levels(
            group["key"].to_numpy(), group["count"].to_numpy(), range(depth, 1, -1)
        )
        return group.append_column("deep", _to_list_array(partial)).append_column(
            "evidence", _to_list_array(evidence)
        )

    def weight_top_levels(pairs: pa.Table) -> pa.Table:
        evidence = (
            Ragged.from_arrow(pairs["evidence"].combine_chunks())
            .values.reshape(-1, 8)
            .T
        )
        partial, residual, _ = weight_tree_levels(
            pairs["pair"].to_numpy(), pairs["count"].to_numpy(), (1, 0), evidence
        )
        return pa.table(
            {
                "pair": pairs["pair"],
                "own": _to_list_array(partial),
                "rest": _to_list_array(residual),
            }
        )

    subtree_key = shiftright("key", 8).bitwiseAND(0xFFFF)
    groups = grams.groupBy(
        pmod(xxhash64(subtree_key), lit(grams.count() // GRAMS_PER_GROUP + 1))
    )
    schema = f"{grams.schema.toDDL()}, deep array<double>, evidence array<double>"
    subtrees = stage(groups.applyInArrow(weight_subtrees, schema)).withColumn(
        "pair", col("key").bitwiseAND(0xFFFF)
    )

    evidence = array(*(F.sum(col("evidence")[bit]) for bit in _BITS))
    pairs = subtrees.groupBy("pair").agg(
        F.sum("count").alias("count"), evidence.alias("evidence")
    )
    top_levels = pairs.groupBy().applyInArrow(
        weight_top_levels, "pair long, own array<double>, rest array<double>"
    )
    log_p = sum(
        log10(col("own")[bit] + col("rest")[bit] * col("deep")[bit]) for bit in _BITS
    )
    return subtrees.join(broadcast(top_levels), "pair").select(
        *grams.columns, log_p.alias("log_p")
    )


def weight_tree_levels(
    grams: np.ndarray,
    counts: np.ndarray,
    depths: Iterable[int],
    child_evidence: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight the given levels, deepest first. Return ``partial``, ``residual`` and ``evidence`` by bit and n-gram.

    A bit's probability is ``partial + residual * p``, where p is the probability from deeper levels. A node's
    evidence is the log of its weighted probability. It is split across the node's n-grams, so that sums over n-grams
    give products over children. ``child_evidence`` is the evidence from deeper levels, if any.
    """
    partial = np.zeros((8, len(grams)))
    residual = np.ones((8, len(grams)))
    evidence = (
        np.zeros((8, len(grams))) if child_evidence is None else child_evidence.copy()
    )
    is_leaf = child_evidence is None
    for depth in depths:
        for bit in _BITS:
            path = (grams & (1 << 8 * depth + 8) - 1) >> 7 - bit
            _, node, node_sizes = np.unique(
                path >> 1, return_inverse=True, return_counts=True
            )
            outcome = path & 1
            bit_counts = np.bincount(
                2 * node + outcome, counts, 2 * len(node_sizes)
            ).reshape(-1, 2)
            total = bit_counts.sum(axis=1)

            log_kt = (
                _log_gamma(bit_counts + 0.5).sum(axis=1)
                - _log_gamma(total + 1)
                - math.log(math.pi)
            )
            log_sum = (
                log_kt
                if is_leaf
                else np.logaddexp(log_kt, np.bincount(node, evidence[bit]))
            )
            p_stop = np.exp(log_kt - log_sum)[node]
            partial[bit] = (
                p_stop * (bit_counts[node, outcome] + 0.5) / (total[node] + 1)
                + (1 - p_stop) * partial[bit]
            )
            residual[bit] *= 1 - p_stop
            evidence[bit] = (
                (log_sum if is_leaf else log_sum - math.log(2)) / node_sizes
            )[node]
        is_leaf = False
    return partial, residual, evidence


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        inverse
    ].reshape(values.shape)


def _to_list_array(by_bit: np.ndarray) -> pa.Array:
    return Ragged(by_bit.T.ravel(), 8 * np.arange(by_bit.shape[1] + 1)).to_arrow()
