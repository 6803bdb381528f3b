"""Find all remaining near-duplicate edges in buckets of any size that span multiple connected components.

Only members outside a bucket's largest component need to be compared with the others. Comparisons run in
size-bounded tiles, each of which returns only a spanning forest. A bucket that needs several tiles usually holds
texts that share only boilerplate. Those members are pruned first, in linear time, using a similarity upper bound
that never drops a true edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wearwatch.llm.arrays import Ragged, to_signed_arrow
from wearwatch.llm.blocks import TextBlock, annotate
from wearwatch.llm.bloom import build_bloom_filter
from wearwatch.llm.components import EDGE_SCHEMA, spanning_stars
from wearwatch.llm.minmax_hash import SimilarityConfig, shingle_sets
from wearwatch.sources.scratch import Stage

# Target limits on the number of texts and bytes of text on each side of a tile.
TILE_TEXTS = 128
TILE_BYTES = 4 << 20

_SHINGLES_PER_PRODUCT = 2048


def find_remaining_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Find edges between the components of ``members`` (bucket, node, bytes, root) using ``texts`` (node, text)."""
    plans = stage(_plan_tile_grids(members))
    oversized = plans.where("height > 1")
    if not oversized.isEmpty():
        candidates = _filter_by_overlap(
            stage(members.join(oversized, "bucket", "left_semi")),
            texts,
            similarity,
            stage,
        )
        members = stage(
            members.join(plans.where("height = 1"), "bucket", "left_semi").unionByName(
                candidates
            )
        )
        plans = stage(_plan_tile_grids(members))
    return stage(
        _tile_links(
            _assign_tiles(members.join(plans, "bucket")).join(texts, "node"), similarity
        )
    )


def _plan_tile_grids(members: DataFrame) -> DataFrame:
    """Return each multi-component bucket's largest component (``main``) and tile grid ``width`` and ``height``.

    Buckets with identical members are deduplicated.
    """

    def count_splits(n_texts: Column, n_bytes: Column) -> Column:
        return least(
            n_texts, ceil(greatest(n_texts / TILE_TEXTS, n_bytes / TILE_BYTES))
        )

    component_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("texts"),
        F.sum("bytes").alias("bytes"),
        bit_xor(xxhash64("node")).alias("membership"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("texts", "bytes", "root")).alias("largest"),
        F.sum("texts").alias("texts"),
        F.sum("bytes").alias("bytes"),
        bit_xor("membership").alias("membership"),
    )
    multi_component = bucket_stats.where("texts > largest.texts").dropDuplicates(
        ["membership", "largest"]
    )
    return multi_component.select(
        "bucket",
        col("largest.root").alias("main"),
        count_splits(
            expr("texts - largest.texts"), expr("bytes - largest.bytes")
        ).alias("width"),
        count_splits(col("texts"), col("bytes")).alias("height"),
    )


def _filter_by_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly meet the similarity threshold.

    A text's overlap with a match is bounded by the number of its shingles that also occur in another component.
    The match contains at least the shared shingles and is no smaller than the bucket's smallest remaining candidate.
    """

    def aggregate_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = similarity.sets(batch["text"])
            occurrences = pa.table(
                {
                    "shingle": to_signed_arrow(sets.values),
                    "root": batch["root"].take(sets.rows),
                }
            )
            bounds = occurrences.group_by("shingle", use_threads=False).aggregate(
                [("root", "min"), ("root", "max")]
            )
            yield from bounds.select(["shingle", "root_min", "root_max"]).to_batches()

    def count_shingles(block: TextBlock) -> dict[str, np.ndarray]:
        sets = shingle_sets(block, similarity.shingle_words)
        return {
            "size": sets.lengths,
            "common": sets.sums(shared_filter.may_hold(sets.values)),
        }

    member_texts = stage(members.select("node", "root").distinct().join(texts, "node"))
    by_shingle = member_texts.mapInArrow(
        aggregate_roots, "shingle long, root_min long, root_max long"
    ).groupBy("shingle")
    shingle_flags = by_shingle.agg(
        (F.min("root_min") < F.max("root_max")).alias("is_common")
    )
    shared_filter = build_bloom_filter(
        stage(shingle_flags.where("is_common").select("shingle"))
    )

    counts = annotate(member_texts, "size long, common long", count_shingles).select(
        "node", "size", "common"
    )
    overlap, size = col("common"), col("size")
    eligible = stage(
        members.join(counts.where(similarity.reached(overlap, size, overlap)), "node")
    )
    minima = stage(eligible.groupBy("bucket").agg(F.min("size").alias("smallest")))
    return eligible.join(minima, "bucket").where(
        similarity.reached(overlap, size, col("smallest"))
    )[members.columns]


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that each probe is compared with every member of its bucket in one tile.

    Probes are members outside the largest component. A tile is keyed by ``bucket``, ``across`` and ``down``, and
    ``probes`` flags the rows on its probe side.
    """

    def replicate(
        df: DataFrame,
        axis: str,
        splits_col: str,
        copy_axis: str,
        copies_col: str,
        probe: bool,
    ) -> DataFrame:
        tile_index = pmod(xxhash64("node"), col(splits_col)).alias(axis)
        copy_index = explode(sequence(lit(0), col(copies_col) - 1)).alias(copy_axis)
        return df.select(
            "bucket", "node", "root", tile_index, copy_index, lit(probe).alias("probes")
        )

    probe_side = replicate(
        members.where("root != main"), "across", "width", "down", "height", True
    )
    member_side = replicate(members, "down", "height", "across", "width", False)
    assignments = probe_side.unionByName(member_side).groupBy(
        "bucket", "across", "down", "node", "root"
    )
    return assignments.agg(F.max("probes").alias("probes"))


def _tile_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        sets = similarity.sets(tile["text"].combine_chunks())
        roots = tile["root"].to_numpy()
        probes = np.flatnonzero(tile["probes"].to_numpy())
        is_match = similarity.reached(
            _probe_intersection_sizes(sets, probes),
            sets.lengths[probes, None],
            sets.lengths,
        )
        probe_idx, member_idx = np.nonzero(is_match & (roots[probes, None] != roots))
        return pa.table(
            list(spanning_stars(roots[probes[probe_idx]], roots[member_idx])),
            ["node", "root"],
        )

    return tiles.groupBy("bucket", "across", "down").applyInArrow(
        find_edges, EDGE_SCHEMA
    )


def _probe_intersection_sizes(sets: Ragged, probes: np.ndarray) -> np.ndarray:
    """Compute each probe's intersection size with every other set by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    is_duplicate = sets.values[order[1:]] == sets.values[order[:-1]]
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    rows = sets.rows[order[equals_prev | equals_next]]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1

    intersection_sizes = np.zeros((len(probes), len(sets.lengths)))
    n_shingles = columns.max(initial=-1) + 1
    for offset in range(0, n_shingles, _SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(columns, [offset, offset + _SHINGLES_PER_PRODUCT])
        incidence = np.zeros(
            (len(sets.lengths), min(_SHINGLES_PER_PRODUCT, n_shingles - offset)),
            np.float32,
        )
        incidence[rows[start:end], columns[start:end] - offset] = 1
        intersection_sizes += incidence[probes] @ incidence.T
    return intersection_sizes
