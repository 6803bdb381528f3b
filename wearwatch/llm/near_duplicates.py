"""Cluster exact and near-duplicate documents.

1. Identical texts collapse into one node. Nodes that match on a band of their min-max signature share an LSH bucket.
2. Each bucket member is compared with a single pivot, the bucket's most central member. This is linear in the bucket
   size, and resolves the bucket if all non-pivot members end up in one connected component.
3. Buckets that still span multiple components are searched for remaining edges; see `wearwatch.llm.divided_buckets`.

The resulting components are the same as those from an all-pairs comparison within each bucket. All comparisons use
full shingle sets, and only the texts being compared are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from wearwatch.llm.arrays import GOLDEN_GAMMA, Ragged
from wearwatch.llm.blocks import (
    TextBlock,
    annotate,
    slice_by_size,
    text_digest,
    sanitized_text,
)
from wearwatch.llm.bloom import might_contain
from wearwatch.llm.components import connected_components
from wearwatch.llm.divided_buckets import find_remaining_edges
from wearwatch.llm.minmax_hash import SimilarityConfig, band_keys, shingle_sets
from wearwatch.sources.scratch import Stage, compact_checkpoint, staging


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents are linked if their similarity is at or above the
    threshold. ``component_id`` is the smallest id in the connected component, and the document with that id is kept.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated. Rows with
    duplicate ids are each clustered by their own text. Null ids sort last, so such a row is kept only if its
    component has no non-null id. Other columns are ignored. Empty input gives empty output.
    """
    docs = docs.select("doc_id", "text")
    with staging(docs.sparkSession, "near-duplicates") as stage:
        hashed = stage(_with_signatures(docs, similarity))
        nodes = stage(_distinct_texts(hashed))
        members = stage(_bucket_members(hashed, nodes, stage))
        candidates = stage(
            nodes.join(
                members.groupBy("node").agg(F.sum("size").alias("company")), "node"
            )
        )
        texts = stage(_get_node_texts(docs, candidates))
        non_pivots = stage(_with_pivots(members, candidates, stage))

        roots = connected_components(
            stage(_pivot_links(non_pivots, texts, similarity)), stage
        )
        new_edges = find_remaining_edges(
            stage(_with_roots(non_pivots.drop("pivot"), roots)),
            texts,
            similarity,
            stage,
        )
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges), stage)
        return compact_checkpoint(
            _build_report(hashed, stage(_with_roots(nodes, roots)), stage)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their columns, deduplicated by id and text.

    Only dropped or duplicate rows are shuffled, plus a few Bloom filter false positives.
    """
    report = find_near_duplicates(docs, similarity)
    row_counts = report.groupBy("doc_id", "digest", "kept").count()
    duplicates = compact_checkpoint(row_counts.where(~col("kept") | (col("count") > 1)))
    maybe_duplicate = might_contain(duplicates, "doc_id")

    key = struct("doc_id", text_digest().alias("digest")).alias("key")
    keyed_rows = docs.where(maybe_duplicate).select(key, struct("*").alias("row"))
    dropped_keys = duplicates.where(~col("kept")).select(
        struct("doc_id", "digest").alias("key")
    )
    deduplicated = (
        keyed_rows.join(dropped_keys, "key", "left_anti")
        .groupBy("key")
        .agg(first("row").alias("row"))
    )
    return docs.where(~maybe_duplicate).union(deduplicated.select("row.*"))


def _with_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add LSH buckets and a unique node id to each row. The id is stable only once the result is materialized."""

    def hash_block(block: TextBlock) -> dict[str, object]:
        sets = shingle_sets(block, similarity.shingle_words)
        buckets = band_keys(sets, similarity).to_arrow()
        return {
            "n_shingles": sets.lengths,
            "bytes": block.bytes.lengths,
            "buckets": buckets,
        }

    hashed = annotate(
        docs, "n_shingles long, bytes long, buckets array<long>", hash_block
    )
    return hashed.withColumns(
        {"digest": text_digest(), "node": monotonically_increasing_id()}
    ).drop("text")


def _distinct_texts(hashed: DataFrame) -> DataFrame:
    """Deduplicate non-blank texts, keeping the row with the smallest id and the number of ``copies``."""
    representative = F.min(struct(isnull("doc_id"), "doc_id", "node", "bytes")).alias(
        "first"
    )
    texts = (
        hashed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(representative, count("*").alias("copies"))
    )
    return texts.select("digest", "copies", "first.doc_id", "first.node", "first.bytes")


def _bucket_members(hashed: DataFrame, nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket ``size`` for buckets with more than one node.

    Only the signatures of exact duplicates are shuffled to select their representative.
    """
    maybe_dup = might_contain(nodes.where("copies > 1"), "digest")
    distinct = hashed.where(~maybe_dup).unionByName(
        hashed.where(maybe_dup).join(nodes, "node", "left_semi")
    )
    bucket = explode("buckets").alias("bucket")
    shared_buckets = stage(
        distinct.select(bucket)
        .groupBy("bucket")
        .agg(count("*").alias("size"))
        .where("size > 1")
    )
    candidates = hashed.select("node", bucket).where(
        might_contain(shared_buckets, "bucket")
    )
    return candidates.join(nodes, "node", "left_semi").join(shared_buckets, "bucket")


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = docs.where(might_contain(nodes, "doc_id")).select(
        text_digest().alias("digest"), sanitized_text().alias("text")
    )
    return texts.dropDuplicates(["digest"]).join(nodes, "digest").select("node", "text")


def _with_pivots(members: DataFrame, candidates: DataFrame, stage: Stage) -> DataFrame:
    """Pair each non-pivot member with its bucket's ``pivot``, the member with the largest sum of bucket sizes.

    An original with many edited copies thus becomes the pivot of all their buckets and is compared with each copy once.
    """
    ranked = members.join(candidates.select("node", "company", "bytes"), "node")
    pivots = stage(
        ranked.groupBy("bucket").agg(
            F.max(struct("company", "node"))["node"].alias("pivot")
        )
    )
    return (
        ranked.join(pivots, "bucket")
        .where("node != pivot")
        .select("bucket", "node", "bytes", "pivot")
    )


def _pivot_links(
    non_pivots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                sum(
                    pc.binary_length(batch[side]).to_numpy()
                    for side in ("text", "pivot_text")
                )
            ):
                pairs = batch[rows]
                left, right = (
                    similarity.sets(pairs[side]) for side in ("text", "pivot_text")
                )
                is_similar = similarity.reached(
                    _rowwise_intersection_sizes(left, right),
                    left.lengths,
                    right.lengths,
                )
                yield pairs.select(["node", "pivot"]).filter(is_similar)

    pairs = non_pivots.select("node", "pivot").distinct()
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return text_pairs.mapInArrow(filter_similar_pairs, "node long, pivot long")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _build_report(hashed: DataFrame, nodes: DataFrame, stage: Stage) -> DataFrame:
    min_ids = stage(nodes.groupBy("root").agg(F.min("doc_id").alias("least")))
    joined = hashed.join(
        nodes.join(min_ids, "root").select("digest", "least"), "digest", "left"
    )
    component_id = coalesce("least", "doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id)
    return joined.select(
        "doc_id",
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _rowwise_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of the left and right sets in each row."""
    left_keys, right_keys = (
        pa.array(s.values + s.rows.astype(np.uint64) * GOLDEN_GAMMA)
        for s in (left, right)
    )
    return left.sums(pc.is_in(left_keys, right_keys).to_numpy(zero_copy_only=False))
