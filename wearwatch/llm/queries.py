"""Queries that run the corpus operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Queries return one row per document. Large values, such as token ids, are reported as SHA-256 digests to make
runs easy to compare; the underlying operators return the full values.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wearwatch.errors import UsageError
from wearwatch.llm import personal_patterns, secret_scan
from wearwatch.llm.co_training import classify_quality
from wearwatch.llm.decontamination import find_contamination
from wearwatch.llm.license_scan import scan_licenses
from wearwatch.llm.lm_scoring import score_texts
from wearwatch.llm.minmax_hash import SimilarityConfig
from wearwatch.llm.near_duplicates import find_near_duplicates
from wearwatch.llm.personal_data import fit_tagger, scan_personal_data
from wearwatch.llm.personal_examples import build_weakly_labelled_examples
from wearwatch.llm.piece_codec import encode_and_decode
from wearwatch.llm.piece_model import PieceModel, parse_piece_model
from wearwatch.llm.quality_rules import fit_ngram_model, score_quality
from wearwatch.llm.spans import FOUND_BY_PATTERN
from wearwatch.llm.toxicity import fit_toxicity_model, score_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from a local directory, which defaults to ``TOKENIZER_DIR``."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise UsageError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return parse_piece_model(Path(model_dir, PIECE_MODEL_FILE).read_bytes())


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels for evaluation."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _doc_id_bucket(5) == 0
    scored_df = score_toxicity(
        docs,
        fit_toxicity_model(docs, read(spark, data_dir, "labels").where(~is_held_out)),
    )
    predicted = (col("toxicity") >= 0.5).cast("int").alias("predicted")
    return _build_report(
        scored_df,
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: pattern match counts and all spans, sorted by kind."""
    docs = read(spark, data_dir, "documents")
    kinds = personal_patterns.KINDS
    scanned_df = scan_personal_data(
        docs, fit_tagger(build_weakly_labelled_examples(docs))
    )
    return _build_span_report(
        scanned_df,
        kinds,
        lambda span: (_span_kind_position(span, kinds), span["start"]),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses, comma-separated, and their most restrictive category."""
    return scan_licenses(read(spark, data_dir, "documents")).withColumn(
        "licenses", array_join("licenses", ",")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document quality from content, from metadata and from both, holding out 20% of the labels.

    Pages are matched to documents by the id at the end of the URL path.
    """
    url_doc_id = regexp_extract("url", r"^[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)", 1)
    title = regexp_extract("html", r"(?i)<title[^<>]*>([^<]*)", 1)
    pages = read(spark, data_dir, "pages").select(
        url_doc_id.try_cast("long").alias("doc_id"), "url", title.alias("title")
    )
    is_held_out = _doc_id_bucket(5) == 0
    labels = read(spark, data_dir, "labels").where(~is_held_out)
    return classify_quality(
        read(spark, data_dir, "documents"), labels, pages
    ).withColumn("held_out", is_held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under byte- and word-level models trained on 6/7 of the corpus."""
    return score_texts(
        read(spark, data_dir, "documents"), learn_from=_doc_id_bucket(7) != 2
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the heuristic rules and the n-gram model."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(
        docs, fit_ngram_model(docs, read(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return _build_report(
        scored_df, *count_cols, "base_failed", "kept", "quality_probability"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of five-word shingles and flag the first in each cluster."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    ).drop("digest")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    contamination_df = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: pattern match counts and all spans, sorted by position."""
    kinds = [*secret_scan.PATTERN_KINDS, secret_scan.ENTROPY]
    scanned_df = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    return _build_span_report(
        scanned_df,
        secret_scan.PATTERN_KINDS,
        lambda span: (span["start"], _span_kind_position(span, kinds)),
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    tokenized_df = encode_and_decode(
        read(spark, data_dir, "documents"), load_default_piece_model()
    )
    return _build_report(tokenized_df, *token_summary_columns())


def token_summary_columns() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` expressions for encoded and decoded rows."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def _build_report(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` and the report columns, rebalancing to avoid writing one small file per scan task."""
    return df.select("doc_id", *columns).hint("rebalance")


def _doc_id_bucket(num_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_buckets


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _span_kind_position(span: Column, kinds: Sequence[str]) -> Column:
    return array_position(lit(list(kinds)), span["kind"])


def _build_span_report(
    scanned_df: DataFrame,
    kinds: Sequence[str],
    sort_key: Callable[[Column], tuple[Column, Column]],
) -> DataFrame:
    """Report per-kind counts and a digest of the pattern matches, plus all spans formatted as kind:start:end."""

    def to_sortable_struct(span: Column) -> Column:
        first_key, second_key = sort_key(span)
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            first_key.alias("first"), second_key.alias("second"), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return sort_array(transform(spans, to_sortable_struct))["text"]

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["found_by"] == FOUND_BY_PATTERN)
    return _build_report(
        scanned_df,
        *map(count_matches, kinds),
        _list_digest(format_spans(pattern_spans)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )
