"""A semi-supervised quality classifier trained on few labels with co-training (Blum and Mitchell, 1998).

One classifier uses only content features and the other only page metadata. Each turns its high-confidence
predictions on unlabelled documents into pseudo-labels for the other. The corpus text is scanned once; all later
passes read only a few small integers per document.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    exp,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    signum,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_parse_url,
    when,
)

from wearwatch.llm.arrays import Ragged
from wearwatch.llm.blocks import UPPERCASE, LETTER, TextBlock, annotate, byte_class
from wearwatch.llm.learning import (
    Example,
    HashedModel,
    filter_consistent_labels,
    sample_by_hash,
    fit_hashed_model,
    fit_logistic,
    uniform_hash,
)
from wearwatch.llm.text_counts import text_counts
from wearwatch.sources.scratch import compact_checkpoint, staging

VIEWS = ("content", "metadata")
BUCKETS = 1 << 16

_BINS = 32
_LEARNING_RATE = 1.0
_DIGIT, _LINE_BREAK, _STOP, _EXCLAMATION = map(
    byte_class, (rb"[0-9]", rb"\n", rb"[.,;:]", rb"[!?]")
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training limits: ``max_labelled`` labelled rows, plus ``guesses`` pseudo-labels in each of ``exchanges`` rounds.

    Pseudo-labels are sampled by hash from all unlabelled documents for which a view predicts a class with a
    probability of at least ``confidence``.
    """

    max_labelled: int = 8000
    exchanges: int = 3
    guesses: int = 2000
    confidence: float = 0.95


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame | None = None,
    fields: Sequence[str] = ("source", "lang"),
    schedule: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, the combined ``score`` and ``kept`` for every row.

    Scores are calibrated probabilities that ``labels.quality`` is 1, and ``kept`` is true when ``score >= 0.5``.
    Metadata features come from the ``fields`` of ``docs`` and, for documents in ``pages`` (``doc_id``, ``url``,
    ``title``), from the URL and title statistics. If a document has several pages, the smallest URL is used.

    Null text is treated as empty, long texts are not truncated, and null metadata is skipped. Duplicate rows are
    preserved, and null ids match no label or page. Without usable labels, all scores are 0.5. Other columns are
    ignored, and empty input produces empty output.
    """
    with staging(docs.sparkSession, "co-training") as stage:
        df = stage(
            _build_views(docs, pages, fields).join(
                filter_consistent_labels(labels, "quality"), "doc_id", "left"
            )
        )
        labelled = _sample(df.where("label is not null"), schedule.max_labelled, salt=0)
        pseudo_labelled = {view: {} for view in VIEWS}
        models, held_out = _fit_views(labelled, pseudo_labelled)

        for iteration in range(1, schedule.exchanges + 1):
            candidates = _select_pseudo_labels(
                _with_log_odds(df.where("label is null"), models), schedule.confidence
            )
            for row in _sample(candidates, schedule.guesses, salt=iteration):
                pseudo_labelled[row["learner"]][row["doc_id"]] = _make_example(
                    row["buckets"], row["label"]
                )
            models, held_out = _fit_views(labelled, pseudo_labelled)

        weights, intercept = fit_logistic(
            held_out, np.array([row["label"] for row in labelled]), penalty=0.1
        )
        log_odds = [F.col(f"{view}_odds") for view in VIEWS]
        combined = intercept + sum(
            float(weight) * col for weight, col in zip(weights, log_odds, strict=True)
        )
        scores = _with_log_odds(df, models).select(
            "doc_id",
            *(
                _sigmoid(col).alias(f"{view}_score")
                for view, col in zip(VIEWS, log_odds, strict=True)
            ),
            _sigmoid(combined).alias("score"),
        )
        return compact_checkpoint(scores.withColumn("kept", F.col("score") >= 0.5))


def _build_views(
    docs: DataFrame, pages: DataFrame | None, fields: Sequence[str]
) -> DataFrame:
    """Return ``doc_id`` and the feature buckets for each view."""

    def hash_features(features: Column) -> Column:
        return transform(
            array_compact(features), lambda feature: pmod(F.hash(feature), lit(BUCKETS))
        )

    features = array(
        lit("document"), *(_format_feature(name, F.col(name)) for name in fields)
    )
    df = docs.select("doc_id", "text", hash_features(features).alias("metadata"))
    df = annotate(
        df, "content array<int>", lambda block: {"content": _content_buckets(block)}
    ).drop("text")
    if pages is not None:
        hashed = pages.select(
            "doc_id",
            struct("url", hash_features(_page_features()).alias("facts")).alias("page"),
        )
        first_page = hashed.groupBy("doc_id").agg(F.min("page")["facts"].alias("page"))
        merged_metadata = concat("metadata", coalesce("page", array()))
        df = df.join(first_page, "doc_id", "left").withColumn(
            "metadata", merged_metadata
        )
    return df.select("doc_id", "content", array_distinct("metadata").alias("metadata"))


def _content_buckets(block: TextBlock) -> pa.Array:
    """Bin the content features, one bucket per (feature, bin). Bins are finer near zero, where clean prose falls."""
    counts = text_counts(block)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = block.count(_LINE_BREAK) + 1
    ratios = [
        *(
            block.count(class_table) / n_chars
            for class_table in (LETTER, UPPERCASE, _DIGIT, _STOP, _EXCLAMATION)
        ),
        counts["n_symbols"] / n_chars,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / n_lines,
        n_words / n_chars,
        n_lines / n_words,
    ]
    bins = (
        np.column_stack([12 * np.sqrt(ratios).T, 2 * np.log2(n_words)])
        .astype(np.int32)
        .clip(0, _BINS - 1)
    )
    buckets = bins + _BINS * np.arange(bins.shape[1], dtype=np.int32)
    return Ragged(buckets.ravel(), bins.shape[1] * np.arange(len(block) + 1)).to_arrow()


def _page_features() -> Column:
    def url_part(name: str) -> Column:
        return try_parse_url("url", lit(name))

    def bin_title_ratio(pattern: str) -> Column:
        return floor(
            try_divide(6 * regexp_count("title", lit(pattern)), length("title"))
        )

    host = lower(url_part("HOST"))
    title_words = split("title", r"\s+")
    features = array(
        _format_feature("host", host),
        _format_feature("scheme", url_part("PROTOCOL")),
        _format_feature("depth", regexp_count(url_part("PATH"), lit("/[^/]"))),
        _format_feature("query", url_part("QUERY").isNotNull()),
        _format_feature("title length", floor(log2(length("title") + 1))),
        _format_feature("title capitals", bin_title_ratio(r"\p{Lu}")),
        _format_feature(
            "title signs",
            least(regexp_count("title", lit(r"[^\p{L}\p{N}\s.,]")), lit(3)),
        ),
        _format_feature(
            "title variety",
            floor(4 * size(array_distinct(title_words)) / size(title_words)),
        ),
    )
    host_words = transform(
        split(host, "[.-]"), lambda word: _format_feature("host word", word)
    )
    return concat(features, coalesce(host_words, array()))


def _format_feature(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), value.cast("string"))


def _sample(df: DataFrame, limit: int, salt: int) -> list[dict]:
    return sample_by_hash(df, limit, uniform_hash(lit(salt), *df.columns)).to_pylist()


def _make_example(buckets: Sequence[int], label: float) -> Example:
    return (
        np.array(buckets),
        np.full(len(buckets), len(buckets) ** -0.5, np.float32),
        label,
    )


def _fit_views(
    labelled: list[dict], pseudo_labelled: Mapping[str, dict]
) -> tuple[dict[str, HashedModel], np.ndarray]:
    """Fit a model per view. Return the models and the labelled rows' held-out log odds, one column per view."""
    models, held_out = {}, []
    for view in VIEWS:
        examples = [_make_example(row[view], row["label"]) for row in labelled]
        models[view], logits = fit_hashed_model(
            examples, BUCKETS, _LEARNING_RATE, list(pseudo_labelled[view].values())
        )
        held_out.append(logits)
    return models, np.column_stack(held_out)


def _with_log_odds(df: DataFrame, models: Mapping[str, HashedModel]) -> DataFrame:
    def no_split(batch: pa.Array) -> Iterator[pa.Array]:
        yield batch

    def score_batch(batch: pa.StructArray) -> dict[str, np.ndarray]:
        log_odds = {}
        for view, model in models.items():
            buckets = Ragged.from_arrow(batch.field(view))
            log_odds[f"{view}_odds"] = model.log_odds(
                buckets, buckets.lengths[buckets.rows] ** -0.5
            )
        return log_odds

    return annotate(
        df,
        ", ".join(f"{view}_odds double" for view in VIEWS),
        score_batch,
        struct(*VIEWS),
        no_split,
    )


def _select_pseudo_labels(scored: DataFrame, confidence: float) -> DataFrame:
    """Return ``doc_id``, the ``learner`` view, its ``buckets`` and the ``label`` the other view confidently predicts.

    No pseudo-label is produced when both views are confident but disagree.
    """
    labels = []
    for teacher, learner in (VIEWS, VIEWS[::-1]):
        logit = F.col(f"{teacher}_odds")
        learner_logit = F.col(f"{learner}_odds")
        accept = (_sigmoid(F.abs(logit)) >= confidence) & (
            _sigmoid(-signum(logit) * learner_logit) < confidence
        )
        label = (logit > 0).cast("double").alias("label")
        labels.append(
            when(
                accept,
                struct(
                    lit(learner).alias("learner"),
                    F.col(learner).alias("buckets"),
                    label,
                ),
            )
        )
    return scored.select("doc_id", inline(array_compact(array(*labels))))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
