"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    inline,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from wearwatch.llm.arrays import Ragged
from wearwatch.llm.blocks import TextBlock, annotate
from wearwatch.llm.learning import labelled_sample
from wearwatch.llm.toxicity_features import (
    EVIDENCE_TIERS,
    FEATURES,
    extract_features,
    count_terms,
)
from wearwatch.sources.scratch import staging

MAX_TERMS = 20_000
MIN_TOXIC_TEXTS = 2
MAX_USES_PER_TEXT = 8

_FOLDS = range(5)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, GBT classifier and calibration model. Without trees, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Mapping[str, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, trees: int = 16
) -> ToxicityModel:
    """Fit a model for ``labels.toxic`` on a deduplicated sample of at most ``max_rows`` full texts.

    The sample is split into five folds. Each fold's features use an out-of-fold lexicon, so the trees learn how
    well a lexicon generalizes to unseen text. Four folds train the trees and the fifth is held out for calibration.
    If the training folds lack either class, the model predicts the sample's toxic rate, or 0 for an empty sample.
    """
    with staging(docs.sparkSession, "toxicity") as stage:
        distinct_df = (
            labelled_sample(docs, labels, "toxic", max_rows)
            .select("text", "label")
            .distinct()
        )
        sample_df = stage(
            distinct_df.withColumn("fold", pmod(xxhash64("text"), lit(len(_FOLDS))))
        )
        counts = {
            (fold, label): count
            for fold, label, count in sample_df.groupBy("fold", "label")
            .count()
            .collect()
        }
        total = sum(counts.values())
        base_rate = sum(count * label for (_, label), count in counts.items()) / max(
            total, 1
        )
        if len({label for fold, label in counts if fold != 0}) < 2:
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, lexicon = _build_lexicons(sample_df, base_rate)
        fold_dfs = (
            _with_features(
                sample_df.where(col("fold") == f), out_of_fold_lexicons[f], "features"
            )
            for f in _FOLDS
        )
        features_df = stage(reduce(DataFrame.union, fold_dfs).drop("text"))
        # A fixed row order breaks ties between splits deterministically. The sample limit keeps the partition small.
        features_df = features_df.coalesce(1).sortWithinPartitions(
            vector_to_array(col("features")), "label"
        )
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=3,
            maxBins=128,
            stepSize=0.3,
            minInstancesPerNode=2,
            seed=0,
        )
        gbt_model = gbt.fit(features_df.where("fold != 0"))

        # A low-weight identity prior preserves the raw probability in ranges where the calibration fold has no rows.
        prior_df = docs.sparkSession.range(0, 3, 1, 1).selectExpr(
            "id / 2 as raw", "id / 2 as label", "0.5d as weight"
        )
        by_probability = _with_probability(
            features_df.where("fold = 0"), gbt_model, "features", "raw"
        ).groupBy("raw")
        observed_df = by_probability.agg(avg("label"), F.count("*")).coalesce(1)
        calibration = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(
            prior_df.union(observed_df)
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the calibrated probability that each text is toxic.

    Null text is scored as an empty string. A score depends only on the row's full text, so null ids and duplicate
    rows need no special handling, and identical texts get identical scores. An existing ``toxicity`` column is
    overwritten and all other columns are preserved. Empty input produces empty output.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", lit(model.base_rate))
    features_col, raw_col, calibrated_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("features", "raw", "calibrated")
    )
    scored_df = _with_probability(
        _with_features(docs, model.lexicon, features_col),
        model.trees,
        features_col,
        raw_col,
    )
    scored_df = (
        model.calibration.copy()
        .setFeaturesCol(raw_col)
        .setPredictionCol(calibrated_col)
        .transform(scored_df)
    )
    return scored_df.withColumn("toxicity", col(calibrated_col)).drop(
        features_col, raw_col, calibrated_col
    )


def _build_lexicons(sample_df: DataFrame, base_rate: float) -> list[dict[str, float]]:
    """Build mappings of toxic terms to evidence scores: one with each fold held out, then one from all folds.

    A term's precision is the fraction of its occurrences that are in toxic texts. Its evidence is the log likelihood
    ratio of that precision against the base rate, treating each toxic text as one observation.
    """

    def compute_evidence(held_out_fold: int) -> Column:
        is_included = col("fold") != held_out_fold
        is_toxic = col("label") == 1
        capped_count = least("uses", lit(MAX_USES_PER_TEXT))
        num_toxic_texts = count_if(is_included & is_toxic)
        precision = F.sum(when(is_included & is_toxic, capped_count)) / F.sum(
            when(is_included, capped_count)
        )
        non_toxic_llr = zeroifnull(
            (1 - precision) / precision * log((1 - precision) / (1 - base_rate))
        )
        is_predictive = (num_toxic_texts >= MIN_TOXIC_TEXTS) & (
            precision >= (1 + base_rate) / 2
        )
        return when(
            is_predictive,
            num_toxic_texts * (log(precision / base_rate) + non_toxic_llr),
        ).otherwise(0.0)

    schema = "terms array<struct<term: string, uses: long>>"
    terms_df = annotate(sample_df, schema, lambda block: {"terms": count_terms(block)})
    by_term = terms_df.select("fold", "label", inline("terms")).groupBy("term")
    evidence_df = by_term.agg(
        array(*map(compute_evidence, [*_FOLDS, -1])).alias("evidence")
    )
    max_evidence = array_max("evidence")
    top_terms = (
        evidence_df.where(max_evidence >= EVIDENCE_TIERS[0])
        .orderBy(max_evidence.desc(), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    return [
        {
            term: scores[fold]
            for term, scores in top_terms
            if scores[fold] >= EVIDENCE_TIERS[0]
        }
        for fold in [*_FOLDS, -1]
    ]


def _with_features(
    docs: DataFrame, lexicon: Mapping[str, float], output_col: str
) -> DataFrame:
    def compute_features(block: TextBlock) -> dict[str, object]:
        values = extract_features(block, lexicon).ravel()
        return {
            output_col: Ragged(
                values, len(FEATURES) * np.arange(len(block) + 1)
            ).to_arrow()
        }

    return annotate(docs, f"{output_col} array<double>", compute_features).withColumn(
        output_col, array_to_vector(col(output_col))
    )


def _with_probability(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    probability_model = (
        trees.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(output_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return probability_model.transform(df).withColumn(
        output_col, vector_to_array(col(output_col))[1].alias(output_col, metadata={})
    )
