"""MLlib pipelines that predict the label string from the four features, without needing a label column."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, struct

from wearwatch.domain import (
    CLASSES,
    FEATURES,
    MAINTENANCE,
    MAX_BINS,
    MAX_DEPTH,
    MODEL_TYPES,
    SEED,
)
from wearwatch.errors import NoTrainingRowsError, UnusableModelError
from wearwatch.functions.labels import indexed_label, to_label

_FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class Layout:
    """A pipeline's feature vector input columns and its class labels in index order.

    Column names may follow either the matrix or its CSV header, e.g. ``sensor_avg`` or ``SensorAVG``.
    """

    columns: Sequence[str] = tuple(FEATURES)
    classes: Sequence[str] = CLASSES

    def __post_init__(self) -> None:
        if unknown := [
            column
            for column, feature in zip(self.columns, self.features, strict=True)
            if not feature
        ]:
            raise UnusableModelError(
                f"it needs the unknown features {', '.join(unknown)}"
            )
        if sorted(self.classes) != sorted(CLASSES):
            raise UnusableModelError(f"its classes are {', '.join(self.classes)}")

    @classmethod
    def of(cls, model: PipelineModel) -> "Layout":
        """Infer the layout from a pipeline's stages, using the default class order if no stage defines labels."""
        assemblers = [
            stage for stage in model.stages if isinstance(stage, VectorAssembler)
        ]
        if len(assemblers) != 1:
            raise UnusableModelError(
                "it does not assemble its features in exactly one stage"
            )
        converters = [
            stage for stage in model.stages if isinstance(stage, IndexToString)
        ]
        label_lists = [
            stage.getLabels() for stage in converters if stage.isSet("labels")
        ]
        label_lists += [
            stage.labels
            for stage in model.stages
            if isinstance(stage, StringIndexerModel)
        ]
        return cls(
            assemblers[0].getInputCols(), label_lists[0] if label_lists else CLASSES
        )

    @property
    def features(self) -> list[str]:
        """The canonical feature name for each input column."""
        feature_lookup = {name.replace("_", ""): name for name in FEATURES}
        return [
            feature_lookup.get(column.lower().replace("_", ""), "")
            for column in self.columns
        ]

    @property
    def alarm_class(self) -> int:
        """The index of the Maintenance class."""
        return list(self.classes).index(MAINTENANCE)


DEFAULT_LAYOUT = Layout()


def build_decision_tree(
    max_depth: int = MAX_DEPTH, seed: int = SEED
) -> DecisionTreeClassifier:
    """Build the maintenance classifier, a single decision tree using Gini impurity."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=MAX_BINS, seed=seed
    )


def build_random_forest(
    num_trees: int = 20, seed: int = SEED
) -> RandomForestClassifier:
    """Build the challenger. One feature carries most of the signal, so each split samples three of the four."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=6,
        maxBins=128,
        minInstancesPerNode=5,
        featureSubsetStrategy="3",
        seed=seed,
    )


def fit(
    classifier: Classifier, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> PipelineModel:
    """Fit the classifier to rows that have the four features and a ``label``.

    MLlib reads its input several times, so the rows should be cached or cheap to compute.
    """
    if rows.isEmpty():
        raise NoTrainingRowsError("there are no usable rows to train on")
    stages = [
        VectorAssembler(inputCols=list(layout.columns), outputCol="features"),
        classifier.setLabelCol("indexed_label"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_label",
            labels=list(layout.classes),
        ),
    ]
    return Pipeline(stages=stages).fit(
        rows.select(*_model_inputs(layout), indexed_label(layout.classes))
    )


def get_classifier(model: PipelineModel) -> ProbabilisticClassificationModel:
    """Return the pipeline's probabilistic classifier stage."""
    classifiers = [
        stage
        for stage in model.stages
        if isinstance(stage, ProbabilisticClassificationModel)
    ]
    if len(classifiers) != 1:
        raise UnusableModelError(
            "it does not have exactly one classifier that gives probabilities"
        )
    return classifiers[0]


def predict(model: PipelineModel, rows: DataFrame, prefix: str = "") -> DataFrame:
    """Add the Maintenance ``probability`` and the ``predicted_label`` using the pipeline's ``transform``.

    The model receives only the features, in the order and under the column names it expects.
    """
    layout = Layout.of(model)
    classifier = get_classifier(model)
    scored = model.transform(
        rows.select(struct(*rows.columns).alias("row"), *_model_inputs(layout))
    )
    return scored.select(
        "row.*",
        vector_to_array(col(classifier.getProbabilityCol()))[layout.alarm_class].alias(
            f"{prefix}probability"
        ),
        to_label(col(classifier.getPredictionCol()) == layout.alarm_class).alias(
            f"{prefix}predicted_label"
        ),
    )


def _model_inputs(layout: Layout) -> list[Column]:
    """Cast features to their model types, clamping to the float32 range because MLlib requires finite values."""
    return [
        greatest(least(col(feature), lit(_FLOAT32_MAX)), lit(-_FLOAT32_MAX))
        .try_cast(MODEL_TYPES[feature])
        .alias(column)
        for column, feature in zip(layout.columns, layout.features, strict=True)
    ]
