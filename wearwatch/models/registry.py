"""Save and load models.

A model location holds either an MLlib pipeline or a Parquet table of tree nodes. Saving replaces the previous
model atomically, so scoring never reads a partially written model.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, desc, get, lit, when

from wearwatch.domain import CLASSES, FEATURES
from wearwatch.errors import ModelNotFoundError, UnusableModelError
from wearwatch.models.training import Layout, get_classifier, predict
from wearwatch.models.tree import NO_NODE, Node, Tree
from wearwatch.sources import filesystem
from wearwatch.sources.commits import CommitLog
from wearwatch.sources.outputs import (
    UNVERSIONED_PREFIX,
    resolve_current_folder,
    read_metadata,
    replacing,
    write_table,
)
from wearwatch.sources.scratch import create_small_dataframe
from wearwatch.sources.tables import TREE_NODES

# A `Tree` is inlined into query plans, so its size is capped. Pipeline scoring uses no `Tree` and has no limit.
MAX_NODES = 100_000


@dataclass(frozen=True)
class SavedModel:
    """A loaded model of any type, ready for scoring, with its training metadata.

    ``predict`` adds ``probability`` and ``predicted_label`` to feature rows, whose sensor means must be computed with
    the same ``drop_tail`` setting. ``trained_until`` is the maintenance log cutoff date of a retrained model.
    """

    folder: str
    model_id: int
    predict: Callable[[DataFrame], DataFrame]
    drop_tail: bool = True
    trained_until: date | None = None

    @property
    def identity(self) -> str:
        """A string that uniquely identifies this model."""
        return f"{self.folder}#{self.model_id}"

    def require_rule(self, drop_tail: bool) -> None:
        """Raise if precomputed sensor means use a different ``drop_tail`` setting than the model was trained with."""
        if drop_tail != self.drop_tail:
            qualifier = "without" if self.drop_tail else "with"
            raise UnusableModelError(
                f"it was trained {qualifier} final readings, unlike the stored sensor means"
            )


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    location: str,
    model_id: int | None = None,
    *,
    drop_tail: bool = True,
    trained_until: date | None = None,
) -> None:
    """Validate that a pipeline can be used for scoring, then overwrite the model at ``location`` with it.

    ``model_id`` defaults to the previous model's id plus one.
    """
    layout = Layout.of(model)
    if model_id is None:
        model_id = (
            read_metadata(spark, resolve_current_folder(spark, location)).get(
                "model_id", 0
            )
            + 1
        )
    metadata = {
        "model_id": model_id,
        "classifier": type(get_classifier(model)).__name__,
        "features": layout.features,
        "classes": list(layout.classes),
        "drop_tail": drop_tail,
        "trained_until": trained_until and trained_until.isoformat(),
    }
    with replacing(spark, location, **metadata) as folder:
        model.write().session(spark).save(folder)


def save_tree(spark: SparkSession, tree: Tree, location: str) -> None:
    """Overwrite the model at ``location`` with the tree's node table."""
    write_nodes(spark, tree, location)


def write_nodes(
    spark: SparkSession, tree: Tree, location: str, drop_tail: bool = True
) -> DataFrame:
    """Write a tree's nodes and their depths to a table that can be queried directly or loaded for scoring."""
    return write_table(
        _build_node_table(spark, tree),
        location,
        model_id=tree.model_id,
        drop_tail=drop_tail,
    )


def load_for_scoring(spark: SparkSession, location: str) -> SavedModel:
    """Load the current model at ``location``. Pipelines score with their own ``transform``, for any classifier type."""
    folder = _resolve_model_path(spark, location)
    metadata = read_metadata(spark, folder)
    drop_tail = metadata.get("drop_tail", True)
    trained_until = metadata.get("trained_until")
    if not _is_pipeline(spark, folder):
        (tree,) = _collect_trees(TREE_NODES.read(spark, folder), location, newest=1)
        return SavedModel(folder, tree.model_id, tree.predict, drop_tail)
    scorer = partial(predict, load_model(spark, folder))
    return SavedModel(
        folder,
        metadata.get("model_id", 0),
        scorer,
        drop_tail,
        trained_until and date.fromisoformat(trained_until),
    )


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the MLlib pipeline at ``location``. Raise if it requires unknown features or outputs no probabilities."""
    folder = _resolve_model_path(spark, location)
    if not _is_pipeline(spark, folder):
        raise ModelNotFoundError(location)
    model = PipelineModel.read().session(spark).load(folder)
    Layout.of(model)
    get_classifier(model)
    return model


def load_tree(spark: SparkSession, location: str) -> Tree:
    """Load the current tree at ``location``: the pipeline's tree, or the one with the highest id in the node table."""
    return load_trees(spark, location, newest=1)[0]


def load_trees(
    spark: SparkSession, location: str, newest: int | None = None
) -> list[Tree]:
    """Load the trees at ``location``, latest first. If ``newest`` is set, return at most that many."""
    folder = _resolve_model_path(spark, location)
    nodes_df = (
        _read_pipeline_nodes(spark, folder)
        if _is_pipeline(spark, folder)
        else TREE_NODES.read(spark, folder)
    )
    return _collect_trees(nodes_df, location, newest)


def _collect_trees(
    nodes_df: DataFrame, location: str, newest: int | None
) -> list[Tree]:
    rows = nodes_df.orderBy(desc("model_id")).limit(MAX_NODES + 1).collect()
    models = [
        (model_id, list(nodes))
        for model_id, nodes in groupby(rows, lambda row: row.model_id)
    ][:newest]
    if not models:
        raise ModelNotFoundError(location)
    if sum(len(nodes) for _, nodes in models) > MAX_NODES:
        raise ValueError(
            f"the trees wanted from {location} have more than {MAX_NODES} nodes"
        )
    return [
        Tree(model_id, (Node(*row[1:]) for row in nodes)) for model_id, nodes in models
    ]


def _resolve_model_path(spark: SparkSession, location: str) -> str:
    """Return the folder containing the current model."""
    commit_log = CommitLog(spark, location.removeprefix(UNVERSIONED_PREFIX))
    if commit_log.version:
        return commit_log.current_folders()[0]
    if (
        not filesystem.exists(spark, commit_log.location)
        or commit_log.holds_only_drafts()
    ):
        raise ModelNotFoundError(location)
    return commit_log.location


def _is_pipeline(spark: SparkSession, folder: str) -> bool:
    return not filesystem.is_file(spark, folder) and filesystem.exists(
        spark, f"{folder}/stages"
    )


def _build_node_table(spark: SparkSession, tree: Tree) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**TREE_NODES.columns, "depth": "int"}.items()
    )
    return create_small_dataframe(spark, tree.records(), schema).coalesce(1)


def _read_pipeline_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read an MLlib decision tree's Parquet data as a node table, using the canonical feature and class order."""
    model = load_model(spark, folder)
    layout = Layout.of(model)
    tree = get_classifier(model)
    assembler_cols = [
        stage.getOutputCol()
        for stage in model.stages
        if isinstance(stage, VectorAssembler)
    ]
    if (
        not isinstance(tree, DecisionTreeClassificationModel)
        or [tree.getFeaturesCol()] != assembler_cols
    ):
        raise UnusableModelError(
            "only a single decision tree over the unchanged features has nodes to show"
        )
    (stage_dir,) = (
        name
        for name in filesystem.list_names(spark, f"{folder}/stages")
        if name.endswith(tree.uid)
    )
    is_internal_node = col("leftChild") != NO_NODE
    feature_index = get(
        lit([FEATURES.index(name) for name in layout.features]),
        col("split.featureIndex"),
    )
    class_counts = (
        get("impurityStats", list(layout.classes).index(name)) for name in CLASSES
    )
    return spark.read.parquet(f"{folder}/stages/{stage_dir}/data").select(
        lit(read_metadata(spark, folder).get("model_id", 0))
        .cast("bigint")
        .alias("model_id"),
        "id",
        "leftChild",
        "rightChild",
        when(is_internal_node, feature_index).otherwise(NO_NODE),
        when(is_internal_node, get("split.leftCategoriesOrThreshold", 0)),
        (col("prediction") == layout.alarm_class).cast("double"),
        array(*(coalesce(count, lit(0)).cast("bigint") for count in class_counts)),
    )
