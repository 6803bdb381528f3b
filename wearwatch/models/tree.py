"""Convert a saved decision tree to a column expression.

Scoring needs no join, feature vector or UDF: the tree becomes nested ``IF`` expressions that
Spark compiles into the surrounding stage.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    expr,
    inline,
    lit,
    when,
)

from wearwatch.domain import FEATURES, MODEL_TYPES
from wearwatch.functions.labels import to_label

NO_NODE = -1
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class Node:
    """One row of a node table. An input row goes left if its feature value is at most the threshold."""

    node_no: int
    left_child: int
    right_child: int
    feature_index: int
    threshold: float | None
    prediction: float
    class_counts: list[int]

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.left_child == NO_NODE

    @property
    def feature(self) -> str:
        """The name of the feature that an internal node splits on."""
        return FEATURES[self.feature_index]

    @property
    def alarm(self) -> bool:
        """Whether the node predicts Maintenance."""
        return self.prediction == 1

    @property
    def probability(self) -> float:
        """The fraction of training rows at this node that are labelled Maintenance."""
        return self.class_counts[1] / sum(self.class_counts)


@dataclass(frozen=True)
class DecisionPath:
    """The sequence of nodes from the root to a given node."""

    nodes: tuple[Node, ...]

    @property
    def end(self) -> Node:
        """The last node on the path."""
        return self.nodes[-1]

    @property
    def depth(self) -> int:
        """The number of edges from the root."""
        return len(self.nodes) - 1

    @property
    def node_numbers(self) -> list[int]:
        """The node numbers along the path."""
        return [node.node_no for node in self.nodes]

    @property
    def features(self) -> list[str]:
        """The distinct split features along the path, in order of first use."""
        return list(dict.fromkeys(node.feature for node in self.nodes[:-1]))

    def bounds(self, feature: str) -> tuple[float | None, float | None]:
        """Return the feature's interval (lower, upper] on this path; None means unbounded."""
        splits = [
            (node.threshold, child.node_no == node.left_child)
            for node, child in zip(self.nodes, self.nodes[1:], strict=False)
            if node.feature == feature
        ]
        lower = max(
            (threshold for threshold, is_left in splits if not is_left), default=None
        )
        upper = min(
            (threshold for threshold, is_left in splits if is_left), default=None
        )
        return lower, upper


class Tree:
    """A binary decision tree over the four features, rooted at node 0."""

    def __init__(self, model_id: int, nodes: Iterable[Node]) -> None:
        self.model_id = model_id
        self._nodes = {node.node_no: node for node in nodes}
        self.routes = list(self._routes_below((), 0))

    @property
    def depth(self) -> int:
        """The depth of the deepest leaf."""
        return max(path.depth for path in self.routes)

    def leaves(self) -> list[DecisionPath]:
        """Return all root-to-leaf paths."""
        return [path for path in self.routes if path.end.is_leaf]

    def thresholds(self, feature: str) -> list[float]:
        """Return a feature's distinct split thresholds in ascending order."""
        internal_nodes = (path.end for path in self.routes if not path.end.is_leaf)
        return sorted(
            {node.threshold for node in internal_nodes if node.feature == feature}
        )

    def records(self) -> list[dict]:
        """Return the rows of the tree's node table, each with its ``depth``."""
        return [
            {"model_id": self.model_id, "depth": path.depth, **asdict(path.end)}
            for path in self.routes
        ]

    def cut_at(self, depth: int) -> "Tree":
        """Return a pruned copy of the tree in which every node at ``depth`` is a leaf."""
        leaf_fields = {
            "left_child": NO_NODE,
            "right_child": NO_NODE,
            "feature_index": NO_NODE,
            "threshold": None,
        }
        upper_nodes = [path.end for path in self.routes if path.depth < depth]
        new_leaves = [
            replace(path.end, **leaf_fields)
            for path in self.routes
            if path.depth == depth
        ]
        return Tree(self.model_id, upper_nodes + new_leaves)

    def leaf(self) -> Column:
        """Return the node number of the leaf that each row reaches."""
        return self._decide(lambda leaf: str(leaf.node_no))

    def alarm(self) -> Column:
        """Return whether each row is predicted as Maintenance."""
        return self._decide(lambda leaf: str(leaf.alarm))

    def probability(self) -> Column:
        """Return each row's Maintenance probability."""
        return self._decide(lambda leaf: _sql_double(leaf.probability))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the Maintenance ``probability`` and the ``predicted_label``."""
        return df.withColumns(
            {
                "probability": self.probability(),
                "predicted_label": to_label(self.alarm()),
            }
        )

    def _decide(self, leaf_to_sql: Callable[[Node], str]) -> Column:
        def build_sql(node_no: int) -> str:
            node = self._nodes[node_no]
            if node.is_leaf:
                return leaf_to_sql(node)
            condition = _sql_split_condition(node.feature, node.threshold)
            return f"IF({condition}, {build_sql(node.left_child)}, {build_sql(node.right_child)})"

        return expr(build_sql(0))

    def _routes_below(
        self, ancestors: tuple[Node, ...], node_no: int
    ) -> Iterator[DecisionPath]:
        if node_no not in self._nodes or len(ancestors) > MAX_TREE_DEPTH:
            raise ValueError(
                f"model {self.model_id} is not a whole binary tree at node {node_no}"
            )
        path = DecisionPath((*ancestors, self._nodes[node_no]))
        yield path
        if not path.end.is_leaf:
            yield from self._routes_below(path.nodes, path.end.left_child)
            yield from self._routes_below(path.nodes, path.end.right_child)


def with_leaves(df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return each row once per tree, with the tree's ``model_id`` and the ``node_no`` of the leaf it reaches.

    Nested conditions for many trees would generate a method too large for the JVM to compile. Instead, nodes
    are stored in array literals and traversed by index. Leaves point to themselves.
    """
    nodes = [(tree.model_id, path.end) for tree in trees for path in tree.routes]
    indices = {(model_id, node.node_no): i for i, (model_id, node) in enumerate(nodes)}
    left = _array_literal(
        indices.get((model_id, node.left_child), i)
        for i, (model_id, node) in enumerate(nodes)
    )
    right = _array_literal(
        indices.get((model_id, node.right_child), i)
        for i, (model_id, node) in enumerate(nodes)
    )
    feature_indices = _array_literal(
        0 if node.is_leaf else node.feature_index for _, node in nodes
    )
    thresholds = _array_literal(
        _sql_double(0.0 if node.is_leaf else node.threshold) for _, node in nodes
    )

    def descend(index: Column, _level: Column) -> Column:
        return when(
            col("features")[feature_indices[index]] <= thresholds[index], left[index]
        ).otherwise(right[index])

    features = array(
        *(col(name).cast(dtype).cast("double") for name, dtype in MODEL_TYPES.items())
    )
    roots = _array_literal(
        f"struct({tree.model_id}L, {indices[tree.model_id, 0]}, {tree.depth})"
        for tree in trees
    )
    exploded = df.withColumn("features", features).select(
        "*", inline(roots).alias("model_id", "root", "steps")
    )
    leaf_index = aggregate(array_repeat(lit(0), col("steps")), col("root"), descend)
    node_no = _array_literal(node.node_no for _, node in nodes)[leaf_index]
    return exploded.select(*df.columns, "model_id", node_no.alias("node_no"))


def _sql_double(value: float) -> str:
    """Format a double as SQL without losing precision."""
    return f"DOUBLE('{value!r}')"


def _sql_split_condition(feature: str, threshold: float) -> str:
    """Format a split as SQL, with the feature at training precision and the threshold at full precision."""
    return f"CAST({feature} AS {MODEL_TYPES[feature]}) <= {_sql_double(threshold)}"


def _array_literal(values: Iterable[object]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
