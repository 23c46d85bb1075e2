"""Data classes for the damage model: boosted trees, feature scales and label names."""

from dataclasses import asdict, dataclass

from pyspark.sql import Row


@dataclass(frozen=True)
class Node:
    """A split node (left branch if ``scaled feature <= threshold``) or a leaf with only a value."""

    feature: int | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass(frozen=True)
class Tree:
    """A weighted decision tree. Nodes reference their children by index; the root is at index 0."""

    weight: float
    nodes: tuple[Node, ...]


@dataclass(frozen=True)
class TreeEnsemble:
    """A boosted tree classifier.

    The margin is the weighted sum of leaf values. A positive margin predicts ``label_names[1]``.
    """

    label_names: tuple[str, str]
    scales: tuple[float, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_row(cls, row: Row) -> "TreeEnsemble":
        """Deserialize a model from a row of the saved models table."""
        trees = (
            Tree(tree.weight, tuple(Node(**node.asDict()) for node in tree.nodes))
            for tree in row.trees
        )
        return cls(tuple(row.label_names), tuple(row.scales), tuple(trees))

    def favouring(self, status: str) -> "TreeEnsemble":
        """Return this model with ``status`` as the positive class, negating margins if needed."""
        if self.label_names[1] == status:
            return self
        trees = tuple(Tree(-tree.weight, tree.nodes) for tree in self.trees)
        return TreeEnsemble(self.label_names[::-1], self.scales, trees)

    def to_row(self, run_id: str) -> dict[str, object]:
        """Serialize this model as a row of the saved models table."""
        return {"run_id": run_id, **asdict(self)}
