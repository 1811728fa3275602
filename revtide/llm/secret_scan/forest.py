"""A random forest secret classifier, trained with Spark ML and compiled to a SQL expression.

The expression scores a document's candidates within its row. Applying the fitted model directly
would require exploding to one row per candidate, then a shuffle to join back to the documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.secret_scan.features import features
from revtide.storage.scratch import cached

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SecretForest:
    """One SQL expression per tree over a ``features`` array, returning 1 for a secret, else 0."""

    trees: tuple[str, ...]

    @property
    def score_sql(self) -> str:
        """SQL expression for the fraction of trees that predict a secret."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}"


def train_secret_forest(
    findings: DataFrame,
    n_trees: int = 21,
    max_depth: int = 9,
    max_training_rows: int = 50_000,
) -> SecretForest:
    """Fit a random forest to labelled findings: (value, before, after, path, is_secret).

    The input is the output of ``find_secrets`` with a label added. At most ``max_training_rows``
    distinct rows are sampled by hash. Unlabelled rows are dropped and other nulls are treated as
    empty strings. With no training data, nothing can be ruled out, so every candidate scores 1.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    feature_array = F.array(
        *features(F.struct("value", "before", "after"), F.col("path"))
    )
    train_df = (
        findings.select(*columns)
        .dropna(subset=["is_secret"])
        .distinct()
        .orderBy(F.xxhash64(*columns))
        .limit(max_training_rows)
        .select(
            array_to_vector(feature_array).alias("features"),
            F.expr("double(is_secret) AS label"),
        )
    )
    with cached(train_df):
        if not train_df.count():
            return SecretForest(("1",))
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        model = classifier.fit(train_df)
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    return SecretForest(tuple(_parse_tree_to_sql(nodes) for _ in range(n_trees)))


def _parse_tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume one tree's nodes, listed in preorder by ``toDebugString``, and return its SQL."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return str(int(float(prediction)))
    return f"IF(features[{feature}] <= {threshold}D, {_parse_tree_to_sql(nodes)}, {_parse_tree_to_sql(nodes)})"
