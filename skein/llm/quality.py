"""A quality classifier made of rules: conjunctions from tree paths with sparse logistic weights.

A forest of shallow trees over text statistics proposes the rules, logistic
regression with an L1 penalty keeps the few that help, and these become one
Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.sizes import broadcast_if_small
from skein.llm.text_statistics import SHARES, shares
from skein.session import checkpoint_root

#: One condition: statistic, whether its value must be above, threshold.
Condition = tuple[str, bool, float]


@dataclass
class RuleModel:
    intercept: float
    rules: list[tuple[float, frozenset[Condition]]]

    def score(self, stats: str) -> Column:
        """Probability of the label 1, from the struct column ``stats``."""
        total = reduce(lambda a, b: a + b, (F.when(holds(rule, stats), weight).otherwise(0.0) for weight, rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: frozenset[Condition], stats: str) -> Column:
    """Whether all conditions of ``rule`` are met."""
    at = lambda name: F.col(stats)[name]
    return reduce(and_, (at(name) > limit if above else at(name) <= limit for name, above, limit in sorted(rule)))


def tree_paths(node, path: tuple[Condition, ...] = ()) -> Iterator[frozenset[Condition]]:
    """The conjunction that leads to each node below the root of a fitted tree."""
    if path:
        yield frozenset(path)
    if node.subtreeDepth():
        name, limit = SHARES[node.split().featureIndex()], node.split().threshold()
        yield from tree_paths(node.leftChild(), (*path, (name, False, limit)))
        yield from tree_paths(node.rightChild(), (*path, (name, True, limit)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit a model on at most ``most_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and the label, 0 or 1.  If only one label occurs,
    or none, the model has no rules and scores all texts alike.
    """
    checkpoint_root(docs.sparkSession)
    chosen = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).checkpoint()
    rows = docs.select("doc_id", "text").join(broadcast_if_small(chosen, 16), "doc_id").select("label", shares(F.col("text")).alias("stats")).checkpoint()
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(0.0 if not n else 5.0 if good else -5.0, [])
    table = VectorAssembler(inputCols=[f"stats.{s}" for s in SHARES], outputCol="features").transform(rows).select("label", "stats", "features").coalesce(4)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10, featureSubsetStrategy="onethird", seed=7).fit(table)
    rules = sorted({rule for tree in forest._java_obj.trees() for rule in tree_paths(tree.rootNode())}, key=sorted)
    flags = [holds(rule, "stats").cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(rows.coalesce(4).select("label", *flags))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(fired.select("label", "features"))
    return RuleModel(float(fit.intercept), [(float(w), rule) for w, rule in zip(fit.coefficients, rules, strict=True) if w])


def score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``(doc_id, score)`` for every document; null texts count as empty."""
    return docs.select("doc_id", shares(F.col("text")).alias("stats")).select("doc_id", model.score("stats").alias("score"))
