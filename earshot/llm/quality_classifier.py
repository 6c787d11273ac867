"""Quality scores from gradient-boosted trees over document statistics.

The trees are trained by Spark over binned statistics of a bounded sample of
labelled texts, then laid out as flat arrays. Scoring walks all texts of a
batch down a tree at once: one NumPy step per level.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import fold, load
from earshot.llm.text_arrays import chunks, shingles, words

TREES = 25
DEPTH = 4
# Labelled texts used for training.
TRAINING_TEXTS = 20_000
GOOD_FROM = 0.3
HELD_OUT = 0
# Kinds of bytes whose share of a text is a statistic.
BYTE_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:", "!?", "#$%&*@^~", "|<>{}[]\\/_=+", "\n", " \t")


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row per text: lengths, distinct words and three-word runs, and shares of kinds of bytes; zeros for empty texts."""
    kind = np.full(256, len(BYTE_KINDS))
    for k, chars in enumerate(BYTE_KINDS):
        kind[list(chars.encode())] = k
    kinds = len(BYTE_KINDS) + 1
    out = np.zeros((len(column), kinds + 4))
    for lo, hi, buf, offsets in chunks(column):
        rows, w = hi - lo, words(buf, offsets)
        of = np.repeat(np.arange(rows), np.diff(offsets))
        share = np.bincount(of * kinds + kind[buf], minlength=rows * kinds).reshape(rows, kinds) / np.maximum(np.diff(offsets), 1)[:, None]
        n = np.bincount(w.text, minlength=rows)
        some = np.maximum(n, 1)
        length = np.bincount(w.text, w.end - w.start, rows) / some
        distinct = [np.diff(shingles(w, rows, size)[1]) / some for size in (1, 3)]
        out[lo:hi] = np.column_stack([np.log1p(n), length, *distinct, share])
    return out


def flat_trees(model: GBTClassificationModel) -> tuple[np.ndarray, ...]:
    """(feature, threshold, left, right, value) of all nodes, and each tree's root; leaves point to themselves."""
    nodes, roots = [], []
    for weight, tree in zip(model.treeWeights, model.trees):
        lines = iter(tree.toDebugString.splitlines()[1:])

        def node() -> int:
            at, line = len(nodes), next(lines)
            nodes.append(None)
            if found := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
                left = node()
                next(lines)
                nodes[at] = (int(found[1]), float(found[2]), left, node(), 0.0)
            else:
                nodes[at] = (0, 0.0, at, at, weight * float(line.split(":")[1]))
            return at

        roots.append(node())
    return (*(np.array(x) for x in zip(*nodes)), np.array(roots))


def tree_scores(stats: np.ndarray, trees: tuple[np.ndarray, ...], depth: int = DEPTH) -> np.ndarray:
    feature, threshold, left, right, value, roots = trees
    total, rows = np.zeros(len(stats)), np.arange(len(stats))
    for root in roots:
        at = np.full(len(stats), root)
        for _ in range(depth):
            at = np.where(stats[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += value[at]
    return 1 / (1 + np.exp(-2 * total))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality",
          most: int = TRAINING_TEXTS) -> tuple[np.ndarray, ...] | None:
    """Flat trees fitted on about ``most`` labelled texts at most, chosen by a hash of their id; None without two kinds of labels."""
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    labels = labels.select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")).dropna().distinct()
    share = min(1.0, most / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(labels, "id")
            .select(array_to_vector(statistics("text")).alias("features"), "label").checkpoint())
    if rows.select("label").distinct().count() < 2:
        return None
    return flat_trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, maxBins=64, seed=5, cacheNodeIds=False).fit(rows.coalesce(4)))


def quality_score(text: Column, trees: tuple[np.ndarray, ...] | None) -> Column:
    """Probability that a text is good; 0.5 for all if there was nothing to learn from. NULL scores as the empty text."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), 0.5) if trees is None else tree_scores(text_statistics(texts), trees))

    return scored.asNondeterministic()(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; those of the held-out fold were never trained on."""
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    trees = train(docs, labels.filter(fold() != HELD_OUT))
    return docs.select("doc_id", (fold() == HELD_OUT).alias("held_out"), quality_score(F.col("text"), trees).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
