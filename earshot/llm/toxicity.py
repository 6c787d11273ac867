"""Severity grades of toxic language by cumulative-link ordinal regression.

Features are the words of a text and their first letters, hashed; each counts once per
text. One weight per feature is shared by all grades: with f the sum of a
text's weights, P(grade >= k) = sigmoid(f - cut_k) for ascending cuts. The result is the expected grade.

Labels only say toxic or not. Toxic texts are graded 1 to ``GRADES`` by how
many telling words they hold, cut at quantiles of the training texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import load
from earshot.llm.text_arrays import chunks, span_hash, words

GRADES = 3
SLOTS = 1 << 18
PREFIXES = (3, 4, 5)
# Labelled texts used for fitting; this and the slots bound what reaches the driver.
TRAINING_TEXTS = 20_000
MIN_TEXTS = 5
# Features get a weight if their log-odds differ from 0 by so many standard errors, and by 1 at least.
LEAST_ERRORS = 3.0


def _features(column: pa.Array, wanted: np.ndarray | None = None):
    """Yields (first row, next row, text, slot) with each slot once per text; ``wanted`` masks slots."""
    for lo, hi, buf, offsets in chunks(column):
        w = words(buf, offsets)
        found = [w.hash, *(span_hash(w.bytes, w.start, np.minimum(w.end, w.start + n)) ^ np.uint64(n) for n in PREFIXES)]
        slot = np.concatenate(found) & np.uint64(SLOTS - 1)
        text = np.tile(w.text, len(found))
        if wanted is not None:
            keep = wanted[slot]
            slot, text = slot[keep], text[keep]
        pair = np.unique(text.astype(np.uint64) * np.uint64(SLOTS) + slot)
        yield lo, hi, (pair // np.uint64(SLOTS)).astype(np.int64), (pair % np.uint64(SLOTS)).astype(np.int64)


def _select(train: DataFrame) -> dict[int, float]:
    """Slots that tell toxic texts from others, with their log-odds."""
    def count(batches):
        for b in batches:
            toxic = b.column(1).to_numpy(zero_copy_only=False)
            total = np.zeros((SLOTS, 2))
            for lo, _, text, slot in _features(b.column(0)):
                np.add.at(total, (slot, toxic[lo + text]), 1)
            at = np.flatnonzero(total.sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, total[at, 0], total[at, 1])], names=["slot", "clean", "toxic"])

    texts = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (texts[1] + 1)) - F.log((F.col("clean") + 0.5) / (texts[0] + 1))
    rows = (train.select("text", "toxic").mapInArrow(count, "slot long, clean double, toxic double")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .filter(F.col("clean") + F.col("toxic") >= MIN_TEXTS).withColumn("odds", odds)
            .filter((F.abs("odds") > 1) & (F.abs("odds") > LEAST_ERRORS * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))))
    return {r["slot"]: r["odds"] for r in rows.collect()}


def _fit(rows: list[tuple[bytes, int]], slots: int, odds: np.ndarray, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending cuts by gradient steps on the ordinal likelihood; a row holds its slots as 32-bit numbers."""
    text = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[0]) // 4 for r in rows])
    slot = np.frombuffer(b"".join(r[0] for r in rows), np.int32)
    telling = np.bincount(text[odds[slot] > 2], minlength=len(rows)).astype(float)
    toxic = np.array([r[1] for r in rows]) > 0
    edges = np.quantile(telling[toxic], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic, 1 + np.searchsorted(edges, telling, "left"), 0)
    weight, cut = np.zeros(slots), np.arange(1.0, GRADES + 1)
    speed_w, speed_c = np.full(slots, 1e-8), np.full(GRADES, 1e-8)
    for _ in range(steps):
        f = np.bincount(text, weight[slot], len(rows))
        # d log-likelihood / df of a grade between two cuts is 1 - P(>= k) - P(>= k + 1).
        p = 1 / (1 + np.exp(np.clip(cut - f[:, None], -30, 30)))
        sides = np.hstack([np.ones((len(f), 1)), p, np.zeros((len(f), 1))])
        at = np.arange(len(f))
        upper, lower = sides[at, grade], sides[at, grade + 1]
        slope = 1 - upper - lower
        gap = np.maximum(upper - lower, 1e-12)
        push = p * (1 - p) / gap[:, None]
        own = np.arange(1, GRADES + 1)
        grad_c = (np.where(own == grade[:, None] + 1, push, 0) - np.where(own == grade[:, None], push, 0)).mean(0)
        grad_w = np.bincount(slot, slope[text], slots) / len(f) - 1e-5 * weight
        speed_w, speed_c = speed_w + grad_w**2, speed_c + grad_c**2
        weight += 0.1 * grad_w / np.sqrt(speed_w)
        cut = np.maximum.accumulate(cut + 0.1 * grad_c / np.sqrt(speed_c) + np.arange(GRADES) * 1e-9)
    return weight, cut


def severity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label: str = "toxic", most: int = TRAINING_TEXTS) -> tuple[np.ndarray, np.ndarray]:
    """Weights by slot and cuts, fitted on at most about ``most`` labelled texts chosen by a hash of their id."""
    labels = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")).dropna().distinct()
    share = min(1.0, most / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    train = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(labels, "id")
             .select("text", "toxic").checkpoint())
    odds = _select(train)
    weights = np.zeros(SLOTS, np.float32)
    if not odds:
        return weights, np.full(GRADES, np.inf)
    wanted = np.zeros(SLOTS, bool)
    wanted[list(odds)] = True
    place = np.zeros(SLOTS, np.int32)
    place[sorted(odds)] = np.arange(len(odds))

    @F.arrow_udf("binary")
    def selected(texts: pa.Array) -> pa.Array:
        rows = [b""] * len(texts)
        for lo, hi, text, slot in _features(texts, wanted):
            at = np.searchsorted(text, np.arange(hi - lo + 1))
            rows[lo:hi] = [x.tobytes() for x in np.split(place[slot], at[1:-1])]
        return pa.array(rows, pa.binary())

    rows = [(bytes(r[0]), r[1]) for r in train.select(selected("text"), "toxic").collect()]
    weight, cuts = _fit(rows, len(odds), np.array([odds[s] for s in sorted(odds)]))
    weights[sorted(odds)] = weight
    return weights, cuts


def severity(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Struct of ``toxic_probability`` (grade 1 or more) and ``expected_grade`` (0 to 3); NULL and empty texts score as without words."""
    weights, cuts = model
    wanted = weights != 0

    @F.arrow_udf("struct<toxic_probability:double,expected_grade:double>")
    def scored(texts: pa.Array) -> pa.Array:
        f = np.zeros(len(texts))
        for lo, hi, row, slot in _features(texts, wanted):
            f[lo:hi] = np.bincount(row, weights[slot], hi - lo)
        p = 1 / (1 + np.exp(np.minimum(cuts - f[:, None], 700)))
        return pa.StructArray.from_arrays([pa.array(p[:, 0]), pa.array(p.sum(1))], ["toxic_probability", "expected_grade"])

    return scored.asNondeterministic()(text)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every document, and whether it counts as toxic."""
    docs = load(spark, root, "documents")
    model = severity_model(docs, load(spark, root, "labels"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("s")).select(
        "doc_id", "s.*", (F.col("s.toxic_probability") >= 0.5).alias("toxic"))
