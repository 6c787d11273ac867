"""Groups of near-duplicate documents, by MinHash banding and connected components.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is everything reachable over links.

1. Every document gets its set's size, a 128-bit fingerprint of the set, and
   the minima of many universal hash functions, hashed band by band.
2. Documents with equal sets form one class, so thousands of copies cost one
   representative from here on.
3. Representatives that agree in a band are candidates. Shingles that no other
   candidate has limit how similar a document can be to any of them, which
   drops most documents of a family of loosely similar texts at once.
   The others are compared on their full sets: first each with the one of its bucket
   that has the fewest shingles of its own, which settles families of close
   copies in linear work. What is then still in different groups of a bucket
   is paired by prefix filtering: sets this similar share one of their rarest
   shingles, so no bucket is ever expanded into all its pairs.
4. Groups come from alternating large-star and small-star rounds.

There are as many bands of 5 minima as it takes for a pair at the threshold to share
none with a probability of at most 1e-5: 20 at a similarity of 0.85, 29 at 0.80.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm.common import load
from earshot.llm.text_arrays import chunks, mix, shingles, words
from earshot.session import materialize

SHINGLE_WORDS = 5
BAND_ROWS = 5
MISSED = 1e-5
THRESHOLD_PERCENT = 85


def bands_for(percent: int, rows: int = BAND_ROWS) -> int:
    """How many bands a pair at the threshold needs to share none with a probability of at most ``MISSED``."""
    return 1 if percent >= 100 else math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** rows))


def signatures(docs: DataFrame, id_column: str, text_column: str, bands: int, size: int = SHINGLE_WORDS,
               rows: int = BAND_ROWS) -> DataFrame:
    """``id``, ``n`` (set size), ``set_a``, ``set_b`` (fingerprint of the set), ``bands`` (NULL for empty sets)."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)
    id_type = docs.schema[id_column].dataType.simpleString()

    def batch(b: pa.RecordBatch) -> pa.RecordBatch:
        n, set_a, set_b = (np.zeros(b.num_rows, np.int64) for _ in range(3))
        keys = np.zeros((b.num_rows, bands), np.int64)
        for lo, hi, buf, offsets in chunks(b.column(1)):
            hashes, at = shingles(words(buf, offsets), hi - lo, size)
            count = np.diff(at)
            full = np.flatnonzero(count)
            n[lo:hi] = count
            if not len(full):
                continue
            first = at[:-1][full]
            set_a[lo + full] = np.add.reduceat(hashes, first).view(np.int64)
            set_b[lo + full] = np.add.reduceat(mix(hashes + np.uint64(1)), first).view(np.int64)
            moved = np.empty_like(hashes)
            for band in range(bands):
                key = np.full(len(full), band + 1, np.uint64)
                for k in range(band * rows, (band + 1) * rows):
                    np.multiply(hashes, factor[k], out=moved)
                    moved += shift[k]
                    key = mix(key * np.uint64(31) + np.minimum.reduceat(moved, first))
                keys[lo + full, band] = key.view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel()))
        return pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, (n, set_a, set_b)), lists],
                                          names=["id", "n", "set_a", "set_b", "bands"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        lambda batches: map(batch, batches), f"id {id_type}, n long, set_a long, set_b long, bands array<long>")


def shingle_rows(texts: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(id, shingle)`` for each distinct shingle of each text."""
    def batch(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lo, hi, buf, offsets in chunks(b.column(1)):
            hashes, at = shingles(words(buf, offsets), hi - lo, size)
            owner = pa.array(np.repeat(np.arange(lo, hi), np.diff(at)))
            yield pa.RecordBatch.from_arrays([b.column(0).take(owner), pa.array(hashes.view(np.int64))], names=["id", "shingle"])

    return texts.select("id", "text").mapInArrow(
        lambda batches: (out for b in batches for out in batch(b)), f"id {texts.schema['id'].dataType.simpleString()}, shingle long")


def own_shingles(texts: DataFrame) -> DataFrame:
    """``own``: how many shingles of each ``id`` occur in no other text of the table."""
    return (shingle_rows(texts).groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("texts"))
            .filter("texts = 1").groupBy("id").agg(F.count("*").alias("own")))


def prefix_pairs(members: DataFrame, texts: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Pairs ``(a, b)`` of different ``component`` among ``members(rep, n, component)`` that may reach the threshold.

    With shingles sorted from rare to frequent, two sets that similar share one
    near the front of both, and what follows it bounds their overlap. No pair is missed.
    """
    rows = shingle_rows(texts.join(members.select(F.col("rep").alias("id")), "id", "left_semi")).withColumnRenamed("id", "rep")
    counted = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle").join(members, "rep")
    place = F.row_number().over(Window.partitionBy("rep").orderBy("texts", "shingle"))
    front = (counted.withColumn("after", F.col("n") - place)
             .filter((100 * (F.col("after") + 1) >= percent * F.col("n")) & (F.col("texts") > 1))
             .select("shingle", "rep", "n", "component", "after").checkpoint())
    possible = F.expr(f"""l.shingle = r.shingle and l.rep < r.rep and l.component <> r.component
        and {100 + percent} * (1 + least(l.after, r.after)) >= {percent} * (l.n + r.n)""")
    return (front.alias("l").join(front.alias("r"), possible)
            .select(F.col("l.rep").alias("a"), F.col("r.rep").alias("b")).distinct())


def verified(pairs: DataFrame, texts: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold; ``texts`` has one text per ``id``."""
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def sets(column: pa.Array) -> list[np.ndarray]:
        found = []
        for lo, hi, buf, offsets in chunks(column):
            hashes, at = shingles(words(buf, offsets), hi - lo, size)
            found += np.split(hashes, at[1:-1])
        return found

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = []
            for x, y in zip(sets(b.column(2)), sets(b.column(3))):
                inter = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * inter >= percent * (len(x) + len(y) - inter))
            yield b.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return both.mapInArrow(check, pairs.select("a", "b").schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every ``id`` that occurs in the edges ``(a, b)``.

    Large-star and small-star steps alternate until the edges are stars around
    the smallest ids and no longer change. Each step is a grouped minimum and a
    join, so a node with very many links is spread over tasks.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        if larger:  # every neighbour above the node moves to the smallest neighbour
            around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:  # the node and its smaller neighbours move there
            around = links
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = around.join(least, "a")
        moved = joined.filter(F.col("b") > F.col("a")) if larger else joined
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            moved = moved.unionAll(least.select("a", F.col("m").alias("b")))
        return moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(links)
    while now != before:
        links = star(star(links, True), False).checkpoint()
        before, now = now, state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    NULL and empty texts have no shingles and are linked with nothing. Rows that
    repeat an id count as one document. A row whose id is NULL is kept, with a
    component only if it copies a document that has an id.
    """
    signed = signatures(docs, id_column, text_column, bands_for(percent)).checkpoint()
    key = ["set_a", "set_b", "n"]
    classes = (signed.filter("n > 0 and id is not null").groupBy(*key)
               .agg(F.min("id").alias("rep"), F.first("bands").alias("bands")).checkpoint())
    buckets = classes.select("rep", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("rep").alias("x"), F.max("rep").alias("y")).filter("x < y")
    members = buckets.join(shared.select("bucket"), "bucket").checkpoint()
    texts = materialize(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                        .join(members.select(F.col("rep").alias("id")).distinct(), "id", "left_semi"), "candidates")
    own = own_shingles(texts).withColumnRenamed("id", "rep")
    members = (members.join(own, "rep", "left").fillna(0, ["own"])
               .filter(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")).checkpoint())

    centre = members.groupBy("bucket").agg(F.min(F.struct("own", "rep")).alias("centre")).select("bucket", "centre.rep")
    first = (members.join(centre.withColumnRenamed("rep", "centre"), "bucket").filter("rep <> centre")
             .select(F.least("centre", "rep").alias("a"), F.greatest("centre", "rep").alias("b")).distinct().checkpoint())
    links = verified(first, texts, percent=percent).checkpoint()
    groups = connected_components(links).checkpoint()

    labelled = members.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "bucket", "rep", "n", F.coalesce("component", "rep").alias("component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    rest = labelled.join(split.select("bucket"), "bucket").select("rep", "n", "component").distinct().checkpoint()
    second = prefix_pairs(rest, texts, percent).join(first, ["a", "b"], "left_anti").checkpoint()
    more = verified(second, texts, percent=percent).checkpoint()
    groups = connected_components(links.unionAll(more))

    of_class = classes.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        *key, F.coalesce("component", "rep").alias("component_id"))
    return signed.select("id", *key).join(of_class, key, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_groups(load(spark, root, "documents"))
