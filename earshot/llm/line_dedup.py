"""Removal of lines that earlier documents already hold, against levelled sorted runs of line hashes.

The lines seen so far are kept as runs: tables of (128-bit key hash, first
document), written in hash order. Each new batch of documents is anti-joined
with the runs, and what is new becomes a run of its own. When a level holds
``FANOUT`` runs, they are merged into one of the next level, so a long-lived
store has few runs and rewrites each row only once per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import GAPS, ascii_lower, join_rows, load
from earshot.session import work_dir

MIN_KEY_CHARS = 10
BATCHES = 4
FANOUT = 3
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    return F.btrim(ascii_lower(line), F.lit(GAPS))


class LineRuns:
    """Levelled runs of line keys under one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> DataFrame:
        path = f"{self.folder}/level={level}/run={self.written:06d}"
        self.written += 1
        run.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        return self.spark.read.schema(run.schema).parquet(path)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def table(self) -> DataFrame:
        return reduce(DataFrame.unionAll, self.runs())

    def add(self, lines: DataFrame) -> None:
        """Adds the keys of a batch ``(id, key_a, key_b)`` that no run holds, each with its smallest id."""
        new = lines.groupBy(*KEY).agg(F.min("id").alias("first_id"))
        if self.written:
            new = new.join(self.table().select(*KEY), KEY, "left_anti")
        at, run = 0, self._write(new, 0)
        while True:
            if len(self.levels) == at:
                self.levels.append([])
            self.levels[at].append(run)
            if len(self.levels[at]) < self.fanout:
                return
            merged = self._write(reduce(DataFrame.unionAll, self.levels[at]), at + 1)
            self.levels[at], at, run = [], at + 1, merged


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = MIN_KEY_CHARS, batches: int = BATCHES, carry: list[str] | None = None) -> DataFrame:
    """One row per input row: id, ``n_lines``, ``n_dropped``, ``kept_text`` and the columns named by ``carry``.

    A line whose key has at least ``min_chars`` characters stays only in the document
    with the smallest id among those that hold it, there as often as it occurs.
    Documents enter the runs in ``batches`` ranges of ascending ids. NULL and empty
    texts have one empty line. Rows that repeat an id count as one document, and
    rows without an id keep all lines that no document with an id holds.
    """
    spark = docs.sparkSession
    carried = F.struct(*(carry or [])).alias("carried")
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), *([carried] if carry else []))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    work = work_dir(spark, "lines")
    keyed = (docs.select("id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("line", "key"))
             .withColumn("key", line_key(F.col("key"))).filter(F.length("key") >= min_chars)
             .select("id", "text_hash", "line", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b")))
    keyed.write.parquet(f"{work}/keyed")
    keyed = spark.read.schema(keyed.schema).parquet(f"{work}/keyed")

    cuts = keyed.agg(F.percentile_approx("id", [k / batches for k in range(1, batches)])).first()[0] or []
    runs = LineRuns(spark, f"{work}/runs")
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = keyed.filter("id is not null")
        batch = batch if low is None else batch.filter(F.col("id") > low)
        runs.add(batch if high is None else batch.filter(F.col("id") <= high))

    repeated = (keyed.join(runs.table(), KEY).filter(F.coalesce(F.col("first_id") < F.col("id"), F.lit(True)))
                .groupBy("id", "text_hash").agg(F.collect_set("line").alias("dropped")))
    lines = F.split("text", "\n", -1)
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(places, lambda k: F.get(F.col("lines"), k)), "\n"))
    return (join_rows(docs, repeated, ["id", "text_hash"])
            .select("id", "text", "dropped", lines.alias("lines"), *(["carried"] if carry else []))
            .select(F.col("id").alias(id_column), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    kept.alias("kept_text"), *(["carried.*"] if carry else [])))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    return drop_repeated_lines(load(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
