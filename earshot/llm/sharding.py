"""Shuffled shards of a table, by a permutation of its row numbers.

Every row gets a global number, and a keyed Feistel permutation moves that number
to a position. Position p is slot p // shards of shard p % shards, so shards
differ by one row at most, and where a row goes, or which row a slot holds, follows
from the number alone (``shuffled_position``, ``original_number``).

Row numbers follow a hash of the row's values, not the files' order, so the same rows give the same shards
however they are stored. Equal rows are counted per input partition before
anything is sorted; no number of copies meets in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm.common import load
from earshot.session import materialize

SHARDS = 8
SEED = 17
ROUNDS = 8
# A position outside the table is permuted again. Fewer than sqrt(rows) positions are, so so many steps never end outside.
WALK = 32
# Row numbers are assigned in buckets of about so many rows.
BUCKET_ROWS = 1 << 18


def _permute(number: Column, rows: int, seed: int, order: list[int]) -> Column:
    """Feistel rounds over the cells (left, right) of a grid that just holds the table, then cycle walking into it."""
    wide = math.isqrt(max(rows - 1, 0)) + 1
    high = max(-(-rows // wide), 1)
    sign = 1 if order == sorted(order) else -1

    def turn(cell: Column, k: Column) -> Column:
        def moved(half: str, by: str, size: int) -> Column:
            return F.pmod(cell[half] + sign * F.pmod(F.xxhash64(cell[by], k, F.lit(seed)), F.lit(size)), F.lit(size))

        left_turn = k % 2 == 0
        return F.struct(F.when(left_turn, moved("left", "right", high)).otherwise(cell["left"]).alias("left"),
                        F.when(left_turn, cell["right"]).otherwise(moved("right", "left", wide)).alias("right"))

    def once(x: Column) -> Column:
        cell = F.struct(F.call_function("div", x, F.lit(wide)).alias("left"), F.pmod(x, F.lit(wide).cast("long")).alias("right"))
        return F.aggregate(F.array(*map(F.lit, order)), cell, turn, lambda c: c["left"] * wide + c["right"])

    steps = F.array_repeat(F.lit(0), min(wide * high - rows, WALK))
    walked = F.aggregate(steps, once(number.cast("long")), lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("a position lies outside the table")).cast("long"))


def shuffled_position(number: Column, rows: int, seed: int = SEED) -> Column:
    """Where row ``number`` (0 to rows - 1) stands after the shuffle: a number of the same range, each taken once."""
    return _permute(number, rows, seed, list(range(ROUNDS)))


def original_number(position: Column, rows: int, seed: int = SEED) -> Column:
    """The row number that ``shuffled_position`` moves to ``position``."""
    return _permute(position, rows, seed, list(range(ROUNDS))[::-1])


def numbered(table: DataFrame) -> tuple[DataFrame, int]:
    """Stores ``table`` once; returns each row as a struct ``row`` with a gapless ``row_number`` from 0, and their count."""
    kept = materialize(table.select(F.struct(*table.columns).alias("row"), F.xxhash64(*table.columns).alias("key"),
                                    F.monotonically_increasing_id().alias("at")), "rows").withColumn("part", F.shiftright("at", 33))
    rows = kept.count()
    copies = (kept.groupBy("key", "part").agg(F.count("*").alias("n"))
              .withColumn("bucket", F.pmod("key", F.lit(rows // BUCKET_ROWS + 1))))

    def before(window) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    buckets = copies.groupBy("bucket").agg(F.sum("n").alias("n")).select("bucket", before(Window.orderBy("bucket")).alias("start"))
    starts = (copies.withColumn("within", before(Window.partitionBy("bucket").orderBy("key", "part")))
              .join(buckets, "bucket").select("key", "part", (F.col("start") + F.col("within")).alias("first")))
    place = F.row_number().over(Window.partitionBy("key", "part").orderBy("at")) - 1
    return kept.join(starts, ["key", "part"]).select("row", (F.col("first") + place).alias("row_number")), rows


def sharded(table: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """All rows of ``table`` with their ``shard`` (int) and ``slot`` (long, from 0 without gaps in each shard).

    Columns that already have these two names are replaced. NULLs, empty texts and repeated rows are rows
    like any other; an empty table stays empty.
    """
    columns = [c for c in table.columns if c not in ("shard", "slot")]
    rows, count = numbered(table.select(*columns))
    placed = rows.select("row", shuffled_position(F.col("row_number"), count, seed).alias("position"))
    return placed.select(*(F.col("row")[c].alias(c) for c in columns), (F.col("position") % shards).cast("int").alias("shard"),
                         F.call_function("div", F.col("position"), F.lit(shards)).alias("slot"))


def write_shards(table: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Writes ``table`` as Parquet, one folder per shard, files and rows in slot order. ``folder`` must not exist yet."""
    (sharded(table, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                F.lit(None).cast("int").alias("grown_shard"))
