"""Shuffled shards: the permutation and its inverse, and whole tables with odd rows."""

import pytest
from pyspark.sql import functions as F

from earshot.llm import sharding

ROWS = [(1, "a", 5), (1, "a", 5), (2, None, 6), (None, "", None), (3, "ü" * 5000, 1), *((k, f"text {k}", k) for k in range(4, 40)),
        *[(None, "copy", 0)] * 30]


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 8, 63, 64, 1000, 1025])
def test_every_position_is_taken_once_and_leads_back(spark, rows):
    moved = spark.range(rows).select("id", sharding.shuffled_position(F.col("id"), rows).alias("p"))
    found = moved.select("id", "p", sharding.original_number(F.col("p"), rows).alias("back")).collect()
    assert sorted(r["p"] for r in found) == list(range(rows))
    assert all(r["back"] == r["id"] for r in found)
    if rows > 60:
        assert sum(r["p"] == r["id"] for r in found) < 10
        other = spark.range(rows).select(sharding.shuffled_position(F.col("id"), rows, seed=5).alias("p")).collect()
        assert [r["p"] for r in other] != [r["p"] for r in found]


def test_large_tables_stay_in_range(spark):
    rows = 10**14 + 7
    ends = spark.createDataFrame([(0,), (rows - 1,), (rows // 2,)], "id long")
    moved = ends.select("id", sharding.shuffled_position(F.col("id"), rows).alias("p"))
    found = moved.select("id", "p", sharding.original_number(F.col("p"), rows).alias("back")).collect()
    assert all(0 <= r["p"] < rows and r["back"] == r["id"] for r in found) and len({r["p"] for r in found}) == 3


def test_shards_hold_all_rows_in_gapless_slots(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, shard long")  # the column named shard is replaced
    placed = sharding.sharded(table.repartition(7), 8).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in placed), key=repr) == sorted((r[:2] for r in ROWS), key=repr)
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.sharded(table.coalesce(1), 8).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, placed), key=repr)
    assert sharding.sharded(table.limit(0)).count() == 0


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, n long")
    sharding.write_shards(table, str(tmp_path / "shards"), 3)
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert read.count() == len(ROWS) and {r["shard"] for r in read.collect()} == {0, 1, 2}
    first = [r["slot"] for r in spark.read.parquet(str(tmp_path / "shards" / "shard=0")).coalesce(1).collect()]
    assert sorted(first) == list(range(len(first)))
