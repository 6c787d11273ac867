"""Helpers that keep a hot key from landing in one task, and tasks small enough to sort in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_SALTS = 64
# So many plays with all their columns are sorted twice at once within about 150 MB.
ROWS_PER_TASK = 250_000


def gather(df: DataFrame, keys: Sequence[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Brings rows with equal ``keys`` together, in tasks of about ``rows_per_task`` of the ``rows``.

    The number of tasks follows the input and not the session's shuffle partitions, so sorts behind it do not
    spill because a table grew. What fits one task is left to the session.
    """
    if rows <= rows_per_task or not keys:
        return df.repartition(*keys) if keys else df
    return df.repartition(max(-(-rows // rows_per_task), df.sparkSession.sparkContext.defaultParallelism), *keys)


def hot_keys(key_source: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys occurring more than ``hot_rows`` times.

    There can be at most (rows / ``hot_rows``) of them, which is the bound that
    makes broadcasting this table safe.
    """
    return (
        key_source.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter((F.col("_n") > hot_rows) & F.col(key).isNotNull())
        .select(key, F.lit(True).alias("_hot"))
    )


def lookup_join(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    hot_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    key_source: DataFrame | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join a large fact to a dimension that is unique on ``key``, salting hot keys.

    Rows of hot keys get a salt from a hash of the row (stable across task
    retries) and the dimension rows of those keys are replicated once per
    salt, so a key holding a third of the fact is spread over ``salts``
    tasks. Other keys keep salt 0. The big side is read once; the extra
    dimension rows are bounded by hot keys x ``salts``. ``key_source`` may be
    a cheap, column-pruned scan from which hot keys are counted.
    """
    if hot_rows is None:
        return big.join(dim, key, how)
    hk = F.broadcast(hot_keys(key_source if key_source is not None else big, key, hot_rows))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.join(hk, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.join(hk, key, "left").withColumn("_salt", F.explode(spread)).drop("_hot")
    return salted_big.join(salted_dim, [key, "_salt"], how).drop("_salt")
