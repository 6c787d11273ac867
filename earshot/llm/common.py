"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import apply_settings
from earshot.sources.tables import read_table

# The ASCII white space that separates words.
GAPS = " \t\n\x0b\f\r"
# Texts handed to Python at a time; long documents make larger batches too large for a worker.
BATCH_ROWS = 1000
# A table joined by broadcast has at most this many rows of a few numbers (under 50 MB).
BROADCAST_ROWS = 1_000_000
# A table of texts is broadcast up to this size.
BROADCAST_BYTES = 32 << 20


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_settings(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return read_table(spark, root, name)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other letter alone (``lower`` would change É as well)."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", most: int = BROADCAST_ROWS) -> DataFrame:
    """Joins a stored table that is usually small: by broadcast up to ``most`` rows, else by a shuffle."""
    return big.join(F.broadcast(small) if small.limit(most + 1).count() <= most else small, on, how)


def join_texts(big: DataFrame, small: DataFrame, on, words: str) -> DataFrame:
    """Joins a stored table with the word lists ``words``: by broadcast while all of them are small, else by a shuffle."""
    size = small.agg(F.sum(F.octet_length(F.array_join(words, "")) + 16 * F.size(words) + 100)).first()[0] or 0
    return big.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on)


def join_rows(left: DataFrame, right: DataFrame, names: list[str], how: str = "left") -> DataFrame:
    """Joins on the named columns with NULL equal to NULL, so rows without an id are not lost."""
    right = right.withColumnsRenamed({n: f"right_{n}" for n in names})
    cond = F.lit(True)
    for n in names:
        cond &= F.col(n).eqNullSafe(F.col(f"right_{n}"))
    return left.join(right, cond, how).drop(*(f"right_{n}" for n in names))


def fold(id_column: str = "doc_id") -> Column:
    """Which fifth of the documents a row belongs to, from a hash of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 5


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
