"""The corpus preparation pipeline: raw documents in, clean tokenized documents out.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables. ``run`` writes each stage's result as Parquet in the
shared work folder and hands the stored table on, so a lost executor costs at
most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import decontamination, line_dedup, near_duplicates, piece_tokens, toxicity
from earshot.llm.common import GAPS, join_small, load, tokenizer_dir
from earshot.session import materialize

# Texts that share this part of their word shingles are near duplicates.
NEAR_PERCENT = 80


def _only(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``kept_ids``; an id of NULL matches NULL."""
    ids = kept_ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    model = toxicity.severity_model(docs, load(spark, sf_dir, "labels"))
    columns = F.struct(*docs.columns).alias("doc")
    scored = docs.select(columns, toxicity.severity(F.col("text"), model).alias("severity"))
    return scored.filter("severity.toxic_probability < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that a document with a smaller id holds. A document that loses all its words that way goes; one without any stays."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc"))
    kept = line_dedup.drop_repeated_lines(whole, carry=["doc"])
    left = (F.col("n_dropped") == 0) | (F.btrim("kept_text", F.lit(GAPS)) != "")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.filter(left).select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Documents are compared twice. First by the texts they came with, as a copy that has lost the lines it shares resembles
    nothing. Those left are then compared by what is left of them, as shared lines may have hidden that the rest is the same.
    """
    whole = join_small(load(spark, sf_dir, "documents"), docs.select("doc_id").distinct(), "doc_id", "left_semi")
    left = _without_copies(docs, whole)
    return _without_copies(left, left)


def _without_copies(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` without those whose ``texts`` are near duplicates of one with a smaller id."""
    groups = near_duplicates.near_duplicate_groups(texts, percent=NEAR_PERCENT)
    copies = groups.filter("not kept").select("doc_id").distinct().checkpoint()
    return join_small(docs, copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that consist of benchmark passages to a twentieth or more."""
    found = decontamination.contamination(docs, load(spark, sf_dir, "benchmark"))
    return _only(docs, found.filter("not contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids; ``text`` is what they decode to."""
    model = os.path.join(tokenizer_dir(), piece_tokens.MODEL_FILE)
    coded = docs.withColumn("coded", piece_tokens.encode_and_decode(F.col("text"), model))
    return coded.select(*(F.col("coded.decoded").alias(c) if c == "text" else c for c in docs.columns),
                        F.col("coded.ids").alias("ids"), F.size("coded.ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
