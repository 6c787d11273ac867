"""Ingestion: landed API responses into the play log, feature log and audit log.

One run handles a batch of landed recently-played responses:

1. flatten every valid item into a play row (``recent_play_rows``) and append
   the rows to the play log, partitioned by play date;
2. append feature rows for played tracks that have none yet, taken from the
   landed audio-feature payloads (``enrich_missing_features``);
3. write one audit row per payload with its counts and status.

If a write fails, every payload of the run is audited as ``failed`` with the
error text and the error is raised again.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.columns import FEATURE_COLUMNS, asc_nulls_last, utc_date
from earshot.operators.staging import FEATURE_ROW_COLUMNS, TRACKS_MISSING_FEATURES_SQL, tracks_missing_features
from earshot.sources.payloads import (
    FLATTEN_AUDIO_FEATURES_SQL,
    flatten_audio_features,
    payload_status,
    recent_play_rows,
)


def enrich_missing_features(plays: DataFrame, known_features: DataFrame, catalog_payloads: DataFrame) -> DataFrame:
    """Feature rows to append: for each played id without features, its latest payload row.

    Ids absent from the payloads are dropped; ids that already have feature
    rows never appear (anti join on the feature log).
    """
    missing = tracks_missing_features(plays, known_features)
    source = flatten_audio_features(catalog_payloads).join(missing, "track_id", "left_semi")
    w = Window.partitionBy("track_id").orderBy(F.col("fetched_at").desc_nulls_last(), *asc_nulls_last(FEATURE_COLUMNS))
    return source.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*FEATURE_ROW_COLUMNS)


def _append(rows: DataFrame, path: str, *partition: str) -> int:
    """Appends ``rows`` and returns their number, counted while they are written."""
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(*partition).parquet(path)
    return written.get["rows"]


def append_plays(plays: DataFrame, path: str) -> int:
    """Appends play rows to the play log, partitioned by UTC play date; returns how many."""
    return _append(plays.withColumn("play_date", utc_date("played_at")), path, "play_date")


def append_track_features(features: DataFrame, path: str, now=None) -> int:
    """Appends feature rows and returns how many; with ``now``, that is when they were fetched."""
    out = features
    if now is not None:
        out = out.withColumn("fetched_at", F.lit(now).cast("timestamp"))
    return _append(out, path)


def audit_rows(
    payloads: DataFrame, plays: DataFrame, enriched: DataFrame, run_id: str, now, status: str | None,
    error: str | None, duration_seconds: float, by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """One audit row per payload (told apart by ``_payload``): run id, counts, status, error text, duration."""
    per_payload = plays.groupBy("_payload").agg(
        F.count(F.lit(1)).alias("rows_ingested"),
        F.collect_set("track_id").alias("_ids"),
    )
    enriched_ids = enriched.select("track_id")
    usable = payload_status(payloads).select("_payload", *by, F.col("captured_at").alias("_captured_at"), "_usable")
    base = usable.join(per_payload, "_payload", "left")
    with_enriched = base.select(
        "*", F.explode_outer(F.coalesce(F.col("_ids"), F.array().cast("array<string>"))).alias("track_id")
    ).join(enriched_ids.withColumn("_hit", F.lit(1)), "track_id", "left").groupBy(
        "_payload", *by, "_captured_at", "_usable", "rows_ingested"
    ).agg(F.sum(F.coalesce("_hit", F.lit(0))).cast("bigint").alias("rows_enriched"))
    ok = F.col("_usable")
    st = F.lit(status) if status else F.when(ok, F.lit("success")).otherwise(F.lit("failed"))
    err = F.lit(error) if error else F.when(~ok, F.lit("payload is not a JSON object with an items array"))
    return with_enriched.select(
        F.md5(F.concat_ws(":", F.lit(run_id), *[F.col(c).cast("string") for c in by],
                          F.unix_micros("_captured_at").cast("string"), F.col("_payload").cast("string"))).alias("run_id"),
        *by,
        F.col("_captured_at").alias("started_at"),
        F.lit(now).cast("timestamp").alias("finished_at"),
        st.alias("status"),
        F.coalesce("rows_ingested", F.lit(0)).cast("bigint").alias("rows_ingested"),
        F.when(st == "success", F.col("rows_enriched")).alias("rows_enriched"),
        err.alias("error_message"),
        F.lit(float(duration_seconds)).alias("duration_seconds"),
    )


def ingest_recent_payloads(
    spark: SparkSession, payloads: DataFrame, catalog_payloads: DataFrame, known_features: DataFrame,
    plays_path: str, features_path: str, runs_path: str, now, run_id: str, by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Runs one ingestion batch and returns the play rows appended."""
    started = time.time()
    payloads = payloads.withColumn("_payload", F.monotonically_increasing_id()).checkpoint()
    with_source = recent_play_rows(payloads, now, [*by, "_payload"])
    flat = with_source.drop("_payload")
    try:
        append_plays(flat, plays_path)
        enriched = enrich_missing_features(flat, known_features, catalog_payloads).checkpoint()
        append_track_features(enriched, features_path, now)
        audit = audit_rows(payloads, with_source, enriched, run_id, now, None, None, time.time() - started, by)
        audit.write.mode("append").parquet(runs_path)
    except Exception as exc:
        failed = audit_rows(
            payloads, with_source.limit(0), spark.createDataFrame([], "track_id string"), run_id, now,
            "failed", f"{type(exc).__name__}: {exc}", time.time() - started, by,
        )
        failed.write.mode("append").parquet(runs_path)
        raise
    return flat


ENRICH_MISSING_FEATURES_SQL = f"""
WITH src AS ({FLATTEN_AUDIO_FEATURES_SQL}),
missing AS ({TRACKS_MISSING_FEATURES_SQL}),
r AS (SELECT src.*, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC NULLS LAST,
        {", ".join(f"{c} ASC NULLS LAST" for c in FEATURE_COLUMNS)}) AS rn
      FROM src WHERE track_id IN (SELECT track_id FROM missing))
SELECT {", ".join(FEATURE_ROW_COLUMNS)} FROM r WHERE rn = 1
"""
