"""Data tests, source freshness and ingestion monitoring.

Each ``check_*`` returns the violating rows, so an empty result is a pass and
the rows are there for inspection. ``run_quality_checks`` evaluates all
declared checks as one aggregate job and reports a count per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.facts import LISTENING_FACTS_SQL, TRACK_DIM_SQL
from earshot.operators.marts import DAILY_SUMMARY_SQL


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once (rows with a NULL key part are ignored)."""
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    dups = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*cols)
    return keyed.join(dups, list(cols), "left_semi")


def check_relationship(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    return child.filter(F.col(key).isNotNull()).join(parent.select(key).distinct(), key, "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value lies outside ``values``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_range(df: DataFrame, col: str, low=None, high=None) -> DataFrame:
    """Rows whose non-NULL value lies below ``low`` or above ``high``."""
    c = F.col(col)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < low)
    if high is not None:
        cond = cond | (c > high)
    return df.filter(c.isNotNull() & cond)


def check_not_future(df: DataFrame, col: str, now) -> DataFrame:
    """Rows whose timestamp is later than ``now``."""
    return df.filter(F.col(col) > F.lit(now).cast("timestamp"))


# Daily minutes above this bound are implausible (24 days of minutes).
DAILY_MINUTES_BOUND = 34560


def quality_checks(plays: DataFrame, facts: DataFrame, tracks: DataFrame, features: DataFrame,
                   cluster_runs: DataFrame, metric_runs: DataFrame, daily: DataFrame, now) -> dict[str, DataFrame]:
    """The declared checks as named DataFrames of violating rows."""
    return {
        "plays_not_null": check_not_null(plays, ["track_id", "track_name", "played_at", "loaded_at"]),
        "facts_track_id_not_null": check_not_null(facts, ["track_id"]),
        "track_dim_unique": check_unique(tracks, ["track_id"]),
        "cluster_runs_unique": check_unique(cluster_runs, ["track_id", "run_id"]),
        "plays_have_features": check_relationship(facts, features, "track_id"),
        "model_type_accepted": check_accepted_values(metric_runs, "model_type", ["cluster", "predict", "forecast"]),
        "daily_minutes_non_negative": check_range(daily, "minutes_listened", low=0),
        "daily_minutes_range": check_range(daily, "minutes_listened", low=0, high=DAILY_MINUTES_BOUND),
        "plays_not_future": check_not_future(facts, "played_at", now),
    }


def run_quality_checks(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check: violating row count and pass/fail status."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        for name, df in checks.items()
    ]
    return reduce(DataFrame.unionByName, counts).withColumn(
        "status", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


class QualityCheckFailed(RuntimeError):
    """Raised by ``assert_quality`` when any check has violations."""


def assert_quality(report: DataFrame) -> None:
    """Fails the run when any check fails; the report is small (one row per check)."""
    failed = [r["check_name"] for r in report.filter(F.col("status") == "fail").select("check_name").collect()]
    if failed:
        raise QualityCheckFailed("data checks failed: " + ", ".join(sorted(failed)))


# Freshness thresholds in hours: (warn after, error after).
FRESHNESS_RULES = {"listen_events": ("loaded_at", 6, 24), "ingest_runs": ("started_at", 12, 24)}


def source_freshness(sources: dict[str, DataFrame], now) -> DataFrame:
    """Per source: newest row time, its age in hours at ``now``, and pass / warn / error."""
    now_ts = F.lit(now).cast("timestamp")
    parts = []
    for name, df in sources.items():
        col, warn, err = FRESHNESS_RULES[name]
        age = (F.unix_micros(now_ts) - F.unix_micros(F.col("newest"))).cast("double") / 3_600_000_000.0
        parts.append(
            df.agg(F.max(col).alias("newest")).select(
                F.lit(name).alias("source"), "newest", age.alias("age_hours"),
            ).withColumn(
                "status",
                F.when(F.col("newest").isNull(), F.lit("error"))
                .when(F.col("age_hours") > err, F.lit("error"))
                .when(F.col("age_hours") > warn, F.lit("warn"))
                .otherwise(F.lit("pass")),
            )
        )
    return reduce(DataFrame.unionByName, parts)


SOURCE_FRESHNESS_SQL = """
SELECT 'listen_events' AS source, max(loaded_at) AS newest,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
       CASE WHEN max(loaded_at) IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 6 THEN 'warn'
            ELSE 'pass' END AS status
FROM listen_events
UNION ALL
SELECT 'ingest_runs', max(started_at),
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(started_at))) / 3600000000.0,
       CASE WHEN max(started_at) IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(started_at))) / 3600000000.0 > 24 THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(started_at))) / 3600000000.0 > 12 THEN 'warn'
            ELSE 'pass' END
FROM ingest_runs
"""


def last_ingestion_run(runs: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, the newest audit row (ties: greatest run id), with display clean-ups."""
    cols = ["run_id", "started_at", "finished_at", "status", "rows_ingested", "rows_enriched",
            "error_message", "duration_seconds"]
    latest = runs.groupBy(*by).agg(
        F.max_by(F.struct(*cols), F.struct("started_at", "run_id")).alias("_r")
    ).select(*by, "_r.*")
    return latest.select(
        *by, "run_id", "started_at", "finished_at", "status",
        F.coalesce("rows_ingested", F.lit(0).cast("bigint")).alias("rows_ingested"),
        F.coalesce("rows_enriched", F.lit(0).cast("bigint")).alias("rows_enriched"),
        F.when(F.col("error_message") != "", F.col("error_message")).alias("error_message"),
        "duration_seconds",
    )


LAST_INGESTION_RUN_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, run_id DESC) AS rn
           FROM ingest_runs)
SELECT user_id, run_id, started_at, finished_at, status, coalesce(rows_ingested, 0) AS rows_ingested,
       coalesce(rows_enriched, 0) AS rows_enriched,
       CASE WHEN error_message <> '' THEN error_message END AS error_message, duration_seconds
FROM r WHERE rn = 1
"""


def ingestion_failure_alerts(runs: DataFrame, watermark: str | None = None) -> DataFrame:
    """One-minute tumbling windows on ``started_at`` holding at least one ``failed`` poll.

    Works on a batch or a streaming DataFrame; a stream needs ``watermark``
    (for example "10 minutes") so closed windows can be emitted in append mode.
    Listeners are counted exactly per window; windows hold few rows.
    """
    failed = runs.filter(F.col("status") == "failed")
    if watermark is not None:
        failed = failed.withWatermark("started_at", watermark)
    grouped = failed.groupBy(F.window("started_at", "60 seconds"))
    if watermark is None:
        agg = grouped.agg(F.count(F.lit(1)).alias("failed_runs"), F.count_distinct("user_id").alias("listeners"))
    else:
        agg = grouped.agg(
            F.count(F.lit(1)).alias("failed_runs"),
            F.size(F.collect_set("user_id")).cast("bigint").alias("listeners"),
        )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "failed_runs", "listeners",
    )


INGESTION_FAILURE_ALERTS_SQL = """
SELECT to_timestamp(floor(epoch(started_at) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(started_at) / 60) * 60 + 60) AS window_end,
       count(*) AS failed_runs, count(DISTINCT user_id) AS listeners
FROM ingest_runs WHERE status = 'failed' GROUP BY 1, 2
"""


def _quality_sql() -> str:
    checks = [
        ("plays_not_null", "SELECT count(*) FROM listen_events WHERE track_id IS NULL OR track_name IS NULL "
                           "OR played_at IS NULL OR loaded_at IS NULL"),
        ("facts_track_id_not_null", "SELECT count(*) FROM facts WHERE track_id IS NULL"),
        ("track_dim_unique", "SELECT count(*) FROM td WHERE track_id IN "
                             "(SELECT track_id FROM td GROUP BY 1 HAVING count(*) > 1)"),
        ("cluster_runs_unique", "SELECT count(*) FROM cluster_runs c JOIN (SELECT track_id, run_id FROM cluster_runs "
                                "WHERE track_id IS NOT NULL AND run_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) d "
                                "USING (track_id, run_id)"),
        ("plays_have_features", "SELECT count(*) FROM facts WHERE track_id IS NOT NULL AND track_id NOT IN "
                                "(SELECT track_id FROM track_audio WHERE track_id IS NOT NULL)"),
        ("model_type_accepted", "SELECT count(*) FROM metric_runs WHERE model_type IS NOT NULL "
                                "AND model_type NOT IN ('cluster', 'predict', 'forecast')"),
        ("daily_minutes_non_negative", "SELECT count(*) FROM daily WHERE minutes_listened < 0"),
        ("daily_minutes_range", "SELECT count(*) FROM daily WHERE minutes_listened < 0 "
                                f"OR minutes_listened > {DAILY_MINUTES_BOUND}"),
        ("plays_not_future", "SELECT count(*) FROM facts WHERE played_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'"),
    ]
    body = "\nUNION ALL\n".join(f"SELECT '{n}' AS check_name, ({q}) AS violations" for n, q in checks)
    return f"""
WITH facts AS ({LISTENING_FACTS_SQL}), td AS ({TRACK_DIM_SQL}), daily AS ({DAILY_SUMMARY_SQL}),
c AS ({body})
SELECT check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status
FROM c
"""


RUN_QUALITY_CHECKS_SQL = _quality_sql()
