"""Scheduled jobs, streams and physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from earshot.operators import facts as facts_ops
from earshot.operators import marts, quality
from earshot.plans import ingest, jobs
from earshot.session import work_dir
from earshot.sources.schemas import METRIC_RUNS_DDL, TRACK_AUDIO_DDL, schema_of
from earshot.sources.tables import read_table


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("odd tables are not present")
    return root


def _files(path):
    return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("play_date=")}


def _land_in_slices(df, col, dst, n=4):
    cuts = df.select(F.unix_micros(col).alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.unix_micros(col) > int(lo)
        if hi is not None:
            cond &= F.unix_micros(col) <= int(hi)
        parts.append(df.filter(cond))
    return parts


def _two_runs(parts, dst, make_query):
    for p in parts[:2]:
        p.write.mode("append").parquet(dst)
    make_query().awaitTermination()
    for p in parts[2:]:
        p.write.mode("append").parquet(dst)
    make_query().awaitTermination()


def _restart_after_each(parts, dst, make_query):
    for p in parts:
        p.repartition(3).write.mode("append").parquet(dst)
        make_query().awaitTermination()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["listening_facts", "daily_summary", "top_artists", "mood_transition_matrix",
                                  "rolling_artist_features", "genre_trends", "recent_plays"])
def test_plans_stay_in_the_jvm_and_partition_windows(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["daily_summary", "top_artists", "audio_profile", "recent_plays"])
def test_reports_without_session_columns_plan_no_sessions(spark, small, name):
    assert "_bucket" not in _plan(getattr(jobs, name)(spark, small))


def test_fact_without_sessions_has_the_same_plays(spark, small):
    plays, features = (read_table(spark, small, t) for t in ("listen_events", "track_audio"))
    short = facts_ops.listening_facts(plays, features, with_sessions=False)
    assert same_rows(short, facts_ops.listening_facts(plays, features).select(short.columns))


def test_filters_and_columns_reach_the_scan(spark, small):
    df = read_table(spark, small, "listen_events").filter(F.col("user_id") == 1).select("track_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,1)]" in plan
    assert "ReadSchema: struct<user_id:bigint,track_id:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, small):
    plays = read_table(spark, small, "listen_events")
    feats = read_table(spark, small, "track_audio")
    a = marts.daily_summary(facts_ops.listening_facts(plays, feats))
    b = marts.daily_summary(facts_ops.listening_facts(plays.repartition(7, "track_id"), feats.repartition(3)))
    assert same_rows(a, b)


def test_approximate_uniques_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = read_table(spark, root, "listen_events").withColumn("listening_date", F.to_date("played_at"))
    exact = raw.groupBy("listening_date").agg(
        F.count_distinct("user_id").alias("l"), F.count_distinct("track_id").alias("t"), F.count_distinct("artist_id").alias("a")
    )
    got = jobs.approx_daily_uniques(spark, root).join(exact, "listening_date", "full").toPandas()
    assert got.isna().sum().sum() == 0
    for approx, ex in (("listeners", "l"), ("tracks", "t"), ("artists", "a")):
        err = (got[approx] - got[ex]).abs()
        assert ((err <= 0.05 * got[ex]) | ((got[ex] < 40) & (err <= 2))).all()


def test_session_quantiles_are_actual_values_near_exact_ranks(spark, small):
    import math

    sessions = jobs.session_summary(spark, small).toPandas()
    got = jobs.approx_session_quantiles(spark, small).toPandas().set_index("user_id")
    for user, g in sessions.groupby("user_id"):
        n = len(g)
        row = got.loc[user]
        assert row.sessions == n
        for col, q, name in (("play_count", 0.5, "p50_plays"), ("play_count", 0.9, "p90_plays"),
                             ("span_minutes", 0.5, "p50_span"), ("span_minutes", 0.9, "p90_span")):
            values = sorted(g[col])
            assert row[name] in values
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_ingestion_audits_each_payload_and_returns_its_own_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    payloads = spark.read.parquet(f"{root}/recent_payloads.parquet")
    out = work_dir(spark, "ingest-test")
    paths = [f"{out}/{n}" for n in ("plays", "features", "runs")]

    def run(k):
        return ingest.ingest_recent_payloads(spark, payloads, spark.read.parquet(f"{root}/catalog_payloads.parquet"),
                                             spark.read.parquet(f"{root}/track_audio.parquet"), *paths, "2025-07-01 00:00:00", f"run-{k}")

    assert run(1).count() == run(2).count()
    runs = spark.read.parquet(paths[2])
    assert runs.count() == 2 * payloads.count() == runs.select("run_id").distinct().count()
    features = spark.read.parquet(paths[1])
    assert features.filter("fetched_at <> timestamp '2025-07-01 00:00:00'").count() == 0


def test_a_failed_check_fails_the_run(spark, data_dir, tmp_path):
    """Small tables with planted violations: a negative length, an unknown model type, a play from the future."""
    source, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    clean = {
        "listen_events": read_table(spark, source, "listen_events").filter("played_at < '2025-06-30'").limit(50),
        "cluster_runs": read_table(spark, source, "cluster_runs").limit(5),
        "metric_runs": read_table(spark, source, "metric_runs").filter("model_type = 'cluster'").limit(2),
    }
    tracks = clean["listen_events"].select("track_id").distinct()
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of(TRACK_AUDIO_DDL) if f.name not in ("track_id", "duration_ms", "fetched_at")]
    clean["track_audio"] = tracks.select("track_id", F.lit(60_000).cast("long").alias("duration_ms"), F.lit("2025-01-01").cast("timestamp").alias("fetched_at"), *rest)
    for name, table in clean.items():
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    assert {r["status"] for r in jobs.enforce_quality(spark, root).collect()} == {"pass"}
    spark.createDataFrame([("guess", "x", 1.0, "r", None)], METRIC_RUNS_DDL).write.mode("append").parquet(f"{root}/metric_runs.parquet")
    late = clean["listen_events"].limit(1).withColumn("played_at", F.lit("2026-01-01").cast("timestamp")).checkpoint()
    late.write.mode("append").parquet(f"{root}/listen_events.parquet")
    clean["track_audio"].withColumns({"duration_ms": F.lit(-60_000).cast("long"), "fetched_at": F.lit("2025-02-01").cast("timestamp")}).checkpoint() \
        .write.mode("append").parquet(f"{root}/track_audio.parquet")
    with pytest.raises(quality.QualityCheckFailed) as failure:
        jobs.enforce_quality(spark, root)
    assert str(failure.value).endswith("daily_minutes_non_negative, daily_minutes_range, model_type_accepted, plays_not_future")
