"""Ready-to-run jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(``listen_events.parquet``, ``track_audio.parquet``, ...) and returns the
job's result as a lazy DataFrame. They compose the operators exactly as a
scheduled run would: raw scans with declared schemas, then staging, facts and
marts. ``now`` / ``today`` default to the reporting clock of the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.ml import classifier, clustering, forecast, recommend, store
from earshot.ml import features as ml_features
from earshot.operators import facts as facts_ops
from earshot.operators import insights, marts, mood, quality, sessions, staging
from earshot.plans import ingest, refresh, training
from earshot.session import apply_settings, work_dir
from earshot.session import materialize as materialize_table
from earshot.sources import history, payloads
from earshot.sources.tables import read_table

# The reporting clock: the end of the snapshot the jobs report on.
DEFAULT_NOW = "2025-07-01 00:00:00"
DEFAULT_TODAY = "2025-07-01"


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, root, name)


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return staging.dedup_plays(_raw(spark, root, "listen_events"))


def _facts(spark: SparkSession, root: str, materialize: bool = False) -> DataFrame:
    """The play fact; ``materialize`` writes it once for plans that read it in several branches."""
    fact = facts_ops.listening_facts(_raw(spark, root, "listen_events"), _raw(spark, root, "track_audio"))
    return materialize_table(fact, "facts") if materialize else fact


def _played(spark: SparkSession, root: str, materialize: bool = False) -> DataFrame:
    """The play fact without session columns, for reports that need none."""
    fact = facts_ops.listening_facts(
        _raw(spark, root, "listen_events"), _raw(spark, root, "track_audio"), with_sessions=False)
    return materialize_table(fact, "played") if materialize else fact


# Staging and facts


def dedup_plays(spark: SparkSession, root: str) -> DataFrame:
    return _plays(spark, root)


def latest_track_features(spark: SparkSession, root: str) -> DataFrame:
    return staging.latest_track_features(_raw(spark, root, "track_audio"))


def track_versions(spark: SparkSession, root: str) -> DataFrame:
    return staging.track_versions(_raw(spark, root, "track_audio"))


def time_features(spark: SparkSession, root: str) -> DataFrame:
    return staging.time_features(_plays(spark, root))


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize_columns(_raw(spark, root, "listen_events"), copies=True)


def listening_facts(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fact, partitioned by play date, and returns the stored table."""
    path = f"{work_dir(spark, 'fact')}/listening_facts"
    refresh.write_facts(facts_ops.listening_facts(
        _raw(spark, root, "listen_events"), _raw(spark, root, "track_audio"), by_date=True), path)
    return refresh.read_facts(spark, path).drop(refresh.FACT_PARTITION)


def track_dim(spark: SparkSession, root: str) -> DataFrame:
    return facts_ops.track_dim(_plays(spark, root), _raw(spark, root, "track_audio"))


def artist_dim(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return facts_ops.artist_dim(_plays(spark, root), now, _raw(spark, root, "artist_catalog"))


def distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    return facts_ops.distinct_artists(_plays(spark, root))


def plays_after(spark: SparkSession, root: str) -> DataFrame:
    return staging.plays_after(_raw(spark, root, "listen_events"), _raw(spark, root, "poll_cursors"))


def tracks_missing_features(spark: SparkSession, root: str) -> DataFrame:
    return staging.tracks_missing_features(_raw(spark, root, "listen_events"), _raw(spark, root, "track_audio"))


def recent_track_ids(spark: SparkSession, root: str) -> DataFrame:
    return staging.recent_track_ids(_raw(spark, root, "listen_events"))


# Marts


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_summary(_played(spark, root))


def daily_summary_raw(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_summary_raw(_raw(spark, root, "listen_events"))


def genre_trends(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    facts = _played(spark, root, materialize=True)
    artists = facts_ops.artist_dim(facts, now, _raw(spark, root, "artist_catalog"))
    return marts.genre_trends(facts, artists)


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    return marts.listening_streaks(daily_summary(spark, root))


def artist_concentration(spark: SparkSession, root: str) -> DataFrame:
    return marts.artist_concentration(_played(spark, root))


def rolling_artist_features(spark: SparkSession, root: str) -> DataFrame:
    return marts.rolling_artist_features(_played(spark, root))


def artist_share_trends(spark: SparkSession, root: str) -> DataFrame:
    return marts.artist_share_trends(_played(spark, root))


def genre_kpis(spark: SparkSession, root: str) -> DataFrame:
    return marts.genre_kpis(artist_share_trends(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.session_summary(_facts(spark, root))


def session_shape(spark: SparkSession, root: str) -> DataFrame:
    return marts.session_shape(session_summary(spark, root))


def artist_discovery_weekly(spark: SparkSession, root: str) -> DataFrame:
    return marts.artist_discovery_weekly(_plays(spark, root))


def approx_session_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_session_quantiles(session_summary(spark, root))


def daily_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_active_listeners(_played(spark, root))


def approx_daily_uniques(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_daily_uniques(_raw(spark, root, "listen_events"))


def delivery_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.delivery_quality_daily(_raw(spark, root, "listen_events"))


# Dashboard insights


def listening_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return insights.listening_heatmap(_played(spark, root))


def heatmap_grid(spark: SparkSession, root: str) -> DataFrame:
    return insights.heatmap_grid(materialize_table(insights.listening_heatmap(_played(spark, root)), "heatmap"))


def peak_quiet_hours(spark: SparkSession, root: str) -> DataFrame:
    return insights.peak_quiet_hours(listening_heatmap(spark, root))


def audio_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.audio_profile(_played(spark, root))


def audio_profile_raw(spark: SparkSession, root: str) -> DataFrame:
    return insights.audio_profile_raw(_raw(spark, root, "listen_events"), _raw(spark, root, "track_audio"))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.overview_kpis(daily_summary(spark, root))


def recent_plays(spark: SparkSession, root: str) -> DataFrame:
    return insights.recent_plays(_played(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_artists(_played(spark, root))


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_tracks(_played(spark, root))


def leaderboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.leaderboard_kpis(top_artists(spark, root))


def popular_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return insights.popular_recommendations(_raw(spark, root, "listen_events"))


def play_moods(spark: SparkSession, root: str) -> DataFrame:
    return mood.play_moods(_played(spark, root))


def mood_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return mood.mood_transition_matrix(materialize_table(mood.play_moods(_played(spark, root)), "moods"))


def mood_map(spark: SparkSession, root: str) -> DataFrame:
    return mood.mood_map(_played(spark, root), _raw(spark, root, "cluster_runs"))


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """How much did each listener play each day: the daily summary mart."""
    return daily_summary(spark, root).orderBy(F.col("user_id"), F.col("listening_date"))


# Sources: landed payloads and history exports


def flatten_tracks(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_tracks(_raw(spark, root, "catalog_payloads"))


def flatten_artists(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_artists(_raw(spark, root, "catalog_payloads"))


def flatten_audio_features(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_audio_features(_raw(spark, root, "catalog_payloads"))


def now_playing(spark: SparkSession, root: str) -> DataFrame:
    return payloads.now_playing(_raw(spark, root, "playback_snapshots"))


def enrich_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Appends the missing feature rows to the job's feature log and returns them."""
    log = f"{work_dir(spark, 'enrichment')}/track_audio"
    rows = ingest.enrich_missing_features(
        _raw(spark, root, "listen_events"), _raw(spark, root, "track_audio"), _raw(spark, root, "catalog_payloads")
    )
    ingest.append_track_features(rows, log)
    return spark.read.schema(rows.schema).parquet(log)


def ingest_recent_plays(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    out = work_dir(spark, "ingest")
    return ingest.ingest_recent_payloads(
        spark, _raw(spark, root, "recent_payloads"), _raw(spark, root, "catalog_payloads"),
        _raw(spark, root, "track_audio"), f"{out}/listen_events", f"{out}/track_audio", f"{out}/ingest_runs",
        now, run_id="ingest-" + now,
    )


def bulk_load_history(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    out = work_dir(spark, "history")
    rows = history.normalize_history_export(_raw(spark, root, "history_files"), now)
    rows.write.mode("append").parquet(f"{out}/listen_events")
    return spark.read.parquet(f"{out}/listen_events")


def load_extended_history(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Appends the exported plays to the job's play log and merges that with the polled plays."""
    log = f"{work_dir(spark, 'history')}/listen_events"
    staged = history.stage_extended_history(history.parse_extended_history(_raw(spark, root, "history_files")), now)
    ingest.append_plays(staged, log)
    appended = spark.read.schema(staged.schema).parquet(log).select(*staged.columns)
    return history.merge_histories(_raw(spark, root, "listen_events"), appended)


def polling_gaps(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    staged = history.stage_extended_history(history.parse_extended_history(_raw(spark, root, "history_files")), now)
    return history.polling_gaps(staged, _raw(spark, root, "listen_events"))


# Operations and data quality


def last_ingestion_run(spark: SparkSession, root: str) -> DataFrame:
    return quality.last_ingestion_run(_raw(spark, root, "ingest_runs"))


def source_freshness(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return quality.source_freshness(
        {"listen_events": _raw(spark, root, "listen_events"), "ingest_runs": _raw(spark, root, "ingest_runs")}, now
    )


def quality_check_rows(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> dict[str, DataFrame]:
    """The violating rows of every declared check, for inspection."""
    plays = _raw(spark, root, "listen_events")
    facts = _facts(spark, root, materialize=True)
    return quality.quality_checks(
        plays, facts, track_dim(spark, root), _raw(spark, root, "track_audio"), _raw(spark, root, "cluster_runs"),
        _raw(spark, root, "metric_runs"), marts.daily_summary(facts), now,
    )


def run_quality_checks(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return quality.run_quality_checks(quality_check_rows(spark, root, now))


def enforce_quality(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The scheduled run of the checks: returns their report, or fails the run and names every check with violations."""
    report = run_quality_checks(spark, root, now).checkpoint()
    quality.assert_quality(report)
    return report


def ingestion_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingestion_failure_alerts(_raw(spark, root, "ingest_runs"))


# Model inputs, models and recommendations


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return staging.latest_track_features(_raw(spark, root, "track_audio"))


def standardized_track_features(spark: SparkSession, root: str) -> DataFrame:
    return ml_features.standardized_track_features(_latest(spark, root))


def cluster_features(spark: SparkSession, root: str) -> DataFrame:
    return ml_features.cluster_features(track_dim(spark, root))


def replay_features(spark: SparkSession, root: str) -> DataFrame:
    facts = _facts(spark, root).select("user_id", *ml_features.REPLAY_FACT_COLUMNS)
    return ml_features.replay_features(materialize_table(facts, "facts"))


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    return ml_features.forecast_features(materialize_table(daily_summary(spark, root), "daily"))


def listener_replay_rate(spark: SparkSession, root: str) -> DataFrame:
    return ml_features.listener_replay_rate(replay_features(spark, root))


def listener_taste_profiles(spark: SparkSession, root: str) -> DataFrame:
    return ml_features.listener_taste_profiles(_plays(spark, root), ml_features.cosine_catalog(_latest(spark, root)))


def kmeans_tracks(spark: SparkSession, root: str) -> DataFrame:
    return clustering.kmeans_tracks(standardized_track_features(spark, root).checkpoint())


def dbscan_tracks(spark: SparkSession, root: str, eps: float = 0.5, min_samples: int = 3) -> DataFrame:
    return clustering.dbscan_tracks(standardized_track_features(spark, root).checkpoint(), eps=eps, min_samples=min_samples)


def cluster_metrics(spark: SparkSession, root: str, eps: float = 0.5, min_samples: int = 3) -> DataFrame:
    scaled = standardized_track_features(spark, root).checkpoint()
    labels = clustering.dbscan_tracks(scaled, eps=eps, min_samples=min_samples).checkpoint()
    return clustering.cluster_metrics(labels, scaled)


def _replay_model(spark: SparkSession, root: str) -> classifier.ReplayModel:
    return classifier.train_replay_classifier(materialize_table(replay_features(spark, root), "replay-features"))


def train_replay_classifier(spark: SparkSession, root: str) -> DataFrame:
    return _replay_model(spark, root).predictions


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = _replay_model(spark, root)
    return classifier.classifier_metrics(m.predictions, m.train_rows)


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    return classifier.feature_importances(spark, _replay_model(spark, root).model)


def forecast_volume(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_volume(forecast_features(spark, root))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_metrics(forecast.fit_holt_winters(forecast_features(spark, root)))


def baseline_forecast(spark: SparkSession, root: str, today: str = DEFAULT_TODAY) -> DataFrame:
    return forecast.baseline_forecast(daily_summary(spark, root), today)


def stored_forecast(spark: SparkSession, root: str, today: str = DEFAULT_TODAY) -> DataFrame:
    return forecast.stored_forecast(_raw(spark, root, "forecast_runs"), daily_summary(spark, root), today)


def forecast_kpis(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_kpis(stored_forecast(spark, root))


def model_metrics(spark: SparkSession, root: str) -> DataFrame:
    return store.model_metrics(_raw(spark, root, "metric_runs"))


def named_cluster_assignments(spark: SparkSession, root: str) -> DataFrame:
    return store.named_cluster_assignments(_raw(spark, root, "cluster_runs"), track_dim(spark, root))


def cold_start_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend.cold_start_recommendations(recommend.cluster_labels(_raw(spark, root, "cluster_runs")))


def recommend_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    scaled = standardized_track_features(spark, root).checkpoint()
    stored = recommend.cluster_labels(_raw(spark, root, "cluster_runs"))
    labels = stored.join(scaled.select("track_id"), "track_id", "left_semi")
    recent = staging.recent_track_ids(_raw(spark, root, "listen_events"), 100)
    return recommend.recommend_by_cluster(recent, labels, scaled, cold_labels=stored)


def recommend_cosine(spark: SparkSession, root: str) -> DataFrame:
    catalog = ml_features.cosine_catalog(_latest(spark, root)).checkpoint()
    return recommend.recommend_cosine(_plays(spark, root), catalog, track_dim(spark, root))


def playlist_table(spark: SparkSession, root: str, today: str = DEFAULT_TODAY) -> DataFrame:
    out = work_dir(spark, "playlists")
    recommend.playlist_table(recommend_cosine(spark, root), today).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_training(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    facts = _facts(spark, root, materialize=True)
    return training.run_training(
        spark, facts, _latest(spark, root), marts.daily_summary(facts), run_id="weekly-" + now, now=now,
        root=work_dir(spark, "models"),
    )


# Scheduled mart jobs and exports


def build_marts(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    return refresh.build_marts(
        spark, _raw(spark, root, "listen_events"), _raw(spark, root, "track_audio"),
        _raw(spark, root, "artist_catalog"), work_dir(spark, "marts"), now,
    )


def _exported(spark: SparkSession, rows: DataFrame, names: str) -> DataFrame:
    out = work_dir(spark, "leaderboard")
    insights.write_leaderboard_csv(rows, out)
    return insights.read_leaderboard_csv(spark, out, f"user_id bigint, Rank bigint, {names}, Plays bigint, Minutes double")


def export_leaderboard_csv(spark: SparkSession, root: str) -> DataFrame:
    return _exported(spark, insights.leaderboard_csv_rows(top_artists(spark, root)), "Artist string")


def export_track_leaderboard_csv(spark: SparkSession, root: str) -> DataFrame:
    rows = insights.leaderboard_csv_rows(top_tracks(spark, root), label="Track")
    return _exported(spark, rows, "Track string, Artist string")
