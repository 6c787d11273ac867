"""Declared schemas of the raw tables, payloads and stored model outputs.

Tables are always read with these schemas: no inference, and a column that a
file lacks comes back as NULL instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PLAYS_DDL = (
    "user_id BIGINT, track_id STRING, track_name STRING, artist_id STRING, artist_name STRING, "
    "artist_ids ARRAY<STRING>, artist_names ARRAY<STRING>, album_name STRING, album_id STRING, "
    "played_at TIMESTAMP, context STRING, duration_ms BIGINT, loaded_at TIMESTAMP"
)

# Feature rows: twelve audio features, the track length and the fetch time.
TRACK_AUDIO_DDL = (
    "track_id STRING, danceability DOUBLE, energy DOUBLE, key BIGINT, loudness DOUBLE, mode BIGINT, "
    "speechiness DOUBLE, acousticness DOUBLE, instrumentalness DOUBLE, liveness DOUBLE, "
    "valence DOUBLE, tempo DOUBLE, time_signature BIGINT, duration_ms BIGINT, fetched_at TIMESTAMP"
)

ARTIST_CATALOG_DDL = (
    "artist_id STRING, artist_name STRING, genres ARRAY<STRING>, popularity BIGINT, "
    "followers_total BIGINT, fetched_at TIMESTAMP"
)

INGEST_RUNS_DDL = (
    "run_id STRING, user_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, "
    "rows_ingested BIGINT, rows_enriched BIGINT, error_message STRING, duration_seconds DOUBLE"
)

RECENT_PAYLOADS_DDL = "user_id BIGINT, captured_at TIMESTAMP, payload STRING"
CATALOG_PAYLOADS_DDL = "kind STRING, fetched_at TIMESTAMP, payload STRING"
PLAYBACK_SNAPSHOTS_DDL = "user_id BIGINT, captured_at TIMESTAMP, payload STRING"
HISTORY_FILES_DDL = "user_id BIGINT, file_name STRING, content STRING, landed_at TIMESTAMP"
CLUSTER_RUNS_DDL = "track_id STRING, cluster_id BIGINT, run_id STRING, trained_at TIMESTAMP"
METRIC_RUNS_DDL = (
    "model_type STRING, metric_name STRING, metric_value DOUBLE, run_id STRING, trained_at TIMESTAMP"
)
FORECAST_RUNS_DDL = (
    "user_id BIGINT, forecast_date DATE, predicted_minutes DOUBLE, lower_bound DOUBLE, "
    "upper_bound DOUBLE, run_id STRING, trained_at TIMESTAMP"
)
POLL_CURSORS_DDL = "user_id BIGINT, after_ms BIGINT, updated_at TIMESTAMP"

TABLE_DDL = {
    "listen_events": PLAYS_DDL,
    "track_audio": TRACK_AUDIO_DDL,
    "artist_catalog": ARTIST_CATALOG_DDL,
    "ingest_runs": INGEST_RUNS_DDL,
    "recent_payloads": RECENT_PAYLOADS_DDL,
    "catalog_payloads": CATALOG_PAYLOADS_DDL,
    "playback_snapshots": PLAYBACK_SNAPSHOTS_DDL,
    "history_files": HISTORY_FILES_DDL,
    "cluster_runs": CLUSTER_RUNS_DDL,
    "metric_runs": METRIC_RUNS_DDL,
    "forecast_runs": FORECAST_RUNS_DDL,
    "poll_cursors": POLL_CURSORS_DDL,
}

# Payload shapes used with from_json.
RECENT_ITEM_DDL = (
    "played_at STRING, context STRUCT<uri: STRING>, "
    "track STRUCT<id: STRING, name: STRING, duration_ms: BIGINT, "
    "artists: ARRAY<STRUCT<id: STRING, name: STRING>>, album: STRUCT<id: STRING, name: STRING>>"
)

AUDIO_FEATURES_PAYLOAD_DDL = (
    "id STRING, danceability DOUBLE, energy DOUBLE, key BIGINT, loudness DOUBLE, mode BIGINT, "
    "speechiness DOUBLE, acousticness DOUBLE, instrumentalness DOUBLE, liveness DOUBLE, "
    "valence DOUBLE, tempo DOUBLE, time_signature BIGINT, duration_ms BIGINT"
)

TRACK_PAYLOAD_DDL = (
    "id STRING, name STRING, artists ARRAY<STRUCT<id: STRING, name: STRING, href: STRING>>, "
    "duration_ms BIGINT, popularity BIGINT, album STRUCT<name: STRING, release_date: STRING>"
)

ARTIST_PAYLOAD_DDL = (
    "id STRING, name STRING, genres ARRAY<STRING>, popularity BIGINT, followers STRUCT<total: BIGINT>"
)

NOW_PLAYING_DDL = (
    "is_playing BOOLEAN, progress_ms BIGINT, "
    "item STRUCT<id: STRING, name: STRING, duration_ms: BIGINT, artists: ARRAY<STRUCT<name: STRING>>, "
    "album: STRUCT<name: STRING, images: ARRAY<STRUCT<url: STRING>>>>"
)


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
