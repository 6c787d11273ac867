"""The play fact and the track and artist dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import FEATURE_COLUMNS, session_id, utc_date
from earshot.functions.joins import DEFAULT_HOT_KEY_ROWS, lookup_join
from earshot.operators.sessions import SESSION_COLUMNS, SESSIONIZE_SQL, sessionize
from earshot.operators.staging import (
    DEDUP_PLAYS_SQL,
    FEATURE_ROW_COLUMNS,
    LATEST_TRACK_FEATURES_SQL,
    dedup_plays,
    latest_track_features,
    with_time_features,
)

FACT_PARTITION = "play_date"
TIME_COLUMNS = ("hour_of_day", "day_of_week", "month", "day_of_month", "year", "is_weekend")
# Features of so many fetches (about 100 MB) go to the plays; beyond, plays and features meet by a shuffle.
BROADCAST_FEATURE_ROWS = 500_000
FACT_PLAY_COLUMNS = (
    "track_id", "track_name", "artist_id", "artist_name", "artist_ids", "artist_names",
    "album_name", "album_id", "played_at", "context", "loaded_at",
)


def fact_columns(by: Sequence[str] = ("user_id",), with_sessions: bool = True) -> list[str]:
    return [*by, *FACT_PLAY_COLUMNS, *FEATURE_COLUMNS, *TIME_COLUMNS, *(SESSION_COLUMNS if with_sessions else ())]


def listening_facts(
    raw_plays: DataFrame,
    raw_features: DataFrame,
    by: Sequence[str] = ("user_id",),
    hot_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    session_hot_rows: int | None = None,
    with_sessions: bool = True,
    by_date: bool = False,
) -> DataFrame:
    """The central play fact, one row per deduplicated play.

    Deduplicated plays get their session columns (``sessionize``), calendar
    columns, and the track's current feature row by a left join on
    ``track_id``. Deduplication and sessions share one shuffle of the plays. ``duration_ms`` is the feature duration, NULL for tracks
    without features. No self-join: session and calendar columns are computed
    on the play rows themselves. Hot tracks are salted in the feature join
    (``lookup_join``), counted on a one-column scan of the raw log.

    Reports that use no session column pass ``with_sessions=False``: the same
    rows without those columns. With ``by_date`` the rows have their UTC date as ``play_date`` and come arranged by
    it, to be written by date; large dates are split over several tasks. Whatever follows from other columns is added behind that shuffle.
    """
    if with_sessions:
        kw = {} if session_hot_rows is None else {"hot_rows": session_hot_rows}
        sess = sessionize(raw_plays, by=by, copies=True, **kw).drop("duration_ms")
    else:  # plays without a listener or a time have no place on a timeline; sessions leave them out too
        sess = dedup_plays(raw_plays, by).drop("duration_ms").dropna(subset=[*by, "played_at"])
    feats = latest_track_features(raw_features).drop("fetched_at")
    small = raw_features.limit(BROADCAST_FEATURE_ROWS + 1).count() <= BROADCAST_FEATURE_ROWS
    if by_date:
        sess = sess.withColumn(FACT_PARTITION, utc_date("played_at")).drop("session_id")
    if by_date and small:
        sess = sess.hint("rebalance", FACT_PARTITION)
    if small:
        joined = sess.join(F.broadcast(feats), "track_id", "left")
    else:
        joined = lookup_join(sess, feats, "track_id", "left", hot_rows, raw_plays.select("track_id"))
    if by_date and not small:
        joined = joined.hint("rebalance", FACT_PARTITION)
    if by_date and with_sessions:
        joined = joined.withColumn("session_id", session_id(by, "session_start_ts"))
    return with_time_features(joined).select(*fact_columns(by, with_sessions), *([FACT_PARTITION] if by_date else []))


LISTENING_FACTS_SQL = f"""
WITH d AS ({DEDUP_PLAYS_SQL}),
f AS ({LATEST_TRACK_FEATURES_SQL}),
s AS ({SESSIONIZE_SQL})
SELECT d.user_id, d.track_id, d.track_name, d.artist_id, d.artist_name, d.artist_ids, d.artist_names,
       d.album_name, d.album_id, d.played_at, d.context, d.loaded_at,
       f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness,
       f.instrumentalness, f.liveness, f.valence, f.tempo, f.time_signature, f.duration_ms,
       CAST(hour(timezone('UTC', d.played_at)) AS BIGINT) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', d.played_at)) AS BIGINT) AS day_of_week,
       CAST(month(timezone('UTC', d.played_at)) AS BIGINT) AS month,
       CAST(day(timezone('UTC', d.played_at)) AS BIGINT) AS day_of_month,
       CAST(year(timezone('UTC', d.played_at)) AS BIGINT) AS year,
       dayofweek(timezone('UTC', d.played_at)) IN (0, 6) AS is_weekend,
       s.session_id, s.session_start_ts, s.session_end_ts, s.session_track_number, s.gap_minutes
FROM d LEFT JOIN f USING (track_id)
JOIN s ON s.user_id = d.user_id AND s.track_id = d.track_id AND s.played_at = d.played_at
"""


def _latest_by_play(cols: Sequence[str], by: Sequence[str]) -> Column:
    """Attributes of the latest play (greatest played_at, then smallest listener)."""
    order = F.struct(F.col("played_at"), *[(-F.col(c)) for c in by])
    return F.max_by(F.struct(*cols), order)


def track_dim(plays: DataFrame, raw_features: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per played track: latest descriptive attributes, first play, current features.

    ``plays`` are deduplicated plays. The group by track is a partial (map-side)
    aggregate, so a hot track costs one row per map task before the shuffle.
    """
    attrs = ("track_name", "artist_name", "artist_id", "album_name", "album_id")
    agg = plays.groupBy("track_id").agg(
        _latest_by_play(attrs, by).alias("_a"),
        F.min("played_at").alias("scd_valid_from"),
    )
    dim = agg.select(
        "track_id",
        *[F.col(f"_a.{c}").alias(c) for c in attrs],
        "scd_valid_from",
        F.lit(None).cast("timestamp").alias("scd_valid_to"),
        F.lit(True).alias("is_current"),
    )
    feats = latest_track_features(raw_features)
    return dim.join(feats, "track_id", "left").select(
        "track_id", *attrs, "scd_valid_from", "scd_valid_to", "is_current", *FEATURE_ROW_COLUMNS[1:]
    )


TRACK_DIM_SQL = f"""
WITH d AS ({DEDUP_PLAYS_SQL}),
f AS ({LATEST_TRACK_FEATURES_SQL}),
a AS (
  SELECT track_id,
         arg_max([track_name, artist_name, artist_id, album_name, album_id], (played_at, -user_id)) AS v,
         min(played_at) AS scd_valid_from
  FROM d GROUP BY track_id
)
SELECT a.track_id, v[1] AS track_name, v[2] AS artist_name, v[3] AS artist_id, v[4] AS album_name,
       v[5] AS album_id, scd_valid_from, CAST(NULL AS TIMESTAMPTZ) AS scd_valid_to, TRUE AS is_current,
       f.danceability, f.energy, f.key, f.loudness, f.mode, f.speechiness, f.acousticness,
       f.instrumentalness, f.liveness, f.valence, f.tempo, f.time_signature, f.duration_ms, f.fetched_at
FROM a LEFT JOIN f USING (track_id)
"""


def artist_dim(
    plays: DataFrame, now, artists: DataFrame | None = None, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """One row per played artist id (NULL and '' left out).

    Name from the latest play; first and last listen; play count;
    ``last_updated = now``; genres, popularity and follower count from the
    artist catalogue when given (typed NULLs otherwise).
    """
    named = plays.filter(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
    agg = named.groupBy("artist_id").agg(
        _latest_by_play(["artist_name"], by).alias("_a"),
        F.min("played_at").alias("first_listened"),
        F.max("played_at").alias("last_listened"),
        F.count(F.lit(1)).alias("listen_count"),
    )
    dim = agg.select(
        "artist_id", F.col("_a.artist_name").alias("artist_name"), "first_listened",
        "last_listened", "listen_count",
    )
    if artists is None:
        cat = dim.sparkSession.createDataFrame(
            [], "artist_id string, genres array<string>, popularity bigint, follower_count bigint"
        )
    else:
        cat = artists.select(
            "artist_id", "genres", "popularity", F.col("followers_total").alias("follower_count")
        )
    return dim.join(cat, "artist_id", "left").select(
        "artist_id", "artist_name", "first_listened", "last_listened", "listen_count",
        "genres", "popularity", "follower_count", F.lit(now).cast("timestamp").alias("last_updated"),
    )


ARTIST_DIM_SQL = f"""
WITH d AS ({DEDUP_PLAYS_SQL}),
n AS (
  SELECT artist_id, artist_name,
         row_number() OVER (PARTITION BY artist_id ORDER BY played_at DESC, user_id ASC) AS rn,
         min(played_at) OVER (PARTITION BY artist_id) AS first_listened,
         max(played_at) OVER (PARTITION BY artist_id) AS last_listened,
         count(*) OVER (PARTITION BY artist_id) AS listen_count
  FROM d WHERE artist_id IS NOT NULL AND artist_id <> ''
),
a AS (SELECT artist_id, artist_name, first_listened, last_listened, listen_count FROM n WHERE rn = 1)
SELECT a.*, c.genres, c.popularity, c.followers_total AS follower_count,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS last_updated
FROM a LEFT JOIN artist_catalog c USING (artist_id)
"""


def distinct_artists(plays: DataFrame) -> DataFrame:
    """Distinct (artist_id, artist_name) pairs with typed NULL enrichment placeholders."""
    return plays.select("artist_id", "artist_name").distinct().select(
        "artist_id",
        "artist_name",
        F.lit(None).cast("array<string>").alias("genres"),
        F.lit(None).cast("bigint").alias("popularity"),
        F.lit(None).cast("bigint").alias("follower_count"),
        F.lit(None).cast("timestamp").alias("last_updated"),
    )


DISTINCT_ARTISTS_SQL = f"""
WITH d AS ({DEDUP_PLAYS_SQL})
SELECT DISTINCT artist_id, artist_name, CAST(NULL AS VARCHAR[]) AS genres, CAST(NULL AS BIGINT) AS popularity,
       CAST(NULL AS BIGINT) AS follower_count, CAST(NULL AS TIMESTAMPTZ) AS last_updated
FROM d
"""
