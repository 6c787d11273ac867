"""Staging: deduplicated plays, current track features and calendar columns.

The play log is delivered at least once, so every mart starts from
``dedup_plays``. The key (listener, track, play time) is close to unique, so
the window that picks the latest copy never concentrates a hot listener or a
hot track in one task, and Spark trims each key to one row before the shuffle
(``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import (
    FEATURE_COLUMNS,
    asc_nulls_last,
    sunday_weekday,
    utc_date,
    utc_hour,
)
from earshot.sources.schemas import TRACK_AUDIO_DDL, schema_of

PLAY_COLUMNS = (
    "user_id", "track_id", "track_name", "artist_id", "artist_name", "artist_ids",
    "artist_names", "album_name", "album_id", "played_at", "context", "duration_ms", "loaded_at",
)
# Columns that break ties between copies of one play loaded at the same time.
PLAY_TIEBREAK = (
    "track_name", "artist_id", "artist_name", "artist_ids", "artist_names", "album_name",
    "album_id", "context", "duration_ms",
)
FEATURE_ROW_COLUMNS = ("track_id",) + FEATURE_COLUMNS + ("fetched_at",)


def play_key(by: Sequence[str] = ("user_id",)) -> list[str]:
    return [*by, "track_id", "played_at"]


def dedup_plays(raw: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per (listener, track, play time): the copy with the latest ``loaded_at``.

    Ties on ``loaded_at`` go to the copy that is smallest on the descriptive
    columns, NULLs last, so the result is deterministic and idempotent.
    """
    cols = [c for c in raw.columns]
    w = Window.partitionBy(*play_key(by)).orderBy(
        F.col("loaded_at").desc_nulls_last(), *asc_nulls_last(PLAY_TIEBREAK)
    )
    return (
        raw.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*cols)
    )


DEDUP_PLAYS_SQL = """
SELECT user_id, track_id, track_name, artist_id, artist_name, artist_ids, artist_names,
       album_name, album_id, played_at, context, duration_ms, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, track_id, played_at
    ORDER BY loaded_at DESC NULLS LAST, track_name ASC NULLS LAST, artist_id ASC NULLS LAST,
             artist_name ASC NULLS LAST, artist_ids ASC NULLS LAST, artist_names ASC NULLS LAST,
             album_name ASC NULLS LAST, album_id ASC NULLS LAST, context ASC NULLS LAST,
             duration_ms ASC NULLS LAST) AS rn
  FROM listen_events
) WHERE rn = 1
"""


def latest_track_features(features: DataFrame) -> DataFrame:
    """One feature row per track: the latest ``fetched_at`` wins.

    Ties go to the row that is smallest on the feature columns in table order,
    NULLs last. Values, NULL and NaN included, are copied unchanged.
    """
    w = Window.partitionBy("track_id").orderBy(
        F.col("fetched_at").desc_nulls_last(), *asc_nulls_last(FEATURE_COLUMNS)
    )
    return (
        features.select(*FEATURE_ROW_COLUMNS)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


# Text that counts as a value of each type; anything else is an error, never a NULL.
_VALUE_PATTERNS = {
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$",
    "bigint": r"^[+-]?[0-9]+$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$",
}


def _typed(table: DataFrame, name: str, kind: str) -> Column:
    if table.schema[name].dataType.simpleString() == kind:
        return F.col(name)
    text = F.col(name).cast("string")
    value = F.when(text.rlike(_VALUE_PATTERNS[kind]), text.try_cast(kind))
    wrong = F.concat(F.lit(f"{name} is not a {kind}: "), text)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(wrong).cast(kind)).alias(name)


def stage_track_features(landed: DataFrame) -> DataFrame:
    """The feature log with its declared types, for logs that landed as text.

    One row per input row, values unchanged: nothing is deduplicated or defaulted, and NULL stays NULL. Text that is
    not a value of its column's type (a time needs ISO-8601 form, UTC unless it names an offset) stops the job.
    Columns that already have their type pass through, so staging twice changes nothing.
    """
    return landed.select(*(
        F.col(f.name).cast("string").alias(f.name) if f.dataType.simpleString() == "string" else _typed(landed, f.name, f.dataType.simpleString())
        for f in schema_of(TRACK_AUDIO_DDL).fields))


STAGE_TRACK_FEATURES_SQL = "SELECT * FROM track_audio"


def track_versions(features: DataFrame) -> DataFrame:
    """Every version of each track's audio features, with the span of time in which it held.

    Fetches that bring the values of the fetch before (NULL equals NULL, NaN equals NaN) extend its version. Of several rows
    fetched at the same time the one that is smallest on the feature columns counts, NULLs last, as in ``latest_track_features``.
    Spans are half-open: a version ends where the next begins, and the current one has no end.
    """
    # Repeated rows fall together before the shuffle; a track's window then holds one row per fetch.
    smallest = F.min(F.struct(*(x for c in FEATURE_COLUMNS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c)))))
    fetches = features.groupBy("track_id", "fetched_at").agg(smallest.alias("row")).select(
        "track_id", "fetched_at", F.struct(*(F.col(f"row.{c}") for c in FEATURE_COLUMNS)).alias("values"))
    in_order = Window.partitionBy("track_id").orderBy("fetched_at")
    starts = fetches.withColumn("before", F.lag("values").over(in_order)).filter(~F.col("values").eqNullSafe(F.col("before")))
    end = F.lead("fetched_at").over(in_order)
    return starts.select(
        "track_id", F.row_number().over(in_order).cast("bigint").alias("version"), "values.*",
        F.col("fetched_at").alias("scd_valid_from"), end.alias("scd_valid_to"), F.lead("track_id").over(in_order).isNull().alias("is_current"))


TRACK_VERSIONS_SQL = f"""
WITH one AS (
  SELECT *, row_number() OVER (PARTITION BY track_id, fetched_at ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in FEATURE_COLUMNS)}) AS rn
  FROM track_audio),
seen AS (SELECT *, lag([{", ".join(f"CAST({c} AS VARCHAR)" for c in FEATURE_COLUMNS)}]) OVER (PARTITION BY track_id ORDER BY fetched_at) AS earlier,
                [{", ".join(f"CAST({c} AS VARCHAR)" for c in FEATURE_COLUMNS)}] AS now FROM one WHERE rn = 1),
changed AS (SELECT * FROM seen WHERE now IS DISTINCT FROM earlier)
SELECT track_id, row_number() OVER w AS version, {", ".join(FEATURE_COLUMNS)}, fetched_at AS scd_valid_from,
       lead(fetched_at) OVER w AS scd_valid_to, lead(track_id) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY track_id ORDER BY fetched_at)
"""


LATEST_TRACK_FEATURES_SQL = """
SELECT track_id, danceability, energy, key, loudness, mode, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, time_signature, duration_ms, fetched_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY track_id
    ORDER BY fetched_at DESC NULLS LAST, danceability ASC NULLS LAST, energy ASC NULLS LAST,
             key ASC NULLS LAST, loudness ASC NULLS LAST, mode ASC NULLS LAST,
             speechiness ASC NULLS LAST, acousticness ASC NULLS LAST,
             instrumentalness ASC NULLS LAST, liveness ASC NULLS LAST, valence ASC NULLS LAST,
             tempo ASC NULLS LAST, time_signature ASC NULLS LAST, duration_ms ASC NULLS LAST) AS rn
  FROM track_audio
) WHERE rn = 1
"""


def with_time_features(plays: DataFrame, ts: str = "played_at") -> DataFrame:
    """Adds UTC calendar columns; ``day_of_week`` is 0 = Sunday."""
    d = utc_date(ts)
    return plays.withColumns(
        {
            "hour_of_day": utc_hour(ts),
            "day_of_week": sunday_weekday(d),
            "month": F.month(d).cast("bigint"),
            "day_of_month": F.dayofmonth(d).cast("bigint"),
            "year": F.year(d).cast("bigint"),
        }
    ).withColumn("is_weekend", F.col("day_of_week").isin(0, 6))


def time_features(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Key of each play with its calendar attributes."""
    return with_time_features(plays.select(*play_key(by))).select(
        *play_key(by), "hour_of_day", "day_of_week", "month", "day_of_month", "year", "is_weekend"
    )


TIME_FEATURES_SQL = f"""
WITH d AS ({DEDUP_PLAYS_SQL})
SELECT user_id, track_id, played_at,
       CAST(hour(timezone('UTC', played_at)) AS BIGINT) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', played_at)) AS BIGINT) AS day_of_week,
       CAST(month(timezone('UTC', played_at)) AS BIGINT) AS month,
       CAST(day(timezone('UTC', played_at)) AS BIGINT) AS day_of_month,
       CAST(year(timezone('UTC', played_at)) AS BIGINT) AS year,
       dayofweek(timezone('UTC', played_at)) IN (0, 6) AS is_weekend
FROM d
"""


def plays_after(plays: DataFrame, cursors: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Plays strictly later than the listener's epoch-millisecond poll cursor.

    Listeners without a cursor, or with a NULL one, keep every row. The cursor
    table has one row per listener; the join is an ordinary equi-join that
    Spark broadcasts only when its measured size allows.
    """
    if by:
        joined = plays.join(cursors.select(*by, F.col("after_ms").alias("_after_ms")), list(by), "left")
    else:  # one listener: the latest cursor, NULL if there is none
        joined = plays.crossJoin(cursors.agg(F.max("after_ms").alias("_after_ms")))
    keep = F.col("_after_ms").isNull() | (
        F.col("played_at") > F.timestamp_millis(F.col("_after_ms"))
    )
    return joined.filter(keep).select(*plays.columns)


PLAYS_AFTER_SQL = """
SELECT e.* FROM listen_events e LEFT JOIN poll_cursors c USING (user_id)
WHERE c.after_ms IS NULL OR e.played_at > make_timestamp(c.after_ms * 1000)::TIMESTAMPTZ
"""


def distinct_track_ids(plays: DataFrame) -> DataFrame:
    """Distinct non-empty, non-NULL track ids."""
    return plays.select("track_id").filter(
        F.col("track_id").isNotNull() & (F.col("track_id") != "")
    ).distinct()


def tracks_missing_features(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Played track ids that have no feature row (anti join)."""
    return distinct_track_ids(plays).join(
        features.select("track_id").distinct(), "track_id", "left_anti"
    )


def tracks_with_features(plays: DataFrame, features: DataFrame) -> DataFrame:
    """The complement of ``tracks_missing_features``: played ids that have features."""
    return distinct_track_ids(plays).join(features.select("track_id"), "track_id", "left_semi")


TRACKS_MISSING_FEATURES_SQL = """
SELECT DISTINCT track_id FROM listen_events
WHERE track_id IS NOT NULL AND track_id <> ''
  AND track_id NOT IN (SELECT track_id FROM track_audio WHERE track_id IS NOT NULL)
"""


def recent_track_ids(plays: DataFrame, limit: int = 100, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, the ``limit`` most recently played distinct tracks; rank 1 is newest."""
    last = plays.groupBy(*by, "track_id").agg(F.max("played_at").alias("last_played_at"))
    return top_k(last, by, [F.col("last_played_at").desc(), F.col("track_id").asc()], limit).select(
        *by, "rank", "track_id", "last_played_at"
    )


RECENT_TRACK_IDS_SQL = """
SELECT user_id, rank, track_id, last_played_at FROM (
  SELECT user_id, track_id, last_played_at,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY last_played_at DESC, track_id) AS BIGINT) AS rank
  FROM (SELECT user_id, track_id, max(played_at) AS last_played_at FROM listen_events GROUP BY 1, 2)
) WHERE rank <= 100
"""


def top_k(df: DataFrame, by: Sequence[str], order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group of ``by`` under ``order``, numbered from 1.

    With a ``by`` key Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so a listener with a huge history sends at most ``k`` rows per map
    partition. With ``by=()`` it is an ordinary global ``orderBy().limit()``.
    """
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("bigint")).limit(0)
    if not by:
        w = Window.orderBy(*order)
        return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).filter(F.col(rank_col) <= k)
