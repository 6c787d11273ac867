"""Leaderboards, rhythms and headline figures behind the dashboard pages.

Top-k lists rank per listener with ``top_k``: Spark trims each listener to k
rows per map partition before the shuffle, so a listener with a huge history
never reaches the ranking task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import DAY_LABELS, nan_to_null, sum_minutes
from earshot.functions.joins import lookup_join
from earshot.operators.marts import FACTS_CTE
from earshot.operators.staging import top_k


def listening_heatmap(facts: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, weekday (0 = Sunday) and UTC hour: plays and minutes (NULL durations as 0)."""
    labels = F.array(*[F.lit(x) for x in DAY_LABELS])
    return (
        facts.groupBy(*by, "day_of_week", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("listen_count"),
            (F.sum(F.coalesce(F.col("duration_ms"), F.lit(0))).cast("double") / 60000.0).alias("minutes"),
        )
        .select(
            *by, "day_of_week", F.element_at(labels, (F.col("day_of_week") + 1).cast("int")).alias("day_label"),
            "hour_of_day", "listen_count", "minutes",
        )
    )


LISTENING_HEATMAP_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, day_of_week, ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][day_of_week + 1] AS day_label,
       hour_of_day, count(*) AS listen_count,
       CAST(sum(coalesce(duration_ms, 0)) AS DOUBLE) / 60000.0 AS minutes
FROM facts GROUP BY user_id, day_of_week, hour_of_day
"""

HOURS = [f"h{h:02d}" for h in range(24)]


def heatmap_grid(heatmap: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Dense 7 x 24 minutes grid per listener; unobserved cells are 0.0.

    The weekday spine comes from exploding ``sequence(0, 6)`` per listener,
    and hours are pivoted over the 24 fixed values (no value discovery pass).
    """
    cells = heatmap.withColumn("_h", F.format_string("h%02d", F.col("hour_of_day")))
    wide = cells.groupBy(*by, "day_of_week").pivot("_h", HOURS).agg(F.sum("minutes"))
    spine = heatmap.select(*by).distinct().select(
        *by, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(6).cast("bigint"))).alias("day_of_week")
    )
    return spine.join(wide, [*by, "day_of_week"], "left").select(
        *by, "day_of_week", *[F.coalesce(F.col(h), F.lit(0.0)).alias(h) for h in HOURS]
    )


def peak_quiet_hours(heatmap: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, the observed hours with the most and the fewest minutes (ties to the lower hour)."""
    hours = heatmap.groupBy(*by, "hour_of_day").agg(F.sum("minutes").alias("_m"))
    return hours.groupBy(*by).agg(
        F.max_by(F.struct("hour_of_day", "_m"), F.struct(F.col("_m"), -F.col("hour_of_day"))).alias("_p"),
        F.min_by(F.struct("hour_of_day", "_m"), F.struct(F.col("_m"), F.col("hour_of_day"))).alias("_q"),
    ).select(
        *by,
        F.col("_p.hour_of_day").alias("peak_hour"), F.col("_p._m").alias("peak_minutes"),
        F.col("_q.hour_of_day").alias("quiet_hour"), F.col("_q._m").alias("quiet_minutes"),
    )


PEAK_QUIET_HOURS_SQL = f"""
WITH {FACTS_CTE},
h AS (SELECT user_id, hour_of_day, CAST(sum(coalesce(duration_ms, 0)) AS DOUBLE) / 60000.0 AS m
      FROM facts GROUP BY 1, 2)
SELECT user_id, arg_max(hour_of_day, (m, -hour_of_day)) AS peak_hour, max(m) AS peak_minutes,
       arg_min(hour_of_day, (m, hour_of_day)) AS quiet_hour, min(m) AS quiet_minutes
FROM h GROUP BY 1
"""

# Values that stand in for a missing audio feature in the listener profile.
PROFILE_DEFAULTS = {"valence": 0.6, "energy": 0.7, "danceability": 0.65, "acousticness": 0.3, "liveness": 0.2}


def audio_profile(facts: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, play-weighted means of five features; NULL and NaN take fixed defaults first."""
    return facts.groupBy(*by).agg(
        *[
            F.coalesce(F.avg(F.coalesce(nan_to_null(c), F.lit(d))), F.lit(d)).alias(c)
            for c, d in PROFILE_DEFAULTS.items()
        ]
    )


AUDIO_PROFILE_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id,
       avg(coalesce(CASE WHEN isnan(valence) THEN NULL ELSE valence END, 0.6)) AS valence,
       avg(coalesce(CASE WHEN isnan(energy) THEN NULL ELSE energy END, 0.7)) AS energy,
       avg(coalesce(CASE WHEN isnan(danceability) THEN NULL ELSE danceability END, 0.65)) AS danceability,
       avg(coalesce(CASE WHEN isnan(acousticness) THEN NULL ELSE acousticness END, 0.3)) AS acousticness,
       avg(coalesce(CASE WHEN isnan(liveness) THEN NULL ELSE liveness END, 0.2)) AS liveness
FROM facts GROUP BY 1
"""


def audio_profile_raw(raw_plays: DataFrame, raw_features: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """The audio profile straight from the raw logs, for use before the marts exist.

    Each raw play row counts once per feature row of its track, or once with the defaults if there is none.
    Both sides are summed per track before they meet, so repeats never multiply rows.
    """
    tracks = raw_features.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("_fetches"),
        *[F.sum(F.coalesce(nan_to_null(c), F.lit(d))).alias(c) for c, d in PROFILE_DEFAULTS.items()],
    )
    plays = raw_plays.groupBy(*by, "track_id").agg(F.count(F.lit(1)).alias("_plays"))
    pairs = F.sum(F.col("_plays") * F.coalesce("_fetches", F.lit(1)))
    return lookup_join(plays, tracks, "track_id", "left").groupBy(*by).agg(
        *[(F.sum(F.col("_plays") * F.coalesce(c, F.lit(d))) / pairs).alias(c) for c, d in PROFILE_DEFAULTS.items()]
    )


AUDIO_PROFILE_RAW_SQL = f"""
SELECT user_id, {", ".join(
    f"avg(CASE WHEN f.{c} IS NULL OR isnan(f.{c}) THEN {d} ELSE f.{c} END) AS {c}" for c, d in PROFILE_DEFAULTS.items())}
FROM listen_events LEFT JOIN track_audio f USING (track_id) GROUP BY 1
"""


OVERVIEW_KPIS_SQL = f"""
WITH {FACTS_CTE},
d AS (SELECT user_id, CAST(timezone('UTC', played_at) AS DATE) AS listening_date,
             CAST(sum(duration_ms) AS DOUBLE) / 60000.0 AS m, count(DISTINCT track_id) AS t,
             count(DISTINCT artist_id) AS a FROM facts GROUP BY 1, 2)
SELECT user_id, coalesce(sum(m), 0.0) AS total_minutes, CAST(sum(t) AS BIGINT) AS track_days,
       CAST(sum(a) AS BIGINT) AS artist_days, count(*) AS active_days,
       coalesce(sum(m), 0.0) / count(*) AS avg_minutes_per_day
FROM d GROUP BY 1
"""


def overview_kpis(daily: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener from the daily summary: total minutes, track-days, artist-days, active days, mean."""
    return daily.groupBy(*by).agg(
        F.coalesce(F.sum("minutes_listened"), F.lit(0.0)).alias("total_minutes"),
        F.sum("track_count").alias("track_days"),
        F.sum("artist_count").alias("artist_days"),
        F.count(F.lit(1)).alias("active_days"),
    ).withColumn("avg_minutes_per_day", F.col("total_minutes") / F.col("active_days"))


def recent_plays(facts: DataFrame, limit: int = 20, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Each listener's newest plays with display defaults; rank 1 is the newest."""
    dur = F.coalesce(F.col("duration_ms"), F.lit(180000).cast("bigint"))
    ranked = top_k(
        facts.select(*by, "track_id", "track_name", "artist_name", "album_name", "played_at", "duration_ms"),
        by, [F.col("played_at").desc(), F.col("track_id").asc()], limit,
    )
    return ranked.select(
        *by,
        "rank",
        F.coalesce(F.col("track_id"), F.lit("t_unknown")).alias("track_id"),
        F.coalesce(F.col("track_name"), F.lit("Unknown Track")).alias("track_name"),
        F.coalesce(F.col("artist_name"), F.lit("Unknown Artist")).alias("artist_name"),
        F.coalesce(F.col("album_name"), F.lit("Unknown Album")).alias("album_name"),
        F.date_format("played_at", "yyyy-MM-dd HH:mm:ss").alias("played_at_text"),
        dur.alias("duration_ms"),
        F.round(dur / 60000.0, 2).alias("duration_min"),
    )


RECENT_PLAYS_SQL = f"""
WITH {FACTS_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, track_id) AS BIGINT) AS rank
      FROM facts)
SELECT user_id, rank, coalesce(track_id, 't_unknown') AS track_id,
       coalesce(track_name, 'Unknown Track') AS track_name,
       coalesce(artist_name, 'Unknown Artist') AS artist_name,
       coalesce(album_name, 'Unknown Album') AS album_name,
       strftime(timezone('UTC', played_at), '%Y-%m-%d %H:%M:%S') AS played_at_text,
       coalesce(duration_ms, 180000) AS duration_ms,
       round(coalesce(duration_ms, 180000) / 60000.0, 2) AS duration_min
FROM r WHERE rank <= 20
"""


def top_artists(facts: DataFrame, limit: int = 10, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, the artists with most plays (names compared exactly), with minutes."""
    counts = (
        facts.filter(F.col("artist_name").isNotNull() & (F.col("artist_name") != ""))
        .groupBy(*by, "artist_name")
        .agg(F.count(F.lit(1)).alias("listen_count"), sum_minutes("duration_ms").alias("minutes_listened"))
    )
    return top_k(counts, by, [F.col("listen_count").desc(), F.col("artist_name").asc()], limit).select(
        *by, "rank", "artist_name", "listen_count", "minutes_listened"
    )


TOP_ARTISTS_SQL = f"""
WITH {FACTS_CTE},
c AS (SELECT user_id, artist_name, count(*) AS listen_count,
             CAST(sum(duration_ms) AS DOUBLE) / 60000.0 AS minutes_listened
      FROM facts WHERE artist_name IS NOT NULL AND artist_name <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, artist_name) AS BIGINT) AS rank FROM c)
SELECT user_id, rank, artist_name, listen_count, minutes_listened FROM r WHERE rank <= 10
"""


def top_tracks(
    facts: DataFrame, limit: int = 10, keep_unnamed: bool = False, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Per listener, the (track name, artist name) groups with most plays."""
    f = facts
    if not keep_unnamed:
        f = f.filter(F.col("track_name").isNotNull() & (F.col("track_name") != ""))
    counts = f.groupBy(*by, "track_name", "artist_name").agg(
        F.count(F.lit(1)).alias("listen_count"), sum_minutes("duration_ms").alias("minutes_listened")
    )
    order = [F.col("listen_count").desc(), F.col("track_name").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    return top_k(counts, by, order, limit).select(
        *by, "rank", "track_name", "artist_name", "listen_count", "minutes_listened"
    )


TOP_TRACKS_SQL = f"""
WITH {FACTS_CTE},
c AS (SELECT user_id, track_name, artist_name, count(*) AS listen_count,
             CAST(sum(duration_ms) AS DOUBLE) / 60000.0 AS minutes_listened
      FROM facts WHERE track_name IS NOT NULL AND track_name <> '' GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id
        ORDER BY listen_count DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS BIGINT) AS rank FROM c)
SELECT user_id, rank, track_name, artist_name, listen_count, minutes_listened FROM r WHERE rank <= 10
"""


def leaderboard_kpis(top: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener: the leader, its plays, the listed total and its percentage of that total."""
    return top.groupBy(*by).agg(
        F.min_by("artist_name", "rank").alias("leader"),
        F.min_by("listen_count", "rank").alias("leader_listens"),
        F.sum("listen_count").alias("top_total"),
    ).withColumn("leader_pct", F.round(100.0 * F.col("leader_listens") / F.col("top_total"), 1))


LEADERBOARD_KPIS_SQL = TOP_ARTISTS_SQL.replace(
    "SELECT user_id, rank, artist_name, listen_count, minutes_listened FROM r WHERE rank <= 10",
    """, t AS (SELECT * FROM r WHERE rank <= 10)
SELECT user_id, arg_min(artist_name, rank) AS leader, arg_min(listen_count, rank) AS leader_listens,
       CAST(sum(listen_count) AS BIGINT) AS top_total,
       round(100.0 * arg_min(listen_count, rank) / sum(listen_count), 1) AS leader_pct
FROM t GROUP BY 1""",
)


def popular_recommendations(raw_plays: DataFrame, n: int = 5, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, the most played (track, artist) name pairs of the raw log, as recommendations."""
    counts = raw_plays.groupBy(*by, "track_name", "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("track_name").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    return top_k(counts, by, order, n).select(
        *by,
        "rank",
        "track_name",
        "artist_name",
        "plays",
        F.concat(
            F.lit("Based on "), F.coalesce(F.col("artist_name"), F.lit("None")),
            F.lit(" frequently played in your history"),
        ).alias("reason"),
        F.lit(0.95).alias("score"),
    )


POPULAR_RECOMMENDATIONS_SQL = """
WITH c AS (SELECT user_id, track_name, artist_name, count(*) AS plays FROM listen_events GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id
        ORDER BY plays DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS BIGINT) AS rank FROM c)
SELECT user_id, rank, track_name, artist_name, plays,
       'Based on ' || coalesce(artist_name, 'None') || ' frequently played in your history' AS reason,
       0.95 AS score
FROM r WHERE rank <= 5
"""


HEATMAP_GRID_SQL = f"""
WITH {FACTS_CTE},
h AS (SELECT user_id, day_of_week, hour_of_day, CAST(sum(coalesce(duration_ms, 0)) AS DOUBLE) / 60000.0 AS m
      FROM facts GROUP BY 1, 2, 3),
s AS (SELECT u.user_id, CAST(d.d AS BIGINT) AS day_of_week FROM (SELECT DISTINCT user_id FROM h) u, range(0, 7) d(d))
SELECT s.user_id, s.day_of_week,
       {", ".join(f"coalesce(sum(m) FILTER (WHERE hour_of_day = {h}), 0.0) AS h{h:02d}" for h in range(24))}
FROM s LEFT JOIN h USING (user_id, day_of_week) GROUP BY 1, 2
"""


def leaderboard_csv_rows(top: DataFrame, by: Sequence[str] = ("user_id",), label: str = "Artist") -> DataFrame:
    """Display rows of a leaderboard: ``Rank``, the name column(s), ``Plays``, ``Minutes`` at 1 decimal."""
    names = [F.col("artist_name").alias(label)] if label == "Artist" else [
        F.col("track_name").alias("Track"), F.col("artist_name").alias("Artist")
    ]
    return top.select(
        *by, F.col("rank").alias("Rank"), *names, F.col("listen_count").alias("Plays"),
        F.round("minutes_listened", 1).alias("Minutes"),
    )


# Names keep their outer spaces, quotes, backslashes and line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_leaderboard_csv(rows: DataFrame, path: str) -> None:
    """Writes the display rows as CSV with a header line (NULL minutes stay empty)."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_leaderboard_csv(spark, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)


EXPORT_LEADERBOARD_CSV_SQL = f"""
WITH t AS ({TOP_ARTISTS_SQL})
SELECT user_id, rank AS "Rank", artist_name AS "Artist", listen_count AS "Plays", round(minutes_listened, 1) AS "Minutes"
FROM t
"""


EXPORT_TRACK_LEADERBOARD_CSV_SQL = f"""
WITH t AS ({TOP_TRACKS_SQL})
SELECT user_id, rank AS "Rank", track_name AS "Track", artist_name AS "Artist", listen_count AS "Plays",
       round(minutes_listened, 1) AS "Minutes"
FROM t
"""
