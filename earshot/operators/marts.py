"""Daily marts over the play fact.

Every mart aggregates first and expands or windows afterwards: genre lists
are exploded per (listener, day, artist) count, not per play, and rolling
windows run over one row per active listener-artist-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import ROLL9, sum_minutes, utc_date, utc_hour
from earshot.functions.joins import DEFAULT_HOT_KEY_ROWS, lookup_join
from earshot.operators.facts import LISTENING_FACTS_SQL
from earshot.operators.staging import DEDUP_PLAYS_SQL

FACTS_CTE = f"facts AS ({LISTENING_FACTS_SQL})"


def _date_bounds(df: DataFrame, start=None, end=None, col: str = "listening_date") -> DataFrame:
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col(col) <= F.lit(end).cast("date"))
    return df


def daily_summary(facts: DataFrame, start=None, end=None, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener and UTC day: minutes (feature durations), distinct tracks and artists, plays."""
    f = _date_bounds(facts.withColumn("listening_date", utc_date("played_at")), start, end)
    return f.groupBy(*by, "listening_date").agg(
        sum_minutes("duration_ms").alias("minutes_listened"),
        F.count_distinct("track_id").alias("track_count"),
        F.count_distinct("artist_id").alias("artist_count"),
        F.count(F.lit(1)).alias("listen_count"),
    )


DAILY_SUMMARY_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, CAST(timezone('UTC', played_at) AS DATE) AS listening_date,
       CAST(sum(duration_ms) AS DOUBLE) / 60000.0 AS minutes_listened,
       count(DISTINCT track_id) AS track_count, count(DISTINCT artist_id) AS artist_count,
       count(*) AS listen_count
FROM facts GROUP BY 1, 2
"""


def daily_summary_raw(raw_plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """The dashboard fallback over raw rows: repeats count, artists by name, own durations."""
    return (
        raw_plays.withColumn("listening_date", utc_date("played_at"))
        .groupBy(*by, "listening_date")
        .agg(
            sum_minutes("duration_ms").alias("minutes_listened"),
            F.count(F.lit(1)).alias("track_count"),
            F.count_distinct("artist_name").alias("unique_artists"),
        )
    )


DAILY_SUMMARY_RAW_SQL = """
SELECT user_id, CAST(timezone('UTC', played_at) AS DATE) AS listening_date,
       CAST(sum(duration_ms) AS DOUBLE) / 60000.0 AS minutes_listened,
       count(*) AS track_count, count(DISTINCT artist_name) AS unique_artists
FROM listen_events GROUP BY 1, 2
"""


def genre_trends(
    facts: DataFrame, artists: DataFrame, by: Sequence[str] = ("user_id",),
    hot_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Per listener, day and genre: (play, genre) pairs and their share of the day.

    ``artists`` is the artist dimension. Plays are counted per (listener, day,
    artist) before the join, and the genre list is exploded on those counts.
    An artist without genres counts under its name, or 'Unknown'.
    """
    counts = (
        facts.filter(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
        .withColumn("listening_date", utc_date("played_at"))
        .groupBy(*by, "listening_date", "artist_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    dim = artists.select(
        "artist_id",
        F.when(
            F.col("genres").isNull() | (F.size("genres") == 0),
            F.array(F.coalesce(F.col("artist_name"), F.lit("Unknown"))),
        ).otherwise(F.col("genres")).alias("_genres"),
    )
    joined = lookup_join(counts, dim, "artist_id", "inner", hot_rows)
    per_genre = (
        joined.select(*by, "listening_date", "_n", F.explode("_genres").alias("genre"))
        .groupBy(*by, "listening_date", "genre")
        .agg(F.sum("_n").alias("listen_count"))
    )
    day = Window.partitionBy(*by, "listening_date")
    return per_genre.withColumn(
        "share_of_day", F.round(F.col("listen_count") / F.sum("listen_count").over(day), 6)
    )


GENRE_TRENDS_SQL = f"""
WITH {FACTS_CTE},
d AS ({DEDUP_PLAYS_SQL}),
ad AS (
  SELECT artist_id, artist_name FROM (
    SELECT artist_id, artist_name,
           row_number() OVER (PARTITION BY artist_id ORDER BY played_at DESC, user_id ASC) AS rn
    FROM d WHERE artist_id IS NOT NULL AND artist_id <> '') WHERE rn = 1
),
dim AS (
  SELECT ad.artist_id,
         CASE WHEN c.genres IS NULL OR len(c.genres) = 0 THEN [coalesce(ad.artist_name, 'Unknown')]
              ELSE c.genres END AS genres
  FROM ad LEFT JOIN artist_catalog c USING (artist_id)
),
pairs AS (
  SELECT f.user_id, CAST(timezone('UTC', f.played_at) AS DATE) AS listening_date, unnest(dim.genres) AS genre
  FROM facts f JOIN dim USING (artist_id)
),
g AS (SELECT user_id, listening_date, genre, count(*) AS listen_count FROM pairs GROUP BY 1, 2, 3)
SELECT *, round(listen_count / sum(listen_count) OVER (PARTITION BY user_id, listening_date), 6) AS share_of_day
FROM g
"""


def artist_concentration(facts: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener and day: top artist share, top-five share and Herfindahl index of plays by name."""
    counts = (
        facts.withColumn("listening_date", utc_date("played_at"))
        .groupBy(*by, "listening_date", "artist_name")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    day = Window.partitionBy(*by, "listening_date")
    ranked = counts.withColumns(
        {
            "_rk": F.row_number().over(
                day.orderBy(F.col("_n").desc(), F.col("artist_name").asc_nulls_last())
            ),
            "_total": F.sum("_n").over(day),
        }
    ).withColumn("_share", F.col("_n") / F.col("_total"))
    return ranked.groupBy(*by, "listening_date").agg(
        F.first("_total").alias("total_listens"),
        F.min_by("artist_name", "_rk").alias("top_artist_name"),
        F.min_by("_share", "_rk").alias("top_artist_share"),
        F.sum(F.when(F.col("_rk") <= 5, F.col("_share"))).alias("top5_artist_concentration"),
        F.round(F.sum(F.col("_share") * F.col("_share")) * 10000.0, 2).alias("hhi"),
    )


ARTIST_CONCENTRATION_SQL = f"""
WITH {FACTS_CTE},
c AS (
  SELECT user_id, CAST(timezone('UTC', played_at) AS DATE) AS listening_date, artist_name, count(*) AS n
  FROM facts GROUP BY 1, 2, 3
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, listening_date ORDER BY n DESC, artist_name ASC NULLS LAST) AS rk,
         sum(n) OVER (PARTITION BY user_id, listening_date) AS total
  FROM c
)
SELECT user_id, listening_date, CAST(max(total) AS BIGINT) AS total_listens,
       max(artist_name) FILTER (WHERE rk = 1) AS top_artist_name,
       max(n / total) FILTER (WHERE rk = 1) AS top_artist_share,
       sum(CASE WHEN rk <= 5 THEN n / total END) AS top5_artist_concentration,
       round(sum((n / total) * (n / total)) * 10000.0, 2) AS hhi
FROM r GROUP BY 1, 2
"""


def rolling_artist_features(
    facts: DataFrame, days: tuple[int, int] = (7, 30), by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Per listener, artist and active day: daily audio means, then 7- and 30-day rolling values.

    Rolling means are unweighted means of the daily means over the calendar
    days in range; play counts are sums. Both windows share one partitioning
    and ordering, so Spark plans a single exchange and sort.
    """
    daily = (
        facts.withColumn("listening_date", utc_date("played_at"))
        .groupBy(*by, "artist_id", "listening_date")
        .agg(*[F.avg(c).alias(f"avg_{c}") for c in ROLL9], F.count(F.lit(1)).alias("listen_count"))
    )
    order = Window.partitionBy(*by, "artist_id").orderBy(F.unix_date("listening_date"))
    short, long_ = days
    ws = order.rangeBetween(-(short - 1), 0)
    wl = order.rangeBetween(-(long_ - 1), 0)
    cols = {}
    for c in ROLL9:
        cols[f"avg_{c}_{short}d"] = F.avg(f"avg_{c}").over(ws)
        cols[f"avg_{c}_{long_}d"] = F.avg(f"avg_{c}").over(wl)
    cols[f"track_count_{short}d"] = F.sum("listen_count").over(ws)
    cols[f"track_count_{long_}d"] = F.sum("listen_count").over(wl)
    out = daily.withColumns(cols)
    ordered = [*by, "artist_id", "listening_date", *[f"avg_{c}" for c in ROLL9], "listen_count"]
    for c in ROLL9:
        ordered += [f"avg_{c}_{short}d", f"avg_{c}_{long_}d"]
    ordered += [f"track_count_{short}d", f"track_count_{long_}d"]
    return out.select(*ordered)


def _rolling_sql() -> str:
    avgs = ", ".join(f"avg({c}) AS avg_{c}" for c in ROLL9)
    rolls = []
    for c in ROLL9:
        for n in (7, 30):
            rolls.append(
                f"avg(avg_{c}) OVER (PARTITION BY user_id, artist_id ORDER BY dn RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS avg_{c}_{n}d"
            )
    for n in (7, 30):
        rolls.append(
            f"CAST(sum(listen_count) OVER (PARTITION BY user_id, artist_id ORDER BY dn RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS BIGINT) AS track_count_{n}d"
        )
    return f"""
WITH {FACTS_CTE},
d AS (
  SELECT user_id, artist_id, CAST(timezone('UTC', played_at) AS DATE) AS listening_date, {avgs},
         count(*) AS listen_count
  FROM facts GROUP BY 1, 2, 3
)
SELECT user_id, artist_id, listening_date, {", ".join(f"avg_{c}" for c in ROLL9)}, listen_count,
       {", ".join(rolls)}
FROM (SELECT *, CAST(epoch(listening_date) / 86400 AS BIGINT) AS dn FROM d)
"""


ROLLING_ARTIST_FEATURES_SQL = _rolling_sql()


def artist_share_trends(facts: DataFrame, start=None, end=None, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener and day, plays per artist name (as ``genre``) and the unrounded share of the day."""
    f = _date_bounds(facts.withColumn("listening_date", utc_date("played_at")), start, end)
    counts = f.groupBy(*by, "listening_date", F.col("artist_name").alias("genre")).agg(
        F.count(F.lit(1)).alias("listen_count")
    )
    day = Window.partitionBy(*by, "listening_date")
    return counts.withColumn("share", F.col("listen_count") / F.sum("listen_count").over(day))


ARTIST_SHARE_TRENDS_SQL = f"""
WITH {FACTS_CTE},
c AS (SELECT user_id, CAST(timezone('UTC', played_at) AS DATE) AS listening_date, artist_name AS genre,
             count(*) AS listen_count FROM facts GROUP BY 1, 2, 3)
SELECT *, listen_count / sum(listen_count) OVER (PARTITION BY user_id, listening_date) AS share FROM c
"""


def genre_kpis(trends: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener: distinct genres and the genre with most plays (ties to the smallest)."""
    totals = trends.groupBy(*by, "genre").agg(F.sum("listen_count").alias("_t"))
    named = F.col("genre").isNotNull()
    return totals.groupBy(*by).agg(
        F.count("genre").alias("genre_count"),
        F.min_by(F.struct("genre", "_t"), F.when(named, F.struct((-F.col("_t")), F.col("genre")))).alias("_top"),
    ).select(
        *by, "genre_count", F.col("_top.genre").alias("top_genre"),
        F.when(F.col("_top.genre").isNotNull(), F.col("_top._t")).cast("bigint").alias("top_genre_listens"),
    )


GENRE_KPIS_SQL = f"""
WITH {FACTS_CTE},
t AS (SELECT user_id, artist_name AS genre, count(*) AS t FROM facts GROUP BY 1, 2)
SELECT user_id, count(genre) AS genre_count,
       arg_min(genre, (-t, genre)) FILTER (WHERE genre IS NOT NULL) AS top_genre,
       CAST(arg_min(t, (-t, genre)) FILTER (WHERE genre IS NOT NULL) AS BIGINT) AS top_genre_listens
FROM t GROUP BY 1
"""


def daily_active_listeners(facts: DataFrame) -> DataFrame:
    """Platform-wide per UTC day: active listeners, plays, minutes, distinct tracks.

    Distinct counts are planned as partial aggregates on (day, value), so the
    hot track adds one row per map task, not one per play.
    """
    return (
        facts.withColumn("listening_date", utc_date("played_at"))
        .groupBy("listening_date")
        .agg(
            F.count_distinct("user_id").alias("active_listeners"),
            F.count(F.lit(1)).alias("plays"),
            sum_minutes("duration_ms").alias("minutes"),
            F.count_distinct("track_id").alias("distinct_tracks"),
        )
    )


DAILY_ACTIVE_LISTENERS_SQL = f"""
WITH {FACTS_CTE}
SELECT CAST(timezone('UTC', played_at) AS DATE) AS listening_date, count(DISTINCT user_id) AS active_listeners,
       count(*) AS plays, CAST(sum(duration_ms) AS DOUBLE) / 60000.0 AS minutes,
       count(DISTINCT track_id) AS distinct_tracks
FROM facts GROUP BY 1
"""


def approx_daily_uniques(raw_plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners, tracks and artists per UTC day (HyperLogLog++).

    Each task keeps a fixed-size sketch per day, so the cost does not grow
    with the number of distinct values.
    """
    return (
        raw_plays.withColumn("listening_date", utc_date("played_at"))
        .groupBy("listening_date")
        .agg(
            F.approx_count_distinct("user_id", rsd).alias("listeners"),
            F.approx_count_distinct("track_id", rsd).alias("tracks"),
            F.approx_count_distinct("artist_id", rsd).alias("artists"),
        )
    )


def delivery_quality_daily(raw_plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per UTC play date: raw rows, distinct plays, repeats, late and future plays.

    Plays are first reduced to one row per key (partial aggregate), then
    counted per day.
    """
    per_play = raw_plays.groupBy(*by, "track_id", "played_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("loaded_at").alias("_first_load")
    )
    late = (F.unix_micros("_first_load") - F.unix_micros("played_at")) > 24 * 3_600_000_000
    return (
        per_play.withColumn("listening_date", utc_date("played_at"))
        .groupBy("listening_date")
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_plays"),
            F.count_if(late).alias("late_plays"),
            F.count_if(F.col("played_at") > F.col("_first_load")).alias("future_plays"),
        )
        .select(
            "listening_date", "raw_rows", "distinct_plays",
            (F.col("raw_rows") - F.col("distinct_plays")).alias("repeated_rows"),
            "late_plays", "future_plays",
        )
    )


DELIVERY_QUALITY_DAILY_SQL = """
WITH p AS (
  SELECT user_id, track_id, played_at, count(*) AS copies, min(loaded_at) AS first_load
  FROM listen_events GROUP BY 1, 2, 3
)
SELECT CAST(timezone('UTC', played_at) AS DATE) AS listening_date, CAST(sum(copies) AS BIGINT) AS raw_rows,
       count(*) AS distinct_plays, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE epoch_us(first_load) - epoch_us(played_at) > 86400000000) AS late_plays,
       count(*) FILTER (WHERE played_at > first_load) AS future_plays
FROM p GROUP BY 1
"""


def session_summary(facts: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per session: span, plays, distinct tracks and minutes.

    Sessions are many and small, so the group by (listener, session) spreads
    evenly even when one listener is hot.
    """
    return (
        facts.groupBy(*by, "session_id")
        .agg(
            F.min("session_start_ts").alias("session_start_ts"),
            F.max("session_end_ts").alias("session_end_ts"),
            F.count(F.lit(1)).alias("play_count"),
            F.count_distinct("track_id").alias("distinct_tracks"),
            (F.sum("duration_ms").cast("double") / 60000.0).alias("minutes"),
        )
        .withColumn(
            "span_minutes",
            (F.unix_micros("session_end_ts") - F.unix_micros("session_start_ts")).cast("double") / 60_000_000.0,
        )
    )


SESSION_SUMMARY_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, session_id, min(session_start_ts) AS session_start_ts, max(session_end_ts) AS session_end_ts,
       count(*) AS play_count, count(DISTINCT track_id) AS distinct_tracks,
       CAST(sum(duration_ms) AS DOUBLE) / 60000.0 AS minutes,
       (epoch_us(max(session_end_ts)) - epoch_us(min(session_start_ts))) / 60000000.0 AS span_minutes
FROM facts GROUP BY 1, 2
"""


def approx_session_quantiles(
    sessions: DataFrame, accuracy: int = 10_000, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Per listener, approximate median and 90th percentile of session plays and span.

    ``percentile_approx`` keeps a bounded sketch per listener and returns
    actual values whose rank is within n / ``accuracy`` of the exact rank.
    """
    return sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("play_count", 0.5, accuracy).cast("bigint").alias("p50_plays"),
        F.percentile_approx("play_count", 0.9, accuracy).cast("bigint").alias("p90_plays"),
        F.percentile_approx("span_minutes", 0.5, accuracy).alias("p50_span"),
        F.percentile_approx("span_minutes", 0.9, accuracy).alias("p90_span"),
    )


def session_shape(sessions: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, the share of sessions by length band and by the UTC time of day at which they start.

    Bands: short below 15 minutes, medium below 60, long from there. At most
    twelve rows per listener reach the window.
    """
    span, hour = F.col("span_minutes"), utc_hour("session_start_ts")
    counted = sessions.groupBy(
        *by,
        F.when(span < 15, "short").when(span < 60, "medium").otherwise("long").alias("length_band"),
        F.when(hour < 6, "night").when(hour < 12, "morning").when(hour < 18, "afternoon")
        .otherwise("evening").alias("time_of_day"),
    ).agg(F.count(F.lit(1)).alias("sessions"))
    return counted.withColumn("share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy(*by)))


SESSION_SHAPE_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL}),
b AS (SELECT user_id, span_minutes, hour(timezone('UTC', session_start_ts)) AS h FROM s),
c AS (SELECT user_id,
             CASE WHEN span_minutes < 15 THEN 'short' WHEN span_minutes < 60 THEN 'medium' ELSE 'long' END AS length_band,
             CASE WHEN h < 6 THEN 'night' WHEN h < 12 THEN 'morning' WHEN h < 18 THEN 'afternoon' ELSE 'evening' END AS time_of_day,
             count(*) AS sessions FROM b GROUP BY 1, 2, 3)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY user_id) AS share FROM c
"""


def artist_discovery_weekly(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener and ISO week: artists heard for the first time, and their share of the week's plays.

    Plays are counted per week and artist first, so the window that finds each
    artist's first week sees one row per active week. Plays without an artist count as plays only.
    """
    weekly = plays.groupBy(*by, F.trunc(utc_date("played_at"), "week").alias("week_start"), "artist_id").agg(
        F.count(F.lit(1)).alias("_plays"))
    first = F.min("week_start").over(Window.partitionBy(*by, "artist_id"))
    new = F.coalesce((F.col("artist_id") != "") & (F.col("week_start") == first), F.lit(False))
    return (
        weekly.withColumn("_new", new)
        .groupBy(*by, "week_start")
        .agg(
            F.sum("_plays").alias("plays"),
            F.count_if("_new").alias("new_artists"),
            F.array_sort(F.collect_list(F.when(F.col("_new"), F.col("artist_id")))).alias("new_artist_ids"),
            F.sum(F.when(F.col("_new"), F.col("_plays")).otherwise(0)).alias("new_artist_plays"),
        )
        .withColumn("new_artist_share", F.col("new_artist_plays") / F.col("plays"))
    )


ARTIST_DISCOVERY_WEEKLY_SQL = f"""
WITH d AS ({DEDUP_PLAYS_SQL}),
p AS (SELECT user_id, artist_id, CAST(date_trunc('week', timezone('UTC', played_at)) AS DATE) AS week_start,
             CASE WHEN artist_id <> '' THEN min(played_at) OVER (PARTITION BY user_id, artist_id) END AS first_play FROM d),
n AS (SELECT *, coalesce(week_start = CAST(date_trunc('week', timezone('UTC', first_play)) AS DATE), FALSE) AS new FROM p)
SELECT user_id, week_start, count(*) AS plays, count(DISTINCT artist_id) FILTER (WHERE new) AS new_artists,
       coalesce(list_sort(list(DISTINCT artist_id) FILTER (WHERE new)), []) AS new_artist_ids,
       count(*) FILTER (WHERE new) AS new_artist_plays, count(*) FILTER (WHERE new) / count(*) AS new_artist_share
FROM n GROUP BY 1, 2
"""


def listening_streaks(daily: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener: longest run of consecutive active days and the run ending on its last active day.

    Gaps and islands over the daily summary: consecutive dates share
    ``unix_date - row_number``. The window holds one row per active day.
    """
    w = Window.partitionBy(*by).orderBy("listening_date")
    runs = (
        daily.select(*by, "listening_date")
        .withColumn("_island", F.unix_date("listening_date") - F.row_number().over(w))
        .groupBy(*by, "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("listening_date").alias("_from"), F.max("listening_date").alias("_to"))
    )
    return runs.groupBy(*by).agg(
        F.max("_len").alias("longest_streak_days"),
        F.max_by(F.struct("_len", "_from"), F.struct(F.col("_len"), -F.unix_date("_from"))).alias("_best"),
        F.max_by(F.struct("_len", "_from", "_to"), "_to").alias("_cur"),
        F.sum("_len").alias("active_days"),
    ).select(
        *by,
        "longest_streak_days",
        F.col("_best._from").alias("longest_streak_start"),
        F.col("_cur._len").alias("current_streak_days"),
        F.col("_cur._from").alias("current_streak_start"),
        F.col("_cur._to").alias("last_active_date"),
        "active_days",
    )


LISTENING_STREAKS_SQL = f"""
WITH d AS ({DAILY_SUMMARY_SQL}),
i AS (SELECT user_id, listening_date,
             CAST(epoch(listening_date) / 86400 AS BIGINT)
               - row_number() OVER (PARTITION BY user_id ORDER BY listening_date) AS island FROM d),
r AS (SELECT user_id, island, count(*) AS len, min(listening_date) AS lo, max(listening_date) AS hi FROM i GROUP BY 1, 2)
SELECT user_id, max(len) AS longest_streak_days, arg_max(lo, (len, -epoch(lo))) AS longest_streak_start,
       arg_max(len, hi) AS current_streak_days, arg_max(lo, hi) AS current_streak_start,
       max(hi) AS last_active_date, CAST(sum(len) AS BIGINT) AS active_days
FROM r GROUP BY 1
"""
