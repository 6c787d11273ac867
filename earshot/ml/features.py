"""Model inputs built from the marts: scaled track vectors, replay features, daily series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import AUDIO12, CLUSTER11, monday_weekday, nan_to_null, utc_date, utc_hour
from earshot.functions.joins import DEFAULT_HOT_KEY_ROWS, gather, lookup_join
from earshot.operators.facts import LISTENING_FACTS_SQL, TRACK_DIM_SQL
from earshot.operators.marts import DAILY_SUMMARY_SQL
from earshot.operators.staging import DEDUP_PLAYS_SQL, LATEST_TRACK_FEATURES_SQL, top_k

MICROS_PER_DAY = 86_400_000_000

# Classifier inputs: the eleven clustering features plus time and history counts.
PREDICT17 = CLUSTER11 + (
    "hour_of_day", "day_of_week", "is_weekend", "session_position",
    "artist_play_count_30d", "track_play_count_30d",
)


def _with_one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores of ``cols`` with the population deviation; a constant column scales by 1.

    Means and deviations are one aggregate row, attached by a broadcast join
    on a constant key (a one-row build side). ``fit_on`` fits on another table.
    """
    fit = df if fit_on is None else fit_on
    stats = fit.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols],
    )
    joined = _with_one(df).join(F.broadcast(_with_one(stats)), "_one")
    out = joined.withColumns(
        {
            c: (F.col(c) - F.col(f"_m_{c}"))
            / F.when(F.coalesce(F.col(f"_s_{c}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
            for c in cols
        }
    )
    return out.select(*df.columns)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL or NaN among ``cols``."""
    ok = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in cols]
    return df.filter(reduce(lambda a, b: a & b, ok))


def standardized_track_features(latest_features: DataFrame, cols: Sequence[str] = CLUSTER11) -> DataFrame:
    """Z-scored clustering features of complete latest feature rows."""
    rows = complete_rows(latest_features, cols).select(
        "track_id", *[F.col(c).cast("double").alias(c) for c in cols]
    )
    return standardize(rows, cols)


def _standardized_sql(cols: Sequence[str]) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in cols)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in cols)
    z = ", ".join(
        f"(CAST({c} AS DOUBLE) - m_{c}) / CASE WHEN coalesce(s_{c}, 0) = 0 THEN 1.0 ELSE s_{c} END AS {c}" for c in cols
    )
    return f"""
WITH f AS ({LATEST_TRACK_FEATURES_SQL}),
c AS (SELECT * FROM f WHERE {complete}),
s AS (SELECT {stats} FROM c)
SELECT track_id, {z} FROM c, s
"""


STANDARDIZED_TRACK_FEATURES_SQL = _standardized_sql(CLUSTER11)


def cosine_catalog(latest_features: DataFrame, cols: Sequence[str] = AUDIO12) -> DataFrame:
    """The recommendation catalogue: every latest feature row, NULL or NaN as 0.0, z-scored."""
    rows = latest_features.select(
        "track_id", *[F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in cols]
    )
    return standardize(rows, cols)


def cluster_features(tracks: DataFrame) -> DataFrame:
    """Per played track (track dimension), the complete audio vector with duration."""
    cols = list(AUDIO12) + ["duration_ms"]
    return complete_rows(tracks, cols).select("track_id", *cols)


MICROS_PER_HOUR = 3_600_000_000


def _history_and_next(rows: DataFrame, key: Sequence[str], row_key: Sequence[str], back_hours: int,
                      prefix: str) -> DataFrame:
    """Per row: same-key plays in [t - back_hours, t) and the same key's next play time.

    Nothing is windowed over a whole key. With ``b`` the UTC hour bucket:

    * plays earlier in the row's own bucket come from a window over (key, b);
    * plays in the ``back_hours - 1`` whole buckets before it come from a
      window over the per-(key, bucket) counts, at most one row per hour;
    * plays in the boundary bucket ``b - back_hours`` at or after
      ``t - back_hours`` come from one window over (key, boundary bucket) that
      holds that bucket's plays together with the rows looking back to it.

    The next play is the next one in the row's bucket, else the first play of
    the key's next non-empty bucket.
    """
    t = F.col("_t")
    span = back_hours * MICROS_PER_HOUR
    ids = list(dict.fromkeys([*row_key, *key]))
    extra = [c for c in row_key if c not in key]
    b = rows.withColumn("_b", F.floor(t / MICROS_PER_HOUR))
    wb = Window.partitionBy(*key, "_b").orderBy("_t")
    own = b.select(
        *ids, "_b", "_t",
        F.count(F.lit(1)).over(wb.rangeBetween(Window.unboundedPreceding, -1)).alias("_own"),
        F.min("_t").over(wb.rangeBetween(1, Window.unboundedFollowing)).alias("_next_in"),
    )
    per_bucket = b.groupBy(*key, "_b").agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"))
    wk = Window.partitionBy(*key).orderBy("_b")
    buckets = per_bucket.select(
        *key, "_b",
        F.coalesce(F.sum("_n").over(wk.rangeBetween(-(back_hours - 1), -1)), F.lit(0)).alias("_whole"),
        F.lead("_first").over(wk).alias("_next_bucket_first"),
    )
    points = b.select(*key, F.col("_b").alias("_bb"), F.col("_t").alias("_x"), F.lit(1).alias("_pt"))
    looks = b.select(*key, (F.col("_b") - back_hours).alias("_bb"), (t - span).alias("_x"), F.lit(0).alias("_pt"), *extra)
    both = points.unionByName(looks, allowMissingColumns=True)
    wbb = Window.partitionBy(*key, "_bb")
    edge = both.select(
        "*",
        F.sum("_pt").over(wbb.orderBy("_x", "_pt").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.sum("_pt").over(wbb).alias("_all"),
    ).filter(F.col("_pt") == 0).select(
        *row_key, (F.col("_all") - F.coalesce(F.col("_before"), F.lit(0))).alias("_edge")
    )
    out = own.join(buckets, [*key, "_b"], "left").join(edge, list(row_key), "left")
    return out.select(
        *row_key,
        (F.col("_own") + F.coalesce(F.col("_whole"), F.lit(0)) + F.coalesce(F.col("_edge"), F.lit(0)))
        .cast("bigint").alias(f"{prefix}_count"),
        F.coalesce(F.col("_next_in"), F.col("_next_bucket_first")).alias(f"{prefix}_next"),
    )


# Listeners with more plays than this have their history counted by hour buckets.
WHOLE_LISTENER_ROWS = 50_000
# Columns of the play fact that replay features are made of.
REPLAY_FACT_COLUMNS = (
    "track_id", "played_at", "artist_id", *CLUSTER11, "time_signature", "duration_ms", "session_track_number",
)


def _listener_history(f: DataFrame, by: Sequence[str], back_days: int, size: int) -> DataFrame:
    """Adds ``_trk_count``, ``_trk_next`` and ``_art_count`` by windows within each listener, who is shuffled once."""
    back = back_days * MICROS_PER_DAY
    before = {
        name: F.count(F.lit(1)).over(Window.partitionBy(*by, key).orderBy("_t").rangeBetween(-back, -1))
        for name, key in (("_trk_count", "track_id"), ("_art_count", "artist_id"))
    }
    upcoming = F.lead("_t").over(Window.partitionBy(*by, "track_id").orderBy("_t"))
    rows = gather(f, by, size).withColumns({"_trk_count": before["_trk_count"], "_trk_next": upcoming})
    known = F.col("track_id").isNotNull()
    return rows.withColumn("_art_count", F.when(known & F.col("artist_id").isNotNull(), before["_art_count"])).withColumns(
        {c: F.when(known, F.col(c)) for c in ("_trk_count", "_trk_next")})


def _bucketed_history(f: DataFrame, by: Sequence[str], back_days: int) -> DataFrame:
    """The columns of ``_listener_history`` from hour buckets: no task holds more than one track's or artist's plays of an hour."""
    row_key = [*by, "track_id", "played_at"]
    tracks = _history_and_next(f.select(*row_key, "_t"), [*by, "track_id"], row_key, back_days * 24, "_trk")
    artists = _history_and_next(
        f.filter(F.col("artist_id").isNotNull()).select(*row_key, "artist_id", "_t"), [*by, "artist_id"], row_key,
        back_days * 24, "_art",
    )
    return f.join(tracks, row_key, "left").join(artists.drop("_art_next"), row_key, "left")


def replay_features(
    facts: DataFrame, start=None, end=None, horizon_days: int = 7, by: Sequence[str] = ("user_id",),
    hot_rows: int = WHOLE_LISTENER_ROWS,
) -> DataFrame:
    """Per play: the 17 classifier features and whether the track is replayed within the horizon.

    History counts look strictly backwards over [t - 30 days, t) and the label
    strictly forwards over (t, t + horizon], per (listener, artist) and
    (listener, track). One shuffle by listener serves all of them. Listeners with more than
    ``hot_rows`` plays are counted from hour buckets instead (``_history_and_next``), so one who plays
    a third of all rows still spreads over many tasks. ``facts`` are read several times: pass a stored table.
    """
    f = facts.select(*by, *REPLAY_FACT_COLUMNS, F.unix_micros("played_at").alias("_t"))
    # At most (rows / hot_rows) listeners: a bounded broadcast.
    heavy = F.broadcast(f.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_rows).select(*by))
    same = list(by) if by else F.lit(True)
    whole = _listener_history(f.join(heavy, same, "left_anti"), by, 30, facts.count())
    f = whole.unionByName(_bucketed_history(f.join(heavy, same, "left_semi"), by, 30))
    d = utc_date("played_at")
    out = (
        f
        .withColumns(
            {
                "artist_play_count_30d": F.coalesce(F.col("_art_count"), F.lit(0)).cast("bigint"),
                "track_play_count_30d": F.col("_trk_count"),
                "target_replayed": F.coalesce(
                    F.col("_trk_next") - F.col("_t") <= horizon_days * MICROS_PER_DAY, F.lit(False)
                ),
                "hour_of_day": utc_hour("played_at"),
                "day_of_week": monday_weekday(d),
                "session_position": F.col("session_track_number"),
            }
        )
        .withColumn("is_weekend", F.col("day_of_week") >= 5)
    )
    if start is not None:
        out = out.filter(d >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(d <= F.lit(end).cast("date"))
    return out.select(
        *by, "track_id", "played_at", "artist_id", "danceability", "energy", "valence", "tempo",
        "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "key", "mode",
        "time_signature", "duration_ms", "hour_of_day", "day_of_week", "is_weekend",
        "session_position", "artist_play_count_30d", "track_play_count_30d", "target_replayed",
    )


REPLAY_FEATURES_SQL = f"""
WITH facts AS ({LISTENING_FACTS_SQL})
SELECT user_id, track_id, played_at, artist_id, danceability, energy, valence, tempo, loudness, speechiness,
       acousticness, instrumentalness, liveness, key, mode, time_signature, duration_ms, hour_of_day,
       CAST(isodow(timezone('UTC', played_at)) - 1 AS BIGINT) AS day_of_week,
       isodow(timezone('UTC', played_at)) >= 6 AS is_weekend,
       session_track_number AS session_position,
       CASE WHEN artist_id IS NULL THEN 0 ELSE CAST(count(*) OVER (PARTITION BY user_id, artist_id ORDER BY epoch_us(played_at)
            RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS BIGINT) END AS artist_play_count_30d,
       CAST(count(*) OVER (PARTITION BY user_id, track_id ORDER BY epoch_us(played_at)
            RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS BIGINT) AS track_play_count_30d,
       count(*) OVER (PARTITION BY user_id, track_id ORDER BY epoch_us(played_at)
            RANGE BETWEEN 1 FOLLOWING AND 604800000000 FOLLOWING) > 0 AS target_replayed
FROM facts
"""


def forecast_features(daily: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, every date from its first to its last active day; silent days are 0.

    The calendar spine is one ``sequence`` per listener (bounded by its date
    span), joined back to the daily summary on (listener, date).
    """
    span = daily.groupBy(*by).agg(F.min("listening_date").alias("_lo"), F.max("listening_date").alias("_hi"))
    spine = span.select(*by, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    day = daily.select(
        *by, F.col("listening_date").alias("date"), "minutes_listened", "track_count", "artist_count"
    )
    j = spine.join(day, [*by, "date"], "left")
    return j.select(
        *by,
        "date",
        F.coalesce(F.col("minutes_listened"), F.lit(0.0)).alias("minutes_listened"),
        F.coalesce(F.col("track_count"), F.lit(0)).cast("bigint").alias("track_count"),
        F.coalesce(F.col("artist_count"), F.lit(0)).cast("bigint").alias("artist_count"),
        monday_weekday("date").alias("day_of_week"),
        (monday_weekday("date") >= 5).alias("is_weekend"),
        F.month("date").cast("bigint").alias("month"),
    )


FORECAST_FEATURES_SQL = f"""
WITH daily AS ({DAILY_SUMMARY_SQL}),
span AS (SELECT user_id, min(listening_date) AS lo, max(listening_date) AS hi FROM daily GROUP BY 1),
spine AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT s.user_id, s.date, coalesce(d.minutes_listened, 0.0) AS minutes_listened,
       CAST(coalesce(d.track_count, 0) AS BIGINT) AS track_count, CAST(coalesce(d.artist_count, 0) AS BIGINT) AS artist_count,
       CAST(isodow(s.date) - 1 AS BIGINT) AS day_of_week, isodow(s.date) >= 6 AS is_weekend,
       CAST(month(s.date) AS BIGINT) AS month
FROM spine s LEFT JOIN daily d ON d.user_id = s.user_id AND d.listening_date = s.date
"""


def listener_replay_rate(replays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener: plays, replays within the horizon, replay rate, distinct tracks, favourite track share."""
    per_track = replays.groupBy(*by, "track_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("target_replayed").alias("_r")
    )
    return per_track.groupBy(*by).agg(
        F.sum("_n").alias("plays"),
        F.sum("_r").alias("replayed"),
        F.count(F.lit(1)).alias("distinct_tracks"),
        F.min_by(F.struct("track_id", "_n"), F.struct(-F.col("_n"), F.col("track_id"))).alias("_top"),
    ).select(
        *by, "plays", "replayed", (F.col("replayed") / F.col("plays")).alias("replay_rate"),
        "distinct_tracks", F.col("_top.track_id").alias("top_track_id"),
        (F.col("_top._n") / F.col("plays")).alias("top_track_share"),
    )


LISTENER_REPLAY_RATE_SQL = f"""
WITH rf AS ({REPLAY_FEATURES_SQL}),
t AS (SELECT user_id, track_id, count(*) AS n, count(*) FILTER (WHERE target_replayed) AS r FROM rf GROUP BY 1, 2)
SELECT user_id, CAST(sum(n) AS BIGINT) AS plays, CAST(sum(r) AS BIGINT) AS replayed, sum(r) / sum(n) AS replay_rate,
       count(*) AS distinct_tracks, arg_min(track_id, (-n, track_id)) AS top_track_id,
       arg_min(n, (-n, track_id)) / sum(n) AS top_track_share
FROM t GROUP BY 1
"""


def listener_taste_profiles(
    plays: DataFrame, catalog: DataFrame, by: Sequence[str] = ("user_id",),
    hot_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Per listener, the mean standardized audio vector over its plays of catalogue tracks."""
    cols = [c for c in catalog.columns if c != "track_id"]
    joined = lookup_join(plays.select(*by, "track_id"), catalog, "track_id", "inner", hot_rows)
    return joined.groupBy(*by).agg(F.count(F.lit(1)).alias("plays"), *[F.avg(c).alias(c) for c in cols])


def recent_catalog_plays(
    plays: DataFrame, catalog: DataFrame, limit: int = 100, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Each listener's ``limit`` newest plays of tracks in the catalogue."""
    known = plays.select(*by, "track_id", "played_at").join(catalog.select("track_id"), "track_id", "left_semi")
    return top_k(known, by, [F.col("played_at").desc(), F.col("track_id").asc()], limit, "_k").drop("_k")


CLUSTER_FEATURES_SQL = f"""
WITH td AS ({TRACK_DIM_SQL})
SELECT track_id, {", ".join(AUDIO12)}, duration_ms FROM td
WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in (*AUDIO12, "duration_ms"))}
"""


def _taste_sql() -> str:
    cols = AUDIO12
    clean = ", ".join(f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END, 0.0) AS {c}" for c in cols)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in cols)
    z = ", ".join(f"({c} - m_{c}) / CASE WHEN coalesce(s_{c}, 0) = 0 THEN 1.0 ELSE s_{c} END AS {c}" for c in cols)
    return f"""
WITH f AS ({LATEST_TRACK_FEATURES_SQL}),
c AS (SELECT track_id, {clean} FROM f),
s AS (SELECT {stats} FROM c),
z AS (SELECT track_id, {z} FROM c, s),
d AS ({DEDUP_PLAYS_SQL})
SELECT d.user_id, count(*) AS plays, {", ".join(f"avg(z.{c}) AS {c}" for c in cols)}
FROM d JOIN z USING (track_id) GROUP BY 1
"""


LISTENER_TASTE_PROFILES_SQL = _taste_sql()
