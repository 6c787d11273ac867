"""Moods of plays, mood transitions and the mood map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import MOODS, classify_mood, latest_run_filter
from earshot.operators.marts import FACTS_CTE
from earshot.operators.sessions import DEFAULT_BUCKET_ROWS, DEFAULT_HOT_ROWS, timeline_buckets
from earshot.operators.staging import top_k


def play_moods(facts: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Each play with its valence, energy and four-quadrant mood."""
    return facts.select(
        *by, "track_id", "played_at", "valence", "energy",
        classify_mood("valence", "energy").alias("mood"),
    )


PLAY_MOODS_SQL = f"""
WITH {FACTS_CTE}
SELECT user_id, track_id, played_at, valence, energy,
  CASE WHEN coalesce(CASE WHEN isnan(valence) THEN NULL ELSE valence END, 0.5) >= 0.5
        AND coalesce(CASE WHEN isnan(energy) THEN NULL ELSE energy END, 0.5) >= 0.5 THEN 'Euphoric'
       WHEN coalesce(CASE WHEN isnan(valence) THEN NULL ELSE valence END, 0.5) >= 0.5 THEN 'Chill'
       WHEN coalesce(CASE WHEN isnan(energy) THEN NULL ELSE energy END, 0.5) >= 0.5 THEN 'Intense'
       ELSE 'Melancholic' END AS mood
FROM facts
"""


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    order: Sequence[str] = ("played_at", "track_id"),
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Adds ``prev_<value>``: the value of the listener's previous row in time order.

    The lag runs inside (listener, time bucket) partitions; the first row of a
    bucket takes the last value of the listener's previous non-empty bucket
    from a per-bucket summary, so no task holds a whole listener.
    """
    b = timeline_buckets(df, by, hot_rows, bucket_rows)
    wb = Window.partitionBy(*by, "_bucket").orderBy(*order)
    rows = b.withColumns({"_prev_in": F.lag(value).over(wb), "_rn": F.row_number().over(wb)})
    last = rows.groupBy(*by, "_bucket").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last_value")
    )
    ws = Window.partitionBy(*by).orderBy("_bucket")
    carry = last.select(*by, "_bucket", F.lag("_last_value").over(ws).alias("_carry"))
    return rows.join(carry, [*by, "_bucket"], "inner").withColumn(
        f"prev_{value}", F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in"))
    ).drop("_bucket", "_prev_in", "_rn", "_carry")


def mood_transition_matrix(
    moods: DataFrame, last_n: int | None = None, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Per listener, the 4 x 4 Markov matrix of moods between consecutive plays.

    Every listener with a play gets all 16 cells. A row never left gets 0.25
    in each cell. With ``last_n`` only the newest ``last_n`` plays count.
    """
    src = moods
    if last_n is not None:
        src = top_k(moods, by, [F.col("played_at").desc(), F.col("track_id").desc()], last_n, "_k").drop("_k")
    pairs = with_previous(src, by, "mood").filter(F.col("prev_mood").isNotNull())
    counts = pairs.groupBy(*by, F.col("prev_mood").alias("from_mood"), F.col("mood").alias("to_mood")).agg(
        F.count(F.lit(1)).alias("transition_count")
    )
    cells = F.array(*[F.struct(F.lit(a).alias("from_mood"), F.lit(b).alias("to_mood")) for a in MOODS for b in MOODS])
    spine = src.select(*by).distinct().select(*by, F.inline(cells))
    grid = spine.join(counts, [*by, "from_mood", "to_mood"], "left").withColumn(
        "transition_count", F.coalesce(F.col("transition_count"), F.lit(0)).cast("bigint")
    )
    row_total = F.sum("transition_count").over(Window.partitionBy(*by, "from_mood"))
    return grid.select(
        *by, "from_mood", "to_mood", "transition_count",
        F.when(row_total > 0, F.round(F.col("transition_count") / row_total, 4)).otherwise(F.lit(0.25)).alias("probability"),
        F.sum("transition_count").over(Window.partitionBy(*by)).alias("total_transitions"),
    )


MOOD_TRANSITION_MATRIX_SQL = f"""
WITH {FACTS_CTE},
m AS ({PLAY_MOODS_SQL.replace(f"WITH {FACTS_CTE}", "")}),
p AS (SELECT user_id, lag(mood) OVER (PARTITION BY user_id ORDER BY played_at, track_id) AS from_mood,
             mood AS to_mood FROM m),
c AS (SELECT user_id, from_mood, to_mood, count(*) AS n FROM p WHERE from_mood IS NOT NULL GROUP BY 1, 2, 3),
moods(mood) AS (VALUES ('Euphoric'), ('Chill'), ('Intense'), ('Melancholic')),
s AS (SELECT u.user_id, a.mood AS from_mood, b.mood AS to_mood
      FROM (SELECT DISTINCT user_id FROM m) u, moods a, moods b),
g AS (SELECT s.*, coalesce(c.n, 0) AS transition_count FROM s LEFT JOIN c USING (user_id, from_mood, to_mood))
SELECT user_id, from_mood, to_mood, CAST(transition_count AS BIGINT) AS transition_count,
       CASE WHEN sum(transition_count) OVER (PARTITION BY user_id, from_mood) > 0
            THEN round(transition_count / sum(transition_count) OVER (PARTITION BY user_id, from_mood), 4)
            ELSE 0.25 END AS probability,
       CAST(sum(transition_count) OVER (PARTITION BY user_id) AS BIGINT) AS total_transitions
FROM g
"""

# Stand-ins for missing audio values on the mood map.
MOOD_MAP_DEFAULTS = {"valence": 0.6, "energy": 0.7, "danceability": 0.65, "tempo": 120.0}


def mood_map(
    facts: DataFrame, cluster_runs: DataFrame, limit: int = 100, run_id: str | None = None,
    by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Per listener, the newest named plays in mood space with the stored cluster of their track."""
    named = facts.filter(F.col("track_name").isNotNull()).select(
        *by, "track_id", "played_at", "track_name", "artist_name", *MOOD_MAP_DEFAULTS
    )
    newest = top_k(named, by, [F.col("played_at").desc(), F.col("track_id").asc()], limit, "_k").drop("_k")
    labels = latest_run_filter(cluster_runs, run_id).select("track_id", "cluster_id").dropDuplicates(["track_id"])
    return newest.join(labels, "track_id", "left").select(
        *by, "track_id", "played_at", "track_name", "artist_name",
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in MOOD_MAP_DEFAULTS.items()],
        F.coalesce(F.col("cluster_id"), F.lit(0).cast("bigint")).alias("cluster_id"),
    )


MOOD_MAP_SQL = f"""
WITH {FACTS_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, track_id) AS rn
      FROM facts WHERE track_name IS NOT NULL),
r AS (SELECT run_id FROM cluster_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1),
l AS (SELECT DISTINCT track_id, cluster_id FROM cluster_runs WHERE run_id = (SELECT run_id FROM r))
SELECT n.user_id, n.track_id, n.played_at, n.track_name, n.artist_name,
       coalesce(valence, 0.6) AS valence, coalesce(energy, 0.7) AS energy,
       coalesce(danceability, 0.65) AS danceability, coalesce(tempo, 120.0) AS tempo,
       coalesce(l.cluster_id, 0) AS cluster_id
FROM n LEFT JOIN l USING (track_id) WHERE rn <= 100
"""
