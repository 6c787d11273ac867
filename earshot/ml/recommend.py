"""Track recommendations: by stored cluster, by cosine similarity, and for cold starts.

Both similarity recommenders are exact top-n searches: blocks of listeners meet blocks of
tracks as matrices, and only each block's best few leave the task (``earshot.ml.neighbours``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import AUDIO12, CLUSTER11, latest_run_filter
from earshot.ml.features import STANDARDIZED_TRACK_FEATURES_SQL, recent_catalog_plays
from earshot.ml.neighbours import compare_blocks, farthest, nearest_by_cosine, nearest_by_score
from earshot.operators.facts import TRACK_DIM_SQL
from earshot.operators.staging import DEDUP_PLAYS_SQL, LATEST_TRACK_FEATURES_SQL, RECENT_TRACK_IDS_SQL, top_k
from earshot.session import materialize

TRACK_URI_PREFIX = "spotify:track:"


# Scores keep four decimals.
SCORE_STEP = 1e-4


def _id_columns(table: DataFrame, by: Sequence[str]) -> str:
    return ", ".join(f"{c} {table.schema[c].dataType.simpleString()}" for c in by)


def cluster_labels(cluster_runs: DataFrame, run_id: str | None = None) -> DataFrame:
    """Stored labels of the chosen (default latest) run, noise left out."""
    return (
        latest_run_filter(cluster_runs, run_id)
        .filter(F.col("cluster_id") != -1)
        .select("track_id", "cluster_id")
        .dropDuplicates(["track_id"])
    )


def cold_start_recommendations(labels: DataFrame, n: int = 10) -> DataFrame:
    """One representative (smallest id) track per cluster, first ``n`` clusters."""
    firsts = labels.groupBy("cluster_id").agg(F.min("track_id").alias("track_id"))
    ranked = top_k(firsts, (), [F.col("cluster_id").asc()], n)
    return ranked.select("rank", "track_id", "cluster_id", (1 - 0.01 * F.col("cluster_id")).alias("score"))


COLD_START_RECOMMENDATIONS_SQL = """
WITH r AS (SELECT run_id FROM cluster_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1),
l AS (SELECT DISTINCT c.track_id, c.cluster_id FROM cluster_runs c JOIN r USING (run_id) WHERE c.cluster_id <> -1),
f AS (SELECT cluster_id, min(track_id) AS track_id FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cluster_id) AS BIGINT) AS rank, track_id, cluster_id,
       1 - 0.01 * cluster_id AS score
FROM f ORDER BY cluster_id LIMIT 10
"""


def recommend_by_cluster(
    recent: DataFrame, labels: DataFrame, scaled: DataFrame, n: int = 10, cols: Sequence[str] = CLUSTER11,
    by: Sequence[str] = ("user_id",), cold_labels: DataFrame | None = None,
) -> DataFrame:
    """Unheard tracks of the listener's most common recent cluster, nearest the recent taste centre.

    ``recent`` is ``recent_track_ids``; ``labels`` are stored cluster labels
    of tracks with standardized features; ``scaled`` the standardized
    features. Score = 1.1 - d / max d over the candidates. Listeners without a
    labelled recent track or without a candidate get the cold-start list,
    built from ``cold_labels`` (all stored labels of the run; default ``labels``).
    """
    if n <= 0:
        return recent.select(*by, F.lit(None).cast("bigint").alias("rank"), F.lit(None).cast("string").alias("track_id"),
                             F.lit(None).cast("bigint").alias("cluster_id"), F.lit(None).cast("double").alias("score")).limit(0)
    points = labels.join(scaled.select("track_id", *cols), "track_id")
    known = recent.select(*by, "track_id").join(points, "track_id")
    target = known.groupBy(*by, "cluster_id").agg(F.count(F.lit(1)).alias("_n")).groupBy(*by).agg(
        F.min_by("cluster_id", F.struct(-F.col("_n"), F.col("cluster_id"))).alias("cluster_id")
    )
    centre = known.groupBy(*by).agg(*[F.avg(c).alias(c) for c in cols])
    heard = recent.groupBy(*by).agg(F.collect_set("track_id").alias("excluded"))
    queries = target.join(centre, list(by)).join(heard, list(by)).checkpoint()
    ids = _id_columns(queries, by)
    group = ("cluster_id",)
    far = compare_blocks(queries, points, farthest(cols, by), f"{ids}, max_distance double", group, by)
    scale = far.groupBy(*by).agg(F.max("max_distance").alias("scale")).withColumn("scale", F.when(F.col("scale") > 0, F.col("scale")).otherwise(1.0))
    scaled_queries = queries.join(scale, list(by)).checkpoint()
    near = compare_blocks(scaled_queries, points, nearest_by_score(cols, by, n, SCORE_STEP), f"{ids}, track_id string, distance double", group, by)
    scored = near.join(scaled_queries.select(*by, "scale"), list(by)).select(
        *by, "track_id", F.round(1.1 - F.col("distance") / F.col("scale"), 4).alias("score"))
    ranked = top_k(scored, by, [F.col("score").desc(), F.col("track_id").asc()], n)
    recs = ranked.join(labels, "track_id").select(*by, "rank", "track_id", "cluster_id", "score")
    cold = cold_start_recommendations(labels if cold_labels is None else cold_labels, n)
    users = recent.select(*by).distinct().join(recs.select(*by).distinct(), list(by), "left_anti")
    fallback = users.withColumn("_one", F.lit(1)).join(F.broadcast(cold.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return recs.unionByName(fallback.select(*by, "rank", "track_id", "cluster_id", "score"))


def recommend_cosine(
    plays: DataFrame, catalog: DataFrame, tracks: DataFrame | None = None, n: int = 10,
    by: Sequence[str] = ("user_id",), cols: Sequence[str] = AUDIO12, recent_limit: int = 100,
) -> DataFrame:
    """Nearest catalogue tracks by cosine to the mean vector of each listener's recent plays.

    ``catalog`` is ``cosine_catalog`` (z-scored, missing as 0.0). Recent plays
    (repeats counting) define the profile and are excluded as candidates.
    ``score = clip(cos, 0, 1)`` at 4 decimals; ranking uses the unclipped cosine.
    """
    if n <= 0:
        return plays.select(*by, F.lit(None).cast("bigint").alias("rank"), F.lit(None).cast("string").alias("track_id"),
                            F.lit(None).cast("string").alias("track_name"), F.lit(None).cast("double").alias("score")).limit(0)
    recent = recent_catalog_plays(plays, catalog, recent_limit, by)
    profile = materialize(recent.join(catalog, "track_id").groupBy(*by).agg(
        *[F.avg(c).alias(c) for c in cols], F.collect_set("track_id").alias("excluded")), "profiles")
    best = compare_blocks(profile, catalog.select("track_id", *cols), nearest_by_cosine(cols, by, n),
                          f"{_id_columns(profile, by)}, track_id string, cosine double", query_id=by)
    ranked = top_k(best, by, [F.col("cosine").desc(), F.col("track_id").asc()], n)
    names = (tracks.select("track_id", "track_name") if tracks is not None
             else catalog.select("track_id", F.lit(None).cast("string").alias("track_name")))
    return ranked.join(names, "track_id", "left").select(
        *by, "rank", "track_id", F.coalesce(F.col("track_name"), F.lit("Unknown")).alias("track_name"),
        F.round(F.least(F.greatest(F.col("cosine"), F.lit(0.0)), F.lit(1.0)), 4).alias("score"),
    )


def playlist_table(recommendations: DataFrame, today, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener, a dated playlist name and the recommended track URIs in rank order."""
    uri = F.when(F.col("track_id").startswith(TRACK_URI_PREFIX), F.col("track_id")).otherwise(
        F.concat(F.lit(TRACK_URI_PREFIX), F.col("track_id"))
    )
    grouped = recommendations.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("rank", uri.alias("uri")))).alias("_l"))
    return grouped.select(
        *by,
        F.concat(F.lit("Recommended for you "), F.date_format(F.lit(today).cast("date"), "yyyy-MM-dd")).alias("playlist_name"),
        F.transform("_l", lambda x: x["uri"]).alias("track_uris"),
        F.size("_l").cast("bigint").alias("track_count"),
    )


def _cosine_sql() -> str:
    cols = AUDIO12
    clean = ", ".join(f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END, 0.0) AS {c}" for c in cols)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in cols)
    z = ", ".join(f"({c} - m_{c}) / CASE WHEN coalesce(s_{c}, 0) = 0 THEN 1.0 ELSE s_{c} END AS {c}" for c in cols)
    dot = " + ".join(f"p.{c} * z.{c}" for c in cols)
    pn = "sqrt(" + " + ".join(f"p.{c} * p.{c}" for c in cols) + ")"
    cn = "sqrt(" + " + ".join(f"z.{c} * z.{c}" for c in cols) + ")"
    return f"""
WITH f AS ({LATEST_TRACK_FEATURES_SQL}),
c AS (SELECT track_id, {clean} FROM f),
s AS (SELECT {stats} FROM c),
z AS (SELECT track_id, {z} FROM c, s),
d AS ({DEDUP_PLAYS_SQL}),
recent AS (SELECT * FROM (SELECT d.user_id, d.track_id,
             row_number() OVER (PARTITION BY d.user_id ORDER BY d.played_at DESC, d.track_id) AS rn
           FROM d JOIN z USING (track_id)) WHERE rn <= 100),
p AS (SELECT r.user_id, {", ".join(f"avg(z.{c}) AS {c}" for c in cols)} FROM recent r JOIN z USING (track_id) GROUP BY 1),
cand AS (
  SELECT p.user_id, z.track_id,
         CASE WHEN {pn} * {cn} > 0 THEN ({dot}) / ({pn} * {cn}) ELSE 0.0 END AS cos
  FROM p, z
  WHERE NOT EXISTS (SELECT 1 FROM recent r WHERE r.user_id = p.user_id AND r.track_id = z.track_id)
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY cos DESC, track_id) AS BIGINT) AS rank FROM cand),
td AS ({TRACK_DIM_SQL})
SELECT r.user_id, r.rank, r.track_id, coalesce(td.track_name, 'Unknown') AS track_name,
       round(least(greatest(r.cos, 0.0), 1.0), 4) AS score
FROM ranked r LEFT JOIN td USING (track_id) WHERE r.rank <= 10
"""


RECOMMEND_COSINE_SQL = _cosine_sql()

PLAYLIST_TABLE_SQL = f"""
WITH r AS ({RECOMMEND_COSINE_SQL})
SELECT user_id, 'Recommended for you 2025-07-01' AS playlist_name,
       list(CASE WHEN starts_with(track_id, 'spotify:track:') THEN track_id ELSE 'spotify:track:' || track_id END
            ORDER BY rank) AS track_uris,
       count(*) AS track_count
FROM r GROUP BY 1
"""


def _by_cluster_sql() -> str:
    cols = CLUSTER11
    dist = "sqrt(" + " + ".join(f"(z.{c} - m.{c}) * (z.{c} - m.{c})" for c in cols) + ")"
    return f"""
WITH z AS ({STANDARDIZED_TRACK_FEATURES_SQL}),
r AS (SELECT run_id FROM cluster_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1),
labels AS (SELECT DISTINCT c.track_id, c.cluster_id FROM cluster_runs c
           WHERE c.run_id = (SELECT run_id FROM r) AND c.cluster_id <> -1 AND c.track_id IN (SELECT track_id FROM z)),
recent AS ({RECENT_TRACK_IDS_SQL}),
known AS (SELECT recent.user_id, l.cluster_id, z.* FROM recent JOIN labels l USING (track_id) JOIN z USING (track_id)),
target AS (SELECT user_id, arg_min(cluster_id, (-n, cluster_id)) AS cluster_id
           FROM (SELECT user_id, cluster_id, count(*) AS n FROM known GROUP BY 1, 2) GROUP BY 1),
m AS (SELECT user_id, {", ".join(f"avg({c}) AS {c}" for c in cols)} FROM known GROUP BY 1),
cand AS (
  SELECT t.user_id, l.track_id, l.cluster_id, {dist} AS d
  FROM target t JOIN labels l ON l.cluster_id = t.cluster_id JOIN z USING (track_id) JOIN m ON m.user_id = t.user_id
  WHERE NOT EXISTS (SELECT 1 FROM recent r WHERE r.user_id = t.user_id AND r.track_id = l.track_id)
),
scored AS (SELECT user_id, track_id, cluster_id,
                  round(1.1 - d / CASE WHEN max(d) OVER (PARTITION BY user_id) > 0
                                       THEN max(d) OVER (PARTITION BY user_id) ELSE 1.0 END, 4) AS score FROM cand),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) AS BIGINT) AS rank
           FROM scored),
recs AS (SELECT user_id, rank, track_id, cluster_id, score FROM ranked WHERE rank <= 10),
cold AS ({COLD_START_RECOMMENDATIONS_SQL})
SELECT * FROM recs
UNION ALL
SELECT u.user_id, c.rank, c.track_id, c.cluster_id, c.score
FROM (SELECT DISTINCT user_id FROM recent WHERE user_id NOT IN (SELECT user_id FROM recs)) u, cold c
"""


RECOMMEND_BY_CLUSTER_SQL = _by_cluster_sql()
