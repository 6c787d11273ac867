"""Models and recommenders: worked examples, brute-force checks and invariants."""

import datetime as dt
import os

import numpy as np
import pytest

from earshot.functions.columns import AUDIO12
from earshot.ml import  recommend
from earshot.ml import features as mf
from earshot.plans import jobs


def brute_dbscan(ids, x, eps, min_samples):
    """Labels by track id, over the whole distance matrix."""
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    core = (d <= eps).sum(1) >= min_samples
    comp = -np.ones(len(x), dtype=int)
    for i in np.argsort(ids):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], i
            while stack:
                for k in np.where((d[stack.pop()] <= eps) & core & (comp < 0))[0]:
                    comp[k] = i
                    stack.append(k)
    number = {t: n for n, t in enumerate(sorted({ids[c] for c in comp if c >= 0}))}
    label = np.array([number[ids[c]] if c >= 0 else -1 for c in comp])
    for i in np.where(~core)[0]:
        near = label[(d[i] <= eps) & core]
        label[i] = min(near) if len(near) else -1
    return dict(zip(ids, label.tolist())), d


def plain_holt_winters(y, alpha, beta, gamma):
    level, trend = sum(y[:7]) / 7, (sum(y[7:14]) / 7 - sum(y[:7]) / 7) / 7
    season, errors = [v - level for v in y[:7]], []
    for t, v in enumerate(y):
        e = v - (level + trend + season[t % 7])
        level, trend = level + trend + alpha * e, trend + alpha * beta * e
        season[t % 7] += gamma * e
        errors.append(e)
    return sum(e * e for e in errors), level, trend, season


def test_cluster_scores_example(spark):
    pts = spark.createDataFrame([("c1", 0, 1.0), ("c2", 0, 2.0), ("c3", 0, 4.0), ("r", 0, 0.0)],
                                "track_id string, cluster_id bigint, x double")
    recent = spark.createDataFrame([(1, 1, "r")], "user_id bigint, rank bigint, track_id string")
    recs = recommend.recommend_by_cluster(recent, pts.select("track_id", "cluster_id"), pts.select("track_id", "x"),
                                          cols=["x"]).orderBy("rank").collect()
    assert [(r.track_id, r.score) for r in recs] == [("c1", 0.85), ("c2", 0.6), ("c3", 0.1)]


def test_cold_start_and_playlist(spark):
    labels = spark.createDataFrame([("b", 1), ("a", 1), ("c", 0), ("z", 3)], "track_id string, cluster_id bigint")
    cold = recommend.cold_start_recommendations(labels, 2).orderBy("rank").collect()
    assert [(r.track_id, r.score) for r in cold] == [("c", 1.0), ("a", 0.99)]
    assert recommend.cold_start_recommendations(labels, 0).count() == 0
    recs = spark.createDataFrame([(1, 2, "spotify:track:x"), (1, 1, "y")], "user_id bigint, rank bigint, track_id string")
    p = recommend.playlist_table(recs, "2024-03-04").first()
    assert p.track_uris == ["spotify:track:y", "spotify:track:x"] and "2024-03-04" in p.playlist_name


def test_cosine_example(spark):
    cat = spark.createDataFrame([("t1", 0.5, 0.5), ("t2", 0.6, 0.6), ("t3", 0.1, 0.1)],
                                "track_id string, a double, b double")
    z = mf.standardize(cat, ["a", "b"])
    plays = spark.createDataFrame([(1, "t1", dt.datetime(2024, 1, 1))], "user_id bigint, track_id string, played_at timestamp")
    recs = recommend.recommend_cosine(plays, z, cols=["a", "b"]).orderBy("rank").collect()
    assert [(r.track_id, r.score) for r in recs] == [("t2", 1.0), ("t3", 0.0)]


def test_taste_profiles_use_catalogue_scaling(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    prof = jobs.listener_taste_profiles(spark, root).toPandas()
    assert set(prof.columns) == {"user_id", "plays", *AUDIO12}
    assert (prof.plays > 0).all()
    assert prof[list(AUDIO12)].abs().max().max() < 50
