"""Worked examples on small tables built here, including boundary and odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from earshot.functions.columns import classify_mood
from earshot.operators import facts, insights, marts, mood, sessions, staging
from earshot.sources.schemas import PLAYS_DDL, TRACK_AUDIO_DDL


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def play(user, track, played, loaded=None, name="n", artist_id="a1", artist="A", duration=200000):
    return (user, track, name, artist_id, artist, [artist_id] if artist_id else [], [artist] if artist else [],
            "alb", "alb1", ts(played), None, duration, ts(loaded or played))


def feature(track, duration=180000, fetched="2024-01-01 00:00:00", energy=0.5, valence=0.5):
    return (track, 0.5, energy, 5, -10.0, 1, 0.1, 0.1, 0.0, 0.1, valence, 120.0, 4, duration, ts(fetched))


@pytest.fixture()
def mk(spark):
    def plays(rows):
        return spark.createDataFrame(rows, PLAYS_DDL)

    def feats(rows):
        return spark.createDataFrame(rows, TRACK_AUDIO_DDL)

    return plays, feats


def test_latest_delivery_wins(mk):
    plays, _ = mk
    raw = plays([play(1, "t1", "2024-01-01 10:00:00", "2024-01-01 10:02:00", name="old"),
                 play(1, "t1", "2024-01-01 10:00:00", "2024-01-01 10:04:00", name="new")])
    out = staging.dedup_plays(raw).collect()
    assert [r.track_name for r in out] == ["new"]
    assert staging.dedup_plays(staging.dedup_plays(raw)).count() == 1


def test_session_gap_boundary(mk):
    plays, _ = mk
    raw = plays([play(1, "t1", "2024-01-01 00:00:00"), play(1, "t2", "2024-01-01 00:30:00"),
                 play(1, "t3", "2024-01-01 01:00:59"), play(1, "t4", "2024-01-01 01:31:59")])
    out = sessions.sessionize(raw).orderBy("played_at").collect()
    assert [r.gap_minutes for r in out] == [None, 30, 30, 31]
    assert [r.session_track_number for r in out] == [1, 2, 3, 1]
    assert out[0].session_end_ts == ts("2024-01-01 01:00:59")
    assert out[3].session_start_ts == out[3].session_end_ts == ts("2024-01-01 01:31:59")


def test_a_longer_play_log_is_split_over_more_tasks(spark, tmp_path):
    played = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id"))
    log = spark.range(300_000).select((F.col("id") % 50).alias("user_id"), F.concat(F.lit("t"), "id").alias("track_id"), played.alias("played_at"))
    log.write.parquet(f"{tmp_path}/log")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = sessions.sessionize(spark.read.parquet(f"{tmp_path}/log"))
        tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("plays"), F.collect_set("user_id").alias("listeners")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(t.plays for t in tasks) == 300_000 and max(t.plays for t in tasks) < 300_000
    assert sum(len(t.listeners) for t in tasks) == 50


def test_sessions_across_midnight_and_hot_listener_buckets(mk):
    plays, _ = mk
    rows = [play(1, f"t{i}", f"2024-01-0{1 + (i // 6)} {(20 + 2 * (i % 6)) % 24:02d}:{(i * 7) % 60:02d}:00") for i in range(18)]
    rows += [play(1, "x1", "2024-01-01 23:50:00"), play(1, "x2", "2024-01-02 00:10:00"),
             play(1, "x3", "2024-01-02 00:35:00"), play(2, "y1", "2024-01-02 00:10:00")]
    raw = plays(rows)
    cols = ["user_id", "track_id", "played_at", *sessions.SESSION_COLUMNS]
    base = sessions.sessionize(raw, hot_rows=None).select(*cols)
    # A tiny threshold sends listener 1 through the fine-bucket path.
    hot = sessions.sessionize(raw, hot_rows=3, bucket_rows=2).select(*cols)
    assert base.exceptAll(hot).count() == 0 and hot.exceptAll(base).count() == 0
    x = {r.track_id: r for r in base.filter(F.col("track_id").startswith("x")).collect()}
    assert x["x1"].session_id == x["x2"].session_id == x["x3"].session_id
    assert x["x3"].session_track_number >= 3


def test_sunday_calendar_columns(mk):
    plays, _ = mk
    out = staging.time_features(plays([play(1, "t1", "2024-01-07 12:00:00")])).first()
    assert out.day_of_week == 0 and out.is_weekend


def test_daily_minutes_use_feature_durations(mk):
    plays, feats = mk
    raw = plays([play(1, "t1", "2024-01-01 10:00:00"), play(1, "t1", "2024-01-01 11:00:00"),
                 play(1, "t2", "2024-01-01 12:00:00")])
    f = facts.listening_facts(raw, feats([feature("t1", 180000)]))
    d = marts.daily_summary(f).first()
    assert (d.minutes_listened, d.track_count, d.listen_count) == (6.0, 2, 3)


def test_rolling_windows(mk):
    plays, feats = mk
    raw = plays([play(1, "e2", "2024-01-01 10:00:00"), play(1, "e4", "2024-01-01 11:00:00"),
                 play(1, "e9", "2024-01-07 10:00:00"), play(1, "e5", "2024-01-08 10:00:00")])
    f = feats([feature("e2", energy=0.2), feature("e4", energy=0.4), feature("e9", energy=0.9), feature("e5", energy=0.5)])
    out = marts.rolling_artist_features(facts.listening_facts(raw, f)).orderBy("listening_date").collect()
    assert [round(r.avg_energy_7d, 6) for r in out] == [0.3, 0.6, 0.7]
    assert [r.track_count_7d for r in out] == [2, 3, 2]


def test_thirty_day_window_cutoff(mk):
    plays, feats = mk
    raw = plays([play(1, "e2", "2024-01-01 10:00:00"), play(1, "e4", "2024-01-30 10:00:00"),
                 play(1, "e9", "2024-01-31 10:00:00")])
    f = feats([feature("e2", energy=0.2), feature("e4", energy=0.4), feature("e9", energy=0.9)])
    out = marts.rolling_artist_features(facts.listening_facts(raw, f)).orderBy("listening_date").collect()
    assert [r.track_count_30d for r in out] == [1, 2, 2]


def test_concentration_example(mk):
    plays, feats = mk
    counts = [3, 2, 1, 1, 1, 1, 1]
    rows = []
    for a, n in enumerate(counts):
        for i in range(n):
            rows.append(play(1, f"t{a}{i}", f"2024-01-01 {a + 1:02d}:{i * 5:02d}:00", artist=f"art{a}", artist_id=f"id{a}"))
    out = marts.artist_concentration(facts.listening_facts(plays(rows), feats([feature("zz")]))).first()
    assert out.top_artist_share == pytest.approx(0.3)
    assert out.top5_artist_concentration == pytest.approx(0.8)
    assert out.hhi == 1800.0


def test_genre_share_counts_play_genre_pairs(spark, mk):
    plays, feats = mk
    raw = plays([play(1, "t1", "2024-01-01 10:00:00", artist_id="A", artist="A"),
                 play(1, "t2", "2024-01-01 11:00:00", artist_id="A", artist="A"),
                 play(1, "t3", "2024-01-01 12:00:00", artist_id="B", artist="B")])
    cat = spark.createDataFrame([("A", "A", ["rock", "indie"], 1, 1, ts("2024-01-01 00:00:00")),
                                 ("B", "B", None, 1, 1, ts("2024-01-01 00:00:00"))],
                                "artist_id string, artist_name string, genres array<string>, popularity bigint, "
                                "followers_total bigint, fetched_at timestamp")
    f = facts.listening_facts(raw, feats([feature("t1")]))
    dim = facts.artist_dim(staging.dedup_plays(raw), "2024-02-01 00:00:00", cat)
    got = {r.genre: r.share_of_day for r in marts.genre_trends(f, dim).collect()}
    assert got == {"rock": 0.4, "indie": 0.4, "B": 0.2}


def test_moods_and_transitions(spark):
    df = spark.createDataFrame([(0.8, 0.8), (0.8, 0.2), (0.2, 0.8), (0.2, 0.2), (None, float("nan"))], "v double, e double")
    assert [r.m for r in df.select(classify_mood("v", "e").alias("m")).collect()] == [
        "Euphoric", "Chill", "Intense", "Melancholic", "Euphoric"]
    moods = spark.createDataFrame(
        [(1, "a", ts("2024-01-01 00:00:00"), "Euphoric"), (1, "b", ts("2024-01-01 01:00:00"), "Melancholic"),
         (1, "c", ts("2024-01-01 02:00:00"), "Chill")], "user_id bigint, track_id string, played_at timestamp, mood string")
    m = {(r.from_mood, r.to_mood): r for r in mood.mood_transition_matrix(moods).collect()}
    assert len(m) == 16
    assert m[("Euphoric", "Melancholic")].probability == 1.0
    assert m[("Melancholic", "Chill")].probability == 1.0
    assert all(m[("Chill", t)].probability == 0.25 for t in ("Euphoric", "Chill", "Intense", "Melancholic"))
    assert m[("Euphoric", "Melancholic")].total_transitions == 2


def test_transitions_cross_day_buckets(spark):
    rows = [(1, f"t{i}", ts(f"2024-01-{1 + i // 3:02d} {8 * (i % 3):02d}:00:00"), "Euphoric" if i % 2 else "Chill")
            for i in range(9)]
    moods = spark.createDataFrame(rows, "user_id bigint, track_id string, played_at timestamp, mood string")
    total = mood.mood_transition_matrix(moods).select("total_transitions").first()[0]
    assert total == 8
    hot = mood.with_previous(moods, ["user_id"], "mood", hot_rows=2, bucket_rows=1)
    base = mood.with_previous(moods, ["user_id"], "mood", hot_rows=None)
    assert hot.exceptAll(base).count() == 0


def test_leaderboards_and_recent_plays(mk):
    plays, feats = mk
    raw = plays([play(1, "t1", "2024-01-01 10:00:00", artist="B"), play(1, "t2", "2024-01-01 11:00:00", artist="B"),
                 play(1, "t3", "2024-01-01 12:00:00", artist="A", name=None, duration=None),
                 play(1, "t4", "2024-01-01 13:00:00", artist="", name="")])
    f = facts.listening_facts(raw, feats([feature("t1")]))
    top = insights.top_artists(f).orderBy("rank").collect()
    assert [(r.artist_name, r.listen_count) for r in top] == [("B", 2), ("A", 1)]
    k = insights.leaderboard_kpis(insights.top_artists(f)).first()
    assert (k.leader, k.leader_listens, k.top_total, k.leader_pct) == ("B", 2, 3, 66.7)
    recent = insights.recent_plays(f, limit=2).orderBy("rank").collect()
    assert [r.track_id for r in recent] == ["t4", "t3"]
    assert recent[1].track_name == "Unknown Track" and recent[1].duration_ms == 180000
    assert recent[0].played_at_text == "2024-01-01 13:00:00"


def test_heatmap_grid_is_dense(mk):
    plays, feats = mk
    f = facts.listening_facts(plays([play(1, "t1", "2024-01-07 05:00:00")]), feats([feature("t1", 60000)]))
    grid = insights.heatmap_grid(insights.listening_heatmap(f)).orderBy("day_of_week").collect()
    assert len(grid) == 7 and grid[0].h05 == 1.0 and grid[1].h05 == 0.0
    pq = insights.peak_quiet_hours(insights.listening_heatmap(f)).first()
    assert pq.peak_hour == pq.quiet_hour == 5


def test_salted_lookup_join_equals_plain_join(spark):
    from earshot.functions.joins import lookup_join

    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(200)] + [(999, None)],
                                "id bigint, key string")
    dim = spark.createDataFrame([("hot", 1.0), ("k0", 2.0), ("k3", 3.0)], "key string, v double")
    plain = big.join(dim, "key", "left")
    for how in ("left", "inner"):
        salted = lookup_join(big, dim, "key", how, hot_rows=10, salts=8)
        expect = big.join(dim, "key", how)
        assert salted.exceptAll(expect).count() == 0 and expect.exceptAll(salted).count() == 0
    assert plain.count() == 201


def test_replay_window_edges(mk):
    from earshot.ml.features import replay_features

    plays, feats = mk
    raw = plays([play(1, "t1", "2024-01-01 10:00:00"), play(1, "t1", "2024-01-31 10:00:00"),
                 play(1, "t1", "2024-02-07 10:00:00"), play(1, "t2", "2024-02-07 10:00:00.000001"),
                 play(1, "t1", "2024-03-20 10:00:00")])
    f = facts.listening_facts(raw, feats([feature("t1"), feature("t2")]))
    rows = {(r.track_id, r.played_at): r for r in replay_features(f).collect()}
    jan31 = rows[("t1", ts("2024-01-31 10:00:00"))]
    feb7 = rows[("t1", ts("2024-02-07 10:00:00"))]
    # A play exactly 30 days earlier counts; the window is [t - 30 days, t).
    assert jan31.track_play_count_30d == 1 and jan31.target_replayed
    assert feb7.track_play_count_30d == 1 and not feb7.target_replayed
    assert rows[("t2", ts("2024-02-07 10:00:00.000001"))].artist_play_count_30d == 2
    assert rows[("t1", ts("2024-03-20 10:00:00"))].track_play_count_30d == 0


@pytest.mark.parametrize("hot_rows", [2, 4_000_000])
def test_one_listener_without_a_key_has_the_same_sessions(mk, hot_rows):
    plays, _ = mk
    times = ["2024-01-01 23:50:00", "2024-01-02 00:05:00", "2024-01-02 00:36:00", "2024-01-02 00:40:00", "2024-01-03 09:00:00"]
    raw = plays([play(1, f"t{i}", t) for i, t in enumerate(times)])
    columns = ["track_id", "session_start_ts", "session_end_ts", "session_track_number", "gap_minutes"]

    def result(by):
        return sorted(map(tuple, sessions.sessionize(raw, by=by, hot_rows=hot_rows, bucket_rows=1).select(*columns).collect()))

    assert result(()) == result(("user_id",))
    assert len(result(())) == len(times)


def test_cursor_without_a_key_neither_repeats_nor_loses_plays(spark, mk):
    plays, _ = mk
    raw = plays([play(1, "t1", "2024-01-01 10:00:00"), play(1, "t2", "2024-01-01 11:00:00")])
    cursors = spark.createDataFrame([(1, 1704104000000), (1, 1704105000000)], "user_id long, after_ms long")
    assert [r["track_id"] for r in staging.plays_after(raw, cursors, by=()).collect()] == ["t2"]
    assert staging.plays_after(raw, cursors.limit(0), by=()).count() == 2


def test_session_shape_bands_and_times_of_day(spark):
    rows = [(1, ts("2024-01-01 05:59:00"), 14.9), (1, ts("2024-01-01 06:00:00"), 15.0), (1, ts("2024-01-01 07:00:00"), 59.0),
            (2, ts("2024-01-01 18:00:00"), 60.0), (2, ts("2024-01-01 17:59:59"), 0.0)]
    found = {(r.user_id, r.length_band, r.time_of_day): (r.sessions, round(r.share, 6)) for r in marts.session_shape(
        spark.createDataFrame(rows, "user_id long, session_start_ts timestamp, span_minutes double")).collect()}
    assert found == {(1, "short", "night"): (1, 0.333333), (1, "medium", "morning"): (2, 0.666667),
                     (2, "long", "evening"): (1, 0.5), (2, "short", "afternoon"): (1, 0.5)}


def test_artists_are_discovered_once(mk):
    plays, _ = mk
    heard = [("A", "2024-01-01"), ("A", "2024-01-02"), ("B", "2024-01-07"), ("A", "2024-01-08"), ("C", "2024-01-09"),
             ("C", "2024-01-10"), ("D", "2024-01-14"), ("", "2024-01-15")]
    raw = plays([play(1, f"t{i}", f"{day} 12:00:00", artist_id=artist) for i, (artist, day) in enumerate(heard)])
    weeks = marts.artist_discovery_weekly(raw).orderBy("week_start").collect()
    assert [(str(w.week_start), w.plays, w.new_artist_ids, w.new_artist_plays, w.new_artist_share) for w in weeks] == [
        ("2024-01-01", 3, ["A", "B"], 3, 1.0), ("2024-01-08", 4, ["C", "D"], 3, 0.75), ("2024-01-15", 1, [], 0, 0.0)]


def test_raw_audio_profile_pairs_each_play_with_each_fetch(mk):
    plays, feats = mk
    raw = plays([play(1, "t1", "2024-01-01 10:00:00"), play(1, "t2", "2024-01-01 11:00:00")])
    found = insights.audio_profile_raw(raw, feats([feature("t1", energy=0.2), feature("t1", energy=0.4)])).first()
    assert found.energy == pytest.approx((0.2 + 0.4 + 0.7) / 3)


def test_leaderboard_csv_keeps_every_character(spark, tmp_path):
    """The names are made up to be hard to store as CSV."""
    rows = [(1, 1, "two\nlines", 3, 1.5), (1, 2, ' "quoted", with comma ', 2, None), (1, 3, "back\\slash\\", 1, 0.0)]
    schema = "user_id bigint, Rank bigint, Artist string, Plays bigint, Minutes double"
    insights.write_leaderboard_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert sorted(map(tuple, insights.read_leaderboard_csv(spark, str(tmp_path / "csv"), schema).collect())) == rows


def listening_year(plays, repeats=2):
    """Plays of two listeners, made up so that tracks, artists and times repeat and every play was delivered more than once."""
    rows = [play(1 + i % 3 // 2, f"t{i * i % 5}", str(dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i, minutes=i * i % 50)),
                 str(dt.datetime(2025, 1, 1) + dt.timedelta(days=copy)), artist_id=None if i % 7 == 0 else f"a{i % 4}", name=f"delivery {copy}")
            for i in range(150) for copy in range(repeats)]
    return plays(rows)


def test_listeners_counted_whole_or_by_buckets_have_the_same_replay_features(mk):
    from earshot.ml.features import replay_features

    plays, feats = mk
    stored = facts.listening_facts(listening_year(plays), feats([feature("t1"), feature("t4")])).checkpoint()
    whole, mixed, split = (replay_features(stored, hot_rows=n) for n in (1000, 60, 0))
    rows = sorted(map(str, whole.collect()))
    assert len(rows) == 150 and rows == sorted(map(str, mixed.collect())) == sorted(map(str, split.collect()))
    assert whole.filter("track_play_count_30d > 3 and artist_play_count_30d > 3 and target_replayed").count() > 0


@pytest.mark.parametrize("hot_rows", [None, 60, 4_000_000])
def test_a_raw_log_has_the_sessions_of_its_latest_copies(mk, hot_rows):
    plays, _ = mk
    raw = listening_year(plays)
    found = sessions.sessionize(raw, hot_rows=hot_rows, bucket_rows=5, copies=True)
    assert {r.track_name for r in found.select("track_name").distinct().collect()} == {"delivery 1"}
    expected = sessions.sessionize(staging.dedup_plays(raw))
    assert found.count() == 150 and found.exceptAll(expected).count() == 0


@pytest.mark.parametrize("most", [0, 100])
def test_facts_arranged_by_date_are_the_same_facts(mk, monkeypatch, most):
    monkeypatch.setattr(facts, "BROADCAST_FEATURE_ROWS", most)
    plays, feats = mk
    raw, features = listening_year(plays), feats([feature("t1"), feature("t4")])
    plain, arranged = facts.listening_facts(raw, features), facts.listening_facts(raw, features, by_date=True)
    assert arranged.columns == [*plain.columns, "play_date"]
    assert arranged.filter("play_date <> to_date(played_at)").count() == 0
    assert arranged.count() == 150 and arranged.drop("play_date").exceptAll(plain).count() == 0
