"""The audio-feature log: strict types, versions, and gaps of the polled play log. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from earshot.operators import staging
from earshot.plans import ingest
from earshot.sources import history
from earshot.sources.schemas import TRACK_AUDIO_DDL, schema_of

FEATURES = staging.FEATURE_ROW_COLUMNS
TEXT = ", ".join(f"{c} string" for c in FEATURES)


def landed(spark, **values):
    row = {"track_id": "t1", "fetched_at": "2025-03-03T10:00:00.123456Z", **values}
    return spark.createDataFrame([tuple(row.get(c) for c in FEATURES)], TEXT)


def test_text_gets_its_types(spark):
    rows = landed(spark, danceability="0.1", loudness="-6.0E-1", valence="NaN", key="-1", duration_ms="9007199254740993")
    typed = staging.stage_track_features(rows)
    assert [(f.name, f.dataType) for f in typed.schema] == [(f.name, f.dataType) for f in schema_of(TRACK_AUDIO_DDL)]
    assert typed.columns == list(FEATURES)
    r = typed.first()
    assert (r["danceability"], r["loudness"], r["key"], r["duration_ms"], r["mode"]) == (0.1, -0.6, -1, 9007199254740993, None)
    assert r["valence"] != r["valence"]
    assert typed.select(F.unix_micros("fetched_at")).first()[0] == 1740996000123456
    again = staging.stage_track_features(typed)
    assert repr(again.first()) == repr(r)


@pytest.mark.parametrize("column, text", [
    ("danceability", "high"), ("danceability", ""), ("danceability", "0.5f"), ("key", "1.0"), ("key", "99999999999999999999"), ("mode", "one"),
    ("fetched_at", "yesterday"), ("fetched_at", "2025"), ("fetched_at", "2025-13-01T00:00:00Z"),
])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unfit_text_stops_the_job(spark, column, text, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match=f"{column} is not a"):
            staging.stage_track_features(landed(spark, **{column: text})).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_versions_follow_changes(spark):
    def fetch(track, day, energy, tempo=None):
        return tuple({"track_id": track, "energy": energy, "tempo": tempo, "fetched_at": dt.datetime(2025, 3, day)}.get(c) for c in FEATURES)

    x, y, nan = 0.25, 0.5, float("nan")
    rows = [fetch("a", 1, x), fetch("a", 2, x), fetch("a", 3, y), fetch("a", 4, x), fetch("a", 4, x), fetch("b", 1, nan), fetch("b", 2, nan),
            fetch("c", 5, None, 1.0), fetch("c", 5, 0.75, None), fetch("c", 6, 0.75)]
    found = staging.track_versions(spark.createDataFrame(rows, TRACK_AUDIO_DDL)).orderBy("track_id", "version").collect()
    day = [None, *(dt.datetime(2025, 3, k) for k in range(1, 8))]
    assert [(r["track_id"], r["version"], r["scd_valid_from"], r["scd_valid_to"], r["is_current"]) for r in found] == [
        ("a", 1, day[1], day[3], False), ("a", 2, day[3], day[4], False), ("a", 3, day[4], None, True), ("b", 1, day[1], None, True),
        ("c", 1, day[5], None, True)]
    assert [r["energy"] for r in found[:3]] == [x, y, x]


def test_polling_gaps_count_seconds(spark):
    def plays(*rows):
        return spark.createDataFrame([(1, t, dt.datetime(2025, 3, d, 10, m, s, us)) for t, d, m, s, us in rows], "user_id long, track_id string, played_at timestamp")

    exported = plays(("t", 3, 0, 5, 0), ("t", 3, 0, 5, 0), ("t", 3, 4, 0, 0), ("", 3, 4, 0, 0), (None, 4, 0, 0, 0))
    polled = plays(("t", 3, 0, 5, 700_000), ("t", 3, 4, 1, 0), ("u", 3, 4, 0, 0), ("t", 5, 0, 0, 0))
    found = history.polling_gaps(exported, polled).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2025, 3, 3), 2, 1, 1, 0.5)]
    assert [tuple(r)[2:] for r in history.polling_gaps(exported, polled.unionAll(exported)).collect()] == [(2, 2, 0, 0.0)]


def test_numbers_beyond_64_bits_cost_one_value(spark):
    content = """[{"ts": "2025-03-03T10:00:00Z", "ms_played": 1e30, "trackName": "A"}, {"ts": "2025-03-03T10:00:00Z", "ms_played": 123456789012345678901},
        {"ts": "2025-03-03T10:00:00Z", "ms_played": 1234.9}]"""
    files = spark.createDataFrame([(1, "f", content)], "user_id long, file_name string, content string")
    rows = history.normalize_history_export(files, "2025-07-01 00:00:00").collect()
    assert sorted(r["duration_ms"] for r in rows) == [0, 0, 1234]
    named = content.replace('"trackName": "A"', '"master_metadata_track_name": "A", "master_metadata_album_artist_name": "B"')
    assert history.parse_extended_history(files.withColumn("content", F.lit(named))).count() == 0


def test_appends_return_their_row_count(spark, tmp_path):
    plays = spark.range(7).select("id", F.lit("2025-03-03 10:00:00").cast("timestamp").alias("played_at"))
    assert ingest.append_plays(plays, str(tmp_path / "plays")) == 7
    assert ingest.append_plays(plays.limit(0), str(tmp_path / "plays")) == 0
    assert spark.read.parquet(str(tmp_path / "plays")).count() == 7
    assert ingest.append_track_features(plays, str(tmp_path / "features"), "2025-07-01") == 7
