"""Payload and export parsing on small landed texts written here.

All payloads below are made up for the tests; some are deliberately broken.
"""

import datetime as dt
import json

from earshot.sources import history, payloads
from earshot.sources.schemas import CATALOG_PAYLOADS_DDL, HISTORY_FILES_DDL, PLAYBACK_SNAPSHOTS_DDL, RECENT_PAYLOADS_DDL

T0 = dt.datetime(2024, 1, 1)


def recent(spark, *texts):
    return spark.createDataFrame([(1, T0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)], RECENT_PAYLOADS_DDL)


def catalog(spark, kind, *texts):
    return spark.createDataFrame([(kind, T0, t) for t in texts], CATALOG_PAYLOADS_DDL)


def test_recent_items(spark):
    full = {"id": "river", "name": "River Song", "duration_ms": 183500, "artists": [{"id": "ana", "name": "Ana"}, {"id": "bo", "name": "Bo"}],
            "album": {"id": "delta", "name": "Delta"}}
    items = [{"played_at": "2024-03-05T08:15:30.250Z", "track": full, "context": {"uri": "spotify:album:delta"}},
             {"played_at": "2024-03-05T08:20:00Z", "track": {"name": "Untagged"}, "context": None},
             {"played_at": "2024-03-05T08:25:00Z", "track": full | {"id": None}},
             {"played_at": "", "track": full},
             {"played_at": "2024", "track": full},
             {"played_at": "2024-03-05T08:30:00Z", "episode": {"title": "Evening news"}}]
    landed = recent(spark, json.dumps({"items": items}), json.dumps({"items": items})[:60], json.dumps({"items": []}), json.dumps(["items"]))
    first, second = payloads.recent_play_rows(landed, "2024-04-01 00:00:00").orderBy("played_at").collect()
    assert (first.track_id, first.artist_id, first.artist_names, first.context) == ("river", "ana", ["Ana", "Bo"], "spotify:album:delta")
    assert first.played_at == dt.datetime(2024, 3, 5, 8, 15, 30, 250000)
    assert (second.track_id, second.artist_id, second.artist_ids, second.album_name, second.duration_ms) == ("", "", [], "", 0)


def test_audio_features_alone_in_batches_and_with_errors(spark):
    several = {"audio_features": [{"id": "river", "energy": 0.31, "key": 7}, None, {"id": "stone", "loudness": -7.5}]}
    landed = catalog(spark, "audio_features", json.dumps(several), json.dumps({"id": "cloud", "tempo": 96.0}),
                     json.dumps({"error": {"status": 429, "message": "slow down"}}), json.dumps(several)[:-9])
    rows = {r.track_id: r for r in payloads.flatten_audio_features(landed).collect()}
    assert set(rows) == {"river", "stone", "cloud"}
    assert (rows["river"].energy, rows["river"].key, rows["river"].loudness, rows["river"].time_signature) == (0.31, 7, -60.0, 4)
    assert (rows["stone"].key, rows["stone"].loudness, rows["cloud"].tempo) == (-1, -7.5, 96.0)


def test_tracks_and_artists_defaults(spark):
    t = payloads.flatten_tracks(catalog(spark, "track", json.dumps({"id": "t1", "artists": [{"id": "a"}]}))).first()
    assert (t.album_name, t.popularity, t.artists[0].name) == ("", 0, "")
    a = payloads.flatten_artists(catalog(spark, "artist", json.dumps({"id": "a1", "name": "A"}))).first()
    assert (a.followers_total, a.genres, a.popularity) == (0, [], 0)


def test_now_playing_latest_snapshot_only(spark):
    item = {"is_playing": True, "progress_ms": 500, "item": {"id": "t1", "name": "S", "duration_ms": 1000,
            "artists": [{"name": "A"}, {"name": "B"}], "album": {"name": "Al", "images": [{"url": "u1"}, {"url": "u2"}]}}}
    snaps = spark.createDataFrame([(1, T0, json.dumps(item)), (1, T0 + dt.timedelta(hours=1), ""),
                                   (2, T0, json.dumps(item))], PLAYBACK_SNAPSHOTS_DDL)
    rows = payloads.now_playing(snaps).collect()
    assert [r.user_id for r in rows] == [2]
    assert (rows[0].artist_names, rows[0].image_url, rows[0].progress) == ("A, B", "u1", 0.5)


def files(spark, *contents):
    return spark.createDataFrame([(1, f"f{i}.json", c, T0) for i, c in enumerate(contents)], HISTORY_FILES_DDL)


def test_bulk_history_shapes_and_fallbacks(spark):
    account = json.dumps({"items": [{"played_at": "2024-01-01T00:00:00Z", "trackName": "", "artistName": "Art",
                                     "msPlayed": "1200", "spotify_track_uri": "spotify:track:abc"}]})
    table = json.dumps([{"track_id": "t9", "track_name": "T", "artist_ids": "scalar", "ms_played": -5.7}, None, 3])
    rows = {r.track_id: r for r in history.normalize_history_export(
        files(spark, account, table, "plain words", account[:25]), "2024-02-01 00:00:00").collect()}
    assert set(rows) == {"abc", "t9"}
    assert (rows["abc"].track_name, rows["abc"].artist_name, rows["abc"].duration_ms) == ("Unknown Track", "Art", 1200)
    assert (rows["t9"].artist_ids, rows["t9"].duration_ms, rows["t9"].played_at) == ([], -5, dt.datetime(2024, 2, 1))


def test_extended_history_skips_bad_elements_alone(spark):
    good = {"ts": "2024-01-01T00:00:00Z", "ms_played": 1000, "master_metadata_track_name": "S",
            "master_metadata_album_artist_name": "A", "spotify_track_uri": "spotify:track:t1", "reason_start": "clickrow"}
    bad = [dict(good, ms_played=-1), dict(good, ms_played=1.5), dict(good, master_metadata_track_name=""),
           dict(good, ts=None), None]
    parsed = history.parse_extended_history(files(spark, json.dumps([good, dict(good, ms_played="20")] + bad), json.dumps(good)))
    staged = history.stage_extended_history(parsed, "2024-02-01 00:00:00").collect()
    assert sorted(r.duration_ms for r in staged) == [20, 1000]
    assert {r.track_id for r in staged} == {"t1"} and staged[0].context == "clickrow"


def test_oversized_numbers_and_odd_times_cost_one_element(spark):
    """The content is made up for the test."""
    good = {"ts": "2024-01-01T10:00:00Z", "ms_played": "1000", "master_metadata_track_name": "t", "master_metadata_album_artist_name": "a"}
    content = json.dumps([good, good | {"ms_played": "99999999999999999999"}, good | {"ts": "2024"}, good | {"ts": "10:30"}])
    files = spark.createDataFrame([(1, "f", content)], "user_id long, file_name string, content string")
    assert [r["ms_played"] for r in history.parse_extended_history(files).collect()] == [1000]
    assert history.normalize_history_export(files, "2024-02-01 00:00:00").count() >= 1
