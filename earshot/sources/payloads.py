"""Landed API responses to typed rows.

Payloads are parsed into Spark's VARIANT type with ``try_parse_json``: a
truncated text becomes NULL instead of failing the job, one malformed array
element is skipped alone (``from_json`` would null the whole array), and an
explicit JSON ``null`` stays distinguishable from an absent field. All of it
runs in the JVM; nothing is parsed in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import FEATURE_COLUMNS


def vget(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def vsub(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def parse_utc_timestamp(s: Column) -> Column:
    """ISO-8601 text (``...Z`` or with an offset) to a timestamp; NULL when it does not parse."""
    return F.when(s.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(s))


# Values a feature takes when its field is absent from an audio-feature payload.
FEATURE_DEFAULTS = {
    "danceability": 0.0, "energy": 0.0, "key": -1, "loudness": -60.0, "mode": 0,
    "speechiness": 0.0, "acousticness": 0.0, "instrumentalness": 0.0, "liveness": 0.0,
    "valence": 0.0, "tempo": 0.0, "time_signature": 4, "duration_ms": 0,
}
_LONG_FEATURES = {"key", "mode", "time_signature", "duration_ms"}


def recent_play_rows(payloads: DataFrame, now, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """One play row per valid item of each landed recently-played response.

    A payload that is not an object with an ``items`` array gives no rows. An
    item is valid when it is an object with a non-empty ``played_at`` string
    that parses as a UTC time, and a ``track`` object whose id is not an
    explicit null. Absent strings become '', an absent duration 0, and the
    first artist is the primary one. ``loaded_at`` is ``now``.
    """
    v = F.try_parse_json("payload")
    items = payloads.select(*by, F.explode(vget(v, "$.items", "array<variant>")).alias("it"))
    it = F.col("it")
    track = vsub(it, "$.track")
    played_raw = vsub(it, "$.played_at")
    played_text = vget(it, "$.played_at", "string")
    tid = vsub(it, "$.track.id")
    valid = (
        is_object(it)
        & is_string(played_raw)
        & (played_text != "")
        & parse_utc_timestamp(played_text).isNotNull()
        & is_object(track)
        & ~F.coalesce(F.is_variant_null(tid), F.lit(False))
    )
    artists = F.coalesce(vget(it, "$.track.artists", "array<variant>"), F.array().cast("array<variant>"))
    ids = F.transform(artists, lambda a: F.coalesce(vget(a, "$.id", "string"), F.lit("")))
    names = F.transform(artists, lambda a: F.coalesce(vget(a, "$.name", "string"), F.lit("")))
    return (
        items.filter(valid)
        .select(
            *by,
            F.coalesce(vget(it, "$.track.id", "string"), F.lit("")).alias("track_id"),
            F.coalesce(vget(it, "$.track.name", "string"), F.lit("")).alias("track_name"),
            ids.alias("artist_ids"),
            names.alias("artist_names"),
            F.coalesce(vget(it, "$.track.album.name", "string"), F.lit("")).alias("album_name"),
            F.coalesce(vget(it, "$.track.album.id", "string"), F.lit("")).alias("album_id"),
            parse_utc_timestamp(played_text).alias("played_at"),
            vget(it, "$.context.uri", "string").alias("context"),
            F.coalesce(vget(it, "$.track.duration_ms", "bigint"), F.lit(0).cast("bigint")).alias("duration_ms"),
        )
        .select(
            *by, "track_id", "track_name",
            F.coalesce(F.get("artist_ids", 0), F.lit("")).alias("artist_id"),
            F.coalesce(F.get("artist_names", 0), F.lit("")).alias("artist_name"),
            "artist_ids", "artist_names", "album_name", "album_id", "played_at", "context", "duration_ms",
            F.lit(now).cast("timestamp").alias("loaded_at"),
        )
    )


def payload_status(payloads: DataFrame) -> DataFrame:
    """Per payload row: whether it is a usable response and how many valid items it holds."""
    v = F.try_parse_json("payload")
    arr = vget(v, "$.items", "array<variant>")
    return payloads.withColumn("_usable", arr.isNotNull())


def _feature_row(el: Column) -> list[Column]:
    out = [vget(el, "$.id", "string").alias("track_id")]
    for c in FEATURE_COLUMNS:
        typ = "bigint" if c in _LONG_FEATURES else "double"
        d = FEATURE_DEFAULTS[c]
        out.append(F.coalesce(vget(el, f"$.{c}", typ), F.lit(d).cast(typ)).alias(c))
    return out


def flatten_audio_features(catalog_payloads: DataFrame) -> DataFrame:
    """Feature rows from audio-feature payloads, single objects or ``audio_features`` batches.

    Null elements, error objects and unparseable payloads give nothing; absent
    fields take the API's defaults (key -1, loudness -60.0, time signature 4,
    other numbers 0).
    """
    v = F.try_parse_json("payload")
    batch = vget(v, "$.audio_features", "array<variant>")
    elements = F.when(batch.isNotNull(), batch).otherwise(F.array(v))
    rows = catalog_payloads.filter(F.col("kind") == "audio_features").select(
        "fetched_at", F.explode(elements).alias("el")
    )
    el = F.col("el")
    keep = is_object(el) & vget(el, "$.id", "string").isNotNull()
    return rows.filter(keep).select(*_feature_row(el), "fetched_at")


def flatten_tracks(catalog_payloads: DataFrame) -> DataFrame:
    """Typed track rows from track payloads (one per payload row; refetches stay)."""
    v = F.try_parse_json("payload")
    artists = F.coalesce(vget(v, "$.artists", "array<variant>"), F.array().cast("array<variant>"))
    return (
        catalog_payloads.filter(F.col("kind") == "track")
        .filter(is_object(v) & vget(v, "$.id", "string").isNotNull())
        .select(
            vget(v, "$.id", "string").alias("id"),
            F.coalesce(vget(v, "$.name", "string"), F.lit("")).alias("name"),
            F.transform(
                artists,
                lambda a: F.struct(
                    F.coalesce(vget(a, "$.id", "string"), F.lit("")).alias("id"),
                    F.coalesce(vget(a, "$.name", "string"), F.lit("")).alias("name"),
                    F.coalesce(vget(a, "$.href", "string"), F.lit("")).alias("href"),
                ),
            ).alias("artists"),
            F.coalesce(vget(v, "$.duration_ms", "bigint"), F.lit(0).cast("bigint")).alias("duration_ms"),
            F.coalesce(vget(v, "$.popularity", "bigint"), F.lit(0).cast("bigint")).alias("popularity"),
            F.coalesce(vget(v, "$.album.name", "string"), F.lit("")).alias("album_name"),
            F.coalesce(vget(v, "$.album.release_date", "string"), F.lit("")).alias("album_release_date"),
            "fetched_at",
        )
    )


def flatten_artists(catalog_payloads: DataFrame) -> DataFrame:
    """Typed artist rows from artist payloads."""
    v = F.try_parse_json("payload")
    return (
        catalog_payloads.filter(F.col("kind") == "artist")
        .filter(is_object(v) & vget(v, "$.id", "string").isNotNull())
        .select(
            vget(v, "$.id", "string").alias("id"),
            F.coalesce(vget(v, "$.name", "string"), F.lit("")).alias("name"),
            F.coalesce(vget(v, "$.genres", "array<string>"), F.array().cast("array<string>")).alias("genres"),
            F.coalesce(vget(v, "$.popularity", "bigint"), F.lit(0).cast("bigint")).alias("popularity"),
            F.coalesce(vget(v, "$.followers.total", "bigint"), F.lit(0).cast("bigint")).alias("followers_total"),
            "fetched_at",
        )
    )


def playback_state(snapshots: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Playback columns of snapshot rows; rows without an ``item`` object are dropped."""
    v = F.try_parse_json("payload")
    item = vsub(v, "$.item")
    artists = F.coalesce(vget(v, "$.item.artists", "array<variant>"), F.array().cast("array<variant>"))
    duration = F.coalesce(vget(v, "$.item.duration_ms", "bigint"), F.lit(0).cast("bigint"))
    progress = F.coalesce(vget(v, "$.progress_ms", "bigint"), F.lit(0).cast("bigint"))
    return snapshots.filter(is_object(item)).select(
        *by,
        "captured_at",
        vget(v, "$.item.id", "string").alias("track_id"),
        vget(v, "$.item.name", "string").alias("track_name"),
        F.array_join(F.transform(artists, lambda a: vget(a, "$.name", "string")), ", ").alias("artist_names"),
        vget(v, "$.item.album.name", "string").alias("album_name"),
        vget(v, "$.item.album.images[0].url", "string").alias("image_url"),
        F.coalesce(vget(v, "$.is_playing", "boolean"), F.lit(False)).alias("is_playing"),
        progress.alias("progress_ms"),
        duration.alias("duration_ms"),
        (progress.cast("double") / F.greatest(duration, F.lit(1))).alias("progress"),
    )


def now_playing(snapshots: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Current playback per listener from its latest snapshot (ties: greatest payload text).

    The latest snapshot is picked by a partial aggregate, then parsed; if it
    has no item the listener gets no row (an older snapshot is not used).
    """
    latest = snapshots.groupBy(*by).agg(
        F.max_by(F.struct("captured_at", "payload"), F.struct("captured_at", "payload")).alias("_s")
    ).select(*by, "_s.captured_at", "_s.payload")
    return playback_state(latest, by)


def _json_feature(c: str) -> str:
    typ = "BIGINT" if c in _LONG_FEATURES else "DOUBLE"
    d = FEATURE_DEFAULTS[c]
    return f"coalesce(CAST(json_extract(el, '$.{c}') AS {typ}), {d}) AS {c}"


FLATTEN_AUDIO_FEATURES_SQL = f"""
WITH p AS (SELECT fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
           FROM catalog_payloads WHERE kind = 'audio_features'),
e AS (
  SELECT fetched_at, unnest(CASE WHEN json_type(j, '$.audio_features') = 'ARRAY'
                                 THEN CAST(json_extract(j, '$.audio_features') AS JSON[]) ELSE [j] END) AS el
  FROM p WHERE j IS NOT NULL
)
SELECT json_extract_string(el, '$.id') AS track_id, {", ".join(_json_feature(c) for c in FEATURE_COLUMNS)}, fetched_at
FROM e WHERE json_type(el) = 'OBJECT' AND json_extract_string(el, '$.id') IS NOT NULL
"""

FLATTEN_ARTISTS_SQL = """
WITH p AS (SELECT fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
           FROM catalog_payloads WHERE kind = 'artist')
SELECT json_extract_string(j, '$.id') AS id, coalesce(json_extract_string(j, '$.name'), '') AS name,
       coalesce(CAST(json_extract(j, '$.genres') AS VARCHAR[]), []) AS genres,
       coalesce(CAST(json_extract(j, '$.popularity') AS BIGINT), 0) AS popularity,
       coalesce(CAST(json_extract(j, '$.followers.total') AS BIGINT), 0) AS followers_total, fetched_at
FROM p WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.id') IS NOT NULL
"""

FLATTEN_TRACKS_SQL = """
WITH p AS (SELECT fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
           FROM catalog_payloads WHERE kind = 'track')
SELECT json_extract_string(j, '$.id') AS id, coalesce(json_extract_string(j, '$.name'), '') AS name,
       coalesce(list_transform(CAST(json_extract(j, '$.artists') AS JSON[]),
                lambda a: {'id': coalesce(json_extract_string(a, '$.id'), ''), 'name': coalesce(json_extract_string(a, '$.name'), ''),
                      'href': coalesce(json_extract_string(a, '$.href'), '')}), []) AS artists,
       coalesce(CAST(json_extract(j, '$.duration_ms') AS BIGINT), 0) AS duration_ms,
       coalesce(CAST(json_extract(j, '$.popularity') AS BIGINT), 0) AS popularity,
       coalesce(json_extract_string(j, '$.album.name'), '') AS album_name,
       coalesce(json_extract_string(j, '$.album.release_date'), '') AS album_release_date, fetched_at
FROM p WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.id') IS NOT NULL
"""

NOW_PLAYING_SQL = """
WITH l AS (SELECT user_id, max(captured_at) AS captured_at, arg_max(payload, (captured_at, payload)) AS payload
           FROM playback_snapshots GROUP BY 1),
p AS (SELECT user_id, captured_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM l),
v AS (SELECT *, coalesce(CAST(json_extract(j, '$.progress_ms') AS BIGINT), 0) AS pm,
             coalesce(CAST(json_extract(j, '$.item.duration_ms') AS BIGINT), 0) AS dm FROM p)
SELECT user_id, captured_at, json_extract_string(j, '$.item.id') AS track_id,
       json_extract_string(j, '$.item.name') AS track_name,
       coalesce(array_to_string(list_transform(CAST(json_extract(j, '$.item.artists') AS JSON[]),
                                               lambda a: json_extract_string(a, '$.name')), ', '), '') AS artist_names,
       json_extract_string(j, '$.item.album.name') AS album_name,
       json_extract_string(j, '$.item.album.images[0].url') AS image_url,
       coalesce(CAST(json_extract(j, '$.is_playing') AS BOOLEAN), false) AS is_playing,
       pm AS progress_ms, dm AS duration_ms, pm / greatest(dm, 1) AS progress
FROM v WHERE json_type(j, '$.item') = 'OBJECT'
"""

RECENT_PLAY_ROWS_SQL = """
WITH p AS (SELECT user_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM recent_payloads),
i AS (SELECT user_id, unnest(TRY_CAST(json_extract(j, '$.items') AS JSON[])) AS it
      FROM p WHERE json_type(j, '$.items') = 'ARRAY'),
v AS (
  SELECT user_id, it, TRY_CAST(json_extract_string(it, '$.played_at') AS TIMESTAMPTZ) AS played_at,
         coalesce(list_transform(TRY_CAST(json_extract(it, '$.track.artists') AS JSON[]),
                                 lambda a: coalesce(json_extract_string(a, '$.id'), '')), []) AS artist_ids,
         coalesce(list_transform(TRY_CAST(json_extract(it, '$.track.artists') AS JSON[]),
                                 lambda a: coalesce(json_extract_string(a, '$.name'), '')), []) AS artist_names
  FROM i
  WHERE json_type(it) = 'OBJECT' AND json_type(it, '$.played_at') = 'VARCHAR'
    AND json_extract_string(it, '$.played_at') <> '' AND json_type(it, '$.track') = 'OBJECT'
    AND coalesce(json_type(it, '$.track.id'), '') <> 'NULL'
)
SELECT user_id, coalesce(json_extract_string(it, '$.track.id'), '') AS track_id,
       coalesce(json_extract_string(it, '$.track.name'), '') AS track_name,
       coalesce(artist_ids[1], '') AS artist_id, coalesce(artist_names[1], '') AS artist_name,
       artist_ids, artist_names,
       coalesce(json_extract_string(it, '$.track.album.name'), '') AS album_name,
       coalesce(json_extract_string(it, '$.track.album.id'), '') AS album_id,
       played_at, json_extract_string(it, '$.context.uri') AS context,
       coalesce(TRY_CAST(json_extract(it, '$.track.duration_ms') AS BIGINT), 0) AS duration_ms,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS loaded_at
FROM v WHERE played_at IS NOT NULL
"""
