"""Uploaded listening-history exports to play-log rows.

An export file is one JSON document. Files are read whole (one row per file,
``spark.read.text(..., wholetext=True)`` for files on storage), parsed as
VARIANT, and exploded into elements; every element is validated and mapped
with column expressions, so a bad element is dropped alone and files are
processed in parallel across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import utc_date
from earshot.operators.staging import DEDUP_PLAYS_SQL, PLAY_COLUMNS, dedup_plays
from earshot.sources.payloads import is_object, is_string, parse_utc_timestamp, vget, vsub

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_history_files(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """Whole export files under ``path`` as ``user_id, file_name, content, landed_at`` rows."""
    return spark.read.text(path, wholetext=True).select(
        F.lit(user_id).cast("bigint").alias("user_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    t = _type(v)
    return F.coalesce(t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("FLOAT", "DOUBLE"), F.lit(False))


def _nonempty_text(v: Column) -> Column:
    """The field as text, or NULL when it is absent, null, '' or the number 0."""
    s = vget(v, "$", "string")
    empty = (
        s.isNull()
        | F.coalesce(F.is_variant_null(v), F.lit(False))
        | (s == "")
        | (_is_number(v) & (vget(v, "$", "double") == 0))
    )
    return F.when(~empty, s)


def _first_nonempty(el: Column, fields: Sequence[str]) -> Column:
    return F.coalesce(*[_nonempty_text(vsub(el, f"$.{f}")) for f in fields])


def _first_nonempty_field(el: Column, fields: Sequence[str]) -> Column:
    """The first field (as VARIANT) that is not empty."""
    expr = None
    for f in reversed(fields):
        sub = vsub(el, f"$.{f}")
        expr = F.when(_nonempty_text(sub).isNotNull(), sub) if expr is None else F.when(
            _nonempty_text(sub).isNotNull(), sub
        ).otherwise(expr)
    return expr


def _to_millis(v: Column) -> Column:
    """Numbers truncated toward zero, digit strings parsed, anything else 0, numbers beyond 64 bits too."""
    s = vget(v, "$", "string")
    as_number = F.coalesce(vget(v, "$", "double").try_cast("bigint"), F.lit(0).cast("bigint"))
    as_int = vget(v, "$", "bigint")
    return (
        F.when(_type(v).isin(*_INTEGER_TYPES), as_int)
        .when(_is_number(v), as_number)
        .when(is_string(v) & s.rlike(r"^[0-9]+$"), F.coalesce(s.try_cast("bigint"), F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint"))
    )


def _elements(content: Column, allow_items: bool) -> Column:
    v = F.try_parse_json(content)
    arr = vget(v, "$", "array<variant>")
    if not allow_items:
        return arr
    return F.coalesce(arr, vget(v, "$.items", "array<variant>"))


def normalize_history_export(files: DataFrame, now, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Export files of any supported shape to play rows (repeats kept).

    The content must be a JSON array or an object whose ``items`` is an
    array; each object element is one row. Fields fall back from the account
    export's camelCase names to the play table's names to the extended
    export's ``master_metadata_*`` names, then to fixed defaults; 'empty'
    (absent, null, '' or 0) falls through.
    """
    rows = files.select(*by, F.explode(_elements(F.col("content"), True)).alias("el"))
    el = F.col("el")
    uri = _nonempty_text(vsub(el, "$.spotify_track_uri"))
    track_id = F.coalesce(
        F.when(uri.isNotNull(), F.substring_index(uri, ":", -1)),
        _nonempty_text(vsub(el, "$.track_id")),
        F.lit("unknown_track"),
    )
    played = F.coalesce(
        parse_utc_timestamp(_nonempty_text(vsub(el, "$.ts"))),
        parse_utc_timestamp(_nonempty_text(vsub(el, "$.played_at"))),
        F.lit(now).cast("timestamp"),
    )
    ms_field = _first_nonempty_field(el, ["msPlayed", "ms_played"])
    return rows.filter(is_object(el)).select(
        *by,
        track_id.alias("track_id"),
        F.coalesce(_first_nonempty(el, ["trackName", "track_name", "master_metadata_track_name"]),
                   F.lit("Unknown Track")).alias("track_name"),
        F.coalesce(_first_nonempty(el, ["artistName", "artist_name", "master_metadata_album_artist_name"]),
                   F.lit("Unknown Artist")).alias("artist_name"),
        F.coalesce(vget(el, "$.artist_ids", "array<string>"), F.array().cast("array<string>")).alias("artist_ids"),
        F.coalesce(_first_nonempty(el, ["albumName", "album_name", "master_metadata_album_album_name"]),
                   F.lit("")).alias("album_name"),
        _nonempty_text(vsub(el, "$.album_id")).alias("album_id"),
        played.alias("played_at"),
        _nonempty_text(vsub(el, "$.context")).alias("context"),
        F.coalesce(F.when(ms_field.isNotNull(), _to_millis(ms_field)), F.lit(0).cast("bigint")).alias("duration_ms"),
        F.lit(now).cast("timestamp").alias("loaded_at"),
    )


def _whole_nonnegative(v: Column) -> Column:
    s = vget(v, "$", "string")
    d = vget(v, "$", "double")
    return F.coalesce(
        (_type(v).isin(*_INTEGER_TYPES) & (vget(v, "$", "bigint") >= 0))
        | (_is_number(v) & ~_type(v).isin(*_INTEGER_TYPES) & (d >= 0) & (d == F.floor(d)))
        | (is_string(v) & s.rlike(r"^[0-9]+$")),
        F.lit(False),
    )


def _nonempty_string(v: Column) -> Column:
    return is_string(v) & (F.coalesce(vget(v, "$", "string"), F.lit("")) != "")


def parse_extended_history(files: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Valid elements of extended-history exports as 10 typed columns.

    Only a JSON array counts. An element needs a string ``ts`` that parses,
    a whole-number ``ms_played >= 0`` (number or digit string), and non-empty
    track and artist names; a bad element is skipped alone.
    """
    rows = files.select(*by, F.explode(_elements(F.col("content"), False)).alias("el"))
    el = F.col("el")
    ts = vsub(el, "$.ts")
    ms = vsub(el, "$.ms_played")
    valid = (
        is_object(el)
        & is_string(ts)
        & parse_utc_timestamp(vget(el, "$.ts", "string")).isNotNull()
        & _whole_nonnegative(ms)
        & _nonempty_string(vsub(el, "$.master_metadata_track_name"))
        & _nonempty_string(vsub(el, "$.master_metadata_album_artist_name"))
    )
    ms_value = F.when(is_string(ms), vget(el, "$.ms_played", "string").try_cast("bigint")).otherwise(
        vget(el, "$.ms_played", "double").try_cast("bigint")
    )
    return rows.filter(valid & ms_value.isNotNull()).select(
        *by,
        parse_utc_timestamp(vget(el, "$.ts", "string")).alias("ts"),
        vget(el, "$.platform", "string").alias("platform"),
        ms_value.alias("ms_played"),
        vget(el, "$.master_metadata_track_name", "string").alias("master_metadata_track_name"),
        vget(el, "$.master_metadata_album_artist_name", "string").alias("master_metadata_album_artist_name"),
        vget(el, "$.master_metadata_album_album_name", "string").alias("master_metadata_album_album_name"),
        vget(el, "$.spotify_track_uri", "string").alias("spotify_track_uri"),
        vget(el, "$.reason_start", "string").alias("reason_start"),
        vget(el, "$.reason_end", "string").alias("reason_end"),
        vget(el, "$.shuffle", "boolean").alias("shuffle"),
        vget(el, "$.skipped", "boolean").alias("skipped"),
    )


def stage_extended_history(export: DataFrame, now, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Parsed extended-history rows in the play-log schema (artist and album ids NULL)."""
    return export.select(
        *by,
        F.regexp_replace("spotify_track_uri", r"^spotify:track:", "").alias("track_id"),
        F.col("master_metadata_track_name").alias("track_name"),
        F.lit(None).cast("string").alias("artist_id"),
        F.col("master_metadata_album_artist_name").alias("artist_name"),
        F.array().cast("array<string>").alias("artist_ids"),
        F.array(F.col("master_metadata_album_artist_name")).alias("artist_names"),
        F.col("master_metadata_album_album_name").alias("album_name"),
        F.lit(None).cast("string").alias("album_id"),
        F.col("ts").alias("played_at"),
        F.col("reason_start").alias("context"),
        F.col("ms_played").alias("duration_ms"),
        F.lit(now).cast("timestamp").alias("loaded_at"),
    )


def merge_histories(polled: DataFrame, exported: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Union of the polled log and staged exports, deduplicated as the play log is."""
    return dedup_plays(polled.select(*PLAY_COLUMNS).unionByName(exported.select(*PLAY_COLUMNS)), by)


def polling_gaps(exported: DataFrame, polled: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per listener and UTC day, how many exported plays the polled log lacks.

    ``exported`` holds staged export rows. A play counts once per listener, track and second, because exports keep
    whole seconds and overlap each other; it is matched by a polled play of the same second. Days without an exported play give no row.
    """
    def seconds(plays: DataFrame, is_export: bool) -> DataFrame:
        return plays.select(*by, "track_id", F.date_trunc("second", "played_at").alias("second"), F.lit(is_export).alias("exported"))

    # One grouping of both logs: repeats fall together before the shuffle, and no side is joined to the other.
    named = exported.filter(F.coalesce("track_id", F.lit("")) != "")
    plays = seconds(named, True).unionAll(seconds(polled, False)).groupBy(*by, "track_id", "second").agg(
        F.max("exported").alias("exported"), F.min("exported").alias("only_exported")).filter("exported")
    missed = F.count_if("only_exported")
    return plays.groupBy(*by, utc_date("second").alias("listening_date")).agg(
        F.count("*").alias("exported_plays"), F.count_if(~F.col("only_exported")).alias("matched_plays"), missed.alias("missed_plays"),
        (missed / F.count("*")).alias("missed_share"))


def _staged_history_sql() -> str:
    ms = "json_extract(el, '$.ms_played')"
    whole = (
        f"((json_type({ms}) IN ('BIGINT', 'UBIGINT') AND CAST({ms} AS HUGEINT) >= 0)"
        f" OR (json_type({ms}) = 'DOUBLE' AND CAST({ms} AS DOUBLE) >= 0 AND CAST({ms} AS DOUBLE) = floor(CAST({ms} AS DOUBLE)))"
        f" OR (json_type({ms}) = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.ms_played'), '[0-9]+')))"
    )
    name = "json_type(el, '$.{f}') = 'VARCHAR' AND json_extract_string(el, '$.{f}') <> ''"
    return f"""
SELECT user_id, regexp_replace(json_extract_string(el, '$.spotify_track_uri'), '^spotify:track:', '') AS track_id,
       json_extract_string(el, '$.master_metadata_track_name') AS track_name, CAST(NULL AS VARCHAR) AS artist_id,
       json_extract_string(el, '$.master_metadata_album_artist_name') AS artist_name,
       CAST([] AS VARCHAR[]) AS artist_ids, [json_extract_string(el, '$.master_metadata_album_artist_name')] AS artist_names,
       json_extract_string(el, '$.master_metadata_album_album_name') AS album_name, CAST(NULL AS VARCHAR) AS album_id,
       TRY_CAST(json_extract_string(el, '$.ts') AS TIMESTAMPTZ) AS played_at,
       json_extract_string(el, '$.reason_start') AS context,
       CASE WHEN json_type({ms}) = 'VARCHAR' THEN CAST(json_extract_string(el, '$.ms_played') AS BIGINT)
            ELSE CAST(trunc(CAST({ms} AS DOUBLE)) AS BIGINT) END AS duration_ms,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS loaded_at
FROM (SELECT user_id, unnest(CAST(j AS JSON[])) AS el
      FROM (SELECT user_id, CASE WHEN json_valid(content) THEN content::JSON END AS j FROM history_files)
      WHERE json_type(j) = 'ARRAY')
WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.ts') = 'VARCHAR'
  AND TRY_CAST(json_extract_string(el, '$.ts') AS TIMESTAMPTZ) IS NOT NULL AND {whole}
  AND {name.format(f="master_metadata_track_name")} AND {name.format(f="master_metadata_album_artist_name")}
"""


LOAD_EXTENDED_HISTORY_SQL = DEDUP_PLAYS_SQL.replace(
    "FROM listen_events", f"FROM (SELECT * FROM listen_events UNION ALL BY NAME {_staged_history_sql()})")

POLLING_GAPS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, track_id, date_trunc('second', played_at) AS s FROM ({_staged_history_sql()}) WHERE track_id <> ''),
p AS (SELECT DISTINCT user_id, track_id, date_trunc('second', played_at) AS s, 1 AS hit FROM listen_events),
m AS (SELECT e.*, coalesce(hit, 0) AS hit FROM e LEFT JOIN p USING (user_id, track_id, s))
SELECT user_id, CAST(timezone('UTC', s) AS DATE) AS listening_date, count(*) AS exported_plays, CAST(sum(hit) AS BIGINT) AS matched_plays,
       CAST(sum(1 - hit) AS BIGINT) AS missed_plays, sum(1 - hit) / count(*) AS missed_share
FROM m GROUP BY 1, 2
"""


def _bulk_history_sql() -> str:
    def field(f: str) -> str:
        return f"json_extract(el, '$.{f}')"

    def nonempty(f: str) -> str:
        v = field(f)
        return (
            f"(CASE WHEN json_type({v}) IS NULL OR json_type({v}) = 'NULL' THEN NULL "
            f"WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST({v} AS DOUBLE) = 0 THEN NULL "
            f"WHEN json_extract_string(el, '$.{f}') = '' THEN NULL ELSE json_extract_string(el, '$.{f}') END)"
        )

    def first(fields, default: str) -> str:
        return "coalesce(" + ", ".join(nonempty(f) for f in fields) + f", {default})"

    def millis(f: str) -> str:
        v = field(f)
        return (
            f"(CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT') THEN CAST({v} AS BIGINT) "
            f"WHEN json_type({v}) = 'DOUBLE' THEN CAST(trunc(CAST({v} AS DOUBLE)) AS BIGINT) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.{f}'), '[0-9]+') "
            f"THEN CAST(json_extract_string(el, '$.{f}') AS BIGINT) ELSE 0 END)"
        )

    uri = nonempty("spotify_track_uri")
    return f"""
SELECT user_id,
       coalesce(CASE WHEN {uri} IS NOT NULL THEN string_split({uri}, ':')[-1] END, {nonempty("track_id")}, 'unknown_track') AS track_id,
       {first(["trackName", "track_name", "master_metadata_track_name"], "'Unknown Track'")} AS track_name,
       {first(["artistName", "artist_name", "master_metadata_album_artist_name"], "'Unknown Artist'")} AS artist_name,
       CASE WHEN json_type({field("artist_ids")}) = 'ARRAY' THEN CAST({field("artist_ids")} AS VARCHAR[])
            ELSE CAST([] AS VARCHAR[]) END AS artist_ids,
       {first(["albumName", "album_name", "master_metadata_album_album_name"], "''")} AS album_name,
       {nonempty("album_id")} AS album_id,
       coalesce(TRY_CAST({nonempty("ts")} AS TIMESTAMPTZ), TRY_CAST({nonempty("played_at")} AS TIMESTAMPTZ),
                TIMESTAMPTZ '2025-07-01 00:00:00+00') AS played_at,
       {nonempty("context")} AS context,
       CASE WHEN {nonempty("msPlayed")} IS NOT NULL THEN {millis("msPlayed")}
            WHEN {nonempty("ms_played")} IS NOT NULL THEN {millis("ms_played")} ELSE 0 END AS duration_ms,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS loaded_at
FROM (
  SELECT user_id, unnest(CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS JSON[])
                              ELSE CAST(json_extract(j, '$.items') AS JSON[]) END) AS el
  FROM (SELECT user_id, CASE WHEN json_valid(content) THEN content::JSON END AS j FROM history_files)
  WHERE json_type(j) = 'ARRAY' OR json_type(j, '$.items') = 'ARRAY'
)
WHERE json_type(el) = 'OBJECT'
"""


BULK_LOAD_HISTORY_SQL = _bulk_history_sql()
