"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation. Calendar helpers work on epoch
microseconds, which makes them independent of the session time zone: a play
is always bucketed by its UTC date and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# The nine audio features averaged over rolling windows.
ROLL9 = (
    "danceability", "energy", "valence", "tempo", "loudness",
    "acousticness", "instrumentalness", "liveness", "speechiness",
)
# Clustering features: the nine above plus key and mode.
CLUSTER11 = (
    "danceability", "energy", "valence", "tempo", "loudness", "speechiness",
    "acousticness", "instrumentalness", "liveness", "key", "mode",
)
# Cosine-similarity features: the eleven above plus time signature.
AUDIO12 = CLUSTER11 + ("time_signature",)

# Feature columns of a track feature row, in table order.
FEATURE_COLUMNS = (
    "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature", "duration_ms",
)

# Mood names, in the order they are listed in matrices.
MOODS = ("Euphoric", "Chill", "Intense", "Melancholic")
# Weekday labels for day_of_week 0 = Sunday .. 6 = Saturday.
DAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("bigint")


def sunday_weekday(d: str | Column) -> Column:
    """Weekday of a date with 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(col_(d)) - 1).cast("bigint")


def monday_weekday(d: str | Column) -> Column:
    """Weekday of a date with 0 = Monday .. 6 = Sunday."""
    return F.weekday(col_(d)).cast("bigint")


def whole_minutes_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
    return F.when(diff >= 0, F.floor(diff / MICROS_PER_MINUTE)).otherwise(
        F.ceil(diff / MICROS_PER_MINUTE)
    ).cast("bigint")


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def classify_mood(valence: str | Column, energy: str | Column) -> Column:
    """Four-quadrant mood of a play; a missing or NaN value counts as 0.5."""
    v = F.coalesce(nan_to_null(F.col(valence) if isinstance(valence, str) else valence), F.lit(0.5))
    e = F.coalesce(nan_to_null(F.col(energy) if isinstance(energy, str) else energy), F.lit(0.5))
    return (
        F.when((v >= 0.5) & (e >= 0.5), F.lit("Euphoric"))
        .when(v >= 0.5, F.lit("Chill"))
        .when(e >= 0.5, F.lit("Intense"))
        .otherwise(F.lit("Melancholic"))
    )


def minutes_from_ms(ms: str | Column) -> Column:
    return col_(ms).cast("double") / 60000.0


def sum_minutes(ms: str | Column) -> Column:
    """Sum of non-NULL milliseconds as minutes; NULL when every value is NULL."""
    return F.sum(col_(ms)).cast("double") / 60000.0


def session_id(by: Sequence[str], start: str | Column) -> Column:
    """Hex MD5 of ``'<by values>:<start as epoch microseconds>'``."""
    parts = [F.col(c).cast("string") for c in by] + [F.unix_micros(col_(start)).cast("string")]
    return F.md5(F.concat_ws(":", *parts))


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_run_filter(runs, run_id: str | None = None):
    """Rows of the given run, or of the latest one (greatest trained_at, then run_id).

    The latest run is found with one small aggregate over (trained_at, run_id)
    and joined back, so the run table is never collected.
    """
    if run_id is not None:
        return runs.filter(F.col("run_id") == F.lit(run_id))
    latest = runs.agg(
        F.max(F.struct("trained_at", "run_id")).alias("_latest")
    ).select(F.col("_latest.run_id").alias("_latest_run_id"))
    return runs.join(F.broadcast(latest), F.col("run_id") == F.col("_latest_run_id"), "left_semi")
