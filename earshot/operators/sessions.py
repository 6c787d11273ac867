"""Listening sessions.

A session is a run of one listener's plays with no gap of more than
``gap_minutes`` whole minutes. Plays are shuffled once by listener; a window
per listener then finds gaps, session starts and positions.

A listener (or, with ``by=()``, the whole table) holding a third of all rows
would be one enormous task. ``sessionize`` therefore splits the timelines of
listeners with more than ``hot_rows`` plays into time buckets:

1. Plays are shuffled by (listener, bucket); all others have one bucket. Inside
   a bucket a window computes the gap to the previous play, whether a play
   starts a session, its position, and the end of every session that closes
   inside the bucket.
2. One summary row per bucket of a split listener records the bucket's first
   and last play, its row count and its inner session starts. It comes from a
   narrow scan of these listeners' plays only.
3. A window over the summary, per listener in bucket order, carries state
   across buckets: the gap before each bucket's first play, the session that
   is open when a bucket begins, running row offsets, and where a session that
   is still open at a bucket's end finally closes.
4. The summary is joined back on (listener, bucket); the plays keep their
   partitioning, so only the small summary moves.

Buckets hold about ``bucket_rows`` plays each and span a UTC day at most. There
are at most (all plays / ``hot_rows``) split listeners, which bounds the
broadcast that carries their bucket widths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import MICROS_PER_DAY, session_id, whole_minutes_between
from earshot.functions.joins import gather
from earshot.operators.staging import DEDUP_PLAYS_SQL, dedup_plays

SESSION_COLUMNS = (
    "session_id", "session_start_ts", "session_end_ts", "session_track_number", "gap_minutes",
)

DEFAULT_HOT_ROWS = 4_000_000
DEFAULT_BUCKET_ROWS = 1_000_000
# Listeners with more plays than this are split into buckets to find their sessions.
WHOLE_LISTENER_ROWS = 1_000_000


def _bucket_widths(plays: DataFrame, by: Sequence[str], hot_rows: int, bucket_rows: int) -> DataFrame:
    """``_width`` in microseconds of the buckets of each listener with more than ``hot_rows`` plays."""
    day = F.lit(MICROS_PER_DAY)
    return (
        plays.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.unix_micros("played_at")).alias("_lo"),
            F.max(F.unix_micros("played_at")).alias("_hi"),
        )
        .filter(F.col("_n") > hot_rows)
        .select(
            *by,
            F.greatest(
                F.lit(1_000_000),
                F.least(day, F.floor((F.col("_hi") - F.col("_lo") + 1) * bucket_rows / F.col("_n"))),
            ).cast("bigint").alias("_width"),
        )
    )


def timeline_buckets(
    plays: DataFrame,
    by: Sequence[str],
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Adds ``_bucket``, the bucket number on each listener's timeline.

    UTC days, or finer buckets of about ``bucket_rows`` plays for listeners
    with more than ``hot_rows`` plays.
    """
    day = F.lit(MICROS_PER_DAY)
    if hot_rows is None:
        return plays.withColumn("_bucket", F.floor(F.unix_micros("played_at") / day))
    # At most (rows / hot_rows) listeners pass the filter: a bounded broadcast.
    hot = F.broadcast(_bucket_widths(plays, by, hot_rows, bucket_rows))
    joined = plays.join(hot, list(by) if by else F.lit(True), "left")
    width = F.coalesce(F.col("_width"), day)
    return joined.withColumn("_bucket", F.floor(F.unix_micros("played_at") / width)).drop("_width")


def sessionize(
    plays: DataFrame,
    gap_minutes: int = 30,
    by: Sequence[str] = ("user_id",),
    hot_rows: int | None = WHOLE_LISTENER_ROWS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    copies: bool = False,
) -> DataFrame:
    """Adds ``session_id``, ``session_start_ts``, ``session_end_ts``,
    ``session_track_number`` and ``gap_minutes`` to deduplicated plays.

    Plays are ordered by ``played_at`` then ``track_id``. ``gap_minutes`` is
    whole minutes since the listener's previous play, truncated, and NULL for
    the first play; a gap above ``gap_minutes`` starts a session, so 30:59
    continues and 31:00 splits. The session end is its last play time and the
    id is the MD5 of ``'<listener>:<start in epoch microseconds>'``. Plays without a
    listener or a time have no place on a timeline and are left out.

    With ``copies`` the plays are a raw log: ``dedup_plays`` picks the copy that
    counts within the same shuffle. Without ``hot_rows`` every listener is split by UTC day.
    Plays are counted first, so pass a stored table.
    """
    by = list(by)
    size = plays.count()
    cols = plays.columns
    gap = F.lit(gap_minutes)
    plays = plays.dropna(subset=[*by, "played_at"])
    times = plays.select(*by, "track_id", "played_at")
    if hot_rows is None:
        bucket, split = F.floor(F.unix_micros("played_at") / MICROS_PER_DAY), None
    else:
        split = F.broadcast(_bucket_widths(times, by, hot_rows, bucket_rows))
        bucket = F.coalesce(F.floor(F.unix_micros("played_at") / F.col("_width")), F.lit(0))

    def placed(df: DataFrame, how: str) -> DataFrame:
        wide = df if split is None else df.join(split, list(by) if by else F.lit(True), how)
        return wide.withColumn("_bucket", bucket).drop("_width")

    b = gather(placed(plays, "left"), [*by, "_bucket"], size)
    if copies:
        b = dedup_plays(b, [*by, "_bucket"])

    wb = Window.partitionBy(*by, "_bucket").orderBy("played_at", "track_id")
    upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = Window.partitionBy(*by, "_bucket").orderBy(F.col("_rn").desc())
    behind = backwards.rowsBetween(Window.unboundedPreceding, -1)

    def gaps(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_rn", F.row_number().over(wb))
            .withColumn("_prev", F.lag("played_at").over(wb))
            .withColumn("_gap_in", whole_minutes_between(F.col("_prev"), F.col("played_at")))
            .withColumn("_inner", F.coalesce(F.col("_gap_in") > gap, F.lit(False)))
        )

    rows = gaps(b).withColumns(
        {
            "_lo": F.min("played_at").over(upto),
            "_loc_start_ts": F.max(F.when(F.col("_inner"), F.col("played_at"))).over(upto),
            "_loc_start_rn": F.max(F.when(F.col("_inner"), F.col("_rn"))).over(upto),
        }
    ).withColumns(
        {
            # The previous play of the next inner start closes this row's session. Both run backwards, as
            # a frame that grows costs one step a row.
            "_next_break": F.min(F.when(F.col("_inner"), F.col("_prev"))).over(behind),
            "_hi": F.max("played_at").over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )

    split_times = placed(times, "inner").repartition(*by, "_bucket")
    summary = gaps(split_times.distinct() if copies else split_times).groupBy(*by, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("played_at").alias("_first"),
        F.max("played_at").alias("_last"),
        F.max(F.col("_inner").cast("int")).alias("_has_inner"),
        F.min(F.when(F.col("_inner"), F.col("_prev"))).alias("_first_break"),
        F.max(F.when(F.col("_inner"), F.col("played_at"))).alias("_last_inner_ts"),
        F.max(F.when(F.col("_inner"), F.col("_rn"))).alias("_last_inner_rn"),
    )
    ws = Window.partitionBy(*by).orderBy("_bucket")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    later = ws.rowsBetween(1, Window.unboundedFollowing)
    s1 = (
        summary.withColumn("_first_gap", whole_minutes_between(F.lag("_last").over(ws), F.col("_first")))
        .withColumn("_cont", F.coalesce(F.col("_first_gap") <= gap, F.lit(False)))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    has_inner = F.col("_has_inner") == 1
    s2 = (
        s1.withColumns(
            {
                "_last_start_ts": F.when(has_inner, F.col("_last_inner_ts")).when(
                    ~F.col("_cont"), F.col("_first")
                ),
                "_last_start_pos": F.when(has_inner, F.col("_offset") + F.col("_last_inner_rn")).when(
                    ~F.col("_cont"), F.col("_offset") + 1
                ),
                "_next_cont": F.coalesce(F.lead("_cont").over(ws), F.lit(False)),
            }
        )
        .withColumn(
            "_stop",
            F.when(has_inner | ~F.col("_next_cont"), F.coalesce(F.col("_first_break"), F.col("_last"))),
        )
        .select(
            *by,
            "_bucket",
            "_first_gap",
            "_cont",
            "_offset",
            F.last("_last_start_ts", ignorenulls=True).over(before).alias("_head_start_ts"),
            F.last("_last_start_pos", ignorenulls=True).over(before).alias("_head_start_pos"),
            F.when(
                F.col("_next_cont"), F.first("_stop", ignorenulls=True).over(later)
            ).otherwise(F.col("_last")).alias("_tail_end"),
        )
    )

    # Listeners in one bucket have no summary: nothing is open before it or after it.
    j = rows.join(s2, [*by, "_bucket"], "left").fillna(0, ["_offset"])
    start_pos = F.coalesce(
        F.col("_offset") + F.col("_loc_start_rn"),
        F.when(F.col("_cont"), F.col("_head_start_pos")).otherwise(F.col("_offset") + 1),
    )
    out = j.withColumns(
        {
            "gap_minutes": F.when(F.col("_rn") == 1, F.col("_first_gap")).otherwise(F.col("_gap_in")),
            "session_start_ts": F.coalesce(
                F.col("_loc_start_ts"),
                F.when(F.col("_cont"), F.col("_head_start_ts")).otherwise(F.col("_lo")),
            ),
            "session_end_ts": F.coalesce(F.col("_next_break"), F.col("_tail_end"), F.col("_hi")),
            "session_track_number": (F.col("_offset") + F.col("_rn") - start_pos + 1).cast("bigint"),
        }
    ).withColumn("session_id", session_id(by, "session_start_ts"))
    return out.select(*cols, *SESSION_COLUMNS)


def sessionize_columns(plays: DataFrame, by: Sequence[str] = ("user_id",), **kw) -> DataFrame:
    """Key of each play with its session columns."""
    return sessionize(plays, by=by, **kw).select(
        *by, "track_id", "played_at", "session_id", "session_start_ts", "session_end_ts",
        "session_track_number", "gap_minutes",
    )


SESSIONIZE_SQL = f"""
WITH d AS ({DEDUP_PLAYS_SQL}),
g AS (
  SELECT user_id, track_id, played_at,
         lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at, track_id) AS prev,
         row_number() OVER (PARTITION BY user_id ORDER BY played_at, track_id) AS pos
  FROM d
),
m AS (
  SELECT *, CAST(trunc((epoch_us(played_at) - epoch_us(prev)) / 60000000.0) AS BIGINT) AS gap_minutes
  FROM g
),
s AS (
  SELECT *, sum(CASE WHEN gap_minutes IS NULL OR gap_minutes > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY played_at, track_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM m
),
t AS (
  SELECT *, min(played_at) OVER (PARTITION BY user_id, sn) AS session_start_ts,
            max(played_at) OVER (PARTITION BY user_id, sn) AS session_end_ts,
            min(pos) OVER (PARTITION BY user_id, sn) AS start_pos
  FROM s
)
SELECT user_id, track_id, played_at,
       md5(CAST(user_id AS VARCHAR) || ':' || CAST(epoch_us(session_start_ts) AS VARCHAR)) AS session_id,
       session_start_ts, session_end_ts,
       CAST(pos - start_pos + 1 AS BIGINT) AS session_track_number, gap_minutes
FROM t
"""
