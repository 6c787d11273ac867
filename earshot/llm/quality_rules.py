"""Quality rules: fixed limits first, then robust multivariate outliers per language and source.

Each text's statistics are turned into a vector. For each group, the minimum
covariance determinant estimate is the mean and covariance of the most tightly packed
half of its distinct vectors: starting from those closest to the medians, the closest
half is taken again until the determinant no longer falls. Texts far from it in Mahalanobis distance are rejected.
Junk can therefore not widen the limits that it is measured against, and copies of a text weigh no more than the text.
Each covariance is scaled by how far the group's middle vector lies from the centre, so one limit fits narrow and wide groups.
The estimate of a source is drawn towards that of its language, and that towards the whole table's: the more, the fewer distinct vectors it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import join_small, load
from earshot.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATS = ("word_length", "symbols", "dup_lines", "repeats")
# Smallest standard deviation of each statistic; some are constant in clean text.
FLOOR = {"word_length": 0.05, "symbols": 0.02, "dup_lines": 0.05, "repeats": 0.05}
CORE_SHARE = 0.5
# Squared distance within which half of a normal distribution of as many dimensions as STATS lies.
MIDDLE = 3.357
# A parent's estimate counts like so many distinct vectors: ten for each statistic.
PARENT_VECTORS = 10 * len(STATS)
# Shares are taken as if so many ordinary words followed: one repeated line says little about a short text.
ORDINARY_WORDS = 100
# In standard deviations. Each statistic can pass it alone, whatever the others are.
CUTOFF = 12.0
GROUP = ["lang", "source"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to a table with ``text``.

    Word windows are hashed and sorted together with their positions, packed into one
    number, so repeats stand next to each other whatever the text's length.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))
    df = docs.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).withColumns({
        "n_symbols": F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, "")), "lines": lines})
    words = F.col("words")
    df = df.withColumns({
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "places": F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + 1.0))).cast("long") - 1})
    places = F.col("places")
    df = df.withColumn("windows", F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
                                              .bitwiseAND(F.bitwise_not(places)).bitwiseOR(i.cast("long")))).drop("words", "lines")
    df = df.withColumn("windows", F.sort_array(F.slice("windows", 1, F.greatest(F.col("n_words") - 2, F.lit(0)))))
    windows = F.col("windows")

    def twin(x: Column, i: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(F.get(windows, i)).bitwiseAND(F.bitwise_not(places)) == 0, F.lit(False))

    df = df.withColumn("again", F.filter(windows, lambda x, i: twin(x, i - 1) | twin(x, i + 1))).drop("windows")
    df = df.withColumn("again", F.sort_array(F.transform("again", lambda x: x.bitwiseAND(places)))).drop("places")
    again = F.col("again")
    covered = F.transform(again, lambda x, i: F.least(F.lit(3).cast("long"), x - F.coalesce(F.get(again, i - 1), x - 3)))
    df = df.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)).drop("again")
    return df.withColumns({c: F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")})


def _vector(df: DataFrame) -> DataFrame:
    n, smoothed = F.greatest(F.col("n_words"), F.lit(1)), F.col("n_words") + ORDINARY_WORDS
    return df.withColumns({
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        "symbols": F.sqrt(F.col("n_symbols") / smoothed),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / smoothed),
        "repeats": F.sqrt(F.col("n_repeat_words") / smoothed)})


def _factor(group: DataFrame) -> DataFrame:
    """Lower triangular Cholesky factor ``l_i_j`` of each group's covariance ``c_i_j``."""
    for i in range(len(STATS)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest -= F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            group = group.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return group.withColumn("log_det", sum(F.log(f"l_{i}_{i}") for i in range(len(STATS))))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean ``m_i`` and factored covariance of each group, from one grouped sum."""
    means = [F.avg(s).alias(f"m_{i}") for i, s in enumerate(STATS)]
    covariances = [(F.covar_pop(STATS[i], STATS[j]) + (FLOOR[STATS[i]] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
                   for i in range(len(STATS)) for j in range(i + 1)]
    return _factor(rows.groupBy("group").agg(*means, *covariances).checkpoint()).checkpoint()


def _distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis ``distance`` to each row's group, by forward substitution."""
    joined = join_small(rows, groups, "group", "left")
    for i, s in enumerate(STATS):
        rest = F.col(s) - F.col(f"m_{i}")
        for k in range(i):
            rest -= F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return joined.withColumn("distance", sum(F.col(f"z_{i}") ** 2 for i in range(len(STATS)))).select(*rows.columns, "distance")


def _moments(change) -> list[Column]:
    """``change`` of the name of each mean ``m_i`` and covariance ``c_i_j``."""
    names = [f"m_{i}" for i in range(len(STATS))] + [f"c_{i}_{j}" for i in range(len(STATS)) for j in range(i + 1)]
    return [change(n).alias(n) for n in names]


def _scaled(groups: DataFrame, limit: DataFrame) -> DataFrame:
    """Scales covariances to the spread of the core, never below the smallest deviations."""
    scale = F.greatest(F.col("limit") / MIDDLE, F.lit(1.0))
    return join_small(groups, limit, "group").select("group", *_moments(lambda n: F.col(n) * (scale if n[0] == "c" else 1)))


def robust_groups(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of each ``group`` of rows with the columns of ``STATS``."""
    middle = rows.groupBy("group").agg(*(F.percentile_approx(s, 0.5, 1000).alias(f"m_{i}") for i, s in enumerate(STATS)))
    start = middle.select("group", *(f"m_{i}" for i in range(len(STATS))), *(
        F.lit(FLOOR[STATS[i]] if i == j else 0.0).alias(f"l_{i}_{j}") for i in range(len(STATS)) for j in range(i + 1))).checkpoint()
    groups, before = start, float("inf")
    while True:
        near = _distance(rows, groups)
        limit = near.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")).checkpoint()
        better = _estimate(join_small(near, limit, "group").filter("distance <= limit"))
        now = better.agg(F.sum("log_det")).first()[0]
        if now is None or now >= before - 1e-3 * abs(before if before != float("inf") else 0.0):
            return _scaled(groups, limit) if "log_det" in groups.columns else better
        groups, before = better, now


def _levels(columns: list[str]) -> Column:
    """Keys of the groups that a row belongs to: by all columns, by all but the last, and so on to the whole table."""
    return F.array(*(F.to_json(F.struct(F.lit(k).alias("level"), *(F.col(c).alias(f"g{i}") for i, c in enumerate(columns[:k]))))
                     for k in range(len(columns), -1, -1)))


def _shrunk_groups(levels: DataFrame, vectors: DataFrame, depth: int) -> DataFrame:
    """Estimate for each narrowest group of the distinct ``levels``, drawn level by level towards the wider one's."""
    sizes = vectors.groupBy("group").agg(F.count("*").alias("size"))
    own = robust_groups(vectors).join(sizes, "group").checkpoint()
    wider = own.join(levels.select(F.get("levels", F.lit(depth)).alias("group")).distinct(), "group").drop("size")
    for k in range(depth - 1, -1, -1):
        pairs = levels.select(F.get("levels", F.lit(k)).alias("group"), F.get("levels", F.lit(k + 1)).alias("parent")).distinct()
        parents = wider.select(F.col("group").alias("parent"), *(F.col(c).alias(f"parent_{c}") for c in wider.columns[1:]))
        weight = F.coalesce(F.col("size") / (F.col("size") + PARENT_VECTORS), F.lit(0.0))
        wider = pairs.join(own, "group", "left").join(parents, "parent").select("group", *_moments(
            lambda n: weight * F.coalesce(n, F.lit(0.0)) + (1 - weight) * F.col(f"parent_{n}"))).checkpoint()
    return _factor(wider).checkpoint()


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_columns: list[str] = GROUP,
                     cutoff: float = CUTOFF) -> DataFrame:
    """One row per input row: id, the text's statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of them in repeated three-word windows. ``distance`` is
    from the group's centre in standard deviations. NULL and empty texts have no words and fail. Rows whose
    language or source is NULL form groups of their own. Without a text that passes the fixed limits there are no distances.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                       _levels(group_columns).alias("levels"))
    rows = materialize(_vector(text_statistics(docs).drop("text")), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    vectors = rows.filter(~failed).select(F.explode("levels").alias("group"), *STATS).distinct().checkpoint()
    groups = _shrunk_groups(rows.select("levels").distinct().checkpoint(), vectors, len(group_columns))
    judged = _distance(rows.withColumn("group", F.get("levels", F.lit(0))), groups).withColumns({"base_failed": failed, "distance": F.sqrt("distance")})
    return judged.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality_verdicts(load(spark, root, "documents"))
