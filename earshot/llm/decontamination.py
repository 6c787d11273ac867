"""Benchmark passages in training documents, found by winnowing.

Words are hashed, and so is every run of ``GRAM`` words. Of each ``SPAN``
consecutive runs, documents and benchmark items both keep the smallest hash,
so any shared passage of GRAM + SPAN - 1 = 13 words leaves an equal
fingerprint on both sides. Each shared fingerprint aligns a document with an item; the words around it are then
compared one by one, and only stretches that hold a full window count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.common import ascii_lower, join_rows, join_small, join_texts, load
from earshot.session import materialize

WINDOW_WORDS = 13
GRAM = 6
SPAN = 8
# Letters A-Z, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MIN_PERCENT = 5


def _found(text: str | Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _grams(hashes: str, size: int) -> Column:
    """Hash of each run of ``size`` words; the last few runs are shorter."""
    column = F.col(hashes)
    return F.transform(column, lambda x, i: F.xxhash64(x, *(F.get(column, i + j) for j in range(1, size))))


def _pair_minima(column: str, step: int) -> Column:
    values = F.col(column)
    return F.transform(values, lambda x, i: F.least(x, F.get(values, i + step)))


def _minima(df: DataFrame, column: str, span: int = SPAN) -> DataFrame:
    """Replaces each hash by the smallest of the ``span`` (a power of two) that start with it."""
    step = 1
    while step < span:
        df = df.withColumn(column, _pair_minima(column, step))
        step *= 2
    return df


def _hashed(df: DataFrame) -> DataFrame:
    """Adds ``word_hashes`` and ``grams`` to a table with ``words``; ``lower`` here only widens the search."""
    return (df.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
            .withColumn("grams", _grams("word_hashes", GRAM)))


def _item_prints(items: DataFrame) -> DataFrame:
    """Fingerprints ``(print, item_key, at)`` of the items, ``at`` counting words from 0.

    Items too short for a window are found by one of their words: the one with the smallest hash.
    """
    # Stored before they are exploded: a filter pushed below would compute each array once per element.
    hashed = _minima(_hashed(items).withColumn("minima", F.col("grams")), "minima").checkpoint()
    long = hashed.filter(F.size("words") >= WINDOW_WORDS).select("item_key", F.array_distinct("minima").alias("minima"), F.posexplode("grams").alias("at", "print"))
    short = hashed.filter(F.size("words") < WINDOW_WORDS).select(
        "item_key", "word_hashes", F.array_min("word_hashes").alias("print"))
    return (long.filter(F.array_contains("minima", F.col("print"))).select("print", "item_key", "at", F.lit(False).alias("short"))
            .unionAll(short.select("print", "item_key", (F.array_position("word_hashes", F.col("print")) - 1).cast("int"), F.lit(True))))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document row: id, ``n_words``, ``n_hit``, ``items`` (sorted ids as text) and ``contaminated``.

    A window is 13 consecutive words of an item, or all of a shorter item; a
    word is hit when an occurrence of a window covers it. A document is contaminated
    when at least ``min_percent`` of its words are hit. NULL and empty texts have no
    words, items without words match nothing, and rows that repeat are judged each for itself.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), _found(item_text).alias("words")).filter(F.size("words") > 0)
    items = materialize(items.withColumn("item_key", F.xxhash64("item", "words")).distinct(), "items")
    prints = _item_prints(items).checkpoint()
    any_short = bool(prints.filter("short").limit(1).count())

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    hashed = _minima(_hashed(docs.select("id", "text_hash", _found("text").alias("words"))), "grams")
    columns = {"id": F.col("id"), "text_hash": F.col("text_hash"), "n_words": F.size("words").cast("long"),
               "prints": F.array_distinct("grams")}
    if any_short:
        columns["word_prints"] = F.array_distinct("word_hashes")
    scanned = materialize(hashed.select(*(c.alias(n) for n, c in columns.items())), "prints")

    def matched(column: str, short: bool) -> DataFrame:
        wanted = prints.filter(F.col("short") == short).select("print").distinct().checkpoint()
        return join_small(scanned.select("id", "text_hash", F.explode(column).alias("print")), wanted, "print")

    found = matched("prints", False)
    if any_short:
        found = found.unionAll(matched("word_prints", True))
    found = found.groupBy("id", "text_hash").agg(F.collect_set("print").alias("found")).checkpoint()

    # Where the shared fingerprints stand in each document, and how that aligns it with the items.
    texts = docs.distinct()
    texts = join_rows(texts, found, ["id", "text_hash"], "inner").select(
        "id", "text_hash", "found", _found(ascii_lower(F.col("text"))).alias("words"))
    texts = materialize(_hashed(texts).select(
        "id", "text_hash", "words",
        *(F.filter(F.transform(c, lambda h, i: F.struct(h.alias("print"), i.alias("place"))),
                   lambda x: F.array_contains("found", x["print"])).alias(n) for n, c in (("long", "grams"), ("short", "word_hashes")))), "texts")
    places = texts.select("id", "text_hash", F.inline("long")).withColumn("short", F.lit(False))
    if any_short:
        places = places.unionAll(texts.select("id", "text_hash", F.inline("short")).withColumn("short", F.lit(True)))
    aligned = join_small(places, prints, ["print", "short"]).select(
        "id", "text_hash", "item_key", (F.col("place") - F.col("at")).alias("shift")).distinct()

    item_words = materialize(items.select("item_key", "item", F.transform("words", ascii_lower).alias("item_words")), "item-words")
    pairs = join_texts(aligned, item_words, "item_key", "item_words")
    pairs = join_rows(pairs, texts.select("id", "text_hash", "words"), ["id", "text_hash"], "inner")
    start, skip = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("words") - start, F.size("item_words") - skip)
    pairs = pairs.withColumn("start", start).withColumn("equal", F.zip_with(
        F.slice("words", start + 1, length), F.slice("item_words", skip + 1, length), lambda a, b: a == b))
    # Stretches of equal words lie between neighbouring unequal ones, counting the two ends as such.
    unequal = F.filter(F.transform("equal", lambda e, i: F.when(~e, i)), lambda i: i.isNotNull())
    ends = F.concat(F.array(F.lit(-1)), unequal, F.array(F.size("equal")))
    window = F.least(F.size("item_words"), F.lit(WINDOW_WORDS))
    pairs = pairs.select("id", "text_hash", "item", "start", ends.alias("ends"), window.alias("window")).checkpoint()
    stretches = F.filter(
        F.transform("ends", lambda e, i: F.struct((e + 1).alias("from"), F.coalesce(F.get("ends", i + 1), e).alias("to"))),
        lambda s: s["to"] - s["from"] >= F.col("window"))
    hits = (pairs.select("id", "text_hash", "item", "start", F.explode(stretches).alias("s"))
            .select("id", "text_hash", "item", F.explode(F.sequence(F.col("start") + F.col("s.from"), F.col("start") + F.col("s.to") - 1)).alias("word")))
    hit_items = hits.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hit_words = hits.select("id", "text_hash", "word").distinct().groupBy("id", "text_hash").agg(F.count("*").alias("n_hit"))
    result = join_rows(hit_items, hit_words, ["id", "text_hash"], "inner")

    counted = scanned.select("id", "text_hash", "n_words")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return join_rows(counted, result, ["id", "text_hash"]).select(
        F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    found = contamination(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
