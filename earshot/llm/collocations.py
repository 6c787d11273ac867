"""Collocations per language: phrases whose words keep together, counted over a prefix-free parse.

Repeated text is counted once. Every run of words between punctuation marks is cut before words that a hash
picks, so equal passages are cut alike wherever they stand. A chunk runs on for three words into
the next one, and a phrase belongs to the chunk in which it begins: phrases across a
cut are seen, and none is seen twice. Distinct chunks with their frequencies are the dictionary,
and phrases are counted in it, each occurrence weighted by its chunk's frequency.

Phrases are counted from short to long. A phrase is frequent only if both phrases one word
shorter inside it are, so a bitmap of fixed size over the hashes of frequent phrases
keeps nearly all others from being sent. It errs only towards sending too many; counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm.common import load
from earshot.llm.text_arrays import chunks, mix, span_hash
from earshot.session import materialize

MAX_WORDS = 4
MIN_COUNT = 30
# A longer phrase stands for those inside it that it accounts for to this percentage.
ABSORBED_PERCENT = 80
TOP = 2000
# One word in so many starts a new chunk.
CUT_EVERY = 16
FILTER_BITS = 26
# Dictionary rows are short; a worker handles about so many bytes of them at once.
BATCH_BYTES = 4 << 20
SLICES = 32
UNKNOWN_LANGUAGE = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_GAP, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_GAP[[9, 32]] = True
_STOP[[*b".,;:!?\n\x0b\x0c\r"]] = True
_PLACE = np.random.default_rng(11).integers(1, 2**63, MAX_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words in reading order: the row and the run (text between punctuation marks) of each, its bytes and its hash."""

    row: np.ndarray
    run: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bytes: np.ndarray


def run_words(buf: np.ndarray, offsets: np.ndarray) -> Words:
    low = _FOLD[buf]
    stop = _STOP[buf]
    inside = np.concatenate([~(_GAP[buf] | stop), [False]])
    edge = np.zeros(len(buf) + 1, bool)
    edge[offsets] = True
    before, after = edge.copy(), edge
    before[1:] |= ~inside[:-1]
    after = after | ~inside
    start = np.flatnonzero(inside[:-1] & before[:-1])
    end = np.flatnonzero(inside[:-1] & after[1:]) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    run = np.concatenate([[0], np.cumsum(stop)])[start] + row
    return Words(row, run, start, end, span_hash(low, start, end) if len(start) else np.zeros(0, np.uint64), low)


def _gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans one after the other, and where each begins."""
    size = end - start
    at = np.concatenate([[0], np.cumsum(size)])
    return data[np.arange(at[-1]) + np.repeat(start - at[:-1], size)], at


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def parse(docs: DataFrame) -> DataFrame:
    """Chunks of all texts as ``(lang, chunk, own)``: ``own`` of its words, from the first on, begin the chunk's own phrases."""
    def batch(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lo, _, buf, offsets in chunks(b.column(1)):
            w = run_words(buf, offsets)
            if not len(w.start):
                continue
            spaced, at = _gather(np.append(w.bytes, np.uint8(32)), w.start, w.end + 1)
            spaced[at[1:] - 1] = 32
            new_run = np.concatenate([[True], w.run[1:] != w.run[:-1]])
            first = np.flatnonzero(new_run | (w.hash % np.uint64(CUT_EVERY) == 0))
            after = np.append(first[1:], len(w.start))
            ends = np.append(np.flatnonzero(new_run)[1:], len(w.start))
            last = np.minimum(after + MAX_WORDS - 1, ends[np.cumsum(new_run)[first] - 1])
            lang = b.column(0).take(pa.array(lo + w.row[first]))
            yield pa.RecordBatch.from_arrays([lang, _strings(*_gather(spaced, at[first], at[last] - 1)), pa.array(after - first)],
                                             names=["lang", "chunk", "own"])

    return docs.select("lang", "text").mapInArrow(lambda batches: (out for b in batches for out in batch(b)),
                                                  "lang string, chunk string, own long")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for b in batches:
        held.append(b)
        size += b.nbytes
        if size >= BATCH_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def phrases(dictionary: DataFrame, words: int, shorter: bytes | None) -> DataFrame:
    """Phrases of so many words as ``(lang, phrase, times, slot)``, several rows for one phrase.

    ``shorter`` is the bitmap of frequent phrases one word shorter, and ``slot`` a phrase's place in the next bitmap.
    """
    shift = np.uint64(64 - FILTER_BITS)

    def frequent(keys: np.ndarray) -> np.ndarray:
        slot = (keys >> shift).astype(np.int64)
        return (np.frombuffer(shorter, np.uint8)[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    def keys(hashes: np.ndarray, lang: np.ndarray, size: int, first: np.ndarray) -> np.ndarray:
        total = lang[first].copy()
        for k in range(size):
            total += hashes[first + k] * _PLACE[k]
        return mix(total)

    def batch(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, times = (b.column(k).to_numpy() for k in (2, 3))
        marks = b.column(4).to_numpy().view(np.uint64)
        for lo, hi, buf, offsets in chunks(b.column(1), 2 * BATCH_BYTES):
            w = run_words(buf, offsets)
            at = np.searchsorted(w.row, np.arange(hi - lo + 1))
            place = np.arange(len(w.row)) - at[w.row]
            first = np.flatnonzero((place < own[lo + w.row]) & (place + words <= np.diff(at)[w.row]))
            lang = marks[lo + w.row]
            if shorter is not None:
                first = first[frequent(keys(w.hash, lang, words - 1, first))]
                first = first[frequent(keys(w.hash, lang, words - 1, first + 1))]
            if not len(first):
                continue
            key = keys(w.hash, lang, words, first)
            order = np.argsort(key)
            new = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
            one = first[order[new]]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(lo + w.row[one])), _strings(*_gather(w.bytes, w.start[one], w.end[one + words - 1])),
                 pa.array(np.add.reduceat(times[lo + w.row[first[order]]], new)), pa.array((key[order[new]] >> shift).astype(np.int64))],
                names=["lang", "phrase", "times", "slot"])

    return (dictionary.select("lang", "chunk", "own", "times", F.xxhash64("lang").alias("mark"))
            .mapInArrow(lambda batches: (out for b in _joined(batches) for out in batch(b)), "lang string, phrase string, times long, slot long"))


def bitmap(slots: DataFrame) -> bytes:
    """A bitmap of ``2 ** FILTER_BITS`` bits (8 MB, whatever the table's size) with the bits of column ``slot`` set."""
    parts = slots.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits")).collect()
    size = len(parts[0]["bits"]) if parts else 1
    whole = bytearray(max(1 << FILTER_BITS - 3, size))
    for p in parts:
        whole[(p["part"] - 1) * size:p["part"] * size] = p["bits"]
    return bytes(whole)


def phrase_counts(dictionary: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of 1 to ``MAX_WORDS`` words that occur at least ``min_count`` times, as ``(lang, phrase, words, a)``."""
    levels, shorter = [], None
    for words in range(1, MAX_WORDS + 1):
        found = materialize(phrases(dictionary, words, shorter).groupBy("lang", "phrase")
                            .agg(F.sum("times").alias("a"), F.min("slot").alias("slot")).filter(F.col("a") >= min_count), "phrases")
        levels.append(found.select("lang", "phrase", F.lit(words).alias("words"), "a"))
        shorter = bitmap(found) if words < MAX_WORDS else None
    one, *more = levels
    for level in more:
        one = one.unionAll(level)
    return one


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of 2 to ``MAX_WORDS`` words of each language, by score: twice the phrase's share among
    the occurrences of its two parts, in millionths, at the cut where it is lowest.

    Reads ``lang`` (NULL: ``und``) and ``text`` (NULL: empty). Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences),
    ``l`` and ``r`` (those of its parts), ``n`` (all words of the language) and ``score``. Phrases that a longer one
    accounts for are left out. Repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    dictionary = materialize(parse(docs).groupBy("lang", "chunk", "own").agg(F.count("*").alias("times")), "chunks")
    sizes = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    counts = phrase_counts(dictionary, min_count)
    found = counts.filter("words > 1")

    cuts = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score, "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = found.filter("words > 2").select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1),
                                                            lambda at: _part(at, F.col("size")))).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    absorbed = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * ABSORBED_PERCENT
    left = scored.join(longest, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False)))

    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    by_slice = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(SLICES))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(by_slice)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    return collocations(load(spark, root, "documents"))
