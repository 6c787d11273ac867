"""Collocations against direct counting. The texts are made up for the tests."""

import random
import re
from collections import Counter

from earshot.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def made_up_texts():
    rng = random.Random(3)
    words = ["the", "of", "new", "york", "city", "É", "x1", "San", "Fran", "cisco", "\x00", "a-b"]
    texts = []
    for k in range(300):
        line = []
        for _ in range(rng.randint(0, 40)):
            line.append(rng.choice(["New York City", "san Fran\tcisco", *words, "rare%d" % rng.randint(0, 500)]))
            if rng.random() < 0.2:
                line[-1] += rng.choice([".", ", ", "!", "\n", "\r", ";;", "  \t "])
        texts.append((k, rng.choice([" ", "  "]).join(line), rng.choice(["en", "de", None])))
    return texts + texts[:40] * 3 + [(900, None, "en"), (901, "", "fr"), (902, "...", "fr"), (None, "the " * 3000, "de"), (903, "to\tend", None)]


def directly(texts, min_count, top):
    found = {}
    for _, text, lang in texts:
        n, counts = found.setdefault(lang or "und", ([0], Counter()))
        for run in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]", run) if w]
            n[0] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, ((n,), f) in found.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in good.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in good.items())
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return rows


def test_phrases_match_direct_counting(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(*t, "x") for t in texts], SCHEMA).repartition(5)
    for min_count, top in ((30, 2000), (4, 25)):
        got = sorted(map(tuple, collocations.collocations(docs, min_count, top).collect()))
        want = sorted(directly(texts, min_count, top))
        assert len(want) > 20 and got == want


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, None, None, "x")], SCHEMA)).count() == 0


def test_chunks_overlap_and_own_every_word_once(spark):
    text = " ".join(f"w{k}" for k in range(400))
    parsed = collocations.parse(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert " ".join(w for r in parsed for w in r["chunk"].split(" ")[:r["own"]]) == text
    assert len(parsed) > 5 and all(len(r["chunk"].split(" ")) == r["own"] + 3 for r in parsed[:-3])
