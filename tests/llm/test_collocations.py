"""Collocations against a plain count.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from voltaic.llm import collocations


def plain(rows, least, most, longest=5):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if " " not in p)
        frequent = {p: a for p, a in f.items() if " " in p and a >= least}
        inside = lambda p, q: p != q and f" {p} " in f" {q} "
        ranked = []
        for p, a in frequent.items():
            if any(inside(p, q) and b >= a for q, b in frequent.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((1000 * a * n // (l * r), k) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), p, a, *cuts[k], n, score))
        out += [(lang, rank, *r[3:]) for rank, r in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(4)
    vocabulary = "ox Elk élan yak gnu 日本 <p> a-b über it's".split(" ") + [f"w{k}" for k in range(12)]
    passage = "the quick ox jumps over w1 w2 w3 and the lazy elk sleeps on"
    texts = []
    for _ in range(300):
        parts = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", "\x0b"]) for w in parts) + rng.choice(["", passage, passage.upper(), f"w5 {passage}"]))
    rows = [(t, rng.choice(["en", "en", "en", "de", None])) for t in texts]
    rows += [("again and again " * 200, "en"), (None, "en"), ("", "fr"), (" .,", "it"), ("w1", None), *rows[:20]]
    df = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash")).withColumn("own", F.lit(1)).repartition(7)
    got = collocations.collocations(df, least_count=6, most=60).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 6, 60)
    assert collocations.collocations(df.limit(0)).count() == 0


def test_a_crowded_bit_table_loses_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(collocations.Frequent.__init__, "__defaults__", (64,))
    rng = random.Random(5)
    rows = [(" ".join(f"w{rng.randint(0, 30)}" for _ in range(50)), "en") for _ in range(100)]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), least_count=4, most=500).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 4, 500)
