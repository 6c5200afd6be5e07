"""Corpus operators on odd tables: nulls, empty and very long texts, repeated rows, clashing columns, no rows.

All texts, secrets and turns here are made up for the tests.
"""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltaic.llm import decontamination, language_id, near_duplicates, packing, preference_format, secret_scan, site_quality, warc

LONG = " ".join(f"word{k % 5000} token=abcdef{k % 7}" for k in range(60_000))
SAME = "one and the same text stands here more than once, whatever its id may be"
ROWS = [(1, SAME), (1, SAME), (2, SAME), (3, None), (4, ""), (5, " \n\t"), (6, LONG), (7, LONG + " end"), (None, SAME), (None, None), (8, "é 𝄞 ß")]
#: Names that operators may use themselves.
CLASHES = ["id", "kinds", "found", "host", "path", "lang", "run", "term", "bands", "node", "component", "n_shingles", "payload", "evidence", "part"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").select("*", *[F.lit("clash").alias(c) for c in CLASHES]).repartition(3).cache()


def ids(rows, name="doc_id"):
    return Counter(r[name] for r in rows)


EVERY = Counter(k for k, _ in ROWS)


def test_languages(docs):
    trees = language_id.train(docs.where("doc_id < 6").withColumn("lang", F.when(F.col("doc_id") == 1, "bb").otherwise("aa")))
    rows = language_id.identify(docs, trees).collect()
    assert ids(rows) == EVERY
    # The same text was learned for both languages, more often for one.
    assert len({(r.lang_pred, r.score) for r in rows if r.doc_id in (1, 2)}) == 1
    assert {r.lang_pred for r in rows if r.doc_id in (3, 4, 5)} == {"und"}
    tie = language_id.train(docs.where("doc_id = 2").withColumn("lang", F.explode(F.array(F.lit("bb"), F.lit("aa")))))
    assert {(r.lang_pred, r.score) for r in language_id.identify(docs.where("doc_id = 1"), tie).collect()} == {("aa", 0.5)}
    assert language_id.identify(docs.limit(0), trees).count() == 0


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path).collect()
    assert ids([r for r in rows if r.start == 0]) == EVERY
    whole = Counter()
    for r in rows:
        whole[r.doc_id] += r.length
    assert whole[1] == 2 * whole[2] and whole[3] == whole[4] == 1 and whole[6] > 100_000
    assert packing.pack(docs.limit(0), path).count() == 0


def test_secrets(docs):
    rows = secret_scan.scan(docs).collect()
    assert ids(rows) == EVERY
    assert {len(r.found) for r in rows if r.doc_id not in (6, 7)} == {0}
    assert [sum(s.kind == "assign" for s in r.found) for r in rows if r.doc_id in (6, 7)] == [60_000] * 2
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert ids(rows) == EVERY
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {
        (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 6, False), (8, 8, True), (None, None, True),
    }


def test_quality(docs):
    labels = docs.where("text is not null").withColumn("quality", F.lit(1)).withColumn("toxic", F.lit(None).cast("int"))
    for models in (site_quality.train(labels), site_quality.train(labels.limit(0))):
        rows = site_quality.classify(docs, models).collect()
        assert ids(rows) == EVERY and not any(r.rejected for r in rows)
        assert site_quality.classify(docs.limit(0), models).count() == 0


def test_benchmark_items(docs):
    items = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("item_id"), F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"), "term", "id")
    found = decontamination.find_items(docs, items.where("item_id in (2, 3, 4)")).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(1, 2): 2, (2, 2): 1, (None, 2): 1}


def test_archives(docs, tmp_path):
    pages = docs.withColumnRenamed("doc_id", "page_id").withColumnRenamed("text", "html").withColumn("url", F.lit("u")).where("page_id is not null")
    rows = warc.read_archives(warc.write_archives(warc.with_revisits(pages.union(pages.where("page_id = 6"))), f"file://{tmp_path}/w")).collect()
    assert ids(rows, "page_id") == Counter({k: n for k, n in EVERY.items() if k is not None}) + Counter([6])
    assert all(r.valid and r.refers_to is None for r in rows)


# Preferences


def plain_format(turns):
    """The prompt and both completions of one pair of lists of (role, text)."""
    chosen, rejected = turns
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    show = lambda side: [p for r, t in side for p in ((f"<|im_start|>{r}\n", False), (f"{t}<|im_end|>\n", r == "assistant"))]
    return "".join(t for t, _ in show(chosen[:n])), show(chosen[n:]), show(rejected[n:])


def test_preferences_equal_a_plain_formatter(spark):
    rng = random.Random(8)
    say = lambda: (rng.choice(["user", "assistant", "system"]), rng.choice(["", "yes", "no", "é\n"]))
    pairs = {}
    for k in range(120):
        start = [say() for _ in range(rng.randint(0, 5))]
        pairs[k] = [start + [say() for _ in range(rng.randint(0, 3))] for _ in range(2)]
    pairs[500] = [[("user", "hi"), ("assistant", LONG)], [("user", "hi"), ("assistant", LONG + "!")]]
    rows = [(k, side, n, *turn) for k, both in pairs.items() for side, turns in zip(("chosen", "rejected"), both) for n, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    df = df.select("*", *[F.lit("clash").alias(c) for c in ("chosen", "rejected", "prompt", "part", "slot", "pair", "fork")])
    got = {r.pair_id: (r.prompt, [tuple(p) for p in r.chosen], [tuple(p) for p in r.rejected]) for r in preference_format.format_preferences(df).collect()}
    assert got == {k: plain_format(both) for k, both in pairs.items() if any(both)}


# Pipeline


def test_stages_take_odd_documents(spark, docs, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    stored = spark.read.parquet(f"{root}/documents.parquet")
    odd = docs.select(*[F.col(f.name) if f.name in ("doc_id", "text") else F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema])
    for name, apply in corpus_pipeline.STAGES[:-1]:
        left = apply(spark, odd, root)
        assert left.columns == stored.columns, name
        kept = ids(left.select("doc_id").collect())
        assert kept <= EVERY, name
        # The quality stage judges texts without words by their site, which is a poor one here; later stages leave them alone.
        assert name == "quality" or {1, 3, 4, 5, 8, None} <= set(kept), name
        assert apply(spark, odd.limit(0), root).count() == 0, name
