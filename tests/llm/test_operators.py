"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, secrets and turns here are made up for the tests.
"""

import io
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    preference_format,
    secret_scan,
    site_quality,
    vector_search,
    warc,
)

SYLLABLES = {"aa": "ta ke lo mi sur ven dor al".split(), "bb": "ßch zwo gröt um pfi käs rel ost".split()}


def sentence(rng, lang="aa", n=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def text_of(rng, lang="aa", sentences=8):
    return " ".join(sentence(rng, lang) for _ in range(sentences))


def docs_of(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


# Vector search


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.2, (300, 8)))]
    vectors += [(300 + i, vectors[7][1]) for i in range(40)]  # a common vector
    vectors += [(400, None), (401, [0.1] * 7 + [None]), (402, [float("nan")] * 8), (403, []), (404, [1e30] * 8), (5, vectors[5][1])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("id", F.lit("clash"))
    got = {}
    for r in vector_search.top_k(df, df.where("vec_id % 20 = 0"), 5, index_block=64, query_block=8).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [min(2**63 - 1, int(np.floor(256 * x))) for x in v] for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 20 == 0):
        scores = {i: min(2**63 - 1, max(-(2**63), sum(a * b for a, b in zip(whole[q], v)))) for i, v in whole.items() if i != q and i != 404}
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:5]
        assert [h for h in got[q] if h[0] != 404][:4] == best[:4]
    assert vector_search.top_k(df.limit(0), df.limit(0)).count() == 0


# Preferences


def test_preferences_share_the_longest_prefix(spark):
    say = lambda side, *turns: [("p", side, k, r, t) for k, (r, t) in enumerate(turns)]
    rows = say("chosen", ("user", "hi"), ("assistant", "yes"), ("user", "more"), ("assistant", "fine"))
    rows += say("rejected", ("user", "hi"), ("assistant", "yes"), ("user", "more"), ("assistant", "bad"), ("user", None))
    rows += [("same", side, 0, "user", "x") for side in ("chosen", "rejected")] + [("one", "chosen", None, None, "y")]
    df = spark.createDataFrame(rows + rows[:2], "pair_id string, side string, turn long, role string, text string")
    got = {r.pair_id: r for r in preference_format.format_preferences(df).collect()}
    p = got["p"]
    assert p.prompt == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in (("user", "hi"), ("assistant", "yes"), ("user", "more")))
    assert [tuple(x) for x in p.chosen] == [("<|im_start|>assistant\n", False), ("fine<|im_end|>\n", True)]
    assert [x.trained for x in p.rejected] == [False, True, False, False]
    assert got["same"].prompt and not got["same"].chosen and not got["same"].rejected
    assert [x.text for x in got["one"].chosen] == ["<|im_start|>unknown\n", "y<|im_end|>\n"]
    assert preference_format.format_preferences(df.limit(0)).count() == 0


def test_long_conversations_go_on_in_parts(spark):
    df = spark.range(600).select(
        F.lit("p").alias("pair_id"), F.explode(F.array(F.lit("chosen"), F.lit("rejected"))).alias("side"), F.col("id").alias("turn"),
        F.lit("user").alias("role"), F.when((F.col("id") < 300) | (F.col("side") == "chosen"), "a").otherwise("b").alias("text"),
    )
    parts = preference_format.format_preferences(df).orderBy("part").collect()
    assert [(p.prompt.count("user"), len(p.chosen) // 2, len(p.rejected) // 2) for p in parts] == [(256, 0, 0), (44, 212, 212), (0, 88, 88)]


# Archives


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 700
    rows = [(1, "http://a/ b\r\nX: 1", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (9, "u", long), (6, "u", "x" * 400_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    stored = warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/w")
    got = {r.page_id: r for r in warc.read_archives(stored).collect()}
    assert len(got) == 7 and all(r.valid for r in got.values())
    assert {i: r.refers_to for i, r in got.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None, 6: None}
    assert got[1].payload_bytes == 1400 and got[1].payload_digest == got[9].payload_digest
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), f"file://{tmp_path}/e")).count() == 0


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    for k in range(3):
        warc.write_record(out, {"WARC-Type": "response"}, b"\r\n\r\n" * k)
    assert [b for _, b in warc.records_of(out.getvalue())] == [b"\r\n\r\n" * k for k in range(3)]
    with pytest.raises(warc.WarcError):
        warc.records_of(out.getvalue()[:-9])
    with pytest.raises(warc.WarcError):
        warc.records_of(__import__("gzip").compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"))


# Benchmark items


def test_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(3)
    items = [(k, text_of(rng, "aa", 3), sentence(rng, "aa", 5)) for k in range(30)] + [(98, None, None), (99, text_of(rng, "aa", 14), "")]
    rows = [(k, text_of(rng, "aa", rng.randint(1, 30))) for k in range(60)] + [(90, None), (91, "")]
    rows += [(100 + k, f"{text_of(rng, 'bb', k)} {items[k][1]} {items[k][2]} {text_of(rng, 'bb', 3)}") for k in range(30)]
    rows += [(200, items[4][1].upper().replace(" ", "!! ") + " " + items[4][2]), (201, items[99 - 68][1]), (202, items[5][1])]
    found = decontamination.find_items(docs_of(spark, rows), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100 + k, k) for k in range(30)} | {(200, 4), (201, 99)}


def test_items_of_one_text_are_found_with_an_edit_or_without_the_end(spark):
    rng = random.Random(4)
    texts = [f"{text_of(rng, 'aa', 3)} {sentence(rng, 'aa', 6)}" for _ in range(4)]
    items = decontamination.split_items(docs_of(spark, list(enumerate(texts)), "item_id long, text string"))
    around = lambda text: f"{text_of(rng, 'bb', 4)} {text} {text_of(rng, 'bb', 4)}"
    changed = texts[0].split()
    changed[-3] = "other"
    rows = [(0, around(" ".join(changed))), (1, around(" ".join(texts[1].split()[:-6]))), (2, around(texts[2])), (3, around(sentence(rng)))]
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs_of(spark, rows), items).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_short_answers_are_measured_by_words_in_order():
    part, text = (decontamination.word_hashes(t) for t in ("a b c d e f", "x y a b q d e f z"))
    assert decontamination.overlap(part, text) == 1 - 1 / 6
    assert decontamination.overlap(part, text[:0]) == 0 and decontamination.overlap(part[:0], text) == 1


def test_items_are_found_across_the_edge_of_a_run(spark):
    common, rare = " ".join(f"c{j}" for j in range(10)), lambda k, n: " ".join(f"r{k}w{j}" for j in range(n))
    items = [(k, f"{common if k % 2 else ''} {rare(k, 10)}", "") for k in range(40)]
    before = " ".join(f"f{j}" for j in range(decontamination.ENTRY_WORDS - 10))
    rows = [(k, f"{before} {common} {rare(k, 6)}") for k in (1, 3)]
    found = decontamination.find_items(docs_of(spark, rows), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 3)}


def test_scores_do_not_depend_on_how_items_are_split(spark):
    rng = random.Random(6)
    texts = [text_of(rng, "aa", rng.randint(1, 6)) for _ in range(40)]
    items = spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], "item_id long, question string, answer string").withColumn("part", F.lit("clash"))
    docs = docs_of(spark, [(k, f"{text_of(rng, 'bb', 2)} {t[: len(t) * 9 // 10]}") for k, t in enumerate(texts)]).withColumn("term", F.lit(1))
    found = [sorted(tuple(r) for r in decontamination.find_items(docs, items, index_items=n).collect()) for n in (1000, 9)]
    assert len(found[0]) == 40 and [r[:2] for r in found[0]] == [r[:2] for r in found[1]]
    assert np.allclose([r[2] for r in found[0]], [r[2] for r in found[1]])
    assert decontamination.find_items(docs.limit(0), items).count() == decontamination.find_items(docs, items.limit(0)).count() == 0


def test_wand_finds_what_a_full_search_finds():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(3, 20))), "") for k in range(200)]
    index = decontamination.ItemIndex(items, 0.5)
    for _ in range(50):
        terms = np.unique(index.lookup(decontamination.word_hashes(" ".join(rng.choices(vocabulary, k=25))))[1])
        score = np.zeros(len(index.item_of))
        for t in terms:
            a, b = index.starts[t : t + 2]
            score[index.entry[a:b]] += index.weight[a:b]
        full = {int(e) for e in np.flatnonzero(score >= 0.5)}
        assert {e for e, _ in index.search(terms)} == full
        if full:
            assert len(index.screen(np.zeros(len(terms), np.int64), terms))


# Languages


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    rows = [(k, text_of(rng, lang, 2), lang) for k in range(300) for lang in [rng.choice(["aa", "bb"])]]
    df = docs_of(spark, rows, "doc_id long, text string, lang string")
    trees = language_id.train(df.where("doc_id % 3 > 0"))
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 !!", None), (903, "ta" * 300_000, None)]
    got = {r.doc_id: r for r in language_id.identify(docs_of(spark, rows + odd, "doc_id long, text string, lang string"), trees).collect()}
    assert np.mean([got[k].lang_pred == lang for k, _, lang in rows if k % 3 == 0]) > 0.97
    assert [got[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    untrained = language_id.identify(df, language_id.train(df.limit(0)))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


# Packing


@pytest.mark.parametrize("seed", range(5))
def test_windows_are_full_and_hold_every_id_once(seed):
    rng = random.Random(seed)
    lengths = [int(rng.paretovariate(0.7) * 20) % 30_000 + 1 for _ in range(rng.randint(0, 300))]
    windows = list(packing.fill_windows(lengths))
    pieces = sorted(p for w in windows for p in w)
    for doc, own in itertools.groupby(pieces, key=lambda p: p[0]):
        at = 0
        for _, start, length in own:
            assert start == at and length > 0
            at += length
        assert at == lengths[doc]
    sizes = [sum(p[2] for p in w) for w in windows]
    assert sum(sizes) == sum(lengths) and all(s & (s - 1) == 0 and s <= 4096 for s in sizes)


def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "Don't, Σίσυφος ΣΑΣ. İstanbul é É", "a b\x1cc <|endoftext|> A<|x", "x" * 9000, "日本語 テキスト 12345", *(text_of(rng, "bb", 40) for _ in range(6))]
    rows = packing.pack(docs_of(spark, list(enumerate(texts))), path).collect()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == k)
        assert own == [(s, n, zlib.crc32(ids[s : s + n].tobytes()), len(ids)) for s, n, _, _ in own]
        assert sum(r[1] for r in own) == len(ids)


# Repeated passages


def test_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(11)
    passage, own = text_of(rng, "aa", 6), [text_of(rng, "bb", 12) for _ in range(40)]
    inside = lambda k: f"{own[k][:200]} {passage} {own[k][200:]}"
    rows = [(k, inside(k) if k % 2 else own[k]) for k in range(40)] + [(50, inside(1)), (51, None), (52, ""), (None, passage), (53, "Short line.\nShort line.")]
    df = docs_of(spark, rows).withColumn("id", F.lit(1)).withColumn("place", F.lit("clash"))
    left = {r.doc_id: r.text for r in line_dedup.delete_repeated(df).collect()}
    middle = " ".join(passage.split()[12:-12])
    assert [k for k, t in left.items() if k is not None and middle in (t or "")] == [1]
    assert all(left[k] == own[k] for k in range(0, 40, 2)) and left[None] == passage
    assert 50 not in left and left[51] is None and left[52] == "" and left[53] == rows[-1][1]
    assert all(own[k][-300:] in left[k] for k in range(1, 40, 2))


def test_repeated_and_swapped_passages_go(spark):
    rng = random.Random(12)
    one, two, own = text_of(rng, "aa", 6), text_of(rng, "aa", 8), [text_of(rng, "bb", 6) for _ in range(4)]
    rows = [(1, f"{one}\n{own[0]}\n{two}"), (2, f"{one}\n{own[1]}\n{one}"), (3, f"{two}\n{own[2]}\n{one}"), (4, own[3])]
    left = {r.doc_id: r.text.strip() for r in line_dedup.delete_repeated(docs_of(spark, rows)).collect()}
    assert left == {1: rows[0][1], 2: own[1], 3: own[2], 4: own[3]}


def test_lines_known_from_different_documents_stay(spark):
    """Ten documents each hold another line of a passage, but none of them the passage."""
    rng = random.Random(13)
    lines = [" ".join(sentence(rng).split()[:6]) + "." for _ in range(10)]
    rows = [(k, f"{text_of(rng, 'bb', 3)}\n{line}\n{text_of(rng, 'bb', 3)}") for k, line in enumerate(lines)] + [(10, "\n".join(lines))]
    assert sorted(tuple(r) for r in line_dedup.delete_repeated(docs_of(spark, rows)).collect()) == rows


def plain_deletion(rows, least):
    """Every run of lines with enough words that an earlier document holds, found by comparing all pairs."""
    cut = {}
    for k, (_, text) in enumerate(rows):
        raw = (text or "").encode()
        h, count, starts, _ = line_dedup.cut_lines(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        cut[k] = h.tolist(), count.tolist(), [*starts.tolist(), len(raw)], raw
    out = []
    for k, (own, text) in enumerate(rows):
        h, count, edges, raw = cut[k]
        gone = set()
        for other, (earlier, _) in enumerate(rows):
            if own is None or earlier is None or earlier >= own:
                continue
            theirs = cut[other][0]
            for i, j in itertools.product(range(len(h)), range(len(theirs))):
                n = 0
                while i + n < len(h) and j + n < len(theirs) and h[i + n] == theirs[j + n]:
                    n += 1
                if sum(count[i : i + n]) >= least:
                    gone.update(range(i, i + n))
        left = (raw[: edges[0]] + b"".join(raw[edges[i] : edges[i + 1]] for i in range(len(h)) if i not in gone)).decode()
        if not gone or left.strip():
            out.append((own, left if gone else text))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_deletion_equals_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    pool = [sentence(rng, n=rng.randint(3, 9)) for _ in range(12)]
    passages = [" ".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(8)]
    rows = []
    for k in range(60):
        parts = [rng.choice(passages + pool + [sentence(rng, "bb")]) for _ in range(rng.randint(0, 6))]
        rows.append((rng.choice([k, k, k, k // 2, None]), rng.choice(["\n", " ", "  "]).join(parts)))
    rows += [rows[3], rows[3], (70, None), (71, passages[0] * 40)]
    df = docs_of(spark, rows).withColumn("run", F.lit("clash")).withColumn("text_hash", F.lit(None).cast("int")).repartition(5)
    got = line_dedup.delete_repeated(df, least_words=20).select("doc_id", "text").collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_deletion(rows, 20)
    assert line_dedup.delete_repeated(df.limit(0)).count() == 0


def test_moved_and_repeated_lines_form_blocks_of_their_own():
    common = {(0, 5), (1, 6), (2, 0), (3, 7), (4, 8), (6, 7), (7, 8)}
    assert line_dedup.patience_blocks(common) == [(0, 5, 2), (2, 0, 1), (3, 7, 2), (6, 7, 2)]


# Quality


def test_quality_of_held_out_texts_and_sites(spark):
    rng = random.Random(13)
    rows = []
    for k in range(600):
        kind = rng.choice(["good", "good", "good", "shout", "rude"])
        text = text_of(rng, "aa", 6)
        text = text.upper().replace(" ", "!! ") if kind == "shout" else text.replace(".", " dolt.", 2) if kind == "rude" else text
        rows.append((k, text, f"h{k % 4}", "p", int(kind != "shout"), int(kind == "rude")))
    schema = "doc_id long, text string, host string, path string, quality int, toxic int"
    df = docs_of(spark, rows, schema)
    models = site_quality.train(df.where("doc_id % 2 = 0"))
    odd = docs_of(spark, [(900, None, None, None, None, None), (901, "", "new", "p", None, None)], schema)
    got = {r.doc_id: r for r in site_quality.classify(df.unionByName(odd), models).collect()}
    assert np.mean([got[r[0]].rejected == (r[4] == 0 or r[5] == 1) for r in rows if r[0] % 2]) > 0.97
    assert not got[900].rejected and not got[901].rejected and len(got) == 602
    assert not any(r.rejected for r in site_quality.classify(df, site_quality.train(df.limit(0))).collect())


def test_sparse_sites_are_shrunk_toward_all(spark):
    hosts = spark.createDataFrame([("a", 90.0, 100), ("b", 10.0, 100), ("c", 50.0, 100), ("d", 1.0, 1)], "host string, bad double, n long")
    rate, strength = site_quality.prior(hosts)
    assert abs(rate - 151 / 301) < 1e-9 and strength == site_quality.LEAST_SHRINK


# Secrets


def test_secrets_match_plain_search(spark):
    rng = random.Random(17)
    bits = ["password", "passwd", "SECRET", "Token", "apikey", "API_key", "=", ":", " ", '"', "'", "AKIA", "X9" * 9, "ab12" * 7, "é", "𝄞", "\n", "abcdef", "zz"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(300)] + [None, "token=token: abcdef", "AKIA" + "Q" * 16, "a" * 50_000]
    got = {r.doc_id: r.found for r in secret_scan.scan(docs_of(spark, list(enumerate(texts))), secret_scan.BASE_RULES).collect()}
    for k, text in enumerate(texts):
        want = sorted(
            (m.start(), n, m.end(), rule.kind)
            for n, rule in enumerate(secret_scan.BASE_RULES)
            for m in re.finditer(rule.pattern, text or "")
            if len(m.group(rule.group)) >= rule.least
        )
        assert [tuple(s) for s in got[k]] == want, text


def test_trigram_queries():
    assert secret_scan.trigram_query("(abcd|xyz)?") is None
    assert secret_scan.trigram_query("[0-9a-f]{24,}") is None
    assert secret_scan.trigram_query("(ABcd|xy_?zuv)=") == [frozenset({"abc", "bcd", "cd="}), frozenset({"zuv", "uv="})]


# Near duplicates


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(19)
    rows = []
    for _ in range(25):
        base = text_of(rng, "aa", rng.randint(1, 10)).split()
        for _ in range(rng.choice([1, 2, 5])):
            copy = [w if rng.random() > 0.03 else "new" + str(rng.random()) for w in base]
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, "two words"), (2003, "TWO\twords"), (2004, "two"), (2005, rows[0][1]), (None, rows[0][1])]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(spark, rows)).collect()}
    sets, group = {}, {}
    for k, text in rows[:-1]:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        group[k] = {k}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            both = group[a] | group[b]
            for k in both:
                group[k] = both
    assert {k: (len(sets[k]), min(group[k])) for k in sets} == {k: (got[k].n_shingles, got[k].component_id) for k in sets}
    assert got[None].kept and near_duplicates.near_duplicates(docs_of(spark, [])).count() == 0


def test_pairs_in_a_large_group_on_one_template_are_linked(spark):
    # All texts are 71 % similar to each other, and 76 % to their one true match.
    template = [f"t{k}" for k in range(100)]
    own = lambda k: [f"p{k // 2}w{j}" for j in range(4)] + [f"d{k}w{j}" for j in range(16)]
    rows = [(k, " ".join(template + own(k))) for k in range(400)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs_of(spark, rows)).collect()}
    assert got == {k: k - k % 2 for k in range(400)}


def test_second_pass_pairs_components_in_shared_buckets(spark):
    members = spark.createDataFrame([(1, [1, 2]), (2, [1, 9]), (3, [7, 8]), (4, [1, 5]), (5, [6, 5])], "id long, bands array<long>")
    found = spark.createDataFrame([(4, 1), (5, 1)], "id long, component long")
    assert {tuple(r) for r in near_duplicates.unsettled(members, found).collect()} == {(1, 1), (2, 2), (4, 1)}
    # The second set of 2 is another text under the same id.
    sets = [(1, 1, range(20)), (2, 2, range(2, 22)), (2, 2, range(50, 70)), (3, 3, range(10, 30)), (4, 1, range(20)), (5, 5, range(52, 72))]
    pairs = near_duplicates.cross_pairs(spark.createDataFrame([(i, c, list(s)) for i, c, s in sets], "id long, component long, shingles array<long>"))
    assert {(1, 2), (2, 4), (2, 5)} <= {tuple(r) for r in pairs.collect()} <= {(1, 2), (2, 4), (2, 5), (2, 3)}


def test_chains_become_one_component(spark):
    from voltaic.llm.components import components

    links = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(k, 0) for k in range(1, 41)} | {(101, 100)}
