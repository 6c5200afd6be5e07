"""Packing into the fewest sequences.  All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import best_fit
from voltaic.llm.token_ids import TokenIds


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def naive_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_a_plain_search(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, 200)
    bins = best_fit.best_fit(lengths, 100)
    assert sorted(100 - np.bincount(bins, lengths).astype(int)) == naive_best_fit(lengths.tolist(), 100)


def test_every_id_is_in_one_piece_and_sequences_are_few(spark, tokenizer_path):
    rng = random.Random(3)
    texts = [None, "", " \n ", "x, y", "Ça é <|endoftext|> A", *(" ".join(rng.choices("one two three, four. ünd".split(), k=rng.randint(1, 260))) for _ in range(400))]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, "no id"), (7, texts[7]), (7, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash")).withColumn("node", F.lit(1)).repartition(23)
    got = best_fit.pack(docs, tokenizer_path, capacity=128, spare=1, fan_in=3, group_pieces=150).collect()

    encoder = TokenIds(tokenizer_path)
    expected = defaultdict(int)
    for doc_id, text in rows:
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 128)):
            part = ids[at : at + 128]
            expected[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    pieces = defaultdict(int)
    sequences = defaultdict(list)
    for r in got:
        pieces[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    alone = naive_best_fit([r.length for r in got], 128)
    assert len(sequences) <= 1.02 * len(alone)


def test_documents_that_never_fit_together_end_the_rounds(spark, tokenizer_path):
    docs = spark.createDataFrame([(k, "one " * 70) for k in range(300)], "doc_id long, text string").repartition(10)
    got = best_fit.pack(docs, tokenizer_path, capacity=128, group_pieces=20, fan_in=2).collect()
    assert len({r.sequence_id for r in got}) == len(got) == 300
    assert best_fit.pack(docs.limit(0), tokenizer_path).count() == 0


def test_other_tokenizers_encode_whole_texts(tokenizer_path):
    other = TokenIds(os.path.join(os.path.dirname(tokenizer_path), "byte_bpe_50k.json"))
    text = "Some Words,  with SPACES\n and 123"
    assert TokenIds(tokenizer_path).by_word and not other.by_word
    assert memoryview(other.encode(text)).cast("I").tolist() == other.tokenizer.encode(text, add_special_tokens=False).ids
