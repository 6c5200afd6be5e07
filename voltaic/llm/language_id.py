"""Language identification by prediction with partial matching over bytes.

For each language a tree of byte contexts holds how often each byte followed
the last zero to three bytes in sample texts.  A text's code length under a
language is what an arithmetic coder would spend on its bytes with these
frozen counts: a byte that was seen after the longest known context is coded
there, else an escape is paid and the next shorter context is tried, down to
equal odds for all bytes.  The language with the shortest code wins.

Because counts are frozen, the cost of a byte depends on the longest context
that any tree knows and on the byte alone.  Training turns the trees into one
table of costs, and scoring is two table reads for each byte.

Texts that are null or hold no letter get ``und`` and score 0.  Ties go to the
language that sorts first.  Training rows with a null language or text are
ignored; without any, every text is ``und``.  Repeated rows each get a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
UNDETERMINED = "und"
#: Texts that the trees are learned from, about, for each language.
SAMPLE_TEXTS = 3000
#: A context is kept if it was seen so often.  With the sample's size this bounds the tables.
MIN_COUNT = 8


@dataclass(frozen=True)
class Trees:
    """Costs in bits under frozen counts.

    ``symbol`` maps bytes to the classes that the sample tells apart (bytes
    that it lacks share class 0), ``state`` maps a history of three symbols to
    its longest known context, and ``bits[state, symbol]`` holds one cost for
    each language.
    """

    languages: tuple[str, ...]
    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits for each text and language; the texts lie end to end in ``data``."""
        size = int(self.symbol.max()) + 1
        s = self.symbol[data].astype(np.int32)
        total = np.zeros((len(starts), len(self.languages)))
        history = np.zeros(len(s), np.int32)
        at = np.arange(len(s), dtype=np.int32) - np.repeat(starts, np.diff(np.append(starts, len(s)))).astype(np.int32)
        for back in range(ORDER, 0, -1):
            # Symbol 0 stands for what lies before a text.
            history *= size
            history[back:] += np.where(at[back:] >= back, s[:-back], 0)
        cells = self.state[history] * np.int32(size) + s
        flat = self.bits.reshape(-1, len(self.languages))
        full = np.flatnonzero(np.diff(np.append(starts, len(s))))
        for k in range(len(self.languages)):
            if len(full):
                total[full, k] = np.add.reduceat(flat[cells, k], starts[full], dtype=np.float64)
        return total


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four-byte sequences for each language of a partition."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        texts = batch.column(1).to_pylist()
        for lang in sorted(set(languages)):
            pad = b"\0" * ORDER
            joined = pad + pad.join(t.encode() for t, own in zip(texts, languages) if own == lang)
            b = np.frombuffer(joined, np.uint8).astype(np.uint32)
            grams = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
            found, n = np.unique(grams[b[3:] != 0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"],
            )


def train(labelled: DataFrame, *, sample_texts: int = SAMPLE_TEXTS, min_count: int = MIN_COUNT) -> Trees:
    """Learn the trees from whole texts, about ``sample_texts`` for each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  The sample is drawn
    by a hash of the id, so it is the same in every run.  Only counts of short
    byte sequences reach the driver.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Trees((), np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, sample_texts / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003)
    counts = (
        known.where(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInArrow(_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 1)
        .toArrow()
    )
    languages = tuple(sorted(sizes))
    lang = np.array([languages.index(x) for x in counts["lang"].to_pylist()], np.int64)
    gram, n = counts["gram"].to_numpy(), counts["n"].to_numpy().astype(np.float64)
    return _cost_table(languages, lang, gram, n, min_count)


def _cost_table(languages: tuple[str, ...], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, min_count: int) -> Trees:
    """The cost of every symbol after every kept context, from the shortest contexts up."""
    parts = np.stack([(gram >> shift) & 255 for shift in (24, 16, 8, 0)])
    seen = np.unique(parts[3])
    symbol = np.zeros(256, np.uint8)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    parts = symbol[parts].astype(np.int64)

    bits = [np.full((1, size, len(languages)), np.log2(256.0))]
    state = np.zeros(1, np.int64)  # of histories of the order at hand
    for order in range(ORDER + 1):
        context = np.zeros(len(gram), np.int64)
        for k in range(ORDER - order, ORDER):
            context = context * size + parts[k]
        kept, where = np.unique(context, return_inverse=True)
        weight = np.bincount(where, n)
        strong = weight >= min_count
        number = np.cumsum(strong) - 1
        use = strong[where]
        table = np.zeros((int(strong.sum()), size, len(languages)))
        np.add.at(table, (number[where[use]], parts[3][use], lang[use]), n[use])

        # A context extends the one without its first symbol.
        base = sum(len(b) for b in bits)
        shorter = np.tile(state, size) if order else np.zeros(1, np.int64)
        below = np.concatenate(bits)[shorter[kept[strong]]]
        total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            here = np.log2(total + kinds) - np.log2(table)
            escape = np.where(total > 0, np.log2(total + kinds) - np.log2(np.maximum(kinds, 1)), 0)
        bits.append(np.where(table > 0, here, escape + below))
        state = shorter.copy()
        state[kept[strong]] = base + np.arange(int(strong.sum()))
    return Trees(languages, symbol, state.astype(np.int32), np.concatenate(bits).astype(np.float32))


def identify(docs: DataFrame, trees: Trees, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the language of each whole text, and the posterior odds of it as a share of 1."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, UNDETERMINED], object)
        for whole in batches:
            for batch in _slices(whole):
                texts = batch.column(1)
                ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
                best, score = np.full(len(texts), len(trees.languages)), np.zeros(len(texts))
                if trees.languages:
                    bits = trees.code_lengths(data, (ends[:-1] - ends[0]).astype(np.int64))
                    known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
                    odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
                    best = np.where(known, bits.argmin(1), best)
                    score = np.where(known, odds.max(1) / odds.sum(1), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
                )

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")), has_letter)
    return rows.mapInArrow(scored, "doc_id long, lang_pred string, score double")


def _slices(batch: pa.RecordBatch, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text, to bound the memory for scores."""
    ends = np.frombuffer(batch.column(1).buffers()[1], np.int32, len(batch) + 1, batch.column(1).offset * 4).astype(np.int64)
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
