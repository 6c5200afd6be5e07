"""Phrases whose words follow each other more often than chance.

Texts are parsed into overlapping chunks.  A chunk starts wherever the text's
own words trigger it, so copies of a passage fall into equal chunks wherever they
stand, and the corpus becomes a dictionary of distinct chunks with the number of
times each was parsed.  Phrases are counted inside the distinct chunks, weighted by
that number.  A chunk runs on into the next one by the length of the longest phrase
less a word; a phrase there is counted in the chunk that its first word opens or
continues, and so exactly once.

Longer phrases are only looked for where both shorter ones inside them are
frequent.  Tasks learn this from a bit table of bounded size, in which distinct
phrases may share a bit; that costs some work but never a phrase.

Letters A to Z are lower-cased.  Phrases never cross ``.,;:!?`` or a line end, and
their words are parted by spaces and tabs.  A null language is ``und``.  Null and
empty texts have no words, and an empty table gives no rows.  Repeated rows count
each on their own; columns other than the text and the language are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.word_hashes import chained, mix, slices, words
from voltaic.operators.materialize import stage

LONGEST = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000
#: One word in so many starts a chunk.
CHUNK_WORDS = 16
#: The bit table has 16 bits for each frequent phrase, as far as these allow.
MOST_BITS = 1 << 27
#: Text that a task counts at once, so that repeated phrases leave it as one row.
COUNTED_BYTES = 4_000_000

_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_PARTS = _ENDS | np.isin(np.arange(256), [9, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def _texts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Strings from the given, possibly overlapping, stretches of bytes."""
    ends = np.append(0, np.cumsum(stops - starts))
    places = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], stops - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[places]))


def parse(data: np.ndarray, ends: np.ndarray, overlap: int, every: int = CHUNK_WORDS) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of texts that lie end to end: the text each is from, its words joined by spaces, and how many of them are its own."""
    h, starts, stops, upto = words(data, ends, _PARTS)
    if not len(h):
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int32)
    sizes = stops - starts
    tidy = np.full(sizes.sum() + len(h), 32, np.uint8)
    at = np.cumsum(sizes + 1) - sizes - 1
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    tidy[within + np.repeat(at, sizes)] = _LOWER[data[within + np.repeat(starts, sizes)]]

    breaks = np.append(0, np.cumsum(_ENDS[data]))
    opens = np.append(True, breaks[starts[1:]] > breaks[stops[:-1]])
    opens[upto[:-1][upto[:-1] < len(h)]] = True
    piece_end = np.append(np.flatnonzero(opens)[1:], len(h))[np.cumsum(opens) - 1]
    first = np.flatnonzero(opens | (mix(h) % np.uint64(every) == 0))
    own = np.diff(np.append(first, len(h)))
    last = np.minimum(first + own + overlap, piece_end[first]) - 1
    return np.searchsorted(upto, first, "right") - 1, _texts(tidy, at[first], at[last] + sizes[last]), own.astype(np.int32)


def chunks(docs: DataFrame, longest: int, *, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The dictionary of distinct chunks: ``lang``, ``chunk``, ``own`` words and ``copies``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, 1):
                owner, chunk, own = parse(data, ends, longest - 1)
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(owner)), chunk, pa.array(own)], names=["lang", "chunk", "own"])

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    rows = docs.where(F.length(text_col) > 0).select(lang.alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("copies"))


class Frequent:
    """A bit table that knows all frequent phrases of one length, and takes a few others for frequent."""

    def __init__(self, phrases: DataFrame, size: int, count: int, most_bits: int = MOST_BITS) -> None:
        self.bits = bits = min(most_bits, 1 << max(16, (16 * count).bit_length()))

        def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, data, ends in slices(batch, 0):
                    h, _, _, _ = words(data, ends, _PARTS)
                    # Each row is one phrase, so every size-th run of words is a whole one.
                    slot = np.unique(chained(h, size)[::size] % np.uint64(bits)).astype(np.int64)
                    columns = [pa.array(slot >> 5), pa.array(np.int64(1) << (slot & 31))]
                    yield pa.RecordBatch.from_arrays(columns, names=["cell", "mask"])

        cells = phrases.select("phrase").mapInArrow(marked, "cell long, mask long").groupBy("cell").agg(F.bit_or("mask").alias("mask"))
        found = cells.toArrow()
        self.cells = np.zeros(bits // 32, np.uint32)
        self.cells[found["cell"].to_numpy()] = found["mask"].to_numpy()

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes % np.uint64(self.bits)).astype(np.int64)
        return (self.cells[slot >> 5] >> (slot & 31).astype(np.uint32)) & np.uint32(1) == 1


def count_phrases(dictionary: DataFrame, size: int, shorter: Broadcast[Frequent | None]) -> DataFrame:
    """``lang``, ``phrase`` and ``total``, the occurrences of all phrases of ``size`` words that may be frequent."""

    def counted(table: pa.Table) -> pa.RecordBatch:
        langs = table["lang"].combine_chunks().dictionary_encode()
        batch = table.combine_chunks().to_batches()[0]
        texts = batch.column("chunk")
        ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        h, starts, stops, upto = words(data, ends - ends[0], _PARTS)
        row = np.repeat(np.arange(len(texts)), np.diff(upto))
        place = np.arange(len(h)) - upto[row]
        fits = (place < batch.column("own").to_numpy()[row]) & (np.arange(len(h)) + size <= upto[row + 1])
        at = np.flatnonzero(fits)
        if shorter.value is not None:
            inner = shorter.value.knows(chained(h, size - 1))
            at = at[inner[at] & inner[at + 1]]
        lang = langs.indices.to_numpy()[row[at]]
        keys = chained(h, size)[at] + mix(lang.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        copies = batch.column("copies").to_numpy()[row[at]]
        totals = np.add.reduceat(copies, first) if len(first) else copies
        at = at[first]
        phrases = _texts(data, starts[at], stops[at + size - 1])
        return pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row[at])), phrases, pa.array(totals)], names=["lang", "phrase", "total"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(b.nbytes for b in held) > COUNTED_BYTES:
                yield counted(pa.Table.from_batches(held))
                held = []
        if held:
            yield counted(pa.Table.from_batches(held))

    rows = dictionary.select("lang", "chunk", "own", "copies").mapInArrow(count, "lang string, phrase string, total long")
    return rows.groupBy("lang", "phrase").agg(F.sum("total").alias("total"))


def frequent_phrases(dictionary: DataFrame, longest: int, least_count: int) -> list[DataFrame]:
    """For each number of words from 1: ``lang``, ``phrase`` and ``total`` of the phrases that occur often enough."""
    out: list[DataFrame] = []
    share = dictionary.sparkSession.sparkContext.broadcast
    shorter = share(None)
    for size in range(1, longest + 1):
        counted = count_phrases(dictionary, size, shorter).where(F.col("total") >= least_count)
        out.append(stage(counted, f"phrases-{size}"))
        shorter.destroy()
        number = out[-1].count()
        if not number:
            break
        if size < longest:
            shorter = share(Frequent(out[-1], size, number))
    return out


def _words(phrase: str, count: Column) -> Column:
    """The first ``count`` words of a phrase, or its last ones if the number is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def collocations(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = LONGEST,
    least_count: int = LEAST_COUNT,
    most: int = MOST_PHRASES,
    absorbed_percent: int = 100,
) -> DataFrame:
    """Each language's ``most`` phrases of the highest score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``n`` all words.  A cut parts it in two, which occur
    ``l`` and ``r`` times; the score is ``floor(1000 * a * n / (l * r))`` at the cut
    where that is lowest, of equal ones the first.  A phrase is left out if a longer
    one around it occurs at least ``absorbed_percent`` percent as often.
    """
    dictionary = stage(chunks(docs, longest, text_col=text_col, lang_col=lang_col), "chunks")
    by_size = frequent_phrases(dictionary, longest, least_count)
    sized = [df.withColumn("size", F.lit(k)) for k, df in enumerate(by_size, 1)]
    phrases = reduce(DataFrame.unionByName, sized)
    words_in = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("copies")).alias("n"))

    found = phrases.where("size > 1").withColumnRenamed("total", "a")
    inside = found.where("size > 2").select("lang", F.explode(F.array(_words("phrase", F.col("size") - 1), _words("phrase", 1 - F.col("size")))).alias("phrase"), "a")
    around = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = found.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed_percent} * a")

    part = lambda name, total: phrases.select("lang", F.col("phrase").alias(name), F.col("total").alias(total))
    cuts = alone.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _words("phrase", F.col("cut"))).withColumn("right", _words("phrase", F.col("cut") - F.col("size")))
    parts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(words_in, "lang")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.expr("(a * 1000 * n) div (l * r)")
    parts = parts.select("lang", "phrase", "cut", *[exact(c).alias(c) for c in "alrn"]).withColumn("score", score)
    lowest = parts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", *"alrn")).alias("best")).select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", *[F.col(c).cast("long") for c in [*"alrn", "score"]])
