"""Delete passages that an earlier document already holds, by aligning pairs of documents.

A text is cut into lines: at line feeds, and within them after sentences and
after certain words, wherever four words or more have passed.  A cut depends on
the words next to it alone, so a passage is cut alike in any paragraph.

A single line may stand in many unrelated documents, while a run of lines with
``least_words`` words in all is rare.  Every such run that several documents hold
pairs its later holders with the first one.  The number of pairs so grows with the
lines and not with the square of a group, and any passage of that length which
two documents share leads to an earlier document that holds it.

The lines that a pair has in common are aligned as in a patience diff: lines that
occur once on both sides are anchors, the longest series of anchors in the same
order stays, and each grows into a block.  What is left over, moved or repeated
text, forms blocks of its own.  The blocks are deleted from the later document,
whose other lines stay as they are.

The later document is the one with the larger id.  Null and empty texts, rows
without an id and lines without words are left alone.  Rows that share an id
are never compared with each other.  An empty table gives no rows.  Columns other
than the text are kept, whatever their names.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from voltaic.llm.word_hashes import give_back_memory, mix, slices, words
from voltaic.operators.materialize import stage

PART_WORDS = 4
#: Within a sentence, one word in so many ends a line.
CUT_ONE_IN = 16
LEAST_WORDS = 30
#: Deleted blocks that may be broadcast.
BROADCAST_BLOCKS = 1_000_000
_STEP = 0x9E3779B97F4A7C15


def cut_lines(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of texts that lie end to end: hash, number of words, byte where each starts, and the text it is in."""
    h, starts, stops, upto = words(data, ends)
    if not len(h):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    number = np.arange(len(h))
    feeds = np.append(0, np.cumsum(data == 10))
    line_end = np.append(feeds[starts[1:]] > feeds[stops[:-1]], True)
    line_end[upto[1:][upto[1:] > 0] - 1] = True
    part_end = line_end | np.isin(data[stops - 1], np.frombuffer(b".!?", np.uint8)) | (h % np.uint64(CUT_ONE_IN) == 0)
    previous = np.maximum.accumulate(np.append(-1, np.where(part_end, number, -1)[:-1]))
    last = np.flatnonzero(line_end | (part_end & (number - previous >= PART_WORDS)))
    first = np.append(0, last[:-1] + 1)
    # A line's hash is made of its words' hashes, whose weights depend on the place in the line.
    place = number - np.repeat(first, last - first + 1)
    total = np.add.reduceat(mix(h + place.astype(np.uint64) * np.uint64(_STEP)), first)
    return mix(total), last - first + 1, starts[first], np.searchsorted(upto, first, "right") - 1


def rare_runs(words_in: np.ndarray, owner: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest runs with enough words, from each line on and up to each line.

    Together they cover every longer run whose lines they are taken from.
    """
    upto = np.cumsum(words_in)
    before = upto - words_in
    number = np.arange(len(words_in))
    last = np.searchsorted(upto, before + least_words)
    first = np.searchsorted(before, upto - least_words, "right") - 1
    inside = np.append(owner, -1)
    onward = inside[last] == owner
    # The shortest run up to a line is often also the shortest from its first line on.
    back = (first >= 0) & (owner[first] == owner) & (last[first] != number)
    return np.append(number[onward], first[back]), np.append(last[onward], number[back])


def run_hashes(h: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of runs of lines."""
    out = (last - first).astype(np.uint64)
    todo, at = np.arange(len(first)), first.copy()
    while len(todo):
        out[todo] = mix(out[todo] * np.uint64(_STEP) + h[at])
        more = at < last[todo]
        todo, at = todo[more], at[more] + 1
    return out


def runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``run`` (hash), ``id``, ``text_hash``, ``place`` (number of the first line in its text) and ``lines``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, 2):
                h, count, _, owner = cut_lines(data, ends)
                first, last = rare_runs(count, owner, least_words)
                row = pa.array(owner[first])
                place = first - np.searchsorted(owner, owner[first])
                columns = [run_hashes(h, first, last).view(np.int64), rows.column(0).take(row), rows.column(1).take(row), place.astype(np.int32), (last - first + 1).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["run", "id", "text_hash", "place", "lines"])

    rows = docs.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "run long, id long, text_hash int, place int, lines int")


def patience_blocks(common: set[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Aligned blocks of a pair as (place, place in the other, lines), from its common lines as pairs of places."""
    left = set(common)

    def grown(mine: int, theirs: int) -> tuple[int, int, int]:
        start = stop = 0
        while (mine + start - 1, theirs + start - 1) in left:
            start -= 1
        while (mine + stop, theirs + stop) in left:
            stop += 1
        left.difference_update((mine + k, theirs + k) for k in range(start, stop))
        return mine + start, theirs + start, stop - start

    mine, theirs = (Counter(places) for places in zip(*common))
    anchors = sorted(pair for pair in common if mine[pair[0]] == theirs[pair[1]] == 1)
    blocks = [grown(*anchor) for anchor in _longest_rising(anchors) if anchor in left]
    return blocks + [grown(*pair) for pair in sorted(left) if pair in left]


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs, sorted by their first places, whose second places rise too."""
    tails: list[int] = []  # for series of each length, the least place they can end at
    ends: list[int] = []
    before: list[int] = []
    for k, (_, place) in enumerate(pairs):
        n = bisect_left(tails, place)
        tails[n : n + 1] = [place]
        ends[n : n + 1] = [k]
        before.append(ends[n - 1] if n else -1)
    out = []
    k = ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def repeated_blocks(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages to delete: ``id``, ``text_hash``, ``place`` and number of ``lines``, with ``first_id`` and ``first_place``, where they stay."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (own, text, first), pair in groupby(_rows(batches), key=itemgetter(0, 1, 2)):
            common = {(place + k, first_place + k) for _, _, _, place, first_place, lines in pair for k in range(lines)}
            out += [(own, text, first, *block) for block in patience_blocks(common)]
            if len(out) > 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    found = stage(runs(docs, id_col, text_col, least_words), "line-runs")
    firsts = (
        found.groupBy("run")
        .agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last_id"))
        .where("first.id < last_id")
        .select("run", F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place"))
    )
    shared = found.join(firsts, "run").where("id > first_id").select("id", "text_hash", "first_id", "place", "first_place", "lines")
    # A pair is aligned in one task; the documents that a common first holder is paired with are spread over all.
    ordered = shared.repartition("id").sortWithinPartitions("id", "text_hash", "first_id")
    return ordered.mapInArrow(align, _BLOCKS)


_BLOCKS = "id long, text_hash int, first_id long, place int, first_place int, lines int"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32()}
    columns = [c.split() for c in _BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for (_, kind), values in zip(columns, zip(*rows))], names=[name for name, _ in columns])


def delete_repeated(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without their repeated passages; those of which nothing is left go."""
    blocks = repeated_blocks(docs, id_col=id_col, text_col=text_col, least_words=least_words)
    by_text = blocks.groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"))
    gone = stage(by_text.agg(F.collect_set(F.struct("place", "lines")).alias("__blocks")), "repeated-lines")
    # Some tens of MB at most may be broadcast, however many blocks a text has.
    blocks_in_all = gone.agg(F.sum(F.size("__blocks"))).first()[0] or 0
    small = F.broadcast(gone) if blocks_in_all <= BROADCAST_BLOCKS else gone
    rows = docs.join(small, (F.col(id_col) == F.col("__id")) & (F.hash(text_col) == F.col("__hash")), "left")
    # Only texts that change go through Python.
    changed = F.when(F.col("__id").isNotNull(), F.col(text_col))
    return (
        rows.withColumn("__left", without_blocks(changed, F.transform("__blocks", lambda b: b["place"]), F.transform("__blocks", lambda b: b["lines"])))
        .where("__id is null or trim(__left) <> ''")
        .withColumn(text_col, F.coalesce("__left", text_col))
        .select(docs.columns)
    )


@F.arrow_udf(StringType())
def without_blocks(texts: pa.Array, places: pa.Array, lines: pa.Array) -> pa.Array:
    """Texts without the given blocks of lines; null for null."""
    left = [_without(text.as_py(), zip(p.as_py(), n.as_py())) if text.is_valid else None for text, p, n in zip(texts, places, lines)]
    give_back_memory()
    return pa.array(left, pa.string())


def _without(text: str, blocks: Iterable[tuple[int, int]]) -> str:
    raw = text.encode()
    _, _, starts, _ = cut_lines(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    edges = [*starts.tolist(), len(raw)]
    gone = {place + k for place, lines in blocks for k in range(lines)}
    left = [raw[edges[k] : edges[k + 1]] for k in range(len(starts)) if k not in gone]
    return (raw[: edges[0]] + b"".join(left)).decode()
