"""Find benchmark items in training documents with a BM25 index of the items.

The index holds the items, cut into entries of at most 64 words, since they
are few next to the documents.  Every passage of every document is a query: two
neighbouring runs of 64 words, so that any entry lies whole in some passage.
Scores are BM25 scores as a share of the entry's score for its own text.

Block-max WAND retrieves all entries above a threshold: it skips entries that
the largest weights of whole posting lists, and then of their blocks, cannot
lift above it.  A screen over all passages of a batch comes first.  It adds up
the weights of an entry's rarer words alone; the words it leaves out weigh less
than half the threshold, so a passage below the other half cannot reach it.

A retrieved item counts as found if the document holds enough of both its
question and its answer.  Where the two are only guessed from one text, enough of
the whole text will do.  What a document holds of a text is the share of its word
sequences or, as one changed word breaks several of them, of its words in order.

Null and empty texts match nothing, and an item without words is never found.
An empty part of an item counts as present.  Rows with a repeated id are
searched each.  Either table may be empty.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.word_hashes import NO_LETTERS, chained, slices, words
from voltaic.operators.materialize import stage

ENTRY_WORDS = 64
THRESHOLD = 0.6
LEAST_OVERLAP = 0.7
OVERLAP_WORDS = 5
BLOCK_POSTINGS = 32
#: Items in one index.  More items make several indexes, each searched with every document.
INDEX_ITEMS = 100_000
K1, B = 1.2, 0.75


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(data, np.array([0, len(data)]), NO_LETTERS)[0]


def entries_of(question: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
    """An item's words, cut into entries."""
    h = np.concatenate([question, answer])
    return [h[a : a + ENTRY_WORDS] for a in range(0, len(h), ENTRY_WORDS)]


@dataclass(frozen=True)
class EntryStatistics:
    """Number of entries and of their words, and how many entries hold each of some terms (sorted)."""

    entries: int
    words: float
    terms: np.ndarray
    holding: np.ndarray


class ItemIndex:
    """Posting lists of item entries with the largest weight of each list and of each of its blocks.

    Items are tuples of id, question, answer and, if it is known, whether the two were parted by a guess.
    ``statistics`` describe all items, of which these may be a part.
    """

    def __init__(self, items: list[tuple], threshold: float = THRESHOLD, statistics: EntryStatistics | None = None) -> None:
        self.threshold = threshold
        self.parts = [tuple(map(word_hashes, item[1:3])) for item in items]
        self.guessed = [any(item[3:]) for item in items]
        self.ids = [item[0] for item in items]
        entries = [(k, h) for k, part in enumerate(self.parts) for h in entries_of(*part)]
        self.item_of = np.array([k for k, _ in entries], np.int64)
        rows = [np.unique(h, return_counts=True) for _, h in entries]
        self.terms, term = np.unique(np.concatenate([r[0] for r in rows] or [np.zeros(0, np.uint64)]), return_inverse=True)
        entry = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        count = np.concatenate([r[1] for r in rows] or [np.zeros(0)])
        length = np.bincount(entry, count, len(rows))
        own = EntryStatistics(len(rows), length.sum(), self.terms, np.bincount(term, minlength=len(self.terms)))
        known = statistics or own
        df = known.holding[np.searchsorted(known.terms, self.terms)]
        idf = np.log1p((known.entries - df + 0.5) / (df + 0.5))
        weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[entry] * known.entries / max(known.words, 1)))
        weight /= np.bincount(entry, weight, len(rows))[entry]

        order = np.lexsort((entry, term))
        self.entry, self.weight = entry[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self.most = [float(self.weight[a:b].max()) for a, b in zip(self.starts[:-1], self.starts[1:])]
        # Blocks do not reach from one list into the next.
        blocks = -(-np.diff(self.starts) // BLOCK_POSTINGS)
        self.first_block = np.append(0, np.cumsum(blocks))
        block_starts = np.repeat(self.starts[:-1] - BLOCK_POSTINGS * self.first_block[:-1], blocks) + BLOCK_POSTINGS * np.arange(blocks.sum())
        self.block_most = np.maximum.reduceat(self.weight, block_starts).tolist() if len(self.weight) else []
        # The screen keeps, of each entry, all but its lightest words.
        light = np.lexsort((weight, entry))
        before = np.cumsum(weight[light])
        firsts = np.searchsorted(entry[light], np.arange(len(rows)))
        before -= np.repeat(before[firsts] - weight[light][firsts], np.diff(np.append(firsts, len(entry))))
        rare = np.zeros(len(entry), bool)
        rare[light] = before >= threshold / 2 - 1e-9
        order = np.lexsort((entry[rare], term[rare]))
        self.rare_entry, self.rare_weight = entry[rare][order], weight[rare][order]
        self.rare_starts = np.searchsorted(term[rare][order], np.arange(len(self.terms) + 1))

    def lookup(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and terms of the words that the index knows."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        term = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[term] == h)
        return at, term[at]

    def screen(self, run: np.ndarray, term: np.ndarray) -> np.ndarray:
        """First runs of the passages that can reach the threshold; words are given by run and term."""
        n = self.rare_starts[term + 1] - self.rare_starts[term]
        run, term, n = run[n > 0], term[n > 0], n[n > 0]
        key = np.unique(run * len(self.terms) + term)
        run, term = key // len(self.terms), key % len(self.terms)
        n = self.rare_starts[term + 1] - self.rare_starts[term]
        posting = np.repeat(self.rare_starts[term] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        pair = np.repeat(run, n) * len(self.item_of) + self.rare_entry[posting]
        pair, where = np.unique(pair, return_inverse=True)
        total = np.bincount(where, self.rare_weight[posting], len(pair))
        # A passage is a run and the next one.
        after = np.minimum(np.searchsorted(pair, pair + len(self.item_of)), max(len(pair) - 1, 0))
        joint = total + np.where(pair[after] == pair + len(self.item_of), total[after], 0) if len(pair) else total
        alone = pair[total >= self.threshold / 2 - 1e-9] // len(self.item_of)
        # The light words can lie in the run before, which has no pair then.
        return np.unique(np.concatenate([pair[joint >= self.threshold / 2 - 1e-9] // len(self.item_of), alone, alone - 1]))

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All entries whose share reaches the threshold for a passage's distinct terms, by block-max WAND."""
        lists = [[int(self.starts[t]), int(self.starts[t]), int(self.starts[t + 1]), self.most[t], int(self.first_block[t])] for t in terms]
        found, entry, least = [], self.entry, self.threshold - 1e-9
        while lists:
            lists.sort(key=lambda c: entry[c[0]])
            bound, pivot = 0.0, 0
            while pivot < len(lists) and (bound := bound + lists[pivot][3]) < least:
                pivot += 1
            if pivot == len(lists):
                break
            at = entry[lists[pivot][0]]
            while pivot + 1 < len(lists) and entry[lists[pivot + 1][0]] == at:
                pivot += 1
            bound, skip = 0.0, entry[lists[pivot + 1][0]] if pivot + 1 < len(lists) else len(self.item_of)
            for now, first, end, _, first_block in lists[: pivot + 1]:
                now += int(np.searchsorted(entry[now:end], at))
                if now < end:
                    block = (now - first) // BLOCK_POSTINGS
                    bound += self.block_most[first_block + block]
                    skip = min(skip, entry[min(end, first + (block + 1) * BLOCK_POSTINGS) - 1] + 1)
            if bound >= least:
                score = 0.0
                for c in lists[: pivot + 1]:
                    c[0] += int(np.searchsorted(entry[c[0] : c[2]], at))
                    if c[0] < c[2] and entry[c[0]] == at:
                        score += float(self.weight[c[0]])
                        c[0] += 1
                if score >= least:
                    found.append((int(at), score))
            else:
                for c in lists[: pivot + 1]:
                    c[0] += int(np.searchsorted(entry[c[0] : c[2]], max(skip, at + 1)))
            lists = [c for c in lists if c[0] < c[2]]
        return found

    def overlaps(self, item: int, h: np.ndarray) -> tuple[float, float, float]:
        """Shares of an item's question, its answer and both as one text that a text holds."""
        question, answer = self.parts[item]
        return overlap(question, h), overlap(answer, h), overlap(np.concatenate([question, answer]), h)


def overlap(part: np.ndarray, h: np.ndarray) -> float:
    """Share of a part's word sequences that a text holds, or of its words in order if that is more; 1 for an empty part."""
    n = min(OVERLAP_WORDS, len(part))
    if not n:
        return 1.0
    sequences = float(np.isin(np.unique(chained(part, n)), chained(h, n)).mean())
    return sequences if sequences == 1 else max(sequences, in_order(part, h))


def in_order(part: np.ndarray, h: np.ndarray) -> float:
    """1 less the share of words to change, add or drop to make a part of some stretch of a text."""
    place = np.arange(len(h) + 1)
    edits = np.zeros(len(h) + 1, np.int64)  # for stretches that end at each place
    for k, word in enumerate(part, 1):
        row = np.minimum(edits + 1, np.append(k, edits[:-1] + (h != word)))
        edits = np.minimum.accumulate(row - place) + place
    return 1 - int(edits.min()) / len(part)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    least_overlap: float = LEAST_OVERLAP,
    index_items: int = INDEX_ITEMS,
) -> DataFrame:
    """``id_col``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` of each item found in a document.

    ``items`` has ``item_id``, ``question`` and ``answer``, and may have
    ``guessed``: whether the two were parted by a guess.  An index of at most
    about ``index_items`` items is held in memory at a time.
    """
    indexes = max(1, -(-items.count() // index_items))
    columns = ["item_id", F.lower(F.coalesce("question", F.lit(""))).alias("question"), F.lower(F.coalesce("answer", F.lit(""))).alias("answer")]
    columns.append((F.coalesce("guessed", F.lit(False)) if "guessed" in items.columns else F.lit(False)).alias("guessed"))
    parted = items.select(*columns, F.pmod(F.xxhash64("item_id"), F.lit(indexes)).cast("int").alias("part"))
    counts = stage(parted.select("part", "question", "answer").mapInArrow(_count_terms, "part int, term long, words long"), "item-terms")
    size = counts.where("term is null").agg(F.count("*").alias("entries"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()

    rows = docs.where(F.length(text_col) > 0).select(F.col(id_col).cast("long").alias(id_col), F.lower(text_col))
    out = []
    for k in range(indexes):
        # How rare a word is depends on all items, so a score is the same however they are split.
        own = counts.where((F.col("part") == k) & F.col("term").isNotNull()).select("term").distinct()
        held = counts.join(own, "term", "left_semi").groupBy("term").agg(F.count("*").alias("holding")).toArrow()
        terms = held["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        statistics = EntryStatistics(size["entries"], size["words"], terms[order], held["holding"].to_numpy()[order])
        part = [tuple(r)[:4] for r in parted.where(F.col("part") == k).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(part, threshold, statistics))
        found = rows.mapInArrow(_finder(shared, id_col, least_overlap), f"{id_col} long, item_id long, score double, question_overlap double, answer_overlap double")
        out.append(stage(found, "items-found"))
        shared.destroy()
    return reduce(DataFrame.unionByName, out)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each term of each entry, and one without a term that counts the entry's words."""
    for batch in batches:
        for part, question, answer in zip(*(c.to_pylist() for c in batch.columns)):
            for h in entries_of(word_hashes(question), word_hashes(answer)):
                terms = [None, *np.unique(h).view(np.int64).tolist()]
                columns = [pa.array([part] * len(terms), pa.int32()), pa.array(terms, pa.int64()), pa.array([len(h)] * len(terms), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "term", "words"])


def _finder(shared, id_col: str, least_overlap: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        names = [id_col, "item_id", "score", "question_overlap", "answer_overlap"]
        for batch in batches:
            for rows, data, ends in slices(batch, 1):
                h, _, _, upto = words(data, ends, NO_LETTERS)
                at, term = index.lookup(h)
                doc = np.searchsorted(upto, at, "right") - 1
                # Runs are numbered through all texts, with a gap after each.
                first = np.append(0, np.cumsum(np.diff(upto) // ENTRY_WORDS + 2))
                run = first[doc] + (at - upto[doc]) // ENTRY_WORDS
                best: dict[tuple[int, int], float] = {}
                # No passage starts in the gap before a text.
                for start in np.setdiff1d(index.screen(run, term), first - 1):
                    a, b = np.searchsorted(run, [start, start + 2])
                    owner = int(np.searchsorted(first, start, "right") - 1)
                    for entry, score in index.search(np.unique(term[a:b])):
                        key = owner, int(index.item_of[entry])
                        best[key] = max(score, best.get(key, 0))
                found = []
                for (owner, item), score in sorted(best.items()):
                    question, answer, whole = index.overlaps(item, h[upto[owner] : upto[owner + 1]])
                    if min(question, answer) >= least_overlap or (index.guessed[item] and whole >= least_overlap):
                        found.append((rows.column(0)[owner].as_py(), index.ids[item], score, question, answer))
                kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 3]
                columns = zip(*found) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return find


def split_items(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Items whose text holds both parts: the last sentence is the answer, what stands before it the question."""
    last = r"(?s)^(.*[.!?])\s+(\S.*)$"
    text = F.coalesce(text_col, F.lit(""))
    parted = text.rlike(last)
    return items.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.when(parted, F.regexp_extract(text, last, 1)).otherwise(text).alias("question"),
        F.when(parted, F.regexp_extract(text, last, 2)).otherwise(F.lit("")).alias("answer"),
        F.lit(True).alias("guessed"),
    )
