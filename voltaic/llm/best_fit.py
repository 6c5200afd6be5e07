"""Pack tokenised documents into as few sequences of one length as possible.

Documents stay whole; only one longer than a sequence is cut, into full pieces
and a rest.  Every partition first packs its own pieces by best fit, the
longest first, each into the fullest sequence that has room.  Sequences that
are nearly full are final.  The underfull ones of several partitions meet in a
next round, and so on up a tree until one group is left.  A round first fits
whole underfull sequences into each other and then packs anew the documents of
those that still have room.

Only ids, lengths and checksums move between rounds, and the groups of a round
are sized by the pieces they get, so no task holds more than a bounded number
of them.  Each round is written to shared storage.

A null or empty text is a document of one id, the end mark.  Rows with equal or
null ids are packed each on their own.  An empty table gives no pieces.  Columns
other than the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.token_ids import forget_token_ids, token_ids
from voltaic.operators.materialize import stage

SEQUENCE_IDS = 2048
END_ID = 0
#: Sequences with at most so much room are final.
SPARE_IDS = 4
#: Partitions or groups whose underfull sequences meet in a group of the next round.
FAN_IN = 16
#: Pieces that a task holds at once.
GROUP_PIECES = 500_000

_PIECE = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECES}, sequence_id long, offset long, open boolean, node int"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item when the longest go first, each into the bin with the least room that takes it."""
    out = np.zeros(len(lengths), np.int64)
    bins_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms: some bin has room for exactly r
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = bins_with[room].pop()
            if not bins_with[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        out[item] = chosen
        if room > length:
            bins_with[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return out


def place(pieces: pa.Table, capacity: int, spare: int, first_id: int, node: int) -> pa.Table:
    """One round: pieces with their new sequence, their offset there, and whether it is still open.

    ``sequence_id`` says which pieces come in a sequence already.
    """
    lengths = pieces["length"].to_numpy()
    _, old = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
    filled = lambda bins: np.bincount(bins, lengths)[bins]
    bins = best_fit(np.bincount(old, lengths).astype(np.int64), capacity)[old]
    loose = filled(bins) < capacity - spare
    bins[loose] = bins.max() + 1 + best_fit(lengths[loose], capacity)
    order = np.argsort(bins, kind="stable")
    bins, lengths, pieces = bins[order], lengths[order], pieces.take(pa.array(order))
    before = np.cumsum(lengths) - lengths
    placed = pieces.select([name for name, _ in _PIECE])
    placed = placed.append_column("sequence_id", pa.array(first_id + bins))
    placed = placed.append_column("offset", pa.array(before - before[np.searchsorted(bins, bins)]))
    placed = placed.append_column("open", pa.array(filled(bins) < capacity - spare))
    return placed.append_column("node", pa.array(np.full(len(bins), node, np.int32)))


def _first_id(level: int, node: int) -> int:
    """Where the sequence ids of a task begin, so that no two tasks share one."""
    return level << 56 | node << 32


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    capacity: int = SEQUENCE_IDS,
    spare: int = SPARE_IDS,
    group_pieces: int = GROUP_PIECES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Pieces of all documents with their sequence and their place in it.

    ``start`` counts the document's ids before a piece; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def pieces_of(batch: pa.RecordBatch, first: int) -> pa.Table:
        encoder, rows = token_ids(tokenizer_path), []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = memoryview(encoder.encode(text.as_py() or "") + end)
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        columns = {name: pa.array(c, kind) for (name, kind), c in zip(_PIECE, zip(*rows))}
        return pa.table(columns | {"sequence_id": pa.array(np.arange(first, first + len(rows)))})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId()
        held: list[pa.Table] = []
        next_id = _first_id(0, node)

        def placed() -> pa.Table:
            nonlocal next_id
            out = place(pa.concat_tables(held), capacity, spare, next_id, node)
            next_id += 2 * len(out)
            held.clear()
            return out

        for batch in batches:
            if len(batch):
                held.append(pieces_of(batch, next_id))
                next_id += len(held[-1])
            if sum(map(len, held)) >= group_pieces:
                out = placed()
                # What stays open goes on, unless most of it does: then no document fits with another.
                going_on = out.filter(out["open"])
                if len(going_on) <= group_pieces // 2:
                    held.append(going_on.select([name for name, _ in _PIECE] + ["sequence_id"]))
                    out = out.filter(pc.invert(out["open"]))
                yield from _closed(out).to_batches()
        if held:
            yield from placed().to_batches()
        forget_token_ids()

    def pack_groups(level: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
        def pack_group(key: tuple, group: pa.Table) -> pa.Table:
            out = place(group, capacity, spare, _first_id(level, key[0].as_py()), key[0].as_py())
            return _closed(out) if last else out

        return pack_group

    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    stored = stage(rows.mapInArrow(pack_partition, _PLACED), "packed")
    rounds, level = [stored.where("not open")], 0
    open_pieces = stored.where("open")
    while size := open_pieces.agg(F.count("*"), F.countDistinct("node")).first():
        pieces, nodes = size
        if not pieces:
            break
        level += 1
        groups = min(nodes, max(-(-nodes // fan_in), -(-pieces // group_pieces)))
        grouped = open_pieces.withColumn("node", F.pmod("node", F.lit(groups))).groupBy("node")
        stored = stage(grouped.applyInArrow(pack_groups(level, groups in (1, nodes)), _PLACED), "packed")
        rounds.append(stored.where("not open"))
        open_pieces = stored.where("open")
    return reduce(DataFrame.unionByName, rounds).drop("open", "node")


def _closed(placed: pa.Table) -> pa.Table:
    return placed.set_column(placed.column_names.index("open"), "open", pa.array(np.zeros(len(placed), bool)))
