"""Cut and pack tokenised documents into training sequences of several lengths.

Every document is routed by its length to a tier, a context size that is a
power of two.  Full windows of the longest tier are cut off first; what is
left goes to the smallest tier it fits in.  Each tier's windows are packed
from the longest tier down: a window takes its own document, then the largest
whole documents of shorter tiers that fit, and at last the front of one more
document, so that it is exactly full.  The few ids left at the end of a
partition fill windows of smaller powers of two.  No sequence needs padding.

Partitions are packed on their own, so nothing is shuffled: a task tokenises
its rows, holds one buffer of a few million ids and writes pieces as it goes.

Nulls and empty texts are documents of one id, the end mark.  Repeated rows
are packed as often as they occur.  An empty table gives no pieces.  Columns
other than the id and the text are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from voltaic.llm.token_ids import forget_token_ids, token_ids

TIERS = (512, 1024, 2048, 4096)
END_ID = 2
BUFFER_IDS = 2_000_000
STEP_IDS = 65_536

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long, step_id long"
)


def fill_windows(lengths: Iterable[int], tiers: Sequence[int] = TIERS) -> Iterator[list[tuple[int, int, int]]]:
    """Cut documents of the given lengths into full windows.

    Yields windows as lists of (document, start, length).  Every id lies in
    one piece, and every window's total is a power of two.
    """
    longest = tiers[-1]
    rest: list[tuple[int, int, int]] = []  # (length left, document, start), by length
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= longest:
            yield [(doc, start, longest)]
            start += longest
        if length > start:
            rest.append((length - start, doc, start))
    rest.sort()
    left = sum(r[0] for r in rest)
    while rest:
        size = next(t for t in tiers if t >= rest[-1][0])
        if left < size:
            size = 1 << (left.bit_length() - 1)
        window, gap = [], size
        while gap:
            fits = bisect_right(rest, (gap, float("inf"), 0)) - 1
            length, doc, start = rest.pop(fits) if fits >= 0 else rest.pop(0)
            taken = min(gap, length)
            window.append((doc, start, taken))
            gap -= taken
            if taken < length:
                insort(rest, (length - taken, doc, start + taken))
        left -= size
        yield window


def balanced_steps(sizes: Sequence[int], step_ids: int = STEP_IDS) -> list[int]:
    """Give each sequence a step so that steps need about equal attention work.

    Attention costs the square of a sequence's length, so the longest
    sequences are dealt out first, each to the step with the least work.
    """
    steps = [(0, s) for s in range(max(1, round(sum(sizes) / step_ids)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        cost, step = steps[0]
        heapq.heapreplace(steps, (cost + sizes[i] ** 2, step))
        out[i] = step
    return out


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    tiers: Sequence[int] = TIERS,
    buffer_ids: int = BUFFER_IDS,
) -> DataFrame:
    """Pieces of all documents with their place in a sequence and in a training step.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned
    32-bit integers; ``doc_tokens`` counts the document's ids with its end mark.
    """
    end = end_id.to_bytes(4, "little")
    tiers = tuple(sorted(tiers))
    names = [c.split()[0] for c in PIECES.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        base = TaskContext.get().partitionId() << 40
        sequence = step = held = 0
        buffer: list[tuple[int, bytes]] = []

        def flush() -> pa.RecordBatch:
            nonlocal sequence, step
            windows = list(fill_windows([len(ids) // 4 for _, ids in buffer], tiers))
            sizes = [sum(p[2] for p in w) for w in windows]
            steps = balanced_steps(sizes)
            rows = []
            for n, window in enumerate(windows):
                offset = 0
                for doc, start, length in window:
                    doc_id, ids = buffer[doc]
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, len(ids) // 4, base + sequence + n, offset, sizes[n], base + step + steps[n]))
                    offset += length
            sequence += len(windows)
            step += max(steps, default=-1) + 1
            buffer.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                buffer.append((doc_id, encoder.encode(text.as_py() or "") + end))
                held += len(buffer[-1][1]) // 4
                if held >= buffer_ids:
                    yield flush()
                    held = 0
        if buffer:
            yield flush()
        del encoder
        forget_token_ids()

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(packed, PIECES)
