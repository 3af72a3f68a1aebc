"""Packing of token sequences into training windows by multiway differencing.

Every task reads its documents as a stream, so nothing is shuffled.  Documents
longer than a window give full windows first.  What remains of them and the
short documents gather in a buffer of about ``BATCH_WINDOWS`` windows, which is
spread over the fewest windows that hold it by the Karmarkar-Karp method:
each piece starts as a partition of its own, and the two partitions with the
largest imbalance are merged time and again, the fullest windows of one with
the emptiest of the other.  If a window ends over capacity, one more window is
used and the buffer is spread anew.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import bpe
from medledger.llm.batches import slices, texts

WINDOW = 4096
BATCH_WINDOWS = 256
END = 2


def differencing(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, such that the windows' totals are nearly equal."""
    n = len(lengths)
    left, right = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64)  # merged nodes' parts; node 0: an empty window
    made, heap = n, []
    for k, size in enumerate(lengths.tolist()):
        loads, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        loads[0], nodes[0] = size, k + 1
        heap.append((-size, k, loads, nodes))
    heapq.heapify(heap)
    left, right = list(left), list(right)
    tick = n
    while len(heap) > 1:
        _, _, loads, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        loads, others = loads + more[::-1], others[::-1]
        both = np.flatnonzero((nodes > 0) & (others > 0))
        joined = nodes + others
        for at in both.tolist():
            made += 1
            if made >= len(left):
                left.extend([0] * n)
                right.extend([0] * n)
            left[made], right[made] = int(nodes[at]), int(others[at])
            joined[at] = made
        order = np.argsort(-loads, kind="stable")
        loads, nodes = loads[order], joined[order]
        loads -= loads[-1]
        tick += 1
        heapq.heappush(heap, (-int(loads[0]), tick, loads, nodes))
    window = np.zeros(made + 1, np.int64)
    for at, node in enumerate(heap[0][3].tolist()):
        window[node] = at
    for node in range(made, n, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[1:n + 1]


def spread_pieces(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece; the number of windows rises until none is over capacity."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        window = differencing(lengths, windows)
        if np.bincount(window, weights=lengths).max() <= capacity:
            return window
        windows += 1


def pack(docs: DataFrame, vocabulary: str, capacity: int = WINDOW, end: int = END,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of token sequences with their place in a window.

    Columns: the id, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (the place in that window).  Every id lies in
    one piece.  A NULL or empty text is its end id alone.  Rows with equal ids
    are packed each for itself; a window never holds over ``capacity`` ids.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = bpe.load(vocabulary)
        free = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []
        held = 0

        def rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            ids, start, tokens, total = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(start, pa.int64()), pa.array([len(t) for t in tokens], pa.int64()),
                 pa.array([t.astype("<u4").tobytes() for t in tokens], pa.binary()), pa.array(total, pa.int64()),
                 pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], columns)

        def flush(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal free
            lengths = np.array([len(p[2]) for p in pieces])
            window = spread_pieces(lengths, capacity)
            order = np.argsort(window, kind="stable")
            ends = np.cumsum(lengths[order])
            first = np.r_[True, np.diff(window[order]) != 0]
            before = np.maximum.accumulate(np.where(first, ends - lengths[order], 0))
            yield rows([pieces[k] for k in order], free + window[order], ends - lengths[order] - before)
            free += int(window.max()) + 1

        for part in slices(batches):
            kind = part.column("id").type
            ids, offsets = bpe.encode_words(merges, texts(part))
            full = []
            for key, a, b in zip(part.column("id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                tokens = np.append(ids[a:b], np.int32(end))
                cut = len(tokens) - len(tokens) % capacity
                full += [(key, at, tokens[at:at + capacity], len(tokens)) for at in range(0, cut, capacity)]
                if cut < len(tokens):
                    waiting.append((key, cut, tokens[cut:], len(tokens)))
                    held += len(tokens) - cut
                if held >= 2 * BATCH_WINDOWS * capacity:  # so that the last buffer is never a small one
                    half = len(waiting) // 2
                    yield from flush(waiting[:half])
                    waiting = waiting[half:]
                    held = sum(len(p[2]) for p in waiting)
            if full:
                yield rows(full, free + np.arange(len(full)), np.zeros(len(full), np.int64))
                free += len(full)
        if waiting:
            yield from flush(waiting)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = rows.mapInArrow(work, f"id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens."""
    return pieces(spark.read.parquet(f"{folder}/documents.parquet"))
