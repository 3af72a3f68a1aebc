"""Passages of benchmark questions and answers inside documents.

A window is ten consecutive words of an item, in lower case and without
punctuation.  One Aho-Corasick automaton holds the whole benchmark with words
as its letters, and each document is scanned once.  Every window contains one
of the five-word blocks that its item is cut into, so the automaton holds only
these, and each window around a found block is then compared word by word.  A
match is mapped to its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.batches import flat, per_group, slices, spread, texts

WINDOW, BLOCK = 10, 5
#: Text of the items that one automaton holds.  Only a larger benchmark takes several passes.
BLOCK_BYTES = 128 << 20
#: Letters, digits and everything beyond ASCII make words; A-Z become a-z.
FOLD = bytes(b if chr(b).isdigit() or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,n_hit:bigint,items:array<string>>"
#: Words are written as characters for the automaton.  Beyond this many, words share them.
LETTERS = 0x10F000


def split_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """(words, offsets) of a large string column."""
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2].slice(ends[0], ends[-1] - ends[0]).to_pybytes() if ends[-1] > ends[0] else b""
    column = pa.Array.from_buffers(
        pa.large_string(), len(column), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(raw.translate(FOLD))])
    words, offsets = flat(pc.ascii_split_whitespace(column))
    real = pc.not_equal(words, "")  # spaces at a text's ends leave empty words
    offsets = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][offsets]
    return words.filter(real).dictionary_encode(), offsets


def letters(numbers: np.ndarray) -> str:
    """One character for each word number; -1 has one that no benchmark word has."""
    code = np.where(numbers < 0, LETTERS, numbers % LETTERS)
    return (code + 0x800 * (code >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")


class Table:
    """The distinct windows of one size, found by a hash and compared word by word."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int):
        self.words, self.size, self.factor = words, size, 0x9E3779B97F4A7C15
        while True:  # until different windows have different hashes
            keys = self._hash(words, starts)
            order = np.lexsort((items, keys))
            keys, at = keys[order], starts[order]
            same = keys[1:] == keys[:-1]
            if all((words[at[1:][same] + k] == words[at[:-1][same] + k]).all() for k in range(size)):
                break
            self.factor += 2
        first = np.flatnonzero(np.r_[True, ~same])
        self.keys, self.at = keys[first], at[first]
        self.items, self.offsets = items[order], np.r_[first, len(keys)]

    def _hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        key = np.zeros(len(starts), np.uint64)
        for k in range(self.size):
            key = (key ^ words[starts + k].astype(np.uint64)) * np.uint64(self.factor)
            key ^= key >> np.uint64(29)
        return key

    def find(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(starts, windows) of those starts where a window stands."""
        starts = starts[(starts >= 0) & (starts + self.size <= len(words))]
        keys = self._hash(words, starts)
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        equal = self.keys[row] == keys
        for k in range(self.size):
            equal &= words[starts + k] == self.words[self.at[row] + k]
        return starts[equal], row[equal]


class Passages:
    """The automaton over a block of items and what its matches stand for."""

    def __init__(self, block: list[tuple[str, str]]):
        self.names = np.array([item for item, _ in block], object)
        coded, offsets = split_words(pa.array([text for _, text in block], pa.large_string()))
        words, self.vocabulary = coded.indices.to_numpy().astype(np.int32), coded.dictionary
        lengths = np.diff(offsets)
        self.tables, text = {}, letters(words)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for size in np.unique(np.minimum(lengths[lengths > 0], WINDOW)).tolist():
            rows = np.flatnonzero(np.minimum(lengths, WINDOW) == size)
            count = lengths[rows] - size + 1
            self.tables[size] = Table(words, spread(offsets[rows], count), np.repeat(rows, count), size)
            if size < WINDOW:
                keys = {text[a:a + size] for a in offsets[rows].tolist()}
            else:
                blocks = lengths[rows] // BLOCK
                place = np.repeat(offsets[rows], blocks) + BLOCK * spread(np.zeros(len(rows), np.int64), blocks)
                keys = {text[a:a + BLOCK] for a in place.tolist()}
            for key in keys:  # one bit for each size of window that the key points to
                self.automaton.add_word(key, self.automaton.get(key, 0) | 1 << size)
        self.automaton.make_automaton()

    def scan(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
        """(word offsets of the texts, which words are hit, the items found in each text that has any)."""
        coded, offsets = split_words(column)
        hit, items = np.zeros(offsets[-1], bool), {}
        if not self.tables or not len(hit):
            return offsets, hit, items
        known = pc.fill_null(pc.index_in(coded.dictionary, self.vocabulary), -1).to_numpy()
        doc = np.repeat(np.arange(len(column)), np.diff(offsets))
        words = np.full(len(hit) + len(column), -1, np.int32)  # a gap after each text
        words[np.arange(len(hit)) + doc] = known[coded.indices.to_numpy()]
        matches = np.array(list(self.automaton.iter(letters(words))), np.int64).reshape(-1, 2)
        change = np.zeros(len(words) + 1, np.int64)
        starts_of = np.arange(len(column)) + offsets[:-1]
        for size, table in self.tables.items():
            ends = matches[matches[:, 1] >> size & 1 > 0, 0]
            first = ends - size + 1 if size < WINDOW else np.unique(ends[:, None] - BLOCK + 1 - np.arange(BLOCK))
            starts, rows = table.find(words, first)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + size, -1)
            texts_hit = np.searchsorted(starts_of, starts, side="right") - 1
            for text, row in np.unique(np.column_stack([texts_hit, rows]), axis=0).tolist():
                items.setdefault(text, set()).update(self.names[table.items[table.offsets[row]:table.offsets[row + 1]]])
        return offsets, (np.cumsum(change)[:-1] > 0)[np.arange(len(hit)) + doc], items


@lru_cache(maxsize=1)
def passages(block: Broadcast) -> Passages:
    """The automaton of a block, built once per worker."""
    return Passages(block.value)


def runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of hit words."""
    edge = np.diff(np.r_[0, hit.astype(np.int8), 0])
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items with a text, in blocks of bounded size; at least one block, which may be empty."""
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    for k in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k)
        yield [tuple(r) for r in part.collect()]


def find_items(docs: DataFrame, benchmark: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``name`` of what was found in each whole text.

    It holds ``n_words``, the hit passages' ``spans`` (code points of the
    original text, end exclusive), ``n_hit`` words and the ids of the ``items``.
    NULL and empty texts have no words; items without words or with a NULL text
    are never found; equal item ids count as one item.
    """
    spark = docs.sparkSession
    for number, block in enumerate(blocks(benchmark)):
        if number:
            docs = docs.checkpoint()
        shared = spark.sparkContext.broadcast(block)
        docs = _find(docs, shared, name, text_col, first=number == 0)
    return docs


def _find(docs: DataFrame, shared: Broadcast, name: str, text_col: str, first: bool) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = passages(shared)
        for part in slices(batches, text_col):
            column = texts(part, text_col)
            offsets, hits, items = known.scan(column)
            n_words, n_hit = np.diff(offsets), per_group(hits, offsets)
            before = {} if first else {k: f for k, f in enumerate(part.column(name).to_pylist()) if f["n_hit"]}
            spans = [[] for _ in range(len(part))]
            for k in sorted({*items, *before}):
                hit, old = hits[offsets[k]:offsets[k + 1]], before.get(k, {"spans": (), "items": ()})
                places = [m.span() for m in WORD.finditer(column[k].as_py())]
                starts = [a for a, _ in places]
                for span in old["spans"]:
                    hit[np.searchsorted(starts, span["start"]):np.searchsorted(starts, span["end"])] = True
                spans[k] = [{"start": places[a][0], "end": places[b][1]} for a, b in zip(*runs(hit), strict=True)]
                n_hit[k], items[k] = hit.sum(), {*items.get(k, ()), *old["items"]}
            found = pa.StructArray.from_arrays([
                pa.array(n_words), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(n_hit, pa.int64()), pa.array([sorted(items.get(k, ())) for k in range(len(part))], pa.list_(pa.string()))],
                ["n_words", "spans", "n_hit", "items"])
            kept = [(n, c) for n, c in zip(part.schema.names, part.columns, strict=True) if n != name]
            yield pa.RecordBatch.from_arrays([*[c for _, c in kept], found], [*[n for n, _ in kept], name])

    schema = docs.drop(name).withColumn(name, F.lit(None).cast(FOUND)).schema
    return docs.mapInArrow(work, schema)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with their own columns."""
    name = "found"
    while name in (c.lower() for c in docs.columns):
        name = f"_{name}"
    return find_items(docs, benchmark, name).where(F.col(f"{name}.n_hit") == 0).select(docs.columns)
