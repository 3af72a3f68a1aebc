"""Byte-pair encoding of many words at once by rank-synchronous array merging.

The distinct pre-tokens of a batch lie end to end in one symbol array.  Every
round looks up the rank of each adjacent pair, takes the lowest rank of each
pre-token, merges that pair wherever it stands in its pre-token, and closes
the gaps.  Pre-tokens without a mergeable pair leave the array.  What is left
are the ids that the ``tokenizers`` library gives for the same file.

The vocabulary file is a ``tokenizer.json`` of a byte-level BPE model, with or
without an end-of-word suffix.
"""

from __future__ import annotations

import json
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from medledger.llm.batches import flat, per_group, spread

NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Merges:
    """The merge rules of one vocabulary file as arrays."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = len(vocab) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([vocab[a.removesuffix(suffix) + b if suffix else a + b] for a, b in pairs], dtype=np.int32)
        keys, first = np.unique(keys, return_index=True)
        self.keys, self.ranks, self.merged = keys, first.astype(np.int32), merged[first]
        self._index()
        self.inner = np.array([vocab[c] for c in byte_symbols()], dtype=np.int32)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], dtype=np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}

    def _index(self) -> None:
        """A hash table over the pair keys, so that most pairs are settled by one look."""
        self.bits = 20
        slots = self._slot(self.keys)
        order = np.argsort(slots, kind="stable")
        self.keys, self.ranks, self.merged = self.keys[order], self.ranks[order], self.merged[order]
        found, first, count = np.unique(slots[order], return_index=True, return_counts=True)
        self.at = np.full(1 << self.bits, -1, dtype=np.int32)
        self.at[found] = first
        self.longest = int(count.max()) if len(count) else 0
        self.keys = np.concatenate([self.keys, np.full(self.longest + 1, -1)])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rule that merges each pair, or -1."""
        keys = left.astype(np.int64) * self.size + right
        at = self.at[self._slot(keys)]
        rule = np.full(len(keys), -1, dtype=np.int32)
        open_ = np.flatnonzero(at >= 0)
        for step in range(self.longest):
            hit = self.keys[at[open_] + step] == keys[open_]
            rule[open_[hit]] = at[open_[hit]] + step
            open_ = open_[~hit]
            if not len(open_):
                break
        return rule

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of non-empty byte strings, each a pre-token."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
        raw = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
        symbols = self.inner[raw]
        symbols[starts + lengths - 1] = self.last[raw[starts + lengths - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rule = self.rules(symbols[:-1], symbols[1:])
            rule[word[:-1] != word[1:]] = -1
            rank = np.append(np.where(rule >= 0, self.ranks[rule], NO_RANK), NO_RANK)
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.append(heads, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            ended = lowest == NO_RANK
            if ended.any():
                done.append((word[ended], symbols[ended]))
            merge = (rank == lowest) & ~ended
            at = np.flatnonzero(merge)
            if len(at):
                # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
                fresh = np.r_[True, np.diff(at) != 1]
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
                symbols = symbols.copy()
                symbols[at] = self.merged[rule[at]]
            keep = ~ended
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))]


@lru_cache(maxsize=4)
def load(path: str) -> Merges:
    """The merge rules of a file, read once per worker."""
    with open(path, encoding="utf-8") as f:
        return Merges(f.read())


def encode_chunks(merges: Merges, pattern: regex.Pattern, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of chunks without carriage returns.

    The pattern matches a carriage return or a pre-token, so one pass splits
    all chunks.  Equal pre-tokens are merged once.
    """
    coded = pa.array(pattern.findall("\r".join([*chunks, ""])), pa.large_string()).dictionary_encode()
    picked = coded.indices.to_numpy()
    mark = pc.index(coded.dictionary, pa.scalar("\r", pa.large_string())).as_py()
    ids, offsets = merges.encode(coded.dictionary)
    ends = np.flatnonzero(picked == mark)
    lengths = np.diff(offsets)
    lengths[mark] = 0
    taken = lengths[picked]
    return ids[spread(offsets[:-1][picked], taken)], np.r_[0, np.cumsum(taken)[ends]].astype(np.int64)


def gather(ids: np.ndarray, offsets: np.ndarray, pick: np.ndarray,
           groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Picked ragged rows end to end, with the offsets of their groups."""
    lengths = np.diff(offsets)[pick]
    return ids[spread(offsets[:-1][pick], lengths)], np.r_[0, np.cumsum(per_group(lengths, groups))]


# Byte-level vocabularies whose pre-tokens keep the space before a word.

SPACED = regex.compile(
    r"\r|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space other than one space or one newline between words: such texts are split as a whole.
ODD_SPACE = (r"[\t\x0b\x0c\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
             r"|[ \n][ \n]|^[ \n]|[ \n]$")


def count_spaced(merges: Merges, column: pa.Array) -> np.ndarray:
    """Token count of each text under a vocabulary whose pre-tokens keep their leading space."""
    odd = pc.or_(pc.match_substring_regex(column, ODD_SPACE), pc.equal(column, ""))
    for special in merges.special:
        odd = pc.or_(odd, pc.match_substring(column, special))
    odd = odd.to_numpy(zero_copy_only=False)
    counts = np.zeros(len(column), dtype=np.int64)
    if not odd.all():
        # Every chunk is a word with its space, or a newline with its word; the newline put in front counts one.
        plain = pc.replace_substring(column.filter(pa.array(~odd)), "\n", " \n")
        newline, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
        words, offsets = flat(pc.split_pattern(pc.binary_join_element_wise(newline, plain, nothing), " "))
        coded = words.dictionary_encode()
        _, ends = encode_chunks(merges, SPACED, [
            w if w[0] == "\n" else " " + w for w in coded.dictionary.to_pylist()])
        counts[~odd] = per_group(np.diff(ends)[coded.indices.to_numpy()], offsets) - 1
    if odd.any():
        special = regex.compile("|".join(map(regex.escape, merges.special)) or r"(?!)")
        for row in np.flatnonzero(odd):
            text = column[int(row)].as_py()
            tokens = [p for part in special.split(text) for p in SPACED.findall(part)]
            coded = pa.array(tokens, pa.large_string()).dictionary_encode()
            _, ends = merges.encode(coded.dictionary)
            counts[row] = np.diff(ends)[coded.indices.to_numpy()].sum() + len(special.findall(text))
    return counts


# Lower-case vocabularies with word ends, which drop white space.

WORDS = regex.compile(r"\r|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def encode_words(merges: Merges, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of each text under a lower-case vocabulary with word ends."""
    words, offsets = flat(pc.ascii_split_whitespace(column))
    coded = words.dictionary_encode()
    chunks, specials = coded.dictionary.to_pylist(), {}
    for special in merges.special:
        for k in pc.indices_nonzero(pc.match_substring(coded.dictionary, special)).to_pylist():
            specials[k], chunks[k] = coded.dictionary[k].as_py(), ""
    ids, ends = encode_chunks(merges, WORDS, lowered(chunks))
    if specials:  # special strings have an id of their own; their words are put together again
        rows = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        cut = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")")
        for k, word in specials.items():
            rows[k] = np.concatenate([
                [merges.special[p]] if p in merges.special else encode_chunks(merges, WORDS, lowered([p]))[0]
                for p in cut.split(word)]).astype(np.int32)
        ids, ends = np.concatenate(rows), np.r_[0, np.cumsum([len(r) for r in rows])]
    return gather(ids, ends, coded.indices.to_numpy(), offsets)


def lowered(words: list[str]) -> list[str]:
    """NFC and lower case, each character by itself (a capital sigma never becomes a final one)."""
    return normalize("NFC", "\r".join(words)).replace("\u03a3", "\u03c3").lower().split("\r")
