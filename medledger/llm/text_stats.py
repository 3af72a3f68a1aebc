"""Word and line statistics of whole texts, for many texts at once.

Words are runs of characters other than ASCII white space; lines are split at
newlines.  NULL texts are read as empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from medledger.llm.batches import flat, per_group, texts

SYMBOLS = r"[#*$%&|<>]"

#: What ``TextStats.line_features`` holds for each line.
LINE_FEATURES = ("bias", "words", "word_length", "symbols", "upper", "digits", "shouts", "bare",
                 "repeated", "seen_before", "sentence_end")


def codes(keys: np.ndarray) -> np.ndarray:
    """Equal keys as equal small numbers."""
    return pd.factorize(keys)[0].astype(np.int64)


class TextStats:
    """Counts of a slice of texts, as arrays by document and by line."""

    def __init__(self, batch: pa.RecordBatch, column: str = "text"):
        lines, self.line_offsets = flat(pc.split_pattern(texts(batch, column), "\n"))
        words, offsets = flat(pc.ascii_split_whitespace(lines))
        coded = words.dictionary_encode()
        word, known = coded.indices.to_numpy(), coded.dictionary
        length = pc.utf8_length(known).to_numpy()
        real = length[word] > 0  # white space at a line's ends leaves empty words
        offsets = np.r_[0, np.cumsum(real)][offsets]
        word = word[real].astype(np.int64)

        self.docs = len(batch)
        self.line_doc = np.repeat(np.arange(self.docs), np.diff(self.line_offsets))
        self.line_words = np.diff(offsets)
        word_doc = np.repeat(self.line_doc, self.line_words)

        by_word = {
            "chars": length,
            "symbols": pc.count_substring_regex(known, SYMBOLS).to_numpy(),
            "upper": pc.and_(pc.utf8_is_upper(known), pc.greater(pc.utf8_length(known), 1)).to_numpy(zero_copy_only=False),
            "digits": pc.match_substring_regex(known, "[0-9]").to_numpy(zero_copy_only=False),
            "shouts": pc.match_substring_regex(known, "!!|[?]!").to_numpy(zero_copy_only=False),
            "bare": pc.match_substring_regex(known, r"^[^0-9\pL]*$").to_numpy(zero_copy_only=False),
        }
        self.line = {k: per_group(v[word], offsets) for k, v in by_word.items()}
        repeated = self._repeated(word, word_doc)
        self.line["repeated"] = per_group(repeated, offsets)
        ends = pc.match_substring_regex(known, "[.!?:;][\"')]*$").to_numpy(zero_copy_only=False)
        self.sentence_end = np.zeros(len(lines), bool)
        full = self.line_words > 0
        self.sentence_end[full] = ends[word[offsets[1:][full] - 1]]

        key = self.line_doc * (len(lines) + 1) + lines.dictionary_encode().indices.to_numpy()
        self.seen_before = pd.Series(key).duplicated().to_numpy() & full
        self.distinct = np.bincount(
            pd.unique(word_doc * (len(known) + 1) + word) // (len(known) + 1), minlength=self.docs)

    @staticmethod
    def _repeated(word: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Words inside a window of three that stands twice or more in the text."""
        inside = np.zeros(len(word), bool)
        if len(word) < 3:
            return inside
        size = len(word) + 1
        window = codes(codes(word[:-2] * (word.max() + 1) + word[1:-1]) * (word.max() + 1) + word[2:])
        at = np.flatnonzero(doc[:-2] == doc[2:])
        window = codes(doc[at] * size + window[at])
        at = at[np.bincount(window)[window] > 1] if len(at) else at
        for k in range(3):
            inside[at + k] = True
        return inside

    def by_doc(self, of_line: np.ndarray) -> np.ndarray:
        return per_group(of_line, self.line_offsets)

    def line_features(self) -> np.ndarray:
        """One row a line, in the order of ``LINE_FEATURES``; a line without words has zeros."""
        n = np.maximum(self.line_words, 1)
        share = {k: v / n for k, v in self.line.items()}
        out = np.column_stack([
            np.ones(len(n)), np.log1p(self.line_words) / 4, share["chars"] / 10, np.minimum(share["symbols"], 3),
            share["upper"], share["digits"], share["shouts"], share["bare"], share["repeated"],
            self.seen_before, self.sentence_end])
        return out * (self.line_words > 0)[:, None]

    def doc_features(self) -> np.ndarray:
        """One row a document: its lines' features weighted by their words, its length and its variety."""
        words = self.by_doc(self.line_words)
        n = np.maximum(words, 1)
        lines = self.line_features()
        mean = np.column_stack([self.by_doc(lines[:, k] * self.line_words) / n for k in range(2, lines.shape[1])])
        return np.column_stack([
            mean, np.log1p(words) / 4, np.log1p(np.diff(self.line_offsets)) / 4,
            self.distinct / n, self.distinct / np.sqrt(n) / 10, words < 5, words == 0]).astype(float)
