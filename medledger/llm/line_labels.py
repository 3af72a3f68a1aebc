"""Content and boilerplate lines by a linear-chain conditional random field.

Each line of a text is content or boilerplate.  A line's own statistics speak
for either label, and a transition weight says how likely the label changes
from one line to the next.  Viterbi decoding finds the most likely labels of
all lines together.  A document is kept if at least half of its words stand
in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.batches import flat, slices, texts
from medledger.llm.labels import sample_labels
from medledger.llm.text_stats import LINE_FEATURES, TextStats

#: The field is fitted on this many labelled documents of either class, and on at most ``RUNS`` runs of
#: ``RUN_LINES`` lines of each, chosen by a hash from the whole text.
SAMPLE, RUN_LINES, RUNS = 1500, 40, 4
#: A line that stands in this many different documents is boilerplate.
COMMON = 3
CONTENT_SHARE = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def forward_backward(emit: np.ndarray, step: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of labels (n, t, 2) and of transitions (2, 2) for padded chains."""
    n, length, _ = emit.shape
    ahead, back = np.zeros_like(emit), np.zeros_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, length):
        came = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + emit[:, t]
        ahead[:, t] = np.where(mask[:, t, None], came, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        goes = np.logaddexp.reduce(step + (emit[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
        back[:, t] = np.where(mask[:, t + 1, None], goes, back[:, t + 1])
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    nodes = np.exp(ahead + back - total[:, None, None]) * mask[:, :, None]
    edges = (ahead[:, :-1, :, None] + step + (emit[:, 1:] + back[:, 1:])[:, :, None, :]) - total[:, None, None, None]
    return nodes, np.where(mask[:, 1:, None, None], np.exp(np.minimum(edges, 0)), 0).sum(axis=(0, 1))


def fit_field(chains: list[tuple[np.ndarray, np.ndarray]], rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(weights of content against boilerplate, transition weights) by maximum likelihood.

    A chain is a pair of line features and line labels (1: content).
    """
    length = max(len(y) for _, y in chains)
    x = np.zeros((len(chains), length, chains[0][0].shape[1]))
    y = np.zeros((len(chains), length), int)
    mask = np.zeros((len(chains), length), bool)
    for k, (features, labels) in enumerate(chains):
        x[k, :len(labels)], y[k, :len(labels)], mask[k, :len(labels)] = features, labels, True
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][mask[:, 1:]], y[:, 1:][mask[:, 1:]]), 1)
    weights, step, lines = np.zeros(x.shape[2]), np.zeros((2, 2)), mask.sum()
    fast_w, fast_s = np.zeros_like(weights), np.zeros_like(step)
    for _ in range(rounds):
        emit = np.stack([np.zeros(y.shape), x @ weights], axis=2)
        nodes, edges = forward_backward(emit, step, mask)
        fast_w = 0.9 * fast_w + np.einsum("ntf,nt->f", x, (y - nodes[:, :, 1]) * mask) / lines - 1e-4 * weights
        fast_s = 0.9 * fast_s + (seen - edges) / lines - 1e-4 * step
        weights, step = weights + fast_w, step + fast_s
    return weights, step


def viterbi(lean: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The most likely labels of one chain; ``lean`` is each line's weight of content against boilerplate."""
    (stay0, to1), (to0, stay1) = step.tolist()
    zero, one, came = 0.0, float(lean[0]), []
    for more in lean[1:].tolist():
        from0, from1 = one + to0 <= zero + stay0, zero + to1 >= one + stay1
        came.append((0 if from0 else 1, 0 if from1 else 1))
        zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1) + more
    label = int(one >= zero)
    labels = [label]
    for back in reversed(came):
        label = back[label]
        labels.append(label)
    return np.array(labels[::-1])


def line_chains(docs: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training chains: runs of lines of labelled documents, as features and a label for each line.

    Copies of a document count as one when recurring lines are looked for: of
    each line's document, the smallest hash of its other lines is compared.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            stats = TextStats(part)
            rows, full = stats.line_features(), stats.line_words > 0
            lines, _ = flat(pc.split_pattern(texts(part), "\n"))
            keys = pd.util.hash_array(pc.utf8_trim_whitespace(lines).to_numpy(zero_copy_only=False)).view(np.int64)
            out = []
            for k, label in enumerate(part.column("label").to_pylist()):
                at = np.arange(stats.line_offsets[k], stats.line_offsets[k + 1])
                at = at[full[at]]
                low = np.append(np.unique(keys[at])[:2], [0, 0])
                runs = [at[start:start + RUN_LINES] for start in range(0, len(at), RUN_LINES)]
                out += [(label, rows[run].ravel(), keys[run], np.where(keys[run] == low[0], low[1], low[0]))
                        for run in sorted(runs, key=lambda run: keys[run].sum())[:RUNS]]
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.list_(pa.float64()), *[pa.list_(pa.int64())] * 2), strict=True)],
                ["label", "lines", "keys", "others"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels, "quality", SAMPLE)), "doc_id")
    runs = chosen.select("label", "text").mapInArrow(
        work, "label int, lines array<double>, keys array<bigint>, others array<bigint>").toPandas()
    if runs["label"].nunique() < 2:
        return []
    runs = runs.iloc[np.argsort([(np.asarray(k).sum(), len(k)) for k in runs["keys"]], axis=0)[:, 0]]
    features = [np.asarray(x).reshape(-1, len(LINE_FEATURES)) for x in runs["lines"]]
    seen = pd.DataFrame({"key": np.concatenate(runs["keys"].tolist()), "other": np.concatenate(runs["others"].tolist())})
    often = seen.drop_duplicates().groupby("key").size()
    common = set(often.index[often >= COMMON])
    recurs = [np.isin(k, list(common)) for k in runs["keys"]]
    chains = [(x, np.where(again, 0, label)) for x, again, label in zip(features, recurs, runs["label"], strict=True)]
    return list(relabelled(chains, recurs, runs["label"].tolist()))


def relabelled(chains: list[tuple[np.ndarray, np.ndarray]], recurs: list[np.ndarray],
               labels: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The chains, with those lines of bad documents as content that read like it by themselves.

    A run of a bad document stays boilerplate as a whole if most of its words would change.
    """
    weights, _ = fit_field([(x[k:k + 1], y[k:k + 1]) for x, y in chains for k in range(len(y))])
    words = LINE_FEATURES.index("words")
    for (x, y), again, label in zip(chains, recurs, labels, strict=True):
        content = (x @ weights > 0) & ~again
        size = np.expm1(4 * x[:, words])
        yield x, content.astype(int) if not label and size[content].sum() < size.sum() / 2 else y


def judge(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Counts, content share and verdict of every document.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half of them in
    repeated three-word windows), ``kept``, ``n_content_lines`` and ``content_share``.
    A text without words (or NULL) has the share 0 and fails the base rules.
    Repeated ids give a row each.
    """
    weights, step = field

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            stats = TextStats(part)
            lean = stats.line_features() @ weights
            full = stats.line_words > 0
            content = np.zeros(len(lean), np.int64)
            kept_lines = np.r_[0, np.cumsum(full)][stats.line_offsets]
            chain, at = lean[full], np.flatnonzero(full)
            for a, b in zip(kept_lines[:-1].tolist(), kept_lines[1:].tolist(), strict=True):
                if a < b:
                    content[at[a:b]] = viterbi(chain[a:b], step)
            words = stats.by_doc(stats.line_words)
            share = stats.by_doc(content * stats.line_words) / np.maximum(words, 1)
            repeated = stats.by_doc(stats.line["repeated"])
            failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (
                words, stats.by_doc(stats.line["chars"]), stats.by_doc(stats.line["symbols"]),
                stats.by_doc(stats.seen_before), repeated, failed, ~failed & (share >= CONTENT_SHARE),
                stats.by_doc(content), share))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "n_content_lines", "content_share"]
    types = [kind, *["long"] * 5, "boolean", "boolean", "long", "double"]
    return docs.select("doc_id", "text").mapInArrow(work, ", ".join(map(" ".join, zip(names, types, strict=True))))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the field on labelled documents and judge all of them; without labels every line is content."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chains = line_chains(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    field = fit_field(chains) if chains else (np.zeros(len(LINE_FEATURES)), np.zeros((2, 2)))
    return judge(docs, field)
