"""Document quality learned from preference pairs (Bradley-Terry).

A pair holds a document marked good and one marked bad.  The probability that
the first is preferred is the logistic function of the difference of their
scores, and a score is a weighted sum of text statistics, so training is a
logistic loss on feature differences.  The cut is a low quantile of the scores
of all good training documents: nearly every good document passes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.batches import slices
from medledger.llm.labels import held_out, training_labels
from medledger.llm.text_stats import TextStats
from medledger.session import run_dir

#: Labelled documents of either class that the weights are fitted on, at most.
SAMPLE = 4000
PAIRS = 40_000
#: Share of good training documents that may fall below the cut.
GOOD_LOSS = 0.002
#: Score of a document right at the cut.
CUT = 0.7


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put in front until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_features(docs: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and the statistics of each whole text as an array."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            rows = TextStats(part, text_col).doc_features()
            offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))],
                [*part.schema.names, name])

    return docs.mapInArrow(work, docs.withColumn(name, F.lit(None).cast("array<double>")).schema)


@dataclass(frozen=True)
class Ranking:
    """Weights over the features, and the raw score of the cut."""

    weights: tuple[float, ...]
    cut: float = 0.0

    def raw(self, features: Column) -> Column:
        terms = [features[k] * F.lit(w) for k, w in enumerate(self.weights)]
        return sum(terms[1:], terms[0])

    def score(self, features: Column) -> Column:
        """0 to 1, rising with the raw score; ``CUT`` at the cut."""
        return 1 / (1 + F.exp(F.lit(self.cut - math.log(CUT / (1 - CUT))) - self.raw(features)))


def fit_pairs(good: np.ndarray, bad: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights that rank good rows above bad ones, from random pairs of them."""
    both = np.concatenate([good, bad])
    scale = both.std(axis=0) + 1e-6
    pick = np.random.default_rng(7)
    gap = (good[pick.integers(len(good), size=PAIRS)] - bad[pick.integers(len(bad), size=PAIRS)]) / scale
    weights = np.zeros(gap.shape[1])
    for _ in range(rounds):
        missed = 1 / (1 + np.exp(gap @ weights))
        weights += 0.3 * (gap.T @ missed / len(gap) - 1e-3 * weights)
    return weights / scale


def fit(features: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from (doc_id, features) and (doc_id, quality).

    Without labels of both classes every document scores the same and passes.
    """
    known = features.join(training_labels(labels, "quality"), "doc_id")
    classes = []
    for label in (1, 0):
        rows = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(SAMPLE).select("features")
        classes.append(np.array([r[0] for r in rows.collect()]))
    width = len(classes[0][0]) if len(classes[0]) else len(classes[1][0]) if len(classes[1]) else 1
    if not all(map(len, classes)):
        return Ranking((0.0,) * width)
    ranking = Ranking(tuple(map(float, fit_pairs(*classes))))
    scored = known.where("label = 1").select(ranking.raw(F.col("features")).alias("raw"))
    return Ranking(ranking.weights, scored.approxQuantile("raw", [GOOD_LOSS], GOOD_LOSS / 4)[0])


def feature_table(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every document, written once and read back."""
    path = run_dir(docs.sparkSession, "text-features")
    with_features(docs.select("doc_id", "text"), "features").drop("text").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.

    NULL and empty texts are scored like any other; repeated ids give a row each.
    """
    features = feature_table(spark.read.parquet(f"{folder}/documents.parquet"))
    ranking = fit(features, spark.read.parquet(f"{folder}/labels.parquet"))
    return features.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), ranking.score(F.col("features")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at the cut or above, with their own columns."""
    ranking = fit(feature_table(docs), labels)
    name = fresh_name(docs, "features")
    return with_features(docs, name).where(ranking.score(F.col(name)) >= CUT).drop(name)
