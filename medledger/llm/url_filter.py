"""Block or allow web addresses: rules first, then a classifier of hosts and paths.

The classifier is a logistic regression on hashed character n-grams, trained on
a small table of labelled words.  It judges each word of a host and of a path by
itself, and an address is as unwanted as its worst word, so a long path can't
hide an unwanted host nor an ordinary host an unwanted path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict): a rule fits its host and all subdomains where the path starts with its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: Words of addresses that are unwanted in a text corpus: gambling, pills, adult, advertising, spam, quick money.
UNWANTED = """
casino casinos grandcasino casinobonus livecasino poker pokerstars videopoker roulette blackjack baccarat jackpot
megajackpot slots slotmachines onlineslots betting sportsbetting bet bets betnow bookmaker wager lottery lotto bingo
gambling viagra buyviagra cialis levitra pills dietpills pillsonline steroids weightlosspills noprescription
cheapmeds painkillersonline adult adultdating adultvideos porn pornstars freeporn xxx xxxmovies sex sexchat sexcam
livesex nude nudes escorts erotic camgirls hentai hookup ads adserver adserver adclick advert adverts popads popunder
bannerads tracker adtracker clicktracker trackingpixel affiliateoffers spam spammer spamlinks linkfarm linkfarm
backlinks buybacklinks seolinks clickbait payday paydayloans quickloans easyloans loansnow fastcash forexprofits
cryptodoubler bitcoindoubler getrich freemoney freeprizes prizewinner claimprize replicawatches cheapreplicas
""".split()

#: Words of ordinary addresses, some of them close to unwanted ones in spelling.
WANTED = """
www m blog en de fr es it com org net edu gov co uk html htm php index home about contact page archive 1 7 12 55 2019 2024 450
news wiki articles article docs help forum shop products category tag search images library museum gallery university school
college history science physics biology chemistry medicine hospital health clinic pharmacology weather climate recipes cooking
kitchen garden gardening travel hotels railway airport music orchestra theatre cinema football cricket tennis chess sports
parliament council government law justice economy business finance bank insurance market farm farming farmersmarket
cityguide localnews dailypost books reading poetry literature language dictionary alphabet better essex middlesex sextant
address adventure adverb advice adultslearning trackside racetrack clock clickhere pillow pillars winter window spider
freedom freesoftware online onlinecourses cashflow linkeddata software tools programming linux astronomy mountains rivers
cheap free fast quick easy best buy now live video movies chat bonus prizes money cash loans offers links traffic watches
""".split()

SIZES = (3, 4, 5)
BUCKETS = 1 << 16
#: Probability from which an address is blocked; hosts without clear signs lie around a half and pass.
BLOCK_AT = 0.8


def words(host: str, path: str) -> list[str]:
    """The runs of letters and digits in an address, in lower case."""
    return re.findall(r"[^\W_]+", f"{host}/{path.lower()}")


def grams(word: str) -> np.ndarray:
    """Buckets of the character n-grams of a word."""
    text = f"^{word}$"
    return np.unique([crc32(text[at:at + size].encode()) % BUCKETS
                      for size in SIZES for at in range(len(text) - size + 1)]).astype(np.int64)


def fit(labelled: list[tuple[str, int]], rounds: int = 600) -> np.ndarray:
    """Weights of the buckets, the bias last, from (word, 1 if unwanted); both kinds weigh the same."""
    rows = [grams(word) for word, _ in labelled]
    want = np.array([label for _, label in labelled], float)
    share = np.where(want == 1, 0.5 / max(1, want.sum()), 0.5 / max(1, (1 - want).sum()))
    at, bucket = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    scale = 1 / np.sqrt([max(1, len(r)) for r in rows])
    weights, bias = np.zeros(BUCKETS), 0.0
    for _ in range(rounds):
        score = np.bincount(at, weights[bucket], len(rows)) * scale + bias
        missed = (want - 1 / (1 + np.exp(-score))) * share
        weights += 4 * (np.bincount(bucket, (missed * scale)[at], BUCKETS) - 1e-4 * weights)
        bias += missed.sum()
    return np.append(weights, bias)


def score(word: str, weights: np.ndarray) -> float:
    """Log odds that a word is unwanted."""
    at = grams(word)
    return float(weights[at].sum() / np.sqrt(max(1, len(at))) + weights[-1])


def labelled_words() -> list[tuple[str, int]]:
    """The training table."""
    return [(word, label) for label, table in ((1, UNWANTED), (0, WANTED)) for word in table]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge(pages: DataFrame, labelled: list[tuple[str, int]] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, unwanted) of every row; the longest fitting rule wins.

    ``unwanted`` is the classifier's probability, which decides where no rule
    fits.  An address without a host is allowed.
    """
    weights = fit(labelled or labelled_words())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(1 << 16)(lambda word: score(word, weights))
        for batch in batches:
            found = [max(map(known, words(host, path)), default=-np.inf) if host else -np.inf
                     for host, path in zip(*(batch.column(c).to_pylist() for c in ("host", "path")), strict=True)]
            with np.errstate(over="ignore"):
                chance = 1 / (1 + np.exp(-np.array(found, float)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "unwanted"])

    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"))
    rule = verdict = None
    for name, start, says in sorted(RULES, key=lambda r: -len(r[0] + r[1])):
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{name}") & F.col("path").startswith(start)
        rule = rule.when(fits, name + start) if rule is not None else F.when(fits, name + start)
        verdict = verdict.when(fits, says) if verdict is not None else F.when(fits, says)
    scored = rows.mapInArrow(work, rows.withColumn("unwanted", F.lit(None).cast("double")).schema)
    return scored.select("page_id", "host", "path", rule.alias("rule"), verdict.otherwise(
        F.when(F.col("unwanted") >= BLOCK_AT, "block").otherwise("allow")).alias("verdict"), "unwanted")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
