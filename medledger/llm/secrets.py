"""Secrets in document texts, scanned once for each content and rule version.

A text's SHA-256 is its address, so copies and unchanged versions are one blob.
A ledger table keeps which rules, in which version, have read a blob and what
they found.  A scan takes only blobs with a rule version still missing, appends
to the ledger, and joins the findings back to every document with that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.batches import slices, texts
from medledger.session import run_dir

#: kind: (version, pattern, least length, group that the length is of).  The order breaks ties of spans.
#: What comes before a pattern's fixed part has a greatest length, or long hyphenated texts would take quadratic time.
RULES: dict[str, tuple[int, str, int, int]] = {
    "assign": (1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (1, r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (1, r"[0-9a-f]{24,}", 24, 0),
    "private_key": (1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----", 0, 0),
    "web_token": (2, r"\beyJ[A-Za-z0-9_-]{8,400}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    "host_token": (1, r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})", 0, 0),
    "url_login": (2, r"\b[a-z][a-z0-9+.-]{0,30}://[^\s:/@]+:[^\s:/@]+@[^\s/]+", 0, 0),
}
#: Text that every match of a rule holds, in either case; a text without it is not searched.
NEEDS = {"assign": "passw|secret|token|api", "access": "akia", "hex": "[0-9a-f]{24}",
         "private_key": "private key-----", "web_token": "eyj", "host_token": "gh[pousr]_|xox[abprs]-",
         "url_login": "://[^ ]*@"}
BASE = ("assign", "access", "hex")
FINDING = "struct<start:bigint,end:bigint,rule:string>"
LEDGER = f"blob binary, rules array<string>, findings array<{FINDING}>"


def rule_names() -> list[str]:
    return [f"{kind}@{version}" for kind, (version, *_) in RULES.items()]


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Ledger rows of (blob, text, rules): what each of the named rules finds in the whole text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = {name: (kind, re.compile(pattern, re.ASCII), least, group)
                 for name, (kind, (_, pattern, least, group)) in zip(rule_names(), RULES.items(), strict=True)}
        for part in slices(batches):
            column = texts(part)
            may = {kind: pc.match_substring_regex(column, needs, ignore_case=True).to_pylist() for kind, needs in NEEDS.items()}
            found: list[list[dict]] = [[] for _ in range(len(part))]
            for row, wanted in enumerate(part.column("rules").to_pylist()):
                wanted = [name for name in wanted if may[rules[name][0]][row]]
                text = column[row].as_py() if wanted else ""
                for name in wanted:
                    _, pattern, least, group = rules[name]
                    found[row] += [{"start": m.start(), "end": m.end(), "rule": name}
                                   for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
            yield pa.RecordBatch.from_arrays([part.column("blob"), part.column("rules"), pa.array(found, pa.list_(
                pa.struct([("start", pa.int64()), ("end", pa.int64()), ("rule", pa.string())])))],
                ["blob", "rules", "findings"])

    return blobs.select("blob", "text", "rules").mapInArrow(work, LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; none where no scan has written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_documents(docs: DataFrame, ledger: str) -> DataFrame:
    """(doc_id, findings) of every row, after bringing the ledger table at that path up to date.

    Findings are ordered by start, then by the rules' order; they are NULL where
    there are none.  NULL texts are empty; equal texts are scanned once and
    give a row each.
    """
    spark = docs.sparkSession
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    versions = versions.withColumn("blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    names = F.array(*map(F.lit, rule_names()))
    done = read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    missing = (versions.groupBy("blob").agg(F.min("doc_id").alias("first")).join(done, "blob", "left")
               .select(F.col("blob").alias("address"), "first",
                       F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
               .where(F.size("rules") > 0))
    unseen = versions.join(missing.hint("shuffle_hash"),
                           (F.col("blob") == F.col("address")) & F.col("doc_id").eqNullSafe(F.col("first")))
    scan_blobs(unseen).write.mode("append").parquet(ledger)

    def placed(finding: Column) -> Column:
        return F.struct(finding.start.alias("start"), F.array_position(names, finding.rule).alias("rank"),
                        finding.end.alias("end"), F.substring_index(finding.rule, "@", 1).alias("kind"))

    found = (read_ledger(spark, ledger).where(F.size("findings") > 0).groupBy("blob")
             .agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
             .withColumn("findings", F.sort_array(F.transform(
                 F.filter("findings", lambda f: F.array_contains(names, f.rule)), placed))))
    return versions.select("doc_id", "blob").join(found, "blob", "left").select("doc_id", "findings")


def listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def secret_scan_job(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document; without a ledger's path a new ledger is begun."""
    ledger = ledger or run_dir(spark, "secret-ledger")
    found = scan_documents(spark.read.parquet(f"{folder}/documents.parquet"), ledger).withColumn(
        "findings", F.coalesce("findings", F.array()))

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
