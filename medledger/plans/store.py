"""Stored tables: type-2 histories with one commit per batch, and runs published as a whole.

A history is written in passes.  One pass applies any number of pending
batches at once and writes the versions that result, each with the times at
which it was opened and closed.  Those times tell what the history looked like
after each single batch, so every batch gets a commit of its own that only
names the pass and how far it counts.

Hospitals deliver on their own, and no key belongs to two of them.  Each is
therefore a *source* with its own chain of passes, and two runs can load two
hospitals into one history at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators import conform as C
from medledger.operators.history import advance_history, merge_delivery
from medledger.sources.commits import CommitLog, Overtaken
from medledger.sources.files import read_table, write_table

SOURCE, CLOSED = "_source", "_closed"
#: Partition of versions that are still open; closed ones lie in the month they were closed in.
OPEN = "open"
#: Source of tables that come as one file for all hospitals.
WHOLE_FILE = "all"


def micros(when: str) -> int:
    """A UTC time as text in microseconds since 1970."""
    return int(datetime.fromisoformat(when).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000


def closed_in(modified: Column) -> Column:
    """Partition of a version by the month it was closed in; open versions sort last."""
    return F.coalesce(F.concat(F.lit("m"), F.date_format(modified, "yyyy-MM")), F.lit(OPEN))


@dataclass(frozen=True)
class Pass:
    """Versions of one source that one pass wrote.

    The pass started from the state after ``start`` (None: an empty table) and
    wrote batches up to ``end``; of these, the ones up to ``through`` count.
    """

    path: str
    start: int | None
    end: int
    through: int


#: The passes of each source, oldest first.  The last one holds the source's
#: open versions, of the others only the versions that they closed count.
Head = dict[str, tuple[Pass, ...]]


def head_from(entry: dict) -> Head:
    return {source: tuple(Pass(**p) for p in passes) for source, passes in entry.items()}


def head_entry(head: Head) -> dict:
    return {source: [asdict(p) for p in passes] for source, passes in head.items()}


class History:
    """Reads and writes the passes of one history under a folder; committing them is up to the caller."""

    def __init__(self, spark: SparkSession, root: str, spec: C.EntitySpec):
        self.spark, self.root, self.spec = spark, root.rstrip("/"), spec

    def _scan(self, passes: list[tuple[str, Pass]], live: bool, since: int | None) -> DataFrame:
        """Rows of passes that all count in full, or of a single one that counts in part."""
        data = f"{self.root}/data"
        rows = self.spark.read.option("basePath", data).parquet(*[f"{data}/{p.path}/{SOURCE}={s}" for s, p in passes])
        if since is not None:
            rows = rows.where(F.col(CLOSED) >= closed_in(F.timestamp_micros(F.lit(since))))
        cut = passes[0][1]
        if cut.through == cut.end:
            rows = rows if live else rows.where(F.col(CLOSED) != OPEN)
            is_current = F.col(CLOSED) == OPEN
        else:
            end = F.timestamp_micros(F.lit(cut.through))
            gone = F.when(F.col("modified_date") <= end, F.col("modified_date"))
            rows = rows.where(F.col("inserted_date") <= end).withColumn("modified_date", gone)
            rows = rows if live else rows.where(F.col("modified_date").isNotNull())
            is_current = F.col("modified_date").isNull()
        return rows.select(*self.spec.columns, "inserted_date", "modified_date", is_current.alias("is_current"), SOURCE)

    def _read(self, head: Head, since: int | None = None, open_only: bool = False) -> DataFrame:
        groups: dict[tuple, list[tuple[str, Pass]]] = {}
        for source, passes in head.items():
            for p in passes:
                live = p is passes[-1]
                if live or not (open_only or (since is not None and p.through < since)):
                    part = (live, None) if p.through == p.end else (live, source, p.path)
                    groups.setdefault(part, []).append((source, p))
        rows = reduce(DataFrame.unionByName, [self._scan(g, part[0], since) for part, g in groups.items()])
        return rows.where("is_current") if open_only else rows

    def rows(self, head: Head, since: str | None = None) -> DataFrame:
        """The whole history, or without versions closed in months before that of ``since``."""
        return self._read(head, None if since is None else micros(since)).drop(SOURCE)

    def counts(self, head: Head) -> dict[str, list[int]]:
        """Versions and closed versions of each source."""
        found = self._read(head).groupBy(SOURCE).agg(F.count(F.lit(1)), F.count_if(~F.col("is_current"))).collect()
        return {source: [rows, closed] for source, rows, closed in found}

    def _write(self, rows: DataFrame, source: Column) -> str:
        path = f"pass={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        out = rows.select(*self.spec.columns, "inserted_date", "modified_date", source.alias(SOURCE),
                          closed_in(F.col("modified_date")).alias(CLOSED))
        write_table(out, f"{self.root}/data/{path}", partition_by=[SOURCE, CLOSED])
        return path

    def advance(self, head: Head, batches: DataFrame, run_col: str = "batch_ts") -> list[Head]:
        """Apply all batches that are new to their hospital in one pass; the head after each of them, in order.

        The new batches are found from two columns first, so the pass itself
        reads from the earliest new one on.
        """
        hospital = F.coalesce("hospital_source", F.lit("none"))
        found = batches.select(hospital.alias("s"), F.unix_micros(F.col(run_col).cast("timestamp")).alias("t")).distinct()
        runs = sorted((t, s) for s, t in found.collect() if s not in head or t > head[s][-1].through)
        if not runs:
            return []
        end = {s: t for t, s in runs}
        start = {s: head[s][-1].through if s in head else None for s in end}
        new = reduce(lambda a, b: a | b, [
            (hospital == s) & (F.lit(True) if t is None else F.col(run_col) > F.timestamp_micros(F.lit(t)))
            for s, t in start.items()])
        pending = batches.where((F.col(run_col) >= F.timestamp_micros(F.lit(runs[0][0]))) & new)
        stored = {s: head[s] for s in end if s in head}
        state = self._read(stored, open_only=True) if stored else None
        path = self._write(advance_history(self.spec, pending, state, run_col), hospital)
        heads, now = [], dict(head)
        for place, (t, s) in enumerate(runs):
            now[s] = (*head.get(s, ()), Pass(path, start[s], end[s], t))
            if place + 1 == len(runs) or runs[place + 1][0] > t:
                heads.append(dict(now))
        return heads

    def deliver(self, head: Head, rows: DataFrame, run_ts: str) -> Head:
        """Merge one delivery of a file feed; one that is not later than the last changes nothing."""
        run, before = micros(run_ts), head.get(WHOLE_FILE, ())
        if (before and run <= before[-1].through) or (not before and rows.isEmpty()):
            return head
        state = self._read(head, open_only=True) if before else None
        path = self._write(merge_delivery(self.spec, rows, state, run_ts), F.lit(WHOLE_FILE))
        return {WHOLE_FILE: (*before, Pass(path, before[-1].through if before else None, run, run))}

    def rewind(self, head: Head, source: str, before: str) -> Head:
        """The head with one source as it was before all batches from a time on."""
        last = micros(before) - 1
        kept = [p for p in head.get(source, ()) if p.start is None or p.start <= last]
        out = {s: passes for s, passes in head.items() if s != source}
        if kept:
            tip = kept[-1]
            out[source] = (*kept[:-1], Pass(tip.path, tip.start, tip.end, min(tip.through, last)))
        return out

    def compact(self, head: Head) -> Head:
        """The same history in one pass with few files, by hospital and month of closing.

        A history that is one full pass already stays as it is.
        """
        if all(len(passes) == 1 and passes[0].through == passes[0].end for passes in head.values()) and len(
                {passes[0].path for passes in head.values()}) == 1:
            return head
        # The hint lets Spark join small pieces and split large ones, so no partition's size decides a task's.
        rows = self._read(head).withColumn(CLOSED, closed_in(F.col("modified_date"))).hint("rebalance", SOURCE, CLOSED)
        path = self._write(rows, F.col(SOURCE))
        return {s: (Pass(path, None, passes[-1].through, passes[-1].through),) for s, passes in head.items()}


def merged(last: Head, base: Head, new: Head) -> Head:
    """The newest head with the sources that changed between ``base`` and ``new``; those must not have moved."""
    changed = {s for s in {*base, *new} if base.get(s) != new.get(s)}
    if any(last.get(s) != base.get(s) for s in changed):
        raise Overtaken(f"another run has changed {', '.join(sorted(changed))} in the meantime")
    return {s: p for s, p in last.items() if s not in changed} | {s: new[s] for s in changed if s in new}


class HistoryStore(History):
    """A history with a commit log of its own: one commit for each batch of the daily extracts.

    A stop between two commits loses nothing: the next run starts after the
    last committed batch.  Earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, root: str, spec: C.EntitySpec):
        super().__init__(spark, root, spec)
        self.log = CommitLog(spark, f"{self.root}/log")

    def last(self) -> dict | None:
        number, entry = self.log.last()
        return {"version": number, **entry} if number else None

    def head(self, version: int | None = None) -> Head:
        entry = self.log.last()[1] if version is None else self.log.read(version)
        return head_from(entry.get("head", {}))

    def ledger(self) -> DataFrame | None:
        """One row for each commit: version, and the last batch that it applied."""
        if not self.log.newest():
            return None
        entries = self.spark.read.schema("applied_through long").json(self.log.folder)
        number = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)", 1).cast("long")
        return entries.select(number.alias("version"), F.timestamp_micros("applied_through").alias("applied_through"))

    def state(self, version: int | None = None) -> DataFrame | None:
        """The whole history as of a committed version, by default the last one."""
        head = self.head(version)
        return self.rows(head) if head else None

    def current(self) -> DataFrame | None:
        head = self.head()
        return self._read(head, open_only=True).drop(SOURCE) if head else None

    def commit(self, base: Head, new: Head, seen: tuple[int, dict] | None = None) -> tuple[int, dict]:
        def change(last: dict) -> dict:
            head = merged(head_from(last.get("head", {})), base, new)
            through = max((p[-1].through for s, p in new.items() if base.get(s) != p), default=None)
            return {"applied_through": through, "head": head_entry(head)}

        return self.log.update(change, seen)

    def apply(self, batches: DataFrame, run_col: str = "batch_ts") -> DataFrame:
        """Apply the batches not yet applied; returns the whole new history.

        If another run applies batches of the same hospital first, this one
        looks again at what is left to do.
        """
        while True:
            seen = self.log.last()
            base = head_from(seen[1].get("head", {}))
            try:
                for head in self.advance(base, batches, run_col):
                    seen, base = self.commit(base, head, seen), head
            except Overtaken:
                continue
            head = head_from(seen[1].get("head", {}))
            return self.rows(head) if head else advance_history(self.spec, batches, run_col=run_col)

    def merge(self, rows: DataFrame, run_ts: str) -> DataFrame:
        """Merge one delivery of a file feed; a run that is not later than the last one changes nothing."""
        base = self.head()
        head = self.deliver(base, rows, run_ts)
        if head != base:
            self.commit(base, head)
        return self.rows(head) if head else merge_delivery(self.spec, rows, None, run_ts)


#: Histories by the name they are published under.
HISTORIES = {
    "silver_patients_history": C.PATIENTS,
    "silver_encounters_history": C.ENCOUNTERS,
    "silver_transactions_history": C.TRANSACTIONS,
    "claims_history_merge": C.CLAIMS,
    "cptcodes_history_merge": C.CPTCODES,
}

MANIFEST = "run long, table_name string, path string, row_count long, run_ts timestamp"


@dataclass(frozen=True)
class Table:
    """A published table: its folder, the versions and closed versions of each source, a history's passes."""

    name: str
    path: str
    counts: dict[str, list[int]]
    head: Head = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        return sum(rows for rows, _ in self.counts.values())

    @property
    def closed_count(self) -> int:
        return sum(closed for _, closed in self.counts.values())


class Release:
    """Tables under one folder that a run publishes together.

    A run writes its tables to places of their own and then commits one entry
    that names them all.  Readers take the newest entry, so they see a run
    whole or not at all, and earlier runs stay as they were.  Tables that a run
    doesn't write stay published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/releases")

    def new_folder(self) -> str:
        return f"{self.root}/run-{uuid.uuid4().hex[:12]}"

    def tables(self, run: int | None = None) -> dict[str, Table]:
        """The tables of a published run by name, by default of the newest."""
        return self._tables(self.log.last()[1] if run is None else self.log.read(run))

    @staticmethod
    def _tables(entry: dict) -> dict[str, Table]:
        return {name: Table(name, t["path"], t["counts"], head_from(t["head"])) for name, t in entry.get("tables", {}).items()}

    def publish(self, tables: Iterable[Table], run_ts: str, base: dict[str, Table] | None = None) -> DataFrame:
        """Publish tables together; returns a row for each.

        ``base`` holds the tables that the run started from.  Two runs may
        change different hospitals of one history; if they change the same one,
        the second raises :class:`Overtaken` and publishes nothing.
        """
        tables, base = list(tables), base or {}

        def change(last: dict) -> dict:
            out = self._tables(last)
            for t in tables:
                if t.head and (t.name in out or t.name in base):
                    start, now = base.get(t.name), out.get(t.name)
                    head = merged(now.head if now else {}, start.head if start else {}, t.head)
                    counts = {s: t.counts[s] if t.head.get(s) == passes else now.counts[s] for s, passes in head.items()}
                    t = Table(t.name, t.path, counts, head)
                out[t.name] = t
            return {"run_ts": run_ts, "tables": {
                name: {"path": t.path, "counts": t.counts, "head": head_entry(t.head)} for name, t in out.items()}}

        run, entry = self.log.update(change)
        done = self._tables(entry)
        rows = [(run, t.name, t.path, done[t.name].row_count, None) for t in tables]
        return self.spark.createDataFrame(rows, MANIFEST).withColumn("run_ts", F.lit(run_ts).cast("timestamp"))

    def read(self, name: str, since: str | None = None, run: int | None = None) -> DataFrame:
        """A published table; KeyError where none of that name was published.

        With ``since``, a history may leave out versions closed in months before that time's.
        """
        table = self.tables(run)[name]
        if not table.head:
            return read_table(self.spark, table.path)
        return History(self.spark, table.path, HISTORIES[name]).rows(table.head, since)
