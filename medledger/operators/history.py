"""Type-2 row history (slowly changing dimension) as a DataFrame transform.

Parquet tables cannot ``MERGE``, so the next history state is computed as a
DataFrame from the previous state and any number of new batches, and the
caller writes it as a new table version.

Rules of a run (one batch, applied at run time ``t``):

* per non-NULL key the batch row with the greatest version column wins
  (NULL lowest; ties go to the greatest row compared as text, column by
  column);
* it becomes a new current version when the key has none, or when it is not
  older than the current version and differs from it, NULL-safely, in a
  tracked column; the old version is then closed at ``t``;
* rows with a NULL key are inserted unless an equal row already exists.

Applying many runs one after another is equivalent to a closed form: after
picking each key's winner per run, the running maximum of the version column
over a key's candidates decides which candidates are "not older", and among
those a candidate is accepted exactly when its tracked values differ from
the previous such candidate.  This holds because the version column is
itself tracked.  The whole backfill of a feed and a daily increment are the
same computation.

``reference_merge`` reproduces a merge that closes a changed row without
inserting its replacement, compares with ``<>`` (so changes to or from NULL
go unseen) and inserts every distinct batch row of a key without a current
version.  That rule is a per-key state machine over runs, so it runs in
Python, in one pass over partitions sorted by key and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from medledger.operators.conform import HISTORY_COLUMNS, EntitySpec

RUN = "_run"
SEQ = "_seq"
PLACE = "_place"
#: Keys are told apart by so many hash values where a pass looks for the stored versions that it may change.
#: The values of a pass are sent to every task, so their number is bounded.
TOUCH_PLACES = 1 << 21


def newest_rows(spec: EntitySpec, rows: DataFrame, *by: str) -> DataFrame:
    """The winning row of every non-NULL key, or of every key and value of the ``by`` columns.

    The winner has the greatest version, then is the greatest row as text, NULL
    lowest.  Structs compare field by field with NULL first, so the winner is
    the greatest struct of the version and all other columns as text.  It is
    the row and its rank in one, so a shuffle carries each row once; rows that
    are already partitioned by key are not shuffled at all.
    """
    types = {f.name: f.dataType for f in rows.schema}
    rest = [c for c in spec.columns if c not in (spec.key, spec.version_col)]
    packed = F.struct(spec.version_col, *[F.col(c).cast("string").alias(c) for c in rest])
    picked = rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key, *by).agg(F.max(packed).alias("_row"))
    return picked.select(
        *[F.col(c) if c == spec.key else F.col(f"_row.{c}").cast(types[c]).alias(c) for c in spec.columns], *by)


def advance_history(spec: EntitySpec, batches: DataFrame, state: DataFrame | None = None,
                    run_col: str = "batch_ts") -> DataFrame:
    """Next history state after applying every run in ``batches`` in run order.

    ``batches`` holds conformed rows plus ``run_col``, the run time of the
    batch each row came in.  ``state`` is the previous history (or None for
    an empty table); only runs after those already in it should be passed
    (:class:`medledger.plans.store.HistoryStore` keeps that ledger).
    """
    if spec.version_col not in spec.tracked:
        raise ValueError(f"{spec.name}: the version column must be tracked for the closed form")
    cols = list(spec.columns)
    key = F.col(spec.key)
    new = batches.select(*cols, F.col(run_col).cast("timestamp").alias(RUN))

    null_rows = new.where(key.isNull()).groupBy(*cols).agg(F.min(RUN).alias("inserted_date"))

    candidates, order, passthrough = new.where(key.isNotNull()), [RUN], None
    if state is not None:
        order = [SEQ, RUN]
        # Open versions that no new row can touch stay where they are.
        place = F.pmod(F.xxhash64(key), F.lit(TOUCH_PLACES)).alias(PLACE)
        touched = F.broadcast(candidates.select(place).distinct())
        stored = state.where(F.col("is_current") & key.isNotNull()).select("*", place)
        candidates = candidates.withColumn(SEQ, F.lit(1)).unionByName(stored.join(touched, PLACE, "left_semi").select(
            *cols, F.col("inserted_date").alias(RUN), F.lit(0).alias(SEQ)))
        passthrough = state.where(~F.col("is_current") | key.isNull()).select(*cols, *HISTORY_COLUMNS).unionByName(
            stored.join(touched, PLACE, "left_anti").select(*cols, *HISTORY_COLUMNS))

    # Rows move to their key's task once: the pick of each run's winner and every window work there, in one order.
    candidates = newest_rows(spec, candidates.repartition(spec.key), *order)
    w_runs = Window.partitionBy(spec.key).orderBy(*order)
    version = F.col(spec.version_col)
    prev_max = F.max(version).over(w_runs.rowsBetween(Window.unboundedPreceding, -1))
    not_older = candidates.withColumn("_max", prev_max).where(
        F.col("_max").isNull() | F.coalesce(version >= F.col("_max"), F.lit(False))
    ).drop("_max")

    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w_runs)) for c in spec.tracked])
    accepted = not_older.withColumn("_keep", F.lag(RUN).over(w_runs).isNull() | changed).where("_keep").drop("_keep")

    next_run = F.lead(RUN).over(w_runs)
    versions = accepted.select(
        *cols, F.col(RUN).alias("inserted_date"), next_run.alias("modified_date"),
        next_run.isNull().alias("is_current"),
    )

    inserted_nulls = null_rows if state is None else unseen(null_rows, state.where(key.isNull()), cols)
    inserted_nulls = inserted_nulls.select(
        *cols, "inserted_date", F.lit(None).cast("timestamp").alias("modified_date"), F.lit(True).alias("is_current")
    )

    out = versions.unionByName(inserted_nulls)
    if passthrough is not None:
        out = passthrough.unionByName(out)
    return out


def unseen(rows: DataFrame, known: DataFrame, cols: list[str]) -> DataFrame:
    """The rows that no known row equals, NULL-safely, in ``cols``."""
    same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in cols])
    return rows.alias("n").join(known.select(*cols).distinct().alias("e"), same, "left_anti")


def load_once(spec: EntitySpec, rows: DataFrame, run_ts) -> DataFrame:
    """First load of an empty history in one run: one current row per non-NULL key.

    Rows with a NULL key are kept once per distinct row.  Repeated input rows
    need no de-duplication pass for keyed rows: the per-key pick already
    ignores them, so the only shuffle of keyed rows is the one by key.
    """
    cols = list(spec.columns)
    kept = newest_rows(spec, rows).unionByName(rows.where(F.col(spec.key).isNull()).select(*cols).distinct())
    return kept.select(
        *cols, F.lit(run_ts).cast("timestamp").alias("inserted_date"),
        F.lit(None).cast("timestamp").alias("modified_date"), F.lit(True).alias("is_current"),
    )


def merge_delivery(spec: EntitySpec, rows: DataFrame, state: DataFrame | None, run_ts) -> DataFrame:
    """Next history state after one delivery of a file feed, applied at ``run_ts``.

    Per key the delivery's greatest row becomes the current version if the key
    has none, or if it differs from the current one in a tracked column and is
    not older.  Where the entity's versions have no order, the later delivery
    wins.  Keys missing from the delivery stay current.
    """
    fresh = load_once(spec, rows, run_ts)
    if state is None:
        return fresh
    cols = list(spec.columns)
    key, whole = F.col(spec.key), F.struct(*cols, *HISTORY_COLUMNS)
    stored = state.where(F.col("is_current") & key.isNotNull()).select(key.alias("_k"), whole.alias("old"))
    given = fresh.where(key.isNotNull()).select(key.alias("_k"), whole.alias("new"))
    old, new = F.col("old"), F.col("new")
    replaces = reduce(lambda a, b: a | b, [~old[c].eqNullSafe(new[c]) for c in spec.tracked])
    if spec.ordered:
        replaces &= old[spec.version_col].isNull() | F.coalesce(
            new[spec.version_col] >= old[spec.version_col], F.lit(False))
    accepted = new.isNotNull() & (old.isNull() | replaces)
    kept = F.struct(
        *[old[c].alias(c) for c in (*cols, "inserted_date")],
        F.when(accepted, F.lit(run_ts).cast("timestamp")).alias("modified_date"), (~accepted).alias("is_current"))
    versions = stored.join(given, "_k", "full").select(F.explode(F.array_compact(F.array(
        F.when(old.isNotNull(), kept), F.when(accepted, new)))).alias("row")).select("row.*")
    return (state.where(~F.col("is_current") | key.isNull()).select(*cols, *HISTORY_COLUMNS)
            .unionByName(versions)
            .unionByName(unseen(fresh.where(key.isNull()), state.where(key.isNull()), cols)))


def current_rows(history: DataFrame, valid_only: bool = True) -> DataFrame:
    """Open versions; by default without quarantined rows."""
    cond = F.col("is_current")
    if valid_only:
        cond = cond & ~F.col("is_quarantined")
    return history.where(cond)


def as_of(spec: EntitySpec, history: DataFrame, when) -> DataFrame:
    """Versions valid at ``when``: inserted by then and not yet closed."""
    t = F.lit(when).cast("timestamp")
    return history.where(
        (F.col("inserted_date") <= t)
        & (F.col("modified_date").isNull() | (F.col("modified_date") > t))
        & F.col(spec.key).isNotNull()
    ).select(*spec.columns)


def _closed_without_successor(rows: Iterable[tuple], width: int, key: int, tracked: list[int]) -> Iterator[tuple]:
    """Versions from rows in the order of key, step and run: ``width`` columns, step, run, history columns.

    Of a run that meets current versions only two values a column matter: a
    version differs from one of two unequal values anyway.
    """
    for _, steps in groupby(rows, itemgetter(key)):
        current: list[tuple] = []
        for (step, run), batch in groupby(steps, itemgetter(width, width + 1)):
            if step == 0:
                current += [(*row[:width], *row[width + 2:]) for row in batch]
            elif not current:
                current = [(*row[:width], run, None, True) for row in batch]
            else:
                given: list[set] = [set() for _ in tracked]
                for row in batch:
                    for values, c in zip(given, tracked, strict=True):
                        if row[c] is not None and len(values) < 2:
                            values.add(row[c])
                kept = []
                for old in current:
                    if any(old[c] is not None and (len(values) > 1 or (values and old[c] not in values))
                           for values, c in zip(given, tracked, strict=True)):
                        yield (*old[:width + 1], run, False)
                    else:
                        kept.append(old)
                current = kept
        yield from current


def _reference_partition(cols: list[str], tracked: list[str], key: str):
    width = len(cols)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [*first.schema.types[:width], pa.int64(), pa.int64(), pa.bool_()]
        rows = chain.from_iterable(
            zip(*[column.to_pylist() for column in batch.columns], strict=True) for batch in chain([first], batches))
        merged = _closed_without_successor(rows, width, cols.index(key), [cols.index(c) for c in tracked])
        for part in batched(merged, 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*part, strict=True), types, strict=True)],
                [*cols, *HISTORY_COLUMNS])
    return work


def reference_merge(spec: EntitySpec, batches: DataFrame, state: DataFrame | None = None,
                    run_col: str = "batch_ts") -> DataFrame:
    """History as a merge that closes changed rows without inserting their replacement.

    A key whose current row was closed gets a current row again on the next
    run that carries it.  Rows with a NULL key never match, so each run
    inserts its distinct NULL-key rows again.
    """
    cols = list(spec.columns)
    key = F.col(spec.key)
    new = batches.select(*cols, F.col(run_col).cast("timestamp").alias(RUN))
    # Times go through Python as microseconds.
    keyed = new.where(key.isNotNull()).distinct().select(
        *cols, F.lit(1).alias(SEQ), F.unix_micros(RUN).alias(RUN), F.lit(None).cast("long").alias("inserted_date"),
        F.lit(None).cast("long").alias("modified_date"), F.lit(None).cast("boolean").alias("is_current"),
    )
    passthrough = None
    if state is not None:
        inserted = F.unix_micros("inserted_date")
        prior = state.where(F.col("is_current") & key.isNotNull()).select(
            *cols, F.lit(0).alias(SEQ), inserted.alias(RUN), inserted.alias("inserted_date"),
            F.unix_micros("modified_date").alias("modified_date"), "is_current")
        keyed = prior.unionByName(keyed)
        passthrough = state.where(~F.col("is_current") | key.isNull()).select(*cols, *HISTORY_COLUMNS)
    # Each partition is sorted by key and run, so one pass over it holds no more than a key's current versions.
    merged = keyed.repartition(spec.key).sortWithinPartitions(spec.key, SEQ, RUN).mapInArrow(
        _reference_partition(cols, list(spec.tracked), spec.key),
        StructType([StructField(f.name, f.dataType) for f in keyed.schema if f.name not in (SEQ, RUN)]),
    ).withColumns({c: F.timestamp_micros(c) for c in ("inserted_date", "modified_date")})
    nulls = new.where(key.isNull()).distinct().select(
        *cols, F.col(RUN).alias("inserted_date"), F.lit(None).cast("timestamp").alias("modified_date"),
        F.lit(True).alias("is_current"),
    )
    out = merged.unionByName(nulls)
    if passthrough is not None:
        out = passthrough.unionByName(out)
    return out
