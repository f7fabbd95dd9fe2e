"""Applying a purge plan to immutable Parquet tables.

A *plan* maps each table to the keys of the rows to delete.  Building one
writes nothing.  ``PurgeRun`` carries a plan out in a run folder under the
session's shared checkpoint folder:

1. **Freeze** the plan: every table's keys are written once, before any
   other write, and everything afterwards reads the frozen keys.  Deciding
   eligibility again after a child table has been rewritten would change
   the answer; frozen keys cannot.
2. **Cap**: count what each table would lose and refuse the whole plan if
   any table would lose strictly more than ``max_pct`` percent.
3. Per table, children before parents: **archive** the deleted rows,
   **write survivors** to a new location (never over the input), and
   **log** the table as soon as it is written.  Of a table stored in many files
   only those that lose rows are rewritten; the others stay where they are and
   are named beside the new ones.  A large table can be cut into key ranges,
   each written and logged on its own.  A restarted run with the same id skips
   everything that its log already holds.
4. **Verify**: no planned key survives and kept rows are all there.

Every step is a semi or anti join against distinct keys.  Keys are
written as Parquet and re-read, which also cuts the lineage, so a lost
executor recomputes from the frozen keys, not from the eligibility logic.
"""

from __future__ import annotations

import re
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunset.sources.workdir import children, committed, exists, new_run_dir

LOG_DDL = (
    "run_id string, table_name string, batch_start long, batch_end long, group_id long, records_deleted long, "
    "rows_before long, rows_after long, deleted_at timestamp_ntz, execution_time_ms long"
)

# The time at which an executor evaluates a row, unlike current_timestamp(), which is one time for a whole query.
NOW = "timestamp_millis(cast(java_method('java.lang.System', 'currentTimeMillis') as long))"

# A sliced table is written in steps of about this many rows, and in at most this many steps.  Each step reads
# the row groups that overlap its key range: all of them where keys are scattered, so the number is bounded.
STEP_ROWS, MOST_STEPS = 20_000_000, 16
COUNTS_DDL = "table_name string, rows_before long, rows_deleted long, rows_after long"


@dataclass
class TablePlan:
    """Rows of ``table`` whose ``key`` is among ``keys[key]`` are to be deleted."""

    table: str
    key: str
    keys: DataFrame
    frozen: bool = False


@dataclass
class Plan:
    """Per-table deletions, in the order they must be applied (children first)."""

    tables: dict[str, TablePlan] = field(default_factory=dict)

    def add(self, table: str, key: str, keys: DataFrame) -> None:
        """Add keys for ``table``; keys added twice for one table are deleted once."""
        keys = keys.select(F.col(key)).where(F.col(key).isNotNull())
        if table in self.tables:
            keys = self.tables[table].keys.unionByName(keys)
        self.tables[table] = TablePlan(table, key, keys)

    def merge(self, other: "Plan") -> "Plan":
        merged = Plan(dict(self.tables))
        for tp in other.tables.values():
            merged.add(tp.table, tp.key, tp.keys)
        return merged

    def ordered(self, order: Sequence[str]) -> list[TablePlan]:
        return [self.tables[t] for t in order if t in self.tables]


def deleted_rows(df: DataFrame, tp: TablePlan) -> DataFrame:
    keys = tp.keys.select(F.col(tp.key).alias("__key")).distinct()
    return df.join(keys, df[tp.key] == keys["__key"], "left_semi")


def surviving_rows(df: DataFrame, tp: TablePlan) -> DataFrame:
    """Rows whose key is not planned.  Rows with a NULL key are never planned and survive."""
    keys = tp.keys.select(F.col(tp.key).alias("__key")).distinct()
    return df.join(keys, df[tp.key] == keys["__key"], "left_anti")


def flag_deleted(df: DataFrame, tp: TablePlan) -> DataFrame:
    """``df`` with a boolean ``deleted`` column: one pass that splits it into archive and survivors."""
    keys = tp.keys.select(F.col(tp.key).alias("__key")).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(keys, df[tp.key] == keys["__key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(F.col("__hit"), F.lit(False)).alias("deleted"))


def plan_counts(tables: Mapping[str, DataFrame], plan: Plan, names: Sequence[str]) -> DataFrame:
    """``(table_name, rows_before, rows_deleted, rows_after)`` for every named table, zeros kept.

    Counts come from the tables themselves: a planned key with no row is not counted.
    """
    result = None
    for name in names:
        df = tables[name]
        before = df.agg(F.count(F.lit(1)).alias("rows_before"))
        if name in plan.tables:
            gone = deleted_rows(df, plan.tables[name]).agg(F.count(F.lit(1)).alias("rows_deleted"))
        else:
            gone = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("rows_deleted"))
        row = before.crossJoin(gone).select(
            F.lit(name).alias("table_name"), F.col("rows_before").cast("long"), F.col("rows_deleted").cast("long"),
            (F.col("rows_before") - F.col("rows_deleted")).cast("long").alias("rows_after"),
        )
        result = row if result is None else result.unionByName(row)
    return result


def cap_check(counts: DataFrame, max_pct: float) -> DataFrame:
    """Adds ``over_cap`` (strictly more than ``max_pct`` percent deleted) and ``allowed`` (no table over)."""
    over = (F.col("rows_deleted") * F.lit(100)) > (F.lit(max_pct) * F.col("rows_before"))
    flagged = counts.withColumn("over_cap", over)
    verdict = flagged.agg(F.max(F.col("over_cap").cast("int")).alias("__any"))
    return flagged.crossJoin(verdict).withColumn("allowed", F.coalesce(F.col("__any"), F.lit(0)) == 0).drop("__any")


class Slices(NamedTuple):
    """How to cut the purge of a large table: by key ranges of ``width`` from ``start`` to ``end``.

    Without ``group`` every range is logged, also those that lose nothing.  With it, each
    range is cut further by that column's values, and what loses rows is logged.
    """

    start: int
    end: int
    width: int
    group: str | None = None
    steps: int | None = None


class CapExceeded(RuntimeError):
    """A plan would delete more than the allowed share of some table."""


class VerificationFailed(RuntimeError):
    """Written survivors do not match the plan."""


class RunMismatch(RuntimeError):
    """A run id is used again for another date or other tables."""


def _comparable(file: str) -> str:
    """A file's address without the differences between Spark's ways to write it (``file:///a`` and ``file:/a``)."""
    return re.sub("^([a-z0-9]+):/+", r"\1:/", unquote(file))


def logged_parts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The finished parts of each table in a run folder: one, or one for each step of a sliced table."""
    found = {table: [part for part in children(spark, f"{folder}/log/{table}") if committed(spark, f"{folder}/log/{table}/{part}")]
             for table in children(spark, f"{folder}/log")}
    return {table: parts for table, parts in found.items() if parts}


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The deletion log of a run folder."""
    paths = [f"{folder}/log/{table}/{part}" for table, parts in logged_parts(spark, folder).items() for part in parts]
    return spark.read.schema(LOG_DDL).parquet(*paths) if paths else spark.createDataFrame([], LOG_DDL)


def read_half(spark: SparkSession, folder: str, kind: str, table: str, schema: StructType) -> DataFrame:
    """What a run archived of a table, or kept of the files that it rewrote."""
    split, half = f"{folder}/split/{table}", f"deleted={'true' if kind == 'archive' else 'false'}"
    steps = [split] if committed(spark, split) else [f"{split}/{step}" for step in children(spark, split) if committed(spark, f"{split}/{step}")]
    # A finished split has no folder for a half without rows.  What is there must be readable.
    paths = [f"{step}/{half}" for step in steps if exists(spark, f"{step}/{half}")]
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)


class PurgeRun:
    """One resumable run of a purge plan in its own folder."""

    def __init__(self, spark: SparkSession, job: str, tables: Mapping[str, DataFrame],
                 order: Sequence[str] | Sequence[Sequence[str]], run_id: str | None = None,
                 max_pct: float | None = 50.0, parallel: int = 4, about: str | None = None):
        """``order`` lists tables children first, or gives children-first stages of tables
        that do not reference each other; tables of one stage are rewritten concurrently.
        ``about`` says what the run is for; a restart must say the same."""
        self.spark = spark
        self.job = job
        self.tables = tables
        self.stages = [[t] if isinstance(t, str) else list(t) for t in order]
        self.order = [t for stage in self.stages for t in stage]
        self.parallel = parallel
        self.run_id, self.folder = new_run_dir(spark, job, run_id)
        self.max_pct = max_pct
        self.about = about

    # ---------------------------------------------------------- locations
    def path(self, kind: str, table: str | None = None) -> str:
        """Run-folder location; archive and survivors are the two halves of one split write."""
        if kind in ("archive", "survivors") and table:
            return f"{self.folder}/split/{table}/deleted={'true' if kind == 'archive' else 'false'}"
        return f"{self.folder}/{kind}" + (f"/{table}" if table else "")

    def _read_half(self, kind: str, table: str) -> DataFrame:
        return read_half(self.spark, self.folder, kind, table, self.tables[table].schema)

    def _claim(self) -> None:
        """Record what the run is for, or check it on a restart."""
        if self.about is None:
            return
        path = self.path("about")
        if not committed(self.spark, path):
            self.spark.createDataFrame([(self.about,)], "about string").write.mode("overwrite").parquet(path)
        elif (before := self.spark.read.parquet(path).first().about) != self.about:
            raise RunMismatch(f"run {self.run_id} was started for {before}, not for {self.about}")

    # ---------------------------------------------------------- steps
    def freezer(self, part: str):
        """A cascade freezer writing each table's keys under ``plan_parts/<part>`` once (reused on restart)."""
        self._claim()

        def write(table: str, key: str, keys: DataFrame) -> DataFrame:
            target = f"{self.folder}/plan_parts/{part}/{table}"
            if not committed(self.spark, target):
                keys.select(key).distinct().write.mode("overwrite").parquet(target)
            return self.spark.read.parquet(target)
        return write

    def freeze(self, plan: Plan) -> Plan:
        """Write every table's keys once (reusing them on restart) and return the frozen plan."""
        self._claim()
        frozen = Plan()
        for tp in plan.ordered(self.order):
            if tp.frozen:
                frozen.tables[tp.table] = tp
                continue
            target = self.path("plan", tp.table)
            if not committed(self.spark, target):
                tp.keys.select(tp.key).distinct().write.mode("overwrite").parquet(target)
            frozen.tables[tp.table] = TablePlan(tp.table, tp.key, self.spark.read.parquet(target), frozen=True)
        return frozen

    def log(self) -> DataFrame:
        return read_log(self.spark, self.folder)

    def written_tables(self) -> set[str]:
        """Tables that are written completely."""
        return {table for table, parts in logged_parts(self.spark, self.folder).items() if len(parts) == len(self._steps(table))}

    def _steps(self, table: str) -> list[tuple[int | None, int | None]]:
        """The key ranges in which a table is written; both ends are open for one that isn't sliced."""
        path = self.path("steps", table)
        if not committed(self.spark, path):
            return [(None, None)]
        return sorted((tuple(r) for r in self.spark.read.parquet(path).collect()), key=lambda s: (s[0] is not None, s[0]))

    def _cut(self, tp: TablePlan, slices: Slices, rows: int) -> list[tuple[int | None, int | None]]:
        """Choose the steps of a sliced table once: with similar numbers of rows, each starting where a range starts."""
        path = self.path("steps", tp.table)
        if not committed(self.spark, path):
            count = slices.steps or min(MOST_STEPS, rows // STEP_ROWS + 1)
            inside = self.tables[tp.table].where(F.col(tp.key).between(slices.start, slices.end))
            limits = inside.agg(F.percentile_approx(tp.key, [n / count for n in range(1, count)], 100 * count)).first()[0] if count > 1 else []
            starts = sorted({slices.start + (limit - slices.start) // slices.width * slices.width for limit in limits or []} - {slices.start})
            steps = list(zip([None, *starts], [*starts, None], strict=True))
            self.spark.createDataFrame(steps, "low long, high long").coalesce(1).write.mode("overwrite").parquet(path)
        return self._steps(tp.table)

    def apply(self, frozen: Plan, slices: Mapping[str, Slices] | None = None,
              expected: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
        """Archive, write survivors and log each planned table, skipping what is already logged.

        ``expected`` gives each table's (rows before, rows to delete) as
        counted on the input; without it they are counted here.
        """
        done = logged_parts(self.spark, self.folder)

        def one(tp: TablePlan) -> None:
            sliced = (slices or {}).get(tp.table)
            if sliced is None and tp.table in done:
                return
            df = self.tables[tp.table]
            before, gone = expected[tp.table] if expected and tp.table in expected else (df.count(), deleted_rows(df, tp).count())
            if sliced is None:
                self._write_table(tp, before, gone)
                return
            for n, (low, high) in enumerate(self._cut(tp, sliced, before)):
                if f"{n:05}" not in done.get(tp.table, []):
                    self._write_step(tp, sliced, n, low, high, before, gone)

        # Stage by stage, children first; the tables of one stage do not
        # reference each other, so their rewrites run as concurrent Spark jobs.
        for stage in self.stages:
            todo = [frozen.tables[t] for t in stage if t in frozen.tables]
            if len(todo) <= 1 or self.parallel <= 1:
                for tp in todo:
                    one(tp)
            else:
                with ThreadPoolExecutor(max_workers=min(self.parallel, len(todo))) as pool:
                    list(pool.map(one, todo))
        return self.log()

    def _write_table(self, tp: TablePlan, before: int, gone: int) -> None:
        """Split the files that lose rows into archive and survivors, then log the table."""
        started, df, split = time.perf_counter(), self.tables[tp.table], f"{self.folder}/split/{tp.table}"
        files = self._files_to_rewrite(df, tp)
        if files is not None:
            self.spark.createDataFrame([(f,) for f in files], "file_path string").write.mode("overwrite").parquet(self.path("rewritten", tp.table))
            df = df.where(F.col("_metadata.file_path").isin(files))
        flag_deleted(df, tp).write.mode("overwrite").partitionBy("deleted").parquet(split)
        row = self.spark.range(1).select(
            F.lit(None).cast("long").alias("batch_start"), F.lit(None).cast("long").alias("batch_end"),
            F.lit(None).cast("long").alias("group_id"), F.lit(gone).cast("long").alias("records_deleted"))
        self._write_log(tp, "00000", row, before, gone, started)

    def _files_to_rewrite(self, df: DataFrame, tp: TablePlan) -> list[str] | None:
        """The files that hold planned keys, or None where most do or the table isn't read straight from several files."""
        straight = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
        total = len(df.inputFiles()) if straight else 0
        if total < 2:
            return None
        located = df.select(tp.key, F.col("_metadata.file_path").alias("__file"))
        files = [r[0] for r in deleted_rows(located, tp).select("__file").distinct().collect()]
        return files if 2 * len(files) <= total else None

    def _write_step(self, tp: TablePlan, slices: Slices, n: int, low: int | None, high: int | None, before: int, gone: int) -> None:
        """Split one key range of a table, then log its slices, each with the time at which it is logged."""
        started, key = time.perf_counter(), F.col(tp.key)

        def inside(rows: DataFrame) -> DataFrame:
            above = rows if low is None else rows.where(key >= low)
            # rows without a key, or beyond the ranges, are never deleted and go with the first and last step
            return above if high is None else above.where((key < high) | key.isNull() if low is None else key < high)

        part = f"{self.folder}/split/{tp.table}/step-{n:05}"
        keys = TablePlan(tp.table, tp.key, inside(tp.keys), frozen=True)
        flag_deleted(inside(self.tables[tp.table]), keys).write.mode("overwrite").partitionBy("deleted").parquet(part)
        deleted = f"{part}/deleted=true"
        rows = self.spark.read.parquet(deleted) if exists(self.spark, deleted) else self.spark.createDataFrame([], self.tables[tp.table].schema)
        group = F.col(slices.group) if slices.group else F.lit(None)
        number = F.floor((key - slices.start) / slices.width).alias("number")
        counts = rows.groupBy(number, group.cast("long").alias("group_id")).agg(F.count(F.lit(1)).alias("records_deleted"))
        if slices.group is None:
            first = 0 if low is None else (low - slices.start) // slices.width
            last = (slices.end - slices.start) // slices.width + 1 if high is None else (high - slices.start) // slices.width
            counts = self.spark.range(first, max(first, last)).withColumnRenamed("id", "number").join(counts, "number", "left")
        begin = F.lit(slices.start) + F.col("number") * slices.width
        ranges = counts.select(begin.alias("batch_start"), F.least(begin + slices.width - 1, F.lit(slices.end)).alias("batch_end"),
                               "group_id", F.coalesce("records_deleted", F.lit(0)).alias("records_deleted"))
        self._write_log(tp, f"{n:05}", ranges, before, gone, started)

    def _write_log(self, tp: TablePlan, part: str, rows: DataFrame, before: int, gone: int, started: float) -> None:
        """Log a finished part.  Each part has its own folder, so tables written at the same time don't meet."""
        elapsed = int((time.perf_counter() - started) * 1000)
        values = {"run_id": F.lit(self.run_id), "table_name": F.lit(tp.table), "rows_before": F.lit(before), "rows_after": F.lit(before - gone),
                  "deleted_at": F.expr(NOW), "execution_time_ms": F.lit(elapsed)}
        types = {f.name: f.dataType for f in StructType.fromDDL(LOG_DDL).fields}
        rows.select(*(values.get(name, F.col(name)).cast(kind).alias(name) for name, kind in types.items())).write.mode("overwrite").parquet(
            f"{self.path('log')}/{tp.table}/{part}")

    def _rewritten_files(self, table: str) -> list[str] | None:
        """The files of a table that the run replaced, None if it rewrote the table as a whole."""
        path = self.path("rewritten", table)
        return [r.file_path for r in self.spark.read.parquet(path).collect()] if committed(self.spark, path) else None

    def untouched(self, table: str) -> DataFrame | None:
        """The files of a table that the run left where they are, None if it rewrote all."""
        files = self._rewritten_files(table)
        if files is None:
            return None
        return self.tables[table].where(~F.col("_metadata.file_path").isin(files)) if files else self.tables[table]

    def survivors(self, table: str, written: set[str] | None = None) -> DataFrame:
        """The table after the run: its survivors if the run rewrote it, else the input."""
        if table in (self.written_tables() if written is None else written):
            rewritten, untouched = self._read_half("survivors", table), self.untouched(table)
            return rewritten if untouched is None else untouched.unionByName(rewritten)
        return self.tables[table]

    def archive(self, table: str) -> DataFrame:
        return self._read_half("archive", table)

    def verify(self, frozen: Plan, expected: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
        """Per table: planned keys still present, kept rows before and after, and ``passed``.

        What was rewritten is read once: planned keys are flagged in the
        same pass that counts the rows.  Files left in place are only counted: a planned
        row in one of them would make the kept rows too many.  Kept rows before come from
        ``expected`` (counted on the input) or, without it, from the input.
        """
        result = None
        written = self.written_tables()
        for tp in frozen.ordered(self.order):
            untouched = self.untouched(tp.table) if tp.table in written else None
            after = self.survivors(tp.table, written) if untouched is None else self._read_half("survivors", tp.table)
            flagged = flag_deleted(after, tp).agg(
                F.count_if(F.col("deleted")).alias("planned_remaining"),
                (F.count(F.lit(1)) + F.lit(0 if untouched is None else untouched.count())).alias("kept_after"),
            )
            if expected is not None and tp.table in expected:
                before, deleted = expected[tp.table]
                kept_before = F.lit(before - deleted)
            else:
                kept_before = F.lit(surviving_rows(self.tables[tp.table], tp).count())
            row = flagged.select(
                F.lit(tp.table).alias("table_name"), F.col("planned_remaining").cast("long"),
                kept_before.cast("long").alias("kept_before"), F.col("kept_after").cast("long"),
            )
            result = row if result is None else result.unionByName(row)
        if result is None:
            return self.spark.createDataFrame(
                [], "table_name string, planned_remaining long, kept_before long, kept_after long, passed boolean"
            )
        return result.withColumn(
            "passed", (F.col("planned_remaining") == 0) & (F.col("kept_before") == F.col("kept_after"))
        )

    def publish(self, verification: DataFrame) -> list:
        """Record the survivor locations once verification has passed; returns the verification rows."""
        rows = verification.collect()
        failed = [r.table_name for r in rows if not r.passed]
        if failed:
            raise VerificationFailed(f"survivors do not match the plan for: {', '.join(failed)}")
        written = self.written_tables()
        places = []
        for table in (r.table_name for r in rows if r.table_name in written):
            places += [(table, unquote(file), "rewritten") for file in self._read_half("survivors", table).inputFiles()]
            if (gone := self._rewritten_files(table)) is not None:
                replaced = {_comparable(file) for file in gone}
                places += [(table, unquote(file), "untouched") for file in self.tables[table].inputFiles() if _comparable(file) not in replaced]
        self.spark.createDataFrame(places, "table_name string, location string, kind string").write.mode("overwrite").parquet(self.path("published"))
        return rows

    def published(self, table: str) -> DataFrame:
        """The table after the run, read from the files that the run published."""
        files = [r.location for r in self.spark.read.parquet(self.path("published")).where(F.col("table_name") == table).collect()]
        return self.spark.read.schema(self.tables[table].schema).parquet(*files) if files else self.spark.createDataFrame([], self.tables[table].schema)

    # ---------------------------------------------------------- whole run
    def execute(self, plan: Plan, names: Sequence[str], execute: bool = True,
                slices: Mapping[str, Slices] | None = None) -> tuple[DataFrame, bool]:
        """Freeze, cap, apply, verify and publish.  Returns (counts per table, refused).

        With ``execute=False`` nothing is written and the counts come from the
        lazy plan, exactly as a real run would count them.
        """
        if not execute:
            counts = self.settle(plan_counts(self.tables, plan, names))
            return counts, self.refused(counts)
        frozen = self.freeze(plan)
        counts = self.settle(plan_counts(self.tables, frozen, names))
        if self.refused(counts):
            return counts, True
        planned = counts.collect()
        expected = {r.table_name: (r.rows_before, r.rows_deleted) for r in planned}
        self.apply(frozen, slices, expected)
        checked = {r.table_name: r for r in self.publish(self.verify(frozen, expected))}
        # Verification passed, so each rewritten table kept exactly kept_after rows.
        rows = []
        for r in planned:
            if r.table_name in checked:
                after = checked[r.table_name].kept_after
                rows.append((r.table_name, r.rows_before, r.rows_before - after, after))
            else:
                rows.append((r.table_name, r.rows_before, r.rows_deleted, r.rows_after))
        return self.spark.createDataFrame(rows, COUNTS_DDL), False

    def settle(self, counts: DataFrame) -> DataFrame:
        """Compute the per-table counts once (one small row per table) so later uses do not rescan."""
        return self.spark.createDataFrame(counts.collect(), COUNTS_DDL)

    def refused(self, counts: DataFrame) -> bool:
        if self.max_pct is None:
            return False
        return not cap_check(counts, self.max_pct).select("allowed").first()[0]
