"""Jobs around the purges: staging candidates, restoring, verifying, the saved
cutoff report, and ingesting raw tables.

All of them write under a run folder in the session's shared checkpoint
folder and return what they read back, so the returned rows are what a
later job will actually find on storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from sunset.billing.catalog import table_sizes
from sunset.billing.common import billing_tables, limit
from sunset.billing.contacts import contact_cutoff_frame
from sunset.billing.purges import account_keys, community_keys, reading_plan, reading_purge
from sunset.billing.readings import READING_COLUMNS
from sunset.billing.schema import (
    ACCOUNT,
    AS_OF,
    CONTACT_YEARS,
    DECLARED,
    READING_YEARS,
    TABLES,
    TENANT_CONTACT,
)
from sunset.functions.dates import is_zero_date, ts
from sunset.operators import cutoffs
from sunset.operators.eligibility import unmatched
from sunset.sources.tables import read_table, table_path
from sunset.sources.workdir import is_folder, new_run_dir

# ---------------------------------------------------------------- staging

def _latest_owned(df: DataFrame, owner_type: int | None, key: str, date: str) -> DataFrame:
    rows = df if owner_type is None else df.where(F.col("object_type_id") == owner_type)
    d = F.col(date)
    return (
        rows.where(d.isNotNull() & ~is_zero_date(d))
        .groupBy(F.col(key).alias("__owner"))
        .agg(F.max(d).alias("__latest"))
    )


def stage_candidates(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None) -> DataFrame:
    """Freeze the account, community and reading candidates with evidence dates and reasons.

    Each kind is written to its own staging table with the staging time;
    the union of what was written is returned.
    """
    t = billing_tables(spark, base)
    run_id, folder = new_run_dir(spark, "stage_candidates", run_id)
    staged_at = datetime.now().replace(microsecond=0)

    accounts = account_keys(t, as_of).select(F.col("contact_id").alias("id"))
    evidence = [
        _latest_owned(t["tenant"], None, "contact_id", "to_date"),
        _latest_owned(t["invoice"], ACCOUNT, "object_id", "invoice_date"),
        _latest_owned(t["journal_entry"], ACCOUNT, "object_id", "journal_entry_date"),
        _latest_owned(t["email"], ACCOUNT, "object_id", "email_date"),
        _latest_owned(t["note"], TENANT_CONTACT, "object_id", "last_updated_on"),
    ]
    latest = evidence[0]
    for e in evidence[1:]:
        latest = latest.unionByName(e)
    latest = latest.groupBy("__owner").agg(F.max("__latest").alias("evidence_date"))
    account_rows = accounts.join(latest, accounts["id"] == latest["__owner"], "left").select(
        F.lit("account").alias("kind"), "id", "evidence_date", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("long").alias("logical_unit_id"),
        F.lit(f"no activity since {limit(CONTACT_YEARS, as_of):%Y-%m-%d} and every tenancy ended before it")
        .alias("reason"),
    )
    community_rows = community_keys(t, as_of).select(
        F.lit("community").alias("kind"), F.col("contact_id").alias("id"),
        F.col("last_updated_on").alias("evidence_date"), F.col("contact_name").alias("name"),
        F.lit(None).cast("long").alias("logical_unit_id"),
        F.lit("retired community with no open, zero-dated or recent tenancy").alias("reason"),
    )
    reading_ids = reading_plan(t, as_of).tables["reading"].keys
    reading_rows = t["reading"].join(reading_ids, "reading_id", "left_semi").select(
        F.lit("reading").alias("kind"), F.col("reading_id").alias("id"), F.col("date_imported").alias("evidence_date"),
        F.lit(None).cast("string").alias("name"), "logical_unit_id",
        F.lit(f"imported before {limit(READING_YEARS, as_of):%Y-%m-%d} and never billed").alias("reason"),
    )
    for kind, rows in (("account", account_rows), ("community", community_rows), ("reading", reading_rows)):
        rows.withColumn("staged_at", F.lit(staged_at).cast("timestamp_ntz")).write.mode("overwrite").parquet(
            f"{folder}/{kind}"
        )
    staged = None
    for kind in ("account", "community", "reading"):
        part = spark.read.parquet(f"{folder}/{kind}").drop("staged_at")
        staged = part if staged is None else staged.unionByName(part)
    return staged


# ---------------------------------------------------------------- restore and verify

def restore(spark: SparkSession, survivors: DataFrame, archive: DataFrame, key: str, target: str) -> DataFrame:
    """Put archived rows back beside the survivors, skipping keys already present; written to ``target``."""
    present = survivors.select(F.col(key).alias("__k"))
    back = archive.join(present, archive[key] == present["__k"], "left_anti")
    survivors.unionByName(back).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def restore_purged_rows(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run the reading purge, then undo it from its archive into a new location."""
    run, _ = reading_purge(spark, billing_tables(spark, base), as_of)
    restored = restore(spark, run.survivors("reading"), run.archive("reading"), "reading_id",
                       run.path("restored", "reading"))
    return restored.select(*READING_COLUMNS)


def verify_purge(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run the reading purge and check it: nothing planned remains, kept rows match, no usage lost its reading."""
    t = billing_tables(spark, base)
    run, _ = reading_purge(spark, t, as_of)
    frozen = run.freeze(reading_plan(t, as_of))
    check = run.verify(frozen)

    # One join after another, not a union of joins: Spark may give a whole branch of a union to one task.
    links = [("reading_id", "reading_id"), ("guid", "guid")]
    without = unmatched(t["sm_usage"].select("reading_id", "guid"), run.survivors("reading"), links)
    never = unmatched(without, t["reading"], links)
    rows = F.count(F.lit(1)).cast("long")
    orphans = without.agg(rows.alias("__without")).crossJoin(never.agg(rows.alias("__never"))).select(
        (F.col("__without") - F.col("__never")).alias("new_orphans"))
    return check.crossJoin(orphans).select(
        "planned_remaining", "kept_before", "kept_after", "new_orphans",
        (F.col("passed") & (F.col("new_orphans") == 0)).alias("passed"),
    )


# ---------------------------------------------------------------- cutoff report

REPORT_SCHEMA = (
    "generated_at timestamp_ntz, safety_status string, total_deletions long, "
    "cutoffs map<string, struct<cutoff_id: long, cutoff_date: timestamp_ntz, estimated_deletions: long, "
    "is_safe: boolean>>, "
    "table_stats map<string, struct<rows: long, data_mb: double, index_mb: double, total_mb: double>>"
)


class MissingCutoff(RuntimeError):
    """A cutoff report lacks an entry or holds an incomplete one."""


def write_report(report: DataFrame, path: str) -> None:
    """Save a one-row report as a single JSON document."""
    report.coalesce(1).write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str, entries: tuple[str, ...] = ("reading", "contact")) -> DataFrame:
    """Load a saved report; a missing or incomplete entry is an error, never a zero cutoff."""
    report = spark.read.schema(REPORT_SCHEMA).json(path)
    rows = report.select(F.explode("cutoffs").alias("entry", "c")).select(
        "entry", "c.cutoff_id", "c.cutoff_date", "c.estimated_deletions", "c.is_safe"
    ).collect()
    found = {r.entry: r for r in rows}
    for name in entries:
        r = found.get(name)
        if r is None or r.cutoff_id is None or r.is_safe is None or r.estimated_deletions is None:
            raise MissingCutoff(f"cutoff report at {path} has no complete '{name}' entry")
    return report


def cutoff_report_job(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None) -> DataFrame:
    """Reading and contact cutoffs with estimates and verdicts, saved as one JSON report and read back."""
    t = billing_tables(spark, base)
    _, folder = new_run_dir(spark, "cutoff_report", run_id)
    r_lim, c_lim = limit(READING_YEARS, as_of), limit(CONTACT_YEARS, as_of)
    reading = cutoffs.first_retained(t["reading"], "reading_id", "date_imported", r_lim).select(
        F.lit("reading").alias("entry"), "cutoff_id", ts(r_lim).alias("cutoff_date"),
        F.col("below").alias("estimated_deletions"), F.lit(True).alias("is_safe"),
    )
    contact = contact_cutoff_frame(t, as_of).select(
        F.lit("contact").alias("entry"), "cutoff_id", ts(c_lim).alias("cutoff_date"),
        F.col("estimate").alias("estimated_deletions"), "is_safe",
    )
    entries = reading.unionByName(contact)
    stats = table_sizes(spark, base).where(F.col("table_name").isin("reading", "contact"))
    doc = entries.agg(
        F.map_from_entries(F.collect_list(F.struct(
            "entry", F.struct("cutoff_id", "cutoff_date", "estimated_deletions", "is_safe")))).alias("cutoffs"),
        F.sum("estimated_deletions").alias("total_deletions"),
        F.bool_and("is_safe").alias("__safe"),
    ).crossJoin(stats.agg(F.map_from_entries(F.collect_list(F.struct(
        "table_name", F.struct(F.col("table_rows").alias("rows"), "data_mb", "index_mb", "total_mb")))).alias("table_stats")))
    doc = doc.select(
        F.lit(datetime.now().replace(microsecond=0)).cast("timestamp_ntz").alias("generated_at"),
        F.when(F.col("__safe"), F.lit("SAFE")).otherwise(F.lit("REQUIRES_REVIEW")).alias("safety_status"),
        F.col("total_deletions").cast("long"), "cutoffs", "table_stats",
    )
    path = f"{folder}/report"
    write_report(doc, path)
    report = read_report(spark, path)
    return report.select("safety_status", "total_deletions", F.explode("cutoffs").alias("entry", "c")).select(
        "entry", F.col("c.cutoff_id").alias("cutoff_id"), F.col("c.cutoff_date").alias("cutoff_date"),
        F.col("c.estimated_deletions").alias("estimated_deletions"), F.col("c.is_safe").alias("is_safe"),
        "total_deletions", "safety_status",
    )


# ---------------------------------------------------------------- ingest

class SchemaMismatch(RuntimeError):
    """A table lacks a declared column or stores one in a type that cannot be read as declared."""


def _readable_as(actual, declared) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, LongType) and isinstance(actual, IntegerType):
        return True
    if isinstance(declared, DecimalType) and isinstance(actual, DecimalType):
        return actual.scale <= declared.scale and actual.precision - actual.scale <= declared.precision - declared.scale
    return False


def check_schema(name: str, actual, declared) -> None:
    fields = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in fields:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if not _readable_as(fields[f.name], f.dataType):
            raise SchemaMismatch(f"{name}: column {f.name} is {fields[f.name].simpleString()}, "
                                 f"declared {f.dataType.simpleString()}")


def check_files(spark: SparkSession, base: str, name: str) -> None:
    """Check the schema of each file of a table: one may lack a column that the others have."""
    path, declared = table_path(base, name), DECLARED[name]
    reader = {"basePath": path} if is_folder(spark, path) else {}

    def check(file: str) -> None:
        found = spark.read.options(**reader).parquet(unquote(file)).schema
        check_schema(f"{name}, file {file.rsplit('/', 1)[-1]}", found, declared)

    with ThreadPoolExecutor(max_workers=16) as pool:
        for _ in pool.map(check, spark.read.parquet(path).inputFiles()):
            pass


def ingest_retention_tables(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Read the twelve tables as declared, quarantine rows without a key, write clean copies.

    The schema of every file is checked before anything is written.  Zero dates and all
    other values pass through unchanged.
    """
    _, folder = new_run_dir(spark, "ingest", run_id)
    for name in TABLES:
        check_files(spark, base, name)
    raw = {name: read_table(spark, base, name, DECLARED[name]) for name in TABLES}
    result = None
    for name in TABLES:
        declared = DECLARED[name]
        df = raw[name]
        key = F.col(declared.fields[0].name)
        df.where(key.isNull()).write.mode("overwrite").parquet(f"{folder}/quarantine/{name}")
        df.where(key.isNotNull()).write.mode("overwrite").parquet(f"{folder}/clean/{name}")
        read = raw[name].agg(F.count(F.lit(1)).alias("r"))
        quarantined = spark.read.parquet(f"{folder}/quarantine/{name}").agg(F.count(F.lit(1)).alias("q"))
        written = spark.read.parquet(f"{folder}/clean/{name}").agg(F.count(F.lit(1)).alias("w"))
        row = read.crossJoin(quarantined).crossJoin(written).select(
            F.lit(name).alias("table_name"), F.col("r").cast("long").alias("rows_read"),
            F.col("q").cast("long").alias("rows_quarantined"), F.col("w").cast("long").alias("rows_written"),
        )
        result = row if result is None else result.unionByName(row)
    return result
