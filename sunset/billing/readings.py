"""Meter readings: which have expired, the ID cutoffs that bound them, and how
they connect to billing usage.

Reading policy: a reading expires two years after it was imported, unless a
billing usage row still refers to it.  ``reading`` is the largest table and
one metering unit can hold a large share of it, so every per-unit result is
computed with partial aggregation and every usage check is an anti join
against distinct usage keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import billing_tables, limit, scalar
from sunset.billing.schema import AS_OF, READING_YEARS
from sunset.functions.dates import ts
from sunset.functions.numbers import pct
from sunset.functions.rows import labelled_rows
from sunset.operators import cutoffs
from sunset.operators.eligibility import older_than, unmatched

READING_COLUMNS = ["reading_id", "guid", "logical_unit_id", "reading_date", "date_imported", "read_value"]


def unbilled(reading: DataFrame, usage: DataFrame, as_of: datetime = AS_OF, by_reading_id: bool = False) -> DataFrame:
    """Old readings that no usage row matches by guid (and, optionally, by reading_id).

    The guid-only form is the candidate report; purges also honour a
    matching ``reading_id`` so that no billed reading is ever deleted.
    """
    old = older_than(reading, "date_imported", limit(READING_YEARS, as_of))
    on = [("guid", "guid")] + ([("reading_id", "reading_id")] if by_reading_id else [])
    return unmatched(old, usage, on)


def purge_keys(reading: DataFrame, usage: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Readings the reading purge deletes: old, and billed neither by guid nor by reading_id."""
    return unbilled(reading, usage, as_of, by_reading_id=True)


def unbilled_readings(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Readings imported over two years ago that no usage row references by guid."""
    t = billing_tables(spark, base)
    return unbilled(t["reading"], t["sm_usage"], as_of).select(
        "reading_id", "guid", "date_imported", "logical_unit_id"
    )


def reading_deletable_share(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Count of old readings with no usage row by guid, and their share of all readings."""
    t = billing_tables(spark, base)
    deletable = unbilled(t["reading"], t["sm_usage"], as_of).agg(F.count(F.lit(1)).alias("deletable"))
    total = t["reading"].agg(F.count(F.lit(1)).alias("total"))
    return deletable.crossJoin(total).select(
        F.col("deletable").cast("long"), F.col("total").cast("long"), pct("deletable", "total").alias("pct")
    )


def reading_cutoff_last_expired(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """The highest old reading ID as an inclusive cutoff, with the number of old readings."""
    t = billing_tables(spark, base)
    return cutoffs.last_expired(t["reading"], "reading_id", "date_imported", limit(READING_YEARS, as_of))


def reading_cutoff_first_retained(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """The lowest recent reading ID as an exclusive cutoff, with the count and share below it."""
    t = billing_tables(spark, base)
    r = cutoffs.first_retained(t["reading"], "reading_id", "date_imported", limit(READING_YEARS, as_of))
    return r.select(
        "cutoff_id", "inclusive", "cutoff_date", "below", pct("below", "total").alias("pct_below"),
        "deletes_nothing",
    )


def reading_cutoff_safety(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Recent readings at or below the last-expired cutoff: unbilled ones make it unsafe."""
    t = billing_tables(spark, base)
    lim = limit(READING_YEARS, as_of)
    cut = cutoffs.last_expired(t["reading"], "reading_id", "date_imported", lim).select("cutoff_id")
    covered = (
        t["reading"].where(F.col("date_imported") >= ts(lim))
        .join(F.broadcast(cut), how="cross")
        .where(F.col("reading_id") <= F.col("cutoff_id"))
        .select("reading_id", "guid")
    )
    any_count = covered.agg(F.count(F.lit(1)).cast("long").alias("recent_below_any"))
    unbilled_count = unmatched(covered, t["sm_usage"], "guid").agg(
        F.count(F.lit(1)).cast("long").alias("recent_below")
    )
    return cut.crossJoin(unbilled_count).crossJoin(any_count).select(
        "cutoff_id", "recent_below", "recent_below_any", cutoffs.verdict("recent_below").alias("safety_status")
    )


def reading_billing_status(spark: SparkSession, base: str, as_of: datetime = AS_OF, n: int = 100) -> DataFrame:
    """The first ``n`` old readings by ID with their billing status, for review before a purge.

    Every reading yields at least one output row, so only the first ``n``
    old readings can appear: they are chosen first (a distributed top-k),
    and only their usage rows are joined, with a broadcast bounded by ``n``.
    """
    t = billing_tables(spark, base)
    old = (
        t["reading"].where(F.col("reading_date") < ts(limit(READING_YEARS, as_of)))
        .select("reading_id", "reading_date")
        .orderBy("reading_id")
        .limit(n)
    )
    usage = t["sm_usage"].select(F.col("reading_id").alias("__rid"), "sm_usage_id").where(F.col("__rid").isNotNull())
    usage = usage.join(F.broadcast(old.select(F.col("reading_id").alias("__rid"))), "__rid", "left_semi")
    joined = old.join(usage, old["reading_id"] == usage["__rid"], "left")
    return joined.select(
        "reading_id",
        "reading_date",
        F.when(F.col("sm_usage_id").isNotNull(), F.lit("USED_FOR_BILLING"))
        .otherwise(F.lit("SAFE_TO_DELETE"))
        .alias("billing_status"),
        "sm_usage_id",
    ).orderBy(F.col("reading_id").asc(), F.col("sm_usage_id").asc_nulls_first()).limit(n)


def _usage_per_reading(usage: DataFrame) -> DataFrame:
    return (
        usage.where(F.col("reading_id").isNotNull())
        .groupBy(F.col("reading_id").alias("__rid"))
        .agg(F.count_distinct("sm_usage_id").alias("__n_usage"))
    )


def usage_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Billed readings and their usage rows, and unbilled readings, joined by reading_id."""
    t = billing_tables(spark, base)
    per = _usage_per_reading(t["sm_usage"])
    joined = t["reading"].select("reading_id").join(per, F.col("reading_id") == F.col("__rid"), "left")
    hit = F.col("__rid").isNotNull()
    agg = joined.agg(
        F.count_distinct(F.when(hit, F.col("reading_id"))).alias("m_readings"),
        F.sum(F.when(hit, F.col("__n_usage"))).alias("m_usage"),
        F.min(F.when(hit, F.col("reading_id"))).alias("m_min"),
        F.max(F.when(hit, F.col("reading_id"))).alias("m_max"),
        F.count_if(~hit).alias("u_readings"),
        F.min(F.when(~hit, F.col("reading_id"))).alias("u_min"),
        F.max(F.when(~hit, F.col("reading_id"))).alias("u_max"),
    )
    return labelled_rows(
        agg,
        [("relationship_type", "string"), ("readings", "long"), ("usage_records", "long"),
         ("min_reading_id", "long"), ("max_reading_id", "long")],
        [
            ["reading_to_sm_usage", F.col("m_readings"), F.coalesce(F.col("m_usage"), F.lit(0)),
             F.col("m_min"), F.col("m_max")],
            ["reading_without_usage", F.col("u_readings"), None, F.col("u_min"), F.col("u_max")],
        ],
    )


def usage_coverage_approx(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct billed readings and usage rows (HyperLogLog++, relative error ``rsd``).

    Sketches merge across tasks in constant memory, so this costs one pass
    over the matched usage rows whatever the number of distinct keys.
    """
    t = billing_tables(spark, base)
    ids = t["reading"].select(F.col("reading_id").alias("__rid"))
    usage = t["sm_usage"].where(F.col("reading_id").isNotNull()).select("reading_id", "sm_usage_id")
    hit = usage.join(ids, usage["reading_id"] == ids["__rid"], "left_semi")
    return hit.agg(
        F.approx_count_distinct("reading_id", rsd).cast("double").alias("readings_est"),
        F.approx_count_distinct("sm_usage_id", rsd).cast("double").alias("usage_est"),
        F.min("reading_id").alias("min_reading_id"),
        F.max("reading_id").alias("max_reading_id"),
    )


def unbilled_by_unit(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per metering unit: readings, old readings and old unbilled readings (the purge's footprint)."""
    t = billing_tables(spark, base)
    lim = limit(READING_YEARS, as_of)
    reading = t["reading"]
    per_unit = reading.groupBy("logical_unit_id").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("date_imported") < ts(lim)).cast("long").alias("old_readings"),
        F.min("date_imported").alias("oldest_import"),
    )
    gone = (
        purge_keys(reading, t["sm_usage"], as_of)
        .groupBy(F.col("logical_unit_id").alias("__unit"))
        .agg(F.count(F.lit(1)).alias("__gone"))
    )
    return per_unit.join(gone, per_unit["logical_unit_id"] == gone["__unit"], "left").select(
        "logical_unit_id",
        "readings",
        "old_readings",
        F.coalesce(F.col("__gone"), F.lit(0)).cast("long").alias("old_unbilled"),
        "oldest_import",
    )


def scan_id_range(spark: SparkSession, base: str, lo: int = 100_000, hi: int = 400_000,
                  as_of: datetime = AS_OF, page: int | None = None) -> DataFrame:
    """Readings with ``lo <= reading_id <= min(hi, cutoff)``, as one purge batch reads them.

    The literal bounds reach the Parquet scan, so row groups outside the
    range are skipped; the cutoff arrives as a one-row broadcast.  ``page``
    returns only the first rows in ID order, as a paged batch would.
    """
    t = billing_tables(spark, base)
    cut = cutoffs.last_expired(t["reading"], "reading_id", "date_imported", limit(READING_YEARS, as_of))
    rows = (
        t["reading"].where(F.col("reading_id").between(lo, hi))
        .join(F.broadcast(cut.select("cutoff_id")), how="cross")
        .where(F.col("reading_id") <= F.col("cutoff_id"))
        .select(*READING_COLUMNS)
    )
    return rows if page is None else rows.orderBy("reading_id").limit(page)


def id_range_batches(spark: SparkSession, keys: DataFrame, id_col: str, start: int, cutoff: int,
                     size: int) -> DataFrame:
    """Fixed-width ID ranges from ``start`` to ``cutoff`` with the keys in each, empty ranges included.

    The number of ranges follows from two scalars, so the range list is
    generated in parallel by ``spark.range``; the keys are counted per range
    with partial aggregation and joined on the range number.
    """
    if cutoff <= 0 or start > cutoff:
        return spark.createDataFrame([], "batch_start long, batch_end long, rows long")
    n = (cutoff - start) // size + 1
    ranges = spark.range(0, n).select(
        F.col("id").alias("k"),
        (F.lit(start) + F.col("id") * size).alias("batch_start"),
        F.least(F.lit(start) + (F.col("id") + 1) * size - 1, F.lit(cutoff)).alias("batch_end"),
    )
    counts = (
        keys.where(F.col(id_col).between(start, cutoff))
        .groupBy(F.floor((F.col(id_col) - start) / size).alias("k"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return ranges.join(counts, "k", "left").select(
        "batch_start", "batch_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def reading_id_range_batches(spark: SparkSession, base: str, start: int = 1, size: int = 10_000,
                             as_of: datetime = AS_OF) -> DataFrame:
    """The reading purge's ID span split into ranges of ``size`` with deletable readings per range."""
    t = billing_tables(spark, base)
    cut = cutoffs.last_expired(t["reading"], "reading_id", "date_imported", limit(READING_YEARS, as_of))
    cutoff = int(scalar(cut, "cutoff_id"))
    keys = purge_keys(t["reading"], t["sm_usage"], as_of).select("reading_id")
    return id_range_batches(spark, keys, "reading_id", start, cutoff, size)


def reading_expiry_stream(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None) -> DataFrame:
    """Expired, unbilled readings kept current by a restartable stream over the reading files.

    The stream consumes the reading files under ``base`` and appends what
    has expired to a table in the run folder; the accumulated table is
    returned once everything present has been consumed.
    """
    from sunset.billing.schema import DECLARED
    from sunset.sources.workdir import new_run_dir
    from sunset.streaming.reading_expiry import read_expired, start_expiry_stream

    t = billing_tables(spark, base)
    _, folder = new_run_dir(spark, "reading_expiry_stream", run_id)
    # The table is either one file beside the other tables or a folder of part files.
    path = f"{base.rstrip('/')}/reading.parquet"
    files = t["reading"].inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/reading.parquet")
    source, glob = (base, "reading.parquet") if single else (path, "*.parquet")
    query = start_expiry_stream(
        spark, source, DECLARED["reading"], t["sm_usage"], limit(READING_YEARS, as_of),
        f"{folder}/expired", f"{folder}/checkpoint", file_glob=glob,
    )
    query.awaitTermination()
    return read_expired(spark, f"{folder}/expired")
