"""Invoice lines and subscription lines: age profiles, limits and bill dating.

Line policy: a line expires five years after its date.  A line's *own* date
is the first of ``created_date``, ``updated_date`` and ``invoice_date``.  Its
*inherited* date is the due date of its invoice's bill(s), reached through
``invoice_detail -> invoice -> sm_bill`` (and, for subscription lines, first
through ``invoice_detail``).

Inherited reports count every (line, bill) match, so an invoice with two
bills counts its lines twice.  Instead of materialising those pairs, lines
are first folded to one row per invoice (count and key range) and bills to
one row per (invoice, category); the join then multiplies counts.  An
invoice with many lines and many bills is one row on each side.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.common import billing_tables, limit
from sunset.billing.schema import AS_OF, LINE_YEARS, VALID_FROM, VALID_UNTIL
from sunset.functions.dates import first_date, is_zero_date, ts, years_before
from sunset.functions.numbers import pct, thousands
from sunset.functions.rows import labelled_rows
from sunset.operators import profiling
from sunset.sources.tables import TableSet

LINE_TABLES = ("invoice_detail", "subscription_invoice_detail")
OWN_DATE_COLUMNS = ("created_date", "updated_date", "invoice_date")


def own_date() -> Column:
    return first_date(*OWN_DATE_COLUMNS)


# ---------------------------------------------------------------- own date

def expired_invoice_lines(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Invoice lines whose own date is over five years old."""
    t = billing_tables(spark, base)
    d = own_date()
    return t["invoice_detail"].where(d < ts(limit(LINE_YEARS, as_of))).select(
        "invoice_detail_id", "invoice_id", d.alias("own_date"), "amount"
    )


def age_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Invoice lines per year of their own date, with share and summed amount."""
    t = billing_tables(spark, base)
    return profiling.by_period(t["invoice_detail"], own_date(), F.year(own_date()), "year", "amount", share=True)


def age_by_month(spark: SparkSession, base: str, as_of: datetime = AS_OF, years: int = 3) -> DataFrame:
    """Invoice lines per month over the last ``years`` years, with summed amounts."""
    t = billing_tables(spark, base)
    d = own_date()
    recent = t["invoice_detail"].where(d >= ts(years_before(as_of, years)))
    return profiling.by_period(recent, d, F.date_format(d, "yyyy-MM"), "month", "amount")


def retention_split(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Deletable versus retained invoice lines by own date at five and three years."""
    t = billing_tables(spark, base)
    d = own_date()
    aggs = [F.count(F.lit(1)).alias("total")]
    for n in (5, 3):
        lim = ts(years_before(as_of, n))
        aggs += [
            F.count_if(d < lim).alias(f"old{n}"),
            profiling.money_sum(F.when(d < lim, F.col("amount"))).alias(f"old{n}_amt"),
            F.count_if(d >= lim).alias(f"keep{n}"),
            profiling.money_sum(F.when(d >= lim, F.col("amount"))).alias(f"keep{n}_amt"),
        ]
    agg = t["invoice_detail"].agg(*aggs)
    rows = []
    for n in (5, 3):
        rows.append([f"Records older than {n} years", F.col(f"old{n}"), pct(f"old{n}", "total"), F.col(f"old{n}_amt")])
        rows.append([f"Records to retain ({n} year policy)", F.col(f"keep{n}"), pct(f"keep{n}", "total"),
                     F.col(f"keep{n}_amt")])
    return labelled_rows(
        agg,
        [("category", "string"), ("records", "long"), ("percentage_of_total", "double"),
         ("total_amount", "decimal(28,2)")],
        rows,
    )


def storage_savings(spark: SparkSession, base: str, table_mb: float = 19_456.0,
                    as_of: datetime = AS_OF) -> DataFrame:
    """Invoice lines deletable by own date at 3, 5 and 7 years, with the megabytes they occupy."""
    t = billing_tables(spark, base)
    horizons = (3, 5, 7)
    agg = profiling.deletable_at(t["invoice_detail"], own_date(), horizons, as_of)
    rows = []
    for n in horizons:
        mb = F.when(F.col("total") != 0, F.round(F.lit(table_mb) * F.col(f"d{n}") / F.col("total"), 2))
        rows.append([n, F.col(f"d{n}"), pct(f"d{n}", "total"), mb])
    return labelled_rows(agg, [("years", "int"), ("deletable", "long"), ("pct", "double"), ("est_mb", "double")], rows)


def date_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Invoice lines with and without any date of their own."""
    t = billing_tables(spark, base)
    dated = own_date().isNotNull()
    agg = t["invoice_detail"].agg(F.count_if(dated).alias("y"), F.count_if(~dated).alias("n"))
    return labelled_rows(agg, [("category", "string"), ("record_count", "long")],
                         [["Records with valid dates", F.col("y")], ["Records with missing dates", F.col("n")]])


def old_but_updated(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Invoice lines created over five years ago but updated within the last year."""
    t = billing_tables(spark, base)
    created = F.coalesce("created_date", "invoice_date")
    cond = (created < ts(years_before(as_of, 5))) & (F.col("updated_date") >= ts(years_before(as_of, 1)))
    return t["invoice_detail"].agg(F.count_if(cond).cast("long").alias("record_count"))


def high_value_by_year(spark: SparkSession, base: str, above: float = 10_000, as_of: datetime = AS_OF) -> DataFrame:
    """For lines older than three years, per year: rows, rows above ``above``, max and mean amount."""
    t = billing_tables(spark, base)
    d = own_date()
    old = t["invoice_detail"].where(d < ts(years_before(as_of, 3)))
    return old.groupBy(F.year(d).alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.col("amount") > F.lit(above)).cast("long").alias("high_value"),
        F.max("amount").alias("max_amount"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    ).orderBy(F.col("year").desc())


def retention_tiers(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every invoice line labelled keep, archive, delete or undated by the age of its own date."""
    t = billing_tables(spark, base)
    return t["invoice_detail"].select("invoice_detail_id", profiling.tiers(own_date(), as_of, 3, 7).alias("tier"))


def table_freshness(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per line table: rows, oldest and newest own date, and days since the newest."""
    t = billing_tables(spark, base)
    parts = [("invoice_detail", own_date())] + [
        (name, first_date("created_on", "updated_on"))
        for name in ("subscription_invoice_detail", "subscription_invoice_detail_1")
    ]
    result = None
    for name, d in parts:
        f = profiling.freshness(t[name], d, as_of).select(F.lit(name).alias("table_name"), "*")
        result = f if result is None else result.unionByName(f)
    return result


def invoice_summary(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Formatted metric rows: lines in total, deletable at five and three years, backup rows."""
    t = billing_tables(spark, base)
    agg = profiling.deletable_at(t["invoice_detail"], own_date(), (5, 3), as_of)
    backup = t["subscription_invoice_detail_1"].agg(F.count(F.lit(1)).alias("backup"))
    return labelled_rows(
        agg.crossJoin(backup),
        [("metric", "string"), ("value", "string")],
        [
            ["Total invoice_detail records", thousands("total")],
            ["Deletable (5 years)", thousands("d5")],
            ["Deletable (3 years)", thousands("d3")],
            ["Backup table records", thousands("backup")],
        ],
    )


# ---------------------------------------------------------------- bill dating

def lines_per_invoice(t: TableSet, table: str) -> DataFrame:
    """``(invoice_id, n, lo, hi)``: lines of ``table`` that reach an existing invoice,
    folded to one row per invoice with their count and key range."""
    invoices = t["invoice"].select(F.col("invoice_id").alias("__inv"))
    if table == "invoice_detail":
        per = t["invoice_detail"].groupBy("invoice_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("invoice_detail_id").alias("lo"), F.max("invoice_detail_id").alias("hi")
        )
    else:
        per_line = t["subscription_invoice_detail"].groupBy(F.col("invoice_detail_id").alias("__idl")).agg(
            F.count(F.lit(1)).alias("n"),
            F.min("subscription_invoice_detail_id").alias("lo"),
            F.max("subscription_invoice_detail_id").alias("hi"),
        )
        lines = t["invoice_detail"].select(F.col("invoice_detail_id").alias("__idl"), "invoice_id")
        per = per_line.join(lines, "__idl").groupBy("invoice_id").agg(
            F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
    return per.join(invoices, per["invoice_id"] == invoices["__inv"], "left_semi")


def bills_by(t: TableSet, category: Column, name: str = "category", where: Column | None = None) -> DataFrame:
    """Bills folded to ``(invoice_id, <name>, bills, first_due, last_due)``."""
    bills = t["sm_bill"] if where is None else t["sm_bill"].where(where)
    return bills.groupBy(F.col("invoice_id").alias("__binv"), category.alias(name)).agg(
        F.count(F.lit(1)).alias("bills"),
        F.min("payment_due_date").alias("first_due"),
        F.max("payment_due_date").alias("last_due"),
    )


def dated_pairs(t: TableSet, table: str, category: Column, name: str = "category",
                where: Column | None = None) -> DataFrame:
    """Weighted (line, bill) matches per invoice and category: ``pairs`` = lines x bills."""
    lines = lines_per_invoice(t, table)
    bills = bills_by(t, category, name, where)
    return lines.join(bills, lines["invoice_id"] == bills["__binv"]).select(
        "invoice_id", name, (F.col("n") * F.col("bills")).alias("pairs"), "lo", "hi", "first_due", "last_due"
    )


def _due() -> Column:
    return F.col("payment_due_date")


def _after_floor() -> Column:
    return _due() > ts(VALID_FROM)


def _per_table(fn: Callable[[str], DataFrame]) -> DataFrame:
    result = None
    for table in LINE_TABLES:
        part = fn(table).select(F.lit(table).alias("table_name"), "*")
        result = part if result is None else result.unionByName(part)
    return result


def inherited_age_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Line matches per year of their bill's due date, with share and date range."""
    t = billing_tables(spark, base)

    def one(table: str) -> DataFrame:
        in_range = _after_floor() & (_due() < ts(VALID_UNTIL))
        year = F.when(in_range, F.year(_due()))
        pairs = dated_pairs(t, table, year, "payment_year", where=_after_floor())
        denominator = pairs.agg(F.sum("pairs").alias("__den"))
        per_year = pairs.where(F.col("payment_year").isNotNull()).groupBy("payment_year").agg(
            F.sum("pairs").cast("long").alias("record_count"),
            F.min("first_due").alias("earliest_due"),
            F.max("last_due").alias("latest_due"),
        )
        return per_year.crossJoin(F.broadcast(denominator)).select(
            F.col("payment_year").cast("int"), "record_count", pct("record_count", "__den").alias("percentage"),
            "earliest_due", "latest_due",
        )

    return _per_table(one)


def inherited_retention_split(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Line matches deletable versus retained at five years by due date, with share and key range."""
    t = billing_tables(spark, base)
    lim = ts(limit(LINE_YEARS, as_of))

    def one(table: str) -> DataFrame:
        cat = F.when(_due() < lim, F.lit("deletable")).otherwise(F.lit("retained"))
        pairs = dated_pairs(t, table, cat, where=_after_floor())
        agg = pairs.agg(
            F.sum("pairs").alias("all"),
            *[
                f(F.when(F.col("category") == c, F.col(src))).alias(f"{c}_{alias}")
                for c in ("deletable", "retained")
                for f, src, alias in ((F.sum, "pairs", "n"), (F.min, "lo", "lo"), (F.max, "hi", "hi"))
            ],
        )
        return labelled_rows(
            agg,
            [("category", "string"), ("record_count", "long"), ("percentage", "double"),
             ("min_id", "long"), ("max_id", "long")],
            [[c, F.coalesce(F.col(f"{c}_n"), F.lit(0)), pct(F.coalesce(F.col(f"{c}_n"), F.lit(0)), "all"),
              F.col(f"{c}_lo"), F.col(f"{c}_hi")] for c in ("deletable", "retained")],
        )

    return _per_table(one)


def inherited_line_cutoff(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Cutoff ID, count and due-date range of lines dated by bills due over five years ago."""
    t = billing_tables(spark, base)
    lim = ts(limit(LINE_YEARS, as_of))

    def one(table: str) -> DataFrame:
        pairs = dated_pairs(t, table, F.lit(1), where=_after_floor() & (_due() < lim))
        return pairs.agg(
            F.coalesce(F.max("hi"), F.lit(0)).cast("long").alias("cutoff_id"),
            F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("deletable"),
            F.min("first_due").alias("oldest_due"),
            F.max("last_due").alias("newest_due"),
        )

    return _per_table(one)


def retention_what_if(spark: SparkSession, base: str, size_gb: float = 19.0, as_of: datetime = AS_OF) -> DataFrame:
    """Invoice lines deletable by due date at 3 and 7 years, as a share of the table and pro-rata GB."""
    t = billing_tables(spark, base)
    horizons = (3, 7)
    # Bills are folded per (invoice, due date); each horizon's count is one
    # conditional sum over the same folded matches.
    bills = bills_by(t, _due(), "__due", where=_after_floor())
    lines = lines_per_invoice(t, "invoice_detail")
    joined = lines.join(bills, lines["invoice_id"] == bills["__binv"])
    agg = joined.agg(*[
        F.coalesce(F.sum(F.when(F.col("__due") < ts(years_before(as_of, n)), F.col("n") * F.col("bills"))), F.lit(0))
        .alias(f"d{n}")
        for n in horizons
    ])
    total = t["invoice_detail"].agg(F.count(F.lit(1)).alias("total"))
    rows = []
    for n in horizons:
        gb = F.when(F.col("total") != 0, F.round(F.lit(size_gb) * F.col(f"d{n}") / F.col("total"), 2))
        rows.append([n, F.col(f"d{n}"), pct(f"d{n}", "total"), gb])
    return labelled_rows(agg.crossJoin(total),
                         [("years", "int"), ("deletable", "long"), ("share", "double"), ("est_gb", "double")], rows)


def invalid_due_dates(spark: SparkSession, base: str) -> DataFrame:
    """Invoice-line matches whose bill due date is zero, after 2030, or before 1990."""
    t = billing_tables(spark, base)
    cls = (
        F.when(is_zero_date(_due()), F.lit("zero"))
        .when(_due() > ts(VALID_UNTIL), F.lit("future"))
        .when(_due() < ts(datetime(1990, 1, 1)), F.lit("too_old"))
    )
    pairs = dated_pairs(t, "invoice_detail", cls, "date_issue")
    agg = pairs.agg(*[F.coalesce(F.sum(F.when(F.col("date_issue") == c, F.col("pairs"))), F.lit(0)).alias(c)
                      for c in ("zero", "future", "too_old")])
    return labelled_rows(agg, [("date_issue", "string"), ("record_count", "long")],
                         [[c, F.col(c)] for c in ("zero", "future", "too_old")])


def join_chain_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows left after each hop from subscription line to invoice line, invoice, bill and valid due date."""
    t = billing_tables(spark, base)
    sub = t["subscription_invoice_detail"]
    step1 = sub.agg(F.count(F.lit(1)).alias("s1"))
    per_line = sub.groupBy(F.col("invoice_detail_id").alias("__idl")).agg(F.count(F.lit(1)).alias("n"))
    lines = t["invoice_detail"].select(F.col("invoice_detail_id").alias("__idl"), "invoice_id")
    reached = per_line.join(lines, "__idl").groupBy("invoice_id").agg(F.sum("n").alias("n"))
    step2 = reached.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("s2"))
    invoices = t["invoice"].select(F.col("invoice_id").alias("__inv"))
    on_invoice = reached.join(invoices, reached["invoice_id"] == invoices["__inv"], "left_semi")
    step3 = on_invoice.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("s3"))
    valid = _after_floor() & (_due() < ts(VALID_UNTIL))
    bills = t["sm_bill"].groupBy(F.col("invoice_id").alias("__binv")).agg(
        F.count(F.lit(1)).alias("b"), F.count_if(valid).alias("bv")
    )
    billed = on_invoice.join(bills, on_invoice["invoice_id"] == bills["__binv"])
    step45 = billed.agg(
        F.coalesce(F.sum(F.col("n") * F.col("b")), F.lit(0)).alias("s4"),
        F.coalesce(F.sum(F.col("n") * F.col("bv")), F.lit(0)).alias("s5"),
    )
    agg = step1.crossJoin(step2).crossJoin(step3).crossJoin(step45)
    return labelled_rows(agg, [("step", "int"), ("record_count", "long")], [[i, F.col(f"s{i}")] for i in range(1, 6)])


def undatable_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that reach an invoice with no bill, so no due date can date them."""
    t = billing_tables(spark, base)
    invoices = t["invoice"].select(F.col("invoice_id").alias("__inv"))
    billed = t["sm_bill"].select(F.col("invoice_id").alias("__binv"))
    unbilled = invoices.join(billed, invoices["__inv"] == billed["__binv"], "left_anti")
    lines = t["invoice_detail"].join(unbilled, F.col("invoice_id") == F.col("__inv"), "left_semi")
    n_lines = lines.agg(F.count(F.lit(1)).alias("n"))
    line_ids = lines.select(F.col("invoice_detail_id").alias("__idl"))
    sub = t["subscription_invoice_detail"]
    n_sub = sub.join(line_ids, sub["invoice_detail_id"] == line_ids["__idl"], "left_semi").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        n_lines.select(F.lit("invoice_detail").alias("table_name"), F.col("n").cast("long").alias("record_count"))
        .unionByName(n_sub.select(F.lit("subscription_invoice_detail").alias("table_name"),
                                  F.col("n").cast("long").alias("record_count")))
    )


def inherited_summary(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Formatted metric rows per line table: total rows, validly dated matches, deletable at five years."""
    t = billing_tables(spark, base)
    lim = ts(limit(LINE_YEARS, as_of))

    def one(table: str) -> DataFrame:
        cat = F.when(_due() < lim, F.lit("old")).otherwise(F.lit("new"))
        pairs = dated_pairs(t, table, cat, where=_after_floor() & (_due() < ts(VALID_UNTIL)))
        agg = pairs.agg(
            F.coalesce(F.sum("pairs"), F.lit(0)).alias("valid"),
            F.coalesce(F.sum(F.when(F.col("category") == "old", F.col("pairs"))), F.lit(0)).alias("old"),
        ).crossJoin(t[table].agg(F.count(F.lit(1)).alias("total")))
        return labelled_rows(agg, [("metric", "string"), ("value", "string")], [
            ["total", thousands("total")], ["validly_dated", thousands("valid")], ["deletable_5y", thousands("old")],
        ])

    return _per_table(one)


def bill_dating_conflicts(spark: SparkSession, base: str, as_of: datetime = AS_OF) -> DataFrame:
    """Invoices with an old bill and one that isn't, and the lines that the line purge keeps because of them.

    A due date is old, recent or invalid (missing, zero or up to 1900).  Lines are counted per invoice, and
    subscription lines per line, before they meet, so an invoice with very many lines is one row.
    """
    t, lim, due = billing_tables(spark, base), ts(limit(LINE_YEARS, as_of)), F.col("payment_due_date")
    old, recent = (due > ts(VALID_FROM)) & (due < lim), due >= lim
    bills = t["sm_bill"].groupBy("invoice_id").agg(
        F.count_if(old).alias("old_bills"), F.count_if(recent).alias("recent_bills"), F.count(F.lit(1)).alias("__bills"),
        F.max(F.when(old, due)).alias("last_old_due"), F.max(F.when(recent, due)).alias("last_recent_due"))
    mixed = bills.where("old_bills > 0 and old_bills < __bills").join(t["invoice"].select("invoice_id"), "invoice_id", "left_semi")
    subscribed = t["subscription_invoice_detail"].groupBy("invoice_detail_id").agg(F.count(F.lit(1)).alias("__subscribed"))
    lines = t["invoice_detail"].select("invoice_id", "invoice_detail_id").join(mixed, "invoice_id", "left_semi")
    kept = lines.join(subscribed, "invoice_detail_id", "left").groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("__subscribed").alias("__subscribed"))
    return mixed.join(kept, "invoice_id", "left").select(
        "invoice_id", "old_bills", "recent_bills", (F.col("__bills") - F.col("old_bills") - F.col("recent_bills")).alias("invalid_bills"),
        "last_old_due", "last_recent_due", F.coalesce("__lines", F.lit(0)).cast("long").alias("kept_lines"),
        F.coalesce("__subscribed", F.lit(0)).cast("long").alias("kept_subscription_lines"))
