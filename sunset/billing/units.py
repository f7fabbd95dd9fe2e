"""Metering units: their tree, their legal holds, and what a retired community's units take with them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunset.billing.purges import about, community_keys
from sunset.billing.readings import purge_keys
from sunset.billing.schema import AS_OF, COMMUNITY, KEY
from sunset.operators.graph import heights, marked_ancestors
from sunset.plans.engine import Plan, PurgeRun
from sunset.sources.tables import TableSet, read_table

UNIT, PARENT = "logical_unit_id", "logical_unit_parent_id"
UNIT_TABLES = ("reading", "community_logical_unit_attribute", "community_logical_unit")


def held_units(attributes: DataFrame) -> DataFrame:
    """Distinct units with a legal hold: an attribute of that name, in any case, with the value 1."""
    return attributes.where((F.lower("logical_unit_attribute_type") == "legal hold") & (F.col("val_integer") == 1)).select(UNIT).distinct()


def legal_holds(spark: SparkSession, base: str) -> DataFrame:
    """Metering units under legal hold."""
    return held_units(read_table(spark, base, "community_logical_unit_attribute"))


def hierarchy_profile(spark: SparkSession, base: str) -> DataFrame:
    """Among units with a parent: how many, how many distinct parents, and their ID range."""
    return read_table(spark, base, "community_logical_unit").where(F.col(PARENT).isNotNull()).agg(
        F.count(F.lit(1)).cast("long").alias("child_units"),
        F.count_distinct(PARENT).cast("long").alias("parent_units"),
        F.min(UNIT).alias("min_child_id"),
        F.max(UNIT).alias("max_child_id"),
    ).select(F.lit("logical_unit_hierarchy").alias("relationship_type"), "*")


def unit_deletion_order(spark: SparkSession, base: str) -> DataFrame:
    """All metering units in levels, so that children go before their parents, with the loops among them.

    A loop, whose units are each other's ancestors, must be deleted as a whole; ``loop_id`` is its lowest unit.
    """
    return heights(read_table(spark, base, "community_logical_unit"), UNIT, PARENT).select(
        F.col("node").alias(UNIT), "level", F.col("loop").alias("loop_id"))


def doomed_units(t: TableSet, as_of: datetime = AS_OF) -> DataFrame:
    """Units of the communities that the community purge deletes, and all below them, minus trees that something needs.

    A tree is kept whole when any unit in it has a legal hold, a bill, or a reading that must stay
    (recent or billed), so no kept row names a deleted unit.
    """
    retired = t["contact"].join(community_keys(t, as_of).select("contact_id"), "contact_id", "left_semi")
    trees = marked_ancestors(t["community_logical_unit"], retired.select(F.col("object_id").alias(UNIT)), UNIT, PARENT)
    kept = t["reading"].join(purge_keys(t["reading"], t["sm_usage"], as_of).select("reading_id"), "reading_id", "left_anti")
    needed = held_units(t["community_logical_unit_attribute"])
    for rows in (kept, t["sm_bill"]):
        needed = needed.unionByName(rows.select(UNIT).where(F.col(UNIT).isNotNull()).distinct())
    kept_roots = trees.join(needed.withColumnRenamed(UNIT, "node"), "node", "left_semi").select("root").distinct()
    in_kept = trees.join(kept_roots, "root", "left_semi").select("node").distinct()
    return trees.select("node").distinct().join(in_kept, "node", "left_anti").withColumnRenamed("node", UNIT)


def unit_cascade(spark: SparkSession, base: str, as_of: datetime = AS_OF, run_id: str | None = None) -> DataFrame:
    """Delete retired communities' unit trees with their attributes and readings, sparing trees that something needs."""
    t = TableSet(spark, base)
    run = PurgeRun(spark, "unit_cascade", t, UNIT_TABLES, run_id, max_pct=None, about=about(t, as_of))
    doomed = run.freezer("units")("units", UNIT, doomed_units(t, as_of))
    plan = Plan()
    plan.add("reading", KEY["reading"], t["reading"].join(doomed, UNIT, "left_semi").select(KEY["reading"]))
    plan.add("community_logical_unit_attribute", UNIT, doomed)
    plan.add("community_logical_unit", UNIT, doomed)
    return run.execute(plan, UNIT_TABLES)[0]


def community_unit_footprint(spark: SparkSession, base: str) -> DataFrame:
    """Per community, what retiring it would touch: all units below its own, with their holds, readings and bills.

    Each unit's holds, readings and bills are counted once and then added up over the trees
    it is in, so a unit with very many readings is one row there.
    """
    t = TableSet(spark, base)
    communities = t["contact"].where(F.col("object_type_id") == COMMUNITY).select("contact_id", F.col("object_id").alias("root"))
    trees = marked_ancestors(t["community_logical_unit"], communities.select(F.col("root").alias(UNIT)), UNIT, PARENT).withColumnRenamed("node", UNIT)
    readings = t["reading"].groupBy(UNIT).agg(F.count(F.lit(1)).alias("readings"), F.max("date_imported").alias("last_import"))
    bills = t["sm_bill"].groupBy(UNIT).agg(F.count(F.lit(1)).alias("bills"))
    held = held_units(t["community_logical_unit_attribute"]).withColumn("held", F.lit(1))
    touched = trees.join(readings, UNIT, "left").join(bills, UNIT, "left").join(held, UNIT, "left").groupBy("root").agg(
        F.count(F.lit(1)).alias("units"), F.sum("held").alias("held_units"), F.sum("readings").alias("readings"),
        F.max("last_import").alias("last_import"), F.sum("bills").alias("bills"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return communities.join(touched, "root", "left").select(
        "contact_id", number("units"), number("held_units"), number("readings"), "last_import", number("bills"))
