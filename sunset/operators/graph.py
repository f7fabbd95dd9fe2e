"""Queries over a link graph given as an edge DataFrame.

Edges are ``(child, parent)`` rows (plus any attributes).  The functions
work for the dozen-table schema graph and equally for row-level graphs with
millions of edges (such as a unit hierarchy): each step is a join or an
anti join on node names, and iterative algorithms cut their lineage with
``checkpoint()`` into the session's shared checkpoint folder, so a deep
iteration neither re-plans an ever-growing tree nor recomputes from the
start after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunset.sources.workdir import work_root


def links_to(links: DataFrame, parent: str | None = None) -> DataFrame:
    """Links, or only those whose parent is ``parent``, ordered by child and column."""
    rows = links if parent is None else links.where(F.col("parent") == parent)
    return rows.select("child", "child_col", "parent", "parent_col", "type_id").orderBy("child", "child_col")


def dependency_tree(links: DataFrame, root: str, max_depth: int = 5) -> DataFrame:
    """Every path of links walking child-ward from ``root``, up to ``max_depth`` links.

    One row per path: its last link's ``dependent`` (child), ``child_col`` and
    ``parent``, and ``depth``.  Paths are kept apart even when they end alike,
    and a cycle repeats until ``max_depth``, as a recursive ``UNION ALL``
    would.  Deepest paths come first.
    """
    edges = links.select(F.col("child").alias("dependent"), "child_col", "parent")
    level = edges.where(F.col("parent") == root).withColumn("depth", F.lit(1))
    result = level
    for depth in range(2, max_depth + 1):
        step = edges.alias("e").join(level.select(F.col("dependent").alias("__via")).alias("l"),
                                     F.col("e.parent") == F.col("l.__via"))
        level = step.select("dependent", "child_col", "parent").withColumn("depth", F.lit(depth))
        result = result.unionByName(level)
    return result.select("dependent", "child_col", "parent", F.col("depth").cast("int")).orderBy(
        F.col("depth").desc(), "dependent", "child_col", "parent"
    )


def unlinked_nodes(nodes: DataFrame, links: DataFrame, name: str = "table_name") -> DataFrame:
    """Nodes that are the child of no link (they reference nothing)."""
    children = links.select(F.col("child").alias("__c")).distinct()
    return nodes.join(children, nodes[name] == children["__c"], "left_anti")


def mutual_references(links: DataFrame) -> DataFrame:
    """Distinct ordered pairs (a, b) with links a>b and b>a; a self-link gives (a, a)."""
    e = links.select(F.col("child").alias("table_a"), F.col("parent").alias("table_b")).distinct()
    back = e.select(F.col("table_b").alias("__a"), F.col("table_a").alias("__b"))
    return e.join(back, (e["table_a"] == back["__a"]) & (e["table_b"] == back["__b"]), "left_semi")


def deletion_levels(nodes: DataFrame, links: DataFrame, name: str = "table_name") -> DataFrame:
    """Children-first deletion order by repeated removal of unreferenced nodes.

    Level 1 holds the nodes no remaining node references; they are removed
    and the step repeats.  Nodes never removed lie on or behind a cycle
    (a self-link included) and get level NULL with ``in_cycle`` true.
    Each round is an anti join; the loop stops when a round removes nothing.
    The remaining nodes are checkpointed every round, so each round plans
    one step from stored data, not the whole history; the levels found so
    far are a union of rounds that each start from a checkpoint.
    """
    spark = nodes.sparkSession
    work_root(spark)
    edges = links.select(F.col("child").alias("__c"), F.col("parent").alias("__p")).distinct().checkpoint()
    remaining = nodes.select(F.col(name).alias("__n")).distinct().checkpoint()
    assigned = spark.createDataFrame([], "__n string, level int")
    level = 0
    while True:
        level += 1
        live = edges.join(remaining.select(F.col("__n").alias("__c")), "__c", "left_semi")
        referenced = live.select(F.col("__p").alias("__n")).distinct()
        free = remaining.join(referenced, "__n", "left_anti").withColumn("level", F.lit(level))
        if free.isEmpty():
            break
        assigned = assigned.unionByName(free)
        remaining = remaining.join(free.select("__n"), "__n", "left_anti").checkpoint()
    out = nodes.select(F.col(name))
    out = out.join(assigned, out[name] == assigned["__n"], "left")
    return out.select(name, F.col("level").cast("int"), F.col("level").isNull().alias("in_cycle"))


def descendants(edges: DataFrame, roots: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """All nodes at or below ``roots`` in a parent-pointer hierarchy, with their root and depth.

    ``edges`` has one row per node with its parent; ``roots`` has a column
    ``node``.  Each round joins the frontier to its children, so the work is
    proportional to the tree sizes.  The loop ends when a round adds nothing,
    at any depth; a cycle ends too, as its nodes are found once for each root.  Each
    round's new nodes are checkpointed, so the next round starts from stored
    data and the result is a union of stored rounds.
    """
    spark = edges.sparkSession
    work_root(spark)
    e = edges.select(F.col(node).alias("__child"), F.col(parent).alias("__parent")).where(
        F.col("__parent").isNotNull()
    ).checkpoint()
    frontier = roots.select(F.col(node).alias("node"), F.col(node).alias("root")).distinct().checkpoint()
    found = frontier.withColumn("depth", F.lit(0))
    depth = 0
    while True:
        depth += 1
        step = frontier.join(e, frontier["node"] == e["__parent"]).select(F.col("__child").alias("node"), "root")
        step = step.join(found.select("node", "root"), ["node", "root"], "left_anti").distinct().checkpoint()
        if step.isEmpty():
            break
        found = found.unionByName(step.withColumn("depth", F.lit(depth)))
        frontier = step
    return found


def marked_ancestors(edges: DataFrame, marks: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """For every node, the marked nodes that its chain of parents leads to, itself included: ``node``, ``root``.

    ``edges`` has each node with its parent, ``marks`` has a column ``node``.  Every round doubles
    the steps that are known, so a tree of depth n takes about log n rounds.  Cycles end too: a
    round that finds nothing new is the last, since longer steps are made of shorter ones.  A marked node
    counts even if it has no row in ``edges``.
    """
    work_root(edges.sparkSession)
    found = marks.select(F.col(node).alias("node"), F.col(node).alias("root")).where("node is not null").distinct().checkpoint()
    steps = edges.select(F.col(node).alias("node"), F.col(parent).alias("above")).where("node <> above").distinct().checkpoint()
    count = found.count()
    while True:
        reached = steps.join(found.select(F.col("node").alias("above"), "root"), "above").select("node", "root")
        found = found.unionByName(reached).distinct().checkpoint()
        if (after := found.count()) == count:
            return found
        count = after
        steps = steps.join(steps.select(F.col("node").alias("above"), F.col("above").alias("next")), "above").select("node", F.col("next").alias("above")).distinct().checkpoint()


def _farther(steps: DataFrame) -> DataFrame:
    """Steps of twice the length; those that would pass the top are gone."""
    return steps.join(steps.select(F.col("node").alias("above"), F.col("above").alias("next")), "above").select("node", F.col("next").alias("above"))


def loops(edges: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """The nodes whose parents lead back to themselves, with the lowest node of their loop: ``node``, ``loop``.

    ``edges`` has one row per node with its parent, which may be NULL or unknown.  Steps are doubled every round.  Short
    chains run out of steps soon, and where long steps end on ever fewer nodes, those that stay are the
    loops.  So the number of rounds grows with the logarithm of the longest chain or loop.
    """
    work_root(edges.sparkSession)
    first = edges.select(F.col(node).alias("node"), F.col(parent).alias("above")).where(F.col("above").isNotNull())
    first = first.join(edges.select(F.col(node).alias("above")), "above", "left_semi").select("node", "above").checkpoint()
    steps, before = first, -1
    ends = steps.select(F.col("above").alias("node")).distinct().checkpoint()
    while (count := ends.count()) != before:
        before, steps = count, _farther(steps).checkpoint()
        ends = steps.select(F.col("above").alias("node")).distinct().checkpoint()

    # Each node of a loop now learns the lowest node among ever more of those after it.
    known = first.join(ends, "node", "left_semi").withColumn("loop", F.least("node", "above")).checkpoint()
    while True:
        ahead = known.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("loop").alias("__loop"))
        wider = known.join(ahead, "above").select("node", F.col("next").alias("above"), F.least("loop", "__loop").alias("loop"),
                                                  (F.col("__loop") < F.col("loop")).alias("changed")).checkpoint()
        known = wider.drop("changed")
        if wider.where("changed").isEmpty():
            return known.select("node", "loop")


def heights(edges: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """Order for deleting children before parents: ``node``, ``level`` and ``loop``, which is NULL outside loops.

    The level is 0 for a node without children, else one more than the highest level among them.  A loop
    counts as one node.  With steps doubled every round, a tree of depth n takes about log n rounds, and
    a parent with very many children gets their highest level from partial maxima.
    """
    looped = loops(edges, node, parent)
    named = edges.select(F.col(node).alias("node"), F.col(parent).alias("above")).join(looped, "node", "left").checkpoint()
    into = looped.select(F.col("node").alias("above"), F.col("loop").alias("__into"))
    outside = named.where("loop is null and above is not null")
    # A loop has no parent outside itself, so it is the top of a tree, under the name of its lowest node.
    steps = outside.join(into, "above", "left").select("node", F.coalesce("__into", "above").alias("above"))
    steps = steps.join(named.select(F.col("node").alias("above")), "above", "left_semi").select("node", "above").checkpoint()
    levels, length = named.where("loop is null or loop = node").select("node", F.lit(0).cast("long").alias("level")).checkpoint(), 1
    while not steps.isEmpty():
        below = steps.join(levels, "node").groupBy(F.col("above").alias("node")).agg((F.max("level") + length).alias("__below"))
        levels = levels.join(below, "node", "left").select("node", F.greatest("level", "__below").alias("level")).checkpoint()
        steps, length = _farther(steps).checkpoint(), 2 * length
    ordered = named.select(F.col("node").alias("__node"), "loop", F.coalesce("loop", "node").alias("node"))
    return ordered.join(levels, "node").select(F.col("__node").alias("node"), "level", "loop")
