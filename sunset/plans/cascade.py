"""Cascades: carry deleted keys from parents to children along declared links.

A cascade starts from root keys (say, the contacts to delete) and walks the
links parent to child: a child row goes when its link column holds a
deleted parent key (and, for a polymorphic link, its owner type matches).
A table reached by several links gets the union of their keys and loses
each row once.  Links are data, so the account purge, a community purge, a
full twelve-table cascade or a metering-unit cascade are the same function
with different link lists.

Each step is one semi join of a child table against the parent's distinct
keys, so the cost is linear in the tables touched.  The walk order is
computed from the link list on the driver (a handful of names), never from
the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunset.plans.engine import Plan, TablePlan

# Writes one table's keys and returns them read back: (table, key column, keys) -> keys.
Freezer = Callable[[str, str, DataFrame], DataFrame]
from sunset.sources.links import Link


class CascadeCycle(ValueError):
    """The links form a cycle, so no parent-before-child walk exists."""


def walk_order(links: Sequence[Link], roots: Sequence[str]) -> list[Link]:
    """Links reachable from ``roots``, each after every link that adds keys to its parent table."""
    reach = set(roots)
    changed = True
    while changed:
        changed = False
        for l in links:
            if l.parent in reach and l.child not in reach:
                reach.add(l.child)
                changed = True
    pending = [l for l in links if l.parent in reach]
    incoming = {t: [l for l in pending if l.child == t] for t in reach}
    complete = {t for t in reach if not incoming[t]}
    ordered: list[Link] = []
    while pending:
        ready = [l for l in pending if l.parent in complete]
        if not ready:
            raise CascadeCycle("links form a cycle: " + ", ".join(f"{l.child}>{l.parent}" for l in pending))
        for l in ready:
            ordered.append(l)
            pending.remove(l)
        complete |= {t for t in reach if all(l not in pending for l in incoming[t])}
    return ordered


def deletion_stages(links: Sequence[Link], tables: Sequence[str]) -> list[list[str]]:
    """Children-first stages of ``tables``: a table comes after every table that references it.

    Computed from the declared link list (a few names, on the driver).
    Tables within one stage do not reference each other and can be
    rewritten concurrently.  A cycle is an error.
    """
    remaining = list(dict.fromkeys(tables))
    edges = {(l.child, l.parent) for l in links}
    stages: list[list[str]] = []
    while remaining:
        live = {p for c, p in edges if c in remaining}
        stage = [t for t in remaining if t not in live]
        if not stage:
            raise CascadeCycle("tables reference each other in a cycle: " + ", ".join(remaining))
        stages.append(stage)
        remaining = [t for t in remaining if t not in stage]
    return stages


def cascade(tables: Mapping[str, DataFrame], keys: Mapping[str, str], roots: Mapping[str, DataFrame],
            links: Sequence[Link], freeze: Freezer | None = None, parallel: int = 4) -> Plan:
    """A plan deleting ``roots`` and every row reachable from them along ``links``.

    ``keys`` names each table's key column; ``roots`` maps a root table to a
    DataFrame holding the keys to delete in that table's key column.

    With ``freeze``, each table's keys are written as soon as they are
    complete (parents first) and children are derived from the written
    parent keys, so the eligibility behind the roots is computed once, not
    once per descendant table.  Tables that become complete together are
    written as concurrent Spark jobs.
    """
    plan = Plan()
    for table, df in roots.items():
        plan.add(table, keys[table], df.select(keys[table]))
    pending = walk_order(links, list(roots))
    frozen: set[str] = set()

    def settle() -> None:
        if freeze is None:
            return
        ready = [t for t in plan.tables if t not in frozen and all(l.child != t for l in pending)]

        def one(table: str) -> TablePlan:
            tp = plan.tables[table]
            return TablePlan(table, tp.key, freeze(table, tp.key, tp.keys), frozen=True)

        if len(ready) > 1 and parallel > 1:
            with ThreadPoolExecutor(max_workers=min(parallel, len(ready))) as pool:
                done = list(pool.map(one, ready))
        else:
            done = [one(t) for t in ready]
        for tp in done:
            plan.tables[tp.table] = tp
            frozen.add(tp.table)

    settle()
    while pending:
        # Links whose parent table is complete (no pending link adds to it) can all be followed now.
        step = [l for l in pending if all(p.child != l.parent for p in pending)]
        for link in step:
            pending.remove(link)
            if link.parent not in plan.tables:
                continue
            parent_keys = plan.tables[link.parent].keys.select(
                F.col(keys[link.parent]).alias("__parent_key")
            ).distinct()
            child = tables[link.child]
            if link.own_type is not None:
                # the key has two columns: ids of different types may be equal
                parent = tables[link.parent]
                owners = parent.join(parent_keys, parent[keys[link.parent]] == parent_keys["__parent_key"], "left_semi").select(
                    F.col(keys[link.parent]).alias("__parent_key"), F.col(link.own_type).alias("__type")).distinct()
                same = (child[link.child_col] == owners["__parent_key"]) & (child[link.type_col or link.own_type] == owners["__type"])
                plan.add(link.child, keys[link.child], child.join(owners, same, "left_semi").select(keys[link.child]))
                continue
            if link.type_id is not None:
                child = child.where(F.col(link.type_col or "object_type_id") == link.type_id)
            hit = child.join(parent_keys, child[link.child_col] == parent_keys["__parent_key"], "left_semi")
            plan.add(link.child, keys[link.child], hit.select(keys[link.child]))
        settle()
    return plan


def type_id_named(objects: DataFrame, name: str, name_col: str = "object_name",
                  id_col: str = "object_type_id") -> int:
    """The owner type code registered under ``name`` in a type table; an unknown name is an error.

    Looking a type up by a name that does not exist must never turn into
    "delete nothing" silently, nor into a guess.
    """
    rows = objects.where(F.col(name_col) == name).select(id_col).distinct().limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"{name!r} names {'no' if not rows else 'more than one'} type in {name_col}")
    return int(rows[0][0])


def by_owner_type(tables: Mapping[str, DataFrame], keys: Mapping[str, str], owners: DataFrame,
                  children: Mapping[str, Sequence[int] | None], owner_key: str = "contact_id",
                  owner_type: str = "object_type_id") -> Plan:
    """Rows owned by ``owners`` under each owner's *own* type, per child table.

    A child row goes when its ``(object_type_id, object_id)`` equals an
    owner's ``(owner_type, owner_key)``; ``children`` limits each table to
    some owner types (``None`` allows all).  IDs collide across types, so
    the match is always on both columns, one semi join per table.
    """
    pairs = owners.select(F.col(owner_type).alias("__t"), F.col(owner_key).alias("__o")).distinct()
    plan = Plan()
    for name, allowed in children.items():
        df = tables[name]
        p = pairs if allowed is None else pairs.where(F.col("__t").isin(list(allowed)))
        hit = df.join(p, (df["object_type_id"] == p["__t"]) & (df["object_id"] == p["__o"]), "left_semi")
        plan.add(name, keys[name], hit.select(keys[name]))
    return plan
