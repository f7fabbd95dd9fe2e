"""Properties on generated rows (Hypothesis): shares, overlaps and anti joins against brute force."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunset.functions.numbers import pct
from sunset.operators.eligibility import unmatched
from sunset.operators.reconcile import overlap_counts

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
small_keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=30))
def test_pct_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        if b == 0:
            assert g is None
        else:
            want = (Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert abs(Decimal(str(g)) - want) < Decimal("0.0001")


@SETTINGS
@given(st.lists(st.tuples(small_keys, small_keys), max_size=25), st.lists(st.tuples(small_keys, small_keys), max_size=25))
def test_overlap_counts_match_brute_force(spark, main_rows, backup_rows):
    main = spark.createDataFrame(main_rows, "k1 long, k2 long")
    backup = spark.createDataFrame(backup_rows, "k1 long, k2 long")
    got = overlap_counts(main, backup, ["k1", "k2"]).first()
    keyed = lambda rows: Counter(r for r in rows if None not in r)
    m, b = keyed(main_rows), keyed(backup_rows)
    assert got.both == sum(n * b[k] for k, n in m.items())
    assert got.backup_only == len(backup_rows) - sum(n for k, n in b.items() if k in m)
    assert got.main_only == len(main_rows) - sum(n for k, n in m.items() if k in b)
    assert (got.backup_rows, got.main_rows) == (len(backup_rows), len(main_rows))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1000), small_keys, small_keys), max_size=30, unique_by=lambda r: r[0]),
       st.lists(st.tuples(small_keys, small_keys), max_size=15))
def test_unmatched_keeps_null_keys_and_drops_any_match(spark, rows, others):
    df = spark.createDataFrame(rows, "id long, a long, b long")
    other = spark.createDataFrame(others, "a long, b long")
    got = sorted(r.id for r in unmatched(df, other, [("a", "a"), ("b", "b")]).collect())
    a_vals = {o[0] for o in others if o[0] is not None}
    b_vals = {o[1] for o in others if o[1] is not None}
    want = sorted(r[0] for r in rows if r[1] not in a_vals and r[2] not in b_vals)
    assert got == want
    assert unmatched(df, other, "a").where(F.col("a").isNull()).count() == sum(1 for r in rows if r[1] is None)
