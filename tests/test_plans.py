"""Physical-plan properties: no Python in the hot path, filters and pruning reach the scans."""

import contextlib
import importlib
import inspect
import io

import pytest

from sunset.billing import aftermath, contacts, jobs, lines, readings
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_age_limit_and_columns_reach_the_reading_scan(spark, base):
    plan = _plan(readings.unbilled_readings(spark, base))
    assert "LessThan(date_imported,2024-01-01T00:00)" in plan
    scans = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "reading_id" in l]
    assert scans and all("read_value" not in l and "reading_date" not in l for l in scans)


def test_id_range_reaches_the_scan(spark, base):
    plan = _plan(readings.scan_id_range(spark, base))
    assert "GreaterThanOrEqual(reading_id,100000)" in plan and "LessThanOrEqual(reading_id,400000)" in plan


def test_guards_are_reduced_before_the_anti_join(spark, base):
    plan = _plan(contacts.inactive_accounts_strict(spark, base))
    assert "LeftAnti" in plan
    assert "GreaterThanOrEqual(invoice_date,2019-01-01T00:00)" in plan
    assert "EqualTo(object_type_id,1)" in plan


def test_bill_dating_joins_folded_rows(spark, base):
    plan = _plan(lines.inherited_retention_split(spark, base))
    # Lines and bills are each aggregated per invoice before they are joined.
    assert plan.count("HashAggregate") >= 4
    assert "GreaterThan(payment_due_date,1900-01-01T00:00)" in plan


def test_library_imports_without_the_entry_module():
    for mod in ("sunset.billing.purges", "sunset.billing.jobs", "sunset.billing.extended",
                "sunset.streaming.reading_expiry", "sunset.plans.engine", "sunset.plans.cascade"):
        importlib.import_module(mod)


@pytest.mark.parametrize("job", [jobs.verify_purge, aftermath.purge_orphan_audit])
def test_checks_after_a_purge_join_outside_unions(spark, job):
    """A branch of a union that Spark deems small becomes one task, which then holds all keys of a link."""
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "Union" not in plan
