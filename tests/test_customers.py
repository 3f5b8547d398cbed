"""Customer change-feed and history jobs against literal reference statements."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from lakeworks.operators import history as hist
from lakeworks.plans import customers as cu

CASES = [
    (cu.customer_cdc_clean, cu.CUSTOMER_CDC_CLEAN_SQL),
    (cu.expect_fail_gate, cu.EXPECT_FAIL_GATE_SQL),
    (cu.customers_scd1, cu.CUSTOMERS_SCD1_SQL),
    (cu.customers_scd2, cu.CUSTOMERS_SCD2_SQL),
    (cu.customer_history, cu.CUSTOMER_HISTORY_SQL),
    (cu.snapshot_as_of, cu.SNAPSHOT_AS_OF_SQL),
    (cu.change_feed, cu.CHANGE_FEED_SQL),
    (cu.change_audit, cu.CHANGE_AUDIT_SQL),
    (cu.history_summary, cu.HISTORY_SUMMARY_SQL),
    (cu.history_retention, cu.HISTORY_RETENTION_SQL),
    (cu.snapshot_restore, cu.SNAPSHOT_RESTORE_SQL),
    (cu.table_sync, cu.TABLE_SYNC_SQL),
    (cu.customer_changed_only_merge, cu.CUSTOMER_CHANGED_ONLY_MERGE_SQL),
    (cu.customer_upsert, cu.CUSTOMER_UPSERT_SQL),
    (cu.customer_safe_extract, cu.CUSTOMER_SAFE_EXTRACT_SQL),
    (cu.customer_change_stream, cu.CUSTOMER_CHANGE_STREAM_SQL),
    (cu.customer_cdc_quarantine, cu.CUSTOMER_CDC_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_applying_the_change_feed_gives_the_later_snapshot(spark, sf001):
    h = cu.customer_history(spark, sf001)
    a = hist.snapshot_as_of(h, cu.KEYS, 30).select(*cu.KEYS, *cu.VALUE_COLS)
    b = hist.snapshot_as_of(h, cu.KEYS, 60).select(*cu.KEYS, *cu.VALUE_COLS)
    changes = hist.diff_snapshots(a, b, cu.KEYS, 60, images=False)
    applied = hist.apply_changes(a, changes, cu.KEYS)
    assert applied.exceptAll(b).count() == 0 and b.exceptAll(applied).count() == 0


def test_retention_keeps_every_state_from_the_horizon(spark, sf001):
    h = cu.customer_history(spark, sf001)
    kept = cu.history_retention(spark, sf001)
    last = hist.last_version(h)
    for n in (last - 7, last - 3, last):
        a = hist.snapshot_as_of(h, cu.KEYS, n)
        b = hist.snapshot_as_of(kept, cu.KEYS, n)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gate_raises_before_writing(spark, odd, tmp_path):
    target = str(tmp_path / "customers")
    with pytest.raises(Exception, match="valid_id"):
        cu.load_customers_gated(spark, odd, target)
    assert not (tmp_path / "customers").exists()


def test_scd2_intervals_never_overlap(spark, odd):
    rows = cu.customers_scd2(spark, odd)
    bad = rows.alias("a").join(rows.alias("b"), "customer_id").filter(
        "a.valid_from < b.valid_from AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)").count()
    assert bad == 0


def test_retention_dry_run_lists_exactly_the_removed_rows(spark, sf001):
    h = cu.customer_history(spark, sf001)
    kept = cu.history_retention(spark, sf001)
    removed = cu.history_retention(spark, sf001, dry_run=True)
    assert kept.count() + removed.count() == h.count()
    assert kept.unionByName(removed).exceptAll(h).count() == 0
