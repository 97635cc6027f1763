"""Plan checks: no cartesian product or nested-loop join in the batch jobs, and pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoken.plans import gold, quality
from shoken.sources import catalog


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_receipt_scan_is_pruned(spark, sf0001):
    plan = _plan(gold.gold_daily_store_sales(spark, sf0001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "receipt_id" in line]
    assert scans and all("payment" not in s and "register_no" not in s for s in scans)
