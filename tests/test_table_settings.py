from __future__ import annotations

import pytest
from shoken.plans.table_settings import apply_table_settings
from shoken.sources import catalog
from shoken.sources.catalog import rewrite_table, session_workspace


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    ws = session_workspace(spark, "settings")
    return ws, apply_table_settings(spark, sf0001, ws).collect()


def test_rewritten_buckets_are_each_written_by_one_task(spark):
    ws = session_workspace(spark, "buckets")
    catalog.save_table(spark.range(1000).repartition(3, "id"), ws, "silver", "numbers", bucket_by=(3, "id"))
    rewrite_table(spark, ws, "silver", "numbers", lambda rows: rows.where("id < 900").repartition(4))
    numbers = spark.table(ws.table_name("silver", "numbers"))
    assert sorted(r.id for r in numbers.collect()) == list(range(900))
    assert len(numbers.inputFiles()) == 3
