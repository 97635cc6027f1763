"""Generic operators, on rows built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoken.operators import cleaning, graph
from shoken.operators.graph import connected_components
from shoken.plans import common


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cast_columns_lists_errors(spark):
    df = spark.createDataFrame([("１２", "2024年1月2日"), ("1,200", "2024-02-30"), ("abc", None), (None, " ")], "n string, d string")
    out = cleaning.cast_columns(df, {"n": "int", "d": "date"}, {"d": ["yyyy-MM-dd", "yyyy年M月d日"]}).collect()
    assert [r.n for r in out] == [12, 1200, None, None]
    assert [r.d for r in out] == [dt.date(2024, 1, 2), None, None, None]
    assert [r._cast_errors for r in out] == [[], ["d"], ["n"], []]


def test_handle_nulls_and_dedup(spark):
    df = spark.createDataFrame([(1, " ", None), (2, "x", 5), (None, "y", 1), (2, "x", 5)], "k long, s string, v int")
    out = cleaning.handle_nulls(df, required=["k"], defaults={"v": 0}).collect()
    assert sorted((r.k, r.s, r.v) for r in out) == [(1, None, 0), (2, "x", 5), (2, "x", 5)]
    assert cleaning.deduplicate(df).count() == 3
    keyed = cleaning.deduplicate(df, ["k"], [F.col("v").desc()])
    assert keyed.count() == 3 and keyed.where("k = 2").count() == 1


def test_group_aggregate_and_ranks(spark):
    df = spark.createDataFrame([(1, 10, 7), (1, 10, 8), (1, 20, None), (2, 5, 7)], "g long, v long, m long")
    agg = {r.g: r for r in cleaning.group_aggregate(df, ["g"], {"n": ("count", "*"), "s": ("sum", "v"), "d": ("count_distinct", "m"),
                                                               "mean": ("mean", "v")}).collect()}
    assert (agg[1].n, agg[1].s, agg[1].d, agg[1].mean) == (3, 40, 2, 40 / 3)
    ranked = cleaning.rank_within(df, ["g"], [F.col("v").desc()], "dense_rank")
    assert sorted((r.g, r.v, r.rank) for r in ranked.collect()) == [(1, 10, 2), (1, 10, 2), (1, 20, 1), (2, 5, 1)]


def test_sales_by_period_weeks(spark):
    vr = spark.createDataFrame(
        [(1, None, dt.datetime(2024, 1, 1, 10), Decimal("1.00")), (1, 7, dt.datetime(2024, 1, 7, 10), Decimal("2.00")),
         (1, 7, dt.datetime(2024, 1, 8, 10), Decimal("3.00"))],
        "store_id long, member_id long, sold_at timestamp_ntz, amount decimal(18,2)",
    )
    got = {r.period: (r.sales_count, r.member_count, r.revenue) for r in cleaning.sales_by_period(vr, "week").collect()}
    assert got == {dt.date(2024, 1, 1): (2, 1, Decimal("3.00")), dt.date(2024, 1, 8): (1, 1, Decimal("3.00"))}


def test_keyword_classify(spark):
    from shoken.operators.textmodel import keyword_classify

    df = spark.createDataFrame([("値段が高い、価格が", ), ("駐車場が狭い",), ("特になし",), (None,), ("ＰＡＲＫＩＮＧ 価格",)], "t string")
    kw = {"価格": ["値段", "価格"], "駐車場": ["駐車場", "parking"]}
    got = [r.k for r in df.select(keyword_classify(F.col("t"), kw).alias("k")).collect()]
    assert got == ["価格", "駐車場", None, None, "価格"]


def test_period_trend_days(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10), (1, dt.date(2024, 1, 2), 20), (1, dt.date(2024, 1, 4), 30)],
                               "s long, d date, v long")
    rows = {r.d: r for r in cleaning.period_trend(df, ["s"], "d", "v", "day", 2).collect()}
    assert rows[dt.date(2024, 1, 2)].prev_v == 10 and rows[dt.date(2024, 1, 2)].growth == 1.0
    assert rows[dt.date(2024, 1, 4)].prev_v is None and rows[dt.date(2024, 1, 4)].running_v == 60
    assert rows[dt.date(2024, 1, 4)].moving_mean_2 == 30.0


def test_connected_components_joins_a_long_chain(spark):
    # Each member shares one contact with the next; ids are shuffled along the chain.
    ids = [(i * 97) % 263 + 1 for i in range(262)]
    facts = [(m, f"c{i}") for i, m in enumerate(ids)] + [(m, f"c{i + 1}") for i, m in enumerate(ids)]
    rows = connected_components(spark.createDataFrame(facts, "entity bigint, value string")).collect()
    assert len(rows) == 262
    assert {r.component for r in rows} == {min(ids)}


@pytest.mark.parametrize("rows_per_task", [graph.ROWS_PER_TASK, 20])
def test_connected_components_of_small_and_large_graphs(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(graph, "ROWS_PER_TASK", rows_per_task)
    facts = [(i, f"c{i * i % 83 // 2}") for i in range(1, 61)] + [(5, None), (None, "c1"), (70, "alone"), (7, "c7"), (7, "c7")]
    groups = []
    for member, contact in facts:
        if member is not None and contact is not None:
            joined = [g for g in groups if member in g or contact in g]
            groups = [g for g in groups if g not in joined] + [set().union({member, contact}, *joined)]
    members = [sorted(x for x in g if isinstance(x, int)) for g in groups]
    found = connected_components(spark.createDataFrame(facts, "entity bigint, value string")).collect()
    assert sorted(map(tuple, found)) == sorted((m, g[0]) for g in members for m in g)


def test_small_graph_takes_few_jobs(spark):
    # Each job and shuffle costs the driver memory, and iterative jobs ask for components many times.
    facts = spark.createDataFrame([(i, i // 2) for i in range(100)] + [(i, i // 2 + 1) for i in range(98)], "entity bigint, value bigint")
    spark.sparkContext.setJobGroup("small graph", "components of a chain")
    try:
        assert {r.component for r in connected_components(facts).collect()} == {0}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small graph")) <= 10


def test_receipt_lines_are_divided_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(common, "LINES_PER_TASK", 100)
    receipts = spark.range(2000).select(F.col("id").alias("receipt_id"), (F.col("id") % 7).alias("store_id"))
    lines = receipts.select("receipt_id", F.explode(F.array(*map(F.lit, (1, 2, 2)))).alias("line_no"))
    valid = common.valid_lines(lines, receipts.where("receipt_id >= 500")).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.receipt_id, r.line_no, r.store_id) for r in valid) == [(i, n, i % 7) for i in range(500, 2000) for n in (1, 2)]
    assert max(Counter(r.task for r in valid).values()) < 200


def test_receipts_are_divided_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(common, "LINES_PER_TASK", 100)
    copies = spark.range(4000).select(
        (F.col("id") % 2000).alias("receipt_id"), (F.col("id") % 5).alias("store_id"), F.expr("TIMESTAMP_NTZ '2024-05-01 10:00:00'").alias("sold_at"),
        F.col("id").alias("amount"), F.col("id").alias("ingested_at"), F.lit("till.csv").alias("source_file"))
    stores = spark.range(4).withColumnRenamed("id", "store_id")
    valid = common.valid_receipts(copies, stores).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.receipt_id, r.amount) for r in valid) == [(i, i + 2000) for i in range(2000) if i % 5 < 4]
    assert max(Counter(r.task for r in valid).values()) < 200
