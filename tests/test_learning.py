"""Held-out quality of the learned enrichments on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoken.constants import CATEGORIES
from shoken.functions.text import nfkc, trim_space
from shoken.plans import common, learning
from shoken.plans.gold import store_prefectures
from shoken.sources.tables import Sources


def test_feedback_topics_held_out_accuracy(spark, sf001):
    src = Sources(spark, sf001)
    pred = learning.classify_feedback_topics(spark, sf001)
    fb = src.feedback.select("feedback_id", "topic_label", "body")
    j = pred.join(fb, "feedback_id")
    assert j.count() == fb.count()
    scored = j.where(F.col("topic_label").isNotNull() & F.col("topic").isNotNull())
    acc = scored.where(F.col("topic") == F.col("topic_label")).count() / scored.count()
    assert acc >= 0.75, acc
    # Contentless bodies get no topic; every other body gets one.
    folded = trim_space(nfkc(F.col("body")))
    empty = j.where(folded.isNull() | ~folded.rlike(r"[\p{L}\p{N}]"))
    assert empty.where(F.col("topic").isNotNull()).count() == 0
    assert j.where(folded.rlike(r"[\p{L}\p{N}]") & F.col("topic").isNull()).count() == 0
    # Equal folded bodies get equal topics.
    per_text = j.groupBy(folded.alias("t")).agg(F.countDistinct("topic").alias("n"))
    assert per_text.where(F.col("n") > 1).count() == 0


def test_product_categories_held_out_accuracy(spark, sf001):
    src = Sources(spark, sf001)
    pred = learning.classify_product_categories(spark, sf001)
    known = trim_space(nfkc(F.col("category")))
    p = src.products.select("product_id", known.alias("known"))
    j = pred.join(p, "product_id")
    assert j.count() == src.products.count()
    assert j.where(~F.col("final_category").isin(*CATEGORIES)).count() == 0
    labelled = j.where(F.col("known").isin(*CATEGORIES))
    acc = labelled.where(F.col("predicted_category") == F.col("known")).count() / labelled.count()
    assert acc >= 0.95, acc


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y)
    neg = sorted(p for p, y in pairs if not y)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    return wins / (len(pos) * len(neg))


def test_churn_auc(spark, sf001):
    src = Sources(spark, sf001)
    vr = common.valid_receipts(src.receipts, src.stores)
    scores = learning.churn_propensity(spark, sf001)
    pop = vr.where(F.col("member_id").isNotNull() & (F.to_date("sold_at") <= F.lit(dt.date(2024, 9, 30)))).select("member_id").distinct()
    later = vr.where(F.to_date("sold_at").between(F.lit(dt.date(2024, 10, 1)), F.lit(dt.date(2025, 3, 31)))).select("member_id").distinct()
    assert scores.count() == pop.count()
    j = scores.join(later.withColumn("bought", F.lit(True)), "member_id", "left")
    rows = [(r["churn_probability"], r["bought"] is None) for r in j.collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in rows)
    assert _auc(rows) >= 0.70


def test_forecast_beats_naive(spark, sf001):
    src = Sources(spark, sf001)
    vr = common.valid_receipts(src.receipts, src.stores)
    fc = learning.store_sales_forecast(spark, sf001)
    actual = vr.groupBy("store_id", F.to_date("sold_at").alias("sale_date")).agg(F.sum("amount").cast("double").alias("a"))
    naive = actual.select("store_id", F.date_add("sale_date", 364).alias("sale_date"), F.col("a").alias("n"))
    j = fc.join(actual, ["store_id", "sale_date"], "left").join(naive, ["store_id", "sale_date"], "left").fillna(0.0, ["a", "n"])
    err = j.agg(F.sum(F.abs(F.col("forecast_revenue") - F.col("a"))).alias("e"), F.sum(F.abs(F.col("n") - F.col("a"))).alias("ne")).first()
    assert err["e"] <= 0.9 * err["ne"], (err["e"], err["ne"])


def test_forecast_knows_last_years_season_and_the_weather(spark, sf0001):
    src = Sources(spark, sf0001)
    places = store_prefectures(src.stores, src.areas)
    days = src.stores.where("closed_on is null and opened_on < '2023-04-01'").limit(3).select(
        "store_id", F.explode(F.sequence(F.lit(dt.date(2023, 4, 1)), F.lit(dt.date(2025, 1, 31)))).alias("sale_date"))
    # Made-up sales: three times as much in February and March, half as much on days with rain.
    amount = F.when(F.month("sale_date").isin(2, 3), 300).otherwise(100) * F.when(F.col("precip_mm") > 0, 0.5).otherwise(1.0)
    vr = common.store_day_weather(days, places, src.weather).select("store_id", F.col("sale_date").alias("sold_at"), amount.alias("amount"))
    fc = learning.daily_forecast(vr, src.stores, src.areas, src.weather).where("forecast_revenue > 0")
    wet = common.store_day_weather(fc, places, src.weather).groupBy((F.col("precip_mm") > 0).alias("wet")).agg(F.avg("forecast_revenue").alias("f"))
    mean = {r.wet: r.f for r in wet.collect()}
    assert mean[False] > 200 and mean[True] < 0.8 * mean[False], mean


def test_member_segments_join_the_sales_once(spark):
    # Made-up members: half buy drinks often, half buy something else once.
    vr = spark.range(60).select(
        F.col("id").alias("receipt_id"), F.lit(1).alias("store_id"), F.when(F.col("id") < 50, F.col("id") % 5).otherwise(F.col("id")).alias("member_id"),
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("sold_at"), F.lit(100).cast("decimal(18,2)").alias("amount"))
    products = spark.createDataFrame([(i, c) for i, c in enumerate(CATEGORIES[:2])], "product_id bigint, category string")
    lines = vr.select("receipt_id", F.lit(1).alias("line_no"), (F.col("receipt_id") >= 50).cast("bigint").alias("product_id"),
                      F.col("amount").alias("subtotal"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    segments = learning.kmeans_segments(vr, lines.mapInArrow(counted, lines.schema), products, k=2).collect()
    groups = {(r.member_id < 5, r.segment) for r in segments}
    assert len(segments) == 15 and len(groups) == 2 and len({s for _, s in groups}) == 2
    assert read.value <= 2 * 60, "once to count the lines and once to join them"
