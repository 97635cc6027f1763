"""Learned enrichments: topic and category classifiers, churn propensity, forecasts, segments."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import RFormula, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.constants import CATEGORIES, SPAN_START, TOPICS
from shoken.functions.text import has_letter_or_digit, nfkc, trim_space
from shoken.operators.textmodel import crossfit_classify, keyword_hits
from shoken.plans import common
from shoken.plans.gold import store_prefectures
from shoken.plans.silver import build_silver_products
from shoken.sources.catalog import Workspace, ensure_checkpoint_dir, save_table, session_workspace
from shoken.sources.tables import Sources


# ---------------------------------------------------------------- text classifiers
# Indicative phrases per feedback topic, a prior for the topic model: assortment,
# price, service, store environment, parking, and other services.
TOPIC_LEXICON = {
    "品揃え": ("品揃え", "種類が多い", "種類がもっと", "置いてありません", "在庫", "品切れ", "欠品", "取り扱い", "見つかりました",
             "見つかりません", "商品が豊富"),
    "価格": ("価格", "値段", "高いと感じ", "安い", "値上げ", "セール", "割引", "お得", "ポイント還元", "金額", "料金"),
    "接客": ("店員", "接客", "対応", "親切", "不親切", "説明", "態度", "スタッフ", "返事", "待ち時間", "レジの待ち"),
    "店内環境": ("店内", "通路", "トイレ", "清潔", "案内表示", "売場", "明るい", "暗い", "整理", "歩きにくい", "見やすい"),
    "駐車場": ("駐車場", "駐車", "停められ", "停めやすい", "車", "軽トラ", "積み込み", "出口", "渋滞", "駐輪場"),
    "その他": ("アプリ", "配送", "チラシ", "ポイントカード", "ワークショップ", "ログイン", "予約", "問い合わせ窓口", "会員登録",
             "ネット注文"),
}


def feedback_topics(feedback: DataFrame, topics=TOPICS, folds: int = 5, keyword_weight: float = 100.0) -> DataFrame:
    """One topic per comment; NULL for contentless text.

    Two kinds of evidence are combined per topic: the log posterior of a naive
    Bayes model trained on staff labels (cross-fitted on a hash of the folded
    text, so a labelled row is never predicted by a model that saw its label,
    and equal texts get equal topics), and the number of topic phrases found in
    the text, weighted by `keyword_weight`. The phrases carry the comments with
    few labels; the model decides where phrases are absent or tied.
    """
    lexicon = {t: TOPIC_LEXICON.get(t, ()) for t in topics}
    text = trim_space(nfkc(F.col("body")))
    f = feedback.select("feedback_id", "topic_label", text.alias("_text"))
    content = f.where(F.col("_text").isNotNull() & has_letter_or_digit(F.col("_text")))
    pred = crossfit_classify(content, F.col("_text"), F.col("topic_label"), topics, F.col("_text"), folds,
                             smoothing=0.1, lexicon=lexicon, lexicon_weight=1.0)
    hits = F.array(*keyword_hits(F.col("_text"), lexicon))
    combined = F.zip_with("scores", hits, lambda s, h: s + F.lit(keyword_weight) * h)
    best = F.array_position(combined, F.array_max(combined)).cast("int")
    pred = pred.select("feedback_id", F.element_at(F.array(*[F.lit(t) for t in topics]), best).alias("topic"))
    return f.select("feedback_id").join(pred, "feedback_id", "left")


def classify_feedback_topics(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Write the Gold feedback table with its topic column, and return the topic of each comment."""
    src = Sources(spark, root)
    topics = feedback_topics(src.feedback)
    stored = save_table(src.feedback.join(topics, "feedback_id", "left"), ws or session_workspace(spark, "topics"), "gold", "gold_feedback",
                        comment="Customer feedback with a topic", column_comments={"topic": "Predicted topic"})
    return stored.select(*topics.columns)


def product_categories(products: DataFrame, categories=CATEGORIES, folds: int = 5) -> DataFrame:
    """Predict each product's category from its name and description; fill missing categories."""
    known = trim_space(nfkc(F.col("category")))
    known = F.when(F.array_contains(F.array(*[F.lit(c) for c in categories]), known), known)
    text = F.concat_ws(" ", F.col("product_name"), F.col("description"))
    p = products.select("product_id", "product_name", "description", known.alias("_known"))
    pred = crossfit_classify(p, text, F.col("_known"), categories, F.col("product_id"), folds)
    return pred.select(
        "product_id",
        F.col("predicted").alias("predicted_category"),
        F.coalesce(F.col("_known"), F.col("predicted")).alias("final_category"),
    )


def classify_product_categories(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Write Silver products with missing categories filled, and return the predicted and final categories."""
    src = Sources(spark, root)
    ensure_checkpoint_dir(spark)
    cats = product_categories(src.products).checkpoint()
    products = build_silver_products(src.products).drop("category")
    filled = products.join(cats.select("product_id", F.col("final_category").alias("category")), "product_id", "left")
    save_table(filled, ws or session_workspace(spark, "categories"), "silver", "silver_products",
               comment="Typed product master, categories filled",
               column_comments={"category": "Recorded category, or the predicted one when missing"})
    return cats


# ---------------------------------------------------------------- churn
def member_features(vr: DataFrame, as_of: dt.date, start: dt.date = SPAN_START) -> DataFrame:
    """RFM-style features per member from valid receipts dated start..as_of."""
    r = vr.where(F.col("member_id").isNotNull()).withColumn("_d", F.to_date("sold_at"))
    r = r.where(F.col("_d").between(F.lit(start), F.lit(as_of)))
    since = F.datediff(F.lit(as_of), F.col("_d"))
    return r.groupBy("member_id").agg(
        F.min(since).cast("double").alias("recency"),
        F.max(since).cast("double").alias("tenure"),
        F.log1p(F.count(F.lit(1))).alias("log_freq"),
        F.log1p(F.greatest(F.sum("amount").cast("double"), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.count(F.when(since < 90, 1))).alias("log_freq_90"),
        F.log1p(F.count(F.when(since < 180, 1))).alias("log_freq_180"),
        F.countDistinct("store_id").cast("double").alias("stores"),
    )


CHURN_FEATURES = ("recency", "tenure", "log_freq", "log_spend", "log_freq_90", "log_freq_180", "stores")


def churn_scores(vr: DataFrame, as_of: dt.date = dt.date(2024, 9, 30), horizon_months: int = 6) -> DataFrame:
    """Probability that each member active by `as_of` makes no purchase in the next `horizon_months`.

    The model is fitted one horizon earlier (features up to as_of - horizon,
    outcome over the following horizon), then applied to features up to as_of,
    so no outcome after as_of is used.
    """
    train_as_of = _months_before(as_of, horizon_months)

    def outcome(after: dt.date, until: dt.date):
        d = F.to_date("sold_at")
        buyers = vr.where(F.col("member_id").isNotNull() & (d > F.lit(after)) & (d <= F.lit(until)))
        return buyers.select("member_id").distinct().withColumn("_bought", F.lit(1.0))

    train = member_features(vr, train_as_of).join(outcome(train_as_of, as_of), "member_id", "left")
    train = train.withColumn("label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0))
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    now = member_features(vr, as_of)
    scored = model.transform(now)
    return scored.select("member_id", vector_to_array("probability")[1].alias("churn_probability"))


def _months_before(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    last = calendar.monthrange(y, m)[1]
    return dt.date(y, m, min(d.day, last))


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return churn_scores(common.valid_receipts(src.receipts, src.stores))


# ---------------------------------------------------------------- forecast
DAY_FEATURES = "relative ~ weekday + month + weather + temp_c + precip_mm + years"


def daily_forecast(vr: DataFrame, stores: DataFrame, areas: DataFrame, weather: DataFrame,
                   start: dt.date = dt.date(2025, 2, 1), end: dt.date = dt.date(2025, 3, 31),
                   train_end: dt.date = dt.date(2025, 1, 31), history_start: dt.date = SPAN_START) -> DataFrame:
    """Forecast each open store's daily revenue from its whole history, the calendar and the weather.

    A regression over all store-days up to `train_end` tells how weekday, month, weather and
    the years passed multiply revenue relative to the store's mean. The forecast is the store's
    median revenue, each day divided by its expected change, times the change expected for
    the day. Absolute error is minimized by a median, not a mean, and daily
    revenue is skewed (bulk buyers, returns, days without sales, which count as 0).
    Stores without history get 0.
    """
    ensure_checkpoint_dir(vr.sparkSession)
    rev = vr.groupBy("store_id", F.to_date("sold_at").alias("sale_date")).agg(F.sum("amount").cast("double").alias("rev"))
    dates = F.concat(F.sequence(F.lit(history_start), F.lit(train_end)), F.sequence(F.lit(start), F.lit(end)))
    days = stores.select("store_id", "opened_on", "closed_on", F.explode(dates).alias("sale_date")).where(
        (F.col("opened_on") <= F.col("sale_date")) & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.col("sale_date"))))
    days = common.store_day_weather(days.select("store_id", "sale_date"), store_prefectures(stores, areas), weather)
    # One row per store and day; a missing measurement counts as 0, its day has the weather "unknown".
    days = days.join(rev.where(F.col("sale_date") <= F.lit(train_end)), ["store_id", "sale_date"], "left").select(
        "store_id", "sale_date", F.coalesce("rev", F.lit(0.0)).alias("rev"),
        F.weekday("sale_date").cast("string").alias("weekday"), F.month("sale_date").cast("string").alias("month"),
        F.when(F.col("temp_c").isNull() | F.col("precip_mm").isNull(), "unknown").otherwise(F.col("weather")).alias("weather"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("temp_c", "precip_mm")],
        (F.datediff("sale_date", F.lit(history_start)) / 365.25).alias("years")).checkpoint()
    past = F.col("sale_date") <= F.lit(train_end)
    means = days.where(past).groupBy("store_id").agg(F.avg("rev").alias("mean")).where(F.col("mean") > 0)
    train = days.where(past).join(means, "store_id").withColumn("relative", F.greatest(F.col("rev") / F.col("mean"), F.lit(0.0)))
    target = days.where(F.col("sale_date") >= F.lit(start))
    if not train.take(1):
        return target.select("store_id", "sale_date", F.lit(0.0).alias("forecast_revenue"))
    model = Pipeline(stages=[RFormula(formula=DAY_FEATURES, handleInvalid="keep"),
                             GeneralizedLinearRegression(family="poisson", link="log", regParam=0.001)]).fit(train)
    change = F.col("prediction")
    levels = model.transform(train).groupBy("store_id").agg(F.percentile(F.col("rev") / change, 0.5).alias("level"))
    out = model.transform(target).join(levels, "store_id", "left")
    return out.select("store_id", "sale_date", (F.coalesce("level", F.lit(0.0)) * change).alias("forecast_revenue"))


def store_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return daily_forecast(common.valid_receipts(src.receipts, src.stores), src.stores, src.areas, src.weather)


# ---------------------------------------------------------------- segments
def kmeans_segments(vr: DataFrame, lines: DataFrame, products: DataFrame, k: int = 5, seed: int = 7,
                    as_of: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Cluster members on recency, frequency, spend and category mix (share of line revenue per category)."""
    feats = member_features(vr, as_of).select("member_id", "recency", "log_freq", "log_spend")
    vl = common.category_or_unknown(common.valid_lines(lines, vr.where("member_id is not null"), ("member_id",)), products)
    cats = list(CATEGORIES)
    mix = vl.groupBy("member_id").pivot("category", cats).agg(F.sum(F.greatest(F.col("subtotal"), F.lit(0)).cast("double")))
    mix = mix.fillna(0.0, subset=cats)
    total = sum((F.col(c) for c in cats), F.lit(0.0))
    mix = mix.select("member_id", *[F.when(total > 0, F.col(c) / total).otherwise(0.0).alias(f"mix_{i}") for i, c in enumerate(cats)])
    # Scaling, clustering and the result each read the members: the sales behind them are joined only once.
    ensure_checkpoint_dir(vr.sparkSession)
    data = feats.join(mix, "member_id", "left").fillna(0.0).checkpoint()
    cols = ["recency", "log_freq", "log_spend"] + [f"mix_{i}" for i in range(len(cats))]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(data)
    out = model.transform(data)
    return out.select(
        "member_id", F.col("segment").cast("int").alias("segment"),
        F.col("recency").cast("int").alias("recency_days"), F.expm1("log_freq").cast("bigint").alias("frequency"),
        F.expm1("log_spend").alias("spend"),
    )


def member_kmeans_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    src = Sources(spark, root)
    return kmeans_segments(common.valid_receipts(src.receipts, src.stores), src.receipt_lines, src.products, k)
