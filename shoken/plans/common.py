"""Shared business rules: valid receipts and lines, store and member locations, weather of a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoken.constants import SPAN_END, SPAN_START
from shoken.functions.parsing import normalize_weather_label
from shoken.functions.text import collapse_space, nfkc, trim_space
from shoken.operators.address import locate_addresses, normalized_address
from shoken.operators.dedup import first_per_key

LINES_PER_TASK = 500_000  # receipts or receipt lines that one task sorts, joins and collapses in memory


def ts_ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime, built from its text so no time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_business_span(ts: Column) -> Column:
    """True when a wall-clock timestamp falls on a business day of the span."""
    return (ts >= ts_ntz(f"{SPAN_START} 00:00:00")) & (ts < F.date_add(F.lit(SPAN_END), 1).cast("timestamp_ntz"))


def latest_receipt_copies(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id: the copy with the latest ingested_at, then the greatest source_file."""
    return first_per_key(receipts, ["receipt_id"], [F.col("ingested_at").desc(), F.col("source_file").desc()])


def first_receipt_copies(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id: its first arrival (earliest ingested_at, then smallest source_file)."""
    return first_per_key(receipts, ["receipt_id"], [F.col("ingested_at").asc(), F.col("source_file").asc()])


def receipt_is_valid(stores_known: Column | None = None) -> Column:
    cond = F.col("amount").isNotNull() & F.col("sold_at").isNotNull() & in_business_span(F.col("sold_at"))
    return cond if stores_known is None else cond & stores_known


def valid_receipts(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid receipts (VR): latest copy per receipt_id, at a known store, sold in the span, with an amount.

    Guests (NULL member_id) and returns (negative amounts) are kept.
    """
    return valid_copies(latest_receipt_copies(divided(receipts)), stores)


def valid_copies(latest: DataFrame, stores: DataFrame) -> DataFrame:
    """The valid ones among the latest copies of receipts."""
    kept = latest.where(receipt_is_valid())
    return kept.join(stores.select("store_id").where(F.col("store_id").isNotNull()).distinct(), "store_id", "left_semi")


def tasks_for_lines(lines: DataFrame) -> int:
    """The number of parts into which receipt lines are divided, so that no task gets more as the chain sells more."""
    return 1 + lines.count() // LINES_PER_TASK


def divided(rows: DataFrame, tasks: int | None = None, key=("receipt_id",)) -> DataFrame:
    """Receipts or lines divided by `key` into `tasks` parts, by default as many as the number of `rows` asks for.

    Adaptive execution alone merges parts up to a size in bytes, and rows take many times that size in memory.
    Up to one part per core, that is left to it.
    """
    tasks = tasks or tasks_for_lines(rows)
    return rows.repartition(tasks, *key) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def valid_lines(lines: DataFrame, vr: DataFrame, receipt_cols=("store_id",), bucketed: bool = False) -> DataFrame:
    """Lines of valid receipts, one per (receipt_id, line_no), with the receipt's columns.

    Joining first and collapsing copies after lets the collapse reuse the join's
    partitioning on receipt_id instead of shuffling the lines twice. Both sides are divided by
    the number of lines, unless `vr` is `bucketed`: then the lines follow its buckets.
    """
    vr = vr.select("receipt_id", *receipt_cols)
    if not bucketed:
        tasks = tasks_for_lines(lines)
        lines, vr = divided(lines, tasks), divided(vr, tasks)
    return lines.join(vr, "receipt_id", "inner").dropDuplicates(["receipt_id", "line_no"])


def product_category(products: DataFrame) -> DataFrame:
    """(product_id, category) with the category NFKC-folded and trimmed; blank becomes NULL."""
    cat = trim_space(nfkc(F.col("category")))
    return products.select("product_id", F.when(cat != "", cat).alias("category"))


def product_names(products: DataFrame) -> DataFrame:
    """(product_id, product_name) with names NFKC-folded and white space collapsed."""
    return products.select("product_id", collapse_space(nfkc(F.col("product_name"))).alias("product_name"))


def category_or_unknown(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `category` to lines; NULL product, unknown product or blank category give 'unknown'."""
    cats = product_category(products).dropDuplicates(["product_id"])
    out = lines.join(cats, "product_id", "left")
    return out.withColumn("category", F.coalesce(F.col("category"), F.lit("unknown")))


def located_stores(stores: DataFrame, areas: DataFrame) -> DataFrame:
    """Stores with the normalized address and the area it lies in (NULLs when not located)."""
    s = stores.withColumn("address", normalized_address(F.col("address")))
    located = locate_addresses(s, "address", areas)
    return s.join(located, "address", "left")


def member_areas(members: DataFrame, areas: DataFrame) -> DataFrame:
    """(member_id, area_code, prefecture, city, lat, lon) for located members.

    A member whose copies disagree takes the smallest area_code among its located copies.
    """
    m = members.select("member_id", normalized_address(F.col("address")).alias("_addr"))
    located = locate_addresses(m, "_addr", areas)
    per_member = m.join(located, "_addr", "inner").groupBy("member_id").agg(F.min("area_code").alias("area_code"))
    return per_member.join(areas.select("area_code", "prefecture", "city", "lat", "lon"), "area_code", "inner")


def latest_weather(weather: DataFrame) -> DataFrame:
    """One report per (obs_date, prefecture): the latest reported_at; labels normalized."""
    w = first_per_key(weather, ["obs_date", "prefecture"], [F.col("reported_at").desc()])
    return w.select(
        "obs_date",
        "prefecture",
        normalize_weather_label(F.col("weather")).alias("weather"),
        "temp_c",
        "precip_mm",
        "reported_at",
    )


def store_day_weather(store_days: DataFrame, store_prefecture: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach the day's weather to (store_id, sale_date) rows; label 'unknown' when missing."""
    lw = latest_weather(weather)
    out = store_days.join(store_prefecture, "store_id", "left")
    out = out.join(
        lw.withColumnRenamed("obs_date", "sale_date"),
        on=["sale_date", "prefecture"],
        how="left",
    )
    return out.withColumn("weather", F.coalesce(F.col("weather"), F.lit("unknown")))
