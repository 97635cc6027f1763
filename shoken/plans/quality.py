"""Data-quality reports: key checks, cast failures, duplicates, rejects, late arrivals, reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoken.constants import SPAN_END, SPAN_START
from shoken.functions.parsing import parse_list_price, parse_multi_format_date
from shoken.plans import common
from shoken.plans.oracle_common import STORE_AREA_CTE as _SA
from shoken.plans.oracle_common import VALID_LINES_CTE as _VL
from shoken.plans.oracle_common import folded_trim
from shoken.plans.oracle_common import VALID_RECEIPTS_CTE as _VR
from shoken.plans.silver import build_silver_products
from shoken.sources.catalog import Workspace, apply_comments, register_external, session_workspace
from shoken.sources.tables import Sources, table_path

# Primary key of each source table.
PRIMARY_KEYS = {
    "areas": ("area_code",),
    "stores": ("store_id",),
    "products": ("product_id",),
    "facilities": ("facility_id",),
    "feedback": ("feedback_id",),
    "members": ("member_id",),
    "receipts": ("receipt_id",),
    "receipt_lines": ("receipt_id", "line_no"),
    "weather": ("obs_date", "prefecture"),
    "member_changes": ("member_id", "version"),
}

# Foreign keys as (name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("receipts.store_id", "receipts", "store_id", "stores", "store_id"),
    ("members.home_store_id", "members", "home_store_id", "stores", "store_id"),
    ("member_changes.home_store_id", "member_changes", "home_store_id", "stores", "store_id"),
    ("facilities.nearest_store_id", "facilities", "nearest_store_id", "stores", "store_id"),
    ("feedback.store_id", "feedback", "store_id", "stores", "store_id"),
    ("receipts.member_id", "receipts", "member_id", "members", "member_id"),
    ("feedback.member_id", "feedback", "member_id", "members", "member_id"),
    ("receipt_lines.product_id", "receipt_lines", "product_id", "products", "product_id"),
    ("receipt_lines.receipt_id", "receipt_lines", "receipt_id", "receipts", "receipt_id"),
)


def _key_text(df: DataFrame, col: str):
    t = dict(df.dtypes)[col]
    if t == "date":
        return F.date_format(F.col(col), "yyyy-MM-dd")
    return F.col(col).cast("string")


def primary_key_violations(name: str, df: DataFrame, keys) -> DataFrame:
    """Repeated key values with their row counts, plus one row counting keys with a NULL component."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    text = F.concat_ws("|", *[_key_text(df, k) for k in keys])
    k = df.select(any_null.alias("_null"), text.alias("key_value"))
    grouped = k.groupBy("_null", F.when(~F.col("_null"), F.col("key_value")).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    bad = grouped.where(F.col("_null") | (F.col("rows") > 1))
    return bad.select(F.lit(name).alias("table_name"), "key_value", "rows")


def check_primary_keys_of(tables: dict[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    parts = [primary_key_violations(n, tables[n], k) for n, k in keys.items() if n in tables]
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Violations of the primary keys, which are declared as properties of tables over the source files."""
    src = Sources(spark, root)
    ws = ws or session_workspace(spark, "keys")
    for name, key in PRIMARY_KEYS.items():
        full = register_external(spark, ws, "raw", name, table_path(root, name))
        apply_comments(spark, full, properties={"primary_key": ",".join(key)})
    return check_primary_keys_of({n: src.table(n) for n in PRIMARY_KEYS})


def foreign_key_violations(fk_name: str, child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    counts = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pcol).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(parents, "key_value", "left_anti").select(F.lit(fk_name).alias("fk_name"), F.col("key_value").cast("bigint"), "rows")


def check_foreign_keys_of(tables: dict[str, DataFrame], fks=FOREIGN_KEYS) -> DataFrame:
    parts = [foreign_key_violations(n, tables[c], cc, tables[p], pc) for n, c, cc, p, pc in fks]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    names = {t for fk in FOREIGN_KEYS for t in (fk[1], fk[3])}
    return check_foreign_keys_of({n: src.table(n) for n in names})


def cast_errors(members: DataFrame, products: DataFrame) -> DataFrame:
    """Source values that fail type conversion, with the raw text and the number of rows carrying them."""
    _, date_err = parse_multi_format_date(F.col("registered_on"))
    m = members.where(date_err).select(
        F.lit("members").alias("table_name"), F.col("member_id").alias("row_key"),
        F.lit("registered_on").alias("column_name"), F.col("registered_on").alias("raw_value"),
    )
    _, price_err = parse_list_price(F.col("unit_price"))
    p = products.where(price_err).select(
        F.lit("products").alias("table_name"), F.col("product_id").alias("row_key"),
        F.lit("unit_price").alias("column_name"), F.col("unit_price").alias("raw_value"),
    )
    return m.unionByName(p).groupBy("table_name", "row_key", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def cast_errors_report(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return cast_errors(src.members, src.products)


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts delivered more than once: copies, files, whether business values disagree, arrival span."""
    business = F.struct("store_id", "member_id", "sold_at", "amount", "payment", "register_no")
    g = receipts.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        (F.count_distinct(business) > 1).alias("conflicting"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return g.where(F.col("copies") > 1)


def duplicate_receipts_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_receipts(Sources(spark, root).receipts)


def rejects_by_file(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Per landed file: rows and the Silver reject reasons, each counted independently."""
    known = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    r = receipts.join(known, "store_id", "left")
    missing_store = F.col("store_id").isNull()
    unknown_store = F.col("store_id").isNotNull() & F.col("_known").isNull()
    bad_sold = F.col("sold_at").isNull() | ~common.in_business_span(F.col("sold_at"))
    missing_amount = F.col("amount").isNull()

    def n(c):
        return F.count(F.when(c, 1)).cast("bigint")

    return r.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        n(missing_store | unknown_store | bad_sold | missing_amount).alias("rejected"),
        n(missing_store).alias("missing_store"),
        n(unknown_store).alias("unknown_store"),
        n(bad_sold).alias("bad_sold_at"),
        n(missing_amount).alias("missing_amount"),
    )


def receipt_rejects_by_file(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return rejects_by_file(src.receipts, src.stores)


def hours_between(start, end):
    """(end - start) in hours as a fraction, for wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)


def late_arrivals(receipts: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per recorded store and sale month: receipts whose first arrival came more than a day after the sale."""
    first = common.first_receipt_copies(receipts).where(F.col("store_id").isNotNull() & F.col("sold_at").isNotNull())
    first = first.withColumn("_delay", hours_between(F.col("sold_at"), F.col("ingested_at")))
    g = first.groupBy("store_id", F.trunc("sold_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(F.col("_delay") > late_hours, 1)).cast("bigint").alias("late"),
        F.max("_delay").alias("max_delay_hours"),
    )
    return g.select("store_id", "month", "receipts", "late", (F.col("late") / F.col("receipts")).alias("late_share"), "max_delay_hours")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(Sources(spark, root).receipts)


def amount_reconciliation(vr: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid receipts whose amount differs from the sum of their valid line subtotals."""
    vl = common.valid_lines(lines, vr)
    per = vl.groupBy("receipt_id").agg(F.sum("subtotal").alias("_tot"), F.count(F.lit(1)).alias("_n"))
    r = vr.select("receipt_id", "store_id", "amount").join(per, "receipt_id", "left")
    r = r.select(
        "receipt_id", "store_id", "amount",
        F.coalesce("_tot", F.lit(0)).cast("decimal(28,2)").alias("lines_total"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_count"),
    )
    r = r.where(F.col("amount") != F.col("lines_total"))
    return r.select("receipt_id", "store_id", "amount", "lines_total",
                    (F.col("amount") - F.col("lines_total")).cast("decimal(29,2)").alias("difference"), "line_count")


def receipt_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return amount_reconciliation(common.valid_receipts(src.receipts, src.stores), src.receipt_lines)


def price_check(vl: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with valid lines: list price, lines sold below and above it, unit-price range."""
    lp = build_silver_products(products).select("product_id", "list_price").where(F.col("list_price").isNotNull())
    lp = lp.dropDuplicates(["product_id"])
    out = vl.join(lp, "product_id").groupBy("product_id", "list_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("unit_price") < F.col("list_price"), 1)).cast("bigint").alias("below_list"),
        F.count(F.when(F.col("unit_price") > F.col("list_price"), 1)).cast("bigint").alias("above_list"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )
    return out.select("product_id", "list_price", "lines", "below_list", "above_list", "min_unit_price", "max_unit_price")


def price_consistency(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    vl = common.valid_lines(src.receipt_lines, common.valid_receipts(src.receipts, src.stores))
    return price_check(vl, src.products)


def coverage_gaps(weather: DataFrame, stores: DataFrame, areas: DataFrame, vr: DataFrame,
                  start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Days on which a prefecture with stores has no weather row, with the stores and receipts affected."""
    loc = common.located_stores(stores, areas).where(F.col("prefecture").isNotNull()).select("store_id", "prefecture")
    prefs = loc.groupBy("prefecture").agg(F.count(F.lit(1)).alias("stores"))
    days = prefs.select("prefecture", "stores", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("obs_date"))
    reported = weather.select("obs_date", "prefecture").distinct()
    gaps = days.join(reported, ["obs_date", "prefecture"], "left_anti")
    sales = vr.join(loc, "store_id").groupBy("prefecture", F.to_date("sold_at").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("receipts")
    )
    out = gaps.join(sales, ["prefecture", "obs_date"], "left")
    return out.select("prefecture", "obs_date", "stores", F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"))


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return coverage_gaps(src.weather, src.stores, src.areas, common.valid_receipts(src.receipts, src.stores))


# ---------------------------------------------------------------- reference SQL (DuckDB)
DUPLICATE_RECEIPTS_SQL = """
SELECT receipt_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT (store_id, member_id, sold_at, amount, payment, register_no)) > 1 AS conflicting,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM receipts GROUP BY receipt_id HAVING count(*) > 1
"""

REJECTS_BY_FILE_SQL = """
WITH r AS (
  SELECT source_file,
    store_id IS NULL AS ms,
    store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores) AS us,
    sold_at IS NULL OR sold_at < TIMESTAMP '2023-04-01' OR sold_at >= TIMESTAMP '2025-04-01' AS bs,
    amount IS NULL AS ma
  FROM receipts)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE ms OR us OR bs OR ma) AS rejected,
  count(*) FILTER (WHERE ms) AS missing_store, count(*) FILTER (WHERE us) AS unknown_store,
  count(*) FILTER (WHERE bs) AS bad_sold_at, count(*) FILTER (WHERE ma) AS missing_amount
FROM r GROUP BY source_file
"""

LATE_ARRIVALS_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY ingested_at, source_file) AS rn FROM receipts) WHERE rn = 1),
d AS (SELECT store_id, date_trunc('month', sold_at)::DATE AS month,
  (epoch_us(ingested_at) - epoch_us(sold_at)) / 3.6e9 AS delay
  FROM f WHERE store_id IS NOT NULL AND sold_at IS NOT NULL)
SELECT store_id, month, count(*) AS receipts, count(*) FILTER (WHERE delay > 24) AS late,
  (count(*) FILTER (WHERE delay > 24))::DOUBLE / count(*) AS late_share, max(delay) AS max_delay_hours
FROM d GROUP BY ALL
"""

AMOUNT_RECONCILIATION_SQL = f"""
WITH {_VR}, {_VL},
t AS (SELECT receipt_id, sum(subtotal) AS tot, count(*) AS n FROM vl GROUP BY receipt_id)
SELECT vr.receipt_id, vr.store_id, vr.amount, coalesce(t.tot, 0) AS lines_total,
  vr.amount - coalesce(t.tot, 0) AS difference, coalesce(t.n, 0) AS line_count
FROM vr LEFT JOIN t USING (receipt_id) WHERE vr.amount <> coalesce(t.tot, 0)
"""

FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS fk_name, {cc} AS key_value, count(*) AS rows FROM {c}
    WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"""
    for n, c, cc, p, pc in FOREIGN_KEYS
)

PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, key_value, count(*) AS rows FROM (
      SELECT {' || '.join(("strftime(" + k + ", '%Y-%m-%d')") if k == 'obs_date' else (k + "::VARCHAR") for k in ks).replace(' || ', " || '|' || ")} AS key_value
      FROM {t} WHERE {' AND '.join(k + ' IS NOT NULL' for k in ks)}) GROUP BY key_value HAVING count(*) > 1
    UNION ALL
    SELECT '{t}', NULL, count(*) FROM {t} WHERE {' OR '.join(k + ' IS NULL' for k in ks)} HAVING count(*) > 0"""
    for t, ks in PRIMARY_KEYS.items()
)


# Reference SQL below also needs the `nfkc` function (see oracle_common).
_PRICE = "round(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(nfkc(unit_price), '\\s+', '', 'g'), '^¥', ''), ',', '', 'g') AS DECIMAL(38,12)), 2)::DECIMAL(18,2)"

PRICE_CONSISTENCY_SQL = f"""
WITH {_VR}, {_VL},
lp AS (SELECT product_id, {_PRICE} AS list_price FROM products)
SELECT vl.product_id, lp.list_price, count(*) AS lines, count(*) FILTER (WHERE unit_price < list_price) AS below_list,
  count(*) FILTER (WHERE unit_price > list_price) AS above_list, min(unit_price) AS min_unit_price,
  max(unit_price) AS max_unit_price
FROM vl JOIN lp USING (product_id) WHERE lp.list_price IS NOT NULL GROUP BY ALL
"""

_REG_T = folded_trim("registered_on")
CAST_ERRORS_SQL = f"""
WITH m AS (SELECT member_id, registered_on, {_REG_T} AS t FROM members),
mbad AS (SELECT * FROM m WHERE t IS NOT NULL AND t <> '' AND CASE
    WHEN t ~ '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_strptime(t, '%Y-%m-%d')
    WHEN t ~ '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$' THEN try_strptime(t, '%Y/%m/%d')
    WHEN t ~ '^[0-9]{{4}}年[0-9]{{1,2}}月[0-9]{{1,2}}日$' THEN try_strptime(t, '%Y年%m月%d日')
    WHEN t ~ '^[0-9]{{8}}$' THEN try_strptime(t, '%Y%m%d') END IS NULL),
pbad AS (SELECT product_id, unit_price FROM products
         WHERE unit_price IS NOT NULL AND {folded_trim('unit_price')} <> '' AND {_PRICE} IS NULL)
SELECT 'members' AS table_name, member_id AS row_key, 'registered_on' AS column_name, registered_on AS raw_value,
  count(*) AS occurrences FROM mbad GROUP BY ALL
UNION ALL
SELECT 'products', product_id, 'unit_price', unit_price, count(*) FROM pbad GROUP BY ALL
"""

WEATHER_GAPS_SQL = f"""
WITH {_VR}, {_SA},
sp AS (SELECT sa.store_id, a.prefecture FROM store_area sa JOIN areas a ON a.area_code = sa.area_code),
p AS (SELECT prefecture, count(*) AS stores FROM sp GROUP BY prefecture),
d AS (SELECT p.*, day::DATE AS obs_date FROM p, range(DATE '2023-04-01', DATE '2025-04-01', INTERVAL 1 DAY) AS t(day)),
g AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.obs_date = d.obs_date AND w.prefecture = d.prefecture))
SELECT g.prefecture, g.obs_date, g.stores,
  (SELECT count(*) FROM vr JOIN sp USING (store_id) WHERE sp.prefecture = g.prefecture AND vr.sold_at::DATE = g.obs_date) AS receipts
FROM g
"""
