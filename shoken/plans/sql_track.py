"""The Silver and Gold tables in Spark SQL, for teams that work in SQL.

Each table is one statement. `{name}` in a statement reads a source table or the result of
another statement, and the statements run in the order that follows from this. They can be
changed and run alone with `sql_transform`. `sql_track_refresh` builds all tables from the
Bronze layer, stores them beside those of the DataFrame jobs and compares the two row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from graphlib import TopologicalSorter
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from shoken.constants import EARTH_RADIUS_M, SPAN_END, SPAN_START
from shoken.operators.differences import row_differences
from shoken.plans import common
from shoken.plans.pipeline import Steps, medallion_refresh
from shoken.sources.catalog import Workspace, session_workspace
from shoken.sources.schemas import columns_of
from shoken.sources.tables import SOURCE_TABLES

# Functions that the statements share. White space includes Unicode separators.
FUNCTIONS = (
    """shoken_fold(t STRING) RETURNS STRING
    RETURN CASE WHEN t IS NOT NULL THEN reflect('com.ibm.icu.text.Normalizer', 'compose', t, true) END""",
    r"""shoken_trim(t STRING) RETURNS STRING
    RETURN regexp_replace(t, r'^[\s\p{Z}]+|[\s\p{Z}]+$', '')""",
    r"""shoken_one_space(t STRING) RETURNS STRING
    RETURN regexp_replace(regexp_replace(t, r'^[\s\p{Z}]+|[\s\p{Z}]+$', ''), r'[\s\p{Z}]+', ' ')""",
    r"""shoken_no_space(t STRING) RETURNS STRING
    RETURN regexp_replace(t, r'[\s\p{Z}]+', '')""",
    f"""shoken_distance_m(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS BIGINT
    RETURN CASE WHEN lat1 + lon1 + lat2 + lon2 IS NOT NULL THEN CAST(floor(0.5D + {2 * EARTH_RADIUS_M}D * asin(sqrt(least(1D,
      pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))))
      AS BIGINT) END""",
)

# Steps that several tables read; they are not stored.
SHARED = {
    # The area of each address: the one whose prefecture and city are its longest beginning.
    "address_areas": """
WITH names AS (SELECT area_code, prefecture, city, concat(prefecture, city) AS name FROM {areas}),
addresses AS (
  SELECT DISTINCT address FROM (
    SELECT shoken_no_space(shoken_fold(address)) AS address FROM {stores}
    UNION ALL SELECT shoken_no_space(shoken_fold(address)) FROM {members})
  WHERE address IS NOT NULL),
beginnings AS (
  SELECT address, left(address, size) AS name
  FROM (SELECT address, (SELECT collect_set(length(name)) FROM names) AS sizes FROM addresses)
  LATERAL VIEW explode(sizes) AS size
  WHERE size <= length(address))
SELECT address, best.area_code, best.prefecture, best.city
FROM (SELECT address, min_by(struct(area_code, prefecture, city), struct(-length(name), area_code)) AS best
      FROM beginnings JOIN names USING (name) GROUP BY address)
""",
    # The home of each located member; of several, the one with the smallest area code.
    "member_homes": """
SELECT h.member_id, a.prefecture, a.city, a.lat, a.lon
FROM (SELECT m.member_id, min(l.area_code) AS area_code
      FROM (SELECT member_id, shoken_no_space(shoken_fold(address)) AS address FROM {members}) m
      JOIN {address_areas} l USING (address) GROUP BY m.member_id) h
JOIN {areas} a USING (area_code)
""",
    "store_members": """
SELECT store_id, member_id, count(*) AS sales_count, sum(amount) AS revenue
FROM {silver_receipts} WHERE member_id IS NOT NULL GROUP BY store_id, member_id
""",
    # Scores of 1 to 5 for each value: by the share of members with a worse one. Values are counted first, and
    # ranked within steps of 1000, so no task sorts all members.
    "rfm_scores": """
WITH counted AS (
  SELECT measure, value, floor(value / 1000) AS step, count(*) AS n
  FROM (SELECT stack(3, 'r', CAST(-recency_days AS DECIMAL(28,2)), 'f', CAST(frequency AS DECIMAL(28,2)), 'm', monetary)
          AS (measure, value) FROM {gold_rfm_metrics})
  GROUP BY measure, value),
steps AS (
  SELECT measure, step, sum(n) OVER (PARTITION BY measure ORDER BY step) - n AS below, sum(n) OVER (PARTITION BY measure) AS total
  FROM (SELECT measure, step, sum(n) AS n FROM counted GROUP BY measure, step))
SELECT measure, value, CAST(1 + 5 * (below + worse) DIV total AS INT) AS score
FROM (SELECT *, sum(n) OVER (PARTITION BY measure, step ORDER BY value) - n AS worse FROM counted)
JOIN steps USING (measure, step)
""",
}

SILVER = {
    "silver_stores": """
SELECT s.store_id, s.store_name, s.place AS address, l.prefecture, l.city, l.area_code, s.lat, s.lon,
  s.floor_area_m2, s.parking_spaces, s.opened_on, s.closed_on
FROM (SELECT *, shoken_no_space(shoken_fold(address)) AS place FROM {stores}) s
LEFT JOIN {address_areas} l ON l.address = s.place
""",
    "silver_products": """
SELECT product_id, jan_code, shoken_one_space(shoken_fold(product_name)) AS product_name,
  nullif(shoken_one_space(shoken_fold(category)), '') AS category, list_price,
  list_price IS NULL AND coalesce(price_text, '') <> '' AS price_error, description
FROM (SELECT *, CAST(round(try_cast(replace(regexp_replace(price_text, '^¥', ''), ',', '') AS DECIMAL(38,12)), 2)
               AS DECIMAL(18,2)) AS list_price
      FROM (SELECT *, shoken_no_space(shoken_fold(unit_price)) AS price_text FROM {products}))
""",
    "silver_members": """
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY phone NULLS LAST, email NULLS LAST, address NULLS LAST,
    member_name NULLS LAST, registered_on NULLS LAST, birth_year NULLS LAST, home_store_id NULLS LAST) AS copy
  FROM {members}),
folded AS (
  SELECT *, shoken_no_space(shoken_fold(address)) AS place, shoken_trim(shoken_fold(registered_on)) AS day
  FROM copies WHERE copy = 1),
dated AS (
  SELECT *, coalesce(try_to_date(day, 'yyyy-MM-dd'), try_to_date(day, 'yyyy/M/d'), try_to_date(day, 'yyyy年M月d日'),
    try_to_date(day, 'yyyyMMdd')) AS registered FROM folded)
SELECT m.member_id, shoken_one_space(shoken_fold(m.member_name)) AS member_name,
  CASE WHEN m.place NOT IN ('', '不明') THEN m.place END AS address, l.prefecture, l.city, l.area_code,
  nullif(regexp_replace(shoken_fold(m.phone), '[^0-9]', ''), '') AS phone, lower(shoken_trim(m.email)) AS email,
  nullif(m.birth_year, 1900) AS birth_year, s.store_id AS home_store_id, m.registered AS registered_on,
  m.registered IS NULL AND coalesce(m.day, '') <> '' AS date_error
FROM dated m
LEFT JOIN {address_areas} l ON l.address = m.place
LEFT JOIN (SELECT DISTINCT store_id FROM {stores}) s ON s.store_id = m.home_store_id
""",
    "silver_receipts": """
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY ingested_at DESC, source_file DESC) AS copy FROM {receipts})
SELECT r.receipt_id, r.store_id, s.store_name, r.member_id,
  CASE WHEN r.member_id IS NOT NULL THEN m.member_id IS NOT NULL END AS member_known,
  r.sold_at, to_date(r.sold_at) AS sale_date, weekday(r.sold_at) + 1 AS weekday, hour(r.sold_at) AS hour, r.amount,
  shoken_trim(shoken_fold(r.payment)) AS payment, r.ingested_at
FROM copies r
JOIN (SELECT store_id, min(store_name) AS store_name FROM {stores} GROUP BY store_id) s ON s.store_id = r.store_id
LEFT JOIN (SELECT DISTINCT member_id FROM {members}) m ON m.member_id = r.member_id
WHERE r.copy = 1 AND r.amount IS NOT NULL AND to_date(r.sold_at) BETWEEN :span_start AND :span_end
""",
    "silver_receipt_lines": """
SELECT l.receipt_id, l.line_no, l.product_id, p.product_name, p.category, l.quantity, l.unit_price, l.subtotal,
  r.sold_at, r.sale_date, r.store_id, r.member_id
FROM (SELECT DISTINCT * FROM {receipt_lines}) l
JOIN {silver_receipts} r ON r.receipt_id = l.receipt_id
LEFT JOIN {silver_products} p ON p.product_id = l.product_id
""",
    "silver_weather": """
SELECT obs_date, prefecture, CASE label WHEN '晴' THEN '晴れ' WHEN 'くもり' THEN '曇り' ELSE label END AS weather,
  temp_c, precip_mm, reported_at
FROM (SELECT *, shoken_trim(weather) AS label,
        row_number() OVER (PARTITION BY obs_date, prefecture ORDER BY reported_at DESC) AS copy FROM {weather})
WHERE copy = 1
""",
    "silver_member_merge": """
SELECT member_id, member_name, address, phone, email, home_store_id, version, committed_at
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY version DESC) AS age FROM {member_changes})
WHERE age = 1 AND op <> 'delete'
""",
}

GOLD = {
    "gold_store_summary": """
WITH sales AS (
  SELECT store_id, count(*) AS n, count(DISTINCT member_id) AS members, sum(amount) AS revenue
  FROM {silver_receipts} GROUP BY store_id)
SELECT s.store_id, s.store_name, coalesce(a.n, 0) AS sales_count, coalesce(a.members, 0) AS member_count,
  CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS revenue,
  CAST(a.revenue AS DOUBLE) / a.n AS mean_ticket,
  CAST(coalesce(a.revenue, 0) AS DOUBLE) / nullif(s.floor_area_m2, 0) AS revenue_per_m2,
  CAST(coalesce(a.revenue, 0) AS DOUBLE) / nullif(s.parking_spaces, 0) AS revenue_per_parking,
  rank() OVER (ORDER BY coalesce(a.revenue, 0) DESC) AS revenue_rank
FROM {stores} s LEFT JOIN sales a ON a.store_id = s.store_id
""",
    "gold_trade_area_origins": """
WITH cities AS (
  SELECT s.store_id, h.prefecture, h.city, count(*) AS members, CAST(sum(s.revenue) AS DECIMAL(28,2)) AS revenue
  FROM {store_members} s JOIN {member_homes} h ON h.member_id = s.member_id GROUP BY s.store_id, h.prefecture, h.city),
sums AS (
  SELECT *, sum(revenue) OVER (PARTITION BY store_id) AS total,
    sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, prefecture, city
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - revenue AS larger
  FROM cities)
SELECT store_id, prefecture, city, members, revenue, CAST(revenue AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS share,
  CASE WHEN total = 0 THEN 'fringe' WHEN larger < 0.7 * total THEN 'primary' WHEN larger < 0.9 * total THEN 'secondary'
    ELSE 'fringe' END AS tier
FROM sums
""",
    "gold_trade_area_rings": """
WITH distances AS (
  SELECT m.*, shoken_distance_m(h.lat, h.lon, s.lat, s.lon) AS distance
  FROM {store_members} m LEFT JOIN {member_homes} h ON h.member_id = m.member_id LEFT JOIN {stores} s ON s.store_id = m.store_id),
bands AS (
  SELECT store_id, CASE WHEN distance IS NULL THEN 'unknown' WHEN distance < 3000 THEN '0-3000' WHEN distance < 5000 THEN '3000-5000'
      WHEN distance < 10000 THEN '5000-10000' ELSE '10000+' END AS band,
    count(*) AS members, sum(sales_count) AS sales_count, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM distances GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS share FROM bands
""",
    "gold_category_sales": """
WITH categories AS (SELECT product_id, nullif(shoken_trim(shoken_fold(category)), '') AS category FROM {products}),
sales AS (
  SELECT l.store_id, coalesce(c.category, 'unknown') AS category, sum(l.quantity) AS quantity,
    CAST(sum(l.subtotal) AS DECIMAL(28,2)) AS revenue
  FROM {silver_receipt_lines} l LEFT JOIN categories c ON c.product_id = l.product_id GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS share FROM sales
""",
    "gold_monthly_store_sales": """
SELECT store_id, trunc(sale_date, 'MM') AS month, count(*) AS sales_count, count(DISTINCT member_id) AS member_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(amount) AS DOUBLE) / count(*) AS mean_ticket
FROM {silver_receipts} GROUP BY 1, 2
""",
    "gold_weather_sales": """
WITH days AS (SELECT store_id, sale_date, sum(amount) AS revenue FROM {silver_receipts} GROUP BY store_id, sale_date),
kinds AS (
  SELECT d.store_id, coalesce(w.weather, 'unknown') AS weather, count(*) AS days, sum(d.revenue) AS revenue,
    avg(CAST(w.temp_c AS DOUBLE)) AS mean_temp_c, avg(CAST(w.precip_mm AS DOUBLE)) AS mean_precip_mm
  FROM days d LEFT JOIN {silver_stores} s ON s.store_id = d.store_id
  LEFT JOIN {silver_weather} w ON w.obs_date = d.sale_date AND w.prefecture = s.prefecture
  GROUP BY 1, 2),
means AS (
  SELECT *, CAST(revenue AS DOUBLE) / days AS revenue_per_day, CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE)
    / sum(days) OVER (PARTITION BY store_id) AS mean_day FROM kinds)
SELECT store_id, weather, days, revenue_per_day, revenue_per_day / nullif(mean_day, 0) - 1 AS lift, mean_temp_c, mean_precip_mm
FROM means
""",
    "gold_facility_profile": """
SELECT nearest_store_id, facility_type, count(*) AS facilities, min(distance) AS min_distance_m, avg(distance) AS mean_distance_m
FROM (SELECT f.nearest_store_id, f.facility_type, shoken_distance_m(f.lat, f.lon, s.lat, s.lon) AS distance
      FROM {facilities} f JOIN {stores} s ON s.store_id = f.nearest_store_id)
GROUP BY nearest_store_id, facility_type
""",
    "gold_home_store_flow": """
WITH homes AS (SELECT member_id, min(home_store_id) AS home_store_id FROM {members} GROUP BY member_id),
flows AS (
  SELECT h.home_store_id, m.store_id, count(*) AS members, sum(m.sales_count) AS sales_count,
    CAST(sum(m.revenue) AS DECIMAL(28,2)) AS revenue
  FROM {store_members} m JOIN homes h ON h.member_id = m.member_id
  WHERE h.home_store_id IN (SELECT store_id FROM {stores}) GROUP BY h.home_store_id, m.store_id)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY home_store_id) AS DOUBLE), 0) AS share FROM flows
""",
    "gold_rfm_metrics": """
SELECT member_id, max(sale_date) AS last_purchase, datediff(:as_of, max(sale_date)) AS recency_days, count(*) AS frequency,
  CAST(sum(amount) AS DECIMAL(28,2)) AS monetary
FROM {silver_receipts} WHERE member_id IS NOT NULL AND sale_date <= :as_of GROUP BY member_id
""",
    "gold_rfm_segments": """
WITH scored AS (
  SELECT m.member_id, r.score AS r_score, f.score AS f_score, s.score AS m_score
  FROM {gold_rfm_metrics} m
  JOIN {rfm_scores} r ON r.measure = 'r' AND r.value = -m.recency_days
  JOIN {rfm_scores} f ON f.measure = 'f' AND f.value = m.frequency
  JOIN {rfm_scores} s ON s.measure = 'm' AND s.value = m.monetary)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champion' WHEN r_score >= 3 AND f_score >= 3 THEN 'loyal'
    WHEN r_score >= 3 THEN 'occasional' WHEN f_score >= 3 THEN 'at_risk' ELSE 'dormant' END AS segment
FROM scored
""",
}


def sql_transform(spark: SparkSession, sql: str, tables: dict[str, DataFrame], params: dict | None = None) -> DataFrame:
    """Run one SQL step; `{name}` placeholders refer to `tables`, `:name` markers to `params`."""
    return spark.sql(sql, args=params or {}, **{name: tables[name] for name in _reads(sql)})


def _reads(sql: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(sql) if name}


def typed_source(spark: SparkSession, table: str, bronze: DataFrame) -> DataFrame:
    """A Bronze table with its declared types; text that does not fit becomes NULL."""
    columns = ", ".join(f"try_cast({name} AS {kind}) AS {name}" for name, kind in columns_of(table))
    return sql_transform(spark, f"SELECT {columns} FROM {{{table}}}", {table: bronze})


def build_tables(spark: SparkSession, sources: dict[str, DataFrame], store: Callable[[str, Callable[[], DataFrame]], DataFrame],
                 as_of: dt.date = SPAN_END) -> dict[str, DataFrame]:
    """Run all statements over the typed `sources`, each after those it reads.

    `store(name, build)` keeps a Silver or Gold table and returns the rows that later statements read.
    """
    for function in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")
    params = {"span_start": SPAN_START, "span_end": SPAN_END, "as_of": as_of}
    statements = {**SHARED, **SILVER, **GOLD}
    tables = dict(sources)
    for name in TopologicalSorter({n: _reads(sql) for n, sql in statements.items()}).static_order():
        if name in statements:
            def build(sql: str = statements[name]) -> DataFrame:
                return sql_transform(spark, sql, tables, params)
            tables[name] = build() if name in SHARED else store(name, build)
    return {name: tables[name] for name in (*SILVER, *GOLD)}


def sql_track_refresh(spark: SparkSession, root: str, ws: Workspace | None = None, run: str = "default") -> DataFrame:
    """Build every Silver and Gold table in SQL and compare it with the table of the DataFrame jobs.

    The DataFrame jobs run first, unless `run` has finished in the workspace. The SQL tables are stored in the
    layers `sql_silver` and `sql_gold`. One row per table (layer, table_name, rows, missing_rows, extra_rows): the
    last two count rows that the SQL table lacks or has too many.
    """
    ws = ws or session_workspace(spark, "sql_track")
    counts = {r["table_name"]: r["rows"] for r in medallion_refresh(spark, root, ws, run).where("layer <> 'bronze'").collect()}
    bronze = {n: spark.table(ws.table_name("bronze", n)) for n in SOURCE_TABLES}
    sources = {n: typed_source(spark, n, rows) for n, rows in bronze.items()}
    # Receipts and lines are read and stored in the same buckets, whose number follows that of the lines.
    buckets = (max(16, common.tasks_for_lines(bronze["receipt_lines"])), "receipt_id")
    sources |= {n: sources[n].repartition(*buckets) for n in ("receipts", "receipt_lines")}
    steps = Steps(spark, ws, run)

    def store(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name in ("silver_receipts", "silver_receipt_lines"):
            return steps.table("sql_silver", name, lambda: build().repartition(*buckets), bucket_by=buckets)
        return steps.table(f"sql_{layer_of(name)}", name, build)

    tables = build_tables(spark, sources, store)
    report = []
    for name, rows in tables.items():
        jobs = spark.table(ws.table_name(layer_of(name), name)).select(*rows.columns)
        found = row_differences(jobs, rows, tasks=1 + 2 * counts[name] // common.LINES_PER_TASK).first()
        report.append((layer_of(name), name, counts[name], found["missing_rows"], found["extra_rows"]))
    return spark.createDataFrame(report, "layer string, table_name string, rows bigint, missing_rows bigint, extra_rows bigint")


def layer_of(name: str) -> str:
    """The layer that a table belongs to: the first part of its name."""
    return name.split("_", 1)[0]
