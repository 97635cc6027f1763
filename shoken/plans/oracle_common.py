"""SQL building blocks shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states each job's result independently of its DataFrame plan;
the test suite runs it over the same tables and compares the rows.
"""

# Valid receipts: latest copy per receipt, known store, sold in the span, with an amount.
VALID_RECEIPTS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY ingested_at DESC, source_file DESC) AS rn
    FROM receipts) WHERE rn = 1),
vr AS (
  SELECT * FROM latest
  WHERE amount IS NOT NULL AND sold_at >= TIMESTAMP '2023-04-01' AND sold_at < TIMESTAMP '2025-04-01'
    AND store_id IN (SELECT store_id FROM stores))
"""

# Lines of valid receipts, one per (receipt_id, line_no), with the receipt's store and time.
VALID_LINES_CTE = """
vl AS (
  SELECT DISTINCT ON (l.receipt_id, l.line_no) l.*, vr.store_id, vr.sold_at, vr.member_id
  FROM receipt_lines l JOIN vr USING (receipt_id))
"""

# Store prefecture: the area whose prefecture and city form the longest prefix of the address.
STORE_PREFECTURE_CTE = """
store_pref AS (
  SELECT s.store_id,
    (SELECT a.prefecture FROM areas a
     WHERE starts_with(regexp_replace(s.address, '[\\s　]', '', 'g'), a.prefecture || a.city)
     ORDER BY length(a.prefecture || a.city) DESC, a.area_code LIMIT 1) AS prefecture
  FROM stores s)
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in whole metres, rounded half up."""
    return (
        f"CASE WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL THEN NULL ELSE "
        f"floor(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))) + 0.5)::BIGINT END"
    )


# The SQL below also uses `nfkc(text)`, a scalar function for NFKC folding that the
# caller registers in DuckDB (DuckDB itself only offers NFC).

# Folded text helpers.
def folded_trim(col: str) -> str:
    """NFKC, then leading and trailing white space removed."""
    return f"regexp_replace(nfkc({col}), '^\\s+|\\s+$', '', 'g')"


def folded_collapsed(col: str) -> str:
    """NFKC, trimmed, inner white-space runs turned into one space."""
    return f"regexp_replace({folded_trim(col)}, '\\s+', ' ', 'g')"


def folded_nospace(col: str) -> str:
    """NFKC with all white space removed."""
    return f"regexp_replace(nfkc({col}), '\\s+', '', 'g')"


# Longest area prefix of every distinct folded member address.
MEMBER_AREA_CTE = f"""
maddr AS (SELECT DISTINCT {folded_nospace('address')} AS a FROM members WHERE address IS NOT NULL),
mhit AS (SELECT maddr.a, areas.area_code, row_number() OVER (
           PARTITION BY maddr.a ORDER BY length(areas.prefecture || areas.city) DESC, areas.area_code) AS rn
         FROM maddr JOIN areas ON starts_with(maddr.a, areas.prefecture || areas.city)),
member_area AS (
  SELECT m.member_id, min(h.area_code) AS area_code
  FROM members m JOIN mhit h ON h.rn = 1 AND h.a = {folded_nospace('m.address')}
  GROUP BY m.member_id)
"""

# Store location from the folded address.
STORE_AREA_CTE = f"""
store_area AS (
  SELECT s.store_id, {folded_nospace('s.address')} AS address,
    (SELECT a.area_code FROM areas a WHERE starts_with({folded_nospace('s.address')}, a.prefecture || a.city)
     ORDER BY length(a.prefecture || a.city) DESC, a.area_code LIMIT 1) AS area_code
  FROM stores s)
"""

# Product category folded and trimmed; blank, NULL or unknown product give 'unknown'.
LINE_CATEGORY_CTE = f"""
pcat AS (SELECT product_id, CASE WHEN {folded_trim('category')} = '' THEN NULL ELSE {folded_trim('category')} END AS category
         FROM products),
vlc AS (SELECT vl.*, coalesce(pcat.category, 'unknown') AS category FROM vl LEFT JOIN pcat USING (product_id))
"""
