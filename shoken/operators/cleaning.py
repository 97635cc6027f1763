"""Generic cleaning and shaping operators: typed casts with error lists, NULL handling,
deduplication, grouped measures, ranks within groups and calendar roll-ups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoken.functions.parsing import parse_multi_format_date
from shoken.functions.text import nfkc, remove_space, trim_space
from shoken.operators.dedup import first_per_key


def _clean_number_text(c: Column) -> Column:
    """Folded number text: full-width digits folded, white space and thousands separators removed."""
    return F.regexp_replace(remove_space(nfkc(c)), ",", "")


def cast_columns(df: DataFrame, types: Mapping[str, str], formats: Mapping[str, Sequence[str]] | None = None,
                 errors: str = "_cast_errors") -> DataFrame:
    """Convert text columns to declared types in one projection.

    Numbers are folded first (`１２` -> 12, `1,200` -> 1200); dates and timestamps
    try the given formats in order. A value that cannot be read becomes NULL and
    its column name is listed in `errors`; NULL or blank text is not an error.
    """
    formats = formats or {}
    out, failed = {}, []
    for name, dtype in types.items():
        raw = F.col(name)
        blank = raw.isNull() | (trim_space(nfkc(raw)) == "")
        if dtype == "date" and name in formats:
            value, _ = parse_multi_format_date(raw, formats[name])
        elif dtype.startswith("timestamp") and name in formats:
            text = trim_space(nfkc(raw))
            value = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats[name]]).cast(dtype)
        elif dtype in ("int", "bigint", "smallint", "tinyint", "double", "float") or dtype.startswith("decimal"):
            value = _clean_number_text(raw).try_cast(dtype)
        else:
            value = raw.try_cast(dtype)
        out[name] = F.when(~blank, value)
        failed.append(F.when(~blank & value.isNull(), F.lit(name)))
    cols = [out.get(c, F.col(c)).alias(c) if c in out else F.col(c) for c in df.columns]
    err = F.filter(F.array(*failed), lambda x: x.isNotNull()) if failed else F.array().cast("array<string>")
    return df.select(*cols, err.alias(errors))


def handle_nulls(df: DataFrame, required: Sequence[str] = (), defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Blank text becomes NULL, defaults fill NULLs, then rows lacking a required value are dropped."""
    defaults = defaults or {}
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        v = F.col(c)
        if types[c] == "string":
            v = F.when(trim_space(v) != "", v)
        if c in defaults:
            v = F.coalesce(v, F.lit(defaults[c]))
        cols.append(v.alias(c))
    out = df.select(*cols)
    for c in required:
        out = out.where(F.col(c).isNotNull())
    return out


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Remove identical rows, or keep the first row per key in `order_by` (remaining columns break ties)."""
    if not keys:
        return df.distinct()
    order = list(order_by or []) + [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    return first_per_key(df, keys, order)


_MEASURES = {
    "sum": F.sum,
    "count": F.count,
    "count_distinct": F.count_distinct,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
}


def group_aggregate(df: DataFrame, by: Sequence[str], measures: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Grouped measures: `{"revenue": ("sum", "amount"), "buyers": ("count_distinct", "member_id")}`."""
    aggs = []
    for out, (fn, col) in measures.items():
        if fn not in _MEASURES:
            raise ValueError(f"unknown measure {fn!r}; use one of {sorted(_MEASURES)}")
        aggs.append(_MEASURES[fn](F.col(col) if col != "*" else F.lit(1)).alias(out))
    return df.groupBy(*by).agg(*aggs)


_RANKS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def rank_within(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], method: str = "rank",
                out: str = "rank", buckets: int | None = None) -> DataFrame:
    """Rank rows inside each group; `method` is row_number, rank, dense_rank or ntile (with `buckets`).

    Rank rows that are already aggregated (stores, products): a window over raw
    facts partitioned by a hot key would put that key in one task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    if method == "ntile":
        return df.withColumn(out, F.ntile(buckets or 4).over(w))
    return df.withColumn(out, _RANKS[method]().over(w))


_GRAINS = {"day": "day", "week": "week", "month": "month"}


def sales_by_period(vr: DataFrame, grain: str = "month") -> DataFrame:
    """Per store and calendar period (first day of the day, ISO week or month): sales, members, revenue."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}")
    period = F.to_date(F.date_trunc(_GRAINS[grain], F.col("sold_at")))
    return vr.groupBy("store_id", period.alias("period")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.count_distinct("member_id").alias("member_count"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )


def _period_index(c: Column, grain: str) -> Column:
    if grain == "month":
        return F.year(c) * 12 + F.month(c)
    if grain == "week":
        return F.floor(F.datediff(c, F.lit("1970-01-05")) / 7)
    if grain == "day":
        return F.datediff(c, F.lit("1970-01-01"))
    raise ValueError("grain must be day, week or month")


def period_trend(df: DataFrame, by: Sequence[str], period: str, value: str, grain: str = "month", n: int = 3) -> DataFrame:
    """Previous calendar period's value, growth, running total and moving mean over the last `n` periods.

    Periods are calendar positions, not row positions: a missing period gives a
    NULL previous value, and the moving mean covers the rows present in the last
    `n` calendar periods.
    """
    idx = df.withColumn("_pi", _period_index(F.col(period), grain))
    w = Window.partitionBy(*by).orderBy("_pi")
    out = idx.withColumn(f"prev_{value}", F.max(value).over(w.rangeBetween(-1, -1)))
    prev = F.col(f"prev_{value}")
    out = out.withColumn("growth", F.when(prev != 0, F.col(value).cast("double") / prev.cast("double") - 1))
    out = out.withColumn(f"running_{value}", F.sum(value).over(w.rangeBetween(Window.unboundedPreceding, 0)))
    out = out.withColumn(f"moving_mean_{n}", F.avg(F.col(value).cast("double")).over(w.rangeBetween(-(n - 1), 0)))
    return out.drop("_pi")
