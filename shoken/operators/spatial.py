"""Nearest-site and within-radius search on the sphere, without a cartesian product.

Sites are hashed into latitude rows and longitude cells at least as wide as the
search radius; each site is copied into the 3 x 3 block of cells around it and
points join sites on the cell by equality. True haversine distance then filters
the candidates. Longitude cells wrap at +-180 degrees and widen towards the
poles until a row is a single cell.

Without a radius, the search runs at growing radii; each round only looks at
points that found no site in the previous one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoken.constants import EARTH_RADIUS_M
from shoken.functions.geo import haversine_m
from shoken.sources.catalog import ensure_checkpoint_dir

_M_PER_DEG = EARTH_RADIUS_M * math.pi / 180.0
# Search radii tried in turn when no maximum distance is given; the last covers the globe.
_RADII_M = (20_000.0, 2_000_000.0, 21_000_000.0)


def _row_height_deg(radius_m: float) -> float:
    return min(180.0, radius_m / _M_PER_DEG) * 1.000001


def _row_of(lat: Column, h: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(h))


def _cells_in_row(row: Column, h: float, radius_m: float) -> Column:
    """Number of longitude cells in a latitude row, for rows `row-1..row+1` around it."""
    lo = F.lit(-90.0) + (row - 1) * F.lit(h)
    hi = F.lit(-90.0) + (row + 2) * F.lit(h)
    phi = F.least(F.lit(90.0), F.greatest(F.abs(lo), F.abs(hi)))
    cos_phi = F.cos(F.radians(phi))
    s = F.lit(math.sin(min(math.pi / 2, radius_m / (2 * EARTH_RADIUS_M))))
    ratio = s / cos_phi
    width = F.degrees(F.lit(2.0) * F.asin(F.least(F.lit(1.0), ratio)))
    n = F.floor(F.lit(360.0) / (width * F.lit(1.000001)))
    return F.when((cos_phi <= F.lit(1e-12)) | (ratio >= F.lit(1.0)), F.lit(1)).otherwise(F.greatest(F.lit(1), n)).cast("bigint")


def _cell_of(lon: Column, n: Column) -> Column:
    c = F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / n))
    return F.pmod(c, n)


def _candidates(points: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Point-site pairs within `radius_m`; points (pid, plat, plon), sites (sid, slat, slon)."""
    h = _row_height_deg(radius_m)
    s = sites.withColumn("_srow", _row_of(F.col("slat"), h))
    s = s.withColumn("_row", F.explode(F.array(F.col("_srow") - 1, F.col("_srow"), F.col("_srow") + 1)))
    s = s.withColumn("_n", _cells_in_row(F.col("_row"), h, radius_m))
    s = s.withColumn("_c", _cell_of(F.col("slon"), F.col("_n")))
    s = s.withColumn(
        "_cell",
        F.explode(F.array_distinct(F.array(
            F.pmod(F.col("_c") - 1, F.col("_n")), F.col("_c"), F.pmod(F.col("_c") + 1, F.col("_n"))
        ))),
    ).select("sid", "slat", "slon", "_row", "_cell")
    p = points.withColumn("_row", _row_of(F.col("plat"), h))
    p = p.withColumn("_n", _cells_in_row(F.col("_row"), h, radius_m))
    p = p.withColumn("_cell", _cell_of(F.col("plon"), F.col("_n"))).drop("_n")
    pairs = p.join(s, ["_row", "_cell"], "inner")
    pairs = pairs.withColumn("distance_m", haversine_m("plat", "plon", "slat", "slon"))
    return pairs.where(F.col("distance_m") <= F.lit(radius_m)).select("pid", "sid", "distance_m")


def _prep(points: DataFrame, pid: str, plat: str, plon: str, *, sites: DataFrame, sid: str, slat: str, slon: str):
    p = points.select(F.col(pid).alias("pid"), F.col(plat).alias("plat"), F.col(plon).alias("plon")).where(
        F.col("plat").isNotNull() & F.col("plon").isNotNull()
    )
    s = sites.select(F.col(sid).alias("sid"), F.col(slat).alias("slat"), F.col(slon).alias("slon")).where(
        F.col("slat").isNotNull() & F.col("slon").isNotNull()
    )
    return p, s


def sites_within(points: DataFrame, sites: DataFrame, radius_m: float, *, pid="pid", plat="lat", plon="lon",
                 sid="sid", slat="lat", slon="lon") -> DataFrame:
    """All (pid, sid, distance_m) with distance_m <= radius_m (rounded metres)."""
    p, s = _prep(points, pid, plat, plon, sites=sites, sid=sid, slat=slat, slon=slon)
    return _candidates(p, s, radius_m).select(
        F.col("pid").alias(pid), F.col("sid").alias(sid), "distance_m"
    )


def nearest_site(points: DataFrame, sites: DataFrame, max_m: float | None = None, *, pid="pid", plat="lat",
                 plon="lon", sid="sid", slat="lat", slon="lon") -> DataFrame:
    """For each located point, the nearest site and its distance; lower site id wins ties.

    Returns (pid, sid, distance_m) only for points that have a site within
    `max_m` (or anywhere, when `max_m` is None). Callers left-join it back.
    Without `max_m`, each round's answers are checkpointed and the search stops
    as soon as every point has one, so the wide rounds only see the few points
    far from every site.
    """
    p, s = _prep(points, pid, plat, plon, sid=sid, slat=slat, slon=slon, sites=sites)
    if max_m is not None:
        return _best(_candidates(p, s, float(max_m))).select(F.col("pid").alias(pid), F.col("sid").alias(sid), "distance_m")
    ensure_checkpoint_dir(points.sparkSession)
    found, todo = None, p
    for r in _RADII_M:
        best = _best(_candidates(todo, s, r)).checkpoint()
        found = best if found is None else found.unionByName(best)
        todo = todo.join(best.select("pid"), "pid", "left_anti").checkpoint()
        if todo.limit(1).count() == 0:
            break
    return found.select(F.col("pid").alias(pid), F.col("sid").alias(sid), "distance_m")


def _best(pairs: DataFrame) -> DataFrame:
    b = pairs.groupBy("pid").agg(F.min(F.struct("distance_m", "sid")).alias("b"))
    return b.select("pid", F.col("b.sid").alias("sid"), F.col("b.distance_m").alias("distance_m"))
