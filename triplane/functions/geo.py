"""Geographic column expressions: units, WKT points and polygons, distances.

Distances are great-circle (haversine) on a sphere; polygons are planar in
(lon, lat) with no wrapping.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.7714
METRES_PER_DEGREE = 111_319.4908

# Supported OGC units (the last segment of the unit IRI) and metres per unit.
UNIT_FACTORS = {
    "metre": 1.0,
    "degree": METRES_PER_DEGREE,
    "radian": EARTH_RADIUS_M,
    "unity": math.pi * EARTH_RADIUS_M,
}
UNSUPPORTED_UNIT = "unsupported unit"

_NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
POINT_PATTERN = r"(?i)^\s*POINT\s*\(\s*(" + _NUMBER + r")\s+(" + _NUMBER + r")\s*\)\s*$"


def unit_factor(unit: Column) -> Column:
    """Metres per unit, or null for an unsupported unit."""
    out = F.lit(None).cast("double")
    last = F.element_at(F.split(unit, "[/#]"), -1)
    for name, factor in reversed(list(UNIT_FACTORS.items())):
        out = F.when(last == name, F.lit(factor)).otherwise(out)
    return out


def to_metres(distance: Column, unit: Column) -> Column:
    return distance * unit_factor(unit)


def to_metres_or_raise(distance: Column, unit: Column) -> Column:
    """Metres for a single request; an unsupported unit raises."""
    factor = unit_factor(unit)
    return F.when(factor.isNull(), F.raise_error(F.concat(F.lit(UNSUPPORTED_UNIT + ": "), unit))) \
        .otherwise(distance * factor)


def point_struct(wkt: Column) -> Column:
    """struct(lon, lat) of a WKT point with -180 <= lon <= 180 and
    -90 <= lat <= 90, or null for anything else."""
    lon = F.nullif(F.regexp_extract(wkt, POINT_PATTERN, 1), F.lit("")).try_cast("double")
    lat = F.nullif(F.regexp_extract(wkt, POINT_PATTERN, 2), F.lit("")).try_cast("double")
    ok = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat")))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


# Heights of grid cells in degrees, from the finest.
CELL_SIZES = (0.01, 0.1, 1.0, 10.0, 90.0)


def _columns(size: Column, row: Column) -> Column:
    """How many cells lie side by side in a row.  They are about as wide as high
    where the row is longest, so few are left near the poles."""
    nearest = F.greatest(F.lit(0.0), F.abs((row + 0.5) * size - 90) - size / 2)
    return F.greatest(F.lit(1), F.floor(360 / size * F.cos(F.radians(nearest)))).cast("long")


def _cell_number(size: Column, row: Column, column: Column) -> Column:
    return (F.round(size * 100).cast("long") * 100_000 + row) * 100_000 + column


def cell(size: Column, lon: Column, lat: Column) -> Column:
    """The grid cell of a point as a number, for one of the cell sizes."""
    row = F.floor((lat + 90) / size)
    columns = _columns(size, row)
    return _cell_number(size, row, F.pmod(F.floor((lon + 180) / 360 * columns), columns))


def fitting_size(extent: Column) -> Column:
    """The finest cells of which a shape of some extent in degrees covers few."""
    size = F.lit(CELL_SIZES[-1])
    for finer in reversed(CELL_SIZES[:-1]):
        size = F.when(extent <= 4 * finer, F.lit(finer)).otherwise(size)
    return size


def box_cells(size: Column, box: Column) -> Column:
    """The cells that a struct(west, east, south, north) touches.  A box may
    reach beyond 180 degrees, where it goes on from the other side."""
    rows = F.sequence(F.floor((F.greatest(box["south"], F.lit(-90)) + 90) / size),
                      F.floor((F.least(box["north"], F.lit(90)) + 90) / size))

    def cells(row: Column) -> Column:
        columns = _columns(size, row)
        first = F.floor((box["west"] + 180) / 360 * columns)
        last = F.least(F.floor((box["east"] + 180) / 360 * columns), first + columns - 1)
        return F.transform(F.sequence(first, last), lambda c: _cell_number(size, row, F.pmod(c, columns)))

    return F.flatten(F.transform(rows, cells))


def circle_box(lon: Column, lat: Column, radius_m: Column) -> Column:
    """struct(west, east, south, north) around a circle, with a margin for
    rounding.  A circle that holds a pole spans all longitudes."""
    reach = F.degrees(radius_m / EARTH_RADIUS_M) + 1e-6
    south, north = lat - reach, lat + reach
    # The widest point of a circle lies nearer to the pole than its centre.
    width = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(F.least(reach, F.lit(90)))) / F.cos(F.radians(lat))))) + 1e-6
    width = F.when((south <= -90) | (north >= 90), F.lit(180.0)).otherwise(width)
    return F.struct((lon - width).alias("west"), (lon + width).alias("east"), south.alias("south"), north.alias("north"))


def polygon_edges(wkt: Column) -> Column:
    """All edges of a WKT polygon, those of its holes included, as
    array<struct<ax, ay, bx, by>>; null for any other text."""
    number = r"[-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?"
    ring = rf"\(\s*{number}\s+{number}\s*(?:,\s*{number}\s+{number}\s*)*\)"
    rings = F.regexp_extract_all(wkt, F.lit(ring), F.lit(0))

    def edges(text: Column) -> Column:
        corners = F.transform(F.split(F.trim(F.translate(text, "()", "")), r"\s*,\s*"), lambda corner: F.transform(
            F.split(F.trim(corner), r"\s+"), lambda x: x.try_cast("double")))
        return F.transform(F.sequence(F.lit(1), F.size(corners) - 1), lambda k: F.struct(
            F.element_at(corners, k)[0].alias("ax"), F.element_at(corners, k)[1].alias("ay"),
            F.element_at(corners, k + 1)[0].alias("bx"), F.element_at(corners, k + 1)[1].alias("by")))

    valid = F.regexp_like(wkt, F.lit(rf"(?i)^\s*POLYGON\s*\(\s*{ring}(?:\s*,\s*{ring})*\s*\)\s*$"))
    return F.when(valid, F.flatten(F.transform(F.filter(rings, lambda r: F.contains(r, F.lit(","))), edges)))


def edges_box(edges: Column) -> Column:
    """struct(west, east, south, north) around some edges."""
    x, y = F.transform(edges, lambda e: e["ax"]), F.transform(edges, lambda e: e["ay"])
    return F.struct(F.array_min(x).alias("west"), F.array_max(x).alias("east"),
                    F.array_min(y).alias("south"), F.array_max(y).alias("north"))


def on_edges(edges: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on an edge."""
    def on_edge(e: Column) -> Column:
        cross = (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])
        return ((F.abs(cross) <= F.lit(1e-12))
                & x.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
                & y.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])))
    return F.exists(edges, on_edge)


def inside_edges(edges: Column, x: Column, y: Column) -> Column:
    """True when (x, y) is strictly inside a polygon and in none of its holes:
    a ray from there crosses an odd number of edges.  Points on an edge are
    reported by :func:`on_edges` instead."""
    def crossed(e: Column) -> Column:
        # The division runs only for edges that straddle the ray, whose ends differ in y.
        return F.when((e["ay"] > y) != (e["by"] > y),
                      x < (e["bx"] - e["ax"]) * (y - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]).otherwise(F.lit(False))
    return (F.size(F.filter(edges, crossed)) % 2 == 1) & ~on_edges(edges, x, y)
