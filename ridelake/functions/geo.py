"""Geospatial functions. Arguments are column names or SQL expressions; `*_sql` functions return SQL strings.

A point is a `struct<lon, lat>` in degrees. A shape is nested like a GeoJSON MultiPolygon: polygons, rings
(exterior first, then holes), vertices, and longitude and latitude. An edge array has the same nesting, with
`struct<x1, y1, x2, y2>` edges in place of vertices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8

POINT_TYPE = "struct<lon: double, lat: double>"
POLYGON_TYPE = "array<array<array<double>>>"
SHAPE_TYPE = f"array<{POLYGON_TYPE}>"


def point(lon: str, lat: str) -> Column:
    """Build a point from longitude and latitude. Returns null if either coordinate is null."""
    return F.expr(point_sql(lon, lat))


def distance_m(a: str, b: str) -> Column:
    """Return the great-circle distance between two points in metres, or null if either is null."""
    return F.expr(distance_sql(a, b))


def to_shape(document: str, path: str = "$") -> Column:
    """Extract the GeoJSON Polygon or MultiPolygon at `path` in a variant. Returns null for any other value."""
    return F.expr(shape_sql(document, path))


def shape_contains(shape: str, location: str) -> Column:
    """Check whether a shape contains a point, excluding holes and boundaries. Returns false if either is null.

    Uses planar geometry, which is suitable at city scale but not near the poles or the antimeridian.
    """
    return F.expr(shape_contains_sql(shape, location))


def coordinates(shape: str, axis: int) -> Column:
    """Return the longitudes (axis 0) or latitudes (axis 1) of all vertices of a shape."""
    return F.expr(
        f"transform(flatten(flatten({shape})), vertex -> get(vertex, {axis}))"
    )


def shape_to_edges(shape: str) -> Column:
    """Convert a shape to an edge array, closing any open rings."""
    return F.expr(_shape_to_edges_sql(shape))


def filter_edges_by_latitude(edges: str, south: str, north: str) -> Column:
    """Keep the edges that overlap a latitude band. Only these affect containment tests for points in the band."""
    in_band = f"greatest(_e.y1, _e.y2) >= {south} AND least(_e.y1, _e.y2) <= {north}"
    return F.expr(
        f"transform({edges}, _part -> transform(_part, _ring -> filter(_ring, _e -> {in_band})))"
    )


def edges_contain(edges: str, location: str) -> Column:
    """Apply the point-in-polygon test of `shape_contains` to an edge array."""
    return F.expr(_edges_contain_sql(edges, location))


def point_sql(lon: str, lat: str) -> str:
    """Return the SQL expression for `point`."""
    return f"if({lon} IS NULL OR {lat} IS NULL, NULL, named_struct('lon', {lon}, 'lat', {lat}))"


def distance_sql(a: str, b: str) -> str:
    """Return the SQL expression for `distance_m`, using the haversine formula."""
    haversine = f"""
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"""
    central_angle = f"2 * asin(least(1, sqrt(abs({haversine}))))"
    return f"if({a} IS NULL OR {b} IS NULL, NULL, {EARTH_RADIUS_M}d * {central_angle})"


def shape_sql(document: str, path: str = "$") -> str:
    """Return the SQL expression for `to_shape`."""
    return f"""
        CASE try_variant_get({document}, '{path}.type', 'string')
            WHEN 'Polygon' THEN array(try_variant_get({document}, '{path}.coordinates', '{POLYGON_TYPE}'))
            WHEN 'MultiPolygon' THEN try_variant_get({document}, '{path}.coordinates', '{SHAPE_TYPE}')
        END"""


def shape_contains_sql(shape: str, location: str) -> str:
    """Return the SQL expression for `shape_contains`."""
    return _edges_contain_sql(_shape_to_edges_sql(shape), location)


def _shape_to_edges_sql(shape: str) -> str:
    next_vertices = "concat(slice(_ring, 2, size(_ring)), slice(_ring, 1, 1))"
    edge = "named_struct('x1', get(_a, 0), 'y1', get(_a, 1), 'x2', get(_b, 0), 'y2', get(_b, 1))"
    return f"transform({shape}, _part -> transform(_part, _ring -> zip_with(_ring, {next_vertices}, (_a, _b) -> {edge})))"


def _edges_contain_sql(edges: str, location: str) -> str:
    """Build a ray-casting test: a point is inside a ring if an eastward ray crosses it an odd number of times.

    A polygon contains the point if only its exterior ring (index 0) encloses it.
    """
    x, y = f"{location}.lon", f"{location}.lat"
    cross_product = f"(_e.x2 - _e.x1) * ({y} - _e.y1) - (_e.y2 - _e.y1) * ({x} - _e.x1)"
    crosses_ray = (
        f"(_e.y1 > {y}) != (_e.y2 > {y}) AND ({cross_product} > 0) = (_e.y2 > _e.y1)"
    )
    on_edge = f"({y} - _e.y1) * ({y} - _e.y2) <= 0 AND ({x} - _e.x1) * ({x} - _e.x2) <= 0 AND {cross_product} = 0"
    enclosing_rings = f"transform(_part, (_ring, _no) -> if(size(filter(_ring, _e -> {crosses_ray})) % 2 = 1, _no, NULL))"
    return f"""
        (exists({edges}, _part -> array_max({enclosing_rings}) = 0)
            AND NOT exists(flatten(flatten({edges})), _e -> {on_edge})) <=> true"""
