"""Point-in-polygon join, implemented as an equi-join on grid cells."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geo
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import with_columns_evaluated_once
from ridelake.session import checkpointed, save_with_metrics

_BANDS_PER_SHAPE = 8


@dataclass(frozen=True)
class ShapeIndex:
    """A spatial index with one row for each grid cell that a shape's bounding box overlaps.

    The cell width is the shapes' root mean square extent, so the cell count stays proportional to the shape count
    regardless of the size distribution. Each cell covers a narrow latitude band and stores only the edges that
    intersect that band, so a point is tested against only a few edges of a few shapes.
    """

    cells: Lookup
    width: float
    height: float

    @classmethod
    def of(cls, shapes: DataFrame, shape_col: str) -> ShapeIndex:
        """Index rows by the geometry in `shape_col`. The column itself is dropped from the index."""
        rms_extent = F.expr(
            "sqrt(avg(pow(greatest(_east - _west, _north - _south), 2)))"
        )
        outlines, metrics = save_with_metrics(
            checkpointed, _with_outline_and_bbox(shapes, shape_col), extent=rms_extent
        )
        width = metrics["extent"] or 1.0
        height = width / _BANDS_PER_SHAPE

        # Overlap the bands slightly so rounding errors cannot drop an edge for a point on a cell boundary.
        band_edges = geo.filter_edges_by_latitude(
            "_outline", f"(_row - 0.01d) * {height}d", f"(_row + 1.01d) * {height}d"
        )
        cells = (
            outlines.selectExpr(
                "*",
                f"explode(sequence({_grid_cell_sql('_south', height)}, {_grid_cell_sql('_north', height)})) AS _row",
            )
            .withColumn("_outline", band_edges)
            .selectExpr(
                "*",
                f"explode(sequence({_grid_cell_sql('_west', width)}, {_grid_cell_sql('_east', width)})) AS _column",
            )
        )
        return cls(Lookup.of(cells), width, height)

    def join_to(
        self, points: DataFrame, point_col: str, how: str = "left"
    ) -> DataFrame:
        """Join each row of `points` to every shape whose interior contains its `point_col`."""
        lon, lat = f"{point_col}.lon", f"{point_col}.lat"
        points_with_cells = points.selectExpr(
            "*",
            f"{_grid_cell_sql(lat, self.height)} AS _row",
            f"{_grid_cell_sql(lon, self.width)} AS _column",
        )
        contains_point = F.expr(f"{lon} > _west AND {lon} < _east") & geo.edges_contain(
            "_outline", point_col
        )
        joined = self.cells.join_to(
            points_with_cells,
            ["_row", "_column"],
            how,
            where=contains_point,
            spread_by=[point_col],
        )
        return joined.drop(
            "_row", "_column", "_outline", "_west", "_east", "_south", "_north"
        )


def _grid_cell_sql(coordinate_sql: str, cell_size: float) -> str:
    return f"floor({coordinate_sql} / {cell_size}d)"


def _with_outline_and_bbox(shapes: DataFrame, shape_col: str) -> DataFrame:
    """Replace each shape with its outline and bounding box.

    Shapes whose bounding box lacks a positive, finite area contain no points and are dropped.
    """
    longitudes = geo.coordinates(shape_col, 0)
    latitudes = geo.coordinates(shape_col, 1)
    geometry_cols = {
        "_west": F.array_min(longitudes),
        "_east": F.array_max(longitudes),
        "_south": F.array_min(latitudes),
        "_north": F.array_max(latitudes),
        "_outline": geo.shape_to_edges(shape_col),
    }
    bbox_area = "(_east - _west) * (_north - _south)"
    return (
        with_columns_evaluated_once(shapes, geometry_cols)
        .where(f"{bbox_area} > 0 AND {bbox_area} < double('inf')")
        .drop(shape_col)
    )
