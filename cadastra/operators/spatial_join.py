"""Grid-partitioned spatial joins.

Each side's bounding box is exploded to the grid cells it covers and the two
sides are equi-joined on the cell, so Spark hash-partitions the work by
location instead of running a nested loop.  A pair whose boxes share several
cells is kept only in the cell holding the lower-left corner of the boxes'
intersection, so no pair is emitted twice and no distinct is needed.  The
exact test then runs on the surviving candidates only.

Dense areas are spread over many cells; a cell that still gets too large is
split by adaptive execution's skew handling of the equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.spatial import shape_info_once

DEFAULT_CELL = 250.0
BOX = ("xmin", "ymin", "xmax", "ymax")


def with_shape(df: DataFrame, wkb_col: str = "geom_wkb", prefix: str = "") -> DataFrame:
    """Adds decoded measures of a WKB column as plain columns (``<prefix>xmin`` ...)."""
    s = shape_info_once(F.col(wkb_col))
    tmp = f"__shape_{prefix}"
    out = df.withColumn(tmp, s)
    cols = ["ok", "kind", "n_parts", "n_vertices", "xmin", "ymin", "xmax", "ymax",
            "area", "centroid_x", "centroid_y"]
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"{tmp}.{c}"))
    return out.drop(tmp)


def _explode_cells(df: DataFrame, box: tuple[str, str, str, str], cell: float, pad: float,
                   tag: str) -> DataFrame:
    x0, y0, x1, y1 = (F.col(c) for c in box)
    return (df
            .withColumn(f"{tag}_gx", F.explode(F.sequence(F.floor((x0 - pad) / cell).cast("long"),
                                                        F.floor((x1 + pad) / cell).cast("long"))))
            .withColumn(f"{tag}_gy", F.explode(F.sequence(F.floor((y0 - pad) / cell).cast("long"),
                                                        F.floor((y1 + pad) / cell).cast("long")))))


def grid_join(left: DataFrame, right: DataFrame,
              left_box: tuple[str, str, str, str], right_box: tuple[str, str, str, str],
              cell: float = DEFAULT_CELL, pad: float = 0.0,
              extra: Column | None = None) -> DataFrame:
    """Pairs of rows whose boxes meet (the left box grown by ``pad``).

    Both inputs must carry box columns with distinct names on each side; the
    output holds all columns of both sides.  ``extra`` is an additional
    equi- or theta-condition applied with the join (for instance equal
    hierarchy levels)."""
    lx0, ly0, lx1, ly1 = (F.col(c) for c in left_box)
    rx0, ry0, rx1, ry1 = (F.col(c) for c in right_box)
    lc = _explode_cells(left.filter(F.col(left_box[0]).isNotNull()), left_box, cell, pad, "__l")
    rc = _explode_cells(right.filter(F.col(right_box[0]).isNotNull()), right_box, cell, 0.0, "__r")
    cond = (F.col("__l_gx") == F.col("__r_gx")) & (F.col("__l_gy") == F.col("__r_gy"))
    if extra is not None:
        cond = cond & extra
    joined = lc.join(rc, cond)
    # boxes meet, left grown by pad
    overlap = ((lx0 - pad) <= rx1) & (rx0 <= (lx1 + pad)) & ((ly0 - pad) <= ry1) & (ry0 <= (ly1 + pad))
    # keep the pair only in the cell of the lower-left corner of the intersection
    ref_x = F.greatest(lx0 - pad, rx0)
    ref_y = F.greatest(ly0 - pad, ry0)
    home = (F.floor(ref_x / cell).cast("long") == F.col("__l_gx")) & \
           (F.floor(ref_y / cell).cast("long") == F.col("__l_gy"))
    return joined.filter(overlap & home).drop("__l_gx", "__l_gy", "__r_gx", "__r_gy")
