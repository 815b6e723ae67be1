"""Arrow-batched pandas UDFs over WKB shape columns.

Each UDF decodes its shapes inside the task (numpy per shape) and returns
plain columns, so the rest of a plan stays in Spark's own operators.  They
are applied after a grid join or a bounding-box filter has cut the rows down
to real candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions import geometry as g

SHAPE_INFO = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_parts", T.IntegerType()),
    T.StructField("n_vertices", T.IntegerType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("centroid_x", T.DoubleType()),
    T.StructField("centroid_y", T.DoubleType()),
])


def _shape_info_rows(s: pd.Series) -> pd.DataFrame:
    rows = []
    for b in s:
        sh = g.decode(b)
        if sh is None:
            rows.append((False, None, None, None, None, None, None, None, None, None, None))
            continue
        box = g.bbox(sh)
        if g.is_areal(sh):
            a, cx, cy = g.measures(sh)
        else:
            a, cx, cy = 0.0, None, None
            if sh.kind == "Point":
                cx, cy = float(sh.parts[0][0][0, 0]), float(sh.parts[0][0][0, 1])
        if box is None:
            box = (None, None, None, None)
        rows.append((True, sh.kind, len(sh.parts), g.n_vertices(sh), *box, a, cx, cy))
    return pd.DataFrame(rows, columns=[f.name for f in SHAPE_INFO.fields])


@F.pandas_udf(SHAPE_INFO)
def shape_info(wkb: pd.Series) -> pd.DataFrame:
    """Kind, part and vertex counts, bounding box, area less holes and centroid."""
    return _shape_info_rows(wkb)


# For tables filtered by these measures: Spark would decode every shape once more for the filter, in a Python process of its own.
shape_info_once = F.pandas_udf(_shape_info_rows, SHAPE_INFO).asNondeterministic()


@F.pandas_udf(T.StringType())
def shape_wkt(wkb: pd.Series) -> pd.Series:
    """WKT of each shape (coordinates as stored), null when undecodable."""
    out = []
    for b in wkb:
        sh = g.decode(b)
        out.append(None if sh is None else g.to_wkt(sh))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def shape_problems(wkb: pd.Series) -> pd.Series:
    """Validity problems of each shape: kind, open_ring, short_ring, self_intersection."""
    out = []
    for b in wkb:
        sh = g.decode(b)
        out.append(None if sh is None else g.shape_problems(sh))
    return pd.Series(out, dtype=object)


VERTICES = T.StructType([
    T.StructField("xs", T.ArrayType(T.DoubleType())),
    T.StructField("ys", T.ArrayType(T.DoubleType())),
    T.StructField("names", T.ArrayType(T.StringType())),
])


@F.pandas_udf(VERTICES)
def shape_vertices(wkb: pd.Series) -> pd.DataFrame:
    """All stored vertices (every ring, closing vertices included) with their
    'POINT(x y)' text in shortest round-trip decimals."""
    xs, ys, names = [], [], []
    for b in wkb:
        sh = g.decode(b)
        if sh is None:
            xs.append(None), ys.append(None), names.append(None)
            continue
        v = g.all_vertices(sh)
        xs.append(v[:, 0].tolist())
        ys.append(v[:, 1].tolist())
        names.append([f"POINT({g.fmt_coord(x)} {g.fmt_coord(y)})" for x, y in v])
    return pd.DataFrame({"xs": xs, "ys": ys, "names": names})


def _areal_or_none(b):
    sh = g.decode(b)
    return sh


@F.pandas_udf(T.BooleanType())
def shapes_intersect(a: pd.Series, b: pd.Series) -> pd.Series:
    """The two shapes share at least one point."""
    out = []
    for x, y in zip(a, b):
        sa, sb = g.decode(x), g.decode(y)
        out.append(None if sa is None or sb is None else g.intersects(sa, sb))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.BooleanType())
def shape_meets_box(a: pd.Series, xmin: pd.Series, ymin: pd.Series,
                    xmax: pd.Series, ymax: pd.Series) -> pd.Series:
    """The shape shares a point with the axis-aligned box (border included)."""
    out = []
    for x, x0, y0, x1, y1 in zip(a, xmin, ymin, xmax, ymax):
        sa = g.decode(x)
        if sa is None:
            out.append(None)
            continue
        out.append(g.intersects(sa, g.rectangle(x0, y0, x1, y1)))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.DoubleType())
def shapes_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Least planar distance between the two shapes (0 when they meet)."""
    out = []
    for x, y in zip(a, b):
        sa, sb = g.decode(x), g.decode(y)
        out.append(np.nan if sa is None or sb is None else g.distance(sa, sb))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.BooleanType())
def meets_shrunk(a: pd.Series, b: pd.Series, tol: pd.Series) -> pd.Series:
    """``a`` shares a point with ``b`` shrunk inward by ``tol``."""
    out = []
    for x, y, t in zip(a, b, tol):
        sa, sb = g.decode(x), g.decode(y)
        if sa is None or sb is None or not g.is_areal(sb):
            out.append(None)
            continue
        out.append(g.meets_shrunk(sa, sb, float(t)))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.BooleanType())
def shrunk_within(a: pd.Series, b: pd.Series, tol: pd.Series) -> pd.Series:
    """``a`` shrunk inward by ``tol`` lies within ``b``."""
    out = []
    for x, y, t in zip(a, b, tol):
        sa, sb = g.decode(x), g.decode(y)
        if sa is None or sb is None or not g.is_areal(sa) or not g.is_areal(sb):
            out.append(None)
            continue
        out.append(g.shrunk_within(sa, sb, float(t)))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.StructType([T.StructField("sound", T.BooleanType()), T.StructField("perimeter", T.DoubleType())]))
def ground(wkb: pd.Series) -> pd.DataFrame:
    """Whether a shape is a polygon or multipolygon whose rings neither cross
    nor touch themselves, and the length of its rings, holes included."""
    rows = []
    for b in wkb:
        sh = g.decode(b)
        if sh is None or not g.is_areal(sh) or g.crosses_itself(sh):
            rows.append((False, 0.0))
        else:
            e = g.edges(sh)
            rows.append((True, float(np.hypot(e[:, 2] - e[:, 0], e[:, 3] - e[:, 1]).sum())))
    return pd.DataFrame(rows, columns=["sound", "perimeter"])


@F.pandas_udf(T.BooleanType())
def contains_point(a: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
    """The areal shape holds the point (boundary counts as inside)."""
    out = []
    for w, px, py in zip(a, x, y):
        sa = g.decode(w)
        if sa is None or not g.is_areal(sa) or px is None or py is None or \
                (isinstance(px, float) and math.isnan(px)):
            out.append(None)
            continue
        out.append(bool(g.points_in_areal(np.array([[px, py]]), sa)[0]))
    return pd.Series(out, dtype=object)


def info(col: str | Column) -> Column:
    return shape_info(F.col(col) if isinstance(col, str) else col)


PARTS = T.ArrayType(T.StructType([
    T.StructField("geom", T.BinaryType()),
    *[T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax", "area")],
    T.StructField("first", T.LongType()),
]))


@F.pandas_udf(PARTS)
def polygon_parts(wkb: pd.Series) -> pd.Series:
    """Each polygon of an areal shape as its own WKB polygon (open rings closed)
    with its box.  The first one has the whole shape's ``area`` and 1 as
    ``first``, the others 0; an empty shape gives that row without a polygon."""
    out = []
    for b in wkb:
        sh = g.decode(b)
        if sh is None or not g.is_areal(sh):
            out.append(None)
            continue
        parts = []
        for rings in sh.parts:
            opened = [v for v in map(g.open_ring, rings) if len(v)]
            if opened:
                part = g.Shape("Polygon", [[np.vstack([v, v[:1]]) for v in opened]])
                parts.append((g.encode_wkb(part), *g.bbox(part)))
        parts = parts or [(None,) * 5]
        out.append([(*parts[0], g.area(sh), 1), *[(*p, 0.0, 0) for p in parts[1:]]])
    return pd.Series(out, dtype=object)
