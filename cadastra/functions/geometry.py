"""Planar geometry helpers for one shape or one pair of shapes.

These run inside Spark tasks (called from Arrow-batched pandas UDFs) after
Spark has partitioned the work, e.g. after a grid join has paired candidate
shapes.  Nothing here touches Spark.

A decoded shape is ``Shape(kind, parts)``: ``parts`` is a list of polygons,
a polygon is a list of rings, a ring is an ``(n, 2)`` float array of stored
vertices.  Points and line strings use the same nesting (one ring per part).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# WKB geometry type codes (ISO / OGC simple features).
WKB_KINDS = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
}
EWKB_SRID_FLAG = 0x20000000
EWKB_Z_FLAG = 0x80000000
EWKB_M_FLAG = 0x40000000


@dataclass
class Shape:
    kind: str
    parts: list  # list[list[np.ndarray]]


class _Reader:
    def __init__(self, data: bytes):
        self.data = data
        self.pos = 0

    def take(self, fmt: str, size: int):
        end = self.pos + size
        if end > len(self.data):
            raise ValueError("truncated WKB")
        out = struct.unpack_from(fmt, self.data, self.pos)
        self.pos = end
        return out

    def coords(self, endian: str, n: int, dims: int) -> np.ndarray:
        size = n * dims * 8
        end = self.pos + size
        if n < 0 or end > len(self.data):
            raise ValueError("truncated WKB")
        arr = np.frombuffer(self.data, dtype=endian + "f8", count=n * dims, offset=self.pos)
        self.pos = end
        return arr.reshape(n, dims)[:, :2].astype(np.float64)


def _read_geometry(r: _Reader, depth: int = 0):
    (order,) = r.take("B", 1)
    if order not in (0, 1):
        raise ValueError("bad byte order")
    endian = "<" if order == 1 else ">"
    (code,) = r.take(endian + "I", 4)
    dims = 2
    if code & EWKB_SRID_FLAG:
        r.take(endian + "I", 4)
    if code & EWKB_Z_FLAG:
        dims += 1
    if code & EWKB_M_FLAG:
        dims += 1
    code &= 0x0FFFFFFF
    if code >= 1000:
        extra = {1: 1, 2: 1, 3: 2}.get(code // 1000, 0)
        dims += extra
        code %= 1000
    kind = WKB_KINDS.get(code)
    if kind is None:
        raise ValueError("unknown WKB type")
    if kind == "Point":
        pts = r.coords(endian, 1, dims)
        return kind, [[pts]]
    if kind == "LineString":
        (n,) = r.take(endian + "I", 4)
        return kind, [[r.coords(endian, n, dims)]]
    if kind == "Polygon":
        (nr,) = r.take(endian + "I", 4)
        rings = []
        for _ in range(nr):
            (n,) = r.take(endian + "I", 4)
            rings.append(r.coords(endian, n, dims))
        return kind, [rings]
    if depth > 0:
        raise ValueError("nested collection")
    (np_,) = r.take(endian + "I", 4)
    parts = []
    for _ in range(np_):
        _, sub = _read_geometry(r, depth + 1)
        parts.extend(sub)
    return kind, parts


def decode(data) -> Shape | None:
    """Decode WKB or EWKB bytes; None when the bytes do not parse."""
    if data is None:
        return None
    try:
        r = _Reader(bytes(data))
        kind, parts = _read_geometry(r)
        if r.pos != len(r.data):
            return None
        return Shape(kind, parts)
    except (ValueError, struct.error):
        return None


def encode_wkb(shape: Shape) -> bytes:
    """Little-endian WKB of a point, polygon or multipolygon shape."""
    def poly(rings):
        out = [struct.pack("<BII", 1, 3, len(rings))]
        for ring in rings:
            out.append(struct.pack("<I", len(ring)))
            out.append(np.ascontiguousarray(ring, dtype="<f8").tobytes())
        return b"".join(out)

    if shape.kind == "Point":
        x, y = shape.parts[0][0][0]
        return struct.pack("<BIdd", 1, 1, x, y)
    if shape.kind == "Polygon":
        return poly(shape.parts[0])
    if shape.kind == "MultiPolygon":
        return struct.pack("<BII", 1, 6, len(shape.parts)) + b"".join(poly(p) for p in shape.parts)
    raise ValueError(f"cannot encode {shape.kind}")


def fmt_coord(v: float) -> str:
    """Shortest decimal that reads back as the same double."""
    return repr(float(v))


def to_wkt(shape: Shape) -> str:
    def seq(ring):
        return "(" + ",".join(f"{fmt_coord(x)} {fmt_coord(y)}" for x, y in ring) + ")"

    def poly(rings):
        return "(" + ",".join(seq(r) for r in rings) + ")"

    k = shape.kind
    if k == "Point":
        x, y = shape.parts[0][0][0]
        return f"POINT({fmt_coord(x)} {fmt_coord(y)})"
    if k == "LineString":
        return "LINESTRING" + seq(shape.parts[0][0])
    if k == "Polygon":
        return "POLYGON" + poly(shape.parts[0])
    if k == "MultiPoint":
        return "MULTIPOINT(" + ",".join(
            f"({fmt_coord(p[0][0][0])} {fmt_coord(p[0][0][1])})" for p in shape.parts) + ")"
    if k == "MultiLineString":
        return "MULTILINESTRING(" + ",".join(seq(p[0]) for p in shape.parts) + ")"
    return "MULTIPOLYGON(" + ",".join(poly(p) for p in shape.parts) + ")"


def is_areal(shape: Shape | None) -> bool:
    return shape is not None and shape.kind in ("Polygon", "MultiPolygon")


def all_vertices(shape: Shape) -> np.ndarray:
    rings = [r for p in shape.parts for r in p if len(r)]
    if not rings:
        return np.zeros((0, 2))
    return np.concatenate(rings)


def n_vertices(shape: Shape) -> int:
    return int(sum(len(r) for p in shape.parts for r in p))


def open_ring(ring: np.ndarray) -> np.ndarray:
    """The ring without its closing vertex (if it has one)."""
    if len(ring) >= 2 and ring[0, 0] == ring[-1, 0] and ring[0, 1] == ring[-1, 1]:
        return ring[:-1]
    return ring


def ring_signed_area(ring: np.ndarray) -> float:
    v = open_ring(ring)
    if len(v) < 3:
        return 0.0
    x, y = v[:, 0], v[:, 1]
    # shift to the first vertex for numerical stability with large coordinates
    x = x - x[0]
    y = y - y[0]
    return 0.5 * float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y))


def ring_centroid(ring: np.ndarray) -> tuple[float, float, float]:
    """(signed area, cx, cy) of one ring read as closed."""
    v = open_ring(ring)
    if len(v) < 3:
        return 0.0, 0.0, 0.0
    ox, oy = v[0, 0], v[0, 1]
    x, y = v[:, 0] - ox, v[:, 1] - oy
    x1, y1 = np.roll(x, -1), np.roll(y, -1)
    cross = x * y1 - x1 * y
    a = 0.5 * float(cross.sum())
    if a == 0.0:
        return 0.0, 0.0, 0.0
    cx = float(((x + x1) * cross).sum()) / (6.0 * a) + ox
    cy = float(((y + y1) * cross).sum()) / (6.0 * a) + oy
    return a, cx, cy


def measures(shape: Shape) -> tuple[float, float | None, float | None]:
    """Area less holes and the area-weighted centroid of an areal shape."""
    total = 0.0
    sx = 0.0
    sy = 0.0
    for rings in shape.parts:
        for i, ring in enumerate(rings):
            a, cx, cy = ring_centroid(ring)
            w = abs(a) if i == 0 else -abs(a)
            total += w
            sx += w * cx
            sy += w * cy
    if total == 0.0:
        return 0.0, None, None
    return total, sx / total, sy / total


def area(shape: Shape) -> float:
    total = 0.0
    for rings in shape.parts:
        for i, ring in enumerate(rings):
            a = abs(ring_signed_area(ring))
            total += a if i == 0 else -a
    return total


def bbox(shape: Shape) -> tuple[float, float, float, float] | None:
    v = all_vertices(shape)
    if len(v) == 0:
        return None
    return float(v[:, 0].min()), float(v[:, 1].min()), float(v[:, 0].max()), float(v[:, 1].max())


def rectangle(xmin: float, ymin: float, xmax: float, ymax: float) -> Shape:
    ring = np.array([[xmin, ymin], [xmax, ymin], [xmax, ymax], [xmin, ymax], [xmin, ymin]], dtype=float)
    return Shape("Polygon", [[ring]])


# ---------------------------------------------------------------------------
# Segments


def _edges_of_ring(ring: np.ndarray) -> np.ndarray:
    """Edges of a ring read as closed: array (n, 4) of x1, y1, x2, y2."""
    v = open_ring(ring)
    if len(v) == 0:
        return np.zeros((0, 4))
    if len(v) == 1:
        return np.array([[v[0, 0], v[0, 1], v[0, 0], v[0, 1]]])
    w = np.roll(v, -1, axis=0)
    return np.hstack([v, w])


def edges(shape: Shape) -> np.ndarray:
    """All boundary edges of an areal shape, or the segments of points/lines."""
    out = []
    for rings in shape.parts:
        for ring in rings:
            if shape.kind in ("Polygon", "MultiPolygon"):
                out.append(_edges_of_ring(ring))
            elif shape.kind in ("LineString", "MultiLineString"):
                if len(ring) == 1:
                    out.append(np.hstack([ring, ring]))
                elif len(ring) > 1:
                    out.append(np.hstack([ring[:-1], ring[1:]]))
            else:
                out.append(np.hstack([ring, ring]))
    if not out:
        return np.zeros((0, 4))
    return np.concatenate(out)


def _orient(ax, ay, bx, by, cx, cy):
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_seg(ax, ay, bx, by, px, py):
    return (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx)) & \
           (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))


def _touch(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Closed segments ``p`` and ``q`` (x1, y1, x2, y2 along the last axis) share at least one point."""
    ax, ay, bx, by = (p[..., i] for i in range(4))
    cx, cy, dx, dy = (q[..., i] for i in range(4))
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    general = (o1 * o2 < 0) & (o3 * o4 < 0)
    c1 = (o1 == 0) & _on_seg(ax, ay, bx, by, cx, cy)
    c2 = (o2 == 0) & _on_seg(ax, ay, bx, by, dx, dy)
    c3 = (o3 == 0) & _on_seg(cx, cy, dx, dy, ax, ay)
    c4 = (o4 == 0) & _on_seg(cx, cy, dx, dy, bx, by)
    return general | c1 | c2 | c3 | c4


def segments_touch(e1: np.ndarray, e2: np.ndarray) -> np.ndarray:
    """Matrix (len(e1), len(e2)): closed segments share at least one point."""
    return _touch(e1[:, None], e2[None])


def close_pairs(e: np.ndarray, block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of segments or boxes ``e`` whose boxes meet, each pair once.

    A sweep along the axis on which fewer of them overlap.  Pairs come in
    blocks of about ``block`` candidates, so memory does not grow with their number."""
    low, high = np.minimum(e[:, :2], e[:, 2:]), np.maximum(e[:, :2], e[:, 2:])
    sweeps = []
    for axis in (0, 1):
        order = np.argsort(low[:, axis], kind="stable")
        # those after i in this order that begin before i ends
        after = np.searchsorted(low[order, axis], high[order, axis], side="right") - np.arange(len(e)) - 1
        sweeps.append((int(after.sum()), axis, order, after))
    _, axis, order, after = min(sweeps, key=lambda s: s[0])
    before, other = np.concatenate([[0], np.cumsum(after)]), 1 - axis
    first = 0
    while first < len(e):
        end = max(first + 1, int(np.searchsorted(before, before[first] + block, side="right")) - 1)
        n = after[first:end]
        i = np.repeat(np.arange(first, end), n)
        j = i + 1 + np.arange(len(i)) - np.repeat(before[first:end] - before[first], n)
        i, j = order[i], order[j]
        meet = (low[i, other] <= high[j, other]) & (low[j, other] <= high[i, other])
        yield i[meet], j[meet]
        first = end


def _point_seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    ll = dx * dx + dy * dy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(ll > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(ll > 0, ll, 1.0), 0.0)
    t = np.clip(t, 0.0, 1.0)
    qx, qy = ax + t * dx, ay + t * dy
    return np.hypot(px - qx, py - qy)


def segment_distances(e1: np.ndarray, e2: np.ndarray) -> np.ndarray:
    """Matrix of least distances between closed segments."""
    ax, ay, bx, by = (e1[:, i][:, None] for i in range(4))
    cx, cy, dx, dy = (e2[:, i][None, :] for i in range(4))
    d = np.minimum.reduce([
        _point_seg_dist(ax, ay, cx, cy, dx, dy),
        _point_seg_dist(bx, by, cx, cy, dx, dy),
        _point_seg_dist(cx, cy, ax, ay, bx, by),
        _point_seg_dist(dx, dy, ax, ay, bx, by),
    ])
    return np.where(segments_touch(e1, e2), 0.0, d)


# ---------------------------------------------------------------------------
# Point in polygon


def points_in_areal(points: np.ndarray, shape: Shape, boundary: bool = True) -> np.ndarray:
    """Per point: inside the areal shape (even-odd per polygon), boundary counted as
    inside when ``boundary`` is true and as outside otherwise."""
    if len(points) == 0:
        return np.zeros(0, dtype=bool)
    px = points[:, 0][:, None]
    py = points[:, 1][:, None]
    inside = np.zeros(len(points), dtype=bool)
    on_edge = np.zeros(len(points), dtype=bool)
    for rings in shape.parts:
        e = np.concatenate([_edges_of_ring(r) for r in rings]) if rings else np.zeros((0, 4))
        if len(e) == 0:
            continue
        ax, ay, bx, by = (e[:, i][None, :] for i in range(4))
        crosses = ((ay > py) != (by > py))
        with np.errstate(invalid="ignore", divide="ignore"):
            xint = ax + (py - ay) * (bx - ax) / np.where(by != ay, by - ay, 1.0)
        parity = (crosses & (px < xint)).sum(axis=1) % 2 == 1
        inside |= parity
        col = _orient(ax, ay, bx, by, px, py) == 0
        on_edge |= (col & _on_seg(ax, ay, bx, by, px, py)).any(axis=1)
    if boundary:
        return inside | on_edge
    return inside & ~on_edge


# ---------------------------------------------------------------------------
# Pair predicates


def _first_vertices(shape: Shape) -> np.ndarray:
    pts = [r[0] for p in shape.parts for r in p if len(r)]
    return np.array(pts) if pts else np.zeros((0, 2))


def intersects(a: Shape, b: Shape) -> bool:
    """The shapes share at least one point (touching included)."""
    ea, eb = edges(a), edges(b)
    if len(ea) and len(eb) and segments_touch(ea, eb).any():
        return True
    if is_areal(b) and points_in_areal(_first_vertices(a), b).any():
        return True
    if is_areal(a) and points_in_areal(_first_vertices(b), a).any():
        return True
    return False


def distance(a: Shape, b: Shape) -> float:
    """Least planar distance between the two shapes; 0 when they meet."""
    if intersects(a, b):
        return 0.0
    ea, eb = edges(a), edges(b)
    if len(ea) == 0 or len(eb) == 0:
        return float("inf")
    return float(segment_distances(ea, eb).min())


# Line and edge pairs held at once when a shape is tested inward of its boundary.
PAIRS_AT_ONCE = 1_000_000


def deep_points(lines: np.ndarray, shape: Shape, tol: float) -> np.ndarray:
    """A point of every stretch of ``lines`` (x1, y1, x2, y2) that lies in the
    areal ``shape`` at least ``tol`` from its boundary.

    The points of a line nearer than ``tol`` to one edge are an interval.
    What the intervals of all edges leave free is far enough from the whole
    boundary, so each free stretch is wholly inside or wholly outside."""
    bounds = edges(shape)
    bounds = bounds[(bounds[:, :2] != bounds[:, 2:]).any(1)]
    if not len(bounds) or not len(lines):
        return np.zeros((0, 2))
    origin = bounds[0, :2]
    a, e = bounds[:, :2] - origin, bounds[:, 2:] - bounds[:, :2]
    length = np.hypot(*e.T)
    along = e / length[:, None]
    across = np.column_stack([-along[:, 1], along[:, 0]])
    near = max(tol - 1e-9, 0.0)  # a point at just this distance counts, whatever the rounding
    found = []
    step = max(1, PAIRS_AT_ONCE // len(bounds))
    for part in (lines[i:i + step] for i in range(0, len(lines), step)):
        start, way = part[:, :2] - origin, part[:, 2:] - part[:, :2]
        from_a = start[:, None] - a

        def between(offset, slope, low, high):
            """Where low < offset + t * slope < high, as an interval of t."""
            with np.errstate(divide="ignore", invalid="ignore"):
                t = np.sort([(low - offset) / slope, (high - offset) / slope], axis=0)
            always = (low < offset) & (offset < high)
            return (np.where(slope == 0, np.where(always, -np.inf, np.inf), t[0]),
                    np.where(slope == 0, np.where(always, np.inf, -np.inf), t[1]))

        def around(offset):
            """Where the line is nearer than ``near`` to a point."""
            square = (way ** 2).sum(1)[:, None]
            half = (offset * way[:, None]).sum(2)
            rest = (offset ** 2).sum(2) - near ** 2
            with np.errstate(divide="ignore", invalid="ignore"):
                root = np.sqrt(half ** 2 - square * rest)
                low, high = (-half - root) / square, (-half + root) / square
            hit = np.where(square == 0, rest < 0, root > 0)
            return (np.where(hit, np.where(square == 0, -np.inf, low), np.inf),
                    np.where(hit, np.where(square == 0, np.inf, high), -np.inf))

        side = between((from_a * across).sum(2), way @ across.T, -near, near)
        span = between((from_a * along).sum(2), way @ along.T, 0.0, length)
        beside = np.maximum(side[0], span[0]), np.minimum(side[1], span[1])
        beside = tuple(np.where(beside[0] < beside[1], x, none) for x, none in zip(beside, (np.inf, -np.inf)))
        ends = around(from_a), around(from_a - e)
        first = np.minimum(np.minimum(ends[0][0], ends[1][0]), beside[0]).clip(0, 1)
        last = np.maximum(np.maximum(ends[0][1], ends[1][1]), beside[1]).clip(0, 1)
        order = np.argsort(first, axis=1)
        first, last = np.take_along_axis(first, order, 1), np.take_along_axis(last, order, 1)
        free_from = np.hstack([np.zeros((len(part), 1)), np.maximum.accumulate(last, axis=1)])
        free_to = np.hstack([first, np.ones((len(part), 1))])
        row, gap = np.nonzero(free_to > free_from)
        middle = (free_from[row, gap] + free_to[row, gap]) / 2
        found.append(part[row, :2] + middle[:, None] * way[row])
    found = np.concatenate(found)
    return found[points_in_areal(found, shape)] if len(found) else found


def deep_outline(shape: Shape, tol: float) -> np.ndarray:
    """Points on the outline of what is left of an areal shape without its rim
    of width ``tol``: some on every piece that runs along an edge.  (A piece
    bounded by nothing but arcs around corners has none.)"""
    bounds = edges(shape)
    way = bounds[:, 2:] - bounds[:, :2]
    length = np.hypot(*way.T)
    bounds, way = bounds[length > 0], way[length > 0] / length[length > 0, None]
    shift = tol * np.column_stack([-way[:, 1], way[:, 0]])
    shift = np.hstack([shift, shift])
    return deep_points(np.concatenate([bounds + shift, bounds - shift]), shape, tol)


def lies_beyond(a: Shape, b: Shape, tol: float, most: int = 64) -> bool:
    """Some edge, of the first ``most`` of both shapes, has all of ``a`` on one side and
    all points of ``b`` at least ``tol`` from its boundary on the other.

    Neighbours along a common boundary are told apart by that.  False says nothing."""
    p, q = all_vertices(a), all_vertices(b)
    if not len(p) or not len(q):
        return False
    origin = q[0]
    p, q = p - origin, q - origin
    way = np.concatenate([np.diff(q[:most + 1], axis=0), np.diff(p[:most + 1], axis=0)])
    length = np.sqrt((way * way).sum(1))
    way = way[length > 0] / length[length > 0, None]
    across = np.array([-way[:, 1], way[:, 0]])
    p, q = p @ across, q @ across
    gap = np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0))
    return bool((gap > 1e-6 - tol).any())


def meets_shrunk(a: Shape, b: Shape, tol: float) -> bool:
    """``a`` shares a point with the points of ``b`` at least ``tol`` from its boundary."""
    if lies_beyond(a, b, tol):
        return False
    if len(deep_points(edges(a), b, tol)):
        return True
    rest = deep_outline(b, tol) if is_areal(a) else ()
    return len(rest) > 0 and bool(points_in_areal(rest, a).any())


def shrunk_within(a: Shape, b: Shape, tol: float) -> bool:
    """All points of ``a`` at least ``tol`` from its boundary lie in the areal ``b``."""
    if len(deep_points(edges(b), a, tol)):
        return False
    rest = deep_outline(a, tol)
    return not len(rest) or bool(points_in_areal(rest, b).all())


def crosses_itself(shape: Shape) -> bool:
    """A ring, read as closed, has fewer than three corners or crosses or touches itself."""
    for ring in (ring for rings in shape.parts for ring in rings):
        corners = open_ring(ring)
        corners = corners[(corners != np.roll(corners, 1, axis=0)).any(1)]
        if len(corners) < 3 or ring_problems(np.vstack([corners, corners[:1]])):
            return True
    return False


# ---------------------------------------------------------------------------
# Validity


def ring_problems(ring: np.ndarray) -> set[str]:
    """Problems of one stored ring: open, short, self-crossing."""
    out = set()
    n = len(ring)
    closed = n >= 2 and ring[0, 0] == ring[-1, 0] and ring[0, 1] == ring[-1, 1]
    if not closed:
        out.add("open_ring")
    if n < 4:
        out.add("short_ring")
        return out
    e = np.hstack([ring[:-1], ring[1:]])
    for i, j in close_pairs(e):
        apart = np.abs(i - j)
        # neighbours meet at their common vertex, and so do the first and the last edge of a closed ring
        distant = (apart > 1) & ~(closed & (apart == len(e) - 1))
        if _touch(e[i[distant]], e[j[distant]]).any():
            out.add("self_intersection")
            break
    return out


def shape_problems(shape: Shape | None) -> list[str]:
    if shape is None:
        return ["undecodable"]
    out = set()
    if shape.kind not in ("Polygon", "MultiPolygon"):
        out.add("kind")
        return sorted(out)
    for rings in shape.parts:
        for ring in rings:
            out |= ring_problems(ring)
    return sorted(out)


def is_valid_polygon(shape: Shape | None) -> bool:
    return shape is not None and shape.kind == "Polygon" and not shape_problems(shape)


# ---------------------------------------------------------------------------
# Union measures (slab sweep)


def _x_events(e: np.ndarray) -> np.ndarray:
    """Every x at which an edge begins or ends or two edges cross."""
    xs = [e[:, 0], e[:, 2]]
    for i, j in close_pairs(e):
        (ax, ay, bx, by), (cx, cy, dx, dy) = e[i].T, e[j].T
        den = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
        slanted = den != 0
        den = np.where(slanted, den, 1.0)
        t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / den
        u = ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / den
        xs.append((ax + t * (bx - ax))[slanted & (t > 0) & (t < 1) & (u > 0) & (u < 1)])
    return np.unique(np.concatenate(xs))


def union_area(shapes: list[Shape]) -> float:
    """Area of the union of areal shapes (each read with even-odd fill per polygon).

    A slab sweep: between consecutive event x (vertices and edge crossings) no
    two edges cross, so the covered length at the slab's middle times its width
    is its area.  A vertical line enters and leaves each polygon in turn; what
    lies inside at least one polygon is covered."""
    polys = [np.concatenate([_edges_of_ring(r) for r in rings]) for s in shapes for rings in s.parts if rings]
    if not polys:
        return 0.0
    owner = np.repeat(np.arange(len(polys)), [len(e) for e in polys])
    e = np.concatenate(polys)
    e = e - np.tile([e[:, [0, 2]].min(), e[:, [1, 3]].min()], 2)
    xs = _x_events(e)
    ax, ay, bx, by = e.T
    first = np.searchsorted(xs, np.minimum(ax, bx))
    n = np.searchsorted(xs, np.maximum(ax, bx)) - first
    edge = np.repeat(np.arange(len(e)), n)
    slab = first[edge] + np.arange(len(edge)) - np.repeat(np.cumsum(n) - n, n)
    middle = 0.5 * (xs[slab] + xs[slab + 1])
    y = ay[edge] + (middle - ax[edge]) * (by - ay)[edge] / (bx - ax)[edge]
    order = np.lexsort((y, owner[edge], slab))
    y, slab = y[order], slab[order]
    enters = np.where(np.arange(len(y)) % 2 == 0, 1, -1)
    order = np.lexsort((y, slab))
    y, slab, inside = y[order], slab[order], np.cumsum(enters[order]) > 0
    covered = inside[:-1] & (slab[1:] == slab[:-1])
    return float((np.diff(y) * (xs[slab + 1] - xs[slab])[:-1])[covered].sum())


def crossed_areas(polygons: list[list[np.ndarray]]) -> dict[int, float]:
    """Number of each polygon that crosses itself, so that its area by the
    shoelace formula is not that of the ground it encloses, and that area."""
    sides, owners, places, lengths = [], [], [], []
    for i, rings in enumerate(polygons):
        for ring in rings:
            e = _edges_of_ring(ring)
            e = e[(e[:, :2] != e[:, 2:]).any(1)]
            sides.append(e)
            owners.append(np.full(len(e), len(owners)))
            places.append(np.arange(len(e)))
            lengths += [(len(e), i)]
    if not sides:
        return {}
    e, owner, place = map(np.concatenate, (sides, owners, places))
    length, polygon = np.array(lengths).T
    touching: set[int] = set()
    for i, j in close_pairs(e):
        same = owner[i] == owner[j]
        i, j = i[same], j[same]
        apart = np.abs(place[i] - place[j])
        distant = (apart > 1) & (apart < length[owner[i]] - 1)
        i, j = i[distant], j[distant]
        touching.update(polygon[owner[i[_touch(e[i], e[j])]]].tolist())
    out = {}
    for i in touching:
        shape = Shape("Polygon", [polygons[i]])
        shoelace, enclosed = area(shape), union_area([shape])
        if abs(shoelace - enclosed) > 1e-9 * enclosed:
            out[i] = shoelace
    return out


def clip_to_box(rings: list[np.ndarray], xmin, ymin, xmax, ymax) -> list[np.ndarray]:
    """Sutherland-Hodgman clip of each ring to an axis-aligned box."""
    out = []
    for ring in rings:
        v = open_ring(ring)
        for axis, bound, side in ((0, xmin, 1), (0, xmax, -1), (1, ymin, 1), (1, ymax, -1)):
            inside = side * v[:, axis] >= side * bound
            if inside.all():
                continue
            w, leaves = np.roll(v, -1, axis=0), inside != np.roll(inside, -1)
            along = (bound - v[:, axis]) / np.where(leaves, w[:, axis] - v[:, axis], 1.0)
            # each corner inside, followed by the place where the edge from it crosses the bound
            points = np.stack([v, v + along[:, None] * (w - v)], axis=1)
            v = points[np.stack([inside, leaves], axis=1)]
        if len(v) >= 3:
            out.append(v)
    return out


def connected_polygons(polygons: list[list[np.ndarray]]) -> list[int]:
    """For each polygon (a list of rings) the number of the first one in its
    connected piece.  Polygons that only share a corner are not connected."""
    first = list(range(len(polygons)))

    def find(i: int) -> int:
        while first[i] != i:
            first[i] = i = first[first[i]]
        return i

    def join(i: int, j: int) -> None:
        i, j = find(i), find(j)
        first[max(i, j)] = min(i, j)

    sides: dict[tuple, int] = {}
    boxes = np.zeros((len(polygons), 4))
    for i, rings in enumerate(polygons):
        boxes[i] = bbox(Shape("Polygon", [rings]))
        for x1, y1, x2, y2 in np.concatenate([_edges_of_ring(r) for r in rings]).tolist():
            if (x1, y1) != (x2, y2):
                join(i, sides.setdefault((x1, y1, x2, y2) if (x1, y1) < (x2, y2) else (x2, y2, x1, y1), i))
    for left, right in close_pairs(boxes):
        common = np.minimum(boxes[left, 2:], boxes[right, 2:]) > np.maximum(boxes[left, :2], boxes[right, :2])
        for i, j in zip(left[common.any(1)].tolist(), right[common.any(1)].tolist()):
            if find(i) != find(j) and parts_connected(polygons[i], polygons[j]):
                join(i, j)
    return [find(i) for i in range(len(polygons))]


def parts_connected(a_rings: list[np.ndarray], b_rings: list[np.ndarray]) -> bool:
    """Two polygons (lists of rings) meet in more than isolated points: their
    interiors overlap or their boundaries share a segment of positive length."""
    ea = np.concatenate([_edges_of_ring(r) for r in a_rings])
    eb = np.concatenate([_edges_of_ring(r) for r in b_rings])
    sa, sb = Shape("Polygon", [a_rings]), Shape("Polygon", [b_rings])
    # interior overlap: a vertex or an edge midpoint of one strictly inside the other
    mids_a = np.column_stack([(ea[:, 0] + ea[:, 2]) / 2, (ea[:, 1] + ea[:, 3]) / 2])
    mids_b = np.column_stack([(eb[:, 0] + eb[:, 2]) / 2, (eb[:, 1] + eb[:, 3]) / 2])
    if points_in_areal(np.vstack([ea[:, :2], mids_a]), sb, boundary=False).any():
        return True
    if points_in_areal(np.vstack([eb[:, :2], mids_b]), sa, boundary=False).any():
        return True
    ax, ay, bx, by = (ea[:, i][:, None] for i in range(4))
    cx, cy, dx, dy = (eb[:, i][None, :] for i in range(4))
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    if ((o1 * o2 < 0) & (o3 * o4 < 0)).any():
        return True  # proper crossing of boundaries means the interiors overlap
    # collinear overlap of positive length
    col = (o1 == 0) & (o2 == 0)
    if col.any():
        ii, jj = np.nonzero(col)
        for i, j in zip(ii, jj):
            p, q = ea[i, :2], ea[i, 2:]
            r, s = eb[j, :2], eb[j, 2:]
            d = q - p
            dd = float(d @ d)
            if dd == 0:
                continue
            t0 = float((r - p) @ d) / dd
            t1 = float((s - p) @ d) / dd
            lo, hi = max(0.0, min(t0, t1)), min(1.0, max(t0, t1))
            if hi - lo > 1e-12:
                return True
    return False


# ---------------------------------------------------------------------------
# Noding and snapping


def _project(px: float, py: float, e: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every edge (rows of x1, y1, x2, y2): distance from the point, the
    position along the edge (0..1) and the projected point."""
    ax, ay, bx, by = e[:, 0], e[:, 1], e[:, 2], e[:, 3]
    dx, dy = bx - ax, by - ay
    ll = dx * dx + dy * dy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(ll > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(ll > 0, ll, 1.0), 0.0)
    t = np.clip(t, 0.0, 1.0)
    qx, qy = ax + t * dx, ay + t * dy
    return np.hypot(px - qx, py - qy), t, qx, qy


def insert_vertices(rings: list[np.ndarray], points: np.ndarray, tol: float) -> tuple[list[np.ndarray], int]:
    """Inserts into each ring's edges the points that lie within ``tol`` of an
    edge but not within ``tol`` of any vertex of the shape, each at its
    projection on the nearest such edge.  Returns the new rings (closed as
    stored) and the number of vertices inserted."""
    all_v = np.concatenate([open_ring(r) for r in rings if len(r)]) if rings else np.zeros((0, 2))
    plan: dict[tuple[int, int], list[tuple[float, float, float]]] = {}
    for px, py in points:
        if len(all_v) and (np.hypot(all_v[:, 0] - px, all_v[:, 1] - py) <= tol).any():
            continue
        best = None
        for ri, ring in enumerate(rings):
            e = _edges_of_ring(ring)
            if len(e) == 0:
                continue
            d, t, qx, qy = _project(px, py, e)
            k = int(np.argmin(d))
            if d[k] <= tol and (best is None or d[k] < best[0]):
                best = (d[k], ri, k, t[k], qx[k], qy[k])
        if best is not None:
            _, ri, k, t, qx, qy = best
            plan.setdefault((ri, k), []).append((t, qx, qy))
    if not plan:
        return rings, 0
    out, n = [], 0
    for ri, ring in enumerate(rings):
        v = open_ring(ring)
        closed = len(ring) >= 2 and len(v) < len(ring)
        new = []
        for k in range(len(v)):
            new.append(v[k])
            for t, qx, qy in sorted(plan.get((ri, k), [])):
                new.append(np.array([qx, qy]))
                n += 1
        arr = np.array(new) if new else np.zeros((0, 2))
        if closed and len(arr):
            arr = np.vstack([arr, arr[:1]])
        out.append(arr)
    return out, n


def snap_rings(rings: list[np.ndarray], target_vertices: np.ndarray, target_edges: np.ndarray,
               dist: float) -> tuple[list[np.ndarray], int, np.ndarray]:
    """Moves each vertex to the nearest target vertex within ``dist``, or else
    onto the nearest target edge within ``dist``.  Returns the moved rings, the
    number of vertices moved, and the points placed on target edges (which a
    caller may insert into the targets)."""
    moved, on_edges, out = 0, [], []
    for ring in rings:
        v = ring.copy()
        for i in range(len(v)):
            px, py = v[i]
            if len(target_vertices):
                d = np.hypot(target_vertices[:, 0] - px, target_vertices[:, 1] - py)
                k = int(np.argmin(d))
                if d[k] <= dist:
                    if d[k] > 0:
                        v[i] = target_vertices[k]
                        moved += 1
                    continue
            if len(target_edges):
                d, _, qx, qy = _project(px, py, target_edges)
                k = int(np.argmin(d))
                if 0 < d[k] <= dist:
                    v[i] = (qx[k], qy[k])
                    on_edges.append((qx[k], qy[k]))
                    moved += 1
        out.append(v)
    return out, moved, np.array(on_edges) if on_edges else np.zeros((0, 2))
