"""Brute-force NumPy reference geometry for verifying results. Shares no code with the library.

A shape is a list of polygons, each a list of closed rings as arrays of shape (n, 2).
"""

import struct
from collections.abc import Callable, Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

SQUARE_METRES_PER_ACRE = 4046.872609874252
EARTH_RADIUS_METRES = 6378137.0


def parse(wkb: bytes | None) -> list:
    """Parse a WKB Polygon or MultiPolygon into a list of its non-empty polygons."""

    def read_geometry(offset: int) -> tuple[list, int]:
        order = "<" if wkb[offset] else ">"
        geometry_type, count = struct.unpack_from(order + "II", wkb, offset + 1)
        offset, parts = offset + 9, []
        for _ in range(count):
            if geometry_type == 6:
                polygons, offset = read_geometry(offset)
                parts += polygons
            else:
                (num_points,) = struct.unpack_from(order + "I", wkb, offset)
                parts.append(
                    np.frombuffer(wkb, order + "f8", 2 * num_points, offset + 4)
                    .reshape(-1, 2)
                    .astype(float)
                )
                offset += 4 + 16 * num_points
        return (parts if geometry_type == 6 or not parts else [parts]), offset

    return read_geometry(0)[0] if wkb else []


def polygon(*rings: Sequence, order: str = "<") -> bytes:
    """Encode a WKB Polygon from rings that omit their closing point."""
    closed_rings = [[*ring, ring[0]] for ring in rings]
    body = b"".join(
        struct.pack(order + "I", len(ring)) + np.array(ring, order + "f8").tobytes()
        for ring in closed_rings
    )
    return struct.pack(order + "BII", order == "<", 3, len(rings)) + body


def multi(*polygons: bytes) -> bytes:
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def corners(x0: float, y0: float, x1: float, y1: float) -> list:
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def box(x0: float, y0: float, x1: float, y1: float) -> bytes:
    return polygon(corners(x0, y0, x1, y1))


def grid_to_degrees(ring: Sequence) -> list:
    """Convert points on a roughly 100-metre grid to degrees that are exactly representable as floats."""
    return [(-120 + x / 1024, 38 + y / 1024) for x, y in ring]


def grid_box(x0: float, y0: float, x1: float, y1: float) -> bytes:
    """Build a WKB rectangle from grid coordinates (see ``grid_to_degrees``)."""
    return polygon(grid_to_degrees(corners(x0, y0, x1, y1)))


def transform_rings(shape: list, transform: Callable) -> list:
    return [[transform(ring) for ring in rings] for rings in shape]


def albers(points: np.ndarray) -> np.ndarray:
    flattening = 1 / 298.257222101
    e = np.sqrt(flattening * (2 - flattening))

    def q(latitude):
        sin = np.sin(np.radians(latitude))
        return (1 - e**2) * (sin / (1 - (e * sin) ** 2) + np.arctanh(e * sin) / e)

    def m(latitude):
        return np.cos(np.radians(latitude)) / np.sqrt(
            1 - (e * np.sin(np.radians(latitude))) ** 2
        )

    n = (m(34) ** 2 - m(40.5) ** 2) / (q(40.5) - q(34))
    rho, rho0 = (
        EARTH_RADIUS_METRES * np.sqrt(m(34) ** 2 + n * (q(34) - q(latitude))) / n
        for latitude in (points[:, 1], 0)
    )
    theta = n * np.radians(points[:, 0] + 120)
    return np.column_stack([rho * np.sin(theta), rho0 - rho * np.cos(theta) - 4e6])


def from_mercator(points: np.ndarray) -> np.ndarray:
    latitude = 2 * np.arctan(np.exp(points[:, 1] / EARTH_RADIUS_METRES)) - np.pi / 2
    return np.degrees(np.column_stack([points[:, 0] / EARTH_RADIUS_METRES, latitude]))


def signed_area(ring: np.ndarray) -> float:
    """Return the ring's signed area, which is positive for anticlockwise rings."""
    x, y = (ring - ring[0]).T
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2)


def ring_area(shape: list) -> float:
    """Return the total shell area minus the total hole area, regardless of ring orientation."""
    return sum(
        abs(signed_area(ring)) * (-1 if ring_idx else 1)
        for rings in shape
        for ring_idx, ring in enumerate(rings)
    )


def ring_acres(wkb: bytes | None) -> float | None:
    return (
        None
        if wkb is None
        else ring_area(transform_rings(parse(wkb), albers)) / SQUARE_METRES_PER_ACRE
    )


def round_half_up(value: float | Decimal | None, places: int = 3) -> Decimal | None:
    return (
        None
        if value is None
        else Decimal(str(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    )


def points(shape: list) -> np.ndarray:
    return np.vstack([np.empty((0, 2)), *(ring for rings in shape for ring in rings)])


def bounds(shape: list) -> np.ndarray:
    return np.concatenate([points(shape).min(axis=0), points(shape).max(axis=0)])


def edges(shape: list) -> np.ndarray:
    """Return edges as (x0, y0, x1, y1) rows, oriented with the polygon interior on the left."""
    oriented_rings = [
        ring if (signed_area(ring) >= 0) != bool(ring_idx) else ring[::-1]
        for rings in shape
        for ring_idx, ring in enumerate(rings)
    ]
    return np.vstack(
        [
            np.empty((0, 4)),
            *(np.hstack([ring[:-1], ring[1:]]) for ring in oriented_rings),
        ]
    )


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def with_crossings(ring: np.ndarray) -> np.ndarray:
    """Insert a vertex at each self-intersection, since geometry repair locates them in degrees, before projection."""
    starts = ring[:-1]
    deltas = np.diff(ring, axis=0)
    noded = []
    for point, delta in zip(starts, deltas):
        with np.errstate(all="ignore"):
            t, u = (
                _cross(starts - point, vector) / _cross(delta, deltas)
                for vector in (deltas, delta)
            )
        crossings = np.sort(t[(abs(t - 0.5) < 0.499999) & (abs(u - 0.5) < 0.499999)])
        noded += [point, *(point + fraction * delta for fraction in crossings)]
    return np.array([*noded, ring[-1]])


def decompose_into_trapezoids(
    shapes: Sequence[list], predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Decompose the region whose winding numbers satisfy ``predicate``, cutting vertically at vertices and crossings.

    Each row holds a trapezoid's centre x, width, lower and upper y at the centre, and lower and upper slope.
    A positive winding number marks the interior of a shape after the nightly repair: a bow-tie's smaller
    lobe has a negative winding number, and the overlap of two polygons has a winding number of two.
    """
    edges_by_shape = [edges(shape) for shape in shapes]
    segments = np.vstack([np.empty((0, 4)), *edges_by_shape])
    shape_ids = np.repeat(
        np.arange(len(shapes)), [len(shape_edges) for shape_edges in edges_by_shape]
    )
    starts = segments[:, :2]
    deltas = segments[:, 2:] - segments[:, :2]
    xmin, xmax = np.sort(segments[:, ::2]).T
    cuts = [xmin, xmax]
    for i in range(len(segments)):
        candidates = np.flatnonzero((xmin[:i] < xmax[i]) & (xmax[:i] > xmin[i]))
        with np.errstate(all="ignore"):
            determinant, offsets = (
                _cross(deltas[i], deltas[candidates]),
                starts[candidates] - starts[i],
            )
            t, u = (
                _cross(offsets, deltas[candidates]) / determinant,
                _cross(offsets, deltas[i]) / determinant,
            )
        cuts.append(
            starts[i, 0] + t[(0 < t) & (t < 1) & (0 < u) & (u < 1)] * deltas[i, 0]
        )
    cuts = np.unique(np.concatenate(cuts))
    trapezoids = []
    for x, width in zip((cuts[:-1] + cuts[1:]) / 2, np.diff(cuts)):
        active_edges = np.flatnonzero((xmin <= x) & (x < xmax))
        slope = deltas[active_edges, 1] / deltas[active_edges, 0]
        y = starts[active_edges, 1] + (x - starts[active_edges, 0]) * slope
        active_edges, y, slope = (
            values[np.argsort(y)] for values in (active_edges, y, slope)
        )
        winding_changes = np.zeros((len(y), len(shapes)), int)
        winding_changes[np.arange(len(y)), shape_ids[active_edges]] = np.sign(
            deltas[active_edges, 0]
        )
        bands = np.flatnonzero(predicate(winding_changes.cumsum(axis=0))[:-1])
        trapezoids += [(x, width, *y[i : i + 2], *slope[i : i + 2]) for i in bands]
    return np.array(trapezoids).reshape(-1, 6)


def area_where(
    shapes: Sequence[list], predicate: Callable[[np.ndarray], np.ndarray]
) -> float:
    _, width, low, high, _, _ = decompose_into_trapezoids(shapes, predicate).T
    return float(width @ (high - low))


def repair_to_trapezoids(shape: list) -> list:
    """Return the region of a shape retained by the nightly repair, as trapezoids."""
    trapezoids = []
    for x, width, low, high, low_slope, high_slope in decompose_into_trapezoids(
        [shape], lambda winding: winding[:, 0] > 0
    ):
        dx = np.array([-1, 1, 1, -1, -1]) * width / 2
        is_upper = np.array([False, False, True, True, False])
        ring = np.column_stack(
            [x + dx, np.where(is_upper, high + high_slope * dx, low + low_slope * dx)]
        )
        trapezoids += [[ring]] if min(width, high - low) > 1e-12 else []
    return trapezoids


def clipped(ring: np.ndarray, window: Sequence[float]) -> np.ndarray:
    """Clip a ring to a bounding box one side at a time (Sutherland-Hodgman)."""
    for axis, limit, sign in (
        (0, window[0], 1),
        (1, window[1], 1),
        (0, window[2], -1),
        (1, window[3], -1),
    ):
        signed_distances = sign * (ring[:, axis] - limit)
        vertices = []
        for a, b, dist_a, dist_b in zip(
            ring, ring[1:], signed_distances, signed_distances[1:]
        ):
            vertices += [a] if dist_a >= 0 else []
            vertices += (
                [a + (b - a) * dist_a / (dist_a - dist_b)]
                if dist_a * dist_b < 0
                else []
            )
        ring = np.array(vertices + vertices[:1] or [window[:2]])
    return ring


def covered_acres(
    shapes: Sequence[list],
    inside: Sequence[list] | None = None,
    outside: Sequence[list] = (),
) -> float:
    """Return the acreage of the union of ``shapes``, optionally clipped to ``inside`` and excluding ``outside``."""
    groups = [shapes, inside or (), outside]

    def is_included(winding: np.ndarray) -> np.ndarray:
        masks = np.split(
            winding > 0, np.cumsum([len(group) for group in groups[:2]]), axis=1
        )
        covered, within, excluded = (mask.any(axis=1) for mask in masks)
        return covered & (within | (inside is None)) & ~excluded

    return (
        area_where(
            [transform_rings(shape, albers) for group in groups for shape in group],
            is_included,
        )
        / SQUARE_METRES_PER_ACRE
    )


def distances_to_border(query_points: np.ndarray, shape: list) -> np.ndarray:
    segments = edges(shape)
    offsets = query_points[:, None] - segments[:, :2]
    deltas = segments[:, 2:] - segments[:, :2]
    t = np.clip(
        (offsets * deltas).sum(axis=2) / np.maximum((deltas**2).sum(axis=1), 1e-300),
        0,
        1,
    )
    return np.linalg.norm(offsets - t[..., None] * deltas, axis=2).min(axis=1)


def within(a: list, b: list, distance: float) -> bool:
    gap = min(
        distances_to_border(points(a), b).min(), distances_to_border(points(b), a).min()
    )
    return (
        bool(gap <= distance)
        or area_where([a, b], lambda winding: (winding > 0).all(axis=1)) > 0
    )


def boxes_within(
    boxes: np.ndarray, target: np.ndarray, distance: float = 0.0
) -> np.ndarray:
    """Return the indices of the boxes that intersect the ``target`` box expanded by ``distance``."""
    return np.flatnonzero(
        (
            (boxes[:, :2] <= target[2:] + distance)
            & (boxes[:, 2:] >= target[:2] - distance)
        ).all(axis=1)
    )


def is_invalid(shape: list) -> bool:
    """Return whether a ring revisits a vertex or is degenerate, or any region's winding number is not 0 or 1."""
    for ring in (ring for rings in shape for ring in rings):
        vertices = ring[1:][(ring[1:] != ring[:-1]).any(axis=1)]
        if len(vertices) < 3 or len(np.unique(vertices, axis=0)) < len(vertices):
            return True
        if not _cross(vertices[1:] - vertices[0], vertices[1] - vertices[0]).any():
            return True
    return (
        area_where([shape], lambda winding: (winding[:, 0] < 0) | (winding[:, 0] > 1))
        > 1e-15
    )
