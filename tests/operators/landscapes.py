"""Synthetic polygon layers that exercise the less common code paths of the tiled operators."""

import numpy as np

from tests import planar


def patchwork(grid_size: int, share: float = 0.7, seed: int = 0) -> list[bytes]:
    """Return a random subset of jittered grid cells whose union has holes, islands and pinch points."""
    rng = np.random.default_rng(seed)
    vertices = np.indices((grid_size + 1, grid_size + 1)).transpose(
        1, 2, 0
    ) + rng.uniform(-0.2, 0.2, (grid_size + 1, grid_size + 1, 2))
    cells = (
        planar.corners(x, y, x + 1, y + 1)
        for x, y in np.argwhere(rng.random((grid_size, grid_size)) < share)
    )
    return [
        planar.polygon(planar.grid_to_degrees([vertices[corner] for corner in cell]))
        for cell in cells
    ]


def pile(count: int, x: float = 0, y: float = 0, seed: int = 0) -> list[bytes]:
    """Return nearly coincident squares that no grid partitioning can separate."""
    offsets = np.random.default_rng(seed).uniform(0, 0.1, (count, 2))
    return [
        planar.grid_box(x + dx, y + dy, x + dx + 1, y + dy + 1) for dx, dy in offsets
    ]


def comb(grid_size: int) -> list[bytes]:
    """Return jittered grid cells that form one comb-shaped polygon whose perimeter grows linearly with the cell count."""
    grid = np.indices((grid_size + 1, grid_size + 1)).transpose(1, 2, 0)
    vertices = grid + np.random.default_rng(0).uniform(-0.2, 0.2, grid.shape)
    cells = (
        planar.corners(x, y, x + 1, y + 1)
        for x in range(grid_size)
        for y in range(grid_size)
        if x % 2 == 0 or y == 0
    )
    return [
        planar.polygon(planar.grid_to_degrees([vertices[corner] for corner in cell]))
        for cell in cells
    ]
