"""Edge-case rows appended to the smallest test tables. All data is synthetic, including the corrupted files."""

from datetime import datetime

from tests.planar import corners, multi, grid_to_degrees, grid_box, polygon
from tests.shapefile_bytes import build_shapefile

# ID offset that avoids collisions with the IDs in the test tables.
N = 900_000_000
OPEN, CLOSED = "Open Access", "Closed Access"
LONG_NAME = "Cañada " + "é" * 200 + " 🌲"
BOW_TIE = polygon(grid_to_degrees([(30, 0), (34, 3), (34, 0), (30, 1)]))
SLIVER_WIDTH = 0.01


def _holdings() -> list[tuple]:
    polygon_with_hole = polygon(
        grid_to_degrees(corners(10, 0, 15, 5)), grid_to_degrees(corners(11, 1, 14, 4))
    )
    reordered_square = polygon(
        grid_to_degrees([(1, 1), (1, 0), (0.5, 0), (0, 0), (0, 0), (0, 1)]), order=">"
    )
    return [
        (N + 1, 0, grid_box(0, 0, 1, 1)),
        (N + 1, 0, grid_box(0, 0, 1, 1)),
        (N + 2, None, multi(reordered_square)),
        (N + 1, 1, grid_box(1 + SLIVER_WIDTH, 0, 2, 1)),
        (N + 1, None, grid_box(1.5, 0.5, 3, 2)),
        (N + 3, 0, polygon_with_hole),
        (N + 3, 0, grid_box(12, 2, 13, 3)),
        (N + 3, 0, grid_box(11, 1 + SLIVER_WIDTH, 14, 1.5)),
        (N + 4, 0, BOW_TIE),
        (
            N + 4,
            0,
            polygon(
                grid_to_degrees(
                    [(40, 0), (42, 0), (42, 2), (41, 2), (41, 3), (41, 2), (40, 2)]
                )
            ),
        ),
        (N + 4, 0, multi(grid_box(50, 0, 52, 2), grid_box(51, 1, 53, 3))),
        (N + 5, 0, polygon(grid_to_degrees([(60, 0), (61, 0), (62, 0)]))),
        (N + 5, 1, multi()),
        (N + 6, 0, None),
        (N + 7, 0, grid_box(70, 0, 95, 25)),
        (N + 7, 0, grid_box(80, 10, 81, 11)),
        (None, 0, grid_box(3, 0, 4, 1)),
        (N + 99, None, grid_box(4, 0, 5, 1)),
        (N + 8, 0, grid_box(-1, -1, 0, 0)),
        *((N + 3, 1, grid_box(-offset - 1, -1, -offset, 0)) for offset in range(1, 12)),
    ]


def _edits() -> list[tuple]:
    def make_edit(
        edit_id: int,
        holding_id: int,
        op: str,
        values: tuple,
        edited_at: tuple,
        received_at: tuple,
    ) -> tuple:
        return (
            N + edit_id,
            N + holding_id,
            op,
            *values,
            datetime(2025, *edited_at),
            datetime(2025, *received_at),
        )

    null_values = (None, None, None)
    return [
        make_edit(1, 3, "delete", null_values, (2, 1), (2, 1)),
        make_edit(2, 3, "update", (N + 1, 1, grid_box(1, 0, 2, 1)), (1, 15), (7, 9)),
        make_edit(
            3, 4, "update", (N + 2, None, grid_box(1, 1, 2, 2)), (3, 1), (3, 1, 1)
        ),
        make_edit(4, 4, "update", (N + 2, 0, BOW_TIE), (3, 1), (3, 1, 1, 0, 1)),
        make_edit(4, 4, "update", (N + 2, 0, BOW_TIE), (3, 1), (3, 1, 1, 0, 1)),
        make_edit(
            5,
            500,
            "update",
            (N + 9, 0, grid_box(20, 20, 21, 21)),
            (4, 30, 23, 59, 59),
            (5, 2),
        ),
        make_edit(6, 501, "delete", null_values, (9, 1), (9, 1)),
        make_edit(7, 14, "delete", null_values, (1, 5), (1, 5)),
        make_edit(8, 14, "insert", (N + 7, 0, grid_box(70, 0, 90, 30)), (6, 5), (6, 5)),
        make_edit(9, 18, "update", null_values, (5, 5), (5, 5)),
        make_edit(10, 6, "update", (N + 3, 0, multi()), (5, 6), (5, 6)),
    ]


def _deliveries() -> list[tuple]:
    def make_ring(
        x0: float, y0: float, x1: float, y1: float, hole: bool = False
    ) -> list:
        vertices = [(-13358338 + x, 4579426 + y) for x, y in corners(x0, y0, x1, y1)]
        return vertices if hole else vertices[::-1]

    outer_hole = make_ring(10, 10, 90, 90, hole=True)
    inner_hole = make_ring(40, 40, 60, 60, hole=True)
    nested_rings = [
        inner_hole,
        make_ring(0, 0, 100, 100),
        make_ring(30, 30, 70, 70),
        outer_hole,
    ]
    valid_shapefile = build_shapefile(
        [
            (nested_rings, "7", "1", "Cañada 🌲", "20240229"),
            ([make_ring(0, 0, 5, 5)], "8", "0", "deleted", ""),
            (None, "**********", "", "", ""),
            (
                [make_ring(-9000, 0, -8900, 100)],
                "9",
                "**",
                '  "quoted", too',
                "19991231",
            ),
        ],
        deleted=[2],
    )
    alt_schema_shapefile = build_shapefile(
        [([make_ring(50, 50, 250, 150)], "note", "12")],
        [("NOTES", "C", 9), ("UNIT_ID", "N", 4)],
    )
    bad_index_shapefile = build_shapefile([([make_ring(0, 0, 7, 7)], "13", "", "", "")])
    shapefiles = [
        valid_shapefile,
        valid_shapefile,
        alt_schema_shapefile,
        build_shapefile([]),
        valid_shapefile | {"shx": None},
        dict.fromkeys(valid_shapefile),
        valid_shapefile | {"shp": b""},
        valid_shapefile | {"shp": b"PK" + bytes(200)},
        valid_shapefile | {"dbf": valid_shapefile["dbf"][:-20]},
        valid_shapefile | {"dbf": alt_schema_shapefile["dbf"]},
        bad_index_shapefile | {"shx": bad_index_shapefile["shx"][:100] + b"\x7f" * 8},
    ]
    received_at = datetime(2025, 3, 1)
    return [
        (N + i, None, "../_same name", *shapefile.values(), None, received_at)
        for i, shapefile in enumerate(shapefiles)
    ]


def _make_history_row(timestamp: datetime | None, total_acres: int | None) -> tuple:
    return timestamp, total_acres, *[None] * 25


ODD_ROWS = {
    "holding": [(N + i, *row) for i, row in enumerate(_holdings())],
    "land_unit": [
        (
            N + 1,
            "Test Meadow",
            OPEN,
            N + 1,
            N + 2,
            "page/1",
            "Testshire",
            "Fee",
            "Park",
            "Meadow",
        ),
        (N + 2, "Test Meadow", OPEN, N + 1, N + 2, None, None, None, None, "Meadow"),
        (
            N + 3,
            LONG_NAME,
            CLOSED,
            N + 2,
            N + 3,
            "page/1",
            "Testshire",
            "Fee",
            "Park",
            "  ",
        ),
        (
            N + 4,
            "Test Meadow ",
            "open access",
            N + 1,
            N + 77,
            "",
            "testshire",
            "Lease",
            "Unseen",
            "",
        ),
        (N + 5, None, None, N + 1, None, "", "", "", "", None),
        (
            N + 6,
            "No Land",
            CLOSED,
            N + 4,
            N + 4,
            None,
            "Testshire",
            "Fee",
            "Park",
            None,
        ),
        (
            N + 7,
            "Wide 🌲 Range",
            OPEN,
            N + 3,
            N + 1,
            "page/7",
            "Testshire",
            "Fee",
            "Park",
            'a "b", c',
        ),
        (
            N + 8,
            "No Owner",
            CLOSED,
            N + 77,
            N + 1,
            None,
            "Testshire",
            "Fee",
            "Park",
            None,
        ),
        (N + 9, "Not Yet", OPEN, N + 1, N + 1, None, "Testshire", "Fee", "Park", None),
    ],
    "agency": [
        (N + 1, "Calvera Parks Department", "State", *["text"] * 7),
        (N + 2, "Calvera Parks Department", "state", *[None] * 7),
        (N + 3, None, None, *[None] * 7),
        (N + 4, "Landless Trust", "Nonprofit", *[LONG_NAME] * 7),
    ],
    "registry": [
        (N + 1, "Test Meadow", N + 2, OPEN, "retired"),
        (N + 3, "Test Meadow", N + 2, OPEN, "active"),
        (N + 4, "No Land", None, CLOSED, None),
        (N + 6, "Wide 🌳🌳 Range", N + 1, OPEN, "active"),
        (N + 7, "Wide  Range", N + 1, OPEN, "active"),
        (N + 8, "Wide  Range", N + 1, OPEN, "pending"),
    ],
    "park_label": [
        ("Test Meadow", "meadow"),
        ("Test Meadow", "Meadow"),
        ("Test Meadow", "Meadow"),
        ("Test Meadow", None),
        ("Wide 🌲 Range", None),
        (None, "nameless"),
        ("", "blank"),
    ],
    "stats_history": [
        _make_history_row(None, None),
        _make_history_row(None, 5),
        _make_history_row(datetime(2016, 3, 13, 2, 30, 0, 999999), 100),
        _make_history_row(datetime(2016, 3, 14), 110),
        _make_history_row(datetime(2016, 3, 14), 90),
        _make_history_row(datetime(2025, 1, 1, 2), 0),
    ],
    "holding_edit": _edits(),
    "shapefile_delivery": _deliveries(),
}
