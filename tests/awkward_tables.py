"""Small synthetic test tables covering the edge cases that their schemas allow.

They include ties, negative and very large ids, invalid coordinates and filesystem-unsafe names.
They are also skewed: one hot key, one location and one set of duplicates each account for about a
third of the rows.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from coverpoint.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}
_START = datetime(2025, 3, 21, tzinfo=UTC)
_NAN, _INF = float("nan"), float("inf")

# Deliberately corrupted lines.
_MALFORMED_LINES = [
    "x,y",
    "",
    "1,2,",
    "nan,1",
    "1e999,2",
    "1.0d,2",
    "0x1p3,1",
    '"1",2',
    "1;2",
    "١,2",
    ".",
]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (c.split()[0], _ARROW_TYPES[c.split()[1]]) for c in ddl.split(", ")
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return folder


def write_empty_tables(folder: Path) -> Path:
    return write_tables(folder, {"run_requests": [(1, 2, 1, 2, 2.0)]})


def write_edge_case_tables(folder: Path, without: tuple[str, ...] = ()) -> Path:
    rng = np.random.default_rng(5)

    def make_ids(n: int) -> list[int]:
        small_ids = rng.choice(np.arange(-2 * n, 2 * n), n - 2, replace=False).tolist()
        return [*small_ids, 2**62 + 1, -(2**62) - 3]

    def make_timestamp() -> datetime:
        return _START + timedelta(
            days=int(rng.integers(5)), minutes=int(rng.integers(-60, 120))
        )

    def make_vectors(n: int, dim: int, skewed: bool = True) -> list:
        cluster_centers = np.random.default_rng(dim).integers(-40, 40, (4, dim)) * 100.0
        points = cluster_centers[rng.integers(4, size=n)] + rng.integers(
            -12, 13, (n, dim)
        )
        points[rng.random(n) < 0.04] *= 7
        points[rng.random(n) < skewed / 3] = points[-1]
        padding = [1.0] * (dim - 1)
        invalid_vectors = [
            None,
            [],
            padding,
            [*padding, 1.0, 1.0],
            *([x, *padding] for x in (None, _NAN, -_INF)),
        ]
        return [*invalid_vectors, *points[len(invalid_vectors) :].tolist()]

    def make_position() -> tuple[float, float]:
        offset = rng.choice([0.0, 0.0, 0.3, 2.0])
        return tuple(
            (
                np.array([-33.0, -131.0]) + offset + rng.integers(-15, 16, 2) / 1000
            ).tolist()
        )

    def make_pickup(pickup_id: int, position: tuple) -> tuple:
        pickup_ts = make_timestamp()
        fleet_id = rng.choice([7, 7, 7, 1, 2, -3, None, int(rng.integers(10, 30))])
        received_ts = pickup_ts + timedelta(hours=int(rng.choice([0, 0, 0, 70, -1])))
        return (
            pickup_id,
            fleet_id,
            None if rng.random() < 0.02 else pickup_ts,
            received_ts,
            *position,
        )

    positions = [
        (None, 1.0),
        (_NAN, 1.0),
        (1.0, _INF),
        (0.0, 0.0),
        (-0.0, 0.0),
        (-131.0, -33.0),
    ]
    positions += [(-33.0, -131.0)] * 200 + [make_position() for _ in range(500)]
    pickups = [
        make_pickup(pickup_id, position)
        for pickup_id, position in zip(make_ids(len(positions)), positions)
    ]
    pickups += pickups[:40] + [make_pickup(2**40, (-30.0, -130.0))] * 350

    center_sets = {
        ("hubs", "pickups"): [
            None,
            [-33.0, -131.0],
            [-33.0, -131.0],
            *(make_position() for _ in range(3)),
        ],
        ("hubs_next", "pickups"): [
            [-30.0, -130.1],
            [-31.0, -129.0],
            make_position(),
            [1.0],
        ],
        ("Hubs", "pickups"): [[-31.0, -129.0], [-33.0, -131.0]],
        ("it's", "pickups"): [[-33.0, -131.0], [-31.0, -129.0]],
        ("draft", "pickups"): [[], [_NAN, 0.0]],
        ("modes", "readings"): make_vectors(14, 7),
        ("codebook", "spectra"): make_vectors(300, 48),
        ("depots", "demand_sites"): [[0.0, 0.0], [0.0, 0.0], [3000.0, 4000.0]],
    }
    center_rows = [
        (*key, coords) for key, centers in center_sets.items() for coords in centers
    ]

    valid_lines = [f"{x}, {y}e-1" for x, y in rng.integers(-50, 50, (150, 2))]
    lines_by_file = {
        ("plane", "b.csv"): valid_lines[:100],
        ("plane", "B.csv"): ["+.5,5.", "\t-0 ,1E+2 ", "1e-999,007"],
        ("plane", "b.csv.é"): valid_lines[100:],
        ("Plane", "_hidden"): ["4", "4", "4"],
        ("a/b c%2F*=", "../up"): ["1,2,3", "1,2"],
        ("", ""): ["1,2", *_MALFORMED_LINES, "3,4,5"],
        ("blank", "only"): [""],
        ("marked", "bom"): ["\ufeff1,2"],
        ("marked", "crlf"): ["1,2\r", "3\r4"],
    }
    line_rows = [(*key, line) for key, lines in lines_by_file.items() for line in lines]

    def choice(options: list):
        return options[rng.integers(len(options))]

    def make_material(coords: list | None) -> str | None:
        return choice([None, *[f"Band {coords and coords[-1] > 0}"] * 3, "band True"])

    tables = {
        "pickups": [pickups[i] for i in rng.permutation(len(pickups))],
        "stands": [
            (n, *p)
            for n, p in zip(make_ids(260), [*positions[:3], *positions[120:377]])
        ],
        "readings": [
            (reading_id, make_timestamp(), coords, choice([None, False, False, True]))
            for reading_id, coords in zip(make_ids(700), make_vectors(700, 7))
        ],
        "spectra": [
            (n, make_timestamp(), v, make_material(v))
            for n, v in zip(make_ids(200), make_vectors(200, 48))
        ],
        "embeddings": [
            (n, v, choice([None, 0, 0, 1]))
            for n, v in zip(make_ids(60), make_vectors(60, 64))
        ],
        "demand_sites": [
            (
                site_id,
                choice([None, 1, 1, 1, 2, 3, site_id]),
                coords,
                choice([None, -1, 0, 1, 1, 2, 40]),
            )
            for site_id, coords in zip(make_ids(500), make_vectors(500, 2))
        ],
        "center_sets": [
            (center_id, *row)
            for center_id, row in zip(make_ids(len(center_rows)), center_rows)
        ],
        "point_lines": [
            (line_id, *row) for line_id, row in zip(make_ids(len(line_rows)), line_rows)
        ],
        "run_requests": [
            (1, 3, 5, 4, 2.0),
            (2, 3, 5, 4, 2.0),
            (3, 2, 0, 5000, 0.0),
            (4, 2**31 - 1, 2**31 - 1, 1, 0.5),
            (5, None, 5, 4, 2.0),
            (6, 3, -1, 4, 2.0),
            (7, 3, 5, 0, 2.0),
            (8, 3, 5, 4, _NAN),
            (9, 3, 5, 4, _INF),
        ],
    }
    return write_tables(
        folder, {name: rows for name, rows in tables.items() if name not in without}
    )
