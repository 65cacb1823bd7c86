"""Small test tables covering edge cases. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    [None, 2.0, 30.0],
    [nan, inf, 30.0],
    [50.0, 8.0, -inf],
    [nan] * 3,
]
EDGE_CASE_READINGS = [
    "1.5,-2,3",
    "1e3,+1,.5",
    "1, 1.5 ,\t3",
    "1.5d,0x1.8p3,5.",
    "7f,-0X.8P1D,2E-1",
    "NaN,-Infinity,3",
    "1,2,1e999",
    "nan,inf,3",
    "1_000,2,3",
    "0x1F,2,3",
    '"1",2,3',
    "1,,3",
    "1,2,",
    "1,2, ",
    "1,2,3,,",
    "1,2,3,4",
    "٣,2,3",
    "1,\N{NBSP}2,3",
    "1;2;3",
    "x,y,z",
    "",
    ",,",
]
_K2_HEADING = "********** Final centers computed for k=2 **********"
_EDGE_CASE_SUFFIXES = ["1, 2", "NaN)", ")", "1,)", "1) ", "1,2,3,4,5)"]
EDGE_CASE_REPORTS = {
    "run 1/a+b%": [
        "DenseVector(9)",
        "Final centers:",
        "DenseVector(50, 8, 3e1)",
        "x DenseVector(1)",
        "DenseVector(0,0,0)",
    ],
    "Run": [
        _K2_HEADING,
        "02 -> DenseVector(1, 2)",
        "",
        "1 -> DenseVector(1.0, 0x1p1)",
        "DenseVector(7)",
        _K2_HEADING,
        _K2_HEADING + " ",
    ],
    "run": [
        _K2_HEADING,
        "1 -> DenseVector(1)",
        _K2_HEADING,
        *["1 -> DenseVector(1)"] * 2,
        _K2_HEADING,
        "0 -> DenseVector(1)",
        "1 -> DenseVector(2)",
    ],
    "": [
        line
        for suffix in _EDGE_CASE_SUFFIXES
        for line in ("Final centers:", f"DenseVector({suffix}")
    ],
    "mixed": [
        "\N{BOM}Final centers:",
        "Final centers:",
        "DenseVector(1)",
        "DenseVector(1, 2)",
    ],
    "headless": ["1 -> DenseVector(1)"],
}
_TOWN_COORDINATES = [
    (50.0, 8.0),
    (-30.0, 20.0),
    (35.0, 139.0),
    (48.0, -95.0),
    (-13.0, -51.0),
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write a Parquet file for every table that the queries read."""
    rng = random.Random(7)

    def write(name: str, columns: str, rows: list[tuple], **types: pa.DataType) -> None:
        rng.shuffle(rows)
        arrays = {
            column: pa.array(values, types.get(column))
            for column, values in zip(columns.split(), zip(*rows))
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")

    def make_reading() -> list[float]:
        x, y = rng.choice(_TOWN_COORDINATES)
        return [
            round(rng.gauss(x, 1), 4),
            round(rng.gauss(y, 1), 4),
            float(rng.choice([20, 30, 40, 75])),
        ]

    def make_csv_reading() -> str:
        return ",".join(map(str, make_reading()))

    def make_timestamp() -> datetime:
        # Leave Q2 empty and concentrate timestamps around the start of daylight saving time in New York.
        day = rng.choice(
            [datetime(2024, month, 10) for month in (1, 3, 3, 9, 11)]
            + [datetime(2024, 10, 1)]
        )
        return day + timedelta(minutes=30 * rng.randrange(9))

    # Skew the data: a third of the points share one vector, and a third share one sensor.
    boundary_vectors = [
        [0.0, -0.0, 30.0],
        [-0.0, 0.0, 30.0],
        [90.0, -180.0, 1.0],
        [90.5, 0.0, 1.0],
        [-0.5, -0.5, -1.0],
    ]
    outlier_vectors = [[50.0, 8.0, 65535.0]] * 7 + [[35.0, 139.0, 1.7e6]]
    vectors = (
        [make_reading() for _ in range(370)]
        + [[50.25, 8.5, 30.0]] * 200
        + boundary_vectors
        + outlier_vectors
        + INVALID_VECTORS * 2
    )
    rng.shuffle(vectors)
    points = []
    for i, vector in enumerate(vectors):
        received_at = make_timestamp()
        delay = rng.choice(
            [timedelta(0)] * 4
            + [timedelta(hours=hours) for hours in (24, 25, -3, 200_000)]
            + [None]
        )
        sensor_id = rng.choice([7, 7, 7, None, 11, 12, 13, 14, 1000 + i // 20])
        points.append(
            (
                2**33 + 3 * i,
                sensor_id,
                None if delay is None else received_at - delay,
                received_at,
                vector,
            )
        )
    write("points", "point_id sensor_id captured_at received_at features", points)

    changes = [
        (
            i,
            2**33 + rng.randrange(60),
            make_timestamp(),
            rng.random() < 0.3,
            rng.choice(vectors),
        )
        for i in range(120)
    ]
    changes += [
        (200 + i, 2**33 + 90 + 3 * i, make_timestamp(), False, vector)
        for i, vector in enumerate(INVALID_VECTORS)
    ]
    write(
        "point_changes",
        "change_id point_id changed_at is_deleted features",
        changes + changes[:30],
    )

    raw_texts = [f"t,{make_csv_reading()},counts" for _ in range(150)] + [
        f"t,{reading}" for reading in EDGE_CASE_READINGS
    ]
    raw_texts += [
        "",
        " \t",
        "\N{BOM}time,x,y,z",
        "# note",
        ",1,2,3",
        f"t,1,2,3,{'remark ' * 5000}",
    ]
    raw_lines = [
        (2**34 + i, rng.choice([7, 8, None]), make_timestamp(), line)
        for i, line in enumerate(raw_texts)
    ]
    write(
        "raw_lines",
        "line_id sensor_id received_at line",
        raw_lines + raw_lines[140:160] + raw_lines[:1] * 90,
    )
    lines = (
        [make_csv_reading() for _ in range(150)]
        + ["1,2,3"] * 80
        + EDGE_CASE_READINGS
        + ["\N{BOM}1,2,3"] * 40
    )
    write("point_lines", "line_id line", list(enumerate(lines)))
    write(
        "k_lines",
        "line",
        [
            (line,)
            for line in ["1", " 3", "2 ", "3", "", "  ", "0", "-4", "2.5", "five", "+5"]
        ],
    )

    def make_centroids(k: int) -> list[tuple[int, list[float]]]:
        edge_case_centroids = [
            [50.0, 8.0, 25.0],
            [50.0, 8.0, 35.0],
            [50.0, 8.0, 25.0],
            [0.0, 0.0, -9999.0],
        ]
        return [
            (2 * i + 1, vector)
            for i, vector in enumerate(
                (edge_case_centroids + [make_reading() for _ in range(k)])[:k]
            )
        ]

    initial_centroids = [(k, *row) for k in (1, 2, 3, 10) for row in make_centroids(k)]
    write("start_centroids", "k cluster_id centroid", initial_centroids, k=pa.int32())
    shared_centroids = make_centroids(6)
    trial_centroids = [
        (trial_id, *row)
        for trial_id, rows in {
            4: make_centroids(5),
            8: shared_centroids,
            9: shared_centroids,
        }.items()
        for row in rows
    ]
    write("trial_centroids", "trial_id cluster_id centroid", trial_centroids)
    k_by_model = {"live": 12, "next": 13, "stale": 6, "fine": 60, "Live": 1}
    model_centroids = [
        (name, *row) for name, k in k_by_model.items() for row in make_centroids(k)
    ]
    write("model_centroids", "model_name cluster_id centroid", model_centroids)

    def make_high_dim_vector(num_dims: int, cluster_id: int) -> list[float]:
        return [
            float(rng.randrange(9) + 40 * (channel % 6 == cluster_id))
            for channel in range(num_dims)
        ]

    materials = ["slag", "Slag", "slag ", "", "érable", "zinc"]
    spectra = [
        (rng.choice([materials[i % 6], None, "zinc"]), make_high_dim_vector(32, i % 6))
        for i in range(120)
    ]
    spectra += [(None, [0.0] * 32)] * 30 + [
        ("broken", vector) for vector in INVALID_VECTORS + [[nan] * 32, [None] * 32]
    ]
    write(
        "spectra",
        "spectrum_id sensor_id material features",
        [(i, 7, *row) for i, row in enumerate(spectra)],
    )
    embeddings = (
        [make_high_dim_vector(64, i % 6) for i in range(60)]
        + [[0.1] * 64] * 20
        + INVALID_VECTORS
    )
    write(
        "embeddings",
        "vec_id embedding",
        list(enumerate(embeddings)),
        embedding=pa.list_(pa.float32()),
    )
    order_lines = [tuple(vector) for vector in vectors if vector and len(vector) == 3]
    write("lineitem", "l_quantity l_extendedprice l_discount", order_lines)
    report_lines = [
        (name, 3 * i - 4, line)
        for name, lines in EDGE_CASE_REPORTS.items()
        for i, line in enumerate(lines)
    ]
    write("report_lines", "report_name line_no line", report_lines)
