"""Small synthetic test tables covering known edge cases."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from climasift.presets import FEATURES
from climasift.sources.tables import table_path

_DOUBLES = [(name, pa.float64()) for name in FEATURES]
_LINES = [
    ("file_path", pa.string()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
_DATE_FIELD = ("obs_date", pa.date32())
_MESSAGE_FIELDS = [
    ("message_id", pa.int64()),
    ("sent_at", pa.timestamp("us")),
    ("sender", pa.string()),
    _DATE_FIELD,
    *_DOUBLES,
]
ARROW_SCHEMAS = {
    "observations": [
        ("row_id", pa.int64()),
        ("source_file", pa.string()),
        _DATE_FIELD,
        *_DOUBLES,
        ("solar", pa.float64()),
        ("remark", pa.string()),
    ],
    "observation_feed": _MESSAGE_FIELDS,
    "feed_arrivals": [
        ("arrival_id", pa.int64()),
        ("arrived_at", pa.timestamp("us")),
        *_MESSAGE_FIELDS,
    ],
    "csv_lines": _LINES,
    "feature_points": [
        ("point_id", pa.int64()),
        *((name, pa.float32()) for name in FEATURES),
    ],
    "point_lines": _LINES,
    "saved_centers": [
        ("model_name", pa.string()),
        ("cluster_no", pa.int64()),
        *_DOUBLES,
    ],
    "saved_scales": [
        ("feature", pa.string()),
        ("mean", pa.float64()),
        ("std", pa.float64()),
    ],
    "embeddings": [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ],
}

HEADER = [name.replace("_", " ").title() for name in FEATURES]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_FAULT_VALUES = (None, nan, inf, -inf, -9999.0, -999.0, -99.0, -0.0, 0.0, 400.0, -75.0)
_SOURCES = ("bulk.csv",) * 5 + (
    "a/x.csv",
    "b/x.csv",
    "A/X.csv",
    "50% + k=v [1].csv",
    "trạm:7.csv",
    "007",
    "",
    " ",
    "_x.csv",
)
_REMARKS = (None,) * 6 + (
    "",
    " ",
    "NA",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " é ",
    "x" * 5000,
)
_EDGE_CASE_FIELDS = (
    "",
    " ",
    "NA",
    "n/a",
    "NaN",
    "NULL",
    "-9999",
    "-999.0",
    "-99",
    " +7. ",
    "-.5",
    "1E-3",
    "-0",
    '"3"',
    '" 4"" "',
)
_MALFORMED_FIELDS = (
    "abc",
    "1f",
    "1d",
    "0x1p3",
    "1e999",
    "Infinity",
    "1 2",
    ".",
    "-",
    "1e",
    "٣",
    "1_000",
    "7\N{LINE SEPARATOR}",
)


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables and return the output directory. Tables with no rows are written empty."""
    for name in ARROW_SCHEMAS:
        write_table(
            Path(table_path(str(output_dir), name)), name, rows_by_table.get(name, [])
        )
    return str(output_dir)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(ARROW_SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_model_rows() -> dict[str, list[tuple]]:
    """Build saved scaling statistics and models. The stale model has a duplicate center and an outlier center."""
    rng = random.Random(1)
    models = {
        f"k{k}": [[rng.gauss(0, 1) for _ in FEATURES] for _ in range(k)]
        for k in (1, 3, 6, 8)
    }
    models["old8"] = [*models["k6"], models["k6"][2], [60.0] * 8]
    models["twin3"] = models["k3"]
    centers = [
        (name, cluster_no, *center)
        for name, model in models.items()
        for cluster_no, center in enumerate(model)
    ]
    scales = zip(
        FEATURES,
        (25, 20, 640, 19, 9, 0.65, 1.35, 0.6),
        (88, 33, 900, 15, 14.5, 0.95, 0.5, 0.23),
        strict=True,
    )
    return {
        "saved_centers": rng.sample(centers, len(centers)),
        "saved_scales": list(scales),
    }


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return shuffled edge-case rows, keyed by table name."""
    rng = random.Random(2)
    tables = {
        "observations": _make_observations(rng),
        "observation_feed": _make_feed(rng),
        "csv_lines": _to_numbered_lines(_make_csv_files(rng)),
        "point_lines": _to_numbered_lines(_make_point_files(rng)),
        "feature_points": _make_feature_points(rng),
        "embeddings": _make_embeddings(rng),
        "feed_arrivals": _make_arrivals(random.Random(3)),
    }
    return make_model_rows() | {
        name: rng.sample(rows, len(rows)) for name, rows in tables.items()
    }


def make_reading(rng: random.Random, humidity_in_percent: bool = False) -> list[float]:
    """Generate feature values for a plausible weather reading at one of a few sites."""
    longitude = rng.choice((-120.5, -0.0, 0.0, 33.25, 150.0))
    latitude = rng.choice((-40.0, 5.5, 61.0))
    max_temp = round(rng.uniform(-5, 35), 2)
    weather = [
        round(max_temp - rng.uniform(0, 12), 2),
        round(max(rng.gauss(1, 4), 0), 2),
        round(rng.uniform(0.5, 8), 3),
    ]
    return [
        longitude,
        latitude,
        float(rng.randrange(2000)),
        max_temp,
        *weather,
        round(rng.random() * (100 if humidity_in_percent else 1), 4),
    ]


def _inject_faults(
    rng: random.Random,
    values: list,
    faults: tuple = _FAULT_VALUES,
    fault_rate: float = 0.02,
) -> list:
    return [
        rng.choice(faults) if rng.random() < fault_rate else value for value in values
    ]


def _make_observations(rng: random.Random) -> list[tuple]:
    readings = []
    for _ in range(700):
        source = rng.choice(_SOURCES)
        obs_date = rng.choice(
            (
                None,
                *(
                    date(year, month, 1)
                    for year in (2021, 2022)
                    for month in range(1, 13)
                ),
            )
        )
        readings.append(
            (
                source,
                obs_date,
                *_inject_faults(rng, make_reading(rng, source.startswith("b"))),
                None,
                rng.choice(_REMARKS),
            )
        )
    readings += [(rng.choice(_SOURCES), *row[1:]) for row in readings[:60]]
    readings += [(*readings[0][:-1], remark) for remark in _REMARKS]
    readings += [("hot.csv", date(2021, 3, 1), *make_reading(rng), None, None)] * 350
    readings += [
        ("dry.csv", date(2022, 5, 1), *make_reading(rng)[:-1], None, None, None)
    ]
    readings += [("lone.csv", None, *make_reading(rng)[:-1], 1.5, None, None)]
    # Percent units can only be detected from this file's latest rows.
    readings += [
        ("turns.csv", date(year, 1, 1), *make_reading(rng, year > 2021), None, None)
        for year in (2020, 2021, 2022)
    ]
    return [(7 * i - 100, *row) for i, row in enumerate(readings)]


def _make_feed(rng: random.Random) -> list[tuple]:
    messages = []
    for i in range(500):
        sent_at = datetime(2023, 1, 1) + timedelta(
            days=rng.randrange(45), seconds=rng.choice((0, 86_399))
        )
        obs_date = rng.choice(
            (
                None,
                date(2022, 1, 1),
                *(
                    sent_at.date() - timedelta(delay)
                    for delay in (-3, -1, 0, 1, 1, 7, 8)
                ),
            )
        )
        sender = rng.choice((None, "", "relay", "relay", "Relay", "percent"))
        messages.append(
            (
                i - 5,
                sent_at,
                sender,
                obs_date,
                *_inject_faults(rng, make_reading(rng, sender == "percent")),
            )
        )
    return (
        messages
        + messages[:40]
        + messages[:1] * 250
        + [(1000 + row[0], *row[1:]) for row in messages[40:80]]
    )


def _make_arrivals(rng: random.Random) -> list[tuple]:
    arrivals = []
    for arrival_id, (message_id, sent_at, *rest) in enumerate(_make_feed(rng)):
        reported_sent_at = rng.choice(
            (sent_at,) * 8 + (datetime(2000, 1, 1), datetime(2099, 1, 1))
        )
        arrivals.append(
            (
                arrival_id,
                sent_at + timedelta(rng.choice((0, 0, 0, 1, 20))),
                message_id,
                reported_sent_at,
                *rest,
            )
        )
    return arrivals


def _make_csv_files(rng: random.Random) -> dict[str, list[str | None]]:
    def make_lines(
        delimiter: str = ",",
        count: int = 25,
        faults: tuple = _EDGE_CASE_FIELDS,
        percent: bool = False,
    ) -> list[str]:
        return [
            delimiter.join(
                map(str, _inject_faults(rng, make_reading(rng, percent), faults, 0.05))
            )
            for _ in range(count)
        ]

    header = ",".join(HEADER)
    valid_line = "1,2,3,20,10,0,1,0.5"
    return {
        "bulk.csv": [header, *make_lines(count=200), *[valid_line] * 100],
        "semicolon.csv": [
            "",
            " \t",
            None,
            BOM + ";".join(HEADER),
            *make_lines(";", percent=True),
            "",
            None,
        ],
        "tab.csv": [BOM + "\t".join(HEADER), *make_lines("\t"), "\t\t\t"],
        "bar.csv": [
            "|".join(reversed(HEADER)).upper(),
            *("|".join(reversed(line.split("|"))) for line in make_lines("|")),
        ],
        "quoted.csv": [
            ",".join(f'" {name} "' for name in HEADER) + ',"a,b"',
            *(f'{line},"x, ""y"""' for line in make_lines()),
        ],
        "open quote.csv": [
            header + ",Remark",
            f'{valid_line},"never, closed',
            f'{valid_line},mid"dle,"x',
        ],
        "twice.csv": [
            header + ",wind ,,Wind (m/s),Höhe %,!!",
            *(f"{line},abc,,1234567890123456789,12," for line in make_lines()),
        ],
        "short.csv": [header, *make_lines(), "1,2,3", ",", '""'],
        "long.csv": [header, *make_lines(), f"{valid_line},", f"x,{valid_line}"],
        "junk.csv": [
            header,
            *make_lines(),
            *(
                f"1,2,{malformed},20,10,{malformed},1,0.5"
                for malformed in _MALFORMED_FIELDS
            ),
            "1,x",
        ],
        "repeated header.csv": [header, *make_lines(), header, *make_lines()],
        "headless.csv": make_lines(),
        "lacking.csv": [",".join(HEADER[1:]), "2,3,20,10,0,1,0.5"],
        "codes.csv": [header, "1,2,-999,20,10,0,1,0.5", "1,2,3,20,10,0,1,"],
        "hyphens.csv": [header.replace(" ", "-"), *make_lines()],
        "one column.csv": ["Wind", "3", "4,5"],
        "tie.csv": ["Wind;a|b;c|d", "1;2;3"],
        "header only.csv": [header],
        "blank.csv": ["", "  "],
        "empty.csv": [None],
        "50% + [1] é#?.csv": [header, *make_lines()],
        "_under:score.csv": [header, *make_lines()],
        "year=2020/.deep/bulk.csv": [header, *make_lines()],
        "folder.csv/inner.txt": [header, *make_lines()],
        "upper.CSV": [header, *make_lines()],
    }


def _make_point_files(rng: random.Random) -> dict[str, list[str | None]]:
    def make_lines(delimiter: str, count: int) -> list[str]:
        values = ([f"{rng.gauss(0, 1):.5f}" for _ in FEATURES] for _ in range(count))
        return [
            delimiter.join(
                _inject_faults(
                    rng,
                    row,
                    ("", "NaN", " +7. ", "-.5", "1E-3", '"3"', *_MALFORMED_FIELDS),
                )
            )
            for row in values
        ]

    invalid_lines = [
        None,
        "",
        " \t",
        "# note",
        "NaN,1,2,3,4,5,6,7",
        "1,2,3",
        "1,2,3,4,5,6,7,8,",
        "1," * 3000,
    ]
    return {
        "a b.ml.csv": [
            ",".join(FEATURES),
            *make_lines(",", 150),
            *invalid_lines,
            "\t 1,2,3,4,0,1,2,3 \t",
            ",".join(FEATURES),
        ],
        "a!.ml.csv": make_lines(",", 40),
        "B.txt": make_lines(",", 4),
        "sub/é.tsv": make_lines("\t", 20),
        "semicolons": make_lines(";", 20),
        "empty.csv": [None],
    }


def _to_numbered_lines(files: dict[str, list[str | None]]) -> list[tuple]:
    return [
        (path, 1000 * i - 7, line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _make_feature_points(rng: random.Random) -> list[tuple]:
    points = [
        _inject_faults(
            rng,
            [rng.gauss(i % 3 - 1, 0.7) for _ in FEATURES],
            (None, nan, inf, -0.0),
            0.01,
        )
        for i in range(600)
    ]
    points += [[0.25] * 8] * 300 + [[1e4] * 8, [0.0] * 7 + [-35.0]]
    return [(3 * i - 50, *point) for i, point in enumerate(points)]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [
        (
            [rng.gauss(i % 4, 1) for _ in range(64)],
            rng.choice((i % 4 - 1,) * 5 + (None,)),
        )
        for i in range(80)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [None] + [1.0] * 63,
        [nan] * 64,
        [1.0] * 63 + [inf],
    ]
    return [
        (i, *row)
        for i, row in enumerate(
            [*((vector, 1) for vector in invalid_vectors), *vectors, ([9.0] * 64, 99)]
        )
    ]
