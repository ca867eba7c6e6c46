"""Generate tables dominated by edge-case values. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tierhouse.model import MEASURES, REPORT_FIELDS, STAR_TABLES

MISSING_VALUES = [None, "", " ", "-", " NA ", "na", "Na", "\tNA"]
WORDS = [
    "Unarmed",
    " unarmed ",
    "UNKNOWN",
    "İz",
    "iz",
    "É",
    "é",
    "é",
    "～",
    "😀",
    'a, "b"',
    "x\ny",
    "z" * 51,
]
NUMBERS = [
    *(
        "0",
        "-0",
        "0.0",
        "1",
        "1.0",
        " 7 ",
        "007",
        "-1",
        "0.25",
        "0.5",
        "0.75",
        "33.3",
        "33.4",
        "99.99",
        "100",
        "120",
    ),
    *(
        "100.000000000000000001",
        "9" * 18,
        "9" * 19,
        "1e2",
        "NaN",
        ".5",
        "5.",
        "+5",
        "12%",
        "1,200",
        "7\n",
        "٣",
    ),
]
MONTHS = ["January", " FEBRUARY ", "february", "March", "December", "Feb", "2", "Aprİl"]
DAYS = ["1", "01", " 29", "30", "31", "0", "32", "001", "1st"]
YEARS = ["2023", "2024", " 2024 ", "2024", "1000", "1900", "9999", "0999", "24"]
COORDINATES = [
    "0",
    "0.01",
    "0.02",
    "-0.000000000000000001",
    "0.039",
    "90",
    "-180",
    "90.5",
    "1,5",
]
KEYS = [-(2**63), -65, -1, 0, *range(30, 70), 127, 128, 2**40, 2**63 - 1]

_VALUES_BY_COLUMN = {
    **dict.fromkeys(("age", *MEASURES), NUMBERS),
    **dict.fromkeys(("latitude", "longitude"), COORDINATES),
    "month": MONTHS,
    "day": DAYS,
    "year": YEARS,
}
_JSON_VALUES = [
    None,
    True,
    0,
    35,
    -1,
    0.2,
    31.0,
    2**63,
    60_000,
    "35",
    "NA",
    "-",
    "",
    [1, "a"],
    {"kind": {"deep": 1}},
]
_MALFORMED_JSON = [
    "",
    " ",
    "[",
    '[{"day": 1}, {"da',
    '{"day": 1}',
    '[{"day": 1}, 2]',
    "[null]",
    '[{"day": 1}] x',
    "[[]]",
]
_MALFORMED_LINES = [
    "",
    " ",
    ",",
    '30,"open,b,c',
    '31,a"b,c,d',
    '32,"a"b,c,d',
    "1,2,3,4,5",
    '"","",""',
    ",,,",
]
_START_TIME = datetime(2023, 12, 30, 23, 59, 59, 999_999)


def _random_text(rng: Random, column: str) -> str | None:
    return rng.choice(
        MISSING_VALUES if rng.random() < 0.15 else _VALUES_BY_COLUMN.get(column, WORDS)
    )


def _random_key(rng: Random) -> int | None:
    """Return a skewed random key: about a third of draws are the hot key 31."""
    return 31 if rng.random() < 1 / 3 else rng.choice([*KEYS, None, 999])


def _random_reports(rng: Random) -> list[dict]:
    rows = []
    for _ in range(300):
        row = {name.lower(): _random_text(rng, name) for name in REPORT_FIELDS.names}
        row |= {
            name: _random_key(rng)
            for name in ("incident_id", "location_id", "population_facts_id")
        }
        id_format = rng.choice(
            ["{}"] * 12 + [" {} ", "00{}", "{}.0", "V-{}", "{}\n", "+{}", "", None]
        )
        landed_at = _START_TIME + timedelta(days=rng.randrange(4))
        delay = rng.choice(
            [
                None,
                timedelta(0),
                timedelta(hours=72),
                timedelta(hours=72, microseconds=1),
            ]
        )
        row |= {
            "victim_id": id_format and id_format.format(_random_key(rng)),
            "reported_at": (
                None
                if delay is None
                else landed_at - delay * rng.choice([1, 1, 1, -1, 1000])
            ),
            "file_name": rng.choice(["a.json", "A.json", "b c.json", ""]),
            "landed_at": landed_at,
        }
        rows.append(row)
    return [
        *rows,
        *rows[:20],
        *({**row, "file_name": "again.json"} for row in rows[10:40]),
    ]


def _random_json_object(rng: Random, names: list[str]) -> dict:
    def random_value(name: str):
        if name in MEASURES or rng.random() < 0.15:
            return rng.choice(_JSON_VALUES)
        return _random_key(rng) if name.endswith("_ID") else _random_text(rng, name)

    return {
        name.upper() if rng.random() < 0.05 else name: random_value(name)
        for name in names
        if rng.random() < 0.95
    }


def _random_json_files(rng: Random, names: list[str]) -> list[str]:
    arrays = [
        [_random_json_object(rng, names) for _ in range(size)]
        for size in (0, 1, 2, 30, 90)
    ]
    texts = [
        json.dumps(array, indent=i % 2 or None, ensure_ascii=i < 4)
        for i, array in enumerate(arrays)
    ]
    return [*texts, texts[3].replace("\n", "\r\n"), " [{}]\n", *_MALFORMED_JSON]


def _format_csv_field(rng: Random, value: str | int | None) -> str:
    text = "" if value is None else str(value).replace("\n", " ")
    needs_quotes = "," in text or '"' in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _random_csv_lines(rng: Random, dataset: str, columns: list[str]) -> list[tuple]:
    def random_record() -> str:
        values = [
            _random_key(rng) if name.endswith("_ID") else _random_text(rng, name)
            for name in columns
        ]
        return ",".join(_format_csv_field(rng, value) for value in values)

    rows = []
    for name, size in (("b", 25), ("B", 3), ("😀", 8), ("～", 8), ("header only", 0)):
        lines = [
            random_record() if rng.random() < 0.8 else rng.choice(_MALFORMED_LINES)
            for _ in range(size)
        ]
        numbered_lines = enumerate([",".join(columns), *lines, *lines[:1]], 1)
        rows += [
            (f"{dataset}-{name}.csv", line_no, dataset, line)
            for line_no, line in numbered_lines
        ]
    return rng.sample(rows, len(rows))


def _random_documents(rng: Random) -> list[tuple]:
    def random_area():
        name = rng.choice(["North End", "South x", "Northgate", 7])
        kind = rng.choice(["urban", "Urban", None])
        return rng.choice(
            [{"name": name, "kind": kind, "state": rng.choice(["AB", 1])}] * 6
            + ["urban", {}]
        )

    texts = [
        json.dumps(
            {
                **_random_json_object(rng, ["population_ID", *MEASURES]),
                "area": random_area(),
            }
        )
        for _ in range(150)
    ]
    texts += [
        *texts[:5],
        "{}",
        "",
        "null",
        "[{}]",
        '"text"',
        '{"poverty_rate": 50',
        '{"poverty_rate": 50} x',
    ]
    return [(f"{rng.choice(WORDS)}{i}", text) for i, text in enumerate(texts)]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all ten snapshot tables, keyed by table name."""
    rng = Random(seed)
    tables = {
        table.name: [
            (key, *(_random_text(rng, name) for name in table.attributes))
            for key in rng.sample(KEYS, len(KEYS))
            if key == 31 or rng.random() < 0.92
        ]
        for table in STAR_TABLES
    }
    # Jobs append to the date dimension, so drop the maximum key to keep new surrogate keys from overflowing.
    tables["incident_dates"] = [
        row for row in tables["incident_dates"] if row[0] != max(KEYS)
    ]
    collections = {
        "dates": ["month", "day", "year"],
        "population_facts": ["population_ID", *MEASURES],
        "Dates": [],
    }
    return tables | {
        "incident_reports": _random_reports(rng),
        "stream_files": [
            (
                f"{rng.choice(['drop', '_drop', 'dröp +%'])}-{i}.json",
                _START_TIME + timedelta(days=i % 3),
                text,
            )
            for i, text in enumerate(
                _random_json_files(rng, [*REPORT_FIELDS.names, "latitude"])
            )
        ],
        "batch_files": [
            (f"{collection}-{i}.json", collection, text)
            for collection, names in collections.items()
            for i, text in enumerate(_random_json_files(rng, names))
        ],
        "extract_lines": [
            *_random_csv_lines(
                rng,
                "cause",
                ["incident_ID", "law_enforcement_agency", "cause", "armed"],
            ),
            *_random_csv_lines(rng, "dates", ["month", "day", "year"]),
            *_random_csv_lines(rng, "population", list(MEASURES)),
        ],
        "population_documents": _random_documents(rng),
    }
