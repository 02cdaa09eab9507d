"""A small test dataset with edge cases and hot keys. All data, including the corrupted text, is synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from reelrank.queries.collection import DEFAULT_FNAME, DEFAULT_LNAME, DEFAULT_TITLE

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
# The last two sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = ["", "01", "10", "id", "\N{FULLWIDTH TILDE}", "\N{CRESCENT MOON}"]
TITLES = [
    DEFAULT_TITLE,
    DEFAULT_TITLE.lower(),
    "Twin",
    'Good, "Bad"',
    "back\\slash\\",
    "",
    "null",
    "x" * 3000,
]
YEARS = ["1999", "1999", "2004", "1990", "0999", "????", "", "99", "１９９９"]
RATINGS = [
    "7.5",
    "7.50",
    "10.0",
    "9.9",
    "3",
    "0",
    "",
    None,
    "n/a",
    "7,5",
    "7.",
    "1e1",
    "100",
]
FIRST_NAMES = [DEFAULT_FNAME, "Ann", "", "Bo, Jr."]
LAST_NAMES = [DEFAULT_LNAME, "Li", "Øst"]
NUMBER_TOKENS = [
    "2",
    "02",
    "+2",
    "-0",
    "3",
    "4",
    "-5",
    "0" * 30 + "7",
    "2147483647",
    "-2147483648",
]
BAD_ID_TOKENS = ["2147483648", "9" * 19, "31.0", "doc/31", "#", "+", "٣"]
SCORE_TOKENS = [
    "0.25",
    "2.5E-1",
    ".5",
    "5.",
    "-1e-3",
    "+5.00000001",
    "1e-60",
    "n/a",
    "NaN",
    "inf",
    "1e999",
    "1f",
    ".",
]
NAME_TOKENS = [
    "Noor",
    "a,b",
    '"',
    '""',
    'say"so"',
    "c:\\dir\\",
    '\\"',
    "null",
    "\x01x\x01",
    "Mary Ann",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    csv_lines = [
        (name, _format_csv_line(rng, record))
        for name, records in _generate_catalog(rng, 25).items()
        for record in records
    ]
    tables = {
        **_generate_catalog(rng, 60),
        "catalog_lines": [
            *csv_lines,
            ("movies", f"3,{DEFAULT_TITLE},2004"),
            ("movies", '5,a "bare" quote,1,2,extra'),
        ],
        "edges": _generate_edges(rng),
        "edge_lines": _generate_text_lines(rng, NUMBER_TOKENS + BAD_ID_TOKENS),
        "rank_lines": _generate_text_lines(rng, SCORE_TOKENS),
        "name_lines": _generate_text_lines(rng, NAME_TOKENS),
    }
    ids = [None, *range(-2, 45)]
    scores = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.125,
        0.03125,
        0.03125,
        0.25,
        0.5,
        1.0,
    ]
    names = [None, "", " padded ", "line\nend", *NAME_TOKENS, *EDGE_CASE_IDS]
    return {name: _with_line_numbers(rng, rows) for name, rows in tables.items()} | {
        "saved_ranks": [(rng.choice(ids), rng.choice(scores)) for _ in range(80)],
        "vertex_names": [(rng.choice(ids), rng.choice(names)) for _ in range(50)],
    }


def _skewed_choice(rng, values):
    """Return the first value with probability 1/3, otherwise a uniformly random value."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_catalog(rng, size):
    ids = [*map(str, range(1, 13)), *EDGE_CASE_IDS]
    foreign_keys = [*ids, "unknown"]
    table_specs = {
        "movies": ([ids, TITLES, YEARS, RATINGS], size),
        "persons": ([ids, FIRST_NAMES, LAST_NAMES, ["F", "M", ""]], size),
        "directors": ([ids, FIRST_NAMES, LAST_NAMES], size // 3),
        "cast_links": (
            [foreign_keys, foreign_keys, ["Self", "self", "", "a,b", "two,\r\nlines"]],
            3 * size,
        ),
        "director_links": ([foreign_keys, foreign_keys], size),
    }

    def pad(value):
        return value and rng.choice(
            ["", "", " ", NO_BREAK, "\x1f"]
        ) + value + rng.choice(["", WIDE])

    def generate_record(columns):
        values = [_skewed_choice(rng, pool) for pool in columns]
        padded = [pad(value) for value in values]
        num_fields = rng.randrange(len(columns)) if rng.random() < 0.1 else len(columns)
        return (*padded[:num_fields], *[None] * (len(columns) - num_fields))

    return {
        name: [generate_record(columns) for _ in range(count)]
        for name, (columns, count) in table_specs.items()
    }


def _format_csv_line(rng, record):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    )
    writer.writerow([field for field in record if field is not None])
    return buffer.getvalue()


def _generate_edges(rng):
    skewed_edges = [
        (
            _skewed_choice(rng, [3, *range(20), None]),
            _skewed_choice(rng, [7, *range(25), None]),
        )
        for _ in range(120)
    ]
    sink_cycle = [(1, 30), (30, 31), (31, 32), (32, 30)]
    dead_ends = [(2, 33), (33, 34), (34, 35), (33, 35)]
    disconnected_edges = [
        (40, 40),
        (40, 40),
        (41, 42),
        (42, 41),
        (-1, 2**62),
        (44, None),
        (None, None),
    ]
    start = datetime(2026, 4, 17, tzinfo=UTC)
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        *[start + timedelta(hours=6 * n) for n in range(16)],
    ]
    return [
        (*edge, rng.choice(timestamps))
        for edge in skewed_edges + sink_cycle + dead_ends + disconnected_edges
    ]


def _generate_text_lines(rng, second_tokens):
    def generate_line():
        tokens = [
            rng.choice(3 * NUMBER_TOKENS + BAD_ID_TOKENS),
            rng.choice(second_tokens),
            "more",
        ]
        separator = rng.choice([" ", "\t", "  ", NO_BREAK, WIDE, "\r", "\n"])
        text = separator.join(tokens[: rng.choice([0, 1, 2, 2, 2, 2, 2, 3])])
        return (rng.choice(["", "", " "]) + text + rng.choice(["", "", "\r", WIDE]),)

    return [generate_line() for _ in range(90)]


def _with_line_numbers(rng, rows):
    """Prepend non-consecutive line numbers that grow beyond 32 bits, then shuffle the rows."""
    numbered = [(1 + index * 10**8, *row) for index, row in enumerate(rows)]
    return rng.sample(numbered, len(numbered))
