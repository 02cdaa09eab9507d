"""Helpers for building small test corpora. All texts, words and URLs in this package are synthetic."""

import random
import string

from tests.support import table

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Null and duplicate IDs, duplicate rows, and null, empty, whitespace-only or non-ASCII texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\n"),
    (-4, "Ünï cödé 漢字 😀\x00\u00a0end"),
    (-5, "the same row comes twice in this table"),
    (-5, "the same row comes twice in this table"),
    (-5, "and here its id has another text"),
    (None, "a row without an id"),
    (None, None),
]

# Names that the operators use internally for intermediate columns or tables.
CONFLICTING_COLUMNS = "id label bucket count text_hash position document finding signature lines rest source first".split()


def generate_vocabulary(seed, size=3000):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(size)
    ]


WORDS = generate_vocabulary(0)


def generate_text(rng, num_words):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    words = [WORDS[int(len(WORDS) ** rng.random()) - 1] for _ in range(num_words)]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


def make_near_duplicate(rng, text, num_edits):
    """Return a near duplicate of the text with random words replaced or deleted."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", rng.choice(WORDS)])
    return " ".join(filter(None, words))


def create_docs_df(spark, rows):
    return table(spark, rows, DOCS_SCHEMA)


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"'mine' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def preserves_conflicting_columns(result):
    return result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


def compute_component_ids(num_nodes, edges):
    """For each node in ``range(num_nodes)``, return the minimum node ID in its connected component."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return [min(component) for component in components]
