"""The five catalog tables and their validation and deduplication rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import calendar_year, rating
from reelrank.functions.text import strip
from reelrank.operators.relational import keep_last_per_key, union_by_name
from reelrank.plans.joins import lookup_join

# The fields of each table, by position. The first field of an entity table is its id.
FIELDS = {
    "movies": ("mid", "name", "year", "rank"),
    "persons": ("pid", "fname", "lname", "gender"),
    "directors": ("did", "fname", "lname"),
    "cast_links": ("pid", "mid", "role"),
    "director_links": ("did", "mid"),
}
OPTIONAL_FIELDS = ("rank",)
ENTITY_KEYS = {"movies": "mid", "persons": "pid", "directors": "did"}


@dataclass(frozen=True)
class Relation:
    """Metadata for a many-to-many relationship between people and movies."""

    kind: str
    links: str
    people: str
    noun: str
    key: str
    array: str
    element: tuple[str, ...]


ACTING = Relation(
    kind="cast",
    links="cast_links",
    people="persons",
    noun="person",
    key="pid",
    array="cast",
    element=("pid", "fname", "lname", "gender", "role"),
)
DIRECTING = Relation(
    kind="director",
    links="director_links",
    people="directors",
    noun="director",
    key="did",
    array="directors",
    element=("did", "fname", "lname"),
)
RELATIONS = (ACTING, DIRECTING)


def is_complete(table: str) -> Column:
    """Return a predicate that checks all required fields are non-null. Empty strings count as present."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in FIELDS[table]
            if name not in OPTIONAL_FIELDS
        )
    )


def clean_records(raw: DataFrame, table: str) -> DataFrame:
    """Drop incomplete records and trim the fields of the rest. Values remain strings and are compared exactly."""
    return raw.filter(is_complete(table)).select(
        "line_no", *[strip(name).alias(name) for name in FIELDS[table]]
    )


class Catalog:
    """Lazy views of the five catalog tables.

    ``raw`` loads a table's raw records: its fields (null if missing) and ``line_no``, a unique value of any
    orderable type that increases in file order. It is only called for the tables that a job uses.
    """

    def __init__(self, raw: Callable[[str], DataFrame], already_clean: bool = False):
        self.raw = cache(raw)
        self._records = (
            self.raw
            if already_clean
            else cache(lambda table: clean_records(self.raw(table), table))
        )

    def records(self, table: str) -> DataFrame:
        """Return the complete records of a table, with trimmed fields."""
        return self._records(table)

    def stacked(self) -> DataFrame:
        """Union the raw records of all five tables as (``table_name``, ``line_no``, ``fields``)."""
        return union_by_name(
            self.raw(table).selectExpr(
                f"'{table}' AS table_name",
                "line_no",
                f"array({', '.join(fields)}) AS fields",
            )
            for table, fields in FIELDS.items()
        )

    def entities(self, table: str) -> DataFrame:
        """Deduplicate movies, persons or directors, keeping the last complete record for each id."""
        return keep_last_per_key(self.records(table), ENTITY_KEYS[table])

    def ids(self, table: str) -> DataFrame:
        """Return the distinct ids of an entity table."""
        return self.records(table).select(ENTITY_KEYS[table]).distinct()

    def typed_movies(self) -> DataFrame:
        """Return the movies with ``year`` and ``rating`` parsed as numbers, or null if invalid."""
        numeric_columns = {
            "year": calendar_year(F.col("year")),
            "rating": rating(F.col("rank")),
        }
        return self.entities("movies").withColumns(numeric_columns).drop("rank")

    def with_known_ends(self, links: DataFrame, relation: Relation) -> DataFrame:
        """Keep the rows that reference both an existing movie and an existing person or director."""
        known_movie_links = lookup_join(links, self.ids("movies"), "mid", "semi")
        return lookup_join(
            known_movie_links, self.ids(relation.people), relation.key, "semi"
        )

    def valid_links(self, relation: Relation) -> DataFrame:
        """Return the links with valid foreign keys, including duplicates."""
        return self.with_known_ends(self.records(relation.links), relation)

    def memberships(self, relation: Relation) -> DataFrame:
        """Return the distinct movie-person or movie-director pairs among the valid links."""
        return self.with_known_ends(
            self.records(relation.links).select("mid", relation.key).distinct(),
            relation,
        )

    def with_people(self, links: DataFrame, relation: Relation) -> DataFrame:
        """Join each link to its person or director fields, dropping unmatched links."""
        return lookup_join(
            links, self.entities(relation.people).drop("line_no"), relation.key
        )

    def credits(self, relation: Relation) -> DataFrame:
        """Return the valid links, enriched with their person or director fields."""
        return self.with_people(
            lookup_join(
                self.records(relation.links), self.ids("movies"), "mid", "semi"
            ),
            relation,
        )
