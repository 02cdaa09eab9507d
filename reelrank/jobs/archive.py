"""Archive of a movie collection's source records, retained to support incremental merges."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.errors import EmptyInputError
from reelrank.functions.text import strip
from reelrank.operators.catalog.model import FIELDS, OPTIONAL_FIELDS, RELATIONS, Catalog
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import snapshot
from reelrank.sources.buckets import (
    BUCKET_COLUMNS,
    get_bucket_count,
    add_bucket_columns,
    build_bucket_filter,
    collect_affected_buckets,
)
from reelrank.sources.versioned import Commit, FileLayout, VersionedTable

# Fields are stored by position. The first is the entity id or, for a link, the person or director id. The second field
# of a link is the movie id.
FIELD_COLUMNS = ("first", "second", "third", "fourth")
SCHEMA = (
    f"table_name STRING, delivery INT, part BIGINT, serial BIGINT, {', '.join(f'{col} STRING' for col in FIELD_COLUMNS)}, "
    "shelf STRING, buckets INT, bucket INT"
)

# Values of the ``shelf`` partition column: movies and links keyed by movie id, people keyed by their own id, and a
# reverse index of links keyed by person or director id.
BY_MOVIE = "by_movie"
PEOPLE = "people"
APPEARANCES = "appearances"

IS_LINK = f"table_name IN {tuple(relation.links for relation in RELATIONS)}"
KEY = f"if(shelf = '{BY_MOVIE}' AND {IS_LINK}, second, first)"

# The entity table referenced by the id in the first field.
ID_TABLE = f"CASE table_name {' '.join(f'WHEN {r.links!r} THEN {r.people!r}' for r in RELATIONS)} ELSE table_name END"

# Up to this many buckets, each task still writes a reasonably sized file per bucket.
SMALL_BUCKET_COUNT = 32


class RecordArchive:
    """Stores every complete record ever delivered in three ``shelf`` partitions, each bucketed by its lookup key.

    Orphaned links are retained because their movie or person may arrive in a later delivery. A deletion is stored as
    an id-only tombstone, which supersedes earlier records like any other update.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = FileLayout(
            ("shelf", *BUCKET_COLUMNS),
            few_folders=get_bucket_count(spark) <= SMALL_BUCKET_COUNT,
        )
        self.table = VersionedTable(spark, path, SCHEMA, layout=layout)

    def replace(self, catalog: Catalog, needs_movies: bool) -> None:
        """Overwrite the archive. If ``needs_movies`` is set and there are no movies, raise and leave it unchanged."""

        def check_has_movies(metrics: dict[str, int]) -> None:
            if needs_movies and not metrics["movies"]:
                raise EmptyInputError("the input holds no complete movie record")

        # Every later merge reads from the full load, so always cluster it by bucket, even when there are few buckets.
        records_df = FileLayout(self.table.layout.partition_by).arrange(
            _to_archive_rows(union_catalog_records(catalog), delivery=0)
        )
        self.table.replace(
            records_df,
            check=check_has_movies,
            movies=F.expr("count_if(table_name = 'movies')"),
        )

    def add(self, records_df: DataFrame, label: str, same_files: bool = False) -> None:
        """Append the output of ``union_catalog_records`` or ``build_tombstones`` unless ``label`` is already committed.

        The records are ordered after all existing ones, unless ``same_files`` marks them as chunks of the same files.
        """
        delivery = (
            0
            if same_files
            else max((commit.number for commit in self.table.commits()), default=0)
        )
        self.table.add(_to_archive_rows(records_df, delivery), label)

    def everything(self) -> Catalog:
        stored_df = self.table.read()
        return _ArchivedCatalog(
            stored_df.filter(F.col("shelf") == BY_MOVIE),
            stored_df.filter(F.col("shelf") == PEOPLE),
        )

    def touched_by(self, commits: Sequence[Commit]) -> Catalog:
        """Return all records for the movies affected by ``commits`` and for the people linked to those movies.

        A movie is affected if the commits reference it or one of its people. Each key set is materialized first, which
        enables bucket pruning and lets Spark decide whether to broadcast it.
        """
        exprs = ("*", f"{KEY} AS key", f"{ID_TABLE} AS id_table")
        stored_df = self.table.read().selectExpr(*exprs)
        new_df = self.table.read_commits(commits).selectExpr(*exprs)

        def read_by_keys(partition: str, keys_df: DataFrame) -> DataFrame:
            key_snapshot = snapshot(
                keys_df.distinct(), buckets=collect_affected_buckets("key")
            )
            pruned_df = stored_df.filter(
                (F.col("shelf") == partition)
                & build_bucket_filter(key_snapshot.metrics["buckets"])
            )
            return lookup_join(pruned_df, key_snapshot.rows, keys_df.columns, "semi")

        links_df = read_by_keys(
            APPEARANCES,
            new_df.filter(F.col("shelf") == PEOPLE).select("id_table", "key"),
        )
        movie_records_df = read_by_keys(
            BY_MOVIE,
            new_df.filter(F.col("shelf") == BY_MOVIE)
            .select("key")
            .union(links_df.select("second")),
        )
        people_df = read_by_keys(
            PEOPLE,
            movie_records_df.filter(IS_LINK).selectExpr("id_table", "first AS key"),
        )
        return _ArchivedCatalog(movie_records_df, people_df)


def union_catalog_records(catalog: Catalog) -> DataFrame:
    """Union and trim the complete records of all five tables. ``part`` and ``serial`` give the source order."""
    stacked_df = catalog.stacked()
    is_struct_line_no = isinstance(stacked_df.schema["line_no"].dataType, StructType)
    order_exprs = (
        ["line_no.*"] if is_struct_line_no else ["0L AS part", "line_no AS serial"]
    )
    field_exprs = _positional_field_exprs(
        *[f"get(fields, {index})" for index in range(len(FIELD_COLUMNS))]
    )
    required_cols = {
        table: FIELD_COLUMNS[: len(set(names) - set(OPTIONAL_FIELDS))]
        for table, names in FIELDS.items()
    }
    predicates = [
        f"table_name = '{table}' AND {' IS NOT NULL AND '.join(cols)} IS NOT NULL"
        for table, cols in required_cols.items()
    ]
    complete_df = stacked_df.selectExpr(
        "table_name", *order_exprs, *field_exprs
    ).filter(" OR ".join(predicates))
    return complete_df.withColumns({col: strip(col) for col in FIELD_COLUMNS})


def build_tombstones(**ids_by_table: DataFrame) -> DataFrame:
    """Build tombstone records from single-column DataFrames of ids, keyed by entity table name."""
    exprs = ["0L AS part", "0L AS serial", *_positional_field_exprs("id")]
    tombstone_dfs = (
        df.toDF("id").dropna().selectExpr(f"'{table}' AS table_name", *exprs)
        for table, df in ids_by_table.items()
    )
    return union_by_name(tombstone_dfs).distinct()


def _positional_field_exprs(*fields: str) -> list[str]:
    return [
        f"string({field}) AS {col}"
        for col, field in zip_longest(FIELD_COLUMNS, fields, fillvalue="NULL")
    ]


def _to_archive_rows(records_df: DataFrame, delivery: int) -> DataFrame:
    """Add the delivery, partition and bucket columns. Links are also copied to ``APPEARANCES``, without the role."""
    partitions_expr = f"""CASE WHEN {IS_LINK} THEN array('{BY_MOVIE}', '{APPEARANCES}')
        WHEN table_name = 'movies' THEN array('{BY_MOVIE}') ELSE array('{PEOPLE}') END"""
    exploded_df = records_df.selectExpr(
        "*", f"{delivery} AS delivery", f"explode({partitions_expr}) AS shelf"
    )
    return add_bucket_columns(
        exploded_df.withColumn(
            "third", F.expr(f"if(shelf = '{APPEARANCES}', NULL, third)")
        ),
        F.expr(KEY),
    )


class _ArchivedCatalog(Catalog):
    """Catalog backed by archived rows. Deleted movies have a null ``name``; deleted persons are excluded from links."""

    def __init__(self, movie_records_df: DataFrame, people: DataFrame):
        def read_records(table: str) -> DataFrame:
            table_df = (movie_records_df if "mid" in FIELDS[table] else people).filter(
                f"table_name = '{table}'"
            )
            field_exprs = [
                f"{col} AS {name}"
                for col, name in zip(FIELD_COLUMNS, FIELDS[table], strict=False)
            ]
            return table_df.selectExpr(
                "struct(delivery, part, serial) AS line_no", *field_exprs
            )

        super().__init__(read_records, already_clean=True)

    def entities(self, table: str) -> DataFrame:
        latest_df = super().entities(table)
        return latest_df if table == "movies" else latest_df.filter("lname IS NOT NULL")
