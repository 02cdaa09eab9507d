"""Parse string movie records into typed columns and repair clearly malformed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import calendar_year, rating
from reelrank.operators.catalog.model import Catalog


def repair_movies(catalog: Catalog) -> DataFrame:
    """Return each movie with numeric ``year`` and ``rating``, its ``problems``, and its source record in ``original``.

    An unquoted comma in a title shifts the fields by one. This is detected when the rating field contains a year and
    the year field is neither a year nor empty. The title is then reassembled, but the rating cannot be recovered.
    """
    year, rank = F.col("year"), F.col("rank")
    is_bad_year = calendar_year(year).isNull() & (year != "")
    is_shifted = calendar_year(rank).isNotNull() & is_bad_year
    repaired = catalog.entities("movies").withColumns(
        {
            "original": F.struct("line_no", "mid", "name", "year", "rank"),
            "shifted": is_shifted,
            "name": F.when(is_shifted, F.concat_ws(", ", "name", "year")).otherwise(
                F.col("name")
            ),
            "year": F.when(is_shifted, rank).otherwise(year),
            "rank": F.when(~is_shifted, rank),
        }
    )
    checks = {
        "shifted": F.col("shifted"),
        "bad_year": is_bad_year,
        "bad_rating": rating(rank).isNull() & (rank != ""),
    }
    problems = F.array_compact(
        F.array(*[F.when(condition, problem) for problem, condition in checks.items()])
    )
    typed = repaired.withColumns(
        {"year": calendar_year(year), "rating": rating(rank), "problems": problems}
    )
    return typed.select("mid", "name", "year", "rating", "problems", "original")
