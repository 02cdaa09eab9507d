"""Tests for each built-in query against its reference SQL, on supplied, edge-case and empty tables."""

import sys
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.errors import EmptyInputError, MissingInputError
from reelrank.plans import lineage
from reelrank.queries.discovery import discover_queries
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_REQUIRING_MOVIES = {
    "movie_collection_load",
    "movie_documents_json_export",
    "scan_delimited",
    "sink_documents",
}

# The edge-case ("awkward") dataset also runs with partition coalescing and automatic broadcast joins disabled,
# and with a session time zone far from UTC.
SESSION_SETTINGS = {
    "supplied": {},
    "empty": {},
    "awkward": {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_folders):
    """Run the selected cases concurrently, since Spark scheduling overhead dominates on small tables."""
    sessions = threading.local()

    def run_query(name, data):
        if not hasattr(sessions, data):
            setattr(sessions, data, spark.newSession())
        session = getattr(sessions, data)
        for setting, value in SESSION_SETTINGS[data].items():
            session.conf.set(setting, value)
        lineage._checkpoint_cleanups.set(pending_cleanups := {})
        result = QUERIES[name](session, data_folders[data])
        assert pending_cleanups.keys() <= lineage._get_input_folders(
            result
        ), "a working table was left that nothing reads"
        return result.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, data, outcomes, data_folders):
    future = outcomes[name, data]
    reference_sql = getattr(
        sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None
    )
    if data == "empty" and name in QUERIES_REQUIRING_MOVIES:
        assert isinstance(future.exception(), EmptyInputError | MissingInputError)
    elif reference_sql:
        assert_same_table(future.result(), run_sql(data_folders[data], reference_sql))
    else:
        assert (future.result().num_rows == 0) == (data == "empty")
