"""Test that each query's output exactly matches its DuckDB reference SQL, where one exists."""

import importlib.util
import json
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fivestack.plans.catalog import QUERIES
from tests.compare import assert_same_rows, get_physical_plan, run_sql

# These queries reserialize feed matches, so the JSON content is guaranteed but not its formatting.
RESERIALIZED_JSON_QUERIES = {
    "flatten_feed_pages",
    "flatten_match_pages",
    "once_per_seq",
    "archive_ranges_job",
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def rows(table, normalize_json: bool) -> list[tuple]:
    records = table.to_pylist()
    if normalize_json:
        for record in records:
            record["line_text"] = json.dumps(
                json.loads(record["line_text"]), sort_keys=True
            )
    return [tuple(record.values()) for record in records]


def columns(table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_agreement(spark, dataset: str, name: str) -> None:
    expected = run_sql(dataset, get_reference_sql(name))
    result = QUERIES[name](spark, dataset)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    actual = result.toArrow()
    assert columns(actual) == columns(expected)
    assert_same_rows(
        rows(actual, name in RESERIALIZED_JSON_QUERIES),
        rows(expected, name in RESERIALIZED_JSON_QUERIES),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, regular, hostile, empty, name):
    # Inputs this small leave most cores idle, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(assert_agreement, spark.newSession(), dataset, name)
            for dataset in (regular, hostile, empty)
        }
    for dataset, future in futures.items():
        if error := future.exception():
            raise AssertionError(f"{name} is wrong on {dataset}") from error
