"""Test column expression edge cases with ANSI mode enabled and disabled."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fivestack.functions import arrays, numbers, teams, times
from fivestack.schema import DIRE_SLOTS, RADIANT_SLOTS
from fivestack.session import scoped_settings
from tests.compare import collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield ``evaluate(schema, rows, *expressions)``, which evaluates the expressions per row."""

    def evaluate_expressions(schema, rows, *expressions):
        return collect_tuples(spark.createDataFrame(rows, schema).select(*expressions))

    with scoped_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expressions


def test_array_helpers(evaluate):
    values = F.col("values")
    rows = [([2, None, 2, None, -1],), ([7],), ([None],), ([],), (None,)]
    helpers = (arrays.has_no_nulls, arrays.count_nulls, arrays.count_before_null)
    expressions = [helper(values) for helper in helpers] + [
        arrays.count_equal(values, 2)
    ]
    assert evaluate("values ARRAY<BIGINT>", rows, *expressions) == [
        (False, 2, 1, 2),
        (True, 0, 1, 0),
        (False, 1, 0, 0),
        (True, 0, 0, 0),
        (None, None, None, None),
    ]


def test_rounding_down(evaluate):
    n = F.col("n")
    rows = [(1,), (7,), (8,), (2**62 - 1,)]
    powers = evaluate("n BIGINT", rows, numbers.floor_to_power_of_two(n))
    assert powers == [(1,), (4,), (8,), (2**61,)]
    multiples = evaluate(
        "n BIGINT", [(-11,), (-10,), (9,)], numbers.floor_to_multiple(n, 10)
    )
    assert multiples == [(-20,), (-10,), (0,)]


def test_time_helpers_ignore_session_timezone_dst_gap(evaluate):
    time = times.from_epoch_seconds(F.col("seconds"))
    expressions = (
        time,
        times.epoch_seconds(time),
        times.week_start(time),
        times.is_known_time(time),
    )
    assert evaluate("seconds BIGINT", [(1710037800,), (0,)], *expressions) == [
        (datetime(2024, 3, 10, 2, 30), 1710037800, date(2024, 3, 4), True),
        (datetime(1970, 1, 1), 0, date(1969, 12, 29), False),
    ]


def test_roster_keeps_last_player_per_slot_and_side_heroes_keeps_all(evaluate):
    slots, heroes = F.col("slots"), F.col("heroes")
    expressions = (
        teams.roster(slots, heroes, RADIANT_SLOTS),
        teams.roster(slots, heroes, DIRE_SLOTS),
        teams.side_heroes(slots, heroes, RADIANT_SLOTS),
    )
    rows = [([0, 132, 0, 3], [10, 5, 9, 2]), ([], [])]
    assert evaluate("slots ARRAY<INT>, heroes ARRAY<INT>", rows, *expressions) == [
        ([0, 0, 0, 2, 9], [0, 0, 0, 0, 5], [2, 9, 10]),
        ([0] * 5, [0] * 5, []),
    ]
