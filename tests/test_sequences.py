"""Test that sliced operators match a sequential scan per key, regardless of slice boundaries."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import assert_same_rows, get_physical_plan
from wickline.operators import sequences
from wickline.operators.skew import ROWS_PER_SAMPLE

KEYS, ORDER = ["key"], ["time", "tie", "id"]


@pytest.fixture(scope="module")
def ordered_rows() -> list[tuple]:
    rng = random.Random(1)
    values_by_key = {
        "hot": ["a", "a", "b", None],
        "steady": ["a"] * 99 + ["b"],
        "copies": [None],
    }
    rows = []
    for row_id in range(1500):
        key = rng.choice([*values_by_key, "hot", f"cold {row_id % 50}"])
        time = 0 if key == "copies" else rng.randrange(40)
        value = rng.choice(values_by_key.get(key, "ab"))
        rows.append((key, time, rng.choice([None, "x", "y"]), row_id, value))
    return sorted(rows, key=lambda row: (row[0], row[1], row[2] or "", row[3]))


@pytest.fixture(scope="module")
def frame(spark, ordered_rows):
    shuffled = random.Random(2).sample(ordered_rows, len(ordered_rows))
    schema = "key string, time int, tie string, id int, value string"
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session.createDataFrame(shuffled, schema).cache()


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


@pytest.fixture(params=[2, 12, 10**9], ids=["many cuts", "few cuts", "no cuts"])
def rows_per_draw(request) -> int:
    return request.param


def test_with_row_number(frame, ordered_rows, rows_per_draw):
    expected = [
        (*row, n)
        for rows in group_by_key(ordered_rows)
        for n, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        sequences.with_row_number(frame, KEYS, ORDER, "n", rows_per_draw).collect(),
        expected,
    )


def test_drop_consecutive_duplicates_resumes_from_previous_state(
    spark, frame, ordered_rows, rows_per_draw
):
    previous_df = spark.createDataFrame([("copies", 99, None, -1, None)], frame.schema)
    expected = [
        next(run)
        for (key, _), run in groupby(ordered_rows, lambda row: (row[0], row[4]))
        if key != "copies"
    ]
    deduplicated_df = sequences.drop_consecutive_duplicates(
        frame, KEYS, ORDER, ["value"], previous_df, rows_per_draw
    )
    assert_same_rows(deduplicated_df.collect(), expected)


@pytest.mark.parametrize("goes_on", [False, True])
def test_drop_consecutive_duplicates_shuffles_and_sorts_once(
    frame, rows_per_draw, goes_on
):
    previous_df = frame.filter("id = 0") if goes_on else None
    deduplicated_df = sequences.drop_consecutive_duplicates(
        frame, KEYS, ORDER, ["value"], previous_df, rows_per_draw
    )
    plan_nodes = re.findall(
        r"\) (Exchange|Sort)\nInput .*: (.*)", get_physical_plan(deduplicated_df)
    )
    assert [operator for operator, _ in plan_nodes] == ["Exchange", "Sort"]
    for _, columns in plan_nodes:
        assert set(re.findall(r"(\w+)#", columns)) <= {
            *frame.columns,
            "_new",
            "_slice",
            "_lent",
        }


def test_with_previous_reuses_existing_partitioning(frame):
    partitioned_df = frame.repartition(*KEYS)
    value = col("value")
    result_df = sequences.with_previous(
        partitioned_df, [*KEYS, "time"], ["id"], value, "before", 10**9
    )
    assert len(re.findall(r"\) Exchange\n", get_physical_plan(result_df))) == 1
    assert re.search(r"hashpartitioning\(key#\d+, \d+\)", get_physical_plan(result_df))


def test_run_length_encode(frame, ordered_rows, rows_per_draw):
    expected = []
    for rows in group_by_key(ordered_rows):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[4])]
        next_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], len(run), run[-1][1], time) for run, time in zip(runs, next_times)
        ]
    result_df = sequences.run_length_encode(
        frame, KEYS, ORDER, ["value"], rows_per_draw
    )
    assert_same_rows(result_df.collect(), expected)


def test_hot_key_is_split_into_small_slices(spark):
    skewed_df = spark.range(1_500_000).select(
        expr("if(id % 3 = 0, -1, id % 999) AS key"), "id"
    )
    sliced_df = sequences._slice_hot_keys(skewed_df, KEYS, ["id"], ROWS_PER_SAMPLE)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 75_000
    )
