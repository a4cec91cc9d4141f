import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from contactweave.operators.history import collapse_consecutive_runs
from tests.helpers import assert_rows


@pytest.mark.parametrize("change_chance", [0, 0.02, 0.5])
def test_hot_key_runs_are_merged_across_slices(spark, as_if_large, change_chance):
    rng, rows, expected = random.Random(3), [], []
    for key, length in {
        "hot": 1500,
        "warm": 300,
        "single": 1,
        **{f"cold{n}": 4 for n in range(50)},
    }.items():
        value, timeline = None, []
        for time in range(length):
            value = (
                rng.choice([None, "a", "b"]) if rng.random() < change_chance else value
            )
            timeline.append((key, time, value))
        runs = [list(run) for _, run in groupby(timeline, lambda row: row[2])]
        run_starts = [((run[0][1],), (run[0][2],)) for run in runs]
        expected += [
            (key, *start, len(run), next_start)
            for run, start, next_start in zip(runs, run_starts, [*run_starts[1:], None])
        ]
        rows += timeline
    rng.shuffle(rows)

    result_df = collapse_consecutive_runs(
        spark.createDataFrame(rows, "key string, time int, v string"),
        "key",
        F.struct("time"),
        F.struct("v"),
    )
    assert_rows(result_df.select("key", "start", "value", "length", "next"), expected)
