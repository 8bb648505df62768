import random
from statistics import median

import pytest

from rosterkit.operators.selection import select_medians


@pytest.mark.parametrize("keep", [40, 100_000])
def test_medians_are_exact_however_few_values_are_ranked(spark, keep):
    rng = random.Random(keep)
    groups = {
        "unique": [rng.uniform(0, 1e6) for _ in range(3001)],
        "even": [rng.uniform(-1, 1) for _ in range(2000)],
        "mostly one": [7.0] * 900 + [rng.uniform(0, 9) for _ in range(100)],
        "two": [1.0] * 500 + [2.0] * 500,
        "one": [3.5],
        "extreme": [1e300, -1e300, float("inf"), 5.0, 6.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("unique", None), ("none", None), (None, 1.0)]
    rng.shuffle(rows)
    found = select_medians(spark.createDataFrame(rows, "team string, pay double"), "team", "pay", keep)
    assert {r.team: r.pay for r in found.collect()} == {g: median(values) for g, values in groups.items()}
    assert select_medians(spark.createDataFrame([], "team string, pay double"), "team", "pay").count() == 0
