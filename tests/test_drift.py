"""Drift between exports, against plain counts over rows made up here."""

import collections
import random

import pytest

from carestack.plans.drift import store_profiles, stored_drift
from carestack.session import work_folder


def test_drift_equals_plain_counts(spark):
    rng, exports = random.Random(1), {}
    for e in range(5):
        units = ["mm", "cm", None, ""] if e < 3 else ["in", "mm", None]
        exports[f"2024-0{e + 1}"] = [(rng.choice(units), str(rng.randrange(3000))) for _ in range(2000 + 500 * e)]
    root = f"{work_folder(spark, 'profiles')}/observations"
    frame = lambda names: spark.createDataFrame(
        [(n, *row) for n in names for row in exports[n]], "export string, units string, value string")
    names = list(exports)
    store_profiles(frame(names[:4]), root, ["units", "value"])
    store_profiles(frame(names[3:]), root, ["units", "value"])  # one export again, and a new one
    found = {(str(r.export)[:7], r.column_name): r for r in stored_drift(spark, root).collect()}
    assert len(found) == 8
    for i, name in enumerate(names[1:], 1):
        for at, column in enumerate(["units", "value"]):
            new = collections.Counter(row[at] for row in exports[name])
            old = collections.Counter(row[at] for n in names[:i] for row in exports[n])
            shift = {v: abs(new[v] / new.total() - old[v] / old.total()) for v in new | old}
            r = found[name, column]
            assert r.rows == len(exports[name])
            assert r.distinct_values == pytest.approx(len((new | old).keys() - {None}), rel=0.05)
            assert r.largest_shift == pytest.approx(max(shift.values()), abs=0.01)
            assert shift[r.shifted_value] >= max(shift.values()) - 0.02
