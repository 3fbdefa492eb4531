"""Values carried along an order, and the histories built on them, against plain Python."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from carestack.functions.temporal import END_OF_TIME
from carestack.operators.coverage import COVERAGE_VALUES, coverage_history

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def utc(ts):
    return ts.astimezone(timezone.utc) if ts else None


def coverage_by_hand(rows):
    out, order = [], lambda r: (r[1], r[2] is None, r[2] or START, *((v is not None, v or "") for v in r[3:]))
    for patient in {r[0] for r in rows}:
        own = sorted({r for r in rows if r[0] == patient and r[1] and (r[2] is None or r[2] > r[1])}, key=order)
        periods = []
        for row, after in zip(own, [*own[1:], None]):
            end = min([e for e in (row[2], after and after[1]) if e], default=None)
            if end is None or end > row[1]:
                if periods and periods[-1][1] == row[1] and periods[-1][2] == row[3:]:
                    periods[-1][1] = end
                else:
                    periods.append([row[1], end, row[3:]])
        out += [(patient, *values, start, end or END_OF_TIME, end is None) for start, end, values in periods]
    return out


def test_coverage_periods_become_versions(spark):
    """Half of all rows belong to one patient."""
    rng = random.Random(5)
    rows = []
    for i in range(800):
        start = START + DAY * rng.randrange(700)
        end = rng.choice([None, *[start + DAY * d for d in (-1, 0, 1, 2, 5, 30)]])
        rows.append((rng.choice(["hot", f"p{i % 40}"]), rng.choice([start] * 30 + [None]), end,
                     rng.choice(["m", None]), rng.choice(["A", "B"]), None, "Self", None))
    rows += rows[:50]
    schema = "patient string, start_date timestamp, source_end_date timestamp, " + ", ".join(f"{c} string" for c in COVERAGE_VALUES)
    got = coverage_history(spark.createDataFrame(rows, schema).repartition(4), partitions=6).collect()
    got = [(*r[:6], utc(r.effective_date), utc(r.end_date), r.is_current) for r in got]
    text = lambda row: tuple(map(str, row))
    assert sorted(got, key=text) == sorted(coverage_by_hand(rows), key=text)
