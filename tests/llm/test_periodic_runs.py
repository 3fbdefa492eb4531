"""Periodic runs, against a search over all periods and starts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestack.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by definition: every period, every maximal stretch, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1 if end > start + period else start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words: list, runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeated(rng, letters: int) -> list[str]:
    """Random words with repeated stretches put in, some of them repeats of repeats."""
    words = [str(x) for x in rng.integers(0, letters, rng.integers(0, 60))]
    for _ in range(rng.integers(0, 4)):
        at, period = rng.integers(0, len(words) + 1), rng.integers(1, 70)
        part = [str(x) for x in rng.integers(0, letters, period)]
        length = int(period * rng.uniform(2, 7))
        words[at:at] = (part * 7)[:length]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_equal_a_full_search(letters):
    rng = np.random.default_rng(letters)
    for _ in range(40):
        texts = [repeated(rng, letters) for _ in range(3)]
        runs, counts, kept = periodic_runs._collapse([" ".join(t).encode() for t in texts])
        ends = np.cumsum([0, *counts])
        for text, start, end, left in zip(texts, ends, ends[1:], kept):
            want = all_runs(text)
            assert [tuple(r) for r in runs[start:end].tolist()] == want
            assert left.decode() == collapse(text, want)


def test_long_periods_and_odd_rows(spark):
    part = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b " * 9), (4, "a b"), (None, "x " * 6),
            (5, f"so {part} {part} {part} {part} it ends"), (6, f"{part} {part} {part} w0 w1")]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(df).collect()]
    assert got[:6] == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 9, 1)], "a b"), (4, [], "a b"),
                       (None, [(0, 6, 1)], "x")]
    assert got[6] == (5, [(1, 12000, 3000)], f"so {part} it ends")
    assert got[7][1] == []


def test_description_names_the_longest_run(spark):
    df = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d"), (2, "none")], "doc_id long, text string")
    one, two = periodic_runs.describe_runs(periodic_runs.periodic_runs(df)).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 6, 8, 2, 4000)
    digest = spark.range(1).select(F.sha2(F.lit("0,6,1\n6,8,2\n"), 256), F.sha2(F.lit("a b c d"), 256)).first()
    assert tuple(one)[6:] == tuple(digest)
    assert tuple(two)[1:6] == (0, None, None, None, None)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.describe_runs(periodic_runs.periodic_runs(df)).collect() == []
