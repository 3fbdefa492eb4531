"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of words with a smallest period: words one period apart are
identical, there are at least four periods and six words, and no neighbouring
word extends it.  Short periods are found by comparing all words with those a
fixed lag behind.  Longer ones are found by minimizers at several scales: a
scale looks at groups of as many words as its longest period, and keeps the
group of least hash in each window.  Inside a run these minima come back one
period later, so neighbouring equal minima name the period to check, and the
run is extended from there word by word.
"""

from __future__ import annotations

from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 6, 4
# Periods up to this one are compared lag by lag.
DIRECT = 8
# Texts are searched together in chunks of about this many words.
CHUNK_WORDS = 1 << 19
RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two arrays have in common from their start."""
    n, size = 0, 64
    end = min(len(a), len(b))
    while n < end:
        other = np.flatnonzero(a[n:min(n + size, end)] != b[n:min(n + size, end)])
        if len(other):
            return n + int(other[0])
        n, size = n + size, 2 * size
    return end


def _short_runs(word: np.ndarray, longest: int) -> list[np.ndarray]:
    """Rows ``(start, length, period)`` of the runs with periods up to ``longest``, by direct scans."""
    found = []
    for lag in range(1, min(longest, len(word) - 1) + 1):
        edges = np.flatnonzero(np.diff(word[lag:] == word[:-lag], prepend=False, append=False))
        start, length = edges[::2], edges[1::2] - edges[::2] + lag
        long = length >= max(MIN_WORDS, MIN_PERIODS * lag)
        found.append(np.stack([start[long], length[long], np.full(long.sum(), lag)], 1))
    return found


def _repeated_minima(gram: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of window minima whose hash comes again at another minimum, and the distance to the next such."""
    # A window's least hash and its place are found together, in one number.
    bits = np.uint64(len(gram).bit_length())
    least = (gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    place = place[np.append(True, place[1:] != place[:-1])]
    order = np.argsort(gram[place], kind="stable")
    place = place[order]
    same = np.flatnonzero(gram[place[1:]] == gram[place[:-1]])
    return place[same], place[same + 1] - place[same]


def find_runs(word: np.ndarray, longest: int) -> np.ndarray:
    """All runs among word numbers, as rows ``(start, length, period)`` in order of start, then period.

    ``longest`` is the number of words in the longest text.  A number that
    comes only once, such as one put between two texts, is in no run.
    """
    found = _short_runs(word, min(DIRECT, longest // MIN_PERIODS))
    back = word[::-1]
    gram, size = _mix((word.astype(np.uint64) + np.uint64(1)) * _ODD), 1
    while size // 2 < longest // MIN_PERIODS and len(gram) > size:
        gram, size = _mix(gram[:-size] * _ODD + gram[size:]), 2 * size
        if size <= DIRECT or len(gram) <= size // 2:
            continue
        place, lag = _repeated_minima(gram, size // 2)
        due = np.flatnonzero((lag > size // 2) & (lag <= size))
        due = due[np.lexsort((place[due], lag[due]))]
        known = (0, 0)
        for at, period in zip(place[due].tolist(), lag[due].tolist()):
            if known > (period, at):
                continue
            end = at + period + _equal_words(word[at:], word[at + period:])
            start = at - _equal_words(back[len(word) - at:], back[len(word) - at - period:])
            known = (period, end - period)
            if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                found.append(np.array([[start, end - start, period]]))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run that also has a multiple of its period is named by its smallest one.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes]) -> tuple[np.ndarray, list[int], list[bytes]]:
    """Runs of all texts, how many each text has, and the texts without the repeats."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    flat = np.fromiter(chain.from_iterable(words), object, sizes.sum())
    # Texts lie end to end, each followed by a number of its own.
    first = np.cumsum(sizes + 1) - sizes - 1
    word = -1 - np.arange(sizes.sum() + len(texts))
    text_of = np.repeat(np.arange(len(texts)), sizes)
    word[np.arange(len(flat)) + text_of] = pd.factorize(flat)[0]
    runs = find_runs(word, int(sizes.max()))
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    change = np.zeros(len(word) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    for i in np.unique(owner).tolist():
        words[i] = [w for w, keep in zip(words[i], kept[first[i]:first[i] + sizes[i]].tolist()) if keep]
    runs[:, 0] -= first[owner]
    return runs, np.bincount(owner, minlength=len(texts)).tolist(), [b" ".join(w) for w in words]


def _chunks(texts: list[bytes]):
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > 6 * CHUNK_WORDS:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def _runs_of(texts: pa.Array) -> pa.Array:
    parts = [_collapse(part) for part in _chunks([t or b"" for t in texts.cast(pa.binary()).to_pylist()])]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *[p[0] for p in parts]])
    ends = pa.array([0, *accumulate(n for p in parts for n in p[1])], pa.int32())
    rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
    kept = pa.array([t for p in parts for t in p[2]], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), kept], ["runs", "text"])


def periodic_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, the periodic runs of a text, and ``collapsed``, the text without their repeats.

    Runs are ``(start, length, period)`` in words, numbered from 0, in order of
    start and then period.  ``collapsed`` keeps the first period of each run
    and joins all words that are left by single spaces.  NULL, empty and blank
    texts have no runs and an empty ``collapsed``; texts of any length are read
    whole; columns of these two names are replaced; an empty table stays empty.
    """
    found = df.withColumn("runs", F.arrow_udf(_runs_of, RESULT)(F.col(text)))
    return found.withColumn("collapsed", F.col("runs.text")).withColumn("runs", F.col("runs.runs"))


def describe_runs(found: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs``: its number of runs, the longest one, and digests of runs and collapsed text.

    Of runs of equal length the one that starts first counts, and of those the
    one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
