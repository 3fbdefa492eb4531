"""Text columns joined into one keep their values and their order."""

from __future__ import annotations

from itertools import product

from carestack.operators.keys import number_rows
from carestack.operators.packing import pack_texts, unpack_texts
from carestack.operators.repeats import distinct_rows

# Made up for the test: missing and empty values, and characters next to the marks between values.
VALUES = [None, "", "\0", "\0\1", "\0\2", "\1", "\2", "a", "a\0", "a\1", "ab", "é"]


def _pairs(spark):
    return spark.createDataFrame([(i, *p) for i, p in enumerate(product(VALUES, VALUES))], "n int, a string, b string")


def test_joined_texts_come_back_and_sort_as_the_columns_do(spark):
    rows = _pairs(spark)
    packed = pack_texts(rows, ["a", "b"], "both")
    assert sorted(map(tuple, unpack_texts(packed, ["a", "b"], "both").collect())) == sorted(map(tuple, rows.collect()))
    assert [r.n for r in packed.orderBy("both").collect()] == [r.n for r in rows.orderBy("a", "b").collect()]


def test_numbers_follow_the_columns(spark):
    rows = _pairs(spark)
    expected = [r.n for r in rows.orderBy("a", "b").collect()]
    assert [r.n for r in number_rows(rows.repartition(3), ["a", "b"], "place", partitions=4).orderBy("place").collect()] == expected
    assert distinct_rows(rows.drop("n").unionByName(rows.drop("n"))).count() == len(expected)
