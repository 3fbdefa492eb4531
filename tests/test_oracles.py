"""Jobs against reference SQL run by DuckDB over the same tables."""

import pytest

from carestack.plans import cleanse_jobs as C
from tests.oracle import assert_same, duck


def test_drop_redundant_columns_keeps_remaining_columns(spark, sf001):
    got = C.drop_redundant_patient_columns(spark, sf001)
    assert_same(got, duck(sf001), C.DROP_REDUNDANT_COLUMNS_SQL, "drop_redundant_columns")
