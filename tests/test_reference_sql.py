"""Every job with reference SQL returns the rows that DuckDB returns for it."""

from __future__ import annotations

import pytest
from oracle import compare

from switchyard import queries
from switchyard.plans import reference_sql


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_equals_its_sql(spark, sf001, name):
    same, why = compare(getattr(queries, name)(spark, sf001), sf001, name)
    assert same, why
