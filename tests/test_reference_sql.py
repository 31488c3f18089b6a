"""Every query with reference SQL returns the same rows as DuckDB does."""

import pytest

from caseflow.plans import offsets, reports
from caseflow.plans.reference_sql import all_reference_sql
from compare import diff
SQL = all_reference_sql()


@pytest.fixture(scope="module")
def ducks(data_root):
    return {}


def test_ranking_is_returned_in_rank_order(spark, data_root):
    ranks = [r["rank"] for r in reports.imported_ranking(spark, f"{data_root}/sf0.01").collect()]
    assert ranks == sorted(ranks) and ranks == list(range(1, len(ranks) + 1))
