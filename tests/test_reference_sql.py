"""Every report that has a SQL statement in ``flowguard/plans/sql`` returns
the same rows as that statement run on DuckDB, on the regular tables and on
the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from flowguard.plans import flows, forwarding, history, intake, reference_sql, reference_sql_names
from tests.compare import assert_same

REPORTS = {}
for module in (flows, forwarding, history, intake):
    for name in reference_sql_names():
        if hasattr(module, name):
            REPORTS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(REPORTS[name](spark, folder), folder, reference_sql(name))
