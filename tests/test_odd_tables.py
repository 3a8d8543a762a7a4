"""Every query with a SQL statement, over the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from farewise.plans import dashboards, records, runlog
from tests.conftest import assert_same_rows, data_root, duck_for


def _cases():
    out = []
    for module in (dashboards, records, runlog):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower() + "_query"
                if hasattr(module, query):
                    out.append((name[:-4].lower(), getattr(module, query), getattr(module, name)))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, duck_odd, name, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)
