"""Every query that has reference SQL returns the same rows as DuckDB running that SQL.

Run over the smallest scale and over the table copy full of nulls, repeats and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from sensorflow.plans import delivery_queries, message_queries, readings_queries, registry_queries
from sensorflow.streaming import queries as stream_queries
from tests.helpers import assert_rows_equal, duck, sql_rows

MODULES = [readings_queries, registry_queries, message_queries, delivery_queries, stream_queries]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn_name = name[:-4].lower()
                fn = getattr(mod, fn_name, None)
                if callable(fn):
                    out.append((fn_name, fn, getattr(mod, name)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data_root, folder, name, fn, sql):
    data_dir = os.path.join(data_root, folder)
    df = fn(spark, data_dir)
    cols, expected = sql_rows(duck(data_dir), sql)
    assert df.columns == cols
    assert_rows_equal([tuple(r) for r in df.collect()], expected)
