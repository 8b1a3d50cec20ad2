"""Every report that has reference SQL beside it must return the same rows as DuckDB.

A report function ``name`` in a ``signalyard.plans`` module is paired with
the module constant ``NAME_SQL``. Both run over the same Parquet files: the
small scale and the copy with nulls, repeats and repeated keys.
"""

import importlib

import pytest

from conftest import assert_same_rows, duckdb_rows

MODULES = ["marketing", "names", "experiments", "kpi_report", "name_trends", "spend", "journeys"]


def _pairs():
    pairs = []
    for module_name in MODULES:
        try:
            module = importlib.import_module(f"signalyard.plans.{module_name}")
        except ImportError:
            continue
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(module, name, None)):
                    pairs.append(pytest.param(module, name, getattr(module, attr), id=f"{module_name}.{name}"))
    return pairs


ORDERED = {"head_rows", "tail_rows", "latest_year_top_names"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module,name,sql", _pairs())
def test_matches_reference_sql(spark, request, which, module, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(module, name)(spark, data_dir)
    actual = df.collect()
    expected = duckdb_rows(data_dir, sql)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
