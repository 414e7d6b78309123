"""Every analysis over tables without rows returns a table, not an error."""

from __future__ import annotations

import inspect

import pytest

from skyband.plans import queries

from .fixtures import write_tables

NAMES = [name for name, f in inspect.getmembers(queries, inspect.isfunction)
         if f.__module__ == queries.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
         and not name.startswith("_")]


@pytest.fixture(scope="module")
def empty(spark):
    return write_tables(spark, {})


@pytest.mark.parametrize("name", NAMES)
def test_no_rows_are_no_error(spark, empty, name):
    rows = getattr(queries, name)(spark, empty).collect()
    assert len(rows) <= 1 or name == "aircraft_category_map" or name == "aircraft_by_category"
