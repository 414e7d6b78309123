"""The delivery stream: several batches, copies across deliveries, late reports and restarts
end in the same monthly fact and yearly figures as the batch job."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest

from skyband.operators import prepare
from skyband.sources.tables import AIRPORT_TRAFFIC_SCHEMA, read_table
from skyband.streaming.deliveries import BAND_CROSSINGS_SQL, MonthlyFactStore, run_band_crossings, run_deliveries

from .conftest import assert_same_rows
from .fixtures import traffic_row


def _deliver(spark, landing, name, rows):
    spark.createDataFrame(rows, AIRPORT_TRAFFIC_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def _as_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_matches_batch_after_restarts(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    day = dt.datetime(2024, 3, 1)
    first = [
        traffic_row(1, "QAAAAA", "A320", 2024, 2, 10, 1000, "4C", day),
        traffic_row(2, "QAAAAA", "A320", 2024, 2, 5, None, "4C", day),
        traffic_row(3, "QBBBBB", None, 2024, 2, 3, 30, None, day),
    ]
    second = [
        traffic_row(1, "QAAAAA", "A320", 2024, 2, 10, 1000, "4C", day),          # copy of a merged report
        traffic_row(4, "qaaaaa ", "a320", 2023, 6, 7, 700, "4C", day),           # late report, old month
        traffic_row(5, "QCCCCC", "E110", 2025, 11, 1, 1, None, day),             # incomplete month
    ]
    third = [
        traffic_row(6, "QAAAAA", "A320", 2024, 2, 1, 1, "9Z", day),
        traffic_row(4, "QAAAAA", "A320", 2023, 6, 7, 700, "4C", day),           # copy in a later delivery
    ]
    _deliver(spark, landing, "d1", first)
    run_deliveries(spark, f"{landing}/*", state, 1)
    _deliver(spark, landing, "d2", second)
    _deliver(spark, landing, "d3", third)
    store = run_deliveries(spark, f"{landing}/*", state, 1)   # restart from the checkpoint
    store = run_deliveries(spark, f"{landing}/*", state, 1)   # nothing new: no change

    everything = spark.createDataFrame(first + second + third, AIRPORT_TRAFFIC_SCHEMA)
    expected = prepare.ingest_traffic_monthly(everything)
    cols = ["airport", "aircraft", "year", "month", "movements", "pax", "category", "reports"]
    assert _as_set(store.monthly_fact(), cols) == _as_set(expected, cols)

    annual = {(r.airport, r.year): (r.pax, r.movements, r.reports) for r in store.annual().collect()}
    assert annual[("QAAAAA", 2024)] == (1001, 16, 3)
    assert annual[("QAAAAA", 2023)] == (700, 7, 1)
    assert annual[("QBBBBB", 2024)] == (30, 3, 1)
    assert ("QCCCCC", 2025) not in annual


def test_replaying_a_batch_changes_nothing(spark):
    store = MonthlyFactStore(spark, tempfile.mkdtemp(prefix="state-"))
    first = [traffic_row(1, "QAAAAA", "A320", 2024, 2, 10, 1000, "4C"), traffic_row(2, "QAAAAA", "A320", 2024, 2, 1, 1)]
    second = [*first, traffic_row(3, "QAAAAA", "A320", 2024, 2, 2, 5, "9Z"), traffic_row(4, "QAAAAA", "A320", 2024, 3, 7, 7)]
    for number, rows in enumerate([first, first, second, second]):
        batch = spark.createDataFrame(rows, AIRPORT_TRAFFIC_SCHEMA)
        store.merge(batch, number // 2)
        store.merge(batch, number // 2)
    got = {r.month: (r.movements, r.pax, r.category, r.reports) for r in store.monthly_fact().collect()}
    assert got == {2: (13, 1006, "9Z", 3), 3: (7, 7, None, 1)}
    assert [tuple(r) for r in store.annual().collect()] == [("QAAAAA", 2024, 1013, 20, 4)]


def test_half_finished_batch_is_completed(spark):
    """A stop between two tables leaves one of them behind; the replay adds the batch only there."""
    store = MonthlyFactStore(spark, tempfile.mkdtemp(prefix="state-"))
    batch = spark.createDataFrame([traffic_row(1, "QAAAAA", "A320", 2024, 2, 10, 1000, "4C")], AIRPORT_TRAFFIC_SCHEMA)
    add = store._add
    store._add = lambda added, name, *rest: add(added, name, *rest) if name == "fact" else None
    store.merge(batch, 0)
    store._add = add
    assert store.annual().count() == 0
    store.merge(batch, 0)
    assert store.monthly_fact().first().pax == store.annual().first().pax == 1000


def test_stored_tables_are_typed_from_the_start(spark):
    store = MonthlyFactStore(spark, tempfile.mkdtemp(prefix="state-") + "/none")
    assert store.monthly_fact().count() == store.annual().count() == 0
    assert store.monthly_fact().dtypes == [
        ("airport", "string"), ("aircraft", "string"), ("year", "bigint"), ("month", "bigint"), ("movements", "bigint"),
        ("pax", "bigint"), ("category", "string"), ("reports", "bigint")]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_band_crossings_in_mixed_order(spark, request, which):
    """Whatever comes in which delivery, the crossings are those of all reports in the order of loading."""
    folder = request.getfixturevalue(which)
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    traffic = read_table(spark, folder, "airport_traffic")
    for name, part in zip("ab", traffic.randomSplit([1.0, 2.0], 3)):
        part.repartition(2).write.parquet(f"{landing}/{name}")
        store = run_band_crossings(spark, f"{landing}/*", state, max_files_per_trigger=1)
    assert_same_rows(store.crossings(), folder, BAND_CROSSINGS_SQL)


def _written_plans(store, method):
    """Plans of the rows that the store hands to ``method``, by table."""
    plans, write = {}, getattr(store, method)

    def noted(rows, name, parts):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        write(rows, name, parts)

    setattr(store, method, noted)
    return plans


def test_a_batch_is_dealt_before_copies_are_looked_for(spark):
    store = MonthlyFactStore(spark, tempfile.mkdtemp(prefix="state-"))
    plans = _written_plans(store, "replace")
    store.merge(spark.createDataFrame([traffic_row(1, "QAAAAA", "A320", 2024, 2, 10, 1000, "4C")], AIRPORT_TRAFFIC_SCHEMA), 0)
    assert re.search(r"partial_first.*\n(.*Sort .*\n)?.*Exchange hashpartitioning\(record_id", plans["ledger"])


def test_a_batch_is_shuffled_once_on_its_way_to_the_ledger(spark):
    """Ids already entered are dealt like the batch, and what is new is written where it was found."""
    store = MonthlyFactStore(spark, tempfile.mkdtemp(prefix="state-"))
    plans = _written_plans(store, "_write")
    for number in range(2):
        rows = [traffic_row(number + i, "QAAAAA", "A320", 2024, 2, 10, 1000, "4C") for i in range(2)]
        store.merge(spark.createDataFrame(rows, AIRPORT_TRAFFIC_SCHEMA), number)
        assert set(re.findall(r"Exchange \w+\((\w+)#", plans["ledger"])) == {"record_id"}
    assert [r.reports for r in store.annual().collect()] == [3]


def test_counts_are_shuffled_once_on_their_way_to_the_fact(spark):
    store = MonthlyFactStore(spark, tempfile.mkdtemp(prefix="state-"))
    plans = _written_plans(store, "_write")
    store.merge(spark.createDataFrame([traffic_row(1, "QAAAAA", "A320", 2024, 2, 10, 1000, "4C")], AIRPORT_TRAFFIC_SCHEMA), 0)
    assert plans["fact"].count("Exchange") == 1
