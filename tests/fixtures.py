"""Small hand-built input tables, written as Parquet into a fresh folder.

All codes, counts and file names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from skyband.sources.tables import SCHEMAS, table_path

LOADED = dt.datetime(2025, 1, 5, 12, 0, 0)


def traffic_row(record_id, airport, aircraft, year, month, movements, pax, category=None,
                loaded_at=LOADED, source_file="deliveries/test.csv"):
    return (record_id, airport, aircraft, year, month, movements, pax, category, loaded_at, source_file)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each named table (rows in schema order) to a new folder; missing tables are empty."""
    folder = tempfile.mkdtemp(prefix="skyband-fixture-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


# Twelve fact rows that pin the order of steps and the edge cases of bands,
# buckets, penetration and presence.
HAND_TRAFFIC = [
    traffic_row(1, "AAAA", "C208", 2024, 10, 10, 1000, "1B"),
    traffic_row(2, "AAAA", "C208", 2024, 11, 10, 1000, "1B"),
    traffic_row(3, "AAAA", "ATR", 2024, 12, 20, 2500, "2C"),
    traffic_row(4, "AAAA", "E110", 2024, 12, 5, 500, "1B"),      # lifts AAAA to exactly 5,000
    traffic_row(5, "AAAA", "C208", 2025, 1, 4, 100, "1B"),
    traffic_row(6, "AAAA", "C208", 2025, 3, 0, 0, "1B"),          # zero row; February missing everywhere
    traffic_row(7, "BBBB", "ATR", 2024, 10, 30, 3000, "2C"),
    traffic_row(8, "BBBB", "A20N", 2024, 11, 20, 4000, "3C"),
    traffic_row(9, "BBBB", "ZZZZ", 2024, 12, 1, 1, "9Z"),
    traffic_row(10, "BBBB", "A20N", 2025, 1, 70, 9000, "3C"),
    traffic_row(11, "BBBB", "A20N", 2025, 11, 99, 9999, "3C"),    # incomplete month, dropped
    traffic_row(12, "DDDD", "ATR", 2024, 10, 2, 50, "2C"),        # no airport-year
    traffic_row(7, "BBBB", "ATR", 2024, 10, 30, 3000, "2C"),      # re-delivered copy of report 7
    traffic_row(13, " bbbb ", "atr ", 2024, 10, 5, None, None),   # padded, lower case, null pax
]

HAND_YEARS = [
    ("AAAA", 2024, 999.0), ("AAAA", 2025, 4000.0), ("BBBB", 2024, 1.0), ("BBBB", 2025, 25000.0),
    ("CCCC", 2024, 777.0), ("CCCC", 2025, None), ("EEEE", 2025, 30000.0), ("FFFF", 2025, -1.0),
]

HAND_EXCLUSIONS = [
    ("drop_bbbb_2025", "BBBB", 2025), ("drop_cccc", " cccc", None), ("drop_cccc", " cccc", None),
    ("nothing", "ZZZZZZ", None),
]

HAND_SPECS = [
    ("C208", 9, 900, 3600, None), ("ATR", 70, 1300, 23000, None), ("ATR", 68, 1200, 22000, "2C"),
    ("A20N", 180, 1900, 79000, "4C"), ("ZZZZ", None, None, None, None), ("NEW1 ", 12, 800, 5000, "1A"),
]


def hand_tables(spark) -> str:
    return write_tables(spark, {
        "airport_traffic": HAND_TRAFFIC,
        "airport_years": HAND_YEARS,
        "exclusion_lists": HAND_EXCLUSIONS,
        "aircraft_specs": HAND_SPECS,
    })
