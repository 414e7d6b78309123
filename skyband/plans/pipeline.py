"""The preparation chain bound to one data folder and one set of parameters.

``Prepared`` builds each stage lazily and once, so a query that needs the
band fact and the banded airport-years shares one plan for both (Spark then
reuses the common exchanges). The monthly fact is a written table: one that
the caller names with ``use_monthly_fact``, or one that the first query over a
folder writes and later queries reuse. ``materialize`` also writes the banded
airport-years, for reports that read them many times.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyband.domain import DEFAULT_LIMITS, DROPPED_AIRCRAFT, check_limits
from skyband.operators import prepare
from skyband.operators.categories import aircraft_category_map
from skyband.session import run_folder
from skyband.sources.tables import Tables, load_tables, table_path


@dataclass
class Prepared:
    tables: Tables
    list_name: str | None = None
    limits: tuple = DEFAULT_LIMITS
    codes: tuple = DROPPED_AIRCRAFT
    overrides: dict = field(default_factory=dict)

    def __post_init__(self):
        self.limits = check_limits(self.limits)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def _stage(self, name: str, build):
        if name in self.overrides:
            return self.overrides[name]
        return build()

    @cached_property
    def monthly_fact(self) -> DataFrame:
        """The monthly fact, written once as a Parquet table in the run folder and read back.

        Several stages read it (observed yearly passengers, exclusions, the
        analysis fact); writing it makes the raw reports shuffle once per run
        instead of once per reader, lets later scans prune columns and push
        filters, and cuts the lineage so a lost executor re-reads the table
        instead of re-shuffling raw reports.
        """
        return self._stage("monthly_fact", lambda: staged_monthly_fact(self.spark, self.tables))

    @cached_property
    def airport_years_clean(self) -> DataFrame:
        return prepare.clean_airport_years(self.tables.airport_years)

    @cached_property
    def reconciled(self) -> DataFrame:
        return prepare.reconcile_airport_years(self.tables.airport_years, self.monthly_fact)

    @cached_property
    def excluded(self) -> DataFrame:
        return prepare.excluded_airport_years(
            self.tables.exclusion_lists, self.tables.airport_years, self.monthly_fact, self.list_name
        )

    @cached_property
    def banded(self) -> DataFrame:
        return self._stage(
            "banded", lambda: prepare.banded_airport_years(self.reconciled, self.excluded, self.limits)
        )

    @cached_property
    def fact(self) -> DataFrame:
        return prepare.analysis_fact(self.monthly_fact, self.excluded, self.codes)

    @cached_property
    def band_fact(self) -> DataFrame:
        return prepare.band_fact(self.fact, self.banded)

    @cached_property
    def category_map(self) -> DataFrame:
        return aircraft_category_map(self.spark, self.tables.aircraft_specs)

    @cached_property
    def definitions(self) -> DataFrame:
        return prepare.band_definitions(self.spark, self.limits)

    def materialize(self, folder: str) -> "Prepared":
        """Write the banded airport-years to ``folder``; later stages read them and the written monthly fact."""
        path = f"{folder}/banded_airport_years"
        self.banded.write.mode("overwrite").parquet(path)
        return Prepared(self.tables, self.list_name, self.limits, self.codes,
                        {"monthly_fact": self.monthly_fact, "banded": self.spark.read.parquet(path)})


MONTHLY_SCHEMA = ("airport string, aircraft string, year long, month long, movements long, pax long, "
                  "category string, reports long")
MONTHLY_COLUMNS = [column.split()[0] for column in MONTHLY_SCHEMA.split(", ")]

# Written monthly facts, by Spark application and report table: those that the
# caller named, and those written here with the state of the report files.
_NAMED: dict[tuple, str] = {}
_STAGED: dict[tuple, tuple] = {}


def use_monthly_fact(spark: SparkSession, data_dir: str, path: str | None) -> None:
    """Let every query over ``data_dir`` read the monthly fact stored at ``path`` instead of the raw reports.

    The table is one that ``ingest_traffic_monthly`` or the delivery stream
    wrote; keeping it up to date is the caller's task. None goes back to the
    raw reports.
    """
    key = (spark.sparkContext.applicationId, table_path(data_dir, "airport_traffic"))
    _NAMED.pop(key, None)
    if path is not None:
        _NAMED[key] = path


def read_monthly_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SCHEMA).parquet(path).select(*MONTHLY_COLUMNS)


def write_monthly_fact(tables: Tables, path: str) -> DataFrame:
    """Ingest the raw reports into a table at ``path``, partitioned by year, and return it read back."""
    fact = prepare.ingest_traffic_monthly(tables.airport_traffic)
    fact.write.mode("overwrite").partitionBy("year").parquet(path)
    return read_monthly_fact(tables.spark, path)


def _files_state(spark: SparkSession, path: str) -> tuple:
    """Number, size and latest change of the files of a table on any file system; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first())


def staged_monthly_fact(spark: SparkSession, tables: Tables) -> DataFrame:
    """The named monthly fact, or one written under the checkpoint folder when the reports are new or changed."""
    source = table_path(tables.data_dir, "airport_traffic")
    key = (spark.sparkContext.applicationId, source)
    if key in _NAMED:
        return read_monthly_fact(spark, _NAMED[key])
    state = _files_state(spark, source)
    if _STAGED.get(key, (None,))[0] != state:
        path = f"{run_folder(spark, 'monthly-fact')}/monthly_fact"
        write_monthly_fact(tables, path)
        _STAGED[key] = state, path
    return read_monthly_fact(spark, _STAGED[key][1])


def prepared(spark: SparkSession, data_dir: str, list_name: str | None = None, limits=DEFAULT_LIMITS,
             codes=DROPPED_AIRCRAFT) -> Prepared:
    return Prepared(load_tables(spark, data_dir), list_name, tuple(limits), tuple(codes))
