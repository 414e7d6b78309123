"""Keep tables current from a stream of report deliveries.

Deliveries land as Parquet files in a landing folder; a Structured Streaming
query picks them up and merges each micro-batch into stored tables with
``foreachBatch``. Every merged report is entered once in a ledger, tagged with
its batch and partitioned by year. Copies of a report share its month, so a
delivery is only compared with the ids of the months it touches.

``MonthlyFactStore`` adds what a batch brings to the monthly fact and to the
yearly totals. ``BandCrossingStore`` keeps the reports with which an airport's
passengers of a year first reached each band limit.

Why a ledger and not Spark's streaming de-duplication state: without a
watermark the de-duplication state grows with every record_id ever seen,
and a watermark would drop late reports.

A restarted query replays its last unfinished batch. That changes nothing: the
ledger rows of the batch are written again in place, and every stored month and
year is marked with the last batch that was added to it, so it is not added
twice. The batch numbers come from the streaming checkpoint, which therefore
must be kept together with the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyband.domain import DEFAULT_LIMITS, band_label, check_limits
from skyband.operators.prepare import AIRPORT_YEAR, FACT_KEY, clean_reports
from skyband.sources.tables import AIRPORT_TRAFFIC_SCHEMA

LEDGER_SCHEMA = ("record_id long, airport string, aircraft string, movements long, pax long, category string, "
                 "loaded_at timestamp, batch long, year long, month long")
FACT_SCHEMA = "airport string, aircraft string, year long, month long, movements long, pax long, category string, reports long"
ANNUAL_SCHEMA = "airport string, year long, pax long, movements long, reports long"
CROSSING_SCHEMA = "airport string, year long, band string, crossed_at timestamp, record_id long, pax long"
#: Tasks that write one month or year of the store; each writes the airports that hash to it.
WRITERS = 16


def read_delivery_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report deliveries as a stream of rows with the declared report schema."""
    reader = spark.readStream.schema(AIRPORT_TRAFFIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def _writer(*keys: str) -> Column:
    return F.pmod(F.hash(*keys), F.lit(WRITERS))


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _part(parts: list[str]) -> Column:
    """A row's partition as one number, in the order of ``parts``."""
    return sum((F.col(p) * 100 ** i for i, p in enumerate(reversed(parts))), F.lit(0))


def _either(parts: list[str], touched: list[tuple]) -> Column:
    """Rows of any of the touched partitions, as a condition that prunes the scan."""
    code = lambda values: sum(int(v) * 100 ** i for i, v in enumerate(reversed(values)))
    return _part(parts).isin([code(values) for values in touched])


def _place(parts: list[str], key: list[str]) -> Column:
    """A number that orders rows by partition, then by a hash of their key.

    Grouped by it first, rows are sorted by one number instead of by codes, and
    already stand in the order in which the partitions are written.
    """
    return F.shiftleft(_part(parts).cast("long"), 40) + F.pmod(F.xxhash64(*key), F.lit(1 << 40))


@dataclass
class DeliveryStore:
    """Stored tables of one stream under ``root``."""

    spark: SparkSession
    root: str

    def read(self, name: str, schema: str) -> DataFrame:
        """A stored table; empty as long as nothing was written."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, name: str, parts: list[str]) -> None:
        """Write the partitions that ``rows`` covers in place of the stored ones; others stay. Each task writes its own rows."""
        self._write(rows, name, parts)

    def _write(self, rows: DataFrame, name: str, parts: list[str]) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(f"{self.root}/{name}"))

    def enter(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Enter the reports that no earlier batch brought in the ledger and return them."""
        copies = clean_reports(batch, keep=("loaded_at",))
        months = [tuple(r) for r in copies.select("year", "month").distinct().collect()]
        # dealt first: nearly all are different, so looking for copies before the shuffle would only sort the batch
        reports = copies.repartition("record_id").dropDuplicates(["record_id"])
        ledger = self.read("ledger", LEDGER_SCHEMA)
        seen = ledger.where(_either(["year", "month"], months) & (F.col("batch") < batch_id)).select("record_id")
        new = reports.join(seen, "record_id", "left_anti").withColumn("batch", F.lit(batch_id).cast("long"))
        self.replace(new.select(*_columns(LEDGER_SCHEMA)), "ledger", ["batch", "year"])
        return self.read("ledger", LEDGER_SCHEMA).where(F.col("batch") == batch_id)


class MonthlyFactStore(DeliveryStore):
    """The monthly fact (``fact``) and the observed traffic per airport and year (``annual``)."""

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact"

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Add one delivery; safe to call again with the latest batch. Without a number it is a new batch."""
        if batch_id is None:
            latest = self.read("ledger", LEDGER_SCHEMA).agg(F.max("batch")).first()[0]
            batch_id = 0 if latest is None else latest + 1
        new = self.enter(batch, batch_id)
        counts = new.select(*FACT_KEY, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("movements", "pax")), "category",
                            F.lit(1).cast("long").alias("reports"))
        self._add(counts, "fact", FACT_SCHEMA, FACT_KEY, ["year", "month"], batch_id)
        annual = counts.groupBy(*AIRPORT_YEAR).agg(*(F.sum(c).alias(c) for c in ("pax", "movements", "reports")))
        self._add(annual, "annual", ANNUAL_SCHEMA, AIRPORT_YEAR, ["year"], batch_id)

    def _add(self, added: DataFrame, name: str, schema: str, key: list[str], parts: list[str], batch_id: int) -> None:
        """Add counts to those of their keys, in the partitions that have not had this batch yet.

        Rows are dealt to the tasks that write them before they are added up, so they are shuffled once.
        """
        touched = [tuple(r) for r in added.select(*parts).distinct().collect()]
        stored = self.read(name, f"{schema}, batch long").where(_either(parts, touched))
        done = {tuple(r) for r in stored.where(F.col("batch") >= batch_id).select(*parts).distinct().collect()}
        todo = _either(parts, [part for part in touched if part not in done])
        rows = stored.drop("batch").unionByName(added.select(*_columns(schema))).where(todo)
        totals = [(F.max if c == "category" else F.sum)(c).alias(c) for c in _columns(schema) if c not in key]
        rows = rows.withColumn("writer", _writer("airport")).repartition(*parts, "writer") \
            .groupBy(_place(parts, key).alias("place"), *key, "writer").agg(*totals)
        self._write(rows.select(*_columns(schema), F.lit(batch_id).cast("long").alias("batch")), name, parts)

    def monthly_fact(self) -> DataFrame:
        return self.read("fact", FACT_SCHEMA).select(*_columns(FACT_SCHEMA))

    def annual(self) -> DataFrame:
        return self.read("annual", ANNUAL_SCHEMA).select(*_columns(ANNUAL_SCHEMA))


def band_crossings(reports: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """The report with which each airport's passengers of a year first reached each band limit.

    Passengers add up in the order of ``loaded_at``, then ``record_id``. Totals
    of whole months of loading are added up first, then the reports within one,
    so the reports of one large airport are spread over as many tasks as it has
    such months, and the totals are few.
    """
    limits = check_limits(limits)
    reports = reports.select(*AIRPORT_YEAR, "record_id", "loaded_at", F.trunc("loaded_at", "month").alias("loaded_in"),
                             F.coalesce("pax", F.lit(0)).alias("pax"))
    months = reports.groupBy(*AIRPORT_YEAR, "loaded_in").agg(F.sum("pax").alias("sum_pax"))
    earlier = Window.partitionBy(*AIRPORT_YEAR).orderBy("loaded_in").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*AIRPORT_YEAR, "loaded_in", F.coalesce(F.sum("sum_pax").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*AIRPORT_YEAR, "loaded_in").orderBy("loaded_at", "record_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = reports.withColumn("so_far", F.sum("pax").over(within)).join(months, [*AIRPORT_YEAR, "loaded_in"]) \
        .select(*AIRPORT_YEAR, F.struct(F.col("loaded_at").alias("crossed_at"), "record_id",
                                        (F.col("before") + F.col("so_far")).alias("pax")).alias("at"))
    firsts = totals.groupBy(*AIRPORT_YEAR).agg(
        *(F.min(F.when(F.col("at.pax") >= limit, F.col("at"))).alias(band_label(i)) for i, limit in enumerate(limits, 1)))
    bands = F.explode(F.array(*(F.struct(F.lit(b).alias("band"), F.col(b).alias("at")) for b in firsts.columns[2:])))
    return firsts.select(*AIRPORT_YEAR, bands.alias("b")).where("b.at is not null").select(*AIRPORT_YEAR, "b.band", "b.at.*")


@dataclass
class BandCrossingStore(DeliveryStore):
    """When each airport's passengers of a year first reached each band limit (``crossings``)."""

    limits: tuple = DEFAULT_LIMITS

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the airports and years of one delivery up to date; safe to call again with the latest batch.

        Their reports are added up anew, so it doesn't matter in which batch
        and order reports of about the same time arrive.
        """
        touched = self.enter(batch, batch_id).select(*AIRPORT_YEAR).distinct()
        years = _either(["year"], [tuple(r) for r in touched.select("year").distinct().collect()])
        reports = self.read("ledger", LEDGER_SCHEMA).where(years).join(touched, AIRPORT_YEAR, "left_semi")
        others = self.read("crossings", CROSSING_SCHEMA).where(years).join(touched, AIRPORT_YEAR, "left_anti")
        rows = others.unionByName(band_crossings(reports, self.limits))
        self.replace(rows.select(*_columns(CROSSING_SCHEMA)).repartition("year", _writer("airport")), "crossings", ["year"])

    def crossings(self) -> DataFrame:
        return self.read("crossings", CROSSING_SCHEMA).select(*_columns(CROSSING_SCHEMA))


def _process(spark: SparkSession, landing: str, state_dir: str, merge: Callable[[DataFrame, int], None],
             max_files_per_trigger: int | None) -> None:
    """Merge every delivery available in ``landing`` that the checkpoint doesn't know yet, then stop."""
    query = (
        # a micro-batch reads every column of its stream, whichever the merge uses
        read_delivery_stream(spark, landing, max_files_per_trigger).drop("source_file")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"delivery stream failed: {exc}")


def run_deliveries(spark: SparkSession, landing: str, state_dir: str,
                   max_files_per_trigger: int | None = None) -> MonthlyFactStore:
    """Merge all new deliveries into the monthly fact and yearly totals under ``state_dir``; resumes after a stop."""
    store = MonthlyFactStore(spark, state_dir)
    _process(spark, landing, state_dir, store.merge, max_files_per_trigger)
    return store


def run_band_crossings(spark: SparkSession, landing: str, state_dir: str, limits=DEFAULT_LIMITS,
                       max_files_per_trigger: int | None = None) -> BandCrossingStore:
    """Bring the stored band crossings under ``state_dir`` up to date with all new deliveries; resumes after a stop."""
    store = BandCrossingStore(spark, state_dir, tuple(limits))
    _process(spark, landing, state_dir, store.merge, max_files_per_trigger)
    return store


# Running totals of every airport and year, computed over all reports at once.
BAND_CROSSINGS_SQL = r"""
WITH reports AS (
    SELECT DISTINCT record_id, upper(regexp_replace(airport, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS airport, year, pax, loaded_at
    FROM airport_traffic WHERE NOT (year = 2025 AND month IN (11, 12))
),
totals AS (
    SELECT *, sum(coalesce(pax, 0)) OVER (PARTITION BY airport, year ORDER BY loaded_at, record_id ROWS UNBOUNDED PRECEDING) AS total
    FROM reports
),
limits AS (
    SELECT * FROM (VALUES ('Faixa_1', 5000), ('Faixa_2', 20000), ('Faixa_3', 60000), ('Faixa_4', 200000), ('Faixa_5', 400000),
        ('Faixa_6', 1000000), ('Faixa_7', 2000000), ('Faixa_8', 5000000), ('Faixa_9', 10000000), ('Faixa_10', 15000000)) AS t(band, lower)
)
SELECT airport, year, band, loaded_at AT TIME ZONE 'UTC' AS crossed_at, record_id, CAST(total AS BIGINT) AS pax FROM totals JOIN limits ON total >= lower
QUALIFY row_number() OVER (PARTITION BY airport, year, band ORDER BY loaded_at, record_id) = 1
"""
