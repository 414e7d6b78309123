"""Readers for the six input tables, each with its declared schema.

Reading with a fixed schema (instead of inferring it from the files) keeps the
plans stable when a delivery adds or reorders columns, and lets Catalyst prune
columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AIRPORT_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("airport", T.StringType()),
        T.StructField("aircraft", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("movements", T.LongType()),
        T.StructField("pax", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

AIRPORT_YEARS_SCHEMA = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("projected_pax", T.DoubleType()),
    ]
)

AIRPORT_PEAKS_SCHEMA = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("php_simultaneous", T.DoubleType()),
        T.StructField("php_boarding", T.DoubleType()),
        T.StructField("php_disembarking", T.DoubleType()),
    ]
)

AIRPORT_RUNWAYS_SCHEMA = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("runway", T.StringType()),
        T.StructField("length_m", T.LongType()),
    ]
)

AIRCRAFT_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("aircraft", T.StringType()),
        T.StructField("seats", T.LongType()),
        T.StructField("runway_required", T.LongType()),
        T.StructField("mtow_kg", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)

EXCLUSION_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "airport_traffic": AIRPORT_TRAFFIC_SCHEMA,
    "airport_years": AIRPORT_YEARS_SCHEMA,
    "airport_peaks": AIRPORT_PEAKS_SCHEMA,
    "airport_runways": AIRPORT_RUNWAYS_SCHEMA,
    "aircraft_specs": AIRCRAFT_SPECS_SCHEMA,
    "exclusion_lists": EXCLUSION_LISTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Column names used by earlier versions of the input files (Portuguese), mapped
# to the names used here. Specification files may carry the size category
# under any of five names; the first one present is used.
LEGACY_NAMES: dict[str, dict[str, str]] = {
    "airport_traffic": {
        "aeroporto": "airport", "aeronave": "aircraft", "ano": "year", "mes": "month",
        "quantidade_voos": "movements", "categoria_aeronave": "category",
    },
    "airport_years": {"aeroporto": "airport", "ano": "year", "passageiros_projetado": "projected_pax"},
    "airport_peaks": {"aeroporto": "airport", "ano": "year"},
    "aircraft_specs": {
        "sg_equipamento_icao": "aircraft", "moda_assentos": "seats", "Pista_Requerida_100%": "runway_required",
    },
    "exclusion_lists": {"aeroporto": "airport", "ano": "year"},
}
SPEC_CATEGORY_NAMES = ("categoria_aeronave", "cod_categoria", "ds_categoria", "classe", "cat_icao")


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Rename legacy columns, cast to the declared types and add missing columns as nulls.

    A report table without record_id gets one from a hash of the row's own
    values, so exact copies still count once.
    """
    schema = SCHEMAS[name]
    renames = dict(LEGACY_NAMES.get(name, {}))
    if name == "aircraft_specs" and "category" not in df.columns:
        found = next((c for c in SPEC_CATEGORY_NAMES if c in df.columns), None)
        if found:
            renames[found] = "category"
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{present[field.name]}`").cast(field.dataType).alias(field.name))
        elif name == "airport_traffic" and field.name == "record_id":
            values = [F.col(f"`{c}`") for c in df.columns]
            cols.append(F.xxhash64(*values).alias("record_id"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Files already known to carry the declared column names, keyed by path and
# modification time, so their schema is not inferred again on every read.
_DECLARED: set[tuple] = set()


def _file_key(path: str):
    local = path.removeprefix("file:")
    if "://" in local or not os.path.exists(local):
        return None
    return path, os.stat(local).st_mtime_ns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir/<name>.parquet`` with its declared schema.

    Files whose columns already carry the declared names are read with the
    declared schema directly; older files with the legacy names are conformed.
    """
    path = table_path(data_dir, name)
    key = _file_key(path)
    if key is not None and key in _DECLARED:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    found = spark.read.parquet(path)
    if set(SCHEMAS[name].fieldNames()) <= set(found.columns):
        if key is not None:
            _DECLARED.add(key)
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return _conform(found, name)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the input tables of one data folder."""

    spark: SparkSession
    data_dir: str

    @property
    def airport_traffic(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "airport_traffic")

    @property
    def airport_years(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "airport_years")

    @property
    def airport_peaks(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "airport_peaks")

    @property
    def airport_runways(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "airport_runways")

    @property
    def aircraft_specs(self) -> DataFrame:
        """Specifications of aircraft types; no rows if the folder has no such table, as they are optional."""
        try:
            return read_table(self.spark, self.data_dir, "aircraft_specs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMAS["aircraft_specs"])

    @property
    def exclusion_lists(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "exclusion_lists")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
