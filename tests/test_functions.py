"""Column expressions: labels, number formats and code cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyband.functions.codes import normalize_code, pair_key
from skyband.functions.formatting import compact_number, format_percent, format_thousands
from skyband.functions.periods import parse_period, period_label, period_label_unpadded


def python_compact(v: float) -> str:
    v = int(v)
    if v >= 1_000_000:
        return f"{v / 1_000_000:.6g}M"
    if v >= 1_000:
        return f"{v / 1_000:.6g}k"
    return str(v)


@pytest.mark.parametrize("value", [0, 7, 999, 1000, 5000, 20000, 1500, 1234567, 1500000, 15000000,
                                   52500000, 999999.9, 123456789, 1234.5678, 60000])
def test_compact_number_matches_six_significant_digits(spark, value):
    got = spark.range(1).select(compact_number(F.lit(float(value))).alias("s")).first().s
    assert got == python_compact(value)


def test_period_labels_and_parsing(spark):
    row = spark.range(1).select(
        period_label(F.lit(2024), F.lit(3)).alias("a"),
        period_label_unpadded(F.lit(2024), F.lit(3)).alias("b"),
        parse_period(F.lit("2024-M03")).alias("c"),
        parse_period(F.lit("2024-3")).alias("d"),
        parse_period(F.lit("junk")).alias("e"),
    ).first()
    assert (row.a, row.b) == ("2024-03", "2024-M3")
    assert row.c == row.d == dt.date(2024, 3, 1)
    assert row.e is None


def test_number_formats(spark):
    row = spark.range(1).select(
        format_thousands(F.lit(1234567)).alias("a"),
        format_thousands(F.lit(None).cast("double")).alias("b"),
        format_thousands(F.lit(float("nan"))).alias("c"),
        format_percent(F.lit(12.345), 1).alias("d"),
        format_percent(F.lit(0.5), 2, fraction=True).alias("e"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e) == ("1.234.567", "0", "0", "12.3%", "50.00%")


def test_codes_are_trimmed_and_upper_cased(spark):
    # made-up codes with padding and mixed case
    rows = spark.createDataFrame([(" qabc ",), ("\tqdef",), (None,)], "c string")
    got = [r[0] for r in rows.select(normalize_code("c")).collect()]
    assert got == ["QABC", "QDEF", None]
    assert spark.range(1).select(pair_key(F.lit("QABC"), F.lit("A320"))).first()[0] == "QABC-A320"


def test_band_and_category_order(spark):
    from skyband.functions.ordering import band_order, category_order

    bands = spark.createDataFrame([("Faixa_10",), ("Faixa_2",), ("Indefinido",), ("Faixa_AvG",)], "b string")
    got = [r.b for r in bands.orderBy(band_order("b"), "b").collect()]
    assert got == ["Faixa_AvG", "Faixa_2", "Faixa_10", "Indefinido"]
    cats = spark.createDataFrame([("4F",), ("2C",), ("9Z",), ("3B",), ("1A",)], "c string")
    got = [r.c for r in cats.orderBy(category_order("c"), "c").collect()]
    assert got == ["3B", "2C", "4F", "1A", "9Z"]


def test_legacy_column_names_are_read(spark, tmp_path):
    import datetime as dt

    from skyband.plans import queries as q
    from skyband.sources.tables import table_path

    folder = str(tmp_path)
    # made-up rows in the older file layout (Portuguese column names, no report ids)
    spark.createDataFrame(
        [("QAAAAA", "A320", 2024, 1, 10, 1000, "4C"), ("QAAAAA", "A320", 2024, 1, 10, 1000, "4C"),
         ("QAAAAA", "C208", 2024, 2, 3, 30, "1B")],
        "aeroporto string, aeronave string, ano long, mes long, quantidade_voos long, pax long, categoria_aeronave string",
    ).write.parquet(table_path(folder, "airport_traffic"))
    spark.createDataFrame([("QAAAAA", 2024, 5.0)], "aeroporto string, ano long, passageiros_projetado double") \
        .write.parquet(table_path(folder, "airport_years"))
    spark.createDataFrame([("default", "QZZZZZ", None)], "list_name string, aeroporto string, ano long") \
        .write.parquet(table_path(folder, "exclusion_lists"))
    spark.createDataFrame([("A320", 180, 1800, "4C")],
                          "sg_equipamento_icao string, moda_assentos long, `Pista_Requerida_100%` long, cod_categoria string") \
        .write.parquet(table_path(folder, "aircraft_specs"))
    fact = {(r.aircraft, r.month): (r.movements, r.reports) for r in q.ingest_traffic_monthly(spark, folder).collect()}
    assert fact == {("A320", 1): (10, 1), ("C208", 2): (3, 1)}
    banded = q.banded_airport_years(spark, folder).first()
    assert (banded.annual_pax, banded.band) == (1030.0, "Faixa_AvG")
    cmap = {r.aircraft: r.source for r in q.aircraft_category_map(spark, folder).collect()}
    assert cmap["A320"] == "specs"
    assert dt.date(2024, 1, 1) in {r.month_start for r in q.analysis_fact(spark, folder).collect()}


def test_codes_lose_every_kind_of_white_space(spark):
    padded = [" qabcde ", "QABCDE　", "  qabcde\t", "QABCDE"]
    rows = spark.createDataFrame([(c,) for c in padded], "code string").select(normalize_code("code").alias("code"))
    assert {r.code for r in rows.collect()} == {"QABCDE"}
