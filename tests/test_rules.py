"""Row rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES
from rosterflow.functions.dates import parse_date
from rosterflow.functions.enrich import age_at, age_band, fingerprint, gender_label
from rosterflow.functions.identity import expected_check_digit, id_body, id_format, person_id
from rosterflow.functions.paths import period_from_path
from rosterflow.functions.text import normalize_text


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_period_from_path(spark):
    paths = ["092024/a.txt", "2024-09/b.txt", "202409/c.txt", "2024-9/d.txt", "x.txt", "historico/062024/e.txt"]
    anio, mes = period_from_path(F.col("v"), 2026)
    got = [tuple(r) for r in _one_column(spark, paths).select(anio, mes).collect()]
    assert got == [(2024, 9), (2024, 9), (2409, 20), (2026, 0), (2026, 0), (2024, 6)]


def test_normalize_text_keeps_tabs_and_inner_spaces(spark):
    values = [" ñí ", "\tcentro", " a  b ", "　x ", "ya LIMPIO"]
    got = [r[0] for r in _one_column(spark, values).select(normalize_text(F.col("v"))).collect()]
    assert got == ["ÑÍ", "\tCENTRO", "A  B", "X", "YA LIMPIO"]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "v string").select(normalize_text(F.col("v"))).collect()]
    assert again == got


def test_parse_date_layouts_and_failures(spark):
    ok = ["05/03/1980", "5/3/1980", "1980-03-05", "1980-3-5", "05-03-1980", " 05/03/1980 "]
    bad = ["31/02/2020", "05/03/80", "1980-03-05 00:00:00", "", "00/00/0000", "03/25/1980", "1980/03/05", None, "NA"]
    got = [r[0] for r in _one_column(spark, ok + bad).select(parse_date(F.col("v"))).collect()]
    assert got[: len(ok)] == [dt.date(1980, 3, 5)] * len(ok)
    assert got[len(ok):] == [None] * len(bad)
    assert _one_column(spark, ["03/05/1980"]).select(parse_date(F.col("v"))).first()[0] == dt.date(1980, 5, 3)


def test_person_id_keeps_digits_and_k(spark):
    df = spark.createDataFrame([("12.345.678-", "K"), ("12.345.678-5", "5"), ("007", "k"), ("", "")], "r string, d string")
    got = [r[0] for r in df.select(person_id(F.col("r"), F.col("d"))).collect()]
    assert got == ["12345678K", "1234567855", "007k", ""]


def test_fingerprint_separates_fields(spark):
    df = spark.createDataFrame([("12", "3"), ("1", "23"), (None, "123"), ("", "123")], "a string, b string")
    hashes = [r[0] for r in df.select(fingerprint([F.col("a"), F.col("b")], DEFAULT_RULES.fingerprint_separator)).collect()]
    assert hashes[0] != hashes[1]
    assert hashes[2] == hashes[3]
    joined = [r[0] for r in df.select(fingerprint([F.col("a"), F.col("b")], "")).collect()]
    assert joined[0] == joined[1]
    assert all(len(h) == 64 for h in hashes)


def test_gender_labels(spark):
    codes = ["MUJER", "F", "M", "HOMBRE", "FEMENINO", "MASCULINO", "", "X"]
    got = [r[0] for r in _one_column(spark, codes).select(gender_label(F.col("v"), DEFAULT_RULES)).collect()]
    assert got == ["FEMENINO", "FEMENINO", "MASCULINO", "MASCULINO", "NO DEFINIDO", "NO DEFINIDO", "NO DEFINIDO", "NO DEFINIDO"]


def test_age_counts_year_boundaries_and_bands(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 12, 31), dt.date(2001, 1, 1)), (dt.date(2001, 6, 1), dt.date(2000, 1, 1)), (None, dt.date(2000, 1, 1))],
        "b date, c date",
    )
    ages = [r[0] for r in df.select(age_at(F.col("b"), F.col("c"))).collect()]
    assert ages == [1, -1, None]
    edge = spark.createDataFrame([(a,) for a in [0, 4, 5, 79, 80, None, -3, 14]], "a bigint")
    bands = [r[0] for r in edge.select(age_band(F.col("a"), DEFAULT_RULES)).collect()]
    assert bands == [
        "Menos de 1 año", "1 - 4 años", "5 - 9 años", "75 - 79 años", "80 y mas años", "Sin Información",
        "Menos de 1 año", "10 - 14 años",
    ]


def test_check_digit_modulo_eleven(spark):
    runs = ["12345678", "11111111-1", "1.000.005", "", "30686957"]
    got = [r[0] for r in _one_column(spark, runs).select(expected_check_digit(id_body(F.col("v")))).collect()]
    assert got == ["5", "1", "K", None, "4"]


def test_id_format_first_match_wins(spark):
    runs = [" \t ", " 123", "123-k", "1.234", "0123", "123", "12a", None]
    got = [r[0] for r in _one_column(spark, runs).select(id_format(F.col("v"))).collect()]
    assert got == ["blank", "padded", "with_dv", "dotted", "leading_zero", "plain", "other", "blank"]
