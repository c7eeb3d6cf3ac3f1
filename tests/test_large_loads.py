"""What large loads depend on: how much is moved, computed and written for each row. All rows are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterflow.config import MASTER_COLUMNS, SILVER_COLUMNS
from rosterflow.functions.dates import parse_date
from rosterflow.functions.paths import period_from_path
from rosterflow.functions.text import normalize_text, strip_column_spaces
from rosterflow.operators import conform, dedup, gold, models, quality
from rosterflow.plans import stages
from rosterflow.session import prepare
from rosterflow.sources import layers as io

CENTRE = "cod_centro string, nombre_centro string, en_red boolean"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def silver(spark, rows):
    """Cleaned rows with these IDs and file names."""
    frame = spark.createDataFrame(rows, "RUN string, source_file string")
    other = {c: F.lit("1").try_cast(io.SILVER_SCHEMA[c].dataType) for c in SILVER_COLUMNS if c not in frame.columns}
    return frame.withColumns(other).select(*SILVER_COLUMNS)


def test_recovery_never_sends_the_master_to_the_driver(spark):
    rows = silver(spark, [("1", "a.txt")])
    centres = spark.createDataFrame([("1", "NORTE", True)], CENTRE)
    found = quality.recover_misspelt_centres(rows, rows, centres)
    assert "SortMergeJoin" in next(line for line in plan(found).splitlines() if "LeftAnti" in line)
    assert [(r["NOMBRE_CENTRO"], r["matched_by"]) for r in found.collect()] == [("NORTE", "code")]


def test_dates_use_their_text_once(spark):
    assert str(parse_date(F.col("written"))).count("written") == 1
    texts = ["5/3/1980", "05-03-1980", "1980-3-5", "5/3-1980", "31/02/1980", "0000-01-01", "1/1/0000", "1980", "1980-03-05T1", ""]
    parsed = spark.createDataFrame([(t,) for t in texts], "d string").select(parse_date(F.col("d"))).collect()
    assert [r[0] for r in parsed] == [dt.date(1980, 3, 5)] * 3 + [None] * 7


def test_date_faults_are_counted_without_a_row_for_each_date(spark):
    fields = "RUN string, FECHA_NACIMIENTO string, FECHA_CORTE string, anio int, mes int, source_file string"
    rows = [("1", " ", "31/02/2024", 2024, 9, "a.txt"), ("1", None, "1/2/2024", 2024, 9, "a.txt"), (" ", "x", "x", 2024, 9, "a.txt")]
    found = quality.date_parse_failures(spark.createDataFrame(rows, fields))
    assert plan(found).index("Generate") < plan(found).index("Aggregate")
    assert sorted(tuple(r)[3:] for r in found.collect()) == [("FECHA_CORTE", 0, 1), ("FECHA_NACIMIENTO", 2, 0)]


def test_period_needs_no_search_through_the_path(spark):
    assert "regexp_extract" not in str(period_from_path(F.col("p"), 2026))
    paths = ["092024/a.txt", "x/2024-09/a.txt", "x092024/a.txt", "092024/x/a.txt", "092024", "202409/a.txt"]
    frame = spark.createDataFrame([(p,) for p in paths], "p string").select(*period_from_path(F.col("p"), 2026))
    assert [tuple(r) for r in frame.collect()] == [(2024, 9), (2024, 9), (2026, 0), (2026, 0), (2026, 0), (2409, 20)]


def test_generated_methods_stay_short_enough_to_be_compiled(spark):
    assert int(prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_files_of_the_raw_layer_are_listed_without_a_task_for_each(spark, scratch_dir):
    fields = io.raw_schema().fieldNames()
    row = {"RUN": "1", "anio": 2024, "mes": 9}
    raw = spark.createDataFrame([tuple(({**row, "source_file": f"{i}.txt"}).get(c) for c in fields) for i in range(40)], io.raw_schema())
    io.write_raw(raw.coalesce(1), f"{scratch_dir}/raw")
    context = spark.sparkContext
    prepare(spark)
    context.setJobGroup("listing", "read the raw layer")
    stored = io.read_raw(spark, f"{scratch_dir}/raw")
    started = context.statusTracker().getJobIdsForGroup("listing")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert not started and stored.count() == 40


def test_ascii_text_is_trimmed_without_the_set_of_spaces(spark):
    assert "octet_length" in plan(conform.clean_fields(spark.createDataFrame([], io.raw_schema()).transform(conform.coalesce_aliases)))
    values = [" a b ", "\u00a0\u00e1 b\u3000 ", "a\u00a0", "\ta ", "\u00a0 ", " ", "", "\u00df "]
    found = spark.createDataFrame([(v,) for v in values], "v string").select(F.upper(strip_column_spaces("v")), normalize_text(F.col("v"))).collect()
    assert [r[0] for r in found] == [r[1] for r in found] == ["A B", "\u00c1 B", "A", "\tA", "", "", "", "SS"]


def test_copies_are_counted_without_the_rows_fields(spark):
    rows = silver(spark, [("1", "a.txt"), ("1", "a.txt"), ("1", "b.txt"), ("2", "a.txt")])
    counted = dedup.hashes_per_file(dedup.with_fingerprint(rows))
    assert counted.columns == ["ROW_HASH", "anio", "mes", "source_file", "copies"]
    ranked = dedup.rank_copies(counted)
    assert dedup.duplicate_count(ranked).first()[0] == 2
    by_file = {r["source_file"]: (r["quarantined"], r["survived"]) for r in dedup.copies_by_file(ranked).collect()}
    assert by_file == {"a.txt": (2, 1), "b.txt": (0, 1)}


def test_master_is_sorted_without_long_hashes(spark):
    rows = io.MASTER_SCHEMA
    master = spark.createDataFrame([], rows).withColumn("ROW_HASH", F.sha2("RUN", 256))
    assert "sha2" not in plan(gold.clustered(master)) and gold.clustered(master).columns == list(MASTER_COLUMNS)


def test_totals_come_from_the_audit(spark, scratch_dir, monkeypatch):
    lines = spark.createDataFrame([("092024/a.txt", "1", "NORTE"), ("092024/a.txt", "1", "NORTE"), ("092024/a.txt", None, "SUR")], "source_path string, RUN string, NOMBRE_CENTRO string")
    files = spark.createDataFrame([("092024/a.txt", 9, dt.datetime(2024, 10, 1))], "path string, size_bytes bigint, modified_at timestamp_ntz")
    context = stages.RunContext(spark, scratch_dir, run_ts=dt.datetime(2025, 1, 1))
    stages.full_run(context, lines, files, spark.createDataFrame([("1", "NORTE", True)], CENTRE))
    monkeypatch.setattr(io, "read_raw", None)
    assert tuple(stages.layer_totals(context).first()) == (3, 3, 3, 2, 1, 1, 0)


@pytest.fixture()
def separate_tasks(spark):
    """Shuffles keep all their partitions, as they do when each holds much."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_risk_scores_leave_rows_with_a_common_value_where_they_are(spark):
    fields = "ROW_HASH string, TRAMO string, GRUPO_ETARIO string, GENERO_NORMALIZADO string, NOMBRE_CENTRO string, FECHA_NACIMIENTO date"
    master = spark.createDataFrame([(str(i), "A", "60+", "MUJER", "NORTE", None) for i in range(20)], fields)
    weights, prior = models.fit_rejection_weights(master, F.col("ROW_HASH") < "15")
    scored = models.score_rejection(master, weights, prior)
    assert plan(scored).count("BroadcastHashJoin") == len(models.risk_features()) and "SortMergeJoin" not in plan(scored)
    assert scored.count() == 20 and scored.select("p_rechazo").distinct().count() == 1
