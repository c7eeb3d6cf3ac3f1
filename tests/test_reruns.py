"""Restarts and reloads must end where one uninterrupted run over the same files ends. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from rosterflow.functions.dates import parse_date
from rosterflow.operators import quality
from rosterflow.operators.scope import catalogue_names
from rosterflow.plans import stages
from rosterflow.sources import layers as io

DAY = dt.datetime(2024, 10, 5)
LINE = "source_path string, RUN string, NOMBRE_CENTRO string, FECHA_CORTE string"
FILE = "path string, size_bytes bigint, modified_at timestamp_ntz, header string"


@pytest.fixture(scope="module")
def centres(spark):
    return spark.createDataFrame([("1", "NORTE", True), ("2", "SUR", False)], "cod_centro string, nombre_centro string, en_red boolean")


def delivery(spark, files):
    """Lines and listing of files given as path: (day of change, IDs)."""
    lines = [(path, run, "norte", "30/09/2024") for path, (_, runs) in files.items() for run in runs]
    listing = [(p, 10 + len(r), DAY + dt.timedelta(days=d), "RUN,NOMBRE_CENTRO,FECHA_CORTE") for p, (d, r) in files.items()]
    return spark.createDataFrame(lines, LINE), spark.createDataFrame(listing, FILE)


def state(spark, root):
    """All that readers see, without run times."""
    frames = [
        io.read_raw(spark, f"{root}/raw"), io.read_clean(spark, f"{root}/clean"), io.read_latest_snapshot(spark, f"{root}/master"),
        io.read_latest_quarantine(spark, f"{root}/quarantine"), io.read_extracts(spark, f"{root}/extracts"),
    ]
    return [sorted(map(str, frame.collect())) for frame in frames]


def run(spark, root, step, *inputs, second=0):
    context = stages.RunContext(spark, root, run_ts=dt.datetime(2025, 1, 1, 0, 0, second))
    return step(context, *inputs)


BEFORE = {"092024/a.txt": (0, ["1", "2"]), "092024/b.txt": (0, ["2"]), "092023/c.txt": (0, ["3"]), "102024/d.txt": (0, ["4"])}


@pytest.mark.parametrize("path", ["092024/a.txt", "092023/c.txt"])
@pytest.mark.parametrize("runs", [[], [None, " "], ["7", "2"]])
def test_reload_equals_a_fresh_run(spark, centres, path, runs):
    after = BEFORE | {path: (9, runs)}
    reloaded, fresh = tempfile.mkdtemp(prefix="reload-"), tempfile.mkdtemp(prefix="fresh-")
    run(spark, reloaded, stages.full_run, *delivery(spark, BEFORE), centres)
    run(spark, reloaded, stages.incremental_run, *delivery(spark, after), centres, second=1)
    totals = run(spark, fresh, stages.full_run, *delivery(spark, after), centres).first()
    assert state(spark, reloaded) == state(spark, fresh)
    again = run(spark, reloaded, stages.full_run, *delivery(spark, after), centres, second=2).first()
    assert again.asDict() | {"Entrada_Acumulada": 0} == totals.asDict() | {"Entrada_Acumulada": 0}
    assert totals["Entrada"] == totals["Bronze"]


@pytest.mark.parametrize("stage", stages.STAGES)
def test_stop_before_a_stage_is_marked(spark, centres, monkeypatch, stage):
    inputs = *delivery(spark, BEFORE), centres
    stopped, whole = tempfile.mkdtemp(prefix="stopped-"), tempfile.mkdtemp(prefix="whole-")
    mark = stages.mark_stage_done

    def stop(ctx, done):
        if done == stage:
            raise InterruptedError(stage)
        mark(ctx, done)

    monkeypatch.setattr(stages, "mark_stage_done", stop)
    with pytest.raises(InterruptedError):
        run(spark, stopped, stages.full_run, *inputs)
    monkeypatch.setattr(stages, "mark_stage_done", mark)
    totals = [run(spark, root, stages.full_run, *inputs).first() for root in (stopped, whole)]
    assert totals[0] == totals[1]
    assert state(spark, stopped) == state(spark, whole)
    assert io.read_ledger(spark, f"{stopped}/ledger").count() == len(BEFORE)


def test_unchanged_rerun_returns_stored_totals_until_the_scope_changes(spark, centres, monkeypatch):
    inputs, root = delivery(spark, BEFORE), tempfile.mkdtemp(prefix="rerun-")
    first = run(spark, root, stages.full_run, *inputs, centres).first()
    with monkeypatch.context() as patch:
        patch.setattr(stages, "layer_totals", None)
        assert run(spark, root, stages.full_run, *inputs, centres, second=1).first() == first
    none = run(spark, root, stages.full_run, *inputs, centres.withColumn("en_red", F.lit(False)), second=2).first()
    assert (none["Gold"], none["FueraDeAlcance"]) == (0, first["Gold"])


def test_files_with_unusable_headers_are_held_back(spark, centres):
    lines, files = delivery(spark, BEFORE)
    header = F.when(F.col("path").endswith("d.txt"), "NOMBRE_CENTRO").when(F.col("path").endswith("c.txt"), "RUN,RUN")
    root = tempfile.mkdtemp(prefix="headers-")
    run(spark, root, stages.full_run, lines, files.withColumn("header", F.coalesce(header, "header")), centres)
    assert {r[0] for r in io.read_raw(spark, f"{root}/raw").select("source_file").collect()} == {"a.txt", "b.txt"}


def test_date_followed_by_a_line_break_is_no_date(spark):
    dates = spark.createDataFrame([("05/03/1980",), ("05/03/1980\n",), ("1980-03-05\n",)], "d string")
    assert [r[0] for r in dates.select(parse_date(F.col("d"))).collect()] == [dt.date(1980, 3, 5), None, None]


def test_long_catalogue(spark):
    centres = spark.range(12_000).selectExpr("cast(id as string) cod_centro", "concat('CENTRO ', id) nombre_centro")
    rows = spark.createDataFrame([("CENTRO 11999", "7"), ("CENTRO 11999", "011999"), ("CENTR 11999", "")], "NOMBRE_CENTRO string, COD_CENTRO string")
    assert [tuple(r) for r in quality.centre_name_code_mismatch(rows, centres).collect()] == [("CENTRO 11999", "7", "11999", 1)]
    near = quality.fuzzy_centre_matching(rows, centres, catalogue_names(centres)).collect()
    assert [tuple(r) for r in near] == [("CENTR 11999", "11999", "CENTRO 11999", 1)]


def test_audit_finds_rows_that_the_master_lost(spark, centres):
    files = BEFORE | {"112024/e.txt": (0, ["5", "5", "6"])}
    root = tempfile.mkdtemp(prefix="audit-")
    run(spark, root, stages.full_run, *delivery(spark, files), centres)
    missing = lambda: {
        r["Periodo_Auditado"]: r["MISSING"] for r in run(spark, root, stages.audit_frame, centres).where("MISSING > 0").collect()
    }
    assert missing() == {}
    master = io.read_latest_snapshot(spark, f"{root}/master")
    io.write_snapshot(master.where("RUN NOT IN ('3', '5')"), f"{root}/master", "20250102_000000_001")
    assert missing() == {"2023-09": 1, "2024-11": 2}
