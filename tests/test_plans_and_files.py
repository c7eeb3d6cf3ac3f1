"""Physical plans and written files: built-in expressions only, pruned scans, sorted ZSTD snapshots, BOM reports."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq

from rosterflow.config import MASTER_SORT
from rosterflow.operators import enrolment
from rosterflow.plans import jobs, stages
from rosterflow.plans.layers import RosterLayers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_plan_has_no_python_and_prunes_columns(spark, data_dir):
    layers = RosterLayers.from_dir(spark, f"{data_dir}/sf0.001")
    plan = _plan(layers.master)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "NOTA" not in plan


def test_master_scans_the_lines_once(spark, data_dir):
    layers = RosterLayers.from_dir(spark, f"{data_dir}/sf0.001")
    for frame in (layers.master, layers.survivors, enrolment.new_and_lost_enrolments(layers.master)):
        assert _plan(frame).split("== Initial Plan ==")[0].count("roster_rows.parquet") == 1


def test_audit_and_matching_jobs_can_be_written(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("layer_audit", "fuzzy_centre_matching"):
        getattr(jobs, name)(spark, folder).write.parquet(f"{scratch_dir}/{name}")
    audit = spark.read.parquet(f"{scratch_dir}/layer_audit")
    assert audit.where("ETAPA = 'BRONZE_VS_SILVER'").count() == audit.count() / 2 > 0
    assert audit.agg({"MISSING": "sum"}).first()[0] == 0


def test_written_layers(spark, data_dir):
    layers = RosterLayers.from_dir(spark, f"{data_dir}/sf0.001")
    ctx = stages.RunContext(spark, tempfile.mkdtemp(prefix="files-"))
    stages.full_run(ctx, layers.lines, layers.files, layers.centres)
    root = ctx.paths.master
    snapshot = sorted(d for d in os.listdir(root) if d.startswith("snapshot="))[-1]
    parts = sorted(glob.glob(f"{root}/{snapshot}/part-*.parquet"))
    assert parts
    codecs = {pq.ParquetFile(p).metadata.row_group(0).column(0).compression for p in parts if pq.ParquetFile(p).metadata.num_row_groups}
    assert codecs == {"ZSTD"}
    rows = [r for p in parts for r in pq.read_table(p, columns=list(MASTER_SORT)).to_pylist()]

    def key(r):
        return tuple((r[k] is None, r[k] if r[k] is not None else "") for k in MASTER_SORT)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    audit_files = glob.glob(f"{ctx.paths.audit}/*/part-*.csv")
    ledger_files = glob.glob(f"{ctx.paths.ledger}/*/part-*.csv")
    for path in audit_files + ledger_files:
        with open(path, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
    assert audit_files and ledger_files
    extract_years = sorted(d for d in os.listdir(ctx.paths.extracts) if d.startswith("extract_anio="))
    assert extract_years
