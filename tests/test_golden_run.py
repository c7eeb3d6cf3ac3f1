"""A whole staged run over a four-file landing tree built here.

The rows are invented for the test.  The tree has two header dialects, a
quoted note with a comma, IDs with dots and a lower-case check digit,
dates in several layouts and an impossible date, a blank ID, a centre
outside the scope list, a row repeated across two files of one period and a
folder that names no period.
"""

from __future__ import annotations

import datetime as dt

import pytest
from rosterflow.plans import stages
from rosterflow.sources import layers as io

LINES = [
    # source_path, RUN, RUT, DV, DIGITO_VERIFICADOR, FECHA_NACIMIENTO, FECHA_NAC, FECHA_CORTE, NOMBRE_CENTRO,
    # ESTABLECIMIENTO, CENTRO_SALUD, COD_CENTRO, CODIGO_CENTRO, ACEPTADO_RECHAZADO, SITUACION, GENERO, SEXO, TRAMO, NIVEL, NOTA
    ("092024/a.txt", "1001", None, "k", None, "31/12/2023", None, "30/09/2024", " centro 01 ", None, None, "101", None, "aceptado", None, "f", None, "a", None, None),
    ("092024/a.txt", "1002", None, "7", None, "1944-10-01", None, "30/09/2024", "CENTRO 01", None, None, "101", None, "RECHAZADO", None, "M", None, "B", None, None),
    ("092024/a.txt", "1003", None, "1", None, "31/02/1990", None, "30/09/2024", "CENTRO 20", None, None, "120", None, "ACEPTADO", None, "x", None, "C", None, None),
    ("092024/a.txt", None, None, "5", None, "01/01/2000", None, "30/09/2024", "CENTRO 01", None, None, "101", None, "ACEPTADO", None, "F", None, "A", None, None),
    ("2024-09/b.txt", None, "1001", None, "K", None, "31-12-2023", "2024-09-30", None, "CENTRO 01", None, None, "101", None, "ACEPTADO", None, "F", None, "A", None),
    ("2024-09/b.txt", None, "1003", None, "1", None, None, "2024-09-30", None, "CENTRO 20", None, None, "120", None, "ACEPTADO", None, "X", None, "C", None),
    ("102024/c.txt", "1.004", None, "0", None, "5/3/2025", None, "31/10/2024", None, None, "centro 02", None, None, None, None, None, None, None, None, 'dice "hola", adios'),
    ("misc/d.txt", "1005", None, "3", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ("092024/ignored.csv", "9999", None, "9", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
]
COLUMNS = (
    "source_path RUN RUT DV DIGITO_VERIFICADOR FECHA_NACIMIENTO FECHA_NAC FECHA_CORTE NOMBRE_CENTRO ESTABLECIMIENTO "
    "CENTRO_SALUD COD_CENTRO CODIGO_CENTRO ACEPTADO_RECHAZADO SITUACION GENERO SEXO TRAMO NIVEL NOTA"
).split()
WHEN = dt.datetime(2024, 10, 5, 12, 0, 0)
FILES = [
    ("092024/a.txt", 200, WHEN, "RUN,DV,FECHA_NACIMIENTO,FECHA_CORTE,NOMBRE_CENTRO,COD_CENTRO,ACEPTADO_RECHAZADO,GENERO,TRAMO"),
    ("2024-09/b.txt", 150, WHEN, "RUT,DIGITO_VERIFICADOR,FECHA_NAC,FECHA_CORTE,ESTABLECIMIENTO,CODIGO_CENTRO,SITUACION,SEXO,NIVEL"),
    ("102024/c.txt", 90, WHEN, "DV,RUN,FECHA_NACIMIENTO,FECHA_CORTE,CENTRO_SALUD,NOTA"),
    ("misc/d.txt", 20, WHEN, "RUN,DV"),
    ("092024/ignored.csv", 20, WHEN, "RUN,DV"),
    ("092024/empty_header.txt", 40, WHEN, "RUN,DV"),
]


@pytest.fixture(scope="module")
def landing(spark):
    lines = spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in COLUMNS))
    files = spark.createDataFrame(FILES, "path string, size_bytes bigint, modified_at timestamp_ntz, header string")
    centres = spark.createDataFrame(
        [(f"{100 + i}", f"CENTRO {i:02d}", "CESFAM", "X", True) for i in range(13)]
        + [("120", "CENTRO 20", "CESFAM", "X", False)],
        "cod_centro string, nombre_centro string, tipo string, comuna string, en_red boolean",
    )
    return lines, files, centres


@pytest.fixture(scope="module")
def finished_run(spark, landing):
    import tempfile

    lines, files, centres = landing
    ctx = stages.RunContext(spark, tempfile.mkdtemp(prefix="golden-"))
    totals = stages.full_run(ctx, lines, files, centres).first().asDict()
    return ctx, totals


def test_totals(finished_run):
    _, totals = finished_run
    assert totals == {
        "Entrada": 8, "Entrada_Acumulada": 8, "Bronze": 8, "Silver": 7, "Gold": 3, "Cuarentena": 2, "FueraDeAlcance": 2,
    }


def test_ledger_counts_header_only_files(spark, finished_run):
    ctx, _ = finished_run
    ledger = {(r["Archivo"], r["Periodo"]): r["Filas_Leidas"] for r in io.read_ledger(spark, ctx.paths.ledger).collect()}
    assert ledger == {
        ("a.txt", "2024-09"): 4, ("b.txt", "2024-09"): 2, ("c.txt", "2024-10"): 1, ("d.txt", "2026-00"): 1,
        ("empty_header.txt", "2024-09"): 0,
    }


def test_master_rows(spark, finished_run):
    ctx, _ = finished_run
    master = io.read_latest_snapshot(spark, ctx.paths.master)
    got = {
        r["ID_PCTE"]: (r["source_file"], r["GENERO_NORMALIZADO"], r["EDAD_EN_FECHA_CORTE"], r["GRUPO_ETARIO"])
        for r in master.collect()
    }
    assert got == {
        "1001K": ("b.txt", "FEMENINO", 1, "1 - 4 años"),
        "10027": ("a.txt", "MASCULINO", 80, "80 y mas años"),
        "10040": ("c.txt", "NO DEFINIDO", -1, "Menos de 1 año"),
    }


def test_quarantine_keeps_earlier_file_copies(spark, finished_run):
    ctx, _ = finished_run
    q = io.read_latest_quarantine(spark, ctx.paths.quarantine)
    assert sorted((r["RUN"], r["source_file"], r["rn"]) for r in q.collect()) == [("1001", "a.txt", 2), ("1003", "a.txt", 2)]


def test_audit_report(spark, finished_run, landing):
    ctx, _ = finished_run
    _, _, centres = landing
    rows = {(r["Periodo_Auditado"], r["ETAPA"]): (r["IN"], r["OUT"], r["DIFF"], r["PCT"], r["MISSING"])
            for r in stages.audit_frame(ctx, centres).collect()}
    assert rows[("2024-09", "BRONZE_VS_SILVER")][:3] == (6, 5, 1)
    assert rows[("2024-09", "SILVER_VS_GOLD_DEDUP_FILTERED")][:3] == (3, 2, 1)
    assert rows[("2026-00", "SILVER_VS_GOLD_DEDUP_FILTERED")] == (0, 0, 0, None, 0)
    assert abs(rows[("2024-09", "BRONZE_VS_SILVER")][3] - 500 / 6) < 1e-9


def test_rerun_changes_nothing(spark, finished_run, landing):
    ctx, totals = finished_run
    lines, files, centres = landing
    again = stages.RunContext(spark, ctx.root)
    assert stages.full_run(again, lines, files, centres).first()["Gold"] == totals["Gold"]
    assert io.read_latest_snapshot(spark, ctx.paths.master).count() == 3


def test_resume_after_stop_matches(spark, landing, finished_run):
    import tempfile

    lines, files, centres = landing
    root = tempfile.mkdtemp(prefix="resume-")
    stamp = dt.datetime(2030, 1, 1, 0, 0, 0)
    stages.full_run(stages.RunContext(spark, root, run_ts=stamp), lines, files, centres, stop_after="ingest")
    assert io.read_latest_snapshot(spark, f"{root}/master") is None
    totals = stages.full_run(stages.RunContext(spark, root, run_ts=stamp), lines, files, centres).first().asDict()
    assert totals == finished_run[1]
    assert io.read_ledger(spark, f"{root}/ledger").count() == 5


def test_clash_of_names_in_one_period_fails(spark, landing):
    import tempfile

    lines, files, centres = landing
    clash = files.union(
        spark.createDataFrame([("otra/092024/a.txt", 10, WHEN, "RUN,DV")], files.schema)
    )
    with pytest.raises(ValueError):
        stages.run_ingest(stages.RunContext(spark, tempfile.mkdtemp()), lines, clash)

