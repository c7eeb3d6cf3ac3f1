"""The raw layer and the master move each row once. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, MASTER_COLUMNS, SILVER_COLUMNS
from rosterflow.operators import dedup, gold, ingest
from rosterflow.operators.scope import network_scope
from rosterflow.sources import layers as io


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_gathered_by_file_keep_every_character(spark):
    names = ["RUN", "DV", "NOTA"]
    values = [("1", None, "a\u001fb"), ("1", "", "x"), (None, None, None), ("NA ", " ", "ñ,\n\"'"), ("2", "\u001f", "")]
    raw = spark.createDataFrame(values, ", ".join(f"{n} string" for n in names)).select(
        *[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in DEFAULT_RULES.raw_columns],
        F.lit(2024).alias("anio"), F.lit(9).alias("mes"), F.lit("a.txt").alias("source_file"),
    )
    gathered = ingest.gathered_by_file(raw)
    assert gathered.columns == raw.columns and plan(gathered).count("Exchange") == 1
    assert sorted(map(str, gathered.collect())) == sorted(map(str, raw.collect()))


def test_master_is_ranked_and_sorted_with_one_exchange(spark):
    days = [dt.date(2024, 9, 30), None, dt.date(2023, 9, 30)]
    rows = [(run, day, centre, file) for run in "12" for day in days for centre in ("NORTE", "SUR", "ESTE") for file in ("a", "b", "b")]
    frame = spark.createDataFrame(rows, "RUN string, FECHA_CORTE date, NOMBRE_CENTRO string, source_file string")
    silver = frame.withColumns({c: F.lit("1").try_cast(io.SILVER_SCHEMA[c].dataType) for c in SILVER_COLUMNS if c not in frame.columns})
    scope = network_scope(spark.createDataFrame([("NORTE", True), ("SUR", True), ("ESTE", False)], "nombre_centro string, en_red boolean"))
    for many in (100_000, 2):
        ranked = gold.ranked(gold.enrich(dedup.counted_copies(silver.select(*SILVER_COLUMNS), many), scope))
        master = gold.first_copies(ranked)
        assert plan(master).count("rangepartitioning") == 1 and master.columns == list(MASTER_COLUMNS)
        found = [(r["NOMBRE_CENTRO"], r["FECHA_CORTE"], r["source_file"]) for r in master.collect()]
        assert found == [(c, d, "b") for c in ("NORTE", "SUR") for d in (days[2], days[0], None) for _ in "12"]
        later = dedup.quarantined_copies(dedup.with_fingerprint(ranked, DEFAULT_RULES), DEFAULT_RULES)
        assert sorted((r["rn"], r["source_file"]) for r in later.collect()) == [(2, "b")] * 18 + [(3, "a")] * 18
    assert plan(gold.first_copies(gold.ranked(gold.enrich(dedup.counted_copies(silver), scope)))).count("hashpartitioning(RUN") == 0
