"""Reports on text loads, tiers, late files, spellings and releases, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from rosterflow.config import MASTER_COLUMNS
from rosterflow.operators import conform, dedup, enrolment, gold, ingest, quality, release
from rosterflow.operators.scope import network_scope

CENTRES = [("101", "CENTRO ÑUÑOA", True), ("102", "CENTRO SUR", True), ("103", "POSTA", False)]


def _silver(spark, rows):
    """Cleaned rows from (path, RUN, NOMBRE_CENTRO, COD_CENTRO, TRAMO)."""
    lines = spark.createDataFrame(
        [(*row, "1", "F") for row in rows],
        "source_path string, RUN string, NOMBRE_CENTRO string, COD_CENTRO string, TRAMO string, DV string, GENERO string",
    )
    return conform.conform(ingest.raw_layer(lines))


def _centres(spark):
    return spark.createDataFrame(CENTRES, "cod_centro string, nombre_centro string, en_red boolean")


def _survivors(silver):
    return dedup.with_fingerprint(dedup.distinct_rows(silver)).drop("copies")


def _master(spark, rows):
    return gold.publishable(gold.master_rows(_survivors(_silver(spark, rows)), network_scope(_centres(spark))))


def test_tier_transitions(spark):
    rows = [
        ("122023/a.txt", "1", "CENTRO SUR", "", "a"), ("012024/a.txt", "1", "CENTRO SUR", "", "B"),
        ("012024/b.txt", "1", "CENTRO SUR", "", "C"), ("032024/a.txt", "1", "CENTRO SUR", "", "D"),
        ("122023/a.txt", "2", "CENTRO SUR", "", "A"), ("012024/a.txt", "2", "CENTRO SUR", "", "X"),
        ("122023/a.txt", "3", "CENTRO SUR", "", "A"), ("012024/a.txt", "3", "CENTRO SUR", "", "B"),
    ]
    found = {tuple(r) for r in enrolment.tier_transitions(_master(spark, rows)).collect()}
    assert found == {(2024, 1, "CENTRO SUR", "A", "B", 2), (2024, 1, "CENTRO SUR", "A", "C", 1)}


def test_enrolment_revisions(spark):
    rows = [("012024/a.txt", "1", "CENTRO SUR", "", ""), ("012024/b.txt", "1", "CENTRO SUR", "", ""),
            ("012024/b.txt", "2", "CENTRO SUR", "", ""), ("012024/a.txt", "3", "POSTA", "", "")]
    files = [("012024/a.txt", 9, dt.datetime(2024, 2, 5)), ("012024/b.txt", 9, dt.datetime(2024, 4, 1))]
    files = spark.createDataFrame(files, "path string, size_bytes bigint, modified_at timestamp_ntz")
    found = enrolment.enrolment_revisions(_silver(spark, rows), files, network_scope(_centres(spark))).collect()
    assert sorted((r["k"], r["as_of"], r["known"], r["final"], r["share"]) for r in found) == [
        (1, dt.date(2024, 3, 1), 1, 2, 0.5), (2, dt.date(2024, 4, 1), 1, 2, 0.5),
    ]


def test_persons_spelt_differently(spark):
    rows = [
        ("012024/a.txt", "01.234-5", "CENTRO ÑUÑOA", "", "A"), ("012024/b.txt", "1234", "Centro  Nunoa", "", "A"),
        ("012024/b.txt", "77", "CENTRO SUR", "", "A"), ("012024/b.txt", "77", "CENTRO SUR", "", "A"),
        ("012024/b.txt", "K", "CENTRO SUR", "", "A"), ("012024/b.txt", "K", "CENTRO SUR", "", "B"),
    ]
    found = [tuple(r) for r in quality.duplicate_persons_same_month(_silver(spark, rows)).collect()]
    assert found == [(2024, 1, "CENTRO NUNOA", "1234", 2, 2, ["FEMENINO"], ["a.txt", "b.txt"])]


def test_recovered_rows_are_new(spark):
    rows = [
        ("012024/a.txt", "1", "CENTRO SUR", "102", ""), ("012024/a.txt", "1", "centro  sur", "102", ""),
        ("012024/a.txt", "2", "CENTRO NUNOA", "", ""), ("012024/b.txt", "2", "CENTRO  ÑUÑOA", "", ""),
        ("012024/a.txt", "3", "", "0102", ""), ("012024/a.txt", "4", "", "103", ""), ("012024/a.txt", "5", "?", "9", ""),
    ]
    found = quality.recover_misspelt_centres(_survivors(_silver(spark, rows)), _master(spark, rows), _centres(spark))
    assert found.columns == [*MASTER_COLUMNS, "written_as", "matched_by"]
    assert sorted((r["RUN"], r["NOMBRE_CENTRO"], r["source_file"], r["DSM_TCO"], r["written_as"], r["matched_by"]) for r in found.collect()) == [
        ("2", "CENTRO ÑUÑOA", "b.txt", "SI", "CENTRO  ÑUÑOA", "name"), ("3", "CENTRO SUR", "a.txt", "SI", "", "code"),
    ]


def test_release_has_no_small_groups(spark):
    rows = [("092024/a.txt", str(i), "CENTRO SUR", "", "") for i in range(1, 4)]
    rows += [("092024/a.txt", str(i), "CENTRO ÑUÑOA", "", "") for i in range(4, 6)]
    master = _master(spark, rows)
    found = release.research_release(master, "made-up key", min_persons=3).collect()
    assert [r["NOMBRE_CENTRO"] for r in found] == ["CENTRO SUR"] * 3
    assert len({r["person_code"] for r in found}) == 3
    pooled = release.research_release(master, "made-up key", min_persons=4)
    assert {r["NOMBRE_CENTRO"] for r in pooled.collect()} == {None} and pooled.count() == 5
