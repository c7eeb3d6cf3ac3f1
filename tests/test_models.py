"""Laws of the predictive jobs: held-out accuracy, forecast error, a proper distribution."""

from __future__ import annotations

from pyspark.sql import functions as F

from rosterflow.operators import enrolment
from rosterflow.plans import jobs
from rosterflow.plans.layers import RosterLayers


def _auc(pairs):
    ranked = sorted(pairs)
    pos = sum(y for _, y in ranked)
    neg = len(ranked) - pos
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(y for _, y in ranked[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_rejection_model_ranks_held_out_year(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = jobs.rejection_risk_model(spark, folder)
    labels = RosterLayers.from_dir(spark, folder).survivors.select(
        "ROW_HASH", (F.col("ACEPTADO_RECHAZADO") == "RECHAZADO").cast("int").alias("y")
    )
    pairs = [(r["p_rechazo"], r["y"]) for r in scores.join(labels, "ROW_HASH").collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert _auc(pairs) >= 0.62


def test_forecast_error_and_shape(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    forecast = jobs.enrolment_forecast(spark, folder)
    assert forecast.where(F.col("forecast") < 0).count() == 0
    assert sorted({(r["anio"], r["mes"]) for r in forecast.collect()}) == [(2025, m) for m in range(7, 13)]
    actual = enrolment.monthly_enrolment_by_centre(RosterLayers.from_dir(spark, folder).master)
    err = (
        forecast.join(actual, ["NOMBRE_CENTRO", "anio", "mes"])
        .where(F.col("persons") >= 100)
        .agg(F.avg(F.abs(F.col("forecast") - F.col("persons")) / F.col("persons")))
        .first()[0]
    )
    assert err is None or err <= 0.15


def test_stationary_shares_sum_to_one(spark, data_dir):
    shares = jobs.centre_transfer_stationary(spark, f"{data_dir}/sf0.01").collect()
    assert shares
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-9
    assert all(r["share"] >= 0 for r in shares)


def test_approximations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    master = RosterLayers.from_dir(spark, folder).master
    est = jobs.approx_distinct_persons(spark, folder)
    exact = master.groupBy("anio", "mes", "NOMBRE_CENTRO").agg(F.countDistinct("ID_PCTE").alias("exact"))
    joined = est.join(exact, ["anio", "mes", "NOMBRE_CENTRO"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("persons_est").isNull()).count() == 0
    assert joined.where(F.abs(F.col("persons_est") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    q = jobs.approx_age_quantiles(spark, folder)
    ages = master.where((F.col("mes") == 9) & F.col("EDAD_EN_FECHA_CORTE").isNotNull()).select(
        "anio", "NOMBRE_CENTRO", F.col("EDAD_EN_FECHA_CORTE").alias("age")
    )
    checks = ages.join(q, ["anio", "NOMBRE_CENTRO"]).groupBy("anio", "NOMBRE_CENTRO", "n", "p50", "p90").agg(
        F.count_if(F.col("age") < F.col("p50")).alias("below50"),
        F.count_if(F.col("age") <= F.col("p50")).alias("upto50"),
        F.count_if(F.col("age") < F.col("p90")).alias("below90"),
        F.count_if(F.col("age") <= F.col("p90")).alias("upto90"),
    )
    for r in checks.collect():
        assert r["below50"] <= 0.51 * r["n"] and r["upto50"] >= 0.49 * r["n"]
        assert r["below90"] <= 0.91 * r["n"] and r["upto90"] >= 0.89 * r["n"]
