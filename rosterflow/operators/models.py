"""Predictive jobs over the roster: rejection risk, enrolment forecast, long-run centre shares.

Training is grouped counting, so each model is fitted in one distributed
aggregation pass; only bounded summaries (a prior, a transition matrix over
at most the catalogue's centres) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.quality import fold_name

# --- rejection risk -----------------------------------------------------------------

def risk_features() -> dict[str, Column]:
    """Row fields the risk model reads, each as a categorical value."""
    return {
        "tier": F.col("TRAMO"),
        "age_band": F.col("GRUPO_ETARIO"),
        "gender": F.col("GENERO_NORMALIZADO"),
        "centre_kind": F.split(fold_name(F.col("NOMBRE_CENTRO")), " ").getItem(0),
        "centre": F.col("NOMBRE_CENTRO"),
        "has_birth_date": F.col("FECHA_NACIMIENTO").isNotNull().cast("string"),
    }


def _feature_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(name).alias("feature"), F.coalesce(expr.cast("string"), F.lit("")).alias("value"))
          for name, expr in risk_features().items()]
    )
    return df.select(*keep, F.explode(pairs).alias("f")).select(*keep, "f.feature", "f.value")


def fit_rejection_weights(train: DataFrame, label: Column, smoothing: float = 20.0) -> tuple[DataFrame, float]:
    """Per (feature, value) log-odds weights of a rejected label, and the prior log-odds.

    Each weight is the value's smoothed log-odds minus the prior log-odds
    (naive Bayes on categorical fields); ``smoothing`` pseudo-rows at the
    prior rate shrink rare values toward the prior.

    The counts behind the weights stay cached: the training rows are read once, and Spark knows how small the weights are.
    It then joins them to the scored rows where those are, instead of sending all rows with a common value to one task.
    """
    labelled = train.withColumn("__y", label.cast("int"))
    counts = _feature_rows(labelled, ["__y"]).groupBy("feature", "value").agg(
        F.sum("__y").alias("pos"), F.count("*").alias("n")
    ).persist()
    # Every row counts once in each feature.
    one = counts.where(F.col("feature") == next(iter(risk_features())))
    totals = one.agg(F.sum("pos").alias("pos"), F.sum("n").alias("n")).first()
    pos, n = float(totals["pos"] or 0), float(totals["n"] or 0)
    rate = (pos + 1.0) / (n + 2.0)
    prior = math.log(rate / (1.0 - rate))
    odds = (F.col("pos") + smoothing * rate) / (F.col("n") - F.col("pos") + smoothing * (1.0 - rate))
    weights = counts.select("feature", "value", (F.log(odds) - F.lit(prior)).alias("weight"))
    return weights, prior


def score_rejection(rows: DataFrame, weights: DataFrame, prior: float, key: str = "ROW_HASH") -> DataFrame:
    """``key`` and p_rechazo: the logistic of the prior plus the weights of the row's values.

    The weights of each feature are a small table of their own, joined to the rows, so the rows aren't regrouped.
    """
    scored, total = rows, F.lit(prior)
    for name, value in risk_features().items():
        table = weights.where(F.col("feature") == name).select(
            F.col("value").alias(f"__{name}"), F.col("weight").alias(f"__{name}_weight")
        )
        scored = scored.join(table, F.coalesce(value.cast("string"), F.lit("")) == F.col(f"__{name}"), "left")
        total = total + F.coalesce(F.col(f"__{name}_weight"), F.lit(0.0))
    return scored.select(key, (1.0 / (1.0 + F.exp(-total))).alias("p_rechazo"))


def rejection_risk(
    enriched_survivors: DataFrame, last_train_year: int, score_year: int
) -> DataFrame:
    """Train on survivors up to ``last_train_year`` and score every survivor of ``score_year``.

    Rows are deduplicated cleaned rows of calendar months whose status is
    accepted or rejected; the label is 'RECHAZADO'.
    """
    rows = enriched_survivors.where(
        F.col("mes").between(1, 12) & F.col("ACEPTADO_RECHAZADO").isin("ACEPTADO", "RECHAZADO")
    )
    train = rows.where(F.col("anio") <= last_train_year)
    weights, prior = fit_rejection_weights(train, F.col("ACEPTADO_RECHAZADO") == "RECHAZADO")
    return score_rejection(rows.where(F.col("anio") == score_year), weights, prior)


# --- enrolment forecast -------------------------------------------------------------

def forecast_enrolment(
    monthly: DataFrame, fit_end: tuple[int, int], horizon: int = 6, window: int = 12
) -> DataFrame:
    """Forecast each centre's monthly persons for ``horizon`` months after ``fit_end``.

    The level is the median of the centre's last ``window`` months up to
    ``fit_end``; a median ignores months that arrived only partly.  Centres
    with data in the ``fit_end`` month are forecast.
    """
    end = fit_end[0] * 12 + fit_end[1] - 1
    series = monthly.select(
        "NOMBRE_CENTRO", (F.col("anio") * 12 + F.col("mes") - 1).alias("midx"), F.col("persons").cast("double").alias("y")
    ).where(F.col("midx").between(end - window + 1, end))
    level = series.groupBy("NOMBRE_CENTRO").agg(
        F.median("y").alias("level"), F.max("midx").alias("latest")
    ).where(F.col("latest") == end)
    ahead = level.withColumn("midx", F.explode(F.sequence(F.lit(end + 1), F.lit(end + horizon))))
    return ahead.select(
        "NOMBRE_CENTRO",
        F.floor(F.col("midx") / 12).cast("int").alias("anio"),
        (F.col("midx") % 12 + 1).cast("int").alias("mes"),
        F.greatest(F.col("level"), F.lit(0.0)).alias("forecast"),
    )


# --- centre transitions -------------------------------------------------------------

def single_centre_transitions(master: DataFrame) -> DataFrame:
    """(from_centre, to_centre, transitions) over consecutive months, persons with one centre in each."""
    monthly = master.where(F.col("mes").between(1, 12)).select(
        "ID_PCTE", "NOMBRE_CENTRO", (F.col("anio") * 12 + F.col("mes") - 1).alias("midx")
    )
    single = (
        monthly.groupBy("ID_PCTE", "midx")
        .agg(F.min("NOMBRE_CENTRO").alias("centre"), F.countDistinct("NOMBRE_CENTRO").alias("n"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    nxt = single.select("ID_PCTE", (F.col("midx") - 1).alias("midx"), F.col("centre").alias("to_centre"))
    return (
        single.withColumnRenamed("centre", "from_centre")
        .join(nxt, ["ID_PCTE", "midx"])
        .groupBy("from_centre", "to_centre")
        .agg(F.count("*").alias("transitions"))
    )


def stationary_distribution(
    transitions: DataFrame, tolerance: float = 1e-12, steps: int = 1_000_000
) -> DataFrame:
    """Long-run share per centre of the Markov chain estimated from ``transitions``.

    The matrix has one row and column per centre seen in a transition, so it
    is bounded by the catalogue, not by the data; it is collected and
    iterated x <- xP from the uniform vector until no share moves by more
    than ``tolerance``.  A centre with no outgoing transition stays put.  A
    chain that still moves after ``steps`` steps is an error.
    """
    spark = transitions.sparkSession
    rows = transitions.toPandas().to_dict("records")
    states = sorted({r["from_centre"] for r in rows} | {r["to_centre"] for r in rows})
    if not states:
        return spark.createDataFrame([], "NOMBRE_CENTRO string, share double")
    index = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for r in rows:
        counts[index[r["from_centre"]], index[r["to_centre"]]] += r["transitions"]
    out = counts.sum(axis=1)
    matrix = np.where(out[:, None] > 0, counts / np.where(out == 0, 1, out)[:, None], np.eye(len(states)))
    x = np.full(len(states), 1.0 / len(states))
    for _ in range(steps):
        nxt = x @ matrix
        if np.max(np.abs(nxt - x)) <= tolerance:
            x = nxt
            break
        x = nxt
    else:
        raise ValueError(f"shares still change after {steps} steps")
    x = x / x.sum()
    return spark.createDataFrame([(s, float(x[i])) for s, i in index.items()], "NOMBRE_CENTRO string, share double")
