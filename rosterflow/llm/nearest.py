"""Exact nearest vectors by inner product, with an index on distances to pivots.

Every vector is kept under its nearest pivot, sorted by its distance from it, and cut into blocks: annuli around the
pivot. By the triangle inequality, no vector of an annulus is closer to a query than the query's distance from the
pivot lies outside the annulus; with the largest length in the block this bounds the inner product. A query first
visits the annulus around its own place, which gives it a score to beat, and then only those that may hold a better
one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import Staging

PIVOTS = 64
BLOCK = 512
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _whole(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Usable vectors as bytes of 32-bit integers."""

    def convert(column: pa.Array) -> pa.Array:
        out = []
        for row in column.to_pylist():
            good = row and None not in row and np.isfinite(row).all()
            out.append(np.floor(np.array(row, float) * scale).astype(np.int32).tobytes() if good else None)
        return pa.array(out, pa.binary())

    values = F.arrow_udf(convert, "binary")(F.col(vector).cast("array<double>"))
    return vectors.select(F.col(key).alias("vec_id"), values.alias("v")).dropna()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, width).astype(float)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def _cut(width: int):
    """Blocks of consecutive rows with one pivot from a sorted partition."""

    def run(batches):
        for batch in batches:
            cells, far, ids = (batch[c].to_numpy() for c in ("cell", "far", "vec_id"))
            vectors = batch["v"].to_pylist()
            edges = np.flatnonzero(np.diff(cells)) + 1
            rows = []
            for first, last in zip([0, *edges], [*edges, len(cells)]):
                for start in range(first, last, BLOCK):
                    stop = min(start + BLOCK, last)
                    data = b"".join(vectors[start:stop])
                    size = np.sqrt((np.frombuffer(data, np.int32).reshape(-1, width).astype(float) ** 2).sum(1).max())
                    rows.append((cells[start], far[start], far[stop - 1], size, ids[start], ids[start:stop].tobytes(), data))
            names = ("cell", "low", "high", "size", "first", "ids", "vectors")
            kinds = (pa.int32(), *[pa.float64()] * 3, pa.int64(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], list(names))

    return run


def _visit(pairs: DataFrame, blocks: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """The k best vectors of each block for each query that visits it."""
    # Queries meet a block in groups of bounded size.
    parts = 1 + queries.count() // 4096
    visitors = (
        pairs.join(queries.select("query_id", "q"), "query_id")
        .groupBy("block", F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part"))
        .agg(F.collect_list("query_id").alias("query_ids"), F.collect_list("q").alias("qs"))
        .drop("part")
    )

    def score(batches):
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 3]
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch["ids"][i].as_py(), np.int64)
                asking = np.array(batch["query_ids"][i].as_py(), np.int64)
                scores = _matrix(batch["qs"][i].values, width) @ _matrix(batch["vectors"].slice(i, 1), width).T
                scores[asking[:, None] == ids] = -np.inf
                order = np.argsort(ids, kind="stable")
                best = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :k]]
                top = np.take_along_axis(scores, best, 1)
                real = np.isfinite(top)
                found.append((np.repeat(asking, best.shape[1])[real.ravel()], ids[best][real], top[real].astype(np.int64)))
            yield pa.record_batch([pa.array(np.concatenate([f[c] for f in found])) for c in range(3)], ["query_id", "vec_id", "score"])

    return visitors.join(blocks.select("block", "ids", "vectors"), "block").mapInArrow(score, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, from lists that never hold more than a block's k best each."""
    order = F.struct((-F.col("score")).alias("less"), "vec_id")
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k).alias("top"))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    pivots: int = PIVOTS,
) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors for each row of vectors that is_query picks.

    Components are multiplied by scale and rounded down; they have to fit 32-bit integers. The score is the inner
    product, ties go to the smaller key. Vectors that are missing, empty, of another length than the pivots or with
    missing or infinite components take no part, nor do rows without a key. Pivots are a sample of that many vectors;
    it only affects speed. Other columns are not looked at.
    """
    staging = Staging(vectors.sparkSession, "nearest")
    whole = staging.write(_whole(vectors.withColumn("__asks", is_query), key, vector, scale))
    centres = whole.orderBy(F.xxhash64("v"), "vec_id").limit(pivots).collect()
    out = "query_id bigint, rank int, vec_id bigint, score bigint"
    if not centres:
        return vectors.sparkSession.createDataFrame([], out)
    width = len(centres[0]["v"]) // 4
    middle = np.unique(np.array([np.frombuffer(r["v"], np.int32) for r in centres if len(r["v"]) == 4 * width], float), axis=0)
    whole = whole.where(F.octet_length("v") == 4 * width)

    def place(column: pa.Array) -> pa.Array:
        return pa.array(list(_distances(_matrix(column, width), middle)), pa.list_(pa.float64()))

    far = F.arrow_udf(place, "array<double>")("v")
    placed = whole.withColumn("all", far).withColumn("far", F.array_min("all"))
    placed = placed.withColumn("cell", (F.array_position("all", F.col("far")) - 1).cast("int"))
    placed = staging.write(placed)
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = placed.select("cell", "far", "vec_id", "v").repartitionByRange(parts, "cell", "far", "vec_id")
    blocks = sorted_.sortWithinPartitions("cell", "far", "vec_id").mapInArrow(
        _cut(width), "cell int, low double, high double, size double, first bigint, ids binary, vectors binary"
    )
    blocks = staging.write(blocks.withColumn("block", F.xxhash64("cell", "low", "first")))
    asking = vectors.where(is_query).select(F.col(key).alias("vec_id")).distinct()
    queries = staging.write(
        placed.join(asking, "vec_id").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), "all", "cell", "far")
    )
    annuli = blocks.select("block", "cell", "low", "high", "size")

    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("away"), F.col("away") - F.col("high"))
    home = (
        queries.select("query_id", "cell", F.col("far").alias("away"))
        .join(annuli, "cell")
        .groupBy("query_id")
        .agg(F.min_by("block", F.struct(gap, "block")).alias("block"))
    )
    first = staging.write(_visit(home, blocks, queries, k, width))
    beaten = _best(first, k).select("query_id", F.when(F.size("top") == k, -F.element_at("top", -1)["less"]).alias("least"))

    def length(column: pa.Array) -> pa.Array:
        return pa.array((_matrix(column, width) ** 2).sum(1))

    bound = (F.col("square") + F.col("size") * F.col("size") - gap * gap) / 2
    rest = (
        queries.join(beaten, "query_id", "left")
        .select("query_id", "least", F.arrow_udf(length, "double")("q").alias("square"), F.posexplode("all").alias("cell", "away"))
        .join(annuli, "cell")
        # A little slack for rounding in the distances.
        .where(F.col("least").isNull() | (bound * (1 + 1e-9) + 1 >= F.col("least")))
        .select("query_id", "block")
        .join(home, ["query_id", "block"], "left_anti")
    )
    found = first.union(_visit(rest, blocks, queries, k, width))
    return _best(found, k).select("query_id", F.posexplode("top").alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", (-F.col("found.less")).alias("score")
    )
