"""Find near-duplicate documents by SimHash fingerprints, compared exactly and in tiles.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints that differ in few bits also have
similar population counts, in the whole and in each quarter. Distinct fingerprints with the same four counts form
tiles, and only tiles whose counts differ by no more than the radius are compared, all with all, by exclusive-or and
bit counts. No close pair is missed.

Copies share a fingerprint and cost nothing more. Of each pair of tiles only a spanning forest of the links is
returned, so a large group of near copies doesn't give a row for every pair.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import connected_components
from rosterflow.llm.staging import Staging

QUARTERS = 4
TILE = 4096
_ROWS = 256


def _fingerprint(text: str | None, words: int) -> int:
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    whole = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    spans = zip(starts.tolist(), last.tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(whole[a:b], 42) for a, b in spans), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of the text's shingles of so many words as a signed 64-bit number.

    A-Z count as lower case and ASCII white space parts words. Shingles are hashed with XXH64 (seed 42); a bit is set
    if it is set in over half of the hashes, repeats included. A shorter text is one shingle. Missing and empty texts
    have fingerprint 0.
    """

    def run(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, words) for t in column.to_pylist()], pa.int64())

    return F.arrow_udf(run, "bigint")(text)


def _forest(links: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from fingerprints to the first of their group, one for each; groups are those within these links."""
    a = np.concatenate([x for x, _ in links])
    b = np.concatenate([y for _, y in links]) + len(left)
    root = np.arange(len(left) + len(right))
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    values = np.concatenate([left, right])
    linked = np.unique(np.concatenate([a, b]))
    linked = linked[values[linked] != values[root[linked]]]
    return values[linked], values[root[linked]]


def close_fingerprints(fingerprints: DataFrame, column: str, radius: int = 3) -> DataFrame:
    """Links a and b between distinct fingerprints; their groups are those of all pairs within radius bits."""
    counts = [F.bit_count(F.shiftright(column, 16 * q).bitwiseAND(F.lit(0xFFFF))).alias(f"q{q}") for q in range(QUARTERS)]
    profile = [f"q{q}" for q in range(QUARTERS)]
    known = fingerprints.where(F.col(column).isNotNull()).select(F.col(column).alias("f"), *counts)
    largest = known.groupBy(*profile).count().agg(F.max("count")).first()[0] or 1
    parts = -(-largest // TILE)
    tiles = (
        known.groupBy(*profile, F.pmod(F.xxhash64("f"), F.lit(parts)).alias("part"))
        .agg(F.collect_list("f").alias("left"))
    )
    # Of two tiles the one whose counts come first visits the other.
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    visits = tiles.withColumn(
        "step", F.explode(F.array(*[F.array(*[F.lit(x) for x in s]) for s in steps]))
    ).select(
        *[(F.col(q) + F.col("step")[i]).cast("int").alias(q) for i, q in enumerate(profile)],
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"),
        "left",
    )
    pairs = visits.join(tiles.withColumnRenamed("left", "right"), [*profile, "part"]).select("left", "right")

    def compare(batches):
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for left, right in zip(batch["left"], batch["right"]):
                a, b = (x.values.to_numpy(zero_copy_only=False) for x in (left, right))
                links = []
                for start in range(0, len(a), _ROWS):
                    differ = np.bitwise_count(a[start : start + _ROWS, None].view(np.uint64) ^ b[None, :].view(np.uint64))
                    i, j = np.nonzero(differ <= radius)
                    links.append((i + start, j))
                if any(len(i) for i, _ in links):
                    found.append(_forest(links, a, b))
            yield pa.record_batch([pa.array(np.concatenate([f[k] for f in found])) for k in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, radius: int = 3) -> DataFrame:
    """key, fingerprint and component_id, the smallest key among all documents linked directly or through others.

    Two documents are linked if their fingerprints differ in at most radius bits. Texts without words have fingerprint
    0 and are linked like any other. Rows without a key keep a fingerprint and may link others, but give no component
    its name; a group of nothing else has a missing component_id.
    """
    staging = Staging(docs.sparkSession, "fingerprints")
    marked = staging.write(docs.select(F.col(key), fingerprint(docs[text], words).alias("fingerprint")))
    distinct = staging.write(marked.groupBy("fingerprint").agg(F.min(key).alias("least")))
    groups = connected_components(close_fingerprints(distinct, "fingerprint", radius), "a", "b")
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = staging.write(rooted.groupBy("component").agg(F.min("least").alias("component_id")))
    names = staging.write(rooted.join(named, "component").select("fingerprint", "component_id"))
    return marked.join(names, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, radius: int = 3) -> DataFrame:
    """docs with one row of each group, that with the smallest key. Rows without a key stay.

    Of rows with the same key, the hash of the text decides, and of repeated rows any one stays.
    """
    rows = Staging(docs.sparkSession, "rows").write(
        docs.withColumns({"__row": F.monotonically_increasing_id(), "__text": F.xxhash64(text)})
    )
    groups = near_duplicates(rows, text, "__row", words, radius)
    known = rows.where(F.col(key).isNotNull()).select("__row", F.struct(key, "__text", "__row").alias("order"))
    first = known.join(groups, "__row").groupBy("component_id").agg(F.min("order").alias("order")).select("order.__row")
    rest = known.select("__row").join(first, "__row", "left_anti")
    return rows.join(rest, "__row", "left_anti").select(docs.columns)
