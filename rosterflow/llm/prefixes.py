"""Tree of the beginnings that conversations share, with what could be saved by processing each beginning once.

Two conversations share a node of depth d if their first d turns have the same roles and texts. Turns become numbers, laid
out as columns by position, and one ROLLUP over these columns counts all beginnings together; grouping_id tells the depth.
A conversation longer than one row of columns continues in further rows. Each of those starts from the node that the row
before it ended at, so the same ROLLUP serves all lengths.

A node belongs to its conversation with the smallest id, and so do all further nodes on that conversation's way. What a
whole subtree holds is therefore a sum over conversations, and needs no walk through the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.staging import Staging

KEY = "decimal(38,0)"
DIGESTS = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])


def _rows(turns: DataFrame, conversations: DataFrame | None, width: int) -> DataFrame:
    """Conversations as rows of width turns: t1.. their numbers, k1.. the nodes they lead to, b1.. the bytes before them."""
    slim = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    before, upto = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    placed = slim.withColumns({"place": F.row_number().over(order) - 1, "b": F.coalesce(F.sum("bytes").over(before), F.lit(0))})
    # The sum over turns and their places stands for the whole way, so it names the node.
    step = F.xxhash64("place", "id").cast(KEY)
    placed = placed.withColumn("k", F.sum(step).over(upto)).withColumns(
        {"above": F.col("k") - step, "slot": F.col("place") % width}
    )
    whole = Window.partitionBy("conv_id")
    placed = placed.withColumns({"n_turns": F.count("*").over(whole), "total": F.sum("bytes").over(whole)})
    columns = [
        F.max(F.when(F.col("slot") == i, F.col(source))).alias(f"{name}{i + 1}")
        for name, source in (("t", "id"), ("k", "k"), ("b", "b"))
        for i in range(width)
    ]
    start = F.max(F.when(F.col("slot") == 0, F.col("above").cast(KEY))).alias("above")
    rows = placed.groupBy("conv_id", "n_turns", "total", F.floor(F.col("place") / width).alias("row")).agg(start, *columns)
    if conversations is None:
        return rows
    empty = conversations.select("conv_id").dropna().distinct().join(slim.select("conv_id"), "conv_id", "left_anti")
    zeros = {name: F.lit(0).cast(KEY if name == "above" else "bigint") for name in ("n_turns", "total", "row", "above")}
    return rows.unionByName(empty.withColumns(zeros), allowMissingColumns=True)


def _rollup(rows: DataFrame, width: int, measures: dict[str, str]) -> DataFrame:
    """A row per node: depth and measures, whose {k} stands for the column's number and {p} for the one before.

    Such a measure is taken for each column; of those, the one at the node's own depth counts.
    """
    turns = [f"t{k}" for k in range(1, width + 1)]
    levels = range(width + 1)
    picked = {name: [text.format(k=k, p=max(k - 1, 0)) for k in levels] if "{" in text else [text] for name, text in measures.items()}
    columns = [f"{text} AS {name}{k}" for name, texts in picked.items() for k, text in enumerate(texts)]
    found = rows.sparkSession.sql(
        f"SELECT row, above, {width} - bit_count(grouping_id()) AS level, {', '.join(turns)}, {', '.join(columns)} "
        f"FROM {{rows}} GROUP BY row, above, ROLLUP({', '.join(turns)})",
        rows=rows,
    )
    # A conversation that has ended has no number at a level. The first level repeats the end of the row before it.
    here = F.get(F.array(F.lit(0).cast("bigint"), *turns), "level")
    found = found.where(here.isNotNull() & ((F.col("level") > 0) | (F.col("row") == 0)))
    values = [
        (F.get(F.array(*[f"{name}{k}" for k in levels]), "level") if len(texts) > 1 else F.col(f"{name}0")).alias(name)
        for name, texts in picked.items()
    ]
    depth = (F.col("row") * width + F.col("level")).cast("bigint")
    return found.select(depth.alias("depth"), *values)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node, ascending and joined by commas.

    The ids of a node stream through one task in order, since the digest depends on their order; none are kept.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            names, ids, done = batch["node"].to_pylist(), batch["conv_id"].to_pylist(), []
            starts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
            for first, last in zip(starts, [*starts[1:], len(names)]):
                text = ",".join(map(str, ids[first:last]))
                if names[first] == node:
                    state.update(f",{text}".encode())
                    continue
                if node is not None:
                    done.append({"node": node, "ends_sha256": state.hexdigest()})
                node, state = names[first], sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], DIGESTS)

    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digest, "node string, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """A row per distinct beginning of conversations, the empty one included.

    turns has conv_id, turn, role and text; missing turns come first and missing roles and texts count as empty. Turns of
    the same number are ordered by a hash of role and text, and repeated rows are turns of their own. conversations names
    further ones that may have no turns. Rows without conv_id are left out. Other columns don't matter.

    conv_id is the smallest conversation that begins so, and parent_conv_id the parent node's. n_convs, n_children and
    n_leaves count conversations, nodes one turn longer, and nodes in the subtree that nothing continues. saved_tokens is
    how many bytes of text in the subtree stand for a node that an earlier conversation has already brought.
    ends_sha256 covers the conversations that end here.
    """
    staging = Staging(turns.sparkSession, "beginnings")
    rows = staging.write(_rows(turns, conversations, width))
    rows = rows.withColumns({"k0": F.col("above"), "b0": F.lit(0).cast("bigint"), "place": F.col("row") * width})
    owned = _rollup(rows, width, {"owner": "min(conv_id)", "longest": "max(n_turns)", "before": "max(b{k})"})
    # Where the part that a conversation was first to bring begins, the bytes before it, and whether it ends at a leaf.
    own = owned.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("since"), F.min("before").alias("common"), F.max(F.col("longest") == F.col("depth")).alias("leaf")
    )
    marked = rows.join(own, "conv_id", "left").withColumns(
        {"common": F.coalesce("common", "total"), "since": F.coalesce("since", F.col("n_turns") + 1)}
    )
    tree = staging.write(
        _rollup(
            marked,
            width,
            {
                "conv_id": "min(conv_id)",
                "key": "max(k{k})",
                "parent": "max(k{p})",
                "n_convs": "count(*)",
                "n_children": "count_if(since <= place + {k} + 1 AND n_turns > place + {k})",
                "n_leaves": "count_if(leaf)",
                "saved_tokens": "sum(greatest(common - b{k}, 0))",
            },
        )
    )
    parents = tree.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    last = F.greatest(F.col("n_turns") - 1, F.lit(0))
    end = F.coalesce(F.get(F.array(*[f"k{k}" for k in range(1, width + 1)]), (last % width).cast("int")), "above")
    ends = rows.where(F.col("row") == F.floor(last / width)).select(F.concat_ws(":", "n_turns", end).alias("node"), "conv_id")
    return (
        tree.join(parents, ["depth", "parent"], "left")
        .withColumn("node", F.concat_ws(":", "depth", "key"))
        .join(_end_digests(ends), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
