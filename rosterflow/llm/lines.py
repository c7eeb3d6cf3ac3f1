"""Drop lines that many documents share, such as menus, notices and licence text.

Every line becomes a hash with its document and place. The hashes are partitioned by range and sorted by document and
place, so a stream over each partition sees the first occurrence in every document and counts the documents of a line
without holding them. A very common line spreads over several partitions, whose counts are added up. What comes back
is not text but one compressed bitmap per document that loses lines.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import Staging


def _document(docs: DataFrame, text: str, key: str) -> Column:
    """Identifies a document; rows that repeat both key and text are one document."""
    return F.xxhash64(docs[key], docs[text])


def _lines(batches):
    for batch in batches:
        documents, hashes, places = [], [], []
        for document, text in zip(batch["document"].to_pylist(), batch["text"].to_pylist()):
            for place, line in enumerate((text or "").encode().split(b"\n")):
                if line := line.strip().lower():
                    documents.append(document)
                    hashes.append(xxhash.xxh3_64_intdigest(line))
                    places.append(place)
        hashed = pa.array(np.array(hashes, np.uint64).view(np.int64))
        yield pa.record_batch([hashed, pa.array(documents, pa.int64()), pa.array(places, pa.int32())], ["line", "document", "place"])


def _count(least: int):
    """Lines with their number of documents in a sorted partition. Rare lines are left out, but for the first and the
    last, which the neighbouring partitions may have as well."""

    def stream(batches):
        line, documents, last, first = None, 0, None, True
        for batch in batches:
            lines, owners = (batch[c].to_numpy() for c in ("line", "document"))
            if not len(lines):
                continue
            fresh = np.ones(len(lines), bool)
            fresh[1:] = (lines[1:] != lines[:-1]) | (owners[1:] != owners[:-1])
            fresh[0] = (lines[0], owners[0]) != last
            last = lines[-1], owners[-1]
            starts = np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]]))
            counts = np.add.reduceat(fresh.astype(np.int64), starts)
            found = lines[starts]
            if line == found[0]:
                counts[0] += documents
            elif line is not None:
                yield _counted([line], [documents])
                first = False
            line, documents = found[-1], int(counts[-1])
            keep = counts[:-1] >= least
            if first and len(keep):
                keep[0], first = True, False
            yield _counted(found[:-1][keep], counts[:-1][keep])
        if line is not None:
            yield _counted([line], [documents])

    return stream


def _counted(lines, counts) -> pa.RecordBatch:
    return pa.record_batch([pa.array(lines, pa.int64()), pa.array(counts, pa.int64())], ["line", "documents"])


def shared_line_bitmaps(docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 10) -> DataFrame:
    """document and keep for each document that has lines found in at least so many documents.

    Lines are compared without ASCII white space at their ends and with A-Z in lower case; empty ones are kept. keep
    is a bitmap, compressed with zlib, with a bit per line; lines past its end are kept. Missing texts have no lines
    to drop. document is the identifier that keep_lines joins on.
    """
    staging = Staging(docs.sparkSession, "lines")
    whole = docs.select(_document(docs, text, key).alias("document"), docs[text].alias("text"))
    lines = staging.write(whole.mapInArrow(_lines, "line bigint, document bigint, place int"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartitionByRange(parts, "line", "document").sortWithinPartitions("line", "document", "place")
    shared = staging.write(
        ordered.mapInArrow(_count(documents), "line bigint, documents bigint")
        .groupBy("line")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= documents)
        .select("line")
    )

    def pack(column: pa.Array) -> pa.Array:
        out = []
        for places in column.to_pylist():
            keep = np.ones(max(places) + 1, bool)
            keep[places] = False
            out.append(zlib.compress(np.packbits(keep).tobytes() + bytes([-len(keep) % 8])))
        return pa.array(out, pa.binary())

    dropped = lines.join(shared, "line").groupBy("document").agg(F.collect_set("place").alias("places"))
    return dropped.select("document", F.arrow_udf(pack, "binary")("places").alias("keep"))


def _kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, packed in zip(texts.to_pylist(), bitmaps.to_pylist()):
        lines = (text or "").split("\n")
        kept = lines
        if packed:
            *bits, padding = zlib.decompress(packed)
            keep = np.unpackbits(np.array(bits, np.uint8))[: len(bits) * 8 - padding]
            kept = [line for line, bit in zip(lines, keep) if bit] + lines[len(keep) :]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    kinds = (("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string()))
    return pa.StructArray.from_arrays([pa.array([x[i] for x in out], k) for i, (_, k) in enumerate(kinds)], [n for n, _ in kinds])


def drop_shared_lines(
    docs: DataFrame, into: str = "kept", text: str = "text", key: str = "doc_id", documents: int = 10
) -> DataFrame:
    """docs with a column of n_lines, n_dropped and text, the remaining lines. See shared_line_bitmaps.

    A missing or empty text is one empty line. into must be a new name.
    """
    bitmaps = shared_line_bitmaps(docs, text, key, documents).select(
        F.col("document").alias("__document"), F.col("keep").alias("__keep")
    )
    joined = docs.withColumn("__document", _document(docs, text, key)).join(bitmaps, "__document", "left")
    apply = F.arrow_udf(_kept, "struct<n_lines: bigint, n_dropped: bigint, text: string>")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], apply(F.col(text), F.col("__keep")).alias(into))
