"""Remove passages that stand in more than one place of a corpus.

A passage is a window of consecutive words. Comparing all windows would move many times the text, so every window is
represented by its seed, the phrase inside it with the least hash: equal windows have equal seeds, and neighbouring
windows mostly share theirs.

1. Documents are dealt to shards. Each shard sends the hashes of its seeds, each at most twice, and learns which of
   them recur anywhere.
2. Only windows around recurring seeds are compared, by hash, in the same way. This confirms the recurring windows.
3. Each shard compiles the recurring phrases of its own documents into an Aho-Corasick automaton and streams all its
   documents through it. At every occurrence the confirmed windows around the phrase are removed.

A phrase or window that a third of all documents share is sent twice per shard at most, so no task holds its copies.
Memory follows the size of a shard; the number of shards is a parameter and grows with the session's shuffle
partitions. All three steps read one shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import words as w

PHRASE = 12
_SENT = "shard int, bucket int, kind int, hashes binary"
_NONE = np.zeros(0, np.uint64)


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """best over values[i : i + width] for every i that has so many."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


class _Block:
    """Seeds and windows of a block of documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int, phrase: int):
        self.words = w.split(data, offsets)
        self.hashes = self.words.hashes()
        self.starts = self.words.windows(window)
        self.spread = window - phrase + 1
        n = max(0, len(self.hashes) - phrase + 1)
        self.phrases = w.run_hashes(self.hashes, np.arange(n), np.arange(phrase, phrase + n)) | np.uint64(1)
        least = np.zeros(n + self.spread - 1, np.uint64)
        if len(self.starts):
            least[self.starts + self.spread - 1] = _slide(self.phrases, self.spread, np.minimum)[self.starts]
        #: For each window the hash of its seed; for each phrase whether it is the seed of a window.
        self.seeds = least[self.starts + self.spread - 1]
        self.chosen = np.flatnonzero((_slide(least, self.spread, np.maximum) if n else least[:0]) == self.phrases)

    def near(self, recurring: np.ndarray) -> np.ndarray:
        """Starts of the windows whose seed recurs."""
        if not len(self.seeds):
            return self.starts
        first = np.flatnonzero(np.concatenate([[True], self.seeds[1:] != self.seeds[:-1]]))
        known = _among(self.seeds[first], recurring)
        return self.starts[np.repeat(known, np.diff(np.append(first, len(self.seeds))))]

    def coded(self) -> str:
        """The text with each word written as one character, so that an automaton has a node per word."""
        return ((self.hashes >> np.uint64(44)).astype(np.uint32) + np.uint32(0x10000)).tobytes().decode("utf-32-le")

    def window_hashes(self, starts: np.ndarray, window: int) -> np.ndarray:
        return w.run_hashes(self.hashes, starts, starts + window)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array known."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _send(found: list[np.ndarray], shard: int, buckets: int, kind: int) -> pa.Table:
    """One row per bucket of hashes; a hash that the shard has more than once is sent twice."""
    values, times = np.unique(np.concatenate([_NONE, *found]), return_counts=True)
    values = np.repeat(values, np.minimum(times, 2))
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    parts = np.split(values, np.searchsorted(values, edges))
    full = [b for b, part in enumerate(parts) if len(part)]
    return pa.table(
        {
            "shard": pa.array([shard] * len(full), pa.int32()),
            "bucket": pa.array(full, pa.int32()),
            "kind": pa.array([kind] * len(full), pa.int32()),
            "hashes": pa.array([parts[b].tobytes() for b in full], pa.binary()),
        }
    )


def _recurring(sent: pa.Table) -> pa.Table:
    """Of each shard's hashes those that the bucket holds twice or more."""
    rows = [np.frombuffer(x, np.uint64) for x in sent["hashes"].to_pylist()]
    values, times = np.unique(np.concatenate(rows), return_counts=True)
    values = values[times > 1]
    kept = [np.unique(row[_among(row, values)]).tobytes() for row in rows]
    return sent.set_column(sent.column_names.index("hashes"), "hashes", pa.array(kept, pa.binary()))


def _known(told: pa.Table, kind: int) -> np.ndarray:
    rows = [np.frombuffer(h, np.uint64) for k, h in zip(told["kind"].to_pylist(), told["hashes"].to_pylist()) if k == kind]
    return np.sort(np.concatenate([_NONE, *rows]))


def _compile(blocks: Iterable[_Block], phrases: np.ndarray, phrase: int) -> ahocorasick.Automaton:
    """One automaton of all recurring phrases that are seeds in the blocks."""
    automaton = ahocorasick.Automaton()
    for block in blocks:
        chosen = block.chosen[_among(block.phrases[block.chosen], phrases)]
        if len(chosen):
            coded = block.coded()
            for at in chosen[np.unique(block.phrases[chosen], return_index=True)[1]]:
                automaton.add_word(coded[at : at + phrase], 0)
    automaton.make_automaton()
    return automaton


def _covered(block: _Block, automaton: ahocorasick.Automaton, windows: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Which words of the block lie in a confirmed window around a phrase of the automaton."""
    hit = np.zeros(len(block.hashes) + 1, np.int64)
    if len(automaton) and len(block.starts):
        ends = np.fromiter((end for end, _ in automaton.iter(block.coded())), np.int64)
        near = np.zeros(len(block.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(ends - window + 1, 0), 1)
        np.add.at(near, ends - phrase + 2, -1)
        starts = block.starts[np.cumsum(near)[block.starts] > 0]
        starts = starts[_among(block.window_hashes(starts, window), windows)]
        hit[starts] += 1
        np.add.at(hit, starts + window, -1)
    return np.cumsum(hit)[:-1] > 0


def remove_recurring_passages(
    docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 35, shards: int | None = None
) -> DataFrame:
    """One row per row of docs: key, n_words, n_removed and kept, the remaining words joined by one space.

    Words are separated by ASCII white space. A word goes if a window of so many words that covers it also starts
    anywhere else, in the same document or another. Windows are judged on the input. A missing text has no words, a
    text shorter than a window keeps all of them, and repeated rows count as repeats of each other. Other columns are
    not looked at. window must be more than the 12 words of a phrase.
    """
    if window <= PHRASE:
        raise ValueError(f"window must be more than {PHRASE}")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards, buckets = shards or 2 * parts, parts
    dealt = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn(
        "shard", F.pmod(F.xxhash64("key", F.length("text")), F.lit(shards)).cast("int")
    )

    def blocks(table: pa.Table):
        for rows, data, offsets in w.blocks(w.texts(table["text"])):
            yield rows, _Block(data, offsets, window, PHRASE)

    def seeds(table: pa.Table) -> pa.Table:
        return _send([b.phrases[b.chosen] for _, b in blocks(table)], table["shard"][0].as_py(), buckets, 0)

    def confirm(table: pa.Table, told: pa.Table) -> pa.Table:
        known = _known(told, 0)
        found = [b.window_hashes(b.near(known), window) for _, b in blocks(table)] if len(table) and len(known) else []
        return _send(found, table["shard"][0].as_py() if len(table) else 0, buckets, 1)

    def strip(table: pa.Table, told: pa.Table) -> pa.Table:
        phrases, windows = _known(told, 0), _known(told, 1)
        automaton = _compile((b for _, b in blocks(table)) if len(phrases) else (), phrases, PHRASE)
        column, words, removed, kept = table["text"].to_pylist(), [], [], []
        for rows, block in blocks(table):
            covered = _covered(block, automaton, windows, window, PHRASE)
            bounds = block.words.bounds
            for at, first, last in zip(range(rows.start, rows.stop), bounds[:-1], bounds[1:]):
                gone = covered[first:last]
                parts = (column[at] or "").encode().split()
                removed.append(int(gone.sum()))
                words.append(len(parts))
                kept.append(b" ".join(compress(parts, ~gone) if removed[-1] else parts))
        return pa.table(
            {
                "key": table["key"],
                "n_words": pa.array(words, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    by_shard = dealt.groupBy("shard")
    phrases = by_shard.applyInArrow(seeds, _SENT).groupBy("bucket").applyInArrow(_recurring, _SENT)
    windows = (
        by_shard.cogroup(phrases.groupBy("shard"))
        .applyInArrow(confirm, _SENT)
        .groupBy("bucket")
        .applyInArrow(_recurring, _SENT)
    )
    kind = dict(docs.select(F.col(key).alias("key")).dtypes)["key"]
    out = f"key {kind}, n_words bigint, n_removed bigint, kept string"
    return (
        by_shard.cogroup(phrases.union(windows).groupBy("shard")).applyInArrow(strip, out).withColumnRenamed("key", key)
    )
