"""Find benchmark text in training documents with suffix arrays over the training words.

Every block of documents gets a suffix array: the places of its words, sorted by the words that follow. All suffixes
of the test items are then located by binary search, which gives every place of a verbatim match and, from
neighbouring matches, the longest one. Documents are read once and never shuffled. The items travel to the documents
in blocks of bounded size, so a larger benchmark takes more blocks, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import words as w

FOUND = "struct<n_words: bigint, n_hit: bigint, longest: bigint, items: array<string>, hits: binary>"


class TestSuffixes:
    """Suffixes of test items, cut to the words that have to match."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        data = w.texts(pa.array(texts, pa.large_string()))
        hashes, item, at, size = [], [], [], []
        for rows, block, offsets in w.blocks(data):
            words = w.split(w.LOWER[block], offsets, w.NOT_ALPHANUMERIC)
            found = words.hashes()
            for row, first, last in zip(range(rows.start, rows.stop), words.bounds[:-1], words.bounds[1:]):
                n = min(window, last - first)
                for j in range(last - first - n + 1 if n else 0):
                    hashes.append(np.pad(found[first + j : first + j + n], (0, window - n)))
                    item.append(row)
                    at.append(j)
                    size.append(n)
        self.ids = ids
        self.item, self.at, self.size = (np.array(x, np.int64) for x in (item, at, size))
        matrix = np.array(hashes, np.uint64).reshape(-1, window)
        used = np.arange(window) < self.size[:, None]
        self.vocabulary = np.unique(matrix[used])
        self.words = np.where(used, np.searchsorted(self.vocabulary, matrix) + 1, 0)
        self.depth = int(self.size.max(initial=0))
        self.index = w.HashIndex(self.vocabulary)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Words as their place in the test vocabulary, from 1; other words are 0."""
        out = np.zeros(len(hashes), np.int64)
        at, place = self.index.find(hashes)
        out[at] = place + 1
        return out


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all words but 0, sorted by the depth words from there. words ends with depth zeros."""
    places = np.flatnonzero(words)
    rank, done = words, 1
    while done < depth:
        step = min(done, depth - done)
        pairs = rank[places] * (int(rank.max()) + 1) + rank[places + step]
        rank = np.zeros_like(words)
        rank[places] = np.unique(pairs, return_inverse=True)[1] + 1
        done += step
    return places[np.argsort(rank[places], kind="stable")]


def locate(words: np.ndarray, suffixes: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a test suffix and a place where its words stand."""

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(tests.words), np.int64), np.full(len(tests.words), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            place = suffixes[np.minimum(middle, len(suffixes) - 1)]
            order = np.zeros(len(low), np.int64)
            for k in range(tests.depth):
                undecided = np.flatnonzero((order == 0) & open_ & (k < tests.size))
                if not len(undecided):
                    break
                order[undecided] = np.sign(words[place[undecided] + k] - tests.words[undecided, k])
            right = (order < 0) | (after & (order == 0))
            low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    if not len(suffixes) or not len(tests.words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = bound(False), bound(True)
    n = last - first
    test = np.repeat(np.arange(len(n)), n)
    return test, suffixes[np.arange(len(test)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]


def _search(column: pa.Array, before: pa.Array | None, tests: TestSuffixes) -> pa.Array:
    earlier = before.to_pylist() if before is not None else None
    out = []
    for rows, data, offsets in w.blocks(w.texts(column)):
        split = w.split(w.LOWER[data], offsets, w.NOT_ALPHANUMERIC)
        n_docs, sizes = len(offsets) - 1, np.diff(split.bounds)
        # After each document stand zeros, so that no match runs into the next one.
        shift = np.arange(n_docs) * tests.depth
        words = np.zeros(len(split.starts) + n_docs * tests.depth + tests.depth, np.int64)
        words[np.arange(len(split.starts)) + np.repeat(shift, sizes)] = tests.number(split.hashes())
        test, place = locate(words, suffix_array(words, tests.depth), tests)
        doc = np.searchsorted(split.bounds[:-1] + shift, place, "right") - 1
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, place, 1)
        np.add.at(covered, place + tests.size[test], -1)
        covered = np.cumsum(covered) > 0
        # Matches of neighbouring suffixes of one item on one diagonal make up a longer match.
        line = place - tests.at[test]
        order = np.lexsort((place, line, tests.item[test]))
        test, place, doc, line = test[order], place[order], doc[order], line[order]
        item = tests.item[test]
        new = np.ones(len(test), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(line) != 0) | (np.diff(place) != 1)
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(test))) - 1 + tests.size[test[start]]
        longest = np.zeros(n_docs, np.int64)
        np.maximum.at(longest, doc[start], length)
        found: dict[int, set] = {}
        for d, i in zip(*np.unique(np.stack([doc, item]), axis=1)) if len(doc) else ():
            found.setdefault(int(d), set()).add(tests.ids[i])
        for d in range(n_docs):
            hits = covered[split.bounds[d] + shift[d] :][: sizes[d]]
            items, most, n_hit, packed = found.get(d, set()), int(longest[d]), int(hits.sum()), b""
            old = earlier[rows.start + d] if earlier else None
            if old:
                items, most = items | set(old["items"]), max(most, old["longest"])
                if old["hits"]:
                    hits = hits | np.unpackbits(np.frombuffer(old["hits"], np.uint8), count=sizes[d]).astype(bool)
                    n_hit = int(hits.sum())
            if n_hit:
                packed = np.packbits(hits).tobytes()
            out.append((int(sizes[d]), n_hit, most, sorted(i for i in items if i is not None), packed))
    names = ("n_words", "n_hit", "longest", "items", "hits")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.binary())
    return pa.StructArray.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], list(names))


def _blocks(items: DataFrame, text: str, key: str, block_bytes: int) -> Iterator[tuple[list, list]]:
    rows = items.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for block in range(n):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).collect()
        yield [r["id"] for r in part], [r["text"] for r in part]


def verbatim_matches(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_text: str = "text",
    item_key: str = "item_id",
    window: int = 10,
    block_bytes: int = 8 << 20,
) -> Column:
    """A column for docs that says where each document repeats an item word for word.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z in lower case. window
    consecutive words of an item have to match; an item of fewer words has to match whole. The struct holds n_words,
    n_hit (words in any match), longest (words of the longest match), items (sorted keys of the items found) and hits
    (a bit per word, empty without a match).

    Missing and empty texts have no words and match nothing. An item without a key marks words but isn't listed, and
    items with the same key count as one. block_bytes bounds the item text that a task holds at a time.
    """
    found = None
    for ids, texts in _blocks(items, item_text, item_key, block_bytes):
        search = _searcher(TestSuffixes(ids, texts, window), again=found is not None)
        found = search(docs[text]) if found is None else search(docs[text], found)
    return found


def _searcher(tests: TestSuffixes, again: bool):
    def first(column: pa.Array) -> pa.Array:
        return _search(column, None, tests)

    def later(column: pa.Array, before: pa.Array) -> pa.Array:
        return _search(column, before, tests)

    return F.arrow_udf(later if again else first, FOUND)


def drop_leaked(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """docs without the documents that repeat an item; rows and columns stay as they are otherwise.

    Takes the options of verbatim_matches. Documents with missing or empty texts stay.
    """
    return docs.where(verbatim_matches(docs, items, **options)["n_hit"] == 0)
