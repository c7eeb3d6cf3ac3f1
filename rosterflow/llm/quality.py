"""Score the quality of texts by how well they compress with good and with bad text.

Two zstandard dictionaries are built from good and from bad labelled text. A text that compresses better with the
good one resembles the good texts: the difference of the two sizes, divided by their sum, says how much. A logistic
curve, fitted on labelled texts that took no part in the dictionaries, turns it into a probability. The curve also
takes the share of the text that remains, since text that repeats itself compresses well with either dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.samples import labelled_texts
from rosterflow.llm.words import texts

#: A text is compressed in pieces of so many bytes; in a longer piece the compressor would learn the text itself.
PIECE_BYTES = 512
LEVEL = 6
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 112 << 10
TRAINING_BYTES = 8 << 10


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on all samples, of a quarter of their size at most; empty without text.

    The trainer needs a few kilobytes, so less text counts several times.
    """
    pieces = [s[i : i + 1024] for s in samples for i in range(0, len(s), 1024)]
    if not pieces:
        return b""
    size = sum(map(len, pieces))
    pieces *= -(-TRAINING_BYTES // size)
    return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(TRAINING_BYTES, size) // 4), pieces).as_bytes()


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the curve that turns compressed sizes into a probability."""

    good: bytes
    bad: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def measures(self, column: pa.Array) -> np.ndarray:
        """Per text how much less remains with the good dictionary, from -1 to 1, and the logarithm of the share that
        remains with either. Both are 0 for an empty text."""
        packers = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
            for d in (self.good, self.bad)
        ]
        out = np.zeros((len(column), 2))
        for i, text in enumerate(column.cast(pa.large_binary())):
            whole = memoryview(text.as_buffer())
            sizes = [0, 0]
            for start in range(0, len(whole), PIECE_BYTES):
                piece = whole[start : start + PIECE_BYTES]
                for k, packer in enumerate(packers):
                    sizes[k] += len(packer.compress(piece))
            if len(whole):
                good, bad = sizes
                out[i] = (bad - good) / (bad + good), np.log((bad + good) / 2 / len(whole))
        return out

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(column) @ self.slopes + self.intercept, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, float], float]:
    """Slopes and intercept of P(y = 1); both labels weigh the same and no target is quite 0 or 1."""
    n1, n0 = y.sum(), (1 - y).sum()
    if not n1 or not n0:
        return (0.0, 0.0), float(np.log((n1 + 1) / (n0 + 1)))
    target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(y == 1, 0.5 / n1, 0.5 / n0)
    middle, scale = x.mean(0), x.std(0) + 1e-9
    design, beta = np.column_stack([(x - middle) / scale, np.ones(len(x))]), np.zeros(3)
    for _ in range(200):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weight * (target - p)) - 1e-4 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(3)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
    slopes = beta[:2] / scale
    return tuple(slopes.tolist()), float(beta[2] - slopes @ middle)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    key: str = "doc_id",
    rows: int = SAMPLE_ROWS,
    chars: int = SAMPLE_CHARS,
) -> CompressionClassifier:
    """Fit on at most rows labelled documents of either label, each of at most chars characters.

    Without texts of both labels every text gets the same score.
    """
    sample = labelled_texts(docs, labels, label, rows, chars, text, key)
    split = {(value, part): [] for value in (0, 1) for part in (0, 1)}
    for value in (0, 1):
        for i, words in enumerate(t for t, v in sample if v == value):
            split[value, i % 2].append(words.encode())
    good, bad = (_dictionary(split[value, 0]) for value in (1, 0))
    rest = [(t, value) for value in (0, 1) for t in split[value, 1]]
    x = CompressionClassifier(good, bad).measures(pa.array([t for t, _ in rest], pa.large_binary()))
    return CompressionClassifier(good, bad, *_logistic(x, np.array([v for _, v in rest], float)))


def score(model: CompressionClassifier, text: Column) -> Column:
    """Probability from 0 to 1 that the text would be labelled good. Missing texts score as empty ones."""

    def probabilities(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts(column)), pa.float64())

    return F.arrow_udf(probabilities, "double")(text)
