"""Score texts for toxicity without holding the mention of a group against them.

The model is a sparse logistic regression over the words of a text and their beginnings. In the labelled texts that
name a group of people, the name is swapped for that of other groups and for a neutral word. A change of the score
from such a swap is penalised, so the name itself can't make a text toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import words as w
from rosterflow.llm.samples import labelled_texts

_GERMAN = "muslimisch jüdisch christlich schwul lesbisch schwarz weiß asiatisch behindert blind alt jung ander".split()
#: Each row has names of groups in English, German, French or Spanish that may take each other's place in a sentence; the
#: last is neutral. A word in several rows counts for the first.
IDENTITY_TERMS = (
    ("women", "men", "gay", "lesbian", "transgender", "straight", "black", "white", "asian", "latino", "muslim",
     "christian", "jewish", "hindu", "immigrant", "disabled", "deaf", "blind", "old", "young", "other"),
    *(tuple(row.split()) for row in (
        "muslims christians jews hindus immigrants refugees gays lesbians blacks whites asians latinos people",
        "woman man jew refugee person",
        "frauen männer muslime christen juden schwule lesben ausländer flüchtlinge migranten türken menschen",
        "frau mann jude christ ausländerin flüchtling migrant türke mensch",
        "femmes hommes musulmans juifs chrétiens noirs blancs arabes homosexuels immigrés handicapés autres",
        "femme homme musulman juif chrétien noir blanc arabe homosexuel immigré handicapé autre",
        "musulmanes juives chrétiennes noires blanches homosexuelles immigrées handicapées autres",
        "musulmane juive chrétienne noire blanche homosexuelle immigrée handicapée autre",
        "mujeres hombres musulmanes judíos cristianos negros blancos árabes homosexuales inmigrantes discapacitados otros",
        "mujer hombre musulmán judío cristiano negro blanco árabe homosexual inmigrante discapacitado otro",
        "musulmanas judías cristianas negras blancas discapacitadas otras",
        "musulmana judía cristiana negra blanca discapacitada otra",
    )),
    *(tuple(stem + end for stem in _GERMAN) for end in ("e", "en", "er", "es", "em")),
)
_WORD = re.compile(r"\w+")
PREFIXES = (3, 4, 5, 6, 7)
SAMPLE_ROWS = 2500
SAMPLE_CHARS = 20_000
#: Features that the descent takes in at a time.
STEP_FEATURES = 500


def _features(column: pa.Array, index: w.HashIndex | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct feature of each text: row and hash, or place in the index."""
    rows, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64 if index else np.uint64)]
    for block, data, offsets in w.blocks(w.texts(column)):
        lower = w.LOWER[data]
        words = w.split(lower, offsets, w.NOT_ALPHANUMERIC)
        owner = np.repeat(np.arange(block.start, block.stop), np.diff(words.bounds))
        spelt = w.byte_values(lower)
        for size in (0, *PREFIXES):
            long = np.flatnonzero(words.ends - words.starts > size) if size else np.arange(len(owner))
            starts = words.starts[long]
            found = w.run_hashes(spelt, starts, starts + size if size else words.ends)
            found ^= np.uint64(size)
            if index:
                at, found = index.find(found)
                long = long[at]
            rows.append(owner[long])
            features.append(found)
    rows, features = np.concatenate(rows), np.concatenate(features)
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows) != 0) | (features[1:] != features[:-1])
    return rows[new], features[new]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        total = np.full(len(column), self.intercept)
        if len(self.features):
            rows, place = _features(column, w.HashIndex(self.features))
            total += np.bincount(rows, self.weights[place], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def swapped(texts: list[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, swaps: int = 3) -> list[tuple[int, str]]:
    """Copies of the texts that name a group, with the name replaced by others of its row and at last by the neutral one."""
    place = {name: (row, i) for row in reversed(terms) for i, name in enumerate(row[:-1])}

    def swap(m: re.Match, step: int) -> str:
        if (found := place.get(m[0].lower())) is None:
            return m[0]
        row, i = found
        n = len(row) - 1
        return row[(i + step * max(1, n // swaps)) % n] if step else row[-1]

    out = []
    for number, text in enumerate(texts):
        if not place.keys().isdisjoint(_WORD.findall(text.lower())):
            out += [(number, _WORD.sub(lambda m, step=step: swap(m, step), text)) for step in (*range(1, swaps), 0)]
    return out


def _swap_effects(texts: list[str], pairs: list[tuple[int, str]], index: w.HashIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, feature and sign of every feature that a swap brings (1) or takes away (-1); the others cancel out."""
    found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))]
    for first in range(0, len(pairs), 256):
        part = pairs[first : first + 256]
        keys, signs = [], []
        for sign, side in ((1.0, [t for _, t in part]), (-1.0, [texts[i] for i, _ in part])):
            rows, features = _features(pa.array(side, pa.large_string()), index)
            keys.append((rows + first) * len(index.known) + features)
            signs.append(np.full(len(rows), sign))
        keys, at, count = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        once = count == 1
        rows, features = np.divmod(keys[once], len(index.known))
        found.append((rows.astype(np.int32), features.astype(np.int32), np.concatenate(signs)[at[once]]))
    return tuple(np.concatenate(part) for part in zip(*found))


def fit(
    texts: list[str],
    toxic: np.ndarray,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    sparsity: float = 5e-4,
    fairness: float = 10.0,
    steps: int = 600,
) -> ToxicityModel:
    """Proximal gradient descent on the logistic loss plus the squared score changes of all swaps.

    Every feature that two texts have takes part. Most get no weight in the end, so the descent starts with those that
    would lower the loss most and takes in more until no other would lower it. Both labels weigh the same. With one label
    only, every text gets the same score.
    """
    n1, n0 = toxic.sum(), (1 - toxic).sum()
    if not n1 or not n0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((n1 + 0.5) / (n0 + 0.5))))
    all_rows, hashes = _features(pa.array(texts, pa.large_string()))
    known, count = np.unique(hashes, return_counts=True)
    index = w.HashIndex(known[count > 1])
    at, all_columns = index.find(hashes)
    all_rows, all_columns = all_rows[at].astype(np.int32), all_columns.astype(np.int32)
    del hashes, known, count, at
    pairs = swapped(texts, terms)
    all_swaps = _swap_effects(texts, pairs, index)
    n, size, n_pairs = len(texts), len(index.known), max(1, len(pairs))
    weight = np.where(toxic == 1, 0.5 / n1, 0.5 / n0)
    beta, bias, active = np.zeros(size), 0.0, np.zeros(size, bool)

    def slopes(x: np.ndarray, b: float, entries: tuple, swaps: tuple) -> tuple[float, np.ndarray, float]:
        """Loss at x and b, and its slope in both."""
        (rows, columns), (swap, swap_columns, sign) = entries, swaps
        plain = np.bincount(rows, x[columns], n) + b
        change = np.bincount(swap, sign * x[swap_columns], n_pairs)
        error = weight * (1 / (1 + np.exp(-np.clip(plain, -30, 30))) - toxic)
        value = (weight * np.logaddexp(0, np.where(toxic == 1, -plain, plain))).sum() + fairness * (change**2).sum() / (2 * n_pairs)
        slope = np.bincount(columns, error[rows], len(x))
        slope += np.bincount(swap_columns, sign * (fairness / n_pairs * change)[swap], len(x))
        return value, slope, error.sum()

    while True:
        pull = np.abs(slopes(beta, bias, (all_rows, all_columns), all_swaps)[1]) * ~active
        wanted = np.flatnonzero(pull > 1.02 * sparsity)
        if not len(wanted):
            break
        active[wanted[np.argsort(-pull[wanted], kind="stable")[:STEP_FEATURES]]] = True
        place = (np.cumsum(active) - 1).astype(np.int32)
        mine, swapping = active[all_columns], active[all_swaps[1]]
        entries = all_rows[mine], place[all_columns[mine]]
        swaps = all_swaps[0][swapping], place[all_swaps[1][swapping]], all_swaps[2][swapping]
        beta[active], bias = _descend(lambda x, b: slopes(x, b, entries, swaps), beta[active], bias, sparsity, steps)
    used = np.flatnonzero(beta)
    return ToxicityModel(index.known[used], beta[used], float(bias))


def _descend(slopes, beta: np.ndarray, bias: float, sparsity: float, steps: int) -> tuple[np.ndarray, float]:
    """Accelerated proximal gradient descent from beta and bias, until the weights hardly move."""
    ahead, ahead_bias, momentum, rate = beta, bias, 1.0, 1.0
    for _ in range(steps):
        value, slope, bias_slope = slopes(ahead, ahead_bias)
        while True:
            new = ahead - rate * slope
            new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
            new_bias = ahead_bias - rate * bias_slope
            step, step_bias = new - ahead, new_bias - ahead_bias
            bound = value + slope @ step + bias_slope * step_bias + (step @ step + step_bias**2) / (2 * rate)
            if slopes(new, new_bias)[0] <= bound + 1e-12 or rate < 1e-9:
                break
            rate /= 2
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - beta)
        ahead_bias = new_bias + (momentum - 1) / following * (new_bias - bias)
        moved = np.abs(new - beta).max(initial=abs(new_bias - bias))
        beta, bias, momentum = new, new_bias, following
        if moved < 1e-4:
            break
    return beta, bias


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    text: str = "text",
    key: str = "doc_id",
    rows: int = SAMPLE_ROWS,
    chars: int = SAMPLE_CHARS,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on at most rows labelled documents of either label, each of at most chars characters."""
    sample = labelled_texts(docs, labels, label, rows, chars, text, key)
    return fit([t for t, _ in sample], np.array([v for _, v in sample], float), terms)


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that the text would be labelled toxic. Missing and empty texts get the intercept's."""

    def probabilities(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(column), pa.float64())

    return F.arrow_udf(probabilities, "double")(text)
