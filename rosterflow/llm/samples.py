"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int, text: str = "text", key: str = "doc_id"
) -> list[tuple[str, int]]:
    """Texts and labels of at most rows documents of either label, the same ones on every call.

    Only texts of 1 to chars characters are taken, so the sample has a fixed size at most. Labels other than 0 and 1
    are left out.
    """
    picked = [
        labels.where(F.col(label) == value)
        .select(F.col(key).alias("key"), F.lit(value).alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(rows)
        for value in (0, 1)
    ]
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(
        F.length("text").between(1, chars)
    )
    sample = found.join(F.broadcast(reduce(DataFrame.union, picked)), "key").select("text", "label", "key").collect()
    return [(r["text"], r["label"]) for r in sorted(sample, key=lambda r: (str(r["key"]), r["text"], r["label"]))]
