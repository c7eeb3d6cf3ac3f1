"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate and tokenise its documents.

Each stage takes the documents that the one before it kept, with all their columns, and the folder that also holds
the labels and the benchmark. The last returns the tokens in place of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import leakage, lines, pieces, quality, queries, simhash
from rosterflow.llm.staging import Staging


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress more like bad text than like good text."""
    model = queries.quality_model(spark, sf_dir, queries.table(spark, sf_dir, "documents"))
    return docs.where(quality.score(model, docs["text"]) >= queries.GOOD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of all texts. A document stays, even if no line does."""
    found = lines.drop_shared_lines(docs, into="remaining", documents=10)
    changed = {"text": F.col("remaining.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("remaining.text").cast(docs.schema["n_chars"].dataType)
    return found.withColumns(changed).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, words=3, radius=3)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item."""
    return leakage.drop_leaked(docs, queries.table(spark, sf_dir, "benchmark"), window=10)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the source bytes of each token."""
    coded = pieces.encode(docs["text"], queries.tokenizer_file())
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.ids", "coded.starts", "coded.ends")


STAGES = [
    ("text quality", keep_good_texts),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaked),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder, each written and read again before the next."""
    docs, staging = queries.table(spark, sf_dir, "documents"), Staging(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        docs = staging.replace(kept) if number else staging.write(kept)
    return docs
