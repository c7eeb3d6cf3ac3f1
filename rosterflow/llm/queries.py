"""Ready-made jobs over a folder of corpus tables, one for each operator.

The folder holds documents (doc_id, text), labels (doc_id, quality, toxic), benchmark (item_id, text), pages (page_id,
url, html) and embeddings (vec_id, embedding) as Parquet. Each job covers its whole table and returns one row per
document, page or result, with texts and spans as digests that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import leakage, lines, nearest, passages, personal, pieces, quality, simhash, toxicity, url_rules, whitening

#: Bytes of text that go to a Python worker at a time, so that long texts don't fill its memory.
BATCH_BYTES = str(8 << 20)
#: Scores from which a text counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.7
PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(parts: int) -> Column:
    """A fixed part of the documents, by their identifier."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.CompressionClassifier:
    """Fitted on four fifths of the labels; the fifth part stays for measuring."""
    return quality.train(docs, table(spark, folder, "labels").where(_fold(5) != 0))


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many of them stand in passages of 35 words found elsewhere, and what remains."""
    found = passages.remove_recurring_passages(table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules on its address and on the addresses it is linked to as the same page."""
    judged = url_rules.judge(table(spark, folder, "pages"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words of a benchmark item, and the items."""
    docs = table(spark, folder, "documents")
    found = leakage.verbatim_matches(docs, table(spark, folder, "benchmark"), window=10)
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.longest",
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; held_out tells which documents no label was learned from."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.score(quality_model(spark, folder, docs), docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece tokens of each document, and digests of the ids and of the text decoded from them."""
    docs = table(spark, folder, "documents")
    coded = docs.select("doc_id", pieces.encode(docs["text"], tokenizer_file()).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        F.array_max("coded.ends").alias("n_bytes"),
    )


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; held_out tells which documents no label was learned from."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels").where(_fold(3) != 1))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.score(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers in each document, plain and disguised.

    The counts and base_sha256 cover plain ones, spans all of them.
    """
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal.personal_data(docs["text"]).alias("found"))
    found = found.withColumn("plain", F.filter("found", lambda s: ~s["disguised"]))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal.KINDS),
        F.sha2(written("plain"), 256).alias("base_sha256"),
        written("found").alias("spans"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them ten or more documents share, and what remains without those."""
    found = lines.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"), documents=10)
    return found.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other vectors by inner product for every fiftieth vector."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four directions in which the vectors vary most, each scaled to variance one."""
    vectors = table(spark, folder, "embeddings")
    model = whitening.fit(vectors, components=4, steps=256)
    if model is None:
        nothing = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], nothing)
    found = vectors.select("vec_id", whitening.whiten(model, vectors["embedding"]).alias("found")).where("found IS NOT NULL")
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, model.explained.tolist())), "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
