"""Corpus jobs: each reads the tables of a folder and returns a report.

The functions take ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``documents``, ``labels``, ``pages``, ``embeddings`` and
``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import byte_pairs, chat, lines, mixing, packing, phrases, quality, search, simhash, vector_codes
from logscope.llm import personal_data as personal_data_spans


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes of each document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product, for every fiftieth vector."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = search.finite_vector(F.col("embedding"))
    vectors = _table(spark, folder, "embeddings").where(usable).select("vec_id", scaled.alias("vector"))
    found = search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    special = packing.special_tokens(f"{tokenizer}.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), f"{tokenizer}.tiktoken", special=special)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data_spans.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data_spans.CERTAIN],
        F.sha2(listed("certain"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def speaker_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue as training examples, one for each of its speakers."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that stand out most in the documents of each language."""
    language = F.coalesce("lang", F.lit("und"))
    found = phrases.collocations(_table(spark, folder, "documents"), language)
    return found.withColumnRenamed("group", "lang").withColumn("rank", F.col("rank").cast("long"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as sixteen bytes, with the error that this brings about."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    codebooks = vector_codes.fit_codebooks(vectors)
    encoded = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, codebooks))
    return encoded.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    both = byte_pairs.encode_and_decode(F.col("text"), ranks).alias("both")
    return _table(spark, folder, "documents").select("doc_id", both).select("doc_id", "both.*").select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
