"""The operators applied to the documents table of a folder, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlinks.llm import counts, exact, language, mixing, near, packing, passages, rules, secrets, suffixes, whitening


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal texts and the document that stands for them."""
    return exact.exact_duplicates(documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document in a mix of sources with weights 3, 1, 2."""
    return mixing.mix_sources(documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut into power-of-two sequences, with a checksum of their ids."""
    packed = packing.power_of_two_sequences(documents(spark, sf_dir))
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base figures of each document and whether the quality rules keep it."""
    return rules.judge_quality(documents(spark, sf_dir))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024."""
    counted = counts.prefix_token_counts(documents(spark, sf_dir))
    n_tokens = counts.token_count(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > 1024).alias("over_limit"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(*language.training_sample(docs.where(~held_out)))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal documents by shingles of four words."""
    return near.near_duplicates(documents(spark, sf_dir), shingle_words=4)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once repeated strings of 100 bytes are removed."""
    cut = suffixes.drop_repeated_strings(documents(spark, sf_dir))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once repeated passages of 50 words are removed."""
    cut = passages.drop_repeated_passages(documents(spark, sf_dir))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings on their 16 main axes, each scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of those, and all spans."""
    found = secrets.find_secrets(documents(spark, sf_dir))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(shown(F.filter("secrets", lambda s: s["kind"] != "named")), 256).alias("base_sha256"),
        shown(F.col("secrets")).alias("spans"),
    )
