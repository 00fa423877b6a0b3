"""Benchmark queries that run each corpus operator on a full table, given ``(spark, data_dir)``.

Results contain digests and counts instead of raw text and tokens, so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from loadledger.llm import corpus
from loadledger.llm.compression_quality import fit_quality_model, score_quality
from loadledger.llm.corpus import Corpus, held_out, load_tokenizer
from loadledger.llm.embedding_duplicates import embedding_duplicate_groups
from loadledger.llm.mixing import cyclic_weights, plan_mix
from loadledger.llm.quality_rules import evaluate_quality_rules
from loadledger.llm.repeated_passages import annotate_repeats
from loadledger.llm.sharding import shard_documents, stored_size, write_and_read_shards
from loadledger.llm.simhash import near_duplicate_groups
from loadledger.llm.text import utf8_bytes
from loadledger.llm.tokenization import encode_documents
from loadledger.llm.toxicity import fit_toxicity_model, score_toxicity
from loadledger.llm.warc_reader import header_field, read_warc
from loadledger.llm.warc_writer import PAGE_ID_FIELD, payload_digest, write_warc
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize, scratch_folder


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return Corpus(spark, data_dir).table("documents").select("doc_id", "text", *more)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the terms that contribute to it."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, Corpus(spark, data_dir).training_labels("toxic"))
    return score_toxicity(docs, model, corpus.SCORE_THRESHOLD).select(
        "doc_id",
        held_out("toxic").alias("held_out"),
        "score",
        "predicted",
        array_join("terms", " ").alias("terms"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality_rules(
        _read_documents(spark, data_dir, "lang", "source")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), load_tokenizer(spark), round_trip=True
    )
    return token_digests(encoded)


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Select ``doc_id``, the token count, digests of ``ids`` and ``decoded``, and ``more``."""
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), **corpus.SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 size-balanced shards and return each document's shard and slot."""
    sharded = shard_documents(
        Corpus(spark, data_dir).table("documents"), corpus.NUM_SHARDS
    )
    return write_and_read_shards(sharded, scratch_folder(spark, "shards")).select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Size-balanced sharding doesn't guarantee stable assignments when a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a digest of the remaining text."""
    num_bytes = octet_length(utf8_bytes("text")).cast("long")
    return annotate_repeats(
        _read_documents(spark, data_dir), corpus.MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    docs = _read_documents(spark, data_dir, "source")
    plan = plan_mix(
        docs, cyclic_weights(docs, corpus.SOURCE_WEIGHTS), **corpus.MIX_PARAMS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's compression-based quality score."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, Corpus(spark, data_dir).training_labels("quality"))
    return score_quality(docs, model, corpus.SCORE_THRESHOLD).select(
        "doc_id", held_out("quality").alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and summarize each record's payload."""
    archive_dir = scratch_folder(spark, "archives")
    write_warc(Corpus(spark, data_dir).table("pages"), archive_dir)
    return describe_pages(read_warc(spark, archive_dir))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each page's payload size and digest, resolving revisits to their original records."""
    pages = materialize(
        records.select(
            header_field("header", PAGE_ID_FIELD).cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("original"),
        )
    )
    responses = pages.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = pages.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "original"
    )
    resolved = lookup_join(revisits, originals, ["original"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("original")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its duplicate group."""
    embeddings = Corpus(spark, data_dir).table("embeddings")
    return embedding_duplicate_groups(embeddings, corpus.COSINE_THRESHOLD)
