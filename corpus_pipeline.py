"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus
tables. All stages except the last preserve the schema of ``documents``.

    spark-submit corpus_pipeline.py /data/corpus /data/tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loadledger.llm import corpus
from loadledger.llm.compression_quality import (
    fit_quality_model,
    filter_by_quality_score,
)
from loadledger.llm.corpus import Corpus, load_tokenizer
from loadledger.llm.mixing import cyclic_weights, mix_documents
from loadledger.llm.queries import token_digests
from loadledger.llm.repeated_passages import remove_repeats
from loadledger.llm.simhash import drop_near_duplicates
from loadledger.llm.tokenization import encode_documents
from loadledger.session import build_session
from loadledger.workspace import RollingCheckpoint


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a compression classifier on the labelled documents and drop low-scoring documents."""
    tables = Corpus(spark, sf_dir)
    model = fit_quality_model(
        tables.table("documents"), tables.training_labels("quality")
    )
    return filter_by_quality_score(docs, model, corpus.SCORE_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, **corpus.SIMHASH_PARAMS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that contain nothing else."""
    return remove_repeats(
        docs, corpus.MIN_REPEAT_BYTES, min_words=corpus.MIN_REPEAT_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words."""
    return mix_documents(
        docs, cyclic_weights(docs, corpus.SOURCE_WEIGHTS), **corpus.MIX_PARAMS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count and round-trip digests for each row."""
    encoded_df = encode_documents(docs, load_tokenizer(spark), round_trip=True)
    return token_digests(encoded_df, "lang", "source", "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each result to Parquet."""
    docs = Corpus(spark, sf_dir).table("documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into a tokenized training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
