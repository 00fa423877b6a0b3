"""Corpus table access and configuration for the predefined queries."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from loadledger.llm.byte_bpe import ByteBpe
from loadledger.llm.labels import in_fold

SCORE_THRESHOLD = 0.7
# Maps each label to (number of folds, fold held out for classifier evaluation).
HELD_OUT_FOLD = {"toxic": (3, 1), "quality": (4, 2)}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIN_REPEAT_BYTES = 400
# The pipeline also removes repeats of this many words, which are often under MIN_REPEAT_BYTES.
MIN_REPEAT_WORDS = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PARAMS = {"budget": 1.5, "max_epochs": 2}
NUM_SHARDS = 16
COSINE_THRESHOLD = 0.98
TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out(label: str) -> Column:
    """Return whether a document is in the held-out fold for ``label``."""
    return in_fold(*HELD_OUT_FOLD[label])


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe.load(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


@dataclass(frozen=True)
class Corpus:
    """Reads the tables in ``folder``, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def training_labels(self, label: str) -> DataFrame:
        """Return the training labels for the ``label`` classifier, excluding the held-out fold."""
        return self.table("labels").filter(~held_out(label))
