"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import create_df, get_sample_folder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Force large-table behaviour on small inputs: shuffle joins and many partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_SYLLABLES = "an be co di el fa gu hi jo ka lu me no pi ra se tu vo wa yo".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "nul\0byte\x1fand odd spaces\x85 end\r\n",
    "ÉCOLE Straße İstanbul 日本語の文。😀 é" * 40,
    "x" * 30_000,
    generate_text("long", 40_000),
]


def create_documents_df(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def load_sample_table(name, scale="sf0.01"):
    """Load a sample table as a dict mapping column names to lists of values."""
    return pq.read_table(f"{get_sample_folder(scale)}/{name}.parquet").to_pydict()


def collect_sorted_by_id(df, *columns):
    """Collect the values of ``columns``, sorted by the first column of ``df``."""
    table = df.toArrow().sort_by(df.columns[0])
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(values) == 1 else list(zip(*values, strict=True))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
