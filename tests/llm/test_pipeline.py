"""Tests for the pipeline and how all operators handle empty tables, edge cases and extra columns."""

import inspect
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from loadledger.llm import queries, rows
from loadledger.llm.corpus import Corpus
from loadledger.llm.rows import pack_columns, sparse_join, split_by_keys, unpack_columns
from loadledger.plans.concurrency import run_concurrently
from loadledger.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    load_sample_table,
)
from tests.support import assert_same_rows, create_df, get_sample_folder, collect_tuples

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "doc key data score spans kept size copies group lot ids shard slot first n a.b".split()


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def write_corpus(spark, data_dir, tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(create_df(spark, tables.get(name, []), schema))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def row_counts(spark, data_dir, queries_by_name):
    def count_rows(query):
        return query(spark, data_dir).toArrow().num_rows

    return run_concurrently(
        spark,
        {name: partial(count_rows, query) for name, query in queries_by_name.items()},
    )


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    ids = [None, None, 1, 1, *range(2, len(EDGE_CASE_TEXTS) - 1)] * 2
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 80)] * 2
    cases = list(zip(ids, texts, [None, "a"] * (len(ids) // 2), strict=True))
    tables = {
        "documents": [(row_id, text, name, name, None) for row_id, text, name in cases],
        "labels": [(row_id, 1, None if name else 1) for row_id, _, name in cases],
        "pages": [(row_id, name, text) for row_id, text, name in cases],
        "embeddings": [
            (row_id, name and [1.0, 2.0], row_id) for row_id, _, name in cases
        ],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), tables), len(cases)


def test_empty_tables_produce_empty_results(spark, tmp_path, tokenizer):
    queries_by_name = QUERIES | {"pipeline": corpus_pipeline.run}
    assert len(queries_by_name) == 11
    assert row_counts(
        spark, write_corpus(spark, tmp_path, {}), queries_by_name
    ) == dict.fromkeys(queries_by_name, 0)


def test_queries_preserve_row_count_on_edge_cases(spark, odd_corpus, tokenizer):
    data_dir, row_count = odd_corpus
    assert row_counts(spark, data_dir, QUERIES) == dict.fromkeys(QUERIES, row_count)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_corpus, tokenizer, name, stage
):
    data_dir, row_count = odd_corpus
    docs_df = Corpus(spark, data_dir).table("documents")
    result_df = stage(spark, docs_df, data_dir)
    if stage is corpus_pipeline.tokenize:
        assert len(collect_tuples(result_df)) == row_count
    else:
        assert result_df.dtypes == docs_df.dtypes
        extra_values = {
            row[-len(CONFLICTING_COLUMNS) :] for row in collect_tuples(result_df)
        }
        assert extra_values == {tuple(f"my {name}" for name in CONFLICTING_COLUMNS)}


def test_output_column_replaces_input_column_with_same_name(spark):
    docs_df = create_df(
        spark, [(1, "old", "x")], "doc_id int, Score string, `a.b` string"
    )
    result_df = unpack_columns(pack_columns(docs_df, score=lit(0.5)), "score")
    assert (result_df.columns, collect_tuples(result_df)) == (
        ["doc_id", "a.b", "score"],
        [(1, "x", 0.5)],
    )


@pytest.mark.parametrize("most_keys", [10**6, 10], ids=["filtered", "too many keys"])
def test_sparse_join_matches_regular_join(spark, at_scale, monkeypatch, most_keys):
    monkeypatch.setattr(rows, "MOST_FILTERED_KEYS", most_keys)
    monkeypatch.setattr(rows, "HOT_DOCUMENTS", 100)
    skewed_df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 7) AS key", "id"
    )
    lookup_df = spark.range(0, 3000, 50).selectExpr("id AS key", "-id AS found")
    for how in ("left", "inner", "left_anti"):
        assert_same_rows(
            sparse_join(skewed_df, lookup_df, "key", how),
            skewed_df.join(lookup_df, "key", how),
        )
    bypassed_count = split_by_keys(skewed_df, lookup_df, "key")[1].count()
    assert bypassed_count > 1700 if most_keys > 60 else bypassed_count == 0


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    data_dir = get_sample_folder("sf0.01")
    sample = load_sample_table("documents")
    docs_df = Corpus(spark, data_dir).table("documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(docs_df := materialize(stage(spark, docs_df, data_dir)))
    filtered, deduplicated, trimmed, mixed = (
        collect_sorted_by_id(df, "doc_id", "text") for df in stage_outputs[:4]
    )

    labels = load_sample_table("labels")
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"], strict=True))
    retained_counts = Counter(quality_by_id.get(doc_id) for doc_id, _ in filtered)
    label_counts = Counter(quality_by_id.values())
    assert (
        retained_counts[1] > 0.97 * label_counts[1]
        and retained_counts[0] < 0.1 * label_counts[0]
    )
    assert (
        set(deduplicated)
        < set(filtered)
        < set(zip(sample["doc_id"], sample["text"], strict=True))
    )
    assert len({text for _, text in deduplicated}) == len(deduplicated)
    original_texts = dict(deduplicated)
    assert (
        0
        < sum(text != original_texts[doc_id] for doc_id, text in trimmed)
        < 0.3 * len(trimmed)
    )
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(text.split()) for _, text in records) for records in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    encodings = tokenizer.encode_batch(
        [text for _, text in mixed], add_special_tokens=False
    )
    assert collect_sorted_by_id(stage_outputs[4], "ids") == [
        encoding.ids for encoding in encodings
    ]
