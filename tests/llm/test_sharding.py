from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, input_file_name

from loadledger.llm import queries
from loadledger.llm.sharding import shard_documents, stored_size, write_and_read_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support import get_sample_folder, session_settings, collect_tuples


def compute_shard_sizes(assignments):
    """Sum bytes per shard from (shard, slot, size) rows, asserting slots are unique and contiguous."""
    shards = defaultdict(dict)
    for shard, slot, size in assignments:
        assert slot not in shards[shard]
        shards[shard][slot] = size
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    return {shard: sum(slots.values()) for shard, slots in shards.items()}


def collect_shard_sizes(sharded_df):
    return compute_shard_sizes(
        collect_tuples(sharded_df.select("shard", "slot", stored_size("text")))
    )


def test_shards_are_balanced_when_one_third_of_rows_are_duplicates(spark, tmp_path):
    texts = [
        generate_text(n if n % 3 else 0, 30 + n % 3 * (n % 40)) for n in range(9000)
    ]
    sharded_df = shard_documents(
        create_documents_df(spark, texts), 7, tolerance=0.005, piece_bytes=80_000
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    stored_df = write_and_read_shards(sharded_df, f"{tmp_path}/shards")
    mean_size = sum(len(text) + 1 for text in texts) / 7
    assert collect_shard_sizes(stored_df) == pytest.approx(
        dict.fromkeys(range(7), mean_size), rel=0.01
    )
    assert collect_sorted_by_id(stored_df, "text") == texts
    file_sizes_df = stored_df.groupBy(input_file_name()).agg(F.sum(stored_size("text")))
    assert max(size for _, size in collect_tuples(file_sizes_df)) < 1.5 * 80_000


def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark):
    texts = EDGE_CASE_TEXTS * 3
    sizes = collect_shard_sizes(
        shard_documents(
            create_documents_df(spark, texts, [None, 1, 1] * len(EDGE_CASE_TEXTS)), 16
        )
    )
    assert sum(sizes.values()) == sum(len((text or "").encode()) + 1 for text in texts)
    assert set(sizes) <= set(range(16))


def test_sharding_is_independent_of_input_partitioning(spark):
    docs_df = create_documents_df(
        spark, [generate_text(n % 150, 40) for n in range(400)]
    )
    expected = collect_sorted_by_id(shard_documents(docs_df, 4), "shard", "slot")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            collect_sorted_by_id(
                shard_documents(docs_df.repartition(5), 4), "shard", "slot"
            )
            == expected
        )


def test_colocates_small_duplicate_groups_on_sample_data(spark):
    assignments_df = queries.balanced_shards(spark, get_sample_folder("sf0.1"))
    sizes = compute_shard_sizes(
        collect_tuples(assignments_df.select("shard", "slot", "size"))
    )
    assert len(sizes) == 16 and max(sizes.values()) < 1.1 * min(sizes.values())
    shards_per_text_df = assignments_df.groupBy("text_crc32", "size").agg(
        count_distinct("shard").alias("shards")
    )
    assert shards_per_text_df.filter("shards > 1").isEmpty()
