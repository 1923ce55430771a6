import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from placewright.llm import queries
from placewright.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    collect_sorted_rows,
    make_documents,
    get_executed_plan,
    random_text,
    sort_rows,
    stored,
    with_conflicting_columns,
)
from tests.support.rows import collect_records


def assert_balanced(rows, num_shards, tolerance=0.002):
    target_size = sum(row["size"] for row in rows) / num_shards
    max_deviation = max(tolerance * target_size, *(row["size"] for row in rows))
    assert {row["shard"] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert (
            abs(sum(row["size"] for row in shard_rows) - target_size) <= max_deviation
        )
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def shards_by_text(rows):
    shards = defaultdict(set)
    for row in rows:
        shards[row["text"]].add(row["shard"])
    return shards


def test_query_balances_shards_by_byte_size(run, data_dir):
    actual = run(queries.balanced_shards)
    texts = collect_sorted_rows(stored(data_dir, "documents"), "doc_id", "text")
    assert_balanced(actual, 16)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(
        actual, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)


def test_splits_only_oversized_duplicate_groups_across_shards(spark):
    rng = random.Random(0)
    texts = (
        [random_text(n, rng.randrange(1, 9)) for n in range(2000)] * 2
        + ["x" * 200]
        + ["the same text " * 2] * 2000
    )
    sharded_df = assign_shards(make_documents(spark, texts), 5, task_bytes=4000)
    actual = collect_records(sharded_df.selectExpr("*", "spark_partition_id() AS task"))
    assert_balanced(actual, 5)
    assert [
        text for text, shards in shards_by_text(actual).items() if len(shards) > 1
    ] == texts[-1:]
    bytes_by_task = defaultdict(int)
    for row in actual:
        bytes_by_task[row["task"]] += row["size"]
    assert max(bytes_by_task.values()) <= 6000


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, [random_text(n, n % 30) for n in range(3000)])
    assignment_columns = ("doc_id", "shard", "slot")
    assignments = collect_sorted_rows(assign_shards(docs, 7), *assignment_columns)
    assert assignments == collect_sorted_rows(
        assign_shards(docs.repartition(5), 7, task_bytes=9000), *assignment_columns
    )
    assert assignments != collect_sorted_rows(
        assign_shards(docs, 7, seed=1), *assignment_columns
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 1_000_000),
    ]
    actual = collect_records(
        assign_shards(
            with_conflicting_columns(make_documents(spark, rows), "size shard key"), 16
        )
    )
    assert_balanced(actual, 16)
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "mine") for doc_id, text in rows
    ]
    assert collect_sorted_rows(actual, "doc_id", "text", "size", "key") == sort_rows(
        expected
    )
    assert collect_records(assign_shards(make_documents(spark, []), 16)) == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(queries.balanced_shards(spark, data_dir))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_writes_rows_in_slot_order(spark, tmp_path):
    docs = make_documents(spark, [random_text(n, 10) for n in range(300)])
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in shard_dirs
    ]
    assert len(slots_by_shard) == 2 and sum(map(len, slots_by_shard)) == 300
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
