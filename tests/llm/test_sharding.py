"""Test that the slot lookup table is balanced and stable, and that shard assignment needs no shuffle."""

from collections import Counter

import pytest

from tests.llm.corpora import create_documents_df, odd_corpus
from tests.support import physical_plan
from wayrank.llm.sharding import assign_shards, build_slot_table, write_shards


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(build_slot_table(range(100))).values()) == {655, 656}


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    before = build_slot_table(range(50))
    after = build_slot_table(set(range(50)) - {17})
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [(range(3), 100), (range(9), 7), ((), 7), (range(3), 2**31 - 1)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_rows_are_written_to_the_shard_mapped_to_their_slot(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents_df(spark, odd_corpus()), range(4), slots=401
    )
    slot_table = build_slot_table(range(4), 401)
    plan = physical_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .selectExpr("*", "xxhash64(doc_id) AS hashed")
        .collect()
    )
    assert Counter(row.doc_id for row in written_rows) == Counter(
        row["doc_id"] for row in odd_corpus()
    )
    assert all(
        row.slot == row.hashed % 401 and row.shard == slot_table[row.slot]
        for row in written_rows
    )
    assert assign_shards(create_documents_df(spark, []), range(4)).isEmpty()
