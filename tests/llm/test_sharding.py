"""Shares, movement and stored rows of the shards."""

import zlib
from dataclasses import replace

from pyspark.sql import functions as F

from tabulon.llm.sharding import Node, even_store, place, shard_numbers, with_new_shard, write_shards
from tabulon.session import fresh_dir


def placed(spark, store, n=20_000):
    return {r.id: r.shard for r in spark.range(n).select("id", place(F.col("id"), store).alias("shard")).collect()}


def test_shares_follow_the_weights_at_every_level(spark):
    store = Node("store", (
        Node("a", (Node("a1", (Node("s0", shard=0, own_weight=3.0), Node("s1", shard=1))), Node("s2", shard=2, own_weight=2.0))),
        Node("s3", shard=3, own_weight=4.0), Node("s4", shard=4, own_weight=0.0)))
    found = list(placed(spark, store).values())
    assert [round(found.count(s) / len(found), 1) for s in range(5)] == [0.3, 0.1, 0.2, 0.4, 0.0]


def test_a_new_shard_only_takes(spark):
    store = even_store()
    for _ in range(3):
        grown = with_new_shard(store)
        before, after = placed(spark, store), placed(spark, grown)
        moved = {i for i in before if before[i] != after[i]}
        share = len(before) / len(shard_numbers(grown))
        assert {after[i] for i in moved} == {max(shard_numbers(grown))} and 0.8 * share < len(moved) < 1.2 * share
        store = grown


def test_documents_only_move_into_the_subtree_that_grows(spark):
    store = even_store(3, 2, 2)
    region = store.children[1]
    rack = replace(region.children[0], children=(replace(region.children[0].children[0], own_weight=3.0), region.children[0].children[1]))
    grown = replace(store, children=(store.children[0], replace(region, children=(rack, region.children[1])), store.children[2]))
    before, after = placed(spark, store), placed(spark, grown)
    moved = [(before[i], after[i]) for i in before if before[i] != after[i]]
    assert moved and all(new in shard_numbers(region) for _, new in moved)
    assert not any(old in shard_numbers(rack) and new not in shard_numbers(rack) for old, new in moved)


def test_stored_shards_hold_every_row_once(spark):
    rows = [(i, f"text {i}" if i % 5 else None, "x", i) for i in range(500)] + [(7, "text 7", "x", 7), (7, "other", "x", 7), (None, "", "x", 0), (None, "é" * 9000, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int").repartition(5)
    path = fresh_dir(spark, "test-shards")
    found = write_shards(docs, even_store(2, 1, 3), path).collect()
    assert sorted((r.doc_id or -1, zlib.crc32((r.text or "").encode())) for r in found) == sorted((r[0] or -1, zlib.crc32((r[1] or "").encode())) for r in rows)
    for shard in range(6):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
        assert spark.read.parquet(f"{path}/shard={shard}").count() == sum(r.shard == shard for r in found)
    assert len({r.shard for r in found if r.doc_id == 7}) == 1


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_shards(docs, even_store(), fresh_dir(spark, "test-shards")).collect() == []
