from collections import defaultdict

from flowprep.llm import sharding


def check_slots(rows):
    """Slots run from 0 without gaps; returns the bytes of each shard."""
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return sizes


def test_shards_are_even_when_one_text_holds_a_third_of_all_rows(table):
    rows = [(i, "same text " * 20 if i % 3 == 0 else f"text {i} " * (i % 40)) for i in range(6000)]
    sharded = sharding.shard_records(table(rows), 8, range_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text) for r in sharded) == sorted(rows)
    sizes = check_slots(sharded)
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in sharded)


def test_hot_text_is_dealt_over_many_ranges(spark):
    keys = spark.range(9000, numPartitions=4).selectExpr("if(id % 3 = 0, 5L, xxhash64(id)) as key", "10L as size")
    splitters = sharding.sampled_splitters(keys, 30, 90_000)
    assert splitters == sorted(splitters) and 8 <= splitters.count(5) <= 12
    counts = keys.groupBy(sharding.range_of(keys.key, splitters).alias("range")).count().collect()
    assert max(r["count"] for r in counts) < 3 * 9000 / 30


def test_equal_texts_stay_together_away_from_borders(table):
    rows = sharding.shard_records(table([(i, f"text {i // 3}") for i in range(3000)]), 4).collect()
    shards = defaultdict(set)
    for row in rows:
        shards[row.text].add(row.shard)
    assert sum(len(found) > 1 for found in shards.values()) <= 3


def test_odd_rows_keep_their_columns(table, odd_texts):
    rows = [(None if i % 4 == 0 else i // 2, text) for i, text in enumerate(odd_texts * 2)]
    docs = table(rows)
    sharded = sharding.shard_records(docs, 3)
    assert sharded.columns == [*docs.columns, "size", "shard", "slot"]
    found = sharded.collect()
    check_slots(found)
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, r.text)) for r in found)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in found)
    assert sharding.shard_records(docs.limit(0), 3).count() == 0


def test_written_shards_hold_their_records(spark, table, tmp_path):
    sharded = sharding.shard_records(table([(i, f"text {i}") for i in range(50)]), 5)
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    assert {r.doc_id for r in spark.read.parquet(f"{tmp_path}/shards/shard=2").collect()} == {
        r.doc_id for r in sharded.filter("shard = 2").collect()}
