from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstand.llm.sharding import (
    assign_shards,
    build_slot_table,
    generate_shard_names,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)


def test_slot_counts_are_balanced_and_proportional_to_weights():
    assert set(Counter(build_slot_table(generate_shard_names(100))).values()) == {
        655,
        656,
    }
    assert Counter(build_slot_table({"large": 3, "small": 1}, 101)) == {
        "large": 76,
        "small": 25,
    }


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_slot_table(generate_shard_names(20))
    after = build_slot_table(reversed(generate_shard_names(21)))
    reassigned_count = sum(
        old != new != "shard-00020" for old, new in zip(before, after)
    )
    assert reassigned_count < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(["a"], 100), ([], 7), ({"a": 0}, 7), ("abc", 2), (["a"], 2**31 - 1)],
)
def test_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_shard_assignment_depends_only_on_key_and_avoids_shuffle(spark, capsys):
    shards = generate_shard_names(5)
    documents_df = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCUMENTS), "shard", "slot"
    )
    sharded_df = assign_shards(documents_df, shards, slots=101)
    sharded_df.explain()
    assert "partitioning" not in capsys.readouterr().out
    rows = sharded_df.collect()
    slot_table = build_slot_table(shards, 101)
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        row.shard == slot_table[row.slot] for row in rows
    )

    sharded_keys_df = assign_shards(
        documents_df.select(F.col("doc_id").cast("string")).distinct(),
        shards,
        slots=101,
    )
    assert {(str(row.doc_id), row.slot) for row in rows} == {
        (str(row.doc_id), row.slot) for row in sharded_keys_df.collect()
    }


@pytest.mark.parametrize("count", [0, 4000])
def test_write_shards_writes_each_row_once(spark, tmp_path, count):
    shard_sizes = dict(
        write_shards(
            spark.range(count), f"{tmp_path}/out", generate_shard_names(4), "id"
        ).collect()
    )
    assert sum(shard_sizes.values()) == count and all(
        900 < size < 1100 for size in shard_sizes.values()
    )
    assert {path.name for path in (tmp_path / "out").glob("shard=*")} == {
        f"shard={name}" for name in shard_sizes
    }
