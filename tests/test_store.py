from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from gaugehouse.plans import readings
from gaugehouse.schemas import ARCHIVE, LIVE
from gaugehouse.sources.scratch import new_scratch_path
from gaugehouse.sources.store import ConcurrentModificationError, IdempotencyToken
from tests.rows import NOW, time_at, make_df, reading, values


def get_input_folders(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_unwritten_table_is_empty(store):
    live_table = store.table(LIVE)
    assert (
        live_table.exists,
        live_table.highest_id,
        live_table.read().count(),
        live_table.read().schema,
    ) == (False, 0, 0, LIVE.schema)


def test_concurrent_appends_with_explicit_ids_conflict(spark, store):
    first_writer = store.table(LIVE)
    second_writer = store.table(LIVE)
    first_writer.append(make_df(spark, LIVE, [reading(1, NOW)]))
    with pytest.raises(ConcurrentModificationError):
        second_writer.append(make_df(spark, LIVE, [reading(2, NOW)]))
    assert values(store.table(LIVE).read(), "id") == [1]
    assert len(store.table(LIVE).unused_folders()) == 1


def test_concurrent_writes_to_same_key_or_folder_conflict(spark, store):
    df = make_df(spark, LIVE, [reading(1, NOW)])
    first_writer = store.table(LIVE)
    second_writer = store.table(LIVE)
    first_writer.insert(df, first_writer.commit)
    with pytest.raises(ConcurrentModificationError):
        second_writer.insert(df, second_writer.commit)
    first_writer.rewrite(first_writer.read(), first_writer.folders())
    with pytest.raises(ConcurrentModificationError):
        second_writer.rewrite(second_writer.read(), second_writer.folders())
    assert values(store.table(LIVE).read(), "id") == [1]


def test_table_loads_latest_manifest(store):
    for i in range(40):
        store.table(LIVE).commit(last=i)
        assert store.table(LIVE).notes == {"last": i}


def test_append_skips_duplicate_idempotency_tokens(spark, store):
    monday_token = IdempotencyToken("monday")
    first_feed_token = IdempotencyToken("feed", "first")
    second_feed_token = IdempotencyToken("feed", "second")
    for i, token in enumerate(
        [
            monday_token,
            first_feed_token,
            first_feed_token,
            second_feed_token,
            monday_token,
            second_feed_token,
        ]
    ):
        store.table(LIVE).append(make_df(spark, LIVE, [reading(i, NOW)]), token)
    assert values(store.table(LIVE).read(), "id") == [0, 1, 3]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "stage")
