import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sealbook.folders import Folder
from sealbook.operators import joins
from sealbook.operators.frames import from_records
from sealbook.operators.joins import filter_by_values
from sealbook.schemas import L1_TRANSACTIONS
from sealbook.scratch import new_scratch_folder, get_shared_folder, staged
from sealbook.sources.tables import read_table
from sealbook.store import Store, blocks, derived
from sealbook.store.blocks import RejectedBatchError
from sealbook.store.state import TableState
from tests.building import MAX_UINT64
from tests.comparing import collect_rows, count_scanned_rows

KEY_COLUMNS_SCHEMA = "block_number bigint, hash string"
COLUMNS = ["block_number", "hash", "value"]


@pytest.fixture
def batch(spark):
    def make_batch(rows, schema=f"{KEY_COLUMNS_SCHEMA}, value string"):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return from_records(
            spark, (dict(zip(column_names, row)) for row in rows), schema
        )

    return make_batch


def test_empty_batch_does_not_create_table(store, batch):
    table = store.table("paid")
    assert table.append(batch([])) == 0
    assert not table.folder.exists() and table.mark() == 0


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_append_deduplicates_keeping_first_row_per_key(
    store, batch, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(blocks, "BROADCAST_KEYS", broadcast_keys)
    table = store.table("paid")
    assert table.append(batch([(1, "a", "y"), (1, "a", "x")]), order=["value"]) == 1
    assert table.append(batch([(1, "a", "w"), (2, "a", "w")]), order=["value"]) == 1
    assert table.append(batch([(2, "a", "w")] * 2)) == 0
    assert collect_rows(table.read(), *COLUMNS) == [(1, "a", "x"), (2, "a", "w")]
    assert table.mark() == 2


def test_schema_evolution_adds_columns_without_dropping_or_retyping(store, batch):
    table = store.table("paid")
    table.append(batch([(1, "a", "x")]))
    table.append(
        batch(
            [(1, "a", 7, 7), (2, "b", 8, 8)],
            f"{KEY_COLUMNS_SCHEMA}, value bigint, n bigint",
        )
    )
    table.append(batch([(3, "c")], KEY_COLUMNS_SCHEMA))
    expected = [(1, "a", "x", None), (2, "b", "8", 8), (3, "c", None, None)]
    assert collect_rows(table.read(), *COLUMNS, "n") == expected


def test_append_normalizes_column_names_and_types(spark, store):
    input_df = spark.sql(
        f"""SELECT '7' AS Block_Number, 5 AS ` Hash `, {MAX_UINT64}BD AS blockNumber,
                   true AS `From`, 3 AS window, 1.5D AS fee, array(1, 2) AS list, X'AB' AS raw,
                   DATE '2025-03-01' AS day, TIMESTAMP_NTZ '2025-03-01 00:00:00' AS time"""
    )
    store.table(" Paid ").append(input_df)
    stored_df = store.table("paid").read()
    assert stored_df.toArrow().to_pylist() == [
        {
            "block_number": 7,
            "hash": "5",
            "blocknumber": Decimal(MAX_UINT64),
            "from": True,
            "window": "3",
            "fee": 1.5,
            "list": "[1,2]",
            "raw": "0xab",
            "day": "2025-03-01",
            "time": dt.datetime(2025, 3, 1, tzinfo=dt.UTC),
            "block_bucket": 0,
        }
    ]


def test_append_rejects_invalid_keys_and_colliding_column_names(store, batch):
    with pytest.raises(RejectedBatchError, match="null key"):
        store.table("paid").append(batch([(1, "a", "x"), (2, None, "y")]))
    with pytest.raises(RejectedBatchError, match="valblspubkey"):
        store.table("staked").append(batch([(1, "a", "x")]))
    with pytest.raises(ValueError, match="collide"):
        store.table("paid").append(
            batch([(1, "a", "x")]).withColumnRenamed("value", "HASH ")
        )
    assert store.table_names() == []


def test_block_range_read_prunes_partitions(store, batch):
    table = store.table("paid")
    table.append(batch([(99_999, "a", "x"), (100_000, "a", "y"), (250_000, "a", "z")]))
    assert {f"block_bucket={bucket}" for bucket in range(3)} <= set(
        table.folder.names()
    )
    range_df = table.read(100_000, 199_999)
    assert collect_rows(range_df, "value") == [("y",)]
    assert {Path(file).parent.name for file in range_df.inputFiles()} == {
        "block_bucket=1"
    }


def test_skewed_partition_is_written_by_multiple_tasks(
    store, batch, spread_out, monkeypatch
):
    monkeypatch.setattr(blocks, "MOST_ROWS_PER_LANE", 10)
    table = store.table("paid")
    table.append(batch([(1 if n < 90 else 100_000, str(n), "x") for n in range(100)]))
    file_counts = Counter(Path(file).parent.name for file in table.read().inputFiles())
    assert file_counts["block_bucket=0"] > 2 and file_counts["block_bucket=1"] == 1
    assert table.read().count() == 100


def test_watermark_does_not_advance_until_failed_append_is_retried(
    store, batch, failing_save
):
    table = store.table("paid")
    table.append(batch([(1, "a", "x")]))
    with failing_save("paid", nth=2), pytest.raises(OSError):
        table.append(batch([(9, "a", "z")]))
    assert table.read().count() == 2 and table.mark() == 1
    table.append(batch([(0, "a", "fetched again")]))
    assert table.mark() == 1
    assert table.append(batch([(5, "a", "y"), (9, "a", "z")])) == 1
    assert table.mark() == 9


def test_append_does_not_commit_orphaned_task_files(store, batch, failing_save):
    table = store.table("paid")
    with failing_save("paid", nth=2), pytest.raises(OSError):
        table.append(batch([(1, "a", "x")]))
    for attempt in (0, 1):
        task_dir = Path(
            table.folder.path,
            f"_temporary/{attempt}/task_1_0001_m_000000/block_bucket=0",
        )
        task_dir.mkdir(parents=True)
        pq.write_table(
            pa.table([[2], ["b"], ["y"]], COLUMNS), task_dir / "part-0.parquet"
        )
    table.append(batch([(1, "a", "x"), (2, "b", "y")]))
    assert collect_rows(table.read(), *COLUMNS) == [(1, "a", "x"), (2, "b", "y")]


def test_added_since_returns_rows_appended_after_version(store, batch):
    table = store.table("paid")
    table.append(batch([(9, "a", "x"), (100_000, "a", "x")]))
    version = table.version()
    table.append(batch([(1, "late", "y"), (9, "a", "again")]))
    assert collect_rows(table.added_since(version), *COLUMNS) == [(1, "late", "y")]
    assert all(
        "block_bucket=0" in file for file in table.added_since(version).inputFiles()
    )
    assert table.added_since(table.version()).isEmpty() and table.has_only_grown_since(
        version
    )


def test_remove_atomically_rewrites_only_affected_partitions(
    spark, store, batch, failing_save
):
    table = store.table(L1_TRANSACTIONS)
    block_numbers = [1, 2, 3, 100_000, 200_000]
    table.append(batch([(block, "a", "x") for block in block_numbers]))
    version = table.version()
    unaffected_files = table.read(200_000).inputFiles()
    with failing_save(L1_TRANSACTIONS), pytest.raises(OSError):
        table.remove(batch([(1, "a", None)]))
    assert table.read().count() == len(block_numbers)

    table.remove(batch([(1, "a", None), (100_000, "a", None)]))
    table.append(batch([(1, "a", "back"), (3, "a", "again")]))
    table.remove(batch([(2, "a", None)]))
    table.append(batch([(4, "a", "new")]))
    expected = [(1, "back"), (3, "x"), (4, "new"), (200_000, "x")]
    assert collect_rows(table.read(), "block_number", "value") == expected
    assert read_table(spark, store.folder.path, L1_TRANSACTIONS).count() == len(
        expected
    )
    assert table.read(200_000).inputFiles() == unaffected_files
    assert not table.has_only_grown_since(version)


def test_state_read_lists_directory_only_if_pointer_is_invalid(store, monkeypatch):
    for version in range(1, 6):
        TableState(store.folder).save({"number": version})
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        assert TableState(store.folder).read() == {"number": 5}
    for invalid_pointer in ("", "3", "9"):
        (store.folder / "_state").overwrite_text("latest", invalid_pointer)
        assert TableState(store.folder).read() == {"number": 5}


def test_lookup_scans_few_pages_of_large_index(spark, store, configure, monkeypatch):
    def make_keys(count):
        return spark.range(count).selectExpr("md5(string(id)) AS key")

    index = store.index("keys", "key")
    index.replace(make_keys(400_000))
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = filter_by_values(index.read(), make_keys(25), "key")
    assert collect_rows(matched_df) == collect_rows(make_keys(25))
    assert count_scanned_rows(matched_df) < 2 * 25 * derived.ROWS_PER_PAGE
    monkeypatch.setattr(joins, "MOST_PUSHED_VALUES", 24)
    assert collect_rows(
        filter_by_values(index.read(), make_keys(25), "key")
    ) == collect_rows(matched_df)


def test_untrusted_table_names_cannot_escape_store_directory(store, batch):
    table_names = sorted(["", "..", "../x", "_state", "a b+c%", "~x", "é*"])
    for name in table_names:
        store.table(name).append(batch([(1, "a", name)]))
        assert collect_rows(store.table(name).read(), "value") == [(name,)]
    assert store.table_names() == table_names
    assert store.folder.names() == ["tables"]


def test_snapshot_is_visible_only_after_publish(spark, store):
    table = store.derived("totals")
    first_snapshot_df = table.replace(spark.range(1), cycle=1)
    draft = table.draft(spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(1).selectExpr("id + int(raise_error('made to fail')) AS id")
        )
    assert Store(spark, store.folder.path).derived("totals").read().count() == 1
    table.publish(draft, cycle=2)
    assert (table.read().count(), table.note("cycle"), first_snapshot_df.count()) == (
        2,
        2,
        1,
    )


def test_cleanup_removes_only_old_versions_from_current_run(spark, store, monkeypatch):
    monkeypatch.setattr(derived, "KEPT_FOR_READERS", 1)
    previous_run_df = (
        Store(spark, store.folder.path).derived("totals").replace(spark.range(7))
    )
    table = store.derived("totals")
    for row_count in range(4):
        table.replace(spark.range(row_count))
    assert sum(name.startswith("version") for name in table.folder.names()) == 3
    assert len(table.unused_folders()) == 2
    assert previous_run_df.count() == 7


def test_upserts_match_in_memory_reference(store, batch):
    rng = random.Random(0)
    table = store.derived("totals")
    expected = {
        str(key): [(key, str(key), rng.randbytes(20).hex())] for key in range(150)
    }
    table.replace(batch([row for rows in expected.values() for row in rows]))
    layer_counts = set()
    for cycle in range(9):
        key_a, key_b, *deleted_keys = rng.sample([None, "0", "1", "2", "new"], 4)
        updates = {key_a: [(cycle, key_a, "a")] * 2, key_b: [(cycle, key_b, None)]}
        deletes_df = batch([(0, key, None) for key in (*deleted_keys, key_b)])
        table.upsert(
            batch(updates[key_a] + updates[key_b]), ["hash"], remove=deletes_df
        )
        expected = {
            key: rows for key, rows in expected.items() if key not in deleted_keys
        } | updates
        assert collect_rows(table.read()) == collect_rows(
            batch(sum(expected.values(), []))
        )
        layer_counts.add(len({Path(file).parent for file in table.read().inputFiles()}))
    assert layer_counts == {1, 2}


def test_intermediate_results_are_staged_in_shared_folder(spark):
    assert new_scratch_folder(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with staged(spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
