"""Tests for table storage, scratch directories and file ingestion."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playledger.plans import loading
from playledger.sources import scratch
from playledger.sources.arrivals import DeliveryRefused
from playledger.sources.feeds import Feeds
from playledger.sources.tables import StoredTable, TableInFlux
from tests.compare import assert_same_rows, collect_tuples
from tests.feeds import ad, arrow_table, purchase_event, day, write_feeds, game_event


def rows(spark, *pairs: tuple[int, str]):
    return spark.sql(f"VALUES {', '.join(map(str, pairs))}").toDF("part", "value")


def test_partitions_are_replaced_appended_cleared_and_compacted(spark, out_dir):
    table = StoredTable(spark, out_dir, partition_by="part")
    table.replace(rows(spark, (1, "a"), (2, "b"), (3, "c")), {"step": 1})
    table.replace_partitions(rows(spark, (2, "B")), {"other": True}, cleared=[3])
    table.append(rows(spark, (2, "more"), (4, "d")), {"step": 3})

    expected = [(1, "a"), (2, "B"), (2, "more"), (4, "d")]
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.read.parquet(out_dir), "part", "value")
        == expected
    )
    assert collect_tuples(table.read(partitions=[1, 9])) == [(1, "a")]
    assert collect_tuples(table.read_latest()) == [(2, "more"), (4, "d")]

    table.compact([1, 2], most_appends=1)
    assert (collect_tuples(table.read()), len(table.read().inputFiles())) == (
        expected,
        3,
    )
    assert table.notes == {"step": 3, "other": True}


def test_run_expires_only_its_own_old_versions(spark, tmp_path, out_dir):
    StoredTable(spark, out_dir).replace(rows(spark, (0, "earlier run")))
    table = StoredTable(spark, out_dir)
    for version in range(1, 6):
        table.replace(rows(spark, (version, "this run")))
    assert collect_tuples(spark.read.parquet(out_dir)) == [(5, "this run")]
    versions_on_disk = sorted(
        pq.read_table(file)["part"][0].as_py() for file in tmp_path.rglob("*.parquet")
    )
    assert versions_on_disk == [0, 4, 5]
    assert table.superseded_folders() == [
        f"{tmp_path}/_history/out/commit=0000000{commit_id}" for commit_id in (1, 2)
    ]


@pytest.mark.parametrize("stop", ["inherited/part=2", "out/part=2", "inherited/part=3"])
def test_interrupted_commit_fails_reads_until_next_writer_recovers_it(
    spark, out_dir, stopped_at, stop
):
    def open_table(**options) -> StoredTable:
        return StoredTable(spark, out_dir, partition_by="part", **options)

    open_table().replace(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    with stopped_at(stop):
        open_table().replace_partitions(rows(spark, (1, "A"), (2, "B")), cleared=[3])
    with pytest.raises(TableInFlux):
        open_table(read_only=True).read()
    assert (
        collect_tuples(open_table().read())
        == collect_tuples(open_table(read_only=True).read())
        == [(1, "A"), (2, "B")]
    )


def test_task_failure_during_write_preserves_existing_rows(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9, numPartitions=3).selectExpr(
                "if(id < 8, id, raise_error('broken')) AS id"
            )
        )
    assert collect_tuples(table.read()) == [(0,), (1,), (2,)]


def test_reading_missing_table_raises_unless_schema_is_provided(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()
    assert StoredTable(spark, out_dir, schema="id int").read().collect() == []


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.create_scratch_dir(spark).startswith(checkpoint_dir)
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/warehouse"},
        sparkContext=mock_context,
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_dir(mock_spark)


SCHEMA_MISMATCHES = {
    "missing column": lambda table: table.drop_columns("country"),
    "surplus column": lambda table: table.append_column("extra", pa.array([1])),
    "wrong type": lambda table: table.drop_columns("ecpm_usd").append_column(
        "ecpm_usd", pa.array(["1"])
    ),
}


@pytest.mark.parametrize("misfit", SCHEMA_MISMATCHES)
def test_schema_mismatch_in_one_file_fails_entire_load(
    spark, data_dir, out_dir, misfit
):
    write_feeds(data_dir, ad_events=[ad("a", 0)])
    pq.write_table(
        SCHEMA_MISMATCHES[misfit](arrow_table("ad_events", [ad("b", 1)])),
        f"{data_dir}/ad_events.parquet/z z.parquet",
    )
    with pytest.raises(DeliveryRefused):
        loading.load_ad_events(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_empty_input_writes_nothing(spark, empty_data, out_dir):
    loading.load_ad_events(spark, empty_data, out_dir)
    assert not Path(out_dir).exists()


def test_ad_deliveries_load_exactly_once_across_interruptions_and_reruns(
    spark, data_dir, out_dir, stopped_at
):
    write_feeds(
        data_dir, ad_events=[ad("a", 0), ad("a", 0), ad(None, 1, event_date="")]
    )
    loading.load_ad_events(spark, data_dir, out_dir)
    write_feeds(data_dir, ad_events=[ad("b", 50)])
    with stopped_at("ad_events"):
        loading.load_ad_events(spark, data_dir, out_dir)
    for _ in range(2):
        loading.load_ad_events(spark, data_dir, out_dir)
    assert_same_rows(
        Feeds(spark, out_dir).read("ad_events"),
        Feeds(spark, data_dir).read("ad_events"),
    )


def test_empty_or_interrupted_load_preserves_stored_purchases(
    spark, data_dir, empty_data, out_dir, stopped_at
):
    def read_stored_users():
        return collect_tuples(
            Feeds(spark, out_dir).read("iap_events"), "user_pseudo_id"
        )

    write_feeds(data_dir, iap_events=[purchase_event("a", 0)])
    loading.load_iap_events(spark, data_dir, out_dir)
    loading.load_iap_events(spark, empty_data, out_dir)
    write_feeds(data_dir, iap_events=[purchase_event("b", 1)])
    with stopped_at("iap_events"):
        loading.load_iap_events(spark, data_dir, out_dir)
    assert read_stored_users() == [("a",)]
    loading.load_iap_events(spark, data_dir, out_dir)
    assert read_stored_users() == [("a",), ("b",)]


def test_appends_new_files_for_loaded_date_and_rejects_modified_file(
    spark, data_dir, out_dir
):
    for users in ("ab", "cde", "f"):
        loading.load_ad_events(
            spark,
            write_feeds(data_dir, ad_events=[ad(user, 0) for user in users]),
            out_dir,
        )
    assert collect_tuples(
        spark.read.parquet(f"{out_dir}/ad_events"), "user_pseudo_id"
    ) == list(zip("abcdef"))
    pq.write_table(
        arrow_table("ad_events", [ad("x", 0)]),
        next(Path(data_dir, "ad_events.parquet").iterdir()),
    )
    with pytest.raises(DeliveryRefused, match="changed"):
        loading.load_ad_events(spark, data_dir, out_dir)


def test_late_game_events_update_only_affected_shard(
    spark, data_dir, out_dir, stopped_at
):
    nonstandard_shard_events = [
        game_event("a", 1, shard_suffix=suffix)
        for suffix in ("intraday_20180802", "", "a/b [c]")
    ]
    write_feeds(
        data_dir,
        game_events=[
            game_event("a", 0),
            game_event("a", 1),
            *nonstandard_shard_events,
            game_event(None, 0, load_date=day(9)),
        ],
    )
    loading.load_game_shards(spark, data_dir, out_dir, loaded_before=day(5))
    unaffected_files = set(Path(out_dir, "game_events", "events_20180802").iterdir())
    with stopped_at("game_events/events_20180801"):
        loading.load_game_shards(spark, data_dir, out_dir)

    shards_df = loading.load_game_shards(spark, data_dir, out_dir)
    assert collect_tuples(
        shards_df, "shard_suffix", "row_count", "users", "deliveries", "staged_rows"
    ) == [
        ("", 1, 1, 1, 0),
        ("20180801", 2, 1, 2, 1),
        ("20180802", 1, 1, 1, 1),
        ("a/b [c]", 1, 1, 1, 0),
        ("intraday_20180802", 1, 1, 1, 0),
    ]
    assert (
        set(Path(out_dir, "game_events", "events_20180802").iterdir())
        == unaffected_files
    )


@pytest.mark.parametrize("column", ["device", "event_params"])
def test_rejects_file_missing_nested_column(spark, data_dir, out_dir, column):
    write_feeds(data_dir, game_events=[game_event("a", 0)])
    pq.write_table(
        arrow_table("game_events", [game_event("b", 0)]).drop_columns(column),
        f"{data_dir}/game_events.parquet/z",
    )
    with pytest.raises(DeliveryRefused, match=column):
        loading.load_game_shards(spark, data_dir, out_dir)


def test_loads_file_with_same_name_as_feed_directory(spark, data_dir, out_dir):
    loading.load_ad_events(
        spark, write_feeds(data_dir, ad_events=[ad("a", 0)]), out_dir
    )
    pq.write_table(
        arrow_table("ad_events", [ad("b", 1)]),
        f"{data_dir}/ad_events.parquet/ad_events.parquet",
    )
    assert collect_tuples(
        loading.load_ad_events(spark, data_dir, out_dir), "row_count"
    ) == [(1,), (1,)]
