"""Tests that streaming results match the batch jobs regardless of micro-batch boundaries and restarts."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snapledger import Ledger
from snapledger.sources.ledger import Tables
from snapledger.statements import load_statement
from snapledger.streaming.batches import start_ledger_stream, read_inbox, read_listing
from snapledger.streaming.changes import watch_feed, watch_group_counts
from snapledger.streaming.deliveries import (
    watch_archives,
    watch_deliveries,
    watch_downloads,
)
from tests.support.rows import make_change, voter, make_zip_archive
from tests.support.sequential import classify_archives
from tests.support.tables import (
    assert_tables_equal,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


class FailingLedger(Ledger):
    """Ledger that fails once just before publishing its first version and once just after publishing its second."""

    def __init__(self, *args):
        super().__init__(*args)
        self.attempts = count(1)

    def _publish(self, txn):
        attempt = next(self.attempts)
        if attempt != 1:
            super()._publish(txn)
        if attempt in (1, 3):
            raise OSError("the cluster went away")


@pytest.fixture
def stream(spark, odd_dir, tmp_path):
    """Return a function that streams a table's rows, one micro-batch per filter, with two injected failures."""

    def run_stream(start_query, table, batch_filters, seed_table_names=()):
        seed_tables = Tables(
            spark,
            {name: [f"{odd_dir}/{name}.parquet"] for name in seed_table_names},
            {},
        )
        ledger = FailingLedger(spark, str(tmp_path / "ledger"), seed_tables)
        inbox_dir = tmp_path / "inbox"
        for batch_index, condition in enumerate(batch_filters):
            (inbox_dir / str(batch_index)).mkdir(parents=True)
            pq.write_table(
                run_sql(odd_dir, f"FROM {table} WHERE {condition}"),
                inbox_dir / f"{batch_index}/rows.parquet",
            )
            if batch_index < 2:
                with pytest.raises(StreamingQueryException, match="went away"):
                    start_query(
                        ledger, read_inbox(spark, str(inbox_dir), table)
                    ).awaitTermination()
            start_query(
                ledger, read_inbox(spark, str(inbox_dir), table)
            ).awaitTermination()
        ledger.refresh()
        assert ledger.version == len(batch_filters)
        return ledger

    return run_stream


def test_streamed_archives_are_registered_exactly_once(stream, odd_dir):
    ledger = stream(
        watch_archives,
        "landing_files",
        ["landing_id IN (5, 1, 2)", "landing_id NOT IN (5, 1, 2)"],
        ["source_files"],
    )
    classified_archives = classify_archives(
        read_rows(odd_dir, "landing_files"), read_rows(odd_dir, "source_files")
    )
    expected = sorted(
        (row["landing_id"], name, len(data))
        for row, _, members in classified_archives
        for name, data in members.items()
    )
    assert (
        collect_sorted_tuples(
            ledger.read("archive_members"), "landing_id", "member", "size_bytes"
        )
        == expected
    )


OUT_OF_ORDER_BATCH_FILTERS = [
    "year(snapshot_dt) > 2016",
    "year(snapshot_dt) <= 2016 AND change_id % 2 = 0",
    "year(snapshot_dt) <= 2016 AND change_id % 2 = 1",
]


def test_late_changes_correct_the_streamed_feed(stream, odd_dir):
    feed_df = (
        stream(watch_feed, "voter_changes", OUT_OF_ORDER_BATCH_FILTERS)
        .read("feed")
        .drop("field")
    )
    assert_tables_equal(
        feed_df.toArrow(), run_sql(odd_dir, load_statement("latest_status_changes"))
    )


def test_late_changes_do_not_move_voters_to_stale_groups(stream, odd_dir):
    counts_df = stream(
        watch_group_counts, "voter_changes", OUT_OF_ORDER_BATCH_FILTERS
    ).read("group_counts")
    assert_tables_equal(
        counts_df.toArrow(), run_sql(odd_dir, load_statement("group_counts"))
    )


def test_downloads_are_ingested_from_zip_files_to_facets_across_restarts(
    spark, tmp_path
):
    rolls_dir = tmp_path / "rolls"
    ballots_dir = tmp_path / "ballots"
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    rolls_dir.mkdir()
    ballots_dir.mkdir()
    first_zip, second_zip = (
        make_zip_archive(("roll.txt", b"ncid\tparty_cd\nK1\t" + party))
        for party in (b"DEM", b"UNA")
    )
    for new_files in (
        {"a.zip": first_zip, "cut.zip": second_zip[:-30]},
        {"a again.zip": first_zip, "b.zip": second_zip},
    ):
        for name, content in new_files.items():
            (rolls_dir / name).write_bytes(content)
        watch_downloads(ledger, str(rolls_dir)).awaitTermination()
    votes_tsv = b"ncid\telection_desc\telection_lbl\tcounty_id\tvoted_county_id\nK1\tSPRING\t5/15/2018\t7\t7"
    (ballots_dir / "votes.zip").write_bytes(make_zip_archive(("votes.txt", votes_tsv)))
    watch_downloads(ledger, str(ballots_dir), kind="history").awaitTermination()

    ledger.refresh()
    assert collect_sorted_tuples(
        ledger.read("voter_changes"), "file_id", "op_code"
    ) == [(1, "A"), (2, "M")]
    assert collect_sorted_tuples(ledger.read("facets"), "ncid", "party_cd") == [
        ("K1", "UNA")
    ]
    assert collect_sorted_tuples(
        ledger.read("voter_history"), "file_id", "voter_ncid"
    ) == [(3, "K1")]
    assert ledger.read("corrupt_archives").count() == 1


@pytest.mark.parametrize("batch_sizes", [[8], [3, 5]])
def test_mixed_voter_and_history_files_load_identically_across_batch_sizes_and_failures(
    spark, tables, tmp_path, batch_sizes
):
    def make_roll_zip(*lines: str) -> bytes:
        return make_zip_archive(
            ("roll.txt", "\n".join(["ncid\tparty_cd", *lines]).encode())
        )

    def make_history_zip(*votes: str) -> bytes:
        header = "ncid\telection_desc\telection_lbl\tcounty_id\tvoted_county_id"
        return make_zip_archive(
            (
                "votes.txt",
                "\n".join(
                    [header, *(f"{vote}\t5/15/2018\t7\t7" for vote in votes)]
                ).encode(),
            )
        )

    pending_files = enumerate(
        [
            ("Roll_7.zip", make_roll_zip("K1\tDEM")),
            ("ballots_7.zip", make_history_zip("K0\tSPRING", "K1\tSPRING")),
            ("roll_7.zip", make_roll_zip("K1\tDEM")),
            ("ballots_all.zip", make_history_zip("K1\tSPRING", "K1\tFALL", "K2\tFALL")),
            ("roll_8.zip", b""),
            ("_partial.zip", b"x"),
            ("snapshot_2018.zip", make_roll_zip("K0\tUNA", "K2\tDEM")),
            ("roll_9.zip", make_roll_zip("K3\tDEM")[:-30]),
        ],
        start=1,
    )
    saved_counts = [
        {"saved_id": 1, "qs_filters": '{"party_cd": "DEM"}', "voter_count": 99}
    ]
    ledger = FailingLedger(
        spark,
        tables(voters=[voter(1, "K0", {"party_cd": "DEM"})], saved_counts=saved_counts),
    )
    for batch_size in batch_sizes:
        for _, (mtime, (name, content)) in zip(range(batch_size), pending_files):
            (tmp_path / f"downloads/{mtime}").mkdir(parents=True)
            (tmp_path / f"downloads/{mtime}/{name}").write_bytes(content)
            os.utime(tmp_path / f"downloads/{mtime}/{name}", (mtime, mtime))
        with pytest.raises(StreamingQueryException, match="went away"):
            watch_deliveries(ledger, str(tmp_path / "downloads")).awaitTermination()
        watch_deliveries(ledger, str(tmp_path / "downloads")).awaitTermination()

    ledger.refresh()
    files = collect_sorted_tuples(
        ledger.read("source_files"),
        "file_id",
        "data_file_kind",
        "county_num",
        "file_status",
    )
    assert files == [
        (1, "history", 7, 2),
        (2, "voter", 7, 2),
        (3, "history", None, 2),
        (4, "voter", None, 2),
    ]
    changes = collect_sorted_tuples(
        ledger.read("voter_changes"), "file_id", "ncid", "op_code"
    )
    assert changes == [(2, "K1", "A"), (4, "K0", "M"), (4, "K2", "A")]
    facts = collect_sorted_tuples(
        ledger.read("voter_history"), "file_id", "ncid", "voter_ncid"
    )
    assert facts == [(1, "K0", "K0"), (1, "K1", None), (3, "K1", "K1"), (3, "K2", None)]
    assert collect_sorted_tuples(ledger.read("saved_counts"), "voter_count") == [(2,)]
    assert [
        ledger.read(name).count()
        for name in ("corrupt_archives", "unrecognised_archives", "facets")
    ] == [2, 2, 3]


def test_batch_is_retried_after_concurrent_commit(spark, tmp_path):
    write_tables(tmp_path / "inbox/first", voters=[voter(1, "K1", None)])
    location = write_tables(
        tmp_path / "ledger", voter_changes=[make_change(1, "K1", "A", {})]
    )
    attempts = count(1)

    def process_batch(txn, batch_df):
        if next(attempts) == 1:
            with Ledger(spark, location).transaction() as concurrent_txn:
                concurrent_txn.clear("voter_changes")
        txn.append("voters", batch_df)

    start_ledger_stream(
        Ledger(spark, location),
        "voters",
        read_inbox(spark, str(tmp_path / "inbox"), "voters"),
        process_batch,
        None,
    ).awaitTermination()
    ledger = Ledger(spark, location)
    assert (
        ledger.version,
        ledger.read("voters").count(),
        ledger.read("voter_changes").count(),
    ) == (2, 1, 0)


def test_recursive_listing_uses_bounded_task_count_across_restarts(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    tracker = spark.sparkContext.statusTracker()
    original_conf, batches = spark.conf.getAll, []

    def process_batch(_, batch_df):
        batches.append(collect_sorted_tuples(batch_df, "length"))

    for sizes in (range(1, 401), range(401, 451)):
        for size in sizes:
            (tmp_path / f"downloads/{size}").mkdir(parents=True)
            (tmp_path / f"downloads/{size}/roll_7.zip").write_bytes(bytes(size))
        listing_df = read_listing(spark, str(tmp_path / "downloads"), recursive=True)
        query = start_ledger_stream(
            ledger, "downloads", listing_df, process_batch, None
        )
        query.awaitTermination()

        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(query.runId)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        max_tasks = max(
            tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
        )
        assert max_tasks <= 2 * spark.sparkContext.defaultParallelism
        assert batches.pop() == [(size,) for size in sizes] and not batches
        assert listing_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_read_listing_accepts_session_with_spark_core_configs(spark, tmp_path):
    session = spark.newSession()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    session.conf.set(reject_core_confs_key, "false")
    session.conf.set("spark.executor.memory", "2g")
    session.conf.unset(reject_core_confs_key)
    assert read_listing(session, str(tmp_path)).columns == [
        "path",
        "modificationTime",
        "length",
    ]
