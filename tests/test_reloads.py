"""Tests that successive jobs on one ledger lose no data and that full runs load each record exactly once."""

import json
import re

import pytest
from pyspark.errors import StreamingQueryException

from snapledger import Ledger
from snapledger.streaming import deliveries
from tests.support.rows import (
    make_history_fact,
    make_history_row,
    make_landing_file,
    make_lines,
    make_source_file,
    voter,
    make_zip_archive,
)
from tests.support.tables import collect_sorted_tuples

LINES = make_lines(2, "K1\tOAK", "K2\tASH", "short", "K3\tELM")
FILES = [
    make_source_file(1, filename="roll.txt", file_status=2),
    make_source_file(2, "ncid\tlast_name", filename="roll.txt"),
]


def test_download_is_loaded_on_retry_after_transient_read_failure(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "downloads").mkdir()
    download_path = tmp_path / "downloads/a.zip"
    archive_bytes = make_zip_archive(("roll.txt", b"ncid\nK1"))
    original_land = deliveries.land
    download_path.write_bytes(archive_bytes)
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    def land_with_missing_file(draft, discovered_files):
        download_path.unlink()
        return original_land(draft, discovered_files)

    monkeypatch.setattr(deliveries, "land", land_with_missing_file)
    with pytest.raises(StreamingQueryException):
        deliveries.watch_downloads(ledger, str(download_path.parent)).awaitTermination()
    monkeypatch.undo()
    download_path.write_bytes(archive_bytes)
    deliveries.watch_downloads(ledger, str(download_path.parent)).awaitTermination()
    ledger.refresh()
    assert (
        collect_sorted_tuples(ledger.read("voters"), "ncid") == [("K1",)]
        and ledger.read("corrupt_archives").isEmpty()
    )


@pytest.fixture
def delivery(tables):
    header = "ncid\telection_desc\telection_lbl\tcounty_id\tvoted_county_id\n"
    votes_tsv = header + "".join(
        f"{ncid}\tSPRING\t5/15/2018\t7\t7\n"
        for ncid in ("K1", "K2", "K2", "K9", "", "K3")
    )
    return tables(
        landing_files=[
            make_landing_file(
                1,
                "votes.zip",
                make_zip_archive(("votes.txt", votes_tsv.encode())),
                data_file_kind="history",
                county_num=7,
            ),
            make_landing_file(
                2,
                "roll.zip",
                make_zip_archive(
                    ("a.txt", b"ncid\tage\nK1\t5\nK2\t6\nK2\t6\n\t7\nK4"),
                    ("b.txt", b""),
                ),
            ),
        ],
        source_files=[
            make_source_file(8, data_file_kind="history"),
            make_source_file(9),
        ],
        history_rows=[make_history_row(8, 1, "K1", "AUTUMN")],
        voters=[voter(1, "K1", {})],
        voter_history=[make_history_fact(1, "K3", "SPRING")],
    )
