from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabstand.plans.compaction import compact
from cabstand.schemas import TRIP_WITH_SOURCE
from cabstand.storage.lake import Table
from tests.builders import row_multiset, list_data_files, make_df, rows, make_trip


@pytest.fixture
def table(spark, lake):
    """Create a table with three partitions: five 2-row files, one 9-row file and one 3-row file."""
    table = lake.table("t", ["source_file"])
    for partition, row_count in [*[("small", 2)] * 5, ("large", 9), ("tidy", 3)]:
        trips = [
            make_trip(source_file=partition, minutes=minutes)
            for minutes in range(row_count)
        ]
        table.append(make_df(spark, trips, TRIP_WITH_SOURCE).coalesce(1))
    table.register(TRIP_WITH_SOURCE)
    return table


def test_compaction_skips_compact_partitions_and_is_idempotent(lake, table):
    rows_before = row_multiset(lake.read("t"))
    compact_files = list_data_files(table.partition_path("tidy"))
    assert sorted(rows(compact(table, TRIP_WITH_SOURCE, max_rows=4))) == [
        ("large", 1, 3, 9, 135.0),
        ("small", 5, 3, 10, 150.0),
        ("tidy", 1, 1, 3, 45.0),
    ]
    files = list_data_files(lake.root)
    assert (
        max(pq.read_metadata(path).num_rows for path in files) == 4 and len(files) == 7
    )
    assert row_multiset(lake.read("t")) == rows_before and compact_files <= files

    compact(table, TRIP_WITH_SOURCE, max_rows=4)
    assert list_data_files(lake.root) == files


def test_restores_partition_lost_during_interrupted_swap(
    lake, table, monkeypatch, tmp_path
):
    rows_before = row_multiset(lake.read("t"))

    def fail_during_swap(*_):
        Path(table.partition_path("small")).rename(tmp_path / "lost")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "replace_partitions", fail_during_swap)
        compact(table, TRIP_WITH_SOURCE, max_rows=4)
    assert row_multiset(
        compact(table, TRIP_WITH_SOURCE, max_rows=4), "files_after"
    ) == {3: 2, 1: 1}
    assert row_multiset(lake.read("t")) == rows_before
