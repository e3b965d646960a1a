"""Test that streaming results match batch results across arrival orders, crashes and restarts."""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cabstand.schemas import PICKUP_TIME
from cabstand.storage.lake import Table
from cabstand.streaming import ingest, queries, runner
from tests.builders import (
    CSV_HEADER,
    row_multiset,
    make_csv_record,
    rows,
    count_scanned_rows,
    write_error_page,
    write_text,
)

NUM_DELIVERIES = 3


def write_delivery(source_dir: Path, landing_dir: Path, delivery_index: int) -> None:
    """Copy one delivery's subset of each table. Trips are assigned randomly, CSV files are never
    split, and the older version of a reissued file arrives both before and after the newer one.
    """
    rng = random.Random(5)
    partitioners = {
        "trips": lambda row: rng.randrange(NUM_DELIVERIES),
        "trip_reissues": lambda row: rng.choice(
            [1 if row["issued_at"].month == 9 else 0, 2]
        ),
        "trip_csv_lines": lambda row: len(row["file_name"]) % NUM_DELIVERIES,
    }
    for path in sorted(source_dir.iterdir()):
        table, assign_delivery = pq.read_table(path), partitioners.get(
            path.stem, lambda row: 0
        )
        subset = table.filter(
            [assign_delivery(row) == delivery_index for row in table.to_pylist()]
        )
        (landing_dir / path.name).mkdir(exist_ok=True)
        pq.write_table(
            subset, landing_dir / path.name / f"part-{delivery_index}.parquet"
        )


def crash_after_next_write(monkeypatch):
    original_write = Table.replace_partitions

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(Table, "replace_partitions", write_and_crash)


def test_small_batch_prunes_state_table_scan(spark, lake):
    pickup_time = F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        F.col("id") % 60
    )
    history_df = runner.with_pickup_dates(
        spark.range(1_000_000).select(pickup_time.alias(PICKUP_TIME))
    )
    state_table = runner.get_state_table(lake, "memory")
    runner.append_state(state_table, history_df, batch_id=0)

    batch_df = history_df.filter("pickup_date = '2024-02-10'")
    prior_state_df = runner.read_prior_state(state_table, batch_df, batch_id=1)
    assert prior_state_df.count() == batch_df.count()
    assert count_scanned_rows(prior_state_df.select("pickup_date")) < 100_000


def test_stream_records_rejected_csv_files_and_continues(lake, downloads):
    conversion = ingest.CsvConversion(lake)
    write_text(
        downloads / "a 50%25.csv.gz", [CSV_HEADER, make_csv_record(), make_csv_record()]
    )
    write_error_page(downloads / "b.csv.gz")
    conversion.start_on_folder(str(downloads)).result()

    write_text(downloads / "c.csv", [CSV_HEADER, make_csv_record()])
    write_text(downloads / "d.csv", [CSV_HEADER, make_csv_record(), "1,2"])
    ingested_df = conversion.start_on_folder(str(downloads)).result()
    assert row_multiset(ingested_df, "file_name") == {"a 50%25.csv.gz": 2, "c.csv": 1}
    assert row_multiset(conversion.refusals(), "file_name", "verdict") == {
        ("b.csv.gz", "bad_archive"): 1,
        ("d.csv", "bad_record"): 1,
    }
