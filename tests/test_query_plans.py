"""Test that physical plans use operators that scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from cabstand.operators.joins import broadcast_if_small
from cabstand.quality import queries as quality
from cabstand.quality.duplicates import dedupe_trips
from cabstand.quality.previews import get_first_row_positions, preview_csv_files
from cabstand.reports import queries as reports
from cabstand.session import using_settings


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with using_settings(spark, settings):
        yield


def test_previews_apply_limit_before_shuffle(medium):
    for preview_df in (
        get_first_row_positions(medium.trips()),
        preview_csv_files(medium.csv_lines()),
    ):
        assert re.search("WindowGroupLimit.*Partial", get_physical_plan(preview_df))


@pytest.mark.parametrize(
    ("query", "ordered_by", "slice_column"),
    [
        (reports.route_duration_percentiles, "_value", "_slice"),
        (reports.poolable_trips, "_micros", "_slice"),
        (reports.wait_for_next_pickup, "time", "_lane"),
        (reports.peak_concurrent_trips, "at", "minute"),
        (quality.match_refunds, "file_row", "_slice"),
    ],
)
def test_ordered_windows_are_partitioned_by_bucket(
    spark, small_dir, query, ordered_by, slice_column
):
    plan = get_physical_plan(query(spark, small_dir))
    partition_specs = re.findall(
        rf"windowspecdefinition\(([^()]*)\b{ordered_by}#\w+ (?:ASC|DESC)", plan
    )
    assert partition_specs and all(
        f"{slice_column}#" in spec for spec in partition_specs
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    ("text_bytes", "join"), [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, text_bytes, join):
    fact_df = spark.range(100_000).select((F.col("id") % 100).alias("key"))
    lookup_df = fact_df.distinct().withColumn("label", F.lit("x" * text_bytes))
    joined_df = fact_df.join(broadcast_if_small(lookup_df, max_bytes=10_000), "key")
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 100_000


@pytest.mark.parametrize(
    "label", ["name", "array(named_struct('names', map(1, name)))"]
)
def test_small_file_is_not_broadcast_when_decoded_size_exceeds_limit(
    spark, tmp_path, label
):
    names_df = spark.range(20_000, numPartitions=1).withColumn(
        "name", F.lit("x" * 4000)
    )
    names_df.selectExpr("id % 10 AS id", f"{label} AS label").write.parquet(
        str(tmp_path / "lookup")
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000

    lookup_df = broadcast_if_small(spark.read.parquet(str(tmp_path / "lookup")))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "Broadcast" not in get_physical_plan(
            spark.range(10**9).join(lookup_df, "id")
        )


def test_deduplication_uses_hash_aggregate_without_sorting(medium):
    plan = get_physical_plan(dedupe_trips(medium.trips()))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_pickup_wait_scans_trips_once_after_count_and_avoids_sort_merge_join(
    spark, small_dir
):
    plan = get_physical_plan(reports.wait_for_next_pickup(spark, small_dir))
    assert plan.count("trips.parquet") == plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan
