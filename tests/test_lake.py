from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.errors import CabstandError
from cabstand.operators.frames import create_local_df
from cabstand.storage import scratch
from cabstand.storage.lake import Lake
from cabstand.storage.merge import Journal, merge
from tests.builders import row_multiset, list_data_files

SCHEMA = (
    StructType().add("part", "string").add("key", "integer").add("value", "integer")
)


@pytest.fixture
def entries(spark):
    return lambda *records: create_local_df(spark, records, SCHEMA)


@pytest.mark.parametrize("partition_by", [[], ["part"], ["part", "key"]])
def test_replace_overwrites_all_rows(lake, entries, partition_by):
    lake.store("t", entries(("a", 1, 1), ("b/c=d", 2, 2), (None, 3, 3)), partition_by)
    assert row_multiset(lake.store("t", entries(("a", 4, 4)), partition_by)) == {
        ("a", 4, 4): 1
    }
    assert lake.store("t", entries(), partition_by).isEmpty()


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_replace_preserves_existing_rows(lake, entries, partition_by):
    lake.store("t", entries(("a", 1, 1)), partition_by)
    failing_expr = F.when(F.col("key") == 3, F.raise_error("task failed")).otherwise(
        F.col("value")
    )
    failing_df = (
        entries(("a", 2, 2), ("b", 3, 3))
        .repartition(2)
        .withColumn("value", failing_expr)
    )
    with pytest.raises(PySparkException, match="task failed"):
        lake.store("t", failing_df, partition_by)
    assert row_multiset(lake.read("t"), *SCHEMA.names) == {("a", 1, 1): 1}


def test_replace_preserves_non_table_files(lake, entries):
    table = lake.table("t", ["part"])
    table.replace(entries(("a", 1, 1)))
    notes_path = Path(table.path, "_notes.txt")
    notes_path.write_text("keep me")
    table.replace(entries(("b", 2, 2)))
    assert notes_path.exists()


def test_replace_partitions_clears_only_covered_partitions(lake, entries):
    table = lake.table("t", ["part"])
    table.replace(entries(("a", 1, 1), ("b:%", 2, 2), (None, 3, 3), ("d", 4, 4)))
    files_before = list_data_files(table.partition_path("d"))
    table.replace_partitions(entries(("a", 5, 5)), covering=["a", "b:%", None])
    assert row_multiset(table.read(SCHEMA), "key") == {4: 1, 5: 1}
    assert list_data_files(table.partition_path("d")) == files_before


def test_drop_namespace_preserves_data_files(spark, lake, entries):
    lake.store("t", entries(("a", 1, 1)))
    spark.sql(f"DROP NAMESPACE {lake.namespace} CASCADE")
    assert lake.table("t").read(SCHEMA).count() == 1


def test_store_does_not_overwrite_managed_table(lake, entries):
    lake.create_namespace()
    entries(("a", 1, 1)).write.saveAsTable(lake.qualified("t"))
    with pytest.raises(CabstandError, match="not an external table"):
        lake.store("t", entries(("b", 2, 2)))
    assert row_multiset(lake.read("t")) == {("a", 1, 1): 1}


def test_scratch_lake_is_under_checkpoint_dir(spark):
    assert Lake.at(spark).root.startswith(scratch.get_checkpoint_dir(spark))


def test_checkpoint_dir_falls_back_to_warehouse():
    mock_spark = Mock(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert (
        scratch.get_checkpoint_dir(mock_spark) == "hdfs:///warehouse/cabstand-scratch"
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_overwrite_preserves_catalog_entry_and_clears_statistics(
    spark, lake, entries, partition_by
):
    def describe_table():
        return spark.sql(f"DESCRIBE EXTENDED {lake.qualified('t')} AS JSON").first()[0]

    lake.store("t", entries(("a", 1, 1)), partition_by)
    spark.sql(f"COMMENT ON TABLE {lake.qualified('t')} IS 'still here'")
    spark.sql(f"ANALYZE TABLE {lake.qualified('t')} COMPUTE STATISTICS")
    assert row_multiset(lake.store("t", entries(("b", 2, 2)), partition_by)) == {
        ("b", 2, 2): 1
    }
    assert "still here" in describe_table() and "num_rows" not in describe_table()
    assert row_multiset(
        lake.store("t", entries(("c", 3, 3)).drop("key"), partition_by)
    ) == {("c", 3): 1}


def test_merge_inserts_updates_and_deletes(lake, entries):
    table = lake.table("t", ["part"])
    table.replace(entries(("a", 1, 1), ("a", None, 2), (None, 3, 3), ("c", 4, 4)))
    files_before = list_data_files(table.partition_path("c"))
    changes_df = entries(("a", None, 20), ("d", 5, 5), (None, 3, None))
    merge(
        table,
        changes_df.withColumn("deleted", F.col("value").isNull()),
        ["part", "key"],
    )
    assert row_multiset(table.read(SCHEMA), "value") == {1: 1, 20: 1, 4: 1, 5: 1}
    assert list_data_files(table.partition_path("c")) == files_before


def test_journal_recovers_interrupted_merge(lake, entries):
    table = lake.table("t", ["part"])
    journal = Journal(lake.path("journal"), batch_id=7)
    table.replace(entries(("a", 1, 1), ("a", 2, 2)))
    merge(table, entries(("a", 1, 11)), ["key"], journal)
    table.replace(entries())
    merge(table, entries(("a", 1, 10)), ["key"], journal)
    assert row_multiset(table.read(SCHEMA), "value") == {11: 1, 2: 1}
