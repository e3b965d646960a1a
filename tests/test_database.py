"""Tests for database loads, using an embedded Derby database in the test session's process."""

import dataclasses
import math
from pathlib import Path
from unittest.mock import Mock

import pytest

from cabstand.errors import RowCountMismatch, SourceError
from cabstand.operators.frames import create_local_df
from cabstand.schemas import FILE_LINE
from cabstand.session import using_settings
from cabstand.sources import csv
from cabstand.storage.database import CONNECTIONS_SETTING, Database
from tests.builders import (
    row_multiset,
    rows,
    write_text,
)


def make_numbers_df(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "n long")


def simulate_duplicate_writes(monkeypatch, times):
    """Duplicate the first ``times`` appends to simulate tasks that are retried after committing."""
    original_write = Database._write
    remaining = iter(range(times))

    def write_twice(database, source, table, mode):
        original_write(database, source, table, mode)
        if mode == "append" and next(remaining, None) is not None:
            original_write(database, source, table, mode)

    monkeypatch.setattr(Database, "_write", write_twice)


def test_commit_size_is_bounded_and_only_duplicated_chunk_is_retried(
    spark, database, monkeypatch
):
    database, original_write, commit_sizes = (
        dataclasses.replace(database, chunk_rows=10),
        Database._write,
        [],
    )

    def record_commit(database, source, table, mode):
        commit_sizes.extend([source.count()] * (mode == "append"))
        original_write(database, source, table, mode)

    monkeypatch.setattr(Database, "_write", record_commit)
    simulate_duplicate_writes(monkeypatch, times=1)
    assert database.replace("t", make_numbers_df(spark, *[1, 2] * 20).coalesce(1)) == 40
    assert commit_sizes == [10] * 6
    assert row_multiset(database.read_table("t")) == {1: 20, 2: 20}


def test_rejects_infinite_values_before_modifying_table(spark, database):
    database.replace("t", make_numbers_df(spark, 1))
    with pytest.raises(SourceError, match="infinite"):
        database.replace(
            "t", create_local_df(spark, [(1.0,), (-math.inf,)], "n double")
        )
    assert row_multiset(database.read_table("t")) == {1: 1}


def test_connection_count_is_configurable(spark):
    with using_settings(spark, {CONNECTIONS_SETTING: "3"}):
        database = Database.at(spark)
    database.replace("t", make_numbers_df(spark, 1, 2, None))
    assert database.read_table("t").rdd.getNumPartitions() == 3


def test_append_cleans_up_after_interrupted_append(spark, database, monkeypatch):
    database.replace("t", make_numbers_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Database, "_drop_chunk_numbers", Mock(side_effect=SystemExit))
        database.append("t", make_numbers_df(spark, 2))
    database.append("t", make_numbers_df(spark, 2))
    assert row_multiset(database.read_table("t")) == {1: 1, 2: 1}


def test_append_is_atomic(spark, database, monkeypatch):
    database.replace("t", make_numbers_df(spark, 1))
    assert database.append("t", make_numbers_df(spark, 1, 2)) == 2
    simulate_duplicate_writes(monkeypatch, times=99)
    with pytest.raises(RowCountMismatch):
        database.append("t", make_numbers_df(spark, 3))
    assert row_multiset(database.read_table("t")) == {1: 2, 2: 1}


@pytest.mark.parametrize("connections", [1, 2, 7])
def test_partitioned_read_fetches_each_row_exactly_once(spark, database, connections):
    values = [None, -(2**63), 2**63 - 1, *range(-20, 20)]
    database = dataclasses.replace(database, connections=connections, batch_size=3)
    database.replace("t", make_numbers_df(spark, *values))
    result = database.query('SELECT "n" FROM t;', split_by="n")
    assert result.rdd.getNumPartitions() == connections
    assert row_multiset(result) == dict.fromkeys(values, 1)
