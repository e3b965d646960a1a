import datetime
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cabstand.operators import csv_records
from cabstand.operators.frames import create_local_df
from cabstand.operators.joins import block_skew_join
from cabstand.operators.running import (
    exact_percentiles,
    position_bucket,
    with_running_total,
)
from cabstand.operators.sampling import stratified_sample
from cabstand.operators.timeline import with_next_event
from cabstand.sources.dataset import Dataset
from tests.builders import row_multiset, rows


def test_running_total_accumulates_across_buckets(spark):
    rng = random.Random(2)
    positions = sorted(rng.sample(range(-500_000, 500_000), 300))
    records = [
        (rng.choice("aab"), position, rng.randint(-5, 9)) for position in positions
    ]
    expected = []
    for name in "ab":
        group = [record for record in records if record[0] == name]
        totals = list(itertools.accumulate(value for _, _, value in group))
        expected += [
            (*record, total, totals[-1])
            for record, total in zip(group, totals, strict=True)
        ]

    df = create_local_df(
        spark, records, "name string, at long, value long"
    ).repartition(5)
    result_df = with_running_total(df, "value", ["name"], ["at"], position_bucket("at"))
    assert sorted(rows(result_df)) == expected


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        size: sorted(rng.choice([0.25, rng.lognormvariate(0, 3)]) for _ in range(size))
        for size in (1, 2, 7, 100, 501)
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    records = [(size, value) for size, group in groups.items() for value in group]
    df = create_local_df(spark, records, "size int, value double")
    assert sorted(rows(exact_percentiles(df, "value", ["size"], percentiles))) == [
        (
            size,
            size,
            *[group[math.ceil(p * size / 100) - 1] for p in percentiles.values()],
        )
        for size, group in groups.items()
    ]


def test_csv_parsing_tolerates_predicate_pushdown_to_rejected_lines(spark, awkward_dir):
    lines_df = Dataset(spark, awkward_dir).csv_lines()
    trips_df = csv_records.parse_accepted_trips(
        lines_df, csv_records.validate_files(lines_df)
    )
    assert trips_df.filter("passenger_count = 2").count() == 2


class TestStratifiedSample:
    SIZES = {None: 250, 1: 1, 2: 100, 3: 101, 4: 20_000}

    @pytest.fixture
    def population(self, spark):
        records = [
            (key, rank) for key, size in self.SIZES.items() for rank in range(size)
        ]
        records_with_ids = [(row_id, *record) for row_id, record in enumerate(records)]
        return create_local_df(
            spark, records_with_ids, "id long, stratum int, rank long"
        )

    def test_samples_quota_uniformly_from_each_stratum(self, population):
        sample = stratified_sample(population, "stratum", ["id"]).collect()
        quotas = {key: math.ceil(size / 100) for key, size in self.SIZES.items()}
        assert Counter(row.stratum for row in sample) == quotas
        assert len({row.id for row in sample}) == len(sample)
        assert all(
            row.weight == self.SIZES[row.stratum] / quotas[row.stratum]
            for row in sample
        )
        relative_ranks = [(row.rank + 0.5) / self.SIZES[row.stratum] for row in sample]
        assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
            0.5, abs=1 / math.sqrt(len(relative_ranks))
        )

    def test_is_deterministic_for_given_seed(self, population):
        sample = row_multiset(stratified_sample(population, "stratum", ["id"]))
        reordered_df = population.repartition(3).sortWithinPartitions(F.desc("id"))
        assert (
            row_multiset(stratified_sample(reordered_df, "stratum", ["id"], margin=0))
            == sample
        )
        assert (
            row_multiset(stratified_sample(population, "stratum", ["id"], seed=2))
            != sample
        )


def test_skew_join_distributes_key_skewed_on_both_sides_without_losing_rows(spark):
    def make_skewed_df(id_col, num_duplicates):
        join_key = F.greatest(F.col("id") - num_duplicates, F.lit(0))
        return spark.range(num_duplicates + 3).select("id", join_key).toDF(id_col, "k")

    joined_df = block_skew_join(
        make_skewed_df("a", 299), make_skewed_df("b", 199), ["k"], tile_rows=40
    )
    actual = rows(joined_df.select("a", "b", F.spark_partition_id()))
    expected = [*itertools.product(range(300), range(200)), (300, 200), (301, 201)]
    assert sorted(row[:2] for row in actual) == expected
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


@pytest.mark.parametrize("rows_per_lane", [3, 1000])
def test_next_event_is_independent_of_skewed_hour_partitioning(spark, rows_per_lane):
    rng = random.Random(4)
    start = datetime.datetime(1969, 12, 31, 20)

    def make_random_event():
        offset = datetime.timedelta(minutes=15 * rng.randrange(40))
        return rng.choice([1, 1, 2, None]), start + offset

    records = [
        (row_id, *make_random_event(), *make_random_event()) for row_id in range(200)
    ]
    df = create_local_df(
        spark, records, "n int, k int, t timestamp_ntz, ek int, et timestamp_ntz"
    )
    result_df = with_next_event(df, ["n"], ("k", "t"), ("ek", "et"), rows_per_lane)
    assert sorted(rows(result_df, "n", "next_event")) == [
        (n, min((et for *_, ek, et in records if ek == k and et > t), default=None))
        for n, k, t, *_ in records
        if k
    ]
