"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import integer_divide
from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.operators.running import ROWS_PER_BUCKET, with_row_number
from cabstand.storage.scratch import checkpoint


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    id_cols: Sequence[str],
    downsample_factor: int = 100,
    seed: int = 1,
    margin: float = 6.0,
) -> DataFrame:
    """Sample exactly ceil(n / ``downsample_factor``) of each stratum's n rows, adding ``weight``.

    Each row is scored by hashing the seed and its unique ``id_cols``, and the lowest scores are
    selected, so the sample does not depend on row order or partitioning. Only rows scoring at
    most ``margin`` standard deviations above the expected cutoff are shuffled and ranked. If any
    stratum falls short of its quota, sampling is retried with a wider margin until none does.
    """
    stratum_size = F.col("_size")
    quota = F.col("_quota")
    quotas = checkpoint(
        df.groupBy(stratum_col)
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_quota",
            integer_divide(stratum_size + downsample_factor - 1, downsample_factor),
        )
    )
    expected_count = quotas.agg(F.sum(quota)).first()[0] or 0

    # Scores are uniform between 0 and the stratum size, so each approximates its row's rank.
    score = (F.xxhash64(F.lit(seed), *id_cols) / 2.0**64 + 0.5) * stratum_size
    scored = join_null_safe(
        df, broadcast_if_small(quotas), [stratum_col], "inner"
    ).select("*", score.alias("_ticket"), F.struct(stratum_col).alias("_stratum"))
    order_cols = ["_ticket", *id_cols]
    bucket = F.floor(F.col("_ticket") / ROWS_PER_BUCKET)
    while True:
        cutoff = quota + margin * (F.sqrt(quota) + margin)
        candidates = checkpoint(scored.filter(F.col("_ticket") <= cutoff))
        ranked = with_row_number(candidates, "_rank", ["_stratum"], order_cols, bucket)
        selected = ranked.filter(F.col("_rank") < quota)
        sample = checkpoint(
            selected.select(*df.columns, (stratum_size / quota).alias("weight"))
        )
        if sample.count() == expected_count:
            return sample
        margin = 2 * margin + 1
