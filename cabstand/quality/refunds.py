"""Match refunds to charges. A refund is a copy of the original trip with the total negated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.basics import all_not_null, is_finite
from cabstand.operators.joins import materialize_lookup
from cabstand.operators.running import position_bucket, with_row_number
from cabstand.schemas import DROPOFF_TIME, PICKUP_TIME, POSITION, ROUTE
from cabstand.storage.scratch import checkpoint

# Join key between a refund and its charge. Rows with a null in any key column never match.
REFUND_KEY = (PICKUP_TIME, DROPOFF_TIME, "vendorid", *ROUTE, "amount")


def get_charges_and_refunds(trips: DataFrame) -> DataFrame:
    """Return charges and refunds with their position, join key and ``is_refund`` flag."""
    total = F.col("total_amount")
    return (
        trips.filter(is_finite(total) & (total != 0))
        .withColumn("amount", F.abs(total))
        .select(*POSITION, *REFUND_KEY, (total < 0).alias("is_refund"))
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return each refund with the position of the charge it cancels, or nulls if unmatched.

    Within a join key, the nth refund matches the nth charge, ordered by position. Numbering both
    sides keeps the join one-to-one even when trips are duplicated. A semi join first drops the
    charges with no matching refund, which is nearly all of them.
    """
    join_keys = list(REFUND_KEY)
    is_refund = F.col("is_refund")
    refunds = checkpoint(get_charges_and_refunds(trips).filter(is_refund))
    refund_lookup = materialize_lookup(refunds.select(*join_keys).distinct())
    charges = checkpoint(
        get_charges_and_refunds(trips)
        .filter(~is_refund)
        .join(refund_lookup, join_keys, "left_semi")
    )

    bucket = F.struct("source_file", position_bucket("file_row").alias("rows"))
    ranked_refunds, ranked_charges = (
        with_row_number(df, "turn", join_keys, POSITION, bucket)
        for df in (refunds.filter(all_not_null(*join_keys)), charges)
    )
    candidate_charges = ranked_charges.select(
        *join_keys,
        "turn",
        F.col("source_file").alias("charge_file"),
        F.col("file_row").alias("charge_row"),
    )
    return (
        ranked_refunds.join(candidate_charges, [*join_keys, "turn"], "left")
        .unionByName(
            refunds.filter(~all_not_null(*join_keys)), allowMissingColumns=True
        )
        .select(
            *POSITION,
            (-F.col("amount")).alias("total_amount"),
            "charge_file",
            "charge_row",
        )
    )
