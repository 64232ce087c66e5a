"""Data quality checks for pharmacy claims and the drug code lists used to filter them."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
    year,
)

from kinrisk.functions.categories import first_match
from kinrisk.functions.scalars import flag, positive_or_null
from kinrisk.operators.claims import SHARD_KEYS
from kinrisk.operators.codes import (
    subtract_codes,
    find_common_codes,
    filter_by_codes,
    union_code_lists,
)
from kinrisk.operators.dose import with_drug_attributes
from kinrisk.operators.enrollment import filter_unenrolled
from kinrisk.operators.frames import input_bytes, join_lookup, union_by_name
from kinrisk.operators.intervals import merge_periods

# Target input size per audit task, equivalent to about 280,000 claims in Parquet.
CLAIM_BYTES_PER_TASK = 2 << 20


def claims_quality_audit(
    claims: DataFrame, spells: DataFrame, drug_dictionary: DataFrame
) -> DataFrame:
    """Count total claims and claims failing each data quality check, per shard.

    Duplicate claims are rare, so map-side aggregation would hold a whole file split in memory and
    barely reduce the shuffle. Claims are aggregated after repartitioning instead, with a task count
    that scales with the input size.
    """
    n_partitions = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, ceil(input_bytes(claims) / CLAIM_BYTES_PER_TASK))
    code, row_count = col("ndcnum"), col("count")
    failure_conditions = {
        "n_incomplete": isnull("enrolid") | code.isNull() | isnull("svcdate"),
        "n_malformed_code": ~code.rlike(r"\A[0-9]{11}\z"),
        "n_unknown_code": code.isNotNull() & isnull("in_dictionary"),
        "n_bad_amount": positive_or_null("daysupp").isNull()
        | positive_or_null("metqty").isNull(),
        "n_other_year": year("svcdate") != col("year"),
        "n_paid_late": datediff("pddate", "svcdate") > 90,
    }
    count_exprs = (
        F.sum(flag(condition) * row_count).alias(name)
        for name, condition in failure_conditions.items()
    )
    distinct_claims = (
        claims.repartition(n_tasks, *claims.columns).groupBy(*claims.columns).count()
    )
    quality_metrics = (
        with_drug_attributes(
            distinct_claims, drug_dictionary, lit(True).alias("in_dictionary")
        )
        .groupBy(*SHARD_KEYS)
        .agg(
            F.sum(row_count).alias("n_claims"),
            F.sum(row_count - 1).alias("n_repeats"),
            *count_exprs,
        )
    )
    unenrolled_counts = _count_unenrolled(claims, spells, n_tasks)
    return quality_metrics.join(unenrolled_counts, list(SHARD_KEYS), "left").fillna(
        0, ["n_unenrolled"]
    )


def _count_unenrolled(claims: DataFrame, spells: DataFrame, n_tasks: int) -> DataFrame:
    """Count claims outside any enrollment period, per shard.

    Both sides of the join are pre-aggregated by date to limit skew from hot ``enrolid`` keys.
    """
    day_keys = [*SHARD_KEYS, "enrolid", "svcdate"]
    daily_counts = (
        claims.select(*day_keys)
        .dropna()
        .repartition(n_tasks, *day_keys)
        .groupBy(*day_keys)
        .count()
    )
    # This side's partition count determines the join's parallelism.
    periods = merge_periods(spells, ["enrolid"]).repartition(n_tasks, "enrolid")
    unenrolled_days = filter_unenrolled(daily_counts, periods, col("svcdate"))
    return unenrolled_days.groupBy(*SHARD_KEYS).agg(
        F.sum("count").alias("n_unenrolled")
    )


def compute_code_list_overlap(
    code_lists: DataFrame, claims: DataFrame, drug_dictionary: DataFrame
) -> DataFrame:
    """Return each listed code's row counts in lists A and B, and its claim and person counts."""
    entries_by_code = code_lists.dropna(subset="ndcnum").groupBy("ndcnum")
    list_counts = entries_by_code.agg(
        count_if(col("list_name") == "A").alias("rows_a"),
        count_if(col("list_name") == "B").alias("rows_b"),
    )
    usage = (
        filter_by_codes(claims, "ndcnum", code_lists.select("ndcnum"))
        .groupBy("ndcnum")
        .agg(count("*").alias("n_claims"), count_distinct("enrolid").alias("n_people"))
    )
    membership_conditions = {"only_a": col("rows_b") == 0, "only_b": col("rows_a") == 0}
    return (
        with_drug_attributes(
            list_counts, drug_dictionary, lit(True).alias("in_dictionary")
        )
        .join(usage, "ndcnum", "left")
        .fillna({"in_dictionary": False, "n_claims": 0, "n_people": 0})
        .withColumn("membership", first_match(membership_conditions, "both"))
        .select(
            "ndcnum",
            "membership",
            "rows_a",
            "rows_b",
            "in_dictionary",
            "n_claims",
            "n_people",
        )
    )


def find_unlisted_equivalents(
    codes: DataFrame, claims: DataFrame, drug_dictionary: DataFrame
) -> DataFrame:
    """Find unlisted drugs sharing a generic ID with a listed drug, with claim and person counts.

    ``n_missed_people`` counts people who filled the unlisted drug but never a listed one, and who
    therefore appear unexposed.
    """
    listed_codes = union_code_lists(codes)
    listed_drugs = find_common_codes(drug_dictionary, listed_codes)
    unlisted_drugs = subtract_codes(drug_dictionary, listed_codes).join(
        listed_drugs, "generid", "left_semi"
    )
    generic_counts = listed_drugs.groupBy("generid").agg(
        count("*").alias("n_listed_equivalents")
    )

    # Map all listed codes to a null product so one claims scan covers listed and unlisted fills.
    products = union_by_name(
        [listed_codes, unlisted_drugs.selectExpr("ndcnum", "ndcnum AS product")]
    )
    has_listed_fill = bool_or(isnull("product")).over(Window.partitionBy("enrolid"))
    usage = (
        join_lookup(claims, products, ["ndcnum"])
        .groupBy("enrolid", "product")
        .count()
        .withColumn("missed", when(~has_listed_fill, col("enrolid")))
        .groupBy(col("product").alias("ndcnum"))
        .agg(
            F.sum("count").alias("n_claims"),
            count("enrolid").alias("n_people"),
            count("missed").alias("n_missed_people"),
        )
    )
    return (
        unlisted_drugs.join(generic_counts, "generid")
        .select("ndcnum", "generid", "gennme", "n_listed_equivalents")
        .join(usage, "ndcnum", "left")
        .fillna(0, ["n_claims", "n_people", "n_missed_people"])
    )
