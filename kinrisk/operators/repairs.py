"""Claims cleaning: reconcile billing reversals and repair malformed drug codes (NDCs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    lpad,
    row_number,
    split,
    trim,
    when,
)

from kinrisk.functions.categories import first_match
from kinrisk.operators.codes import union_code_lists
from kinrisk.operators.frames import join_lookup, union_by_name
from kinrisk.sources.tables import literal_table

# Number of digits in each NDC segment: labeler, product and package.
NDC_SEGMENT_LENGTHS = (5, 4, 2)

# Cumulative cleaning stages: raw claims, NDCs repaired, and reversals netted out.
STAGES = ("delivered", "repaired", "cleaned")


def with_reversal_status(claims: DataFrame) -> DataFrame:
    """Match reversals to fills and add each claim's status as ``fate``.

    A fill is 'standing' or 'cancelled'; a reversal is 'matched' or 'unmatched'. A match requires
    the same person, drug and date with opposite amounts, and only such claims share a window
    partition. If several fills match, those from the latest delivery year are cancelled first.
    Claims with a null person ID or service date are dropped.
    """
    is_reversal = coalesce(expr("daysupp < 0 OR metqty < 0"), lit(False))
    sign = when(is_reversal, -1).otherwise(1)
    amounts = sign * col("daysupp"), sign * col("metqty") + 0.0
    window = Window.partitionBy("enrolid", "ndcnum", "svcdate", *amounts)
    n_reversals, n_fills = (
        count_if(condition).over(window) for condition in (is_reversal, ~is_reversal)
    )
    # Sort fills first, with deterministic tie-breaking so task retries cancel the same rows.
    row_num = row_number().over(
        window.orderBy(is_reversal, desc("year"), *claims.columns)
    )
    status_conditions = {
        "standing": ~is_reversal & (row_num > n_reversals),
        "cancelled": ~is_reversal,
        "matched": row_num <= 2 * n_fills,
    }
    valid_claims = claims.dropna(subset=["enrolid", "svcdate"])
    return valid_claims.withColumn("fate", first_match(status_conditions, "unmatched"))


def repair_ndc(ndc: Column) -> Column:
    """Normalize an NDC to 11 digits, fixing leading zeros, hyphens and padding; null if invalid."""

    def zero_pad(text: Column, widths: tuple[int, ...]) -> Column:
        pattern = "-".join(f"[0-9]{{1,{width}}}" for width in widths)
        segments = (
            lpad(split(text, "-")[i], width, "0") for i, width in enumerate(widths)
        )
        return when(text.rlike(rf"\A{pattern}\z"), concat(*segments))

    return coalesce(
        zero_pad(trim(ndc), (sum(NDC_SEGMENT_LENGTHS),)),
        zero_pad(trim(ndc), NDC_SEGMENT_LENGTHS),
    )


def with_repaired_ndc(df: DataFrame) -> DataFrame:
    """Add a ``repairable`` flag and ``repaired_ndcnum``, which falls back to ``ndcnum``."""
    repaired = repair_ndc(col("ndcnum"))
    return df.withColumns(
        {
            "repaired_ndcnum": coalesce(repaired, "ndcnum"),
            "repairable": repaired.isNotNull(),
        }
    )


def flag_fills_by_stage(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Return person, date and year of claims matching ``codes``, flagged for each of ``STAGES``.

    NDCs are repaired in both the code lists and the claims. Reversals match on the repaired NDC.
    """
    matched_claims = join_lookup(
        with_repaired_ndc(claims), _group_code_variants(codes), ["repaired_ndcnum"]
    )
    fills = matched_claims.select(
        *("enrolid", "svcdate", "year", "daysupp", "metqty"),
        col("repaired_ndcnum").alias("ndcnum"),
        array_contains("spellings", col("ndcnum")).alias("delivered"),
    )
    return with_reversal_status(fills).selectExpr(
        *("enrolid", "svcdate", "year"),
        *("delivered", "true AS repaired", "fate = 'standing' AS cleaned"),
    )


def count_missed_claims(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the claims and people missed by an exact match on ``codes``, per ``year``.

    The grand total row has a null year. ``claims`` is the output of :func:`with_repaired_ndc`.
    """
    is_exact = array_contains("spellings", col("ndcnum"))
    conditions = {
        "n_claims": lit(True),
        "n_repaired": col("repaired_ndcnum") != col("ndcnum"),
        "n_unrepairable": ~col("repairable"),
        "n_exact": is_exact,
        "n_missed": ~is_exact,
    }
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in conditions]
    person_counts = (
        join_lookup(claims, _group_code_variants(codes), ["repaired_ndcnum"], "left")
        .groupBy("year", "enrolid")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumn("year", explode(array("year", lit(None))))
        .groupBy("year", "enrolid")
        .agg(*sums)
    )
    is_affected = isnotnull("enrolid") & (col("n_missed") > 0)
    total_row = literal_table(claims.sparkSession, [(None,)], "year int")
    return (
        union_by_name([person_counts, total_row])
        .groupBy("year")
        .agg(
            *sums,
            count_if(is_affected).alias("n_affected_people"),
            count_if(is_affected & (col("n_exact") == 0)).alias("n_missed_people"),
        )
    )


def _group_code_variants(codes: DataFrame) -> DataFrame:
    """Group the code lists by repaired NDC, collecting the raw variants in ``spellings``."""
    repaired = with_repaired_ndc(union_code_lists(codes))
    return repaired.groupBy("repaired_ndcnum").agg(
        collect_set("ndcnum").alias("spellings")
    )
