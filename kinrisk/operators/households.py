"""Household and housemate aggregations over month bitmasks.

A household has at most 100 person ids, so each group of masks stays small regardless of the number
of underlying claims or enrollment records. No self-join between members is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
)

from kinrisk.functions.scalars import household_id
from kinrisk.operators.membership import semi_join_ids
from kinrisk.operators.person_years import count_months

HOUSEHOLD_YEAR_KEYS = ["efamid", "year"]


def with_household_id(df: DataFrame) -> DataFrame:
    """Add ``efamid``, the household id derived from ``enrolid``."""
    return df.withColumn("efamid", household_id())


def restrict_to_households(df: DataFrame, people: DataFrame) -> DataFrame:
    """Filter ``df`` to the households in ``people``, which should be materialized."""
    return semi_join_ids(df, household_id(), people.select(household_id()))


def preceding_members_mask(month_mask: Column) -> Column:
    """Return the bitwise OR of a mask over household members with a lower person id."""
    return _union_masks(
        month_mask, _household_window().rangeBetween(Window.unboundedPreceding, -1)
    )


def housemates_mask(month_mask: Column) -> Column:
    """Return the bitwise OR of a mask over all other person ids in the household."""
    following_mask = _union_masks(
        month_mask, _household_window().rangeBetween(1, Window.unboundedFollowing)
    )
    return preceding_members_mask(month_mask).bitwiseOR(following_mask)


def household_size(flag: str = "enrolled", alike: Sequence[str] = ()) -> Column:
    """Count, per month, the household's rows with ``flag`` set that match this row on ``alike``."""
    # Use the same ordering as the other household windows so Spark computes them all in one pass.
    window = (
        f"PARTITION BY {', '.join([*HOUSEHOLD_YEAR_KEYS, *alike])} ORDER BY enrolid"
    )
    return count_months(
        flag, f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )


def group_household_records(
    person_years: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Collect pre-aggregated person-year rows into a ``records`` array per household-year."""
    fields = [
        column
        for column in person_years.columns
        if column not in (*HOUSEHOLD_YEAR_KEYS, *extra_keys)
    ]
    return (
        with_household_id(person_years)
        .groupBy(*HOUSEHOLD_YEAR_KEYS, *extra_keys)
        .agg(collect_list(struct(*fields)).alias("records"))
    )


def own_records() -> Column:
    """Filter ``records`` to the elements with this row's ``enrolid``."""
    return F.filter("records", lambda record: record.enrolid == col("enrolid"))


def housemate_records() -> Column:
    """Filter ``records`` to the elements that belong to other household members."""
    return F.filter("records", lambda record: record.enrolid != col("enrolid"))


def build_household_cohort(
    people: DataFrame, index_dates: DataFrame, min_size: int = 2
) -> DataFrame:
    """Return all members of households with an index person and at least ``min_size`` members.

    ``people`` defines the members. ``index_dates`` has ``enrolid`` and ``index_date``; an index
    person makes the household eligible even if absent from ``people``. Both inputs may contain
    duplicate person ids.
    """
    members = people.select("enrolid", lit(True).alias("is_member"))
    all_people = (
        members.unionByName(
            index_dates.select("enrolid", "index_date"), allowMissingColumns=True
        )
        .groupBy("enrolid")
        .agg(
            F.max("is_member").alias("is_member"),
            F.min("index_date").alias("index_date"),
        )
    )
    household_window = Window.partitionBy("efamid")
    return (
        with_household_id(all_people)
        .withColumns(
            {
                "household_size": count("is_member").over(household_window).cast("int"),
                "is_index": col("index_date").isNotNull(),
                "household_index_date": F.min("index_date").over(household_window),
            }
        )
        .filter(col("is_member") & col("household_index_date").isNotNull())
        .filter(col("household_size") >= min_size)
        .select(
            "enrolid", "efamid", "household_size", "is_index", "household_index_date"
        )
    )


def _household_window() -> WindowSpec:
    return Window.partitionBy(*HOUSEHOLD_YEAR_KEYS).orderBy("enrolid")


def _union_masks(month_mask: Column, window: WindowSpec) -> Column:
    return coalesce(bit_or(month_mask).over(window), lit(0))
