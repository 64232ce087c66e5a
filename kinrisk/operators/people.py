"""Person ids, cohort membership and demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size

from kinrisk.functions.categories import first_match
from kinrisk.functions.scalars import flag, is_blank, parse_small_integer
from kinrisk.operators.membership import Transform, anti_join_ids, semi_join_ids

# Codes for ``sex`` and ``emprel`` in the enrollment tables.
MALE, FEMALE = 1, 2
DEPENDENT_CHILD = 3

# Aggregate functions that resolve conflicting values across a person's records.
DEMOGRAPHIC_AGGREGATES = {"dobyr": F.min, "sex": F.min, "dependent": F.max}


def remap_ids(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the insurer's ``enrolid`` by joining on the study id. Unmatched rows are dropped."""
    return rows.join(crosswalk.select("new_enrolid", "enrolid"), "new_enrolid")


def get_cohort_members(cohort: DataFrame) -> DataFrame:
    """Return the distinct person ids in ``cohort``."""
    return cohort.select("enrolid").distinct()


def restrict_to_cohort(
    rows: DataFrame, cohort: DataFrame, shrink: Transform | None = None
) -> DataFrame:
    """Filter ``rows`` to people in ``cohort``. Duplicate cohort ids do not duplicate output rows.

    If the join requires a shuffle, the rows are first pre-aggregated with ``shrink``.
    """
    return semi_join_ids(rows, col("enrolid"), cohort.select("enrolid"), shrink)


def exclude_cohort(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter ``rows`` to people who are not in ``cohort``."""
    return anti_join_ids(rows, col("enrolid"), cohort.select("enrolid"))


def flag_membership(rows: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add a 0/1 column ``name`` indicating whether the person is in ``members``."""
    member_flags = get_cohort_members(members).withColumn(name, lit(1))
    return rows.join(member_flags, "enrolid", "left").fillna(0, [name])


def with_dependent(spells: DataFrame) -> DataFrame:
    """Add a ``dependent`` flag, set to 1 for the enrollment spells of a dependent child."""
    return spells.withColumn("dependent", flag(col("emprel") == DEPENDENT_CHILD))


def with_age(rows: DataFrame) -> DataFrame:
    """Add ``age``: the calendar year minus the birth year."""
    return rows.withColumn("age", col("year") - col("dobyr"))


def resolve_demographics(
    records: DataFrame, count_conflicts: bool = False
) -> DataFrame:
    """Aggregate ``records`` to one row of demographics per person.

    Each ``DEMOGRAPHIC_AGGREGATES`` column present is resolved independently. With
    ``count_conflicts``, ``n_birth_years`` and ``n_sexes`` count the distinct non-null values.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in DEMOGRAPHIC_AGGREGATES.items()
        if name in records.columns
    ]
    if count_conflicts:
        agg_exprs.append(size(collect_set("dobyr")).alias("n_birth_years"))
        agg_exprs.append(size(collect_set("sex")).alias("n_sexes"))
    return records.groupBy("enrolid").agg(*agg_exprs)


def validate_enrollees(enrollees: DataFrame) -> DataFrame:
    """Parse and validate ``sex`` and ``dobyr``, recording the first failed check in ``problem``.

    The original strings are kept in ``raw_*`` columns.
    """
    sex, dobyr = col("sex"), col("dobyr")
    error_conditions = {
        "missing": is_blank("raw_sex") | is_blank("raw_dobyr"),
        "unreadable": sex.isNull() | dobyr.isNull(),
        "out_of_range": ~sex.isin(MALE, FEMALE) | (dobyr > col("year")),
    }
    return (
        enrollees.withColumnsRenamed({"sex": "raw_sex", "dobyr": "raw_dobyr"})
        .withColumns(
            {
                "sex": parse_small_integer("raw_sex"),
                "dobyr": parse_small_integer("raw_dobyr"),
            }
        )
        .withColumn("problem", first_match(error_conditions))
    )


def attach_demographics(spells: DataFrame, enrollees: DataFrame) -> DataFrame:
    """Join each spell to every distinct (birth year, sex) pair reported for the person."""
    demographics = enrollees.select(
        "new_enrolid",
        parse_small_integer("dobyr").alias("dobyr"),
        parse_small_integer("sex").alias("sex"),
    )
    return spells.join(demographics.distinct(), "new_enrolid")
