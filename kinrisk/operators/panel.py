"""Build a person-year panel from enrollment, exposure and outcome masks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from kinrisk.operators.exposure import HOUSEHOLD_EXPOSURE, OWN_EXPOSURE
from kinrisk.operators.frames import (
    explode_records,
    input_bytes,
    repartition_by_key,
    union_by_name,
)
from kinrisk.operators.households import (
    HOUSEHOLD_YEAR_KEYS,
    household_size,
    preceding_members_mask,
    housemates_mask,
    with_household_id,
)
from kinrisk.operators.people import DEMOGRAPHIC_AGGREGATES, with_age
from kinrisk.operators.person_years import (
    MASK_SUFFIX,
    mask,
    get_mask_columns,
    merge_masks,
    explode_person_months,
    unpack_years,
    subtract_mask,
)

# Target enrollment input size per household partition. In Parquet, this is about 130,000 spells.
ENROLLMENT_BYTES_PER_TASK = 1 << 20

_MASK_COUNT_THRESHOLD = 12


def build_household_years(
    parts: Iterable[DataFrame],
    housemate_flags: Mapping[str, Column | str] | None = None,
    split_by: Sequence[str] = (),
    with_area: bool = False,
) -> DataFrame:
    """Build enrolled person-years from ``parts``, with demographics and household context.

    Args:
        parts: DataFrames of packed rows containing enrollment and any other masks.
        housemate_flags: Maps each output flag to the source flag or mask to OR across housemates.
            ``has_housemate`` is always derived, as is household exposure if own exposure is given.
        split_by: Demographic columns whose conflicting values split a person into multiple members.
            The other demographics are resolved across all of the person's records.
        with_area: Emit one row per person-year and ``msa``, assigning each month to the lowest
            ``msa`` the person is enrolled in. Mutually exclusive with ``split_by``.

    Packed rows are shuffled twice regardless of the number of inputs. Later operations, including
    any grouping on ``efamid``, reuse the second shuffle's partitioning, whose partition count scales
    with enrollment size. When there are many mask columns, a large enrollment input is first
    repartitioned to the same scale.
    """
    if split_by and with_area:
        raise ValueError("a person can be split by traits or by area, but not by both")
    parts = list(parts)
    n_tasks = (
        sum(map(input_bytes, filter(_is_enrollment, parts))) / ENROLLMENT_BYTES_PER_TASK
    )
    if (
        n_tasks > 1
        and len({name for part in parts for name in get_mask_columns(part)})
        > _MASK_COUNT_THRESHOLD
    ):
        # Partial aggregation barely reduces spells, and each needs buffer space for every mask, so
        # a full file split is too large for one task. Round-robin repartitioning also spreads out
        # skewed person ids.
        parts = [
            p.repartition(ceil(n_tasks)) if _is_enrollment(p) else p for p in parts
        ]
    combined = union_by_name(parts)
    split_keys = ["msa"] if with_area else split_by
    demographics = [
        name
        for name in DEMOGRAPHIC_AGGREGATES
        if name in combined.columns and name not in split_keys
    ]
    agg_exprs = {name: DEMOGRAPHIC_AGGREGATES[name](name) for name in demographics}
    merged = merge_masks(
        combined,
        ["enrolid", *split_keys],
        (agg_exprs[name].alias(name) for name in demographics),
    )

    packed = repartition_by_key(with_household_id(merged), "efamid", n_tasks)
    if split_keys:
        packed = _reconcile_split_rows(packed, with_area)
    person_window = Window.partitionBy("efamid", "enrolid")
    packed = packed.withColumns(
        {name: agg_exprs[name].over(person_window) for name in demographics}
    )
    # Rows outside the calendar were only needed to resolve demographics.
    packed = packed.filter("year IS NOT NULL")
    if split_keys:
        packed = packed.filter("enrolled_months != 0 OR NOT is_enrolled")

    sources = {"has_housemate": "enrolled", **(housemate_flags or {})}
    if OWN_EXPOSURE + MASK_SUFFIX in combined.columns:
        sources[HOUSEHOLD_EXPOSURE] = OWN_EXPOSURE
    masks = {
        name: mask(flag) if isinstance(flag, str) else flag
        for name, flag in sources.items()
    }
    household_columns = {
        name + MASK_SUFFIX: housemates_mask(month_mask)
        for name, month_mask in masks.items()
    }
    household_columns["fam_size_counts"] = household_size()
    return with_age(unpack_years(packed.withColumns(household_columns)))


def extend_household_years(
    years: DataFrame,
    parts: Iterable[DataFrame],
    housemate_flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add missing masks from ``parts`` to the materialized output of :func:`build_household_years`.

    Unenrolled people contribute only to their housemates' flags. The new masks are aggregated by
    household and year, so ``years`` is not shuffled if it is bucketed on those join keys.
    """
    new_parts = [
        part for part in parts if not set(get_mask_columns(part)) <= set(years.columns)
    ]
    if not new_parts:
        return years
    merged = merge_masks(union_by_name(new_parts)).drop(*get_mask_columns(years))
    mask_columns = get_mask_columns(merged)
    combined_mask = reduce(Column.bitwiseOR, map(col, mask_columns))
    unpacked = unpack_years(merged.withColumn("any_months", combined_mask), "any")
    flags = {name + MASK_SUFFIX: flag for name, flag in (housemate_flags or {}).items()}
    members = with_household_id(unpacked).withColumns(
        {name: housemates_mask(mask(flag)) for name, flag in flags.items()}
    )
    entries = collect_list(struct("enrolid", struct(*mask_columns, *flags)))
    households = members.groupBy(*HOUSEHOLD_YEAR_KEYS).agg(
        map_from_entries(entries).alias("members"),
        *(bit_or(mask(flag)).alias(name) for name, flag in flags.items()),
    )
    # For a person missing from the map, every entry is a housemate, so use the household-wide mask.
    own_masks = try_element_at("members", "enrolid")
    new_columns = {name: coalesce(own_masks[name], lit(0)) for name in mask_columns}
    new_columns |= {name: coalesce(own_masks[name], name, lit(0)) for name in flags}
    return (
        years.join(households, HOUSEHOLD_YEAR_KEYS, "left")
        .withColumns(new_columns)
        .drop("members")
    )


def _is_enrollment(part: DataFrame) -> bool:
    return "enrolled_months" in part.columns


def _reconcile_split_rows(packed: DataFrame, by_area: bool) -> DataFrame:
    """Propagate flags across a person's rows and, if ``by_area``, assign each month to one area.

    ``is_enrolled`` is true if any of the rows has enrolled months, making those with none redundant.
    """
    window = Window.partitionBy("efamid", "enrolid", "year")
    updates = {}
    if by_area:
        window = window.orderBy(asc_nulls_last("msa"))
        assigned_mask = bit_or(mask("enrolled")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        updates["enrolled_months"] = subtract_mask(
            mask("enrolled"), coalesce(assigned_mask, lit(0))
        )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mask_columns = (
        name for name in get_mask_columns(packed) if name != "enrolled_months"
    )
    updates |= {name: bit_or(name).over(unbounded_window) for name in mask_columns}
    updates["is_enrolled"] = bit_or(mask("enrolled")).over(unbounded_window) != 0
    return packed.withColumns(updates)


def months_at_risk(case: Column, excluded: Column) -> Column:
    """Return the mask of enrolled months that are either case months or not excluded."""
    return subtract_mask(mask("enrolled"), subtract_mask(excluded, case))


def analysis_months(case: str = "overdose_case", excluded: str = "excluded") -> Column:
    """Return the mask of at-risk months in which at least one housemate is also enrolled."""
    return months_at_risk(mask(case), mask(excluded)).bitwiseAND(mask("has_housemate"))


def count_people_and_households(years: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count enrolled people and distinct households per month and combination of ``flags``.

    Within each group, a household is counted only on its lowest person id. This gives an exact
    count without the extra aggregation by household and month that a distinct count would need.
    """
    combinations = product(*((mask(name), bitwise_not(mask(name))) for name in flags))
    group_masks = [
        reduce(Column.bitwiseAND, masks, mask("enrolled")) for masks in combinations
    ]
    first_member_masks = (
        subtract_mask(group_mask, preceding_members_mask(group_mask))
        for group_mask in group_masks
    )
    flagged = years.withColumn(
        "first_member_months", reduce(Column.bitwiseOR, first_member_masks)
    )
    return (
        explode_person_months(flagged)
        .groupBy("first_date", *flags)
        .agg(count("*").alias("n_people"), F.sum("first_member").alias("n_households"))
    )


def compute_attrition(coverage: DataFrame, last_study_year: int) -> DataFrame:
    """Count the people, households and person-months remaining after each inclusion criterion."""
    years = build_household_years([coverage])
    criteria = {
        "enrolled": mask("enrolled"),
        "study_years": when(col("year") <= last_study_year, mask("enrolled")).otherwise(
            0
        ),
        "two_members": mask("has_housemate"),
        "drug_benefit": mask("drug_benefit"),
    }
    eligible_mask, month_counts = mask("enrolled"), []
    for name, criterion in criteria.items():
        eligible_mask = eligible_mask.bitwiseAND(criterion)
        month_counts.append(F.sum(bit_count(eligible_mask)).alias(name))

    person_counts = years.groupBy("efamid", "enrolid").agg(*month_counts)
    household_counts = person_counts.groupBy("efamid").agg(
        *(F.sum(name).alias(name) for name in criteria),
        *(count_if(col(name) > 0).alias(f"{name}_people") for name in criteria),
    )
    steps = (
        {
            "step": lit(step),
            "criterion": lit(name),
            "n_people": coalesce(F.sum(f"{name}_people"), lit(0)),
            "n_households": count_if(col(name) > 0),
            "n_person_months": coalesce(F.sum(name), lit(0)),
        }
        for step, name in enumerate(criteria, start=1)
    )
    return household_counts.agg(explode_records(steps))
