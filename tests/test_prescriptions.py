"""Check dose and supply calculations against hand-computed values for synthetic fills."""

from datetime import date, timedelta

from pyspark.sql.functions import col

from kinrisk.conditions import INDICATIONS
from kinrisk.config import DEFAULT_STUDY_CONFIG
from kinrisk.functions.categories import dose_band
from kinrisk.operators import dose, supply
from kinrisk.operators.person_years import explode_person_months
from kinrisk.sources.tables import literal_table

START_DATE = date(2010, 1, 1)


def date_at_offset(days):
    return START_DATE + timedelta(days)


def fills(spark, *offset_supply_pairs):
    rows = [
        (101, date_at_offset(offset), daysupp)
        for offset, daysupp in offset_supply_pairs
    ]
    return literal_table(spark, rows, "enrolid bigint, svcdate date, daysupp int")


def test_episode_splits_when_supply_gap_exceeds_30_days(spark):
    episodes = supply.fill_episodes(
        fills(spark, (0, 20), (2, 1), (50, 10), (91, 30), (95, -5))
    )
    assert sorted(episodes.collect()) == [
        (101, date_at_offset(0), date_at_offset(59), 60, 3, "chronic"),
        (101, date_at_offset(91), date_at_offset(120), 30, 1, "acute"),
    ]


def test_stockpile_balance_carries_forward_and_is_never_negative(spark):
    stockpile = supply.compute_stockpile_balance(
        fills(spark, (0, 30), (10, 20), (10, 10), (70, 5), (72, 5))
    )
    balances = [row[2:] for row in sorted(stockpile.collect())]
    assert balances == [(30, 0, 30, 0), (30, 20, 50, 0), (5, 0, 5, 10), (5, 3, 8, 0)]


def test_leftover_supply_depends_only_on_previous_fill_day(spark):
    rows = sorted(supply.oversupply(fills(spark, (0, 90), (10, 5), (20, 30))).collect())
    assert [(row.leftover, row.oversupply) for row in rows] == [
        (80, 75),
        (0, -30),
        (None, None),
    ]


def test_indication_uses_latest_diagnosis_and_prefers_cancer_on_ties(spark):
    diagnosis_rows = [
        (1, date_at_offset(0), "surgery"),
        (1, date_at_offset(0), "cancer"),
        (1, date_at_offset(5), "kidney_stone"),
    ]
    diagnoses = literal_table(
        spark, diagnosis_rows, "new_enrolid long, admdate date, condition_group string"
    )
    crosswalk = literal_table(spark, [(1, 101)], "new_enrolid bigint, enrolid bigint")
    fill_days = supply.fill_days(fills(spark, (-1, 1), (0, 1), (35, 1), (36, 1)))
    rows = sorted(
        supply.classify_indication(
            fill_days, diagnoses, crosswalk, INDICATIONS
        ).collect()
    )
    assert [row.indication for row in rows] == [
        "unknown",
        "chronic",
        "acute",
        "unknown",
    ]


def test_large_own_dose_does_not_affect_household_dose_precision(spark):
    fill_rows = [
        (101, date_at_offset(-1), 1e18, 1.0),
        (102, date_at_offset(-30), 0.1, 2.0),
        (102, date_at_offset(-31), 7.0, 7.0),
    ]
    fill_doses = literal_table(
        spark, fill_rows, "enrolid long, svcdate date, total_mme double, units double"
    )
    years = literal_table(
        spark, [(101, 2010, 0b11)], "enrolid long, year int, enrolled_months int"
    )
    months = explode_person_months(
        dose.household_dose(years, fill_doses, DEFAULT_STUDY_CONFIG.calendar, days=30)
    )
    actual = months.select("month", "own_mme", "fam_mme", "fam_units").collect()
    assert sorted(actual) == [(1, 1e18, 0.1, 2.0), (2, 0.0, 0.0, 0.0)]


def test_dose_bands_include_lower_bound_despite_rounding_errors(spark):
    bands = {0.0: 0, 1e-9: 0, 0.01: 1, 199.99: 1, 200 - 1e-10: 2, 599.0: 2, 600.0: 3}
    doses = literal_table(spark, zip(bands), "mme double")
    assert (
        dict(doses.select(col("mme"), dose_band("mme", [200, 600])).collect()) == bands
    )
