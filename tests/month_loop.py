"""Brute-force reference counts for both study arms, looping over each month and member."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from kinrisk import StudyConfig
from tests.made_up import Record


def count_arms(
    config: StudyConfig,
    spells: Sequence[Record],
    cohort: Sequence[Record],
    fills: Sequence[Record],
    events: Sequence[Record],
) -> dict[tuple, tuple[int, int]]:
    """Count overdoses and person-months by study arm and stratum."""
    cohort_ids = {spell["enrolid"] for spell in cohort}
    dependent_ids = {spell["enrolid"] for spell in spells if spell["emprel"] == 3}
    arms = {
        "case": cohort,
        "background": [s for s in spells if s["enrolid"] not in cohort_ids],
    }
    events_by_person = defaultdict(list)
    for event in events:
        events_by_person[event["enrolid"]].append(event)

    overdoses, person_months = Counter(), Counter()
    for arm, periods in arms.items():
        demographics = _min_demographics(periods)
        for month_start, month_end in _iter_study_months(config):
            ids_with_fill = {
                fill["enrolid"]
                for fill in fills
                if fill["enrolid"] is not None and fill["svcdate"]
                if 0 <= (month_start - fill["svcdate"]).days <= config.lookback_days
                if arm == "background" or fill["enrolid"] in cohort_ids
                if arm == "case"
                or config.background_crosses_year
                or fill["year"] == month_start.year
            }
            members = {
                (s["enrolid"], s["dobyr"], s["sex"])
                for s in periods
                if s["dtstart"]
                and s["dtend"]
                and s["dtstart"] <= month_start
                and month_end <= s["dtend"]
            }
            if config.resolve_demographics_first:
                members = {(person, *demographics[person]) for person, _, _ in members}
            household_sizes = Counter(person // 100 for person, _, _ in members)
            for person, *reported in members:
                dobyr, sex = demographics[person] if arm == "case" else reported
                size = household_sizes[person // 100]
                age = None if dobyr is None else month_start.year - dobyr
                housemate_has_fill = any(
                    other // 100 == person // 100 for other in ids_with_fill - {person}
                )
                flags = map(
                    int,
                    (
                        person in dependent_ids,
                        person in ids_with_fill,
                        housemate_has_fill,
                    ),
                )
                stratum = (
                    arm,
                    month_start.year,
                    month_start.month,
                    size,
                    sex,
                    age,
                    *flags,
                )
                history = events_by_person[person] if arm == "case" else []
                if size >= config.min_household_size:
                    for is_case in _rows_of_month(
                        config, history, month_start, month_end
                    ):
                        person_months[stratum] += 1
                        overdoses[stratum] += is_case
    return {stratum: (overdoses[stratum], n) for stratum, n in person_months.items()}


def _iter_study_months(config: StudyConfig) -> Iterator[tuple[date, date]]:
    for year in range(config.first_year, config.last_year + 1):
        for month in range(1, 13):
            if config.include_final_month or (year, month) != (config.last_year, 12):
                month_start = date(year, month, 1)
                yield month_start, (month_start + timedelta(31)).replace(
                    day=1
                ) - timedelta(1)


def _min_demographics(periods: Sequence[Record]) -> dict[int, tuple]:
    def min_non_null(person: int, column: str) -> int | None:
        values = (
            p[column]
            for p in periods
            if p["enrolid"] == person and p[column] is not None
        )
        return min(values, default=None)

    people = {period["enrolid"] for period in periods}
    return {
        person: (min_non_null(person, "dobyr"), min_non_null(person, "sex"))
        for person in people
    }


def _rows_of_month(
    config: StudyConfig, history: list[Record], month_start: date, month_end: date
) -> list[int]:
    incident_events = [
        event
        for event in history
        if month_start <= event["admdate"] <= month_end
        if event["is_first"]
        or event["days_since"] > config.washout_days
        or (config.zero_gap_is_incident and event["days_since"] == 0)
    ]
    if incident_events:
        earliest = min(event["admdate"] for event in incident_events)
        care_settings = {
            event["inpatient"]
            for event in incident_events
            if event["admdate"] == earliest
        }
        return [1] if config.one_case_per_month else [1] * len(care_settings)
    in_exclusion_window = any(
        event["admdate"] <= month_end
        and (month_start - event["disdate"]).days <= config.exclusion_days
        for event in history
        if event["disdate"]
    )
    return [] if in_exclusion_window else [0]
