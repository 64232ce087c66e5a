"""Study configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

# Care settings in which an overdose counts as an outcome, from least to most restrictive.
CARE_SETTINGS = ("any", "emergency_or_inpatient", "inpatient")


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of months, each indexed as ``12 * year + month - 1``."""

    first_month: int
    last_month: int

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> Calendar:
        """Create a calendar from January of ``first_year`` through December of ``last_year``."""
        return cls(12 * first_year, 12 * last_year + 11)


@dataclass(frozen=True)
class StudyConfig:
    """Study calendar, window lengths and counting rules.

    The calendar, window lengths and care settings apply to every job. The remaining settings apply
    only to the two study arms. Their defaults follow the protocol; :meth:`corrected` disables the
    five rules that bias the counts.

    Attributes:
        first_year: First year of the study calendar.
        last_year: Last year of the study calendar.
        lookback_days: A month counts as exposed if it starts 0 to this many days after a fill.
        washout_days: An overdose is incident if it occurs more than this many days after the
            previous discharge.
        exclusion_days: A person is not at risk from admission until this many days after discharge.
        care_settings: One of :data:`CARE_SETTINGS`. Visits in other settings are not outcomes.
        spell_gap_days: Maximum coverage gap, in days, allowed within a cohort enrollment spell.
        min_household_size: Months with fewer enrolled household members are not counted.
        background_crosses_year: Let a background fill expose months outside its data delivery year.
            Otherwise December fills do not count towards January exposure.
        include_final_month: Count December of ``last_year``.
        zero_gap_is_incident: Treat a gap of zero days, such as a transfer, as a new overdose.
        one_case_per_month: Count an overdose once even if it was seen in both care settings.
        resolve_demographics_first: Count a person once even if their records conflict on birth
            year or sex. Otherwise each reported combination counts as a household member.
    """

    first_year: int = 2001
    last_year: int = 2020
    lookback_days: int = 30
    washout_days: int = 365
    exclusion_days: int = 30
    care_settings: str = "any"
    spell_gap_days: int = 0
    min_household_size: int = 1
    background_crosses_year: bool = False
    include_final_month: bool = False
    zero_gap_is_incident: bool = True
    one_case_per_month: bool = False
    resolve_demographics_first: bool = False

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )
        if self.care_settings not in CARE_SETTINGS:
            raise ValueError(f"care_settings must be one of {', '.join(CARE_SETTINGS)}")
        for name in (
            "lookback_days",
            "washout_days",
            "exclusion_days",
            "spell_gap_days",
        ):
            if getattr(self, name) < 0:
                raise ValueError(
                    f"{name} must not be negative, got {getattr(self, name)}"
                )

    @property
    def calendar(self) -> Calendar:
        """All months in the study years."""
        return Calendar.of_years(self.first_year, self.last_year)

    @property
    def arm_calendar(self) -> Calendar:
        """The months included in the two study arms."""
        if self.include_final_month:
            return self.calendar
        return replace(self.calendar, last_month=self.calendar.last_month - 1)

    @property
    def first_and_last_day(self) -> tuple[date, date]:
        """The start and end dates of :attr:`calendar`."""
        return date(self.first_year, 1, 1), date(self.last_year, 12, 31)

    def for_years(self, first_year: int, last_year: int) -> StudyConfig:
        """Return a config for a subset of the years, counted exactly as in the full study."""
        include_december = self.include_final_month or last_year < self.last_year
        return replace(
            self,
            first_year=first_year,
            last_year=last_year,
            include_final_month=include_december,
        )

    def corrected(self) -> StudyConfig:
        """Return a copy of this config with the five biased counting rules disabled."""
        return replace(
            self,
            background_crosses_year=True,
            include_final_month=True,
            zero_gap_is_incident=False,
            one_case_per_month=True,
            resolve_demographics_first=True,
        )


DEFAULT_STUDY_CONFIG = StudyConfig()
