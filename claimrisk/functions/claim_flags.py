"""Boolean claim flags shared by claim-level jobs and provider features. The flags are never null."""

from __future__ import annotations

from collections.abc import Iterable

from claimrisk.domain import (
    FIXED_HOLIDAYS,
    FLOATING_HOLIDAYS,
    HIGH_PAYING_CODES,
    SCHOOL_AGES,
    SCHOOL_HOURS,
)
from claimrisk.functions.sql import is_in

SATURDAY = 5


def is_school_age(age: str = "patient_age") -> str:
    """Check whether the patient is of school age."""
    return f"({age} >= {SCHOOL_AGES[0]} AND {age} <= {SCHOOL_AGES[1]}) IS TRUE"


def is_school_hours(hour: str = "service_hour", weekday: str = "day_of_week") -> str:
    """Check whether the service falls within school hours, Monday to Friday."""
    return f"({hour} >= {SCHOOL_HOURS[0]} AND {hour} <= {SCHOOL_HOURS[1]} AND {weekday} < {SATURDAY}) IS TRUE"


def is_holiday(date: str = "service_date") -> str:
    """Check whether the service falls on a federal holiday in any year."""

    def is_nth_weekday(n: int) -> str:
        return (
            f"datediff(last_day({date}), {date}) < 7"
            if n == -1
            else f"(day({date}) + 6) div 7 = {n}"
        )

    fixed = (
        f"month({date}) = {month} AND day({date}) = {day}"
        for month, day in FIXED_HOLIDAYS
    )
    floating = (
        f"month({date}) = {month} AND weekday({date}) = {weekday} AND {is_nth_weekday(occurrence)}"
        for month, weekday, occurrence in FLOATING_HOLIDAYS
    )
    return f"({' OR '.join([*fixed, *floating])}) IS TRUE"


def is_high_paying_code(
    code: str = "hcpcs_code", codes: Iterable[str] = HIGH_PAYING_CODES
) -> str:
    """Check whether the procedure code is one of the high-paying codes targeted by upcoding."""
    return f"({is_in(code, codes)}) IS TRUE"


def is_state_mismatch(
    provider_state: str = "provider_state", patient_state: str = "patient_state"
) -> str:
    """Check whether the provider and patient states differ or either is null."""
    return f"({provider_state} = {patient_state}) IS NOT TRUE"
