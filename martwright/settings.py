"""Clinic-specific configuration: deny lists, categories and statuses.

String comparisons ignore case and trailing spaces, matching the health record system.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, is_dataclass
from datetime import datetime
from typing import Any, get_args, get_origin, get_type_hints


@dataclass(frozen=True)
class PatientRules:
    """Rules for identifying test patients. Patterns use the SQL LIKE wildcards % and _."""

    ids: tuple[int, ...] = (0, 123456)
    names: tuple[str, ...] = ("DEMO, PERSON",)
    # Names that staff use to book machine checks, meetings and placeholders.
    name_patterns: tuple[str, ...] = (
        "%physics%",
        "%test,%",
        "%, test",
        "%do not%",
        "%meeting%",
        "%phantom%",
        "zz%",
        "xx%",
        "xvi %",
        "%daily_qa%",
        "%igrt qa%",
        "%imaging qa%",
        "%dosimetry%",
    )
    mrns: tuple[str, ...] = ("4242",)


@dataclass(frozen=True)
class CodeRules:
    """Rules for classifying entries in the code table."""

    administrative_activities: tuple[str, ...] = ("BREAKROOM", "HUDDLE", "DOWNTIME")
    administrative_ids: tuple[int, ...] = (10891, 13797)
    administrative_categories: tuple[str, ...] = ("Admin", "FC", "MedRecords")
    deleted_prefixes: tuple[str, ...] = ("X",)
    invalid_codes: tuple[str, ...] = ("X",)
    invalid_prefixes: tuple[str, ...] = ("X99",)
    scheduling_categories: tuple[str, ...] = ("clinicvisit", "consult", "infusion")
    # Prefixes of the HCPCS ranges for drugs and supplies, and the modifier for waste.
    supply_prefixes: tuple[str, ...] = ("A", "C", "G", "J", "P", "Q", "S")
    waste_modifier: str = "JW"


@dataclass(frozen=True)
class AppointmentStatuses:
    """Appointment status codes. `captured` means that the visit took place."""

    captured: tuple[str, ...] = ("F", "O")
    no_show: tuple[str, ...] = ("N",)
    cancelled: tuple[str, ...] = ("X",)
    treatment_break: tuple[str, ...] = ("B",)


@dataclass(frozen=True)
class Facility:
    """A reporting facility."""

    id: int
    name: str


@dataclass(frozen=True)
class FacilityRule:
    """Maps appointments to a facility when all specified conditions match.

    Conditions are LIKE patterns, so "%" matches any non-null value.
    """

    facility: Facility
    dept: str | None = None
    location: str | None = None
    activity: str | None = None


@dataclass(frozen=True)
class FacilityRules:
    """Facility rules in order of precedence, with a default for unmatched appointments."""

    rules: tuple[FacilityRule, ...] = (
        FacilityRule(Facility(77, "North Clinic"), dept="MED", location="North"),
        FacilityRule(Facility(89, "Radiosurgery Suite"), dept="RAD", activity="V7"),
        FacilityRule(Facility(102, "Radiation Center"), dept="RAD", activity="%"),
    )
    default: Facility = Facility(5, "Main Campus")
    radiation_ids: tuple[int, ...] = (89, 102)


@dataclass(frozen=True)
class DrugRules:
    """Rules for which administration records count as administered doses."""

    # Void, hold and pending.
    not_given_statuses: tuple[int, ...] = (1, 4, 7)
    retired_drug_ids: tuple[int, ...] = (929,)
    anticancer_types: tuple[str, ...] = ("Anticancer",)
    # Refresh the drug mart by content instead of timestamp, to load late and corrected doses.
    accept_late_doses: bool = False


@dataclass(frozen=True)
class Site:
    """All settings for one clinic."""

    history_floor: datetime = datetime(2010, 1, 1)
    patients: PatientRules = PatientRules()
    codes: CodeRules = CodeRules()
    statuses: AppointmentStatuses = AppointmentStatuses()
    facilities: FacilityRules = FacilityRules()
    drugs: DrugRules = DrugRules()
    tumour_code_prefixes: tuple[str, ...] = ("TU",)

    @classmethod
    def from_json(cls, text: str) -> Site:
        """Parse JSON that mirrors these dataclasses. Omitted settings keep their defaults."""
        return from_json_value(cls, json.loads(text), "site")


def from_json_value(target_type: Any, value: Any, path: str) -> Any:
    """Deserialize a JSON value into `target_type`, rejecting unknown keys and type mismatches."""
    if is_dataclass(target_type) and isinstance(value, dict):
        field_types = get_type_hints(target_type)
        if unknown_keys := sorted(value.keys() - field_types.keys()):
            raise ValueError(f"{path} has no setting {', '.join(unknown_keys)}")
        return target_type(
            **{
                k: from_json_value(field_types[k], v, f"{path}.{k}")
                for k, v in value.items()
            }
        )
    if get_origin(target_type) in (tuple, Sequence):
        if not isinstance(value, list):
            raise ValueError(f"{path} must be a list")
        return tuple(
            from_json_value(get_args(target_type)[0], item, path) for item in value
        )
    if target_type is datetime and isinstance(value, str):
        return datetime.fromisoformat(value)
    if not isinstance(value, target_type):
        raise ValueError(f"{path} cannot be {value!r}")
    return value
