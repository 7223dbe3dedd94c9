"""Streaming jobs that keep stored tables up to date, handling late and out-of-order rows."""

from martwright.streaming.coverage import follow_uncharged_appointments
from martwright.streaming.marts import (
    follow_administrations,
    follow_charges,
    follow_diagnoses,
    follow_visits,
)
from martwright.streaming.sessions import follow_infusion_sessions
from martwright.streaming.tallies import (
    follow_current_orders,
    follow_daily_charge_totals,
)

__all__ = [
    "follow_administrations",
    "follow_charges",
    "follow_current_orders",
    "follow_daily_charge_totals",
    "follow_diagnoses",
    "follow_infusion_sessions",
    "follow_uncharged_appointments",
    "follow_visits",
]
