"""Jobs that repair stored marts, deliver their changes downstream and maintain mutable tables."""

from martwright.maintenance.administrations import administrations_upsert
from martwright.maintenance.corrections import charges_year_backfill
from martwright.maintenance.order_history import order_revision_history
from martwright.maintenance.purge import purge_test_patients

__all__ = [
    "administrations_upsert",
    "charges_year_backfill",
    "order_revision_history",
    "purge_test_patients",
]
