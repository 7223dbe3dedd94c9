"""Build an SCD Type 2 history table of orders, with a validity period for each revision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from martwright.functions.rules import holds
from martwright.marts.orders import CURRENT_VERSION
from martwright.operators.sequences import (
    with_running_columns,
    lead_struct,
    lag_struct,
    row_position,
)
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.tables import Table

ORDER_HISTORY = Table(
    "order_history",
    """orc_set_id bigint, version int, revision_number int, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean, order_type int, ord_provider bigint,
    changed boolean""",
)

_TRACKED_COLUMNS = ("order_type", "ord_provider")


def revision_periods(clinical_orders: DataFrame) -> DataFrame:
    """Return each revision with its validity period and a flag for type or provider changes.

    A revision is valid until the next one. Revisions are ordered by version, with the current one
    last. Edit times are unreliable, so they are reported but not used for ordering.
    """
    is_current = (col("version") == CURRENT_VERSION).alias("is_current")
    revisions = clinical_orders.select(
        "orc_set_id", "version", is_current, "edit_dttm", *_TRACKED_COLUMNS
    )
    return with_running_columns(
        revisions.distinct(),
        ["orc_set_id"],
        ["is_current", "version"],
        position=row_position(),
        earlier=lag_struct(*_TRACKED_COLUMNS),
        later=lead_struct("edit_dttm"),
    ).withColumns(
        {
            "revision_number": col("position").cast("int"),
            "valid_from": col("edit_dttm"),
            "valid_to": col("later.edit_dttm"),
            "changed": holds(col("earlier") != struct(*_TRACKED_COLUMNS)),
        }
    )


def order_revision_history(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Store versioned orders as a history table with validity periods and change flags."""
    workspace = Workspace.open(spark, source_dir, options)
    return workspace.store.publish(
        ORDER_HISTORY, revision_periods(workspace.sources.clinical_orders)
    )
