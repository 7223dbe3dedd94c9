"""Tables derived from clinical orders: observation requests and provisional diagnoses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct

from martwright.functions.times import to_calendar_date, timestamp_ntz_lit
from martwright.marts.orders import filter_current_revisions, get_current_requests
from martwright.marts.visits import attach_same_day_visit, get_visit_days
from martwright.operators.asof import asof_join
from martwright.operators.joins import anti_join, semi_join
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.tables import Table

OBSERVATION_ORDERS = Table(
    "observation_orders",
    """orc_set_id bigint, prs_id bigint, obs_dttm timestamp_ntz, pat_id1 bigint,
    ordering_provider_id bigint, hsp_code string, cpt_desc string, visit_key string""",
)


def build_observation_requests(workspace: Workspace) -> DataFrame:
    """Return non-test patients' current requests for known codes, joined to the same-day visit."""
    sources = workspace.sources
    recent_requests = sources.obs_req.where(
        col("obs_dttm") >= timestamp_ntz_lit(workspace.site.history_floor)
    )
    current_requests = get_current_requests(recent_requests, sources.clinical_orders)
    patient_requests = semi_join(current_requests, workspace.real_patients, "pat_id1")
    dated_requests = patient_requests.withColumn(
        "obs_date", to_calendar_date("obs_dttm")
    )
    codes = sources.cpt.select(
        "prs_id", "hsp_code", col("description").alias("cpt_desc")
    )
    return attach_same_day_visit(dated_requests, workspace.visits, "obs_date").join(
        codes, "prs_id"
    )


def fill_diagnosis_gaps(
    visits: DataFrame,
    diagnoses: DataFrame,
    clinical_orders: DataFrame,
    diagnosis_lookup: DataFrame,
    max_age: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return visit days with no coded diagnosis, imputed from the latest order within `max_age`."""
    undiagnosed_days = anti_join(
        get_visit_days(visits), diagnoses, ["pat_id1", "appt_date"]
    )
    latest_daily_orders = (
        filter_current_revisions(clinical_orders)
        .join(diagnosis_lookup, "tpg_id")
        .groupBy("pat_id1", to_calendar_date("edit_dttm").alias("edit_date"))
        .agg(
            F.max(struct("edit_dttm", "orc_set_id", "tpg_id", "diag_code")).alias(
                "order"
            )
        )
    )
    return asof_join(
        undiagnosed_days,
        latest_daily_orders,
        ["pat_id1"],
        row_time="appt_date",
        event_time="edit_date",
        direction="backward",
        within=max_age,
    ).select(
        "visit_key",
        "pat_id1",
        "appt_date",
        "match.order.orc_set_id",
        "match.order.tpg_id",
        "match.order.diag_code",
        datediff("appt_date", "match.edit_date").alias("order_age_days"),
    )


def observation_orders_mart(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rebuild the mart of current test, referral and appointment requests of non-test patients."""
    workspace = Workspace.open(spark, source_dir, options)
    return workspace.store.publish(
        OBSERVATION_ORDERS, build_observation_requests(workspace)
    )


def diagnosis_gap_fill(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Impute missing visit-day diagnoses from the latest order to compensate for coding lag."""
    workspace = Workspace.open(spark, source_dir, options)
    sources = workspace.sources
    return fill_diagnosis_gaps(
        workspace.visits,
        workspace.diagnosed,
        sources.clinical_orders,
        sources.diagnosis_book,
    )
