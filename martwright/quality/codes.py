"""Code usage statistics for maintainers of the code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest

from martwright.functions.text import normalize_text
from martwright.functions.times import to_calendar_date
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.sources.delivery import Sources


def _aggregate_usage(
    df: DataFrame, code_col: Column | str, id_col: str, timestamp_col: str, metric: str
) -> DataFrame:
    return df.groupBy(code_col).agg(
        count_distinct(id_col).alias(metric),
        F.max(to_calendar_date(timestamp_col)).alias(f"last_{metric}"),
    )


def count_code_uses(sources: Sources) -> DataFrame:
    """Count appointments, charges, orders and doses per code, with the date it was last used."""
    activity, site_code = (
        normalize_text(col_name).alias("site_code")
        for col_name in ("activity", "hsp_code")
    )
    appointment_usage_df = _aggregate_usage(
        sources.vw_schedule, activity, "sch_id", "app_dttm", "appointments"
    )
    charge_usage_df = _aggregate_usage(
        sources.charge, "prs_id", "chg_id", "proc_dttm", "charges"
    )
    order_usage_df = _aggregate_usage(
        sources.obs_req, "prs_id", "orc_set_id", "obs_dttm", "order_sets"
    )
    dose_usage_df = _aggregate_usage(
        sources.pharm_adm, "prs_id", "rxa_set_id", "adm_dttm", "administrations"
    )

    codes_df = sources.cpt.select("prs_id", site_code)
    shared_activity_df = (
        codes_df.where(col("site_code") != "")
        .groupBy("site_code")
        .agg((count("*") - 1).alias("codes_sharing_activity"))
    )
    for counts_df in (
        appointment_usage_df,
        shared_activity_df,
        charge_usage_df,
        order_usage_df,
        dose_usage_df,
    ):
        codes_df = codes_df.join(counts_df, counts_df.columns[0], "left")
    metrics = ["appointments", "charges", "order_sets", "administrations"]
    last_used = greatest(*(f"last_{metric}" for metric in metrics)).alias("last_used")
    return codes_df.select(
        "prs_id", *metrics, last_used, "codes_sharing_activity"
    ).fillna(0)


def code_usage(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report how often and how recently each code is used, to find unused and shared codes."""
    return count_code_uses(Workspace.open(spark, source_dir, options).sources)
