"""Helpers for reading versioned orders and their observation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions.rules import all_not_null
from martwright.operators.joins import lookup_join

CURRENT_VERSION = 0
OBSERVATION_ORDER = 1


def filter_current_revisions(revisions: DataFrame) -> DataFrame:
    """Return the rows of a versioned table that have not been superseded."""
    return revisions.where(col("version") == CURRENT_VERSION)


def filter_observation_orders(clinical_orders: DataFrame) -> DataFrame:
    """Return the order revisions for tests, referrals or appointments rather than drugs."""
    return clinical_orders.where(col("order_type") == OBSERVATION_ORDER)


def get_current_requests(obs_req: DataFrame, clinical_orders: DataFrame) -> DataFrame:
    """Return the distinct current requests of current observation orders.

    Requests with a null order, code or timestamp are dropped. Each row includes its order's
    pat_id1 and ordering_provider_id.
    """
    orders = filter_observation_orders(
        filter_current_revisions(clinical_orders)
    ).select("orc_set_id", "pat_id1", col("ord_provider").alias("ordering_provider_id"))
    request_columns = ["orc_set_id", "prs_id", "obs_dttm"]
    requests = (
        filter_current_revisions(obs_req)
        .where(all_not_null(*request_columns))
        .select(request_columns)
    )
    return lookup_join(requests.distinct(), orders.distinct(), "orc_set_id", "inner")
