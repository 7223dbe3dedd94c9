"""Tests for the SQL views that expose the marts under stable names."""

import pytest
from pyspark.sql.functions import raise_error

from martwright import Store
from martwright.maintenance.corrections import backfill_year, merge_charge_corrections
from martwright.marts.charges import CHARGES
from martwright.marts.patients import PATIENTS
from martwright.plans.refresh import refresh
from martwright.plans.views import publish_views
from tests.plain_clinic import charge, make_patient
from tests.support import at, collect_values


def test_views_reflect_refreshes_corrections_and_backfills(spark, clinic):
    def query_view(view_name, column):
        return collect_values(
            spark.sql(f"SELECT {column} FROM followed.{view_name}"), column
        )

    publish_views(clinic().store, "followed")
    assert query_view("charges", "chg_id") == []
    refresh(clinic(), PATIENTS, CHARGES)
    late_charge = charge(chg_id=56, proc_dttm=at("2015-06-01"))
    refresh(clinic(patient=[make_patient(mrns=["2"])], charge=[late_charge]), CHARGES)
    assert query_view("patients", "mrn") == ["2"]
    assert (query_view("charges", "chg_id"), query_view("charges_delta", "chg_id")) == (
        [55, 56],
        [56],
    )
    assert spark.table("followed.charges").schema == CHARGES.schema

    merge_charge_corrections(clinic(charge=[late_charge]))
    assert query_view("charges", "chg_id") == [56]
    backfill_year(clinic(), 2015)
    assert query_view("charges", "chg_id") == []


def test_failed_refresh_is_not_visible_until_rerun_completes(spark, clinic, options):
    refresh(clinic(), PATIENTS, CHARGES)
    workspace = clinic(patient=[make_patient(mrns=["2"])], charge=[charge(chg_id=56)])
    failing_df = workspace.sources.charge.withColumn(
        "modifier1", raise_error("disk lost").cast("string")
    )
    with pytest.raises(Exception, match="disk lost"):
        refresh(workspace.narrowed(charge=failing_df), CHARGES)

    reader_session = spark.newSession()
    publish_views(Store(reader_session, options.store_dir), "stopped")
    assert collect_values(reader_session.table("stopped.patients"), "mrn") == ["500001"]
    refresh(workspace.next_run(), CHARGES)
    assert collect_values(reader_session.table("stopped.patients"), "mrn") == ["2"]
