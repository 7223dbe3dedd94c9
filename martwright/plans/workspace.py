"""Job execution context: source tables, site settings, the store and the marts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from martwright.functions.times import to_calendar_date, timestamp_ntz_lit
from martwright.marts import charges, diagnoses, drugs, patients, visits
from martwright.marts.codes import CODES
from martwright.operators.frames import stage, materialize_temporarily
from martwright.operators.incremental import (
    filter_to_batch_keys,
    deduplicate_for_batch,
    filter_new_keys,
)
from martwright.operators.joins import semi_join
from martwright.plans.code_lists import CodeLists
from martwright.session import enable_skew_join_optimization, enable_concurrent_writers
from martwright.settings import Site
from martwright.sources.delivery import Sources
from martwright.sources.schemas import SOURCE_TABLES
from martwright.storage.folders import new_scratch_path
from martwright.storage.store import SALT_COLUMN, Store, repartition_by_key
from martwright.storage.tables import Table


@dataclass(frozen=True)
class Options:
    """Run configuration for a job.

    `run_time` is added to the rows the job writes and identifies the run: a refresh with the same
    time as a completed run is a no-op. It is therefore required when `store_dir` is set. Without
    a `store_dir`, the job uses an empty store in scratch space and defaults to a fixed run time
    so that results are reproducible.
    """

    store_dir: str | None = None
    site: Site = Site()
    run_time: datetime | None = None

    def __post_init__(self) -> None:
        if self.store_dir and not self.run_time:
            raise ValueError("a job on a store needs a run_time")


TRIAL_RUN_TIME = datetime(2024, 1, 1)
DEFAULT_OPTIONS = Options()


class Workspace:
    """Provides each mart to a job, read from the store if present or derived from the sources."""

    def __init__(self, sources: Sources, options: Options = DEFAULT_OPTIONS) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.site = options.site
        self.run_time = options.run_time or TRIAL_RUN_TIME
        self.store = Store(
            self.spark, options.store_dir or new_scratch_path(self.spark, "store")
        )
        self.codes = CodeLists(sources, self.site, self.store)
        self._kept: dict[str, DataFrame] = {}
        self._named_revisions: DataFrame | None = None
        enable_skew_join_optimization(self.spark)
        enable_concurrent_writers(self.spark)

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
    ) -> Workspace:
        """Create a workspace from a directory of Parquet source tables."""
        return cls(Sources.from_folder(spark, source_dir), options)

    def next_run(
        self, sources: Sources | None = None, **overrides: Site | datetime
    ) -> Workspace:
        """Return a workspace on the same store, overriding `sources`, `site` or `run_time`."""
        options = replace(
            Options(self.store.root.path, self.site, self.run_time), **overrides
        )
        return Workspace(sources or self.sources, options)

    def from_scratch(self) -> Workspace:
        """Return a workspace with an empty store, so every mart is derived from the sources."""
        return Workspace(self.sources, Options(None, self.site, self.run_time))

    def narrowed(self, **tables: DataFrame) -> Workspace:
        """Return a copy with the given source tables or marts replaced by batch-scoped subsets."""
        scoped_workspace = copy(self)
        scoped_workspace.sources = self.sources.replacing(
            **{name: df for name, df in tables.items() if name in SOURCE_TABLES}
        )
        scoped_workspace._kept = self._kept | tables
        return scoped_workspace

    @contextmanager
    def around_slips(self, schedule_sets_df: DataFrame) -> Iterator[Workspace]:
        """Yield a workspace scoped to the revisions and appointments of staged schedule sets."""
        revisions_df = filter_to_batch_keys(
            self.sources.schedule_rev, schedule_sets_df, "sch_set_id"
        )
        with materialize_temporarily(revisions_df.select("sch_id")) as revision_ids_df:
            appointments_df = filter_to_batch_keys(
                self.sources.vw_schedule, revision_ids_df, "sch_id"
            )
            yield self.narrowed(schedule_rev=revisions_df, vw_schedule=appointments_df)

    @contextmanager
    def around_charges(self, batch_df: DataFrame) -> Iterator[Workspace]:
        """Yield a workspace scoped to the revisions and visits referenced by staged charges."""
        revisions_df = filter_to_batch_keys(
            self.sources.schedule_rev, batch_df, "sch_id"
        )
        with materialize_temporarily(
            visits.map_revisions_to_schedule_sets(revisions_df)
        ) as revision_map_df:
            visits_df = filter_to_batch_keys(
                self.mart(visits.VISITS, around=revision_map_df),
                revision_map_df,
                "sch_set_id",
            )
            scoped_workspace = self.narrowed(
                schedule_rev=revisions_df, visits=visits_df
            )
            scoped_workspace._named_revisions = revision_map_df
            yield scoped_workspace

    def around_chartings(self, batch_df: DataFrame) -> Workspace:
        """Return a workspace scoped to the orders and visits that staged chartings can link to."""
        min_date, max_date = batch_df.select(
            F.min(to_calendar_date("adm_dttm")), F.max(to_calendar_date("adm_dttm"))
        ).first()
        visits_in_range_df = self.visits.where(
            col("appt_date").between(min_date, max_date)
        )
        return self.narrowed(
            clinical_orders=filter_to_batch_keys(
                self.sources.clinical_orders, batch_df, "orc_set_id"
            ),
            visits=filter_to_batch_keys(visits_in_range_df, batch_df, "pat_id1"),
        )

    def keep(self, *marts: Table) -> Workspace:
        """Materialize the given marts, unless already stored, so that repeated reads reuse them."""
        for mart in marts:
            if not self._at_hand(mart):
                self._kept[mart.name] = stage(self.derive(mart))
        return self

    def mart(self, mart: Table, around: DataFrame | None = None) -> DataFrame:
        """Return the stored mart, falling back to the rows an initial load would write.

        If `around` is given, stored partitions that none of its rows map to are pruned.
        """
        if mart.name in self._kept:
            return self._kept[mart.name]
        if not self.store.holds(mart):
            return self.derive(mart)
        return (
            self.store.read(mart)
            if around is None
            else self.store.read_around(mart, around)
        )

    def derive(self, mart: Table) -> DataFrame:
        """Build a mart from the current sources, ignoring its stored rows."""
        sources = self.sources
        builders = {
            patients.PATIENTS: lambda: patients.flag_valid_patients(
                sources.patient, self.site.patients
            ),
            CODES: self.codes.mart_rows,
            visits.VISITS: lambda: self.visit_rows(
                self.qualifying(sources.vw_schedule)
            ),
            charges.CHARGES: lambda: self.charge_rows(
                self.billable_links(sources.charge)
            ),
            diagnoses.DIAGNOSES: lambda: self.diagnosis_rows(self._charges_or_links()),
            drugs.DRUGS: lambda: self.drug_rows(sources.pharm_adm),
        }
        return mart.conform(self.stamp(builders[mart]()))

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add a run_date column containing the run time."""
        return df.withColumn("run_date", timestamp_ntz_lit(self.run_time))

    @property
    def patients(self) -> DataFrame:
        """The patient mart."""
        return self.mart(patients.PATIENTS)

    @property
    def visits(self) -> DataFrame:
        """The visit mart."""
        return self.mart(visits.VISITS)

    @property
    def charges(self) -> DataFrame:
        """The charge mart."""
        return self.mart(charges.CHARGES)

    @property
    def diagnoses(self) -> DataFrame:
        """The diagnosis mart."""
        return self.mart(diagnoses.DIAGNOSES)

    @property
    def drugs(self) -> DataFrame:
        """The administered drug mart."""
        return self.mart(drugs.DRUGS)

    @property
    def real_patients(self) -> DataFrame:
        """The pat_id1 of every valid patient mart row. May contain duplicates."""
        return patients.filter_valid_patients(self.patients).select("pat_id1")

    @property
    def doses(self) -> DataFrame:
        """All administered doses, with labels but without the drug mart's order and visit links."""
        return self._described(
            drugs.filter_eligible_chartings(self.sources.pharm_adm, self.site)
        )

    @property
    def billed(self) -> DataFrame:
        """The charge mart's id, patient, date and diagnosis slots, which need no visit join."""
        if self._at_hand(charges.CHARGES):
            df = self.charges
        else:
            df = self.billable(self.sources.charge).withColumn(
                "appt_date", to_calendar_date("proc_dttm")
            )
        return df.select("chg_id", "pat_id1", "appt_date", *charges.DIAGNOSIS_SLOTS)

    @property
    def diagnosed(self) -> DataFrame:
        """The diagnosis mart without visit keys, avoiding the visit join. May contain duplicates."""
        if self._at_hand(diagnoses.DIAGNOSES):
            return self.diagnoses.drop("visit_key", "run_date")
        return diagnoses.explode_diagnosis_slots(self.billed).join(
            self.sources.diagnosis_book, "tpg_id"
        )

    @property
    def dosed(self) -> DataFrame:
        """The drug mart's id, patient and date, which need no linking. May contain duplicates."""
        if self._at_hand(drugs.DRUGS):
            df = self.drugs
        else:
            df = self.given(self.sources.pharm_adm).withColumn(
                "adm_date", to_calendar_date("adm_dttm")
            )
        return df.select("rxa_set_id", "pat_id1", "adm_date")

    def qualifying(self, vw_schedule: DataFrame) -> DataFrame:
        """Filter to the appointments that qualify their schedule set as a visit."""
        revisions_df = self.sources.schedule_rev
        return visits.get_qualifying_appointments(
            vw_schedule,
            revisions_df,
            self.real_patients,
            self.codes.scheduling,
            self.site,
        )

    def visit_rows(
        self, schedule_sets_df: DataFrame | None = None, arranged: bool = False
    ) -> DataFrame:
        """Build visit mart rows for the given schedule sets, partitioned for writing if `arranged`.

        `schedule_sets_df` can be omitted inside `around_slips`, which already filters the revisions.
        """
        sources = self.sources
        facilities = self.site.facilities
        revisions_df = sources.schedule_rev
        if schedule_sets_df is not None:
            revisions_df = semi_join(revisions_df, schedule_sets_df, "sch_set_id")
        return visits.build_visit_rows(
            sources.vw_schedule, revisions_df, sources.cpt, facilities, arranged
        )

    def eligible_charges(self, charge: DataFrame) -> DataFrame:
        """Return the finalized charges of valid patients."""
        finalized_df = charges.get_finalized_charges(charge, self.site.history_floor)
        return semi_join(finalized_df, self.real_patients, "pat_id1")

    def billable(self, charge: DataFrame) -> DataFrame:
        """Return the eligible charges that have a billing code."""
        return self.eligible_charges(
            charge.join(self.codes.billing, "prs_id", "left_semi")
        )

    def billable_links(self, charge: DataFrame) -> DataFrame:
        """Return the `billable` charges, each with its visit or a fallback key."""
        return self.linked(self.billable(charge))

    @contextmanager
    def new_links(
        self, charge: DataFrame, existing_df: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Yield the `billable_links` whose chg_id is not in `existing_df`.

        New and duplicated charges are identified from their ids first, so the wide rows are
        shuffled only once.
        """
        finalized_df = charges.filter_finalized_rows(charge, self.site.history_floor)
        billable_df = finalized_df.join(self.codes.billing, "prs_id", "left_semi")
        new_df = (
            billable_df
            if existing_df is None
            else filter_new_keys(billable_df, existing_df, "chg_id")
        )
        with (
            materialize_temporarily(self.real_patients) as valid_patients_df,
            materialize_temporarily(
                filter_to_batch_keys(new_df, valid_patients_df, "pat_id1").select(
                    "chg_id", "sch_id"
                )
            ) as batch_keys_df,
            deduplicate_for_batch(finalized_df, batch_keys_df, "chg_id") as batch_df,
            self.around_charges(batch_keys_df) as scoped_workspace,
        ):
            if not batch_keys_df.where(isnull("chg_id")).isEmpty():
                batch_df = batch_df.unionByName(
                    self.billable(charge.where(isnull("chg_id")))
                )
            yield scoped_workspace.linked(batch_df)

    def linked(self, finalized_df: DataFrame) -> DataFrame:
        """Link each finalized charge to its visit or assign a fallback key."""
        if self._named_revisions is not None:
            return charges.link_through_revisions(
                finalized_df, self._named_revisions, self.visits
            )
        return charges.link_to_visits(
            finalized_df, self.sources.schedule_rev, self.visits
        )

    def charge_rows(self, linked_charges_df: DataFrame) -> DataFrame:
        """Build charge mart rows from the output of `billable_links`."""
        return charges.enrich_charges(
            linked_charges_df,
            self.codes.billing,
            self.sources.facility_book,
            self.sources.diagnosis_book,
        )

    def diagnosis_rows(self, linked_charges_df: DataFrame) -> DataFrame:
        """Build diagnosis mart rows from the output of `billable_links` or charge mart rows."""
        return diagnoses.build_daily_diagnoses(
            linked_charges_df, self.sources.diagnosis_book
        )

    def given(self, pharm_adm: DataFrame) -> DataFrame:
        """Filter to the chartings eligible for the drug mart. The history floor is exclusive."""
        in_range_df = pharm_adm.where(
            col("adm_dttm") > timestamp_ntz_lit(self.site.history_floor)
        )
        return drugs.filter_eligible_chartings(in_range_df, self.site)

    def drug_rows(self, pharm_adm: DataFrame, arranged: bool = False) -> DataFrame:
        """Build drug mart rows from the given chartings, partitioned for writing if `arranged`."""
        orders_df = self.sources.clinical_orders
        passthrough_cols = drugs.LINK_COLUMNS
        linked_df = drugs.link_administrations(
            self.given(pharm_adm), orders_df, self.visits
        )
        if arranged:
            linked_df = repartition_by_key(drugs.DRUGS, linked_df, "rxa_set_id")
            passthrough_cols = (*passthrough_cols, SALT_COLUMN)
        doses_df = self._described(linked_df, *passthrough_cols).drop(SALT_COLUMN)
        return drugs.add_standard_codes(doses_df, self.sources.drug_code_mapping)

    def _at_hand(self, mart: Table) -> bool:
        return mart.name in self._kept or self.store.holds(mart)

    def _charges_or_links(self) -> DataFrame:
        """Return the charge mart if available, else linked charges.

        Diagnoses use none of the charge mart's description columns, so those lookups are skipped.
        """
        if self._at_hand(charges.CHARGES):
            return self.charges
        return self.billable_links(self.sources.charge)

    def _described(self, chartings_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        sources = self.sources
        return drugs.label_doses(
            chartings_df,
            sources.drug,
            sources.cpt,
            sources.label_book,
            passthrough_cols,
        )
