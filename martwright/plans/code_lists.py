"""Code lists that other marts and reports filter on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.marts import codes
from martwright.marts.codes import CODES
from martwright.operators.frames import stage
from martwright.settings import Site
from martwright.sources.delivery import Sources
from martwright.storage.store import Store


@dataclass(frozen=True)
class CodeLists:
    """Code lists read from the code mart if it is stored, or else derived from the sources.

    A derived list reads only the sources it depends on and is materialized. This gives Spark
    accurate size statistics when it plans a join with a fact table, so it can broadcast the list
    without shuffling the facts first.
    """

    sources: Sources
    site: Site
    store: Store

    @property
    def scheduling(self) -> DataFrame:
        """The prs_id and sch_activity of the scheduling codes. May contain duplicate codes."""
        if self.store.holds(CODES):
            return self.store.read(CODES).where(col("is_scheduling") == "Y")
        return self._derived_scheduling

    @property
    def billing(self) -> DataFrame:
        """The billable codes, one row per warehouse procedure, with its name and category."""
        return self._classified.where(col("is_billing") == "Y")

    @property
    def supplies(self) -> DataFrame:
        """The prs_id and hsp_code of drugs and supplies. May contain duplicate codes."""
        return self._classified.where(col("is_drug") == "Y").select(
            "prs_id", "hsp_code"
        )

    def find_scheduling(self) -> DataFrame:
        """Derive the scheduling codes and their appointment counts from the sources."""
        return codes.find_scheduling(
            self.sources.cpt, self.sources.vw_schedule, self.site.codes
        )

    def find_ordering(self) -> DataFrame:
        """Derive the ordering codes and their order counts from the sources."""
        sources = self.sources
        history_floor = self.site.history_floor
        return codes.find_ordering(
            sources.cpt, sources.obs_req, sources.clinical_orders, history_floor
        )

    def mart_rows(self) -> DataFrame:
        """Build the full code mart from the sources."""
        cpt = self.sources.cpt
        usage_flags = stage(
            codes.compute_usage_flags(cpt, self.find_scheduling(), self.find_ordering())
        )
        return self._classify(usage_flags.where(col("is_ordering") == "Y")).join(
            usage_flags, "prs_id"
        )

    def _classify(self, ordering: DataFrame) -> DataFrame:
        sources = self.sources
        return codes.classify_by_warehouse(
            sources.cpt, sources.proc_dim, ordering, self.site.codes
        )

    @property
    def _classified(self) -> DataFrame:
        return (
            self.store.read(CODES) if self.store.holds(CODES) else self._derived_classes
        )

    @cached_property
    def _derived_classes(self) -> DataFrame:
        """Codes classified without reading orders, which do not affect the billing or drug flag."""
        return stage(self._classify(ordering=CODES.empty(self.sources.spark)))

    @cached_property
    def _derived_scheduling(self) -> DataFrame:
        return stage(self.find_scheduling().select("prs_id", "sch_activity"))
