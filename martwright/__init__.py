"""Build clean reporting marts from a clinic's health record tables with Spark."""

from martwright.plans.refresh import refresh_marts
from martwright.plans.workspace import Options, Workspace
from martwright.settings import Site
from martwright.sources.delivery import Sources
from martwright.storage.store import Store

__all__ = ["Options", "Site", "Sources", "Store", "Workspace", "refresh_marts"]
