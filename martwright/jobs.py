"""Registry of batch jobs by name. Each takes a session, a source directory and `Options`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright import learning, maintenance, plans, quality, reports, research

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, maintenance, quality, research, reports, learning)
    for name in package.__all__
}
