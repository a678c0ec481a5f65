"""Shared inputs for the queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from onefold.domains.patient import PATIENT
from onefold.execution import make_temp_path
from onefold.operators.resolution import State
from onefold.operators.staging import conform_sources
from onefold.sources.catalog import Catalog
from onefold.sources.state import load_state
from onefold.sources.store import TableStore
from onefold.specs import Domain

ATTRIBUTES = PATIENT.attribute_names
CARE_SOURCES = ("hospital", "clinic")


@dataclass
class Workspace:
    """One domain's input data directory, paired with a new temporary output location."""

    spark: SparkSession
    data_dir: str
    domain: Domain = PATIENT

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.data_dir, self.domain.tables)

    @cached_property
    def state(self) -> State:
        """The stored masters and links."""
        return load_state(self.spark, self.data_dir, self.domain)

    @cached_property
    def output(self) -> str:
        return make_temp_path(self.spark, "output")

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.output)

    def records(self, *source_names: str) -> DataFrame:
        """Return conformed records from the named sources, or from all sources by default."""
        return conform_sources(
            self.catalog,
            self.domain.only(*source_names) if source_names else self.domain,
        )
