"""Validate configuration against the input schemas. These checks only analyze query plans and read no rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.execution import run_concurrently
from onefold.operators.metadata import (
    RECORD_GRAIN,
    evaluate_calculations,
    build_entity_spine,
    join_graph,
)
from onefold.operators.resolution import State
from onefold.operators.staging import conform_source, is_unmatchable
from onefold.sources.catalog import Catalog
from onefold.specs import ConfigError, Domain, Source, require_valid_name


@contextmanager
def blaming(culprit: str) -> Iterator[None]:
    """Re-raise configuration and analysis errors as a :class:`ConfigError` prefixed with ``culprit``."""
    try:
        yield
    except (ConfigError, AnalysisException) as error:
        raise ConfigError(f"{culprit}: {str(error).strip().splitlines()[0]}") from error


def check_mapping(catalog: Catalog, domain: Domain, source: Source) -> None:
    """Validate a source's root view, mapping and filters."""
    conform_source(catalog.root(source), source, domain).select(~is_unmatchable(source))


def check_edges(catalog: Catalog, source: Source, state: State) -> DataFrame:
    """Validate a source's join edges and return the unevaluated joined DataFrame."""
    return join_graph(
        build_entity_spine(state, catalog.root(source), source), catalog, source, hot={}
    )


def check_calculations(
    joined: DataFrame,
    domain: Domain,
    calculations: Mapping[str, str],
    rollups: Mapping[str, str],
) -> None:
    """Validate that calculations can be evaluated, rolled up and cast to their master column types."""
    column_types = {column.name: column.data_type for column in domain.derived}
    per_record = evaluate_calculations(joined, RECORD_GRAIN, calculations)
    for name in calculations:
        if name not in column_types:
            raise ConfigError(
                f"{name} is not a derived column of the {domain.name} master"
            )
        require_valid_name(rollups[name], "a roll-up method")
        per_record.groupBy("master_id").agg(
            F.call_function(rollups[name], name).cast(column_types[name])
        )


def validate_domain(catalog: Catalog, domain: Domain) -> None:
    """Raise :class:`ConfigError` if any of the domain's expressions is invalid for the catalog's tables."""
    state = State.empty(catalog.spark, domain)
    for rule in domain.rules:
        with blaming(f"rule {rule.name}"):
            state.master.filter(rule.seedable)
    pinned_catalog = catalog.with_views({})
    run_concurrently(
        catalog.spark,
        *(
            partial(_check_source, pinned_catalog, domain, s, state)
            for s in domain.sources
        ),
    )


def _check_source(
    catalog: Catalog, domain: Domain, source: Source, state: State
) -> None:
    with blaming(f"source {source.name}"):
        check_mapping(catalog, domain, source)
        if source.edges or source.calculations:
            check_calculations(
                check_edges(catalog, source, state),
                domain,
                source.calculations,
                domain.rollups,
            )
