"""Entity resolution and master data management on Apache Spark."""

from onefold.domains import EMPLOYEE, PATIENT
from onefold.operators.masking import Exemption, MaskPolicy, Reader, masked_view
from onefold.operators.resolution import Changes, State
from onefold.plans.daily import RunOptions, run_domain, run_domains, run_from_config
from onefold.plans.publication import publish_domain, publish_reader_views
from onefold.plans.retirement import retire_source
from onefold.plans.sharing import expose_tables
from onefold.session import build_session
from onefold.sources.catalog import Catalog
from onefold.sources.parquet_extracts import load_parquet_files
from onefold.sources.state import load_state
from onefold.sources.store import TableStore
from onefold.specs import Attribute, ConfigError, Domain, Edge, Rule, Source, Table

__all__ = [
    "EMPLOYEE",
    "PATIENT",
    "Attribute",
    "Catalog",
    "Changes",
    "ConfigError",
    "Domain",
    "Edge",
    "Exemption",
    "MaskPolicy",
    "Reader",
    "Rule",
    "RunOptions",
    "Source",
    "State",
    "Table",
    "TableStore",
    "build_session",
    "expose_tables",
    "load_parquet_files",
    "load_state",
    "masked_view",
    "publish_domain",
    "publish_reader_views",
    "retire_source",
    "run_domain",
    "run_domains",
    "run_from_config",
]
