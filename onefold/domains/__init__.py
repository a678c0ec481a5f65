"""Built-in domains. Any custom :class:`~onefold.specs.Domain` works with the same jobs."""

from __future__ import annotations

from onefold.domains.employee import EMPLOYEE
from onefold.domains.patient import PATIENT
from onefold.specs import ConfigError, Domain

DOMAINS = (PATIENT, EMPLOYEE)


def find_domain(domain: Domain | str | int) -> Domain:
    """Look up a built-in domain by name or id. A ``Domain`` instance is returned unchanged."""
    if isinstance(domain, Domain):
        return domain
    for candidate in DOMAINS:
        if domain in (candidate.name, candidate.id):
            return candidate
    raise ConfigError(
        f"unknown domain {domain!r}; known are {[candidate.name for candidate in DOMAINS]}"
    )
