"""Tests for source retirement, using synthetic data."""

from dataclasses import replace
from datetime import date

import pytest

from onefold import PATIENT, ConfigError, TableStore, retire_source, run_domain
from onefold.plans.metadata import write_source_metadata
from tests.helpers import make_catalog, day, make_state

TABLES = {
    "patient": [
        {"id": 1, "nhs_number": 1, "last_modified": day(1)},
        {
            "id": 2,
            "first_name": "Older",
            "last_name": "Hale",
            "post_code": "P1",
            "last_modified": day(1),
        },
        {"id": 3, "first_name": "", "last_modified": day(2)},
    ],
    "portal_account": [
        {
            "account_ref": "p",
            "given_name": "Tied",
            "postal_code": "P3",
            "updated_at": day(2),
        }
    ],
    "appointment": [{"id": 1, "patient_id": 2, "actual_date": date(2024, 2, 1)}],
    "clinic_client": [
        {
            "client_id": uid,
            "nnn": 70,
            "lmd": day(5),
            "legal_hold": uid == "held",
            "admitted_on": date(2020, 1, 1),
        }
        for uid in ("shared", "held", "alone", "open", "unseen")
    ],
}
LINKS = [
    (1, "1", 1),
    *((1, "2", 2), (1, "3", 2), (3, "p", 2), (2, "shared", 2)),
    (2, "held", 3),
    *((2, "alone", 4), (1, "vanished", 4), (2, None, 4)),
    *((2, "open", None), (2, "dangling", 99)),
]


def test_retire_source_requires_legal_hold_calculation(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ConfigError, match="must calculate legal_hold"):
        retire_source(
            make_catalog(spark), PATIENT, "clinic", make_state(spark, [], []), store
        )
    assert store.snapshot().number == 0
