"""Tests that the README examples run as written."""

import re
from datetime import date
from pathlib import Path

from tests import scenario
from tests.helpers import row_multiset, day, make_df, write_tables

VENDOR_SCHEMA = "id int, vat_id string, account string, last_modified timestamp_ntz, extract_ts timestamp_ntz"


def test_python_examples(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path / "raw", **scenario.TABLES)
    # The tax numbers and accounts are synthetic.
    vendors = [
        {"id": 1, "vat_id": "xx1", "account": "XX00 1"},
        {"id": 2, "account": "XX001", "extract_ts": day(1)},
    ]
    invoices = [
        {"vendor_id": vendor_id, "issued_on": date(2024, 1, vendor_id)}
        for vendor_id in (1, 2)
    ]
    make_df(spark, vendors, VENDOR_SCHEMA).write.parquet(f"{input_dir}/vendor.parquet")
    make_df(spark, invoices, "vendor_id bigint, issued_on date").write.parquet(
        f"{input_dir}/invoice.parquet"
    )

    readme = (Path(__file__).parent.parent / "README.md").read_text()
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL))
    namespace = {}
    exec(re.sub(r'"(raw|curated|suppliers)"', rf'"{tmp_path}/\1"', code), namespace)

    assert namespace["master"].count() == len(scenario.MASTERS)
    suppliers = (
        namespace["published"]
        .read("master")
        .select("id", "tax_number", "iban", "last_invoice")
    )
    assert row_multiset(suppliers) == row_multiset(
        [(1, "XX1", "XX001", date(2024, 1, 2))]
    )
