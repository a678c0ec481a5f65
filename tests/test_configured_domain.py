"""Tests for a synthetic domain defined only in configuration tables, and for streaming its link and master updates."""

import pytest
from pyspark.sql import functions as F

from onefold import Attribute, Catalog, ConfigError, TableStore, run_from_config
from onefold.cli import main
from onefold.sources.config import load_domain
from onefold.specs import LINK_SCHEMA
from tests.helpers import row_multiset, make_df

TABLES = {
    "shop": "SELECT * FROM VALUES ('a', 1L, 'A'), ('b', 2L, 'B'), ('c', 3L, 'C') AS t(code, tax, label)",
    "sale": "SELECT * FROM VALUES ('a', 5), ('a', 7), ('b', 1) AS t(shop_code, amount)",
    "domains": "SELECT 3 AS id, 'trader' AS name",
    "trader_sources": """SELECT 1 AS id, 'till' AS source_name, true AS enabled, 'shop' AS root_view_name,
        'code' AS uid_field, 'NULL' AS last_modified_ts_field, 'label' AS title_field, 'tax' AS tax_number_field,
        string(NULL) AS phone_field""",
    "match_rules": "SELECT 1 AS id, 3 AS domain_id, 'tax' AS name, 'tax_number' AS key_columns",
    "domain_attributes": "SELECT 1 AS id, 3 AS domain_id, 'turnover' AS name, 'bigint' AS data_type, true AS derived",
    "table_links": """SELECT 1 AS id, 3 AS domain_id, 1 AS source_id, 'shop' AS pk_view_name, 'code' AS pk_column_name,
        'sale' AS fk_view_name, 'shop_code' AS fk_column_name, 1 AS sort_order""",
    "metadata_config": """SELECT 1 AS id, 3 AS domain_id, 1 AS source_id, 'turnover' AS field_name,
        'SUM' AS aggregation_method, 'SUM(sale.amount)' AS calculation""",
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, sql in TABLES.items():
        spark.sql(sql).coalesce(1).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_infers_masked_attributes_in_field_column_order(spark, inputs):
    types = {"title": "string", "tax_number": "bigint", "phone": "string"}
    assert load_domain(Catalog(spark, inputs), 3).attributes == tuple(
        Attribute(*t, "DEFAULT") for t in types.items()
    )


def test_rejects_unknown_domain_id_before_writing(spark, inputs, tmp_path):
    with pytest.raises(ConfigError, match="unknown domain 4"):
        run_from_config(spark, 4, inputs, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("key", ["phone", "fax"])
def test_config_error_identifies_unmapped_match_key(spark, inputs, key):
    rules_df = spark.sql(TABLES["match_rules"]).withColumn(
        "key_columns", F.lit(f"title, {key}")
    )
    with pytest.raises(ConfigError, match=rf"match_rules row 1: \['{key}'\]"):
        load_domain(Catalog(spark, inputs, views={"match_rules": rules_df}), 3)


def test_rejects_conflicting_source_types_for_undeclared_attribute(spark, inputs):
    till_df = spark.sql(TABLES["trader_sources"])
    web_df = till_df.withColumns(
        {"id": F.lit(2), "source_name": F.lit("web"), "title_field": F.lit("tax")}
    )
    with pytest.raises(
        ConfigError, match="trader_sources row 2: sources disagree on the type of title"
    ):
        load_domain(
            Catalog(spark, inputs, views={"trader_sources": till_df.union(web_df)}), 3
        )


def test_link_and_master_changes_update_metadata_and_counts(spark, inputs, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    store = TableStore(spark, f"{tmp_path}/output")

    def ingest_batch(version, master_ids=(), **links):
        link_rows = [
            {"source_id": 1, "uid": uid, "master_id": master_id}
            for uid, master_id in links.items()
        ]
        tables = (
            ("links", link_rows, LINK_SCHEMA),
            ("master", [{"id": key} for key in master_ids], "id bigint"),
        )
        for name, rows, schema in (table for table in tables if table[1]):
            batch_df = make_df(spark, rows, schema).selectExpr(
                "*", f"{version}L AS version"
            )
            batch_df.coalesce(1).write.mode("append").parquet(f"{landing_dir}/{name}")
        main(
            [
                "follow",
                landing_dir,
                "--domain",
                "3",
                "--input",
                inputs,
                "--output",
                store.location,
                "--once",
            ]
        )
        snapshot = store.snapshot()
        joined_df = snapshot.read("metadata_till").join(
            snapshot.read("counts_till"), ["uid", "master_id"], "full"
        )
        return row_multiset(
            joined_df.select("uid", "master_id", "turnover", "sale$shop_code")
        )

    assert ingest_batch(1, [1], a=1, b=2, c=1, unknown=1) == row_multiset(
        [("a", 1, 12, 2), ("c", 1, None, 0)]
    )
    assert ingest_batch(1, [2]) == row_multiset(
        [("a", 1, 12, 2), ("b", 2, 1, 1), ("c", 1, None, 0)]
    )
    expected_after_relink = row_multiset([("a", 2, 12, 2), ("b", 2, 1, 1)])
    assert ingest_batch(2, a=2, c=None) == expected_after_relink
    assert ingest_batch(1, [1], a=1, b=2, c=1) == expected_after_relink
