"""The end-to-end batch: stage counts reconcile, and a rerun changes nothing."""

from __future__ import annotations

import pytest

from orderlake.plans import warehouse


def test_resumed_run_equals_clean_run(spark, small_tables):
    from orderlake import jobs
    result = {r.table_name: r for r in jobs.rerun_after_stop(spark, small_tables,
                                                             stop_after="gold").collect()}
    assert len(result) == 12
    assert all(r.same_as_clean_run for r in result.values())


def test_star_schema_is_created_once(spark, tmp_path):
    from orderlake import schemas
    root = str(tmp_path / "wh")
    assert warehouse.create_star_schema(spark, root) == {t: True for t in warehouse.WAREHOUSE_TABLES}
    assert warehouse.create_star_schema(spark, root) == {t: False for t in warehouse.WAREHOUSE_TABLES}
    tables = warehouse.read_warehouse(spark, root)
    for name, df in tables.items():
        assert df.schema == schemas.WAREHOUSE_SCHEMAS[name] and df.count() == 0
    warehouse.register_tables(spark, root, "test_star_schema")
    assert spark.table("test_star_schema.dim_time").count() == 0
