"""Layer validation reports, including failing checks."""

from __future__ import annotations

import pytest

from tierline.operators.quality import ValidationError, enforce, reconcile, validation_report
from tierline.plans import validation as V
from tierline.sources.tables import SchemaChangeError, TableStore


def test_layer_validation_report(spark, sf0001, tmp_store):
    rows = V.layer_validation_report(spark, sf0001, store_root=tmp_store).collect()
    assert [r.step for r in rows] == list(range(1, 16))
    assert [(r.check_name, r.table_name) for r in rows[:5]] == [
        ("exists", "bronze"), ("non_empty", "bronze"), ("exists", "silver"),
        ("non_empty", "silver"), ("silver_not_larger", "silver")]
    assert rows[5].table_name == "gold_service_domain" and rows[-1].table_name == "gold_daily_trend"
    assert all(r.passed for r in rows)


def test_missing_and_empty_tables_fail(spark, tmp_store):
    store = TableStore(spark, tmp_store)
    store.write(spark.createDataFrame([(1,), (2,)], "a int"), "bronze")
    store.write(spark.createDataFrame([(1,), (2,), (3,)], "a int"), "silver")
    store.write(spark.createDataFrame([], "a int"), "gold_a")
    report = validation_report(store, "bronze", "silver", ["gold_a", "gold_missing"])
    rows = {(r.check_name, r.table_name): r for r in report.collect()}
    assert rows[("silver_not_larger", "silver")].observed == -1
    assert not rows[("silver_not_larger", "silver")].passed
    assert not rows[("non_empty", "gold_a")].passed and rows[("non_empty", "gold_a")].observed == 0
    assert rows[("exists", "gold_missing")].observed == 0
    assert rows[("non_empty", "gold_missing")].observed is None
    with pytest.raises(ValidationError):
        enforce(report)


def test_reconcile_equal_counts_pass(spark):
    df = spark.range(3)
    row = reconcile(spark, df, df).first()
    assert (row.removed, row.passed) == (0, True)


def test_kept_schema_refuses_new_columns(spark, tmp_store):
    store = TableStore(spark, tmp_store)
    store.write(spark.createDataFrame([(1, "x")], "a int, b string"), "t", replace_schema=False)
    with pytest.raises(SchemaChangeError):
        store.write(spark.createDataFrame([(1, "x", 2)], "a int, b string, c int"), "t",
                    replace_schema=False)
    assert store.read("t").count() == 1
    store.write(spark.createDataFrame([(5,)], "a int"), "t", replace_schema=False)
    assert [tuple(r) for r in store.read("t").collect()] == [(5, None)]


def test_trips_preview_cli(spark, tmp_path, sf0001):
    import shutil

    from tierline import cli
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["trips-preview", "--catalog", "c"])
    schema_dir = tmp_path / "lake" / "samples"
    schema_dir.mkdir(parents=True)
    shutil.copy(f"{sf0001}/trips.parquet", schema_dir / "trips.parquet")
    shown = cli.main(["trips-preview", "--catalog", str(tmp_path / "lake"), "--schema", "samples"],
                     spark=spark).collect()
    every = {tuple(r) for r in spark.read.parquet(f"{sf0001}/trips.parquet").collect()}
    assert len(shown) == 5 and all(tuple(r) in every for r in shown)


def test_trend_without_dates_fails_validation(spark, tmp_store):
    from tierline.operators.refine import refine
    from tierline.plans import gold
    from tierline.plans.validation import GOLD_TABLE_NAMES
    from tierline.schemas import BRONZE_COLUMNS
    # Made-up bronze rows whose creation times never parse.
    rows = [("k", f"u{i}@x.test", '{"org_name": "A"}', '{"application_name": "App"}',
             "01/03/2024", None, None, None, None, 1, None) for i in range(3)]
    types = {"batch_id": "bigint", "_ingestion_timestamp": "timestamp"}
    bronze = spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}"
                                                   for c in BRONZE_COLUMNS))
    store = TableStore(spark, tmp_store)
    store.write(bronze, "bronze", replace_schema=False)
    silver = store.write(refine(store.read("bronze")), "silver")
    gold.publish_gold(store, silver)
    report = validation_report(store, "bronze", "silver", GOLD_TABLE_NAMES)
    failed = [(r.check_name, r.table_name) for r in report.collect() if not r.passed]
    assert failed == [("non_empty", "gold_daily_trend")]
    with pytest.raises(ValidationError):
        enforce(report)


def test_strict_timestamps_and_missing_columns_fail(spark):
    from pyspark.errors import AnalysisException

    from tierline.operators.refine import refine
    from tierline.schemas import BRONZE_COLUMNS
    # A made-up bronze row with an RFC 1123 creation time.
    row = ("k", "a@x.test", None, None, "Tue, 04 Mar 2025 10:22:11 GMT", None, None, None, None, 1,
           None)
    types = {"batch_id": "bigint", "_ingestion_timestamp": "timestamp"}
    bronze = spark.createDataFrame([row], ", ".join(f"{c} {types.get(c, 'string')}"
                                                    for c in BRONZE_COLUMNS))
    assert refine(bronze).first().created_on is None
    with pytest.raises(Exception, match="unparseable timestamp"):
        refine(bronze, strict=True).collect()
    with pytest.raises(AnalysisException):
        refine(bronze.drop("org")).collect()
