from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from souk.plans import documents as D
from souk.sources.tables import read_tables
from tests.compare import assert_matches_sql

AS_OF = datetime(2024, 1, 15, 6, 30, tzinfo=timezone.utc)

CASES = [
    (D.publish_product_catalog, D.PRODUCT_CATALOG_SQL),
    (D.publish_customer_profiles, D.CUSTOMER_PROFILES_SQL),
    (D.publish_seller_performance, D.SELLER_DOCUMENTS_SQL),
    (D.publish_geo_analytics, D.GEO_ANALYTICS_SQL),
    (D.publish_review_documents, D.REVIEW_DOCUMENTS_SQL),
    (D.publish_order_timeline, D.ORDER_TIMELINE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_published_documents_match_reference(spark, data_dir, duck, query, sql):
    docs = query(spark, data_dir, AS_OF)
    stamps = docs.select("updated_at").distinct().collect()
    assert [r.updated_at.replace(tzinfo=timezone.utc) if r.updated_at.tzinfo is None else r.updated_at
            for r in stamps] == [AS_OF]
    assert_matches_sql(docs.drop("updated_at"), duck, sql)


@pytest.mark.parametrize("query,sql", CASES[-2:], ids=["reviews_odd", "timeline_odd"])
def test_documents_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir, AS_OF).drop("updated_at"), duck_odd, sql)


def test_review_rejections_carry_rule_names(spark, odd_dir):
    t = read_tables(spark, odd_dir, D.REVIEW_INPUTS)
    cands = D.review_candidates(t, AS_OF)
    bad = cands.where(F.size("errors") > 0)
    assert cands.count() == t["order_reviews"].count()
    names = {n for r in bad.select(F.explode("errors").alias("n")).distinct().collect() for n in [r.n]}
    assert names <= {"orphan:order_id", "duplicate_key", "minimum:review_score", "maximum:review_score",
                     "null:review_score", "required:review_score", "required:review_id", "required:order_id",
                     "null:review_id", "null:order_id"}
    assert bad.count() > 0


def test_validator_flags_missing_key(spark):
    from souk.operators.validation import validation_errors

    # Documents made up for the test: one lacks its key, one has a negative total.
    df = spark.createDataFrame(
        [(None, 5.0), ("c1", -1.0), ("c2", 10.0)], "customer_id string, total double"
    ).select("customer_id", F.struct(F.col("total").alias("total_payment_value")).alias("payment_summary"))
    v = {"required": ["customer_id"], "properties": {"customer_id": {"bsonType": "string"},
         "payment_summary": {"bsonType": "object", "properties": {"total_payment_value": {"bsonType": "double", "minimum": 0}}}}}
    got = {r.customer_id: r.e for r in df.select("customer_id", validation_errors(df.schema, v).alias("e")).collect()}
    assert "required:customer_id" in got[None]
    assert got["c1"] == ["minimum:payment_summary.total_payment_value"]
    assert got["c2"] == []


def test_every_collection_is_exported(spark, small_dir):
    lines = D.export_collections(spark, small_dir, AS_OF)
    assert {r.collection for r in lines.select("collection").distinct().collect()} == set(D.EXPORTED)
    assert lines.select("collection", "document_key").distinct().count() == lines.count()
    assert lines.where("document NOT LIKE '{%}' OR document_key = ''").count() == 0


def test_exports_differ_in_any_field_or_number_of_copies(spark):
    docs = spark.createDataFrame([("a", None, [1]), ("b", "x", []), ("b", "x", [])], "id string, note string, parts array<int>")
    assert D.differences(docs, docs.repartition(3)).isEmpty()
    for other in (docs.distinct(), docs.fillna(""), docs.limit(0)):
        assert not D.differences(docs, other).isEmpty() and not D.differences(other, docs).isEmpty()


def test_comparing_exports_shuffles_digests_only(spark, capsys):
    docs = spark.createDataFrame([("a", "long text")], "id string, note string")
    D.differences(docs, docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(") == plan.count("hashpartitioning(digest") == 1
