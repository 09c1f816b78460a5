import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.plans import documents as D
from souk.sources.tables import MODEL_TABLES, read_csv_tables, read_tables, schema_of
from tests.compare import rows_of

AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _as_csv_columns(df):
    return df.select(
        *[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in df.schema.fields]
    )


def test_csv_round_trip_equals_parquet(spark, odd_dir):
    """Every model table written as CSV and read back equals the Parquet table."""
    out = tempfile.mkdtemp(prefix="souk-csv-")
    t = read_tables(spark, odd_dir, MODEL_TABLES)
    files = {}
    for name in MODEL_TABLES:
        (
            _as_csv_columns(t[name]).coalesce(1).write.option("header", True).option("escape", '"')
            .option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(f"{out}/{name}")
        )
        files[name] = name
    back = read_csv_tables(spark, out, files)
    for name in MODEL_TABLES:
        assert back[name].schema == schema_of(name), name
        want = sorted(rows_of(t[name]), key=repr)
        got = sorted(rows_of(back[name]), key=repr)
        # An empty text and a NULL share one CSV spelling; compare with empty text as NULL.
        fix = lambda rows: [tuple(None if v == "" else v for v in r) for r in rows]
        assert fix(got) == fix(want), name


def test_csv_quoted_line_breaks_bom_and_null_tokens(spark):
    # Made-up review rows for the test: a comment with a line break and doubled quotes.
    text = (
        "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,,"first line\nsecond ""quoted"" line",2022-01-02 00:00:00,2022-01-03 10:00:00\n'
        "r2,o2,3.0,NA,ok,2022-02-02 00:00:00,NA\n"
        "r3,o3,x,,,2022-03-02 00:00:00,\n"
    )
    folder = tempfile.mkdtemp(prefix="souk-csv-")
    with open(f"{folder}/reviews.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_csv_tables(spark, folder, {"order_reviews": "reviews.csv"}, null_tokens=("NA",))["order_reviews"]
    rows = {r.review_id: r for r in df.collect()}
    assert set(rows) == {"r1", "r2", "r3"}
    assert rows["r1"].review_comment_message == 'first line\nsecond "quoted" line'
    assert rows["r2"].review_score == 3 and rows["r2"].review_comment_title is None
    assert rows["r2"].review_answer_timestamp is None
    assert rows["r3"].review_score is None


def test_exported_documents_read_back_equal(spark, small_dir):
    t = read_tables(spark, small_dir, D.PROFILE_INPUTS)
    docs = D.customer_profiles(t, AS_OF)
    path = tempfile.mkdtemp(prefix="souk-export-") + "/profiles"
    D.export_json(docs, path)
    back = spark.read.schema(docs.schema).json(path)
    assert back.count() == docs.count()
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(docs), key=repr)
