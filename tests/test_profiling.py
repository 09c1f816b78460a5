import pytest
from pyspark.sql import functions as F

from souk.plans import profiling as PR
from souk.sources import storage
from tests.compare import assert_matches_sql, rows_of

CASES = [
    (PR.column_profile, PR.COLUMN_PROFILE_SQL, False),
    (PR.table_summary, PR.TABLE_SUMMARY_SQL, False),
    (PR.describe_numeric_columns, PR.DESCRIBE_NUMERIC_COLUMNS_SQL, False),
    (PR.describe_text_columns, PR.DESCRIBE_TEXT_COLUMNS_SQL, False),
    (PR.null_profile, PR.NULL_PROFILE_SQL, True),
    (PR.duplicate_rows, PR.DUPLICATE_ROWS_SQL, False),
    (PR.key_cardinality, PR.KEY_CARDINALITY_SQL, False),
    (PR.orphan_values, PR.ORPHAN_VALUES_SQL, False),
    (PR.dependency_counts, PR.DEPENDENCY_COUNTS_SQL, False),
    (PR.partial_dependency_audit, PR.PARTIAL_DEPENDENCY_AUDIT_SQL, False),
    (PR.transitive_dependency_audit, PR.TRANSITIVE_DEPENDENCY_AUDIT_SQL, False),
    (PR.value_shares, PR.VALUE_SHARES_SQL, False),
    (PR.concentration_hhi, PR.CONCENTRATION_HHI_SQL, False),
    (PR.partition_key_skew, PR.PARTITION_KEY_SKEW_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_reference(spark, data_dir, duck, query, sql, ordered):
    assert_matches_sql(query(spark, data_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_on_odd_rows(spark, odd_dir, duck_odd, query, sql, ordered):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql, ordered=ordered)


def test_audit_sizes(spark, data_dir):
    assert PR.partial_dependency_audit(spark, data_dir).count() == 39
    assert PR.transitive_dependency_audit(spark, data_dir).count() == 15


def test_approx_quartiles_rank_error(spark, data_dir):
    from souk.sources.tables import read_table

    rows = {(r.table_name, r.column_name): r for r in PR.approx_numeric_quartiles(spark, data_dir).collect()}
    for table, column in PR.MONEY_COLUMNS:
        df = read_table(spark, data_dir, table).where(F.col(column).isNotNull())
        n = df.count()
        r = rows[(table, column)]
        assert r["count"] == n
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            at_most = df.where(F.col(column).cast("double") <= v).count()
            assert (p - 0.01) * n <= at_most <= (p + 0.01) * n + 1


def test_profile_report_set(spark, data_dir):
    index = {r.report: r.rows for r in PR.profile_raw_files(spark, data_dir).collect()}
    assert index["profile_table_summary"] == 10
    assert set(index) == {f"profile_{n}" for n in PR.PROFILE_REPORTS}
    # Each written report equals the standalone query of the same name.
    root = storage.storage_root(spark)
    for name, fn in PR.PROFILE_REPORTS.items():
        written = storage.read_current(spark, root, f"profile_{name}")
        assert sorted(rows_of(written), key=repr) == sorted(rows_of(fn(spark, data_dir)), key=repr), name


def test_profiles_tell_what_the_files_hold(spark, small_dir, tmp_path):
    from souk.sources.tables import ALL_TABLES, read_table, table_path

    for name in ALL_TABLES:
        df = read_table(spark, small_dir, name)
        if name == "sellers":
            df = df.withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("bigint"))
            df = df.withColumn("note", F.lit("new"))
        df.write.parquet(table_path(str(tmp_path), name))
    summary = {r.table_name: r for r in PR.table_summary(spark, str(tmp_path)).collect()}
    assert summary["sellers"]["columns"] == 5 and summary["sellers"].column_list.endswith(", note")
    types = {(r.table_name, r.column_name): r.data_type for r in PR.column_profile(spark, str(tmp_path)).collect()}
    assert types["sellers", "seller_zip_code_prefix"] == "bigint"


def test_specification_attributes(spark, odd_dir, duck_odd):
    assert_matches_sql(PR.specification_attributes(spark, odd_dir), duck_odd, PR.SPECIFICATION_ATTRIBUTES_SQL)
