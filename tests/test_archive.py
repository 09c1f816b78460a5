from datetime import datetime

from souk.plans import archive as A
from souk.sources.tables import read_tables
from tests.compare import assert_matches_sql


def test_cold_orders_move_by_month(spark, data_dir, duck, odd_dir, duck_odd):
    assert_matches_sql(A.archive_cold_orders(spark, data_dir), duck, A.ARCHIVE_COLD_ORDERS_SQL)
    assert_matches_sql(A.archive_cold_orders(spark, odd_dir), duck_odd, A.ARCHIVE_COLD_ORDERS_SQL)


def test_later_runs_go_on_from_the_archive(spark, odd_dir, tmp_path):
    root, t = str(tmp_path), read_tables(spark, odd_dir, A.ARCHIVED)
    count = lambda rows: {(r.table_name, r.period): r.rows for r in rows.collect()}
    first = count(A.archive_cold_orders(spark, odd_dir, datetime(2023, 6, 30), root=root))
    assert count(A.archive_cold_orders(spark, odd_dir, datetime(2023, 6, 30), root=root)) == first
    later = count(A.archive_cold_orders(spark, odd_dir, root=root))
    assert later == count(A.archive_cold_orders(spark, odd_dir)) != first
    live = A.move_cold_orders(spark, t, "2023-10", root)
    for name, rows in live.items():
        whole = rows.unionByName(A.archived_rows(spark, root, name, rows).drop("period"))
        assert whole.exceptAll(t[name]).isEmpty() and t[name].exceptAll(whole).isEmpty()


def test_hot_months_end_with_the_month_of_the_run():
    assert A.first_hot_month(datetime(2023, 12, 31), 3) == "2023-10"
    assert A.first_hot_month(datetime(2024, 1, 1), 3) == "2023-11"
    assert A.first_hot_month(datetime(2024, 1, 1), 1) == "2024-01"
