from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from souk.sources import storage


def test_parallel_commits_all_count(spark, tmp_path):
    root = str(tmp_path)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: storage.commit(spark, root, {f"t{i}": f"v{i}"}), range(24)))
    assert [storage.current_version(spark, root, f"t{i}") for i in range(24)] == [f"v{i}" for i in range(24)]


def test_last_commit_wins_over_last_start(spark, tmp_path):
    root = str(tmp_path)
    assert storage.current_version(spark, root, "t") is None
    storage.commit(spark, root, {"t": "b"})
    storage.commit(spark, root, {"t": "a"})
    assert storage.current_version(spark, root, "t") == "a"
    assert storage.committed_versions(spark, root, "t") == ["b", "a"]


def test_updates_of_a_changed_table_are_refused(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.range(3)
    storage.publish(spark, rows, "numbers", root=root)
    first, second = storage.Update(spark, root), storage.Update(spark, root)
    for update in (first, second):
        update.write("numbers", update.current("numbers").union(rows))
    first.commit()
    with pytest.raises(storage.StaleVersionError, match="numbers"):
        second.commit()
    assert storage.read_current(spark, root, "numbers").count() == 6


def test_versions_and_staged_rows_take_little_space(spark, tmp_path):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/plain")
    version = storage.write_version(rows.coalesce(1), str(tmp_path), "rows")
    sizes = []
    written = spark.read.parquet(storage.version_path(str(tmp_path), "rows", version))
    for files in spark.read.parquet(f"{tmp_path}/plain"), written, storage.staged(rows.coalesce(1)):
        assert files.select("id").exceptAll(rows).isEmpty()
        sizes.append(files.select("_metadata.file_size").first()[0])
    assert max(sizes[1:]) < 0.7 * sizes[0]
