"""Rows of orders that wait in quarantine for their order.

Items, payments and reviews may be delivered before their order. They are kept as delivered, with the
rules that they break, and are judged again when more orders are known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans import conform as C
from souk.sources import storage

#: The rules of each table whose rows belong to an order.
CHECKS = {
    "order_items": C.check_order_items,
    "order_payments": C.tag_order_payments,
    "order_reviews": C.check_order_reviews,
}


def load_order_rows(spark: SparkSession, t: dict[str, DataFrame], root: str) -> None:
    """Load the items, payments and reviews that pass their rules; the others go to each table's quarantine."""
    update = storage.Update(spark, root)
    for name, check in CHECKS.items():
        judged = storage.staged(check(t))
        update.write(name, C.accepted_rows(judged))
        update.write(f"{name}_quarantine", C.rejected_rows(judged))
    update.commit()


def retry_quarantined_rows(spark: SparkSession, parents: dict[str, DataFrame], root: str) -> DataFrame:
    """Judge the quarantined rows under ``root`` again and load those that now pass.

    ``parents`` holds all orders, products and sellers known by now. The rows are judged beside the loaded
    rows of the same orders, so a copy of a loaded row stays out. Rows that fail again stay in quarantine
    with their current reasons. One row for each table and order ID in quarantine, NULL included: its
    quarantined rows and how many of them were loaded. Trying again without new parents loads nothing.
    """
    update = storage.Update(spark, root)
    reports = []
    for name, check in CHECKS.items():
        loaded, held = update.current(name), update.current(f"{name}_quarantine")
        if loaded is None or held is None:
            raise ValueError(f"{name} was never loaded under {root}")
        beside = loaded.join(held.select("order_id").distinct(), "order_id", "left_semi").select(loaded.columns)
        judged = storage.staged(check({**parents, name: held.select(loaded.columns).unionByName(beside)}))
        added = update.write(f"{name}_retried", C.accepted_rows(judged).exceptAll(beside))
        if not added.isEmpty():
            update.write(name, loaded.unionByName(added))
        update.write(f"{name}_quarantine", C.rejected_rows(judged))
        counted = held.select("order_id", F.lit(0).alias("loaded")).unionByName(added.select("order_id", F.lit(1).alias("loaded")))
        reports.append(counted.groupBy(F.lit(name).alias("table_name"), "order_id").agg(
            F.count_if(F.col("loaded") == 0).alias("quarantined"), F.sum("loaded").alias("loaded")
        ))
    update.commit()
    return reduce(DataFrame.unionByName, reports)
