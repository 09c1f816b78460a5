"""Versioned outputs: snapshots, collections and rewritten tables.

Outputs are immutable Parquet directories. A job writes a new version next
to the old ones and then appends one commit record naming every table it
changed; readers take each table's latest committed version. Because the
commit record is the last step, a job that stops half-way leaves nothing
visible, and a multi-table change becomes visible all at once. Old versions
stay readable until removed by retention outside this library.

The output root comes from the session setting ``souk.storage.root`` and
otherwise sits under the session's warehouse directory, so on a cluster it
lands on the shared file system the cluster is configured with.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_SETTING = "souk.storage.root"
COMMITS = "_commits"
#: Most columns are texts and ids, which this codec stores in far less space than Parquet's default one.
CODEC = "zstd"
COMMIT_SCHEMA = "commit_id string, table_name string, version string, committed_at timestamp_ntz"


class DuplicateKeyError(ValueError):
    """A published output repeats its declared key; the version is not committed."""


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/souk"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; one under the output root when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{storage_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once: written as Parquet under the checkpoint folder and read back, only the columns needed."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, name: str, version: str) -> str:
    return f"{root}/{name}/version={version}"


def duplicate_keys(df: DataFrame, key: list[str], null_safe: bool = False) -> DataFrame:
    """Key values carried by more than one row. SQL keys with a NULL part never collide
    unless ``null_safe``, in which case NULL equals NULL."""
    scoped = df
    if not null_safe:
        for k in key:
            scoped = scoped.where(F.col(k).isNotNull())
    return scoped.groupBy(*key).count().where(F.col("count") > 1)


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, not yet committed version of ``name``; return the version id."""
    version = new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, name, version), compression=CODEC)
    return version


class StaleVersionError(RuntimeError):
    """A table that an update was derived from has changed since it was read; nothing is committed."""


class Update:
    """New versions of several tables that become current together, derived from the tables' current ones."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or storage_root(spark)
        self.read: dict[str, str | None] = {}
        self.written: dict[str, str] = {}

    def current(self, name: str) -> DataFrame | None:
        """The current version of ``name``, always the one that this update read first."""
        if name not in self.read:
            self.read[name] = current_version(self.spark, self.root, name)
        version = self.read[name]
        return None if version is None else self.spark.read.parquet(version_path(self.root, name, version))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write the next version of ``name`` and read it back."""
        self.written[name] = write_version(df, self.root, name, partition_by)
        return self.spark.read.parquet(version_path(self.root, name, self.written[name]))

    def commit(self) -> None:
        """Make all written versions current, unless another job has replaced one that this update read."""
        changed = [n for n in self.written if n in self.read and current_version(self.spark, self.root, n) != self.read[n]]
        if changed:
            raise StaleVersionError(f"changed since they were read: {', '.join(changed)}")
        commit(self.spark, self.root, self.written)


def commit(spark: SparkSession, root: str, versions: dict[str, str], as_of: datetime | None = None) -> None:
    """Make the given table versions current in one step, recorded as published at ``as_of`` (an aware time) or now.

    Every commit record has a folder of its own, so jobs that commit at the same time do not meet.
    """
    at = (as_of or datetime.now(timezone.utc)).astimezone(timezone.utc).replace(tzinfo=None)
    commit_id = new_version()
    rows = [(commit_id, name, version, at) for name, version in versions.items()]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.json(f"{root}/{COMMITS}/{commit_id}")


def _commits(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The finished commit records of ``name``; None when nothing was ever committed under ``root``."""
    try:
        records = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/{COMMITS}/*/part-*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return records.where(F.col("table_name") == name)


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The version of ``name`` committed last, or None when it was never published."""
    commits = _commits(spark, root, name)
    return commits.agg(F.max_by("version", "commit_id")).first()[0] if commits else None


def published_at(spark: SparkSession, root: str, name: str) -> datetime | None:
    """When the current version of ``name`` was published, as an aware time; None when it never was."""
    commits = _commits(spark, root, name)
    at = commits.agg(F.max_by("committed_at", "commit_id")).first()[0] if commits else None
    return at and at.replace(tzinfo=timezone.utc)


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Every committed version of ``name``, oldest commit first (one id per commit, not data)."""
    commits = _commits(spark, root, name)
    if not commits:
        return []
    return [r[0] for r in commits.groupBy("version").agg(F.min("commit_id").alias("at")).orderBy("at").collect()]


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    version = current_version(spark, root, name)
    if version is None:
        return None
    return spark.read.parquet(version_path(root, name, version))


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    key: list[str] | None = None,
    null_safe_key: bool = False,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of ``name``, check its key on the written files,
    commit it, and return the published data read back.

    A repeated key raises :class:`DuplicateKeyError` and leaves the previous
    version current.
    """
    root = root or storage_root(spark)
    version = write_version(df, root, name, partition_by)
    written = spark.read.parquet(version_path(root, name, version))
    if key:
        dups = duplicate_keys(written, key, null_safe_key).limit(1).collect()
        if dups:
            raise DuplicateKeyError(f"{name}: key {key} repeats, e.g. {dups[0].asDict()}")
    commit(spark, root, {name: version})
    return written


def publish_together(
    spark: SparkSession, tables: dict[str, DataFrame], root: str | None = None
) -> dict[str, DataFrame]:
    """Write new versions of several tables and make them current in one commit."""
    root = root or storage_root(spark)
    versions = {name: write_version(df, root, name) for name, df in tables.items()}
    return commit_and_read(spark, root, versions)


def commit_and_read(spark: SparkSession, root: str, versions: dict[str, str]) -> dict[str, DataFrame]:
    """Make already written versions current in one commit and return them read back."""
    commit(spark, root, versions)
    return {name: spark.read.parquet(version_path(root, name, v)) for name, v in versions.items()}
