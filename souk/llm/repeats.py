"""Removing text that repeats an earlier document, by fixed-block anchors.

Every document is cut into blocks of words that do not overlap, and these blocks are the index. All
rolling windows of block length are probed against it. A repeat of ``window`` words always holds a
whole block of the document it repeats, so only text around a hit can be repeated. There, hits are
extended: each longer window is looked up in the earlier documents, and the union of those found is
the maximal repeat.

Documents are dealt to cells by ranges of their id, so "an earlier document" is one of a lower cell
or one of the same cell. Cells exchange packed, sorted, distinct hashes: a passage that a third of all
documents share counts once for each cell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from souk.llm.arrow import replaced_schema
from souk.llm.words import hash_sequences, hash_texts

#: Cells for each shuffle partition.
CELLS = 2

SENT = T.StructType().add("bucket", T.IntegerType()).add("cell", T.IntegerType()).add("hashes", T.BinaryType())
ANSWERED = T.StructType().add("cell", T.IntegerType()).add("bucket", T.IntegerType()).add("found", T.BinaryType())


@dataclass
class Cell:
    """The hashed words of a cell's documents, in the order of their ids, one after another."""

    order: np.ndarray  # rows of the table by id
    rank: np.ndarray  # of each document's id; equal ids have equal ranks
    texts: list[bytes]  # by id
    document: np.ndarray  # of each word
    starts: np.ndarray  # of each document
    hashes: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Cell:
        ids = np.array([x if x is not None else 0 for x in table["_id"].to_pylist()], np.int64)
        order = np.argsort(ids, kind="stable")
        texts = table["_text"].to_pylist()
        texts = [(texts[i] or "").encode() for i in order.tolist()]
        hashes, lengths = hash_texts(texts)
        rank = np.cumsum(np.append(0, np.diff(ids[order]) != 0)) if len(ids) else ids
        document = np.repeat(np.arange(len(texts)), lengths)
        return cls(order, rank, texts, document, np.cumsum(lengths) - lengths, hashes)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows that lie in one document."""
        n = max(len(self.hashes) - length + 1, 0)
        starts = np.flatnonzero(self.document[:n] == self.document[length - 1 : length - 1 + n])
        return starts, hash_sequences(self.hashes, length)[starts]


def _blocks(cell: Cell, length: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Distinct rolling windows of block length as (bucket, 30 bits of hash), and what holds for each.

    Returns the window starts, the distinct keys, each start's key, and whether a key is a block of
    some document and whether several documents have it.
    """
    starts, hashes = cell.windows(length)
    keys = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets) << np.uint64(30) | hashes >> np.uint64(34)
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    aligned = (starts - cell.starts[cell.document[starts]]) % length == 0
    is_block = np.bincount(which, aligned, len(distinct)) > 0
    rank = cell.rank[cell.document[starts]]
    several = np.bincount(which, rank != rank[first][which], len(distinct)) > 0
    return starts, distinct, which, is_block, several


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every row.

    A word goes if a window of ``window`` consecutive words covers it whose words, in the same order,
    also stand in a document with a smaller id. All windows are judged on the input. ``kept_text`` is
    the other words joined by single spaces. Rows with one id do not remove each other's words. A
    NULL id counts as larger than any other. A NULL or empty text has no words. Other columns stay;
    one named like a result gives way to it.
    """
    spark = df.sparkSession
    length = window // 2 + 1
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = CELLS * buckets
    results = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    results.append(T.StructField("kept_text", T.StringType()))
    schema = replaced_schema(df.schema, results)
    kept = [f.name for f in schema][: -len(results)]

    cuts = df.select(F.col(doc_id).cast("double").alias("_id")).approxQuantile(
        "_id", [i / count for i in range(1, count)], 1 / (4 * count)
    )
    edges = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    # Names of its own for the columns that only pass through, so that none meets those used here.
    carried = {k: "_text" if k == text else f"kept_{i}" for i, k in enumerate(kept)}
    keyed = df.select(
        *(F.col(k).alias(name) for k, name in carried.items() if k != text),
        F.col(doc_id).cast("long").alias("_id"),
        F.col(text).alias("_text"),
        F.coalesce(F.col(doc_id).cast("double"), F.lit(float("nan"))).alias("_order"),
    )
    dealt = Bucketizer(splits=edges, inputCol="_order", outputCol="_cell", handleInvalid="keep").transform(keyed)
    cells = dealt.withColumn("_cell", F.col("_cell").cast("int")).drop("_order").groupBy("_cell")

    sent, answered, result = map(to_arrow_schema, (SENT, ANSWERED, schema))

    def to_buckets(table: pa.Table, keys: np.ndarray, bucket: np.ndarray) -> pa.Table:
        """Rows that send each bucket its part of ``keys``, which are sorted by bucket."""
        ends = np.searchsorted(bucket, np.arange(buckets), side="right").tolist()
        parts = [(b, keys[a:e].tobytes()) for b, (a, e) in enumerate(zip([0, *ends], ends)) if e > a]
        number = table["_cell"][0].as_py()
        return pa.Table.from_arrays(
            [
                pa.array([b for b, _ in parts], pa.int32()),
                pa.array([number] * len(parts), pa.int32()),
                pa.array([x for _, x in parts], pa.binary()),
            ],
            schema=sent,
        )

    def send_blocks(table: pa.Table) -> pa.Table:
        _, distinct, _, is_block, several = _blocks(Cell.read(table), length, buckets)
        packed = (distinct << np.uint64(2)).astype(np.uint32) | is_block.astype(np.uint32) | several.astype(np.uint32) << 1
        return to_buckets(table, packed, distinct >> np.uint64(30))

    def probe(table: pa.Table) -> pa.Table:
        """Which of each cell's windows are a block somewhere and stand in several documents."""
        parts = [np.frombuffer(x, np.uint32) for x in table["hashes"].to_pylist()]
        keys = np.concatenate(parts)
        _, which, cells_with = np.unique(keys >> 2, return_inverse=True, return_counts=True)
        is_block = np.bincount(which, keys & 1) > 0
        several = (cells_with > 1) | (np.bincount(which, keys >> 1 & 1) > 0)
        hit = (is_block & several)[which]
        ends = np.cumsum([len(p) for p in parts]).tolist()
        bits = [np.packbits(hit[a:e]).tobytes() for a, e in zip([0, *ends], ends)]
        return pa.Table.from_arrays([table["cell"], table["bucket"], pa.array(bits, pa.binary())], schema=answered)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The hashes of all windows around a hit."""
        if not len(table) or not len(answers):
            return sent.empty_table()
        cell = Cell.read(table)
        starts, distinct, which, _, _ = _blocks(cell, length, buckets)
        sizes = np.bincount((distinct >> np.uint64(30)).astype(np.int64), minlength=buckets)
        bits = dict(zip(answers["bucket"].to_pylist(), answers["found"].to_pylist(), strict=True))
        found = [np.unpackbits(np.frombuffer(bits[b], np.uint8), count=n) for b, n in enumerate(sizes.tolist()) if n]
        hits = np.zeros(len(cell.hashes) + 1, np.int64)
        hits[starts + 1] = np.concatenate(found)[which]
        hits = np.cumsum(hits)
        at, hashes = cell.windows(window)
        near = np.unique(hashes[hits[at + window - length + 1] > hits[at]])
        bucket = near % np.uint64(buckets)
        by_bucket = np.argsort(bucket, kind="stable")
        return to_buckets(table, near[by_bucket], bucket[by_bucket])

    def look_up(table: pa.Table) -> pa.Table:
        """For each cell, those of its windows that a lower cell has too."""
        table = table.sort_by("cell")
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        keys = np.concatenate(parts)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        later = owner[first][which] < owner
        ends = np.cumsum([len(p) for p in parts]).tolist()
        found = [keys[a:e][later[a:e]].tobytes() for a, e in zip([0, *ends], ends)]
        return pa.Table.from_arrays([table["cell"], table["bucket"], pa.array(found, pa.binary())], schema=answered)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return result.empty_table()
        cell = Cell.read(table)
        at, hashes = cell.windows(window)
        rank = cell.rank[cell.document[at]]
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        earlier = np.frombuffer(b"".join(answers["found"].to_pylist()), np.uint64)
        repeated = at[(rank[first][which] < rank) | np.isin(hashes, earlier)]
        covered = np.zeros(len(cell.hashes) + 1, np.int64)
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        ends = np.append(cell.starts[1:], len(cell.hashes))
        n_words, n_removed, texts = ([None] * len(table) for _ in results)
        for row, whole, a, e in zip(cell.order.tolist(), cell.texts, cell.starts.tolist(), ends.tolist(), strict=True):
            words, out = whole.split(), gone[a:e]
            if out.any():
                words = [w for w, g in zip(words, out.tolist(), strict=True) if not g]
            n_words[row], n_removed[row], texts[row] = e - a, e - a - len(words), b" ".join(words).decode()
        new = [pa.array(x, result.field(len(kept) + i).type) for i, x in enumerate((n_words, n_removed, texts))]
        return pa.Table.from_arrays([*(table[name] for name in carried.values()), *new], schema=result)

    hits = cells.applyInArrow(send_blocks, SENT).groupBy("bucket").applyInArrow(probe, ANSWERED)
    windows = cells.cogroup(hits.groupBy("cell")).applyInArrow(send_windows, SENT)
    earlier = windows.groupBy("bucket").applyInArrow(look_up, ANSWERED)
    return cells.cogroup(earlier.groupBy("cell")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, base_path: str) -> DataFrame:
    """Remove from every document the passages that an earlier one has, and describe what is left."""
    documents = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
