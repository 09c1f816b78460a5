"""Packing token ids into training sequences of one length.

Documents longer than a sequence are split without loss: every full part becomes a sequence of its
own and the rest is packed. Parts are placed longest first, each into the open sequence with the
least room that still holds it; a segment tree over the possible room sizes finds that sequence.
Each task packs its own documents a group at a time, so nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from souk.llm.bpe import default_ranks, encode_texts

#: Tokens packed together. More fill the sequences slightly better and take more memory.
GROUP_TOKENS = 4_000_000

PACKED = T.StructType(
    [
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("doc_offsets", T.ArrayType(T.LongType())),
        T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
        T.StructField("input_ids", T.BinaryType()),
        T.StructField("position_ids", T.BinaryType()),
    ]
)


class RoomTree:
    """Which room sizes have an open sequence: a segment tree searched for the smallest that fits."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += change
            at >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The open sequence with the least room of at least ``size``, removed; None if there is none."""
        at = size + self.leaves
        if not self.open[at]:
            while at > 1 and (at & 1 or not self.open[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._count(room, -1)
        return room, self.sequences[room].pop()


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of the parts in each sequence, every part in the fullest sequence that holds it."""
    tree, packed = RoomTree(length), []
    for part in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[part]
        found = tree.take(size)
        if found is None:
            found = length, len(packed)
            packed.append([])
        room, sequence = found
        packed[sequence].append(part)
        if room > size:
            tree.add(room - size, sequence)
    return packed


def pack_tokens(
    df: DataFrame, length: int, doc_id: str = "doc_id", ids: str = "token_ids", pad_id: int = 0
) -> DataFrame:
    """Pack the ids of every row into sequences of ``length`` tokens, one row for each.

    ``input_ids`` and ``position_ids`` are rows of a matrix: ``length`` little-endian unsigned
    32-bit numbers, padded at the end. ``cu_seqlens`` holds the segment boundaries (0 first),
    positions start again at 0 in each segment, and ``doc_ids`` and ``doc_offsets`` say which
    document a segment comes from and where in it the segment starts. Rows with NULL or no ids
    have no segment; repeated rows are packed as often as they occur, and a NULL ``doc_id`` stays
    NULL. Other columns are not carried.
    """
    pad = np.array([pad_id], "<u4").tobytes()
    positions = np.arange(length, dtype="<u4").tobytes()

    def rows(group: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
        out = []
        for members in best_fit_decreasing([len(p[2]) // 4 for p in group], length):
            parts = [group[i] for i in members]
            sizes = [len(p[2]) // 4 for p in parts]
            room = length - sum(sizes)
            out.append(
                (
                    [p[0] for p in parts],
                    [p[1] for p in parts],
                    [0, *np.cumsum(sizes).tolist()],
                    b"".join(p[2] for p in parts) + pad * room,
                    b"".join(positions[: 4 * n] for n in sizes) + bytes(4 * room),
                )
            )
        columns = zip(*out, strict=True)
        types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=PACKED.names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = [], 0
        for batch in batches:
            for doc, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                data = data.as_py() or b""
                for start in range(0, len(data), 4 * length):
                    group.append((doc, start // 4, data[start : start + 4 * length]))
                held += len(data) // 4
                if held >= GROUP_TOKENS:
                    yield rows(group)
                    group, held = [], 0
        if group:
            yield rows(group)

    chosen = df.select(df[doc_id].cast("long").alias("doc_id"), df[ids].alias("ids"))
    return chosen.mapInArrow(run, PACKED)


def packed_documents(
    spark: SparkSession, base_path: str, ranks_path: str | None = None, length: int = 2048
) -> DataFrame:
    """Tokenize every document and pack all ids into sequences of ``length`` tokens."""
    documents = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    return pack_tokens(encode_texts(documents, ranks_path or default_ranks(), library=True), length)
