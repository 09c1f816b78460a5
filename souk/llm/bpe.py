"""Byte-level BPE encoding and decoding with a rank queue.

A text is cut at single spaces into pieces, each of which the split pattern tokenizes alone, so a
piece seen before is looked up. The pre-tokens of all new pieces of a batch are then merged
together: a bucket per merge rank holds the linked-list positions where that merge applies, a
hierarchical bitmap finds the lowest rank with a bucket, and positions whose pair has changed since
they were queued are skipped. A very long pre-token costs no more per byte than many short ones.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.arrow import strings, with_arrow_columns

#: Words with contractions, numbers, symbols and white space, each with at most one leading space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a Python worker keeps; beyond it the store starts anew.
PIECES_KEPT = 300_000

#: The rank file in the folder that TOKENIZER_DIR names, used where no path is given.
RANK_FILE = "byte_bpe_50k.tiktoken"

NO_MERGE = np.iinfo(np.int32).max


class RankQueue:
    """Buckets of positions by rank, with a three-level bitmap over the ranks in use."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (ranks // 64**k // 64 + 1) for k in range(3)]

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(positions)
            return
        self.buckets[rank] = [positions]
        for level in self.levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[edges[:-1]].tolist() if len(ranks) else [], edges, edges[1:]):
            self.push(rank, positions[a:b])

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use and its positions, ascending and without repeats."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return None
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        parts = self.buckets.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


class Vocabulary:
    """Token bytes by id, and the id that each mergeable pair of ids gives."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            a * self.size + b: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of ids; an id of -1 stands for the end of a pre-token."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], NO_MERGE)

    def encode_pretokens(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens one after another, and how many each pre-token has."""
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        n = int(lengths.sum())
        if not n:
            return np.zeros(0, np.uint32), lengths
        ids = np.append(self.byte_ids[np.frombuffer(b"".join(pretokens), np.uint8)], -1)
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(lengths)
        following[ends[lengths > 0] - 1] = n
        starts = ends - lengths
        previous[starts[lengths > 0]] = n
        following[n] = previous[n] = n
        current = self.merge_ranks(ids, ids[following])
        current[n] = NO_MERGE
        alive = np.ones(n, bool)
        queue = RankQueue(self.size)
        first = np.flatnonzero(current != NO_MERGE)
        queue.push_all(current[first], first)
        while entry := queue.pop():
            rank, at = entry
            at = at[current[at] == rank]
            if len(at) > 1:
                # Of overlapping pairs, as in a run of one letter, every second one merges.
                steps = np.arange(len(at))
                begins = np.append(True, following[at[:-1]] != at[1:])
                at = at[(steps - np.maximum.accumulate(np.where(begins, steps, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            ids[at] = rank
            alive[gone] = False
            current[gone] = NO_MERGE
            following[at] = after
            previous[after] = at
            following[n] = previous[n] = n
            before = previous[at]
            touched = np.concatenate([at, before[before < n]])
            ranks = self.merge_ranks(ids[touched], ids[following[touched]])
            current[touched] = ranks
            live = ranks != NO_MERGE
            queue.push_all(ranks[live], touched[live])
        counts = np.diff(np.append(0, np.cumsum(alive))[np.append(0, ends)])
        return ids[:n][alive].astype(np.uint32), counts

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Encoder:
    """Encodes texts, keeping the ids of pieces it has seen."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = Vocabulary(path)
        self.split = regex.compile(pattern)
        self.loose_space = re.compile(r" (?=\s|\Z)")
        self.after_space: dict[str, bytes] = {}

    def _ids_of(self, strings: list[str]) -> list[bytes]:
        """Ids of each string, all merged in one queue."""
        found = [self.split.findall(s) for s in strings]
        distinct = list(dict.fromkeys(p for parts in found for p in parts))
        ids, counts = self.vocabulary.encode_pretokens([p.encode() for p in distinct])
        ends = (np.cumsum(counts) * 4).tolist()
        data = ids.astype("<u4").tobytes()
        own = {p: data[a:b] for p, a, b in zip(distinct, [0, *ends], ends)}
        return [b"".join(map(own.__getitem__, parts)) for parts in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text.

        Where every space is followed by a visible character, the split pattern always starts a
        pre-token at a space, so the pieces between spaces are encoded on their own. Any other
        text is split as a whole.
        """
        if len(self.after_space) > PIECES_KEPT:
            self.after_space.clear()
        whole = [i for i, t in enumerate(texts) if self.loose_space.search(t)]
        loose = set(whole)
        firsts, pieces = [], set()
        for i, text in enumerate(texts):
            if i not in loose:
                first, *rest = text.split(" ")
                firsts.append(first)
                pieces.update(rest)
        new = [p for p in pieces if p not in self.after_space]
        del pieces
        ids = self._ids_of([" " + p for p in new] + firsts + [texts[i] for i in whole])
        self.after_space.update(zip(new, ids))
        starts = iter(ids[len(new):len(new) + len(firsts)])
        wholes = iter(ids[len(new) + len(firsts):])
        out = []
        for i, text in enumerate(texts):
            if i in loose:
                out.append(next(wholes))
            else:
                out.append(next(starts) + b"".join(map(self.after_space.__getitem__, text.split(" ")[1:])))
        return out


class LibraryEncoder(Encoder):
    """The same ids, with new pieces merged by the tiktoken library: faster where pieces are short."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        super().__init__(path, pattern)
        tokens = {token: rank for rank, token in enumerate(self.vocabulary.tokens) if token}
        self.library = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=tokens, special_tokens={})

    def _ids_of(self, strings: list[str]) -> list[bytes]:
        return [array("I", self.library.encode_ordinary(s)).tobytes() for s in strings]


@lru_cache(maxsize=2)
def encoder(path: str, library: bool = False) -> Encoder:
    """One encoder for each rank file in a Python worker."""
    return (LibraryEncoder if library else Encoder)(path)


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", library: bool = False) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit ids) and ``n_tokens`` to every row.

    The whole text is encoded, without special tokens. A NULL or empty text has no ids. Every
    other column stays; one named like a result gives way to it. ``ranks_path`` is a file of
    base64 tokens with their ranks, readable on every executor. ``library`` merges with tiktoken
    instead of the rank queue; the ids are the same.
    """
    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]

    def compute(batch: pa.RecordBatch) -> list:
        ids = encoder(ranks_path, library).encode(strings(batch, text))
        return [ids, [len(x) // 4 for x in ids]]

    return with_arrow_columns(df, text, fields, compute)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; NULL ids decode to no bytes."""

    def compute(batch: pa.RecordBatch) -> list:
        decode = encoder(ranks_path).vocabulary.decode
        return [[decode(x.as_py() or b"") for x in batch.column(ids)]]

    return with_arrow_columns(df, ids, [T.StructField("decoded", T.BinaryType())], compute)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, base_path: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts with digests of ids and decoded bytes."""
    ranks_path = ranks_path or default_ranks()
    documents = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, ranks_path).drop("text"), ranks_path)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
