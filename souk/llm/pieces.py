"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

A sequence of pieces is the encoding of a text exactly if every piece, and every two neighbours, come
back unchanged when their characters are merged anew. So a text is read from left to right: an
Aho-Corasick automaton over the reversed text gives the longest piece that starts at each place, which
gives way to its next shorter prefix where it doesn't go with the piece before it. Where no piece is
left, the place is marked in a bitfield as failed and the last piece is taken back. Each place fails at
most once, so very long words take time in proportion to their length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.arrow import strings, with_arrow_columns

#: Stands for a space in pieces.
SPACE = "▁"

#: Words, and pairs of pieces, that a Python worker keeps; beyond it each store starts anew.
WORDS_KEPT = 600_000
PAIRS_KEPT = 1_000_000

#: The model in the folder that TOKENIZER_DIR names, used where no path is given.
MODEL_FILE = "piece_bpe_32k.model"


def word_pattern(pieces: Iterable[str]) -> str:
    """A pattern for parts of a text across which nothing merges, since no piece reaches from one into the next.

    Of the characters that meet in pieces, directly or through others, the largest group (usually the
    letters of one script) makes words of its own; all other characters make the rest.
    """
    inner = [p.lstrip(SPACE) for p in pieces]
    if any(SPACE in p for p in inner):
        return r"(?s).+"
    group: dict[str, set[str]] = {}
    for piece in inner:
        joined = set(piece).union(*(group.get(c, ()) for c in piece))
        if any(group.get(c) != joined for c in piece):
            group.update(dict.fromkeys(joined, joined))
    letters = "".join(map(re.escape, sorted(max(group.values(), key=len))))
    return rf"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}]+|{SPACE}+"


@lru_cache(maxsize=2)
def library(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class Pieces:
    """The pieces of a BPE model with byte fallback and without symbols of the user's own."""

    def __init__(self, path: str) -> None:
        self.library = library(path)
        ids = range(self.library.get_piece_size())
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.library.is_byte, self.byte_ids)):
            raise ValueError(f"{path} has no byte pieces")
        special = (self.library.is_unknown, self.library.is_control, self.library.is_byte, self.library.is_unused)
        self.text = {i: self.library.id_to_piece(i) for i in ids if not any(kind(i) for kind in special)}
        self.ids = {piece: i for i, piece in self.text.items()}
        self.score = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        #: The longest piece that a piece begins with, itself left out; -1 for none.
        self.shorter = [-1] * (len(ids) + 1)
        self.size = [0] * len(ids)
        for p, i in self.ids.items():
            self.size[i] = len(p)
            self.shorter[i] = next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1)
        self.backwards = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.backwards.add_word(piece[::-1], i)
        self.backwards.make_automaton()
        self.words = re.compile(word_pattern(self.ids))
        self.after: dict[int, dict[int, int]] = defaultdict(dict)
        self.pairs = 0
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by their definition: the best scored pair merges first, from the left."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follow(self, left: int, right: int) -> int:
        """The longest of ``right`` and the pieces it begins with that can come after ``left``; -1 for none.

        ``left`` is -1 at the start of a word and after a character without a piece.
        """
        before, piece = self.text.get(left, ""), right
        while piece >= 0 and self.merge(before + self.text[piece]) != [before, self.text[piece]][not before :]:
            piece = self.shorter[piece]
        self.after[left][right] = piece
        self.pairs += 1
        return piece

    def encode_word(self, word: str) -> bytes:
        """The ids of ``word`` as native 32-bit integers."""
        n = len(word)
        longest = [self.ids.get(c, -1) for c in word]
        longest.append(-1)
        at = None
        for end, piece in self.backwards.iter(word[::-1]):
            # At one place, the automaton names the longest match first.
            if end != at:
                at = end
                longest[n - 1 - end] = piece
        size, shorter, after = self.size, self.shorter, self.after
        failed = bytearray(n + 1)
        ids, starts, at, last, piece = [], [], 0, -1, longest[0]
        while at < n:
            known = after[last]
            while piece >= 0:
                piece = known[piece] if piece in known else self.follow(last, piece)
                end = at + size[piece]
                if piece >= 0 and not failed[end]:
                    break
                piece = shorter[piece]
            else:
                if longest[at] >= 0:
                    failed[at] = 1
                    at, piece = starts.pop(), shorter[ids.pop()]
                    last = ids[-1] if ids else -1
                    continue
                # No piece has this character, so nothing merges across it.
                end = at + 1
            ids.append(piece)
            starts.append(at)
            at, last, piece = end, piece, longest[end]
        if -1 in ids:
            spelt = ([i] if i >= 0 else [self.byte_ids[b] for b in word[s].encode()] for i, s in zip(ids, starts))
            ids = [i for part in spelt for i in part]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        if self.pairs > PAIRS_KEPT:
            self.after.clear()
            self.pairs = 0
        words, known = self.words.findall(self.library.normalize(text)), self.known
        for word in set(words).difference(known):
            known[word] = self.encode_word(word)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """One model for each file in a Python worker."""
    return Pieces(path)


def encode_pieces(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids``, the ids that the model gives the whole text, without begin or end ids.

    A NULL or empty text has no ids. Characters without a piece become bytes. Every other column
    stays; one named like the result gives way to it. ``model_path`` is a SentencePiece BPE model,
    readable on every executor.
    """
    field = T.StructField("piece_ids", T.ArrayType(T.IntegerType()))

    def compute(batch: pa.RecordBatch) -> list:
        ids = [pieces(model_path).encode(x) for x in strings(batch, text)]
        offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return with_arrow_columns(df, text, [field], compute)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that the library gives for the ids; none for NULL or no ids."""

    def compute(batch: pa.RecordBatch) -> list:
        decode = library(model_path).decode
        return [[decode(x.values.to_pylist()) if x.is_valid and len(x) else "" for x in batch.column(ids)]]

    return with_arrow_columns(df, ids, [T.StructField("decoded", T.StringType())], compute)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_digests(spark: SparkSession, base_path: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return its number of ids with digests of the ids and the decoded text."""
    model_path = model_path or default_model()
    documents = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(documents, model_path).drop("text"), model_path)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
