"""Benchmark decontamination by latent semantic retrieval.

A randomised singular value decomposition of TF-IDF passages gives a space in which passages about
the same words lie close, also where some words differ. Every passage of every document is placed in
it and compared with all benchmark passages by cosine. Items that the space holds too little of are
also searched by their rarest words, some of which every copy has. Passages found either way are then
checked word by word: how much of the benchmark item stands there in order, and whether its answer does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.arrow import slices, strings
from souk.llm.words import hash_texts

#: Words are hashed to this many features.
FEATURES = 1 << 14
#: Fewest and most dimensions of the latent space, which has one for each benchmark item in between,
#: and further ones that only make the decomposition more exact.
DIMENSIONS, MOST_DIMENSIONS, EXTRA = 127, 255, 17
#: The space is fitted to all documents and the benchmark. The documents weigh as much as this many of
#: them together, and each benchmark item as much as so many, so that the space tells the items apart.
#: Items that are many weigh less, down to one, since together they weigh enough.
DOCUMENTS_WEIGHT, ITEM_WEIGHT, ITEM_ROWS = 1_000, 20, 4_000
#: Parts in which sums over all documents are added up.
SUM_PARTS = 64
#: A passage is two blocks of this many words; the next passage starts one block later.
BLOCK = 8
#: Bytes of text placed at a time with the fewest dimensions: places take some ten times the memory
#: of their text.
TEXT_BYTES = 500_000
#: Rows of a matrix with a row for each feature that are computed with at a time.
ROWS = 1 << 10
#: Passages whose words are paired at a time.
PAIRED = 512
#: Cosine from which a passage is checked against an item.
NEAR = 0.3
#: Share of its length that each passage of an item keeps in the space, or else the item is searched by
#: words too. A copy may have 0.6 of the words, and its passages start up to a quarter off the item's:
#: 0.7 * 0.6 * 0.75 is still near.
HELD = 0.7
#: Of an item's rarest words, how many must stand close together before they are checked.
MET = 3
#: Cosines computed at a time.
COSINES = 1_000_000
#: Shares of an item's words found in order: enough alone, and enough with the answer.
COPIED, PARAPHRASED = 0.75, 0.6

#: Punctuation that separates words like white space does.
MARKS = b".,;:!?\"'()[]{}"
SPACED = bytes.maketrans(MARKS, b" " * len(MARKS))


def plain(text: str) -> bytes:
    """Text in lower case, without punctuation."""
    return text.lower().encode().translate(SPACED)


def plain_words(text: str) -> list[bytes]:
    return plain(text).split()


def as_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words of the texts, one text after the other, and each text's number of words."""
    hashes, lengths = hash_texts([plain(text) for text in texts])
    return as_features(hashes), lengths


def placed_bytes(dimensions: int) -> int:
    """Bytes of text placed at a time, so that places take the same memory in any space."""
    return TEXT_BYTES * DIMENSIONS // max(dimensions, DIMENSIONS)


def passages(
    found: np.ndarray, lengths: np.ndarray, space: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each passage its text, its first word, and the sum of its words' rows of ``space``.

    ``found`` and ``lengths`` are the texts' features and numbers of words.
    """
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    text = np.repeat(np.arange(len(lengths)), blocks)
    # Texts are filled up to whole blocks with a feature of their own, which adds nothing.
    rows = np.full(len(text) * BLOCK, FEATURES)
    ahead = np.repeat(first * BLOCK - (np.cumsum(lengths) - lengths), lengths)
    rows[np.arange(len(ahead)) + ahead] = found
    sums = np.zeros((len(text), space.shape[1]), np.float32)
    for i in range(0, len(text), 2048):
        part = rows[i * BLOCK : (i + 2048) * BLOCK].reshape(-1, BLOCK)
        for column in part.T:
            placed = space[np.minimum(column, FEATURES - 1)]
            placed[column == FEATURES] = 0
            sums[i : i + 2048] += placed
    follows = text[1:] == text[:-1]
    # Each block takes the next one's sum before that one takes its own next.
    for i in range(0, len(follows), 2048):
        part = follows[i : i + 2048]
        sums[i : i + len(part)] += sums[i + 1 : i + 1 + len(part)] * part[:, None]
    # The last block is a passage only where it is the whole text.
    kept = np.append(follows, True)[: len(text)] | (blocks[text] == 1)
    return text[kept], (np.arange(len(text)) - first[text])[kept] * BLOCK, sums[kept]


def random_signs(width: int) -> tuple[np.ndarray, np.ndarray]:
    """A random column out of ``width`` and a random sign for each feature."""
    random = np.random.default_rng(1)
    return random.integers(0, width, FEATURES), random.choice([-1.0, 1.0], FEATURES)


def add_pairs(total: np.ndarray, words: np.ndarray, lengths: np.ndarray, column: np.ndarray, sign: np.ndarray) -> None:
    """Add to ``total``, for each two words of a passage, the second one's sign in the first one's row and the second one's column.

    ``words`` and ``lengths`` are the texts' features and numbers of words. ``total`` holds its rows one after the
    other. Few passages are paired at a time, since their pairs take far more memory than their text.
    """
    width = len(total) // (FEATURES + 1)
    number = -(-lengths // (2 * BLOCK)) * 2 * BLOCK
    rows = np.full(number.sum(), FEATURES)
    ahead = np.cumsum(number) - number - (np.cumsum(lengths) - lengths)
    rows[np.arange(len(words)) + np.repeat(ahead, lengths)] = words
    rows = rows.reshape(-1, 2 * BLOCK)
    for i in range(0, len(rows), PAIRED):
        part = rows[i : i + PAIRED]
        pairs = part[:, :, None] * width + column[part][:, None, :]
        np.add.at(total, pairs.ravel(), np.broadcast_to(sign[part][:, None, :], pairs.shape).ravel())


def document_sums(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many of all documents each feature occurs, and which features stand together in their passages.

    The second is a matrix with ``width`` columns at most. Its product with its own transpose is close to the
    numbers of times that two features share a passage, over all documents. One pass over the texts adds up
    these numbers times random signs, from which the matrix follows (the Nyström method).
    """
    schema = T.StructType().add("part", T.IntegerType()).add("total", T.BinaryType())
    column, sign = random_signs(width)
    # Passages are filled up with a feature of their own, which is left out in the end.
    column, sign = np.append(column, 0), np.append(sign, 0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, total = np.zeros(FEATURES), np.zeros((FEATURES + 1) * width)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                words, lengths = features(strings(part, "text"))
                for own in np.split(words, np.cumsum(lengths)[:-1]):
                    frequency[own] += 1
                add_pairs(total, words, lengths, column, sign)
        rows = np.column_stack([total.reshape(-1, width)[:FEATURES], frequency]).astype(np.float32)
        parts = np.split(rows, SUM_PARTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SUM_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])], names=schema.names
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, total in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                totals[number] = totals.get(number, 0) + np.frombuffer(total, np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=schema.names
        )

    # Each task's sums have the same size however little it reads, so there are no more tasks than keep all cores busy.
    tasks = 2 * documents.sparkSession.sparkContext.defaultParallelism
    sums = documents.select("text").coalesce(tasks).mapInArrow(count, schema).repartition(SUM_PARTS, "part").mapInArrow(add, schema)
    total = np.zeros((SUM_PARTS, FEATURES // SUM_PARTS, width + 1), np.float32)
    for row in sums.collect():
        total[row.part] = np.frombuffer(row.total, np.float32).reshape(total.shape[1:])
    total = total.reshape(FEATURES, width + 1)
    sketch = total[:, :width]
    core = np.zeros((width, width))
    for i in range(0, FEATURES, ROWS):
        np.add.at(core, column[:-1][i : i + ROWS], sketch[i : i + ROWS] * sign[:-1][i : i + ROWS, None])
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    held = values > 1e-6 * max(values[-1], 1.0)
    return total[:, width].astype(float), sketch @ (vectors[:, held] / np.sqrt(values[held])).astype(np.float32)


def orthonormal(matrix: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the columns of ``matrix``, which is overwritten with it.

    Some rows at a time are decomposed, then what is left of all of them. Decomposing the whole matrix takes
    several copies of it in double precision.
    """
    width, left = matrix.shape[1], []
    for i in range(0, len(matrix), ROWS):
        matrix[i : i + ROWS], rest = np.linalg.qr(matrix[i : i + ROWS])
        left.append(rest)
    turned = np.linalg.qr(np.concatenate(left))[0]
    for i in range(0, len(matrix), ROWS):
        matrix[i : i + ROWS] = matrix[i : i + ROWS] @ turned[i // ROWS * width :][:width]
    return matrix


def latent_space(texts: DataFrame, together: np.ndarray, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Rows for each feature: its weight times its place in the latent space of the passages in ``texts``
    and of those that ``together`` stands for, and in the last column its squared weight.

    Two passes over the passages in ``texts``: one finds a basis that holds the passages' main directions,
    the other decomposes what they are within it. Both only move sums whose size is fixed. ``together`` is a
    matrix as from :func:`document_sums`.
    """
    width = dimensions + EXTRA
    schema = T.StructType().add("part", T.IntegerType()).add("total", T.BinaryType())

    def summed(compute) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for part in slices(batch, "text", placed_bytes(dimensions)):
                    total = total + compute(*features(strings(part, "text")))
            if not isinstance(total, int):
                yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total.tobytes()])], names=schema.names)

        parts = texts.mapInArrow(run, schema).toLocalIterator()
        return sum(np.frombuffer(p.total, np.float32) for p in parts)

    def back(words: np.ndarray, lengths: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """The passages' rows, projected onto ``basis`` and back onto the features."""
        text, start, placed = passages(words, lengths, basis)
        ends = np.cumsum(lengths)[text]
        starts = ends - lengths[text] + start
        ends = np.minimum(starts + 2 * BLOCK, ends)
        out = np.zeros((FEATURES, placed.shape[1]), np.float32)
        norm = np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
        for start, end, row in zip(starts.tolist(), ends.tolist(), placed / norm, strict=True):
            out[words[start:end]] += row
        return out * weights[:, None].astype(np.float32)

    def within(words: np.ndarray, lengths: np.ndarray, basis: np.ndarray) -> np.ndarray:
        placed = passages(words, lengths, basis)[2]
        return placed.T @ placed

    scale = weights[:, None].astype(np.float32)
    random = np.random.default_rng(0)
    start = np.concatenate([random.standard_normal((ROWS, width)).astype(np.float32) for _ in range(FEATURES // ROWS)])
    start *= scale
    together = together * scale
    spread = np.reshape(summed(lambda words, lengths: back(words, lengths, start)), (FEATURES, width))
    basis = orthonormal(spread + together @ (together.T @ start))
    inner = np.reshape(summed(lambda words, lengths: within(words, lengths, basis * scale)), (width, width))
    inner = inner + (basis.T @ together) @ (together.T @ basis)
    values, vectors = np.linalg.eigh(inner)
    main = vectors[:, np.argsort(-values)[:dimensions]]
    return np.hstack([basis @ main * scale, scale * scale]).astype(np.float32)


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    free = full = (1 << len(a)) - 1
    for word in b:
        if at := places.get(word):
            met = free & at
            free = (free + met | free - met) & full
    return len(a) - free.bit_count()


@dataclass
class RareWords:
    """An exact search for copies of items by the items' rarest words.

    A copy has at least ``PARAPHRASED`` of an item's words, so of any words that are ``MET`` more than
    may be missing it has ``MET``. The rarest are searched, as they cost fewest candidates.
    """

    #: All searched words in order, and where the items of each begin in ``items``.
    words: np.ndarray
    first: np.ndarray
    items: np.ndarray
    #: For each item, how many of its searched words a copy has at least, and within how many words.
    needed: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, texts: list[str], searched: np.ndarray, frequency: np.ndarray) -> RareWords:
        """Search for the texts whose numbers are in ``searched``."""
        hashes, lengths = hash_texts([plain(text) for text in texts])
        ends = np.cumsum(lengths)
        needed = np.ones(len(texts), np.int64)
        shown = [np.zeros(0, np.uint64)]
        for item in searched.tolist():
            own = np.unique(hashes[ends[item] - lengths[item] : ends[item]])
            missing = int((1 - PARAPHRASED) * lengths[item] + 1e-6)
            shown.append(own[np.argsort(frequency[as_features(own)], kind="stable")][: missing + MET])
            needed[item] = max(len(shown[-1]) - missing, 1)
        every = np.concatenate(shown)
        order = np.argsort(every, kind="stable")
        words, first = np.unique(every[order], return_index=True)
        items = np.repeat(searched, [len(x) for x in shown[1:]])[order]
        return cls(words, np.append(first, len(every)), items, needed, 2 * (lengths + BLOCK))

    def near(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, word and item wherever enough of an item's searched words stand close together."""
        if not len(self.words):
            return (np.zeros(0, np.int64),) * 3
        word = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        place = np.flatnonzero(self.words[word] == hashes)
        word = word[place]
        counts = self.first[word + 1] - self.first[word]
        ahead = np.repeat(self.first[word] - (np.cumsum(counts) - counts), counts)
        item, place = self.items[np.arange(len(ahead)) + ahead], np.repeat(place, counts)
        ends = np.cumsum(lengths)
        text = np.searchsorted(ends, place, side="right")
        pair = text * len(self.needed) + item
        order = np.argsort(pair, kind="stable")
        text, item, place, pair = text[order], item[order], place[order], pair[order]
        begin = np.arange(len(pair))
        last = begin + self.needed[item] - 1
        begin, last = begin[last < len(pair)], last[last < len(pair)]
        close = (pair[last] == pair[begin]) & (place[last] - place[begin] <= self.reach[item[begin]])
        met = np.zeros(len(pair), bool)
        for more in range(MET):
            met[np.minimum(begin + more, last)[close]] = True
        start = (place - (ends - lengths)[text]) // BLOCK * BLOCK
        return text[met], start[met], item[met]


@dataclass
class Items:
    """Benchmark items with their words, their answers and the places of their passages."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[set[bytes]]
    item: np.ndarray
    directions: np.ndarray
    rare: RareWords

    @classmethod
    def read(cls, rows: list[tuple[int, str, str | None]], space: np.ndarray, frequency: np.ndarray) -> Items:
        rows = [r for r in rows if plain_words(r[1])]
        words = [plain_words(r[1]) for r in rows]
        answers = []
        for (_, text, answer), own in zip(rows, words, strict=True):
            last = answer or [x for x in text.replace("\n", ". ").split(". ") if plain_words(x)][-1]
            answers.append(set(plain_words(last)) or set(own))
        item, _, sums = passages(*features([r[1] for r in rows]), space)
        places = sums[:, :-1]
        length = np.linalg.norm(places, axis=1, keepdims=True)
        short = np.unique(item[length[:, 0] < HELD * np.sqrt(sums[:, -1])])
        rare = RareWords.of([r[1] for r in rows], short, frequency)
        return cls([r[0] for r in rows], words, answers, item, places / np.maximum(length, 1e-9), rare)

    def near(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a passage and an item's passage with a cosine of at least ``NEAR``.

        A passage's length counts in full, also what lies outside the latent space. So one that lies
        mostly outside is near to no item, and is left out before the comparison.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        together = min(4096, max(COSINES // max(len(self.directions), 1), 1))
        for i in range(0, len(sums) if len(self.ids) else 0, together):
            part = sums[i : i + together]
            places = part[:, :-1] / np.sqrt(np.maximum(part[:, -1:], 1e-9))
            inside = np.flatnonzero(np.einsum("ij,ij->i", places, places) >= NEAR * NEAR * 0.999)
            pairs = np.flatnonzero((places[inside] @ self.directions.T).ravel() >= NEAR)
            passage, own = np.divmod(pairs, len(self.directions))
            found.append((i + inside[passage], own))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, item_id, found_share): the benchmark items that stand in each document.

    ``benchmark`` has item_id, text and perhaps answer; where there is none, an item's last sentence
    counts as its answer. ``found_share`` is the share of the item's words that a passage of the
    document has in order. An item is reported from a share of 0.75, or from 0.6 if all words of the
    answer are there too. The benchmark is a small reference table that every task holds. Items and
    documents without words, NULL among them, match nothing; repeated rows are reported each.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = [tuple(r) for r in benchmark.select("item_id", F.coalesce("text", F.lit("")), answer).collect()]
    dimensions = min(max(len(rows), DIMENSIONS), MOST_DIMENSIONS)
    frequency, together = document_sums(docs, dimensions + EXTRA)
    total = docs.count()
    weights = np.log((1 + total) / (1 + frequency)) + 0.1
    times = min(max(ITEM_ROWS // max(len(rows), 1), 1), ITEM_WEIGHT)
    repeated = benchmark.select("text", F.explode(F.sequence(F.lit(1), F.lit(times)))).select("text")
    together *= np.float32(np.sqrt(DOCUMENTS_WEIGHT / max(total, DOCUMENTS_WEIGHT)))
    space = latent_space(repeated.repartition(6), together, weights, dimensions)
    shared = spark.sparkContext.broadcast((space, Items.read(rows, space, frequency)))
    schema = T.StructType().add("doc_id", T.LongType()).add("item_id", T.LongType()).add("found_share", T.DoubleType())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items = shared.value
        for batch in batches:
            for part in slices(batch, "text", placed_bytes(dimensions)):
                ids = part.column("doc_id").to_pylist()
                texts = strings(part, "text")
                hashes, lengths = hash_texts([plain(text) for text in texts])
                owner, start, sums = passages(as_features(hashes), lengths, space)
                passage, own = items.near(sums)
                text, word, item = items.rare.near(hashes, lengths)
                pairs = np.append(owner[passage], text) * len(items.ids) + np.append(items.item[own], item)
                order = np.argsort(pairs, kind="stable")
                pairs, first = np.unique(pairs[order], return_index=True)
                starts = np.split(np.append(start[passage], word)[order], first[1:])
                found, last = [], -1
                for pair, places in zip(pairs.tolist(), starts, strict=False):
                    doc, item = divmod(pair, len(items.ids))
                    if doc != last:
                        last, words = doc, plain_words(texts[doc])
                        held = set(words)
                    own, answer = items.words[item], items.answers[item]
                    if sum(w in held for w in own) < PARAPHRASED * len(own):
                        continue
                    best = 0.0
                    for at in dict.fromkeys(places.tolist()):
                        there = words[max(at - len(own), 0) : at + 2 * BLOCK + len(own)]
                        known = set(there)
                        if sum(w in known for w in own) < PARAPHRASED * len(own):
                            continue
                        share = common_subsequence(own, there) / len(own)
                        if share >= COPIED or share >= PARAPHRASED and answer <= known:
                            best = max(best, share)
                    if best:
                        found.append((ids[doc], items.ids[item], best))
                columns = list(zip(*found, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                    names=schema.names,
                )

    return docs.mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, base_path: str) -> DataFrame:
    """Find the benchmark items that stand in the documents, word for word or nearly so."""
    documents = spark.read.parquet(f"{base_path}/documents.parquet")
    return find_leaks(documents, spark.read.parquet(f"{base_path}/benchmark.parquet"))
