"""Similar documents by a Jaccard join of word n-grams, exact, by partitioning the n-gram universe.

Two sets whose similarity reaches the threshold differ in few elements. For each band of set sizes
the universe of n-grams is dealt into more segments than that, so similar sets agree on most segments,
and a signature for each segment finds them:

- Among larger sets, each needs to show only as many of its segments as may differ, and one more,
  if all sets pick by one order. The order puts segments last whose n-grams are all common, since
  these cost most candidates.
- In small sets there are few segments to choose from. There, a segment also shows what is left of it
  after each deletion of one element, which lets every segment differ by one and halves their number.

Sets that share a signature meet in a family, where their similarity is computed exactly. Families
are compared in blocks of bounded size, and only links that join something new leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.arrow import slices, strings
from souk.llm.components import connected_components
from souk.llm.words import hash_sequences, hash_words, mix
from souk.sources.storage import checkpoint_dir

#: Documents from which common n-grams are learned, and how many of these must have one. They only
#: decide which signatures come last, so they change the cost and never the result.
SAMPLE_ROWS = 10_000
COMMON_FROM = 4

#: Most elements that a block of a family holds on each of its two sides.
BLOCK_ELEMENTS = 500_000
#: Sets that a block holds on each side on average; comparing takes memory for each pair of them.
BLOCK_SETS = 2_000

#: Segments for each one that may differ.
SLACK = 2.2
#: Bands whose sets may differ by at most this much use one-element deletions.
DELETIONS_TO = 3


def shingle_sets(texts: list[str], size: int) -> Iterator[np.ndarray]:
    """The distinct ``size``-word sequences of each text, A to Z in lower case, as sorted hashes.

    A text with fewer words is one sequence; a text without words has none.
    """
    for text in texts:
        words = hash_words(text.encode().lower().split())
        if 0 < len(words) < size:
            yield hash_sequences(words, len(words)) + np.uint64(len(words))
        else:
            yield np.unique(hash_sequences(words, size))


def set_id(elements: np.ndarray) -> int:
    """A hash of the whole set; equal sets have equal ids."""
    return int(mix(mix(elements).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


class Signatures:
    """The signatures that sets with at least ``percent`` similarity are sure to share."""

    def __init__(self, percent: int, common: np.ndarray) -> None:
        self.percent, self.common = percent, common if len(common) else np.zeros(1, np.uint64)
        self.bands = [1]
        while self.bands[-1] < 1 << 40:
            self.bands.append(max(self.bands[-1] + 1, self.bands[-1] * 3 // 2))

    def difference(self, a: int, b: int) -> int:
        """Elements in which similar sets of these sizes may differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def of(self, elements: np.ndarray) -> np.ndarray:
        n = len(elements)
        band = int(np.searchsorted(self.bands, n, side="right")) - 1
        at = np.searchsorted(self.common, elements)
        is_common = self.common[np.minimum(at, len(self.common) - 1)] == elements
        found = []
        while n and self.bands[band] * self.percent <= 100 * n:
            largest = self.bands[band + 1] - 1
            partner = min(100 * n // self.percent, largest)
            differ = self.difference(n, partner)
            if differ or partner > n:
                found.append(self._in_band(elements, is_common, band, self.difference(largest, largest), differ))
            band += 1
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def _in_band(self, elements: np.ndarray, is_common: np.ndarray, band: int, most: int, differ: int) -> np.ndarray:
        salted = mix(elements + np.uint64((band + 1) * 0xA24BAED4963EE407 % (1 << 64)))
        deletions = most <= DELETIONS_TO
        count = most // 2 + 1 if deletions else int(SLACK * (most + 1))
        segment = (salted >> np.uint64(33)).astype(np.int64) % count
        sums = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 32))
        np.add.at(sums, segment, salted)
        if deletions:
            return mix(np.concatenate([sums, sums[segment] - salted]))
        costly = np.bincount(segment, ~is_common, count) == 0
        shown = mix(sums)
        return shown[np.lexsort((shown, costly))[: differ + 1]]


def _columns(documents: DataFrame, schema: T.StructType, compute) -> DataFrame:
    """Rows that ``compute`` makes of each slice of ``documents``, which have a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(compute(part), names=schema.names)

    return documents.mapInArrow(run, schema)


def common_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """Hashes of the n-grams that several documents of a bounded sample have."""
    every = max(documents.count() // SAMPLE_ROWS, 1)
    sample = documents.where(F.pmod("key", F.lit(every)) == 0)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        found = [np.zeros(0, np.uint64), *shingle_sets(strings(part, "text"), size)]
        return [pa.array(np.concatenate(found).view(np.int64))]

    hashes = _columns(sample, T.StructType().add("hash", T.LongType()), compute)
    rows = hashes.groupBy("hash").count().where(F.col("count") >= COMMON_FROM).select("hash").toPandas()
    return np.sort(rows["hash"].to_numpy(np.int64).view(np.uint64))


def family_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all that similar ones reach; at most one less than there are sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    similar = 100 * common >= percent * union
    links, left = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if left[first]:
            left[first] = False
            reached = [first]
            while reached:
                at = reached.pop()
                new = np.flatnonzero(similar[at] & left)
                left[new] = False
                links += [(at, x) for x in new.tolist()]
                reached += new.tolist()
    return links


def family_blocks(sized: DataFrame) -> DataFrame:
    """(key, family, low, high): the blocks in which each set of ``sized`` (set_id, family, key, n) is compared.

    Every two sets of a family meet in a block, and no block outgrows a task, whether a family has
    many elements or many sets.
    """
    needed = F.greatest(F.ceil(F.sum("n") / BLOCK_ELEMENTS), F.ceil(F.count("*") / BLOCK_SETS))
    blocks = sized.groupBy("family").agg(needed.cast("int").alias("blocks"))
    return (
        sized.join(blocks, "family")
        .withColumn("side", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "family", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )


def similar_groups(
    df: DataFrame, size: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``df``.

    Two documents link when their sets of distinct ``size``-word sequences overlap by ``percent`` of
    their union or more; ``component_id`` is the smallest id that links reach, the own one included.
    Texts without words, NULL among them, link with nothing. Repeated rows and equal texts count as
    linked and stay rows of their own. A NULL id stays NULL and never names a group that has another.
    Different texts may share an id, or have none, and are still compared each on its own.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Names a row by its id and text, so that ids that repeat or are missing bring no other text along.
    key = F.xxhash64(F.col(doc_id).cast("long"), F.col(text))
    documents = df.select(key.alias("key"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signatures = Signatures(percent, common_shingles(documents, size))
    long = T.LongType()

    def describe(part: pa.RecordBatch) -> list[pa.Array]:
        found = [(len(s), set_id(s)) for s in shingle_sets(strings(part, "text"), size)]
        numbers = [pa.array(x, pa.int64()) for x in zip(*found)]
        return [part.column("key"), part.column("doc_id"), *numbers]

    def sign(part: pa.RecordBatch) -> list[pa.Array]:
        """Signatures of each different set of the slice: copies beside each other count once."""
        found = {set_id(s): signatures.of(s) for s in shingle_sets(strings(part, "text"), size)}
        shown = np.concatenate([np.zeros(0, np.uint64), *found.values()]).view(np.int64)
        return [pa.array(shown), pa.array(np.repeat(np.array(list(found), np.int64), [len(x) for x in found.values()]))]

    described = _columns(
        documents, T.StructType().add("key", long).add("doc_id", long).add("n_shingles", long).add("set_id", long), describe
    ).checkpoint()
    shown = _columns(documents.select("text"), T.StructType().add("signature", long).add("set_id", long), sign)
    first = Window.partitionBy("signature")
    met = shown.withColumn("family", F.min("set_id").over(first)).where("family <> set_id")
    members = met.select(F.explode(F.array("family", "set_id")).alias("set_id"), "family").distinct().checkpoint()

    # One document stands for each set in a family. Only its text moves, and only once per family.
    sets = described.groupBy("set_id").agg(F.min("key").alias("key"), F.min("n_shingles").alias("n"))
    placed = family_blocks(members.join(sets, "set_id"))

    def compare(family: pa.Table) -> pa.Table:
        # Rows that repeat another in full come along with it.
        found = {set_id(x): x for x in shingle_sets([x or "" for x in family["text"].unique().to_pylist()], size)}
        ids = list(found)
        pairs = family_links(list(found.values()), percent)
        return pa.Table.from_arrays([pa.array([ids[pair[k]] for pair in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    families = documents.select("key", "text").join(placed, "key").drop("key").groupBy("family", "low", "high")
    links = families.applyInArrow(compare, T.StructType().add("a", long).add("b", long))
    roots = connected_components(links).withColumnRenamed("node", "set_id")

    grouped = described.join(roots, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("group"),
    )
    least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Group all documents whose sets of four-word sequences overlap by 85 percent or more."""
    return similar_groups(spark.read.parquet(f"{base_path}/documents.parquet"))
