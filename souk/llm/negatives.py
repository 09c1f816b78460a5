"""Hard negatives for embedding training by Fagin's threshold algorithm, exact.

Vectors are rounded to whole numbers, so scores are exact. Candidates are dealt into blocks, anchors into
others, and each task searches one block of candidates for one block of anchors. A block keeps one sorted
list for each dimension. An anchor reads all lists at once, from the top where its own component is
positive and from the bottom where it is negative, and scores each row that it meets. The components read
last give a threshold that no unread row can exceed. Reading ends once that is strictly below the worst
score kept for every window, or below all that a window takes.

A first search finds each anchor's positives. Their scores set the windows of the second search.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.sources.storage import checkpoint_dir

#: Components that a block of candidates, and one of anchors, holds on average.
CANDIDATE_COMPONENTS = 1 << 18
ANCHOR_COMPONENTS = 1 << 20
#: Entries of each list that the first anchor of a block reads before it looks at the threshold. Later ones
#: begin with about as many as the anchor before them needed. Each then reads as many again as so far.
FIRST_DEPTH = 64
#: Whole components are kept within this on both sides, so that scores fit into 64 bits.
LARGEST = 1 << 22
ANY = 1 << 62


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of one width; components that a list lacks are 0."""
    out = np.zeros((len(vectors), width))
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class SortedLists:
    """Candidates in the order of their ids, with one list for each dimension that sorts them by it."""

    def __init__(self, table: pa.Table, width: int) -> None:
        table = table.sort_by("vec_id")
        self.ids, self.labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        self.vectors = matrix(table["vector"], width)
        self.order = np.argsort(self.vectors.T, axis=1, kind="stable")
        self.depth = FIRST_DEPTH

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple]:
        """For each window from ``low`` to ``high``, scores and rows of its ``k`` best ``allowed`` candidates."""
        n, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        unread, worst = np.ones(n, bool), min(low, default=0)
        kept = [(np.zeros(0), np.zeros(0, np.int64))] * len(low)
        depth, end = 0, self.depth
        while depth < n:
            end = min(end, n)
            met = np.append(self.order[up, n - end : n - depth], self.order[down, depth:end])
            new = np.flatnonzero((np.bincount(met, minlength=n) > 0) & unread) if end < n else np.flatnonzero(unread)
            unread[new] = False
            # Where most rows are new, picking them out would take longer than scoring all.
            scores = (self.vectors @ anchor)[new] if len(new) > n // 2 else self.vectors[new] @ anchor
            useful = allowed[new] & (scores >= worst)
            new, scores = new[useful], scores[useful]
            last = np.append(self.vectors[self.order[up, n - end], up], self.vectors[self.order[down, end - 1], down])
            threshold = last @ np.append(anchor[up], anchor[down])
            self.depth = end if depth else max(FIRST_DEPTH, end * 3 // 4)
            done, worst = True, np.inf
            for i in range(len(low)):
                inside = (scores >= low[i]) & (scores <= high[i])
                score, row = (np.concatenate(x) for x in zip(kept[i], (scores[inside], new[inside])))
                first = np.lexsort((row, -score))[:k]
                kept[i] = score[first], row[first]
                needed = score[first[-1]] if len(first) == k else low[i]
                done, worst = done and threshold < needed, min(worst, needed)
            if done:
                break
            depth, end = end, 2 * end
        return kept


def search(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int, width: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the ``k`` best rows of ``vectors`` in each window of an anchor.

    ``anchors`` has vec_id, label, vector and the windows' limits ``low`` and ``high``, both included.
    Candidates have the anchor's label or, without ``same_label``, another one. An anchor never finds itself.
    """
    blocks = max(ceil(vectors.count() * width / CANDIDATE_COMPONENTS), 1)
    groups = max(ceil(anchors.count() * width / ANCHOR_COMPONENTS), 1)
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = vectors.withColumn("block", deal(blocks)).withColumn("group", every(groups))
    asked = anchors.toDF(*anchors.columns).withColumn("group", deal(groups)).withColumn("block", every(blocks))
    schema = "anchor_id long, window int, vec_id long, score long"

    def find(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        lists, found = SortedLists(candidates, width), []
        limits = [anchors[c].to_pylist() for c in ("low", "high")]
        ids, labels = (anchors[c].to_pylist() for c in ("vec_id", "label"))
        for own, label, vector, low, high in zip(ids, labels, matrix(anchors["vector"], width), *limits):
            allowed = (lists.labels == label) == same_label
            allowed[lists.ids == own] = False
            for window, (scores, rows) in enumerate(lists.best(vector, allowed, low, high, k)):
                found += [(own, window, i, int(s)) for i, s in zip(lists.ids[rows].tolist(), scores.tolist())]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        columns = list(zip(*found)) or [()] * 4
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["anchor_id", "window", "vec_id", "score"]
        )

    keys = ["block", "group"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(find, schema)
    # A window has at most k rows from each block.
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def whole_vectors(df: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with components floor(``scale`` * x)."""
    within = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale)))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", within).cast("array<int>").alias("vector"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all rows where ``is_anchor`` holds.

    ``df`` has vec_id, embedding and label. A score is the inner product of vectors rounded down to
    whole numbers after multiplying by ``scale``. An anchor's positives are its best rows of the same
    label. The negatives of a positive are the best rows of other labels whose score is ``lowest`` to
    ``highest`` percent of the positive's. Ties go to the smaller id.

    Rows with a NULL id or label, a NULL vector or a component that is NULL or not finite take no part.
    Of rows that share an id, the one with the least label, then the least vector, counts. Shorter
    vectors end in zeros. Rounded components beyond 2^22 count as 2^22. Other columns are left out.
    """
    checkpoint_dir(df.sparkSession)
    vectors = whole_vectors(df, scale).checkpoint()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    anchors = vectors.where(is_anchor)
    everything = anchors.withColumns({"low": F.array(F.lit(float(-ANY))), "high": F.array(F.lit(float(ANY)))})
    found = search(vectors, everything, True, positives, width)
    found = found.selectExpr("anchor_id", "rank - 1 AS window", "vec_id AS positive_id", "score AS positive_score").checkpoint()
    ordered = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("p"))
    share = lambda percent: F.transform("p.positive_score", lambda s: s * percent / 100)
    windows = ordered.select(F.col("anchor_id").alias("vec_id"), share(lowest).alias("low"), share(highest).alias("high"))
    near = search(vectors, anchors.join(windows, "vec_id"), False, negatives, width)
    return near.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
