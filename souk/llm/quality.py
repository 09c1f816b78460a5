"""Quality rules: two fixed limits, then boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.arrow import strings, with_arrow_columns
from souk.llm.boosting import Trees, train

#: Labelled documents that the trees are fitted to, at most.
TRAINING_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares and sizes that the trees see; the score may only fall as one marked -1 grows.
FEATURES = {
    "symbols_per_char": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "upper_share": -1,
    "marks_per_word": -1,
    "digit_share": 0,
    "distinct_share": 0,
    "chars_per_word": 0,
    "words_per_line": 0,
    "log_words": 0,
}


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside a three-word window found twice or more, and distinct words."""
    n = len(words)
    first: dict[bytes, int] = {}
    codes = np.array(list(map(first.setdefault, words, range(n))), np.int64)
    if n < 4:
        return 0, len(first)
    pairs = np.unique(codes[:-1] * n + codes[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n + codes[2:], return_inverse=True, return_counts=True)
    twice = count[window] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= twice
    return int(covered.sum()), len(first)


def document_statistics(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of each text, one row each."""
    seen = np.zeros((len(texts), 256), np.int64)
    rest = np.zeros((len(texts), 5), np.int64)
    for i, text in enumerate(texts):
        data = text.encode()
        seen[i] = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        rest[i] = (len(words), *repeated_words(words), len(lines), len(lines) - len(set(lines)))
    n, repeat, distinct, lines, dup = rest.T
    total = lambda characters: seen[:, list(characters)].sum(axis=1)
    chars = seen.sum(axis=1) - total(range(128, 192)) - total(WHITE_SPACE)
    symbols, upper = total(SYMBOLS), total(range(65, 91))
    one = lambda x: np.maximum(x, 1)
    features = [
        symbols / one(chars),
        repeat / one(n),
        dup / one(lines),
        upper / one(upper + total(range(97, 123))),
        total(b"!?;:\"'()[]{}=_~^/\\@+") / one(n),
        total(b"0123456789") / one(chars),
        distinct / one(n),
        chars / one(n),
        n / one(lines),
        np.log1p(n),
    ]
    return np.stack([n, chars, symbols, dup, repeat], axis=1), np.stack(features, axis=1)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees to at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a NULL in either are left
    out. The chosen ids are bounded by ``rows``, so joining them moves no documents.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def compute(batch: pa.RecordBatch) -> list:
        return [list(document_statistics(strings(batch, "text"))[1])]

    features = with_arrow_columns(labelled, "text", [T.StructField("features", T.ArrayType(T.DoubleType()))], compute)
    sample = features.select("doc_id", "quality", "features").toPandas().sort_values("doc_id")
    x = np.stack(sample["features"]) if len(sample) else np.zeros((0, len(FEATURES)))
    ways = {i: way for i, way in enumerate(FEATURES.values()) if way}
    return train(x, sample["quality"].to_numpy(float), ways)


def judge_quality(df: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add the document counts, ``base_failed``, ``quality_score`` and ``kept`` to every row.

    ``base_failed`` marks texts of under 50 words or with over half of their words in repeated
    three-word windows. The others are kept where the trees' log-odds of good quality are not
    negative. A NULL or empty text has no words and so fails. Columns named like a result give way.
    """
    fields = [T.StructField(c, T.LongType()) for c in COUNTS]
    fields.append(T.StructField("quality_score", T.DoubleType()))

    def compute(batch: pa.RecordBatch) -> list:
        counts, features = document_statistics(strings(batch, text))
        return [*counts.T, trees.score(features)]

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    judged = with_arrow_columns(df, text, fields, compute).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= 0))


def quality_verdicts(spark: SparkSession, base_path: str) -> DataFrame:
    """Judge every document with trees fitted to the labelled ones."""
    documents = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    trees = fit_quality(documents, spark.read.parquet(f"{base_path}/labels.parquet"))
    return judge_quality(documents, trees).select("doc_id", *COUNTS, "base_failed", "kept", "quality_score")
