"""Operators on documents, against brute force on small rows with odd ones among them."""

import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from souk.llm import bpe, leaks, packing, quality, repeats, similar
from souk.llm.boosting import train
from souk.llm.words import hash_texts


def _rows():
    """Made-up documents: near and exact copies, shared passages, NULLs, empty and long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 6)))
    base = [word() for _ in range(120)]
    texts = [None, "", " \n", "one", "One", "two words", "it's  two   spaces \n\n end ", "x" * 3000, "é日本 😀 " * 50]
    for i in range(40):
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([*(word() for _ in range(60)), *base[:20], *(word() for _ in range(9))]) for _ in range(8)]
    return [(i * 3, t, "extra") for i, t in enumerate(texts)] + [(None, " ".join(base), "extra")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), "doc_id long, text string, n_words string").repartition(3)


def test_similar_groups_match_brute_force(docs):
    sets = {}
    for doc, text, _ in _rows():
        words = (text or "").encode().lower().split()
        grams = [tuple(words[i : i + 4]) for i in range(len(words) - 3)] or ([tuple(words)] if words else [])
        sets[doc] = frozenset(grams)
    root = {d: d for d in sets if d is not None}
    for _ in root:
        for a in root:
            for b in root:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        break
    changed = True
    while changed:
        changed = False
        for a in root:
            if root[root[a]] < root[a]:
                root[a], changed = root[root[a]], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert len(got) == len(sets)
    assert {d: got[d] for d in root} == {d: (len(sets[d]), root[d]) for d in root}


def test_texts_that_share_an_id_or_have_none_are_grouped_apart(spark):
    base = " ".join(f"w{i}" for i in range(100))
    near = [(None if i % 2 else 7, f"{base} end{i}") for i in range(3000)]
    rows = [*near, (7, "another text of the same id"), (7, "another text of the same id"), (None, None)]
    got = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(7, 98, 7), (None, 98, 7), (7, 3, 7), (None, 0, None)}


def test_families_of_many_short_texts_are_spread(spark):
    sized = spark.range(20_000).selectExpr("id AS set_id", "0L AS family", "id AS key", "7L AS n")
    blocks = similar.family_blocks(sized).groupBy("family", "low", "high").count().collect()
    assert len(blocks) == 55
    assert max(b["count"] for b in blocks) < 2.2 * similar.BLOCK_SETS


def test_repeats_match_brute_force(docs):
    order = sorted(_rows(), key=lambda r: (r[0] is None, r[0]))
    seen, want = set(), {}
    for doc, text, _ in order:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 13)}
        want[doc] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
        seen.update(windows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    clashing = docs.select("*", F.lit("a").alias("_id"), F.lit("b").alias("_order"), F.lit("c").alias("kept_0"))
    rows = repeats.remove_repeats(clashing).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want
    assert {(r._id, r._order, r.kept_0) for r in rows} == {("a", "b", "c")}


def test_encoding_equals_the_library_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    ranks = {t: i for i, t in enumerate(bpe.encoder(path).vocabulary.tokens)}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    packed = packing.pack_tokens(bpe.encode_texts(docs, path), 64).collect()
    parts = {}
    for r in packed:
        ids = np.frombuffer(r.input_ids, "<u4")
        assert len(ids) == 64
        for doc, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            parts.setdefault(doc, {})[at] = ids[a:b].tobytes()
    assert {d: b"".join(x for _, x in sorted(p.items())) for d, p in parts.items()} == {
        r.doc_id: bytes(r.token_ids) for r in rows if r.n_tokens
    }


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    trees = quality.fit_quality(documents, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_quality(documents, trees).join(labels.where("doc_id % 2 = 1"), "doc_id")
    rows = judged.where("NOT base_failed").select("kept", "quality").collect()
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.97


def test_scores_follow_the_constraints_and_empty_training():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    trees = train(x, (x[:, 0] + rng.normal(0, 0.3, 2000) < 0.5).astype(float), {0: -1})
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(trees.score(line)) <= 1e-9).all()
    assert train(np.zeros((0, 2)), np.zeros(0), {}).score(x).shape == (2000,)


def test_hashes_follow_the_words_only():
    texts = [b"", b"one two", b" \t ", b"two\x0bone  one", b"\xc3\xa9t\xc3\xa9 \x00 \x00\x00 " + b"x" * 5000, b"on etwo"]
    hashes, lengths = hash_texts(texts)
    words = [w for t in texts for w in t.split()]
    assert lengths.tolist() == [len(t.split()) for t in texts]
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist(), strict=True)))
    assert hash_texts([])[0].size == 0


def test_leaks_are_found_and_clean_documents_are_not(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    items = {r.item_id: b" ".join(leaks.plain_words(r.text)) for r in benchmark.collect()}
    texts = {r.doc_id: b" ".join(leaks.plain_words(r.text or "")) for r in documents.collect()}
    want = {(d, i) for d, t in texts.items() for i, item in items.items() if item in t}
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(documents, benchmark).collect()}
    assert len(want & got) >= 0.9 * len(want)
    assert len(got - want) <= 0.1 * len(want) + 1


def test_copies_of_thousands_of_items_are_candidates():
    """A space too small for the benchmark loses no item."""
    rng = random.Random(5)
    common = [f"common{i}" for i in range(50)]
    texts = [[rng.choice(common) if rng.random() < 0.5 else f"word{rng.randrange(20_000)}" for _ in range(400)] for _ in range(300)]
    items = []
    for item in range(3000):
        at = rng.randrange(360)
        copied = texts[item % 300][at : at + 40]
        # A made-up paraphrase: every fifth word is another one.
        copied[::5] = [f"other{item}x{i}" for i in range(8)]
        items.append((item, " ".join(copied), None))
    hashes, lengths = hash_texts([" ".join(words).encode() for words in texts])
    frequency = np.bincount(leaks.as_features(hashes), minlength=leaks.FEATURES)
    space = np.random.default_rng(0).standard_normal((leaks.FEATURES, 128)).astype(np.float32) / 128
    space[:, -1] = 1
    text, start, item = leaks.Items.read(items, space, frequency).rare.near(hashes, lengths)
    assert {(i % 300, i) for i in range(3000)} <= set(zip(text.tolist(), item.tolist(), strict=True))
    assert (start < 400).all()


def test_empty_tables(spark, docs):
    none = docs.where("doc_id = -1")
    assert similar.similar_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_latent_space_knows_all_documents(spark):
    texts = ["red green", "green blue blue", "black"]
    documents = spark.range(3000).select(F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 3 + 1).cast("int")).alias("text"))
    frequency, together = leaks.document_sums(documents, 144)
    red, green, blue, black = leaks.features(["red green blue black"])[0]
    assert frequency[[red, green, blue, black]].tolist() == [1000, 2000, 1000, 1000] and frequency.sum() == 5000
    shared = together @ together.T[:, [red, green, blue, black]]
    want = [[1000, 1000, 0, 0], [1000, 2000, 2000, 0], [0, 2000, 4000, 0], [0, 0, 0, 1000]]
    assert abs(shared[[red, green, blue, black]] - want).max() < 1


def test_a_basis_takes_little_more_memory_than_its_matrix():
    """The latent space is decomposed in one place, beside all that Spark keeps there."""
    made_up = np.random.default_rng(3).standard_normal((leaks.FEATURES, 144)).astype(np.float32)
    matrix = made_up.copy()
    tracemalloc.start()
    basis = leaks.orthonormal(matrix)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(basis.T @ basis - np.eye(144)).max() < 1e-4
    assert abs(basis @ (basis.T @ made_up) - made_up).max() < 1e-3
    assert peak < 2 * made_up.nbytes


def test_a_slice_of_text_takes_little_memory():
    """Workers hold memory of earlier work, so little is left for the search."""
    rng = random.Random(7)
    made_up = [" ".join(f"w{rng.randrange(900)}" for _ in range(200)) for _ in range(leaks.TEXT_BYTES // 900)]
    words, lengths = leaks.features(made_up)
    column, sign = (np.append(x, 0) for x in leaks.random_signs(144))
    total = np.zeros((leaks.FEATURES + 1) * 144)
    space = np.ones((leaks.FEATURES, 128), np.float32)
    tracemalloc.start()
    leaks.add_pairs(total, words, lengths, column, sign)
    placed = leaks.passages(words, lengths, space)[2]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (placed[:24] == 16).all() and (placed[24:48] == 16).all()
    assert peak < 30_000_000
