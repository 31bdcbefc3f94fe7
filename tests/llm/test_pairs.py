"""Duplicate searches against brute force over all pairs."""

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import components, embedding_dedup, repeated_passages, similar_documents
from tests.llm.rows import SCHEMA, documents, prose


def reach(n, linked):
    """The smallest position that each of ``n`` reaches."""
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_components(spark):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 200, (150, 2))] + [(i, i + 1) for i in range(300, 340)] + [(500, 500 + i) for i in range(90)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    root = reach(600, edges)
    used = {x for a, b in edges if a != b for x in (a, b)}
    assert got == {x: root[x] for x in used}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_copies():
    """One text with ever more words changed, so that links form a chain; and a large group of near copies."""
    base, rows = prose(70, 200).split(), []
    for i in range(12):
        words = list(base)
        for k in range(i):
            words[k * 15] = f"new{k}"
        rows.append((100 + i, " ".join(words), "en", "s", 1))
    group = prose(71, 90).split()
    return rows + [(200 + i, " ".join([*group[:i % 80], f"w{i}", *group[i % 80:]]), "en", "s", 1) for i in range(150)]


def test_similar_documents(spark):
    docs = documents(spark, near_copies()).withColumn("component", F.lit("clash"))
    rows = docs.collect()
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = reach(len(rows), links)
    least = {}
    for r, k in zip(rows, root):
        least[k] = min((x for x in (least.get(k), r.doc_id) if x is not None), default=None)
    expected = Counter((r.doc_id, len(s), least[k]) for r, s, k in zip(rows, sets, root))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents.document_groups(docs).collect()) == expected
    kept = similar_documents.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("text rlike '[a-z]'").count() == len({k for k, s in zip(root, sets) if s})
    assert similar_documents.document_groups(docs.limit(0)).count() == 0


def test_parts_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "SHINGLES_PER_TASK", 3000)
    docs = documents(spark, near_copies())
    got = {r.doc_id: r.component_id for r in similar_documents.document_groups(docs).collect()}
    assert {got[200 + i] for i in range(150)} == {200}


def test_similar_documents_of_late_partitions(spark, monkeypatch):
    class Late:
        @staticmethod
        def get():
            return Late()

        def partitionId(self):
            return 5_000_000 + TaskContext.get().partitionId()

    docs = documents(spark, near_copies())
    groups = lambda: Counter((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents.document_groups(docs).collect())
    expected = groups()
    monkeypatch.setattr(similar_documents, "TaskContext", Late)
    assert groups() == expected


def test_very_long_text_has_the_anchors_of_its_passages():
    data = np.random.default_rng(9).integers(0, 256, (1 << 26) + 5000, np.uint8)
    data[-1000:] = data[:1000]
    _, start, n, lead, anchor, _ = repeated_passages.runs(data, np.array([0, len(data)]), 400)
    assert n.sum() == len(data) - 399 and (start[1:] == (start + n)[:-1]).all()
    assert set(anchor[start <= 600]) == set(anchor[start + n > len(data) - 1000])
    place = (start + lead)[start + n > len(data) - 1000]
    assert (place + repeated_passages.ANCHOR <= len(data)).all() and (place >= len(data) - 1400).all()


def test_repeated_passages(spark, monkeypatch):
    passage = prose(80, 100)
    extra = [(300 + i, prose(300 + i, 50) + passage[i:] + prose(400 + i, 40 * (i % 2)), "en", "s", 1) for i in range(12)]
    extra += [(330, "xyz" * 400, "en", "s", 1), (331, prose(81, 70) + " " + prose(81, 70), "en", "s", 1)]
    docs, length = documents(spark, extra), 200
    rows = docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        if gone.any():
            spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
            expected[hashlib.md5(t).digest(), np.frombuffer(t, np.uint8)[~gone].tobytes(), int(gone.sum()), spans] = 1
    for most in (20_000, 3):  # the second counts the windows of large collections one by one
        monkeypatch.setattr(repeated_passages, "COLLECTION", most)
        got = repeated_passages.without_repeats(docs, length).collect()
        assert Counter((bytes(r.text_key), bytes(r.kept), r.n_removed, r.n_spans) for r in got) == expected
    cut = repeated_passages.cut_repeats(docs, length)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_of_short_words(spark):
    verse = ("A time to be born, and a time to die; a time to plant, and a time to pluck up that which is planted; a time to "
             "kill, and a time to heal; a time to break down, and a time to build up; a time to weep, and a time to laugh; a time to mourn").split()
    passage, less, copy = " ".join(verse[:58]), " ".join(f"b{i}" for i in range(50)), " ".join(f"c{i}" for i in range(51))
    assert len(passage) < corpus_pipeline.PASSAGE_BYTES
    rows = [(1, f"One {passage} two"), (2, f"Three\n{passage}\nfour"), (3, f"five {less} six"), (4, f"seven {less} eight"), (5, copy), (6, copy)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: "One  two", 2: "Three\n\nfour", 3: rows[2][1], 4: rows[3][1], 5: "", 6: ""}


def test_embeddings(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 32))
    rows = [(i, (base[i % 60] + (0.02 * rng.standard_normal(32) if i % 4 else 0)).tolist()) for i in range(400)]
    rows += [(500, None), (501, []), (502, [0.0] * 32), (503, [float("nan")] * 32), (504, [None] * 32), (505, [1e300] * 32), (506, [1.0, 2.0])]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows[:400]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = (x @ x.T >= 0.95) & ~np.eye(400, dtype=bool)
    root = reach(400, list(zip(*np.nonzero(close))))
    assert [got[i].n_links for i in range(400)] == close.sum(1).tolist()
    assert [got[i].component_id for i in range(400)] == root
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(500, 507))


def test_pipeline_stages(spark, tmp_path):
    good = [(400 + i, " ".join(f"the w{i}x{k} of" for k in range(80)), "en", "s", 1) for i in range(5)]
    docs = documents(spark, good)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {400 + i for i in range(5)} <= {r.doc_id for r in packed.collect()}
