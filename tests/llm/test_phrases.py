"""Phrases against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fleetlens.llm import phrases
from tests.llm.rows import documents


def expected(rows, least, first, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: n for p, n in found.items() if n >= least}
        hidden = {q for p, n in often.items() for k in range(1, len(p)) for i in range(len(p) - k + 1)
                  if often[q := p[i:i + k]] <= n}
        rows = []
        for p, a in often.items():
            if len(p) > 1 and p not in hidden:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:first], 1)]
    return sorted(out)


def some_documents(spark):
    rng = random.Random(8)
    words = ["the", "of", "New", "York", "city", "é", "über", "a\x1cb", "x.", "y,", "z\n", "Q;R", "\x00", "🎉", "İ", "tab\tbed"]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(1, 90))) for _ in range(300)]
    extra = [(100 + i, t + rng.choice(["", " in New York City today"]), rng.choice(["en", "de", None]), "s", 1) for i, t in enumerate(texts)]
    return documents(spark, extra)


def test_collocations_equal_plain_counts(spark):
    docs = some_documents(spark)
    want = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(map(tuple, phrases.collocations(docs, least=8, first=150).collect())) == expected(want, 8, 150)
    # With few ranks, most words and phrases are numbered by their hashes.
    assert sorted(map(tuple, phrases.collocations(docs, least=8, first=150, ranked=5).collect())) == expected(want, 8, 150)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_tiles_count_all_pairs():
    rng = np.random.default_rng(2)
    common, rare = rng.integers(-1, 700, 1_500_000), rng.integers(0, 1 << 62, 500)
    ids = np.concatenate([common, rare, common[:9], rng.integers(0, phrases.RANKED, 3000), rare])
    found = Counter({(a, b): n for a, b, n in zip(*(x.tolist() for x in phrases.count_pairs(ids)))})
    assert found == Counter((a, b) for a, b in zip(ids.tolist(), ids[1:].tolist()) if a >= 0 and b >= 0)
    assert [len(x) for x in phrases.count_pairs(np.zeros(0, np.int64))] == [0, 0, 0]
