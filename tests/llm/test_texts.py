"""Operators on single texts, against plain Python or the libraries they must agree with."""

import base64
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import byte_bpe, html_text, language_id, packing, quality_rules, token_files, tokens, toxicity
from fleetlens.llm.tokens import tokenizer_file
from tests.llm.rows import SCHEMA, documents, prose


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_statistics(spark):
    docs = documents(spark, [(90, "a b a b a b a\na b\n\na b\n#<>|", "en", "s", 1)])
    got = quality_rules.text_statistics(docs, prefix="q_").collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.q_n_words, r.q_word_chars, r.q_n_symbols, r.q_n_dup_lines, r.q_n_repeat_words) == statistics(r.text)
    with pytest.raises(ValueError):
        quality_rules.text_statistics(docs.withColumn("n_words", F.lit(1)))


def test_quality_filter_keeps_prose_and_columns(spark):
    good = " ".join(["the", *(f"word{i} of" for i in range(60))])
    docs = spark.createDataFrame([(1, good, "en", "s", 1), (2, good.replace(" ", "### "), "en", "s", 1), (3, None, None, None, None),
                                  (4, "spam " * 100, "en", "s", 1)], SCHEMA).withColumn("_q", F.lit(1))
    other = spark.createDataFrame([(" ".join(f"talo{i} vesi{i}" for i in range(40)), k) for k in ("fi", "en", None)], "text string, lang string")
    assert [r.lang for r in quality_rules.keep_good(other).collect()] == ["fi"]
    assert quality_rules.keep_good(other.drop("lang")).count() == 0
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_byte_pairs_equal_tiktoken(spark):
    ranks = byte_bpe.rank_file()
    known = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=known, special_tokens={})
    docs = documents(spark, [(91, "  two  spaces \n x\n\n", "en", "s", 1), (92, "th" * 9000 + "é" * 999, "en", "s", 1)])
    bpe = byte_bpe.ByteBpe(ranks)
    for r in byte_bpe.encode_texts(docs, ranks).collect():
        assert r.ids == reference.encode_ordinary(r.text or "")
        assert bpe.decode(np.array(r.ids, np.int64)) == (r.text or "").encode()
    assert byte_bpe.round_trip(docs.limit(0), ranks).count() == 0


def test_integers_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 1001):
        values = rng.integers(0, 1 << rng.integers(1, 32, n), n).astype(np.uint32) if n else np.zeros(0, np.uint32)
        assert (token_files.unpack_integers(*token_files.pack_integers(values), n) == values).all()


def test_token_folder_and_packing(spark, tmp_path):
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    reference, docs = Tokenizer.from_str(definition), documents(spark)
    ids = lambda t: reference.encode(t or "", add_special_tokens=False).ids + [1]
    token_files.write_tokens(docs, str(tmp_path / "t"), definition, 1)
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id is not None and r.doc_id for r in rows] == sorted(r.doc_id is not None and r.doc_id for r in rows)
    expected = Counter((r.doc_id, tuple(ids(r.text))) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == expected

    pieces = packing.pack_documents(docs, length=512).collect()
    cut = Counter((d, i, a, zlib.crc32(np.array(t[a:a + 512], "<u4").tobytes())) for (d, t), n in expected.items()
                  for _ in range(n) for i, a in enumerate(range(0, len(t), 512)))
    assert Counter((p.doc_id, p.piece, p.start, p.ids_crc32) for p in pieces) == cut
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert by_sequence.setdefault(p.sequence_id, 0) == p.offset
        by_sequence[p.sequence_id] += p.length
    assert max(by_sequence.values()) <= 512
    assert len(by_sequence) <= -(-sum(by_sequence.values()) // 512) + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_languages(spark):
    words = {"en": "the water under this old bridge runs and sings", "de": "das wasser unter der alten brücke läuft und singt",
             "fr": "cette eau sous le vieux pont coule et chante"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation((w * 3).split())), k, "s", 1)
            for i, (k, w) in enumerate(x for _ in range(20) for x in words.items())]
    docs = spark.createDataFrame([*rows, (100, None, "en", "s", 0), (101, "12 !", "en", "s", 4)], SCHEMA)
    known = language_id.learn_dictionaries(docs)
    long = spark.createDataFrame([("ab " * 9000, "x")], "text string, lang string")
    assert len(language_id.learn_dictionaries(long, dictionary_bytes=20_000)["x"]) == 20_000
    clash = language_id.identify(docs.limit(0).withColumn("n", F.lit(1)), known)
    assert clash.count() == 0 and clash.columns == [*docs.columns, "n", "lang_pred", "score"]
    got = language_id.identify(docs, known).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 100 else "und") and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert None in {r.lang_pred for r in language_id.identify(docs, known, least_margin=0.9).collect()}


def test_term_automaton():
    terms = toxicity.TermAutomaton(["idiot", "vequ*", "ass"])
    assert terms.match("idiot") == ("idiot", 0)
    for word in ("idiott", "idot", "idiat", "xidiot"):
        assert terms.match(word) == ("idiot", 1)
    assert terms.match("vequaire") == ("vequ*", 0)
    for word in ("idt", "idiotic", "as", "asss", "vequ"[:3], "", "river"):
        assert terms.match(word) is None


def test_toxicity_learns_and_spares_quotation(spark):
    # Made-up insults; the labels mark the texts that hold them.
    rows = [(i, prose(i, 40) + (f" you {w}s{i} are a grumblewort {prose(i + 900, 3)}" if i % 3 == 0 else ""), "en", "s", 1)
            for i, w in ((i, "silly") for i in range(150))]
    docs = spark.createDataFrame([*rows, (200, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert "grumblewort" in model.terms
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i] >= 0.7) == (i % 3 == 0) for i in range(150)) and scored[200] < 0.7
    scorer = model.scorer()
    assert scorer.score('he used the word "grumblewort" there') < scorer.score("he is a grumblewort there")
    assert toxicity.learn(docs, labels.limit(0)).terms == {}


def test_main_text(spark):
    page = lambda i: (f"<html><body><nav><a href='/'>Home{i}</a></nav><article><h1>Title {i}</h1><p>{prose(i, 30)}.<p>R&amp;D "
                      f"{prose(i + 50, 20)}.</article><aside><p>{prose(i + 99, 20)}.</p></aside><footer>&copy; x</footer>")
    pages = spark.createDataFrame([*((i, page(i)) for i in range(40)), (90, None), (91, ""), (92, "<p")], "id int, html string")
    got = {r.id: r.text for r in html_text.extract(pages, html_text.learn(pages)).collect()}
    for i in range(40):
        assert got[i] == f"Title {i}\n\n{prose(i, 30)}.\n\nR&D {prose(i + 50, 20)}."
    assert got[90] == got[91] == ""
    other = html_text.learn(pages)
    found = html_text.blocks("<div class='menu'><ul><li>News<li>Sport</ul></div><div class='post-content'><p>" + prose(5, 30)
                             + ".</p></div><div id='comments'><p>" + prose(6, 30) + ".</p></div>")
    assert other.label(found) == [0, 0, 1, 0]
    none = pages.limit(0).withColumn("text_", F.lit(1))
    assert html_text.extract(none, html_text.learn(none)).columns == ["id", "html", "text_", "text"]
    assert html_text.extract(none, other).count() == 0


def test_badly_formed_pages_take_linear_time():
    # Made-up pages, each of one mistake repeated; a search that starts again for every tag would take minutes.
    n, field = 60_000, html_text.Field({"<div>": 0.1}, [[0.0, 0.0], [0.0, 0.0]])
    start = time.process_time()
    for page in ("<div>x" * n, '<a "' * n, '<a ">"' * n, '<svg =">"' * n, "<p" * n, "<div></b>" * n, "<span>" * n + "<p>x" * n,
                 "<p>" + "1999 " * n, "<" + "a" * n, "".join(f"<div class={chr(97 + i % 26) * (i // 26 % 99)}>x" for i in range(n))):
        found = html_text.blocks(page)
        assert len(field.label(found)) == len(found)
    assert time.process_time() - start < 60
    texts = lambda page: [b.text for b in html_text.blocks(page)]
    assert texts("<p>a<b class=\"x>b</b><p>c<p title='d>e'>f") == ["ab", "c", "e'>f"]
    assert texts("<p>a<p>b <i") == ["a", "b <i"]


def test_elements_without_text_end_where_they_end():
    article = "<article><p>Long ago</p></article>"
    texts = lambda page: [b.text for b in html_text.blocks(page)]
    for before in ("<svg-icon name='x'></svg-icon>", "<svg-icon/>", "<button-group></button-group>", "<select-menu></select-menu>",
                   "<svg/>", "<svg class='a>b' />", "<svg hidden/>", "<title/>", "<script src='a.js'/>", "<iframe src=/a/></iframe>",
                   "<script/>let a = 1 < 2</script>", "<button value=/><b>Go</b></button>", "<svg\n><path/><text>x</text></svg>"):
        assert texts(before + article + "<svg><text>y</text></svg><script>b()</script><p>End") == ["Long ago", "End"], before


def test_training_reads_articles_after_long_styles(spark, monkeypatch):
    monkeypatch.setattr(html_text, "train", lambda known, seed: known)
    page = f"<style>{'p {margin: 0} ' * 5000}</style><nav><p>Home</nav><article><p>Long ago</article>"
    known = html_text.learn(spark.createDataFrame([(page,)], "html string"))
    assert ([(b.text, b.around.names()) for b in known[0][0]], known[0][1]) == (
        [("Home", ["<nav>", "<p>"]), ("Long ago", ["<article>", "<p>"])], [0, 1])


def test_word_ids_equal_the_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 900)  # words leave the memory and come back
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    encoder, library, rng = tokens.WordEncoder(definition), Tokenizer.from_str(definition), random.Random(4)
    parts = [" ", " ", ".", ". ", ", ", "İ", "i̇", "Kaya", "é", "é", "ß", "ǅ", "\x1c", "\x00", "‍", "_", "7", "日本", "'s", "🎉", "\n", "ab"]
    texts = ["M. İ. Kaya", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(20_000))]
    for i in range(0, len(texts), 500):
        some = texts[i:i + 500]
        for text, ids in zip(some, encoder.encode(some, 1)):
            assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 1], repr(text)


def test_marks_after_letters_are_encoded_once(monkeypatch):
    """Words that only differ in the marks after them share the work of the tokenizer."""
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    encoder, library, learned = tokens.WordEncoder(definition), Tokenizer.from_str(definition), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    texts = ["Größe, größe. GRÖSSE!! größe###", "क़. <|endoftext|>. İ. it's (so)\x0bx", None, "", " \n"]
    for text, ids in zip(texts, encoder.encode(texts, 1), strict=True):
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted(learned) == sorted(["!!", "###", ",", ".", "(so)", "<|endoftext|>.", "it's", "क़.", "İ."])
