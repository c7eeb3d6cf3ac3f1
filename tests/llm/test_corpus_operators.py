"""Each operator against a plain restatement of what it promises, on small rows with odd ones among them.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from rosterflow.llm import (
    components, leakage, lines, nearest, passages, personal, pieces, quality, simhash, toxicity, url_rules,
)

SCHEMA = "doc_id bigint, text string, shard string, component string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("a", "É", "o,", "u")]
    out = [" ".join(draw.choices(words, k=draw.randrange(5, 120))) for _ in range(40)]
    out += [out[3], out[4][:200] + " end", f"{out[5]}\n{out[6]}", "same " * 90, None, "", " \n\t", "one", "Ünï cödé"]
    return out + [" ".join(draw.choices(words, k=30_000))]


def test_recurring_passages(spark, texts):
    size, windows = 35, Counter()
    split = [(t or "").encode().split() for t in texts]
    for words in split:
        windows.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = {r["doc_id"]: r for r in passages.remove_recurring_passages(documents(spark, texts), window=size).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(split):
        gone = np.zeros(len(words), bool)
        for start in range(len(words) - size + 1):
            if windows[tuple(words[start : start + size])] > 1:
                gone[start : start + size] = True
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), gone.sum(), kept)
    assert passages.remove_recurring_passages(documents(spark, [])).count() == 0


def test_one_automaton_finds_phrases_in_all_blocks():
    window, size = 20, passages.PHRASE
    shared = " ".join(f"s{i}" for i in range(window))
    data = [np.frombuffer(f"{a} {shared} {b}".encode(), np.uint8) for a, b in (("one two", "three"), ("four", "five six"))]
    first, second = (passages._Block(d, np.array([0, len(d)]), window, size) for d in data)
    automaton = passages._compile([first], np.unique(first.phrases[first.chosen]), size)
    windows = np.intersect1d(*(b.window_hashes(b.starts, window) for b in (first, second)))
    assert passages._covered(first, automaton, windows, window, size).tolist() == [False] * 2 + [True] * window + [False]
    assert passages._covered(second, automaton, windows, window, size).tolist() == [False] + [True] * window + [False] * 2


def test_leaks_in_several_blocks(spark, texts):
    items = [(1, texts[1]), (2, "Cödé"), (3, None), (4, "!?"), (5, texts[1]), (None, texts[2])]
    items = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(spark, texts)
    whole, parts = (
        docs.select("doc_id", leakage.verbatim_matches(docs, items, block_bytes=b).alias("m")).collect() for b in (1 << 20, 200)
    )
    assert whole == parts
    found = {r["doc_id"]: r["m"] for r in whole}
    assert found[1]["items"] == ["1", "5"] and found[1]["n_hit"] == found[1]["n_words"] == found[1]["longest"]
    assert found[2]["items"] == [] and found[2]["n_hit"] > 0
    assert found[texts.index("Ünï cödé")]["n_hit"] == 1
    clean = leakage.drop_leaked(docs, items)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, m in found.items() if not m["n_hit"]}


def test_quality_on_held_out_texts(spark):
    draw = random.Random(1)
    good = lambda: " ".join(draw.choices("the old river runs slowly past green fields and quiet towns".split(), k=60))
    bad = lambda: " ".join(draw.choices("$$ WIN!! CLICK!! %%% buy|buy FREE&&& ### NOW!!".split(), k=60))
    docs = documents(spark, [good() if i % 2 else bad() for i in range(200)] + [None, ""])
    labels = docs.where("doc_id < 150").selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    labels = labels.union(spark.sql("select 1L, cast(null as int) union all select null, 1"))
    model = quality.train(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score(model, docs["text"])).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(150, 200))
    assert scores[200] == scores[201] and 0 <= scores[200] <= 1
    untrained = quality.train(docs, labels.where("false"))
    assert docs.select(quality.score(untrained, docs["text"])).distinct().count() == 1


@pytest.mark.parametrize("size", [1, 40, 4000, 400_000])
def test_dictionaries_are_trained_alike_on_little_and_much_text(size):
    draw = random.Random(size)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=min(size, 50))).encode() for _ in range(-(-size // 50))]
    dictionary = zstandard.ZstdCompressionDict(quality._dictionary(texts))
    assert dictionary.dict_id() != 0
    assert len(dictionary) <= quality.DICTIONARY_BYTES
    assert quality._dictionary([]) == quality._dictionary([b""]) == b""


def test_toxicity_weighs_every_feature_that_helps(monkeypatch):
    # Made-up words: each insult is rare, so none of them is among the first features taken in.
    draw = random.Random(4)
    plain = lambda: " ".join(draw.choices("we met people near the lake after lunch and talked".split(), k=12))
    insults = ["".join(draw.choices("bcdfgklmnprst", k=8)) for _ in range(30)]
    texts = [f"{plain()} {insults[i % 30]}" for i in range(300)] + [plain() for _ in range(300)]
    toxic = np.repeat([1.0, 0.0], 300)
    models = []
    for step in (5, 10_000):
        monkeypatch.setattr(toxicity, "STEP_FEATURES", step)
        models.append(toxicity.fit(texts, toxic))
    few, all_ = (m.probabilities(neutral_array(insults)) for m in models)
    assert few.min() > 0.5 and np.abs(few - all_).max() < 0.05


def test_toxicity_does_not_blame_groups():
    draw = random.Random(2)
    plain = lambda: " ".join(draw.choices("we met people near the lake after lunch and talked".split(), k=12))
    # The made-up sentences name a group mostly where they insult, which a plain classifier would hold against it.
    texts = [f"{plain()} muslim women are zorgish" for _ in range(60)] + [plain() for _ in range(200)]
    toxic = np.array([1.0] * 60 + [0.0] * 200)
    fair, naive = (toxicity.fit(texts, toxic, fairness=f) for f in (10.0, 0.0))
    neutral = [f"{plain()} muslim women visited" for _ in range(20)]
    assert fair.probabilities(neutral_array(neutral)).mean() < naive.probabilities(neutral_array(neutral)).mean()
    assert fair.probabilities(neutral_array(neutral)).max() < 0.7
    assert fair.probabilities(neutral_array([f"{plain()} zorgishly", "zorgish"])).min() > 0.5
    assert len(toxicity.fit(texts, np.zeros(260)).weights) == 0


def test_groups_are_swapped_in_all_forms_and_languages():
    for text in ("Muslims came", "two Jews", "jüdischen Kindern", "die Muslime", "des juives", "los judíos", "una musulmana"):
        copies = [copy for _, copy in toxicity.swapped([text])]
        assert len({text.lower(), *copies}) == 4, text
    assert toxicity.swapped(["nobody is named"]) == []


def neutral_array(texts):
    import pyarrow as pa

    return pa.array(texts, pa.string())


def test_near_duplicates(spark, texts):
    extra = [re.sub("end$", "fin", texts[41]), texts[-1] + " end", texts[-1].upper()]
    rows = simhash.near_duplicates(documents(spark, texts + extra)).collect()
    marks = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert marks[44] == marks[45] == marks[46] == 0
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if ((marks[a] ^ marks[b]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    kept = simhash.drop_near_duplicates(documents(spark, texts + extra))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_one_row_of_each_near_duplicate_group_stays(spark, texts):
    a, b, c = texts[0], texts[1], texts[2]
    rows = [(3, a), (7, a), (7, b), (9, b), (5, c), (5, c), (5, c), (None, c)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(3, a), (7, b), (5, c), (None, c)])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b")
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)},
    }


def test_pieces_round_trip(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["a  b", " lead", "trail ", "日本 é\n\n😀", "x▁y", "</s> <0x0A>", "", None, "word " * 20_000]
    library = SentencePieceProcessor(model_file=model)
    docs = documents(spark, texts)
    for row in docs.select("text", pieces.encode(docs["text"], model).alias("e")).collect():
        text, e = row["text"] or "", row["e"]
        assert e["ids"] == library.encode(text, add_eos=True) and e["decoded"] == library.decode(e["ids"])
        data = text.encode()
        if "▁" not in text:
            assert b"".join(data[a:b] for a, b in zip(e["starts"], e["ends"])) == data


def test_character_map_normalises_as_the_library():
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(SentencePieceNormalizer(rule_name="nfkc").serialized_normalizer_spec())
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.CopyFrom(spec)
    library, own = SentencePieceProcessor(model_proto=proto.SerializeToString()), pieces.CharacterMap(spec.precompiled_charsmap)
    text = "ｱﾞ ①ﬁ Ａé ½™ 가 plain"
    plain, starts, ends = own.apply(text.encode())
    assert plain.decode() == library.normalize(text)
    at = plain.index(b"fi")
    assert text.encode()[starts[at] : ends[at]].decode() == "ﬁ"


def test_personal_data():
    text = "mail jo [at] mail [dot] org or a.b@c.de, call +1 (017) 555-7713, host 10.0.0.1 or 10.0.0.999"
    found = [(k, text[a:b], d) for k, a, b, d in personal.find(text)]
    assert found == [
        ("email", "jo [at] mail [dot] org", True), ("email", "a.b@c.de", False), ("ip", "10.0.0.1", False),
        ("phone", "+1 (017) 555-7713", False),
    ]
    spelled = "card four one one one one one one one one one one one one one one one."
    assert [(k, spelled[a:b]) for k, a, b, _ in personal.find(spelled)] == [("card", spelled[5:-1])]
    assert [x[0] for x in personal.find("jоhn@exаmple.com")] == ["email"]
    assert personal.find("look at example.com, one by one") == personal.find(None) == personal.find("") == []
    assert personal.find("a" * 200_000 + "@" + "1." * 50_000) is not None


def test_quick_test_for_disguises_misses_none(monkeypatch):
    # Made-up addresses and numbers, each with a single digit spelled, and random rows of such parts.
    spelled = {
        "192.168.0.one": "ip", "10.two.0.1": "ip", "one.2.3.4": "ip", "4111 1111 1111 111 one": "card",
        "4111-1111-1111-111-One": "card", "+1 (zero) 17 555 7713": "phone", "+one (017) 555-7713": "phone",
    }
    for text, kind in spelled.items():
        assert personal.find(f"see {text}, then") == [(kind, 4, 4 + len(text), True)]
    assert personal.find("one@example.com") == [("email", 0, 15, False)]
    draw = random.Random(8)
    parts = ["one", "Two", "nine", "0", "1", "41", "555", "1111", ".", ".", " ", " ", "-", "+", "(", ")", "\n", "@", "a", "b.com", "at", "dot", "é"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(4, 40))) for _ in range(20_000)]
    texts += ["".join(draw.choices(["one", "4", "1", "1", "+", ".", ".", " ", "-"], k=30)) for _ in range(20_000)]
    quick = [personal.find(t) for t in texts]
    monkeypatch.setattr(personal, "_maybe_disguised", lambda text: True)
    assert quick == [personal.find(t) for t in texts]
    assert sum(any(x[3] for x in found) for found in quick) > 100


def test_shared_lines(spark):
    texts = [f"own {i}\n  Shared LINE\t\n\nlast {i // 5}" for i in range(12)] + ["shared line\nshared line", None, ""]
    docs = documents(spark, texts + ["a\nb"] * 11)
    found = {r["doc_id"]: r["kept"] for r in lines.drop_shared_lines(docs, documents=10).collect()}
    assert found[0]["text"] == "own 0\n\nlast 0" and (found[0]["n_lines"], found[0]["n_dropped"]) == (4, 1)
    assert found[12]["text"] == found[13]["text"] == found[15]["text"] == ""
    assert (found[13]["n_lines"], found[13]["n_dropped"]) == (1, 0)


def test_page_rules_reach_aliases(spark):
    pages = [
        (1, "http://a.com/x#f", '<link href="http://b.NET/q" rel=canonical>'),
        (2, "http://c.org/1", '<meta http-equiv="refresh" content="0; url=/2">'),
        (3, "http://c.org/2", '<link rel="canonical" href="//b.NET/q">'),
        (4, None, None), (5, "http://d.com", ""), (5, "http://d.com", ""), (6, "x.net/", ""), (7, "http://www.b.net/?q", ""),
    ]
    pages = spark.createDataFrame(pages, "page_id int, url string, html string")
    verdicts = lambda rules: {r["page_id"]: r["verdict"] for r in url_rules.judge(pages, rules).collect()}
    blocked = verdicts([("net/", "block")])
    assert [blocked[i] for i in range(1, 8)] == ["block", "block", "block", "allow", "allow", "allow", "block"]
    allowed = verdicts([("net/", "block"), ("c.org/1", "allow")])
    assert allowed[1] == allowed[2] == allowed[3] == "allow" and allowed[7] == "block"


def test_links_with_character_references_meet_their_pages(spark):
    pages = [
        (1, "http://a.com/1", '<link rel="canonical" href="http://b.net/q?page=2&amp;ref=x&copy=1">'),
        (2, "http://c.org/?page=2&ref=x", ""),
        (3, "http://b.net/q?page=2&ref=x&copy=1", '<meta http-equiv=refresh content="0; url=http://c.org/?page=2&#38;ref&#x3D;x">'),
    ]
    pages = spark.createDataFrame(pages, "page_id int, url string, html string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge(pages, [("a.com/", "block")]).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "block"}


def test_links_meet_pages_in_any_case_of_scheme_and_host(spark):
    pages = [
        (1, "http://a.com/1", '<link rel="canonical" href="HTTP://B.net/Q">'),
        (2, "http://b.net/Q", ""), (3, "http://b.net/q", ""),
        (4, "Http://A.com/2", '<link rel="canonical" href="/3">'), (5, "http://a.COM/3#top", '<link rel="canonical" href="//c.org">'),
        (6, "http://C.org", ""),
    ]
    pages = spark.createDataFrame(pages, "page_id int, url string, html string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge(pages, [("a.com/", "block")]).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "block"}


@pytest.mark.parametrize(
    ("url", "html", "expected"),
    [
        ("http://a.com", '<link rel=canonical href="x.html">', {"http://a.com/x.html"}),
        ("http://a.com/d/p?q=1", '<link rel=canonical href="?q=2">', {"http://a.com/d/p?q=2"}),
        ("http://a.com/d/f/p", '<link rel=canonical href="../e">', {"http://a.com/d/e"}),
        ("http://a.com/d", '<link rel=canonical href="http://B.net">', {"http://b.net/"}),
        ("http://a.com/d", '<base href="/f/"><link rel=canonical href="e">', {"http://a.com/f/e"}),
        ("http://a.com/d", '<link rel=canonical href="http://[b">', {None}),
        (
            "http://a.com", '<link rel=canonical href=1><LINK href=2 rel=canonical><meta http-equiv=refresh content="0;url=3">'
            '<meta http-equiv=refresh content="0;url=4">', {f"http://a.com/{i}" for i in range(1, 5)},
        ),
    ],
)
def test_links_are_resolved_as_browsers_do(spark, url, html, expected):
    pages = spark.createDataFrame([(url, html), (None, html), (url, None)], "url string, html string")
    assert {r["target"] for r in url_rules.page_links(pages).collect()} == expected


def test_host_path_and_longest_rule(spark):
    draw = random.Random(8)
    rules = [("net/", "block"), ("a.net/x/", "allow"), ("b.a.net/", "block"), ("org/x", "allow")]
    pieces = ["http://", "A.net", "b.", "a.net", "org", "/", "x", "/x/", "?", "#", ":80", "É"]
    urls = ["".join(draw.choices(pieces, k=draw.randrange(7))) for _ in range(400)] + [None, "http://a.net/x/", "http://B.a.net/x/1"]

    def plain(url):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.translate({c: c + 32 for c in range(65, 91)})
        fits = [r for r in rules if f".{host}".endswith("." + r[0].split("/")[0]) and path.startswith(r[0][r[0].index("/") :])]
        return host, path, *max(reversed(fits), key=lambda r: len(r[0]), default=(None, "allow"))

    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id int, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    assert found == {i: plain(u) for i, u in enumerate(urls)}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 8)) * 0.3
    vectors[300:600] = vectors[300]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0.5), (1050, [], 0.5), (1100, [float("nan")] * 8, 0.5), (1150, [None] * 8, 0.5), (None, [0.1] * 8, 0.5)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cell double")
    found = nearest.nearest(table, F.col("vec_id") % 50 == 0, k=5).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != q][:5]
        expected |= {(q, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert nearest.nearest(table.where("false"), F.lit(True)).count() == 0
