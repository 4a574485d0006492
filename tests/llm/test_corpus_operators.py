"""The corpus operators against brute force, reference tokenizers and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import (
    embedding_duplicates,
    exact_duplicates,
    language_id,
    near_duplicates,
    page_text,
    piece_tables,
    source_mixing,
    tables,
    token_counts,
    toxicity,
    url_filter,
)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "  two  spaces ", "a", "▁ marker", "<s> </s>", "\x00", "😀 漢字龘", "tab\tand\nline", "x" * 3000, " " * 40, "word " * 5000]


def text_rows(spark, texts):
    rows = [(i, text, "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def joined(n, pairs):
    """Smallest number that each of 0..n-1 is connected with."""
    low = list(range(n))
    for _ in range(n):
        before = list(low)
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low
    return low


def test_connected_components(spark):
    random.seed(3)
    pairs = [(i, i + 1) for i in range(0, 40)] + [(random.randrange(50, 200), random.randrange(50, 200)) for _ in range(90)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.component for r in tables.connected_components(edges).collect()}
    low = joined(200, pairs)
    assert got == {i: low[i] for i in {x for a, b in pairs if a != b for x in (a, b)}}
    assert tables.connected_components(edges.limit(0)).count() == 0


def test_pieces_equal_the_library(spark):
    processor = piece_tables.load_processor(MODEL)
    encoded = piece_tables.encode_documents(text_rows(spark, ODD_TEXTS), MODEL)
    decoded = piece_tables.decode_documents(encoded, MODEL)
    assert sorted(decoded.collect()) == sorted(piece_tables.round_trip(text_rows(spark, ODD_TEXTS), MODEL).collect())
    for row in decoded.collect():
        ids = processor.encode(ODD_TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert list(memoryview(bytes(row.ids)).cast("I")) == ids and row.n_tokens == len(ids)
        assert row.decoded == processor.decode(ids)


def test_token_counts_equal_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    processor = piece_tables.load_processor(MODEL)
    vocabulary = [(processor.id_to_piece(i), processor.get_score(i)) for i in range(processor.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
    for row in token_counts.count_tokens(text_rows(spark, ODD_TEXTS), MODEL).collect():
        assert row.n_tokens == len(tokenizer.encode(ODD_TEXTS[row.doc_id] or "").ids)


def test_exact_duplicates(spark):
    texts = ["same"] * 300 + ODD_TEXTS + ["Same", "same "]
    docs = text_rows(spark, texts)
    for row in exact_duplicates.exact_duplicates(docs).collect():
        copies = [i for i, text in enumerate(texts) if (text or "") == (texts[row.doc_id] or "")]
        assert (row.keep_id, row.group_size, row.kept) == (max(copies), len(copies), row.doc_id == max(copies))
        assert row.text_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({text or "" for text in texts})
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_index_inserts_deletes_and_grows(spark):
    index = exact_duplicates.CuckooIndex(2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, digest in enumerate(digests):
        assert index.find(digest) is None
        index.insert(digest, i)
    assert index.mask > 1000 and all(index.find(d)[2] == i for i, d in enumerate(digests))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.find(d) is None for d in digests] == [i % 2 == 0 for i in range(5000)] and index.size == 2500
    first = exact_duplicates.text_digests(text_rows(spark, ["a", "b", "b"]))
    live = exact_duplicates.update_index(exact_duplicates.index_digests(first), added=first, withdrawn=first.where("doc_id = 0"))
    assert [(r.keep_id, r.n_docs) for r in live.collect()] == [(2, 4)]


def test_near_duplicates_equal_brute_force(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = random.choices(words, k=random.choice([3, 20, 120, 300]))
        for _ in range(25):
            copy = list(base)
            for _ in range(random.randrange(5)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    linked = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    low = joined(len(texts), linked)
    docs = text_rows(spark, texts)
    got = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(sets[i]), low[i], low[i] == i) for i in range(len(texts))}
    assert len(got) == len(texts)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    same, near, other = "one two three four five six seven eight nine ten " * 3, "one two three four five six seven eight nine ten " * 4, "alone " * 9
    rows = [(None, same, "a"), (None, same, "a"), (7, same, "a"), (7, same, "a"), (3, near, "b"), (5, other, None), (5, "apart " * 6, "b"), (None, None, None), (None, "unlike " * 6, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert len(found) == len(rows) and {(r.keep_id, r.group_size, r.kept) for r in found if r.doc_id == 7} == {(7, 4, True)}
    once = exact_duplicates.without_exact_duplicates(docs)
    assert sorted(once.collect(), key=str) == sorted({row for row in docs.collect() if (row.doc_id, row.text) != (None, same)}, key=str)
    assert near_duplicates.near_duplicates(docs).count() == len(rows)
    apart = near_duplicates.without_near_duplicates(once)
    assert sorted(apart.collect(), key=str) == sorted((row for row in once.collect() if row.doc_id != 7), key=str)
    taken = source_mixing.mixed_documents(docs, total_share=2).collect()
    assert sorted(taken, key=str) == sorted((row for row in docs.collect() * 2 if row.text), key=str)
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01])], "vec_id long, embedding array<double>")
    links = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embedding_duplicates.embedding_duplicates(vectors).collect()}
    assert links == {(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False)}


def test_chance_agreement_is_measured():
    random_sets = np.random.default_rng(1).integers(0, 2**63, (400, 50), np.uint64)
    marks = np.array([near_duplicates.registers(np.unique(s)) for s in random_sets])
    measured = (marks[::2] == marks[1::2]).mean()
    assert measured == pytest.approx(near_duplicates.chance_agreement(50, np.array([50]))[0], rel=0.5)


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "VECTORS_PER_RANGE", 60)
    monkeypatch.setattr(embedding_duplicates, "TILE", 25)
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(8, 16))
    vectors = np.concatenate([centres[random_.integers(0, 8, 250)] + random_.normal(size=(250, 16)) * 0.25, centres[[0, 0, 0]]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    rows += [(len(rows) + i, v) for i, v in enumerate(odd)]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    low = joined(len(rows), list(zip(*(x.tolist() for x in np.nonzero(near)), strict=True)))
    links = [*near.sum(1).tolist(), *[0] * len(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = embedding_duplicates.embedding_duplicates(table).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {(i, links[i], low[i], low[i] == i) for i in range(len(rows))}
    assert embedding_duplicates.embedding_duplicates(table.limit(0)).count() == 0


def test_source_mix_meets_its_targets(spark):
    random.seed(5)
    rows = [(i, "w " * random.randrange(30), random.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(900, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(docs).collect()
    size = {i: len((text or "").split()) for i, text, _ in rows}
    source = {i: s for i, _, s in rows}
    assert len(mix) == len(rows) and all(r["size"] == size[r.doc_id] and 0 <= r.taken <= 2 * r["size"] for r in mix)
    # The stated rule, step by step: share by weight, cap at twice the size, share the excess again.
    total = {s: sum(size[i] for i in size if source[i] == s) for s in ["a", "b", "c", "d", None]}
    weight, target, left = dict(zip(total, [3, 1, 2, 3, 1], strict=True)), {}, 1.5 * sum(total.values())
    while over := [s for s in total if s not in target and left * weight[s] / sum(w for t, w in weight.items() if t not in target) > 2 * total[s]]:
        target |= {s: 2.0 * total[s] for s in over}
        left = 1.5 * sum(total.values()) - sum(target.values())
    free = sum(w for s, w in weight.items() if s not in target)
    target |= {s: left * weight[s] / free for s in total if s not in target}
    for s in total:
        own = [r for r in mix if source[r.doc_id] == s]
        assert {round(r.target, 6) for r in own} == {round(target[s], 6)} and {r.source_size for r in own} == {total[s]}
        assert abs(sum(r.taken for r in own) - target[s]) <= 0.5
    assert {(r.doc_id, r.taken) for r in mix} == {(r.doc_id, r.taken) for r in source_mixing.mix_sources(docs.repartition(7)).collect()}
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


SYLLABLES = {"en": "the ing and wh sh", "de": "sch ein ung ich der", "fr": "eau oi que le ai", "es": "cion mente los ado el"}


def made_up(language, n=40):
    return " ".join("".join(random.choices(SYLLABLES[language].split(), k=2)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    random.seed(6)
    rows = [(i, made_up(language), language if i % 3 else None) for i, language in enumerate(random.choices(list(SYLLABLES), k=400))]
    truth = {i: next(x for x in SYLLABLES if text.split()[0].startswith(tuple(SYLLABLES[x].split()))) for i, text, _ in rows}
    odd = [(400 + i, text, None) for i, text in enumerate([None, "", "123 !?", "the" * 50_000])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert sum(got[i].lang_pred == truth[i] for i in range(400)) >= 396
    assert [got[i].lang_pred for i in range(400, 404)] == ["und", "und", "und", "en"]
    model = language_id.fit_languages([text for _, text, _ in rows], list(truth.values()))
    assert {model.predict(text)[0] for text in ("½ ² ①", "_ 12", "\u0301")} == {"und"} and model.predict("½ é")[0] != "und"
    assert language_id.identify_languages(docs.limit(0)).count() == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_marginals_equal_all_labelings():
    random_ = np.random.default_rng(1)
    emission, lengths, steps, start = random_.normal(0, 2, (3, 7)), np.array([7, 4, 1]), np.array([[0.9, 0.1], [0.4, 0.6]]), -1.0
    got = toxicity.toxic_marginals(emission, lengths, start, steps)
    first = 1 / (1 + np.exp(-start))
    for row, n in enumerate(lengths):
        weights = {}
        for labels in itertools.product([0, 1], repeat=int(n)):
            weight = (first if labels[0] else 1 - first) * np.exp(emission[row, :n] @ np.array(labels))
            weights[labels] = weight * np.prod([steps[a, b] for a, b in itertools.pairwise(labels)])
        expected = sum(np.array(labels) * w for labels, w in weights.items()) / sum(weights.values())
        assert np.allclose(got[row, :n], expected)


def test_toxic_documents_and_spans(spark):
    random.seed(7)
    insults = ["fool", "villain", "scoundrel"]
    rows, labels = [], []
    for i in range(400):
        words = made_up("en", 60).split()
        if i % 5 == 0:
            for _ in range(4):
                words[random.randrange(60)] = random.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    odd = [(400 + i, text) for i, text in enumerate([None, "", "?!", "calm " * 30_000, "You FOOL, you villain and scoundrel, fool."])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i].score >= toxicity.THRESHOLD) == bool(toxic) for i, toxic in labels)
    assert all(got[i].score < 0.5 and not got[i].spans for i in range(400, 404))
    text = odd[-1][1]
    assert {text[s.start : s.end] for s in got[404].spans} >= {"FOOL", "villain"}
    assert toxicity.without_toxic(docs, model).count() == 400 - 80 + 4


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><header>Site</header>
<div id="top-menu"><a href="/">Home</a></div><div class="x7">We changed our terms.</div>{open}<h1>T&eacute;st {n}</h1><div class="cookie-notice">Cookies</div>
<p>One <i>t</i>wo &amp; {n}<p>three&nbsp;four<ul><li>a<li>b</ul><form><input>Mail</form>{close}<section id="comments"><p>nice</section><aside>x</aside><footer>y</footer>"""


def test_page_texts(spark):
    pages = [(n, f"http://h.example.com/{n}", PAGE.format(open="<article>", close="</article>", n=n)) for n in range(5)]
    pages += [(10 + n, f"http://bare.example.com/{n}", PAGE.format(open="<div>", close="</div>", n=n)) for n in range(5)]
    odd = [None, "", "plain < text", "<p>a<b", '<div class="un>closed">x</div>', "<p>" * 2000 + "deep"]
    pages += [(20 + i, None, html) for i, html in enumerate(odd)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for n in range(5):
        # A marked article is whole; elsewhere the wrapper shows which text never changes.
        assert got[n] == f"Tést {n} One two & {n} three four a b"
        assert "terms" not in got[10 + n] and f"One two & {n}" in got[10 + n]
    assert [got[20 + i] for i in range(6)] == ["", "", "plain < text", "a", "x", "deep"]


def test_url_verdicts(spark):
    urls = [f"https://{h}.{d}/{p}/{i}" for i, (h, d, p) in enumerate(itertools.product(["a", "www.b"], ["example.net", "example.com", "x.org"], ["en", "de", "fr"]))]
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/1?q=/x#y", "http://net/", "http://planet/x", "http://example.net?x", "http://é.org/fr/" + "z" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls * 5 + odd)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(urls) * 5 + len(odd) and {r.verdict for r in got.values()} == {"allow", "block"}
    for i, url in enumerate(urls):
        host, path = url.split("://")[1].split("/")[0], "/" + url.split("/", 3)[3]
        rule = next((r for r, fits in (
            ("example.net/en/", "example.net" in host and path.startswith("/en/")), ("example.com/de/", "example.com" in host and path.startswith("/de/")),
            ("org/fr/", host.endswith("org") and path.startswith("/fr/")), ("net/", host.endswith("net")),
        ) if fits), None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert rule is None or got[i].verdict == ("allow" if rule in ("example.net/en/", "org/fr/") else "block")
    last = [got[len(urls) * 5 + i] for i in range(len(odd))]
    assert [(r.host, r.path) for r in last[:5]] == [("", "")] * 4 + [("a.example.net", "/en/1")]
    assert [r.rule for r in last[4:]] == ["example.net/en/", "net/", None, None, "org/fr/"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def plain_ratio(urls, verdicts):
    """Mean log-ratio per character of each URL under both Witten-Bell models, from plain counts."""

    def codes(url):
        plain = "".join("0" if c.isascii() and c.isdigit() else c if c in url_filter.ALPHABET[:-3] else "*" for c in (url or "").lower())
        return f"^^{plain}$"

    seen = {kind: Counter() for kind in ("allow", "block")}
    for url, kind in zip(urls, verdicts, strict=True):
        text = codes(url)
        for at in range(2, len(text)):
            if kind:
                seen[kind].update({text[at - n : at + 1] for n in range(3)})

    def chance(kind, text):
        counts = seen[kind]
        if len(text) == 1:
            return (counts[text] + 1) / (sum(n for gram, n in counts.items() if len(gram) == 1) + url_filter.SIZE)
        after = [n for gram, n in counts.items() if len(gram) == len(text) and gram[:-1] == text[:-1]]
        shorter = chance(kind, text[1:])
        return (counts[text] + len(after) * shorter) / (sum(after) + len(after)) if after else shorter

    texts = [codes(url) for url in urls]
    return [np.mean([np.log(chance("allow", t[i - 2 : i + 1]) / chance("block", t[i - 2 : i + 1])) for i in range(2, len(t))]) for t in texts]


def test_url_scores_equal_plain_models(spark):
    urls = ["http://a.org/fr/x?page=1", "http://b.net/shop?ad=99", "http://c.com/?page=1", "http://c.com/?ad=99", "HTTP://É.com/%20", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = sorted(url_filter.judge_urls(pages).collect())
    want = plain_ratio(urls, ["allow", "block", None, None, None, None, None])
    assert np.allclose([row.score for row in got], want)
    # Two URLs that differ in their query strings only.
    assert got[2].score > got[3].score


def test_names_that_only_mention_other_parts_keep_the_article():
    for page in (
        '<article class="post has-sidebar">text</article>',
        '<main class="no-sidebar">text</main>',
        '<div id="content" class="with-comments">text</div>',
        '<div class="search"><p>Find</p><article class="related">text</article></div>',
        '<article><section id="related-work">text</section></article>',
        '<article><section id="related">text</section></article>',
        '<article><h2 id="search">text</h2></article>',
        '<p class="lead">text</p>',
        '<article>te<span class="ad">Buy <span>now</span> here</span>xt</article>',
        '<article><a id="promo" class="link">text</a></article>',
        '<article>text</article><div id="comments"><article class="comment">nice</article></div>',
        '<article>text<div class="related-posts">More</div><div class="ad-12">Buy</div><div id="comments-area">nice</div></article>',
    ):
        assert page_text.main_text(f"<body>{page}</body>") == "text", page


def test_marks_that_hold_only_a_part():
    assert page_text.main_text("<main><article>one</article><p>two</p></main>") == "one two"
    story = "A long story that no element marks. " * 9
    assert page_text.main_text(f"<div>{story}</div><article>Read this next</article>") == f"{story}Read this next"


def test_deeply_nested_pages_take_linear_time():
    start = time.perf_counter()
    assert page_text.main_text("<div>" * 100_000 + "deep") == "deep"
    assert page_text.main_text("<article><li>" * 50_000 + "deep" + "</b></i>" * 50_000) == "deep"
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("small", [0, 1000])
def test_marked_pages_meet_the_wrapper_of_their_host(spark, monkeypatch, small):
    monkeypatch.setattr(page_text, "SMALL_WRAPPERS", small)
    # The marked part is the same offer on every page; the story fills the second member of a repeated group.
    page = "<body><article>Our offers</article><div>Read daily</div><div>The story of day {0}</div>{1}</body>"
    pages = [(n, "http://a.example.com/", page.format(n, "<div>Optional end</div>" if n < 2 else "")) for n in range(6)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {n: f"The story of day {n}" + (" Optional end" if n < 2 else "") for n in range(6)}


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div class='x'>Terms</div><p>Page {0}</p>{1}</body>"
    table = "<table><tr><td>Rare figures</table>"
    pages = [(n, "http://a.example.com/", page.format(n, "")) for n in range(8)] + [(10 + n, "http://a.example.com/", page.format("c", table)) for n in range(6)]
    # Three versions of one page are different pages, but too few of the host's.
    pages += [(20 + n, "http://a.example.com/", page.format(f"v{n}", "<blockquote>Said once</blockquote>")) for n in range(3)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Page {n}" for n in range(8)} | {10 + n: "Page c Rare figures" for n in range(6)} | {20 + n: f"Page v{n} Said once" for n in range(3)}


def test_embedding_links_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "VECTORS_PER_RANGE", 2)
    turns = np.arange(3000) * (np.pi / 3000)
    rows = [(i, [float(np.cos(turn)), float(np.sin(turn))]) for i, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # Between the cosines of neighbours and of vectors two steps apart.
    got = embedding_duplicates.embedding_duplicates(table, cosine=float(np.cos(1.5 * np.pi / 3000))).select("vec_id", "n_links").collect()
    assert {(r.vec_id, r.n_links) for r in got} == {(i, 1 if i in (0, 2999) else 2) for i in range(3000)}


def test_pairs_at_the_threshold_share_a_band():
    for percent in (50, 70, 80, 85, 95):
        rows = near_duplicates.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_duplicates.REGISTERS // rows) <= 1e-6


def test_toxic_spans_after_dotted_capitals():
    random.seed(9)
    texts = [f"{made_up('en', 30)} {'fool villain fool' if i % 5 == 0 else 'calm'} {made_up('en', 10)}" for i in range(400)]
    model = toxicity.fit_toxicity(texts, [i % 5 == 0 for i in range(400)], 0.2)
    text = "DİKKAT İYİ BİLGİ you fool"
    spans = toxicity._spans(text, model.marginals([text])[0])
    assert [text[s["start"] : s["end"]] for s in spans] == ["fool"]


def test_only_texts_that_share_a_band_are_compared(monkeypatch):
    random.seed(12)
    words = [f"w{random.randrange(10**6)}" for _ in range(3000)]
    # Windows of 60 words, each 5 on from the last: neighbours are similar, but none is at 88%.
    sets = [near_duplicates.shingle_set(" ".join(words[at : at + 60]), 3) for at in range(0, 2900, 5)]
    marks = np.array([near_duplicates.registers(shingles) for shingles in sets])
    keys = near_duplicates.band_keys(marks, 88)
    sharing = sum((keys[i + 1 :] == keys[i]).any(1).sum() for i in range(len(keys)))
    compared = []
    chance = near_duplicates.chance_agreement
    monkeypatch.setattr(near_duplicates, "chance_agreement", lambda size, sizes: compared.append(len(sizes)) or chance(size, sizes))
    everything = np.ones(len(sets), bool)
    assert near_duplicates.linked_stars(np.arange(len(sets)), sets, marks, everything, everything, 88) == []
    assert 0 < sum(compared) == sharing < 4 * len(sets)
