"""Each operator against a brute-force version or an exact round trip, on small rows made here, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cashcast.llm import (
    embedding_dedup, exact_dedup, groups, language, licenses, main_text, mixing, packing, personal_data, simhash, tokens, warc,
)

DOCS = "doc_id long, text string, lang string, source string, row long, bucket string"
EXTRA = (7, "x")  # columns whose names the operators also use inside
LONG = "many words of one very long text " * 3000


def docs(spark, texts, sources=None):
    """Made-up documents numbered from 0."""
    return spark.createDataFrame([(i, t, "en", sources[i] if sources else "a", *EXTRA) for i, t in enumerate(texts)], DOCS)


def brute_components(ids, linked):
    root = dict(zip(ids, ids))
    for _ in ids:
        for a in ids:
            root[a] = min([root[a], *(root[b] for b in ids if linked(a, b))])
    return root


@pytest.mark.parametrize("links_per_task", [groups.LINKS_PER_TASK, 30])
def test_components_of_paths_stars_and_rings(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(groups, "LINKS_PER_TASK", links_per_task)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = groups.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    parts = defaultdict(set)
    for node, component in found:
        parts[component].add(node)
    assert sorted(map(min, parts.values())) == [0, 100, 200] and sorted(map(len, parts.values())) == [3, 41, 60]


def test_golomb_round_trip():
    for values in ([0], [5, 6, 7], [0, 2**63, 2**64 - 1], sorted(np.random.default_rng(0).integers(0, 2**63, 500).tolist())):
        numbers = np.array(values, dtype=np.uint64)
        assert exact_dedup.golomb_decode(len(numbers), *exact_dedup.golomb_encode(numbers)).tolist() == numbers.tolist()


def test_exact_duplicates(spark):
    texts = ["a b", "ab", " a\tb ", None, "", "\n", "c", "é", "É", LONG, LONG + " ", "a b"] + ["same text"] * 50
    by_text = defaultdict(list)
    for i, text in enumerate(texts):
        by_text[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    wanted = {i: (min(group)[1], len(group), hashlib.sha256(text.encode()).hexdigest()) for text, group in by_text.items() for _, i in group}
    rows = exact_dedup.exact_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == wanted and len(rows) == len(texts)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    repeated = docs(spark, texts).union(docs(spark, texts))
    kept = exact_dedup.drop_exact_duplicates(repeated)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w[0] for w in wanted.values()})
    assert kept.columns == repeated.columns


def test_simhash_groups(spark):
    base = [f"word{i}" for i in range(300)]
    texts = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in range(0, 300, 12)]
    texts += [None, "", "A", "a", "A b", " ".join(base), " ".join(reversed(base)), LONG, LONG]

    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    prints = [brute(t) for t in texts]
    root = brute_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.near_duplicate_groups(docs(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], root[i]) for i in root}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs(spark, texts)).collect()) == sorted(set(root.values()))


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 150, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, 3, replace=False).astype(np.uint64)) for _ in prints])
    prints = np.unique(np.concatenate([prints, prints ^ flips]))
    for radius in (0, 1, 3, 4, 7):
        found = set(zip(*(x.tolist() for x in simhash.within_radius(prints, radius))))
        pairs = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= radius}
        assert found == pairs


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((30, 64))
    near = centre[:1] + rng.standard_normal((700, 64)) * 0.12  # more than one block in one bucket
    vectors = [*centre, *(centre + rng.standard_normal((30, 64)) * 0.2), *near, *[centre[3]] * 20]
    rows = [(i, [float(np.float32(x)) for x in v], 1 if i % 7 else 2) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [], 1), (5002, [0.0] * 64, 1), (5003, [float("nan")] * 64, 1), (5004, rows[1][1], None), (5005, [1.0, None], 1)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as vector", "2 as n_links", "3 as component_id")
    ).collect()}
    unit = np.array([r[1] for r in rows[:-6]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:-6]])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(unit))
    for _ in range(20):
        root = np.array([root[row].min() for row in close])
    assert len(found) == len(rows)
    wanted = close.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(unit))])
    assert (got <= wanted).all() and got.sum() >= 0.99 * wanted.sum()
    assert [found[i].component_id for i in range(len(unit))] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(5000, 5006))


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "It's l'a 12 34.5!! ÉA'S", "a<|endoftext|>b", "éx İs", "x—y, “q”", "привет, мир!", LONG, "w " * 4095, "w " * 4096] + ["short text"] * 90
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs(spark, texts)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 4096 for r in own[:-1])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_language_held_out(spark):
    words = {"en": "the of and this that with house", "de": "der die und nicht mit haus wird", "fr": "le la et dans pour maison est"}
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang) for i, lang in enumerate(list(words) * 100)]
    rows += [(1000, None, "en"), (1001, "", "de"), (1002, "12 + 3 = 15", "fr"), (1003, LONG, None)]
    found = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected and 0 <= found[i].score <= 1 for i, _, lang in rows[:300])
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and found[1003].lang_pred == "en"


def test_languages_never_taught_are_rejected(spark):
    words = {"en": "the of and this that with house", "de": "der die und nicht mit haus wird", None: "ja nie jest tak czy gdzie dom"}
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang) for i, lang in enumerate(list(words) * 100)]
    rows += [(1000 + i, "gdzie jest dom " * 5 * 4**i, None) for i in range(5)] + [(2000, "czy tak nie jest gdzie dom", "en")]
    found = language.identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.rejected == (r.lang is None) for r in found if r.doc_id < 2000)


def test_language_sample_has_distinct_texts_of_each_language(spark):
    rows = [(f"text {chr(97 + i % 5)}", "copied") for i in range(2000)] + [(f"wort {'abc'[i % 3]} {i}", "varied") for i in range(300)]
    drawn = language.training_rows(spark.createDataFrame(rows, "text string, lang string"), sample=40).collect()
    assert sorted(r.lang for r in drawn) == ["copied"] * 5 + ["varied"] * 20 and len({r.place for r in drawn}) == 25


def test_source_mix(spark):
    texts = [" ".join(["w"] * (i % 13)) for i in range(400)] + [None, LONG]
    sources = ["big"] * 300 + ["b"] * 60 + ["tiny"] * 40 + [None, "c"]
    rows = mixing.mix_sources(docs(spark, texts, sources)).collect()
    assert rows and sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs(spark, texts, sources)).collect()))
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(len((t or "").split()) for t in texts))


def test_mixed_documents_fill_each_budget(spark):
    texts = [f" one{i}  two three\tfour " * (i % 14) for i in range(90)] + ["x y " * 3000, None, "only " * 50, "a b"]
    rows = docs(spark, texts, ["many"] * 90 + ["single", "many", None, "many"]).withColumn("n_chars", F.char_length("text"))
    for repeated in (rows, rows.union(rows)):
        wanted, found = defaultdict(int), defaultdict(int)
        for r in mixing.mix_sources(repeated).collect():
            wanted[r.source, r.doc_id] += r.taken
        for r in mixing.mixed_documents(repeated).collect():
            assert (texts[r.doc_id] or "").startswith(r.text or "") and r.n_chars == (None if r.text is None else len(r.text))
            found[r.source, r.doc_id] += len((r.text or "").split())
        assert {k: n for k, n in found.items() if n} == {k: n for k, n in wanted.items() if n}
        assert 0 < found["single", 90] < 6000


def test_personal_data(spark):
    # All addresses and numbers here are invented.
    texts = ["mail a.b@c.de, or x@y.org_z@q.com", "call +1 (555) 010-0000 now", "ip 1.2.3.4.5 and 300.1.1.1", "4111 1111 1111 1111", "4111111111111112",
             None, "", "é@é 𝒳 z@a.b", "1 " * 5000, "a" * 50000, "+1" * 4000]
    wanted = [["email:5:13", "email:18:25", "email:25:33"], ["phone:5:22"], ["ip:3:10"], ["card:0:19"], [], [], [], ["email:6:11"], [], [], []]
    for r in personal_data.personal_data(docs(spark, texts)).collect():
        assert r.base_sha256 == hashlib.sha256(",".join(wanted[r.doc_id]).encode()).hexdigest(), r
        assert set(wanted[r.doc_id]) <= set(r.spans.split(",")) | {""}


def test_licenses(spark):
    texts = ["MIT License, mit-license", "the General Public\nLicense and Apache license", "permit license", None, "license", LONG,
             "Licensed under the Apache License, Version 2.0", "Redistribution and use in source and binary forms, with or without modification, are permitted"]
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.license_scan(docs(spark, texts)).collect()}
    assert found == {
        0: (4, 2, 0, 2, "mit", "mit"), 1: (7, 2, 1, 5, "apache,gpl", "apache,gpl"), 2: (2, 0, None, None, "", ""), 3: (0, 0, None, None, "", ""),
        4: (1, 0, None, None, "", ""), 5: (21000, 0, None, None, "", ""), 6: (8, 1, 3, 3, "apache", "apache"), 7: (14, 0, None, None, "", "bsd"),
    }


def test_license_notices_need_their_words_in_order(spark):
    texts = ["CC BY 4.0, CC BY 4.0, CC BY 4.0", "Licensed under CC BY-NC 4.0", "4.0 BY-NC CC BY under CC licensed under", "CC BY 4.0 " * 3000,
             "you can redistribute it and/or freely modify it under the terms of the GNU General Public License"]
    found = {r.doc_id: (r.labels, round(r.score, 3)) for r in licenses.license_scan(docs(spark, texts)).collect()}
    assert found[0] == found[3] == ("", 0.333) and found[1] == ("cc-by-nc", 1.0) and found[2][0] == "" and found[4][0] == "gpl"


PAGE = "<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class=box>Same on all</div><article><h1>%s</h1><p>One&nbsp;&amp; <b>t</b>wo<p>%s</article><div class='comments'>hi</div><footer>f</footer>"


def test_main_text_and_captures(spark):
    long_page = PAGE % ("Long", "text " * 9000)
    htmls = [PAGE % ("First", "body one"), PAGE % ("Second", "body two"), None, "", "no markup", long_page, long_page, long_page, "<p", PAGE % ("\r\n\r\nWARC/1.0", "é")]
    rows = [(i, None if i == 4 else "http://a.example/" + "x y" * (i % 3), h) for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert found[0].text == "First One & two body one" and found[1].text == "Second One & two body two"
    assert [found[i].text for i in (2, 3, 4)] == ["", "", "no markup"] and len(found) == len(rows)
    assert found[5].text.endswith("text text") and all(r.n_chars == len(r.text) for r in found.values())
    captures = warc.archive_pages(pages).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in captures} == {
        i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i in (5, 6) else "response", 7 if i in (5, 6) else None)
        for i, h in enumerate(htmls)
    }
    order = [(r.url_key, r.captured_at) for r in captures]
    assert order == sorted(order)


def test_captures_of_any_page_id(spark):
    rows = [(i, "http://a.example/", f"page {i}") for i in (0, 2**60, 2**63 - 1, -5)]
    captures = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.payload_bytes) for r in captures} == {(i, len(h)) for i, _, h in rows}


def test_main_text_of_copied_pages_and_constant_blocks(spark):
    # Made-up pages: copies of one article under several urls, with and without elements that name it.
    box, copied = "<div class=box>Same on all</div>", "The copied article has quite some words"
    shapes = {
        "article": "<body>" + box + "<div>%s</div><article><p>%s</p></article>",
        "main": "<body><main>" + box + "<article><p>%s</p><p>%s</p></article></main>",
        "plain": "<body>" + box + "<div><i>%s</i> <p>%s</p></div>",
    }
    articles = [copied] * 4 + [f"Article number {i} tells a story of its own" for i in range(4)]
    rows = [(f"{kind}{i}", f"http://{kind}.example/{i}", shape % (f"Day {i}", text)) for kind, shape in shapes.items() for i, text in enumerate(articles)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    for i, text in enumerate(articles):
        assert found[f"article{i}"] == text
        assert found[f"main{i}"] == found[f"plain{i}"] == f"Day {i} {text}"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single has-sidebar"><p>One</p><p>two</p>', '<body class="post no-comments"><p>One<p>two',
        '<div class="content with-sidebar"><p>One</p><p>two</p></div><div class="sidebar-left">x</div>', '<article class="post social-share">One <b>two</b></article>',
        '<article><p class="notice-period">One</p><p class="byline">two</p><div class="cookie-notice">x</div></article>', "<article>One</article><p>x</p><article>two</article>",
        "<article><a title=Bob's>One</a> two</article><p>it's</p>", "<article>One" + "<div>" * 1500 + "two" + "</div>" * 1500 + "</article><p>x</p>",
        "<article>One " + "<font>" * 1500 + "two</article>", "<article>One two</article>" + "<a " * 300_000, "<article>One two</article>" + "<!" * 300_000,
    ],
)
def test_main_text_keeps_whole_articles(page):
    assert main_text.main_text(page) == "One two"
    assert main_text.page_blocks(page)


def test_loser_tree_merges_any_runs():
    rng = np.random.default_rng(5)
    for count in range(8):
        runs = [sorted(rng.integers(0, 9, rng.integers(0, 6)).tolist()) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    for job in (exact_dedup.exact_duplicates, simhash.near_duplicate_groups, packing.pack_documents, language.identify_language,
                mixing.mix_sources, mixing.mixed_documents, personal_data.personal_data, licenses.license_scan):
        assert job(none).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).collect() == [] and warc.archive_pages(pages).collect() == []
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_known_pieces_are_forgotten(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tokens, "MOST_PIECES", 3)
    coder = tokens.PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("one two three four", "five six", "one six"):
        assert coder.encode(pa.array([text]))[0].tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids
