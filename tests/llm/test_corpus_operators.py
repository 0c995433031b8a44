"""Corpus operators against brute-force versions on small made-up texts, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from flagwise.llm import byte_bpe, exact_dedup, html_text, language_id, license_scan, mixing, near_dedup, quality, sharding, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _text string, words int"


def made_texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma", "delta", "écrit", "zwölf", "omega", "to", "of", "#", "a|b"]
    long = [" ".join(rng.choice(words) + str(rng.randint(0, 400)) for _ in range(n)) for n in (60, 90, 3000)]
    near = [" ".join("changed" if i == k else w for i, w in enumerate(long[0].split())) for k in (0, 30, 59)]
    return [
        None, "", " \n\t", "one", "One", "ONE", "É", "é", "one two three four", "x y\nx y\n\nx y", "123 456", *long, *near, long[2].upper(), long[2] + " end",
        "a b c d e f a b c d e f g", "Released under the MIT License. Cc by nc cc by nc", "all RIGHTS reserved.", "apache license, version 2\n漢字 😀",
        "This work is licensed under the GNU General Public License, version 3.",
    ]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, ["en", "fr", None][i % 3], ["a", "a", "b", None][i % 4], 0, "x", "y", 1) for i, t in enumerate(made_texts())]
    return [*made, made[12], (None, "one", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block", [7, 8192])
def test_exact_groups(docs, rows, block):
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    want = Counter((r[0], max((i for i in groups[lower(r[1])] if i is not None), default=None), len(groups[lower(r[1])])) for r in rows)
    found = exact_dedup.text_groups(docs, block_chars=block).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_exact_names_survive_colliding_fingerprints(docs):
    weak = lambda block, seed: F.struct(F.length(block) if seed < 2 else F.xxhash64(block))
    strong = exact_dedup.text_groups(docs).groupBy("text_sha256").agg(F.max("group_size")).collect()
    assert sorted(exact_dedup.text_groups(docs, fingerprint=weak).groupBy("text_sha256").agg(F.max("group_size")).collect()) == sorted(strong)


def test_exact_duplicates_leave(docs, rows):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted({lower(r[1]) for r in rows})


def test_near_duplicates(docs, rows):
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r[1]))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    want = Counter()
    for i, r in enumerate(rows):
        ids = [x[0] for x, g in zip(rows, group, strict=True) if g == group[i] and x[0] is not None]
        want[r[0], len(sets[i]), min(ids, default=None)] += 1
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()) == want


def test_near_duplicates_among_texts_that_share_passages(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randint(0, 10**6)}"
    passages = [[word() for _ in range(n)] for n in (60, 80)]
    texts = []
    for i in range(150):
        own = [word() for _ in range(rng.randint(0, 30))]
        texts.append(own + passages[i % 2] if i % 3 else passages[i % 2] + own)
        if i % 10 == 0:
            texts.append([*texts[-1][:-1], word()])
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(made).collect()} == dict(enumerate(group))
    assert 2 < len(set(group)) < len(texts)


def test_components_of_a_long_chain(spark):
    from flagwise.llm.scratch import Scratch

    links = spark.createDataFrame([((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)], "a long, b long")
    found = near_dedup.components(links, Scratch(spark, "chain")).collect()
    assert {r.root for r in found} == {0} and len(found) == 100


def test_components_that_are_stars_take_one_round(spark):
    from flagwise.llm.scratch import Scratch

    saved = []

    class Counted(Scratch):
        def save(self, df, name):
            saved.append(name)
            return super().save(df, name)

    links = spark.createDataFrame([(1, n) for n in range(2, 30)] + [(50, 51)], "a long, b long")
    found = {r.node: r.root for r in near_dedup.components(links, Counted(spark, "stars")).collect()}
    assert found == {n: 1 for n in range(2, 30)} | {51: 50}
    assert saved == ["links", "large-star", "small-star"]


def test_words_are_hashed_alike_in_parts(monkeypatch):
    text = " ".join(f"w{i % 50}" for i in range(500)).encode()
    whole = near_dedup.word_hashes(text)
    monkeypatch.setattr(near_dedup, "PART_BYTES", 16)
    assert np.array_equal(near_dedup.word_hashes(text), whole) and len(set(whole.tolist())) == 50


def test_quality_measures(docs, rows):
    want = Counter()
    for r in rows:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(windows) < 100 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    found = quality.judge_documents(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == want
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_bad_hosts_take_their_documents_along(spark):
    good, bad = "plain words make a fine text that anyone can read here", "a b"
    made = [(i, good if i % 10 else bad, "fine") for i in range(100)] + [(100 + i, bad if i % 10 else good, "poor") for i in range(100)]
    judged = quality.judge_documents(spark.createDataFrame(made, "doc_id long, text string, source string"))
    assert Counter(r.host for r in judged.where("kept").collect()) == {"fine": 90}


def test_small_hosts_that_fail_alike_keep_their_documents(spark):
    good, bad = "plain words make a fine text that anyone can read here", "a b"
    # Failures per host of three as chance deals them at a rate of one in four.
    failures = [0] * 42 + [1] * 42 + [2] * 14 + [3] * 2
    made = [(3 * host + i, bad if i < n else good, f"host{host}") for host, n in enumerate(failures) for i in range(3)]
    judged = quality.judge_documents(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert all(r.kept != r.base_failed for r in judged)


def test_license_labels(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    by_text = {t: found[i] for i, t in enumerate(made_texts())}
    twice = by_text["Released under the MIT License. Cc by nc cc by nc"]
    assert (twice.n_words, twice.n_base, twice.first_word, twice.last_word, twice.base_labels) == (11, 3, 1, 8, "cc-by-nc,mit")
    assert by_text["all RIGHTS reserved."].labels == "all-rights-reserved" and by_text["all RIGHTS reserved."].n_base == 0
    assert by_text["This work is licensed under the GNU General Public License, version 3."].labels == "gpl-3"
    assert by_text["apache license, version 2\n漢字 😀"].n_words == 6
    assert by_text[None].n_words == by_text[" \n\t"].n_words == 0


def test_license_notices_across_lines(spark):
    # Notices wrapped or changed for this test, and texts that only hold their words far apart.
    made = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
        " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License": "gpl",
        "Redistribution and use in source and binary forms, with or without\nmodification, is permitted provided that these conditions are met": "bsd",
        "intro " * 500 + "This Source Code Form is subject to the terms of the\nMozilla Public License, v. 2.0.": "mpl-2",
        "Licensed under the GNU Affero\nGeneral Public License": "agpl",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "all of us went there and nobody had any rights to the table that they had reserved": "",
    }
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()] == list(made.values())


def test_license_windows_match_brute_force(spark):
    # Random mixtures of notice words, so that many windows just reach the threshold or just miss it.
    rng = random.Random(11)
    templates = [*license_scan.TEMPLATES[:9], ("short", "all rights reserved")]
    made = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            own = rng.choice(templates)[1].split()
            rng.shuffle(own)
            words += [*rng.choices(["x", "y", "the", "license"], k=rng.choice([0, 3, 60])), *own[: rng.randint(len(own) * 3 // 4, len(own))]]
        made.append(" ".join(words))

    def best(words, wording):
        own, span = set(wording.split()), -(-3 * len(wording.split()) // 2)
        names = own & license_scan.NAMES
        held = [own & set(words[i : i + span]) for i in range(len(words))]
        return max((len(h) / len(own) for h in held if len(h) >= 0.85 * len(own) - 1e-9 and names <= h), default=0)

    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    for r in license_scan.scan_licenses(docs, templates=templates).collect():
        scores = {}
        for label, wording in templates:
            scores[label] = max(scores.get(label, 0), best(made[r.doc_id].split(), wording))
        wanted = {label for label, score in scores.items() if score}
        assert set(r.labels.split(",")) - {""} == wanted | (set(r.base_labels.split(",")) - {""})
        assert r.score == (1 if r.n_base else pytest.approx(max(scores.values())))


def test_shards_are_even_and_gapless(spark):
    made = [(i, "x" * (i % 97) if i % 3 else "same text") for i in range(3000)]
    found = sharding.shard_by_bytes(spark.createDataFrame(made, "doc_id long, text string"), 7).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(found) == 3000 and max(sizes.values()) - min(sizes.values()) <= 2 * 113
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixture_reaches_its_shares(spark):
    made = [(i, "word " * 10, "en" if i % 3 else "fr", "big" if i % 10 else "small") for i in range(600)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    drawn = mixing.draw_documents(docs, {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.5, "fr": 0.5}}).collect()
    for column in ("source", "lang"):
        expected = Counter()
        for r in drawn:
            expected[r[column]] += r.tokens * r.probability
        low, high = sorted(expected.values())
        assert low == pytest.approx(high, rel=0.02)
    assert all(0 < r.probability <= 1 for r in drawn)


def test_a_tiny_source_does_not_shrink_the_mixture(spark):
    made = [(i, "word " * 10, "en" if i % 3 else "fr", "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame([*made, (3000, "word " * 12, "en", "new")], "doc_id long, text string, lang string, source string")
    drawn = mixing.draw_documents(docs).collect()
    assert sum(r.tokens * r.probability for r in drawn) == pytest.approx(mixing.KEPT_SHARE * sum(r.tokens for r in drawn), rel=0.01)
    assert [r.probability for r in drawn if r.source == "new"] == [pytest.approx(1, abs=0.01)]


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    apart = language_id.held_out()
    found = language_id.predict_languages(docs.where(apart), language_id.fit(docs.where(~apart))).join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)


def test_language_of_odd_texts(docs):
    found = {r.doc_id: r for r in language_id.predict_languages(docs, language_id.fit(docs)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 10)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.predict_languages(docs, language_id.fit(docs.limit(0))).collect()} == {"und"}


def test_tokens_equal_a_reference_encoder(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    wanted = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.encode_documents(docs, path).collect()
    assert sorted(map(list, (r.token_ids for r in found))) == sorted(wanted.encode_ordinary(r[1] or "") for r in rows)
    assert sorted(r.decoded_sha256 for r in found) == sorted(hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows)
    rng, keys = random.Random(1), list(ranks)
    transducer = byte_bpe.Transducer(ranks)
    for _ in range(1000):
        piece = b"".join(rng.choices(keys, k=4))
        assert piece in ranks or transducer.encode(piece) == wanted._encode_single_piece(piece)
    codec = byte_bpe.Codec(ranks, byte_bpe.fast_pattern())
    every = [chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(every), 4096):
        text = "a".join(every[start : start + 4096])
        assert codec.encode(text).tolist() == wanted.encode_ordinary(text)


def test_characters_cut_by_chunks():
    data, stream = "é漢😀a".encode(), byte_bpe.Utf8Stream()
    assert "".join(stream.feed(data[i : i + 1]) for i in range(len(data))) + stream.finish() == "é漢😀a"


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body class='has-sidebar'><nav><a href='/x'>Home</a></nav><div class='ad'>Buy this now, it is very cheap and good</div>"
        "<article><header><h1>A &amp; B</h1></header><p>First <b>bold\n  text.<br><p>Second one.<script>if (a</p>) x()</script></article>"
        "<div id='comments'>I disagree with all of this and say so at great length.</div><footer>&copy; us</footer></body></html>"
    )
    assert html_text.main_text(page) == "A & B\nFirst bold text.\nSecond one."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("</p>just text <b>here") == "just text here"


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>{}</p></body></html>",
        "<head><title>T</title><p>{}</p>",
        "<div class='content-sidebar-wrap'><article><p>{}</p></article><div class='sidebar'>Other things</div></div>",
        "<main><div class='content no-sidebar'><p>{}</p></div></main>",
        "<form id='page'><nav><a href='/'>Home</a></nav><div class='content no-sidebar'><p>{}</p></div></form>",
    ],
)
def test_main_text_survives_names_around_it(page):
    text = "A long enough text, which is what the page is about."
    assert html_text.main_text(page.format(text)) == text


def test_main_text_of_sections_below_the_body():
    parts = [[f"Paragraph {i} of part {part} has the same length as others." for i in range(5)] for part in "AB"]
    sections = [f"<h2>Part {name}</h2><div>{''.join(f'<p>{p}</p>' for p in part)}</div>" for name, part in zip("AB", parts, strict=True)]
    links = "<div><a href='/1'>One</a> <a href='/2'>Two</a></div>"
    found = html_text.main_text(f"<body>{links}{''.join(sections)}{links}</body>")
    assert found.split("\n") == ["Part A", *parts[0], "Part B", *parts[1]]


def test_url_rules_and_spreading(spark):
    link = lambda host: f"<a href='http://{host}/'>x</a>"
    made = [
        (1, "http://good.test/a", link("friend.test")), (2, "http://bad.test/b", ""), (3, "http://friend.test/c", ""), (4, "http://lures.example/d", link("bad.test")),
        (5, "http://www.Bad.test?x", None), (6, None, None), (7, "no scheme", ""), (8, "http://apart.example/", ""),
    ]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, {"good.test/": "allow", "bad.test/": "block"}).collect()}
    assert [found[i].verdict for i in range(1, 9)] == ["allow", "block", "allow", "block", "block", "allow", "allow", "allow"]
    assert (found[5].host, found[5].path, found[5].rule) == ("www.bad.test", "", None)
    assert (found[7].host, found[7].path) == ("", "")


def test_distrust_reaches_deep_subdomains(spark):
    made = [(1, "http://bad.test/", ""), (2, "http://hub.example/", "<a href='http://bad.test/'>x</a>"), (3, "http://a.b.c.d.hub.example/", "")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    found = url_filter.judge_urls(pages, {"bad.test/": "block"}).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block"}


def test_distrust_spares_neighbours(spark):
    made = [(1, "http://bad.co.test/", ""), (2, "http://shop.co.test/", ""), (3, "http://www.bad.co.test/", ""), (4, "http://co.test/", None), (4, "http://co.test/", None)]
    pages = spark.createDataFrame([(*r, "x") for r in made], "page_id long, url string, html string, host string")
    found = url_filter.judge_urls(pages, {"bad.co.test/": "block"}).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_ranks_match_brute_force(spark):
    rng = random.Random(2)
    links = {(f"h{rng.randrange(12)}.test", f"h{rng.randrange(12)}.test") for _ in range(40)}
    links = {(a, b) for a, b in links if a != b}
    pages = [(i, f"http://{a}/", f"<a href='//{b}/x'>x</a>") for i, (a, b) in enumerate(sorted(links))]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"h1.test/": "allow", "h2.test/": "block"})
    got = {r.host: (r.trust or 0, r.distrust or 0) for r in found.collect()}
    for side, seed, edges in ((0, "h1.test", links), (1, "h2.test", {(b, a) for a, b in links})):
        rank = {seed: 1.0}
        for _ in range(url_filter.STEPS):
            after = Counter({seed: 0.15})
            for a, b in edges:
                after[b] += 0.85 * rank.get(a, 0) / sum(x == a for x, _ in edges)
            rank = after
        assert all(ranks[side] == pytest.approx(rank.get(host, 0)) for host, ranks in got.items())


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    results = [
        exact_dedup.text_groups(none), near_dedup.near_duplicates(none), quality.judge_documents(none), license_scan.scan_licenses(none),
        sharding.shard_by_bytes(none, 4), mixing.draw_documents(none), byte_bpe.encode_documents(none, path),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("unit", ["<a ", "<script ", "<!", '<a "', "<div class='", "<p"])
def test_broken_markup_takes_linear_time(unit):
    page = "<p>Some text.</p>" + unit * (1_000_000 // len(unit))
    start = time.process_time()
    assert html_text.main_text(page).startswith("Some text.")
    assert time.process_time() - start < 10


def test_unclosed_tags_end_at_the_next():
    page = "<article><p>One <b two</p><p title='a > b'>Three</p><p>4 < 5</p></article>"
    assert html_text.main_text(page) == "One\nThree\n4 < 5"


def test_rare_languages_are_sampled_whole():
    rates = language_id.sampling_rates({"en": 10**12, "fr": 50_000, "ga": 300}, 20_000)
    assert rates["ga"] == 1 and rates["fr"] * 50_000 == pytest.approx(9_850) and rates["en"] * 10**12 == pytest.approx(9_850)
    assert language_id.sampling_rates({"en": 5, "fr": 5}, 10) == {"en": 1, "fr": 1}


def test_a_rare_language_is_learnt_from_a_small_sample(spark):
    # Made-up sentences, numbered so that no two are equal.
    texts = [(f"the weather is good today number {i}", "en") for i in range(3000)] + [(f"tá an aimsir go maith inniu uimhir {i}", "ga") for i in range(20)]
    model = language_id.fit(spark.createDataFrame(texts, "text string, lang string"), train_docs=100)
    assert language_id.Scorer(model).predict("tá sé go maith")[0] == "ga"
    assert model[(model.kind == 0) & (model.gram == "weather")]["n"].iloc[0] < 150
