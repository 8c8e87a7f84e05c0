"""Text operators on small rows: nulls, ties, repeated rows, empty tables, clashing columns, hot groups."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenflow.llm import decontaminate, extraction, fingerprints, language, licenses, mixing, neardup, quality, secrets, urls
from tests.llm import models

DOCS = "doc_id long, text string, lang string, source string, score string, secrets string, slot string, n_words string, fingerprint string"
ODD = [(1, None, None, None), (1, None, None, None), (None, "", "en", "a"), (2, "\x00 \n", "en", "a"), (3, "x" * 300_000, "de", "b"), (3, "word " * 60_000, "de", "b"), (4, "1234 5678", None, "b")]


@pytest.fixture(params=["odd", "empty"])
def docs(request, spark):
    rows = [(*r, "s", "s", "s", "s", "s") for r in ODD] if request.param == "odd" else []
    return spark.createDataFrame(rows, DOCS)


def test_every_operator_takes_odd_rows(spark, docs):
    rows = docs.count()
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1), (3, 0)], "doc_id long, quality int")
    items = spark.createDataFrame([(None, "a b"), (1, None), (2, ""), (2, "word word"), (2, "word word")], "item_id long, text string")
    results = [
        language.identify_language(docs, language.fit_language_model(docs)),
        licenses.scan_licenses(docs),
        quality.score_quality(docs, quality.fit_quality_model(docs, labels)),
        mixing.mix_sources(docs),
        neardup.find_near_duplicates(docs),
        decontaminate.find_contamination(docs, items),
        secrets.scan_secrets(docs),
        secrets.redact_secrets(docs),
        fingerprints.fingerprint_texts(docs),
        fingerprints.compare_with_next(docs),
    ]
    for result in results:
        assert len(set(map(str.lower, result.columns))) == len(result.columns)
        assert len(result.collect()) == rows


def test_near_copies_in_a_group_too_large_for_one_place(spark):
    draw = random.Random(3)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(150):
        own = list(base)
        for _ in range(draw.randrange(4)):
            own[draw.randrange(60)] = f"x{draw.randrange(1000)}"
        texts.append(" ".join(own))
    texts += [" ".join(f"y{draw.randrange(10**6)}" for _ in range(60)) for _ in range(50)]
    rows = list(enumerate(texts))
    found = neardup.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, threshold=85, node_limit=40, sets_at_once=30)
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(models.near_duplicates(rows, 3, 85))


def test_one_row_stays_of_each_group(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text, "a"), (5, text, "a"), (None, text, "b"), (7, text + " z", "c"), (8, None, "d"), (9, "other words", "e")]
    kept = neardup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, more string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [5, 8, 9]


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 3.0, None: 1.0}, {"a": 1.0, "b": 1.0, "c": 1.0}, {"large": 1e6, "tiny": 1.0, "other": 2e5}, {str(k): 1.0 + k % 7 for k in range(40)}, {"only": 2.0}], ids=range(5))
def test_schedule_stays_within_a_block_of_every_exact_share(weights):
    length, total = 200_000, sum(weights.values())
    slots = mixing.schedule(mixing.exact_shares(weights), {s: int(length * w / total) for s, w in weights.items()})
    assert len({slot for own in slots.values() for slot in own}) == sum(map(len, slots.values()))
    for source, own in slots.items():
        # Before and after each of its blocks, the source is within one block of its share.
        share, at, served = weights[source] / total, np.array(own), np.arange(len(own))
        assert np.all(np.abs(served - share * at) < 1 + 1e-6) and np.all(np.abs(served + 1 - share * (at + 1)) < 1 + 1e-6)


def test_thousands_of_sources(spark):
    rows = [(k, "t" * (1 + k % 50), f"s{k % 5_000}") for k in range(12_000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=40).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(12_000))
    assert len({(r["source"], r["block"]) for r in mixed}) == len({r["slot"] for r in mixed})


def test_mixture_packs_each_source_into_whole_blocks(spark):
    rows = [(k, "t" * (1 + k % 90), "hot" if k % 3 else f"s{k % 5}") for k in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=500, rows_per_part=50).collect()
    for source in {r["source"] for r in mixed}:
        own = sorted((r["block"] * 500 + r["place"], len(r["text"])) for r in mixed if r["source"] == source)
        assert [start for start, _ in own] == np.r_[0, np.cumsum([size for _, size in own])][:-1].tolist()
    with pytest.raises(ValueError, match="without a weight"):
        mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"hot": 1.0})


def test_benchmark_in_several_parts_and_short_items(spark):
    items = [(k, " ".join(f"{c}{k}" for c in "abcdefghijklmnopq"[: 1 + k])) for k in range(16)]
    texts = [(k, f"lead {items[k][1]} tail {items[(k * 7) % 16][1]}") for k in range(16)]
    found = decontaminate.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), part_words=20)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["hit_items"])) for r in found.collect()} == {k: models.contamination(t, items) for k, t in texts}


def test_benchmark_items_without_an_id_count_as_hits(spark):
    items = [(None, "a b c"), (1, "x y")]
    texts = [(1, "a b c d"), (2, "x y a b c"), (3, "a b")]
    for part_words in (2, 100):
        found = decontaminate.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), part_words=part_words)
        assert {r["doc_id"]: (r["n_hit"], r["hit_items"], r["contaminated"]) for r in found.collect()} == {1: (3, [], True), 2: (5, ["1"], True), 3: (0, [], False)}


def test_every_language_is_learned(spark):
    # More labels than the model has landmarks, each with letters of its own.
    rows = [(f"l{k:03}", " ".join(chr(0x4E00 + 9 * k + (i * j) % 9) * 2 for i in range(1, 9))) for k in range(230) for j in (1, 2, 4)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = language.identify_language(docs, language.fit_language_model(docs)).select("lang", "lang_pred").collect()
    assert len({r["lang_pred"] for r in found}) > 220
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.95 * len(found)

def test_weak_parts_need_a_partner():
    # Made-up credentials.
    key, access = "wJalrXUtnFEMIbK7MDENGbPxRfiCYEXAMPLEKEY0", "AKIA" + "ABCDEFGHIJKLMNOP"
    assert [p.kind for p in secrets.link_parts(secrets.find_parts(f"{access} {key}"), 500)] == ["key"]
    assert secrets.link_parts(secrets.find_parts(f"{access} {'.' * 600} {key}"), 500) == []
    assert secrets.link_parts(secrets.find_parts(key), 500) == []
    assert [p.kind for p in secrets.link_parts(secrets.find_parts("mysql://db.example user=bob pwd=abc123"), 500)] == ["login", "login"]


def test_prose_and_code_near_links_are_no_secrets():
    for text in (
        "See https://example.com/docs for more. token = next_token(stream)",
        "The user: Everyone who reads https://example.com/a, login: optional, password: forgotten",
        "mysql://db.example holds the data. The user: Everyone",
        "ssh://host.example token = next_token(stream), user = current_user(session)",
    ):
        assert secrets.link_parts(secrets.find_parts(text), 500) == []
    # Made-up credentials.
    text = "https://bob@files.example/x user: bob, pass: abc123"
    assert [text[p.start : p.end] for p in secrets.link_parts(secrets.find_parts(text), 500)] == ["bob", "abc123"]


def test_links_are_those_of_all_pairs():
    draw = random.Random(6)
    words = ["user=bob ", "pwd=abc123 ", "mysql://db.example ", "AKIA" + "Z" * 16 + " ", "k" * 39 + "9 ", "text " * 4]  # made-up credentials
    for _ in range(300):
        parts = secrets.find_parts("".join(draw.choice(words) for _ in range(12)))
        near = lambda part, other: any(max(part.start, p.start) - min(part.end, p.end) <= 30 for p in parts.get(other, []))
        expected = [p for kind, others in secrets.COMPLEMENTS.items() for p in parts.get(kind, []) if all(near(p, other) for other in others)]
        assert secrets.link_parts(parts, 30) == sorted(expected, key=lambda p: p.start)


@pytest.mark.parametrize("value", ["abc123", "p@ss$w0rd!", "abcdefghijkl$mnop", "x$" * 60, '"two words, one; secret"'])
@pytest.mark.parametrize("name", ["password", "DB_PASSWORD", "passwd", "secret", "token", "api_key", "pwd"])
def test_whole_weak_passwords_are_found_near_an_endpoint(name, value):
    # Made-up credentials.
    text = f"mysql://db.example user=bob {name}={value} end"
    found = secrets.find_parts(text)
    hidden = {k for p in secrets.link_parts(found, 500) + found["assign"] for k in range(p.start, p.end)}
    start = text.index(value)
    assert {k for k in range(start, start + len(value)) if text[k] != '"'} <= hidden and text.index(" end") not in hidden
    assert secrets.link_parts(secrets.find_parts(f"{name}={value}"), 500) == []


def test_masking_leaves_the_rest(spark):
    # Made-up credentials.
    rows = [(1, 'ä token = "0123456789abcdef0123" end'), (2, "plain"), (3, None)]
    found = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 'ä [REDACTED]" end', 2: "plain", 3: None}


def test_notices_with_changed_words_are_recognised(spark):
    text = "Intro. Redistribution and use in source and (or) binary forms, with or without modification, are permitted"
    found = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, "redistribution of binary forms")], "doc_id long, text string")).collect()
    assert {r["doc_id"]: [s["label"] for s in r["spans"]] for r in found} == {1: ["bsd"], 2: []}


def test_notices_of_related_licences_are_told_apart(spark):
    gpl = "You may redistribute it and/or modify it under the terms of the GNU {}General Public License"
    texts = {
        "Licensed under CC BY 4.0": {"cc-by"},
        "Licensed under CC BY-NC 4.0": {"cc-by-nc"},
        "Licensed under CC BY-SA 4.0": {"cc-by-sa"},
        "Licensed under CC BY-ND 4.0": set(),
        "4 0 by 4, cc by, under cc, licensed under": set(),
        "under cc by under cc by 4": set(),
        gpl.format(""): {"gpl"},
        gpl.format("Lesser "): {"lgpl"},
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), phrases={}).collect()
    assert {r["doc_id"]: {s["label"] for s in r["spans"]} for r in found} == dict(enumerate(texts.values()))


def test_fingerprints_add_up_over_paragraphs():
    whole, first, second, swapped = (fingerprints.fingerprint([t]) for t in ("one two three\nfour five", "one two three", "four five", "four five\n\none two three"))
    assert (first.identity + second.identity == whole.identity).all() and (first.wording + second.wording == whole.wording).all()
    assert whole.hex() == swapped.hex() and fingerprints.likeness(whole, swapped)[0] == 1


def test_texts_are_compared_with_the_next_one_across_ranges(spark):
    texts = [" ".join(f"w{k}x{j}" for j in range(10)) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(fingerprints.order_ranges(docs, "doc_id", 8)) >= 4
    half = [len(t) // 2 for t in texts]
    edited = {k: models.sha(t[: len(t) - half[k]] + texts[k - 1][: half[k]]) for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["edited_sha256"] for r in fingerprints.compare_with_next(docs, rows_per_range=8).collect()} == edited


def test_article_without_semantic_elements():
    page = """<body><div id="top-menu"><a href=/>Home</a> <a href=/n>News</a></div><div><div class="story"><h2>A &lt;title&gt;</h2>
    <p>First, a paragraph of   some length, with commas, that reads like prose.<p>Second paragraph, again with a comma or two, and <a href=x>a link</a>.</div>
    <div class="comments"><p>Nice, really nice, thanks for this, I liked it a lot, dear author.</p></div></div><form><p>Your mail, please, here</p></form></body>"""
    assert extraction.main_text(page) == "A <title>\nFirst, a paragraph of some length, with commas, that reads like prose.\nSecond paragraph, again with a comma or two, and a link."
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<p></p>") == ""


def test_title_lead_and_short_sections_beside_the_longest_part_stay():
    long = "".join(f"<p>Paragraph {k} of the story, with commas, and some more words to read.</p>" for k in range(20))
    links = "<div><a href=/a>One</a> <a href=/b>Two</a></div>"
    for page in (
        f"<body>{links}<div><h1>Title</h1><p>Lead</p><div>{long}</div><div><p>Short end.</p></div></div></body>",
        f"<body>{links}<div><h1>Title</h1><div><p>Lead</p><div><div>{long}</div></div><section>Short end.</section></div></div></body>",
        f"<body>{links}<main><h1>Title</h1><p>Lead</p><article>{long}</article><p>Short end.</p></main></body>",
    ):
        found = extraction.main_text(page).split("\n")
        assert (found[:2], len(found), found[-1]) == (["Title", "Lead"], 23, "Short end.")


PROSE = [f"Paragraph {k} of the story, with commas, and some more words to read." for k in range(4)]
MARKUP = "".join(f"<p>{text}</p>" for text in PROSE)


@pytest.mark.parametrize(
    ("page", "before", "after"),
    [
        (f'<div class="layout no-sidebar"><h1>Title</h1>{MARKUP}</div><div class="sidebar"><p>Aside, with words.</p></div>', ["Title"], []),
        (f'<div id="has-nav">{MARKUP}</div><div class="main-nav">Menu</div>', [], []),
        (f'<form action="/"><h1>Title</h1>{MARKUP}<input><button>Send</button></form><footer>Imprint</footer>', ["Title"], []),
        (f'<article><header class="entry-header"><h1>Title</h1></header>{MARKUP}<ul><li><a href=1>First source</a><li><a href=2>Second source</a></ul></article>', ["Title"], ["First source", "Second source"]),
        (f'<article>{MARKUP}</article><div class="comments">{3 * MARKUP}</div><form><p>Your mail, please.</p></form>', [], []),
        (f'<div class="cookie-notice"><p>We use cookies, and more.</p></div><div>{MARKUP}</div>', [], []),
    ],
    ids=["layout class", "layout id", "form around the page", "title and links in the article", "long comments", "notice"],
)
def test_common_layouts_keep_the_whole_article(page, before, after):
    assert extraction.main_text(f"<html><body>{page}</body></html>").split("\n") == [*before, *PROSE, *after]


def test_time_does_not_grow_with_the_depth_of_a_page():
    start = time.process_time()
    assert extraction.main_text("<div>" * 50_000 + "<p>Text, here.</p>") == "Text, here."
    assert time.process_time() - start < 5


@pytest.mark.parametrize("body", ["<body><p>Some text, here.</p></body>", "<p>Some text, here.", "Some text, here."])
def test_head_without_end_tag(body):
    assert extraction.main_text(f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{body}") == "Some text, here."


def test_bad_hosts_are_blocked_and_unknown_ones_borrow(spark):
    pages = [(k, f"http://{'bad' if k % 2 else 'good'}.x.org/{k}") for k in range(200)] + [(900, "http://new.x.org/"), (901, None), (902, "no host")]
    outcomes = [(k, k % 2) for k in range(100)]
    judged = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad int"), {})
    assert {r["host"]: r["verdict"] for r in judged.select("host", "verdict").distinct().collect()} == {"bad.x.org": "block", "good.x.org": "allow", "new.x.org": "allow", "": "allow"}
    none = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame([], "page_id long, bad int"), {})
    assert none.where(F.col("verdict") == "block").isEmpty()


def test_hosts_without_labels_are_judged_by_their_domain_or_suffix(spark):
    labelled = [(k, f"http://h{k % 40}.{'bad' if k % 2 else 'good'}.{'com' if k % 4 < 2 else 'org'}/{k}") for k in range(2000)]
    labelled += [(k, f"http://www.d{k % 50}.spam/") for k in range(2000, 3000)]
    new = {"new.bad.com": "block", "new.good.com": "allow", "new.spam": "block", "new.other": "allow"}
    pages = labelled + [(9000 + k, f"http://{host}/") for k, host in enumerate(new)]
    outcomes = [(k, int("bad" in url or "spam" in url)) for k, url in labelled]
    judged = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad int"), {})
    assert {r["host"]: r["verdict"] for r in judged.where("page_id >= 9000").collect()} == new
