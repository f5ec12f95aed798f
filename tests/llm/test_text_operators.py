"""Text operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from meterline.llm.bag_signatures import bag, signatures, similarity
from meterline.llm.components import connected_components
from meterline.llm.cross_entropy import cross_entropy_difference
from meterline.llm.decontamination import benchmark_overlaps, drop_contaminated
from meterline.llm.host_quality import MEASURES, judge_documents
from meterline.llm.license_notices import find_notices
from meterline.llm.mixing import mix_sources
from meterline.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from meterline.llm.passage_classifier import score_documents
from meterline.llm.repeated_passages import remove_repeated_passages
from meterline.llm.site_templates import extract_main_text, main_text
from meterline.llm.url_filter import Rule, judge_urls

# Every helper column that the operators use inside must not clash with these.
SCHEMA = "doc_id long, text string, source string, id string, lone long, n_words string, row string"


def _prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(n)]


def _texts() -> dict[int, str | None]:
    base = _prose(1, 300)
    changed = list(base)
    changed[150] = "other"
    return {
        1: " ".join(base),
        2: "\n".join(changed),
        3: " ".join(base),
        4: " ".join(_prose(2, 90) + base[40:75] + _prose(3, 60)),
        5: " ".join(_prose(4, 25) * 6),
        6: None,
        7: "",
        8: " \n\t ",
        9: "one two",
        10: " ".join(_prose(6, 30_000)),
        11: " ".join(f"{w}###" for w in _prose(7, 120)),
        12: "\n".join(["same line here"] * 5 + [" ".join(_prose(8, 70))]),
    }


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 4 else f"s{i % 3}", "x", None, "y", "z") for i, t in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_signatures_estimate_weighted_overlap():
    one, two = _prose(1, 400), _prose(1, 400)
    two[100:130] = _prose(9, 30)
    bags = [bag(" ".join(w + w[:200]).encode()) for w in (one, two)]
    times = signatures(bags, 4000)
    assert np.isfinite(times).all()
    assert abs((times[0] == times[1]).mean() - similarity(*bags)) < 0.04


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_near_duplicates_match_all_pairs(docs, no_docs):
    texts = _texts()
    bags = {i: bag((t or "").encode()) for i, t in texts.items()}
    want = {i: min([j for j in texts if similarity(bags[i], bags[j]) >= 0.8] + [i]) for i in texts}
    repeated = docs.union(docs.where("doc_id = 3"))
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(repeated).collect()} == want
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {i for i in texts if want[i] == i}
    assert near_duplicate_classes(no_docs).count() == 0


def test_pairs_among_texts_that_share_most_words(spark):
    # Any two texts are too little alike, but for pairs that share some words of their own.
    shared, rows = _prose(1, 265), {i: _prose(1000 + i, 37) for i in range(1500)}
    for i in range(60):
        rows[1499 - i][:13] = rows[i][:13]
    texts = [(i, " ".join(shared + own)) for i, own in rows.items()]
    bags = [bag(text.encode()) for _, text in texts[:2] + texts[-1:]]
    assert similarity(bags[0], bags[1]) < 0.8 <= similarity(bags[0], bags[2])
    found = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: min(i, 1499 - i) if i > 1439 else i for i in rows}


def test_large_group_of_near_copies_stays_together(spark):
    base, rows = _prose(1, 200), []
    for i in range(700):
        copy = list(base)
        copy[i % 200] = f"word{i}"
        rows.append((i, " ".join(copy)))
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in classes.collect()} == {0}


def test_links_hidden_among_texts_nearly_as_alike_are_found(spark):
    # Made-up texts: any two fall just short of the wanted similarity, and pairs just reach it.
    shared, rows = _prose(1, 265), {i: _prose(1000 + i, 33) for i in range(300)}
    for i in range(100):
        rows[299 - i][:2] = rows[i][:2]
    texts = [(i, " ".join(shared + own)) for i, own in rows.items()]
    bags, want = [bag(text.encode()) for _, text in texts], list(rows)
    for i in rows:
        for j in range(i):
            if want[i] != want[j] and similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert 150 < len(set(want)) < 201
    found = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(want))


@pytest.mark.parametrize("width", [1, 3, 20])
def test_repeated_passages_match_brute_force(docs, no_docs, width):
    seen, want = set(), {}
    for i, text in sorted(_texts().items()):
        found = _words(text)
        gone = [False] * len(found)
        for p in range(len(found) - width + 1):
            window = tuple(found[p : p + width])
            if window in seen:
                gone[p : p + width] = [True] * width
            seen.add(window)
        want[i] = (len(found), sum(gone), [w for w, g in zip(found, gone) if not g])
    rows = remove_repeated_passages(docs, width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, _words(r.text)) for r in rows} == want
    assert {r.doc_id: r.text for r in rows if not r.n_removed} == {i: t for i, t in _texts().items() if not want[i][1]}
    assert remove_repeated_passages(no_docs, width).count() == 0


def test_document_measures_match_brute_force(docs, no_docs):
    for row in judge_documents(docs).collect():
        text = row.text or ""
        found = _words(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if _words(line)]
        want = (
            len(found),
            sum(map(len, found)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(covered),
        )
        assert tuple(row[m] for m in MEASURES) == want
        assert row.base_failed == (len(found) < 50 or 2 * len(covered) > len(found))
        assert not (row.base_failed and row.kept)
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == {1, 2, 3, 4, 10}
    assert judge_documents(no_docs).count() == 0


def test_bad_host_is_held_to_the_strict_limit(spark):
    def text(seed: int, marks: int) -> str:
        return " ".join(w + "#" * (k < marks) for k, w in enumerate(_prose(seed, 100)))

    rows = [(i, text(i, 30), "bad") for i in range(40)] + [(i, text(i, 0), "good") for i in range(40, 120)]
    rows += [(200, text(200, 7), "bad"), (201, text(201, 7), "good"), (202, text(202, 0), "bad")]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.kept for r in judged.where("doc_id >= 200").collect()} == {200: False, 201: True, 202: True}


def test_mix_meets_targets(spark, no_docs):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "silent"), (5000, None, "silent")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    level, weights = 0.0, {"a": 5, "b": 2, "c": 1, "silent": 5, None: 2}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(2 * sizes[s], level * w) for s, w in weights.items()) < 1.5 * sum(sizes.values()):
            low = level
        else:
            high = level
    for source, weight in weights.items():
        assert target[source] == pytest.approx(min(2 * sizes[source], level * weight), abs=1e-3)
        assert abs(taken[source] - target[source]) <= 120
    assert mix_sources(no_docs).count() == 0


def test_benchmark_passages_are_found_despite_substitutions(spark, docs, no_docs):
    item = _prose(50, 30)
    changed = list(item)
    changed[4] = changed[11] = changed[12] = changed[23] = "else"
    texts = {
        1: " ".join(_prose(51, 40) + item + _prose(52, 9)),
        2: " ".join(_prose(53, 40) + [w.upper() + "," for w in changed]),
        3: " ".join(item[:15]),
        4: " ".join(item[:8] + _prose(54, 80)),
        5: " ".join(reversed(item)),
        6: None,
    }
    source = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.first_word, r.n_words, r.n_equal) for r in benchmark_overlaps(source, benchmark).collect()}
    assert found == {1: (0, 40, 30, 30), 2: (0, 40, 30, 26), 3: (0, 0, 15, 15)}
    assert {r.doc_id for r in drop_contaminated(source, benchmark).collect()} == {4, 5, 6}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_overlaps(no_docs, benchmark).count() == 0


@pytest.mark.parametrize("size", [5, 7, 10, 13])
def test_short_benchmark_items_are_found_whichever_words_are_replaced(spark, size):
    item, rows = _prose(60, size), []
    for first in range(size):
        for second in range(first, size):
            changed = [f"else{i}" if i in (first, second) else w for i, w in enumerate(item)]
            rows.append((100 * first + second, " ".join(_prose(61, 9) + changed + _prose(62, 9))))
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words) for r in benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {i: (9, size) for i, _ in rows if size >= 10 or i % 101 == 0}


def test_texts_like_the_target_score_lower(spark, docs, no_docs):
    rows = [(i, " ".join(_prose(i, 50))) for i in range(20)] + [(100 + i, "xyz zyx " * 40) for i in range(20)] + [(900, None)]
    source = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(10)], "doc_id long")
    scores = {r.doc_id: r.score for r in cross_entropy_difference(source, target).collect()}
    assert max(scores[i] for i in range(20)) < min(scores[100 + i] for i in range(20))
    assert scores[900] is None
    assert cross_entropy_difference(no_docs, target).count() == 0
    assert cross_entropy_difference(docs, target.limit(0)).count() == docs.count()


@pytest.mark.parametrize("batch, part_words", [(16_000_000, 16_000_000), (300, 20)])
def test_likeness_matches_counting_words_and_pairs(docs, monkeypatch, batch, part_words):
    monkeypatch.setattr("meterline.llm.cross_entropy.BATCH", batch)
    monkeypatch.setattr("meterline.llm.cross_entropy.PART_WORDS", part_words)
    found = {i: (t or "").lower().split() for i, t in _texts().items()}
    target = {1, 2, 9, 12}

    def loss(own: int, others: list[int]) -> float:
        words, pairs = Counter(), Counter()
        for i in others:
            words.update([None, *found[i]])
            pairs.update(zip([None, *found[i]], found[i]))
        total, size = sum(words.values()) - words[None], len(set().union(*found.values()))
        losses = [
            -np.log((pairs[a, b] + 10 * (words[b] + 0.1) / (total + 0.1 * size)) / (words[a] + 10))
            for a, b in zip([None, *found[own]], found[own])
        ]
        return sum(losses) / len(losses)

    rows = cross_entropy_difference(docs, docs.where(docs.doc_id.isin(*target)).select("doc_id")).collect()
    assert {r.doc_id: r.n_chars for r in rows} == {i: len(t or "") for i, t in _texts().items()}
    for r in rows:
        if found[r.doc_id]:
            mine, all_ = ([i for i in ids if i != r.doc_id and found[i]] for ids in (target, found))
            assert r.score == pytest.approx(loss(r.doc_id, mine) - loss(r.doc_id, all_), abs=1e-9)
        else:
            assert r.score is None


def test_likeness_tells_wording_not_spelling(spark):
    rng = random.Random(5)
    topics = (["stone", "notes", "onset"], ["tones", "seton", "steno"])
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=60))) for i in range(40)]
    target = spark.createDataFrame([(i,) for i in range(0, 20, 2)], "doc_id long")
    scores = cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string"), target).collect()
    assert all((r.score < 0) == (r.doc_id % 2 == 0) for r in scores)


def test_classifier_separates_held_out_documents(spark, docs, no_docs):
    rows = [(i, " ".join(w + ("$%" if i % 2 else "") for w in _prose(i, 60 + 5 * i))) for i in range(120)]
    source = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(900, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_documents(source, labels, "quality").collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 120))
    assert 0 <= scores[900] <= 1 and scores[900] == scores[901]
    assert {r.score for r in score_documents(docs, labels.limit(0), "quality").collect()} == {0.5}
    assert score_documents(no_docs, labels, "quality").count() == 0


def test_notices_are_found_with_edits(spark, no_docs):
    texts = {
        1: "Released under the MIT License. See the MIT license!",
        2: "code under the GNU Genral Public Licence, version 3",
        3: "the summit license of cc bye",
        4: None,
        5: "",
    }
    found = {r.doc_id: r for r in find_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [(p.label, p.first_word, p.edits) for p in found[1].places] == [("mit", 0, 0), ("mit", 3, 0), ("mit", 7, 0)]
    assert [(p.label, p.first_word, p.edits) for p in found[2].places] == [("gpl", 3, 2)]
    assert not found[3].places and not found[4].places and found[5].n_words == 0
    assert find_notices(no_docs).count() == 0


def test_short_license_names_are_found_with_an_edit(spark):
    texts = {1: "under the MIT Licence", 2: "the Apache Licence applies", 3: "a kit license", 4: "MIT License"}
    found = find_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    places = {r.doc_id: [(p.label, p.first_word, p.last_word, p.edits) for p in r.places] for r in found}
    assert places == {1: [("mit", 2, 3, 1)], 2: [("apache", 1, 2, 1)], 3: [], 4: [("mit", 0, 1, 0)]}


def test_page_keeps_the_article_only(spark):
    head = "<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>menu</li></ul></nav>"
    pages = [
        (0, "http://a.org/0", head + "<div class='box'>every page</div><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four"),
        (1, "http://b.org/1", "<body><div class=\"cookie-notice\">x</div><p>plain</p><form>y</form><!-- z --><p>text &lt;"),
        (2, None, None),
        (3, "nowhere", ""),
    ]
    pages += [(i, f"http://c.org/{i}", f"<body><div>recurring</div><p>page {i}</p><div>own {i}</div></body>") for i in range(10, 20)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {0: "A & B\none two three\nfour", 1: "plain\ntext <", 2: "", 3: ""}
    assert found == want | {i: f"page {i}\nown {i}" for i in range(10, 20)}


def test_copies_of_a_page_do_not_make_its_content_template(spark):
    page = "<body><div>site</div><article><div>{}</div><ul><li>share this</li></ul></article></body>"
    pages = [(i, f"http://a.org/{i}", page.format(f"story {max(i, 9)}")) for i in range(20)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"story {max(i, 9)}" for i in range(20)}


@pytest.mark.parametrize(
    "html, want",
    [
        ("<html class='menu'><body class='has-sidebar widget'><p>text</p></body></html>", "text"),
        ("<h2 id='comments'>Heading</h2><p id='notice'>text</p>", "Heading\ntext"),
        ("<div class='widget'>top<article class='share'>text</article></div>", "text"),
        ("<div class='notice-period' data-id='menu'>text</div>", "text"),
        ("<article>story</article><div id='comments'><li class='comment'><article class='comment-body'>mine</article></div>", "story"),
        ("<article>story<section class='comments-list'><article>mine</article></section><p>end</article>", "story\nend"),
        ("<article>story</article><article class='comment'>mine</article>", "story"),
        ("<div class='related-posts'><article>other</article></div><main><article>story</article></main>", "story"),
        ("<main><div class='banner'><article>story</article></div></main>", "story"),
        ("<article class='comment'>an opinion</article>", "an opinion"),
        ("<header>site</header><article><header class='header'><h1>Title</h1></header><p>text</article>", "Title\ntext"),
        ("<div class='cookie-banner-wrap'>accept</div><p>text</p>", "text"),
        ("<div class='wide sidebar'>links</div><p class='ad'>buy</p><div id=menu>home</div><p>text</p>", "text"),
    ],
)
def test_names_drop_only_what_they_name(html, want):
    assert main_text(html) == want


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    rules = (Rule("com/", "allow"), Rule("spam.com/", "block"), Rule("spam.com/ok/", "allow"))
    urls = {
        1: "http://X.Spam.com/a?b",
        2: "http://spam.com/ok/1",
        3: "https://notspam.com/#x",
        4: "http://other.org/path",
        5: None,
        6: "no scheme",
        7: "http://com",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found[1] == ("x.spam.com", "/a", "spam.com/", "block")
    assert found[2] == ("spam.com", "/ok/1", "spam.com/ok/", "allow")
    assert found[3] == ("notspam.com", "/", "com/", "allow")
    assert found[4][:3] == ("other.org", "/path", None) and found[4][3] in ("allow", "block")
    assert found[5][:3] == found[6][:3] == ("", "", None)
    assert found[7][:3] == ("com", "", None)
    assert {r.verdict for r in judge_urls(pages, ()).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_trees_judge_hosts_of_a_rule_left_out(spark):
    """Made-up hosts: the blocked ones are spelled with digits and hyphens, under every suffix."""
    bad = [f"win-{i}{i + 3}-bets{i}.{suffix}" for i in range(4) for suffix in ("com", "net", "org")]
    good = [f"{name}.{suffix}" for name in ("garden", "libraries", "museum", "weather") for suffix in ("com", "net", "org")]
    urls = [(f"http://{host}/{path}/{n}", host in bad) for host in bad + good for path in ("en", "news") for n in range(5)]
    rules = tuple(Rule(f"{host}/", "block" if host in bad else "allow") for host in bad + good)
    left_out = {bad[1], bad[5], good[1], good[5]}
    kept = tuple(rule for rule in rules if rule.prefix[:-1] not in left_out)
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(urls)], "page_id long, url string")
    judged = judge_urls(pages, kept).where("rule IS NULL").collect()
    assert len(judged) == 40
    assert sum((r.verdict == "block") == urls[r.page_id][1] for r in judged) >= 36


def test_path_rules_say_nothing_of_the_suffix(spark):
    """Two paths of one suffix are blocked; its other pages look like the allowed ones."""
    rules = (Rule("com/", "allow"), Rule("net/es/", "block"), Rule("net/fr/", "block"))
    urls = [f"http://site{i % 7}.{suffix}/{lang}/{i}" for i in range(60) for suffix in ("com", "net") for lang in ("de", "es", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge_urls(pages, rules).where("rule IS NULL").collect()
    assert len(judged) == 60
    assert all(r.blocked < 0.9 for r in judged)
