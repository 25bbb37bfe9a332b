"""The text operators against brute-force versions, on small rows built here.

All texts are invented for the tests, among them odd ones: NULL, empty, very
long, repeated, and rows with columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import (
    chat_windows,
    exact_dedup,
    mixing,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    repeated_spans,
    shingle_join,
    url_templates,
)
from blotter.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string, digest int, place int"


def _texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{rng.randrange(400)}é" if n % 9 else f"W{n}" for n in range(700)]
    base = [" ".join(rng.choices(words, k=rng.choice((3, 60, 90, 200)))) for _ in range(24)]
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in text.split()) for text in base[:12]]
    return [*base, *near, base[0], base[1] + " \n", base[2].replace(" ", "  "), None, "", " \t\n", "one", "one", "one two three",
            "x" * 120_000, "same line of words here\n" * 40, base[3] + "\n" + base[4], base[5][20:] + " tail of its own"]


@pytest.fixture(scope="module")
def rows():
    return [(None if n == 7 else n, text, None if n % 5 == 0 else "en", None if n % 7 == 0 else f"s{n % 3}", 1, "k", 2, 3)
            for n, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3).cache()


def _by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("counters", [2, 1000])
def test_exact_copies_keep_the_longest_original(docs, rows, counters):
    found = exact_dedup.exact_copies(docs, counters=counters).collect()
    groups: dict[str, list] = {}
    for row in [*rows, rows[9]]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), []).append(row)
    assert len(found) == len(rows) + 1 and sum(r["kept"] for r in found) == len(groups)
    keep = {hashlib.sha256(text.encode()).hexdigest(): (min(g, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0]))[0], len(g))
            for text, g in groups.items()}
    assert all((r["keep_id"], r["group_size"]) == keep[r["text_sha256"]] for r in found)
    assert exact_dedup.without_exact_copies(docs).count() == len(groups)


def test_near_copies_equal_all_pairs(docs, rows):
    sets = {}
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets[row[0]] = frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()
    least = {doc: doc for doc in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = least[b] = min((n for n in (least[a], least[b]) if n is not None), default=None)
    found = _by_id(shingle_join.near_copies(docs))
    assert {doc: (r["n_shingles"], r["component_id"]) for doc, r in found.items()} == {
        doc: (len(sets[doc]), least[doc]) for doc in sets}


def test_parity_maps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 40, 900) * 20:
        both, left, right = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (size, size // 3, size // 5))
        maps = [np.array(shingle_join.parity_map(np.append(both, own))) for own in (left, right)]
        assert shingle_join.bits_apart(*maps) <= len(left) + len(right)


@pytest.mark.parametrize("blocks", [False, True])
def test_near_copies_of_one_text_equal_all_pairs(spark, monkeypatch, blocks):
    if blocks:  # no links through hubs, and common shingles in blocks of twenty sets
        monkeypatch.setattr(shingle_join, "BLOCK", 20)
        monkeypatch.setattr(shingle_join, "_hub_pairs", lambda sets, _: sets.selectExpr("signature a", "signature b").limit(0))
    # a large group around one text: every copy is close to it, many are not close to each other
    rng = random.Random(8)
    base = [f"word{n}" for n in range(150)]
    texts = [[f"new{rng.random()}" if rng.random() < 0.025 else w for w in base] for _ in range(160)]
    sets = [{tuple(t[i:i + 4]) for i in range(147)} for t in texts]
    least = list(range(len(sets)))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    df = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id bigint, text string")
    found = _by_id(shingle_join.near_copies(df))
    assert [found[n]["component_id"] for n in range(len(sets))] == least and len(set(least)) > 1


def test_no_task_holds_a_group_of_near_copies(spark, monkeypatch):
    groups = [(5, 9, 5, 50), (6, 9, 5, 60), (6, 9, 5, 60), (None, 9, 5, 70), (7, 0, 7, 80), (7, 0, 7, 80), (None, 9, None, 90), (8, 9, 8, 10), (8, 9, 8, 10)]
    found = spark.createDataFrame(groups, "doc_id bigint, n_shingles bigint, component_id bigint, row_key bigint")
    monkeypatch.setattr(shingle_join, "near_copies", lambda *_: found)
    monkeypatch.setattr(shingle_join, "keep_rows", lambda _, decisions: decisions)
    decided = shingle_join.without_near_copies(found)
    assert sorted((r["row_key"], r["kept"]) for r in decided.collect()) == [
        (10, False), (10, True), (50, True), (60, False), (60, False), (70, False), (80, True), (80, True), (90, True)]
    assert "Window" not in decided._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_bytes_equal_a_scan_of_every_string(docs, rows):
    found, first = _by_id(repeated_spans.without_repeats(docs)), {}
    for row in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        text, doc = (row[1] or "").encode(), float("inf") if row[0] is None else row[0]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first.setdefault(text[i:i + 50], doc) < doc:
                gone[i:i + 50] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        got = found[row[0]]
        assert (got["n_bytes"], got["n_removed"], bytes(got["kept"])) == (len(text), gone.sum(), kept)
        assert got["n_spans"] == len(re.findall(b"\x01+", gone.tobytes()))


def test_packing_is_gapless_and_tokens_match_the_library(docs, rows):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    found = packing.packed_documents(docs).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in found}
    for row in rows:
        ids = np.array([*known.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        for n, (at, size) in enumerate(packing.cut_points(len(ids), 1024)):
            got = pieces[row[0], n]
            assert (got["start"], got["length"], got["ids_crc32"]) == (at, size, zlib.crc32(ids[at:at + size].tobytes()))
    ends = Counter()
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024


def test_underfull_sequences_of_many_tasks_are_merged(spark):
    pieces = spark.range(0, 40, numPartitions=40).select(F.lit(300).cast("bigint").alias("length"))
    packed = packing.pack(pieces, fan_in=4)
    assert packed.select("sequence_id").distinct().count() == 14
    assert packed.groupBy("sequence_id").agg(F.countDistinct("offset").alias("n"), F.count("*").alias("m")).where("n <> m").count() == 0


def test_mix_meets_its_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 4)
    sizes = [(r[0], r[3], len((r[1] or "").split()), 1.0 + (r[0] or 0) % 3) for r in rows]
    docs = spark.createDataFrame(sizes, "doc_id bigint, source string, size bigint, quality double")
    found = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    total = {s: sum(r["size"] for r in found if r["source"] == s) for s in {r["source"] for r in found}}
    left, weights, target = 1.5 * sum(total.values()), dict(zip(sorted(total, key=lambda s: (s is None, s)), (5, 2, 1, 5), strict=True)), {}
    while weights:  # deal out by weight, again and again without the sources that are full
        level = left / sum(weights.values())
        full = [s for s in weights if level * weights[s] > 2 * total[s]]
        target |= {s: 2 * total[s] for s in full} if full else {s: level * w for s, w in weights.items()}
        left -= sum(2 * total[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in full} if full else {}
    for source, goal in target.items():
        mine = [r for r in found if r["source"] == source]
        assert all(abs(r["target"] - goal) < 1e-6 and r["taken"] <= 2 * r["size"] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - goal) <= 1


def test_classifier_tells_held_out_junk_apart(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices(["river", "stone", "garden", "the", "of", "walks"], k=60)) + "." for _ in range(150)]
    junk = [" ".join(w + "###" for w in text.split()) for text in good]
    docs = spark.createDataFrame([(n, text, "h", None) for n, text in enumerate(good + junk)], "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(n, int(n < 150)) for n in range(0, 300, 3)], "doc_id bigint, quality int")
    found = _by_id(quality_classifier.classify(docs, labels))
    assert sum(found[n]["kept"] == (n < 150) for n in found if n % 3) >= 195


def test_classifier_agrees_with_labels_it_has_not_seen(spark, mid_dir):
    docs, labels = (read_table(spark, mid_dir, name) for name in ("documents", "labels"))
    judged = quality_classifier.judged_documents(docs, labels.where("doc_id % 2 = 0"))
    unseen = judged.select("doc_id", "kept").join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").collect()
    assert len(unseen) > 100 and np.mean([row.kept == bool(row.quality) for row in unseen]) > 0.97


def test_other_documents_of_a_site_decide_on_unclear_texts(spark):
    # invented texts: plain ones, junk, and one that is half of each on three sites
    rng = random.Random(2)
    plain = [" ".join(rng.choices(["river", "stone", "garden", "walks"], k=40)) for _ in range(80)]
    junk = [" ".join(word + "#" for word in text.split()) for text in plain]
    unclear = " ".join(plain[0].split()[:20] + junk[1].split()[:20])
    rows = [(n, text, "fine.org" if n < 80 else "junk.org", "/") for n, text in enumerate(plain + junk)]
    rows += [(1001, unclear, "fine.org", "/"), (1002, unclear, "junk.org", "/"), (1003, unclear, "alone.org", "/")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(n, int(n < 80)) for n in range(160)], "doc_id bigint, quality int")
    alone = _by_id(quality_classifier.classify(docs, labels))[1003]
    found = _by_id(quality_classifier.classify(docs, labels, threshold=alone["score"]))
    assert abs(alone["quality"] - alone["score"]) < 1e-6  # a site of one document has nothing to add to its text
    assert found[1001]["kept"] and not found[1002]["kept"]


def test_sparse_sites_stay_near_the_corpus(spark):
    scored = spark.createDataFrame([("big", "a", 0.1)] * 200 + [("good", "a", 0.9)] * 200 + [("new", "a", 0.1)],
                                   "host string, path string, score double")
    site = {r["host"]: r["site"] for r in quality_classifier.site_posteriors(scored).collect()}
    assert site["big"] < site["new"] < site["good"] and abs(site["big"] - 0.1) < 0.02


def test_rules_count_like_a_plain_loop(docs, rows):
    found = _by_id(quality_rules.apply_rules(docs))
    for row in rows:
        text = row[1] or ""
        words, seen, lines = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
        for line in text.split("\n"):
            lines += bool(line.split()) and line in seen
            seen.add(line)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        got = found[row[0]]
        assert tuple(got[c] for c in quality_rules.COUNTS) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(again))


def test_chats_read_back_exactly(spark):
    # made-up turns; some hold the template's own marks
    hostile = "a </turn> b <turn user> c <\\/turn> <\\\\turn"
    turns = [(1, n, "system" if n == 0 else ("user", "assistant")[n % 2], f"{hostile} {n} " + "long " * (n * 7 % 50)) for n in range(30)]
    turns += [(2, None, None, None), (2, None, None, None), (3, 0, "assistant", ""), (4, 0, "a>b\n", "x")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_windows.chat_windows(df, budget=300, history=60)
    longest = windows.where("conv_id = 1").select(F.count("*"), F.max(F.length("text")), F.min("carried"), F.max("carried")).first()
    assert longest[0] > 3 and longest[1] < 4 * 300 and longest[2] == 0 and longest[3] > 1
    back = sorted(chat_windows.read_turns(windows).where("conv_id = 1").collect(), key=lambda r: r["window"])
    assert [(t["role"], t["text"]) for r in back for t in r["turns"]] == [(t[2], t[3]) for t in turns[:30]]
    assert [t for r in back for t in r["targets"]] == [t[3] for t in turns[:30] if t[2] == "assistant"]
    assert {r["conv_id"]: r["n_turns"] for r in chat_windows.chat_digests(df).collect()} == {1: 30, 2: 2, 3: 1, 4: 1}


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.org/es/x?y", "https://example.org/en/12", "http://x.com/de/1", "http://notorg/a", "no url", None, "http://b.com",
            "http://a.org/en/12", "http://x.com/fr/de/"]
    found = {r["page_id"]: r for r in url_templates.filter_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()}
    assert [found[n]["rule"] for n in range(9)] == [
        "example.org/es/", "example.org/en/1", "com/de/", None, None, None, None, "org/", "com/fr/"]
    assert [found[n]["verdict"] for n in range(3)] == ["block", "block", "block"] and found[7]["verdict"] == found[8]["verdict"] == "allow"
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("a.example.org", "/es/x", "block")
    labelled = [(n, f"http://s.net/{'spam' if n % 2 else 'news'}/{n}", n % 2 if n < 200 else None) for n in range(240)]
    judged = url_templates.filter_urls(spark.createDataFrame(labelled, "page_id bigint, url string, bad int"), rules=()).collect()
    assert all((r["verdict"] == "block") == bool(r["page_id"] % 2) for r in judged)


def test_unrelated_hosts_do_not_flip_a_url(spark):
    # invented sites: the last two have no labelled URLs, and only one shares a path with labelled ones
    bad = [(f"http://bad{n % 9}.net/{('offers', 'win', '7')[n % 3]}/{n}", 1) for n in range(900)]
    bad += [(f"http://bad{n}.net/", 1) for n in range(9)]
    good = [(f"http://good{n % 9}.net/news/{n}", 0) for n in range(90)]
    asked = ["http://new.org/garden/1", "http://new.org/", "http://new.org/7/8", "http://other.org/win/5", "http://other.org/news/5"]
    for labelled in (bad, good, bad + good):
        rows = [(n, url, label) for n, (url, label) in enumerate([*labelled, *((url, None) for url in asked)])]
        found = {r["page_id"]: r for r in url_templates.filter_urls(
            spark.createDataFrame(rows, "page_id bigint, url string, bad int"), rules=()).collect()}
        verdicts = [found[len(labelled) + n]["verdict"] for n in range(len(asked))]
        assert verdicts == ["allow", "allow", "allow", "allow" if labelled is good else "block", "allow"]


def test_no_task_holds_the_templates_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(url_templates, "settle", lambda df: df, raising=False)
    urls = spark.createDataFrame([(1, "http://wiki.net/wiki/Some_Page")], "page_id bigint, url string")
    assert "Window" not in url_templates.filter_urls(urls)._jdf.queryExecution().optimizedPlan().toString()


def test_main_text_leaves_the_frame_out(spark):
    # an invented site whose frame repeats under a neutral name
    page = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="top">Our site</div><div class="body"><h1>Title {n}</h1>'
            '<p>Fish &amp; <b>chips</b>\n {n}<p>End<br>here</div><form>mail</form><div id="comments"><p>first!</p></div></body></html>')
    pages = [(n, "http://s.org/1", page.replace("{n}", str(n))) for n in range(12)] + [(90, None, None), (91, "http://s.org", "")]
    found = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found[3] == "Title 3\nFish & chips 3\nEnd here" and found[90] == found[91] == ""


def test_site_tree_removes_frame_without_telling_names(spark):
    # an invented site: a fixed box with the date of the day, a fixed heading inside the text, a fixed last line
    page = ('<body><div class="one"><p>All the fish of the northern sea, their weights and their prices, day by day</p><b>{n} May</b></div>'
            '<div class="two"><h1>Catch {n}</h1><p>Boat {n} came home with {n} boxes</p><h2>Weather</h2><ul><li>Wind {n}</li></ul></div>'
            '<div class="three">Printed in the harbour</div></body>')
    pages = [(n, "http://fish.org/", page.replace("{n}", str(n))) for n in range(20)]
    # the same frame around too few pages to tell
    pages += [(n, "http://few.org/", page.replace("{n}", str(n))) for n in range(100, 103)]
    found = {r["page_id"]: r["text"] for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert all(found[n] == f"Catch {n}\nBoat {n} came home with {n} boxes\nWeather\nWind {n}" for n in range(20))
    assert all(found[n].startswith("All the fish") and found[n].endswith("harbour") for n in range(100, 103))


def test_little_varying_text_among_much_fixed_text_stays(spark):
    # an invented site whose pages differ in one short line
    page = f'<body><div class="page"><h1>Lot {{n}}</h1><div class="terms">{"Sold as seen. " * 50}</div></div></body>'
    pages = [(n, "http://lots.org/", page.replace("{n}", str(n))) for n in range(15)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert all(r["text"] == f"Lot {r['page_id']}" for r in found)


def test_copies_of_a_page_keep_their_text(spark):
    # invented sites: one of equal pages, one where nine in ten are copies, both under the same frame
    page = '<body><div class="top">Our site</div><article><h1>Title {n}</h1><p>Text {n}</p></article></body>'
    pages = [(n, "http://same.org/", page.replace("{n}", "0")) for n in range(10)]
    pages += [(n, "http://most.org/", page.replace("{n}", str(max(n - 190, 0)))) for n in range(100, 200)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert len(found) == 110
    assert all(r["text"] == "Title {0}\nText {0}".format(max(r["page_id"] - 190, 0)) for r in found)


@pytest.mark.parametrize("wrapper", ['class="no-sidebar"', 'id="content-with-banner"', 'class="sidebar-layout"'])
def test_a_wrapper_named_like_frame_keeps_its_article(wrapper):
    # invented pages
    inside = '<article><p>Text</p><div id="comments"><article>first!</article></div></article><div class="sidebar">more</div>'
    assert [text for _, text in page_text.page_blocks(f"<body><div {wrapper}>{inside}</div></body>")] == ["Text"]
    assert [text for _, text in page_text.page_blocks(f"<main><div {wrapper}>{inside}</div></main>")] == ["Text"]


def test_topics_of_an_article_are_not_frame():
    page = '<article class="post category-sharing"><p>Text</p></article><article class="comment-body">first!</article>'
    assert [text for _, text in page_text.page_blocks(page)] == ["Text"]


def test_names_of_what_a_page_lacks_are_not_frame():
    assert page_text.page_blocks('<div class="page no-sidebar"><p>Text</p><div class="ad">buy</div></div>') == [
        ("/div.no.page.sidebar/p", "Text")]


def test_empty_tables_give_empty_results(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")
    for result in (exact_dedup.exact_copies(none), shingle_join.near_copies(none), repeated_spans.without_repeats(none),
                   packing.packed_documents(none), quality_rules.apply_rules(none), mixing.mixed_rows(none, labels),
                   quality_classifier.judged_documents(none, labels)):
        assert result.count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs):
    import corpus_pipeline
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(40)], "doc_id bigint, quality int")
    good = quality_classifier.good_documents(docs, labels)
    for result in (good, exact_dedup.without_exact_copies(docs), shingle_join.without_near_copies(docs), mixing.mixed_rows(docs, labels)):
        assert result.columns == docs.columns and result.count() > 0
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "best-fit packing"


def test_pages_keep_text_in_forms_open_lists_and_beside_teasers():
    # made-up pages for the test
    def texts(html):
        return [text for _, text in page_text.page_blocks(html)]

    story = "A long story that fills the page, told at some length."
    assert texts(f"<body><div><p>{story}</p></div><article>Teaser</article></body>") == [story, "Teaser"]
    assert texts(f"<body><p>Left out</p><article>{story}</article></body>") == [story]
    assert texts(f"<body><form><h1>Title</h1><p>{story}</p></form></body>") == ["Title", story]
    assert texts(f"<body><form><p>{story}</p></form></body>") == [story]
    assert texts(f"<body><p>{story}</p><form>Your mail</form></body>") == [story]
    assert texts("<ul><li>One<li class=ad>Buy<li>Two<ul><li>Inner</ul></ul><p>End") == ["One", "Two", "Inner", "End"]
    assert texts("<table><tr><td>a<td class=promo>b<td>c<tr><td>d</table>") == ["a", "c", "d"]


def test_mixing_takes_any_further_columns(spark):
    rows = [(n, f"s{n % 2}", "some words " * (n + 1), n, n, "k") for n in range(12)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, source string, text string, part int, copies int, key string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    mixed = mixing.mixed_rows(docs, labels)
    assert mixed.columns == docs.columns and all(row.part == row.doc_id and row.key == "k" for row in mixed.collect())
    assert sorted(mixed.collect()) == sorted(mixing.mixed_rows(docs.repartition(5), labels).collect())
