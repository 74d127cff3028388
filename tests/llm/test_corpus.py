"""Corpus operators on small made-up rows, against plain Python or values worked out by hand."""

import hashlib
import os
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import (
    components,
    decontamination,
    exact_dedup,
    host_trust,
    language,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    token_counts,
)

TEXT = "doc_id long, text string"
MIXED = "doc_id long, source string, text string, size string"


def prose(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def test_exact_copies_keep_the_largest_id_and_the_index_remembers(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Ab"), (2, "aB"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "ab ")], TEXT)
    index = exact_dedup.open_index(spark, str(tmp_path / "index"), buckets=4)
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs, index).collect()}
    assert {i: r["keep_id"] for i, r in found.items()} == {1: 2, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7}
    assert found[1]["text_sha256"] == hashlib.sha256(b"ab").hexdigest() and found[1]["group_size"] == 2
    assert [found[i]["kept"] for i in (1, 2, 5, 6)] == [False, True, False, True]
    again = exact_dedup.open_index(spark, str(tmp_path / "index"), buckets=4)
    later = exact_dedup.deduplicate(spark.createDataFrame([(90, "AB"), (91, "new")], TEXT), again).collect()
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in later} == {90: (2, False), 91: (91, True)}
    assert exact_dedup.exact_copies(spark, docs.limit(0)).count() == 0


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "a", "x " * 10, "?") for i in range(10)] + [(20, "b", " one\ttwo ", None), (21, None, "y " * 100, ""), (22, "c", None, "")]
    docs = spark.createDataFrame(rows, MIXED)
    mix = mixing.mix(docs).collect()
    targets = {r["source"]: r["target"] for r in mix}
    # Weights a 1, b 2, c 3, null 1; b stops at 3 x 2 words, c at none, and a and null share the other 196.
    assert targets == {"a": 98.0, "b": 6.0, "c": 0.0, None: 98.0}
    taken = {s: sum(r["taken"] for r in mix if r["source"] == s) for s in targets}
    assert taken == {"a": 98, "b": 6, "c": 0, None: 98}
    assert all(r["taken"] <= 3 * r["size"] for r in mix)
    out = mixing.repeat_documents(docs)
    assert out.columns == docs.columns
    # Documents stay whole: 98 words of a and of null are closest to 100.
    texts = [r["text"] for r in out.collect()]
    assert set(texts) == {r[2] for r in rows if r[2]} and sum(len(t.split()) for t in texts) == 206
    assert mixing.mix(docs.limit(0)).count() == 0


def near_groups(texts, percent=80):
    sets = {}
    for i, text in texts.items():
        ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(ws[k : k + 5]) for k in range(max(1, len(ws) - 4))} if ws else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    base, texts = prose(1, 90), {}
    for i in range(60):  # chains of small edits, some within the similarity and some not
        words = list(base)
        for k in range(i % 5):
            words[random.Random(i * 7 + k).randrange(90)] = f"e{i}{k}"
        texts[i] = " ".join(words)
    shared = " ".join(prose(2, 30))
    texts |= {100 + i: f"{shared} {' '.join(prose(100 + i, 60))}" for i in range(20)}
    texts |= {200: None, 201: "", 202: " \n", 203: "one two", 204: "ONE  two", 205: "two one", 206: "a " * 5000, 207: "a a a a a"}
    docs = spark.createDataFrame(list(texts.items()), TEXT)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == near_groups(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_connected_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 30)] + [(5, 3), (3, 5), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {3: 3, 5: 3}


def test_leaks_are_found_and_clean_documents_are_not(spark):
    items = {1: prose(5, 30), 2: prose(6, 60), 3: ["tiny", "item"]}
    edited = items[2][:40] + ["edit"] + items[2][41:]
    rows = [
        (1, " ".join(prose(7, 50) + items[1] + prose(8, 50)).upper()),
        (2, "\n".join(edited)),
        (3, " ".join(prose(9, 400))),
        (4, None),
        (5, " ".join(items[1][:15] + prose(10, 60))),
        (6, "Tiny\nitem"),
        (7, "a tiny item here in a text"),
    ]
    benchmark = spark.createDataFrame([(i, " ".join(ws)) for i, ws in items.items()] + [(8, None), (9, " ")], "item_id long, text string")
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, TEXT), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["word_start"]) for r in leaks} == {(1, 1, 51), (2, 2, 1), (6, 3, 1)}


def test_blocks_find_every_fingerprint_within_the_radius(spark):
    draw, rows = random.Random(5), []
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    items = [(i, 30, draw.getrandbits(64)) for i in range(12)]
    for i, _, item in items:
        for distance in (0, 1, 22, 23, 24, 40):
            rows.append((len(rows), 30, signed(item ^ sum(1 << b for b in draw.sample(range(64), distance)))))
    windows = spark.createDataFrame(rows, "id long, n_words int, print long")
    prints = spark.createDataFrame([(i, n, signed(p)) for i, n, p in items], "item long, n_words int, item_print long")
    found = [(r["id"], r["item"]) for r in decontamination.near_items(windows, prints).collect()]
    apart = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert sorted(found) == sorted((w, i) for w, _, a in rows for i, _, b in items if apart(a, b) <= 23)


def test_leaks_without_their_first_or_last_words_are_found(spark):
    items = {i: prose(1000 + i, 59 + i % 3 * 70) for i in range(150)}
    rows, expected = [], set()
    for i, ws in items.items():
        missing = (len(ws) - 4) // 10  # of n shingles, n - k of n + k stay: at least 0.8
        for doc_id, part in ((i, ws[missing:]), (1000 + i, ws[:-missing])):
            rows.append((doc_id, " ".join(prose(2000 + i, 90) + part + prose(3000 + i, 90))))
            expected.add((doc_id, i))
    benchmark = spark.createDataFrame([(i, " ".join(ws)) for i, ws in items.items()], "item_id long, text string")
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, TEXT), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == expected


def test_personal_data(spark):
    # Made-up contacts for the test.
    text = "é a@b.c_d@e.f 1.2.3.4 999.1.1.1 x 4111 1111 1111 1111 +49 (30) 1234567 call (555) 123-4567"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 30000), (4, "a@b" + ".c" * 20000)], TEXT)
    found = {r["doc_id"]: r for r in personal_data.summarise(docs).collect()}
    first = found[1]
    assert [first[f"n_{k}"] for k in personal_data.KINDS] == [2, 1, 1, 1]
    base = "email:2:7,email:7:13,ip:14:21,card:34:53,phone:54:70"
    assert first["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert first["spans"] == base + ",phone:76:90"
    assert (found[2]["spans"], found[3]["spans"], found[4]["n_email"]) == ("", "", 1)


def test_language_on_held_out_rows(spark):
    words = {"aa": "the and with from this", "bb": "der und mit von dieser", "cc": "le et avec dans cette"}
    rows = [(i, " ".join(random.Random(i).choices(w.split(), k=12)), lang) for i, (lang, w) in enumerate(list(words.items()) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "der und", None)], "doc_id long, text string, lang string")
    found = language.identify_held_out(docs).join(docs, "doc_id").collect()
    assert len(found) == 123 and all(0 <= r["score"] <= 1 for r in found)
    judged = [r["lang"] == r["lang_pred"] for r in found if r["held_out"] and r["doc_id"] < 900]
    assert judged and sum(judged) >= 0.95 * len(judged)
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] >= 900} == {900: "und", 901: "und", 902: "bb"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "aaaa aaaaa", "it's 12\n\n  x", "<|endoftext|>a", "日本 é", "ab" * 3000, "".join(random.Random(3).choices("abc é'\n1", k=4000))]
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), TEXT), path).collect()
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [r["n_tokens"] for r in sorted(found)] == [len(e.ids) for e in expected]


def test_main_text_leaves_out_the_frame(spark):
    page = (
        '<html><head><title>T</title><script>"</p>"</script></head><body><nav>Menu</nav><div class="ad">Buy</div>'
        "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<p>Five<div id=comments><p>Nice!</div></article><footer>&copy;</footer>"
    )
    plain = "<body><div class=x>Welcome to us</div><div class=y><p>Story {}</p></div>"
    rows = [(1, "http://a.b/", page), (2, None, None), (3, "x", "")] + [(i, "http://c.d/", plain.format(i)) for i in range(10, 16)]
    found = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne two three four\nFive", 2: "", 3: ""} | {i: f"Story {i}" for i in range(10, 16)}


def test_main_text_leaves_out_what_a_host_repeats_inside_articles(spark):
    page = "<body><article><p>Story {0}</p>{1}<p>End {0}</p></article>"
    offer = "<div class=x7>Offers of the week</div>"
    rows = [(i, "http://a.org/", page.format(i, offer if i % 2 else "")) for i in range(12)]
    rows += [(i, "http://b.org/", "<body><p>The same</p><p>page</p>") for i in range(20, 26)]
    rows += [(i, "http://c.org/", f"<body><nav>{i}</nav><article id=p1><p>The same article</p></article>") for i in range(30, 36)]
    found = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}\nEnd {i}" for i in range(12)} | {i: "The same\npage" for i in range(20, 26)} | {i: "The same article" for i in range(30, 36)}


def test_main_text_keeps_articles_in_elements_named_like_asides(spark):
    article = "<article><p>Long story</p><section id=related-work><p>Others</p></section><div class=search-history><p>Past</p></div><div class=related><p>More!</p></div></article>"
    pages = [
        f'<html class=search><body class="has-sidebar">{article}',
        f'<body class=sidebar><div class="with-sidebar">{article}</div>',
        f"<body><p>Top</p><form id=page><div class=search>{article}</div><div class=ad>Buy</div></form>",
        f"<body>{article}<div id=comments><article>Nice</article></div>",
    ]
    rows = [(i, f"http://h{i}.org/", page) for i, page in enumerate(pages)] + [(9, "http://h9.org/", "<body><p>A text<aside><article>See</article></aside>")]
    found = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Long story\nOthers\nPast" for i in range(4)} | {9: "A text"}


def test_licenses(spark):
    rows = [(1, "é x\nLicensed under the Apache License, Version 2.0.\nend"), (2, "A licence to kill"), (3, None), (4, "Licensed under CC BY 4.0.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, TEXT)).collect()
    assert {(r["doc_id"], r["start"], r["end"], r["license"], r["n_different"]) for r in found} == {(1, 4, 51, "Apache-2.0", 0), (4, 0, 25, "CC-BY-4.0", 0)}


def test_licenses_across_lines_and_in_long_ones(spark):
    full = {}
    for name, wording in licenses.WORDINGS:
        full[name] = max(full.get(name, ""), wording, key=len)
    wrapped = {i: (name, "# " + "\n# ".join(textwrap.wrap(wording, 60))) for i, (name, wording) in enumerate(full.items())}
    rows = [(i, f"{' '.join(prose(i, 50))}\n{notice}\nimport x") for i, (_, notice) in wrapped.items()]
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    long_line = " ".join(prose(77, 20_000))
    rows += [(100, f"{long_line} {apache} {long_line}"), (101, f"{apache} {mit} {mit}"), (102, "." * 200_000 + " license")]
    numbered = full["BSD-3-Clause"].replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in").replace("Neither", "3. Neither")
    rows += [(103, numbered), (104, "Released under the license. Licensed under CC BY-XY 4.0.")]
    found = [tuple(r) for r in licenses.find_licenses(spark.createDataFrame(rows, TEXT)).drop("saved").collect()]
    texts = dict(rows)
    expected = [(i, name, notice[2:].rstrip(">/."), 0) for i, (name, notice) in wrapped.items()]
    expected += [(100, "Apache-2.0", apache[:-1], 0), (101, "Apache-2.0", apache[:-1], 0)] + [(101, "MIT", mit[:-1], 0)] * 2 + [(103, "BSD-3-Clause", numbered[:-1], 3)]
    assert sorted((i, name, texts[i][a:b].rstrip(">/."), n) for i, a, b, name, n in found) == sorted(expected)


def test_compression_ranks_the_blocks_that_may_hold_a_license():
    matcher, filler = licenses.Matcher(), prose(5, 300)
    notice = "licensed under the apache license version 2.0".split()
    found = matcher._candidates(filler[:100] + notice + filler[100:])
    saved, start, wording = found[0]
    assert licenses.WORDINGS[wording][0] == "Apache-2.0" and start <= 100 and start + licenses.BLOCK >= 107
    assert [f[0] for f in found] == sorted((f[0] for f in found), reverse=True) and saved > 10
    assert not [f for f in matcher._candidates(filler) if f[0] >= saved]


def test_url_rules_and_trust(spark):
    rules = spark.createDataFrame([("good.org", "/", "allow"), ("bad.com", "/", "block"), ("good.org", "/x", "block")], "host string, path string, verdict string")
    link = lambda host: f'<a href="https://{host}/p">'
    rows = [
        (1, "http://WWW.good.org/a?b", link("friend.net")),
        (2, "http://good.org/xy#z", ""),
        (3, "https://friend.net/q", None),
        (4, "https://fan.net/q", link("bad.com")),
        (5, "https://bad.com/", link("other.net")),
        (6, None, ""),
        (7, "nothing", ""),
    ]
    found = host_trust.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {
        1: ("www.good.org", "/a", "good.org/", "allow"),
        2: ("good.org", "/xy", "good.org/x", "block"),
        3: ("friend.net", "/q", None, "allow"),
        4: ("fan.net", "/q", None, "block"),
        5: ("bad.com", "/", "bad.com/", "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_trust_spreads_until_it_settles(spark):
    chain = [("trust", f"h{i}", f"h{i + 1}", 1) for i in range(20)] + [("trust", "h20", "h19", 1)]
    seeds = spark.createDataFrame([("trust", "h0", 3)], "kind string, host string, weight long")
    found = {r["host"]: r["score"] for r in host_trust.spread(seeds, spark.createDataFrame(chain, "kind string, source string, target string, weight long")).collect()}
    # h19 and h20 pass all they get to each other: h19 = d h18 + d h20 and h20 = d h19.
    d = host_trust.DAMPING
    expected = {f"h{i}": (1 - d) * d**i for i in range(19)}
    expected["h19"] = (1 - d) * d**19 / (1 - d * d)
    expected["h20"] = d * expected["h19"]
    assert found == pytest.approx(expected, abs=1e-9)


def test_pipeline_stages_keep_columns(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, " ".join(prose(i, 40)), "en", f"s{i % 3}", "extra") for i in range(12)]
    rows += [(50, rows[0][1].upper(), "en", "s0", ""), (51, "123", "en", None, None), (52, rows[1][1] + " more", None, "s1", "")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, rows[2][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "size"]
    ids = {r["doc_id"] for r in out.collect()}
    assert ids <= {*range(12), 50} - {0, 2} and len(ids) >= 8
