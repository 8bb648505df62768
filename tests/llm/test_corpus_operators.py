"""Corpus operators against plain-Python versions. All texts are made up for the test."""

import random
import time
from hashlib import sha256
from itertools import combinations
from math import comb

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterkit.llm import (
    decontaminate, html, language, line_chunks, mixing, near_duplicates, quality, repeated_passages, sharding, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, shard int"


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Null, empty and blank texts, ties, copies, near copies and a long text."""
    base, passage = words(1, 120), words(2, 50)
    near = [*base[:60], "changed", *base[61:]]
    found = [None, "", " \t\n", "one two", "One  two", " ".join(base), " ".join(base).upper(), " ".join(near)]
    found += [" ".join([*words(10 + i, 60), *passage, *words(20 + i, 40)]) for i in range(3)]
    return [*found, " ".join(words(3, 5000, 9000)), " ".join(["same"] * 80)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``row`` and ``shard`` are columns that operators use themselves."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = [x.lower() for x in (text or "").split()]
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_groups(docs, size=4).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_long_lists_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base, rows = words(5, 150, 9000), []
    for i in range(24):
        w = list(base)
        for k in range(1 + i % 9):
            w[(i * 13 + k * 16) % 150] = f"new{i}_{k}"
        rows.append((i, " ".join(w)))
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    group = list(range(24))
    for a in range(24):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(group))


def test_texts_that_another_one_extends_by_a_quarter_are_linked(spark):
    rows = []
    for i in range(400):  # 80 and 100 shingles, a similarity of exactly 0.8
        text = [f"d{i}w{j}" for j in range(104)]
        rows += [(2 * i, " ".join(text[:84])), (2 * i + 1, " ".join(text))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.id: r.component_id for r in found} == {i: i - i % 2 for i in range(800)}


def test_repeated_passages_match_all_windows(docs, texts):
    split = [(t or "").split() for t in texts]
    count = {}
    for w in split:
        for i in range(len(w) - 34):
            count[tuple(w[i : i + 35])] = count.get(tuple(w[i : i + 35]), 0) + 1
    expected = {}
    for doc, w in enumerate(split):
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.id: tuple(r)[1:] for r in found} == expected
    assert repeated_passages.text_digest("a b") == sha256(b"a b").hexdigest()


def test_quality_counts_and_binomial_bound(spark, docs, texts):
    found = {r.row.doc_id: r for r in quality.measure(docs, carry=["doc_id"]).collect()}
    for doc, text in enumerate(texts):
        w = (text or "").split()
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        again = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 8)} if len(w) < 999 else ()
        assert (found[doc].n_words, found[doc].word_chars) == (len(w), sum(map(len, w)))
        assert found[doc].n_repeat_words == len(again)
        assert found[doc].base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
    cases = [(0, 10), (3, 400), (11, 2000), (0, 0), (5, 20)]
    tail = spark.createDataFrame(cases, "k bigint, n bigint").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.01))
    for k, n, p in tail.collect():
        exact = sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(exact if k < n * 0.01 else 1.0, rel=1e-9)


def test_certified_cutoffs_reject_bad_and_keep_good_documents(spark):
    rows = [(i, " ".join(words(i, 40)), "en") for i in range(1500)]
    rows += [(5000 + i, " ".join(f"{w}$$$###" for w in words(i, 40)), "en") for i in range(60)]
    rows += [(9000, " ".join(f"{w}$$$###" for w in words(1, 40)), "xx")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 5000).cast("int").alias("quality")).where("doc_id < 9000")
    kept = {r.row.doc_id for r in quality.judge_quality(docs, labels).where("kept").collect()}
    assert kept == {*range(1500), 9000}  # nothing is certified for a stratum without labels


def test_shards_are_even_and_gapless(spark, docs):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int")).alias("text"))
    rows = rows.union(spark.range(3000, 4500).select("id", F.lit("a text with very many copies " * 3)))
    total = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    placed = sharding.shard_by_bytes(rows, 4, range_bytes=total // 8 + 1).select("row.doc_id", "size", "shard", "slot").collect()
    assert sorted(r.doc_id for r in placed) == list(range(4500))
    sizes = [sum(r["size"] for r in placed if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.05 * min(sizes)
    for s in range(4):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.write_order(docs, 4).columns == [*docs.columns, "_shard", "slot"]
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


def test_very_many_ranges_are_planned_in_seconds(spark):
    bounds = list(range(0, 2_000_000, 10))
    started = time.monotonic()
    keys = spark.range(0, 2_000_100, 9_999).select("id", sharding.interval_of(F.col("id"), bounds).alias("range"))
    assert all(r.range == min(r.id // 10 + 1, len(bounds)) for r in keys.collect())
    splitters = sharding.find_splitters(spark.range(300_000).select(F.xxhash64("id").bitwiseAND((1 << 63) - 1).alias("key"), F.lit(1).alias("size")), 20_000, 0.2)
    assert len(splitters) == 19_999 and splitters == sorted(splitters)
    assert time.monotonic() - started < 60


def test_mix_meets_targets_with_exact_quotas(spark, docs):
    assert mixing.target_sizes([10, 1000], [5, 2]) == [30.0, 980.0]
    quotas = mixing.splitting_tree([100, 7, 0], 4, seed=1)
    assert quotas.sum(axis=0).tolist() == [100, 7, 0] and set(quotas.sum(axis=1)) <= {26, 27}
    rows = [(i, " ".join(words(i, 20)), "ab"[i % 10 == 0]) for i in range(2000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), shards=4)
    by_source = plan.groupBy("row.source").agg(F.first("target"), F.sum(F.size("shards") * F.col("size")), F.max(F.size("shards")))
    for _, target, taken, most in by_source.collect():
        assert taken == pytest.approx(target, rel=0.01) and most <= 3
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.plan_mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.3, 0.45, 0.64, 0.8, 0.97, 1.5, 2.9])
def test_one_dominant_document_leaves_the_target_in_reach(share):
    for seed in range(40):
        rng = random.Random(seed)
        sizes = [rng.randrange(20, 200) for _ in range(600)]
        sizes[rng.randrange(600)] = int(sum(sizes) * 0.37 / 0.63)
        total, blocks = sum(sizes), pd.DataFrame({"size": sizes, "block": range(600)})
        taken = mixing.fill_target(blocks.assign(source_no=0, key="a", source_size=total, target=share * total))
        words_taken = (taken.set_index("block")["copies"] * blocks["size"]).sum()
        assert abs(words_taken - share * total) < 0.01 * total and taken["copies"].max() <= 3


def test_short_benchmark_items_are_found_whole(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote the old song"), (2, "yes"), (3, "one two three four five six seven eight nine")], "item_id int, text string")
    texts = ["so who WROTE the\nold song then", "who wrote the new old song", "Yes", "yes it is", "zero one two three four five six seven eight nine",
             "one two three four five six seven eight ten", "who wrote the old", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert clean == {1, 3, 5, 6, 7, 8}


def test_benchmark_passages_are_found_with_replaced_words(spark, docs):
    item = words(77, 30)
    leak = [*words(78, 50), *item[:12], "other", *item[13:], *words(79, 50)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(99, " ".join(leak))], "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id int, text string")
    assert {r.doc_id for r in rows.exceptAll(decontaminate.drop_contaminated(rows, benchmark)).collect()} == {99}
    assert decontaminate.drop_contaminated(rows, benchmark.limit(0)).count() == rows.count()


def test_short_benchmark_items_are_found_whichever_word_is_replaced(spark):
    docs, items = [], []
    for n, replaced in [(n, 1) for n in range(10, 18)] + [(15, 2), (16, 2), (17, 2)]:
        item = [f"n{n}r{replaced}w{i}" for i in range(n)]
        items.append((len(items), " ".join(item)))
        for gone in combinations(range(n), replaced):
            leak = ["other" if i in gone else w for i, w in enumerate(item)]
            docs.append((len(docs), " ".join([*words(len(docs), 20), *leak, *words(len(docs) + 1, 20)])))
    half = " ".join([*words(1, 20), *items[5][1].split()[:8], *words(2, 20)])
    rows = spark.createDataFrame([*docs, (-1, half)], "doc_id bigint, text string")
    clean = decontaminate.drop_contaminated(rows, spark.createDataFrame(items, "item_id int, text string"))
    assert [r.doc_id for r in clean.collect()] == [-1]


def test_only_copies_of_line_chunks_are_removed(spark):
    lines = [f"line {w} {i}" for i, w in enumerate(words(4, 40))]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["before", *lines, "after"])), (3, "alone\nand short"), (4, None), (5, "")]
    found = {r.id: r for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [found[i].text for i in (1, 3, 4, 5)] == [rows[0][1], rows[2][1], None, ""]
    assert found[2].n_removed > 20 and found[2].text.startswith("before") and found[2].text.endswith("after")


def test_copies_of_whole_documents_lose_every_line(spark):
    texts = ["\n".join(f"text {n} line {w}" for w in words(n, n, 9000)) for n in range(2, 80)]
    rows = [(i, text) for i, text in enumerate(texts + texts)]
    found = line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.id: (r.n_removed, r.text) for r in found} == {
        i: (0, text) if i < len(texts) else (text.count("\n") + 1, "") for i, text in rows
    }


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title><script>var a="<p>";</script></head><body class="with-sidebar"><nav>menu</nav>'
            '<div class="post-{0}"><h1>Head &amp; line</h1><p>Some <b>bo</b>ld\n text {0}.<p>More running text here.</div>'
            '<div class="comments"><p>A reader comment that is rather long and should go.</p></div><footer>end</footer>')
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(8, None, None), (9, "bad", "plain words")]
    found = html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {r.row.page_id: r.text for r in found}
    assert texts == {**{i: f"Head & line Some bold text {i}. More running text here." for i in range(3)}, 8: "", 9: "plain words"}


def test_all_parts_of_an_article_are_kept(spark):
    body = "<p>" + "The long body of the article. " * 8 + "</p>"
    parts = ["<p>An intro of some words.</p><div class=outer><div class=body>{}</div></div>", "<div class=outer><div class=body>{}</div></div>",
             "<blockquote>{}</blockquote><ul><li>A point.<li>Another.</ul>"]
    whole = ["<body><nav>menu</nav><article>{}</article><p>Beside it.</p>", "<body><nav>menu</nav><div class=post>{}</div><ul> <li> <a>Home</a> | <a>Top</a> </ul>"]
    body_text = " ".join(["The long body of the article."] * 8)
    texts = [f"An intro of some words. {body_text}", body_text, f"{body_text} A point. Another."]
    # Most pages of each host have no intro.
    pages = [(f"http://{h}.example/", w.format(parts[k].format(body)), texts[k]) for h, w in enumerate(whole) for k in (0, 1, 1, 1, 2)]
    found = html.extract_pages(spark.createDataFrame(pages, "url string, html string, expected string")).collect()
    assert [r.text for r in found] == [r.row.expected for r in found]


ASIDES = "page-footer page-header main-menu main-nav content-sidebar post-share post-comments article-comments".split()


@pytest.mark.parametrize("name", ASIDES)
def test_marked_boilerplate_goes_and_titles_stay(name):
    box = f'<div class="{name}"><p>Some other text of the site, as long as a paragraph may be.</p></div>'
    title = "<header><h1>Title</h1></header>"
    assert html.Page(f"<body>{box}<article>{title}<p>The text.</p>{box}</article>{box}").text() == "Title The text."
    page = f'<body>{box}<div class="post-header"><h1>Title</h1></div><p>The text.</p>{box}'
    assert html.Page(page).text() == "Title The text."


def test_the_vote_of_a_host_decides_what_its_pages_keep(spark):
    def page(i, article, box):
        lead = " ".join(words(i, 40))
        return (f'<body><div class="a{i}"><div class="b"><p>{lead}</p></div><div class="c"><h1>Title {i}</h1><p>{article}</p>'
                f'<div class="d"><p>The same words on every page.</p></div></div><div class="e"><p>{box}</p></div></div>'), lead

    rows = []
    for i in range(12):
        article, box = " ".join(words(100 + i, 200)), " ".join(words(200 + i, 6))
        if i == 11:  # on its own, this page would take its box for the article
            article, box = "Very short.", " ".join(words(300, 900))
        text, lead = page(i, article, box)
        rows.append((i, "http://a.example/", text, f"{lead} Title {i} {article}"))
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, expected string")
    found = {r.row.page_id: (r.text, r.row.expected) for r in html.extract_pages(pages).collect()}
    assert all(text == expected for text, expected in found.values())
    assert html.Page(rows[11][2]).text() != rows[11][3]
    assert html.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("inner, text", [
    ('<p>one</p><img class="banner" src=x><p>two</p><hr class="share"><input class="search">three', "one two three"),
    ('<p>one<p class="notice">gone<p>two<p class="notice">gone<div>three</div>', "one two three"),
    ('<ul><li>one<li class="ad">gone<ul><li>gone</ul>gone<li>two</ul>three', "one two three"),
    ('<table><tr><td>one<td class="ad">gone<td>two<tr class="ad"><td>gone<tr><td>three</table>', "one two three"),
    ('<p>one</p><div class="ad"><p>gone<p>gone</div>two', "one two"),
])
def test_marked_elements_without_end_tag_hide_only_their_own_text(inner, text):
    assert html.Page(f"<body><article>{inner}</article>").text() == text


def test_models_separate_held_out_texts(spark):
    rng = random.Random(0)
    tongues = {"aa": "babebibobu", "bb": "xyzxzyzxyx", "cc": "kolmokulmi"}
    make = lambda lang, n: " ".join("".join(rng.choices(tongues[lang], k=5)) for _ in range(n))
    rows = [(lang, make(lang, 20)) for lang in tongues for _ in range(60)]
    model = language.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    test = [("aa", make("aa", 8)), ("bb", make("bb", 8)), ("cc", make("cc", 8)), ("und", None), ("und", "12 34")]
    found = language.identify_languages(spark.createDataFrame(test, "row string, text string"), model).collect()
    assert all(r.lang_pred == r.row.row and 0 <= r.score <= 1 for r in found)

    labelled = [(make("aa", 30) + (" nasty" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(240)]
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "text string, toxic int"))
    test = [(1, make("aa", 30) + " NASTY!"), (0, make("aa", 30)), (0, None), (0, "")]
    scored = toxicity.score_toxicity(spark.createDataFrame(test, "toxic int, text string"), model).collect()
    assert all((r.score >= 0.7) == bool(r.row.toxic) for r in scored)
