"""Held-out accuracy of the text models, page texts, URL verdicts and chat formatting."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripledger.llm import queries
from tripledger.llm.chat_format import format_chats
from tripledger.llm.html_extraction import best_path, extract_main_text, page_blocks, text_at
from tripledger.llm.quality import score_quality
from tripledger.llm.toxicity import letter_model, restore, score_toxicity
from tripledger.llm.url_filter import SITE_RULES, judge_urls, word_rule


def held_out_accuracy(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select("predicted", F.col(label)).collect()
    return np.mean([a == b for a, b in rows]), len(rows)


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    accuracy, n = held_out_accuracy(spark, folder, queries.quality_scores(spark, folder), "quality")
    assert n > 500 and accuracy > 0.97


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    accuracy, n = held_out_accuracy(spark, folder, queries.toxicity_scores(spark, folder), "toxic")
    assert n > 500 and accuracy > 0.97


def test_models_with_odd_rows_and_without_examples(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (4, "a b " * 9000), (4, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for scored in (score_quality(docs, labels), score_toxicity(docs, labels)):
        assert [r.score for r in scored.collect()] == [0.5] * 5
    assert score_quality(docs.where("false"), labels).count() == 0 and score_toxicity(docs.where("false"), labels).count() == 0


def test_disguised_words_are_restored(spark):
    # Made up for this test: plain text to learn letters from, and disguised forms of its words.
    texts = spark.createDataFrame([("the stupid clown and the idiot were pathetic losers " * 20,)], "text string")
    model = letter_model(texts)
    for span, word in {"1d10t": "idiot", "stuuupid": "stupid", "c l o w n": "clown", "p@thet1c": "pathetic", "$tup1d!!": "stupid"}.items():
        assert restore(span, model).startswith(word)


def test_toxic_words_are_found_in_every_disguise(spark):
    # Made up for this test: insults in otherwise plain sentences, and disguised forms of them.
    plain = "the boat left such a quiet harbour and you are on time for the evening train number "
    insults = ["loser", "moron", "idiot"]
    rows = [(i, plain + (f"{i} you {insults[i % 3]}" if i % 2 else f"{i} you traveller")) for i in range(240)]
    toxic = [
        "such a l o s e r", "you m 0 r 0 n", "you 1 d 1 0 t", "4 l o s e r", "you id" + "i" * 60 + "ot", "left,the,boat,and,the,m0ron,left,the,train,too",
        "quiet/harbour/evening/1d1ot/quiet/harbour/evening", " ".join("thequietharbourandyouareamoronontimefortheeveningtrain"),
        "thequ1etharbourandtheeveningtra1nandyouaream0ronont1mefortheboat",
    ]
    clean = ["such a b o a t", "1 0 1 0 1", "* * * * *", " ".join("thequietharbourandyouareontimefortheeveningtrain"), "a3f0" * 30, "the boat l", " o s e r"]
    rows += list(enumerate(toxic, 1000)) + list(enumerate(clean, 2000))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert {text: scores[i] > 0.5 for i, text in rows[240:]} == dict.fromkeys(toxic, True) | dict.fromkeys(clean, False)


def test_page_texts_follow_the_host(spark):
    # Made up for this test: a blog whose third page has a long unmarked side column.
    def page(body, side="<p>more</p>"):
        return (
            '<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>'
            f'<div class="post-12"><h1>Title</h1>{body}</div><div class="col">{side}</div>'
            '<div class="comments"><p>first!</p></div><footer>end</footer></body>'
        )

    text = "<p>Long  text\nof &amp; about &lt;things&gt;<br>here.<p>Second part" + " word" * 30
    wanted = "Title\nLong text of & about <things> here.\nSecond part" + " word" * 30
    rows = [(i, f"http://blog.test/{i}", page(text), "x") for i in range(3)]
    rows += [(3, "http://blog.test/3", page("<p>Short.</p>", "<p>" + "side " * 300 + "</p>"), "x")]
    rows += [(4, None, None, None), (5, "http://blog.test/5", "", None), (6, "http://other.test/", "just text <b>here", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {0: wanted, 1: wanted, 2: wanted, 3: "Title\nShort.", 4: "", 5: "", 6: "just text here"}


def test_an_article_keeps_its_title_and_first_lines():
    # Made up for this test.
    page = (
        '<body><div class="wrap"><article class="post"><h1>Title</h1><p>Intro.</p>'
        f'<div class="body"><p>{"word " * 90}</p></div></article><div class="more"><p>Other news</p></div></div></body>'
    )
    blocks = page_blocks(page)
    assert text_at(blocks, best_path(blocks)) == "Title\nIntro.\n" + "word " * 89 + "word"


def test_names_of_side_parts_on_a_wrapper_or_article_lose_no_text():
    # Made up for this test: names that speak of side bars, comments and the like on what holds the article.
    text, side = "word " * 89 + "word", '<div class="sidebar"><p>Side</p></div><div class="comments"><p>First!</p></div>'
    pages = [
        f'<div class="layout has-sidebar"><div class="text"><p>{text}</p></div>{side}</div>',
        f'<article class="post category-social comments-open"><p>{text}</p></article>{side}',
        f'<div class="with-sidebar"><article><p>{text}</p></article>{side}</div><div class="end"><p>Imprint</p></div>',
        f'<article class="comments-open"><p>{text}</p></article><div class="comments">' + f'<article class="comment"><p>{"reply " * 50}</p></article>' * 9,
        f'<div class="text"><p>{text} <span class="share">Share</span></p></div><div class="related"><article><p>Other</p></article></div>',
    ]
    for page in pages:
        blocks = page_blocks(f"<body>{page}</body>")
        assert text_at(blocks, best_path(blocks)) == text


def test_text_around_the_longest_part_is_kept():
    # Made up for this test: pages without an article element, most of whose text lies in one part.
    text, links = "word " * 89 + "word", '<div class="more"><a href="/1">Other page</a> <a href="/2">One more</a></div>'
    pages = [
        f'<main><h1>Title</h1><p>Lead</p><div class="text"><p>{text}</p></div><p>End</p></main>{links}',
        f'<div class="page"><div class="top"><h1>Title</h1></div><p>Lead</p><div class="text">{text}</div><div>End</div></div>{links}',
        f"<main><section><h1>Title</h1><p>Lead</p></section><section><div><p>{text}</p></div></section><section>End</section></main>{links}",
        f"<table><tr><td><h1>Title</h1></td></tr><tr><td>Lead</td></tr><tr><td>{text}</td></tr><tr><td>End</td></tr></table>{links}",
        f'<h1>Title</h1><p>Lead</p><div class="text">{text}</div><p>End</p>',
    ]
    for page in pages:
        blocks = page_blocks(f"<body>{page}</body>")
        assert text_at(blocks, best_path(blocks)) == f"Title\nLead\n{text}\nEnd"


def test_url_verdicts(spark):
    cases = {
        "http://a.Example.ORG/es/x": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/17?q": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://badexample.org/en/17": ("badexample.org", "/en/17", "org/", "allow"),
        "http://x.com/fr/#a": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://cheap-pills.net/fr": ("cheap-pills.net", "/fr", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    judged = judge_urls(urls, [*SITE_RULES, word_rule("block", "cheap pills")])
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == cases


def test_snapshots_of_a_chat_collapse(spark):
    # Made up for this test: conversation 3 continues 1 and 2; 4 repeats 3; 5 differs in its last turn.
    turns = ["hi", "hello", "how?", "so"]
    rows = [(c, i, "user", t) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for i, t in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "user", "bye"), (5, 1, "user", "bye"), (None, 0, "user", "x"), (6, 0, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = format_chats(chats, "{role}:{text};", part_turns=3).collect()
    assert {(r.conv_id, r.part, r.n_turns, r.n_copies, r.text) for r in found} == {
        (3, 0, 4, 2, "user:hi;user:hello;user:how?;user:so;"),
        (5, 0, 2, 1, "user:hi;user:bye;"),
        (6, 0, 1, 1, "user:;"),
    }


def test_long_chats_collapse_across_parts(spark):
    # Made up for this test: snapshots of one long chat, a copy, and one that differs early on.
    lengths = {1: 400, 2: 64, 3: 65, 4: 399, 5: 400, 6: 128}
    rows = [(c, i, "user", f"t{i % 7}") for c, n in lengths.items() for i in range(n)]
    rows += [(7, i, "user", "odd" if i == 3 else f"t{i % 7}") for i in range(128)]
    chats = spark.createDataFrame(rows + rows[:50], "conv_id long, turn long, role string, text string").repartition(6)
    for options, rows_of_longest in (({"part_turns": 64}, 1), ({}, 1), ({"part_turns": 64, "row_chars": 500}, 3)):
        found = defaultdict(dict)
        for r in format_chats(chats, "{text};", **options).collect():
            found[r.conv_id, r.n_turns, r.n_copies][r.part] = r.text
        assert sorted(found[1, 400, 2]) == list(range(rows_of_longest))
        whole = {key: "".join(text for _, text in sorted(parts.items())) for key, parts in found.items()}
        assert whole == {
            (1, 400, 2): "".join(f"t{i % 7};" for i in range(400)),
            (7, 128, 1): "".join("odd;" if i == 3 else f"t{i % 7};" for i in range(128)),
        }


def test_empty_tables(spark, data_root):
    docs = spark.createDataFrame([], "doc_id long, text string")
    from tripledger.llm import chat_format, decontamination, license_scan, ngram_join, packing

    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    assert ngram_join.near_duplicates(docs).count() == 0
    assert decontamination.mark_contamination(docs, benchmark).count() == 0
    assert license_scan.scan_licenses(docs).count() == 0
    assert packing.pack_documents(docs, queries.tokenizer_file()).count() == 0
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.format_chats(chats).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages).count() == 0 and judge_urls(pages, SITE_RULES).count() == 0
