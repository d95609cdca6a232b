"""Token counts, main text, archives, benchmark passages and quality on built rows."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import benchmark_passages
from fleetlake.llm.main_text import extracted_texts, main_text
from fleetlake.llm.quality import quality_scores
from fleetlake.llm.token_counts import token_counts
from fleetlake.llm.web_archive import archive_folder, read_captures, sort_key, write_archives


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    model, rng = Tokenizer.from_file(tokenizer_file), random.Random(1)
    signs = list(" \n\t'stredvlm1é.,!  Ⅷ字😀")
    texts = ["", "it's we'll 's 'S 'll'd", "  x <|endoftext|>  y<|endoftext|>", "a" * 30_000, " " * 300_000 + "x"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(1, 50))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(-1, None, 0), (None, "a", 0)],
                                 "doc_id bigint, text string, n_tokens int")
    with open(tokenizer_file, encoding="utf-8") as file:
        got = {r["doc_id"]: r for r in token_counts(docs, file.read(), limit=20).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text, add_special_tokens=False).ids)
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len(text.encode()), n, n > 20), text[:50]
    assert got[-1]["n_tokens"] == 0 and got[None]["n_tokens"] is None


PARAGRAPH = "A paragraph of the article that says enough to be read as text, with a comma or two. "


def test_main_text_leaves_out_what_surrounds_an_article():
    noise = ("<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div><form>Name <input></form>"
             "<script>var a = '<p>no</p>';</script><aside>Also read this long and winding list of things.</aside>")
    body = f"<h1>Head &amp; line</h1><p>{PARAGRAPH}<b>bo</b>ld<br>next<p>{PARAGRAPH}"
    page = (f"<html><head><title>T</title></head><body>{noise}<article>{body}<div class=comments><p>{PARAGRAPH}</div>"
            f"</article><footer>&copy; us</footer></body></html>")
    expected = f"Head & line {PARAGRAPH}bold next {PARAGRAPH}".strip()
    assert main_text(page) == expected
    assert main_text(page.replace("<article>", "<div id=text>").replace("</article>", "</div>")) == expected


@pytest.mark.parametrize("wrapper", ["<div id='content' class='has-sidebar'>", "<div class='page with-comments'>", "<section id=share-page>"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_noise_word_on_the_layout_around_an_article_hides_nothing(wrapper, tag):
    text = f"<{tag}><h1>Headline</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></{tag}>"
    page = (f"<body><div class=banner>Our site</div>{wrapper}{text}<div class=sidebar><p>Other things.</p></div></div></section>"
            f"<div id=comments><article class=comment><p>{PARAGRAPH * 9}</p></article></div></body>")
    assert main_text(page) == f"Headline {PARAGRAPH}{PARAGRAPH}".strip()
    plain = f"<body><div class=banner>Our site</div>{wrapper}<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></section></body>"
    assert main_text(plain) == f"{PARAGRAPH}{PARAGRAPH}".strip()
    assert main_text(f"<body><div class=ad>{PARAGRAPH}</div><article><h1>Short</h1><p>text</article></body>") == "Short text"


def test_density_finds_texts_without_an_article_element():
    """Made-up layouts: the text may go on in a second block, or stand right in the body."""
    menu = "<div><ul>" + "<li><a href=x>Item of a menu</a></li>" * 12 + "</ul></div>"
    paragraphs, more = (f"<p>{PARAGRAPH * n}</p><p>{PARAGRAPH}</p>" for n in (3, 2))
    small = "<div><p>Terms of use</p></div>"
    expected = f"{PARAGRAPH * 7}".strip()
    assert main_text(f"<body>{menu}<div><div>{paragraphs}</div><div>{more}</div>{menu}</div>{small}</body>") == expected
    assert main_text(f"<html><body>{menu}{paragraphs}{more}{menu}</body></html>") == expected
    assert main_text(f"<body><table><tr><td>{menu}<td>{paragraphs}{more}</table>{small}</body>") == expected


@pytest.mark.parametrize("html", ["", "   ", "<!--", "<p", "</p></div>", "<div>" * 3000, "<script>x", "<nav>only a menu</nav>"])
def test_pages_without_text(html):
    assert main_text(html) == ""


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None, "t"), (2, "u", "<p>text</p>", "t"), (2, "u", "<p>text</p>", "t"), (None, "v", "x", "t")],
                                  "page_id bigint, url string, html string, text string")
    got = sorted((r["page_id"] or 0, r["url"] or "", r["text"], r["n_chars"]) for r in extracted_texts(pages).collect())
    assert got == [(0, "v", "x", 1), (1, "", "", 0), (2, "u", "text", 4), (2, "u", "text", 4)]


def test_archives_round_trip(spark):
    long, rng = "é payload that repeats " * 20, random.Random(3)
    urls = ["http://www.a.org/b?c=d#e", "http://www.a.org/b?c=d", None, "", "https://b.org", "HTTP://user@A.org:80/x y\nz"]
    pages = [(i, urls[i % 6], rng.choice([long, long + "!", None, "", "short", f"<p>{i}</p>\r\n\r\n" * 30])) for i in range(2500)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    index = write_archives(df, archive_folder(spark))
    assert index.count() >= 3  # more than one block
    got = {r["_id"]: r for r in read_captures(df.select(sort_key(F.col("url")).alias("_key"), F.col("page_id").alias("_id")),
                                              index, payloads=True).collect()}
    first = {}
    for i, _, html in pages:
        payload = (html or "").encode()
        original = first.setdefault(payload, i) if len(payload) >= 100 else i
        row = got.pop(i)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        assert row["_payload"] == (payload if original == i else None)
    assert not got


def test_sort_key_puts_sites_together(spark):
    row = spark.range(1).select(sort_key(F.lit("http://www.a.org/b?c#d")).alias("a"), sort_key(F.lit(None)).alias("b")).first()
    assert (row["a"], row["b"]) == ("org,a,www)/b?c", ")")


def test_edited_benchmark_items_are_found_and_others_not(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(rng.randint(12, 50))] for _ in range(60)]
    docs, truth = [], set()
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(len(item) // 10):
            copy[rng.randrange(len(copy))] = word()
        around = [word() for _ in range(80)]
        docs += [(i, " ".join(around[:40] + copy + around[40:]).upper()), (1000 + i, " ".join(around + item[:len(item) // 2]))]
        truth.add((i, i))
    docs += [(5000, None), (5001, ""), (None, " ".join(items[0]))]
    benchmark = [(i, ", ".join(item)) for i, item in enumerate(items)] + [(900, None), (901, ""), (902, "of the")]
    got = benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame(benchmark, "item_id bigint, text string")).collect()
    found = {(r["doc_id"], r["item_id"]) for r in got}
    assert found <= truth and len(found) >= 0.97 * len(truth)
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), nothing).count() == 0


def fewest_edits(item, text):
    """Word edits between the item and the stretch of the text that is closest to it."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item):
        new = [k + 1]
        for at, other in enumerate(text):
            new.append(min(row[at + 1] + 1, new[at] + 1, row[at] + (word != other)))
        row = new
    return min(row)


def test_passages_equal_a_comparison_of_all_texts_with_all_items(spark):
    rng = random.Random(11)
    # Few words, so that items share pairs with each other and with texts that don't hold them.
    some = lambda n: [f"w{rng.randrange(25)}" for _ in range(n)]
    items = [some(rng.choice((1, 3, 7, 8, 9, 12, 20, 33))) for _ in range(40)]
    items += [items[-1], items[-2][:15] + some(4)]
    texts = [some(rng.randrange(50)) for _ in range(60)]
    for _ in range(140):
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(len(copy) // 4 + 2)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice(([], some(1), some(1) + copy[at:at + 1])) if len(copy) > 1 else copy
        texts.append(some(rng.randrange(20)) + copy + some(rng.randrange(20)))
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            n = fewest_edits(item, text)
            if n <= (len(item) // 5 if len(item) >= 8 else 0):
                want[d, i] = n
    got = benchmark_passages(spark.createDataFrame([(d, " ".join(x)) for d, x in enumerate(texts)], "doc_id bigint, text string"),
                             spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in got.collect()} == want and len(want) > 100


@pytest.mark.parametrize("size", [8, 15, 38, 150])
def test_items_with_the_most_edits_are_found_whatever_the_edits_are(spark, size):
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    n = size // 5
    items = [[word() for _ in range(size)] for _ in range(25)]

    def changed(item, places, kind):
        return [w for k, old in enumerate(item) for w in
                ([old] if k not in places else {"replaced": [word()], "deleted": [], "inserted": [old, word()]}[kind])]

    docs, truth = [], set()
    for i, item in enumerate(items):
        for kind in ("replaced", "deleted", "inserted"):
            for places in (range(n), range(size - n - 1, size - 1), rng.sample(range(size - 1), n)):
                around = [word() for _ in range(rng.randrange(60))]
                truth.add((len(docs), i))
                docs.append((len(docs), " ".join(around + changed(item, places, kind) + around[:20])))
        docs.append((len(docs), " ".join(changed(item, range(1, 2 * n + 3, 2), "replaced"))))
    got = benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == truth


def test_short_items_and_items_without_spaces_are_found(spark):
    # Made-up items; the fourth has one changed character in document 3.
    benchmark = [(0, "Zebra"), (1, "seven green rivers"), (2, "one two three four five six seven"), (3, "山川草木花鳥風月春夏秋冬"), (4, "雨雪")]
    docs = [(0, "a (zebra), or zebras"), (1, "x seven, green rivers"), (2, "one two three four five six eight"),
            (3, "天地山川草木花石風月春夏秋冬人"), (4, "x 大雨雪"), (5, "seven green"), (6, "雨大雪"), (7, "one two three four five six seven")]
    got = benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame(benchmark, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in got} == {
        (0, 0, 1, 0), (1, 1, 1, 0), (3, 3, 2, 1), (4, 4, 2, 0), (7, 2, 0, 0)}


def test_quality_on_held_out_documents(spark):
    # Made-up texts: "awful" and "nasty" stand for insults, and rows of signs for broken text.
    rng = random.Random(5)
    docs, bad = [], {}
    for i in range(900):
        words = [rng.choice(["river", "stone", "green", "walk", "letter", "cloud", "seven"]) + str(rng.randrange(40)) for _ in range(60)]
        kind = rng.choice(["good", "good", "good", "insult", "signs"])
        if kind == "insult":
            words[rng.randrange(60)] = rng.choice(["awful", "Nasty."])
        docs.append((i, " ".join(w + "$$" if kind == "signs" else w for w in words), rng.choice(["a", "b", None]), None))
        bad[i] = kind != "good"
    docs += [(5000, None, "a", "en"), (5001, "", None, None), (None, "text", "a", "en")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, source string, lang string")
    labels = [(i, int(not b), 0) if i % 2 else (i, None, int(b)) for i, b in bad.items() if i < 600]
    got = {r["doc_id"]: r for r in quality_scores(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()}
    assert len(got) == 903
    assert sum(got[i]["kept"] == bad[i] for i in range(600, 900)) <= 6
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality_scores(docs.where("doc_id is not null"), none).where("not kept").count() == 0


def test_deep_pages_take_linear_time():
    def seconds(depth):
        start = time.perf_counter()
        assert main_text("<body>" + "<div>" * depth + "<article><p>Deep text.</p></article>" + "</div></span>" * depth) == "Deep text."
        return time.perf_counter() - start

    seconds(100)
    assert seconds(40_000) < 60 * max(seconds(4_000), 0.02)
