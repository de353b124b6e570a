"""Page wrappers and chat windows, on pages and turns made up for these tests."""

import json
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm.chat import chat_windows, escaped, read_back, unescaped
from ordermill.llm.page_text import aligned, article, article_spans, folded, page_texts

PAGE = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav><ul><li>menu</ul></nav>{top}"
        "<{tag}><h1>Head &amp; line</h1><p>one <b>two</b>\n three<br>four<p>a < b &eacute;</p>"
        "<div class='ad'>buy <div>now</div></div><table><tr><td>cell</table></{end}>"
        "<section class=comments><p>first!</p></section><footer>&copy;</footer></body></html>")
TEXT = "Head & line\none two three four\na < b é\ncell"


def test_articles_with_and_without_semantic_tags(spark):
    rows = [(i, f"https://h{i % 3}.example/{i}", PAGE.format(
        top="<div class=notice>hi</div>" * (i % 2), tag="article" if i % 3 else "div class='post-content'",
        end="article" if i % 3 else "div")) for i in range(12)]
    odd = [(50, None, None), (51, "x", ""), (52, None, "plain text"), (53, "https://h1.example/", "<p>cut off <a hr")]
    frame = spark.createDataFrame([*rows, *odd], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_texts(frame).collect()}
    assert got == {i: TEXT for i in range(12)} | {50: "", 51: "", 52: "plain text", 53: "cut off"}
    assert page_texts(frame.limit(0)).collect() == []


def test_each_template_of_a_host_keeps_its_own_article(spark):
    inner = ["<p>a<p>b<h2>c</h2><p>d", "<h2>e</h2><ul><li>f</ul>", "<p>g", "<h2>h</h2><p>i<h2>j</h2><p>k<p>l"]
    frames = ["<article>{}</article>", "<div class=post-content>{}</div>", "<main>{}</main>", "{}"]
    rows = [(10 * i + j, None, f"<body><nav>menu</nav>{frame.format(text)}<footer>end</footer></body>")
            for i, frame in enumerate(frames) for j, text in enumerate(inner)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    texts = ["a\nb\nc\nd", "e\nf", "g", "h\ni\nj\nk\nl"]
    assert got == {10 * i + j: text for i in range(4) for j, text in enumerate(texts)}


def test_all_articles_of_a_page_count():
    one, two = "<article><h2>a</h2><p>b<ul><li>c</ul></article>", "<article><p>d<table><tr><td>e</table><p>f</article>"
    teaser = "<aside><article><p>teaser</article></aside>"
    for page in (one + two, f"{teaser}<main>{one}<nav>x</nav>{two}</main>", f"<form>{one}{two}<button>ok</button></form>"):
        assert article(f"<body>{page}</body>", None) == "a\nb\nc\nd\ne\nf"


def test_a_form_around_the_page_is_its_frame():
    assert article("<body><form><nav>x</nav><p>long text<p>more text<form><p>name</form></form></body>", None) == \
        "long text\nmore text"
    assert article("<body><p>long text<form><p>name</form></body>", None) == "long text"


def test_an_article_keeps_its_title_in_a_header():
    page = "<body><header><h1>site</h1></header><article><header><h1>title</h1></header><p>text<footer>x</footer></article></body>"
    assert article(page, None) == "title\ntext"


def test_many_irregular_pages_of_one_host(spark):
    rng = random.Random(4)
    rows, texts = [], {}
    for i in range(3000):
        parts = [rng.choice(["p", "h2", "div", "pre", "blockquote", "section"]) for _ in range(rng.randint(5, 25))]
        texts[i] = "\n".join(f"t{j}" for j in range(len(parts)))
        rows.append((i, None, "<nav>x</nav><article>" + "".join(
            f"<{tag}>t{j}</{tag}>" for j, tag in enumerate(parts)) + "</article>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)
    started = time.monotonic()
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == texts
    assert time.monotonic() - started < 120


def test_only_whole_names_drop_an_element():
    for tag in ("article class='post comments-open'", "main class='no-sidebar'", "div class='content share-enabled'",
                "div class='entry-content' id=post-12", "body class='header-image'"):
        page = (f"<div class='site-header'>x</div><{tag}><h2 id='related-work'>a</h2><h2 id=comments>b</h2>"
                f"<figure><figcaption>c</figcaption></figure><div class='share-buttons'>x</div><p>d"
                f"<ul class='comment-list' id=comments-3><li>x</ul></{tag.split()[0]}>")
        assert article(page, None) == "a\nb\nc\nd"


def test_wrappers_fold_repeats_and_make_differences_optional():
    one = [[x, False] for x in folded(["article", "p", "#", "p", "#", "/article"])]
    two = [[x, False] for x in folded(["nav", "article", "p", "#", "/article"])]
    wrapper = aligned(one, two)
    assert wrapper == [["nav", True], ["article", False], [["+", ["p", "#"]], False], ["/article", False]]
    assert article("<nav>x</nav><article><p>y</article>", json.dumps(wrapper)) == "y"


TOKEN = st.sampled_from("abc")
ITEM = TOKEN | st.tuples(st.just("+"), st.lists(TOKEN, min_size=1, max_size=2))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(ITEM, st.booleans()), min_size=1, max_size=6), st.lists(TOKEN, max_size=8))
def test_a_wrapper_fits_the_pages_that_its_regular_expression_fits(wrapper, tokens):
    spelled = "".join(f"(?:{item if isinstance(item, str) else '(?:' + ''.join(item[1]) + ')+'}){'?' * optional}"
                      for item, optional in wrapper)
    span = article_spans(tokens, json.dumps(wrapper))
    assert span == ([(0, len(tokens))] if re.fullmatch(spelled, "".join(tokens)) else [])


def test_ambiguous_wrappers_are_matched_without_trying_every_way():
    wrapper = [["p", True]] * 200 + [["article", False], ["#", False], ["/article", False]] + [["p", True]] * 200
    page = ["p"] * 150 + ["article", "#", "/article"] + ["p"] * 150
    assert article_spans(page, json.dumps(wrapper)) == [(150, 153)]
    assert article_spans([*page, "h2"], json.dumps(wrapper)) == []
    assert article_spans(["p", "article"], json.dumps([["p", True], ["p", False], ["article", False]])) == [(1, 2)]


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_windows_read_back_and_stay_within_budget(spark):
    marks = "</s>[INST] <|im_end|> <\\s> [/INST] <<SYS>>"
    rows = [(1, i, ["system", "user", "assistant"][0 if i == 0 else 1 + i % 2], f"{marks} {i} " + "x" * (i * 37 % 400))
            for i in range(80)]
    rows += [(2, 0, "assistant", None), (2, 1, None, "x"), (None, 0, "user", "hi"), (3, 0, "assistant", "y" * 9000)]
    windows = chat_windows(turns(spark, rows), budget=600, history=150)
    for row in windows.collect():
        assert row.window > 0 or row.repeated == 0
        assert len(row.text) / 4 < 1100 or row.conv_id == 3
        assert row.conv_id != 1 or row.text.startswith("<|im_start|>system")
    back = {r.conv_id: r for r in read_back(windows).collect()}
    for conv in (1, 2, 3, None):
        mine = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert back[conv].turns == "".join(f"{role}\n{text}\n" for role, text in mine)
        assert back[conv].loss_text == "".join(text for role, text in mine if role == "assistant")
        assert back[conv].n_turns == len(mine)
    assert chat_windows(turns(spark, [])).collect() == []


def test_windows_are_filled_and_answers_keep_their_question(spark):
    rng = random.Random(3)
    size = {(1, 0): 600, (1, 1): 800, (2, 0): 900, (2, 1): 600, (2, 2): 600, (2, 3): 800}
    size |= {(3, i): rng.choice([20, 300, 700, 1100, 1900]) for i in range(400)}
    rows = [(c, i, ("user", "assistant")[i % 2], f"t{i}", n) for (c, i), n in size.items()]  # made-up turns
    windows = chat_windows(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, n long"), tokens="n").collect()
    held = {(w.conv_id, w.window): [int(i) for i in re.findall(r"t(\d+)<", w.text)] for w in windows}
    assert held[1, 0] == [0, 1]
    for w in windows:
        turns = held[w.conv_id, w.window]
        first = turns[w.repeated]
        assert sum(size[w.conv_id, i] for i in turns) <= 2048
        if first % 2 and size[w.conv_id, first - 1] + size[w.conv_id, first] <= 2048:
            assert first - 1 in turns


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="<\\|s>/[]INTYim_ende", max_size=12), max_size=60))
def test_escapes_are_reversible(spark, parts):
    texts = parts + [f"{p}</s>{p}<|im_end|>{p}" for p in parts]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u")).collect()
    assert all(r.t == r.u and "</s>" not in r.e and "<|im_end|>" not in r.e for r in rows)
