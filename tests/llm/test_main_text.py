from prepkit.llm import main_text

# Invented pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div><header><h2>Site</h2></header>
<article><h1>Head &amp; <i>tail</i></h1><p><b>First
  line.<br>Second&nbsp;line &lt;3 a < b</b><p class='x>y'>Third<div id="reader-comments"><p>Me too</p></div>
<aside>See also</aside><form><p>Mail</p></form><ul><li>one<li>two</ul></article><footer>&copy; X</footer></body></html>"""


def texts(page):
    return [t for _, _, t in main_text.text_blocks(page)[0]]


def test_blocks_of_one_page():
    assert texts(PAGE) == ["Head & tail", "First line. Second line <3 a < b", "Third", "one", "two"]


def test_names_that_tell_what_a_page_has_remove_nothing():
    page = ("<body class='single has-sidebar'><div class='post no-comments'><p>Text</p><pre><code>x = 1 "
            "<span class='comment'># note</span></code></pre><p>So <math><mi>a</mi><mo>=</mo><mi>b</mi></math></p></div>"
            "<div class='main-sidebar'>Links</div><div id='comments'>Nice!</div></body>")
    assert texts(page) == texts(f"<article>{page}</article>") == ["Text", "x = 1 # note", "So a=b"]


def test_pages_with_ids_in_their_names_share_a_tree(spark):
    rows = [(i, f"https://ids.example/{i}", f"<body class='postid-{i}'><div>Our offers</div><p id='p{i}'>Story {i} of the day</p>")
            for i in range(100, 140)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} of the day" for i in range(100, 140)}


def test_broken_and_bare_markup():
    assert texts("plain &amp text") == ["plain & text"]
    assert texts("<div>a</div>b<p>c &am") == ["a", "b", "c &am"]
    assert texts("<article><p>x<b>y</p>z</article") == ["xy", "z"]
    assert texts('<p title="unclosed>a</p><p>b') in (["a", "b"], ["b"])
    assert texts(None) == texts("") == texts("<p> </p><script>") == []


def test_site_style_tree_removes_unmarked_furniture(spark, tmp_path):
    def page(site, i):
        return (f"<body><div class='q1'>Welcome to {site}, dear reader</div><div class='q2'><h1>Story {i}</h1>"
                f"<p>Text {i} of {site}</p><p>More {i * 7}</p></div><div class='q3'>All rights {i % 2}</div></body>")
    rows = [(i, f"https://{s}.example.org/{i}", page(s, i)) for s in ("big", "other") for i in range(40)]
    rows += [(100, "https://small.example.org/1", page("small", 1)), (101, None, None), (None, "no url", "<p>a</p>")]
    rows += [(200 + i, "https://copies.example.org/", "<p>The same</p>") for i in range(20)]
    spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, site string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {(r["page_id"], r["url"]): r for r in main_text.page_texts(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i in range(40):
        row = got[i, f"https://big.example.org/{i}"]
        assert row["text"] == f"Story {i}\nText {i} of big\nMore {i * 7}" and row["n_chars"] == len(row["text"])
    assert got[100, "https://small.example.org/1"]["text"].startswith("Welcome")
    assert got[101, None]["text"] == "" and got[None, "no url"]["text"] == "a"
    assert got[205, "https://copies.example.org/"]["text"] == "The same"
    spark.createDataFrame([], "page_id long, url string, html string").write.mode("overwrite").parquet(str(tmp_path / "pages.parquet"))
    assert main_text.page_texts(spark, str(tmp_path)).count() == 0


def test_a_large_site_is_cleaned_like_a_small_one(spark, monkeypatch):
    def pages():
        rows = [(i, "https://large.example/" + str(i), f"<div class=bar>Our offers</div><p>Story number {i} of the day</p>")
                for i in range(40)]
        return {r.page_id: r.text for r in main_text.extract_main_text(
            spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = pages()
    monkeypatch.setattr(main_text, "SITE_PAGES", 3)
    assert pages() == whole == {i: f"Story number {i} of the day" for i in range(40)}
