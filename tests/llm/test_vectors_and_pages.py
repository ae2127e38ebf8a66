"""Operators on embeddings, URLs and pages, over small rows made up here."""

import re

import numpy as np
import pytest

from adlens.llm import html_text, jobs, url_filter, vectors


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        base = rng.standard_normal(24)
        for _ in range(5):
            rows.append(((base + rng.standard_normal(24) * rng.choice([0, 0.1, 0.25, 0.6])).astype(float).tolist(), int(i % 3)))
    rows += [(rows[0][0], 0), (rows[0][0], 0), (rows[0][0], None), (None, 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1),
             ([None, *rows[1][0][1:]], 1), ([], 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([1e-30] * 24, 2), ([1e30] * 24, 2)]
    frame = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.abs(v).max() for i, (v, label) in enumerate(rows)
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {i: set() for i in range(len(rows))}
    for a in unit:
        for b in unit:
            if a < b and rows[a][1] == rows[b][1] and len(unit[a]) == len(unit[b]):
                if unit[a] @ unit[b] / np.linalg.norm(unit[a]) / np.linalg.norm(unit[b]) >= 0.93:
                    near[a].add(b)
                    near[b].add(a)

    def smallest(node: int) -> int:
        group, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        return min(group)

    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.link_vectors(frame, recall=0.99999).collect()}
    assert got == {i: (len(near[i]), smallest(i), smallest(i) == i) for i in near}
    assert vectors.link_vectors(frame.where("vec_id < 0")).count() == 0


def test_hash_plan_finds_pairs_at_the_threshold():
    rng = np.random.default_rng(4)
    a = rng.standard_normal((3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other = rng.standard_normal((3000, 64))
    other -= (other * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    for rows in (500, 50_000, 5_000_000):
        bits, tables = vectors.hash_plan(rows, 0.93, 0.995)
        meet = (vectors.hash_codes(a, bits, tables) == vectors.hash_codes(b, bits, tables)).any(axis=1)
        assert meet.mean() > 0.98


PATTERNS = ["*.org/**", "**casino**", "*.a.com/x*/y", "**", "*b*", "*.net/en/1**", "**.exe", "plain", "**^b^**"]


def test_automaton_equals_regular_expressions():
    rng = np.random.default_rng(5)
    pieces = [".", "a", "b", "/", "org", "com", "x", "y", "casino", "net/en/1", ".exe", "plain", "é"]
    urls = ["", "plain", ".b.org/", ".a.com/x1/y"] + ["".join(rng.choice(pieces, rng.integers(1, 9))) for _ in range(500)]
    rules = [url_filter.UrlRule(p, "block") for p in PATTERNS] + [url_filter.UrlRule("z" * 100 + "*", "block")]
    found = url_filter.RuleAutomaton(rules).matches([u.encode() for u in urls])
    for column, rule in enumerate(rules):
        pattern = re.escape(rule.pattern).replace(r"\*\*", "(?s:.*)").replace(r"\*", "[^/]*").replace(r"\^", r"(?![A-Za-z0-9])[\x00-\x7f]")
        assert found[:, column].tolist() == [re.fullmatch(pattern, u) is not None for u in urls]


def test_word_rules_see_whole_words_of_the_canonical_url(spark):
    harmless = ["specialist.com/", "socialist.net/en", "docs.com/man/ssh-keygen", "cars.com/ford-escort", "www.pornic.fr/plages"]
    blocked = ["a.com/CASINO/", "a.com/%63asino", "a.com/x?y=1", "casino.com", "a.com/buy-cialis", "best-online-poker.com/en"]
    rows = [(place, f"http://{place}") for place in harmless + blocked]
    listed = url_filter.rules_from(spark.createDataFrame([("X", "block"), ("ford", "allow")], "phrase string, verdict string"))
    frame = spark.createDataFrame(rows, "place string, url string")
    verdicts = {r["place"]: r["verdict"] for r in url_filter.filter_urls(frame, url_filter.SPAM_RULES).collect()}
    assert verdicts == {**dict.fromkeys(harmless, "allow"), **dict.fromkeys(blocked, "block"), "a.com/x?y=1": "allow"}
    verdicts = {r["place"]: r["verdict"] for r in url_filter.filter_urls(frame, listed, default="none").collect()}
    assert {p: v for p, v in verdicts.items() if v != "none"} == {"a.com/x?y=1": "block", "cars.com/ford-escort": "allow"}


@pytest.mark.parametrize("url,expected", [
    ("https://WWW.Example.ORG/es/5?x=1", ("www.example.org", "/es/5", "example.org/es/", "block")),
    ("http://example.org/en/17#top", ("example.org", "/en/17", "example.org/en/1", "block")),
    ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
    ("http://a.net/x.com/de/1", ("a.net", "/x.com/de/1", None, "allow")),
    ("http://casino-win.net/en", ("casino-win.net", "/en", None, "block")),
    ("no scheme", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow")),
    ("x://h?q://z/y", ("h", "", None, "allow")),
])
def test_site_rules(spark, url, expected):
    rules = [url_filter.site_rule("org/", "allow"), url_filter.site_rule("example.org/es/", "block"),
             url_filter.site_rule("example.org/en/1", "block"), url_filter.site_rule("com/de/", "block"), *url_filter.SPAM_RULES]
    frame = spark.createDataFrame([(1, url, "old")], "page_id long, url string, verdict string")
    row = url_filter.filter_urls(frame, rules).collect()[0]
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected


def test_verdicts_of_the_site_rules_on_stored_pages(spark, tmp_path):
    expected = {"http://a.org/en/1": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
                "http://example.org/en/1": ("example.org/en/1", "block"), "http://www.example.org/en/12?x": ("example.org/en/1", "block"),
                "http://example.org/en/2": ("org/", "allow"), "http://a.com/fr/casino": ("com/fr/", "allow"),
                "http://a.com/de/": ("com/de/", "block"), "http://a.com/en/": (None, "allow")}
    spark.createDataFrame(list(enumerate(expected)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in jobs.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(expected.values()))


ARTICLE = "<h1>Title &amp; more</h1><p>First   block<br>of <b>text</b>.<p>Second\n block, long enough to matter in the vote.</p>"
SIDE = """<form><input><p>Search here</p></form><div class="cookie-notice">We use cookies</div><aside>Aside</aside>"""
PAGES = [
    f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav>{SIDE}"
    f"<article>{ARTICLE}</article><div class='comments'><p>{'A very long reader comment. ' * 20}</p></div><footer>End</footer></body></html>",
    f"<body><div class='menu'>Menu</div><div id=wrap class='with sidebar'><main>{ARTICLE}</main><div class=sidebar>Side</div></div><script>x('</p>')</script>",
    f"<body><div id='nav'>Menu</div><div class='content c12'>{ARTICLE}</div><div class='ad'>Buy</div><!-- <p>no</p> --></body>",
]


def test_main_text_of_pages(spark):
    expected = "Title & more\nFirst block of text.\nSecond block, long enough to matter in the vote."
    rows = [(i, f"http://h{i % 3}.example.com/{i}", p, "old") for i, p in enumerate([*PAGES, *PAGES])]
    rows += [(10, "http://h0.example.com/", None, ""), (11, None, "", ""), (12, "x", "plain <text", ""), (13, None, "<p", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(frame).collect()}
    assert got == {**{i: expected for i in range(6)}, 10: "", 11: "", 12: "plain", 13: ""}
    assert html_text.extract_text(frame.where("page_id < 0")).count() == 0


def test_pages_of_a_rarer_template_keep_their_article(spark):
    prose = "A sentence of the article that goes on for a while. " * 5
    common = f"<body><div class=text><p>{prose}</p></div></body>"
    rare = f"<body><div class=text>Teaser</div><main><p>{prose}</p></main></body>"
    rows = [(i, "http://two.example.com/", common) for i in range(5)] + [(9, "http://two.example.com/", rare)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys([*range(5), 9], prose.strip())


def own_text(source: str) -> str:
    return html_text.Page(source).text(None)


def test_side_names_take_no_part_of_the_article():
    prose = "A sentence of the article that goes on for a while. " * 5
    sections = f"<section id='related-work'><h2 id=search>Search</h2><p>{prose}</p></section><section id=comments><p>On comments</p></section>"
    assert own_text(f"<article><p>{prose}</p>{sections}</article>").split("\n") == [prose.strip(), "Search", prose.strip(), "On comments"]
    assert own_text(f"<body><div class='elementor-widget'><p>{prose}</p></div></body>") == prose.strip()
    widgets = f"<div class=widget><p>{prose}</p></div>" * 3
    assert own_text(f"<body><div class='site-footer'>End</div><div>{widgets}</div></body>") == "\n".join([prose.strip()] * 3)
    assert own_text(f"<main><div class=widget><p>{prose}</p></div></main>") == prose.strip()


@pytest.mark.parametrize("name", ["comments", "commentlist", "post-comments", "ad-slot", "adsbygoogle", "cookie-law-info-bar", "sharedaddy",
                                  "jp-relatedposts"])
def test_comments_and_adverts_are_left_out_however_long(name):
    side = f"<div class='{name}'><p>{'Words that are no part of the article at all. ' * 40}</p></div>"
    for page in ("<article><h1>Title</h1><p>Short.</p></article>{}", "<article><h1>Title</h1><p>Short.</p>{}</article>",
                 "<body><div class=post-header><h1>Title</h1></div><div><p>Short.</p></div>{}</body>"):
        assert own_text(page.format(side)) == "Title\nShort."


def test_apostrophes_in_tags_end_no_text():
    assert own_text("<article><p>One <a title=it's href=x>two</a> three.</p><p>It's four.</p></article>") == "One two three.\nIt's four."
    assert own_text("""<article><p data-a="x > y" data-b='"' don't>One</p><p title = 'a>b'>It's two.</p></article>""") == "One\nIt's two."


def test_the_host_overrules_a_page(spark):
    """The page would choose the element of its only paragraph; its host knows the one around it."""
    prose = "A sentence of the article that goes on for a while. " * 3
    usual = f"<body><div class=story><h1>Title</h1><div class=lead><p>{prose}</p></div></div></body>"
    odd = f"<body><div class=story><div class=lead><p>{prose}</p></div><ul><li>Noon</ul></div></body>"
    other = f"<body><div class=text><p>{prose}</p></div></body>"
    assert own_text(odd) == prose.strip()
    rows = [(i, "http://a.example.com/", page) for i, page in enumerate([usual] * 4 + [other] * 2 + [odd])]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(4), f"Title\n{prose.strip()}"), 4: prose.strip(), 5: prose.strip(), 6: f"{prose.strip()}\nNoon"}


def test_text_beside_the_largest_element_is_kept():
    prose = "A sentence of the article that goes on for a while. "
    lead, story = (prose * 3).strip(), (prose * 7).strip()
    assert own_text(f"<body><div class=lead>{lead}</div><div class=story>{story}</div></body>") == f"{lead}\n{story}"
    assert own_text(f"<body><div><h1>Title</h1></div><div><p>{story}</p></div></body>") == f"Title\n{story}"
    assert own_text(f"<body><div>Home</div><div><div><p>{lead}</p></div><div><p>{story}</p></div></div></body>") == f"{lead}\n{story}"


@pytest.mark.parametrize("skipped", ["<svg viewBox='0 0 1 1' />", "<svg><svg><text>a</text></svg><text>b</text></svg>", "<button>",
                                     "<button><b>Buy</b></button>", "<svg>", "<iframe src='x'/>", "<select><option>a</select>"])
def test_skipped_elements_end_at_their_own_closing_tag(skipped):
    page = f"<article><p>First {skipped}part.</p><p>Where <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p>{{}}<p>Last.</p></article>"
    for later in ("", "<svg><text>c</text></svg><button>d</button>"):
        assert own_text(page.format(later)) == "First part.\nWhere x=1.\nLast."
    assert own_text("<p>Text<script>let a = 1 <p>no") == "Text"
