"""Tests for main-text extraction on synthetic sites."""

import html
import math
import random
import re
from collections import Counter

import pytest

from lendfunnel.llm import queries
from lendfunnel.llm.dom import Page
from lendfunnel.llm.pruning import extract_page_text
from lendfunnel.llm.style_tree import extract_main_text, build_site_style_trees
from lendfunnel.llm.tables import read_table
from tests.comparing import rows
from tests.llm.corpus import prose, table

PAGES_SCHEMA = "page_id long, url string, html string"
# No tag, class or ID marks the boilerplate here, so only comparing pages can detect it.
LAYOUTS = [
    """<div class="k1">{top}</div><div class="k2"><div class="q"><h1>{title}</h1><p>{first}</p>
    <div class="z">{advert}</div><p>{second}</p></div><div class="w"><div class="v">{comment}</div>
    </div></div><div class="y">{legal} {number}</div>""",
    """<table><tr><td>{top}<td><h1>{title}</h1><p>{first}<p>{second}<td><p>{advert}
    <tr><td>{legal} {number}</table>""",
    """<div><p>{legal}</p></div><div><div><h1>{title}</h1></div><div>{first}<br>{second}</div>
    <div>{advert}</div></div><div><a href="/{number}">{comment}</a></div>""",
    """<p>{top}</p><h1>{title}</h1><div id="p{number}"><p>{first}</p><p class="n">{advert}</p>
    <ul><li>{second}</ul></div><ol><li><p>{comment}</p></ol><p>{legal}</p>""",
    """<div class="b-1">{legal}</div><div class="b-2"><h1>{title}</h1><p>{first}<p>{second}</div>
    <div class="b-3">"""
    + '<div class="r"><h4>Ann</h4><p>{comment}</p></div>' * 9,
    """{top}<div id="w">{advert}<div><h1>{title}</h1><p>{first}<p>{second}</div></div>{legal}""",
    """<center>{top}<div><h1>{title}</h1>{first}<br>{second}</div>{legal} {number}</center>""",
]
# Layouts with misleading tag, class or ID names. Each goes between a site-title header and a footer.
PAGE_TEMPLATE = "<header><h1>{top}</h1></header><nav><a href=/>{advert}</a></nav>%s<footer>{legal}</footer>"
MISLEADING_LAYOUTS = [
    '<article class="post category-social"><h2>{title}</h2><p>{first}<p>{second}</article>',
    '<div class="content has-sidebar"><article><h2>{title}</h2><p>{first}<p>{second}</div>',
    '<article><h1>{title}</h1><p>{first}<section id="market-share"><p>{second}</section></article>',
    '<article><p>{title}<h2 id="Social_history">{first}</h2><p>{second}</article>',
    '<article><h1>{title}</h1><p><span class="share-price">{first}</span> {second}</article>',
    """<div><h1>{title}</h1><p>{first}<p>{second}</div>
    <div class="replies"><div class="reply">{comment} {comment} {comment} {comment}</div></div>""",
    "<div><h2>{title}</h2><p>{first}<p>{second}</div><div>%s</div>"
    % ("<div>{comment}</div>" * 9),
    "<section><h2>{title}</h2><p>{first}</section><section id=a><div><p>{second}</div></section>",
    '<div class="sidebar"><h2>{title}</h2><p>{first}<p class="notice">{second}</div>',
    "<form><p>{title} <span class=social>{first}</span><section id=share>{second}</section></form>",
    """<div class="post by-{title}"><header><h2><a href=/>{title}</a></h2></header><p>{first}
    <div class=k>{advert}</div><p>{second}</p><h3>{top}</h3>"""
    + "<div class=t>%s</div></div>"
    % ("<div class=u><p>{comment}<div>Answer</div></div>" * 30),
]

# Boilerplate inserted between or after the paragraphs of an article.
INLINE_BOILERPLATE = [
    "<ins class=adsbygoogle>{comment}</ins>",
    "<div id=div-gpt-ad-123-0>{comment}</div>",
    "<div class=x><span>Advertisement</span><p>{comment}</div>",
    "<div><p>- Anzeige -</p><div>{comment}</div></div>",
    "<p aria-label=Advertisement>{comment}</p>",
    '<div style="VISIBILITY: hidden">{comment}</div><p style="top:0;DISPLAY:\n NONE">{comment}',
    "<label>Your email <input></label>",
    "<ul><li><a href=#>Share</a><li><a href=#>Print this</a></ul>",
]
TRAILING_BOILERPLATE = [
    "<div id=disqus_thread><div><p>{comment}</div></div>",
    '<div class="c-comments js-comments"><p>{comment}</div>',
    "<div itemprop=comment><p>{comment}</div>",
    "<section><h2>Comments (2)</h2>" + "<article><p>{comment}</article>" * 2,
    "<div><h3>9 Kommentare</h3>"
    + "<div class=c>{title}<p>{comment}</p><a href=#>Re</a></div>" * 9,
    "<h3>Read more</h3><ul><li><a href=1>{comment}</a><li><a href=2>{title}</a></ul>",
]
# Articles with real content that resembles the boilerplate above.
BOILERPLATE_LIKE_LAYOUTS = [
    "<h1>{title}</h1><div class=b><p>Advertisement<p>{first}<p>{second}</div>",
    "<h1>{title}</h1><p>{first}<section><h2>Advertisements</h2><p>{second}</section>",
    "<h1>{title}</h1><p>{first}<section><h2>Comments</h2><p>{second}</section>",
    "<h1>{title}</h1><section><h2>Comments</h2><div><p>{first}<p>{second}</div></section>",
    "<h1>{title}</h1><p>{first}<ul><li><a href=1>{title}</a></ul><p>{second}",
    "<h1>{title}</h1><p>{first}<ul><li><a href=1>{second}</a></ul>",
    '<h1>{title}</h1><p>{first}<p style="backface-visibility: hidden">{second}',
    "<hgroup><h1>{title}</h1></hgroup><p>{first}<fieldset><legend>{title}</legend>{second}",
]
LEGAL_NOTICE = "This site uses cookies, and all rights are reserved."


def site(layout, host, page_ids):
    """Yield a page row and a row with its expected article text for each page of a site."""
    for page_id in page_ids:
        page_fields = {
            name: prose(f"{host} {page_id} {name}", num_words)
            for name, num_words in {
                "title": 5,
                "first": 40,
                "second": 30,
                "comment": 12,
            }.items()
        }
        shared_fields = {
            "top": prose(1, 9),
            "advert": prose(page_id % 2 + 2, 15),
            "legal": prose(4, 200),
        }
        page_html = layout.format(**page_fields, **shared_fields, number=page_id)
        article = " ".join(page_fields[name] for name in ("title", "first", "second"))
        yield (page_id, f"https://{host}/{page_id}", page_html), (page_id, article)


@pytest.mark.parametrize("max_broadcast_nodes", [10**6, -1])
def test_removes_templates_by_entropy_alone(spark, max_broadcast_nodes):
    cases = [
        case
        for n, layout in enumerate(LAYOUTS)
        for case in site(layout, f"site{n}.example", range(100 * n, 100 * n + 20))
    ]
    pages, articles = zip(*cases)
    result_df = extract_main_text(
        table(spark, PAGES_SCHEMA, pages), max_broadcast_nodes=max_broadcast_nodes
    )
    assert rows(result_df, "page_id", "text") == list(articles)
    assert all(
        extract_page_text(Page(page[2]), {}) != article[1] for page, article in cases
    )


@pytest.mark.parametrize("use_names", [True, False])
def test_entropy_overrides_misleading_names(spark, use_names):
    cases = [
        case
        for n, layout in enumerate(MISLEADING_LAYOUTS)
        for case in site(
            PAGE_TEMPLATE % layout, f"site{n}.example", range(100 * n, 100 * n + 30)
        )
    ]
    pages, articles = zip(*cases)
    result_df = extract_main_text(
        table(spark, PAGES_SCHEMA, pages), use_names=use_names
    )
    assert rows(result_df, "page_id", "text") == list(articles)


def test_unnamed_div_on_some_pages_does_not_affect_extraction(spark):
    layout = "<div><h2>{title}</h2><p>{first}<p>{second}</div><div><p>{legal}</div>"
    extra_div_cases = site("<div>{advert}</div>" + layout, "a.test", range(15, 30))
    pages, articles = zip(*site(layout, "a.test", range(15)), *extra_div_cases)
    assert rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text"
    ) == list(articles)


def test_names_break_ties_between_elements_with_similar_entropy(spark):
    layout = """<article><h1>{title}</h1><p>{first} <span class=share>Tweet</span>
    <div class=ad-slot>{comment}</div><p>{second}<div id=comments><p>{comment}</div></article>"""
    pages, articles = zip(*site(layout, "a.test", range(30)))
    assert rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text"
    ) == list(articles)


def test_removes_boilerplate_within_article(spark):
    bodies = [f"{snippet}<p>{{second}}" for snippet in INLINE_BOILERPLATE] + [
        f"<p>{{second}}{snippet}" for snippet in TRAILING_BOILERPLATE
    ]
    layouts = ("<article><h1>{title}</h1><p>{first}</p>" + body for body in bodies)
    cases = [
        case
        for n, layout in enumerate(layouts)
        for case in site(
            PAGE_TEMPLATE % layout, f"site{n}.example", range(100 * n, 100 * n + 20)
        )
    ]
    pages, articles = zip(*cases)
    assert rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text"
    ) == list(articles)


def test_keeps_content_that_resembles_boilerplate(spark):
    pages = [
        page
        for n, layout in enumerate(BOILERPLATE_LIKE_LAYOUTS)
        for page, _ in site(
            f"<article>{layout}", f"site{n}.example", range(100 * n, 100 * n + 20)
        )
    ]
    expected = [
        (page_id, " ".join(re.sub("<[^>]*>", " ", page_html).split()))
        for page_id, _, page_html in pages
    ]
    assert (
        rows(extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize("limit", [10**6, -1])
def test_removes_boilerplate_paragraph_styled_like_content(spark, limit):
    layouts = [
        "<h1>{title}</h1><p>{first}<p>{second}<p>%s",
        "<div><h1>{title}</h1><p>{first}<p>%s<p>{second}</div>",
        "<div><h1>{title}</h1>{first}<br><br>{second}<hr>%s</div>",
    ]
    cases = [
        case
        for n, layout in enumerate(layouts)
        for case in site(
            layout % LEGAL_NOTICE, f"site{n}.example", range(100 * n, 100 * n + 20)
        )
    ]
    pages, articles = zip(*cases)
    result_df = extract_main_text(
        table(spark, PAGES_SCHEMA, pages), limit, use_names=False
    )
    assert rows(result_df, "page_id", "text") == list(articles)


def test_keeps_repeated_paragraphs_that_are_not_boilerplate(spark):
    body = prose(1, 90)
    articles_by_host = {
        "few": [[prose(n, 60), LEGAL_NOTICE] for n in range(2, 6)],
        "quoted": [[prose(n, 60), *[LEGAL_NOTICE] * (n % 2)] for n in range(2, 42)],
        "copies": [[body, LEGAL_NOTICE, prose(n, 9)] for n in range(2, 42)],
        "headed": [["Ingredients", prose(n, 60)] for n in range(2, 42)],
        "facts": [
            [prose(n, 60), f"The village has {n} houses and one inn."]
            for n in range(2, 42)
        ],
    }
    articles = [
        (host, paragraphs)
        for host in articles_by_host
        for paragraphs in articles_by_host[host]
    ]
    pages = [
        (n, f"//{host}", "<p>".join(["", *paragraphs]))
        for n, (host, paragraphs) in enumerate(articles)
    ]
    actual = rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text"
    )
    assert actual == [
        (n, " ".join(paragraphs)) for n, (_, paragraphs) in enumerate(articles)
    ]


def test_keeps_headings_and_tables_common_to_all_articles(spark):
    layout = """<div><h1>{}</h1><p>{}<h2 id=Comments class=h>Comments</h2><p>{}
    <table class=data><tr><td class=label>Sold<td>{}</table></div>"""
    page_fields = [
        (prose(n, 3), prose(-n - 99, 30), prose(n + 50, 9), 10**9 + n)
        for n in range(30)
    ]
    pages = [
        (n, "//a.test", layout.format(*fields)) for n, fields in enumerate(page_fields)
    ]
    assert rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text"
    ) == [
        (n, "{} {} Comments {} Sold {}".format(*fields))
        for n, fields in enumerate(page_fields)
    ]


def test_style_trees_match_in_memory_reference(spark):
    def make_random_element(depth):
        names = rng.sample("abc", rng.randint(0, 3)) if depth else []
        return rng.choice(["", "x", "yy", "zzz"]), {
            name: make_random_element(depth - 1) for name in names
        }

    def render_html(text, children):
        return text + "".join(
            f"<div class={name}>{render_html(*child)}</div>"
            for name, child in children.items()
        )

    def merge_elements(elements):
        """Merge one element across pages and yield statistics for that node and its descendants."""
        if (num_pages := len(elements)) > 1:
            text_counts = Counter(text for text, _ in elements)
            layout_counts = Counter(tuple(children) for _, children in elements)
            total_chars = sum(len(text) * count for text, count in text_counts.items())
            weighted_text_entropy = sum(
                len(text) * count * math.log(count, num_pages)
                for text, count in text_counts.items()
            )
            layout_entropy = -sum(
                count / num_pages * math.log(count / num_pages, num_pages)
                for count in layout_counts.values()
            )
            yield 1 - weighted_text_entropy / (total_chars or 1), layout_entropy, len(
                layout_counts
            ), total_chars / num_pages
            for name in "abc":
                yield from merge_elements(
                    [children[name] for _, children in elements if name in children]
                )

    rng = random.Random(1)
    roots_by_host = {
        f"h{n}": [make_random_element(3) for _ in range(n * n)] for n in range(1, 9)
    }
    pages = [
        (host, render_html(*root))
        for host in roots_by_host
        for root in roots_by_host[host]
    ]
    trees_df = build_site_style_trees(table(spark, "host string, html string", pages))
    actual = rows(trees_df, "content", "presentation", "layouts", "chars")
    expected = [
        node for roots in roots_by_host.values() for node in merge_elements(roots)
    ]
    assert sorted(actual) == sorted(
        (round(content, 6), round(presentation, 6), *rest)
        for content, presentation, *rest in expected
    )


def test_learns_rare_template_on_large_host(spark):
    cases = [
        *site(LAYOUTS[0], "a.test", range(5)),
        *site(LAYOUTS[1], "a.test", range(5, 900)),
    ]
    pages, articles = zip(*cases)
    assert rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text"
    ) == list(articles)


def test_keeps_unwrapped_body_text_when_pages_differ_only_in_title(spark):
    body = prose(1, 80)
    titles = [prose(n, 4) for n in range(2, 12)]
    pages = [
        (n, "//a.test", f"<div><h1>{title}</h1>{body}")
        for n, title in enumerate(titles)
    ]
    actual = rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages)), "page_id", "text"
    )
    assert actual == [(n, f"{title} {body}") for n, title in enumerate(titles)]


def test_entropies_match_hand_computed_values(spark):
    pages = [
        ("h", f"<p>same</p><h1>{'ab'[n // 2]}</h1><h2>{'wxyz'[n]}!</h2>")
        for n in range(4)
    ]
    tree_df = build_site_style_trees(
        table(spark, "host string, html string", [*pages, ("h", "<ul>")])
    )
    root_entropy = -(0.8 * math.log(0.8, 5) + 0.2 * math.log(0.2, 5))
    expected = [(0, 1, root_entropy, 2), (1, 0.5, 0, 1), (2, 1, 0, 1), (4, 0, 0, 1)]
    actual = sorted(rows(tree_df, "chars", "content", "presentation", "layouts"))
    assert actual == [pytest.approx(node, abs=1e-6) for node in expected]


@pytest.mark.parametrize(
    "page, text",
    [
        ("a<b>b</b> c<br>d<p>e\n\t f</p>g", "ab c d e f g"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; 1 < 2", "<b> &amp; é😀 1 < 2"),
        (
            '<title>t</title><SCRIPT>"</p>"</script ><style>p{}</style><!-- <p>c -->x',
            "x",
        ),
        ("<p title='a>b' data-x=\"<p>\">x<script>never closed", "x"),
        (
            "<nav>m</nav><div class='Cookie-Notice'>c</div><p>x</p><p hidden>h<form>f</form>",
            "x",
        ),
        (
            "<form><div class='has-sidebar'><h1>t</h1><p>body</p><aside>s</aside></form>",
            "t body",
        ),
        (
            "<header>site</header><article><header><h1>t</h1></header><p>body</article>",
            "t body",
        ),
        (
            "<article><p>x</p></article><div id=comments><article><p>a long reply</div>",
            "x",
        ),
        (
            "<p>read <a href=x>this</a></p><table><tr><th>a<td>b</table></div></p>",
            "read this a b",
        ),
        (
            "<section><h1>t</h1><p>a longer part</section><section><p>end",
            "t a longer part end",
        ),
        (
            "<div><h1>t</h1><div class=l>hi</div><div class=b><p>the body</div>",
            "t hi the body",
        ),
        (
            "<article class='tag-social'><h1>t</h1></article><footer>a long footer</footer>",
            "t",
        ),
        (
            "<a href=#m>skip</a><div><a href=h>home</a> | <a href=a>about</a><p>x</div>",
            "x",
        ),
        ("<div><h1>t</h1>read all of <a href=x>this</a></div>", "t read all of this"),
        (
            "<p>a <span hidden>h<span>i</span>j</span><ins class=ad>buy</ins><span>b</span>",
            "a b",
        ),
        ("<x-bar class=cookie>c</x-bar><p>a <video><source>no player</video> b", "a b"),
        ("<p>a <span class=ad>never closed<p>b <x-icon class='share'/> c", "a b c"),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="long references"
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("x" + '<a b="' * 20_000, "x", id="unclosed"),
    ],
)
def test_extracts_page_text_without_style_tree(page, text):
    assert extract_page_text(Page(page), {}) == text


@pytest.mark.parametrize("limit", [10**6, -1])
def test_handles_edge_case_rows(spark, limit):
    duplicate_html = "<nav>menu</nav><article><h1>t</h1><p>copied</p></article>"
    long_text = prose(1, 300_000)
    pages = [(1, "http://a.example/", duplicate_html)] * 3 + [
        (2, None, f"<p>{long_text}"),
        (3, "no host", ""),
    ]
    pages.append((None, "http://A.example:80", None))
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, pages), limit)
    assert rows(result_df, "page_id", "text", "n_chars") == [
        *[(1, "t copied", 8)] * 3,
        (2, long_text, len(long_text)),
        (3, "", 0),
        (None, "", 0),
    ]
    assert rows(extract_main_text(table(spark, PAGES_SCHEMA, []), limit)) == []


def test_sample_pages_match_reference(spark, sample_dir):
    def extract_article_text(page_html):
        article_html = re.search("(?s)<article>.*</article>", page_html)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages_df = read_table(spark, sample_dir, "pages")
    expected = [
        (page_id, url, extract_article_text(page_html))
        for page_id, url, page_html in rows(pages_df)
    ]
    assert (
        rows(queries.page_extraction(spark, sample_dir), "page_id", "url", "text")
        == expected
    )
    assert (
        rows(extract_main_text(pages_df, use_names=False), "page_id", "url", "text")
        == expected
    )
