"""Tests for main text extraction, using synthetic sites with known article text."""

import pytest

from cohortlake.llm.extraction import extract_main_text
from cohortlake.llm.page_tree import parse_page
from cohortlake.llm.wrappers import extract_host_texts, match_trees, build_outline
from tests.llm.support import LONG_TEXT, TextGenerator, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "We and our partners keep small files on your device, and you agree to that by reading on. "
    * 9
)

LAYOUTS = {
    "semantic": """<header><h1>The site</h1><nav>{menu}</nav></header><div class="ad">{other}</div>
        <main><article><h1>{title}</h1>{body}</article><section id="comments">{comments}</section></main>
        <aside><p>{other}</aside><footer>{other}</footer>""",
    "nameless": """<div class="k1"><div class="k2"><h1>The site</h1>{menu}</div><div class="q"><p>{notice}</div>
        <div class="w"><div class="x"><h1>{title}</h1>{body}<div class="s">Tell a friend</div></div>
        <div class="y"><h3>Readers say</h3>{comments}</div></div><div class="z"><p>{other}</p>{menu}</div></div>""",
    "headline apart": """<div>{menu}</div><div class="top"><h1>{title}</h1><form><label>{other}</label></form></div>
        <div class="story has-sidebar">{body}<p>Thanks for reading!</p>{menu}</div><div>{notice}</div>""",
    "misleading names": """<div class="page sidebar-left"><div class="sidebar"><p>{other}</div>
        <article class="post comments-open"><h1>{title}</h1>{body}<div class="shareBar">{other}</div></article>
        <ol class="comment-list"><li><article>{comments}</article></ol></div>""",
    "interrupted": """<div><h1>{title}</h1><div class="t">{opening}</div><div class="u">{other}</div>
        <div class="t">{rest}</div></div><div class="v">{comments}</div>""",
    "boxed": """<div class="g">{other}</div><article><h1>{title}</h1>{boxed}<div><h4>Paid post</h4>{other}</div>
        <section><h3>Your views</h3>{comments}</section></article>""",
    "table": """<form><table><tr><td colspan=2>{notice}<tr><td class="l">{menu}<td class="r"><h1>{title}</h1>{body}
        </table></form><div>{other}</div>""",
}


def make_page(text_gen, layout):
    """Return the HTML and expected main text of a random page with the given layout."""
    title = text_gen.text(5)
    blocks = [
        text_gen.text(text_gen.draw.randint(8, 60))
        for _ in range(text_gen.draw.randint(1, 8))
    ]
    tags = [
        "p",
        *text_gen.draw.choices(["p", "p", "p", "h2", "blockquote"], k=len(blocks)),
    ]
    comments = (
        f"<div><b>Ann</b><p>{text_gen.text(40)}</p></div>"
        for _ in range(text_gen.draw.randint(0, 9))
    )
    elements = [f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(elements),
        opening=elements[0],
        rest="".join(elements[1:]),
        boxed="".join(f'<div class="b"><p>{block}</div>' for block in blocks),
        menu="<ul>"
        + "".join(f'<li><a href="/{word}">{word}</a>' for word in text_gen.words(6))
        + "</ul>",
        comments="".join(comments),
        other=text_gen.text(20),
        notice=COOKIE_NOTICE,
    )
    return (
        f"<html><head><title>{title}</title></head><body>{html}</body></html>",
        "\n\n".join([title, *blocks]),
    )


def extract_texts(*pages):
    return extract_host_texts([parse_page(html) for html in pages])


def test_extracts_articles_from_all_layouts_including_large_and_mixed_hosts(spark):
    text_gen = TextGenerator(1)
    hosts = [
        (f"site{i}", layout) for i, layout in enumerate(LAYOUTS) for _ in range(20)
    ]
    hosts += [("huge", "nameless")] * 300 + [
        ("mixed", layout) for layout in LAYOUTS
    ] * 13
    pages = [
        (page_id, f"https://{host}.example/{page_id}", *make_page(text_gen, layout))
        for page_id, (host, layout) in enumerate(hosts)
    ]
    extracted_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, [row[:3] for row in pages])
    )
    assert_same_rows(
        collect_rows(extracted_df),
        [(page_id, url, text) for page_id, url, _, text in pages],
    )


def test_groups_pages_with_rare_layout_on_large_host(spark):
    """Rare-layout pages have unique class names, and each would yield the cookie notice if processed alone."""
    text_gen, pages = TextGenerator(4), []
    for host, rare_count in enumerate((2, 5, 12, 30)):
        pages += [
            (host, *make_page(text_gen, layout))
            for layout in ["semantic"] * 500 + ["table"] * 100
        ]
        for article in (text_gen.text(20) for _ in range(rare_count)):
            html = f'<div class="a"><p>{COOKIE_NOTICE}</div><div class="b {"".join(text_gen.words(4))}"><p>{article}</div>'
            pages.append((host, html, article))
    rows = [
        (page_id, f"https://site{host}.example/{page_id}", html, text)
        for page_id, (host, html, text) in enumerate(pages)
    ]
    extracted_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, [row[:3] for row in rows])
    )
    assert_same_rows(
        collect_rows(extracted_df),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_removing_unmarked_cookie_notice_requires_page_alignment():
    text_gen = TextGenerator(2)
    articles = [text_gen.text(20) for _ in range(2)]
    pages = [
        f'<div class="a"><p>{COOKIE_NOTICE}</div><div class="b"><p>{article}</div>'
        for article in articles
    ]
    assert extract_texts(pages[0]) == [COOKIE_NOTICE.strip()]
    assert extract_texts(*pages) == articles


def test_removes_section_with_constant_heading_unless_part_of_article():
    pages = [
        f"<article><h1>{dish}</h1><div class=i><h2>Ingredients</h2><ul><li>{ingredient}</ul></div>"
        f"<div class=j><h2>Comments</h2><p>I liked the {dish}</div></article>"
        for dish, ingredient in (("Soup", "leek"), ("Cake", "flour"))
    ]
    assert extract_texts(*pages) == [
        "Soup\n\nIngredients\n\nleek",
        "Cake\n\nIngredients\n\nflour",
    ]


def test_duplicates_near_duplicates_and_shared_lines_are_not_boilerplate():
    text_gen = TextGenerator(3)
    shared_blocks = [text_gen.text(30) for _ in range(4)]
    near_duplicates = [[*shared_blocks, text_gen.text(3)] for _ in range(12)]
    for articles in (
        [shared_blocks] * 12,
        near_duplicates,
        [[shared_blocks[0], block] for block in shared_blocks[1:]],
    ):
        pages = [
            f"<div>{text_gen.text(9)}</div><article><p>{'<p>'.join(blocks)}</article>"
            for blocks in articles
        ]
        assert extract_texts(*pages) == ["\n\n".join(blocks) for blocks in articles]
    same_headline_texts = extract_texts(
        *(f"<div><h1>News</h1><p>{block}</div>" for block in shared_blocks)
    )
    assert same_headline_texts == [f"News\n\n{block}" for block in shared_blocks]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x1F642;\n\t c</p><p> </p><p>wo<b>r</i>d<p>next",
            "a & b é🙂 c\n\nword\n\nnext",
        ),
        (
            '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>no --><p>a<br>b<br><br>c',
            "a b\n\nc",
        ),
        ("<p>seen<span hidden>not</span> <button>Buy</button>too", "seen too"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>", "a\n\nb\n\nc"),
        (
            "<article><header><h1>Head</h1><p>By Ann</header><p>Body<footer>Tags</footer></article>",
            "Head\n\nBody",
        ),
        (
            "1 < 2 </div></p> bare <![odd]>text&#" + "9" * 5000,
            "1 < 2\n\nbare text\ufffd",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off" + "<a " * 50_000, "cut off"),
    ],
    ids=[
        "references",
        "scripts",
        "hidden",
        "lists",
        "header",
        "stray",
        "deep",
        "truncated",
    ],
)
def test_html_parsing_matches_browser_behaviour(html, text):
    assert extract_texts(html) == [text]


def test_tree_matching_preserves_order_and_ancestry():
    def match_score(left_html, right_html):
        return match_trees(
            build_outline([parse_page(left_html)], 0),
            build_outline([parse_page(right_html)], 1),
        )[0]

    assert match_score("<h1>a</h1><pre>b</pre><p>c", "<h1>x</h1><pre>y</pre><p>z") == 7
    assert (
        match_score("<h1>a</h1><pre>b</pre><p>c", "<p>z</p><h1>x</h1><pre>y</pre>") == 5
    )
    assert match_score("<div><p>a</div>", "<p>a") == 1
    assert match_score('<div class="a">a</div>', '<div class="b">a</div>') == 2.5


def test_edge_cases_produce_one_output_row_per_input_row(spark):
    rows = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (None, None, "<p>x", "x"),
    ]
    rows += [
        (3, "::no url", f"<p>{LONG_TEXT}", LONG_TEXT),
        *[(4, "HTTP://B.example:80/", "<p>twice", "twice")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [row[:3] for row in rows]),
        "text",
        "host",
        "groups",
    )
    extracted_df = extract_main_text(pages_df)
    assert_same_rows(
        collect_rows(extracted_df),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).isEmpty()
