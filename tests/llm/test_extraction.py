"""Test that articles embedded in synthetic site templates are extracted exactly."""

import pytest

from playledger.llm.dom import parse
from playledger.llm.extraction import extract_articles
from playledger.llm.wrappers import Slot, Wrapper, simple_tree_matching
from tests.compare import collect_tuples
from tests.llm.corpus import prose, table

PAGE_SCHEMA = "page_id long, url string, html string"

TEMPLATES = {
    "semantic": (
        "<head><title>{title}</title><script>a='</p>'</script></head><body><header><h1>Site</h1></header>"
        "<nav><a href=/>{noise}</a></nav><div id=cookieNotice>{noise}</div><main><article>"
        "<header><h1>{title}</h1></header>{body}<div class='ad-slot'>{noise}</div><form><label>{noise}</label></form>"
        "<div class=k>Thanks for reading</div><article>{noise}</article></article>"
        "<section id=comments><article><p>{noise} {noise}</p></article></section></main><aside>{noise}</aside>"
    ),
    "classes": (
        "<div class='page has-sidebar'><div id=header><h1>Site</h1></div><div class='post tag-social'>"
        "<div class=post-header><h2>{title}</h2><span>By {noise}</span></div>{body}</div>"
        "<ol class=commentlist><li><p>{noise} {noise} {noise} {noise} {noise} {noise} {noise} {noise}</ol>"
        "<div class=rightSidebar>{noise}</div></div>"
    ),
    "nameless": (
        "<div><div>Home</div><div>About us and all the things that we have been doing</div></div>"
        "<div><h1>{title}</h1>{body}<p>Sign up today.</p></div>"
        "<div><ul><li><a href=/a>{noise}</a><li><a href=/b>More</a></ul></div><div><p>All rights reserved.</div>"
    ),
    "obfuscated": (
        "<form><div class=qa><p>{noise}</p></div><div class=zb><div class=yc><h1>{title}</h1></div>"
        "<div class=xd>{body}</div></div><div class=we>Imprint</div></form>"
    ),
    "no headline": (
        "<p class=z>{noise}</p><div class=b><h2>{title}</h2>{body}</div>"
        "<div class=c><div><p>{noise} {noise} {noise} {noise}</div><div><p>{noise} {noise} {noise}</div></div>"
    ),
    "table": (
        "<table><tr><td colspan=2>Welcome<tr><td class=l><a href=/>{noise}</a>"
        "<td class=r><h1>{title}</h1>{body}</table>Last line of every page"
    ),
}


def render_page(template: str, seed: int) -> tuple[str, list[str]]:
    title, *paragraphs = (prose((seed, n), 30 if n else 5) for n in range(2 + seed % 4))
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return TEMPLATES[template].format(
        title=title, body=body, noise=prose((seed, "noise"), 12)
    ), [title, *paragraphs]


def articles(*pages: str) -> list[list[str]]:
    trees = list(map(parse, pages))
    return list(map(Wrapper(trees).article, trees))


@pytest.mark.parametrize("template", TEMPLATES)
def test_removes_boilerplate_and_preserves_article(template):
    pages, expected = zip(*(render_page(template, i) for i in range(6)))
    assert articles(*pages) == list(expected)


def test_single_page_retains_unmarked_boilerplate():
    html, blocks = render_page("nameless", 3)
    assert articles(html) == [[*blocks, "Sign up today."]]


def test_preserves_text_of_duplicate_and_near_duplicate_articles():
    html, blocks = render_page("semantic", 3)
    assert all(actual[: len(blocks)] == blocks for actual in articles(*[html] * 10))
    near_duplicates = [html.replace(blocks[-1], f"Ending {i}") for i in range(10)]
    assert articles(*near_duplicates) == [
        [*blocks[:-1], f"Ending {i}"] for i in range(10)
    ]


def test_quote_shared_by_few_articles_is_not_boilerplate():
    pages, expected = map(list, zip(*(render_page("obfuscated", i) for i in range(20))))
    for i in (0, 1):
        pages[i] = pages[i].replace(
            "</div></div>", "<blockquote>As they say</blockquote></div></div>"
        )
        expected[i].append("As they say")
    assert articles(*pages) == expected


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt; b&#233;&nbsp;\n c<b>d</b><br>e<script>x</script>f<!-- g --><p>h",
            ["a &lt; bé cd ef", "h"],
        ),
        (
            "<article>x<ul><li>a<ul><li>b</ul><li>c</ul>y<hr>z</article>",
            ["x", "a", "b", "c", "y", "z"],
        ),
        (
            "</div><p>1 < 2<span hidden>no</span><p style='display: none'>no<p>yes</i>",
            ["1 < 2", "yes"],
        ),
        ("<div>" * 3000 + "deep", ["deep"]),
        ("<p>cut off" + "<a " * 100_000, ["cut off"]),
        (f"<![odd[ x ]]><p>a&#{'9' * 5000};<style>p", ["a\ufffd"]),
    ],
    ids=["inline", "lists", "hidden", "deep", "unfinished", "broken"],
)
def test_extracts_blocks_from_edge_case_markup(html, blocks):
    assert articles(html) == [blocks]


def test_tree_matching_preserves_order_and_ancestry():
    def make_node(tag: str, *children) -> tuple:
        return tag, ("other",), children

    template = Slot(
        "r", children=[Slot("a", children=[Slot("x"), Slot("y")]), Slot("b"), Slot("c")]
    )
    reordered = make_node(
        "r",
        make_node("b"),
        make_node("a", make_node("y")),
        make_node("c", make_node("x")),
    )
    weight, pairs = simple_tree_matching(template, reordered)
    assert weight == 4 and [(position, slot.tag) for position, slot, _ in pairs] == [
        (1, "a"),
        (2, "c"),
    ]


def test_groups_by_host_splits_large_hosts_and_preserves_edge_case_rows(spark):
    sites = ["nameless"] * 60 + ["table"] * 5 + ["semantic"] * 3
    pages = {
        (page_id, f"http://{site}.test/{page_id}"): render_page(site, page_id)
        for page_id, site in enumerate(sites)
    }
    long_text = prose("long", 100_000) + " 🙂"
    pages |= {(100, "http://table.test/"): (None, []), (101, "x"): ("", [])}
    pages[None, None] = f"<p>{long_text}", [long_text]
    entries = [*pages.items(), next(iter(pages.items()))]

    pages_df = table(spark, [(*key, html) for key, (html, _) in entries], PAGE_SCHEMA)
    actual = collect_tuples(
        extract_articles(pages_df, pages_per_wrapper=6, pages_per_task=20)
    )
    expected = [(*key, "\n\n".join(blocks)) for key, (_, blocks) in entries]
    assert sorted(actual, key=str) == sorted(
        ((*row, len(row[2])) for row in expected), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(table(spark, [], PAGE_SCHEMA)).collect() == []
