# All sites and pages in these tests are synthetic.
import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, random_text, add_conflicting_columns
from tests.support import collect_rows, read_table_rows
from trialmill.llm import queries
from trialmill.llm.html_blocks import Page
from trialmill.llm.html_zones import FURNITURE, classify_zones
from trialmill.llm.site_templates import extract_text


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def extract_non_boilerplate_blocks(html):
    page = Page(html)
    return [
        block.text
        for block, zone in zip(page.blocks, classify_zones(page))
        if zone != FURNITURE
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;\n <B>b</b>&#33;<p>1 < 2&nbsp;&lt;3<br>c",
            ["a & b!", "1 < 2 <3", "c"],
        ),
        (
            '<script>"</p>"</script><!-- <p>x --><p title="a>b">a</i></p><STYLE>p{}',
            ["a"],
        ),
        (
            "<p>a <svg><g><text>x</text></g></svg><span hidden>x</span>b<button>x</button>",
            ["a b"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "<header>x</header><article><header><h1>T</h1></header><p>a</article>x",
            ["T", "a"],
        ),
        (
            "<main><p>a<div class='ad-slot'>x</div><form>x</form><p><a href=/>b</a></main>",
            ["a", "b"],
        ),
        (
            "<h1>T</h1><article><p>text</article><div id=comments><article>x</article></div>",
            ["T", "text"],
        ),
        (
            "<form class='has-sidebar'><h1>T</h1><p>text</p><div class=sidebar>x</div></form>",
            ["T", "text"],
        ),
        (
            "<div><a href=/>Home</a></div><div><h1>T</h1><p>long text</div><div>x</div>",
            ["T", "long text"],
        ),
        (
            '<div class="content-sidebar-wrap"><article><p>text</article><aside>x</aside></div>',
            ["text"],
        ),
        (
            "<form><nav>x</nav><div class=sidebar-wrap><article><p>text</article></div></form>",
            ["text"],
        ),
        (
            '<h1>A title</h1><article class="post tag-social-media social"><p>a</article>',
            ["A title", "a"],
        ),
        (
            '<article><section id="related-work">a</section><h2 id="baking-cookies">b</h2>',
            ["a", "b"],
        ),
        (
            "<article><section id=cookies>a</section><h2 id=ads>b</h2><ol id=comments>x</ol>",
            ["a", "b"],
        ),
        (
            "<div><p>a longer text</div><aside><article>teaser</article></aside>",
            ["a longer text"],
        ),
        (
            "<article>a</article><div class=comment-list><article>a long comment</article></div>",
            ["a"],
        ),
        ("<nav data-u=/x/>x</nav><p>a<svg/>b<svg k='/>'/>c<svg k=v />d", ["abcd"]),
        pytest.param(
            f"a&#{'9' * 5000};&#{'0' * 5000}66;&#x{'f' * 5000};",
            ["a\ufffdB\ufffd"],
            id="references",
        ),
    ],
)
def test_extracts_content_blocks_from_single_page(html, expected):
    assert extract_non_boilerplate_blocks(html) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > " = / x &# <p> </p> <h1> <nav> <article> </div> <div <svg> <li>'.split()
        )
    )
)
def test_parses_malformed_html_without_empty_blocks(fragments):
    assert all(extract_non_boilerplate_blocks("".join(fragments)))


def test_template_removal_is_scoped_to_host(spark):
    notice = random_text(90, 12)
    shared_quote = random_text(91, 12)

    def make_article(n):
        return [random_text(n, 30), *[shared_quote] * (n < 3), random_text(n + 50, 30)]

    def make_page(n):
        paragraphs = "".join(f"<p>{line}</p>" for line in [*make_article(n), notice])
        return f"<div class=k1>offer {n % 3}</div><div class=k2>{paragraphs}</div><p id=n{n}>imprint"

    rows = [
        (n, f"https://{'WWW.' * (n % 2)}news.example/{n}", make_page(n))
        for n in range(12)
    ]
    rows += [(20, "https://other.example/", make_page(5)), (21, None, make_page(5))]
    rows += [
        (30 + n, f"https://mirror.example/?copy={n}", make_page(5)) for n in range(8)
    ]
    result = collect_by_id(
        extract_text(
            add_conflicting_columns(make_pages_df(spark, rows), "text host version")
        ),
        "page_id",
    )
    for n in range(12):
        assert (result[n]["text"], result[n]["n_template_blocks"]) == (
            "\n".join(make_article(n)),
            3,
        )
    full_text = "\n".join(["offer 2", *make_article(5), notice, "imprint"])
    assert {result[n]["text"] for n in (20, 21, 30, 37)} == {full_text}


def test_removed_subtrees_match_reference_counts(spark):
    rng = random.Random(1)
    hosts = ["large"] * 200 + ["small"] * 12 + ["tiny"] * 2
    subtrees = [sorted({int(rng.paretovariate(0.4)) for _ in range(4)}) for _ in hosts]
    n_pages = Counter(
        (host, subtree)
        for host, page_subtrees in zip(hosts, subtrees)
        for subtree in page_subtrees
    )

    def make_page(n):
        return (
            "".join(
                f"<div><p>box {subtree}<p>of {subtree}</div>" for subtree in subtrees[n]
            )
            + f"<section>{random_text(n, 60)}"
        )

    rows = [
        (n, f"https://{host}.example/{n}", make_page(n)) for n, host in enumerate(hosts)
    ]
    for n, row in collect_by_id(
        extract_text(make_pages_df(spark, rows)), "page_id"
    ).items():
        rare_subtrees = [
            subtree
            for subtree in subtrees[n]
            if n_pages[hosts[n], subtree] < max(3, 0.02 * hosts.count(hosts[n]))
        ]
        assert row["text"] == "\n".join(
            [
                *(f"box {subtree}\nof {subtree}" for subtree in rare_subtrees),
                random_text(n, 60),
            ]
        )
        assert (row["n_template_blocks"], row["n_marked_blocks"]) == (
            2 * (len(subtrees[n]) - len(rare_subtrees)),
            0,
        )


def test_handles_null_empty_duplicate_and_deeply_nested_pages(spark):
    nested_html = "<div>a" * 20_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", nested_html),
        (None, "x", "b"),
        (None, "x", "b"),
    ]
    texts = sorted(
        row["text"] for row in collect_rows(extract_text(make_pages_df(spark, rows)))
    )
    assert texts == ["", "", "\n".join("a" * 20_000), "b", "b"]
    assert collect_rows(extract_text(make_pages_df(spark, []))) == []


def test_query_extracts_article_text_from_sample_pages(spark, sample_folder):
    result = collect_by_id(queries.main_texts(spark, sample_folder), "page_id")
    for page in read_table_rows(sample_folder, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        assert (
            result[page["page_id"]]["text"],
            result[page["page_id"]]["n_chars"],
        ) == (text, len(text))
