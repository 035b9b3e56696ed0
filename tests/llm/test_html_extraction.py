import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import physical_plan, generate_text
from tests.support import assert_rows
from tillstock.llm import queries
from tillstock.llm.html_extraction import (
    extract_main_text,
    main_text,
    smooth,
    find_cluster_threshold,
)
from tillstock.runtime.literals import create_literal_df

# All pages here are synthetic. The later layouts have no semantic tags, class names or ids.
LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1><p>{site}</p></header>{opening}<aside>{blurb}</aside>{rest}
        <footer>{menu}</footer><article><p>{remark}</p></article></article></main>
        <form><label>{blurb}</label><button>Go</button></form><footer><p>{blurb}</p></footer>""",
    "named": """<form id=page><div class="wrap has-sidebar"><div id=topNav>{menu}</div>
        <div class=cookie-notice><p>{blurb}</p></div><div class=post><h1>{title}</h1>{opening}
        <div class="ad slot">{blurb}</div>{rest}</div><div id=comments><h3>{site}</h3>{remarks}
        </div><div class=sidebar><p>{remark}</p></div></div></form>""",
    "sections": """<div role=navigation>{menu}</div><div><h1>{title}</h1><section>{opening}
        </section><section>{rest}</section></div><div style="display: none"><p>{remark}</p></div>""",
    "nameless": """<div class=a><div class=b>{site}</div>{menu}</div><div class=c><div class=d>
        <h1>{title}</h1><div class=e>{opening}{menu}{rest}</div></div><div class=f>{remarks}</div>
        </div><div class=g><p>{blurb}</p>{menu}</div><div class=h>{site}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1>{opening}{rest}</div><div>{remarks}</div>
        <div><p>{blurb}</p></div>""",
    "table": """<table><tr><td colspan=2>{site}<tr><td>{menu}<p>{blurb}<td><h1>{title}</h1>
        {opening}{rest}<tr><td><small>{site}</small></table>""",
    "flat": """<center><b><i>{site}</i></b></center>{menu}<h1>{title}</h1>{opening}{rest}{menu}
        <font><i>{site}</i></font>""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    lengths = [40, *rng.choices([1, 3, 30, 200], k=rng.randint(1, 9)), 40, 1]
    title, *paragraphs = [
        generate_text(seed + n, size) for n, size in enumerate([4, *lengths])
    ]
    html_paragraphs = [
        f"<p>{text.replace(' w1 ', ' <a href=/>w1</a> ', 1)}</p>\n"
        for text in paragraphs
    ]
    page = LAYOUTS[layout].format(
        title=title,
        opening="".join(html_paragraphs[:2]),
        rest="".join(html_paragraphs[2:]),
        site="Made-up Times",
        menu="<ul>" + "<li><a href=/x>Some other page</a>" * 5 + "</ul>",
        blurb=generate_text(-1, 25),
        remark=generate_text(-2, 70),
        remarks=f"<div><b>Reader</b><p>{generate_text(-3, 60)}</p><a href=#>Answer</a></div>"
        * 6,
    )
    return f"<html><head><title>T</title></head><body>{page}", "\n\n".join(
        [title, *paragraphs]
    )


def test_smoothing_is_a_gaussian_weighted_sum():
    values = np.random.default_rng(1).random(5)
    kernel_offsets = np.arange(-6, 7)
    expected = [
        sum(value * np.exp(-((i - j) ** 2) / 8) for j, value in enumerate(values))
        for i in range(5)
    ]
    assert smooth(values, 2.0) * np.exp(
        -(kernel_offsets**2) / 8
    ).sum() == pytest.approx(expected)


def test_threshold_separates_two_clusters_but_does_not_split_one():
    assert 0.9 < find_cluster_threshold(np.array([0, 0.2, 0.9, 3, 4, 4, 7])) < 3
    assert find_cluster_threshold(np.array([3.0, 4, 5])) < 3


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    for seed in range(40):
        page, article = generate_page(layout, seed)
        assert main_text(page) == article


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("no markup at all", "no markup at all"),
        (
            "<p> a\n\t&amp;lt; <b>b</b>c&nbsp;&#233;&#x1F642; 1 < 2",
            "a &lt; bc é🙂 1 < 2",
        ),
        ("<div>one<br>line<br> <br/>and another</div>", "one line\n\nand another"),
        (
            "<p>a<script>x='</p>'</script><!-- c --><style>p{}</style>b<![odd]>c<a hre",
            "abc",
        ),
        (
            "<p>in <button><div>Press</div></button>one piece</i></p></div>",
            "in one piece",
        ),
        ("<p><b>never closed<p>goes on</b> here", "never closed\n\ngoes on here"),
        ("<nav><a href=/>Home</a><article><h1>Title</h1><p>Text", "Title\n\nText"),
        (
            "<article><p>Sizes<ul><li>S<li>M</ul><table><tr><td>1<td>2",
            "Sizes\n\nS\n\nM\n\n1\n\n2",
        ),
        (
            "<nav>Home</nav><div class=ad>Buy it</div><article></article><footer>Ours</footer>",
            "",
        ),
        ("<ul><li><a href=/a>Only</a><li><a href=/b>links</a></ul>", ""),
    ],
)
def test_handles_blocks_entities_and_malformed_markup(page, text):
    assert main_text(page) == text


FRAGMENTS = "<p> </p> <div> </div> <a\thref=x> </a> <b> </b> <h1> <nav> <article> <td> <li> <br>"
MALFORMED_FRAGMENTS = [
    "<![",
    "<!--",
    "-->",
    "<script>",
    "<svg>",
    "<",
    ">",
    "&",
    "&#",
    "9" * 5000,
    "word",
    " ",
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS.split(" "), *MALFORMED_FRAGMENTS]), max_size=40
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    if text := main_text("".join(fragments)):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n\n")
        )


def test_handles_edge_case_rows(spark):
    paragraphs = [f"{generate_text(n, 30)} & é" for n in range(5000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        *[(None, "<p>Twice 🙂", "Twice 🙂")] * 2,
        (
            3,
            "".join(f"<p>{html.escape(text)}" for text in paragraphs),
            "\n\n".join(paragraphs),
        ),
        (4, "<div><b>" * 30_000 + "deep", "deep"),
        (5, f"<p>a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
    ]
    pages_df = create_literal_df(
        spark, [case[:2] for case in cases], "page_id long, html string"
    )
    pages_df = pages_df.withColumns(
        {name: F.lit("old") for name in ("text", "n_chars", "block")}
    )
    extracted_df = extract_main_text(pages_df)
    assert_rows(
        extracted_df,
        None,
        [(page_id, text, len(text), "old") for page_id, _, text in cases],
    )
    assert "Exchange" not in physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_full_table_matches_reference(spark, medium_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = queries.read_table(spark, medium_dir, "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert_rows(queries.main_texts(spark, medium_dir), None, expected)
