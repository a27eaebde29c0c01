"""Test that complete articles are extracted without boilerplate across page layouts. All pages are synthetic."""

import html
import math
import random
import re
from collections import defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_sorted_rows,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, get_shared_tables_dir
from tripweave.llm import jobs
from tripweave.llm.html_extraction import (
    BOILERPLATE_NAMES,
    extract_main_text,
    html_to_main_text,
    score_blocks,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

ONE, TWO, THREE, REMARK = (generate_text(random.Random(seed), 60) for seed in range(4))
BODY_START_HTML = f"<p>{ONE}<h2>Short</h2><p>{TWO}</p><ul><li>first<li>second</ul>"
BODY_END_HTML = f"<blockquote><p>Said so.</blockquote><p>{THREE}</p>"
BODY_HTML = BODY_START_HTML + BODY_END_HTML
ARTICLE_TEXT = "\n".join(
    ["Title", ONE, "Short", TWO, "first", "second", "Said so.", THREE]
)
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>A link to another story, with a long title.</a></li>" * 12
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header><h1>Title</h1></header>
        <div>{BODY_HTML}</div><footer>Filed under: things.</footer></article></main><aside><p>{REMARK}</aside>""",
    "named": f"""<div id="cookieNotice">We use cookies, as all do.</div><div class="page with-sidebar"><div class=post>
        <h1>Title</h1><div class="ad-slot">Buy now, pay later.</div>{BODY_HTML}</div>
        <div class=sidebar><p>{REMARK}</div></div>""",
    "unnamed": f"""<div class=a1>{LINKS_HTML}</div><div class=b2>Free delivery, today only.</div><div class=c3><h1>Title</h1>
        <div class=d4>{BODY_HTML}{LINKS_HTML}</div></div><div class=e5><p>Copyright, all rights reserved.</p></div>""",
    "long comments": f"""<div><h1>Title</h1>{BODY_HTML}<section id=comments>{f'<article><p>{REMARK}</article>' * 9}</section>
        <form><p>Leave a reply, if you like.<textarea>Your words</textarea><button>Send</button></form></div>""",
    "alike columns": f"""<div><div><p>About.<p>{REMARK}</div><div><h1>Title</h1>{BODY_HTML}</div>
        <div>{f'<div><p>A reader<p>{REMARK}</div>' * 12}</div><div>{f'<p>{REMARK}' * 9}</div></div>""",
    "in parts": f"""<div class=top><h1>Site</h1><p>All the news.</div><div><h1>Title</h1><div class=part>{BODY_START_HTML}</div>
        <div class=x7>Buy now, pay later.</div><div class=part>{BODY_END_HTML}</div></div>""",
    "lead apart": f"""<div><h1>Title</h1><div class=lead>{ONE}</div>
        <div class=rest>{BODY_HTML.removeprefix(f'<p>{ONE}')}</div></div>""",
    "line breaks": f"<div>{LINKS_HTML}</div><div>{ARTICLE_TEXT.replace(chr(10), '<br><br>')}</div><div>Copyright, 2020.</div>",
    "only divs": f"<div>Welcome, reader.</div><div><div>{ARTICLE_TEXT.replace(chr(10), '</div><div>')}</div></div>",
    "table": f"<table><tr><td class=l>{LINKS_HTML}<p>About us</td><td class=r><h1>Title</h1>{BODY_HTML}</td></tr></table>",
    "one form": f"<form id=page><div>{LINKS_HTML}</div><div class=text><h1><a href=/self>Title</a></h1>{BODY_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        html_to_main_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def make_article_html(markup):
    return f"<article><h1>Title</h1><p>{ONE}</p>{markup}<p>{TWO}</p></article>"


@pytest.mark.parametrize(
    "markup, kept",
    [
        (
            '<section id="related-work"><h2 id="related">Others</h2><p>Few.</section>',
            ["Others", "Few."],
        ),
        ('<h2 id="social-impact">Impact</h2>', ["Impact"]),
        ('<h2><a href="#x">Next steps</a></h2>' * 3, ["Next steps"] * 3),
        (
            '<p class="more"><a href="/r">The whole report, as printed</a>.',
            ["The whole report, as printed."],
        ),
        (
            '<div class="code"><pre>x = 1 <span class="comment"># one</span></pre></div>',
            ["x = 1 # one"],
        ),
        (
            "<div><h2>Wrapped</h2></div><div class=t><table><tr><td>1<td>2</table></div>",
            ["Wrapped", "1", "2"],
        ),
        (f"<div class=callout><p>{THREE}</div>", [THREE]),
        ('<span class="ad">Buy now</span>', []),
        (
            '<p><a class="share" href="/a">Tweet</a> <a class="share" href="/b">Mail</a>',
            [],
        ),
        (f'<div class="responses"><p>{REMARK}</p></div>', []),
        ('<div class="q7">Buy now, pay later.</div>', []),
        (LINKS_HTML, []),
    ],
)
def test_keeps_content_and_drops_boilerplate_within_article(markup, kept):
    assert html_to_main_text(make_article_html(markup)).splitlines() == [
        "Title",
        ONE,
        *kept,
        TWO,
    ]


@pytest.mark.parametrize("names", ["{}", "post tag-{}", "entry-content {}-enabled"])
def test_keeps_article_with_boilerplate_class_name(names):
    for class_name in map(names.format, BOILERPLATE_NAMES):
        article_page = f'<nav>{LINKS_HTML}</nav><article class="{class_name}"><h2>Title</h2>{BODY_HTML}</article><p>Copyright, 2020.'
        div_page = f'<div><h1>Title</h1><div class="{class_name}">{BODY_HTML}</div></div><div>Copyright, 2020.</div>'
        assert (
            html_to_main_text(article_page)
            == html_to_main_text(div_page)
            == ARTICLE_TEXT
        ), class_name


def test_prefers_short_article_over_long_comments():
    comments = f"<div class=comment><p>{REMARK}</div>" * 30
    assert (
        html_to_main_text(
            f"<article><h1>Title</h1><p>Closed today, sorry.</p>{comments}"
        )
        == "Title\nClosed today, sorry."
    )


def test_exact_match_rate_on_generated_layouts_with_random_class_names():
    """Allow a few mismatches, caused by unmarked notices inside an article that resemble its paragraphs."""
    rng, exact_matches = random.Random(99), 0

    def wrap(content, tag="div"):
        return f"<{tag} class=c{rng.randrange(10**6)}>{content}</{tag}>"

    def generate_boilerplate():
        notice = f"{generate_text(rng, 9)}."
        teaser = f"<h3><a href=/s>{generate_text(rng, 6)}</a></h3><p>{generate_text(rng, 14)}"
        return "".join(
            map(
                wrap,
                rng.choices(
                    [LINKS_HTML, notice, f"<p>{notice}", wrap(teaser) * 4],
                    k=rng.randrange(4),
                ),
            )
        )

    for _ in range(500):
        blocks = [
            ("p", f"{generate_text(rng, rng.randint(25, 90))}.")
            for _ in range(rng.randint(2, 9))
        ]
        blocks.insert(
            rng.randrange(1, len(blocks)),
            (rng.choice(["h2", "blockquote"]), generate_text(rng, 4)),
        )
        body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        content = (
            f"<h1>Title</h1>{rng.choice([body, wrap(body)])}{generate_boilerplate()}"
        )
        column = (
            generate_boilerplate()
            + wrap(content, rng.choice(["div", "article", "main"]))
            + generate_boilerplate()
        )
        lines = html_to_main_text(
            generate_boilerplate() + wrap(column) + generate_boilerplate()
        ).splitlines()
        exact_matches += lines == ["Title", *(text for _, text in blocks)]
        assert {"Title", *(text for _, text in blocks)} <= set(lines)
    assert exact_matches >= 490


def test_block_scores_match_brute_force_tag_path_ratios():
    rng = random.Random(0)

    def generate_element(depth):
        """Return random markup and each block's (tag path, text). A multi-block ``div`` gets a unique path segment."""
        if depth == 0 or rng.random() < 0.5:
            tag = rng.choice(["p", "h2", "div"])
            text = generate_text(rng, rng.randint(1, 40))
            return f"<{tag}>{text}</{tag}>", [((tag,), text)]
        tag = rng.choice(["div", "blockquote"])
        children = [generate_element(depth - 1) for _ in range(rng.randint(1, 4))]
        blocks = [block for _, child_blocks in children for block in child_blocks]
        segment = f"div#{rng.random()}" if tag == "div" and len(blocks) > 1 else tag
        content = "".join(markup for markup, _ in children)
        return f"<{tag}>{content}</{tag}>", [
            ((segment, *path), text) for path, text in blocks
        ]

    def compute_path_score(texts):
        length = len("".join(texts))
        punctuation_count = len(re.findall("[.,]", "".join(texts))) + 1
        return (
            math.prod(
                [
                    length,
                    length / len(texts),
                    punctuation_count,
                    punctuation_count / len(texts),
                ]
            )
            ** 0.25
        )

    def compute_decay(source, target):
        prefix_length = len(commonprefix([source, target]))
        steps_up, steps_down = " ".join(source[prefix_length:]).count("div#"), " ".join(
            target[prefix_length:]
        ).count("div")
        return 0.25 ** (steps_up + steps_down)

    for markup, blocks in (generate_element(4) for _ in range(200)):
        texts_by_path = defaultdict(list)
        for path, text in blocks:
            texts_by_path[path].append(text)
        smoothed = [
            max(
                compute_path_score(texts_by_path[source]) * compute_decay(source, path)
                for source in texts_by_path
            )
            for path, _ in blocks
        ]
        assert [score for _, score in score_blocks(markup)] == pytest.approx(
            [score / max(smoothed) for score in smoothed]
        )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a \n\t b<b>c</b> &amp;lt; &#233;&eacute;&#x1F600; &lt;p&gt; 1 < 2",
            "a bc &lt; éé😀 <p> 1 < 2",
        ),
        (
            "<P title='x > y'>a<script>s = '</p><p>no'</script>b<!-- <p>no -->c<STYLE>p{}</STYLE></P>",
            "abc",
        ),
        (
            "<p>a <span hidden>no <span>no</span> no</span>b <svg><text>no</text></svg>c</p><p hidden>no<p>d",
            "a b c\nd",
        ),
        ("<p><b>a<br><p>b</i></div></p><p>&nbsp;</p>", "a\nb"),
        pytest.param(
            f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};",
            "\ufffd A \ufffd",
            id="long numbers",
        ),
        ("no markup at all", "no markup at all"),
        (
            "<nav>Home</nav><div class=ad>Buy, now.</div><article></article><footer>Legal.</footer>",
            "",
        ),
        ("<p>cut off<a href='x", "cut off"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert html_to_main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div <svg> <a> <!-- --> <script> = ' & &#x ; a . <td> <li>".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in html_to_main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{ONE}</p>" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        (4, "u", "<div>" * 20_000 + "😀"),
        *[(None, "u", "<p>x")] * 2,
    ]
    expected_texts = ["", "", "\n".join([ONE] * 5000), "😀", "x", "x"]
    extracted = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    )
    assert to_sorted_rows(
        extracted.select("page_id", "text", "n_chars", "row")
    ) == to_sorted_rows(
        (row[0], text, len(text), "mine") for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_job_extracts_article_from_every_sample_page(spark):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    tables_dir = get_shared_tables_dir("sf0.1")
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(tables_dir, "pages")
    ]
    assert to_sorted_rows(jobs.page_texts(spark, tables_dir)) == to_sorted_rows(
        (*row, len(row[2])) for row in expected
    )
