"""Tests for main text extraction. All HTML pages are synthetic."""

import pyarrow as pa
import pytest

from contactweave.llm.main_text import extract, with_main_text
from tests.llm.corpus import frame, random_text

TITLE = "A short headline"
BLOCKS = [random_text(1, 40), "Yes.", random_text(2, 60), random_text(3, 30), "End."]
ARTICLE = "\n\n".join([TITLE, *BLOCKS])
HEAD = f'<!DOCTYPE html><html><head><title>{TITLE} | Site</title><script>a="</p>"</script><style>p{{}}</style></head>'
H1 = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">{random_text(number, 3)}</a>' for number in range(8)
    )
    + "</ul>"
)
ASIDE = random_text(4, 30)
COMMENT = random_text(5, 150)
UNLABELLED_COMMENTS = (
    f'<div class="k"><div class="c"><a href="/u">ann</a><p>{COMMENT}</p></div></div>'
    * 3
)
LEAD = f"<p>{BLOCKS[0]}</p>"
REST = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
TEASER = f'<article><h3><a href="/other">Another story</a></h3><p>{ASIDE}</p></article>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{H1}</header>{BODY}
        <aside>{ASIDE}</aside><article>{COMMENT}</article><footer>{ASIDE}</footer></article></main>
        <form><label>{ASIDE}</label></form><footer>{ASIDE}""",
    "named boxes": f"""<div class="page has-sidebar"><div id="cookieNotice">{ASIDE}</div><div class="post">{H1}
        <div class="ad-slot">{ASIDE}</div><p hidden>{ASIDE}</p>{BODY}<div id="comments"><p>{COMMENT}</p></div></div>""",
    "unnamed boxes": f"""<div>{ASIDE}</div><div>{MENU}</div><div><div>{H1}<div>{BODY}</div></div>{UNLABELLED_COMMENTS}
        <div><p>{ASIDE}</p></div></div><div>{ASIDE}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{H1}{'<br> <br>'.join(BLOCKS)}<td>{ASIDE}</table><center>{ASIDE}</center>",
    "flat": f"{MENU}{H1}{BODY}{MENU}<p>All rights reserved</p>",
    "divs as paragraphs": f"""<div>{H1}{"".join(f'<div class="t">{block}</div>' for block in BLOCKS)}</div>{ASIDE}""",
    "sections": f"<div>{H1}{''.join(f'<section><p>{block}</section>' for block in BLOCKS)}</div><div>{ASIDE}</div>",
    "site name as headline": f"""<div><h1>Site</h1></div><div>{ASIDE}</div><div><h2>{TITLE}</h2>{BODY}</div>""",
    "adverts inside": f"""<article>{H1}<div><a href="/buy">{ASIDE}</a></div><span class="ad">{ASIDE}</span>{BODY}""",
    "wrapped in a form": f"<form><div>{MENU}</div><div>{H1}{BODY.replace('</p>', '<b><br>')}</div></form>",
    "form without h1": f"<form><div>{MENU}</div><div><h2>{TITLE}</h2>{BODY}</div><div>{ASIDE}</div></form>",
    "a box per paragraph": f"<div>{H1}{''.join(f'<div><p>{block}</div>' for block in BLOCKS)}</div><div><p>{ASIDE}",
    "a class per paragraph": f"<div>{H1}{''.join(f'<div class=c{n}>{text}</div>' for n, text in enumerate(BLOCKS))}",
    "lead and body": f"""<main>{H1}<div class="lead">{LEAD}</div><div><a href="/buy">{ASIDE}</a></div>
        <div class="rest">{REST}</div><div><p>{ASIDE}</p>{MENU}</div>{UNLABELLED_COMMENTS}<div>{ASIDE}</div></main>""",
    "headline above the columns": f"<div>{MENU}{H1}<div>{BODY}</div><div><p>{ASIDE}</p></div></div>",
    "comments under a heading": f"<article>{H1}{BODY}<div><h3><b>4</b> Comments</h3><p>{COMMENT}</div></article>",
    "links under a heading": f"<div>{H1}{BODY}<h3>Elsewhere</h3>{MENU}</div>",
    "teasers as articles": f"<div>{H1}{BODY}</div><div>{TEASER * 3}</div>",
    "a comment as the only article": f"<div>{H1}{BODY}</div><div><article><p>{COMMENT}</article></div>",
    "rows of a grid": f'<div class="row">{ASIDE}</div><div class="row">{H1}{BODY}</div><div class="row">{ASIDE}</div>',
}


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(body):
    assert extract(f"{HEAD}<body>{body}") == ARTICLE


def test_falls_back_to_largest_text_region_without_headline():
    assert extract(
        f"<div><p>{ASIDE}</div><div>{BODY}</div><div><p>{ASIDE}</div>"
    ) == "\n\n".join(BLOCKS)


def test_site_name_is_not_treated_as_headline():
    assert extract(
        f"{HEAD}<div><h1>Site</h1><p>A motto</div><div>{BODY}</div>"
    ) == "\n\n".join(BLOCKS)


def test_preserves_headings_within_article():
    blocks = [TITLE, BLOCKS[0], "Comments", BLOCKS[0], "To be continued"]
    assert extract(
        f"<div>{H1}{LEAD}<h2>Comments</h2>{LEAD}<h2>To be continued</h2></div>{MENU}"
    ) == "\n\n".join(blocks)


def test_prefers_short_article_over_long_comments():
    assert (
        extract(f"<div>{H1}<p>{BLOCKS[0]}</div>{UNLABELLED_COMMENTS * 5}")
        == f"{TITLE}\n\n{BLOCKS[0]}"
    )


def test_extraction_continues_after_link_list():
    assert (
        extract(f"<div><p>{BLOCKS[0]}{MENU}<p>{BLOCKS[2]}</div>")
        == f"{BLOCKS[0]}\n\n{BLOCKS[2]}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c <a href='x>y'>d</a><br>e &amp;lt; &#x1F4CD; &eacute; 1 < 2",
            "a bc d e &lt; 📍 é 1 < 2",
        ),
        ("<P>a<!-- <p>b --></I></DIV><P>&lt;p&gt;<SCRIPT>c", "a\n\n<p>"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        ('<pre>a <span class="comment"># b</span></pre>', "a # b"),
        ("no markup", "no markup"),
        ('<p>cut <a href="', "cut"),
        (MENU, ""),
    ],
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert extract(page) == text


@pytest.mark.parametrize(
    "filler", ["<div>", "</x>", "<b ", "<script ", '<i a="', "<!--", "<h2>"]
)
def test_deeply_nested_or_malformed_markup_takes_linear_time(filler):
    assert extract("<p>text</p>" + filler * 100_000) == "text"


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "old"),
        ("", "old"),
        ("<p>a", "old"),
        ("<p>a", "old"),
        ("<p>word" * 100_000, "old"),
    ]
    pages_df = frame(spark, rows, html=pa.string(), text=pa.string())
    assert [row.text for row in with_main_text(pages_df).collect()] == [
        "",
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 100_000),
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []
