"""Tests for article extraction from synthetic pages with and without semantic markup."""

import html
import re

import pytest

from ebbtide.llm import queries
from ebbtide.llm.html_blocks import parse_page
from ebbtide.llm.html_extraction import infer_templates, extract_main_text
from ebbtide.llm.html_template import extract_article
from tests.comparison import assert_same_rows, collect_as_dict
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.samples import make_df


def make_pages_df(spark, rows):
    return make_df(spark, "page_id long, url string, html string", rows).repartition(3)


def article(seed: int) -> list[str]:
    paragraphs = [generate_text(100 * seed + i, 60) for i in range(2 + seed % 3)]
    return [
        generate_text(seed, 4),
        *paragraphs,
        *["A line that many articles have."] * (seed % 4 > 0),
    ]


def as_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_page_without_semantic_markup(seed: int) -> str:
    """Build a page whose article can only be identified by comparison with other pages."""
    title, *body = article(seed)
    comments = "".join(
        f"<div class=k><b>{generate_text(seed + i, 1)}</b><p>{generate_text(seed * i, 90)}</p></div>"
        for i in range(seed % 6)
    )
    return f"""<body><div class=a><a href=/>Home</a> <a href=/{seed}>{generate_text(seed, 2)}</a></div>
        <div class=b><div class=c><p>{generate_text(-1, 300)}</p><p>{generate_text(-seed - 2, 9)}</p></div>
        <div class=d><h1>{title}</h1><div class=e>Pass it on to your friends!</div>
        {as_paragraphs(body)}<p>Sign up today.</p>
        <ul><li><a href=/x>{generate_text(seed + 1, 5)}</a></ul></div>
        <div class=f><h3>Your say</h3>{comments}</div></div><div class=g>All rights reserved</div>"""


def make_table_layout_page(seed: int) -> str:
    title, *body = article(seed)
    return f"""<table><tr><td>The Daily Table<tr><td>{generate_text(-seed, 12)}
        <td><h1>{title}</h1>{"<br><br>".join(body)}<td>{generate_text(-seed - 50, 12)}</table>"""


def make_page_with_ads_and_comments(seed: int) -> str:
    """Build a page with one of two inline ads and a comment section longer than the article."""
    title, first, *rest = article(seed)
    comments = as_paragraphs(
        [generate_text(1000 * seed + i + 50, 100) for i in range(3)]
    )
    return f"""<div><h1>{title}</h1><p>{first}</p><div class=q>{generate_text(-1 - seed % 2, 20)}</div>
        {as_paragraphs(rest)}</div><div>{comments}</div>"""


def make_page_with_unique_classes(seed: int) -> str:
    """Build a page with unique class names, so its host has no usable template."""
    title, *body = article(seed)
    class_suffix = generate_text(seed, 3).replace(" ", "")
    return f"""<div class=a{class_suffix}>{generate_text(-seed, 9)}</div>
        <div class=b{class_suffix}><h1>{title}</h1>{as_paragraphs(body)}</div>"""


def make_duplicate_article_page(seed: int) -> str:
    title, *body = article(1)
    return f"<nav>{generate_text(seed, 5)}</nav><article><h1>{title}</h1>{as_paragraphs(body)}</article>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; <b>b</b>c\n\t&#233;&nbsp;d<br>e<p>f", "a &lt; bc é d e\n\nf"),
        (
            "<script>x = '</p>'</script><style>p {}</style><!-- <p>no --><P title='a > b'>yes",
            "yes",
        ),
        ("<title>no</title>1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<p>cut off <a href='x", "cut off"),
        ("<nav>menu</nav><footer>legal</footer><form><p>search</form>", ""),
        (
            "<div class='cookie-notice'>no</div><p>a<span hidden>no</span><button>no</button>b",
            "ab",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>a</article>",
            "T\n\na",
        ),
        (
            "<form><div class=has-sidebar><main><p>a<p>b</main><aside>no</aside></form>",
            "a\n\nb",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><div id=comments><p>no</div></article>",
            "a\n\nb\n\nc",
        ),
        ("<article><p>a b c<p><a href=x>link</a></article>", "a b c\n\nlink"),
        ("<h1>T</h1><div class=x><p>first text<p>second text</div><div>no</div>", None),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_article_without_template(page, text):
    expected = "T\n\nfirst text\n\nsecond text" if text is None else text
    assert extract_article(parse_page(page), None) == expected


def test_infers_template_per_host_and_preserves_duplicate_articles(spark):
    layouts = {
        "a.example": make_page_without_semantic_markup,
        "b.example": make_table_layout_page,
        "c.example": make_duplicate_article_page,
    }
    layouts |= {
        "d.example": make_page_with_ads_and_comments,
        "e.example": make_page_with_unique_classes,
    }
    rows = [
        (seed, f"https://{host}/{seed}", make_page(seed))
        for host, make_page in layouts.items()
        for seed in range(12)
    ]
    rows.append((1, "HTTP://A.example:80/other-layout", make_duplicate_article_page(0)))
    expected = {
        url: "\n\n".join(article(1 if "c.example" in url else seed))
        for seed, url, _ in rows
    }
    assert (
        collect_as_dict(extract_main_text(make_pages_df(spark, rows)), "url", "text")
        == expected
    )
    assert "Sign up today." in extract_article(
        parse_page(make_page_without_semantic_markup(2)), None
    )


def extract_single_host_paragraphs(spark, pages: list[str]) -> list[list[str]]:
    rows = [
        (page_id, f"https://a.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    texts = collect_as_dict(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    return [texts[page_id].split("\n\n") for page_id in range(len(pages))]


def test_infers_template_for_each_layout_of_large_host(spark):
    layouts = (
        [make_page_without_semantic_markup] * 20
        + [make_table_layout_page] * 5
        + [make_page_with_ads_and_comments] * 375
    )
    actual = extract_single_host_paragraphs(
        spark, [make_page(seed) for seed, make_page in enumerate(layouts)]
    )
    assert actual == [article(seed) for seed in range(400)]


def test_rare_layout_variant_falls_back_to_host_template(spark):
    pages = [make_page_without_semantic_markup(seed) for seed in range(12)]
    pages[4] += "<div class=z>Closed on Sundays</div>"
    pages[5] = re.sub("<h1>.*</h1>", "", pages[5])
    assert extract_single_host_paragraphs(spark, pages) == [
        article(seed)[seed == 5 :] for seed in range(12)
    ]


def make_page_with_inset(blocks: list[str], inset: str, seed: int) -> str:
    """Build a page whose article ends with `inset`. The ad and sidebar vary even between duplicates."""
    title, *body = blocks
    return f"""<div class=d><h1>{title}</h1><div class=q>{generate_text(-1 - seed % 2, 20)}</div>
        {as_paragraphs(body)}{inset}</div><div class=s>{generate_text(-seed - 9000, 6)}</div>"""


@pytest.mark.parametrize("is_edited", [False, True])
def test_preserves_lists_duplicated_across_a_third_of_host_pages(spark, is_edited):
    pages, expected = [], []
    for seed in range(90):
        article_seed = 0 if seed < 30 else seed
        blocks = article(article_seed)
        blocks[1] += f" edit{seed}" * is_edited
        list_items = [
            generate_text(50_000 + 5 * article_seed + i, 16)
            for i in range(5 * (seed < 36))
        ]
        quotes = [generate_text(60_000, 20)] * (seed < 30)
        inset = f"<ul>{''.join(f'<li>{item}' for item in list_items)}</ul>"
        inset += "".join(f"<blockquote>{quote}</blockquote>" for quote in quotes)
        pages.append(make_page_with_inset(blocks, inset, seed))
        expected.append(blocks + list_items + quotes)
    assert extract_single_host_paragraphs(spark, pages) == expected


def test_drops_only_recurring_text_from_ad_slot(spark):
    notes = [[generate_text(70_000 + seed, 10)] * (seed < 2) for seed in range(20)]
    insets = [
        "".join(f"<div class=q>{note}</div>" for note in page_notes)
        for page_notes in notes
    ]
    pages = [
        make_page_with_inset(article(seed), insets[seed], seed) for seed in range(20)
    ]
    assert extract_single_host_paragraphs(spark, pages) == [
        article(seed) + notes[seed] for seed in range(20)
    ]


def test_preserves_article_when_layout_contains_only_duplicates(spark):
    title, *body = article(1)
    duplicate_html = f"<div class=x><h1>{title}</h1>{as_paragraphs(body)}</div>"
    pages = [
        f"{duplicate_html}<div class=y>{generate_text(-seed, 9)}</div>"
        for seed in range(6)
    ]
    actual = extract_single_host_paragraphs(
        spark, pages + [make_table_layout_page(seed) for seed in range(12)]
    )
    assert actual == [article(1)] * 6 + [article(seed) for seed in range(12)]


def test_applies_precomputed_templates_to_new_pages(spark):
    def make_mixed_layout_df(seeds):
        layouts = {
            seed: (
                make_table_layout_page
                if seed % 3
                else make_page_without_semantic_markup
            )
            for seed in seeds
        }
        return make_pages_df(
            spark, [(seed, "//a.example", layouts[seed](seed)) for seed in seeds]
        )

    result_df = extract_main_text(
        make_mixed_layout_df([33, 34]), infer_templates(make_mixed_layout_df(range(24)))
    )
    assert collect_as_dict(result_df, "page_id", "text") == {
        n: "\n\n".join(article(n)) for n in (33, 34)
    }


def test_returns_all_edge_case_rows(spark):
    long_text = dict(EDGE_CASE_ROWS)[6]
    rows = [
        (1, None, "<p>é😀", "é😀"),
        (None, "not a url", f"<p>{long_text}", long_text),
        (2, "", "", ""),
    ]
    rows += [(3, "http://a.example", None, "")] * 6 + [
        (4, "http://b.example", "same", "same")
    ] * 6
    pages_df = with_conflicting_columns(make_pages_df(spark, rows)).withColumnRenamed(
        "doc", "text"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_same_rows(extract_main_text(pages_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_pages(spark, medium_dir):
    def extract_article_tag_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_sample_rows(medium_dir, "pages")
    expected = {
        page["page_id"]: extract_article_tag_text(page["html"]) for page in pages
    }
    assert (
        collect_as_dict(queries.page_articles(spark, medium_dir), "page_id", "text")
        == expected
    )
