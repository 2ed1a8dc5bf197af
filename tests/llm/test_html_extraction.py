import html
import re

import pytest

from tabwarden.llm import jobs
from tabwarden.llm.html_extraction import extract_main_text
from tabwarden.llm.html_templates import PageTemplate, select_main_text
from tabwarden.llm.html_tokens import Node, parse_html_nodes
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import read_input_records

PAGES_SCHEMA = "page_id bigint, url string, html string"

# A synthetic site with no semantic markup, so only its template separates article from boilerplate.
UNLABELLED_LAYOUT = """<html><body><div class="k1"><div class="k2">{motto}</div>
<div class="k3"><a href="/{number}">{teaser}</a></div>
<div class="k4 post-{number}"><h1>{title}</h1><div class="k5">{advert}</div>{paragraphs}
<p>Tell your friends about us.</p><ul><li><a href="/next">{teaser}</a></ul></div>
<div class="k6">{comments}</div></div></body></html>"""


def unlabelled_page(number, n_adverts=2):
    blocks = [prose((number, i), 5 + 20 * (number % 3)) for i in range(2 + number % 4)]
    if number % 3 == 0:
        blocks.append("Several articles quote this line.")
    page = UNLABELLED_LAYOUT.format(
        number=number,
        motto=prose("motto", 300),
        teaser=prose(("teaser", number), 6),
        title=blocks[0],
        advert=prose(("advert", number % n_adverts), 12),
        paragraphs="".join(f"<p>{block}</p>" for block in blocks[1:]),
        comments="".join(
            f"<div><p>{prose((i, number, 1), 25)}</div>" for i in range(number % 5)
        ),
    )
    return page, "\n\n".join(blocks)


def extract_without_template(page):
    return select_main_text(parse_html_nodes(page), PageTemplate.from_json(None))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_template_removes_unlabelled_boilerplate(table, as_if_huge, broadcast_bytes):
    pages, texts = zip(*map(unlabelled_page, range(60)))
    rows = [(i, f"https://Site.example/{i}", page) for i, page in enumerate(pages)]
    actual_df = extract_main_text(
        table(PAGES_SCHEMA, rows).repartition(3), broadcast_bytes=broadcast_bytes
    )
    assert [row.text for row in sorted(actual_df.collect())] == list(texts)
    assert all(
        extract_without_template(page) != text for page, text in zip(pages, texts)
    )


# Synthetic layouts in which class names and tags alone do not identify the article text.
LAYOUTS = {
    "flat": "<h1>{title}</h1>{lead}{rest}<div class=a>{signed}</div><div class=b>{teaser}</div>",
    "boxes": "<div><h2>{title}</h2>{lead}{rest}</div><div><h3>Talk</h3>{plain}</div>",
    "table": "<table><tr><td><h2>{title}</h2>{lead}{rest}<td>{teaser}<tr><td>{signed}</table>",
    "inside": "<article><h1>{title}</h1>{lead}{rest}<section><h3>Talk</h3>{plain}</article>",
    "split": "<div class=a><h1>{title}</h1>{lead}</div><div class=b>{rest}</div><div>{teaser}",
    "folded": "<div><h1>{title}</h1>{lead}<div class=a>{rest}</div><div>{teaser}</div></div>",
    "chatty": "<div class=a><h2>{title}</h2>{lead}{rest}</div><div>{signed}{signed}{signed}</div>",
}


def test_extracts_full_article_without_boilerplate_across_layouts(table):
    rows, expected = [], {}
    for number in range(40):
        title, lead, *rest = blocks = [
            prose((number, i), 30) for i in range(3 + number % 4)
        ]
        comments = [prose((number, i, "comment"), 25) for i in range(number % 5)]
        fields = {
            "title": title,
            "lead": f"<p>{lead}</p>",
            "rest": "".join(f"<p>{block}</p>" for block in rest),
            "plain": "".join(f"<p>{comment}</p>" for comment in comments),
            "signed": "".join(
                f"<div>{prose(comment, 2)}<p>{comment}</p></div>"
                for comment in comments
            ),
            "teaser": f"<p>{prose((number, 'teaser'), 20)}</p>",
        }
        for name, layout in LAYOUTS.items():
            url = f"https://{name}.example/{number}"
            rows.append((len(rows), url, layout.format(**fields)))
            expected[url] = "\n\n".join(blocks)
    actual = extract_main_text(table(PAGES_SCHEMA, rows)).collect()
    assert {row.url: row.text for row in actual} == expected


def find_single_host_mismatches(table, cases, **options):
    """Return the indices of the (page, expected text) cases whose extracted text does not match."""
    rows = [
        (i, f"https://large.example/{i}", page) for i, (page, _) in enumerate(cases)
    ]
    actual = sorted(
        extract_main_text(table(PAGES_SCHEMA, rows).repartition(3), **options).collect()
    )
    return [
        row.page_id
        for row, (_, text) in zip(actual, cases, strict=True)
        if row.text != text
    ]


def make_article_page(layout, number, **fields):
    title, *paragraphs = blocks = [
        prose((layout, number, i), 30 if i else 8) for i in range(4)
    ]
    body = "".join(f"<p>{block}</p>" for block in paragraphs)
    return layout.format(title=title, body=body, **fields), "\n\n".join(blocks)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_learns_templates_for_layouts_on_two_percent_of_host_pages(
    table, broadcast_bytes
):
    boxed_layout = "<div class=z><h2>{title}</h2>{body}<div>{teaser}</div></div>"
    cases = [unlabelled_page(i) for i in range(60)]
    cases += [
        make_article_page(boxed_layout, i, teaser=prose((i, "teaser"), 20))
        for i in range(60)
    ]
    cases += [
        make_article_page("<article><h1>{title}</h1>{body}</article>", i)
        for i in range(2880)
    ]
    assert (
        find_single_host_mismatches(table, cases, broadcast_bytes=broadcast_bytes) == []
    )


@pytest.mark.parametrize("n_adverts", [25, 250])
def test_removes_rotating_adverts_regardless_of_count(table, n_adverts):
    assert (
        find_single_host_mismatches(
            table, [unlabelled_page(i, n_adverts) for i in range(1000)]
        )
        == []
    )


def test_preserves_headlines_of_duplicate_articles(table):
    layout = "<div class=a><h1>{title}</h1>{body}</div><div class=b>{teaser}</div>"
    cases = [
        make_article_page(layout, i // 4, teaser=prose((i, "teaser"), 9))
        for i in range(200)
    ]
    assert find_single_host_mismatches(table, cases) == []


def test_duplicate_pages_do_not_form_template_and_edge_case_rows_are_preserved(table):
    page = "<div><h1>Title</h1><p>Only story.</p></div>"
    long_page_blocks = [prose(i, 20) for i in range(10_000)]
    rows = [(1, "http://copies.example/", page)] * 6 + [
        (2, "http://copies.example/none", None),
        (None, None, page),
        (3, "not a url", "".join(f"<p>{block}" for block in long_page_blocks)),
    ]
    actual = extract_main_text(
        with_conflicting_columns(table(PAGES_SCHEMA, rows))
    ).collect()
    article_text = "Title\n\nOnly story."
    assert len(actual) == len(rows)
    expected = {
        (1, article_text),
        (2, ""),
        (None, article_text),
        (3, "\n\n".join(long_page_blocks)),
    }
    assert {(row.page_id, row.text) for row in actual} == expected
    assert extract_main_text(table(PAGES_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("Bare &amp; plain &#233;&nbsp;\n text 1 < 2", "Bare & plain é text 1 < 2"),
        ("<p>un<b>clos</b>ed<br>line<P title='a > b'>next", "unclosed line\n\nnext"),
        (
            "<p>a<script>x = '</p>'</script><!-- <p>no --><style>p {}</style>b<svg/>c",
            "abc",
        ),
        (
            "<nav>Home</nav><main><p>Story</p><form>Name</form></main><footer>Foot</footer>",
            "Story",
        ),
        (
            "<div class='page has-sidebar'><article><header><h1>Head</h1>Today</header>"
            "<p>The whole story</p><ul><li>one<li>two</ul>"
            "<div id=userComments><p>First!</div></article></div>",
            "Head\n\nThe whole story\n\none\n\ntwo",
        ),
        (
            "<div><section><p>Long part</section><section><p>End</section>",
            "Long part\n\nEnd",
        ),
        (
            "<p>Seen</p><p><a href=x>Source</a></p><p hidden>Unseen</p>",
            "Seen\n\nSource",
        ),
        (
            "<div class=layout-with-sidebar><p>Story<div class=sidebar>More</div></div>",
            "Story",
        ),
        ("<form><nav>Home</nav><h1>Head</h1><p>Story</form>", "Head\n\nStory"),
        (
            "<article><p>Story</p><div>ann<p>First!</div><div>bo<p>Second!</div></article>",
            "Story",
        ),
        (
            "<p>List<ul><li>a<ul><li>b</ul><li>c<ul><li>d</ul></ul>",
            "List\n\na\n\nb\n\nc\n\nd",
        ),
        (
            "<div><div class=x><h1>Head</h1></div><div class=y>Lead</div><div><p>The long story",
            "Head\n\nLead\n\nThe long story",
        ),
        ("<article><h1>Only a headline</h1></article>", "Only a headline"),
        ("<header><h1>Site</h1></header><nav><a href=/>Home</a></nav>", ""),
        pytest.param(
            "<div>" * 20_000 + "Deep" + "</x>" * 20_000 + "<a b='", "Deep", id="deep"
        ),
    ],
)
def test_falls_back_to_markup_heuristics_without_template(page, text):
    assert extract_without_template(page) == text


@pytest.mark.parametrize(
    ("tokens", "valid"),
    [
        ([1, 3, 4, 3, 4, 9, 2], {1, 2, 3, 4}),
        ([1, 4, 3, 2], {1, 2}),
        ([1, 3, 2, 4], {1, 2}),
        ([1, 3, 4], {3, 4}),
    ],
)
def test_only_ordered_and_nested_classes_are_valid(tokens, valid):
    template = PageTemplate([[1, 2], [3, 4]], {})
    assert template.valid_tokens([Node(token, 0) for token in tokens]) == valid


def test_job_extracts_all_articles(spark, small_dir):
    expected = {}
    for page in read_input_records(small_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL).group(1)
        blocks = (
            html.unescape(re.sub("<.*?>", "", fragment))
            for fragment in re.split("<p>", article)
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        r.page_id: r[1:] for r in jobs.extract_articles(spark, small_dir).collect()
    } == expected
