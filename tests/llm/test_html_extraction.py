import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fanpulse.llm import html_extraction
from fanpulse.llm.corpus import read_table
from fanpulse.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from fanpulse.llm.min_cut import min_cut_source_side
from tests.llm.support import physical_plan, prose
from tests.support import assert_rows

# All pages in this file are synthetic test data, and some are deliberately malformed.
PAGES_SCHEMA = "page_id long, html string"
ONE, TWO, NOISE = (f"{prose(seed, 40)}." for seed in range(3))
PARAGRAPHS = f"<p>{ONE}</p><p>Ok</p><p>{TWO}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
WANTED = f"Title {ONE} Ok {TWO}"
COMMENT = f'<div><div><a href="/u">Someone</a> wrote</div><p>{NOISE}</p></div>'
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
    + "</ul>"
)


def test_min_cut_matches_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 6))
            for _ in range(rng.randrange(14))
        ]

        def cost(labels):
            unary_cost = sum(
                abs(terminal)
                for terminal, label in zip(terminals, labels)
                if label != (terminal > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert cost(min_cut_source_side(terminals, edges)) == min(
            map(cost, product([False, True], repeat=7))
        )


LAYOUTS = [
    f"<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><article>{BODY}</article><footer>{NOISE}</footer>",
    f'<div id="cookieNotice">{NOISE}</div><main>{BODY}<form><p>{NOISE}</form></main><aside>{NOISE}</aside>',
    f'<div class="post-content">{BODY}</div><div class="comments"><div class="content"><p>{NOISE * 5}</div></div>',
    f'<article><header><h1>Title</h1>By someone</header><p>{ONE}<div class="ad">{NOISE}</div>Ok<p>{TWO}</article>',
    f"<article>{BODY}<section><article><p>{NOISE}</p></article></section></article><div><p>{NOISE}</p></div>",
    f'<body class="sidebar"><form><div class="content-sidebar-wrap"><article>{BODY}</article>{LINKS}</div></form>',
    f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>2025</div>",
    f'<div class="a1">{NOISE}</div><div class="b2">{BODY}</div><div class="c3">{COMMENT * 4}</div><div>© Us</div>',
    f'<h1>Title</h1><div class="t">{ONE}</div><h4>Ok</h4><div class="t">{TWO}</div><div class="u">Thank you.</div>',
    f'<div id="content"><div class="b2">{BODY}</div><div class="c3"><h3>4 replies</h3>{COMMENT * 4}</div></div>',
    f'<main><h1>Title</h1><section><p>{ONE}</section><section><h2 id="related-work">Ok</h2><p>{TWO}</section>',
    f"<main><h1>Title</h1><div><p>{ONE}</p></div><ul><li>Ok</li></ul><blockquote><p>{TWO}</p></blockquote></main>",
    f"<div><p>{NOISE}</div><div><h1>Title</h1><div>{ONE}</div><div>Ok</div><p>{TWO}</div><div>{NOISE}</div>",
    f'{LINKS}<div><div>Title</div><div class="t">{ONE} Ok</div><div class="t">{TWO}</div></div><div>Bye.</div>',
    f"<TABLE><TR><TD>{LINKS}<TD>{BODY}<TR><TD><A HREF=/>Home</A></TABLE>",
    f'<title>x</title><script>a = "<p>{NOISE}"</script><article>{BODY}<!-- <p>old --><p hidden>{NOISE}<style>p{{}}',
    f'<article><h1>Ti<b>tle</h1><p title="a>b">{ONE}<p><i>Ok<br><p>{TWO}{LINKS}</article>',
]
# Article content whose tag, class or id suggests boilerplate.
LAYOUTS += [
    f'<article><h1>Title</h1><div class="entry-content comments-open">{PARAGRAPHS}</div></article>',
    f'{LINKS}<div><h1>Title</h1><div class="article-body ad-free">{PARAGRAPHS}</div></div><footer>{NOISE}</footer>',
    f'<div class="layout sidebar-left"><aside>{NOISE}</aside><article><h2>Title</h2>{PARAGRAPHS}</article></div>',
    f"<header><h1>Site</h1></header><form>{LINKS}<div><h2>Title</h2>{PARAGRAPHS}</div></form><footer>{NOISE}</footer>",
    f'<article><h1>Title</h1><p>{ONE}</p><section id="binary-search"><h2>Ok</h2><p>{TWO}</p></section></article>',
    f'<article><h1>Title</h1><section id="social-impact"><p>{ONE}</section><h2 class="section-header">Ok</h2><p>{TWO}',
    f"<article><h1>Title</h1><p>{ONE}</p><section><header><h2>Ok</h2></header><p>{TWO}</p></section></article>",
    f'<article><h1>Title</h1><p>{ONE}</p><table><tr class="header"><th>Ok</th></tr></table><p>{TWO}</p></article>',
    f"<article><header><h1>Title</h1><p>{ONE}</p></header><p>Ok</p><p>{TWO}</p></article>",
]
# Ads, comments and teasers with no known boilerplate tag, class or id.
LAYOUTS += [
    f'<article>{BODY}<div id="disqus_thread"><p>{NOISE}</p><p>{NOISE}</p><p>{NOISE}</p></div></article>',
    f'<article>{BODY}<div id="disqus_thread">{COMMENT * 6}</div></article>',
    f'<article><h1>Title</h1><p>{ONE}</p><div class="werbung"><h4>Anzeige</h4><p>{NOISE}</p></div><p>Ok<p>{TWO}',
    f'<article>{BODY}<div class="werbung">{NOISE}</div><div class="kommentare"><h2>Kommentare</h2><p>{NOISE}</div>',
    f'<article>{BODY}<section class="kommentare"><h3>Kommentare</h3>{COMMENT * 3}</section></article>',
    f"<main><article>{BODY}</article><article><h2><a href=/next>Another</a></h2><p>{NOISE}</p></article></main>",
    f"<article><h2>Title</h2>{PARAGRAPHS}</article><article><h2>Another</h2><p>{NOISE}</p></article>",
]
# Nested containers that are part of the article.
LAYOUTS += [
    f'<article><h1>Title</h1><p>{ONE}</p><div class="highlight"><pre>Ok</pre></div><p>{TWO}</p></article>',
    f'<article><h1>Title</h1><div class="standfirst"><p>{ONE}</div><div class="heading"><h2>Ok</h2></div><p>{TWO}',
    f'<article><h1>Title</h1><p>{ONE}</p><div class="wide"><table><tr><td>Ok<td>{TWO}</table></div></article>',
]


def obfuscate_classes_and_ids(page):
    def obfuscate_attribute(match):
        return f'{match[1]}="{"".join(random.Random(match[2]).choices("qxzjkw", k=6))}"'

    return re.sub(r'\b(class|id)="([^"]*)"', obfuscate_attribute, page)


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    return fit_block_classifier(read_table(spark, medium_dir, "pages"))


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_with_original_and_obfuscated_attributes(page):
    assert main_text(page) == WANTED
    assert main_text(obfuscate_classes_and_ids(page)) == WANTED


def test_fitted_classifiers_do_not_regress_on_any_layout(frame, fitted):
    assert fitted.place_weights != BlockClassifier().place_weights
    for classifier in (
        fitted,
        fit_block_classifier(frame(PAGES_SCHEMA, list(enumerate(LAYOUTS)))),
    ):
        assert [main_text(page, classifier) for page in LAYOUTS] == [WANTED] * len(
            LAYOUTS
        )


def test_extracts_articles_split_across_sibling_containers():
    section = f'<div class="section"><h2>Ok</h2><p>{TWO}</p></div>'
    half = f"<p>{ONE}</p><p>{TWO}</p>"
    assert (
        main_text(f"<article>{BODY}{section * 2}</article>")
        == f"{WANTED} Ok {TWO} Ok {TWO}"
    )
    split_article = f'<article><div class="free">{half}</div><div class="paid">{half}</div></article>'
    assert main_text(split_article) == f"{ONE} {TWO} {ONE} {TWO}"


def test_classifier_and_smoothing_override_misleading_class_name(monkeypatch):
    page = f'<article><h1>Title</h1><div class="sidebar"><p>{ONE}<p>See <a href="/x">this</a><p>{TWO}</div></article>'
    assert main_text(page) == f"Title {ONE} See this {TWO}"
    monkeypatch.setattr(html_extraction, "_smoothness_edges", lambda *_: [])
    assert main_text(page) == f"Title {ONE} {TWO}"
    assert main_text(page.replace("sidebar", "x")) == f"Title {ONE} See this {TWO}"


def test_link_block_is_dropped_alone_but_kept_between_content_blocks():
    link = '<p><a href="/x">Source</a></p>'
    assert main_text(f"<article>{link}</article>") == ""
    assert (
        main_text(f"<article><p>{ONE}</p>{link}<p>{TWO}</p></article>")
        == f"{ONE} Source {TWO}"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = f"<article><p> a &amp;lt; b&#33;\n\t1 < 2 &#x1F642;<br>caf&eacute; &#{'9' * 5000};</p></article>"
    assert main_text(page) == "a &lt; b! 1 < 2 🙂 café �"


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>\"'=&x",
                "<b hidden>",
                *"</ <! <!-- <p> </p> <a> </b> <div> </div>".split(),
            ]
        )
    )
)
def test_malformed_markup_does_not_raise(pieces):
    for prefix in ("", "<article>", "<main><h1>"):
        text = main_text(prefix + "".join(pieces))
        assert text == " ".join(text.split())


def test_classifier_fitted_on_semantic_markup_generalizes_to_unlabelled_pages(frame):
    link = f'<p><a href="/x">{ONE}</a></p>'
    pages = frame(
        PAGES_SCHEMA,
        [
            (page_id, f"<nav>{LINKS}</nav><article>{link * 3}</article>")
            for page_id in range(400)
        ],
    )
    unlabelled = f"<div>{LINKS}</div><div><p>{TWO}</p></div><section>{link}</section>"
    assert (
        main_text(unlabelled),
        main_text(unlabelled, fit_block_classifier(pages)),
    ) == (TWO, f"{TWO} {ONE}")


def test_handles_edge_case_rows(frame):
    large_page = "<article>" + "<div>" * 20_000 + "<p>A line 🙂.</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, BODY),
        (None, BODY),
        (4, large_page),
    ]
    pages = frame(
        f"{PAGES_SCHEMA}, text int, n_chars string, label int",
        [(*row, 1, "x", 7) for row in rows],
    )
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    expected_texts = ["", "", "", WANTED, WANTED, " ".join(["A line 🙂."] * 20_000)]
    assert_rows(
        extracted.drop("html"),
        [(row[0], text, len(text), 7) for row, text in zip(rows, expected_texts)],
    )
    assert "Exchange" not in physical_plan(extracted)

    empty_df = frame(PAGES_SCHEMA, [])
    assert extract_main_text(empty_df, fit_block_classifier(empty_df)).isEmpty()
