"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.html_text import render, extract_visible_text
from tests.llm.corpus import documents
from tests.support import rows

PAGES = {
    "blocks": (
        "<h1>A</h1>b<div>c <i>d</i>e\n f</div><p>g<br>h<p>i",
        "A\n\nb\nc de f\n\ng\nh\n\ni",
    ),
    "implied head": ("<head><title>t</title><meta a=b><p>body", "body"),
    "raw text": (
        "<script>a='</p><b>'</SCRIPT >x<style>p{}</style><!-- <p>c -->y",
        "xy",
    ),
    "entities": (
        "a&nbsp;&lt;b&gt; &amp;amp; &#xE9; 1 < 2 &#0065;",
        "a <b> &amp; é 1 < 2 A",
    ),
    "quoted bracket": ("<a title='a > b' href=x>link</a>", "link"),
    "hidden": (
        "a<p hidden>b<p>c<span style='DISPLAY: none'>d<b>e</b></span>",
        "a\n\nc",
    ),
    "visibility": (
        "<i style='visibility:hidden'>a<b style='visibility:visible'>b</b></i>",
        "b",
    ),
    "style sheet": (
        "<style>.x,#y{display:none}@media print{b{display:none}}</style>"
        "<i class='w x'>a</i><i id=y>b</i><b>c</b>",
        "c",
    ),
    "order of rules": (
        "<style>.hide{display:none}.show{display:block}</style><p class='show hide'>a",
        "a",
    ),
    "late sheet": (
        "<div class=ad>a</div><p class=ad>b<style>DIV.ad{display:none}</style>",
        "b",
    ),
    "importance": (
        "<style>p{display:none ! important}#a{display:block}</style>"
        "<p id=a style='display:block'>a</p>b",
        "b",
    ),
    "conditions": (
        "<style>@media print,screen{[data-x='a b']{display:none}}u:hover{display:none}"
        "@media screen and (max-width:9px){b{display:none}}</style>"
        "<style media=print>s{display:none}</style><i data-x='a b'>a</i><b>b</b><u>c</u><s>d</s>",
        "bcd",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "template": ("<template><table><td>a</template>b<dialog>c</dialog>", "b"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li>d</ul><li hidden>x<li>e<li value=3>f</ol>g",
        "9. a\n   - b\n     c\n   - d\n10. e\n3. f\n\ng",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl>", "a\n  b\nc"),
    "preformatted": ("<pre>\n a  <b>b</b>\n\n  c</pre>", " a  b\n\n  c"),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tbody><td>日本<td>1<tr><td>x<br>yy<td>22</table>",
        "T\nname | n\n日本 | 1\nx    | 22\nyy",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>dd<td>e<td>f</table>",
        "a | b  |   | c\n  | dd | e | f",
    ),
    "stray tags": ("</b>a</p>b<td>c<table>d<td>e</div></table><b", "a\n\nbc\n\nd\ne"),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
}
TAGS = "p div b a li ul ol table tr td tbody caption h1 pre br dd option form".split()


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    html, expected = PAGES[name]
    assert render(html) == expected


@settings(database=None, max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([f"<{e}{tag}>" for tag in TAGS for e in ("", "/")]), max_size=40
    )
)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    word_ids = re.findall(
        r"w(\d+)w", render("".join(f"{tag}w{n}w" for n, tag in enumerate(tags)))
    )
    assert sorted(map(int, word_ids)) == list(range(len(tags)))


@pytest.mark.parametrize(
    "piece", ["<div>x", "<table><td>x", "<td rowspan=9>x", "<ul><li>x", "<b>x</i>"]
)
def test_very_deep_and_wide_pages_preserve_all_text(piece):
    assert render("<table>" + piece * 20_000 + "&#" + "9" * 9_000).count("x") == 20_000


@pytest.mark.parametrize("tag", ["<font>", "<div>"])
def test_unclosed_tags_do_not_affect_list_and_table_rendering(tag):
    page = PAGES["lists"][0] + PAGES["table"][0]
    assert render(tag * 5_000 + page) == render(page)


def test_wide_table_with_long_cells_stays_aligned():
    table = [["x" * 200, *"a" * 99], ["word " * 500, *["bb"] * 99], list("c" * 100)]
    lines = render(
        "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in table)
    ).split("\n")
    separator_offsets = [
        [m.start() for m in re.finditer(r"\|", line)] for line in lines if "|" in line
    ]
    assert (
        separator_offsets == [separator_offsets[0]] * 3
        and len(separator_offsets[0]) == 99
    )
    assert " ".join(lines).split().count("word") == 500


@pytest.mark.parametrize("seed", range(60))
def test_css_cascade_matches_brute_force(seed):
    rng, visible_words = random.Random(seed), []
    compounds = ["i", "b", "*", ".x", ".y", "#z", "i.x", ".x.y"]
    rules = [
        (
            list(
                zip(rng.choices(" >+~", k=3), rng.sample(compounds, rng.randint(1, 3)))
            ),
            rng.choice(["none", "inline", "inline"]),
            rng.choice(["", "", "!important"]),
        )
        for _ in range(6)
    ]

    def matches(steps, element):
        *prior_steps, (combinator, compound) = steps
        simple_selectors, ancestors, siblings = element
        candidates = {
            " ": ancestors,
            ">": ancestors[-1:],
            "~": siblings,
            "+": siblings[-1:],
        }[combinator]
        is_match = set(re.findall(r"[.#]?\w", compound)) <= simple_selectors
        return is_match and (
            not prior_steps or any(matches(prior_steps, other) for other in candidates)
        )

    def get_precedence(order):
        steps, _, important = rules[order]
        selector = "".join(compound for _, compound in steps)
        return (
            important,
            *(len(re.findall(pattern, selector)) for pattern in ("#", r"\.", "[ib]")),
            order,
        )

    def generate_children(name, ancestors, is_parent_visible):
        html, siblings = "", []
        for position in range(3 if len(ancestors) < 3 else 0):
            tag, element_id, classes = (
                rng.choice("ib"),
                rng.choice("zww"),
                rng.sample("xyuv", 2),
            )
            element = (
                {tag, f"#{element_id}", *(f".{c}" for c in classes)},
                ancestors,
                list(siblings),
            )
            matched = [
                n for n, (steps, _, _) in enumerate(rules) if matches(steps, element)
            ]
            is_visible = is_parent_visible and not (
                matched and rules[max(matched, key=get_precedence)][1] == "none"
            )
            visible_words.extend([f"{name}{position}"] * is_visible)
            inner = generate_children(
                f"{name}{position}", [*ancestors, element], is_visible
            )
            html += f"<{tag} id={element_id} class='{' '.join(classes)}'> {name}{position} {inner}</{tag}>"
            siblings.append(element)
        return html

    stylesheet = "".join(
        f"{''.join(map(''.join, s))[1:]}{{display:{v}{i}}}" for s, v, i in rules
    )
    assert (
        render(f"{generate_children('w', [], True)}<style>{stylesheet}</style>").split()
        == visible_words
    )


def test_handles_edge_case_rows(spark):
    input_rows = [(1, None), (2, ""), (None, "<p>a"), (3, "b"), (3, "b")]
    pages = documents(spark, input_rows, "page_id bigint, html string")
    assert rows(pages.select("page_id", extract_visible_text())) == [
        (None, "a"),
        *input_rows[:2],
        *input_rows[3:],
    ]
    assert pages.limit(0).select(extract_visible_text()).collect() == []


def test_query_keeps_footers_and_drops_scripts(spark, larger_shop):
    texts = [row.text for row in queries.html_extraction(spark, larger_shop).collect()]
    assert len(texts) == spark.read.parquet(f"{larger_shop}/pages.parquet").count()
    assert all(
        "©" in text and "track(" not in text and "<p>" not in text for text in texts
    )
