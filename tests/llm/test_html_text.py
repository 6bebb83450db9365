"""Tests for HTML-to-text rendering. All markup is synthetic and often deliberately malformed."""

import random
import re
import sys
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.html_text import extract_text, render_html
from tests.llm.support import read_stored_rows
from tests.support import create_df, rows

RENDERING_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<br>four": "Title\n\nOne two\n\nThree\nfour",
    "<div>a</div><div> <div>b</div> </div>c<br><br>d": "a\nb\nc\n\nd",
    "un<b>believ</b>able <i> news </i> !": "unbelievable news !",
    "<p><b>bold<br><p>still</b> here</p>x</p>y": "bold\n\nstill here\n\nx\n\ny",
    "<b>1<p>2</b>3</p>4": "1\n\n23\n\n4",
    "<b hidden>no<p>no</b>yes</p>too": "yes\n\ntoo",
    "yes<span hidden>no<p>no</span></p>still inside the span": "yes",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "x<pre>\n  kept\n\n    as is</pre>y": "x\n\n  kept\n\n    as is\n\ny",
    "1 < 2 &amp; 3&nbsp;&gt; &#50; &copy soft&shy;ly": "1 < 2 & 3 > 2 © softly",
    '<a title="a > b" href=x>link</a><!-- <p>no --><?x?><!>end<i class="': "linkend",
    "<title>no</title><script>if (a<b) '</p>'</script><style>p{}</STYLE>yes": "yes",
    "<template><p>no<td>no</template><noscript>no</noscript>yes<svg><title/></svg>!": "yes!",
    "<p hidden>no<p style='color: red; DISPLAY : none'>no<p style=opacity:0.0>no<p>yes": "yes",
    "<div style=visibility:hidden>no<b style=visibility:visible>yes</b></div>": "yes",
    "<style>.a, #b {display:none} p.a {display:block} @media print {i {display:none}}</style>"
    "<b class='x a'>no</b><b id=b>no</b><p class=a>yes <i>too</i>": "yes too",
    "<style>nav .sub, #top > i {display:none}</style><nav>a<p><b class=sub>no</b></nav>"
    "<p id=top><i>no</i><b class=sub><i>b</i></b>": "a\n\nb",
    "<style>.a.b, [data-off], i[lang='x'] {display:none}</style><b class=a>1</b>"
    "<b class='b a'>no</b><b data-off>no</b><i lang=x>no</i><i lang=y>2</i>": "12",
    "<style>.tabs .on.tab {display:inline} .tabs .tab {display:none}</style>"
    "<p class=tabs><b class=tab>no</b><b class='tab on'>yes</b>": "yes",
    "<style>p > b i {display:none}</style><p>yes<b><u><b><i>no": "yes",
    "<style>b:hover, i + b, :not(i, b, u), > b, {display:none}</style><p><b>yes": "yes",
    "<ol type=A start=26><li>x<li>y</ol><ol type=i start=0><li>x<li value=1994>y</ol>": (
        "Z. x\nAA. y\n\n0. x\nmcmxciv. y"
    ),
    "<details><summary>more</summary>no</details><dialog>no</dialog>": "more",
    "<input type=hidden value=no><input value=Name><button>Go</button>on": "Name Go on",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li><p>f</ul>g": (
        "- a\n- b\n  9. c\n  10. d\n      e\n\n- f\n\ng"
    ),
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said": "term\n  meaning\nnext\n\n  said",
    "<table><caption>Stock<tr><th>Item<th align=right>n<tr><td>漢字表<td>1200</table>": (
        "Stock\nItem       n\n漢字表  1200"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>y": (
        "a  wide cell  z\n   b  c       y\n      d"
    ),
    "<table><tfoot><td>last<tbody>stray<tr><td>x<td hidden>no<td><table><td>i<td>j</table>": (
        "stray\n\nx     i  j\nlast"
    ),
    "<td>no<tr> table": "no table",
    "<ul><li><table><td>a<td>b<tr><td>cc<td>d</table></ul>": "- a   b\n  cc  d",
    f"<table><td>{'word ' * 20}<td>{'last ' * 20}<tr><td>x<td>y</table>": (
        f"{'word ' * 16} {'last ' * 19}last\nword word word word\nx{' ' * 80}y"
    ),
    f"<table><td>{'w' * 120}<td>a<tr><td>x<td>b</table>": f"{'w' * 120}  a\nx{' ' * 121}b",
    f"<table><td>{'字' * 41}<td>a</table>": f"{'字' * 40}  a\n字",
    f"<table><td>{'w' * 299}<td>a<tr><td>x<td>b</table>": f"{'w' * 299}  a\nx [+300] b",
    "<template><style>p{display:none}</style></template><p>visible</p>": "visible",
    "<style>.m{display:none} @media screen{.m{display:block}}</style><p class=m>yes": "yes",
    "<style>.t{display:none} .t:first-child{display:block}</style>"
    "<div><p class=t>yes<p class=t>no</div>": "yes",
    "<body hidden>no": "",
    "<style>html.js body.x .ad{display:none}</style><html class=js><body class=x>yes"
    "<b class=ad>no</b></body></html> too": "yes too",
    "<style>@media (max-width: 40em){i{display:none}} @media (width >= 800px){b{display:none}}"
    "</style><style media=print>i{display:none}</style><i>yes</i><b>no</b>": "yes",
    "<style>b, i{display:none} p:has(u) b{display:inline} p:has(u) u{display:none}"
    "@supports (x: y){i{display:inline} u{display:none}}</style><p><b>y</b><i>e</i><u>s": "yes",
    "<style>b{display:none} p:hover b, b::after{display:block} :checked + b{display:inline}"
    "</style><p><b>no</b><input type=radio checked><b>yes</b>": "yes",
    "<style>p{content:'}'; b{display:none} &.on > b{display:inline}} /* i{display:none} */"
    "</style><p><b>no</b><p class=on><b>y</b><i>es</i>": "yes",
    r"<style>b{display:inline} @layer base{#a{display:none}} .sm\:hide, [href^='#' i]{display:none}"
    "</style><b id=a>yes</b><i class=sm:hide>no</i><a href=#top>no</a>": "yes",
    "<style>b{opacity:0; animation: appear 1s} @keyframes appear{from{opacity:0}}</style><b>yes": (
        "yes"
    ),
}

# Markup patterns that are quadratic to lay out naively. Each builder takes a repeat count.
PATHOLOGICAL_HTML_BUILDERS = {
    "nested lists": lambda n: "<ul><li>x" * n,
    "nested quotes": lambda n: "<blockquote>x" * n,
    "endless row spans": lambda n: "<table>" + "<tr><td rowspan=0>x" * n,
    "nested tables": lambda n: "<table><td>x" * n,
    "tables nested sideways": lambda n: "<table><td>x<td>" * n,
    "one wide cell": lambda n: f"<table><td>{'w' * n}<td>" + "<tr><td><td>x" * n,
    "nested rules": lambda n: f"<style>{'b{display:block;' * n}</style><b>{'x' * n}",
    "tangled formatting": lambda n: "<b>" * n + "<div>x" * n + "</b>" * n,
}

_TAGS = "a b br button caption dd div h1 li ol option p pre span svg table tbody td tr ul".split()
_MARKUP_FRAGMENTS = [
    template.format(tag) for tag in _TAGS for template in ("<{}>", "</{}>", "<{}/>")
]
_CSS_FRAGMENTS = [*"{}()[];:,>&*.#\\'\" bn1=", ":not(", "@media ", "{display:none}"]


@pytest.mark.parametrize("html", RENDERING_CASES)
def test_renders_expected_text(html):
    assert render_html(html) == RENDERING_CASES[html]


@pytest.mark.parametrize("unclosed", ["<div>", "<font>"])
@pytest.mark.parametrize("html", RENDERING_CASES)
def test_rendering_is_independent_of_nesting_depth(html, unclosed):
    assert render_html(unclosed * 2000 + html) == RENDERING_CASES[html]


def test_long_selector_over_deep_nesting_does_not_backtrack():
    stylesheet = f"<style>p {'div > div ' * 40} {{display:none}}</style>"
    assert render_html(f"{stylesheet}{'<div>' * 190}shown") == "shown"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(_MARKUP_FRAGMENTS), max_size=60),
    st.sampled_from([0, 195, 196, 197, 198]),
)
def test_malformed_markup_does_not_lose_or_duplicate_text(tags, depth):
    html = "".join(f"{tag}w{index}w" for index, tag in enumerate(tags))
    text = render_html("<section>" * depth + html)
    assert sorted(map(int, re.findall(r"w(\d+)w", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<table><td>", "<ul><li>", "<a x='", "<!--"]
)
def test_handles_deeply_nested_unclosed_markup(opening):
    assert render_html("start" + opening * 5000 + "'-->end").split()[-1].endswith("end")


def render_with_call_count(html):
    """Return the profiler event count (a deterministic proxy for run time) and the rendered text."""
    calls = []
    sys.setprofile(lambda *_: calls.append(None))
    try:
        text = render_html(html)
    finally:
        sys.setprofile(None)
    return len(calls), text


@pytest.mark.parametrize("shape", PATHOLOGICAL_HTML_BUILDERS)
def test_call_count_and_output_size_scale_linearly(shape):
    (small_calls, small_text), (large_calls, large_text) = (
        render_with_call_count(PATHOLOGICAL_HTML_BUILDERS[shape](n))
        for n in (1000, 2000)
    )
    assert (small_text.count("x"), large_text.count("x")) == (1000, 2000)
    assert large_calls < 2.1 * small_calls and len(large_text) < 2.3 * len(small_text)


@pytest.mark.parametrize(
    "shape", ["nested lists", "endless row spans", "nested tables"]
)
def test_renders_one_megabyte_of_pathological_html(shape):
    count = 1_000_000 // (
        len(PATHOLOGICAL_HTML_BUILDERS[shape](2))
        - len(PATHOLOGICAL_HTML_BUILDERS[shape](1))
    )
    text = render_html(PATHOLOGICAL_HTML_BUILDERS[shape](count))
    assert text.count("x") == count and len(text) < 2_000_000


def test_run_length_encoded_spaces_expand_to_full_layout():
    text = render_html("<ul><li>x" * 300)
    expanded = re.sub(r" \[\+(\d+)\] ", lambda match: " " * int(match[1]), text)
    assert text != expanded == "\n".join("  " * depth + "- x" for depth in range(300))


def test_leading_stylesheets_are_not_children_of_body():
    head = "<title>t</title><style>.t{display:none} body > .t:first-child{display:block}</style>"
    assert render_html(f"{head}\n<p class=t>yes<p class=t>no") == "yes"


# Selector -> (specificity, predicate over a node and its siblings).
SIMPLE_SELECTORS = {
    "div": (1, lambda node, siblings: node["tag"] == "div"),
    ".a": (100, lambda node, siblings: node["class"] == "a"),
    ":not(.b)": (100, lambda node, siblings: node["class"] != "b"),
    "span.b": (
        101,
        lambda node, siblings: (node["tag"], node["class"]) == ("span", "b"),
    ),
    ":first-child": (100, lambda node, siblings: node is siblings[0]),
    ":last-of-type": (
        100,
        lambda node, siblings: node is {n["tag"]: n for n in siblings}[node["tag"]],
    ),
    ":nth-child(2n)": (
        100,
        lambda node, siblings: any(node is other for other in siblings[1::2]),
    ),
}
MEDIA_QUERIES = {
    "all": True,
    "print": False,
    "not print": True,
    "screen and (max-width: 600px)": False,
}
DECLARATIONS = [
    "display:none",
    "display:block",
    "visibility:hidden",
    "visibility:visible",
]


def matches_selector(parts, path):
    """Return whether a selector matches the last node in a path of ``(siblings, index)`` pairs.

    ``parts`` alternates simple selectors and combinators, ordered right to left.
    """
    if not path or not SIMPLE_SELECTORS[parts[0]][1](
        path[-1][0][path[-1][1]], path[-1][0]
    ):
        return False
    ancestors = [path[:depth] for depth in range(len(path) - 1, 0, -1)]
    prev_siblings = [
        [*path[:-1], (path[-1][0], index)] for index in range(path[-1][1] - 1, -1, -1)
    ]
    candidates = {
        " ": ancestors,
        ">": ancestors[:1],
        "~": prev_siblings,
        "+": prev_siblings[:1],
    }
    return len(parts) == 1 or any(
        matches_selector(parts[2:], other) for other in candidates[parts[1]]
    )


def iter_visible_words(siblings, rules, path=(), visibility="visible"):
    for index, node in enumerate(siblings):
        node_path = [*path, (siblings, index)]
        style = dict(
            declaration.split(":")
            for parts, declaration in rules
            if matches_selector(parts, node_path)
        )
        if style.get("display") != "none":
            computed_visibility = style.get("visibility", visibility)
            yield from [node["word"]] * (computed_visibility == "visible")
            yield from iter_visible_words(
                node["children"], rules, node_path, computed_visibility
            )


@pytest.mark.parametrize("seed", range(40))
def test_random_pages_match_reference_css_cascade(seed):
    rng = random.Random(seed)

    def generate_nodes(depth):
        return [
            {
                "tag": rng.choice(["div", "span"]),
                "class": rng.choice("abc"),
                "word": f"w{rng.getrandbits(40)}",
                "children": generate_nodes(depth - 1),
            }
            for _ in range(rng.randint(1, 4) if depth else 0)
        ]

    def to_html(nodes):
        template = "<{tag} class={class}> {word} {0}</{tag}>"
        return "".join(
            template.format(to_html(node["children"]), **node) for node in nodes
        )

    stylesheet, active_rules = "", []
    for source_order in range(6):
        n_parts = rng.choice([1, 3, 5])
        parts = [
            rng.choice(" >~+" if n % 2 else [*SIMPLE_SELECTORS]) for n in range(n_parts)
        ]
        declaration = rng.choice(DECLARATIONS)
        media = rng.choice([*MEDIA_QUERIES])
        is_important = rng.random() < 0.2
        selector = "".join(parts[::-1])
        body = declaration + " !important" * is_important
        stylesheet += f"@media {media} {{main {selector} {{{body}}}}}"
        specificity = sum(SIMPLE_SELECTORS[part][0] for part in parts[::2])
        active_rules += [
            (is_important, specificity, source_order, parts, declaration)
        ] * MEDIA_QUERIES[media]
    page = generate_nodes(4)
    rules = [rule[-2:] for rule in sorted(active_rules)]
    text = render_html(f"<style>{stylesheet}</style><main>{to_html(page)}")
    assert text.split() == list(iter_visible_words(page, rules))


def test_random_tables_keep_every_word_in_its_column():
    rng = random.Random(0)
    for _ in range(50):
        cells = [
            [f"{letter * rng.randint(1, 9)} " * rng.randint(0, 40) for letter in "abc"]
        ]
        cells += [
            [f"{letter} " * rng.randint(1, 70) for letter in "abc"] for _ in range(3)
        ]
        text = render_html(
            "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in cells)
        )
        assert sorted(text.split()) == sorted("".join(map("".join, cells)).split())
        lines = text.split("\n")
        for left, right in "ab", "bc":
            (start,) = {line.index(right) for line in lines if right in line}
            assert start == max(line.rfind(left) for line in lines) + 3


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(_CSS_FRAGMENTS)))
def test_handles_malformed_stylesheets(css_fragments):
    assert render_html(f"<style>{''.join(css_fragments)}</style><b>word") in (
        "word",
        "",
    )


def test_handles_oversized_spans_and_character_references():
    digits = "9" * 5000
    assert (
        render_html(f"<table><td colspan={digits} rowspan={digits}>&#{digits};")
        == "\ufffd"
    )


def test_sample_pages_preserve_all_body_words(spark, sample_dir):
    texts = dict(rows(queries.page_texts(spark, sample_dir).select("page_id", "text")))
    for page_id, html in read_stored_rows(sample_dir, "pages", "page_id", "html"):
        body = html.partition("<body>")[2].replace("<li>", " - ")
        assert texts[page_id].split() == unescape(re.sub("<[^>]*>", " ", body)).split()


def test_handles_edge_case_rows_and_empty_input(spark):
    records = [(1, None, "old"), (None, "", "old"), *[(2, "<p>x" * 100_000, None)] * 2]
    pages_df = create_df(spark, "page_id long, html string, text string", records)
    long_text = "\n\n".join("x" * 100_000)
    expected = [(1, ""), (2, long_text), (2, long_text), (None, "")]
    assert rows(extract_text(pages_df).drop("html")) == expected
    assert extract_text(pages_df.limit(0)).isEmpty()
