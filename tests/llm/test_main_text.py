"""The web pages here are made up for the tests."""

import time

import pytest

from airlake.llm.main_text import extract_text, main_text
from tests.llm.rows import prose

FIRST, SECOND, THIRD = (prose(n, 60, breaks=10**9) for n in (1, 2, 3))
AROUND = {
    "menu": "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News and more news</a></ul></nav>",
    "header": "<header><h1>The Daily Example</h1><p>All the news of today, and some of yesterday.</p></header>",
    "sidebar": f"<div id='right-sidebar'><p>{prose(8, 90)}</p></div>",
    "aside": f"<aside>{prose(9, 90)}</aside>",
    "notice": "<div class='cookieNotice'><p>We use cookies, as everyone does, to see who reads what.</p></div>",
    "advert": f"<div class=ad><p>{prose(10, 80)}</p></div>",
    "form": "<form action=/s><label>Search</label><input name=q><select><option>all<option>some</select></form>",
    "comments": f"<section class='comment-list'><article><p>{prose(11, 300)}</p></article></section>",
    "script": "<script>if (a < b) document.write('<p>no</p>')</script><style>p > b {}</style><noscript>Turn it on</noscript>",
    "hidden": "<div hidden>Not shown</div><div style='display: none'>Nor this</div>",
    "footer": "<footer>&copy; Example Ltd. <a href=/terms>Terms</a></footer>",
}
EXPECTED = f"A headline\n{FIRST}\n{SECOND}\nPart two\n{THIRD}"
INNER = f"<h1>A headline</h1><p>{FIRST}</p><p>{SECOND}</p><h2>Part two</h2><p>{THIRD}</p>"


@pytest.mark.parametrize("wrapper", ["<article>{}</article>", "<main><article>{}</article></main>", "<div class=has-sidebar><div id=story>{}</div></div>", "<main>{}</main>"])
@pytest.mark.parametrize("inside", [False, True])
def test_only_the_article_stays(wrapper, inside):
    before, after = "".join([*AROUND.values()][:7]), "".join([*AROUND.values()][7:])
    if inside:
        before, after = before.replace(AROUND["header"], ""), after
        page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{wrapper.format(before + INNER + after)}</body></html>"
    else:
        page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{before}{wrapper.format(INNER)}{after}"
    assert main_text(page) == EXPECTED


def test_sections_of_unequal_density_all_stay():
    parts = "".join(f"<section><h2>Part {n}</h2>{'<p>' + FIRST + '</p>' if n % 2 else '<ul><li>short<li>list</ul>'}</section>" for n in range(6))
    text = main_text(f"<body>{AROUND['menu']}<article>{parts}</article>{AROUND['footer']}")
    assert text.count("Part") == 6 and text.count("short\nlist") == 3 and text.count(FIRST) == 3


def test_unnamed_link_lists_are_told_by_their_density():
    links = "<div>" + "".join(f"<a href=/{n}>Another story {n}</a> " for n in range(30)) + "</div>"
    assert main_text(f"<body>{links}<div>{INNER}</div>{links}</body>") == EXPECTED


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain  text\n only", "plain text only"),
        ("<p>a&amp;b &lt;i&gt; &#233;&nbsp;&eacute; &unknown; x &am", "a&b <i> é é &unknown; x &am"),
        ("<p>one<br>two<b>th</b>ree<p>four<!-- <p>no</p> -->five", "one twothree\nfourfive"),
        ("<p>1 < 2 and <3 or a<b", "1 < 2 and <3 or a"),
        ("<div>before<p>in</div>after", "before\nin\nafter"),
        ("<P TITLE='a > b'>Quoted</P>", "Quoted"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"),
        ("<p>kept</p><script>lost", "kept"),
        ("<nav>Menu</nav><footer>Foot</footer>", ""),
    ],
)
def test_markup(html, text):
    assert main_text(html) == text


def test_broken_markup_takes_time_in_proportion():
    began = time.process_time()
    for piece in ("<!--", "<a ", "<", "&#", "<script>", '<a b="', "</", "<?", "a<b>", "<div>", "<p><button>x", "<a b='\"", "<li>x"):
        main_text(piece * 30_000)
    assert time.process_time() - began < 60


def test_columns_and_odd_rows(spark):
    rows = [(1, "u", f"<article><p>é{n}</article>", "clash") for n in range(2)] + [(1, None, None, None), (None, "u", "<p>퟿&#xD800;", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = extract_text(pages)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    found = sorted(tuple(r) for r in out.where("page_id = 1").collect() if r["url"])
    assert found == [(1, "u", "é0", 2), (1, "u", "é1", 2)]
    assert out.count() == 4
    assert extract_text(pages.limit(0)).collect() == []
