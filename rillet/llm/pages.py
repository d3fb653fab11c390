"""Main text of web pages by line-block distribution.

Markup is cut away and each block element becomes a line.  Sums of line lengths
over a sliding window jump up where text starts and drop where it ends.  What
stands between the two shows which element of the page is the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import ship_package
from rillet.sources.tables import read_table

#: Lines of a window, and the characters in it from which on a text surges.
WINDOW, SURGE = 3, 80

#: Elements without text of the page.
SILENT = "script style noscript template svg math iframe object canvas audio video select textarea title"
#: Elements around the article.
AROUND = "nav footer aside form menu dialog button head"
#: Elements that stand inside a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split()
)
#: Elements that never hold anything.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark what isn't the article.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disqus disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices pagination popup promo promoted promotion recommended related replies reply search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(SILENT.split())})\b[^>]*+>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <[a-z/!?][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words that may stand beside a mark in such a name; any other word makes it a name of its own, as in has-sidebar or search-engines.
LAYOUT = frozenset(
    """area article bar block blog body bottom box button buttons card column container content footer form global group header icons inner
    item items left link links list main media outer page panel post posts primary right row secondary section site slot top unit wrap
    wrapper zone""".split()
)
#: Elements that hold lines but no sections.
LINES = frozenset("p li h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl dt dd tr td th header".split())


def marked(attributes: str) -> bool:
    """Whether class, id or role names something around the article."""
    for found in NAMES.findall(attributes):
        for name in "".join(found).split():
            words = {part.lower() for part in PARTS.findall(name)}
            if words & MARKS and words <= MARKS | LAYOUT:
                return True
    return False


class Outline:
    """The lines of a page and the elements that hold them."""

    def __init__(self) -> None:
        #: Each line with the number of the nearest element that can hold sections, or of its article.
        self.lines: list[tuple[str, int]] = []
        #: For each such element: the one around it, and its name.
        self.above, self.names = {0: 0}, {0: "body"}
        #: Articles, and whether the page marks them as something else, such as a comment.
        self.articles: dict[int, bool] = {}


def outline(page: str) -> Outline:
    """Read a page's lines, without those of menus, forms and whatever else stands around an article."""
    out = Outline()
    # Open elements: name, whether its text never counts, whether a mark leaves it out, the element that holds its lines.
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    pieces: list[str] = []
    at = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        _, never, left_out, home = stack[-1]
        if text and not never and not left_out:
            out.lines.append((text, home))

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if name == "br":
            pieces.append(" ")
            continue
        if name in INLINE:
            continue
        end_line()
        if token[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in EMPTY:
            # An open paragraph or list item ends where the next block starts.
            if stack[-1][0] == "p" or name == stack[-1][0] == "li":
                stack.pop()
            _, never, left_out, home = stack[-1]
            never = never or name in AROUND.split() or name == "header" and home not in out.articles
            mark = name not in ("html", "body") and marked(token[4])
            inside = home in out.articles and out.names[home] == "article"
            if name in ("article", "main") and not (inside and not mark):
                # No mark drops an article; one that has or stands in a mark is taken if there is no other.
                number = len(out.above)
                out.above[number], out.names[number], out.articles[number] = home, name, mark or left_out
                home, left_out = number, False
            else:
                left_out = left_out or mark
                if home not in out.articles and name not in LINES:
                    number = len(out.above)
                    out.above[number], out.names[number] = home, name
                    home = number
            stack.append((name, never, left_out, home))
    pieces.append(page[at:])
    end_line()
    return out


def surging(sizes: list[int]) -> list[int]:
    """For each line, the text of the run between a surge and the next dive that it is in; 0 outside of runs."""
    runs, start = [0] * len(sizes), None
    for i in range(len(sizes) + 1):
        high = i < len(sizes) and sum(sizes[i : i + WINDOW]) >= SURGE
        if high and start is None:
            start = i
        elif not high and start is not None:
            runs[start:i] = [sum(sizes[start:i])] * (i - start)
            start = None
    return runs


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none.

    An ``article`` or ``main`` element is taken whole, and nothing else with it;
    of several, the one with the most text in runs.  On other pages it is the
    element with the longest run, or, if its neighbours have runs too, the
    element around them.
    """
    out = outline(page or "")
    if not out.lines:
        return ""
    sizes = [len(text) for text, _ in out.lines]
    runs = surging(sizes)
    held: dict[int, list[int]] = {}
    for (_, home), size, run in zip(out.lines, sizes, runs):
        total = held.setdefault(home, [0, 0])
        total[0] += size if run else 0
        total[1] += size
    articles = [home for home in held if home in out.articles]
    if articles:
        best = max(articles, key=lambda home: (not out.articles[home], *held[home], -home))
        return "\n".join(text for text, home in out.lines if home == best)
    if not any(runs):
        runs = [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]
    best = out.lines[max(range(len(runs)), key=lambda i: (runs[i], sizes[i], -i))][1]
    around = out.above[best]
    beside = any(home != best and held[home][0] and out.above[home] == around for home in held)
    if beside and (out.names[best] == "section" or out.names[around] not in ("html", "body")):
        best = around

    inside = {best}
    # Elements are numbered from the outside in.
    for home, above in out.above.items():
        if above in inside:
            inside.add(home)
    return "\n".join(text for text, home in out.lines if home in inside)


def extracted_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, by their elements and by what their class,
    id or role says.  White space inside a block becomes one space; blocks are
    joined by line ends in page order.  Null, empty and text-free pages give an
    empty text.  Broken markup is read as far as it goes.  All other columns are
    kept; one named ``text`` or ``n_chars`` is replaced.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    ship_package()
    kept = [pages[c] for c in pages.columns if c not in ("text", "n_chars")]
    text = F.arrow_udf(extract, "string")(F.coalesce(pages[html_col], F.lit("")))
    return pages.select(*kept, text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extracted_pages(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
