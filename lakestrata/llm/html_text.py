"""Extracts the main text of web pages by rules on blocks.

A page is cut into blocks at its block-level tags. A first pass decides the clear
cases: blocks in page furniture or made of links are out, long blocks with the
usual share of stop words are in. In a second pass the undecided ones, mostly
short, take the label of the nearest decided neighbour. Inside an ``article`` or
``main`` element neighbours are sought there only, and its edge counts as text;
elsewhere the edge of the page counts as furniture. Such an element is text again
inside a container that is furniture by its name alone, unless named so itself.
A form is furniture unless most of the page's text stands in it.

Pages in languages without a list of stop words are judged by length alone, and in
pages without any long block the paragraphs decide.

Defined results: null or empty pages give an empty text. Tags left open end
where an element around them ends. Repeated pages are extracted each.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakestrata.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
they this to was we were which will with you
als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach
nicht noch sich sie sind so über um und von war wie wird zu zum zur
au aux avec ce cette dans de des du elle en est et il ils la le les leur mais ne nous ou par pas pour qui que
sa se ses son sont sur un une vous
al como con del el ella en era es esta este fue ha las lo los más no o para pero por se sin su sus también una y ya
""".split())
FURNITURE_TAGS = frozenset("nav header footer aside dialog menu button fieldset".split())
_NAME = """(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus[a-z]*|footer|gdpr|header|menu|modal|nav|navbar|
navigation|newsletter|notice|popup|promo[a-z]*|related|reply|replies|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|
widget|complementary|contentinfo|search)"""
#: Says only where or in what form something stands: "site-footer" is a footer, "has-sidebar" is no sidebar.
_PLACE = """(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|sticky|bar|box|body|block|area|section|list|items?|
links?|posts?|articles?|buttons?|icons?|form|thread|slot|unit|container|wrapper|wrap|inner|[0-9]+)"""
#: A class, id or role that as a whole names furniture.
FURNITURE_NAMES = re.compile(
    rf"""(?<![\w-])(?:class|id|role)\s*=\s*["']?(?:[^"'>]*\s)?(?:{_PLACE}[-_]+)*{_NAME}(?:[-_]+(?:{_NAME}|{_PLACE}))*(?![^\s"'>])""",
    re.I | re.X)
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary
table tbody td tfoot th thead tr ul button""".split())
CLOSED_BY_NEXT = frozenset("p li dt dd td th tr option hr h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ATTRIBUTES = r"""((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?!(?:svg|math)(?=[\s/>])[^<>]*+(?<=/)>)"
    r"(script|style|title|template|noscript|textarea|select|svg|math|iframe|object|audio|video|canvas)"
    r"(?=[\s/>])[^<>]*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*+)" + _ATTRIBUTES + r">|<[a-z!?/][^<>]*+>", re.I | re.S)


class Block(NamedTuple):
    text: str
    linked: int  # letters in links
    tag: str
    article: int  # its number, or 0
    furniture: bool
    form: int  # the number of the outermost form around it, or 0


def _blocks(page: str) -> list[Block]:
    """The page's blocks in order."""
    out, parts, linked, in_link, articles, forms = [], [], 0, False, 0, 0
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    by_tag = 0  # depth of the outermost element that is furniture by its tag

    def end_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, linked, *stack[-1]))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            add(" ")
        elif name in BLOCK_TAGS:
            end_block()
            in_link = False
            if tag[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                del stack[depth or len(stack):]
                by_tag = by_tag if by_tag < len(stack) else 0
            else:
                if name in CLOSED_BY_NEXT and stack[-1][0] == name:
                    stack.pop()
                _, article, furniture, form = stack[-1]
                if name == "form" and not form:
                    forms += 1
                    form = forms
                if name in ("article", "main") and not (furniture and (by_tag or FURNITURE_NAMES.search(tag[4]))):
                    furniture = False
                    articles += not article
                    article = article or articles
                elif name == "header" and article:
                    pass  # an article's own header holds its title
                elif name not in ("html", "body"):
                    by_tag = by_tag or len(stack) * (name in FURNITURE_TAGS)
                    furniture = furniture or name in FURNITURE_TAGS or bool(FURNITURE_NAMES.search(tag[4]))
                if name != "hr":
                    stack.append((name, article, furniture, form))
    add(page[at:])
    end_block()
    return out


def main_text(page: str | None, long_block: int = 70, stop_share: float = 0.2, link_share: float = 0.4) -> str:
    """The page's main text, blocks joined by an empty line."""
    blocks = _blocks(page or "")
    in_form: Counter[int] = Counter()
    for b in blocks:
        in_form[b.form] += len(b.text) * (not b.furniture)
    around = {form for form, letters in in_form.items() if not form or letters > 0.8 * in_form.total()}

    stops = [sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words) for words in (b.text.lower().split() for b in blocks)]
    letters = sum(len(b.text) for b in blocks)
    foreign = sum(share * len(b.text) for share, b in zip(stops, blocks)) < 0.05 * letters
    labels: list[bool | None] = []
    for b, share in zip(blocks, stops):
        links = b.linked > link_share * len(b.text) and not b.article and b.tag not in HEADINGS
        if b.furniture or b.form not in around or links:
            labels.append(False)
        elif foreign:  # bytes, since scripts with longer codes say more in a letter
            labels.append(True if len(b.text.encode()) >= long_block else None)
        else:
            labels.append(True if len(b.text) >= long_block and share >= stop_share else None)
    if True not in labels:
        labels = [True if label is None and b.tag == "p" else label for b, label in zip(blocks, labels)]

    def nearest(step: int) -> tuple[list[int], list[bool]]:
        """Distance to and label of the decided neighbour on one side."""
        away, found, distance, label, inside = [], [], 0, False, None
        for i in range(len(blocks))[::step]:
            if blocks[i].article != inside:
                inside, distance, label = blocks[i].article, 0, blocks[i].article > 0
            distance += 1
            if labels[i] is not None and not (inside and not labels[i]):
                distance, label = 0, labels[i]
            away.append(distance)
            found.append(label)
        return away[::step], found[::step]

    (before, left), (after, right) = nearest(1), nearest(-1)
    kept = [label if label is not None else left[i] or right[i] if before[i] == after[i]
            else left[i] if before[i] < after[i] else right[i] for i, label in enumerate(labels)]
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page.as_py()) for page in part["html"]]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(read_table(spark, source_dir, "pages"))
