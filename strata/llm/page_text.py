"""Extracting the main text of web pages by the ratios of their tag paths.

A page is read as blocks of text, each with the path of tags that leads to it. Text length and
punctuation are summed per path; both ratios are fused to a score, smoothed over neighbouring
blocks and held against the page's average. Paths above it are content. The smallest element
around all of that content is the article, and its blocks make up the text, short ones and
headings included.

Before that, page furniture goes: elements whose tag, class, id or role names menus, comments,
notices, forms, adverts and the like, whatever their size. They stay where they hold the main heading or,
on a page without one, nearly all of the content, as such names are also given to wrappers. Names
that parts of an article bear too only lower a score.

Defined results: a null or empty page, or one without text, gives an empty text; unclosed tags end
with the element around them; repeated rows stay; an empty table gives an empty result. Time grows in
proportion to a page's length, however deep its tags are nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Elements whose contents aren't text of the page, read over in one go.
OPAQUE = "script|style|noscript|template|textarea|select|iframe|object|svg|annotation|title|canvas|audio|video"
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow within a block, formulas included.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var "
    "math mfrac mi mn mo mover mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
#: Elements that are part of an article only if they hold its heading.
ASIDE = set("nav footer aside button dialog form menu head".split())
#: Elements that hold text rather than an article.
TEXT_TAGS = set("p li td th tr tbody thead tfoot table caption figcaption ul ol dl dt dd blockquote pre h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and other page furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|byline-ads|comments?|commentlist|complementary|consent|contentinfo|"
    r"cookies?|copyright|discussion|disqus\w*|footer|header|login|menu|modal|nav|navbar|navigation|newsletter|notices?|overlay|pagination|"
    r"popup|promo\w*|recommended|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)(?![a-z])")
#: Those of them that also name parts of an article, and what the scores of such parts are multiplied by.
DOUBTFUL = set("copyright discussion header navigation recommended related search share sharing social".split())
DOUBTFUL_WEIGHT = 0.5
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|<({OPAQUE})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?>[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^<>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")
#: Paths with this share of the average score are content.
LEAST = 0.25
#: Most of the content is more than the first share, nearly all of it more than the second.
MOST, NEARLY_ALL = 0.5, 0.9


class Element:
    """A block element. Those within it have the numbers from its own to ``last``."""

    __slots__ = ("tag", "parent", "number", "last", "path", "weight", "heading", "article", "holder")

    def __init__(self, tag: str, parent: Element | None, number: int, path: int, weight: float):
        self.tag, self.parent, self.number, self.last, self.path, self.weight = tag, parent, number, number, path, weight
        self.heading = tag == "h1" or parent is not None and parent.heading
        self.article = tag == "article" or parent is not None and parent.article
        #: The nearest element that is more than text.
        self.holder = parent.holder if parent and tag in TEXT_TAGS else self

    def __contains__(self, block: Block) -> bool:
        return self.number <= block.element.number <= self.last

    def around(self) -> Iterator[Element]:
        """This element and all around it, outwards."""
        element: Element | None = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(eq=False)
class Block:
    """A run of text between block tags, with the element that it stands in."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def weigh(tag: str, names: str, within_article: bool) -> float:
    """1 for what may be part of an article, 0 for furniture, and something between where the name leaves doubt."""
    if tag in ("html", "body", "main", "article"):
        return 1.0
    called = set(FURNITURE.findall(names.replace("_", "-")))
    if tag in ASIDE or tag == "header" and not within_article or called - DOUBTFUL:
        return 0.0
    return DOUBTFUL_WEIGHT if called else 1.0


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The page's blocks of text and its elements, in order."""
    elements = [Element("", None, 0, 0, 1.0)]
    paths: dict[tuple[int, str], int] = {}
    around, open_tags = elements[:], Counter()
    blocks, block, at, links = [], Block(elements[0]), 0, 0

    def add(text: str) -> None:
        block.parts.append(text)
        block.linked += len(text) if links else 0

    def close() -> str:
        element = around.pop()
        element.last = len(elements) - 1
        open_tags[element.tag] -= 1
        return element.tag

    for found in TAG.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if not tag or tag in INLINE or tag in VOID:
            if tag == "a":
                links = 0 if closing else 1
            elif tag in ("br", "hr", "img"):
                add(" ")
            continue
        blocks.append(block)
        if closing:
            while open_tags[tag] and close() != tag:
                pass
        else:
            if around[-1].tag in ("p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6") and tag not in ("ul", "ol", "dl"):
                if around[-1].tag not in ("li", "dd") or tag in ("li", "dt", "dd"):
                    close()
            names = " ".join(name.strip("\"'") for name in NAMES.findall(found[4])).lower()
            parent = around[-1]
            path = paths.setdefault((parent.path, f"{tag}.{names}"), len(paths) + 1)
            within = parent.article or open_tags["main"] > 0
            elements.append(Element(tag, parent, len(elements), path, weigh(tag, names, within)))
            around.append(elements[-1])
            open_tags[tag] += 1
            links = 0
        block = Block(around[-1])
    add(page[at:])
    blocks.append(block)
    while around:
        close()
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return [block for block in blocks if block.text], elements


def path_ratios(blocks: list[Block]) -> list[float]:
    """The fused text and punctuation ratio of each block's path."""
    sums: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        for i, value in enumerate((1, max(0, len(block.text) - 2 * block.linked), len(PUNCTUATION.findall(block.text)))):
            sums[block.element.path][i] += value
    return [(length / count) * (1 + marks / count) for count, length, marks in (sums[block.element.path] for block in blocks)]


def smoothed(ratios: list[float]) -> list[float]:
    return [(before + 2 * own + after) / 4 for before, own, after in zip(ratios[:1] + ratios, ratios, ratios[1:] + ratios[-1:])]


def average(scores: list[float], blocks: list[Block]) -> float:
    """The mean score of a character."""
    return sum(score * len(block.text) for score, block in zip(scores, blocks)) / sum(len(block.text) for block in blocks)


def sums_within(elements: list[Element], blocks: Iterable[Block], value: Callable[[Block], float]) -> list[float]:
    """Per element, the sum of a value over all blocks in it."""
    sums = [0.0] * len(elements)
    for block in blocks:
        sums[block.element.number] += value(block)
    for element in reversed(elements[1:]):
        sums[element.parent.number] += sums[element.number]
    return sums


def main_heading(blocks: list[Block], dense: set[Block]) -> Block | None:
    """The first-level heading that most content follows."""
    follows: dict[Block, int] = {}
    heading = None
    for block in blocks:
        if block.element.heading:
            heading = block
            follows[heading] = 0
        elif heading and block in dense:
            follows[heading] += len(block.text)
    return max(follows, key=follows.get, default=None)


def without_furniture(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """Leaves out elements that their names mark as furniture, those in doubt only if they score low."""
    ratios = dict(zip(blocks, path_ratios(blocks)))
    least = LEAST * average(smoothed(list(ratios.values())), blocks)
    dense = {block for block, ratio in ratios.items() if ratio >= least}
    heading, content = main_heading(blocks, dense), sum(len(block.text) for block in dense)
    kept = {element.number for element in heading.element.around()} if heading else set()
    size = sums_within(elements, blocks, lambda block: len(block.text))
    score = sums_within(elements, blocks, lambda block: len(block.text) * ratios[block])
    held = sums_within(elements, dense, lambda block: len(block.text))

    def is_furniture(element: Element) -> bool:
        i = element.number
        if element.weight == 1 or i in kept:
            return False
        if not element.weight:
            return heading is not None or held[i] <= NEARLY_ALL * content
        return element.weight * score[i] < least * size[i] and held[i] <= MOST * content

    dropped = [False] * len(elements)
    for element in elements[1:]:
        dropped[element.number] = dropped[element.parent.number] or is_furniture(element)
    return [block for block in blocks if not dropped[block.element.number]]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by empty lines."""
    blocks, elements = read_blocks(page or "")
    blocks = blocks and without_furniture(blocks, elements)
    return "\n\n".join(block.text for block in article(blocks, elements)) if blocks else ""


def article(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """The blocks of the smallest element that holds all content and its headings.

    Parts of it without any content are left out, except for what stands right beside some. Where most
    content is in article elements, only these count, and a single one is never split up.
    """
    scores = dict(zip(blocks, smoothed(ratios := path_ratios(blocks))))
    least = LEAST * average(list(scores.values()), blocks)
    dense = [block for ratio, block in zip(ratios, blocks) if ratio >= least] or blocks
    marked = [block for block in dense if block.element.article]
    if sum(len(block.text) for block in marked) > MOST * sum(len(block.text) for block in dense):
        around = dense = marked
    else:
        around = list(dict.fromkeys(dense + [block for block in blocks if block.element.heading]))
    count = sums_within(elements, around, lambda _: 1)
    whole = elements[0]
    for element in reversed([element for element in around[0].element.around() if count[element.number] == len(around)]):
        if element.tag in TEXT_TAGS:
            break
        whole = element
        if whole.tag == "article":
            return [block for block in blocks if block in whole]
    content = sums_within(elements, dense, lambda _: 1)

    def belongs(block: Block) -> bool:
        holder = block.element.holder
        return (not holder.number or content[holder.number] > 0 or block.element.heading
                or scores[block] >= least and 2 * block.linked < len(block.text))

    return [block for block in blocks if block in whole and belongs(block)]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"],
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
