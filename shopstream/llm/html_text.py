"""Main text of web pages, by rules over their blocks of text.

First pass: blocks inside menus, footers, comments and the like are boilerplate, and so are blocks that are mostly links;
long blocks with many stop words are text; short ones stay open. Second pass: an open block takes the label
of its nearest decided neighbour. Where a page marks its article (``article``, ``main``), only blocks in there
count: its headline, sentences and long blocks are text whatever their words, but lists of links and the short labels near
them are not.

Pages are read as browsers do: a paragraph, list item or table cell ends where the next begins, whether or not its end tag
is there. Readers' comments are known by the names of their elements, by their heading, or as articles inside the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section select summary table tbody td
    textarea tfoot th thead title tr ul""".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title iframe object svg canvas audio video button select textarea".split())
#: Elements around menus, footers and side notes. A form is one only inside an article, as some pages are a form as a whole.
FURNITURE = frozenset("nav footer aside dialog menu".split())
#: Whole names in ``class``, ``id`` or ``role`` that tell the same of any element.
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies disclaimer footer header menu modal nav navbar navigation newsletter notice notices popup promo
    related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    ad-banner ad-container comment-list comments-area cookie-banner cookie-notice main-menu main-nav nav-menu page-footer page-header
    related-articles related-posts share-buttons side-bar site-footer site-header site-nav social-links top-bar""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a an and are as at be but by for from had has have he his i in is it not of on or she that the their they
    this to was were which with you der die das und ist von zu den mit sich auf für nicht ein eine im dem des als auch es an werden aus
    le la les de des du un une et est en que qui dans pour par sur pas ne au avec ce se il elle el los las y un una del que en por con para
    no su al lo como más pero sus""".split())
#: Elements that need no end tag: what ends where they begin, unless one of ``WALLS`` or a table was opened in between.
TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th".split())
WALLS = BLOCKS - frozenset("address div p li dt dd".split())
UNCLOSED = {"li": (("li",), "wall"), "dt": (("dt", "dd"), "wall"), "dd": (("dt", "dd"), "wall"), "td": (("td", "th"), "table"), "th": (("td", "th"), "table"),
            "tr": (("tr",), "table"), "tbody": (("thead", "tbody"), "table"), "tfoot": (("thead", "tbody"), "table")}
#: Elements in which a paragraph outside of them stays open.
CELLS = frozenset("table td th caption object button".split())
HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
#: Parts of names that tell of readers' comments, unless a word such as "has" comes before, and headings above them.
COMMENT_PARTS = frozenset("comment comments commentlist disqus replies discussion".split())
LAYOUT_PARTS = frozenset("has with no open closed allow enable".split())
COMMENT_HEADING = re.compile(r"\(?\d*\)? ?(reader |user )?(comments?|replies|responses|leave a (reply|comment)|kommentare?|commentaires?|comentarios?) ?(\(\d+\))?:?", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
LONG_WORDS, STOP_SHARE, LINK_SHARE = 20, 0.2, 0.5
SENTENCE_END = (".", "!", "?", "…", "。", ".”", '."', ".»")
TEXT, BOILERPLATE, OPEN = 1, 0, None


class Element(NamedTuple):
    """An open element: what it or one around it is, how many articles and block elements are open, and where the last of some were opened."""
    tag: str = ""
    hidden: bool = False
    furniture: bool = False
    headline: bool = False
    listed: bool = False
    articles: int = 0
    main: bool = False
    blocks: int = 0
    wall: int = -1
    table: int = -1
    cell: int = -1


class Block(NamedTuple):
    text: str
    linked: int
    around: Element


class PageBlocks(HTMLParser):
    """Collects the blocks of text of a page, in time proportional to its length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where elements of a tag are open
        self.parts: list[str] = []
        self.links, self.linked, self.seen_article = 0, 0, False

    @property
    def around(self) -> Element:
        return self.open[-1] if self.open else Element()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.around))
        self.parts, self.linked = [], 0

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            tag = self.open.pop().tag
            if self.places[tag] and self.places[tag][-1] == len(self.open):
                self.places[tag].pop()

    def close_unclosed(self, tag: str) -> None:
        """Ends the elements before ``tag`` that need no end tag."""
        if tag in BLOCKS and tag not in TABLE_PARTS and self.places["p"] and self.places["p"][-1] > self.around.cell:
            self.close_from(self.places["p"][-1])
        before, wall = UNCLOSED.get(tag, ((), "wall"))
        place = max((self.places[x][-1] for x in before if self.places[x]), default=-1)
        if place > getattr(self.around, wall):
            self.close_from(place)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag in BLOCKS:
            self.end_block()
            self.close_unclosed(tag)
        if tag in VOID or tag not in BLOCKS and tag not in HIDDEN and tag not in FURNITURE and not attrs:
            return
        around, here = self.around, len(self.open)
        values = [value for name, value in attrs if name in ("class", "id", "role", "itemprop") and value]
        names = {w for value in values for w in value.lower().replace("_", "-").split()}
        is_main, is_article = tag == "main" or "main" in names, tag == "article"
        furniture = around.furniture
        if tag == "main" or is_article and not self.seen_article:
            furniture = False  # what looked like furniture is the page's layout
        self.seen_article |= is_article or tag == "main"
        in_article = around.main or around.articles > 0
        furniture = (furniture or tag in FURNITURE or tag == "form" and in_article or tag == "header" and not in_article
                     or tag not in ("html", "body", "main") and bool(names & FURNITURE_WORDS)
                     or tag not in ("html", "body", "main", "article") and any(is_comment_name(x) for value in values for x in value.split()))
        self.open.append(Element(
            tag, around.hidden or tag in HIDDEN or any(name == "hidden" for name, _ in attrs), furniture, around.headline or tag == "h1",
            around.listed or tag in ("li", "dt", "dd", "td"), around.articles + is_article, around.main or is_main, around.blocks + (tag in BLOCKS),
            here if tag in WALLS else around.wall, here if tag == "table" else around.table, here if tag in CELLS else around.cell))
        self.places[tag].append(here)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.end_block()
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        if tag not in BLOCKS and self.around.blocks > self.open[place].blocks:
            self.places[tag].pop()  # an inline element that a block has ended
            return
        self.close_from(place)
        if tag in HEADINGS and self.open and self.blocks and self.blocks[-1].around.tag == tag and COMMENT_HEADING.fullmatch(self.blocks[-1].text):
            self.blocks.pop()
            self.open[-1] = self.open[-1]._replace(furniture=True)

    def handle_data(self, data: str) -> None:
        if not self.around.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len("".join(data.split()))


def is_comment_name(name: str) -> bool:
    parts = [x.lower() for x in NAME_PARTS.findall(name)]
    return not COMMENT_PARTS.isdisjoint(parts) and LAYOUT_PARTS.isdisjoint(parts)


def first_label(block: Block, article: bool) -> int | None:
    """Label of a block by itself, or ``OPEN``."""
    words = block.text.lower().split()
    if block.around.furniture:
        return BOILERPLATE
    letters = sum(map(len, words))
    if block.linked > LINK_SHARE * letters:
        # in an article, a sentence may be mostly a link; a list of nothing but links is a menu
        return OPEN if article and (block.linked < letters or not block.around.listed) else BOILERPLATE
    if article and (block.around.headline or block.text.endswith(SENTENCE_END)):
        return TEXT
    if len(words) < LONG_WORDS:
        return OPEN
    return TEXT if article or sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else BOILERPLATE


def article_blocks(blocks: list[Block]) -> list[Block]:
    """Blocks of the page's article without furniture, which says nothing of the blocks around it. Articles inside an
    article with a text of its own are comments."""
    inside = [x for x in blocks if (x.around.articles or x.around.main) and not x.around.furniture]
    outer = [x for x in inside if x.around.articles < 2]
    return outer if any(len(x.text.split()) >= LONG_WORDS for x in outer) else inside


def main_text(html: str | None) -> str:
    """The page's text, a line for each block; empty for null, and for a page without text."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = article_blocks(page.blocks)
    article = bool(blocks)
    blocks = blocks or page.blocks
    labels = [first_label(x, article) for x in blocks]
    decided = [i for i, label in enumerate(labels) if label is not OPEN]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        around = decided[max(0, after - 1): after + 1]
        # on a tie, text wins; without a decided block, all is text
        near = min(around, key=lambda j: (abs(j - i), labels[j] != TEXT), default=None)
        if near is None or labels[near] == TEXT:
            kept.append(block.text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of each row of ``pages`` (``page_id``, ``url``, ``html``); other
    columns are not returned. ``n_chars`` counts code points.

    Null and empty pages have an empty text, broken ones that of what can be read, and repeated rows each their own. No page
    or block is too long; a page is read in one piece, in time proportional to its length.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(x) for x in texts], pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all rows of ``pages``."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
