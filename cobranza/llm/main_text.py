"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  Blocks inside navigation,
headers, footers, sidebars, notices, adverts, forms and reader comments are
left out.  The first pass decides each other block by its length, its link
density and its share of stop words, held against the rest of the page; short
ones stay undecided.  The second
pass gives those the label of the nearest decided blocks around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

# Frequent short words by language.
STOP_WORDS = {
    "en": """a an and are as at be been but by can for from had has have he her his how i in is it its more not of on or
        our she so than that the their there they this to was we were what when which who will with would you your""",
    "de": """als am an auch auf aus bei bin das dem den der des die durch ein eine einem einen einer es für hat ich im ist
        kann man mit nach nicht noch nur oder sich sie sind so über um und uns von vor war wie wird wir zu zum zur""",
    "fr": """au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas
        plus pour qu que qui sa se ses son sont sur un une vous""",
    "es": """al como con de del e el ella en entre era es esta este fue ha hay la las lo los más me muy no nos o para pero por
        porque que se ser si sin sobre su sus también te tiene un una y ya yo""",
    "it": "che chi ci con da dei del della di e gli ha il in io la le ma nel non per più questo si sono su suo un una",
    "pt": "a ao com da das de do dos e em foi mais mas na não nas no nos o os ou para pela pelo que são se seu sua um uma",
    "nl": "aan bij dat de dit een en er had heeft het hij ik in is maar met naar niet of om ook op te tot van voor was ze zijn",
}
LANGUAGES_OF: dict[str, list[str]] = {}
for _language, _words in STOP_WORDS.items():
    for _word in _words.split():
        LANGUAGES_OF.setdefault(_word, []).append(_language)
WORDS = re.compile(r"[^\W\d_]+").findall

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead title tr ul""".split()
)
# What stands inside these is never article text.
SKIPPED_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form head header iframe input map menu nav noscript object
    script select style svg template textarea title video""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in a class or id that name something beside the article.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|"
    r"footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|"
    r"promoted|related|respond|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
# Elements that a start tag of the same kind closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

SHORT, LONG = 70, 200
# A block reads like the page if it has at least this part of the page's share of stop words.  Each block
# counts as some words longer, with the page's share, so that chance doesn't decide on blocks of few words.
LEAST_OF_USUAL, ADDED_WORDS = 0.5, 10
MOST_LINKED = 0.2


class Blocks(HTMLParser):
    """Cuts a page into blocks: text, characters inside links, whether a heading, whether inside the article element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, bool]] = []
        self.skipped = self.links = self.articles = 0
        self.parts: list[str] = []
        self.linked = 0
        self.heading = False

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.found.append((text, self.linked, self.heading, self.articles > 0))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in VOID_TAGS and tag != "hr":
            self.parts.append(" ")
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while self.open and self.open[-1][0] in SELF_CLOSING.get(tag, ()):
                self._close(self.open.pop())
        if tag in VOID_TAGS:
            return
        skip = tag in SKIPPED_TAGS
        if attrs and not skip and tag not in ("html", "body", "article", "main"):
            values = dict(attrs)
            names = f"{values.get('class') or ''} {values.get('id') or ''}"
            skip = (values.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in values or bool(SKIPPED_NAMES.search(names))
        self.open.append((tag, skip))
        self.skipped += skip
        self.links += tag == "a"
        self.articles += tag in ("article", "main")
        self.heading = tag[0] == "h" and tag[1:].isdigit() if tag in BLOCK_TAGS else self.heading

    def _close(self, element: tuple[str, bool]) -> None:
        tag, skip = element
        self.skipped -= skip
        self.links -= tag == "a"
        self.articles -= tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.heading = False
        # An end tag without a start closes nothing; inline ones don't close blocks around them.
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                while len(self.open) > k:
                    self._close(self.open.pop())
                return
            if self.open[k][0] in BLOCK_TAGS and tag not in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def stop_word_shares(texts: list[str]) -> list[float]:
    """Each block's share of stop words over the page's, in the language that has most of them on the page.

    All are 1 on a page without any, whose language is none of those listed.
    """
    sizes, hits = [], []
    for text in texts:
        words = WORDS(text.lower())
        sizes.append(len(words))
        hits.append(Counter(chain.from_iterable(LANGUAGES_OF[w] for w in words if w in LANGUAGES_OF)))
    page = sum(hits, Counter())
    if not page:
        return [1.0] * len(texts)
    language, found = max(page.items(), key=lambda x: (x[1], x[0]))
    usual = found / sum(sizes)
    return [(h[language] + ADDED_WORDS * usual) / (n + ADDED_WORDS) / usual for h, n in zip(hits, sizes)]


def _first_pass(share: float, text: str, linked: int, heading: bool, in_article: bool) -> str:
    """``good``, ``bad``, or undecided: ``short``.  What speaks against a block inside an article element leaves it undecided."""
    if linked > MOST_LINKED * len(text):
        return "bad"
    if heading or len(text) < SHORT:
        return "short"
    if share >= LEAST_OF_USUAL and not ("©" in text and len(text) < LONG):
        return "good"
    return "short" if in_article else "bad"


def _nearest(labels: Iterable[str]) -> list[str | None]:
    """For each place, the last decided label before it."""
    found, last = [], None
    for label in labels:
        found.append(last)
        last = last if label == "short" else label
    return found


def _second_pass(before: str | None, after: str | None, heading: bool, in_article: bool) -> str:
    """The label that an undecided block takes from the nearest decided blocks before and after it."""
    if in_article:
        return "bad" if before == after == "bad" else "good"
    if before is None and after is None:
        return "good"  # a page of short blocks only
    if heading:
        return after or "bad"
    return "good" if {before, after} <= {"good", None} else "bad"


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by line breaks."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.found
    labels = [_first_pass(share, *block) for share, block in zip(stop_word_shares([b[0] for b in blocks]), blocks)]
    before, after = _nearest(labels), _nearest(reversed(labels))[::-1]
    kept = []
    for label, previous, following, (text, _, heading, in_article) in zip(labels, before, after, blocks):
        if label == "short":
            label = _second_pass(previous, following, heading, in_article)
        if label == "good":
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty ``html`` gives an empty text; repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {id_type}, url {url_type}, text string, n_chars bigint"
    )
