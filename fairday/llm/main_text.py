"""Main text of web pages, by two passes over their text blocks.

The page is cut into blocks at block-level tags.  Parts that never hold the article (menus, footers,
forms, comments) are left out.  The first pass judges each other block by itself: blocks made of
links are boilerplate; long blocks with the stop words of running text are content.  Short blocks,
such as headings, and long ones without stop words, such as tables, say too little.  The second pass
gives them the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it not of on or she that the their
they this to was we were which with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour
qu que qui se ses son sur un une vous
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im
ist mit nicht noch oder sich sie sind und von war wie wir zu zum zur
al como con del el ella en entre es esta este la las lo los más me muy no nos o para pero por que se sin
sobre su sus también un una y
che con da dal della di e gli il nel non per più si sono
à ao com da das do dos e em mais na não no os ou pela pelo são se um uma
aan dat de een en het ik met niet om op te van voor zijn
""".split())
BLOCK_TAGS = frozenset("""address article aside blockquote body button center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol
option p pre section select summary table tbody td tfoot th thead title tr ul""".split())
#: What these hold is dropped unread, up to the closing tag.
RAW_TAGS = frozenset("script style noscript template textarea iframe svg math object canvas title select".split())
PAGE_PARTS = frozenset("nav header footer aside form menu dialog button head".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: All others end a head that was not closed.
HEAD_TAGS = frozenset("head title base link meta script style noscript template".split())
#: These stand in a paragraph; all other blocks end one that was not closed.
IN_PARAGRAPH = frozenset("button label legend option select title tbody td tfoot th thead tr".split())
#: Parts of class, id and role names that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment\w*list|consent|cookies?|disqus|footer|"
    r"header|login|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|"
    r"sharing|side-?bar|signup|social|sponsor\w*|subscribe|toolbar|widget|contentinfo|complementary|search)"
    r"(?:$|[\s_-])", re.I)
#: Names such as "no-sidebar" tell of the layout around an element, not what it is.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.I)
_TAG = re.compile(r"<!--|<!\[CDATA\[|<[!?]|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[^\W\d_]+")

GOOD, BAD, UNSURE = 1, 0, None


def blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """Each block's text, its characters inside links, whether it lies in page furniture, and in an article."""
    found: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool | None]] = []   # blocks and page furniture; True: furniture, False: article
    linked, in_link, at, n = 0, False, 0, len(page)
    furniture = article = 0

    def end_from(i: int) -> None:
        nonlocal furniture, article
        for _, kind in open_tags[i:]:
            furniture -= kind is True
            article -= kind is False
        del open_tags[i:]

    def end_open(name: str, through: tuple[str, ...] = ()) -> None:
        """Ends the innermost ``name`` unless another block than those of ``through`` lies in between."""
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] == name:
                end_from(i)
                break
            if open_tags[i][0] in BLOCK_TAGS and open_tags[i][0] not in through:
                break

    def text(piece: str) -> None:
        nonlocal linked
        if piece:
            if open_tags and open_tags[-1][0] == "head" and not piece.isspace():
                end_open("head")
            piece = unescape(piece)
            parts.append(piece)
            if in_link:
                linked += len("".join(piece.split()))

    def close() -> None:
        nonlocal linked
        if joined := " ".join("".join(parts).split()):
            found.append((joined, linked, furniture > 0, article > 0))
        parts.clear()
        linked = 0

    while at < n:
        m = _TAG.search(page, at)
        if not m:
            text(page[at:])
            break
        text(page[at:m.start()])
        at, name = m.end(), (m[2] or "").lower()
        if not name:  # a comment, a declaration or the like
            mark = {"<!--": "-->", "<![CDATA[": "]]>"}.get(m[0], ">")
            end = page.find(mark, at)
            at = n if end < 0 else end + len(mark)
            continue
        closing = bool(m[1])
        if name in BLOCK_TAGS:
            close()
        elif name == "br":
            parts.append(" ")
        if name == "a":
            in_link = not closing
        if name in RAW_TAGS:
            if not closing and not m[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else n
            continue
        if not closing:
            if name not in HEAD_TAGS:
                end_open("head")
            if name in BLOCK_TAGS and name not in IN_PARAGRAPH:
                end_open("p")
            if name == "li":
                end_open("li", ("address", "div", "p"))
        if name in VOID_TAGS:
            continue
        if closing:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    end_from(i)
                    break
            continue
        named = _LAYOUT.sub("", " ".join(x for g in _NAMES.findall(m[3]) for x in g if x))
        inside = name not in ("html", "body", "main")
        if inside and (name in PAGE_PARTS and not (name == "header" and article) or named and FURNITURE.search(named)):
            open_tags.append((name, True))
            furniture += 1
        elif name in ("article", "main"):
            open_tags.append((name, False))
            article += 1
        elif name in BLOCK_TAGS and inside or any(t == name for t, _ in open_tags):  # so that closing tags pair up
            open_tags.append((name, None))
    close()
    return found


def classify(found: list[tuple[str, int, bool, bool]], long_words: int = 12, least_stop: float = 0.1,
             most_linked: float = 0.35) -> list[int]:
    """GOOD or BAD for each block.

    Page furniture, and what lies outside the article where the page marks one, is BAD and says
    nothing of the blocks next to it.  All other blocks are judged by their text alone.
    """
    has_article = any(article and not furniture for _, _, furniture, article in found)
    out = [BAD] * len(found)
    inner = [i for i, (_, _, furniture, article) in enumerate(found) if not furniture and (article or not has_article)]
    first: list[int | None] = []
    for text, linked, _, _ in (found[i] for i in inner):
        words = _WORD.findall(text.lower())
        if linked > most_linked * len(text.replace(" ", "")):
            first.append(BAD)
        elif len(words) >= long_words and sum(w in STOP_WORDS for w in words) >= least_stop * len(words):
            first.append(GOOD)
        else:
            first.append(UNSURE)
    for i, label in zip(inner, inherit(first)):
        out[i] = label
    return out


def inherit(labels: list[int | None]) -> list[int]:
    """Gives undecided blocks the label of the nearest decided one; GOOD if two are equally near, or none is."""
    near: list[tuple[float, int]] = [(float("inf"), -GOOD)] * len(labels)
    for order in (range(len(labels)), reversed(range(len(labels)))):
        last = None
        for i in order:
            if labels[i] is not UNSURE:
                last = i
            if last is not None:
                near[i] = min(near[i], (abs(i - last), -labels[last]))
    return [-label for _, label in near]


def main_text(page: str | None) -> str:
    """The content blocks in page order, with an empty line between them."""
    if not page:
        return ""
    found = blocks(page)
    return "\n\n".join(b[0] for b, label in zip(found, classify(found)) if label == GOOD)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Returns ``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    The text is empty where the page is null, empty or has no content.  Repeated rows each get a
    row; other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
