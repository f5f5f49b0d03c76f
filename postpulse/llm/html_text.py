"""The main text of web pages, by two passes over their blocks.

The first pass judges each block by its stop-word density, length and link density.  What
is too short or too unclear to judge gets, in the second pass, the label of the nearest judged
neighbours.  Where stop words say nothing, as in a language not listed here, length and links decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import slices, texts

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it not of on or that the this to was were which with you
    aber als am auf aus bei das dem den der des die ein eine einen einer es für im ist mit nicht sich sie und von war wie zu zum zur
    au aux avec ce dans de du elle en est et il la le les mais ne on ou par pas pour que qui se sont sur un une
    al como con del el ella era está las lo los más no o para pero por se sin su sus una y""".split()
)
# Elements that hold no running text, those that surround it, and names that sites give the latter.
SILENT = "script|style|noscript|template|svg|iframe|textarea|select|title|object|canvas"
FRAMES = frozenset("nav header footer aside form menu dialog button".split())
FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav(?:bar|igation)?|"
    r"newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# An article named so, in an element named so, is a reader's comment and not the page's own.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies))(?:$|[\s_-])", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
RUNNING = ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li")  # an article's own, whatever its class
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Inside a tag a quote opens a value only after an equals sign; elsewhere it is an ordinary character.
ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
DROPPED = re.compile(rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<svg\b{ATTRIBUTES}(?<=/)>|<({SILENT})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)", re.I | re.S)
TAG = re.compile(rf"(<[/!?]?[a-zA-Z]{ATTRIBUTES}(?:>|\Z))")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[^\W\d_]+")
LATIN = re.compile(r"[a-zA-Z\u00c0-\u024f]")
IDEOGRAPH = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff]")  # says about as much as three letters

SHORT, LONG = 70, 200  # characters
LINKED, FEW_STOPS, MANY_STOPS = 0.2, 0.30, 0.32  # shares of a block's characters and words


def blocks(html: str) -> list[tuple[str, float, bool, int]]:
    """(text, link density, framed, article) of each block; article is 0 outside any article."""
    found, text, linked = [], [], 0
    # Element, framed by an element, article, and the elements that frame it by their names alone.
    open_: list[tuple[str, bool, int, tuple[tuple[int, str], ...]]] = []
    outside = ("", False, 0, ())
    link, articles = False, 0
    around = set()  # elements named like a frame that hold an article

    def close_block() -> None:
        nonlocal text, linked
        if joined := " ".join(unescape("".join(text)).split()):
            _, framed, article, named = open_[-1] if open_ else outside
            found.append((joined, linked / len(joined), framed, article, named))
        text, linked = [], 0

    for i, part in enumerate(TAG.split(DROPPED.sub(" ", html))):
        if i % 2 == 0:
            text.append(part)
            linked += len(part) * link
            continue
        name = re.match(r"<[/!?]?([a-zA-Z0-9:-]+)", part)[1].lower()
        closing = part[1] == "/"
        if name == "a":
            link = not closing
        elif name == "br":
            text.append(" ")
        if name in INLINE or name == "br":
            continue
        close_block()
        link = False
        if closing:
            at = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
            if at is not None:
                del open_[at:]
        elif name not in VOID and part[1] not in "!?":
            _, framed, article, named = open_[-1] if open_ else outside
            if name in ("p", "li") and open_ and open_[-1][0] == name:  # these end where the next begins
                open_.pop()
                _, framed, article, named = open_[-1] if open_ else outside
            names = " ".join("".join(x) for x in NAMED.findall(part)) if "=" in part else ""
            if name in ("article", "main"):
                if not article:
                    articles += 1
                    article = articles
                if named:
                    comment = COMMENT_NAMES.search(names)
                    stay = tuple(n for n in named if comment and COMMENT_NAMES.search(n[1]))
                    around.update(at for at, _ in set(named) - set(stay))
                    named = stay
            elif names and name not in ("html", "body", *(RUNNING if article else ())) and FRAME_NAMES.search(names):
                named = (*named, (i, names))
            own = name in FRAMES and not (name == "header" and article)
            open_.append((name, framed or own, article, named))
    close_block()
    return [(text, links, framed or any(at not in around for at, _ in named), article) for text, links, framed, article, named in found]


def length(text: str) -> int:
    """Characters, with an ideograph or syllable sign as three."""
    return len(text) if text.isascii() else len(text) + 2 * len(IDEOGRAPH.findall(text))


def judge(text: str, link_density: float, framed: bool, article: int) -> bool | None:
    """True for running text, False for what surrounds it, None where the block alone can't tell."""
    if framed or link_density > LINKED and not article:
        return False
    if length(text) < SHORT or link_density > LINKED and length(text) <= LONG:
        return None
    words = WORD.findall(text.lower())
    stops = sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))
    if stops >= (FEW_STOPS if len(text) > LONG else MANY_STOPS):
        return True
    # An article may well hold tables, names or a language whose stop words are unknown.
    return None if article or stops >= FEW_STOPS / 2 else False


def main_text(html: str) -> str:
    """The running text of a page, its blocks in order, joined by line breaks."""
    found = blocks(html)
    labels = [judge(*b) for b in found]
    if not any(article and not framed for _, _, framed, article in found):
        _judge_without_stop_words(found, labels)
    inherited = _inherited(found, labels)
    return "\n".join(block[0] for block, label, near in zip(found, labels, inherited, strict=True) if (near if label is None else label))


def _judge_without_stop_words(found: list, labels: list[bool | None]) -> None:
    """Label long blocks with few links as running text where the stop words can't tell: in other
    scripts, and on pages most of whose text has too few of them."""
    unsure = [i for i, (text, links, framed, _) in enumerate(found) if not labels[i] and not framed and links <= LINKED and length(text) >= SHORT]
    known = sum(length(b[0]) for b, label in zip(found, labels, strict=True) if label)
    unknown = sum(length(found[i][0]) for i in unsure) > known
    for i in unsure:
        letters = "".join(WORD.findall(found[i][0]))
        if unknown or 2 * len(LATIN.findall(letters)) < len(letters):
            labels[i] = True


def _inherited(found: list, labels: list[bool | None]) -> list[bool]:
    """For each block the label of the nearest judged neighbour; in an article, of the nearest one inside it
    that isn't framed.  One sweep finds the neighbours before all blocks, one those behind."""
    def sweep(order: range) -> list[tuple[int, bool] | None]:
        near: list[tuple[int, bool] | None] = [None] * len(found)
        last: dict[int, int] = {}  # by article; 0 for the last judged block anywhere
        for i in order:
            _, _, framed, article = found[i]
            if (at := last.get(article)) is not None:
                near[i] = (-abs(at - i), labels[at])
            if labels[i] is not None:
                last[0] = i
                if article and not framed:
                    last[article] = i
        return near

    sides = zip(sweep(range(len(found))), sweep(range(len(found) - 1, -1, -1)), found, strict=True)
    return [max(near)[1] if (near := [s for s in (before, behind) if s]) else bool(block[3]) for before, behind, block in sides]


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; a null or empty page has an empty text.

    Repeated pages are pages of their own, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            found = pa.array([main_text(h) for h in texts(b, "html")], type=pa.string())
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), found], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
