"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element. Menus, adverts and other
page furniture leave empty lines. The text length summed over a sliding
window of lines rises steeply where the article begins (the surge point) and
falls to nothing where it ends (the dive point); the lines between are kept,
and so are short blocks next to them in the same container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sluice.llm.words import one_by_one

#: Lines of the sliding window, and the summed length that marks a surge on pages with long text.
WINDOW, SURGE_CHARS = 3, 80

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead "
    "tr ul".split())
#: Blocks that only group or hold lines of the container around them.
PARTS = frozenset("blockquote dd dl dt figcaption figure hgroup li ol pre table tbody tfoot thead tr ul".split())
#: Elements without content, and those whose content isn't markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements whose text is never the article's, and words in class, id or role that say the same.
FURNITURE = frozenset(
    "nav footer aside form head script style noscript template textarea title button select option label svg "
    "annotation annotation-xml iframe object audio video canvas dialog menu xmp noembed noframes".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo consent cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo promotion related search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Class names that say so inside an article, as a whole, and those of articles that are comments.
INNER_NAMES = FURNITURE_NAMES - {"banner", "masthead"} | frozenset(
    "comment-list comment-respond comments-area related-posts share-buttons social-share".split())
COMMENTS = frozenset(["comment", "comments", "comment-body"])
#: Parts of class names, such as the first of "ad-slot", that mark furniture if an element holds little text.
INNER_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising adsense breadcrumb breadcrumbs consent cookie cookies gdpr "
    "newsletter paywall popup promo promotion share sharing sidebar signup sponsor sponsored subscribe subscription "
    "toolbar widget".split())
#: Words that mark furniture only next to another one; alone they may be the article's subject.
INNER_PAIRS = re.compile(
    r"social[-_]+(?:bar|buttons?|follow|icons?|links?|media)|related[-_]+(?:articles?|content|links?|news|posts?|stories)"
    r"|comments?[-_]+(?:area|form|list|section|thread)|(?:author|user)[-_]+(?:bio|box|card)")
#: Ids of readers' comments, and the largest share of an article's text that an element named by parts may hold.
COMMENT_IDS, LITTLE = frozenset("comments comment-list disqus_thread respond".split()), 0.25
#: Open elements that a new one ends, as far up as the containers named last.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"})}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that hold an article, and those whose names describe the whole page.
ARTICLES, WHOLE = frozenset(["article", "main"]), frozenset(["html", "body", "main"])

#: What page furniture leaves behind.
EMPTY = ("", 0, False, frozenset())

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
IDS = re.compile(r"(?<![\w-])id\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CLASSES = re.compile(r"(?<![\w-])(?:class|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
MARKUP = re.compile(r"<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|\s+", re.S | re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


def _is_furniture(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not inside_article):
        return True
    if not attributes or tag in WHOLE:
        return False
    if tag == "article" or inside_article:
        # ids and parts of names speak of the article's subject here, as in "related-work"
        names = {w for value in CLASSES.findall(attributes) for w in value.strip("\"'").lower().split()}
        if tag == "article":
            return bool(names & COMMENTS)
        ids = {value.strip("\"'").lower() for value in IDS.findall(attributes)}
        named = tag not in HEADINGS and bool(names & INNER_NAMES or ids & COMMENT_IDS)
    else:
        named = any(w in FURNITURE_NAMES for value in NAMING.findall(attributes)
                    for w in re.split(r"[^a-z]+", value.lower()))
    return named or HIDDEN.search(attributes) is not None


def _may_be_furniture(tag: str, attributes: str) -> bool:
    """Whether parts of an element's class names speak of furniture inside an article."""
    if tag in HEADINGS or not attributes:
        return False
    classes = " ".join(CLASSES.findall(attributes)).lower()
    return not INNER_PARTS.isdisjoint(re.split(r"[^a-z]+", classes)) or INNER_PAIRS.search(classes) is not None


def _holds_most(page: str, start: int) -> bool:
    """Whether the form that begins at ``start`` holds most of the page's text, as some site generators write it."""
    end = page.lower().find("</form", start)
    size = lambda part: len(MARKUP.sub("", part))
    return 2 * size(page[start : end if end >= 0 else len(page)]) > size(page)


def page_lines(page: str) -> list[tuple[str, int, bool, frozenset[int]]]:
    """Lines of a page as ``(text, characters outside links, in an article, places)``; furniture leaves empty lines.

    The places are the block that holds the line and the container around it.
    """
    lines: list[tuple[str, int, bool, frozenset[int]]] = []
    doubts: list[frozenset[int]] = []  # of each line, where elements around it begin that may be furniture
    # open elements; whether they begin page furniture; where they begin; whether they may be furniture
    stack: list[tuple[str, bool, int, bool]] = []
    parts: list[str] = []
    linked = at = 0

    def places() -> frozenset[int]:
        own = None
        for tag, _, start, _ in reversed(stack):
            if tag in BLOCKS and own is None:
                own = start
            elif tag in BLOCKS and tag not in PARTS:
                return frozenset([own, start])
        return frozenset([own or 0, 0])

    def flush(article: bool) -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), article, places()))
            doubts.append(frozenset(start for *_, start, doubt in stack if doubt))
        parts.clear()
        linked = 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    while at < len(page):
        found = TAG.search(page, at)
        end = found.start() if found else len(page)
        dropped = any(bad for _, bad, *_ in stack)
        if end > at and not dropped:
            text = page[at:end]
            parts.append(text)
            if any(tag == "a" for tag, *_ in stack):
                linked += len(text)
        if not found:
            break
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        article = any(t in ARTICLES for t, *_ in stack)
        if tag in BLOCKS:
            if not dropped:
                flush(article)
            # ends that a page leaves out, also those of furniture
            close({"p"})
            if not slash and tag in ENDED_BY:
                close(*ENDED_BY[tag])
            dropped = dropped and any(bad for _, bad, *_ in stack)
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if slash:
            close({tag})
        elif tag not in VOID and not attributes.endswith("/"):
            bad = _is_furniture(tag, attributes, article) and not (tag == "form" and _holds_most(page, at))
            if bad and not dropped and not article and tag in BLOCKS:
                lines.extend([EMPTY] * WINDOW)
                doubts.extend([frozenset()] * WINDOW)
            if tag in RAW:
                stop = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = stop.end() if stop else len(page)
            else:
                stack.append((tag, bad, at, article and not bad and _may_be_furniture(tag, attributes)))
    flush(any(t in ARTICLES for t, *_ in stack))
    held: Counter[int] = Counter()
    for (text, *_), own in zip(lines, doubts, strict=True):
        held.update(dict.fromkeys(own, len(text)))
    most = LITTLE * sum(len(text) for text, _, article, _ in lines if article)
    return [line for line, own in zip(lines, doubts, strict=True) if not any(held[start] <= most for start in own)]


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    lines = page_lines(page or "")
    marked = sum(own for _, own, article, _ in lines if article)
    if any(line[2] for line in lines) and 2 * marked >= sum(own for _, own, *_ in lines):
        # the page says itself where the text is; less than half of it would be teasers beside the story
        lines = [line if line[2] else EMPTY for line in lines]
        weights = [len(text) for text, *_ in lines]
    else:
        weights = [own if 2 * own > len(text) else 0 for text, own, *_ in lines]
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(lines))]
    surge = min(SURGE_CHARS, max(sums, default=0) / 2)
    kept: set[int] = set()
    start = 0
    while start < len(lines):
        if not sums[start]:
            start += 1
            continue
        dive = next((i for i in range(start, len(lines)) if not sums[i]), len(lines))
        if max(sums[start:dive]) >= surge:
            kept.update(range(start, dive))
        start = dive
    # a title above a share bar or a last line below an advert is too short for a surge of its own
    around = frozenset().union(*(lines[i][3] for i in kept if weights[i]))
    kept.update(i for i, line in enumerate(lines) if weights[i] and line[3] & around)
    return "\n\n".join(lines[i][0] for i in sorted(kept) if lines[i][0])


@pandas_udf(StringType())
def extract_main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Main text of each whole page of any length; null and empty pages give an empty text."""
    for batch in one_by_one(pages):
        yield batch.map(main_text, na_action=None).astype(object)
