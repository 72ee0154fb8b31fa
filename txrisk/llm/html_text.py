"""Main text of web pages: the contiguous region with the highest sum of word and tag scores.

Words score positive and tags negative, with weights learned from labelled pages, or fixed
ones where there are none. One scan finds the best region. It grows to the element that
holds it, and on to the whole article around that, so that headlines and short parts at
its ends stay. If only the page as a whole holds it, other sections of the page are left out. Elements that never belong to the text, such as menus, adverts, forms and
comments, are left out wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import ship_package

#: Markup whose content is not text, comments, declarations, and single tags. A tag that isn't closed ends before the next one.
TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are no part of the main text.
NOISE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
#: Names in class, id or role that mark the same.
NOISE_NAMES = re.compile(r"(?:^|(?<=[\s_-]))(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|header|footer|cookies?|consent|notices?|popup|modal|newsletter|subscribe|social|share|sharing|related|comments?|disqus|respond|repl(?:y|ies))(?:$|[\s_-])", re.I)
NAMES = re.compile(r"(?:\bclass|\bid|\brole)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose start ends an open paragraph.
AFTER_PARAGRAPH = HEADINGS | frozenset("address article aside blockquote div dl fieldset footer form header hr main menu nav ol p pre section table ul".split())
#: Elements whose whole content belongs together.
HOLDERS = frozenset("article main section div td body".split())
#: Those that hold a whole text with its headline.
WHOLE = frozenset(["article", "main"])
#: Elements whose names say nothing about their kind.
NAMED_FREELY = HEADINGS | {"html", "body"}
#: Scores for tables without labelled pages: of a word (the empty tag), and of tags that are common in text, in lists of links, and around texts.
FIXED_WEIGHTS = (
    {"": 0.8}
    | dict.fromkeys([*sorted(INLINE), *"html body article main p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption hr".split()], -0.1)
    | dict.fromkeys(["a", "ul", "ol", "li"], -2.0)
    | dict.fromkeys("div section table tr td".split(), -8.0)
)
#: Labelled pages that weights are learned from.
LABELLED_PAGES = 500


class Piece:
    """A run of text or a tag of a page, with the elements that hold it, numbered and from the outermost on."""

    __slots__ = ("holder", "noise", "tag", "text")

    def __init__(self, text: str | None, tag: str | None, holder: tuple[tuple[int, str], ...], noise: bool):
        self.text, self.tag, self.holder, self.noise = text, tag, holder, noise


def pieces(page: str) -> list[Piece]:
    """Texts and tags of a page in order. An end tag closes what was opened since its start tag; others are ignored."""
    found: list[Piece] = []
    open_tags: list[tuple[str, bool]] = []
    holders: list[tuple[int, str]] = []
    at = opened = 0

    def close(tag: str) -> None:
        while open_tags:
            name, _ = open_tags.pop()
            if name in HOLDERS:
                holders.pop()
            if name == tag:
                break

    def add(text: str | None, tag: str | None) -> None:
        found.append(Piece(text, tag, tuple(holders), bool(open_tags) and open_tags[-1][1]))

    for match in TOKENS.finditer(page):
        if match.start() > at:
            add(page[at : match.start()], None)
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if match[2]:
            if any(name == tag for name, _ in open_tags):
                add(None, tag)
                close(tag)
            continue
        for name, _ in reversed(open_tags) if tag in AFTER_PARAGRAPH else ():
            if name in HOLDERS:
                break
            if name == "p":
                close("p")
                break
        if tag not in VOID:
            names = " ".join(filter(None, (x for group in NAMES.findall(match[4]) for x in group))) if match[4] and tag not in NAMED_FREELY else ""
            marks = [tag] * (tag in NOISE_TAGS) + NOISE_NAMES.findall(names)
            # The header of an article is text, that of the page isn't.
            noise = any(m.lower() != "header" for m in marks) or bool(marks) and not any(n in WHOLE for n, _ in open_tags)
            open_tags.append((tag, noise or bool(open_tags) and open_tags[-1][1]))
            if tag in HOLDERS:
                opened += 1
                holders.append((opened, tag))
        add(None, tag)
    if at < len(page):
        add(page[at:], None)
    return found


def tag_places(page: str, text: str) -> tuple[Counter, Counter]:
    """How often each tag, and words (the empty tag), stand inside and outside the main text of a page."""
    inside, outside, known = Counter(), Counter(), set(text.split())
    for piece in pieces(page):
        words = piece.text.split() if piece.text else []
        good = sum(html.unescape(w) in known for w in words)
        if words:
            (inside if 2 * good > len(words) else outside)[""] += len(words)
        elif piece.tag:
            (outside if piece.noise else inside)[piece.tag] += 1
    return inside, outside


def tag_weights(inside: dict[str, int], outside: dict[str, int]) -> dict[str, float]:
    """Scores from the places of tags: how much likelier a word or tag is inside the main text than outside.

    The empty tag stands for a word. Words score 0.1 at least, and tags -0.1 at most.
    Without any places the scores are FIXED_WEIGHTS.
    """
    if not inside and not outside:
        return FIXED_WEIGHTS
    n, m = sum(inside.values()) + 1, sum(outside.values()) + 1
    odds = {tag: math.log((inside.get(tag, 0) + 1) / n) - math.log((outside.get(tag, 0) + 1) / m) for tag in {*inside, *outside}}
    return {tag: max(0.1, x) if tag == "" else min(-0.1, x) for tag, x in odds.items()} | ({} if "" in odds else {"": 1.0})


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last + 1 place of the contiguous part with the largest sum; empty if none is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Blocks of the main text, joined by line ends."""
    parts = [p for p in pieces(page or "") if not p.noise]
    word, other = weights.get("", 1.0), min((x for tag, x in weights.items() if tag), default=-1.0)
    first, last = best_region([word * len(p.text.split()) if p.tag is None else weights.get(p.tag, other) for p in parts])
    if first == last:
        return ""
    inner = [p.holder for p in parts[first:last] if p.text and p.text.strip()]
    if not inner:
        return ""
    shared = 0
    while all(len(h) > shared and h[shared] == inner[0][shared] for h in inner):
        shared += 1
    shared = next((i for i, (_, tag) in enumerate(inner[0][:shared], 1) if tag in WHOLE), shared)
    holder = inner[0][:shared]
    parts = [p for p in parts if p.holder[:shared] == holder]
    if not shared or holder[-1][1] == "body":  # what holds the text holds the whole page: leave out its other parts
        own = {h[shared : shared + 1] for h in inner} | {()}
        parts = [p for p in parts if p.holder[shared : shared + 1] in own]
    blocks = [[]]
    for part in parts:
        if part.tag is None:
            blocks[-1].append(part.text)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif part.tag not in INLINE:
            blocks.append([])
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, size: int = LABELLED_PAGES) -> dict[str, float]:
    """`tag_weights` of at most `size` pages that mark their main text as an article; the choice depends on page_id only."""
    chosen = pages.where("page_id is not null and html is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(size)
    article = F.regexp_extract("html", r"(?is)<article\b[^>]*>(.*?)</article\s*>", 1)
    labelled = pages.join(F.broadcast(chosen), "page_id").select(F.col("html").cast("string").alias("html"), article.alias("main")).where("main <> ''")

    def count(batches):
        for batch in batches:
            for page, main in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                inside, outside = tag_places(page, html.unescape(TOKENS.sub(" ", main)))
                tags = sorted({*inside, *outside})
                yield pa.RecordBatch.from_pydict({"tag": pa.array(tags, pa.string()), "inside": pa.array([inside[t] for t in tags], pa.int64()), "outside": pa.array([outside[t] for t in tags], pa.int64())})

    counts = labelled.mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside")).collect()  # a row for each tag name
    return tag_weights({t: n for t, n, _ in counts if n}, {t: n for t, _, n in counts if n})


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """`pages` (page_id, html, any others) with text, the main text, and n_chars, its length.

    Without `weights` they are learned from the pages themselves. A null or empty page, or one
    without words, has an empty text. Repeated rows are kept; columns named text or
    n_chars are replaced.
    """
    ship_package(pages.sparkSession)
    weights = weights or learn_weights(pages)

    @F.udf("string", useArrow=True)
    def text(page):
        return main_text(page, weights)

    found = pages.drop("text", "n_chars").withColumn("text", text(F.col("html").cast("string")))
    return found.withColumn("n_chars", F.length("text").cast("long"))
