"""Main text of web pages: boosted trees judge the page's blocks, a tree decoding picks them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.boosting import BoostedTrees, fit_trees

# A quote opens a value only right after "=".  A tag that never ends takes the rest of the page.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z))""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "textarea", "iframe", "title", "select"}
# Elements whose content is no markup: only their own end tag ends them.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE)
           for tag in ("script", "style", "textarea", "title", "iframe")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var"}
# Elements that end when one of these opens beside them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}, "option": {"option"}}

# Words in tags, classes and ids that tell what a part of a page is for.
FRAME_WORDS = {"ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "breadcrumbs", "button",
               "comment", "comments", "consent", "cookie", "cookies", "disclaimer", "discussion", "footer", "form",
               "head", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "pagination", "popup", "promo", "recommended", "related", "replies", "search", "share",
               "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar",
               "widget"}
TEXT_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}

FEATURES = ("frame words", "frame words above", "text words", "text words above", "characters", "link share",
            "characters per element", "depth", "siblings", "place among siblings", "characters of siblings",
            "sentence marks")
# Elements that belong to the sentences beside them.
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}

# With fewer blocks to learn from, each counts several times.
LEAST_BLOCKS = 200

MONOTONE = [-1, -1, 1, 1, 0, -1, 0, 0, 0, 0, 0, 0]


@dataclass
class Block:
    """A block-level element: its place in the tree and what it holds itself."""

    tag: str
    parent: int
    depth: int
    frame: int = 0
    text: int = 0
    characters: int = 0
    linked: int = 0
    marks: int = 0
    elements: int = 1
    children: list[int] = field(default_factory=list)


def parse_page(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The page's blocks, parents first, and its texts in page order with their block.

    Tolerates unclosed and stray tags.  Character references are decoded and white
    space becomes single spaces.
    """
    blocks, texts = [Block("", -1, 0)], []
    open_tags: list[tuple[str, int]] = [("", 0)]
    pieces: list[str] = []
    links = linked = at = 0
    hidden = ""

    def end_text() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            own = blocks[open_tags[-1][1]]
            own.characters += len(text)
            own.linked += min(linked, len(text))
            own.marks += sum(map(text.count, ".,;:!?"))
            texts.append((open_tags[-1][1], text))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        end_text()
        del open_tags[depth:]

    while match := MARKUP.search(html, at):
        if not hidden and match.start() > at:
            pieces.append(html[at:match.start()])
            linked += (match.start() - at) * bool(links)
        at = match.end()
        ending, tag, attributes = match.groups()
        tag = (tag or "").lower()
        if tag in RAW_END and not ending and not attributes.endswith("/"):
            end = RAW_END[tag].search(html, at)
            at = end.end() if end else len(html)
        elif hidden:
            hidden = "" if ending and tag == hidden else hidden
        elif tag in HIDDEN:
            hidden = "" if ending or attributes.endswith("/") else tag
        elif tag == "a":
            links = max(0, links - 1) if ending else 1
        elif tag in VOID:
            pieces.append(" " if tag in ("br", "hr") else "")
        elif not tag or tag in INLINE:
            continue
        elif ending:
            depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == tag), 0)
            if depth:
                close(depth)
        else:
            top = open_tags[-1][0]
            if top == "p" or tag in ENDED_BY.get(top, ()):
                close(len(open_tags) - 1)
            end_text()
            parent = open_tags[-1][1]
            words = {tag, *(word.lower() for value in ATTRIBUTE.findall(attributes) for word in TOKEN.findall(value))}
            blocks[parent].children.append(len(blocks))
            open_tags.append((tag, len(blocks)))
            blocks.append(Block(tag, parent, blocks[parent].depth + 1, len(words & FRAME_WORDS),
                                len(words & TEXT_WORDS)))
    if not hidden:
        pieces.append(html[at:])
    end_text()
    return blocks, texts


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block; subtree figures include what lies below."""
    total = [[b.characters, b.linked, b.marks, 1] for b in blocks]
    for at in range(len(blocks) - 1, 0, -1):
        above = total[blocks[at].parent]
        for i, value in enumerate(total[at]):
            above[i] += value
    frame, text = [0] * len(blocks), [0] * len(blocks)
    rows = []
    for at, block in enumerate(blocks):
        characters, linked, marks, elements = total[at]
        if block.parent >= 0:
            above = blocks[block.parent]
            frame[at] = frame[block.parent] + above.frame
            text[at] = text[block.parent] + (above.text if above.tag != "body" else 0)
            siblings = len(above.children)
            place = (at - above.children[0]) / max(1, above.children[-1] - above.children[0])
            beside = (total[block.parent][0] - characters) / max(1, siblings - 1)
        else:
            siblings, place, beside = 1, 0, 0
        rows.append((block.frame, frame[at], block.text, text[at], characters, linked / max(1, characters),
                     characters / elements, block.depth, siblings, place, beside, marks / max(1, characters)))
    return np.array(rows, float)


def chosen_texts(blocks: list[Block], texts: list[tuple[int, str]], chance: np.ndarray) -> list[str]:
    """The texts of the best consistent choice: a block is kept only inside kept blocks.

    A kept block gains the log-odds of being main text for each of its own characters,
    and what its best children gain.  A block that would lose goes with all it holds.
    Text that stands beside blocks, such as a notice directly in ``body``, is a node of its
    own: it can go without them.
    """
    odds = np.log(np.clip(chance, 1e-6, 1 - 1e-6) / np.clip(1 - chance, 1e-6, 1))
    own = odds * [block.characters for block in blocks]
    gain = np.where([bool(block.children) for block in blocks], np.maximum(own, 0), own)
    for at in range(len(blocks) - 1, 0, -1):
        gain[blocks[at].parent] += max(gain[at], 0)
    kept = [gain[0] > 0]
    for at, block in enumerate(blocks[1:], 1):
        kept.append(kept[block.parent] and gain[at] > 0)
    return [text for at, text in texts if kept[at] and own[at] > 0]


def _in_article(blocks: list[Block], features: np.ndarray) -> np.ndarray:
    """Which blocks stand inside an ``article`` or ``main`` element."""
    inside = np.zeros(len(blocks), bool)
    for at, block in enumerate(blocks):
        inside[at] = block.tag in ("article", "main") or block.parent >= 0 and inside[block.parent]
    return inside


def _like_text(blocks: list[Block], features: np.ndarray) -> np.ndarray:
    """Which blocks of a page without such elements are named as text or read like it.

    Links are neither.  Sentences read like text, and so do the headings and paragraphs
    beside them.
    """
    prose = [block.characters >= 80 and block.marks > 0 and 3 * block.linked < block.characters for block in blocks]
    beside = {block.parent for block, long in zip(blocks, prose) if long}
    named = features[:, 2] + features[:, 3] > [block.tag == "body" for block in blocks]
    return np.array([2 * block.linked < block.characters
                     and (long or name or block.parent in beside and block.tag in PARAGRAPHS)
                     for block, long, name in zip(blocks, prose, named)])


def learn_blocks(pages: DataFrame, sample_pages: int = 600) -> BoostedTrees:
    """Trees fitted to the blocks of at most ``sample_pages`` pages, picked by a hash of their id.

    On a page with an ``article`` or ``main`` element, the blocks inside it and in no part that
    names itself as frame are main text, and the others are not.  The blocks of other pages are
    judged by their names and their text.  Each page is learned twice, once without the words
    in its tags and attributes, so that pages without telling names are judged by their text,
    links, depth and siblings.
    """
    # Ids are picked first, so that no task hands over pages that are not in the sample.
    picked = pages.where(F.length("html") > 0).select("page_id").dropna().orderBy(
        F.xxhash64("page_id"), "page_id").limit(sample_pages)
    sample = pages.select("page_id", "html").join(F.broadcast(picked), "page_id").dropna().collect()
    features, labels = [np.array([[1, 1, 0, 0, *[0] * 8], [0, 0, 1, 1, *[0] * 8]], float)], [np.array([0.0, 1.0])]
    for row in sample:
        blocks, _ = parse_page(row["html"])
        own = block_features(blocks)
        is_text = _in_article if any(block.tag in ("article", "main") for block in blocks) else _like_text
        main = is_text(blocks, own) & (own[:, 0] + own[:, 1] == 0)
        with_text = np.array([block.characters > 0 for block in blocks])
        unnamed = own.copy()
        unnamed[:, :4] = 0
        features += [own[with_text], unnamed[with_text]]
        labels += [main[with_text].astype(float)] * 2
    # A few blocks are repeated until there are enough of them to be split.
    times = -(-LEAST_BLOCKS // sum(map(len, labels)))
    return fit_trees(np.tile(np.concatenate(features), (times, 1)), np.tile(np.concatenate(labels), times), MONOTONE,
                     trees=30, bins=32)


def extract_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``page_id, url, text`` for every page: its main text, one line for each block.

    A null or empty page has an empty text.
    """
    kinds = [pages.schema[name].dataType.simpleString() for name in ("page_id", "url")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                parsed = [parse_page(html or "") for html in part["html"].to_pylist()]
                chance = trees.predict(np.concatenate([block_features(blocks) for blocks, _ in parsed]))
                ends = np.cumsum([len(blocks) for blocks, _ in parsed])
                found = ["\n".join(chosen_texts(blocks, texts, chance[end - len(blocks):end]))
                         for (blocks, texts), end in zip(parsed, ends)]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(found, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        extract, f"page_id {kinds[0]}, url {kinds[1]}, text string")
