"""Article text of web pages: a linear-chain random field over the page's text blocks.

A page is cut into leaf blocks, the texts between block-level tags. Each block is described
by its ancestors' tags, classes and ids and by its own text, and the field labels the whole
sequence at once, so that a block is judged with its neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.crf import Chain, fit_chain
from airtrail.llm.page_layouts import example_pages
from airtrail.llm.tables import read_table

#: Tags, comments and declarations. Quotes hold a value only directly after an equals sign; elsewhere they are plain
#: characters. A tag that nothing ends takes the rest of the page, so every character is looked at once.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
                   r"""(?P<attributes>(?>[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)|=)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"\s+")

#: Elements whose contents are never text of the page.
HIDDEN = frozenset("script style noscript template title svg iframe object select textarea button head".split())
#: Hidden elements that hold plain text, in which tags do not count.
PLAIN = frozenset("script style title textarea iframe".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
#: Elements that do not end the line of text of a hidden element without an end.
WITHIN = INLINE | {"option", "optgroup"}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new element of the given kind ends.
ENDS = {"li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
#: Words in classes and ids that tell what an element is for.
PURPOSES = {
    "ad": "ad ads advert advertisement banner promo sponsor sponsored", "menu": "menu nav navigation navbar breadcrumb breadcrumbs toolbar tabs",
    "side": "sidebar side aside widget related recommended", "comment": "comment comments reply replies discussion respond disqus",
    "notice": "cookie cookies consent notice gdpr popup modal alert newsletter subscribe", "foot": "footer foot copyright legal",
    "head": "header masthead topbar", "share": "share social sharing follow", "body": "content article post entry story main text body"}
PURPOSE = {word: purpose for purpose, words in PURPOSES.items() for word in words.split()}


class LeafBlock(NamedTuple):
    text: str
    path: tuple[str, ...]  # features of the open elements, the innermost one's last
    linked: int            # characters inside links
    main: str | None       # the label, on training pages


def page_tags(page: str) -> tuple[list[re.Match], dict[int, int]]:
    """Tags and comments of a page, and for each hidden element that is closed before its parent
    the numbers of its two tags. A script or style without an end takes the rest of the page."""
    tags: list[re.Match] = []
    ends: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()

    def close(tag: str) -> int:
        while True:
            name, k = stack.pop()
            depth[name] -= 1
            if name == tag:
                return k

    at = 0
    while match := TOKEN.search(page, at):
        at = match.end()
        tag, k = (match["tag"] or "").lower(), len(tags)
        tags.append(match)
        if not tag or tag in INLINE or tag in VOID:
            continue
        if match["close"]:
            if depth[tag]:
                begin = close(tag)
                if tag in HIDDEN:
                    ends[begin] = k
        elif not match["attributes"].endswith("/"):
            if tag in PLAIN:
                other = re.compile(rf"</{tag}\s*>" if tag in ("script", "style") else rf"</?{tag}\b", re.I).search(page, at)
                if other and other[0][1] == "/":
                    at = other.start()
                elif tag in ("script", "style"):
                    ends[k] = k + 1
                    break
            elif tag in ("button", "select") and depth[tag]:  # these cannot hold one another
                close(tag)
            stack.append((tag, k))
            depth[tag] += 1
    return tags, ends


def leaf_blocks(page: str) -> list[LeafBlock]:
    """Texts between block-level tags, with character references decoded and white space joined."""
    out: list[LeafBlock] = []
    stack: list[tuple[str, tuple[str, ...], str | None]] = []  # tag, features and label, which elements inside inherit
    around: Counter[str] = Counter()  # features of all open elements
    text: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        joined = SPACE.sub(" ", "".join(text)).strip()
        if joined:
            out.append(LeafBlock(joined, (*around, stack[-1][1][-1]) if stack else (), linked, stack[-1][2] if stack else None))
        text.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text.append(html.unescape(raw))
            linked += len(text[-1]) if in_link else 0

    def close_last() -> str:
        tag, own, _ = stack.pop()
        for feature in own:
            around[feature] -= 1
            if not around[feature]:
                del around[feature]
        return tag

    tags, hidden_ends = page_tags(page)
    at = k = 0
    while k < len(tags):
        match = tags[k]
        add(page[at:match.start()])
        at = match.end()
        k += 1
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not match["close"]
            elif tag == "br":
                text.append(" ")
            continue
        if tag in HIDDEN:
            if not match["close"] and not match["attributes"].endswith("/"):
                if k - 1 in hidden_ends:
                    k = hidden_ends[k - 1] + 1
                    at = tags[k - 1].end() if k <= len(tags) else len(page)
                elif tag != "head":  # without an end, only the line of text after the tag is hidden
                    while k < len(tags) and (tags[k]["tag"] or "br").lower() in WITHIN:
                        k += 1
                    at = tags[k].start() if k < len(tags) else len(page)
            continue
        flush()
        if match["close"]:
            if around[f"in {tag}"]:
                while close_last() != tag:
                    pass
            in_link = 0
        elif tag not in VOID:
            while stack and stack[-1][0] in ENDS.get(tag, {"p"}):
                close_last()
            found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(match["attributes"])}
            names = re.split(r"[^a-z]+", " ".join(v for k, v in found.items() if k != "data-main").lower())
            own = (f"in {tag}", *sorted({f"for {PURPOSE[n]}" for n in names if n in PURPOSE}))
            stack.append((tag, own, found.get("data-main", stack[-1][2] if stack else None)))
            around.update(own)
    add(page[at:])
    flush()
    return out


def block_features(blocks: list[LeafBlock]) -> list[list[str]]:
    out = []
    for k, b in enumerate(blocks):
        words = b.text.count(" ") + 1
        own = {"any", *b.path, f"last {b.path[-1] if b.path else 'none'}", f"words {min(words.bit_length(), 6)}"}
        if 2 * b.linked > len(b.text):
            own.add("linked")
        if b.text[-1] in ".!?\"'”»":
            own.add("sentence")
        if b.text.startswith("©"):
            own.add("copyright")
        own.add("first" if k == 0 else "last" if k == len(blocks) - 1 else "inside")
        out.append(sorted(own))
    return out


def train_extractor(pages: list[str]) -> Chain:
    """Learn from pages whose article is marked with data-main."""
    sequences = []
    for page in pages:
        blocks = leaf_blocks(page)
        sequences.append((block_features(blocks), [int(b.main == "1") for b in blocks]))
    return fit_chain(sequences)


def main_text(page: str, chain: Chain) -> str:
    blocks = leaf_blocks(page)
    return "\n".join(b.text for b, label in zip(blocks, chain.decode(block_features(blocks))) if label)


def extract_articles(pages: DataFrame, html_col: str = "html", training_pages: list[str] | None = None) -> DataFrame:
    """All rows and columns of pages with text, the article's blocks joined by line ends.

    Null and empty pages, and pages without an article, have an empty text. Unclosed tags
    and stray quotes are tolerated; an unclosed script, style, comment or last tag takes the
    rest of the page. A column named text is replaced.
    """
    chain = train_extractor(training_pages or example_pages())

    @F.arrow_udf("string")
    def article(page: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", chain) for p in page], pa.string())

    return pages.withColumn("text", article(html_col))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every page."""
    return extract_articles(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
