"""Extract the main text of web pages with two passes of rules over their blocks.

The first pass judges each block of text by its markup, length, share of linked
text and density of stop words. Blocks too short to tell, or in a language
without a word list, stay open; in the second pass they take the label of the
nearest decided block.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from tripflow.llm.batches import text_udf

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and to in a is that it for was with as be on at by this are from or an not but have he they
der die das und ist in zu den von mit sich des auf für nicht ein eine im dem als auch es an er hat aus bei sie
le la les de des du et un une est que qui en dans pour par sur pas au avec ce il elle ne se ou plus sont
el los las del y que una es por con para su al lo como más se no o pero sus le ya""".split())

BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold the article, and those whose content is not text of the page.
SIDE_TAGS = frozenset("nav footer aside menu dialog button select head noscript template iframe object svg canvas".split())
RAW_TAGS = frozenset("script style textarea title xmp".split())
MAIN_TAGS = frozenset(("article", "main"))
# Words in class, id or role that name menus, notices, adverts, comments and the like.
SIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
consent gdpr notice notices alert popup modal overlay nav navbar navigation menu menubar breadcrumb breadcrumbs sidebar aside
complementary footer contentinfo header masthead comment comments commentlist disqus reply replies respond discussion share
sharing social related recommended recommendations newsletter subscribe subscription signup login search widget toolbar
pagination pager copyright legal disclaimer form""".split())

# Side words for what readers write, adverts and notices, which can be longer than the article. The others also name
# layouts that can hold it, as does any name that starts with one of these.
NEVER_MAIN = frozenset("""comment comments commentlist disqus reply replies respond discussion ad ads advert adverts advertisement
advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert popup newsletter subscribe
subscription copyright legal disclaimer""".split())
LAYOUT_STARTS = frozenset("has no with without is not js layout page site theme".split())
# Elements that can hold a sentence which is a link.
SENTENCE_TAGS = frozenset("p blockquote".split())
# Elements whose end tag may be left out: a start tag of the same group ends them, and a paragraph ends before these blocks.
GROUPS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "td": "td", "th": "td", "tr": "tr"}
ENDS_P = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
# Within these, the elements of the named groups outside stay open.
SCOPES = {"table": ("p", "li", "dd", "td", "tr"), "ul": ("li",), "ol": ("li",), "menu": ("li",), "dir": ("li",), "dl": ("dd",),
          "button": ("p",), "td": ("p",), "th": ("p",), "tr": ("td",)}

# A tag ends before the next "<", except within quotes. The search from one "<" stops at the next one that is outside
# quotes as seen from there, so broken pages take linear time.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
                 r"""|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# A slash at the end of an unquoted value belongs to the value.
SELF_CLOSED = re.compile(r"""(?:^|["'\s])/$""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text between two block tags; ``side`` if its elements never hold an article, ``named`` the element with a side word."""

    text: str
    linked: int
    side: bool
    main: bool
    named: int
    sentence: bool = False


@dataclass
class Named:
    """An element with a side word in its class, id or role, and the next such element around it."""

    outer: int
    never_main: bool
    main: bool = False


@dataclass(frozen=True)
class BlockRules:
    """Lengths in characters (``sentence`` in words), the rest as shares of a block."""

    short: int = 80
    sentence: int = 5
    linked: float = 0.5
    stop_words: float = 0.1


def _is_side(name: str, attributes: str, in_main: bool) -> bool:
    if name in SIDE_TAGS or name == "header" and not in_main:
        return True
    return bool(attributes) and name not in ("body", "html", "main") and HIDDEN.search(attributes) is not None


def _side_words(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element has a side word, and one that no layout has."""
    if name in ("body", "html", "main"):
        return False, False
    found = strict = False
    for values in NAMES.findall(attributes):
        for value in "".join(values).split():
            parts = [part.lower() for part in NAME_PARTS.findall(value)]
            found |= not SIDE_WORDS.isdisjoint(parts)
            strict |= not NEVER_MAIN.isdisjoint(parts) and parts[0] not in LAYOUT_STARTS
    return found or name == "form", strict


def page_blocks(page: str) -> tuple[list[Block], list[Named]]:
    """The blocks of a page in order, with character references decoded and white space as single blanks.

    The elements with side words come in order too, after one that stands for the page.
    """
    named = [Named(0, False)]
    blocks: list[Block] = []
    words: list[str] = []
    # Open elements: name, within side matter, within an article, element with a side word, open elements by group.
    outside: tuple = ("", False, False, 0, {})
    stack: list[tuple] = []
    opened: dict[str, int] = {}
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(words).split()):
            inner = next((one[0] for one in reversed(stack) if one[0] in BLOCK_TAGS), "") if linked else ""
            blocks.append(Block(text, linked, *(stack[-1] if stack else outside)[1:4], inner in SENTENCE_TAGS))
        words.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            words.append(text)
            if opened.get("a"):
                linked += len(text.strip())

    def close(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop()[0]] -= 1

    while found := TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if name in BLOCK_TAGS:
            end_block()
        elif name == "br":
            words.append(" ")
        if closing:
            if opened.get(name):
                while stack[-1][0] != name:
                    close(len(stack) - 1)
                close(len(stack) - 1)
            continue
        for group in ("p" if name in ENDS_P else None, GROUPS.get(name)):
            if stack and group in stack[-1][4]:
                close(stack[-1][4][group])
        if name in RAW_TAGS:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID_TAGS and not SELF_CLOSED.search(attributes):
            _, side, main, around, near = stack[-1] if stack else outside
            main = main or name in MAIN_TAGS
            is_named, never_main = _side_words(name, attributes)
            if is_named:
                named.append(Named(around, never_main))
                around = len(named) - 1
            if name == "main":
                named[around].main = True
            if name in SCOPES:
                near = {k: v for k, v in near.items() if k not in SCOPES[name]}
            if name in GROUPS:
                near = {**near, GROUPS[name]: len(stack)}
            stack.append((name, side or _is_side(name, attributes, main), main, around, near))
            opened[name] = opened.get(name, 0) + 1
    add(page[at:])
    end_block()
    return blocks, named


def judge(block: Block, rules: BlockRules) -> bool | None:
    """First pass: True for article text, False for other text, None if the block alone does not tell."""
    linked = block.linked > rules.linked * len(block.text)
    if linked and not (block.main and block.sentence):
        return False
    if len(block.text) < rules.short and not linked:
        return None
    words = re.findall(r"\w+", block.text.lower())
    is_text = sum(w in STOP_WORDS for w in words) >= rules.stop_words * max(1, len(words))
    # A linked paragraph of an article is part of it if it reads as a sentence.
    return is_text and len(words) >= rules.sentence if linked else is_text or None


def _left_out(judged: list[tuple[Block, bool | None]], named: list[Named]) -> list[bool]:
    """Which elements with side words are side matter.

    One that holds the page's main element or most of its text is not, as its name tells of its layout. Readers'
    words, adverts and notices can be most of the text, so they are side matter unless there is no other.
    """
    size = [0] * len(named)
    for block, label in judged:
        size[block.named] += len(block.text) if label is not False else 0
    for i in range(len(named) - 1, 0, -1):
        size[named[i].outer] += size[i]
        named[named[i].outer].main |= named[i].main
    out = [False]
    for one, inside in zip(named[1:], size[1:], strict=True):
        rest = size[0] - inside
        out.append(out[one.outer] or not (one.main or inside > 0 and (rest == 0 if one.never_main else inside > rest)))
    return out


def main_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """The article of a page, its blocks joined by blanks.

    Blocks that the markup marks as side matter go first. If the page marks an article, text outside it goes
    too. If no block of the rest can be told for certain, all of it without mostly linked blocks is the article.
    """
    found, named = page_blocks(page)
    judged = [(b, judge(b, rules)) for b in found if not b.side]
    left_out = _left_out(judged, named)
    judged = [(b, label) for b, label in judged if not left_out[b.named]]
    if any(b.main for b, _ in judged):
        judged = [(b, label) for b, label in judged if b.main]
    blocks, labels = [b for b, _ in judged], [label for _, label in judged]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, k = [], 0
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            while k + 1 < len(decided) and decided[k + 1] < i:
                k += 1
            near = [j for j in decided[k : k + 2]]
            # The nearest decided block counts; of two as near, one in the article is enough.
            least = min((abs(i - j) for j in near), default=0)
            label = any(labels[j] for j in near if abs(i - j) == least) if any(labels[j] for j in decided) else True
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(page: Column, rules: BlockRules = BlockRules()) -> Column:
    """Main text of each page; null and empty pages give the empty text."""
    return text_udf(lambda pages: [main_text(p, rules) for p in pages], pa.string(), "string")(page)
