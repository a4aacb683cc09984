"""Lenient HTML tokenizer that emits tags and text runs annotated with their structural context."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as text.
NON_RENDERED_TAG_PATTERN = "script|style|title|textarea|template|noscript|iframe|svg"
# Elements that hold boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
# Keywords in class, id and role values that indicate adverts, notices or user comments.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
NOTICE_WORDS = frozenset(
    """breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    discussion modal newsletter notice pagination popup replies subscribe""".split()
)
# Page regions. These also appear in the names of layout containers that enclose the article.
LAYOUT_WORDS = frozenset(
    "banner footer masthead menu nav navbar navigation sidebar toolbar topbar".split()
)
# Keywords that label article content about as often as they label boilerplate.
AMBIGUOUS_WORDS = frozenset("related share social widget".split())
BOILERPLATE_WORDS = ADVERT_WORDS | NOTICE_WORDS | LAYOUT_WORDS | AMBIGUOUS_WORDS
# Generic suffixes that do not change the meaning of a name.
FILLER_WORDS = frozenset(
    """area bar block body bottom box container content form inner item list section slot text
    thread top unit widget wrap wrapper""".split()
)
# Elements and attribute keywords that indicate an article wrapper.
WRAPPER_TAGS = frozenset(("article", "main"))
WRAPPER_WORDS = frozenset("article content entry main post story".split())

_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({NON_RENDERED_TAG_PATTERN})(?=[\s>])[^>]*+(?<!/)(?:>.*?(?:</\1\s*>|\Z)|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAMING_ATTR_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_MAIN_CONTENT_RE = re.compile(
    r"""(?:^|\s)(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articlebody)\b"""
)
_STATE_CLASS_RE = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S+")
_HIDDEN_RE = re.compile(r"""\shidden(?:=\S*)?\s*(?:$|\s[\w-]+=)|display\s*:\s*none""")
# Elements that are implicitly closed by their next sibling.
_SIBLING_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}


class Token(NamedTuple):
    """A tag, or a run of ``text`` between tags.

    A *box* is an element that looks like boilerplate. ``zone`` is 'open' outside all boxes.
    Otherwise it is the innermost box's label: 'furniture' if matched by element type, or the
    keyword matched in its name, with a '?' suffix if the match is uncertain. ``box`` is that box's
    id, and ``is_inset`` is true if it is nested in an article wrapper. ``kind`` is a tag label such
    as '<p>', or for text, the category of the enclosing element. ``in_article`` is true inside an
    article element.
    """

    zone: str
    kind: str
    text: str | None
    ends_block: bool
    in_article: bool
    box: int
    is_inset: bool


class _Element(NamedTuple):
    name: str = ""
    zone: str = "open"
    box: int = 0
    is_inset: bool = False
    text_kind: str = "loose"
    in_wrapper: bool = False
    in_article: bool = False
    # Whether an enclosing form is the only reason the element's zone is not 'open'.
    only_in_form: bool = False


def scan(page: str) -> Iterator[Token]:
    """Tokenize an HTML page in linear time, tolerating unbalanced tags."""
    stack = [_Element()]
    open_tag_counts = Counter()
    position = 0
    follows_link = seen_article = False
    for match in _MARKUP_RE.finditer(page):
        if match.start() > position:
            yield _make_text_token(
                page[position : match.start()], stack[-1], follows_link
            )
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            element = _close_element(stack, open_tag_counts, tag)
        else:
            current_tag = stack[-1].name
            if (
                current_tag in _SIBLING_TAGS.get(tag, ())
                or current_tag == "p"
                and tag in BLOCK_TAGS
                and tag != "br"
            ):
                _close_element(stack, open_tag_counts, current_tag)
            element = _open_element(stack[-1], tag, attributes, position, seen_article)
        follows_link = is_end_tag and tag == "a"
        seen_article = seen_article or element.in_article
        zone_and_kind = element.zone, _classify_tag(tag, element.text_kind)
        context = stack[-1].in_article, element.box, element.is_inset
        yield Token(*zone_and_kind, None, tag in BLOCK_TAGS, *context)
        if not is_end_tag and tag not in VOID_TAGS and not _is_self_closing(attributes):
            stack.append(element)
            open_tag_counts[tag] += 1
    if position < len(page):
        yield _make_text_token(page[position:], stack[-1], follows_link)


def _make_text_token(raw_text: str, element: _Element, follows_link: bool) -> Token:
    try:
        text = html.unescape(raw_text)
    except ValueError:
        # A numeric character reference with thousands of digits cannot be decoded; keep the raw text.
        text = raw_text
    # Treat separators between menu links, such as bars and dots, as link text rather than content.
    kind = "link" if follows_link and not re.search(r"\w", text) else element.text_kind
    return Token(
        element.zone,
        kind,
        text,
        False,
        element.in_article,
        element.box,
        element.is_inset,
    )


def _classify_tag(tag: str, text_kind: str) -> str:
    if tag == "a":
        return {"citation": "<citation>", "heading": "<inline>"}.get(text_kind, "<a>")
    return f"<{tag}>" if tag in BLOCK_TAGS or tag == "img" else "<inline>"


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _close_element(
    stack: list[_Element], open_tag_counts: Counter, tag: str
) -> _Element:
    """Close the innermost open element with the given tag, along with any unclosed descendants."""
    element = stack[-1]
    while open_tag_counts[tag]:
        element = stack.pop()
        open_tag_counts[element.name] -= 1
        if element.name == tag:
            break
    return element


def _open_element(
    parent: _Element, tag: str, attributes: str, element_id: int, seen_article: bool
) -> _Element:
    tokenized_names, is_hidden, is_main = [], False, tag == "main"
    if attributes and tag not in ("html", "body"):
        attributes = attributes.lower()
        attr_values = _STATE_CLASS_RE.sub(
            "", " ".join(_NAMING_ATTR_RE.findall(attributes))
        )
        tokenized_names = [re.findall("[a-z]+", value) for value in attr_values.split()]
        is_hidden = _HIDDEN_RE.search(attributes)
        is_main = is_main or _MAIN_CONTENT_RE.search(attributes)
    words = {word for name_words in tokenized_names for word in name_words}

    # A header inside an article holds its headline; any other header is site boilerplate.
    if tag == "header" or "header" in words:
        is_boilerplate = not parent.in_wrapper
    else:
        is_boilerplate = tag in BOILERPLATE_TAGS
    label = (
        "furniture"
        if is_boilerplate or is_hidden
        else _mark(parent, tag, tokenized_names)
    )
    is_confident = label and not label.endswith("?")
    zone = parent.zone
    box = parent.box
    is_inset = parent.is_inset
    is_undecided = zone == "open" or zone.endswith("?")
    only_in_form = (
        is_undecided if tag == "form" else parent.only_in_form and not is_confident
    )
    is_first_article = tag == "article" and not is_confident and not seen_article
    if is_main and not is_hidden or is_first_article and (is_undecided or only_in_form):
        # Some sites wrap the whole page in a form, or in a layout container named after its sidebar.
        zone = "open"
        box = 0
        is_inset = False
        only_in_form = False
    elif label and is_undecided:
        zone = label
        box = element_id
        is_inset = parent.in_wrapper

    is_open_zone = zone == "open"
    return _Element(
        tag,
        zone,
        box,
        is_inset,
        _classify_text(tag, parent.text_kind),
        parent.in_wrapper
        or is_open_zone
        and (tag in WRAPPER_TAGS or bool(words & WRAPPER_WORDS)),
        parent.in_article or is_open_zone and tag == "article",
        only_in_form,
    )


def _mark(parent: _Element, tag: str, tokenized_names: list[list[str]]) -> str | None:
    """Return the boilerplate keyword in an element's names, preferring a confident match.

    Uncertain matches get a '?' suffix. A name is classified by its head word, the last word that
    is not a filler: 'post-comments' is a confident match for comments, but 'comments-open' is not.
    """
    keywords = BOILERPLATE_WORDS
    uncertain_match = None
    if tag not in BLOCK_TAGS and parent.text_kind not in ("loose", "link"):
        keywords = ADVERT_WORDS
    elif tag == "section" and parent.in_wrapper:
        # Sections of a paper are named after their headings, so "discussion" is content here.
        keywords = BOILERPLATE_WORDS - {"discussion"}
    for words in tokenized_names:
        is_last = is_head_word = True
        for word in reversed(words):
            if word in keywords:
                if (
                    is_last
                    if word in LAYOUT_WORDS
                    else is_head_word and word not in AMBIGUOUS_WORDS
                ):
                    return word
                uncertain_match = f"{word}?"
            is_last = False
            is_head_word = is_head_word and word in FILLER_WORDS
    return uncertain_match


def _classify_text(tag: str, parent_kind: str) -> str:
    if parent_kind in ("link", "citation"):
        return parent_kind
    if tag == "a":
        return {"paragraph": "citation", "heading": "heading"}.get(parent_kind, "link")
    if tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return "heading"
    if tag in ("p", "blockquote", "pre", "code"):
        return "paragraph"
    return "item" if tag in _SIBLING_TAGS else parent_kind
