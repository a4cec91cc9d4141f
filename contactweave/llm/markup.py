"""Strip markup from possibly malformed HTML, producing one line of text per block."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML tags grouped by their role in the page layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5
    h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_TAGS_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr
    header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Leading headings that mark their parent element as boilerplate.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""[\W\d]*(?:(?:readers?'?\ )?comments?|replies|responses|leave\ a\ (?:comment|reply)|advertisement|sponsored
    |(?:related|recommended|popular)\ (?:articles|links|posts|stories)|newsletter|share\ this)[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
_BOILERPLATE_HEADING_MAX_CHARS = 24

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S+))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*|\d\w*")
# Modifier classes such as "has-sidebar" or "tag-social" describe the content rather than the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_]\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_CHAR_PATTERN = re.compile(r"\w")
_LINK_DENSITY_THRESHOLD = 0.8
_WHOLE_PAGE_RATIO = 0.9


class Line(NamedTuple):
    """The text of one block. ``weight`` is its length excluding link text.

    ``box`` identifies the container shared by lines in the same layout column, and ``frame`` is its parent container.
    """

    text: str
    weight: int
    box: object = None
    tag: str = ""
    in_article: bool = False
    frame: object = None


class _Element:
    def __init__(self, name: str, attributes: str, parent: "_Element | None"):
        self.name, self.parent = name, parent
        self.attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.in_article = name == "article" or bool(parent and parent.in_article)
        self.in_content = name in ("article", "main") or bool(
            parent and parent.in_content
        )
        self.in_code = name in ("code", "pre") or bool(parent and parent.in_code)
        self.characters = 0
        self.has_blocks = self.opens_as_furniture = False
        self.has_headline = name == "h1"
        self.has_main = name == "main"

    def is_furniture(self, page_char_count: int) -> bool:
        if self.has_main or self.name in ("html", "body"):
            return False
        # Keep the article's own header, or a wrapper around the whole article, regardless of its class or id.
        if self.has_headline and (
            self.in_content
            or 2 * self.characters > page_char_count
            and self.name != "header"
        ):
            return False
        if (
            self.name == "form"
            and self.has_blocks
            and self.characters > _WHOLE_PAGE_RATIO * page_char_count
        ):
            return False
        # Per the HTML standard, a nested article represents a comment on the outer one.
        if (
            self.name in _BOILERPLATE_TAGS
            or self.opens_as_furniture
            or self.name == "article"
            and self.parent.in_article
        ):
            return True
        if not self.attributes:
            return False
        if "hidden" in self.attributes or _HIDDEN_STYLE_PATTERN.search(
            self.attributes.get("style", "")
        ):
            return True
        # Avoid false positives: heading and link ids repeat their text, and classes in code are syntax highlighting.
        if self.in_code or self.name[1:].isdigit():
            return False
        attr_names = ("class", "id", "role") if self.name in _BLOCK_TAGS else ("class",)
        attr_text = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(self.attributes.get(key, "") for key in attr_names)
        )
        return not _BOILERPLATE_KEYWORDS.isdisjoint(
            part.lower() for part in _NAME_PART_PATTERN.findall(attr_text)
        )

    def box(self, parent_container: object) -> object:
        """Return the container key. Everything in an article shares one key; elsewhere, similar siblings do."""
        if (
            self.name not in _CONTAINER_TAGS
            or self.parent.in_article
            or self.name == "td"
            and not self.has_blocks
        ):
            return parent_container
        if self.name == "body":
            return None
        css_class = self.attributes.get("class")
        if self.name in ("div", "section") and (
            css_class or self.name == "section" or not self.has_blocks
        ):
            return self.parent, self.name, css_class, self.has_blocks
        return self


def strip_markup(page: str) -> tuple[str, list[Line]]:
    """Return the page's title and text lines, excluding scripts, styles and boilerplate elements."""
    title, root, events = _parse_html(page)
    return title, [line for line in _lines(root, events) if line.text]


def _parse_html(page: str) -> tuple[str, _Element, list["_Element | str"]]:
    """Return the title, the root element, and the text and element events in document order.

    Each element is emitted twice: once when it opens and once when it closes.
    """
    root = _Element("", "", None)
    title, last_text, events, stack, open_tag_counts, pos = (
        "",
        "",
        [],
        [root],
        Counter(),
        0,
    )

    def close_element(name: str) -> None:
        while True:
            element, parent = stack.pop(), stack[-1]
            events.append(element)
            open_tag_counts[element.name] -= 1
            if element.name in SUBHEADING_TAGS and not parent.characters:
                is_short = 0 < element.characters <= _BOILERPLATE_HEADING_MAX_CHARS
                parent.opens_as_furniture = is_short and bool(
                    _BOILERPLATE_HEADING_PATTERN.fullmatch(last_text)
                )
            parent.characters += element.characters
            parent.has_blocks |= element.has_blocks or element.name in _BLOCK_TAGS
            parent.has_headline |= element.has_headline
            parent.has_main |= element.has_main
            if element.name == name:
                return

    def add_text(text: str) -> None:
        nonlocal last_text
        if text:
            events.append(html.unescape(text))
        if stripped := text.strip():
            stack[-1].characters += len(stripped)
            last_text = stripped

    for tag in _MARKUP_PATTERN.finditer(page):
        add_text(page[pos : tag.start()])
        pos, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            if not title and (tag["raw"] or "").lower() == "title":
                title = " ".join(html.unescape(tag["content"]).split())
        elif not tag["slash"]:
            if name in _BLOCK_TAGS and open_tag_counts["p"]:
                close_element("p")
            if name in _TAGS_CLOSED_BY_SIBLING and stack[-1].name == name:
                close_element(name)
            stack.append(_Element(name, tag["attributes"], stack[-1]))
            events.append(stack[-1])
            open_tag_counts[name] += 1
            if name in _VOID_TAGS or name != "a" and tag["attributes"].endswith("/"):
                close_element(name)
        elif open_tag_counts[name]:
            close_element(name)
    add_text(page[pos:])
    while len(stack) > 1:
        close_element(stack[-1].name)
    return title, root, events


def _lines(root: _Element, events: list["_Element | str"]) -> Iterator[Line]:
    """Yield lines, splitting at block boundaries and consecutive ``br`` tags. A single ``br`` becomes a space."""
    block_stack = [(root, None, None)]
    open_elements = set()
    text_parts = []
    non_link_parts = []
    link_depth = 0
    after_break = False
    skipped_element = None

    def flush_line() -> Line:
        block, container, parent_container = block_stack[-1]
        text = " ".join("".join(text_parts).split())
        counted_text = " ".join("".join(non_link_parts).split())
        text_parts.clear()
        non_link_parts.clear()
        if block.in_article and block.name not in ("li", "div"):
            counted_text = text
        elif counted_text != text and (
            len(counted_text) < (1 - _LINK_DENSITY_THRESHOLD) * len(text)
            or not _WORD_CHAR_PATTERN.search(counted_text)
        ):
            counted_text = ""
        return Line(
            text,
            len(counted_text),
            container,
            block.name,
            block.in_article,
            parent_container,
        )

    for event in events:
        if skipped_element:
            skipped_element = None if event is skipped_element else skipped_element
        elif isinstance(event, str):
            text_parts.append(event)
            non_link_parts.append(" " if link_depth else event)
            after_break = after_break and event.isspace()
        elif event in open_elements:
            open_elements.remove(event)
            link_depth -= event.name == "a" and "href" in event.attributes
            if event.name in _BLOCK_TAGS:
                yield flush_line()
                block_stack.pop()
        else:
            if event.name in _BLOCK_TAGS or event.name == "br" and after_break:
                yield flush_line()
            if event.is_furniture(root.characters):
                skipped_element = event
                continue
            open_elements.add(event)
            link_depth += event.name == "a" and "href" in event.attributes
            if event.name in _BLOCK_TAGS:
                _, current_container, parent_container = block_stack[-1]
                container = event.box(current_container)
                block_stack.append(
                    (
                        event,
                        container,
                        (
                            parent_container
                            if container is current_container
                            else current_container
                        ),
                    )
                )
            elif event.name == "br":
                text_parts.append(" ")
                non_link_parts.append(" ")
                after_break = True
    yield flush_line()
