"""Page parsing that runs inside Spark tasks.

Captured career-site pages are real-world HTML: unclosed ``p`` and ``li``
tags, void tags, markup inside scripts and pages cut off mid-way. Spark's
``xpath_*`` functions need well-formed XML, so each page is parsed here with
a regex tokenizer and a small tree builder that applies the HTML implied-end
rules that matter for text (``p``, ``li``, ``a``).

Only plain Python lives in this module, so it can be shipped to executors by
value (see :func:`jobfold.operators.extract.card_records`). Everything here
works on one page at a time; Spark partitions the pages.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

# Elements that never have children.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose contents are never visible text.
HIDDEN = frozenset(("script", "style", "template", "noscript", "head", "title"))
# Elements that start a new line in visible text.
LINE_BREAKING = frozenset("p li div h1 h2 h3 h4 h5 h6 br".split())
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p "
        "pre section summary table ul"
    ).split()
)
# Elements that stop the search for an open element to close.
SPECIAL = frozenset(
    (
        "address applet area article aside base blockquote body br button caption "
        "center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input li "
        "link main marquee menu meta nav noscript object ol p param pre script section "
        "select source style summary table tbody td template textarea tfoot th thead "
        "title tr track ul wbr"
    ).split()
)
SCOPE_STOP = frozenset("applet caption html table td th marquee object template".split())

_WS = re.compile(r"\s+")
_ABSOLUTE = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
_TAG_START = re.compile(r"<[A-Za-z/!?]")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.classes = tuple((attrs.get("class") or "").split())

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for node in stack[-1]:
                if isinstance(node, Element):
                    yield node
                    stack.append(iter(node.children))
                    break
            else:
                stack.pop()


class _TreeBuilder:
    def __init__(self):
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _pop_through(self, index):
        del self.stack[index:]

    def _find_open(self, tag, stops):
        for i in range(len(self.stack) - 1, 0, -1):
            node_tag = self.stack[i].tag
            if node_tag == tag:
                return i
            if node_tag in stops:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._find_open("p", SCOPE_STOP | {"button"})
            if i > 0:
                self._pop_through(i)
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                node_tag = self.stack[i].tag
                if node_tag == "li":
                    self._pop_through(i)
                    break
                if node_tag in SPECIAL and node_tag not in ("address", "div", "p"):
                    break
        elif tag == "a":
            i = self._find_open("a", SCOPE_STOP)
            if i > 0:
                self._pop_through(i)
        parent = self.stack[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in SPECIAL:
            i = self._find_open(tag, SCOPE_STOP)
            if i > 0:
                self._pop_through(i)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            node_tag = self.stack[i].tag
            if node_tag == tag:
                self._pop_through(i)
                return
            if node_tag in SPECIAL:
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# One markup token: comment, declaration or processing instruction, end tag,
# or start tag (attributes may hold '>' inside quotes). A '<' that starts
# none of these stays in the text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*>?"
    r"|</([A-Za-z][^\s/>]*)[^>]*>"
    r"|<([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_RAW_TEXT = ("script", "style")
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in _RAW_TEXT}


_REFERENCE = re.compile(r"&(?:([A-Za-z][A-Za-z0-9]*)([;=]?)|#[0-9xX][0-9A-Fa-f]*;?)")


def _attr_reference(m) -> str:
    """In an attribute, a name without ``;`` that runs on or meets ``=`` is plain text."""
    name, end = m.groups()
    if name and (end == "=" or name + (end or "") not in html5):
        return m.group()
    return unescape(m.group())


def _attrs(text):
    out = []
    for m in _ATTR.finditer(text):
        value = m.group(2)
        if value is not None:
            if value[:1] in ("'", '"') and value[-1:] == value[:1] and len(value) >= 2:
                value = value[1:-1]
            value = _REFERENCE.sub(_attr_reference, value)
        out.append((m.group(1).lower(), value))
    return out


def _feed(builder, html: str) -> None:
    pos, n = 0, len(html)
    while pos < n:
        m = _TOKEN.search(html, pos)
        if m is None:
            builder.handle_data(unescape(html[pos:]))
            return
        if m.start() > pos:
            builder.handle_data(unescape(html[pos:m.start()]))
        end_tag, start_tag = m.group(1), m.group(2)
        pos = m.end()
        if end_tag is not None:
            builder.handle_endtag(end_tag.lower())
        elif start_tag is not None:
            tag = start_tag.lower()
            raw = m.group(3)
            if raw.rstrip().endswith("/") and tag not in _RAW_TEXT:
                builder.handle_startendtag(tag, _attrs(raw.rstrip()[:-1]))
                continue
            builder.handle_starttag(tag, _attrs(raw))
            if tag in _RAW_TEXT:
                close = _RAW_END[tag].search(html, pos)
                stop = close.start() if close else n
                if stop > pos:
                    builder.handle_data(html[pos:stop])
                if close:
                    builder.handle_endtag(tag)
                pos = close.end() if close else n


def parse(html: str) -> Element:
    """Parse a page into a tree; a page cut short keeps what it holds."""
    builder = _TreeBuilder()
    cut = html.rfind("<")
    if cut > html.rfind(">") and _TAG_START.match(html, cut):
        # The page ends inside a tag: a browser drops that tag at end of input.
        html = html[:cut]
    _feed(builder, html)
    return builder.root


def _text_parts(el, out, breaks):
    # A stack of its own: broken pages nest deeper than Python may call.
    waiting = list(reversed(el.children))
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            out.append(node)
        elif node.tag not in HIDDEN:
            block = node.tag in LINE_BREAKING
            if block:
                out.append(breaks)
                waiting.append(breaks)
            waiting.extend(reversed(node.children))


def inline_text(el) -> str | None:
    """Visible text with whitespace runs collapsed to one space, trimmed."""
    if el is None:
        return None
    out = []
    _text_parts(el, out, " ")
    return _WS.sub(" ", "".join(out)).strip()


def block_text(el) -> str | None:
    """Visible text where block elements start lines; empty lines dropped."""
    if el is None:
        return None
    out = []
    _text_parts(el, out, "\x00")
    lines = (_WS.sub(" ", line).strip() for line in "".join(out).split("\x00"))
    return "\n".join(line for line in lines if line)


def by_class(el, token, tag=None):
    """All descendants carrying a whole class token, in document order."""
    return [
        n for n in el.iter()
        if token in n.classes and (tag is None or n.tag == tag)
    ]


def first_by_class(el, token, tag=None):
    for n in el.iter():
        if token in n.classes and (tag is None or n.tag == tag):
            return n
    return None


def first_by_tag(el, tag):
    for n in el.iter():
        if n.tag == tag:
            return n
    return None


def first_in(el, outer_token, inner_token):
    """First ``.inner`` that has an ``.outer`` ancestor (CSS descendant)."""
    for n in el.iter():
        if inner_token in n.classes:
            p = n.parent
            while p is not None:
                if outer_token in p.classes:
                    return n
                p = p.parent
    return None


_STEP = re.compile(r"([a-zA-Z0-9]+)(?:\[(\d+)\])?")


def first_by_path(root, path):
    """First element matched by an absolute path such as ``/html/body/div[2]``.

    Indexes are one-based among same-tag element children; a step without an
    index matches every such child.
    """
    nodes = [root]
    for step in path.strip("/").split("/"):
        m = _STEP.fullmatch(step)
        tag, idx = m.group(1), m.group(2)
        nxt = []
        for node in nodes:
            same = [c for c in node.children if isinstance(c, Element) and c.tag == tag]
            if idx is None:
                nxt.extend(same)
            elif int(idx) <= len(same):
                nxt.append(same[int(idx) - 1])
        nodes = nxt
        if not nodes:
            return None
    return nodes[0]


def resolve(page_url, href):
    """RFC 3986 reference resolution; absolute hrefs are kept unchanged, and broken ones give None."""
    if href is None:
        return None
    if _ABSOLUTE.match(href):
        return href
    if page_url is None:
        return href
    if href == "":
        return page_url.split("#", 1)[0]
    try:
        return urljoin(page_url, href)
    except ValueError:
        # Such as "//[x", or a relative href on a page whose own address is like that.
        return None


# Listing layouts. A field spec is (field, how, argument):
#   own_href        - the card element's own href
#   href_of_tag     - href of the first descendant with that tag
#   href_of_class   - href of the first descendant with that class token
#   class_text      - text of the first descendant with that class token
#   nth_class_text  - text of the n-th (zero-based) descendant with the class
#   nested_text     - text of the first .inner inside the first .outer
# ``required`` lists the fields a good card must have, in layout order.
LISTING_LAYOUTS = {
    "vk": {
        "container": None,
        "card": ("class", "result-item", "a"),
        "fields": [
            ("link", "own_href", None),
            ("name", "class_text", "title-block"),
            ("location", "class_text", "result-item-place"),
            ("company", "class_text", "result-item-unit"),
        ],
        "required": ["link", "name", "location", "company"],
    },
    "sber": {
        "container": None,
        "card": ("class_substring", "styled__Card-sc-192d1yv-1", "div"),
        "fields": [
            ("link", "href_of_tag", "a"),
            ("name", "nth_class_text", ("Text-sc-36c35j-0", 0)),
            ("location", "nth_class_text", ("Text-sc-36c35j-0", 2)),
            ("company", "nth_class_text", ("Text-sc-36c35j-0", 3)),
            ("date_text", "nth_class_text", ("Text-sc-36c35j-0", 4)),
        ],
        "required": ["link", "name", "location", "company", "date_text"],
    },
    "tinkoff": {
        "container": None,
        "card": ("class", "eM3bvP", None),
        "fields": [
            ("link", "href_of_tag", "a"),
            ("name", "nth_class_text", ("gM3bvP", 0)),
            ("level", "nth_class_text", ("gM3bvP", 1)),
            ("location", "nth_class_text", ("gM3bvP", 2)),
        ],
        "required": ["link", "name", "level", "location"],
    },
    "yandex": {
        "container": "lc-jobs-vacancies-list",
        "card": ("class", "lc-jobs-vacancy-card", None),
        "fields": [
            ("link", "href_of_class", "lc-jobs-vacancy-card__link"),
            ("name", "nested_text", ("lc-jobs-vacancy-card__link", "lc-styled-text__text")),
            ("company", "class_text", "lc-styled-text"),
        ],
        "required": ["link", "company"],
    },
}

# Detail layouts: where the description and the extra yandex fields live.
DETAIL_LAYOUTS = {
    "vk": {"description": ("class", "section")},
    "sber": {"description": ("path", "/html/body/div[1]/div/div[2]/div[3]/div/div/div[3]/div[3]")},
    "tinkoff": {"description": ("class", "dyzaXu")},
    "yandex": {
        "description": ("class", "lc-jobs-vacancy-mvp__description"),
        "tags": ("class", "lc-jobs-tags-block"),
        "name": ("nested", ("lc-jobs-content-header", "lc-styled-text__text")),
    },
}

CARD_FIELDS = ("link", "name", "location", "level", "company", "date_text")


def _cards(root, spec):
    how, arg, tag = spec
    if how == "class":
        return by_class(root, arg, tag)
    return [
        n for n in root.iter()
        if (tag is None or n.tag == tag) and arg in n.attrs.get("class", "")
    ]


def _field(card, how, arg):
    """Return (present, href_or_text)."""
    if how == "own_href":
        href = card.attrs.get("href")
        return href is not None, href
    if how in ("href_of_tag", "href_of_class"):
        el = first_by_tag(card, arg) if how == "href_of_tag" else first_by_class(card, arg)
        href = None if el is None else el.attrs.get("href")
        return href is not None, href
    if how == "class_text":
        el = first_by_class(card, arg)
    elif how == "nth_class_text":
        matches = by_class(card, arg[0])
        el = matches[arg[1]] if len(matches) > arg[1] else None
    else:
        el = first_in(card, arg[0], arg[1])
    return el is not None, inline_text(el)


def extract_cards(source, page_url, html):
    """Cards of one listing page.

    Yields dicts with ``card_pos``, ``href``, the card fields, ``reason`` and
    ``field``. A page-level problem yields one row with ``card_pos`` None.
    Good cards have ``reason`` None.
    """
    layout = LISTING_LAYOUTS.get(source)
    if html is None:
        yield {"card_pos": None, "reason": "no_html", "field": None}
        return
    if layout is None:
        yield {"card_pos": None, "reason": "unknown_layout", "field": None}
        return
    root = parse(html)
    scope = root
    if layout["container"] is not None:
        scope = first_by_class(root, layout["container"])
        if scope is None:
            yield {"card_pos": None, "reason": "no_container", "field": None}
            return
    for pos, card in enumerate(_cards(scope, layout["card"])):
        row = {"card_pos": pos, "reason": None, "field": None, "href": None}
        missing = None
        for name, how, arg in layout["fields"]:
            present, value = _field(card, how, arg)
            if name == "link":
                row["href"] = value
                value = resolve(page_url, value)
                present = value is not None
            row[name] = value
            if not present and missing is None and name in layout["required"]:
                missing = name
        if missing is not None:
            row["reason"] = "missing_field"
            row["field"] = missing
        yield row


def _locate(root, how, arg):
    if how == "class":
        return first_by_class(root, arg)
    if how == "path":
        return first_by_path(root, arg)
    return first_in(root, arg[0], arg[1])


def extract_detail(source, html):
    """Description (block text, ';' removed), and yandex tags and name."""
    out = {"description": None, "tags": None, "name": None}
    layout = DETAIL_LAYOUTS.get(source)
    if html is None or layout is None:
        return out
    root = parse(html)
    for key, (how, arg) in layout.items():
        el = _locate(root, how, arg)
        if key == "description":
            text = block_text(el)
            out[key] = None if text is None else text.replace(";", "")
        else:
            out[key] = inline_text(el)
    return out
