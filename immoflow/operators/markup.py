"""A tolerant HTML tree and the few selectors page extraction needs.

Runs inside ``mapInPandas`` tasks on the executors. It only builds a tree from Python's
standard ``html.parser`` and selects elements; all cleaning and typing of the selected
text happens afterwards in Spark expressions.

Loose markup is handled the way browsers do for the cases listing pages contain: void
elements never take children, an open ``li`` is closed by the next ``li`` of the same
list, an open ``p`` is closed by a block element, and an end tag without a matching open
element is ignored. Element text keeps its newlines, because spec rows are split on them.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block elements whose start closes an open paragraph.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol p pre section table ul".split()
)
LIST_ELEMENTS = frozenset(["ul", "ol"])


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def text(self) -> str:
        """All descendant text, concatenated in document order."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def find_all(self, tag: str, cls: str | None = None, id: str | None = None) -> list["Element"]:
        return [el for el in self.iter() if matches(el, tag, cls, id)]

    def find(self, tag: str, cls: str | None = None, id: str | None = None) -> "Element | None":
        for el in self.iter():
            if matches(el, tag, cls, id):
                return el
        return None


def matches(el: Element, tag: str, cls: str | None, id: str | None) -> bool:
    """Tag name match plus, optionally, a class and an id.

    A single class name matches any of the element's class tokens; a class string with
    spaces must equal the whole (space-normalised) class attribute.
    """
    if el.tag != tag:
        return False
    if id is not None and el.attrs.get("id") != id:
        return False
    if cls is not None:
        value = el.attrs.get("class")
        if value is None:
            return False
        tokens = value.split()
        if " " in cls.strip():
            return " ".join(tokens) == " ".join(cls.split())
        return cls in tokens
    return True


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_to(self, index: int):
        del self.stack[index:]

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    self._close_to(i)
                    break
                if t in LIST_ELEMENTS:
                    break
        elif tag in BLOCK_ELEMENTS and self.stack[-1].tag == "p":
            self.stack.pop()
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(markup: str) -> Element:
    """The document tree of ``markup``; truncated or broken markup still yields a tree."""
    builder = _Builder()
    try:
        builder.feed(markup)
        builder.close()
    except Exception:
        pass
    return builder.root
