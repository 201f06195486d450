"""A small element tree for captured HTML pages.

Spark's XPath functions need well-formed XML and fail on ordinary HTML
(an unclosed ``<br>`` is enough), so page fields are read from this tree
inside an Arrow-batched ``mapInArrow`` task. The tree follows HTML habits
where captured pages rely on them: void elements never hold children, a new
``tr``/``td``/``th``/``option`` closes an open sibling of the same family, an
end tag closes every unclosed element opened after its match, and a stray
end tag is ignored. Whatever is open at the end of the text ends there.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_right
from html import unescape

VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                  "meta", "param", "source", "track", "wbr"})

# A start tag of the key closes the outermost open element named in the value,
# as long as no element named in the stop set lies between them.
_ROW_PARTS = {"tr", "td", "th"}
_IMPLIED_CLOSE = {
    "tbody": ({"thead", "tbody", "tfoot", *_ROW_PARTS}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", *_ROW_PARTS}, {"table"}),
    "tr": (_ROW_PARTS, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
}


class Node:
    __slots__ = ("tag", "attrs", "children", "kids", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.kids: list = []
        self.parent = parent

    # -- traversal -------------------------------------------------------
    def elements(self):
        """Child elements, in order."""
        return self.kids

    def iter(self):
        """Every descendant element in document order (self excluded)."""
        out = []
        stack = self.kids[::-1]
        while stack:
            node = stack.pop()
            out.append(node)
            if node.kids:
                stack.extend(node.kids[::-1])
        return out

    def find_all(self, pred):
        return [n for n in self.iter() if pred(n)]

    def find(self, pred):
        for n in self.iter():
            if pred(n):
                return n
        return None

    def child_path(self, steps):
        """Nodes reached by a relative child path such as td[3]/div/span.

        ``steps`` is a list of (tag, position) pairs; position is 1-based
        among same-tag children, or None for all of them. The result is in
        document order, like an XPath location path.
        """
        current = [self]
        for tag, pos in steps:
            nxt = []
            for node in current:
                same = [c for c in node.elements() if c.tag == tag]
                if pos is None:
                    nxt.extend(same)
                elif 0 < pos <= len(same):
                    nxt.append(same[pos - 1])
            current = nxt
        return current

    # -- content ---------------------------------------------------------
    def texts(self):
        """Direct text children."""
        return [c for c in self.children if isinstance(c, str)]

    def first_text(self):
        t = self.texts()
        return t[0] if t else None

    def text(self) -> str:
        """All text below the element, concatenated in document order."""
        out = []
        stack = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(out)

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names) -> bool:
        cls = self.classes()
        return all(n in cls for n in names)


# One pass over the markup: comments, declarations, end tags, start tags and
# text. Every token takes the text it has looked at, whole or cut off, so that
# no part of a damaged page is read again. A quote opens a value only right after
# an equals sign and with a partner, and is an ordinary character elsewhere. A start tag cut off by the end of the page is dropped.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|</\s*+([a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)"
    r"|<([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(>|\Z)"
    r"|[^<]++|<",
    re.S)
_ATTR = re.compile(r"""([^\s=/>"'][^\s=/>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_END = {tag: re.compile(rf"</\s*+{tag}\s*+>", re.I) for tag in ("script", "style")}


_ATTR_CACHE: dict[str, dict[str, str]] = {}
_ATTR_CACHE_LIMIT = 8192


def _attrs(text: str) -> dict[str, str]:
    """Attributes of a start tag; pages repeat the same attribute text often,
    so parsed maps are kept in a bounded cache and shared (nodes never change
    them)."""
    hit = _ATTR_CACHE.get(text)
    if hit is not None:
        return hit
    if len(_ATTR_CACHE) >= _ATTR_CACHE_LIMIT:
        _ATTR_CACHE.clear()
    out: dict[str, str] = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in out:
            continue
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4) or ""
        out[name] = unescape(value) if "&" in value else value
    _ATTR_CACHE[text] = out
    return out


class _Builder:
    def __init__(self):
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.open: dict[str, list[int]] = {}  # places in the stack by tag
        self.text: list[str] = []  # text since the last tag

    def feed(self, text: str) -> None:
        at = 0
        while token := _TOKEN.match(text, at):
            at = token.end()
            if token[1]:
                self.end(token[1].lower())
            elif token[2]:
                if token[4]:
                    at = self.start_tag(token[2].lower(), (token[3] or "").rstrip(), text, at)
            elif token[0][0] != "<" or len(token[0]) == 1:
                self.text.append(unescape(token[0]) if "&" in token[0] else token[0])
        self.flush()

    def start_tag(self, tag: str, raw: str, text: str, at: int) -> int:
        """Open an element; returns where the scan goes on."""
        self.start(tag, _attrs(raw.rstrip("/")) if raw.strip("/ ") else {})
        if tag in _RAW_END:
            close = _RAW_END[tag].search(text, at)
            self.text.append(text[at:close.start() if close else len(text)])
            self.end(tag)
            return close.end() if close else len(text)
        if raw.endswith("/") and tag not in VOID:
            self.end(tag)
        return at

    def start(self, tag: str, attr_map: dict[str, str]) -> None:
        self.flush()
        if tag in _IMPLIED_CLOSE:
            closes, stops = _IMPLIED_CLOSE[tag]
            stop = max((self.open[name][-1] for name in stops if self.open.get(name)), default=0)
            inside = [places[bisect(places, stop)] for name in closes
                      if (places := self.open.get(name)) and places[-1] > stop]
            if inside:
                self.close(min(inside))
        parent = self.stack[-1]
        node = Node(tag, attr_map, parent)
        parent.children.append(node)
        parent.kids.append(node)
        if tag not in VOID:
            self.open.setdefault(tag, []).append(len(self.stack))
            self.stack.append(node)

    def end(self, tag: str) -> None:
        self.flush()
        if self.open.get(tag):
            self.close(self.open[tag][-1])

    def close(self, level: int) -> None:
        """Close every open element from ``level`` of the stack on."""
        for node in self.stack[level:]:
            self.open[node.tag].pop()
        del self.stack[level:]

    def flush(self) -> None:
        """Hang the text read so far on the open element."""
        data = "".join(self.text)
        self.text.clear()
        if data:
            kids = self.stack[-1].children
            if kids and isinstance(kids[-1], str):
                kids[-1] += data
            else:
                kids.append(data)


def parse_html(text: str) -> Node:
    """Build the element tree of a page, however malformed its markup is."""
    builder = _Builder()
    builder.feed(text)
    return builder.root


class Page:
    """The elements of a page in document order, as plain lists.

    Millions of pages are read this way: an element is a number, and its descendants
    are the numbers from the next one up to its end. Element 0 is the document. Each text
    has the element it hangs on and the number of elements that started before it.
    """
    __slots__ = ("tags", "attrs", "parents", "ends", "texts", "owners", "before")

    def __init__(self):
        self.tags: list[str] = ["#document"]
        self.attrs: list[dict[str, str]] = [{}]
        self.parents: list[int] = [-1]
        self.ends: list[int] = [1]  # the number after the last descendant
        self.texts: list[str] = []
        self.owners: list[int] = []
        self.before: list[int] = []

    def children(self, of: int, tag: str) -> list[int]:
        tags, ends, found = self.tags, self.ends, []
        end, of = ends[of], of + 1
        while of < end:
            if tags[of] == tag:
                found.append(of)
            of = ends[of]
        return found

    def child_path(self, of: int, steps) -> list[int]:
        """Elements reached by a relative child path, as in ``Node.child_path``."""
        current = [of]
        for tag, pos in steps:
            found = []
            for one in current:
                same = self.children(one, tag)
                found += same if pos is None else same[pos - 1:pos]
            current = found
        return current

    def named(self, tag: str) -> list[int]:
        """Every element with this tag."""
        tags, found, at = self.tags, [], -1
        for _ in range(tags.count(tag)):
            at = tags.index(tag, at + 1)
            found.append(at)
        return found

    def text(self, of: int) -> str:
        """All text below the element."""
        end = self.ends[of]
        if end == of + 1:  # no elements inside, so one text at most
            at = bisect_right(self.before, of)
            return self.texts[at] if at < len(self.owners) and self.owners[at] == of else ""
        return "".join([self.texts[i] for i in self._from(of, end) if of <= self.owners[i] < end])

    def own_texts(self, of: int) -> list[str]:
        """Text directly in the element."""
        return [self.texts[i] for i in self._from(of, self.ends[of]) if self.owners[i] == of]

    def _from(self, of: int, end: int) -> range:
        return range(bisect_right(self.before, of), bisect_right(self.before, end))

    def has_classes(self, of: int, *names: str) -> bool:
        said = self.attrs[of].get("class")
        if not said or names[0] not in said:
            return False
        classes = said.split()
        return all(name in classes for name in names)


_VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
_SKIP, _END, _LEAF, _OPEN = range(4)
_DEEP = 64

_TAG_CACHE: dict[str, tuple] = {}


def _plain_tag(tag: str) -> tuple | None:
    """What a tag does, its name and attributes, from the text after its ``<``.

    None where that depends on the text around it: scripts, stray brackets, open quotes.
    """
    token = _TOKEN.fullmatch("<" + tag)
    if token is None or tag.startswith("!--") and not (tag.endswith("-->") and len(tag) > 5):
        return None
    if token[1]:
        found = _END, token[1].lower(), None
    elif token[2]:
        name, raw = token[2].lower(), (token[3] or "").rstrip()
        left = _VALUE.sub("", raw) if "=" in raw else ""
        if name in _RAW_END or "=" in left and ('"' in left or "'" in left):
            return None
        leaf = name in VOID or raw.endswith("/")
        found = _LEAF if leaf else _OPEN, name, _attrs(raw.rstrip("/")) if raw.strip("/ ") else {}
    elif tag[0] in "!?":
        found = _SKIP, None, None
    else:
        return None
    if len(_TAG_CACHE) >= _ATTR_CACHE_LIMIT:
        _TAG_CACHE.clear()
    _TAG_CACHE[tag] = found
    return found


def _close(stack: list[int], level: int, ends: list[int], count: int) -> None:
    """End every open element from ``level`` of the stack on."""
    for element in stack[level:]:
        ends[element] = count
    del stack[level:]


# Stands for "</" while a page is taken apart.
_ENDS = "\0"
_PIECE_CACHE: dict[str, tuple] = {}
_PIECE_LENGTH = 256  # longer ones are not kept


def _plain_piece(piece: str) -> tuple | None:
    """What a start tag does, with the text and the end tags up to the next start tag.

    Gives what the tag does, its name and attributes, the text of an element that ends at
    once, the text after it, and each further end tag with the text that follows it. None
    where a tag depends on the text around it.
    """
    parts = piece.split(_ENDS)
    read = []
    for slash, part in zip(["", *["/"] * (len(parts) - 1)], parts):
        cut = part.find(">") + 1
        tag = slash + part[:cut]
        does = cut and (_TAG_CACHE.get(tag) or _plain_tag(tag))
        if not does:
            return None
        read.append((does, unescape(part[cut:])))
    ((does, name, values), data), *rest = read
    ended = [(tag[1], after) for tag, after in rest]
    own = ""
    if does == _OPEN and ended and ended[0][0] == name:
        does, own, data = _LEAF, data, ended.pop(0)[1]
    found = does, name, values, own, data, tuple(ended)
    if len(piece) <= _PIECE_LENGTH:
        if len(_PIECE_CACHE) >= _ATTR_CACHE_LIMIT:
            _PIECE_CACHE.clear()
        _PIECE_CACHE[piece] = found
    return found


def _plain_page(text: str) -> Page | None:
    """A page without scripts, stray brackets and very deep nesting, else None.

    Such a page falls apart at its start tags, and each different piece is read only once.
    """
    if _ENDS in text:
        return None
    page = Page()
    tags, attrs, parents, ends = page.tags, page.attrs, page.parents, page.ends
    texts, owners, before = page.texts, page.owners, page.before
    known = _PIECE_CACHE.get
    stack, top, top_name, count = [0], 0, "#document", 1
    first, *pieces = text.replace("</", _ENDS).split("<")
    # What comes before the first start tag is read as if it followed a declaration.
    for piece in ["!>" + first, *pieces] if first else pieces:
        found = known(piece) or _plain_piece(piece)
        if found is None:
            return None
        does, name, values, own, data, ended = found
        if does:
            if name in _IMPLIED_CLOSE and top_name not in _IMPLIED_CLOSE[name][1]:
                closes, stops = _IMPLIED_CLOSE[name]
                level = len(stack) - 1
                while level and tags[stack[level]] not in stops:
                    level -= 1
                for inner in range(level + 1, len(stack)):
                    if tags[stack[inner]] in closes:
                        _close(stack, inner, ends, count)
                        top = stack[-1]
                        break
                top_name = tags[top]
            parents.append(top)
            tags.append(name)
            attrs.append(values)
            if does == _OPEN:
                top, top_name = count, name
                stack.append(top)
                if len(stack) > _DEEP:
                    return None
            count += 1
            ends.append(count)
            if own:
                texts.append(own)
                owners.append(count - 1)
                before.append(count)
        if data:
            if owners and owners[-1] == top and before[-1] == count:
                texts[-1] += data
            else:
                texts.append(data)
                owners.append(top)
                before.append(count)
        for name, data in ended:
            if top_name == name:
                ends[stack.pop()] = count
            else:
                for level in range(len(stack) - 1, 0, -1):
                    if tags[stack[level]] == name:
                        _close(stack, level, ends, count)
                        break
            top = stack[-1]
            top_name = tags[top]
            if data:
                if owners and owners[-1] == top and before[-1] == count:
                    texts[-1] += data
                else:
                    texts.append(data)
                    owners.append(top)
                    before.append(count)
    _close(stack, 0, ends, count)
    return page


def _listed(root: Node) -> Page:
    """The lists of an element tree."""
    page = Page()
    stack = [(0, child) for child in reversed(root.children)]
    while stack:
        parent, item = stack.pop()
        if isinstance(item, str):
            page.texts.append(item)
            page.owners.append(parent)
            page.before.append(len(page.tags))
        else:
            at = len(page.tags)
            page.tags.append(item.tag)
            page.attrs.append(item.attrs)
            page.parents.append(parent)
            page.ends.append(at + 1)
            stack.extend((at, child) for child in reversed(item.children))
    for at in range(len(page.tags) - 1, 0, -1):
        parent = page.parents[at]
        page.ends[parent] = max(page.ends[parent], page.ends[at])
    return page


def read_page(text: str) -> Page:
    """The elements of a page, however malformed its markup is."""
    return _plain_page(text) or _listed(parse_html(text))
