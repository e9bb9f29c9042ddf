"""Per-page field extraction from stored directory pages.

Spark has no HTML parser (``xpath`` needs well-formed XML, which crawled
pages are not), so this is the one Python step of the page jobs.  It runs
inside ``mapInArrow`` on Arrow batches of ``(page_id, profile, url,
page_no, html)`` and returns, per page, only the raw strings the selectors
match; all cleaning, numbering and joining happens afterwards in Spark
expressions.

The tree builder copes with crawled markup: void elements, unclosed tags
(closed when an ancestor closes), stray end tags, and ``<script>`` bodies
holding markup-like text (kept as text, never parsed).
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    # -- navigation -------------------------------------------------------
    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed(self.elements()))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed(n.elements()))

    def text(self) -> str:
        """Descendant text, as lxml's ``text_content``."""
        out = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def is_(self, tag=None, cls=None, **attrs) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if cls is not None and self.attrs.get("class") != cls:
            return False
        for k, v in attrs.items():
            if self.attrs.get(k.replace("_", "-")) != v:
                return False
        return True

    def next_sibling(self, tag):
        """The first following sibling element with ``tag``, or None."""
        if self.parent is None:
            return None
        sibs = self.parent.elements()
        i = next(j for j, s in enumerate(sibs) if s is self)
        return next((s for s in sibs[i + 1:] if s.tag == tag), None)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:  # a page that breaks the tokenizer keeps what was built
        pass
    return b.root


def _find(root: Node, pred):
    return [n for n in root.iter() if pred(n)]


def _path(root: Node, steps):
    """Elements matched by a chain of (combinator, predicate) steps.

    The first step searches all descendants; ``'>'`` then takes children and
    ``' '`` descendants.  Results are distinct and in document order.
    """
    current = [root]
    for comb, pred in steps:
        found, seen = [], set()
        for n in current:
            pool = n.elements() if comb == ">" else n.iter()
            for m in pool:
                if pred(m) and id(m) not in seen:
                    seen.add(id(m))
                    found.append(m)
        current = found
    if len(steps) > 1 or steps[0][0] == " ":
        order = {id(n): i for i, n in enumerate(root.iter())}
        current.sort(key=lambda n: order.get(id(n), 0))
    return current


def _texts(nodes):
    return [n.text() for n in nodes]


def _href(base, node):
    h = node.attrs.get("href")
    return None if h is None else urljoin(base or "", h)


def _t(tag=None, cls=None, **attrs):
    return lambda n: n.is_(tag, cls, **attrs)


# -- result pages --------------------------------------------------------
def result_page_fields(profile, url, page_no, root: Node) -> dict:
    """Status inputs, advertised count texts, detail links and next link."""
    out = {"has_marker": False, "blocked_text": [], "count_texts": None, "links": [], "next_url": None,
           "empty_marker": False}
    if profile == "pj":
        out["has_marker"] = bool(_find(root, _t("h2", "company-name")) or _find(root, _t("div", "no-response")))
        out["empty_marker"] = bool(_find(root, _t("div", "no-response")))
        strong = _path(root, [(" ", _t("span", "denombrement")), (">", _t("strong", id="SEL-nbresultat"))])
        out["count_texts"] = _texts(strong)
        links = []
        for h2 in _find(root, _t("h2", "company-name")):
            anchors = [c for c in h2.elements() if c.tag == "a"]
            if len(anchors) >= 2:
                links.append(anchors[1])
        out["links"] = links
        nxt = _find(root, lambda n: n.attrs.get("id") == "pagination-next")
        out["next_url"] = _href(url, nxt[0]) if nxt else None
    elif profile == "mw":
        out["has_marker"] = bool(_find(root, _t("footer")))
        out["links"] = _path(root, [
            (" ", _t("div", "listwrapper")), (" ", _t("div", "box-company")),
            (">", _t("div")), (">", _t("a")),
        ])
        out["empty_marker"] = not out["links"]
        uls = _find(root, _t("ul", "pagination "))
        if uls:
            lis = [c for c in uls[0].elements() if c.tag == "li"]
            if lis:
                anchors = _find(lis[-1], _t("a"))
                out["next_url"] = _href(url, anchors[0]) if anchors else None
    else:
        out["has_marker"] = bool(_find(root, _t("footer")))
        sections = _path(root, [(" ", _t("article")), (">", _t("section", "staticContent ieWrapperFix"))])
        out["blocked_text"] = _texts(sections)
        counts = _find(root, _t("p", "resultCount"))
        out["count_texts"] = _texts(counts)
        out["empty_marker"] = not counts
        out["links"] = _path(root, [(" ", _t("h2")), (">", _t("a"))])
        if page_no is not None:
            want = str(int(page_no) + 1)
            nxt = _find(root, lambda n: n.tag == "a" and n.attrs.get("data-page") == want)
            out["next_url"] = _href(url, nxt[0]) if nxt else None
    out["link_urls"] = [_href(url, a) for a in out.pop("links")]
    return out


# -- detail pages --------------------------------------------------------
FACT_LABELS = {
    "creation": "Créé:",
    "siret": "TVA / SIRET:",
    "type": "Type d'entreprise:",
    "count": "Nombre d'employés:",
    "owner": "Propriétaire / PDG:",
}


def _parent_texts(nodes):
    """Texts of the nodes' parents, each parent once."""
    return _texts({id(n.parent): n.parent for n in nodes}.values())


def detail_page_fields(profile, url, root: Node) -> dict:
    """Raw texts of every field a detail page can hold, per profile markup."""
    f = {k: [] for k in (
        "name", "street", "postcode", "city", "phone_labels", "phone_numbers", "phones",
        "faxes", "mobiles", "websites", "emails", "hours", "categories", "description",
    )}
    f["facts"] = {k: [] for k in FACT_LABELS}
    f["accepted"] = False
    f["reject_reason"] = None
    if profile == "pj":
        h1 = _find(root, _t("h1", itemprop="name"))
        f["accepted"] = bool(h1)
        f["reject_reason"] = None if h1 else "no h1 name heading"
        f["name"] = _texts(h1[:1])
        f["street"] = _texts(_find(root, _t("span", itemprop="streetAddress")))
        f["postcode"] = _texts(_find(root, _t("span", itemprop="postalCode")))
        f["city"] = _texts(_find(root, _t("span", itemprop="addressLocality")))
        lis = _path(root, [
            (" ", lambda n: n.attrs.get("id") == "coord-list-container-1"), (" ", _t("ul")), (">", _t("li")),
        ])
        for li in lis:
            f["phone_labels"].append("¤".join(_texts([c for c in li.elements() if c.is_("span", "num-tel-label")])))
            f["phone_numbers"].append("¤".join(_texts([c for c in li.elements() if c.is_("span", "coord-numero")])))
        heads = _path(root, [(" ", _t("article")), (">", _t("div")), (">", _t("div")), (">", _t("h3"))])
        site = [(" ", _t("ul")), (">", _t("li")), (">", _t("a")), (">", _t("span", "value"))]
        sites = {}
        for h in heads:
            if h.text() == "Sites et réseaux sociaux":
                sites |= {id(n): n for n in _path(h.parent, site) or _path(h.parent.parent, site)}
        f["websites"] = _texts(sites.values())
        hours = _path(root, [(" ", _t("ul", "liste-horaires-principaux")), (" ", _t("ul")),
                             (">", _t("li", itemprop="openingHours"))])
        f["hours"] = [h.attrs["content"] for h in hours if "content" in h.attrs]
        f["categories"] = _texts(_find(root, _t("span", "activite-premiere-visibilite activite")))
        f["description"] = _texts(_find(root, _t("div", itemprop="description")))[-1:]
    elif profile == "mw":
        share = _find(root, _t("div", "shareButtons"))
        f["accepted"] = bool(share)
        f["reject_reason"] = None if share else "no share block"
        f["name"] = _texts(_path(root, [(" ", _t("h2")), (">", _t("span", itemprop="name"))]))
        f["street"] = _texts(_path(root, [(" ", _t("div")), (">", _t("span", itemprop="streetAddress"))]))
        f["postcode"] = _texts(_path(root, [(" ", _t("div")), (">", _t("span", itemprop="postalCode"))]))
        f["city"] = _parent_texts(_path(root, [(" ", _t("div")), (">", _t("a", itemprop="addressLocality"))]))
        f["phones"] = _texts(_path(root, [(" ", _t("div")), (">", _t("span", itemprop="telephone"))]))[-1:]
        f["faxes"] = _texts(_path(root, [(" ", _t("div")), (">", _t("span", itemprop="faxNumber"))]))[-1:]
        f["mobiles"] = _icon_values(root, "icon-mobile-phone", want="span")[-1:]
        f["websites"] = _icon_values(root, "icon-globe", want="a")[-1:]
        mails = _icon_values(root, "icon-envelope-alt", want="a")[-1:]
        f["emails"] = [m for m in mails if m == "afficher l'email"]
        f["categories"] = _texts(_path(root, [(" ", _t("dl")), (">", _t("div", "col-sm-9")), (">", _t("a"))]))
        divs = _find(root, _t("div"))
        order = {id(n): i for i, n in enumerate(root.iter())}
        for key, label in FACT_LABELS.items():
            found = {}
            for div in divs:
                if any(c.tag == "b" and c.text() == label for c in div.elements()):
                    sib = div.next_sibling("div")
                    if sib is not None:
                        found[id(sib)] = sib
            values = sorted(found.values(), key=lambda n: order[id(n)])
            f["facts"][key] = [n.text() for n in values]
    else:
        footer = _find(root, _t("footer"))
        h1 = _find(root, _t("h1", itemprop="name"))
        named = [h for h in h1 if h.text().strip()]
        f["accepted"] = bool(footer) and bool(named)
        f["reject_reason"] = None if f["accepted"] else ("no footer" if not footer else "empty name")
        f["name"] = _texts(h1)
        f["street"] = _texts(_find(root, _t("span", itemprop="streetAddress")))
        f["postcode"] = _texts(_find(root, _t("span", itemprop="postalCode")))
        f["city"] = _texts(_find(root, _t("span", itemprop="addressLocality")))
        f["phones"] = _texts(_find(root, _t("p", itemprop="telephone")))
        f["websites"] = _texts(_path(root, [(" ", _t("p", "websiteAndShare")), (">", _t("a"))]))
        f["categories"] = _texts(_find(root, _t("li", "label-child")))
    return f


def _icon_values(root: Node, icon: str, want: str):
    """Texts of the last ``want`` child of the grandparent of ``span > i[icon]``."""
    out = []
    for i in _path(root, [(" ", _t("span")), (">", _t("i", icon))]):
        gp = i.parent.parent if i.parent is not None else None
        if gp is None:
            continue
        kids = [c for c in gp.elements() if c.tag == want]
        if kids:
            out.append(kids[-1].text())
    return out


# -- Arrow batch entry points ----------------------------------------------
RESULT_SCHEMA = (
    "page_id long, profile string, search string, partition_id string, page_no int, url string, "
    "has_marker boolean, empty_marker boolean, blocked_texts array<string>, "
    "count_texts array<string>, link_urls array<string>, next_url string"
)

DETAIL_SCHEMA = (
    "page_id long, profile string, search string, partition_id string, url string, "
    "accepted boolean, reject_reason string, name array<string>, "
    "street array<string>, postcode array<string>, city array<string>, "
    "phone_labels array<string>, phone_numbers array<string>, phones array<string>, "
    "faxes array<string>, mobiles array<string>, websites array<string>, emails array<string>, "
    "hours array<string>, categories array<string>, description array<string>, "
    "creation array<string>, siret array<string>, type array<string>, count array<string>, "
    "owner array<string>"
)


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(),
             "array<string>": pa.list_(pa.string())}
    fields = []
    for part in ddl.split(", "):
        name, typ = part.split(" ", 1)
        fields.append(pa.field(name, types[typ]))
    return pa.schema(fields)


_RESULT_ARROW = _arrow_schema(RESULT_SCHEMA)
_DETAIL_ARROW = _arrow_schema(DETAIL_SCHEMA)

PAGES_AT_ONCE = 100


def _pieces(batches):
    """A few pages at a time: as Python texts and lists they take many times the
    memory of the Arrow batch, which holds thousands."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def result_batches(batches):
    """``mapInArrow`` body for result pages."""
    for batch in _pieces(batches):
        cols = batch.to_pydict()
        rows = {k: [] for k in ("has_marker", "empty_marker", "blocked_texts",
                                "count_texts", "link_urls", "next_url")}
        for prof, url, page_no, html in zip(cols["profile"], cols["url"], cols["page_no"], cols["html"]):
            f = result_page_fields(prof, url, page_no, parse(html))
            rows["has_marker"].append(f["has_marker"])
            rows["empty_marker"].append(f["empty_marker"])
            rows["blocked_texts"].append(f["blocked_text"])
            rows["count_texts"].append(f["count_texts"])
            rows["link_urls"].append(f["link_urls"])
            rows["next_url"].append(f["next_url"])
        for k in ("page_id", "profile", "search", "partition_id", "page_no", "url"):
            rows[k] = cols[k]
        yield pa.RecordBatch.from_pydict(rows, schema=_RESULT_ARROW)


def detail_batches(batches):
    """``mapInArrow`` body for detail pages."""
    names = [
        "name", "street", "postcode", "city", "phone_labels", "phone_numbers", "phones", "faxes",
        "mobiles", "websites", "emails", "hours", "categories", "description",
    ]
    facts = list(FACT_LABELS)
    for batch in _pieces(batches):
        cols = batch.to_pydict()
        rows = {k: [] for k in ["accepted", "reject_reason"] + names + facts}
        for prof, url, html in zip(cols["profile"], cols["url"], cols["html"]):
            f = detail_page_fields(prof, url, parse(html))
            rows["accepted"].append(f["accepted"])
            rows["reject_reason"].append(f["reject_reason"])
            for n in names:
                rows[n].append(f[n])
            for n in facts:
                rows[n].append(f["facts"][n])
        for k in ("page_id", "profile", "search", "partition_id", "url"):
            rows[k] = cols[k]
        yield pa.RecordBatch.from_pydict(rows, schema=_DETAIL_ARROW)
