"""Field extraction from stored product pages.

Spark's ``xpath`` functions need well-formed XML, and stored pages have
unclosed tags and markup inside scripts, so each page is parsed once with
the standard library's tolerant ``html.parser`` inside ``mapInPandas``
(Arrow batches, one pass per partition). The pass returns raw strings and a
label/value map; typing and cleaning then happen in native column
expressions. A page that cannot be parsed yields a row with an error text
instead of failing its task.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self) -> Iterator[Node]:
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def text(self, skip: Node | None = None) -> str:
        parts: list[str] = []
        stack: list = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(n)
            elif n is not skip and n.tag not in ("script", "style"):
                stack.extend(reversed(n.children))
        return "".join(parts)

    def find(self, tag: str | None = None, id: str | None = None, cls: set[str] | None = None) -> Node | None:
        for n in self.find_all(tag, id, cls):
            return n
        return None

    def find_all(self, tag: str | None = None, id: str | None = None, cls: set[str] | None = None) -> Iterator[Node]:
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if id is not None and n.attrs.get("id") != id:
                continue
            if cls is not None and not cls <= n.classes():
                continue
            yield n


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def clean_text(s: str | None) -> str | None:
    """White space runs collapsed to one space, trimmed; empty gives None."""
    if s is None:
        return None
    t = re.sub(r"\s+", " ", s).strip()
    return t or None


def clean_label(s: str) -> str:
    """Label text without invisible marks (category C), colons or surrounding white space."""
    t = "".join(ch for ch in s if not unicodedata.category(ch).startswith("C"))
    t = t.replace(":", "")
    return re.sub(r"\s+", " ", t).strip()


def _item_pairs(items: list[Node]) -> dict[str, str]:
    out: dict[str, str] = {}
    for li in items:
        bold = li.find("span", cls={"a-text-bold"})
        if bold is None:
            continue
        label = clean_label(bold.text())
        if not label:
            continue
        out[label] = li.text(skip=bold).strip()
    return out


def detail_pairs(root: Node) -> dict[str, str]:
    """Label/value pairs from the first of the three detail layouts that yields any."""
    box = root.find(id="detailBullets_feature_div")
    if box is not None:
        pairs = _item_pairs(list(box.find_all("li")))
        if pairs:
            return pairs
    table = root.find("table", id="productDetails_techSpec_section_1")
    if table is not None:
        pairs = {}
        for tr in table.find_all("tr"):
            th, td = tr.find("th"), tr.find("td")
            if th is not None and td is not None:
                label = clean_label(th.text())
                if label:
                    pairs[label] = td.text().strip()
        if pairs:
            return pairs
    for ul in root.find_all("ul", cls={"detail-bullet-list"}):
        pairs = _item_pairs(list(ul.find_all("li")))
        if pairs:
            return pairs
    return {}


NTH_EDITION = re.compile(r"\b\d+(st|nd|rd|th)\s+edition\b", re.IGNORECASE)
SIZE_TOKEN = re.compile(r"\._(?:[A-Z]+_)*[A-Z]{2}(\d+)_\.")


def _strip(s: str | None) -> str | None:
    if s is None:
        return None
    t = s.strip()
    return t or None


def format_and_price(root: Node) -> tuple[str | None, str | None]:
    sel = root.find(cls={"swatchElement", "selected"})
    if sel is not None:
        title = sel.find("span", cls={"slot-title"})
        price = sel.find("span", cls={"slot-price"})
        return (_strip(title.text()) if title else None, _strip(price.text()) if price else None)
    sub = root.find(id="productSubtitle")
    if sub is not None:
        t = _strip(sub.text())
        if t is not None and not NTH_EDITION.search(t):
            return t, None
    return None, None


def image_candidates(root: Node) -> list[str]:
    """Cover image links in page order: high-resolution attribute, dynamic-image map keys, src."""
    imgs = []
    for n in root.find_all("img"):
        parent_block = any(p.attrs.get("id") == "imageBlock" for p in _ancestors(n))
        if n.attrs.get("id") == "landingImage" or "a-dynamic-image" in n.classes() or parent_block or "book-cover-image" in n.classes():
            imgs.append(n)
    out = []
    for n in imgs:
        if n.attrs.get("data-old-hires"):
            out.append(n.attrs["data-old-hires"])
        dyn = n.attrs.get("data-a-dynamic-image")
        if dyn:
            try:
                out.extend(list(json.loads(dyn).keys()))
            except (ValueError, AttributeError):
                pass
        if n.attrs.get("src"):
            out.append(n.attrs["src"])
    return [u for u in out if u and not u.startswith("data:image")]


def first_product_link(root: Node) -> str | None:
    """First search-result link to a product page ('/dp/') that has text; offer listings are skipped."""
    results = [a for item in root.find_all(cls={"s-result-item"}) for a in item.find_all("a")]
    for a in results or list(root.find_all("a")):
        href = a.attrs.get("href") or ""
        if "/dp/" in href and "offer-listing" not in href and a.text().strip():
            return href
    return None


def _ancestors(n: Node) -> Iterator[Node]:
    p = n.parent
    while p is not None:
        yield p
        p = p.parent


def best_image(urls: list[str], target: int = 1500) -> tuple[str | None, int | None]:
    """Highest size token wins (none counts 1000; first of equals); its token is rewritten to the target size."""
    best, score = None, None
    for u in urls:
        m = SIZE_TOKEN.search(u)
        s = int(m.group(1)) if m else 1000
        if score is None or s > score:
            best, score = u, s
    if best is None:
        return None, None
    return SIZE_TOKEN.sub(f"._SL{target}_.", best, count=1), score


PAGE_FIELDS = (
    "title string, rating_text string, reviews_text string, availability string, description string, "
    "features string, authors string, link string, book_format string, price_text string, "
    "details map<string,string>, fields map<string,string>, image_url string, image_score int, "
    "result_link string, parse_error string"
)


def _text_of(node: Node | None) -> str | None:
    return clean_text(node.text()) if node is not None else None


def _rating(root: Node) -> str | None:
    pop = root.find(id="acrPopover")
    rating = clean_text(pop.attrs.get("title")) if pop is not None else None
    return rating if rating is not None else _text_of(root.find("span", cls={"a-icon-alt"}))


def _description(root: Node) -> str | None:
    box = root.find(id="bookDescription_feature_div")
    if box is None:
        return None
    plain = _text_of(box.find("noscript"))
    return plain if plain is not None else _text_of(box)


def _joined(nodes: list[Node], separator: str) -> str | None:
    return separator.join(x for x in (n.text().strip() for n in nodes) if x) or None


def _features(root: Node) -> str | None:
    box = root.find(id="feature-bullets")
    return _joined(box.find_all("span", cls={"a-list-item"}), " | ") if box is not None else None


def _authors(root: Node) -> str | None:
    byline = root.find(id="bylineInfo")
    names = _joined(byline.find_all(cls={"author"}), ", ") if byline is not None else None
    return names or _joined(root.find_all(cls={"contributor"}), ", ")


def _canonical_link(root: Node) -> str | None:
    links = (n for n in root.find_all("link") if "canonical" in (n.attrs.get("rel") or "").lower().split())
    return next((n.attrs.get("href") for n in links), None)


def _details(root: Node) -> tuple[dict, dict]:
    details = detail_pairs(root)
    return details, {re.sub(r"[^a-z0-9]", "", k.lower()): v for k, v in details.items()}


#: What finds each group of fields in a parsed page; a group is read only if one of its fields is wanted.
PAGE_PARTS: dict[tuple[str, ...], Callable[[Node], tuple]] = {
    ("title",): lambda root: (_text_of(root.find(id="productTitle")),),
    ("rating_text",): lambda root: (_rating(root),),
    ("reviews_text",): lambda root: (_text_of(root.find(id="acrCustomerReviewText")),),
    ("availability",): lambda root: (_text_of(root.find(id="availability")),),
    ("description",): lambda root: (_description(root),),
    ("features",): lambda root: (_features(root),),
    ("authors",): lambda root: (_authors(root),),
    ("link",): lambda root: (_canonical_link(root),),
    ("book_format", "price_text"): format_and_price,
    ("details", "fields"): _details,
    ("image_url", "image_score"): lambda root: best_image(image_candidates(root)),
    ("result_link",): lambda root: (first_product_link(root),),
}


def extract_page(html: str, fields: list[str] | None = None) -> dict:
    """The raw ``fields`` of a page, by default all, with others that come from the same part of it."""
    root = parse_html(html)
    out: dict = {"parse_error": None}
    for names, read in PAGE_PARTS.items():
        if fields is None or not set(names).isdisjoint(fields):
            out.update(zip(names, read(root)))
    return out


def extract_pages(pages: DataFrame, keys: list[str], html: str = "html", fields: list[str] | None = None) -> DataFrame:
    """One row per page with ``keys`` and its raw ``fields``, by default all of ``PAGE_FIELDS``.

    An unparseable page has NULL in all of them, and the reason in ``parse_error``.
    """
    kinds = dict(f.split() for f in PAGE_FIELDS.split(", "))
    names = list(fields or kinds)
    types = dict(pages.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), *(f"{n} {kinds[n]}" for n in names)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for h in b[html]:
                try:
                    rows.append(extract_page(h, fields))
                except Exception as exc:
                    rows.append({"parse_error": f"{type(exc).__name__}: {exc}"})
            out = pd.DataFrame([{n: r.get(n) for n in names} for r in rows], columns=names)
            for k in keys:
                out.insert(keys.index(k), k, b[k].to_numpy())
            if "image_score" in names:
                out["image_score"] = out["image_score"].astype("Int32")
            yield out

    return pages.select(*keys, html).mapInPandas(run, schema)
