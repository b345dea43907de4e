"""Main text of web pages by a tree-structured graphical model of the DOM.

Every element is content, stands around it or is apart from it, such as a menu.  The model
holds how likely each label is under each label of the parent, and how likely an element's
tag and names are under its own label.  Sum-product messages, first up and then down the
tree, give each element's marginal.  All pages that mark their article train the model.
Elements whose tag or name says that they are apart are known in advance, on every page.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.tables import read

#: Elements whose text is never shown, that have no end tag, and that stand inside a line.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
#: Elements and names that mark a training page's article, and the parts that don't belong to it.
ARTICLE = {"article", "main"}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"} | HIDDEN
ASIDE_NAMES = {"ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments", "cookie", "footer", "menu", "nav", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored"}
#: Tags and names are told apart by hashes into so many buckets, which bounds the model's size.
BUCKETS = 4096
AROUND, CONTENT, APART = LABELS = range(3)
#: Labels that can stand below each label: content holds no surroundings, and nothing leads back from apart.
BELOW = {AROUND: LABELS, CONTENT: (CONTENT, APART), APART: (APART,)}
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "select", "blockquote"}
_WHITE = re.compile(r"[\x20\x09-\x0D]+")


class Page(HTMLParser):
    """Elements of a page in document order, parents first, and its text by element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.text = [-1], [""], [()], []
        self.open = [0]
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, which take it for a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _pop(self, tags: set[str], stop: set[str]) -> None:
        """End the nearest open element of ``tags``, unless one of ``stop`` is nearer."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[k]]
            if tag in tags:
                del self.open[k:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.text.append((0, " "))
            if tag not in VOID:
                self._pop({"p"}, _SCOPES)
        if tag in _CLOSED_BY:
            self._pop(_CLOSED_BY[tag], _SCOPES)
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.names.append(tuple(sorted(set(re.findall(r"[a-z]+", names)))))
        self.open.append(len(self.tag) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.text.append((0, " "))
        self._pop({tag}, _SCOPES - {tag} if tag in INLINE or tag in ("p", "li") else set())

    def handle_data(self, data: str) -> None:
        self.text.append((self.open[-1], data))

    def features(self, k: int) -> list[int]:
        return [zlib.crc32(x.encode()) % BUCKETS for x in (f"<{self.tag[k]}", *self.names[k])]

    def apart(self) -> list[bool]:
        """Whether each element says itself that it is no part of the article.

        Names of the whole page or of an outermost article, such as "with-sidebar", don't count.
        """
        found, nested = [False], [False]
        for tag, names, parent in zip(self.tag[1:], self.names[1:], self.parent[1:]):
            nested.append(nested[parent] or self.tag[parent] == "article")
            whole = tag in ("html", "body", "main") or (tag == "article" and not nested[-1])
            found.append(tag in ASIDE or not (whole or ASIDE_NAMES.isdisjoint(names)))
        return found

    def labels(self) -> list[int] | None:
        """The label of each element; None for a page that marks no article."""
        if not ARTICLE & set(self.tag):
            return None
        found = [AROUND]
        for tag, aside, parent in zip(self.tag[1:], self.apart()[1:], self.parent[1:]):
            # Inside an aside nothing turns back to content, not even a nested article such as a comment.
            found.append(APART if aside or found[parent] == APART else CONTENT if tag in ARTICLE else found[parent])
        return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for html in batch.column("html"):
            page = Page(html.as_py() or "")
            if (labels := page.labels()) is None:
                continue
            for k in range(1, len(labels)):
                counts["step", labels[page.parent[k]], labels[k]] += 1
                counts.update(("seen", f, labels[k]) for f in page.features(k))
    kind, a, b = zip(*counts) if counts else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(kind, pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(counts.values(), pa.int64())], ["kind", "a", "b", "n"])


def _scaled(values: list[float]) -> list[float]:
    """Values in proportion, with a sum of 1 and none so small that it could vanish."""
    total = sum(values)
    return [max(x / total, 1e-100) for x in values]


class Model:
    """Potentials between parent and child, and of an element's features, from counts."""

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        step = [[counts.get(("step", a, b), 0) + 0.01 if b in BELOW[a] else 0.0 for b in LABELS] for a in LABELS]
        self.step = [[x / sum(row) for x in row] for row in step]
        total = [sum(n for (kind, _, b), n in counts.items() if kind == "seen" and b == label) + 1 for label in LABELS]
        self.seen = {f: [(counts.get(("seen", f, b), 0) + 0.1) / total[b] for b in LABELS] for kind, f, _ in counts if kind == "seen"}
        self.trained = bool(counts)

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content."""
        apart = page.apart()
        if not self.trained:
            for k in range(1, len(apart)):
                apart[k] = apart[k] or apart[page.parent[k]]
            return [float(not x) for x in apart]
        n, step = len(page.tag), self.step
        own = [[1.0, 1e-6, 1e-6]] + [[1.0] * len(LABELS) for _ in range(n - 1)]
        for k in range(1, n):
            for f in page.features(k):
                if f in self.seen:
                    own[k] = _scaled([x * y for x, y in zip(own[k], self.seen[f])])
        sent = [None] * n
        for k in range(n - 1, 0, -1):  # up: own evidence and all that came from below
            if apart[k]:  # known in advance, so it says nothing about what it stands in
                own[k], sent[k] = [0.0, 0.0, 1.0], [1.0] * len(LABELS)
                continue
            sent[k] = [sum(p * x for p, x in zip(row, own[k])) for row in step]
            own[page.parent[k]] = _scaled([x * y for x, y in zip(own[page.parent[k]], sent[k])])
        for k in range(1, n):  # down: what the parent believes without this child's message
            rest = [x / y for x, y in zip(own[page.parent[k]], sent[k])]
            own[k] = _scaled([own[k][b] * sum(rest[a] * step[a][b] for a in LABELS) for b in LABELS])
        return [x[CONTENT] for x in own]

    def extract(self, html: str | None) -> str:
        page = Page(html or "")
        content = self.marginals(page)
        shown = [True] * len(page.tag)
        for k in range(1, len(shown)):
            shown[k] = shown[page.parent[k]] and page.tag[k] not in HIDDEN
        text = "".join(x for k, x in page.text if x == " " or (shown[k] and content[k] >= 0.5))
        return _WHITE.sub(" ", text).strip(" ")


def train(pages: DataFrame) -> Model:
    """Learn the potentials from every page that marks its article.

    The driver gets one row for each bucket and label at most.
    """
    rows = pages.select("html").mapInArrow(_count, "kind string, a int, b int, n long").groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))
    return Model({(r["kind"], r["a"], r["b"]): r["n"] for r in rows.collect()})


def main_text(html: Column | str, model: Model) -> Column:
    """Column of the main text; empty for null, empty or wholly hidden pages.

    Blocks follow each other in page order with one space between.  With a model that has
    seen no marked page, all visible text is kept but that of elements known to be apart.
    """

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(x.as_py()) for x in pages], pa.string())

    return F.arrow_udf(run, "string")(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = read(spark, base_dir, "pages")
    found = pages.select("page_id", "url", main_text("html", train(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
