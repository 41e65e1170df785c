"""Main text of web pages by a tree-structured graphical model.

Each block element of a page is a node that is main text or not.  Its tag, class words,
links and text speak for one or the other, and parent and child tend to agree.  Messages
passed from the leaves to the root and back give each node's probability, from which the
text of the likely nodes follows.  The model learns from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled_pages import PAGES
from tidewater.llm.words import slices

# Elements whose content is no text of the page.
HIDDEN = "script|style|title|textarea|noscript|template|svg|select|iframe|object"
TAG = re.compile(rf"<(?:!--(?:.*?-->|.*)|(?:{HIDDEN})\b[^>]*(?<=/)>|({HIDDEN})\b.*?(?:</\1\s*>|\Z)"
                 r"|[!?][^>]*>?|(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|/?[a-z][^>]*+>)", re.I | re.S)
OPENED = re.compile("<[a-z/!?]", re.I)
INLINE = frozenset("a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark meta "
                   "output q s samp small source span strike strong sub sup time tt u var wbr br "
                   # Formulas.
                   "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
                   "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr mlabeledtr "
                   "munder munderover none semantics".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# An element that ends when one of the same set begins, and the elements that keep it from ending.
ENDS = {t: own for own in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in own}
KEEPS = frozenset("ul ol dl table body article main section div".split())
LANDMARKS = frozenset("header nav footer aside article main form".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
LABEL = re.compile(r'data-main="([01])"')


class Page:
    """Block elements as a tree, parents first, and the text runs between their borders."""

    def __init__(self, source: str):
        self.parent, self.tags, self.attributes = [-1], ["body"], [""]
        self.size, self.linked, self.ended = [0], [0], [False]
        self.runs: list[tuple[int, str]] = []
        stack, pieces, at, links = [0], [], 0, 0

        def flush() -> None:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                node = stack[-1]
                self.runs.append((node, text))
                self.size[node] += len(text)
                self.ended[node] = text[-1] in ".!?:;"

        # An unclosed tag at the end hides what follows it, as in a browser.
        last = source.rfind(">") + 1
        opened = OPENED.search(source, last)
        source = source[:opened.start()] if opened else source
        for tag in TAG.finditer(source, 0, last):
            if tag.start() > at:
                pieces.append(source[at:tag.start()])
                if links:
                    self.linked[stack[-1]] += tag.start() - at
            at = tag.end()
            name = (tag[3] or "").lower()
            if not name or name in ("html", "head"):
                continue
            if name in INLINE:
                if name == "a":
                    links = not tag[2]
                elif name in ("br", "mtd"):
                    pieces.append(" ")
                continue
            flush()
            links = 0
            if name == "body":
                self.attributes[0] += tag[4]
            elif tag[2]:
                for k in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[k]] == name:
                        del stack[k:]
                        break
            else:
                if self.tags[stack[-1]] == "p":
                    stack.pop()
                for k in range(len(stack) - 1, 0, -1):
                    own = self.tags[stack[k]]
                    if own in ENDS.get(name, ()):
                        del stack[k:]
                        break
                    if own in KEEPS:
                        break
                self.parent.append(stack[-1])
                self.tags.append(name)
                self.attributes.append(tag[4])
                self.size.append(0)
                self.linked.append(0)
                self.ended.append(False)
                if name not in EMPTY:
                    stack.append(len(self.tags) - 1)
        pieces.append(source[at:])
        flush()

    def features(self) -> list[list[str]]:
        """What is known of each node: tag, the nearest landmark around it, name words of its own or the
        nearest node around it that has some, share of links, length and end of its text."""
        size, linked = self.size.copy(), self.linked.copy()
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
            linked[self.parent[i]] += linked[i]
        out, around, landmarks = [], [], []
        for i, tag in enumerate(self.tags):
            own = ["tag " + tag]
            names = {w for names in NAMES.findall(self.attributes[i]) for w in re.findall("[a-z]+", names.lower())} \
                if self.attributes[i] else set()
            own += ["name " + w for w in names] or (["in " + w for w in around[self.parent[i]]] if i else [])
            around.append(names or (around[self.parent[i]] if i else names))
            if not around[i]:
                own.append("no name")
            landmarks.append(tag if tag in LANDMARKS or not i else landmarks[self.parent[i]])
            own.append("under " + landmarks[i])
            if size[i]:
                own.append(f"links {min(3, 4 * linked[i] // size[i])}")
            if self.size[i]:
                own.append(f"length {min(3, self.size[i].bit_length() // 3)} {self.ended[i]}")
            out.append(own)
        return out


class Model:
    """Evidence of each feature, and how child and parent go together, counted on labelled pages."""

    def __init__(self, pages: list[str]):
        seen = (Counter(), Counter())
        nodes, together = [1.0, 1.0], [[1.0, 1.0], [1.0, 1.0]]
        for source in pages:
            page, labels = Page(source), []
            for i, features in enumerate(page.features()):
                marked = LABEL.search(page.attributes[i])
                label = int(marked[1]) if marked else labels[page.parent[i]] if i else 0
                labels.append(label)
                nodes[label] += 1
                seen[label].update(features)
                if i:
                    together[labels[page.parent[i]]][label] += 1
        self.evidence = {f: log((seen[1][f] + 0.3) / nodes[1]) - log((seen[0][f] + 0.3) / nodes[0]) for f in seen[0] | seen[1]}
        # Chance of a child's label given the parent's: [parent][child].
        self.child = [[n / sum(row) for n in row] for row in together]
        self.root = 0.1

    def marginals(self, page: Page) -> list[float]:
        """Probability of main text for each node, by messages up and down the tree."""
        (stay_out, go_in), (go_out, stay_in) = self.child
        evidence = self.evidence
        # Odds of main text from a node's features and its children; what it tells its parent.
        up = [exp(max(-12.0, min(12.0, sum(evidence.get(f, 0.0) for f in own)))) for own in page.features()]
        told = [1.0] * len(up)
        for i in range(len(up) - 1, 0, -1):
            odds = up[i] = min(max(up[i], 1e-9), 1e9)
            told[i] = (go_out + stay_in * odds) / (stay_out + go_in * odds)
            up[page.parent[i]] *= told[i]
        out = [0.0] * len(up)
        odds = min(max(up[0], 1e-9), 1e9) * self.root / (1 - self.root)
        out[0] = odds / (1 + odds)
        for i in range(1, len(up)):
            p = out[page.parent[i]]
            rest = p / max(1 - p, 1e-12) / told[i]          # the parent's odds without this child
            prior = (go_in + stay_in * rest) / (stay_out + go_out * rest)
            odds = up[i] * prior
            out[i] = odds / (1 + odds)
        return out

    def text(self, source: str) -> str:
        """The text blocks of the likely nodes in page order, parted by an empty line."""
        page = Page(source)
        likely = self.marginals(page)
        return "\n\n".join(text for node, text in page.runs if likely[node] >= 0.5)


def main_text(pages: DataFrame, labelled: list[str] = PAGES) -> DataFrame:
    """Add ``text``, the main text of column ``html``, to ``pages``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are parted by an empty line.  A null or empty page, or one without main text,
    has an empty text.  Other columns stay; a column ``text`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(Model(labelled))
    names = [c for c in pages.columns if c != "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [model.value.text(x or "") for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "text"])

    return pages.select(*names).mapInArrow(extract, pages.select(*names).schema.add("text", "string"))


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
