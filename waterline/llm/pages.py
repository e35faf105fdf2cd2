"""The main text of web pages, as the best-scoring contiguous run of a page.

Words score by the element they stand in and tags by their name, with weights
learned from pages that mark their article.  Words outside articles and most
tags get negative weights, so a linear scan for the run with the largest sum finds
where the article begins and ends.  What stands in adverts, menus and the like is cut
from the text anyway and doesn't count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.text import pieces
from waterline.session import table_path

# Weights are learned from about this many pages, picked by a hash of their ids.
SAMPLE_PAGES = 500
# No word speaks more for an article than this.
MOST_PER_WORD = 3.0

# A quote only encloses a value right after the equals sign; elsewhere it is a letter like any other.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<svg(?=[\s/>])[^>]*/>"""
    r"""|<(?P<raw>script|style|template|noscript|svg|iframe|textarea)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    rf"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[\s/]++|{ATTRIBUTE})*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTES = re.compile(ATTRIBUTE)
LABELS = frozenset(("class", "id", "role"))

# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, of what is never part of an article.
FURNITURE = frozenset("aside button dialog footer form head menu nav select title".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget".split()
)


# Beside these words one of the above still names furniture ("ad-container"); any other makes it a subject ("related-work").
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container content form icons inner item items left link links list module outer panel "
    "right section signup slot top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PASSAGES = HEADINGS | {"p", "section"}


def _furniture(name: str, rest: str, article: bool) -> bool:
    """Whether an element, in an article or not, is furniture by its name or labels.

    Ids of headings, and of passages of an article, are link targets named after their subject.
    """
    if name in FURNITURE:
        return True
    if not rest or name in ("html", "body", "article", "main"):
        return False
    for attribute in ATTRIBUTES.findall(rest):
        attribute, _, value = attribute.partition("=")
        attribute = attribute.strip().lower()
        if attribute not in LABELS or attribute == "id" and name in (PASSAGES if article else HEADINGS):
            continue
        for label in value.lower().split():
            words = set(re.findall(r"[a-z]+", label))
            if words & FURNITURE_WORDS and (words <= FURNITURE_WORDS | PLACE_WORDS or not (article or name in PASSAGES)):
                return True
    return False


def scan(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The tags and texts of a page in order: (kind, text, in an article, in furniture).

    The kind of a tag is its name in angle brackets; that of a text is the innermost
    element around it.  Elements left open end with the element around them.
    """
    open_elements: list[tuple[str, bool, bool]] = [("", False, False)]
    at = 0
    for token in TOKEN.finditer(html):
        _, article, furniture = open_elements[-1]
        if token.start() > at:
            yield open_elements[-1][0], html[at : token.start()], article, furniture
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["close"]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
            yield f"</{name}>", "", article, furniture
            continue
        if name == "p" and open_elements[-1][0] == "p":
            open_elements.pop()
            _, article, furniture = open_elements[-1]
        article |= name == "article"
        outside = furniture or _furniture(name, token["rest"], article) or (name == "header" and not article)
        yield f"<{name}>", "", article, outside
        # A slash at the end of an unquoted value belongs to the value.
        if name not in VOID and not re.search(r"""(?:^|[\s"'])/$""", token["rest"][-2:]):
            open_elements.append((name, article, outside))
    if at < len(html):
        yield *open_elements[-1][:1], html[at:], *open_elements[-1][1:]


def _key(kind: str, furniture: bool) -> str:
    return f"{kind} aside" if furniture else kind


def learn_weights(pages: DataFrame, size: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log odds of standing in an article, by kind of tag and by element around a word.

    Only pages with an id and an article element teach anything; without any, words
    outside furniture weigh 1 and everything else -1.
    """
    marked = pages.filter(F.col("html").contains("<article"))
    # Only ids are sorted, as the pages themselves would all pass through one task.
    picked = marked.select("page_id").dropna().distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(size)
    sample = marked.join(F.broadcast(picked), "page_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                for kind, text, article, furniture in scan(html):
                    found[_key(kind, furniture), article] += len(text.split()) if not kind.startswith("<") else 1
        rows = [{"key": k, "article": a, "n": n} for (k, a), n in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("article", pa.bool_()), ("n", pa.int64())]))

    rows = sample.select("html").mapInArrow(count, "key string, article boolean, n long").groupBy("key", "article").agg(F.sum("n").alias("n")).collect()
    inside = {r.key: r.n for r in rows if r.article}
    outside = {r.key: r.n for r in rows if not r.article}
    return {k: log((inside.get(k, 0) + 0.5) / (outside.get(k, 0) + 0.5)) for k in {*inside, *outside}}


def main_text(html: str, weights: dict[str, float]) -> str:
    """Blocks of the best-scoring run of the page, without furniture, joined by line breaks."""
    tokens = list(scan(html))
    best, total, begin, span = 0.0, 0.0, 0, (0, 0)
    within = False
    for i, (kind, text, _, furniture) in enumerate(tokens):
        if furniture and within:  # only the tag that opens an advert or menu counts, whatever its length
            continue
        within = furniture
        key = _key(kind, furniture)
        if kind.startswith("<"):
            # A tag never speaks for an article, only more or less against it.
            total += min(-0.01, weights.get(key, -0.1) / 4)
        else:
            total += len(text.split()) * min(weights.get(key, 1.0), MOST_PER_WORD)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, span = total, (begin, i + 1)
    blocks, block = [], []
    for kind, text, _, furniture in tokens[slice(*span)]:
        if kind.startswith("<"):
            if kind.strip("</>") in BLOCKS:
                blocks.append(block)
                block = []
            elif kind == "<br>":
                block.append(" ")
        elif not furniture:
            block.append(unescape(text))
    lines = (" ".join("".join(b).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``pages`` (html and any other columns) with their main text as ``text``.

    A null or empty page, and one without any article text, gives an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            text = pa.array([main_text(html or "", weights) for html in batch.column("html").to_pylist()], pa.string())
            rest = [n for n in batch.schema.names if n != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), text], [*rest, "text"])

    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    return pages.mapInArrow(run, pages.drop("html").withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return extract(pages.select("page_id", "url", "html"), learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
