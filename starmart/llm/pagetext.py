"""The main text of web pages, by a labeller that reads a page's blocks in both directions.

Each block of text is described by the names around it (tags, classes, ids), hashed words, length and
links. A bidirectional LSTM decides for every block whether it belongs to the article, with the whole
page as context.

It is trained on a bounded sample of the pages themselves. Blocks inside elements whose names say what
they are give the labels; to carry over to pages built otherwise, each sample page is also shown with
other names for its parts and with more furniture between them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import Block, read_blocks
from starmart.llm.lstm import Labeller
from starmart.llm.words import slices
from starmart.session import free_name

SAMPLE_PAGES, SAMPLE_BLOCKS = 150, 150
_NAMES, _WORDS = 192, 24

# What pages call the parts that hold the article, and those that don't.
ARTICLE = ["article", "main", "content", "post", "entry", "story", "body text", "article body", "post content", "entry content"]
FURNITURE = """nav, menu, navbar, navigation, breadcrumb, header, masthead, banner, footer, copyright, aside, sidebar,
    widget, related, recommended, ad, ads, advert, advertisement, sponsored, promo, cookie, consent, notice, alert, popup,
    modal, newsletter, subscribe, signup, form, login, search, comment, comments, reply, disqus, share, social, tags,
    pagination""".replace("\n", " ").split(", ")
FURNITURE = [name.strip() for name in FURNITURE]
_FURNITURE, _ARTICLE = frozenset(FURNITURE), frozenset(ARTICLE)
_INNER = ["blockquote", "section", "div", "ul", "li", "figure", "pre", "table", "td", "h2", "h3", "dd", "span"]
_TAGS = {"nav", "header", "footer", "aside", "form"}


def known_label(path: tuple[str, ...]) -> int | None:
    """Whether a block is part of the article, as far as the names around it tell. An article inside
    furniture may be a teaser or a comment, or the page's own in a wrapper with a misleading name: no label."""
    telling = [name in _ARTICLE for name in path if name in _ARTICLE or name in _FURNITURE]
    if not telling or telling[-1] and not all(telling):
        return None
    return int(telling[-1])


def _ends(page: list, most: int) -> list:
    """The page, or the first and last blocks of one with more than ``most``: what is no article
    stands at both ends."""
    return page if len(page) <= most else page[: most // 2] + page[len(page) - (most - most // 2) :]


def _describe(pages: list[list[Block]]) -> list[np.ndarray]:
    """One row of features for each block of each page."""
    blocks = [b for page in pages for b in page]
    out = np.zeros((len(blocks), _NAMES + _WORDS + 3))
    places: dict[tuple[str, ...], np.ndarray] = {}
    for row, b in zip(out, blocks):
        if b.path not in places:
            places[b.path] = np.array(sorted({crc32(name.encode()) % _NAMES for name in b.path}), np.int64)
        row[places[b.path]] = 1
        row[-3:] = min(len(b.text), 2000) ** 0.5 / 20, b.linked, 1
    for at, words in slices(pa.array([b.text for b in blocks], pa.string())):
        place = words.text_of() * _WORDS + (words.hashes % np.uint64(_WORDS)).astype(np.int64)
        counts = np.bincount(place, minlength=words.texts * _WORDS).reshape(-1, _WORDS)
        out[at : at + words.texts, _NAMES : _NAMES + _WORDS] = counts / np.maximum(words.counts, 1)[:, None]
    return np.split(out, np.cumsum([len(page) for page in pages])[:-1]) if pages else []


def _varied(page: list[tuple[Block, int]], others: list[str], draw: random.Random) -> list[tuple[Block, int]]:
    """The page with other names for its parts, and with more furniture before, in and after them."""
    renamed: dict[str, tuple[str, ...]] = {}

    def rename(path: tuple[str, ...]) -> tuple[str, ...]:
        out: list[str] = []
        for name in path:
            if name in _ARTICLE or name in _FURNITURE:
                if name not in renamed:
                    new = draw.choice(ARTICLE if name in _ARTICLE else FURNITURE)
                    renamed[name] = (new,) if new in _TAGS | {"article", "main"} else ("div", *new.split())
                out += renamed[name]
            else:
                out.append(name)
        return (*out, draw.choice(_INNER)) if draw.random() < 0.3 else tuple(out)

    out = [(b._replace(path=rename(b.path)), label) for b, label in page]
    inside = next((b.path[:-1] for b, label in out if label), ())
    for _ in range(draw.randint(1, 5)):
        name = draw.choice(FURNITURE)
        own = (name,) if name in _TAGS else (draw.choice(["div", "section", "ul"]), name)
        at, nested = draw.randint(0, len(out)), draw.random() < 0.4
        texts = [draw.choice(others)[: draw.choice([20, 80, 400])] for _ in range(draw.randint(1, 4))]
        more = [(Block((*(inside if nested else ()), *own, draw.choice(["p", "li", "div", "h3"])), t, draw.choice([0, 0, 1])), 0)
                for t in texts if t.strip()]
        out[at:at] = more
    return out


def fit_labeller(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES,
                 sample_blocks: int = SAMPLE_BLOCKS) -> Labeller:
    """Train on at most ``sample_pages`` pages, chosen by a hash of their text, and at most
    ``sample_blocks`` blocks of each, from its beginning and its end. Blocks that no name tells about
    are left out of the sample. Pages to label are read whole."""
    filled = pages.where(F.length(html_col) > 0).select(
        F.col(html_col).cast("string").alias("html"), F.xxhash64(html_col).alias("hash"))
    last = filled.select("hash").orderBy("hash").limit(sample_pages).agg(F.max("hash")).first()[0]
    sample = filled.where(F.col("hash") <= F.lit(last)).limit(sample_pages).collect()
    known = [[(b, known_label(b.path)) for b in read_blocks(r.html)] for r in sample]
    known = [[(b, label) for b, label in page if label is not None] for page in known]
    known = [page for page in known if page]
    draw, labeller = random.Random(1), Labeller(_NAMES + _WORDS + 3)
    # Names alone, for those that no page of the sample has.
    plain = [[(Block((name,) if name in _TAGS | {"article", "main"} else ("div", *name.split()), "", 0.0), label)]
             for names, label in ((ARTICLE, 1), (FURNITURE, 0)) for name in names]
    others = [b.text for page in known for b, _ in page] or ["text"]
    shown = known + plain + [_varied(page, others, draw) for page in known for _ in range(3)]
    shown = [_ends(page, sample_blocks) for page in shown]
    labeller.fit(_describe([[b for b, _ in page] for page in shown]),
                 [np.array([label for _, label in page]) for page in shown])
    return labeller


def main_text(pages: DataFrame, labeller: Labeller, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the blocks of the article in ``text_col``, joined by an empty line, in place of
    ``html_col``. Null and empty pages, and pages without an article, give an empty text. A column
    of ``pages`` named ``text_col`` is replaced."""
    fields = [f for f in pages.schema if f.name not in (html_col, text_col)]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                blocks = [read_blocks(html) for html in part.column(part.num_columns - 1).to_pylist()]
                scores = labeller.label(_describe(blocks))
                texts = ["\n\n".join(b.text for b, s in zip(page, own) if s > 0.5) for page, own in zip(blocks, scores)]
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], [*names, text_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), f"`{text_col}` string"])
    return pages.select(*(F.col(f"`{n}`") for n in names), F.col(html_col).cast("string").alias(free_name(names, "html"))).mapInArrow(run, schema)
