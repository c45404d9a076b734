"""The main text of web pages, as the best-scoring contiguous stretch of words and tags.

Every word of a page scores by the element it stands in and every tag costs a
fixed amount.  One linear scan finds the stretch with the highest sum: long
runs of words with few tags, which is where articles are.  The scores are those
that best find the article on pages that mark theirs, with the marks hidden, so
no page has to be labelled by hand.  Inside the stretch, blocks that are plainly not the
article's own (menus, forms, adverts, reader comments) are left out.  Where a
page marks its article, tags and such blocks inside it cost nothing, so that
the stretch spans all of it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

#: Pages with a marked article that the scores are counted on, at most.
LABELLED_PAGES = 2000

#: Comments, elements without text of their own, tags with their attributes, and text. A self-closed or unclosed icon,
#: list or button is a plain tag, so it can't take the rest of the page with it.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                   r"|<(svg|select|button)(?=[\s>])(?:[^>]*[^/>])?>.*?</\2\s*>"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>?|<[a-z][^<>]*\Z|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Whole names of classes, ids and roles that say that a block isn't the article's own. The telling word may be
#: qualified (``site-footer``) or name a box (``share-buttons``), but not say what the layout has (``has-sidebar``)
#: or qualify a topic (``social-history``).
SIDE_NAMES = re.compile(r"(?:(?!has|no|with|without)[a-z0-9]+[_-]+)*"
                        r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|masthead|cookies?|"
                        r"consent|notice|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|comments?|"
                        r"replies|disqus|complementary|contentinfo|navigation|search|login)"
                        r"(?:[_-]+(?:area|articles|bar|block|body|bottom|box|buttons|container|content|form|icons|inner|items?|left|"
                        r"links?|list|main|posts|right|section|signup|slot|stories|thread|top|unit|widget|wrap|wrapper|[0-9]+))*", re.I)
SIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "dialog"}
MAIN_TAGS = {"article", "main"}
BLOCK_TAGS = SIDE_TAGS | MAIN_TAGS | set(
    "address blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li "
    "ol p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Why a block is a side block: its tag or its names.
TAGGED, NAMED = 1, 2
#: Score of a word by its place, and of a tag. With an article marked, other words are ``outside``.
SCORES = {"main": 2.0, "outside": -1.0, "plain": 1.0, "list": 0.3, "link": -0.5, "side": -0.3, "tag": -0.3}
CHOICES = [SCORES | {"tag": tag, "side": side, "link": link}
           for tag in (-0.3, -0.1, -0.5, -1.0, -2.0) for side in (-0.3, -1.0) for link in (-0.5, 0.3)]


def _side(open_tags: list[tuple[str, int]], anywhere: bool) -> bool:
    """Whether text below these tags stands beside the article.

    Around a marked article only names count, since a form or an unclosed menu
    may hold the whole page, and with ``anywhere`` nothing does.
    """
    main = next((i for i, (name, _) in enumerate(open_tags) if name in MAIN_TAGS), None)
    if main is None:
        return any(side for _, side in open_tags)
    return any(side for _, side in open_tags[main:]) or not anywhere and any(side == NAMED for _, side in open_tags[:main])


def parse(page: str, anywhere: bool = False) -> Iterator[tuple[str, str, bool, bool]]:
    """The page's pieces in order: ``(place, text, in_article, starts_block)``; a tag has the place ``tag`` and no text.

    With ``anywhere``, articles marked within side blocks count too.
    """
    open_tags: list[tuple[str, int]] = []
    new_block = True
    for match in TOKEN.finditer(page):
        piece, tag = match.group(), match.group(4)
        if tag is None:
            if piece[0] != "<" or piece == "<":
                names = [name for name, _ in open_tags]
                main = bool(MAIN_TAGS.intersection(names))
                place = ("side" if _side(open_tags, anywhere) else "link" if "a" in names and not main
                         else "main" if main else "list" if "li" in names or "td" in names else "plain")
                yield place, piece, main, new_block
                new_block = False
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            new_block = True
        if match.group(3):
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if at is not None:
                del open_tags[at:]
        elif tag not in VOID_TAGS and not match.group(5).endswith("/"):
            names = " ".join("".join(m) for m in NAMES.findall(match.group(5))).split()
            inside = any(name in MAIN_TAGS for name, _ in open_tags)
            side = TAGGED if tag in SIDE_TAGS and not (tag == "header" and inside) else 0
            if tag not in ("body", "html", *MAIN_TAGS) and any(map(SIDE_NAMES.fullmatch, names)):
                side = NAMED
            if tag == "h1":  # a form around a page's title holds the page
                open_tags = [(name, 0 if name == "form" and kind == TAGGED else kind) for name, kind in open_tags]
            open_tags.append((tag, side))
        yield "tag", " " if tag == "br" else "", any(name in MAIN_TAGS for name, _ in open_tags), False


def best_stretch(values: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous run with the highest sum, in one pass; (0, 0) if none is above zero."""
    best, stretch, total, begin = 0.0, (0, 0), 0.0, 0
    for i, value in enumerate(values):
        total += value
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, stretch = total, (begin, i + 1)
    return stretch


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """Blocks of the best-scoring stretch of the page, two line feeds between them; empty if it has none."""
    pieces = list(parse(page or ""))
    marked = any(main and place == "main" for place, _, main, _ in pieces)
    if not marked and any(main and text.strip() for _, text, main, _ in pieces):
        pieces = list(parse(page, anywhere=True))
        marked = any(place == "main" for place, _, _, _ in pieces)
    values = [0.0 if marked and main and place in ("tag", "side") else scores["tag"] if place == "tag" else
              scores["outside" if marked and place in ("plain", "list", "link") else place] * len(text.split())
              for place, text, main, _ in pieces]
    blocks: list[list[str]] = []
    broken = True
    for place, text, main, new_block in pieces[slice(*best_stretch(values))]:
        broken |= new_block
        if place == "side" or not text or marked and not main and place != "tag":
            continue
        if broken or not blocks:
            blocks.append([])
        broken = False
        blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(line for line in lines if line)


def _try_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How well each choice of scores finds the marked articles with the marks hidden."""
    found = [0.0] * len(CHOICES)
    for batch in batches:
        for page in batch.column("html").to_pylist():
            pieces = [("plain" if place == "main" else place, len(text.split()) if place != "tag" else 1, main and place == "main")
                      for place, text, main, _ in parse(page or "")]
            whole = sum(n for _, n, main in pieces if main)
            for k, scores in enumerate(CHOICES):
                begin, end = best_stretch([scores[place] * n for place, n, _ in pieces])
                chosen = [(n, main) for place, n, main in pieces[begin:end] if place not in ("tag", "side")]
                if whole:
                    found[k] += 2 * sum(n for n, main in chosen if main) / (whole + sum(n for n, _ in chosen))
    yield pa.RecordBatch.from_pydict({"choice": pa.array(range(len(CHOICES)), pa.int32()), "found": pa.array(found)})


def learn_scores(pages: DataFrame, limit: int = LABELLED_PAGES) -> dict[str, float]:
    """The scores that best find the articles of up to ``limit`` pages that mark theirs.

    Which pages are used depends on their ids only.  Without any, the first choice holds.
    """
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id")
    chosen = stored(marked.orderBy(F.xxhash64("page_id"), "page_id").limit(limit), "labelled-pages")
    labelled = pages.join(chosen, "page_id", "left_semi").select(F.col("html").cast("string"))
    tried = labelled.mapInArrow(_try_scores, "choice int, found double").groupBy("choice").agg(F.sum("found").alias("found"))
    best = tried.orderBy(F.desc(F.round("found", 3)), "choice").first()
    return CHOICES[best["choice"]] if best and best["found"] else SCORES


def extract_main_text(pages: DataFrame, scores: dict[str, float] | None = None) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html, ...)``.

    ``text`` is empty where a page is null, empty or has no article.  Ids and
    addresses may be null or repeat; cut-off markup is read as far as it goes;
    an empty table gives no rows.
    """
    scores = scores or learn_scores(pages)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [main_text(page, scores) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(run, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every stored page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
