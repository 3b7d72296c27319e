"""Main text of web pages by wrapper induction.

Each page becomes a tree of its block elements.  Pages of one host are aligned with one of
them by simple tree matching.  A place that shows the same text on different pages belongs to
the host's template; places whose text varies are content, and so is a template's text in another place.  Elements that are no article
text on any site, such as menus, forms or scripts, are left out before.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

MIN_PAGES = 3  # different pages that must show a text in one place before it counts as template
MIN_SHARE = 0.5  # and their share among the host's different pages that have this place

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td
tfoot th thead tr ul""".split())
# Elements whose text never belongs to an article.
DROPPED = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object select svg template".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold the article whatever their names are.
KEPT = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
# Elements whose text in an article is its own, even if other pages have the same.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Whole names in class, id or role that mark other parts of a page.
MARKS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice
popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe widget""".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def parse_page(html: str) -> tuple[list[str], list[str]]:
    """The tree of blocks that may be content, and their texts in page order.

    The tree is a list of entries, depth and label; the label of a text is `#`, or `#!` for headings
    and paragraphs of an article.  If the page has an `article` or `main` element, only what lies inside
    such elements counts.  Elements with a name in `MARKS` are left out, unless they hold most of the
    page's text.  Time grows with the length of the page, however deep its elements are nested.
    """
    tree: list[tuple[int, str, bool, int]] = []
    texts: list[str] = []
    open_: list[tuple[str, bool, bool, int]] = []  # tag, dropped, inside an article, innermost marked element
    n_open: Counter[str] = Counter()
    dropped = inside = seen_article = False
    mark, around = 0, [0]  # the marked element around each marked element; 0 stands for the page
    waiting: list[str] = []

    def flush():
        if waiting:
            if not dropped and (text := " ".join(unescape("".join(waiting)).split())):
                tree.append((len(open_), "#!" if inside and open_ and open_[-1][0] in PROSE else "#", inside, mark))
                texts.append(text)
            waiting.clear()

    place, end = 0, len(html)
    while place < end:
        token = _TOKEN.search(html, place)
        if not dropped:
            waiting.append(html[place:token.start() if token else end])
        if not token:
            break
        place = token.end()
        if not token[2]:
            continue
        tag, closes = token[2].lower(), bool(token[1])
        if tag == "br":
            waiting.append(" ")
            continue
        if tag in RAW and not closes:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, place)
            place = close.end() if close else end
            continue
        names = "" if closes or "=" not in token[3] else " ".join(filter(None, sum(_NAMES.findall(token[3]), ()))).lower()
        marked = bool(names) and not MARKS.isdisjoint(names.split()) and tag not in KEPT
        if closes:
            if tag in BLOCKS or n_open[tag]:
                flush()
            if n_open[tag]:
                last = ""
                while last != tag:
                    last = open_.pop()[0]
                    n_open[last] -= 1
                dropped, inside, mark = open_[-1][1:] if open_ else (False, False, 0)
            continue
        if tag in VOID or tag not in BLOCKS and tag not in DROPPED and not marked:
            if tag == "hr":
                flush()
            continue
        flush()
        if tag in BLOCKS and open_ and open_[-1][0] in ("p", tag if tag in ("li", "dd", "dt", "td", "th", "tr", "option") else "p"):
            n_open[open_.pop()[0]] -= 1
            dropped, inside, mark = open_[-1][1:] if open_ else (False, False, 0)
        if tag in ("article", "main"):
            # The first article can't be part of a menu or advert, so one of these was not closed.
            dropped, inside, marks = dropped and seen_article, True, mark if seen_article else 0
            seen_article = True
        if marked:
            around.append(mark)
            mark = len(around) - 1
        dropped = dropped or tag in DROPPED or tag == "header" and not inside
        if not dropped:
            tree.append((len(open_), f"{tag}.{names}" if names else tag, inside, mark))
        open_.append((tag, dropped, inside, mark))
        n_open[tag] += 1
    flush()
    counted = [x for x in tree if x[1].startswith("#")]
    held = [0] * len(around)
    for (_, _, within, own), text in zip(counted, texts, strict=True):
        if within or not seen_article:
            held[own] += len(text)
    for i in range(len(around) - 1, 0, -1):
        held[around[i]] += held[i]
    large = [True]
    for i in range(1, len(around)):
        large.append(large[around[i]] and 2 * held[i] > held[0])

    def stays(entry):
        return (entry[2] or not seen_article) and large[entry[3]]

    return [f"{x[0]} {x[1]}" for x in tree if stays(x)], [t for x, t in zip(counted, texts, strict=True) if stays(x)]


class Tree:
    """A page's blocks in page order: label, children, number of its text (else -1), size and shape of each."""

    def __init__(self, entries: tuple[str, ...], shapes: dict[tuple, int]):
        self.labels, self.children, self.texts = [""], [[]], [-1]
        stack, n_texts = [(-1, 0)], 0
        for entry in entries:
            depth, label = entry.split(" ", 1)
            while stack[-1][0] >= int(depth):
                stack.pop()
            node = len(self.labels)
            self.children[stack[-1][1]].append(node)
            self.labels.append(label)
            self.children.append([])
            self.texts.append(n_texts if label == "#" else -1)
            n_texts += label.startswith("#")
            stack.append((int(depth), node))
        self.n_texts = n_texts
        self.sizes, self.shapes = [1] * len(self.labels), [0] * len(self.labels)
        for node in range(len(self.labels) - 1, -1, -1):  # children stand after their parents
            own = self.children[node]
            self.sizes[node] += sum(self.sizes[c] for c in own)
            # equal trees get equal numbers, in both pages that share `shapes`
            self.shapes[node] = shapes.setdefault((self.labels[node], *(self.shapes[c] for c in own)), len(shapes))


def _best_order(n: int, m: int, gains: Callable[[int], np.ndarray]) -> tuple[int, list[tuple[int, int]]]:
    """The largest sum of gains from pairs of places that rise on both sides, and these pairs from last to first.

    `gains(i)` has the gain of place i on the left with each of the m places on the right.  Only
    some of the n rows of sums are kept; those between are made again on the way back.
    """
    def after(row, i):
        return np.maximum.accumulate(np.concatenate([row[:1], np.maximum(row[1:], row[:-1] + gains(i))]))

    step, row = isqrt(n) + 1, np.zeros(m + 1, np.int32)
    kept = [row]
    for i in range(n):
        row = after(row, i)
        if (i + 1) % step == 0:
            kept.append(row)
    pairs, i, j = [], n, m
    while i and j:
        start = (i - 1) // step * step
        rows = [kept[start // step]]
        for k in range(start, i):
            rows.append(after(rows[-1], k))
        while i > start and j:
            if rows[i - start][j] == rows[i - start - 1][j]:
                i -= 1
            elif rows[i - start][j] == rows[i - start][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
    return int(row[-1]), pairs


def _differing(a: Tree, b: Tree, left: list[int], right: list[int]) -> tuple[int, int, int]:
    """Where two lists of subtrees begin to differ in shape, and where each of them ends to."""
    start, stop, halt = 0, len(left), len(right)
    while start < min(stop, halt) and a.shapes[left[start]] == b.shapes[right[start]]:
        start += 1
    while min(stop, halt) > start and a.shapes[left[stop - 1]] == b.shapes[right[halt - 1]]:
        stop, halt = stop - 1, halt - 1
    return start, stop, halt


def _best_pairs(a: Tree, b: Tree, left: list[int], right: list[int], known: dict) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of subtrees: the number of matched nodes, and which of the lists match.

    `known` keeps the number of matched nodes for each two shapes, as subtrees of equal shape match alike.
    """
    def alike(some, others):
        """Two nodes for each two shapes with equal labels."""
        by_label = defaultdict(list)
        for y in {b.shapes[y]: y for y in others}.values():
            by_label[b.labels[y]].append(y)
        return [(x, y) for x in {a.shapes[x]: x for x in some}.values() for y in by_label.get(a.labels[x], ())]

    def unknown(some, others):
        return [(x, y) for x, y in alike(some, others) if (a.shapes[x], b.shapes[y]) not in known]

    def ordered(some, others):
        numbers = {shape: k for k, shape in enumerate(dict.fromkeys(b.shapes[y] for y in others))}
        places = np.array([numbers[b.shapes[y]] for y in others], np.int64)
        matches = defaultdict(list)
        for x, y in alike(some, others):
            matches[a.shapes[x]].append((numbers[b.shapes[y]], known[a.shapes[x], b.shapes[y]]))

        def gains(i):
            values = np.zeros(len(numbers), np.int32)
            for number, value in matches.get(a.shapes[some[i]], ()):
                values[number] = value
            return values[places]

        return _best_order(len(some), len(others), gains)

    waiting = unknown(left, right)
    while waiting:
        x, y = waiting[-1]
        shapes = a.shapes[x], b.shapes[y]
        start, stop, halt = _differing(a, b, a.children[x], b.children[y])
        some, others = a.children[x][start:stop], b.children[y][start:halt]
        deeper = [] if shapes in known else unknown(some, others)
        if not deeper:
            if shapes not in known:
                same = a.children[x][:start] + a.children[x][stop:]
                known[shapes] = 1 + sum(a.sizes[c] for c in same) + (ordered(some, others)[0] if some and others else 0)
            waiting.pop()
        waiting += deeper
    most, pairs = ordered(left, right)
    return most, [(left[i], right[j]) for i, j in pairs]


def match_trees(a: Tree, b: Tree) -> list[tuple[int, int]]:
    """Nodes of two trees that are in the same place: in order, and children only under matched parents.

    Simple tree matching finds the largest number of node pairs.  Children of equal shape at both ends
    belong to such a largest match, so only what lies between them has to be compared.
    """
    pairs, stack, known = [], [(0, 0)], {}
    while stack:
        x, y = stack.pop()
        pairs.append((x, y))
        left, right = a.children[x], b.children[y]
        start, stop, halt = _differing(a, b, left, right)
        stack += zip(left[:start], right[:start], strict=True)
        stack += zip(left[stop:], right[halt:], strict=True)
        left, right = left[start:stop], right[start:halt]
        if len(left) == len(right) == 1:
            stack += [(left[0], right[0])] if a.labels[left[0]] == b.labels[right[0]] else []
        elif left and right:
            stack += _best_pairs(a, b, left, right, known)[1]
    return pairs


def aligned(page: tuple[str, ...], model: tuple[str, ...]) -> list[int]:
    """For each text of a page, the number of the model page's text in the same place, else -1."""
    shapes: dict[tuple, int] = {}
    a, b = Tree(page, shapes), Tree(model, shapes)
    places = [-1] * a.n_texts
    for mine, other in match_trees(a, b):
        if a.texts[mine] >= 0:
            places[a.texts[mine]] = b.texts[other]
    return places


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: the id, the url, `text` and `n_chars`.

    Blocks are joined by two line feeds; white space inside a block becomes one space.  Null
    and empty pages, and pages without content, give an empty text.  Every row gives one row,
    repeated ones too.  Pages without a host are compared with each other.  Copies of a page count as one
    page when the template is found, so an article isn't taken for template because it was
    published twice.  Headings and paragraphs of an article stay even if all pages have them.  Pages may be
    long and deeply nested; where two pages of a host differ in long lists, time grows with the product of
    the lists' lengths.
    """
    source = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"),
                          F.coalesce(F.lower(F.regexp_extract(F.col(url), "^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")).alias("host"))
    id_type = source.schema["id"].dataType.simpleString()

    def parsed(frames):
        for f in frames:
            found = [parse_page(h or "") for h in f["html"]]
            yield f[["id", "url", "host"]].assign(tree=[x[0] for x in found], texts=[x[1] for x in found])

    read = stored(source.mapInPandas(parsed, f"id {id_type}, url string, host string, tree array<string>, texts array<string>")
                  .withColumn("main", F.xxhash64(F.array_max(F.transform("texts", lambda t: F.struct(F.length(t), t))))), "pages")
    models = stored(read.where(F.size("texts") > 0).groupBy("host").agg(
        F.min_by("tree", F.struct(F.xxhash64("main"), F.col("tree"))).alias("model")), "models")

    def placed(frames):
        known = lru_cache(512)(aligned)  # pages of one host are often built alike
        for f in frames:
            places = [known(tuple(t), tuple(m)) for t, m in zip(f["tree"], f["model"], strict=True)]
            yield f[["host", "main", "hashes"]].assign(places=places)

    hashes = F.transform("texts", lambda t: F.xxhash64(t)).alias("hashes")
    shown = (read.select("host", "main", "tree", hashes).distinct().join(models, "host").mapInPandas(
                 placed, "host string, main long, hashes array<long>, places array<int>")
             .select("host", "main", F.explode(F.arrays_zip("places", "hashes")).alias("at"))
             .select("host", "main", "at.places", "at.hashes").where("places >= 0").distinct())
    by_text = shown.groupBy("host", "places", "hashes").agg(F.count("*").alias("n"))
    by_place = shown.select("host", "places", "main").distinct().groupBy("host", "places").agg(F.count("*").alias("all"))
    fixed = (by_text.where(F.col("n") >= MIN_PAGES).join(by_place, ["host", "places"]).where(F.col("n") >= MIN_SHARE * F.col("all"))
             .groupBy("host").agg(F.collect_set(F.struct("places", "hashes")).alias("fixed")))
    template = stored(models.join(fixed, "host"), "template")

    def cleaned(frames):
        known = lru_cache(512)(aligned)
        for f in frames:
            found = []
            for texts, own, tree, model, places, values in zip(*(f[c] for c in ("texts", "hashes", "tree", "model", "places", "values")), strict=True):
                if model is not None:
                    fixed = set(zip(places.tolist(), values.tolist(), strict=True))
                    at = zip(known(tuple(tree), tuple(model)), own.tolist(), strict=True)
                    texts = [t for t, x in zip(texts, at, strict=True) if x not in fixed]
                found.append("\n\n".join(texts))
            yield f[["id", "url"]].assign(text=found)

    # Pages without a template need no second alignment.
    rows = read.join(template, "host", "left").select(
        "id", "url", "texts", hashes, F.when(F.col("model").isNotNull(), F.col("tree")).alias("tree"), "model",
        F.col("fixed.places").alias("places"), F.col("fixed.hashes").alias("values"))
    return (rows.mapInPandas(cleaned, f"id {id_type}, url string, text string")
            .select(F.col("id").alias(page_id), F.col("url").alias(url), "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_text(read_table(spark, folder, "pages"))
