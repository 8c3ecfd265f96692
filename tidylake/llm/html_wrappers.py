"""Main text of web pages, with wrappers inferred from pages of the same host and form.

A page is a stream of tags and texts. Runs of equal neighbouring parts fold into
repeated groups. A host's pages are told apart by their form, the elements they are laid
out in, and each form has a wrapper. It starts as one folded page and is aligned with further
ones: what both have stays, what only one has becomes an optional group, and texts
become slots that remember which texts most pages have there. The result is a regular
expression without alternatives.

Every page is aligned with its form's wrapper, which thereby assigns its texts to slots;
what the wrapper lacks becomes an optional group, whose slots are known by the tag before
them. Slot texts are counted over all different pages of the form, copies once. Texts that
most pages have in a slot belong to the template, in articles as elsewhere, unless the page's
own text surrounds them: headings before it, parts of its lines and entries of its lists stay.
The main text is what else stands in the slots. The elements around a slot are a hint: parts for navigation, adverts,
forms, comments and the like are left out, and where articles hold at least half of the
text that differs between pages, only their slots count. Smaller ones are mere teasers.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidylake.llm.common import join_narrow, stored
from tidylake.llm.words import small_batches

#: Different pages of a form that its wrapper is inferred from, chosen by a hash of their content.
WRAPPER_PAGES = 12
#: A page with less than one part in so many of its own is a near copy of others, not a filled template, and keeps all its text.
COPY = 4
#: Most wrappers that a join broadcasts.
BROADCAST_HOSTS = 20_000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+))?""")

#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand inside a line of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_ARTICLE = {"article", "main"}
#: Elements that name what follows them, and those that list things of one kind.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "caption", "dt", "legend", "summary", "th"}
_ENTRIES = {"dd", "li", "td"}
#: Elements that hold no main text.
_ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select", "svg", "object", "audio", "video", "canvas"}
#: Classes, ids and roles that mark such parts. Other names may hold these words: a heading's id often repeats its text.
_ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
                "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
                "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

#: Elements that pages are laid out in.
_LAYOUT = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1|\Z)|<(/?)(body|div|section|article|main|nav|header|footer|aside|form|table|center|frameset)(?=[\s/>])((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)

#: Text slots by their surroundings, and the ranks of those that may hold main text.
ASIDE, UNMARKED, ARTICLE = "#aside", "#", "#article"
_RANKS = {UNMARKED: 1, ARTICLE: 2}


def attributes_of(text: str) -> list[tuple[str, str]]:
    """Names and values of a tag's attributes, in lower case."""
    return [(k.lower(), v.strip("\"'").lower()) for k, v in _ATTRIBUTE.findall(text)] if text and not text.isspace() else []


class Page:
    """A page's tokens, and its blocks of text with where they stand."""

    def __init__(self, html: str):
        self.tokens: list[str] = []
        self.texts: list[str] = []
        self.blocks: list[int] = []  # the block of each text
        self.elements: list[str] = []  # the element around each text's line
        self._open: list[tuple[str, bool, bool]] = []
        self._block = at = 0
        while True:
            tag = _TOKEN.search(html, at)
            self._text(html[at:tag.start() if tag else len(html)])
            if not tag:
                break
            at = tag.end()
            if tag[2]:
                name = tag[2].lower()
                if tag[1]:
                    self._end(name)
                else:
                    self._start(name, tag[3])
                    if name in _RAW:
                        end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(html, at)
                        at = end.end() if end else len(html)
                        self._end(name)

    def _text(self, text: str) -> None:
        if text and not text.isspace():
            _, aside, article = self._open[-1] if self._open else ("", False, False)
            self.tokens.append(ASIDE if aside else ARTICLE if article else UNMARKED)
            self.texts.append(text), self.blocks.append(self._block)
            self.elements.append(next((name for name, *_ in reversed(self._open) if name not in _INLINE), ""))
        elif text and self.texts and self.blocks[-1] == self._block:
            self.texts[-1] += " "

    def _start(self, name: str, attributes: str) -> None:
        _, aside, article = self._open[-1] if self._open else ("", False, False)
        names: set[str] = set()
        words: set[str] = set()  # without those of ids, which differ between pages
        for key, value in attributes_of(attributes):
            if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
                aside = True
            elif key in ("class", "id", "role"):
                names.update(value.split())
                if key != "id":
                    words.update(re.findall(r"[a-z]+", value))
        whole = name in _ARTICLE or name in ("html", "body")
        aside = aside or name in _ASIDE or name in _RAW or not whole and not names.isdisjoint(_ASIDE_NAMES)
        if name not in _INLINE:
            self._block += 1
            self.tokens.append(f"<{name}{'.' + '.'.join(sorted(words)) if words else ''}>")
        elif name == "br" and self.texts:
            self.texts[-1] += " "
        if name not in _VOID:
            self._open.append((name, aside, article or name in _ARTICLE or "main" in names and name != "body"))

    def _end(self, name: str) -> None:
        if name not in _INLINE:
            self._block += 1
            self.tokens.append(f"</{name}>")
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == name:
                del self._open[i:]
                break
            if name in _INLINE and self._open[i][0] not in _INLINE:
                break  # a stray end tag of an inline element closes no block


def fold(tokens: list[str], longest: int = 8) -> tuple[list[str], list[list[int]]]:
    """Tokens with runs of equal neighbouring parts as one repeated group, and the
    numbers of the texts that each remaining token stands for."""
    numbers = iter(range(len(tokens)))
    members = [[next(numbers)] if t.startswith("#") else [] for t in tokens]
    for size in range(1, longest + 1):
        at, out, held = 0, [], []
        while at < len(tokens):
            unit, end = tokens[at:at + size], at + size
            while tokens[end:end + size] == unit and len(unit) == size:
                end += size
            if end > at + size and "(" not in unit and ")+" not in unit:
                out += ["(", *unit, ")+"]
                held += [[], *([m for row in members[at + i:end:size] for m in row] for i in range(size)), []]
                at = end
            else:
                out.append(tokens[at]), held.append(members[at])
                at += 1
        tokens, members = out, held
    return tokens, members


def form_of(html: str) -> int:
    """A hash of the elements that a page is laid out in: those around the whole page, and the outermost that stand side by side."""
    levels: list[set[str]] = []
    depth = 0
    for tag in _LAYOUT.finditer(html):
        if tag[2]:
            depth = max(0, depth - 1)
        elif tag[3]:
            if depth == len(levels):
                levels.append(set())
            if depth < 2 or len(levels[depth - 1]) < 2:
                names = next((v for k, v in attributes_of(tag[4]) if k == "class"), "") if tag[3].lower() != "body" else ""
                levels[depth].add(".".join([tag[3].lower(), *sorted(set(re.findall(r"[a-z]+", names)))]))
            depth += 1
    side = next((i for i, level in enumerate(levels) if len(level) > 1), len(levels) - 1)
    return _hash("|".join(" ".join(sorted(level)) for level in levels[:side + 1]))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def infer_wrapper(pages: list[str]) -> list[dict]:
    """The wrapper of pages: tokens with ``optional``, and for text slots the
    ``fixed`` texts, which most pages have there."""
    wrapper: list[dict] = []
    for n, html in enumerate(pages):
        page = Page(html)
        tokens, members = fold(page.tokens)
        items = [{"token": t, "pages": 1, "texts": Counter({page.texts[i].strip() for i in m})} for t, m in zip(tokens, members)]
        if not n:
            wrapper = items
            continue
        merged = []
        for what, a, b, c, d in SequenceMatcher(None, [w["token"] for w in wrapper], tokens, autojunk=False).get_opcodes():
            if what == "equal":
                for old, new in zip(wrapper[a:b], items[c:d]):
                    merged.append({"token": old["token"], "pages": old["pages"] + 1, "texts": old["texts"] + new["texts"]})
            else:
                merged += wrapper[a:b] + items[c:d]
        wrapper = merged
    return [{"token": w["token"], "optional": w["pages"] < len(pages), "rank": _RANKS.get(w["token"], 0),
             "fixed": [t for t, n in w["texts"].items() if w["token"] in _RANKS and w["pages"] >= 3 and n >= 3 and 2 * n > w["pages"]]} for w in wrapper]


@lru_cache(maxsize=256)
def _read_wrapper(text: str) -> list[dict]:
    return json.loads(text)


@lru_cache(maxsize=4096)
def align(wrapper: str, tokens: tuple[str, ...]) -> list[dict]:
    """The wrapper's part for each of a page's folded tokens; tokens that the wrapper
    lacks are optional parts of their own. Pages of one form are aligned once."""
    known = _read_wrapper(wrapper)
    parts, before = [], ""
    for t in tokens:
        before = t if t.startswith("<") else before
        parts.append({"token": t, "optional": True, "rank": _RANKS.get(t, 0), "fixed": [], "slot": f"{t} {before}"})
    for a, b, size in SequenceMatcher(None, [w["token"] for w in known], tokens, autojunk=False).get_matching_blocks():
        parts[b:b + size] = [{**known[a + i], "slot": str(a + i)} for i in range(size)]
    return parts


def slot_texts(page: Page, wrapper: str) -> Iterator[tuple[dict, int]]:
    """The numbers of a page's texts that may be main text, each with the wrapper's part it stands in."""
    tokens, members = fold(page.tokens)
    for part, texts in zip(align(wrapper, tuple(tokens)), members):
        if part["rank"]:
            yield from ((part, i) for i in texts)


def in_articles(article: int, unmarked: int) -> bool:
    """Whether articles hold the main text, by the characters that differ between pages there and in unmarked elements."""
    return 0 < article >= unmarked


def own_texts(page: Page, slots: list[tuple[int, str, bool]]) -> list[int]:
    """The texts that belong to the page and not to its template.

    ``slots`` has each text's number and slot, and whether most pages have it there. Such
    texts stay as part of a line with own text, as a list's entry beside own ones, and as
    headings if own text comes next.
    """
    lines = {page.blocks[i] for i, _, shared in slots if not shared}
    lists = {slot for i, slot, shared in slots if not shared and page.elements[i] in _ENTRIES}
    own, before_own = [], False
    for i, slot, shared in sorted(slots, reverse=True):
        heading = page.elements[i] in _HEADINGS
        stays = not shared or page.blocks[i] in lines or slot in lists
        if stays or heading and before_own:
            own.append(i)
        if not heading:
            before_own = stays
    return own[::-1]


def main_text(html: str, wrapper: str = "[]", fixed: frozenset[int] | None = None, articles: bool | None = None) -> str:
    """The page's main text, one line per block; ``wrapper`` is its form's, as JSON.

    ``fixed`` (hashes of slots with template texts) and ``articles`` (whether articles
    hold the main text) come from all pages of the form. Without them, the wrapper's
    own texts and this page alone decide.
    """
    page = Page(html)
    slots, size = [], Counter()
    for part, i in slot_texts(page, wrapper):
        text = page.texts[i].strip()
        shared = text in part["fixed"] if fixed is None else _hash(f"{part['slot']}\n{text}") in fixed
        slots.append((i, part["slot"], part["rank"], shared))
        size[part["rank"], shared] += len(text)
    if articles is None:
        articles = in_articles(size[2, False], size[1, False])
    if articles and size[2, False]:
        slots = [s for s in slots if s[2] == 2]
    own = own_texts(page, [(i, slot, shared) for i, slot, _, shared in slots])
    if COPY * sum(len(page.texts[i]) for i in own) < sum(len(page.texts[i]) for i, *_ in slots):
        own = sorted(i for i, *_ in slots)
    blocks: dict[int, list[str]] = {}
    for i in own:
        blocks.setdefault(page.blocks[i], []).append(page.texts[i])
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def host_of(url: str) -> Column:
    """The host of a page's address in lower case; null or odd addresses share the empty host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _slot_rows(batches: Iterator) -> Iterator:
    """One row for each different slot text of a page, and one of -1 characters for each slot."""
    import pyarrow as pa

    names = ["slot", "text", "rank", "chars"]
    for batch in small_batches(batches):
        rows, held = [], []
        for n, (html, wrapper) in enumerate(zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())):
            page, found = Page(html), set()
            for part, i in slot_texts(page, wrapper):
                slot, text = _hash(part["slot"]), page.texts[i].strip()
                found |= {(slot, slot, part["rank"], -1), (slot, _hash(f"{part['slot']}\n{text}"), part["rank"], len(text))}
            rows += found
            held += [n] * len(found)
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
        yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(held, pa.int64())) for c in ("host", "form", "content")), *columns], ["host", "form", "content", *names])


def _extract(batches: Iterator) -> Iterator:
    import pyarrow as pa

    known = lru_cache(maxsize=256)(frozenset)
    for batch in small_batches(batches):
        columns = (batch[c].to_pylist() for c in ("html", "wrapper", "articles"))
        fixed = batch["fixed"]
        texts = [main_text(h or "", w or "[]", known(tuple(fixed[i].as_py() or ())), a) for i, (h, w, a) in enumerate(zip(*columns))]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page.

    Null html gives an empty text. Pages without a readable address share a host.
    Repeated rows are extracted each; other columns are ignored.
    """
    form = F.udf(lambda html: form_of(html or ""), "long", useArrow=True)
    pages = pages.select("page_id", "url", "html").withColumns({"host": host_of("url"), "form": form("html"), "content": F.xxhash64("html")})
    filled, key = pages.where("html != ''"), ["host", "form"]
    different = stored(filled.select(*key, "content").distinct(), "wrappers/pages")
    order = Window.partitionBy(*key).orderBy("content")
    sample = stored(different.withColumn("place", F.row_number().over(order)).where(F.col("place") <= WRAPPER_PAGES).drop("place"), "wrappers/sample")

    def infer(rows):
        import pandas as pd

        return pd.DataFrame({"host": rows["host"].head(1), "form": rows["form"].head(1), "wrapper": [json.dumps(infer_wrapper(list(rows.sort_values("content")["html"])))]})

    wrappers = stored(join_narrow(filled.select(*key, "content", "html"), sample, [*key, "content"], "left_semi").dropDuplicates([*key, "content"])
                      .groupBy(*key).applyInPandas(infer, "host string, form long, wrapper string"), "wrappers/inferred")

    # Equal rows of copies fall together, so each text counts once for each different page.
    held = (join_narrow(filled.select(*key, "content", "html"), wrappers, key, "inner", BROADCAST_HOSTS)
            .mapInArrow(_slot_rows, "host string, form long, content long, slot long, text long, rank long, chars long").distinct())
    counts = stored(held.groupBy(*key, "slot", "text", "rank", "chars").agg(F.count(F.lit(1)).alias("n")), "wrappers/texts")
    slots = counts.where("chars < 0").select(*key, "slot", F.col("n").alias("pages"))
    shared = (F.col("n") >= 3) & (2 * F.col("n") > F.col("pages"))
    own = {rank: F.sum(F.when(~shared & (F.col("rank") == rank), F.col("chars") * F.col("n")).otherwise(0)) for rank in (1, 2)}
    evidence = (join_narrow(counts.where("chars >= 0"), slots, [*key, "slot"], "inner").groupBy(*key)
                .agg(F.collect_list(F.when(shared, F.col("text"))).alias("fixed"), ((own[2] > 0) & (own[2] >= own[1])).alias("articles")))
    wrappers = stored(wrappers.join(evidence, key, "left"), "wrappers/judged")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return join_narrow(pages, wrappers, key, "left", BROADCAST_HOSTS).select("page_id", "url", "html", "wrapper", "fixed", "articles").mapInArrow(_extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    found = extract_text(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
