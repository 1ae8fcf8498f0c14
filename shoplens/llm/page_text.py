"""Extracting the main text of web pages with wrappers inferred for each host.

A page is a stream of tags and texts. All pages of a host come from a few templates,
so their streams are aligned with each other. A text that most pages share at one place is fixed,
differing texts are a slot; a group that a page has several times in a row becomes a
repeated group, and a stretch that only some pages have an optional one. The result is the
host's wrapper, a regular expression without alternatives. Equal streams are added up before
different ones are aligned, so no task holds all pages of a host.

The wrapper then judges every page of its host. Shared texts before and after the main text are
part of the template and left out, inside the article too; between texts that vary they
are content. An article or main element is a hint to where the main text lies; the element
that holds the most varying text is taken as well if it lies elsewhere, and alone if there
is no hint. Menus, forms and other furniture inside the article are left out by their
element, or by a marked name that the wrapper has on several pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape
from operator import add

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                   r"""|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements that never hold main text; but an article's own header holds its title.
FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "iframe", "svg", "object", "audio", "video"}
#: Names in class, id or role that mark menus, adverts, notices and comments.
MARKS = set("""ad ads advert adverts advertisement advertisements advertising banner sponsor sponsors sponsored promo promos cookie cookies consent
    notice alert popup modal newsletter subscribe signup nav navigation navbar menu breadcrumb breadcrumbs sidebar side header footer foot masthead
    comment comments replies disqus respond related recommended share sharing social widget toolbar pagination search complementary contentinfo""".split())
#: Of these, names that inside an article mark its own title and remarks.
FRAME = {"header", "masthead", "notice", "alert", "side", "search"}
#: Words that may stand beside a mark in one name, as in ``related-posts``; with any other, as in ``related-work``, it is no mark.
LAYOUT = set("""site page main top bottom left right global primary secondary mobile sticky box bar list link links button buttons icon icons area block
    container wrapper wrap section form slot unit post posts article articles stories entry item items message thread inner overlay body""".split())
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a new one of the same group ends.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(maxsize=1 << 14)
def marks_in(names: str) -> frozenset[str]:
    """The marks among names separated by spaces; a compound counts only if all its words are marks or layout words."""
    parts = [{p for p in re.split(r"[\d_-]+", name) if p} for name in names.lower().split()]
    return frozenset(p for ps in parts if ps <= MARKS | LAYOUT for p in ps & MARKS)


def _closed(stack: list[tuple[str, str, bool]], tags: set[str]) -> int:
    """The depth to which a new element closes open ones, as HTML lets end tags be left out."""
    for depth in range(len(stack) - 1, -1, -1):
        if stack[depth][0] in tags:
            return depth
        if stack[depth][0] not in INLINE:
            break
    return len(stack)


def blocks_of(html: str) -> list[tuple[str, str, str]]:
    """(path, text, gap) of each block of text outside furniture elements, in page order.

    The path names the open block elements, each with its class or id without digits.
    Elements with a marked name begin with ``!`` and are blocks of their own. The gap is what
    separates the text from the one before: a line break, or a space or nothing inside a line.
    Character references are decoded; white space inside a block is one space.
    """
    stack: list[tuple[str, str, bool]] = []  # tag, label, inside furniture
    found, held, at, gap = [], [], 0, "\n"

    def end_block(after: str = "\n") -> None:
        nonlocal gap
        raw = "".join(held)
        text = " ".join(raw.split())
        if gap != "\n" and raw[:1].isspace():
            gap = " "
        if text:
            found.append(("/".join(label for tag, label, _ in stack if tag not in INLINE or label[0] == "!"), text, gap))
            gap = " " if not after and raw[-1].isspace() else after
        elif after:
            gap = after
        held.clear()

    for token in TOKEN.finditer(html):
        if not (stack and stack[-1][2]):
            held.append(unescape(html[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
        else:
            end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                if tag in INLINE and any(label[0] == "!" for _, label, _ in stack[depth:]):
                    end_block("")
                del stack[depth:]
        elif tag not in VOID and not token[4].rstrip().endswith("/"):
            if tag not in INLINE:
                del stack[_closed(stack, SELF_CLOSING.get(tag, {"p"})):]
            names = [(k.lower(), v.strip("\"'")) for k, v in LABEL.findall(token[4])]
            inside = any(t in ("article", "main") for t, _, _ in stack)
            if tag in ("html", "body", "main", "article"):
                marked = tag == "article" and any("comment" in v.lower().split() for _, v in names)
            else:  # a heading's id is made of its words
                marks = {m for k, v in names if k != "id" or not re.fullmatch("h[1-6]", tag) for m in marks_in(v)}
                marked = bool(marks - FRAME or marks and not inside)
            if marked and tag in INLINE:
                end_block("")
            name = next((("#" if k == "id" else ".") + re.sub(r"[\d/]+", "", v.split()[0]) for k, v in names if k != "role" and v.strip()), "")
            stack.append((tag, "!" * marked + tag + name, bool(stack and stack[-1][2]) or tag in FURNITURE and not (tag == "header" and inside)))
    if not (stack and stack[-1][2]):
        held.append(unescape(html[at:]))
    end_block()
    return found


#: Elements by which a page marks its main text.
HINT = re.compile(r"(?:^|/)(article|main)\b")
#: So many different pages must share a text before it can be part of the template.
SEVERAL = 3
#: Longest group of neighbouring items that is recognised as repeated.
LONGEST_GROUP = 6

# A wrapper is a list of items [path, text key, optional, repeated, characters, pages]. The key names a text that most
# pages of the host have; 0 stands for a slot, where the texts differ.


def text_key(path: str, text: str) -> int:
    """A 64-bit number for a text and where it stands; never 0."""
    raw = f"{path}\0{text}".encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(raw, digest_size=8).digest(), "little", signed=True) or 1


def combined(x: list, y: list, pages: int, repeated: bool = False) -> list:
    return [x[0], x[1], x[2] or y[2], repeated or x[3] or y[3], x[4] + y[4], pages]


def fold(items: list[list]) -> list[list]:
    """``items`` with every group that comes several times in a row as one repeated group."""
    for size in range(1, LONGEST_GROUP + 1):
        out: list[list] = []
        for item in items:
            out.append(item)
            if len(out) >= 2 * size and all(out[i][:2] == out[i - size][:2] for i in range(-size, 0)):
                pairs = list(zip(out[-2 * size:-size], out[-size:]))
                out[-2 * size:] = [combined(x, y, max(x[5], y[5]), repeated=True) for x, y in pairs]
        items = out
    return items


def page_wrapper(paths: Sequence[str], keys: Sequence[int], chars: Sequence[int], shared: set[int]) -> list[list]:
    """The wrapper of one page: texts in ``shared`` are fixed, all others slots."""
    return fold([[p, int(k) if k in shared else 0, False, False, int(n), 1] for p, k, n in zip(paths, keys, chars)])


def pooled(items: list[list], pages: Callable[[int, int], int]) -> list[list]:
    """One optional item of each kind, in order of appearance."""
    kinds: dict[tuple[str, int], list] = {}
    for item in items:
        kind = (item[0], item[1])
        seen = kinds.get(kind)
        kinds[kind] = combined(seen, item, pages(seen[5], item[5]), repeated=True) if seen else [*item[:2], True, *item[3:]]
    return list(kinds.values())


def align(a: list[list], b: list[list]) -> list[list]:
    """One wrapper that fits the pages of both.

    Equal items match. A stretch where they differ becomes a group of optional items, one of each
    kind, so wrappers stay short however many pages they cover.
    """
    if not a or not b:
        return a or b
    out: list[list] = []
    kinds = [[(x[0], x[1]) for x in items] for items in (a, b)]
    for step, i, k, j, m in SequenceMatcher(None, *kinds).get_opcodes():
        if step == "equal":
            out += [combined(x, y, x[5] + y[5]) for x, y in zip(a[i:k], b[j:m])]
        else:
            out += pooled(pooled(a[i:k], max) + pooled(b[j:m], max), add)
    return fold(out)


def same_layouts(wrappers: Iterable[list[list]]) -> dict[tuple, list[list]]:
    """The wrappers by their sequence of items, equal ones added up."""
    known: dict[tuple, list[list]] = {}
    for wrapper in wrappers:
        layout = tuple((x[0], x[1]) for x in wrapper)
        before = known.get(layout)
        known[layout] = [combined(x, y, x[5] + y[5]) for x, y in zip(before, wrapper)] if before else wrapper
    return known


def merged(wrappers: Iterable[list[list]]) -> list[list]:
    """One wrapper for all; the most frequent layouts are aligned first, so the order of the pages has no influence."""
    known = sorted(same_layouts(wrappers).items(), key=lambda kv: (-max((x[5] for x in kv[1]), default=0), kv[0]))
    return reduce(align, [wrapper for _, wrapper in known], [])


def container(wrapper: list[list]) -> str:
    """The path of the innermost element around blocks that hold over half of the varying text."""
    held: dict[str, int] = {}
    slots = [(item[0], item[4]) for item in wrapper if not item[1] and "!" not in item[0]]
    for path, chars in slots:
        parts = path.split("/")
        for depth in range(1, len(parts)):
            name = "/".join(parts[:depth])
            held[name] = held.get(name, 0) + chars
    total = sum(chars for _, chars in slots)
    return max((p for p, n in held.items() if 2 * n > total), key=lambda p: (p.count("/"), p), default="")


def marked_parts(path: str) -> list[str]:
    """The paths of the marked elements on ``path``."""
    return [path[:m.end()] for m in re.finditer(r"(?:^|/)![^/]*", path)]


def joined(blocks: list[tuple[str, str, str]], chosen: list[bool]) -> str:
    """The chosen blocks' texts with the gaps between them; left-out text inside a line leaves a space."""
    out, gaps = [], ""
    for (_, text, gap), taken in zip(blocks, chosen):
        gaps += gap
        if taken:
            out += ["\n" if "\n" in gaps else gaps[:1], text] if out else [text]
        gaps = "" if taken else gaps + " "
    return "".join(out)


@dataclass(frozen=True)
class Verdict:
    """What a host's wrapper says of its pages: where the main text lies, marked elements that are furniture, and template texts."""

    top: str
    furniture: set[str]
    template: set[int]


def judged(wrapper: list[list], n_pages: int) -> Verdict:
    """Texts that most pages share are template where they come before or after the main text.

    Between slots that most pages have, they are the article's own, like the headings of a recipe.
    """
    top = container(wrapper)
    core = [item for item in wrapper if HINT.search(item[0])] or [item for item in wrapper if not top or item[0].startswith(top + "/")]
    slots = [i for i, item in enumerate(core) if not item[1] and 2 * item[5] > n_pages]
    inner = {item[1] for item in core[slots[0]:slots[-1]]} if slots else set()
    return Verdict(top, {part for item in wrapper if item[5] > 1 for part in marked_parts(item[0])},
                   {item[1] for item in wrapper if item[1]} - inner)


def page_text(html: str | None, host: Verdict | None) -> str:
    """The article of one page; see ``extract_text``."""
    blocks = blocks_of(html or "")
    hints = [{m[1] for m in HINT.finditer(p)} for p, _, _ in blocks]
    hint = next((h for h in ("article", "main") if any(h in found for found in hints)), None)
    if not host:
        kept = [hint is not None or "!" not in p for p, _, _ in blocks]
        return joined(blocks, [k and (hint is None or hint in found) for k, found in zip(kept, hints)])
    kept = [host.furniture.isdisjoint(marked_parts(p)) for p, _, _ in blocks]
    within = [not host.top or p.startswith(host.top + "/") for p, _, _ in blocks]
    if hint and any(a and hint in found for a, found in zip(within, hints)):
        within = [False] * len(blocks)  # the hint is more exact than the element around it
    main = [k and (a or hint in found) for k, a, found in zip(kept, within, hints)]
    own = [m and text_key(p, t) not in host.template for m, (p, t, _) in zip(main, blocks)]
    size = lambda chosen: sum(len(t) for (_, t, _), c in zip(blocks, chosen) if c)
    if (hint or host.top) and 2 * size(own) < size(main):
        own = main  # a page of mostly shared text is a copy of others, not a template
    return joined(blocks, own if any(own) else kept)


def infer_wrappers(pages: DataFrame, host: str, html: str) -> DataFrame:
    """One row per host with several different pages: ``host`` and ``verdict`` (JSON).

    Spark counts on how many pages each text stands. Each page then becomes a stream of fixed texts and
    slots; equal streams are added up, and different ones aligned, first in 64 groups for a host.
    """
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, page in zip(batch["host"], batch["html"]):
                blocks = blocks_of(page or "")
                rows.append((name, [p for p, _, _ in blocks], [text_key(p, t) for p, t, _ in blocks], [len(t) for _, t, _ in blocks]))
            yield pd.DataFrame(rows, columns=["host", "paths", "keys", "chars"])

    streams = pages.select(F.col(host).alias("host"), F.col(html).alias("html")).mapInPandas(
        parsed, "host string, paths array<string>, keys array<long>, chars array<int>")
    different = stored(streams.where(F.size("keys") > 0).withColumn("content", F.xxhash64("keys")).dropDuplicates(["host", "content"]), "page_streams")
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages")).where("n_pages > 1")
    shared = (different.select("host", F.explode(F.array_distinct("keys")).alias("key"))
              .groupBy("host", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= SEVERAL)
              .join(sizes, "host").where("2 * n > n_pages").groupBy("host").agg(F.collect_list("key").alias("shared")))
    schema = "host string, n_pages long, salt int, wrapper string"

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for (name, n), group in batch.groupby(["host", "n_pages"]):
                fixed = set() if group["shared"].iloc[0] is None else set(group["shared"].iloc[0].tolist())
                layouts = same_layouts(page_wrapper(p, k, c, fixed) for p, k, c in zip(group["paths"], group["keys"], group["chars"]))
                rows += [(name, n, text_key("", repr(layout)) % 64, json.dumps(w)) for layout, w in layouts.items()]
            yield pd.DataFrame(rows, columns=["host", "n_pages", "salt", "wrapper"])

    def again(group: pd.DataFrame) -> pd.DataFrame:
        return group.head(1).assign(wrapper=json.dumps(merged(map(json.loads, group["wrapper"]))))

    def last(group: pd.DataFrame) -> pd.DataFrame:
        found = judged(merged(map(json.loads, group["wrapper"])), int(group["n_pages"].iloc[0]))
        return pd.DataFrame({"host": group["host"].head(1), "verdict": json.dumps([found.top, sorted(found.furniture), sorted(found.template)])})

    parts = different.join(sizes.join(shared, "host", "left"), "host").select("host", "n_pages", "shared", "paths", "keys", "chars")
    return (parts.mapInPandas(first, schema).groupBy("host", "salt").applyInPandas(again, schema)
            .groupBy("host").applyInPandas(last, "host string, verdict string"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the page's main text, and ``n_chars``, its length.

    Blocks are joined by line breaks. The main text is what the page marks as its article (or
    else its main element) and the element in which the host's wrapper has most of its varying
    text, without texts before or after it that most pages of the host share. Pages that
    consist mostly of shared text are copies and keep it. Null and empty pages have an empty
    text. Repeated rows count as one page for the wrapper, and each gets its text. Pages without a
    host share one wrapper. The order of the pages has no influence. Existing columns ``text``
    and ``n_chars`` are replaced.
    """
    host = F.regexp_extract(F.lower(F.col(f"`{url_col}`")), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("text", "n_chars")]
    rows = pages.select(F.struct(*kept).alias("row"), F.coalesce(host, F.lit("")).alias("host"), F.col(f"`{html_col}`").alias("html"))
    verdicts = stored(infer_wrappers(rows, "host", "html"), "wrappers")

    @F.pandas_udf("string")
    def text(html: pd.Series, verdict: pd.Series) -> pd.Series:
        read = {v: Verdict(top, set(furniture), set(template)) for v in verdict.dropna().unique() for top, furniture, template in [json.loads(v)]}
        return pd.Series([page_text(h, read.get(v)) for h, v in zip(html, verdict)], dtype=object)

    found = rows.join(verdicts, "host", "left").select("row", text("html", "verdict").alias("text"))
    return found.select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))
