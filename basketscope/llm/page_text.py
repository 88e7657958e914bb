"""Main text of web pages, by wrappers inferred for each host.

Pages of one host mostly come from a few templates.  A page becomes a stream
of tags and text slots; adjacent repetitions fold into repeated groups.  The
distinct streams of a host are then aligned one after another: what differs
becomes an optional group, what repeats in one of them a repeated group.  The
result is the host's wrapper, a regular expression without alternatives.
Each of its text slots is judged once, by the elements around it: slots of
the article are kept, and menus, adverts, comments and the like are not.

Each page's text blocks are then looked up in its host's wrapper.

Odd input: null and empty pages have no text; pages without a host share one
wrapper; unclosed and misplaced tags are read as browsers mostly do; repeated
rows give repeated results; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import difflib
import html
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.blocks import stored

#: Elements whose content is not text to read.
HIDDEN = "script style noscript template textarea select svg math iframe object title"

#: Elements within a line of text; they neither end a block nor show in a wrapper.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)

#: Elements that browsers close by themselves, so their end tags say nothing.
SELF_CLOSING = set("p li dt dd tr td th thead tbody tfoot hr input meta link base source col area embed".split())

#: Elements, and words in class, id and role, that mark what is not part of an article.
ASIDE_TAGS = set("nav footer aside form button dialog menu head header fieldset".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promotion related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}

#: Of these words, the ones that can also describe the layout or topic of an element that holds the article.
LAYOUT_WORDS = set(
    "banner breadcrumb breadcrumbs footer header masthead menu nav navbar navigation notice notices pagination share "
    "sharing sidebar social subscribe toolbar widget".split()
)

#: Class names that say what an element has beside it, such as with-sidebar.
_BESIDE = re.compile(r"\b(?:with|without|no|has)[-_]\S+", re.I)

#: Hosts up to this number are broadcast with their wrappers; more are joined.
BROADCAST_HOSTS = 20_000

#: Tasks that first share the distinct streams of a host.
SHARES = 32

_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN.split())})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_REPEAT = re.compile(r"(.{1,12}?)\1+", re.S)

SLOT = "#"


def _label(name: str, attributes: str) -> str:
    """An element's name, with the words of its class, id and role."""
    words = sorted({w for found in _NAMES.findall(attributes) for w in re.findall(r"[a-z]+", _BESIDE.sub("", "".join(found)).lower())})
    return ".".join([name, *words])


def blocks(page: str) -> Iterator[tuple[str, str | None]]:
    """(token, text) of a page in order: tags with None, and text slots with their block's text.

    A slot's token names the elements around it, as in ``article/p#``.
    """
    around, last, text = [], "", []

    def slot():
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield "/".join([*around, last]) + SLOT, joined

    for found in _TOKENS.finditer(page):
        hidden, end, name, attributes, words = found.groups()
        if words is not None:
            text.append(words)
            continue
        name = (name or "").lower()
        if not name or hidden:
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        yield from slot()
        if name in ("html", "body"):
            around, last = [], ""
        elif name in SELF_CLOSING or re.fullmatch("h[1-6]", name):
            last = "" if end else name
            if not end:
                yield f"<{name}>", None
        elif not end:
            around, last = [*around, _label(name, attributes)], ""
            yield f"<{around[-1]}>", None
        else:
            last = ""
            open_ = [i for i, x in enumerate(around) if x.split(".")[0] == name]
            if open_:
                yield f"</{name}>", None
                around = around[: open_[-1]]
    yield from slot()


def fold(tokens: Iterable[str]) -> list[str]:
    """Tokens with adjacent repetitions folded, innermost first, into ``( ... )+``."""
    codes: dict[str, str] = {}
    code = lambda token: codes.setdefault(token, chr(0x4E00 + len(codes)) if len(codes) < 20_000 else chr(0x20000 + len(codes)))
    stream, before = "".join(map(code, tokens)), None
    names = lambda part: [name for x in part for name in (by_code[x],)]
    while stream != before:
        before = stream
        by_code = {c: t for t, c in codes.items()}
        stream = _REPEAT.sub(lambda m: code(group(names(m[1]), "+")), stream)
    by_code = {c: t for t, c in codes.items()}
    return names(stream)


def group(items: list[str], kind: str) -> str:
    """A repeated (+) or optional (?) group; a group of one such group is that group."""
    if len(items) == 1 and items[0].endswith(f"){kind}"):
        return items[0]
    return f"( {' '.join(items)} ){kind}"


def items_of(wrapper: str) -> list[str]:
    """The outermost tokens and groups of a wrapper."""
    items, depth = [], 0
    for token in wrapper.split(" ") if wrapper else []:
        if depth:
            items[-1] += " " + token
        else:
            items.append(token)
        depth += (token == "(") - token.startswith(")")
    return items


def _repeated(items: list[str], other: list[str]) -> list[str]:
    """``items`` with each run that is a repeated group of ``other`` turned into that group."""
    for known in {x for x in other if x.endswith(")+")}:
        inner = items_of(known[2:-3])
        n, i, found = len(inner), 0, []
        while i < len(items):
            same = items[i : i + n] == inner
            found.append(known if same else items[i])
            i += n if same else 1
        items = found
    return items


def align(a: list[str], b: list[str]) -> list[str]:
    """The wrapper of two wrappers: what only one of them has becomes optional."""
    a, b = _repeated(a, b), _repeated(b, a)
    plain = lambda items: [x[2:-3] if x.endswith(")?") else x for x in items]
    merged = []
    for kind, i, j, k, l in difflib.SequenceMatcher(None, plain(a), plain(b), autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [x if x.endswith(")?") else y for x, y in zip(a[i:j], b[k:l])]
        else:
            merged += [group(own, "?") for own in (a[i:j], b[k:l]) if own]
    return merged


def main_slots(slots: Iterable[str]) -> set[str]:
    """The slots of an article: those inside one if there is any, without what is set aside.

    If every article would be set aside, words of LAYOUT_WORDS count no more on articles and what holds them.
    """
    slots = set(slots)
    labels = {slot: [x.split(".") for x in slot.rstrip(SLOT).split("/")] for slot in slots}
    mains = {slot: max((i for i, x in enumerate(own) if x[0] in MAIN_TAGS), default=-1) for slot, own in labels.items()}

    def aside(slot: str, layout: set[str]) -> bool:
        inside = False
        for i, (name, *words) in enumerate(labels[slot]):
            marks = ASIDE_WORDS - layout if i <= mains[slot] else ASIDE_WORDS
            if not (inside and name == "header") and (name in ASIDE_TAGS or marks & set(words)):
                return True
            inside |= name in MAIN_TAGS
        return False

    kept = {x for x in slots if not aside(x, set())}
    articles = {x for x in slots if mains[x] >= 0}
    return kept & articles or {x for x in articles if not aside(x, LAYOUT_WORDS)} or kept


def text_of(page: str, slots: set[str]) -> str:
    """The page's blocks that stand in ``slots``; if there are none, those that would by themselves."""
    found = [(token, text) for token, text in blocks(page) if text is not None]
    own = slots & {token for token, _ in found} or main_slots(token for token, _ in found)
    return "\n".join(text for token, text in found if token in own)


def wrappers(pages: DataFrame) -> DataFrame:
    """(``host``, ``wrapper``) from every page of ``pages`` (``host``, ``html``).

    Streams are made distinct first, so a large host costs its number of layouts, not of pages.
    They are aligned by several tasks per host and the results aligned again.
    """

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [" ".join(fold(token for token, _ in blocks(page or ""))) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], ["host", "wrapper"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = sorted(rows["wrapper"], key=lambda x: (-len(x), x))
        merged = items_of(first)
        for other in others:
            merged = align(merged, items_of(other))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [" ".join(merged)]})

    schema = "host string, wrapper string"
    distinct = pages.select("host", "html").mapInArrow(streams, schema).distinct()
    shared = distinct.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SHARES)).alias("share"))
    return shared.applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)


def extract(pages: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """``pages`` with ``text``, each page's main text with one line per block, instead of the HTML."""
    own = [f for f in pages.schema.fields if f.name not in (html_column, "text")]
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url_column), F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.struct(*[pages[f.name] for f in own]).alias("own"), host.alias("host"), F.col(html_column).alias("html"))
    known = stored(wrappers(rows), "wrappers")
    known = F.broadcast(known) if known.count() <= BROADCAST_HOSTS else known

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, set[str]] = {}
        for batch in batches:
            found = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper not in slots:
                    if len(slots) > 1000:
                        slots.clear()
                    slots[wrapper] = main_slots(x for x in wrapper.split(" ") if x.endswith(SLOT))
                found.append(text_of(page or "", slots[wrapper]))
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(found, pa.string())], ["own", "text"])

    schema = rows.select("own", F.lit("").alias("text")).schema
    return rows.join(known, "host").select("own", "html", "wrapper").mapInArrow(texts, schema).select("own.*", "text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
