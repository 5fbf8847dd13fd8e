"""Main text of web pages by wrappers inferred for each host.

A wrapper is a union-free regular expression over a page's tags and texts. It starts
as one page and is aligned with further pages of the host: texts that differ become
slots, and where tags differ the surplus becomes a repeated or an optional group. The
innermost container around nearly all text of the slots holds the host's articles, and
texts that stay fixed are the site's own. The main text of a page is what its article
says, without such fixed texts, menus, notices and the like.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import kept
from hirelake.operators.joins import bounded_broadcast
from hirelake.plans.jobs import job

SAMPLE_PAGES = 8              # pages of a host that its wrapper is inferred from
HEADLINE = 60                 # characters of a text that count when containers are compared
MAX_HOSTS = 100_000           # wrappers that are broadcast; for more hosts the pages are shuffled
PAGES_TO_COMPARE = 4          # fewer pages don't tell what all pages of a host say
NEARLY_ALL = 0.98             # share of a host's variable text that its article container holds
TEXT = "#text"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?][^>]*+>""", re.S | re.I)
MAX_DEPTH = 512               # containers nested deeper count as part of the one at this depth
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Tags that set text apart as a block of its own.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
                   "section select summary table tbody td tfoot th thead tr ul".split())
# Block tags whose end tag may be left out; they never hold a page's article.
LEAVES = frozenset("dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary td th tr".split())
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
# Words in class, id and role that mark what is not part of an article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline-share comment comments consent cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted related replies responses search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())


@dataclass(frozen=True)
class Group:
    """Part of a wrapper that a page may leave out, or repeat."""

    items: tuple
    repeated: bool


def container_name(tag: str, attributes: str) -> str:
    names = sorted({n for m in NAMES.findall(attributes) for n in "".join(m).split()}) if attributes else []
    return ".".join([tag, *names])


@cache
def is_aside(name: str, inside_article: bool) -> bool:
    tag, *names = name.split(".")
    if tag in ASIDE_TAGS or tag == "header" and not inside_article:
        return True
    return any(n.lower() in ASIDE_NAMES or not ASIDE_NAMES.isdisjoint(re.split(r"[-_]+", n.lower())) for n in names)


class Containers:
    """The containers of a page, equal siblings as one, each known by its number."""

    def __init__(self):
        self.numbers, self.parents, self.names, self.paths = {}, [-1], [""], [""]
        self.titled: set[int] = set()                       # those that hold a headline

    def inside(self, parent: int, name: str) -> int:
        number = self.numbers.setdefault((parent, name), len(self.names))
        if number == len(self.names):
            self.parents.append(parent)
            self.names.append(name)
            self.paths.append(f"{self.paths[parent]}/{name}" if parent else name)
        return number

    def around(self, number: int) -> set[int]:
        """The container and all that it lies in."""
        found = set()
        while number > 0:
            found.add(number)
            number = self.parents[number]
        return found

    def hidden(self) -> list[bool]:
        """Whether each container is, or lies in, a menu, a notice or the like.

        What holds the page's article, or a headline if it has none, is not, whatever it
        is called: themes put words such as has-sidebar on the body or the article."""
        tags = [name.split(".")[0] for name in self.names]
        articles = [i for i, tag in enumerate(tags) if tag in ("article", "main")]
        in_main = [i for i in articles if any(tags[c] == "main" for c in self.around(i))]
        kept = {i for i, tag in enumerate(tags) if tag in ("", "html", "body")}
        if articles:
            kept |= self.around(own if (own := next((i for i in in_main if tags[i] == "article"), 0)) else (in_main or articles)[0])
        else:
            kept |= {i for i in self.titled if tags[i] not in ("aside", "footer", "header", "nav")}
        out, inside_article = [False], [False]
        for i in range(1, len(tags)):
            parent = self.parents[i]
            inside_article.append(inside_article[parent] or tags[i] == "article")
            out.append(out[parent] or i not in kept and is_aside(self.names[i], inside_article[parent]))
        return out


def blocks_of(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's blocks of text in order: the path of containers they lie in, their tag,
    and their text. Blocks in asides are left out; unclosed and stray tags are put up with."""
    containers, blocks = Containers(), []
    stack: list[tuple[str, int]] = [("", 0)]
    tag, parts, at = "body", [], 0

    def close_block() -> None:
        if said := " ".join(entities.unescape("".join(parts)).split()):
            blocks.append((stack[-1][1], tag, said))
            if tag == "h1":
                containers.titled |= containers.around(stack[-1][1])
        parts.clear()

    # Behind the last ">" there is no whole tag, and looking for one takes long.
    for m in MARKUP.finditer(page, 0, max(page.rfind(">") + 1, 0)):
        parts.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS and name not in ASIDE_TAGS:
            continue
        close_block()
        tag = name if name in LEAVES and not m[2] else "body"
        if name in LEAVES:
            continue
        if not m[2]:
            if len(stack) < MAX_DEPTH:
                stack.append((name, containers.inside(stack[-1][1], container_name(name, m[4]))))
        elif any(name == own for own, _ in stack):
            while stack.pop()[0] != name:
                pass
    parts.append(page[at:])
    close_block()
    hidden = containers.hidden()
    return ((containers.paths[i], own, said) for i, own, said in blocks if not hidden[i])


def tokens_of(page: str) -> list[tuple[str, str]]:
    """The page as a stream of tokens: changes of container or block, and texts."""
    out, last = [], None
    for path, tag, said in blocks_of(page):
        if path != last:
            out.append(("/" + path, ""))
            last = path
        out.append((tag, ""))
        out.append((TEXT, said))
    return out


def matches(items: tuple, tokens: list, at: int) -> bool:
    return len(items) <= len(tokens) - at and all(a[0] == b[0] for a, b in zip(items, tokens[at:]))


def as_slots(items: list) -> tuple:
    return tuple((i[0], None) if isinstance(i, tuple) and i[0] == TEXT else i for i in items)


def align(wrapper: list, tokens: list) -> list:
    """The wrapper generalised so that it also covers ``tokens``."""
    out, i, j = [], 0, 0
    while i < len(wrapper) or j < len(tokens):
        item = wrapper[i] if i < len(wrapper) else None
        if isinstance(item, Group):
            while item.items and matches(item.items, tokens, j):
                j += len(item.items)
                if not item.repeated:
                    break
            out.append(item)
            i += 1
        elif item and j < len(tokens) and item[0] == tokens[j][0]:
            out.append(item if item == tokens[j] else (item[0], None))
            i, j = i + 1, j + 1
        else:
            i, j = resolve(wrapper, tokens, i, j, out)
    return out


def resolve(wrapper: list, tokens: list, i: int, j: int, out: list) -> tuple[int, int]:
    """Explain a mismatch of tags by a group and go on behind it."""
    unit = tuple(out[-2:])
    if len(unit) == 2 and not any(isinstance(u, Group) for u in unit):
        for rest, at, in_page in ((tokens, j, True), (wrapper, i, False)):
            end = at
            while end < len(rest) and not any(isinstance(r, Group) for r in rest[end:end + 2]) and matches(unit, rest, end):
                end += 2
            if end > at:
                out[-2:] = [Group(as_slots(list(unit)), True)]
                return (i, end) if in_page else (end, j)
    # What comes first again on the other side bounds the optional part.
    in_page = next((k for k in range(j, len(tokens)) if i < len(wrapper) and not isinstance(wrapper[i], Group)
                    and tokens[k][0] == wrapper[i][0]), len(tokens))
    in_wrapper = next((k for k in range(i, len(wrapper)) if j < len(tokens) and not isinstance(wrapper[k], Group)
                       and wrapper[k][0] == tokens[j][0]), len(wrapper))
    if j < len(tokens) and (i >= len(wrapper) or in_page - j <= in_wrapper - i):
        out.append(Group(as_slots(tokens[j:in_page]), False))
        return i, in_page
    part = wrapper[i:in_wrapper]
    out.extend(p if isinstance(p, Group) else Group(as_slots([p]), False) for p in part)
    return in_wrapper, j


def infer_wrapper(streams: list[list]) -> list:
    streams = [s for s in streams if s]
    wrapper = streams[0] if streams else []
    for stream in streams[1:]:
        wrapper = align(wrapper, stream)
    return wrapper


def article_container(pages: list[str]) -> str | None:
    """The path of containers that holds the articles of pages of one host; see
    :func:`host_wrapper`."""
    return host_wrapper(pages)[0]


def host_wrapper(pages: list[str]) -> tuple[str | None, list[str]]:
    """Where pages of one host have their articles, and what they all say beside them.

    The first is an article or main element if there is one, else the innermost container
    around nearly all text that fills the wrapper's slots. Pages without differences count
    in full. The second are the wrapper's fixed texts, if there are enough pages and most of
    their text differs: pages that are copies of each other share their articles too.
    """
    streams = [tokens_of(p) for p in pages]
    fixed = {item[1] for item in infer_wrapper(streams) if isinstance(item, tuple) and item[0] == TEXT and item[1]}
    said_in, slots_in = Counter(), Counter()
    for stream in streams:
        path = ""
        for kind, said in stream:
            if kind.startswith("/"):
                path = kind[1:]
            elif kind == TEXT:
                weight = min(len(said), HEADLINE)  # long paragraphs must not outweigh a headline
                said_in[path] += weight
                slots_in[path] += weight * (said not in fixed)
    within = Counter()
    for path, n in (slots_in if any(slots_in.values()) else said_in).items():
        parts = path.split("/") if path else []
        for depth in range(len(parts) + 1):
            within["/".join(parts[:depth])] += n
    alike = len(streams) < PAGES_TO_COMPARE or 2 * sum(slots_in.values()) < sum(said_in.values())
    notices = [] if alike else sorted(t for t in fixed if all((TEXT, t) in stream for stream in streams))
    if articles := [p for p in within if own_article(p) == p]:
        return max(sorted(articles), key=within.get), notices
    return max((p for p in sorted(within) if within[p] >= NEARLY_ALL * within[""]),
               key=lambda p: len(p.split("/")) if p else 0, default=None), notices


@lru_cache(10_000)
def own_article(path: str) -> str | None:
    """``path`` up to its outermost article element, else up to main."""
    parts = path.split("/")
    for wanted in ("article", "main"):
        for i, part in enumerate(parts):
            if part.split(".")[0] == wanted:
                return "/".join(parts[:i + 1])
    return None


def main_text(page: str | None, container: str | None, notices: Iterable[str] = ()) -> str:
    """The blocks of the page's article, one to a line, without the host's ``notices``.

    The article is the page's own article or main element, else what lies in its host's
    ``container``. A page whose text is mostly elsewhere has another template than the
    pages that the wrapper was inferred from, and is read by its own."""
    notices = set(notices)
    blocks = [(path, said) for path, _, said in blocks_of(page or "") if said not in notices]

    def inside(home: str | None) -> list[str]:
        return [said for path, said in blocks if home == "" or home and (path + "/").startswith(home + "/")]

    own = next((home for path, _ in blocks if (home := own_article(path))), None)
    found = inside(own or container)
    if not own and 2 * sum(map(len, found)) < sum(len(said) for _, said in blocks):
        found = inside(article_container([page]))
    return "\n".join(found)


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text``, the main text of the whole page;
    an input column of that name is replaced.

    References are decoded, white space in a block becomes one space, blocks are
    joined by a line feed. Null and empty pages have an empty text; pages without a
    url share one wrapper; repeated rows are extracted alike. Wrappers are inferred
    from at most ``sample_pages`` pages a host, picked by the hash of their id.
    """
    columns = [c for c in pages.columns if c != "text"]
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    order = F.xxhash64("page_id")
    picked = (pages.where("html is not null").groupBy(host.alias("host"), F.pmod(order, F.lit(sample_pages)).alias("n"))
              .agg(F.min(F.struct(order.alias("order"), "page_id")).alias("first")).select("host", "first.page_id"))

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        samples = list(dict.fromkeys(rows.sort_values("page_id")["html"]))
        container, notices = host_wrapper(samples)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "container": [container], "notices": [notices]})

    # Both joins broadcast the small side, so that only the sampled pages are shuffled.
    samples = pages.select("page_id", "html").where("html is not null").join(bounded_broadcast(kept(picked, "sampled-pages")), "page_id")
    wrappers = kept(samples.groupBy("host").applyInPandas(infer, "host string, container string, notices array<string>"), "host-wrappers")
    extract = F.pandas_udf(lambda page, container, notices: pd.Series(
        [main_text(p, c, () if n is None else n) for p, c, n in zip(page, container, notices)], dtype=str), "string")
    return (pages.select(F.struct(*columns).alias("row"), host.alias("host"), F.coalesce("html", F.lit("")).alias("page"))
            .join(bounded_broadcast(wrappers, MAX_HOSTS), "host", "left")
            .select("row", extract("page", "container", "notices").alias("text")).select("row.*", "text"))


@job
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
