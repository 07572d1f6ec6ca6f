"""URL filter: allow and block rules first, then a weighted vocabulary of unwanted terms.

Rules name a host and the start of a path and hold for all subdomains; the longest that fits
decides.  Other urls are searched for all terms at once with an Aho-Corasick automaton.  A term only
counts where it stands by itself, between characters that are neither letters nor digits.  One strict
term rejects a url, and so do two different soft ones or a single site term in the host.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

#: Forms of one word are separated by ``|``.
STRICT_TERMS = ("porn|porno|pornography", "xxx", "hentai", "camgirl|camgirls", "sexcam|sexcams", "escorts",
                "warez", "keygen|keygens", "sportsbook|sportsbooks", "viagra", "cialis", "levitra")
#: In a host they name what the whole site is about; in a path they may be the subject of an article.
SITE_TERMS = ("adult|adults", "spam|spammer|spammers", "ads|adserver|adservers")
SOFT_TERMS = (
    *SITE_TERMS, "sex|sexy", "nude|nudes", "erotic|erotica", "dating", "escort", "webcam|webcams",
    "casino|casinos", "gambling", "bet|bets|betting", "poker", "roulette", "blackjack", "slot|slots",
    "jackpot|jackpots", "lottery|lotto", "win|wins|winner|winners", "bonus|bonuses", "pill|pills",
    "pharmacy|pharma", "payday", "loan|loans", "crack|cracks|cracked", "torrent|torrents",
    "free", "cheap|cheapest", "banner|banners", "popup|popups", "clickbait", "affiliate|affiliates")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty for NULL or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((at for at in map(rest.find, "?#") if at >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def longest_rule(host: str, path: str, rules: Mapping[str, Sequence[str]]) -> str | None:
    """The longest rule that fits; ``rules`` lists the path starts of each rule host."""
    fitting, rest = [], host
    while rest:
        fitting += [rest + start for start in rules.get(rest, ()) if path.startswith(start)]
        rest = rest.partition(".")[2]
    return max(fitting, key=len, default=None)


class Vocabulary:
    """Strict and soft terms, found together in one pass over a url.

    A term may be several forms of a word, separated by ``|``, which count once.
    """

    def __init__(self, strict: Sequence[str], soft: Sequence[str], soft_limit: int):
        self.found = ahocorasick.Automaton()
        for terms, weight in ((soft, 1), (strict, soft_limit)):
            for term in terms:
                for form in filter(None, term.lower().split("|")):
                    self.found.add_word(form, (len(form), term, weight))
        self.found.make_automaton()
        self.limit = soft_limit

    def rejects(self, url: str) -> bool:
        """Whether the weights of the different terms in ``url`` reach the limit."""
        if not len(self.found):
            return False
        text = f" {url.lower()} "
        hits = {(term, weight) for end, (size, term, weight) in self.found.iter(text)
                if not text[end + 1].isalnum() and not text[end - size].isalnum()}
        return sum(weight for _, weight in hits) >= self.limit


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2, id_col: str = "page_id",
               url_col: str = "url", site: Sequence[str] = SITE_TERMS) -> DataFrame:
    """Verdict on every row's url: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps ``host/path`` to a verdict; ``rule`` is the one that decided, or NULL where the
    vocabulary did.  It rejects a url with a ``strict`` term, with ``soft_limit`` different ``soft``
    ones, or with a ``site`` term in its host.  A NULL url has an empty host and path and is allowed.  Other columns are not read.
    """
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append(slash + path)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, sites = Vocabulary(strict, soft, soft_limit), Vocabulary(site, (), 1)
        for batch in batches:
            out = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = longest_rule(host, path, by_host)
                unwanted = not rule and (vocabulary.rejects(url or "") or sites.rejects(host))
                verdict = rules[rule] if rule else BLOCK if unwanted else ALLOW
                out.append((host, path, rule, verdict))
            columns = [pa.array([row[k] for row in out], pa.string()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages to keep, judged by their urls."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
