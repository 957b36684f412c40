"""Judge web addresses by rules for hosts and by a weighted vocabulary.

A rule blocks or allows a host with its subdomains, from a path on.  Addresses
that no rule fits are judged by their words: an Aho-Corasick automaton finds
all terms of the vocabulary in one pass over the address.  One strict term, or
several different soft ones, block it.  A term counts only where it stands
alone, between characters that are neither letters nor digits, so that
``sussex`` holds no ``sex``.
"""

from __future__ import annotations

import functools
import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Forms of one term stand side by side and count once, however many are found.
STRICT_TERMS = (
    # adult
    "porn porno porns pornography pornographic", "xxx", "hardcore-sex", "sex-cam sex-cams sexcam sexcams", "milf milfs",
    "escort-service escort-services escort-girl escort-girls", "sex-video sex-videos", "hentai", "camgirl camgirls",
    # gambling
    "free-bet free-bets freebet freebets", "free-spin free-spins freespins", "online-casino online-casinos",
    # pharmacy
    "no-prescription without-prescription", "buy-viagra", "buy-cialis",
    # spam
    "warez", "torrent-crack", "get-rich-quick", "payday-loan payday-loans",
)
SOFT_TERMS = (
    # adult
    "sex sexy", "nude nudes naked", "erotic erotica", "adult adults", "fetish fetishes", "escort escorts", "hookup hookups",
    "webcam webcams", "stripper strippers striptease",
    # gambling
    "casino casinos", "bet bets betting bettor bettors", "poker", "jackpot jackpots", "roulette", "blackjack", "baccarat",
    "slot-machine slot-machines slots", "bingo", "lottery lotteries lotto", "wager wagers wagering",
    "gamble gambling gambler gamblers", "bookmaker bookmakers bookie bookies sportsbook sportsbooks",
    # pharmacy
    "viagra sildenafil", "cialis tadalafil", "levitra", "xanax", "valium", "tramadol", "oxycontin oxycodone", "phentermine",
    "pill pills", "steroid steroids", "weight-loss lose-weight diet-pills",
    # spam
    "crack cracked cracks", "keygen keygens", "serial-key serial-keys", "replica replicas", "fast-cash quick-cash easy-money",
    # what such offers promise; common elsewhere too, so all of it counts as one
    "cheap cheapest win wins winner winners winning bonus bonuses no-deposit buy-now order-now",
)
SOFT_LIMIT = 2


@functools.cache
def _automaton(strict: tuple, soft: tuple) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in (*soft, *strict):
        for form in term.lower().split():
            found.add_word(form, (len(form), term, term in strict))
    if len(found):
        found.make_automaton()
    return found


def term_hits(url: str, strict: tuple, soft: tuple) -> tuple[int, int]:
    """Number of different strict and of different soft terms standing alone in
    ``url``; a term may have several forms, separated by spaces."""
    terms = _automaton(strict, soft)
    if not len(terms) or not url:
        return 0, 0
    text, hits = url.lower(), set()
    for end, (length, term, is_strict) in terms.iter(text):
        start = end - length + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(parts(1), string.ascii_uppercase, string.ascii_lowercase), parts(2)


def judge_urls(pages: DataFrame, rules: dict[str, str], strict: tuple = STRICT_TERMS, soft: tuple = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits`` and ``verdict`` to every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its
    host and all subdomains if the page's path starts with the rule's; the
    longest fitting rule decides and is named in ``rule``.  Otherwise ``rule``
    is null and the vocabulary decides: ``block`` on one strict term or on
    ``soft_limit`` different soft terms, else ``allow``.  A null or empty
    address has no hits.  Existing columns of these names are replaced.
    """
    strict, soft = tuple(sorted(strict)), tuple(sorted(soft))

    @F.arrow_udf("strict int, soft int")
    def hits(urls: pa.Array) -> pa.Array:
        found = [term_hits(u.as_py(), strict, soft) for u in urls]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.int32()) for i in (0, 1)],
                                          ["strict", "soft"])

    host, path = host_and_path()
    fitting = [F.when(((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith("/" + p), rule)
               for rule in sorted(rules, key=len, reverse=True) for h, _, p in [rule.partition("/")]]
    by_rule = [F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()]
    by_terms = F.when((F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_limit), "block").otherwise("allow")
    return (pages.withColumns({"host": host, "path": path, "_hits": hits(F.col("url"))})
            .withColumns({"rule": F.coalesce(*fitting, F.lit(None).cast("string")),
                          "strict_hits": F.col("_hits.strict"), "soft_hits": F.col("_hits.soft")})
            .withColumn("verdict", F.coalesce(*by_rule, by_terms)).drop("_hits"))
