"""URL filtering by site rules, falling back to weighted term matching. Requires no shuffle."""

import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SiteRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


# Terms for which a single match flags an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = tuple(
    "porn porno xxx hentai camgirl casino sportsbook viagra cialis warez keygen".split()
)

# Terms that are harmless alone but suspicious in combination, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "sex",
            "nude",
            "escort",
            "bet",
            "bets",
            "betting",
            "poker",
            "slots",
            "jackpot",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("pills", "pharmacy", "payday", "replica", "torrent", "crack", "spam"), 1.0
    ),
    **dict.fromkeys(
        (
            "cheap",
            "free",
            "win",
            "bonus",
            "hot",
            "dating",
            "loans",
            "webcam",
            "ads",
            "click",
        ),
        0.5,
    ),
}

_TERM_MATCHES_TYPE = pa.struct(
    [
        ("strict", pa.list_(pa.string())),
        ("soft", pa.list_(pa.string())),
        ("weight", pa.float64()),
    ]
)
_SITE_RULE_TYPE = pa.struct([(name, pa.string()) for name in SiteRule._fields])
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def match_url_terms(
    url: Column, strict: Sequence[str], soft: Mapping[str, float]
) -> Column:
    """Return a struct of the distinct ``strict`` and ``soft`` terms in a URL and the soft terms' total ``weight``.

    One Aho-Corasick pass over the percent-decoded, lowercased URL finds all terms. A term matches only if it is not
    adjacent to a letter: ``sex`` does not match ``essex``, but ``casino`` matches ``casino777``.
    """
    strict = {term.lower() for term in strict if term}
    soft = {
        term.lower(): weight
        for term, weight in soft.items()
        if term and term.lower() not in strict
    }

    def find_terms(automaton, raw_url: str | None) -> tuple:
        text = f" {unquote(raw_url or '').lower()} "
        matches = automaton.iter(text) if len(automaton) else ()
        terms = {
            term
            for end, term in matches
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        }
        soft_terms = sorted(terms - strict)
        return (
            sorted(terms & strict),
            soft_terms,
            sum(soft[term] for term in soft_terms),
        )

    @F.arrow_udf("struct<strict: array<string>, soft: array<string>, weight: double>")
    def match_vocabulary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict, *soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [find_terms(automaton, raw_url) for raw_url in urls.to_pylist()],
                _TERM_MATCHES_TYPE,
            )

    return match_vocabulary(url)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    """Return the longest matching site rule, or null if none matches.

    Rules are looked up by the host and its parent domains, so long rule lists do not slow down matching.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a site rule's verdict is 'allow' or 'block'")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rules_by_host = {}
    for rank, (verdict, domain, prefix) in enumerate(sorted_rules):
        rules_by_host.setdefault(domain.lower(), []).append(
            (rank, verdict, domain.lower(), prefix)
        )
    max_labels = max((domain.count(".") + 1 for domain in rules_by_host), default=0)

    def find_rule(hostname: str, url_path: str) -> tuple | None:
        labels = hostname.rsplit(".", max_labels)
        domains = (".".join(labels[i:]) for i in range(len(labels)))
        matches = [
            rule
            for domain in domains
            for rule in rules_by_host.get(domain, ())
            if url_path.startswith(rule[-1])
        ]
        return min(matches)[1:] if matches else None

    @F.arrow_udf("struct<verdict: string, host: string, path: string>")
    def match_sites(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(find_rule, hosts.to_pylist(), paths.to_pylist())), _SITE_RULE_TYPE
        )

    return match_sites(host, path)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Mapping[str, float] = SOFT_TERMS,
    min_soft_terms: int = 2,
    min_soft_weight: float = 1.5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, strict_terms, soft_terms, soft_weight`` for each page.

    The longest matching rule takes precedence, and ties resolve to ``block``. If no rule matches, a page is blocked
    when its ``url`` contains a strict term, or distinct soft terms that reach both the count and weight thresholds.

    A null URL, or one without ``://``, has an empty host and path. Each row is evaluated in full and independently,
    regardless of its id. Other columns are not read, and empty input produces empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        match_url_terms(url, strict, soft).alias("hits"),
    ).withColumn("site", _longest_matching_rule(F.col("host"), F.col("path"), rules))
    meets_soft_thresholds = (F.size("hits.soft") >= min_soft_terms) & (
        F.col("hits.weight") >= min_soft_weight
    )
    term_verdict = F.when(
        (F.size("hits.strict") > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return parsed.select(
        "page_id",
        "host",
        "path",
        F.concat("site.host", "site.path").alias("rule"),
        F.coalesce("site.verdict", term_verdict).alias("verdict"),
        F.col("hits.strict").alias("strict_terms"),
        F.col("hits.soft").alias("soft_terms"),
        F.col("hits.weight").alias("soft_weight"),
    )
