"""Secret scanning with a trigram inverted index.

The index is partitioned by document, as in code search engines. Each task indexes its own input, so the corpus is never
shuffled and common trigrams do not become hot keys. A rule runs only on texts that match its trigram query.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import spans
from starsift.llm.arrays import batch_slices
from starsift.llm.texts import nest_rows, unnest_with_text, text_or_empty
from starsift.llm.trigrams import TrigramIndex, trigram_query, trigrams_of


class Rule(NamedTuple):
    """A Python regex rule, run in ASCII mode. A match counts if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus the published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[\w\s+/=:,]|-(?!-))*+-----END [A-Z ]+-----)?",
    ),
    Rule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_INDEX_BYTES = 4 << 20


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the full-match spans in a non-null text, ordered by start offset and then by rule.

    Each rule's matches are leftmost and non-overlapping.
    """
    compiled = [
        (re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern), *rule)
        for rule in rules
    ]
    query_trigrams = set().union(*(trigrams_of(query) for _, query, *_ in compiled))

    def scan(texts: pa.Array) -> list[list[tuple]]:
        index = TrigramIndex(texts, query_trigrams)
        strings = texts.to_pylist()
        matches_by_text = [[] for _ in strings]
        for pattern, query, kind, _, min_length, group in compiled:
            for text_idx in index.candidates(query).tolist():
                for match in pattern.finditer(strings[text_idx]):
                    if match.end(group) - match.start(group) >= min_length:
                        matches_by_text[text_idx].append((kind, *match.span()))
        return [
            sorted(matches, key=lambda span: span[1]) for matches in matches_by_text
        ]

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = batch_slices(pc.binary_length(texts).to_numpy(), _INDEX_BYTES)
            yield pa.array(
                [matches for chunk in chunks for matches in scan(texts[chunk])],
                _SPANS_TYPE,
            )

    return find_secrets(text)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each row. Clean, empty and null texts get an empty array.

    Each row is scanned in full and independently, regardless of its id. Other columns are ignored, and empty input
    produces empty output.
    """
    return docs.select("doc_id", secret_spans(text_or_empty(), rules).alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret with ``placeholder``, preserving all rows and columns. Clean and null texts are unchanged."""
    matches = F.col("spans")
    redacted = F.when(
        F.size(matches) > 0,
        spans.replace(F.col("row.text"), matches, lambda _: F.lit(placeholder)),
    )
    rows = nest_rows(docs, spans=secret_spans(text_or_empty(), rules)).withColumn(
        "redacted", redacted
    )
    return unnest_with_text(rows, "redacted")
