"""Personal data that patterns can find, as built-in expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.evaluation import let
from starsift.llm.spans import prefix_scan


class Detector(NamedTuple):
    """Matches of a Java pattern count if they are ``valid``. Texts without ``marker`` are not searched."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, from_end: Column) -> Column:
        return (
            F.when(from_end % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(_extract_digits(value)), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.size(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive repeats change no match. They keep the search linear and off the stack on long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?+[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, marker="+"),
)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Each match as ``value, start, end``."""

    def locate(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, lambda total, step: total + step),
            lambda end, at: F.struct(
                values[at].alias("value"),
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: locate(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def find_entities(text: Column, detectors: tuple[Detector, ...] = DETECTORS) -> Column:
    """The valid :func:`located_matches` of every detector, with its ``kind`` and its ``rank`` in the list."""

    def found(rank: int, detector: Detector) -> Column:
        searched = F.when(text.contains(detector.marker), text).otherwise("")
        valid = F.filter(
            find_match_spans(searched, detector.pattern),
            lambda match: detector.valid(match.value),
        )
        return F.transform(
            valid,
            lambda match: match.withField("kind", F.lit(detector.kind)).withField(
                "rank", F.lit(rank)
            ),
        )

    return F.concat(*(found(rank, detector) for rank, detector in enumerate(detectors)))
