"""Column expressions for text spans: arrays of ``kind, start, end`` structs with zero-based code point offsets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.evaluation import let

_PAGE_CHARS = 512


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n) steps; appending would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))),
            initial,
            scan_step,
        )

    return let(values, scan)


def binary_search_max(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest integer from 1 to ``upper_bound`` that satisfies ``predicate``, or 0 if none does.

    The predicate must be monotonic: if it holds for a value, it must hold for all smaller ones.
    """

    def search_step(best: Column, exponent: Column) -> Column:
        candidate = best + F.pow(2, exponent).cast("int")
        return (
            F.when(candidate > upper_bound, best)
            .when(predicate(candidate), candidate)
            .otherwise(best)
        )

    return F.aggregate(
        F.sequence(F.floor(F.log2(upper_bound + 1)), F.lit(0), F.lit(-1)),
        F.lit(0),
        search_step,
    )


def describe(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def summarize_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return ``n_<kind>`` for each of ``kinds``, ``base_sha256`` over their spans, and all ``spans`` as text."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*selected_kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(describe(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        describe(spans).alias("spans"),
    ]


def _split_into_pages(text: Column, spans: Column) -> Column:
    return F.when(
        F.size(spans) > 0,
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0),
    )


def _paged_substring(pages: Column, start: Column, length: Column) -> Column:
    page_slice = F.slice(
        pages,
        (start / _PAGE_CHARS).cast("int") + 1,
        (length / _PAGE_CHARS).cast("int") + 2,
    )
    return F.substring(F.array_join(page_slice, ""), start % _PAGE_CHARS + 1, length)


def context_hashes(text: Column, spans: Column, n_chars: int) -> Column:
    """Hash the ``n_chars`` characters before and after each span, producing one hash per span."""

    def hash_context(span: Column, pages: Column) -> Column:
        start = F.greatest(span.start - n_chars, F.lit(0))
        return F.xxhash64(
            _paged_substring(pages, start, span.start - start),
            _paged_substring(pages, span.end, F.lit(n_chars)),
        )

    return let(
        _split_into_pages(text, spans),
        lambda pages: F.transform(spans, lambda span: hash_context(span, pages)),
    )


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``.

    Spans must be sorted by start offset. Overlapping spans are merged and use the first span's replacement. Locating a
    code point in UTF-8 requires scanning from the start, so the text is split into pages to keep the cost linear.
    """

    def rewrite(max_ends: Column, pages: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            preceding_text = _paged_substring(
                pages, max_ends[i], span.start - max_ends[i]
            )
            return F.when(
                span.start >= max_ends[i], F.concat(preceding_text, replacement(span))
            )

        return F.concat(
            F.array_join(F.transform(spans, render_span), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    running_max = prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)
    return let(
        running_max,
        lambda max_ends: let(
            _split_into_pages(text, spans), lambda pages: rewrite(max_ends, pages)
        ),
    )
