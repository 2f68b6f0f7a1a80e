"""Find maximal repeats among byte strings aligned at a common anchor (based on Abouelhoda et al., 2004)."""

from collections.abc import Iterator, Sequence


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP)."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def lcp_intervals(entries: Sequence[tuple]) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up in a single stack-based pass.

    ``entries`` must be sorted by their first element, a byte string. Each yielded ``lcp, start, end`` interval is a
    maximal run of two or more strings whose longest common prefix has length ``lcp``.
    """
    open_intervals = [(-1, 0)]
    for i in range(1, len(entries) + 1):
        lcp = (
            common_prefix_length(entries[i - 1][0], entries[i][0])
            if i < len(entries)
            else -1
        )
        start = i - 1
        while open_intervals[-1][0] > lcp:
            interval_lcp, start = open_intervals.pop()
            yield interval_lcp, start, i
        if open_intervals[-1][0] < lcp:
            open_intervals.append((lcp, start))


def maximal_repeats(
    strings: Sequence[bytes], anchors: Sequence[int], min_length: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the length and all ``(string_idx, offset)`` occurrences of each maximal repeat that spans the anchors.

    A repeat can only start where the left contexts of some anchors diverge, so only those suffixes are sorted. Each
    LCP interval of the suffix array is a right-maximal repeat. It is maximal if it is also left-maximal: the bytes
    preceding its occurrences differ, or one occurrence is at the start of its string.
    """
    left_contexts = sorted(
        (string[:anchor][::-1], i)
        for i, (string, anchor) in enumerate(zip(strings, anchors))
    )
    for left_length, low, high in lcp_intervals(left_contexts):
        suffixes = []
        for _, i in left_contexts[low:high]:
            string, start = strings[i], anchors[i] - left_length
            if len(string) - start >= min_length:
                suffixes.append(
                    (string[start:], i, start, string[start - 1] if start else None)
                )
        suffixes.sort()
        for length, first, end in lcp_intervals(suffixes):
            if length >= min_length:
                preceding_bytes = {suffix[3] for suffix in suffixes[first:end]}
                if len(preceding_bytes) > 1 or None in preceding_bytes:
                    yield length, [suffix[1:3] for suffix in suffixes[first:end]]
