"""Find maximal repeats with an enhanced suffix array, using longest common prefix (LCP) intervals.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Repeat(NamedTuple):
    """The suffixes in `members` share their first `right` bytes and the preceding `left` bytes."""

    members: list[int]
    left: int
    right: int


def find_maximal_repeats(
    contexts: Sequence[tuple[bytes, int]], min_length: int
) -> Iterator[Repeat]:
    """Yield the maximal repeats of at least `min_length` bytes, each with all its occurrences.

    Each context is a byte string and the offset at which a sampled suffix starts. Every LCP
    interval of the suffixes is right-maximal. Because only sampled suffixes are indexed, each
    interval is then extended to the left until the preceding bytes differ; members that still match
    at that point are extended further as separate groups.
    """
    suffixes = [text[offset:] for text, offset in contexts]
    reversed_prefixes = [text[:offset][::-1] for text, offset in contexts]
    suffix_array = sorted(range(len(contexts)), key=suffixes.__getitem__)
    min_right = min_length - max(map(len, reversed_prefixes))
    for right, interval in iter_lcp_intervals(suffixes, suffix_array, min_right):
        interval.sort(key=reversed_prefixes.__getitem__)
        for left, members in iter_lcp_intervals(
            reversed_prefixes, interval, min_length - right
        ):
            member_suffixes = [suffixes[member] for member in members]
            # Members that match further to the right are reported by a deeper interval.
            if (
                len(members) == len(interval)
                or common_prefix(min(member_suffixes), max(member_suffixes)) == right
            ):
                yield Repeat(members, left, right)


def iter_lcp_intervals(
    strings: Sequence[bytes], order: list[int], min_depth: int
) -> Iterator[tuple[int, list[int]]]:
    """Traverse the internal nodes of the LCP interval tree of sorted strings, using a stack.

    Yields, in post-order, the common prefix length and the slice of `order` for each interval whose
    common prefix is at least `min_depth` bytes long.
    """
    stack = [(-1, 0)]
    for end in range(1, len(order) + 1):
        is_last = end == len(order)
        depth = (
            -1
            if is_last
            else common_prefix(strings[order[end - 1]], strings[order[end]])
        )
        begin = end - 1
        while depth < stack[-1][0]:
            interval_depth, begin = stack.pop()
            if interval_depth >= min_depth:
                yield interval_depth, order[begin:end]
        if depth > stack[-1][0]:
            stack.append((depth, begin))


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (diff_bits.bit_length() + 7) // 8
