"""Bit-parallel banded edit distance, with each band column stored as integer bit vectors (Myers, 1999)."""

from collections.abc import Hashable, Sequence

# Number of columns processed before the band shifts down the dynamic programming matrix.
_STRIP = 256
_FIRST_REACH = 32


def is_within_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], limit: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Starts with a narrow band, enough for most near-duplicates, and widens it to cover every alignment within the limit.
    """
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    max_radius = (limit - (len(longer) - len(shorter))) // 2
    if max_radius < 0:
        return False
    radius = min(_FIRST_REACH, max_radius)
    while _banded_edit_distance(longer, shorter, radius) > limit:
        if radius == max_radius:
            return False
        radius = min(4 * radius, max_radius)
    return True


def _banded_edit_distance(
    rows: Sequence[Hashable], columns: Sequence[Hashable], radius: int
) -> int:
    """Return the cost of an alignment at least as good as any within ``radius`` of the corner diagonals.

    The bit vectors ``vp`` and ``vn`` mark band rows whose vertical delta in the current column is +1 and -1.
    """
    if not columns:
        return len(rows)
    top = bottom = cost = vp = vn = 0
    for block_start in range(0, len(columns), _STRIP):
        block = columns[block_start : block_start + _STRIP]
        rows_dropped = max(0, block_start - radius) - top
        rows_added = (
            min(len(rows), block_start + len(block) + len(rows) - len(columns) + radius)
            - bottom
        )
        vp |= _low_bit_mask(rows_added) << (bottom - top)
        cost += (
            (vp & _low_bit_mask(rows_dropped)).bit_count()
            - (vn & _low_bit_mask(rows_dropped)).bit_count()
            + len(block)
        )
        vp = vp >> rows_dropped
        vn = vn >> rows_dropped
        top = top + rows_dropped
        bottom = bottom + rows_added

        band_mask = _low_bit_mask(bottom - top)
        match_masks = dict.fromkeys(block, 0)
        for row, item in enumerate(rows[top:bottom]):
            if item in match_masks:
                match_masks[item] |= 1 << row
        for item in block:
            eq = match_masks[item]
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            vp = ((vp & d0) << 1 | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return cost + vp.bit_count() - vn.bit_count()


def _low_bit_mask(count: int) -> int:
    return (1 << count) - 1
