"""Banded local sequence alignment (Smith and Waterman 1981)."""

from typing import NamedTuple

_MATCH, _MISMATCH, _GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score, the aligned text span, and a bitmask of the matched template words."""

    score: int
    start: int
    stop: int
    matched: int


def align(
    template: list[int], text: list[int], diagonal: int, band_radius: int
) -> Alignment:
    """Return the best local alignment of `template` and `text` within a diagonal band.

    Template word `i` must align within `band_radius` positions of `text[diagonal + i]`. Each cell
    stores its own alignment, so no traceback is needed and only the previous row is retained.
    """
    best = empty_cell = (0, 0, 0, 0)
    prev_row = [empty_cell] * (2 * band_radius + 2)
    for row_idx, word in enumerate(template):
        curr_row = [empty_cell] * len(prev_row)
        band_start = diagonal + row_idx - band_radius
        for band_idx in range(
            max(0, -band_start), min(2 * band_radius + 1, len(text) - band_start)
        ):
            score, start, stop, matched = prev_row[band_idx]
            text_pos = band_start + band_idx
            if text[text_pos] == word:
                cell = (
                    score + _MATCH,
                    start if score else text_pos,
                    text_pos + 1,
                    matched | 1 << row_idx,
                )
            else:
                cell = score + _MISMATCH, start, stop, matched
            gap_source = max(prev_row[band_idx + 1], curr_row[band_idx - 1])
            if gap_source[0] + _GAP > cell[0]:
                cell = gap_source[0] + _GAP, *gap_source[1:]
            if cell[0] > 0:
                curr_row[band_idx] = cell
            if cell[0] > best[0]:
                best = cell
        prev_row = curr_row
    return Alignment(*best)
