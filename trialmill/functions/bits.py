"""Bigint bitmasks for sets of up to 64 rows. Each function takes and returns SQL expressions."""

from __future__ import annotations

ALL_ROWS, NO_ROWS = "-1L", "0L"


def members(mask: str) -> str:
    """Return the positions of the set bits in ascending order."""
    return f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"


def mask_from_nth_set_bit(mask: str, n: str) -> str:
    """Return a mask of all bits from the ``n``-th set bit (0-based) up; all bits if ``n < 0``."""
    return f"""CASE WHEN {n} < 0 THEN {ALL_ROWS}
                    WHEN {n} < bit_count({mask})
                        THEN shiftleft({ALL_ROWS}, get({members(mask)}, int({n})))
                    ELSE {NO_ROWS} END"""


def rank(bit: str, among: str) -> str:
    """Count the set bits of the mask ``among`` below position ``bit``."""
    return f"bit_count({among} & ~shiftleft({ALL_ROWS}, {bit}))"


def highest_set_bit(mask: str) -> str:
    """Return the position of the highest set bit. The mask must be nonzero."""
    return f"(length(bin({mask})) - 1)"


def lowest_set_bit(mask: str) -> str:
    """Return the position of the lowest set bit. The mask must be nonzero."""
    return f"(instr(reverse(bin({mask})), '1') - 1)"
