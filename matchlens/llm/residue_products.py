"""Exact inner products of integer vectors from 32-bit floating-point matrix products.

A number is stood for by its remainders modulo several primes.  These are so
small that no sum of their products leaves the integers which 32-bit floats
hold exactly, so the fast matrix product makes no rounding errors.  The
remainders of a score then give back the score (Chinese remainder theorem).
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Numbers up to here are exact in 32-bit floats, and components multiplied at a time.
EXACT, WIDTH = 2**24, 64
# With remainders between -p / 2 and p / 2, WIDTH products of two stay below EXACT up to this prime.
LARGEST = 2 * int((EXACT / WIDTH) ** 0.5) - 1


@cache
def moduli(bound: int) -> tuple[int, ...]:
    """The largest usable primes that tell apart all integers from ``-bound`` to ``bound``."""
    found, product, candidate = [], 1, LARGEST
    while product <= 2 * bound:
        if all(candidate % k for k in range(3, int(candidate**0.5) + 1, 2)):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return tuple(found)


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2`` of integers held in 64-bit floats."""
    return x - prime * np.rint(x / prime)


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """A matrix of 32-bit floats for each prime with the remainders of integer ``vectors``."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows behind ``left`` with all behind ``right``, as 64-bit integers.

    Right for products within the bound that ``primes`` were chosen for.
    """
    digits: list[np.ndarray] = []
    for k, p in enumerate(primes):
        rest = 0.0
        for at in range(0, left[k].shape[1], WIDTH):
            part = left[k][:, at : at + WIDTH] @ right[k][:, at : at + WIDTH].T
            rest = _balanced(rest + part.astype(np.float64), p)
        # Write the score in mixed radix: the first prime's units, then multiples of it, and so on.
        for digit, q in zip(digits, primes, strict=False):
            rest = _balanced((rest - digit) * pow(q, -1, p), p)
        digits.append(rest)
    score = np.zeros(digits[0].shape, np.int64)
    for digit, p in zip(reversed(digits), reversed(primes), strict=True):
        score *= p
        score += digit.astype(np.int64)
    return score
