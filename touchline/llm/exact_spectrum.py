"""Eigenvalues and eigenvectors of a symmetric integer matrix, to any precision.

The characteristic polynomial is computed modulo many primes and put together by the Chinese remainder theorem, so its coefficients are exact.
All its roots are real; Descartes' rule of signs then counts the roots above a number exactly, and halving an interval isolates each root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np

#: Each root is known to this many bits, relative to its size.
ROOT_BITS = 120


def primes_below(limit: int) -> Iterator[int]:
    """Odd primes in falling order; ``limit`` is at most 2**31, for which these witnesses are enough."""
    for n in range((limit - 1) | 1, 2, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(a % n == 0 or (x := pow(a, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1)) for a in (2, 3, 5, 7)):
            yield n


def enough_primes(trace: int, size: int) -> list[int]:
    """Primes whose product exceeds every coefficient, for a matrix without negative eigenvalues."""
    bound = (trace // size + 2) ** size  # the product of (1 + eigenvalue) is largest if all are equal
    found, product = [], 1
    for p in primes_below(1 << 31):
        found.append(p)
        product *= p
        if product > bound:
            return found
    raise ValueError("the matrix is too large for the primes below 2**31")


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo ``p``, the highest power's first."""
    a, size = (matrix % p).astype(np.int64), len(matrix)
    # To Hessenberg form, by row operations and the opposite column operations.
    for j in range(size - 2):
        below = np.flatnonzero(a[j + 1:, j])
        if not len(below):
            continue
        pivot = j + 1 + int(below[0])
        a[[j + 1, pivot]] = a[[pivot, j + 1]]
        a[:, [j + 1, pivot]] = a[:, [pivot, j + 1]]
        factors = a[j + 2:, j] * pow(int(a[j + 1, j]), -1, p) % p
        a[j + 2:] = (a[j + 2:] - factors[:, None] * a[j + 1] % p) % p
        a[:, j + 1] = (a[:, j + 1] + (a[:, j + 2:] * factors % p).sum(axis=1)) % p
    # The polynomial of each leading block from those of the smaller ones.
    blocks = np.zeros((size + 1, size + 1), dtype=np.int64)  # the lowest power first
    blocks[0, 0] = 1
    for k in range(1, size + 1):
        own = -a[k - 1, k - 1] * blocks[k - 1] % p
        own[1:] += blocks[k - 1, :-1]
        chain = 1
        for i in range(k - 1, 0, -1):
            chain = chain * int(a[i, i - 1]) % p
            if not chain:
                break
            own -= int(a[i - 1, k - 1]) * chain % p * blocks[i - 1] % p
        blocks[k] = own % p
    return blocks[size, ::-1].tolist()


def join_residues(residues: dict[int, list[int]]) -> list[int]:
    """The coefficients without their signs, which alternate, from those modulo each prime."""
    product = math.prod(residues)
    weights = {p: product // p * pow(product // p, -1, p) for p in residues}
    size = len(next(iter(residues.values())))
    return [(-1) ** k * sum(w * residues[p][k] for p, w in weights.items()) % product for k in range(size)]


def roots_above(sums: list[int], at: int, bits: int) -> int:
    """How many roots, counted as often as they occur, exceed ``at / 2**bits``."""
    shifted = [(-1) ** k * (c << (bits * k)) for k, c in enumerate(sums)]
    for last in range(len(shifted), 1, -1):
        for k in range(1, last):
            shifted[k] += at * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(sums: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots as ``(number, bits)``: the root is ``number / 2**bits`` or just above."""
    rank = max(k for k, c in enumerate(sums) if c)
    found = []
    for nth in range(1, min(count, rank) + 1):
        low, high, bits = 0, sums[1] + 1, 0
        while (high - low) << ROOT_BITS > low:
            if high - low == 1:
                low, high, bits = low << 32, high << 32, bits + 32
            middle = (low + high) // 2
            if roots_above(sums, middle, bits) >= nth:
                low = middle
            else:
                high = middle
        found.append((low, bits))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray, tiny: Decimal) -> np.ndarray:
    """Gaussian elimination on decimals; a pivot of zero counts as ``tiny``."""
    a, size = np.column_stack([matrix, right]), len(matrix)
    for j in range(size):
        pivot = j + int(np.argmax(np.abs(a[j:, j])))
        a[[j, pivot]] = a[[pivot, j]]
        if not a[j, j]:
            a[j, j] = tiny
        a[j + 1:, j:] -= (a[j + 1:, j] / a[j, j])[:, None] * a[j, j:]
    found = a[:, size]
    for j in reversed(range(size)):
        found[j] = (found[j] - a[j, j + 1:size].dot(found[j + 1:])) / a[j, j]
    return found


def components(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit eigenvector per root as rows, by inverse iteration; those of equal roots are perpendicular. The largest entry is positive."""
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = 50 + len(str(int(np.abs(matrix).max())))
        values = np.vectorize(Decimal, otypes=[object])(matrix)
        tiny = Decimal(10) ** -context.prec
        for nth, (number, bits) in enumerate(roots):
            shifted = values.copy()
            shifted[np.diag_indices(size)] -= Decimal(number) / Decimal(1 << bits)
            vector = np.array([Decimal((i * (nth + 7)) % 31 + 1) for i in range(size)], dtype=object)
            for _ in range(2):
                vector = _solve(shifted, vector, tiny)
                for _ in range(2):  # once more, for what rounding left
                    for other in found:
                        vector = vector - vector.dot(other) * other
                    vector = vector / vector.dot(vector).sqrt()
            found.append(vector if vector[np.argmax(np.abs(vector))] > 0 else -vector)
        return np.array(found, dtype=object).reshape(len(found), size).astype(np.float64)
