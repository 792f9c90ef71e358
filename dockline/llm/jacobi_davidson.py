"""Leading eigenpairs of a symmetric matrix that is only known by its products.

Every product takes a block of vectors, so one pass over the data behind the
matrix serves all pairs that are still being refined.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Products of an inner solve, and vectors the subspace holds for each wanted pair.
INNER_STEPS, ROOM = 5, 5
#: A residual of so many roundings of the largest eigenvalue is as small as it gets.
ROUNDINGS = 64


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right`` for symmetric systems,
    one to a column, after ``steps`` products that all columns share."""
    size = np.linalg.norm(right, axis=0)
    old, new = np.zeros_like(right), right / np.where(size > 0, size, 1)
    way, before = np.zeros_like(right), np.zeros_like(right)
    found, left = np.zeros_like(right), size.copy()
    beta = np.zeros_like(size)
    (c1, s1), (c0, s0) = (np.ones_like(size), np.zeros_like(size)), (np.ones_like(size), np.zeros_like(size))
    for _ in range(steps):
        image = product(new) - old * beta
        alpha = (new * image).sum(0)
        image -= new * alpha
        longer = np.linalg.norm(image, axis=0)
        # Two earlier rotations, then the one that clears this step's subdiagonal.
        far, near = s0 * beta, c0 * beta
        near, here = c1 * near + s1 * alpha, c1 * alpha - s1 * near
        pivot = np.hypot(here, longer)
        done = pivot <= np.finfo(float).tiny
        pivot = np.where(done, 1, pivot)
        (c0, s0), (c1, s1) = (c1, s1), (np.where(done, 1, here / pivot), np.where(done, 0, longer / pivot))
        before, way = way, np.where(done, 0, (new - way * near - before * far) / pivot)
        found += way * (c1 * left)
        left = -s1 * left
        old, new, beta = new, image / np.where(longer > 0, longer, 1), longer
    return found


def _outside(vectors: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """``vectors`` without their parts in the spaces that ``known`` span."""
    for _ in range(2):  # the second time removes what rounding left
        for basis in known:
            vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def _new_directions(vectors: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for what ``vectors`` add to ``known``."""
    vectors = _outside(vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny), *known)
    directions, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    directions = _outside(directions[:, sizes > 1e-10], *known)
    return np.linalg.qr(directions)[0]


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       seed: int = 5, most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix, which has ``size`` rows, with a block of
    columns.  Each round takes the best pairs that the subspace holds, locks
    those whose residual is down to rounding, and widens the subspace by
    approximate solutions of the other pairs' correction equations.
    """
    wanted = min(wanted, size)
    values, locked = np.zeros(0), np.zeros((size, 0))
    start = np.random.default_rng(seed).standard_normal((size, min(size, wanted + 4)))
    basis = np.linalg.qr(start)[0]
    images = product(basis)
    best, stalled = np.inf, 0
    for _ in range(most_rounds):
        small = basis.T @ images
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        ritz, mapped = basis @ turn, images @ turn
        open_pairs = wanted - len(values)
        residual = _outside(mapped[:, :open_pairs] - ritz[:, :open_pairs] * theta[:open_pairs], locked)
        norms = np.linalg.norm(residual, axis=0)
        top = max([*values[:1], abs(theta[0])])
        # Over very many rows, sums round more; then the residuals stop falling instead.
        stalled = stalled + 1 if norms.max() > best / 2 and norms.max() <= 1e-10 * top else 0
        best = min(best, norms.max())
        small_enough = norms <= ROUNDINGS * np.finfo(float).eps * top
        ready = open_pairs if stalled >= 3 or small_enough.all() else int(small_enough.argmin())
        if ready:
            values, locked = np.append(values, theta[:ready]), np.hstack([locked, ritz[:, :ready]])
            theta, ritz, mapped, residual = theta[ready:], ritz[:, ready:], mapped[:, ready:], residual[:, ready:]
            best, stalled = np.inf, 0
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        open_pairs -= ready
        if ritz.shape[1] + open_pairs > ROOM * wanted:  # keep the best half when it is full
            ritz, mapped = ritz[:, :ROOM * wanted // 2], mapped[:, :ROOM * wanted // 2]
        shift, near = theta[:open_pairs], ritz[:, :open_pairs]

        def corrected(x: np.ndarray) -> np.ndarray:
            x = _outside(x, locked, near)
            return _outside(product(x) - x * shift, locked, near)

        added = _new_directions(minres(corrected, -_outside(residual, near), INNER_STEPS), locked, ritz)
        if not added.shape[1]:  # nothing new in the corrections: look elsewhere
            added = _new_directions(np.random.default_rng(len(values)).standard_normal((size, open_pairs)), locked, ritz)
        basis, images = np.hstack([ritz, added]), np.hstack([mapped, product(added)]) if added.shape[1] else mapped
    raise ArithmeticError(f"{wanted - len(values)} eigenpairs did not settle in {most_rounds} rounds")
