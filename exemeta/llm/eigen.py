"""Leading eigenpairs of a symmetric matrix that is only known by its products with vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Residual norms, against the largest eigenvalue, at which an eigenpair counts as found to double precision.
PRECISION = 64 * np.finfo(float).eps

#: Steps of the inner solver for one correction.
INNER_STEPS = 3

#: Corrections per step beyond the pairs asked for; they share the products and speed up close eigenvalues.
SPARE = 8

#: Columns of the search space, at most, before it shrinks to the best ones.
MOST_COLUMNS = 96

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right`` for a symmetric map, a column each.

    Every step builds one more Lanczos vector per column, with one product for all columns together,
    and a rotation keeps the residuals smallest.
    """
    solution, older, old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    norm = np.linalg.norm(right, axis=0)
    vector, before, left = right / np.where(norm > 0, norm, 1), np.zeros_like(right), norm
    link, cosine, sine = np.zeros_like(norm), -np.ones_like(norm), np.zeros_like(norm)
    diagonal, corner = np.zeros_like(norm), np.zeros_like(norm)
    for _ in range(steps):
        image = product(vector)
        own = (vector * image).sum(0)
        image = image - own * vector - link * before
        link = np.linalg.norm(image, axis=0)
        above, below = cosine * diagonal + sine * own, sine * diagonal - cosine * own
        last_corner, corner, diagonal = corner, sine * link, -cosine * link
        size = np.maximum(np.hypot(below, link), np.finfo(float).tiny)
        cosine, sine = below / size, link / size
        direction = (vector - last_corner * older - above * old) / size
        solution += np.where(left > 0, cosine * left, 0) * direction
        left = sine * left
        older, old = old, direction
        before, vector = vector, image / np.where(link > 0, link, 1)
    return solution


def _added(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to orthonormal columns."""
    known = np.hstack(known)
    for _ in range(2):
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
        new = new - known @ (known.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_eigenpairs(product: Product, width: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors as columns (Jacobi-Davidson).

    The search space grows by corrections. Each solves the eigenvalue equation roughly, in the space at
    right angles to the vectors found so far, and a Rayleigh-Ritz step picks the best vectors of the grown space. A
    pair whose residual reaches double precision is locked: it leaves the search, and later vectors stay at right angles
    to it. ``product`` gets all columns of a step at once.
    """
    count = min(count, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(width, count + SPARE))))[0]
    images = product(space)
    while True:
        inner = space.T @ images
        found, turn = np.linalg.eigh((inner + inner.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        left = count - len(values)
        near = min(left + SPARE, len(found))
        residuals = images[:, :near] - space[:, :near] * found[:near]
        residuals -= locked @ (locked.T @ residuals)
        scale = max(np.abs(found).max(initial=0), np.abs(values).max(initial=0))
        full = space.shape[1] + locked.shape[1] == width
        done = full | (np.linalg.norm(residuals, axis=0) <= PRECISION * scale)
        ready = left if done[:left].all() else int(np.argmin(done))
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, found[:ready])
        space, images, found = space[:, ready:], images[:, ready:], found[ready:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if space.shape[1] > MOST_COLUMNS:
            space, images = space[:, :MOST_COLUMNS // 3], images[:, :MOST_COLUMNS // 3]
        open_ = np.flatnonzero(~done[ready:])
        apart = np.hstack([locked, space[:, :near - ready]])

        def away(x: np.ndarray, apart=apart) -> np.ndarray:
            return x - apart @ (apart.T @ x)

        def shifted(x: np.ndarray, shift=found[open_], away=away) -> np.ndarray:
            x = away(x)
            return away(product(x)) - shift * x

        steps = minres(shifted, -away(residuals[:, ready:][:, open_]), INNER_STEPS)
        new = _added(steps, locked, space)
        if not new.shape[1]:
            new = _added(np.random.default_rng(seed).standard_normal((width, count)), locked, space)
        new = new[:, :width - locked.shape[1] - space.shape[1]]
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
