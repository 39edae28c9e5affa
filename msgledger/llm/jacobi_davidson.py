"""Leading eigenvectors of a symmetric matrix that is only known by its products with blocks of vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Residual, as a share of the largest eigenvalue, that counts as double precision.
PRECISION = 1e-13
#: Products spent on each round's correction equations.
INNER_STEPS = 4
MAX_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def _lengths(block: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one per column, by minimal residuals."""
    beta = _lengths(right)
    rest, v, v_before = beta, right / beta, np.zeros_like(right)
    x, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos = cos_before = np.ones(right.shape[1])
    sin = sin_before = np.zeros(right.shape[1])
    for _ in range(steps):
        image = product(v)
        delta = (v * image).sum(axis=0)
        image = image - delta * v - beta * v_before
        beta_next = _lengths(image)
        bent = cos * delta - cos_before * sin * beta
        scale = np.hypot(bent, beta_next)
        w, w_before = (v - sin_before * beta * w_before - (sin * delta + cos_before * cos * beta) * w) / scale, w
        cos, cos_before, sin, sin_before = bent / scale, cos, beta_next / scale, sin
        x = x + cos * rest * w
        rest = -sin * rest
        v, v_before, beta = image / beta_next, v, beta_next
    return x


def leading_eigenvectors(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors as columns.

    Each round takes the best approximations from the space searched so far (Rayleigh-Ritz) and widens it by
    solutions of the projected correction equations of those that are not yet exact. Exact ones are locked:
    they stay in the space but get no more corrections. All open equations share each product.
    """
    wanted = min(wanted, size)
    space = np.linalg.qr(np.random.default_rng(3).standard_normal((size, wanted)))[0]
    image = product(space)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, theta = space @ turn[:, :wanted], values[:wanted]
        residuals = image @ turn[:, :wanted] - found * theta
        is_open = np.linalg.norm(residuals, axis=0) > PRECISION * np.abs(theta).max()
        if not is_open.any() or space.shape[1] == size:
            return theta, found
        if space.shape[1] > 3 * wanted:  # restart from the best part of the space
            space, image = space @ turn[:, :2 * wanted], image @ turn[:, :2 * wanted]

        def corrected(block: np.ndarray, theta=theta[is_open], found=found) -> np.ndarray:
            block = block - found @ (found.T @ block)
            block = product(block) - theta * block
            return block - found @ (found.T @ block)

        wider = minres(corrected, -residuals[:, is_open], INNER_STEPS)[:, :size - space.shape[1]]
        for _ in range(3):
            wider = np.linalg.qr(wider - space @ (space.T @ wider))[0]
        space, image = np.hstack([space, wider]), np.hstack([image, product(wider)])
    raise ArithmeticError(f"eigenvectors are not exact after {MAX_ROUNDS} rounds")
