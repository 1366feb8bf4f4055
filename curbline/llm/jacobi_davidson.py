"""Matrix-free solver for the largest eigenpairs of a symmetric matrix.

Implements the block Jacobi-Davidson method. Rayleigh-Ritz extracts the best approximations from a
search subspace, and converged pairs are locked and deflated. For the remaining pairs, a correction
equation, with the locked and active vectors projected out, gives the directions that expand the
subspace. A few MINRES steps solve these equations accurately enough.

Each matrix product requires a pass over the data, so all vectors in a block are multiplied
together. The driver holds only a few blocks and never materializes the matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Multiplies the matrix by each column of the input array.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Extra pairs refined beyond those requested, so an eigenvalue cluster at the cutoff also converges.
_GUARD_VECTORS = 4
# Subspace size that triggers a restart, and the size retained afterwards, both in blocks.
_MOST_BLOCKS, _KEPT_BLOCKS = 6, 3
# Fraction of its norm that a new direction must retain after orthogonalization.
_INDEPENDENCE_TOLERANCE = 1e-8


class NotConverged(ArithmeticError):
    """The residuals did not reach the tolerance within the allowed iterations."""


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit ``vectors`` as columns, and the norms of their ``residuals``."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def largest_eigenpairs(
    multiply: MatrixProduct,
    dimension: int,
    count: int,
    tolerance: float,
    inner_steps: int = 3,
    max_iterations: int = 1000,
) -> Eigenpairs:
    """Compute the largest ``min(count, dimension)`` eigenpairs of a positive semidefinite matrix.

    A pair is locked when its residual norm, after projecting out the locked vectors, is at most
    ``tolerance`` times the largest eigenvalue. Repeated eigenvalues get an arbitrary orthonormal
    basis of their eigenspace.
    """
    count = min(count, dimension)
    rng = np.random.default_rng(0)
    block_size = min(count + _GUARD_VECTORS, dimension)
    locked = locked_products = basis = products = np.empty((dimension, 0))
    directions = rng.standard_normal((dimension, block_size))
    scale = 0.0
    for _ in range(max_iterations):
        full_basis = np.hstack([locked, basis])
        new_vectors = _orthonormalize(directions, full_basis)
        if not new_vectors.size:
            new_vectors = _orthonormalize(
                rng.standard_normal((dimension, block_size)), full_basis
            )
        if new_vectors.size:
            basis = np.hstack([basis, new_vectors])
            products = np.hstack([products, multiply(new_vectors)])
        else:
            # The whole space is spanned, so only rounding error from the rotations remains.
            basis = _orthonormalize(basis, locked)
            products = multiply(basis)

        values, basis, products = _rayleigh_ritz(basis, products)
        scale = max(scale, values[0])
        values, basis, products = _refine_ritz_vectors(
            values, basis, products, locked, tolerance * scale
        )
        residuals = _project_out(locked, products - basis * values)
        converged = np.linalg.norm(residuals, axis=0) <= tolerance * scale
        # Lock pairs in descending order so that no larger eigenvalue is skipped.
        num_to_lock = min(int(np.cumprod(converged).sum()), count - locked.shape[1])
        locked = np.hstack([locked, basis[:, :num_to_lock]])
        locked_products = np.hstack([locked_products, products[:, :num_to_lock]])
        if locked.shape[1] == count:
            return _sort_eigenpairs(locked, locked_products)

        active = slice(
            num_to_lock, num_to_lock + count - locked.shape[1] + _GUARD_VECTORS
        )
        deflation_basis = np.hstack([locked, basis[:, active]])
        directions = residuals[:, active]
        basis = basis[:, num_to_lock:]
        products = products[:, num_to_lock:]
        # Corrections add nothing if the residuals can already span the remaining dimensions.
        if directions.shape[1] < dimension - locked.shape[1] - basis.shape[1]:
            directions = _solve_correction_equation(
                multiply, deflation_basis, values[active], directions, inner_steps
            )
        if basis.shape[1] + block_size > _MOST_BLOCKS * block_size:
            # Restart and recompute the retained products so rotation round-off does not accumulate.
            directions = np.hstack([basis[:, : _KEPT_BLOCKS * block_size], directions])
            basis = products = np.empty((dimension, 0))
    raise NotConverged(
        f"{locked.shape[1]} of {count} pairs after {max_iterations} iterations"
    )


def minres(operator: MatrixProduct, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Minimize ``|rhs - operator(x)|`` per column over the Krylov subspace of order ``steps``.

    ``operator`` may apply a different symmetric, possibly indefinite, matrix to each column.
    The Lanczos recurrence tridiagonalizes it, and Givens rotations update the QR factorization.
    """
    beta = residual = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, beta)
    solution = np.zeros_like(rhs)
    prev_vector = direction = prev_direction = np.zeros_like(rhs)
    cosine = 1.0
    sine = 0.0
    prev_cosine = 1.0
    prev_sine = 0.0
    for _ in range(steps):
        next_vector = operator(vector) - beta * prev_vector
        alpha = np.sum(vector * next_vector, axis=0)
        next_vector -= alpha * vector
        next_beta = np.linalg.norm(next_vector, axis=0)

        superdiag2 = prev_sine * beta
        superdiag1 = sine * alpha + prev_cosine * cosine * beta
        diagonal = cosine * alpha - prev_cosine * sine * beta
        pivot = np.hypot(diagonal, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)

        next_direction = _safe_divide(
            vector - superdiag1 * direction - superdiag2 * prev_direction, pivot
        )
        direction, prev_direction = next_direction, direction
        solution += cosine * residual * direction
        residual = -sine * residual
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equation(
    multiply: MatrixProduct,
    basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where P projects out ``basis``."""
    if not shifts.size:
        return residuals

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        return _project_out(basis, multiply(vectors) - vectors * shifts)

    return minres(apply_projected_operator, -_project_out(basis, residuals), steps)


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, the Ritz vectors and their matrix products."""
    projected_matrix = basis.T @ products
    values, rotation = np.linalg.eigh((projected_matrix + projected_matrix.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _refine_ritz_vectors(
    values: np.ndarray,
    basis: np.ndarray,
    products: np.ndarray,
    locked: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, ...]:
    """Rotate the basis so vectors converged to the top Ritz value within ``tolerance`` come first.

    When many eigenvalues coincide, Rayleigh-Ritz mixes these vectors with unconverged ones.
    """
    residuals = _project_out(locked, products - values[0] * basis)
    _, singular_values, rotation = np.linalg.svd(residuals, full_matrices=False)
    converged = rotation[singular_values <= tolerance].T
    unconverged = rotation[singular_values > tolerance].T
    if not converged.size:
        return values, basis, products
    other_values, other_basis, other_products = _rayleigh_ritz(
        basis @ unconverged, products @ unconverged
    )
    return (
        np.append(np.full(converged.shape[1], values[0]), other_values),
        np.hstack([basis @ converged, other_basis]),
        np.hstack([products @ converged, other_products]),
    )


def _orthonormalize(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``directions`` against an orthonormal ``basis``, dropping dependent ones."""
    directions = _safe_divide(directions, np.linalg.norm(directions, axis=0))
    # Reorthogonalize to remove the rounding error left by the first pass.
    for _ in range(2):
        left_vectors, singular_values, _ = np.linalg.svd(
            _project_out(basis, directions), full_matrices=False
        )
        directions = left_vectors[:, singular_values > _INDEPENDENCE_TOLERANCE]
    return directions


def _sort_eigenpairs(vectors: np.ndarray, products: np.ndarray) -> Eigenpairs:
    values = np.sum(vectors * products, axis=0)
    residuals = np.linalg.norm(products - vectors * values, axis=0)
    order = np.argsort(-values, kind="stable")
    return Eigenpairs(values[order], vectors[:, order], residuals[order])


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide, returning zero where the divisor is zero: that column has nothing left to solve."""
    return values / np.where(divisor > 0, divisor, np.inf)
