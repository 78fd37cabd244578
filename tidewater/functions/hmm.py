"""Gaussian hidden Markov models with full covariances, in NumPy.

This kernel runs inside grouped Spark tasks (one entity's date-ordered sequence per
task); Spark distributes the entities. Restarts of the same fit are batched along a
leading axis ``S`` so one pass over time serves every seed.

Algorithms follow Rabiner (1989), "A Tutorial on Hidden Markov Models and Selected
Applications in Speech Recognition": scaled forward-backward for likelihoods and
posteriors, Baum-Welch for fitting, Viterbi in log space for the best path.
Emissions are shifted per time step by their largest log density before
exponentiation, so far-away observations never underflow to zero.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LOG_2PI = float(np.log(2.0 * np.pi))
# Ridge added to every covariance: one model feature is an exact mix of two others,
# so the sample covariance is singular without it.
MIN_COVAR = 1e-3


def moments(X: np.ndarray) -> np.ndarray:
    """Per row: 1, the values, and the product of every pair of values (T, 1 + d + d (d + 1) / 2).

    Log densities are weighted sums of these columns, and weighted sums of these rows give
    the means and covariances, so both steps of a fit are one matrix product each.
    """
    i, j = np.triu_indices(X.shape[1])
    return np.concatenate([np.ones((len(X), 1)), X, X[:, i] * X[:, j]], axis=1)


def _precisions(means: np.ndarray, covs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precision matrices ``P``, ``P mu`` and log determinants of the covariances."""
    chol = np.linalg.cholesky(covs)
    inv_chol = np.linalg.inv(chol)
    prec = np.matmul(np.swapaxes(inv_chol, -1, -2), inv_chol)
    logdet = 2.0 * np.log(np.diagonal(chol, axis1=-2, axis2=-1)).sum(-1)
    return prec, np.matmul(prec, means[..., None])[..., 0], logdet


def _density_weights(means: np.ndarray, covs: np.ndarray) -> np.ndarray:
    """Weights of :func:`moments` that give each state's log density: (S, k, columns)."""
    d = means.shape[2]
    prec, pm, logdet = _precisions(means, covs)
    i, j = np.triu_indices(d)
    constant = -0.5 * (d * LOG_2PI + logdet + (means * pm).sum(-1))
    return np.concatenate([constant[..., None], pm, prec[..., i, j] * np.where(i == j, -0.5, -1.0)], axis=2)


def log_emissions(X: np.ndarray, means: np.ndarray, covs: np.ndarray) -> np.ndarray:
    """Log Gaussian densities: ``X`` (T, d), ``means`` (S, k, d), ``covs`` (S, k, d, d) ->
    (S, T, k). Raises ``numpy.linalg.LinAlgError`` if a covariance is not positive definite.

    The quadratic form is expanded as ``x'Px - 2 (P mu)'x + mu'P mu`` with precision
    ``P``, so every state of every seed is evaluated by two matrix products against the
    rows and their outer products.
    """
    s_, k, d = means.shape
    prec, pm, logdet = _precisions(means, covs)
    xx = (X[:, :, None] * X[:, None, :]).reshape(len(X), -1)
    quad = (xx @ prec.reshape(s_ * k, d * d).T - 2.0 * (X @ pm.reshape(s_ * k, d).T)).reshape(-1, s_, k)
    quad = quad + (means * pm).sum(-1)[None]
    return np.swapaxes(-0.5 * (d * LOG_2PI + logdet[None] + quad), 0, 1)


def _blocks(t_: int, shorter: int = 1) -> tuple[int, int]:
    """Block length and count for the blocked recursions over ``t_`` - 1 steps. Blocks ``shorter``
    than the square root pay off where a step inside the blocks costs more than one between them."""
    steps = max(t_ - 1, 1)
    length = max(int(np.ceil(np.sqrt(steps) / shorter)), 1)
    return length, int(np.ceil(steps / length))


def _blocked(rows: np.ndarray) -> np.ndarray:
    """Steps 1..T-1 of ``rows`` (..., T) as (step in the block, ..., block), padded with zeros.

    A log density of zero in every state multiplies by the transition matrix alone; its rows
    sum to one, so padding changes neither the forward mass nor the backward vectors.
    """
    length, nb = _blocks(rows.shape[-1], shorter=3)
    out = np.zeros((*rows.shape[:-1], nb * length))
    out[..., : rows.shape[-1] - 1] = rows[..., 1:]
    return np.ascontiguousarray(np.moveaxis(out.reshape(*rows.shape[:-1], nb, length), -1, 0))


def _block_products(trans_t: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Transfer matrix ``prod(A diag(B_t))`` of every block, transposed and up to a factor: (block, S, k, k)."""
    length, k, s_, nb = b.shape
    prod = trans_t.transpose(1, 0, 2)[..., None] * b[0][:, :, None]
    following = np.empty_like(prod)
    for j in range(1, length):
        scaled = b[j] / np.add.reduce(np.add.reduce(prod, 0), 1)
        np.matmul(trans_t, prod.reshape(k, s_, k * nb).transpose(1, 0, 2), out=following.reshape(k, s_, k * nb).transpose(1, 0, 2))
        following *= scaled[:, :, None]
        prod, following = following, prod
    prod /= prod.sum((0, 2))[:, None]
    return prod.transpose(3, 1, 0, 2)


def _smooth(start: np.ndarray, trans: np.ndarray, log_first: np.ndarray, log_b: np.ndarray, steps: int):
    """:func:`forward_backward` over log densities of step 0 (S, k) and of the ``steps`` later ones as :func:`_blocked`.

    Returns the log-likelihood, the posteriors of step 0 (S, k) and of the later ones (length, k, S,
    block), and the expected transition counts.

    The backward recursion is kept as ``u_t = B_t beta_t``, so that ``u_{t-1} = B_{t-1} A u_t`` has the form of
    the forward one, and both run together: the first S of every pair of models go forward, the others backward.
    """
    length, k, s_, nb = log_b.shape
    trans_t = np.ascontiguousarray(np.swapaxes(trans, 1, 2))
    shift_first, shift = log_first.max(axis=1), log_b.max(axis=1)
    b = log_b - shift[:, None]
    np.exp(b, out=b)
    first = start * np.exp(log_first - shift_first[:, None])
    mass = first.sum(1)
    first = first / mass[:, None]

    # vectors at block edges, one step per block
    products = _block_products(trans_t, b)
    across = np.concatenate([products, np.swapaxes(products[::-1], 2, 3)], axis=1)
    edges = np.empty((nb, 2 * s_, k))
    v = np.concatenate([first, np.ones((s_, k))])
    for j in range(nb):
        edges[j] = v
        v = np.einsum("sji,si->sj", across[j], v)
        v /= np.add.reduce(v, 1)[:, None]

    # vectors inside every block, all blocks at once
    moves = np.concatenate([trans_t, trans])
    moved, vectors = np.empty((length, k, 2 * s_, nb)), np.empty((length + 1, k, 2 * s_, nb))
    scale = np.empty((length, 2 * s_, nb))
    vectors[0, :, :s_] = edges[:, :s_].transpose(2, 1, 0)
    vectors[0, :, s_:] = edges[::-1, s_:].transpose(2, 1, 0) * b[-1]
    vectors[0, :, s_:] /= vectors[0, :, s_:].sum(0)
    for j in range(length):
        new = vectors[j + 1]
        np.matmul(moves, vectors[j].transpose(1, 0, 2), out=moved[j].transpose(1, 0, 2))
        np.multiply(moved[j, :, :s_], b[j], out=new[:, :s_])
        np.multiply(moved[j, :, s_:], b[length - 2 - j], out=new[:, s_:])  # of no use in the last step
        new /= np.add.reduce(new, 0, out=scale[j])
    loglik = np.log(mass) + shift_first + shift.sum((0, 2)) + np.log(scale[:, :s_]).sum((0, 2))

    first = first * moved[-1, :, s_:, 0].T
    first /= first.sum(1)[:, None]
    # xi_t(i, j) = alpha_{t-1}(i) A(i, j) u_t(j) / z_t, which sums to gamma_t(j) over i
    u = vectors[length - 1 :: -1, :, s_:]
    gamma = moved[:, :, :s_] * u
    z = gamma.sum(1)[:, None]
    gamma /= z
    weighted = u / z
    weighted[length - (nb * length - steps) :, :, :, -1] = 0.0
    xi = np.einsum("tisn,tjsn->sij", vectors[:-1, :, :s_], weighted) * trans
    return loglik, first, gamma, xi


QUIET = {"divide": "ignore", "invalid": "ignore", "over": "ignore", "under": "ignore"}


def forward_backward(start: np.ndarray, trans: np.ndarray, log_b: np.ndarray):
    """Log-likelihood (S,), state posteriors (S, T, k) and expected transition counts (S, k, k).

    The recursions ``alpha_t = alpha_{t-1} A diag(B_t)`` and
    ``beta_{t-1} = A diag(B_t) beta_t`` are evaluated in blocks of about sqrt(T)
    steps: first each block's transfer matrix (all blocks at once), then the vectors
    at block edges (one step per block), then the vectors inside every block (all
    blocks at once), about 3 sqrt(T) array steps instead of 2 T. Vectors are
    renormalised at every step; posteriors are normalised per time step, so those
    scalings cancel, and the log-likelihood keeps track of them.
    """
    s_, t_, k = log_b.shape
    with np.errstate(**QUIET):
        loglik, first, gamma, xi = _smooth(start, trans, log_b[:, 0], _blocked(log_b.transpose(2, 0, 1)), t_ - 1)
    later = gamma.transpose(2, 3, 0, 1).reshape(s_, -1, k)[:, : t_ - 1]
    return loglik, np.concatenate([first[:, None], later], axis=1), xi


def forward_loglik(start: np.ndarray, trans: np.ndarray, log_b: np.ndarray) -> np.ndarray:
    """Log-likelihood (S,) of each model for log densities ``log_b`` (S, T, k)."""
    return forward_backward(start, trans, log_b)[0]


def viterbi(start: np.ndarray, trans: np.ndarray, log_b: np.ndarray) -> tuple[np.ndarray, float]:
    """Most probable state path of one model: ``log_b`` (T, k). Returns (path, log prob)."""
    path, last = best_path(start, trans, log_b)
    return path, float(last.max())


def best_path(start: np.ndarray, trans: np.ndarray, log_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most probable state path, and the log probability of the best path into each last state.

    Max-plus form of the blocked scheme of :func:`forward_backward`: block transfer
    matrices ``max_k (P(i, k) + M_t(k, j))`` for all blocks at once, the best scores at
    block edges, then the scores and back-pointers inside every block at once; the
    backtrack walks plain lists. When two paths score the same, either may be returned.
    """
    t_, k = log_b.shape
    with np.errstate(divide="ignore"):
        log_start, log_trans = np.log(start), np.log(trans)
    delta0 = log_start + log_b[0]
    if t_ == 1:
        return np.array([int(delta0.argmax())]), delta0
    length, nb = _blocks(t_)
    pad = nb * length - (t_ - 1)
    # padded steps add a zero score for staying and minus infinity for moving
    stay = np.where(np.eye(k, dtype=bool), 0.0, -np.inf)
    steps = np.concatenate([log_trans[None] + log_b[1:, None, :], np.broadcast_to(stay, (pad, k, k))])
    m = np.ascontiguousarray(steps.reshape(nb, length, k, k).transpose(1, 0, 2, 3))
    with np.errstate(invalid="ignore"):
        prod = m[0]
        for j in range(1, length):
            prod = (prod[:, :, :, None] + m[j][:, None, :, :]).max(axis=2)
        d_in = np.empty((nb, k))
        d = delta0
        for b in range(nb):
            d_in[b] = d
            d = (d[:, None] + prod[b]).max(axis=0)
        back = np.empty((length, nb, k), dtype=np.int64)
        scores = np.empty((length, nb, k))
        d = d_in
        for j in range(length):
            cand = d[:, :, None] + m[j]
            back[j] = cand.argmax(axis=1)
            d = np.take_along_axis(cand, back[j][:, None, :], axis=1)[:, 0, :]
            scores[j] = d
    pointers = back.transpose(1, 0, 2).reshape(nb * length, k)[: t_ - 1].tolist()
    last = scores.transpose(1, 0, 2).reshape(nb * length, k)[t_ - 2]
    state = int(last.argmax())
    path = [state]
    for t in range(t_ - 2, -1, -1):
        state = pointers[t][state]
        path.append(state)
    return np.array(path[::-1], dtype=np.int64), last


@dataclass
class Params:
    start: np.ndarray   # (S, k)
    trans: np.ndarray   # (S, k, k)
    means: np.ndarray   # (S, k, d)
    covs: np.ndarray    # (S, k, d, d)

    def take(self, idx) -> "Params":
        return Params(self.start[idx], self.trans[idx], self.means[idx], self.covs[idx])

    def put(self, idx, other: "Params") -> None:
        self.start[idx], self.trans[idx] = other.start, other.trans
        self.means[idx], self.covs[idx] = other.means, other.covs


# Restarts are scaled anew once in so many steps of a block.
SCALED_EVERY = 8


class FitSequence:
    """One sequence laid out for the repeated expectation steps of a fit.

    The steps after the first are cut into blocks of equal length, so that step j of all blocks is worked on at
    once. ``columns`` has their :func:`moments` as (step in the block, column, block), padded with zeros.
    """

    def __init__(self, X: np.ndarray, k: int, n_models: int):
        rows = moments(X)
        self.rows, self.steps = rows, len(X) - 1
        self.length, self.blocks = _blocks(len(X))
        padded = np.zeros((self.blocks * self.length, rows.shape[1]))
        padded[: self.steps] = rows[1:]
        self.columns = np.ascontiguousarray(padded.reshape(self.blocks, self.length, -1).transpose(1, 2, 0))
        # kept between steps: fresh arrays of this size cost more than the sums made in them
        self.forward = np.empty((self.length + 1) * k * n_models * self.blocks)
        self.densities, self.posteriors = np.empty((2, self.length * k * n_models * self.blocks))

    def expect(self, p: Params) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihood (S,), posteriors of step 0 (S, k), posterior-weighted sums of :func:`moments`
        (S, k, columns) and expected transition counts (S, k, k)."""
        weights = _density_weights(p.means, p.covs)
        with np.errstate(**QUIET):
            loglik, start, sums, xi = self._expect_scaled_by_block(p, weights)
            # Posteriors add up to the number of steps unless a number left the range of floats.
            sound = np.isfinite(loglik) & (np.abs(sums[:, :, 0].sum(1) / len(self.rows) - 1.0) < 1e-9)
        rest = np.flatnonzero(~sound)
        if rest.size:
            log_b = np.matmul(weights[rest], self.rows.T).transpose(0, 2, 1)
            loglik[rest], gamma, xi[rest] = forward_backward(p.start[rest], p.trans[rest], log_b)
            start[rest], sums[rest] = gamma[:, 0], np.matmul(gamma.transpose(0, 2, 1), self.rows)
        return loglik, start, sums, xi

    def _expect_scaled_by_block(self, p: Params, weights: np.ndarray):
        """:meth:`expect` by the scheme of :func:`forward_backward`, with fewer scalings.

        Forward and backward vectors of a block share the factors that its transfer matrix was scaled by. Their
        products then add up to the same number at each of its steps, so posteriors need no scaling of their own.
        """
        s_, k, columns = weights.shape
        length, nb = self.length, self.blocks
        trans_t = np.ascontiguousarray(np.swapaxes(p.trans, 1, 2))
        alpha = self.forward[: (length + 1) * k * s_ * nb].reshape(length + 1, k, s_, nb)
        b, gamma = (kept[: length * k * s_ * nb].reshape(length, k, s_, nb) for kept in (self.densities, self.posteriors))
        np.matmul(weights.transpose(1, 0, 2).reshape(-1, columns), self.columns, out=b.reshape(length, -1, nb))
        shift = b.max(1)
        b -= shift[:, None]
        np.exp(b, out=b)
        log_first = weights @ self.rows[0]
        shift_first = log_first.max(1)
        first = p.start * np.exp(log_first - shift_first[:, None])
        loglik = shift_first + shift.sum((0, 2))

        # transfer matrices of all blocks, transposed: (to, S, from, block)
        prod = trans_t.transpose(1, 0, 2)[..., None] * b[0][:, :, None]
        following = np.empty_like(prod)
        by_model, following_by_model = (m.reshape(k, s_, -1).transpose(1, 0, 2) for m in (prod, following))
        for j in range(1, length):
            if j % SCALED_EVERY == 0:
                size = prod.sum((0, 2))
                b[j] /= size
                loglik += np.log(size).sum(1)
            np.matmul(trans_t, by_model, out=following_by_model)
            following *= b[j][:, :, None]
            prod, following, by_model, following_by_model = following, prod, following_by_model, by_model
        size = prod.sum((0, 2))
        loglik += np.log(size).sum(1)
        prod /= size[:, None]

        # vectors at block edges: the first S go forward, the others backward
        products = prod.transpose(3, 1, 0, 2)
        across = np.concatenate([products, np.swapaxes(products[::-1], 2, 3)], axis=1)
        edges = np.empty((nb + 1, 2 * s_, k, 1))
        edges[0, :s_, :, 0], edges[0, s_:] = first, 1.0
        for n in range(nb):
            if n % SCALED_EVERY == 0:
                size = edges[n].sum(1, keepdims=True)
                edges[n] /= size
                loglik += np.log(size[:s_, 0, 0])
            np.matmul(across[n], edges[n], out=edges[n + 1])
        loglik += np.log(edges[nb, :s_].sum((1, 2)))

        # vectors inside every block, all blocks at once
        alpha[0] = edges[:nb, :s_, :, 0].transpose(2, 1, 0)
        moved = np.empty((k, s_, nb))
        for j in range(length):
            np.matmul(trans_t, alpha[j].transpose(1, 0, 2), out=moved.transpose(1, 0, 2))
            np.multiply(moved, b[j], out=alpha[j + 1])
        beta = np.ascontiguousarray(edges[nb - 1 :: -1, s_:, :, 0].transpose(2, 1, 0))
        beta /= (alpha[length] * beta).sum(0)
        for j in range(length - 1, -1, -1):
            np.multiply(alpha[j + 1], beta, out=gamma[j])
            b[j] *= beta
            np.matmul(p.trans, b[j].transpose(1, 0, 2), out=beta.transpose(1, 0, 2))
        start = (alpha[0, :, :, 0] * beta[:, :, 0]).T

        # b now holds u_t = B_t beta_t, and xi_t(i, j) = alpha_{t-1}(i) A(i, j) u_t(j)
        b[length - (nb * length - self.steps) :, :, :, -1] = 0.0
        xi = np.matmul(alpha[:length].transpose(0, 2, 1, 3), b.transpose(0, 2, 3, 1)).sum(0) * p.trans
        sums = np.matmul(gamma.reshape(length, -1, nb), self.columns.transpose(0, 2, 1)).sum(0)
        sums = sums.reshape(k, s_, columns).transpose(1, 0, 2) + start[..., None] * self.rows[0]
        return loglik, start, sums, xi


def last_states(start: np.ndarray, trans: np.ndarray, log_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every t, given only the rows up to t: the last state of the most probable state
    sequence, and the probability that the chain is in that state at t."""
    with np.errstate(divide="ignore"):
        log_trans, best = np.log(trans), np.log(start) + log_b[0]
    total = best
    states, probabilities = np.empty(len(log_b), dtype=np.int32), np.empty(len(log_b))
    for t, emission in enumerate(log_b):
        if t:
            best = (best[:, None] + log_trans).max(axis=0) + emission
            total = np.logaddexp.reduce(total[:, None] + log_trans, axis=0) + emission
        states[t] = best.argmax()
        probabilities[t] = np.exp(total[states[t]] - np.logaddexp.reduce(total))
    return states, probabilities


def defines_density(start, transition, means, covariances, scaler_mean, scaler_scale) -> bool:
    """Whether stored parameters can score anything: all numbers finite, no scale of 0, and
    every covariance matrix symmetric positive definite."""
    parts = (start, transition, means, covariances, scaler_mean, scaler_scale)
    try:
        arrays = [np.asarray(part, dtype=float) for part in parts]
    except (TypeError, ValueError):
        return False
    covs = arrays[3]
    if not all(np.isfinite(a).all() for a in arrays) or not arrays[5].all() or covs.ndim != 3:
        return False
    return np.allclose(covs, covs.swapaxes(1, 2)) and bool((np.linalg.eigvalsh(covs) > 0).all())


def _first_smallest(values: np.ndarray) -> np.ndarray:
    """For each column of ``values`` (k, T), which row has the smallest value, the first one on ties: (k, T)."""
    out = np.empty(values.shape, dtype=bool)
    left = np.ones(values.shape[1], dtype=bool)
    for i in range(len(values) - 1):
        np.logical_and(left, values[i] <= functools.reduce(np.minimum, values[i + 1 :]), out=out[i])
        left &= ~out[i]
    out[-1] = left
    return out


def kmeans_centers(X: np.ndarray, k: int, seed: int, iterations: int = 10) -> np.ndarray:
    """k-means++ seeding from ``seed`` followed by Lloyd iterations."""
    rng = np.random.default_rng(seed)
    t_ = X.shape[0]
    centers = [X[rng.integers(t_)]]
    d2 = np.full(t_, np.inf)
    for _ in range(1, k):
        away = X - centers[-1]
        d2 = np.minimum(d2, np.einsum("td,td->t", away, away))
        total = d2.sum()
        pick = rng.integers(t_) if total <= 0 else rng.choice(t_, p=d2 / total)
        centers.append(X[pick])
    c = np.array(centers, dtype=float)
    nearest = None
    for _ in range(iterations):
        before, nearest = nearest, _first_smallest((c ** 2).sum(1)[:, None] - 2.0 * (c @ X.T))
        if before is not None and np.array_equal(nearest, before):
            break
        member = nearest.astype(float)
        size = member.sum(1)[:, None]
        c = np.where(size > 0, member @ X / np.maximum(size, 1.0), c)
    return c


def initial_params(X: np.ndarray, k: int, seeds) -> Params:
    """Uniform start and transition probabilities, k-means means, the data covariance."""
    seeds = list(seeds)
    d = X.shape[1]
    cov = np.atleast_2d(np.cov(X.T)) + MIN_COVAR * np.eye(d)
    s_ = len(seeds)
    return Params(np.full((s_, k), 1.0 / k), np.full((s_, k, k), 1.0 / k),
                  np.stack([kmeans_centers(X, k, s) for s in seeds]),
                  np.broadcast_to(cov, (s_, k, d, d)).copy())


def m_step(X: np.ndarray, gamma: np.ndarray, xi: np.ndarray, old: Params) -> Params:
    """Maximum-likelihood update; a state or row without mass keeps its old values."""
    return _update(gamma[:, 0], np.matmul(np.swapaxes(gamma, 1, 2), moments(X)), xi, old)


def _update(start: np.ndarray, sums: np.ndarray, xi: np.ndarray, old: Params) -> Params:
    """:func:`m_step` from the posterior-weighted ``sums`` (S, k, columns) of :func:`moments`."""
    d = old.means.shape[2]
    i, j = np.triu_indices(d)
    pair = np.empty((d, d), dtype=np.int64)
    pair[i, j] = pair[j, i] = np.arange(len(i))
    rows = xi.sum(2, keepdims=True)
    mass = sums[:, :, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        trans = np.where(rows > 0, xi / rows, old.trans)
        means = np.where(mass[:, :, None] > 1e-10, sums[:, :, 1 : d + 1] / mass[:, :, None], old.means)
        second = (sums[:, :, d + 1 :] / mass[:, :, None])[..., pair]
        covs = second - means[..., :, None] * means[..., None, :]
    covs = np.where(mass[:, :, None, None] > 1e-10, covs + MIN_COVAR * np.eye(d), old.covs)
    return Params(start, trans, means, covs)


@dataclass
class FitResult:
    params: Params
    loglik: np.ndarray      # (S,) log-likelihood of the returned parameters; -inf if failed
    converged: np.ndarray   # (S,) improvement fell below the tolerance
    iterations: np.ndarray  # (S,)


def _positive_definite(covs: np.ndarray) -> np.ndarray:
    """Which models (S,) have covariances (S, k, d, d) that all define a density."""
    def factors(c: np.ndarray) -> bool:
        try:
            np.linalg.cholesky(c)
        except np.linalg.LinAlgError:
            return False
        return True

    return np.ones(len(covs), dtype=bool) if factors(covs) else np.array([factors(c) for c in covs], dtype=bool)


def distinct_starts(centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Restarts that begin with the same means (S, k, d), in whatever order of the states.

    Returns the first restart of each such group, every restart's group, and for each restart
    where its states stand among those of the first.
    """
    order = np.stack([np.lexsort(c.T[::-1]) for c in centers])
    arranged = np.take_along_axis(centers, order[:, :, None], axis=1).reshape(len(centers), -1)
    _, first, group = np.unique(arranged, axis=0, return_index=True, return_inverse=True)
    group = group.reshape(-1)
    return first, group, np.take_along_axis(order[first[group]], np.argsort(order, axis=1), axis=1)


def sequence_loglik(X: np.ndarray, p: Params) -> np.ndarray:
    """Log-likelihood of ``X`` under each model of ``p``; -inf where a model is invalid."""
    out = np.full(p.start.shape[0], -np.inf)
    sound = np.flatnonzero(_positive_definite(p.covs))
    if sound.size:
        one = p.take(sound)
        ll = forward_loglik(one.start, one.trans, log_emissions(X, one.means, one.covs))
        out[sound] = np.where(np.isfinite(ll), ll, -np.inf)
    return out


def fit(X: np.ndarray, k: int, seeds, max_iter: int = 1000, tol: float = 1e-4) -> FitResult:
    """Baum-Welch from one initialisation per seed, all seeds advanced together.

    A seed stops when its log-likelihood improves by less than ``tol`` (it is then
    converged) or after ``max_iter`` iterations; one whose likelihood stops being
    finite or whose covariance breaks down is marked failed (log-likelihood -inf).

    All else being equal at the start, seeds with the same initial means differ in the
    order of their states only. They are fitted once, and each gets the result in its order.
    """
    initial = initial_params(X, k, seeds)
    first, group, states = distinct_starts(initial.means)
    p = initial.take(first)
    s_ = len(first)
    active = np.ones(s_, dtype=bool)
    failed = np.zeros(s_, dtype=bool)
    converged = np.zeros(s_, dtype=bool)
    iterations = np.zeros(s_, dtype=np.int64)
    previous = np.full(s_, -np.inf)
    sequence = FitSequence(X, k, s_)
    for _ in range(max_iter):
        sound = _positive_definite(p.covs[active])
        idx = np.flatnonzero(active)
        failed[idx[~sound]], active[idx[~sound]] = True, False
        idx = idx[sound]
        if idx.size == 0:
            break
        sub = p.take(idx)
        loglik, start, sums, xi = sequence.expect(sub)
        ok = np.isfinite(loglik) & np.isfinite(start).all(1) & np.isfinite(sums).all((1, 2)) & np.isfinite(xi).all((1, 2))
        failed[idx[~ok]], active[idx[~ok]] = True, False
        good = np.flatnonzero(ok)
        if good.size:
            sel = idx[good]
            p.put(sel, _update(start[good], sums[good], xi[good], sub.take(good)))
            iterations[sel] += 1
            done = sel[(loglik[good] - previous[sel]) < tol]
            converged[done], active[done] = True, False
            previous[sel] = loglik[good]
    loglik = sequence_loglik(X, p)
    loglik[failed] = -np.inf
    each, to = group[:, None], states[:, :, None]
    own = Params(p.start[each, states], p.trans[each[..., None], to, states[:, None]], p.means[each, states], p.covs[each, states])
    return FitResult(own, loglik[group], (converged & ~failed)[group], iterations[group])


def parameter_count(k: int, d: int) -> int:
    """Free parameters counted by the model-selection score: transitions, means and
    full covariances (start probabilities are not counted)."""
    return k * (k - 1) + k * d + k * d * (d + 1) // 2


def bic(loglik: float, k: int, n: int, d: int, mode: str = "stored") -> float:
    """Model-selection score; lower is better.

    ``stored`` multiplies the total log-likelihood by the number of rows, the
    score stored with earlier models; ``standard`` is ``-2 LL + p ln n`` with the
    k - 1 start probabilities counted as well.
    """
    if mode == "standard":
        return -2.0 * loglik + (parameter_count(k, d) + k - 1) * np.log(n)
    if mode != "stored":
        raise ValueError("mode must be 'stored' or 'standard'")
    return -2.0 * loglik * n + parameter_count(k, d) * np.log(n)


def best_restart(result: FitResult) -> int | None:
    """Index of the highest log-likelihood; the lowest seed wins a tie; None if all failed."""
    if not np.isfinite(result.loglik).any():
        return None
    return int(np.argmax(result.loglik))


def state_ranks(hy_means: np.ndarray) -> np.ndarray:
    """1-based rank of each state by its mean, ties broken by the lower state index."""
    order = np.lexsort((np.arange(len(hy_means)), hy_means))
    ranks = np.empty(len(hy_means), dtype=np.int64)
    ranks[order] = np.arange(1, len(hy_means) + 1)
    return ranks
