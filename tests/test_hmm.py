"""The hidden Markov model kernel against brute-force enumeration of state paths,
and fitting on planted regimes."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tidewater.functions import hmm


def random_model(rng, k, d):
    start = rng.dirichlet(np.ones(k))
    trans = rng.dirichlet(np.ones(k), size=k)
    means = rng.normal(size=(k, d))
    covs = []
    for _ in range(k):
        a = rng.normal(size=(d, d))
        covs.append(a @ a.T + 0.5 * np.eye(d))
    return start, trans, means, np.stack(covs)


def brute_force(start, trans, log_b):
    t_, k = log_b.shape
    paths = list(itertools.product(range(k), repeat=t_))
    logp = np.array([np.log(start[p[0]]) + log_b[0, p[0]]
                     + sum(np.log(trans[p[t - 1], p[t]]) + log_b[t, p[t]] for t in range(1, t_))
                     for p in paths])
    total = np.logaddexp.reduce(logp)
    post = np.zeros((t_, k))
    pairs = np.zeros((k, k))
    for p, lp in zip(paths, logp):
        w = np.exp(lp - total)
        for t in range(t_):
            post[t, p[t]] += w
        for t in range(1, t_):
            pairs[p[t - 1], p[t]] += w
    best = paths[int(np.argmax(logp))]
    return total, post, pairs, best, float(np.max(logp))


@pytest.mark.parametrize("k,t_", [(2, 1), (2, 2), (2, 5), (3, 3), (3, 6), (2, 8), (4, 4)])
def test_forward_backward_and_viterbi_match_enumeration(k, t_):
    rng = np.random.default_rng(10 * k + t_)
    start, trans, means, covs = random_model(rng, k, 3)
    X = rng.normal(size=(t_, 3)) * 2
    log_b = hmm.log_emissions(X, means[None], covs[None])
    ll, gamma, xi = hmm.forward_backward(start[None], trans[None], log_b)
    total, post, pairs, best, best_lp = brute_force(start, trans, log_b[0])
    assert ll[0] == pytest.approx(total, abs=1e-9)
    assert hmm.forward_loglik(start[None], trans[None], log_b)[0] == pytest.approx(total, abs=1e-9)
    np.testing.assert_allclose(gamma[0], post, atol=1e-10)
    np.testing.assert_allclose(xi[0], pairs, atol=1e-10)
    path, lp = hmm.viterbi(start, trans, log_b[0])
    assert lp == pytest.approx(best_lp, abs=1e-9)
    assert tuple(path) == best


def test_far_observations_do_not_underflow():
    rng = np.random.default_rng(3)
    start, trans, means, covs = random_model(rng, 2, 2)
    X = np.full((50, 2), 80.0)  # thousands of nats from every state
    ll, gamma, _ = hmm.forward_backward(start[None], trans[None], hmm.log_emissions(X, means[None], covs[None]))
    assert np.isfinite(ll[0]) and ll[0] < -1000
    np.testing.assert_allclose(gamma[0].sum(1), 1.0)


def planted(rng, n_per=120):
    states = np.repeat([0, 1, 2, 1, 0, 2], n_per)
    centers = np.array([[-2, 0, -1, 0, 0.5], [0, 1, 0, 0, 1.0], [3, -1, 2, 1, 2.0]])
    X = centers[states] + rng.normal(scale=0.3, size=(len(states), 5))
    # the sixth feature is an exact mix of two others, as in the model features
    return np.column_stack([X, (X[:, 0] + X[:, 2]) / 2]), states


def test_fit_recovers_planted_regimes_with_a_collinear_feature():
    X, states = planted(np.random.default_rng(7))
    res = hmm.fit(X, 3, range(5))
    b = hmm.best_restart(res)
    assert b is not None and np.isfinite(res.loglik[b]) and res.converged[b]
    one = res.params.take(slice(b, b + 1))
    path, _ = hmm.viterbi(one.start[0], one.trans[0], hmm.log_emissions(X, one.means, one.covs)[0])
    accuracy = max(np.mean(np.array(perm)[path] == states) for perm in itertools.permutations(range(3)))
    assert accuracy > 0.99
    # the reported likelihood is that of the returned parameters
    assert res.loglik[b] == pytest.approx(hmm.sequence_loglik(X, one)[0], abs=1e-6)
    np.testing.assert_allclose(one.trans[0].sum(1), 1.0)
    assert one.start[0].sum() == pytest.approx(1.0)


def test_em_never_lowers_the_likelihood():
    X, _ = planted(np.random.default_rng(11), 40)
    p = hmm.initial_params(X, 3, [0])
    previous = -np.inf
    for _ in range(15):
        ll, gamma, xi = hmm.forward_backward(p.start, p.trans, hmm.log_emissions(X, p.means, p.covs))
        assert ll[0] >= previous - 1e-7
        previous = ll[0]
        p = hmm.m_step(X, gamma, xi, p)


def test_restarts_are_repeatable_and_batched_like_single_fits():
    X, _ = planted(np.random.default_rng(5), 30)
    together = hmm.fit(X, 2, range(4), max_iter=50)
    alone = hmm.fit(X, 2, [2], max_iter=50)
    assert together.loglik[2] == pytest.approx(alone.loglik[0], abs=1e-8)


def test_restarts_from_the_same_means_are_fitted_once(monkeypatch):
    X, _ = planted(np.random.default_rng(5), 30)
    a, b = X[:2].copy(), X[100:102].copy()
    starts = {0: a, 1: a[::-1].copy(), 2: b, 3: a}
    monkeypatch.setattr(hmm, "kmeans_centers", lambda X, k, seed: starts[seed])
    smooth, models = hmm._smooth, []
    monkeypatch.setattr(hmm, "_smooth", lambda *args: (models.append(len(args[0])), smooth(*args))[1])
    together = hmm.fit(X, 2, range(4), max_iter=3)
    assert max(models) == 2
    assert hmm.best_restart(together) in (0, 2)  # the lowest seed of equal ones
    for seed in starts:
        alone = hmm.fit(X, 2, [seed], max_iter=3)
        for name in ("start", "trans", "means", "covs"):
            np.testing.assert_allclose(getattr(together.params, name)[seed], getattr(alone.params, name)[0], atol=1e-9)


@pytest.mark.parametrize("k", [2, 3])
def test_batched_restarts_match_plain_steps(k):
    X, _ = planted(np.random.default_rng(8), 37)
    p = hmm.initial_params(X, k, range(3))
    for _ in range(4):
        _, gamma, xi = hmm.forward_backward(p.start, p.trans, hmm.log_emissions(X, p.means, p.covs))
        p = hmm.m_step(X, gamma, xi, p)
    got = hmm.fit(X, k, range(3), max_iter=4, tol=-np.inf).params
    for name in ("start", "trans", "means", "covs"):
        np.testing.assert_allclose(getattr(got, name), getattr(p, name), atol=1e-8)


def test_bic_parameter_counts():
    assert hmm.parameter_count(2, 6) == 56
    assert hmm.parameter_count(3, 6) == 87
    n, ll = 555, -100.0
    assert hmm.bic(ll, 2, n, 6) == pytest.approx(-2 * ll * n + 56 * np.log(n))
    assert hmm.bic(ll, 2, n, 6, "standard") == pytest.approx(-2 * ll + 57 * np.log(n))


def test_state_ranks_break_ties_by_index():
    assert hmm.state_ranks(np.array([0.5, -1.0, 0.5])).tolist() == [2, 1, 3]


def sequential_viterbi(start, trans, log_b):
    """Textbook Viterbi, one time step at a time."""
    with np.errstate(divide="ignore"):
        ls, lt = np.log(start), np.log(trans)
    t_, k = log_b.shape
    delta, back = ls + log_b[0], np.zeros((t_, k), dtype=int)
    for t in range(1, t_):
        cand = delta[:, None] + lt
        back[t] = cand.argmax(0)
        delta = cand[back[t], np.arange(k)] + log_b[t]
    path = [int(delta.argmax())]
    for t in range(t_ - 1, 0, -1):
        path.append(int(back[t, path[-1]]))
    return path[::-1], float(delta.max())


@pytest.mark.parametrize("k,t_", [(2, 1000), (3, 4961), (4, 777)])
def test_blocked_viterbi_matches_the_sequential_recursion(k, t_):
    rng = np.random.default_rng(k * t_)
    start = rng.dirichlet(np.ones(k))
    trans = rng.dirichlet(np.ones(k) * 0.3, size=k)
    trans[0, 1] = 0.0  # a forbidden move
    trans[0] /= trans[0].sum()
    log_b = rng.normal(size=(t_, k)) * 3
    path, score = hmm.viterbi(start, trans, log_b)
    expected_path, expected_score = sequential_viterbi(start, trans, log_b)
    assert path.tolist() == expected_path
    assert score == pytest.approx(expected_score, rel=1e-12)


def test_emission_densities_match_the_gaussian_formula():
    rng = np.random.default_rng(21)
    s_, k, d, t_ = 3, 4, 6, 50
    X = rng.normal(size=(t_, d)) * 2
    means = rng.normal(size=(s_, k, d))
    a = rng.normal(size=(s_, k, d, d))
    covs = a @ np.swapaxes(a, -1, -2) + 1e-3 * np.eye(d)
    got = hmm.log_emissions(X, means, covs)
    for s in range(s_):
        for j in range(k):
            sign, logdet = np.linalg.slogdet(covs[s, j])
            diff = X - means[s, j]
            maha = np.einsum("td,td->t", diff, np.linalg.solve(covs[s, j], diff.T).T)
            expected = -0.5 * (d * np.log(2 * np.pi) + logdet + maha)
            np.testing.assert_allclose(got[s, :, j], expected, rtol=1e-9, atol=1e-8)


def test_m_step_matches_weighted_moments():
    rng = np.random.default_rng(22)
    X = rng.normal(size=(40, 3))
    p = hmm.initial_params(X, 2, [0])
    ll, gamma, xi = hmm.forward_backward(p.start, p.trans, hmm.log_emissions(X, p.means, p.covs))
    new = hmm.m_step(X, gamma, xi, p)
    for j in range(2):
        w = gamma[0, :, j]
        mu = (w[:, None] * X).sum(0) / w.sum()
        cov = ((X - mu).T * w) @ (X - mu) / w.sum() + hmm.MIN_COVAR * np.eye(3)
        np.testing.assert_allclose(new.means[0, j], mu, atol=1e-12)
        np.testing.assert_allclose(new.covs[0, j], cov, atol=1e-10)


@pytest.mark.parametrize("spread", [1.0, 40.0])
def test_steps_scaled_by_block_match_the_plain_recursion(spread):
    """Also where a state can't be reached again and its densities leave the range of floats."""
    X, _ = planted(np.random.default_rng(4), 60)
    X = X * spread
    trans = np.array([[[0.9, 0.1, 0.0], [0.0, 0.8, 0.2], [0.0, 0.3, 0.7]], np.full((3, 3), 1 / 3)])
    start = np.array([[1.0, 0.0, 0.0], [0.2, 0.3, 0.5]])
    means = np.stack([X[[0, 50, 100]], X[[3, 70, 20]]])
    p = hmm.Params(start, trans, means, np.broadcast_to(0.05 * np.eye(X.shape[1]), (2, 3, X.shape[1], X.shape[1])).copy())
    ll, gamma, xi = hmm.forward_backward(start, trans, hmm.log_emissions(X, means, p.covs))
    got = hmm.FitSequence(X, 3, 4).expect(p)
    want = (ll, gamma[:, 0], np.matmul(gamma.transpose(0, 2, 1), hmm.moments(X)), xi)
    for a, b in zip(got, want):
        np.testing.assert_allclose(a, b, rtol=1e-7, atol=1e-6)
