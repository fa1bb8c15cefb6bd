import numpy as np
import pytest

from downrange.ml.kernels import Basis

X = np.random.default_rng(3).normal(size=(300, 5))
LANDMARKS = X[:40]


@pytest.mark.parametrize("gamma", [0.001, 1, 100, 1000])
def test_kernel_values_match_formulas_for_any_gamma(gamma):
    products = X @ (gamma * LANDMARKS.T)
    assert np.array_equal(
        Basis("sigmoid", gamma, LANDMARKS).expand(X), np.tanh(products)
    )
    assert np.array_equal(
        Basis("poly", gamma, LANDMARKS).expand(X), products * products**2
    )
    exponents = -gamma * np.square(X[:, None] - LANDMARKS).sum(axis=2)
    rbf_values = Basis("rbf", gamma, LANDMARKS).expand(X)
    np.testing.assert_allclose(rbf_values, np.exp(exponents.clip(min=-60)), rtol=1e-9)


@pytest.mark.parametrize(("kernel", "name"), [("rbf", "exp"), ("sigmoid", "tanh")])
def test_saturated_kernel_values_are_not_computed(monkeypatch, kernel, name):
    sizes, original_fn = [], getattr(np, name)

    def record_input_size(values, **kwargs):
        sizes.append(np.size(values))
        return original_fn(values, **kwargs)

    monkeypatch.setattr(np, name, record_input_size)
    values = Basis(kernel, 1000, LANDMARKS).expand(X)
    assert sum(sizes) < values.size / 20
