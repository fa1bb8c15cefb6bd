"""A bidirectional GRU with attention pooling that maps a window of words to a logit.

Arrays are laid out as [step, gate, direction, window, unit], with the leading axes dropped where
they do not apply. The backward direction's steps are reversed so that one loop handles both.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize weights for the update, reset and candidate gates, the attention and the output."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (3, 2, n_inputs, n_units)),
        "state": rng.normal(0, 0.5 * n_units**-0.5, (3, 2, n_units, n_units)),
        "gate_bias": np.zeros((3, 2, 1, n_units)),
        # Projects a hidden state to its attention score and its per-step logit.
        "readout": rng.normal(0, n_units**-0.5, (2, n_units, 1)).repeat(2, axis=2),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def project_inputs(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Compute each input vector's gate projections, reusable across all occurrences of a word."""
    return inputs @ weights["input"] + weights["gate_bias"]


def forward(
    weights: Weights,
    projected: np.ndarray,
    windows: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Compute the logit of each window.

    Args:
        windows: [step, window] row indices into ``projected``; -1, the last row, is padding.
        cache: if given, collects the activations that ``backward`` needs.
    """
    bidirectional_indices = (
        np.stack([windows, windows[::-1]], axis=1) % projected.shape[2]
    )
    bidirectional_indices[:, 1] += projected.shape[2]
    projected_by_gate = projected.reshape(3, -1, projected.shape[3])
    state = np.zeros((2, windows.shape[1], projected.shape[3]), projected.dtype)
    readouts = np.empty((len(windows), 2, windows.shape[1], 2), projected.dtype)
    for step, indices in enumerate(bidirectional_indices):
        input_proj = projected_by_gate.take(indices, axis=1)
        hidden_proj = state @ weights["state"]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = state + update * (candidate - state)
        np.matmul(state, weights["readout"], out=readouts[step])
        if cache is not None:
            cache.append((prev_state, state, update, reset, candidate, hidden_proj[2]))

    scores, step_logits = np.moveaxis(readouts[:, 0] + readouts[::-1, 1], 2, 0)
    scores = np.where(windows >= 0, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)
    if cache is not None:
        cache.append((attention, step_logits - pooled))
    return pooled + weights["bias"]


def backward(
    weights: Weights, inputs: np.ndarray, cache: list, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the weights, and of ``inputs`` as [step, window, feature]."""
    *steps, (attention, centered_logits) = cache
    d_readouts = (
        np.stack([attention * centered_logits, attention], axis=2) * d_logits[:, None]
    )
    d_readouts = np.stack([d_readouts, d_readouts[::-1]], axis=1)
    d_state_from_readout = d_readouts @ weights["readout"].mT
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    d_input_proj = np.empty(
        (len(steps), 3, *d_state_from_readout.shape[1:]), inputs.dtype
    )
    d_state = 0
    for step in reversed(range(len(steps))):
        prev_state, state, update, reset, candidate, candidate_hidden_proj = steps[step]
        d_state = d_state + d_state_from_readout[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
        d_input_proj[step] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
        gradients["state"] += prev_state.mT @ d_hidden_proj
        gradients["readout"] += state.mT @ d_readouts[step]
        d_state = d_state * (1 - update) + (d_hidden_proj @ weights["state"].mT).sum(
            axis=0
        )

    d_input_proj[:, :, 1] = d_input_proj[::-1, :, 1].copy()
    d_projected = np.moveaxis(d_input_proj, 0, 2).reshape(
        3, 2, -1, d_input_proj.shape[-1]
    )
    gradients["input"] = inputs.reshape(-1, inputs.shape[-1]).T @ d_projected
    gradients["gate_bias"] = d_projected.sum(axis=2, keepdims=True)
    gradients["bias"] += d_logits.sum()
    return gradients, (d_projected @ weights["input"].mT).sum(axis=(0, 1)).reshape(
        inputs.shape
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update the weights in place."""
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
