"""A bidirectional GRU with attention pooling, including backpropagation and an Adam optimizer.

Batches have shape (steps, features, sequences), so that each time step operates on contiguous memory.
"""

import numpy as np

from blotter.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights for ``n_hidden`` units per direction. Gate row order is reset, update, candidate."""
    shapes = {
        "attention": (n_hidden, 2 * n_hidden),
        "focus": (n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {"attention_bias": np.zeros((n_hidden, 1)), "output_bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * n_hidden, n_inputs),
            f"{direction}_state": (3 * n_hidden, n_hidden),
        }
        weights[f"{direction}_bias"] = np.zeros((3 * n_hidden, 1))
    weights |= {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


class ForwardPass:
    """A forward pass over ``inputs``. Attention ignores the steps where ``mask`` (steps, sequences) is false.

    ``logits`` has one value per sequence. Computing gradients requires ``for_training=True``.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights, self._inputs = weights, inputs
        self._traces = (
            {direction: [] for direction in _DIRECTIONS} if for_training else None
        )
        self._states = np.concatenate(
            [self._run(direction) for direction in _DIRECTIONS], axis=1
        )
        self._keys = np.tanh(
            weights["attention"] @ self._states + weights["attention_bias"]
        )
        attn_scores = np.where(mask, weights["focus"] @ self._keys, -np.inf)
        exp_scores = np.exp(attn_scores - attn_scores.max(axis=0))
        self._shares = exp_scores / exp_scores.sum(axis=0)
        self._pooled = np.einsum("ts,ths->hs", self._shares, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def _run(self, direction: str) -> np.ndarray:
        w_input, w_state, bias = (
            self._weights[f"{direction}_{suffix}"]
            for suffix in ("input", "state", "bias")
        )
        n_hidden = w_state.shape[1]
        step_order = _DIRECTIONS[direction]
        states = np.empty(
            (len(self._inputs), n_hidden, self._inputs.shape[2]), self._inputs.dtype
        )
        state = np.zeros_like(states[0])
        for step in range(len(states))[step_order]:
            input_proj = w_input @ self._inputs[step] + bias
            state_proj = w_state @ state
            gates = sigmoid(input_proj[:-n_hidden] + state_proj[:-n_hidden])
            reset, update = gates[:n_hidden], gates[n_hidden:]
            candidate = np.tanh(input_proj[-n_hidden:] + reset * state_proj[-n_hidden:])
            if self._traces:
                self._traces[direction].append(
                    (step, state, reset, update, candidate, state_proj[-n_hidden:])
                )
            state = states[step] = candidate + update * (state - candidate)
        return states

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self._weights
        d_pooled = np.outer(weights["output"], d_logits)
        d_attn_weights = np.einsum("hs,ths->ts", d_pooled, self._states)
        d_attn_scores = self._shares * (
            d_attn_weights - (self._shares * d_attn_weights).sum(axis=0)
        )
        d_keys = (
            weights["focus"][:, None] * d_attn_scores[:, None] * (1 - self._keys**2)
        )
        d_states = self._shares[:, None] * d_pooled + weights["attention"].T @ d_keys
        grads = {
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
            "focus": np.einsum("ts,ths->h", d_attn_scores, self._keys),
            "attention": _summed_products(d_keys, self._states),
            "attention_bias": d_keys.sum(axis=(0, 2))[:, None],
        }
        d_inputs = np.zeros_like(self._inputs)
        for direction, d_direction_states in zip(
            _DIRECTIONS, np.split(d_states, 2, axis=1)
        ):
            d_input_proj, grads[f"{direction}_state"] = self._run_back(
                direction, d_direction_states
            )
            grads[f"{direction}_input"] = _summed_products(d_input_proj, self._inputs)
            grads[f"{direction}_bias"] = d_input_proj.sum(axis=(0, 2))[:, None]
            d_inputs += weights[f"{direction}_input"].T @ d_input_proj
        return grads, d_inputs

    def _run_back(
        self, direction: str, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        w_state = self._weights[f"{direction}_state"]
        d_input_proj = np.empty(
            (len(d_states), len(w_state), d_states.shape[2]), d_states.dtype
        )
        d_w_state, d_state = np.zeros_like(w_state), 0
        for (
            step,
            prev_state,
            reset,
            update,
            candidate,
            candidate_state_proj,
        ) in reversed(self._traces[direction]):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj[step] = np.concatenate([d_reset, d_update, d_candidate])
            d_state_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
            d_w_state += d_state_proj @ prev_state.T
            d_state = d_state * update + w_state.T @ d_state_proj
        return d_input_proj, d_w_state


def _summed_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, [(0, 2), (0, 2)])


class Adam:
    """Adam (adaptive moment estimation) optimizer. Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *array.shape), array.dtype)
            for name, array in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one descent step, changing each weight by at most roughly ``learning_rate``."""
        self._n_steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
