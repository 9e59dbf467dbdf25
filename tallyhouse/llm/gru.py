"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that classifies every byte of a window.

Windows are batched in arrays of shape (position, window), so each time step processes many windows at once.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. Its update gate is saturated at zero, so it leaves the hidden state unchanged.
PADDING = 0xFF

_DIRECTIONS = (slice(None), slice(None, None, -1))
_UPDATE, _RESET, _CANDIDATE = range(3)


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_network(n_classes: int, units: int, rng: np.random.Generator) -> Network:
    """Create a network with small random weights."""
    shapes = (
        (2, 3, 256, units),
        (2, 3, units, units),
        (2, n_classes, units),
        (n_classes, 1),
    )
    network = Network(
        *(
            rng.normal(0, 0.5 / np.sqrt(units), shape).astype(np.float32)
            for shape in shapes
        )
    )
    network.inputs[:, _UPDATE, PADDING] = -1000
    return network


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (position, class, window), with zeros at padded positions."""
    return _probabilities(
        network,
        windows,
        (_forward_pass(network, direction, windows) for direction in range(2)),
    )


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate through time the mean cross-entropy of all positions against their window's label."""
    passes = [
        list(_forward_pass(network, direction, windows)) for direction in range(2)
    ]
    valid_mask = windows != PADDING
    logit_grads = _probabilities(network, windows, passes)
    logit_grads[:, labels, np.arange(len(labels))] -= valid_mask
    logit_grads /= valid_mask.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))
    for direction, (order, steps) in enumerate(zip(_DIRECTIONS, passes, strict=True)):
        prev_states, gates, recurrent_proj, next_states = map(
            np.stack, zip(*steps, strict=True)
        )
        update, reset, candidate = gates.swapaxes(0, 1)
        # Derivatives of the new state with respect to each gate's input, and to the recurrent part of that input.
        d_candidate = update * (1 - candidate**2)
        d_update = (candidate - prev_states) * 2 * update * (1 - update)
        d_reset = d_candidate * recurrent_proj * 2 * reset * (1 - reset)
        d_input = np.stack([d_update, d_reset, d_candidate])
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset])

        state_grads = logit_grads[order].swapaxes(1, 2) @ network.outputs[direction]
        recurrent_transposed = network.recurrent[direction].swapaxes(1, 2)
        for t in range(len(windows) - 1, 0, -1):
            state_grads[t - 1] += state_grads[t] * (1 - update[t]) + (
                state_grads[t] * d_recurrent[:, t] @ recurrent_transposed
            ).sum(axis=0)

        units = prev_states.shape[-1]
        flat_indices = (
            windows[order].astype(int)[:, :, None] * units + np.arange(units)
        ).ravel()
        for gate, gate_grads in enumerate(state_grads * d_input):
            grads.inputs[direction, gate] = np.bincount(
                flat_indices, gate_grads.ravel(), 256 * units
            ).reshape(256, units)
        grads.recurrent[direction] = (
            prev_states.swapaxes(1, 2) @ (state_grads * d_recurrent)
        ).sum(axis=1)
        grads.outputs[direction] = (logit_grads[order] @ next_states).sum(axis=0)
    return grads


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Train the network in place with Adam, using one batch of windows and labels per learning rate."""
    first_moments, second_moments = (
        Network(*map(np.zeros_like, network)) for _ in range(2)
    )
    for step, (learning_rate, (windows, labels)) in enumerate(
        zip(learning_rates, batches, strict=False), 1
    ):
        grads = compute_gradients(network, windows, labels)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _forward_pass(
    network: Network, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    """Yield each time step's activations for one direction. Sigmoids use ``tanh``, which NumPy computes fastest."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for input_bytes in windows[_DIRECTIONS[direction]]:
        gates = input_weights.take(input_bytes, axis=1)
        recurrent_proj = state @ recurrent_weights
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += recurrent_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * recurrent_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[_UPDATE]
        next_state += state
        yield _Step(state, gates, recurrent_proj[_CANDIDATE], next_state)
        state = next_state


def _probabilities(
    network: Network, windows: np.ndarray, passes: Iterable[Iterable[_Step]]
) -> np.ndarray:
    scores = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for order, output_weights, steps in zip(
        _DIRECTIONS, network.outputs, passes, strict=True
    ):
        for step_scores, step in zip(scores[order], steps, strict=True):
            step_scores += output_weights @ step.after.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores
