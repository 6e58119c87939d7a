"""A bidirectional GRU that classifies every byte of a window (Cho et al. 2014).

A batch is a byte matrix with one window per column, so each time step processes all windows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_DIRECTIONS = (slice(None), slice(None, None, -1))
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.99


class Weights(NamedTuple):
    """GRU parameters, indexed first by direction. The gate order is update, reset, candidate."""

    embedding: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, label, unit


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(units: int, num_labels: int, rng: np.random.Generator) -> Weights:
    shapes = (2, 3, 256, units), (2, 3, units, units), (2, num_labels, units)
    return Weights(
        *[rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes]
    )


def predict_proba(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities shaped (position, label, window) for bytes shaped (position, window)."""
    return _compute_probabilities(
        weights,
        windows,
        [_forward_steps(weights, direction, windows) for direction in (0, 1)],
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray, loss_mask: np.ndarray
) -> Weights:
    """Compute gradients of the masked mean cross-entropy by backpropagation through time."""
    passes = [list(_forward_steps(weights, direction, windows)) for direction in (0, 1)]
    d_logits = _compute_probabilities(weights, windows, passes)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= loss_mask[:, None] / max(1, loss_mask.sum())

    grads = Weights(*map(np.zeros_like, weights))
    for direction, (order, steps) in enumerate(zip(_DIRECTIONS, passes)):
        d_state, d_inputs = 0, []
        for step, d_step_logits in zip(steps[::-1], d_logits[order][::-1]):
            grads.output[direction] += d_step_logits @ step.state
            d_state = d_state + d_step_logits.T @ weights.output[direction]
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.previous - step.candidate)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_inputs.append(np.array([d_update, d_reset, d_candidate]))
            d_hidden_proj = np.array([d_update, d_reset, d_candidate * step.reset])
            grads.recurrent[direction] += step.previous.T @ d_hidden_proj
            d_state = d_state * step.update + (
                d_hidden_proj @ weights.recurrent[direction].mT
            ).sum(axis=0)
        input_bytes = windows[order][::-1].ravel()
        d_inputs = np.concatenate(d_inputs, axis=1)
        for gate, unit in np.ndindex(3, d_inputs.shape[2]):
            d_embedding = np.bincount(
                input_bytes, d_inputs[gate, :, unit], minlength=256
            )
            grads.embedding[direction, gate, :, unit] = d_embedding
    return grads


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Weights:
    """Run one Adam step per learning rate, on batches of (windows, labels, loss_mask)."""
    weights = Weights(*map(np.copy, weights))
    momenta, variances = (list(map(np.zeros_like, weights)) for _ in range(2))
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        step_size = (
            learning_rate
            * (1 - _VARIANCE_DECAY**step) ** 0.5
            / (1 - _MOMENTUM_DECAY**step)
        )
        grads = compute_gradients(weights, *batch)
        for param, grad, momentum, variance in zip(weights, grads, momenta, variances):
            momentum += (1 - _MOMENTUM_DECAY) * (grad - momentum)
            variance += (1 - _VARIANCE_DECAY) * (grad**2 - variance)
            param -= step_size * momentum / (np.sqrt(variance) + 1e-8)
    return weights


def _forward_steps(
    weights: Weights, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    embedding = weights.embedding[direction]
    recurrent = weights.recurrent[direction]
    state = np.zeros((windows.shape[1], recurrent.shape[1]), recurrent.dtype)
    for input_bytes in windows[_DIRECTIONS[direction]]:
        input_proj = np.take(embedding, input_bytes, axis=1)
        hidden_proj = state @ recurrent
        update, reset = _sigmoid(input_proj[:2] + hidden_proj[:2])
        # Compute tanh via sigmoid, because NumPy's tanh runs at half the speed of exp.
        candidate = 2 * _sigmoid(2 * (input_proj[2] + reset * hidden_proj[2])) - 1
        prev_state = state
        state = candidate + update * (state - candidate)
        yield _Step(prev_state, update, reset, hidden_proj[2], candidate, state)


def _compute_probabilities(
    weights: Weights, windows: np.ndarray, passes: Iterable[Iterable[_Step]]
) -> np.ndarray:
    seq_len, batch_size = windows.shape
    logits = np.zeros(
        (seq_len, weights.output.shape[1], batch_size), weights.output.dtype
    )
    for order, output_weights, steps in zip(_DIRECTIONS, weights.output, passes):
        for step_logits, step in zip(logits[order], steps):
            step_logits += output_weights @ step.state.T
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits, out=logits)
    return np.divide(exp_logits, exp_logits.sum(axis=1, keepdims=True), out=exp_logits)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))
