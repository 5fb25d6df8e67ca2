"""A small bidirectional gated recurrent network over bytes, in numpy.

One unit reads each piece of text forwards, one backwards; from both states every
byte position gets class probabilities.  Arrays hold one column per piece, so that
all pieces advance a byte at a time together.
"""

from __future__ import annotations

import numpy as np

#: Bytes of one piece, and numbers in each unit's state.
PIECE = 64
STATE = 8

Weights = dict[str, np.ndarray]


def new_weights(classes: int, rng: np.random.Generator) -> Weights:
    """Per direction the input table (all gates by byte) and the state matrix; then the output layer."""
    shapes = {"in0": (3 * STATE, 256), "in1": (3 * STATE, 256), "state0": (3 * STATE, STATE), "state1": (3 * STATE, STATE), "out": (classes, 2 * STATE)}
    return {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()} | {"bias": np.zeros((classes, 1), np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


def _read(table: np.ndarray, matrix: np.ndarray, pieces: np.ndarray, steps: range, trace: list) -> np.ndarray:
    """The state after each byte of ``pieces`` (PIECE, n); ``trace`` collects what training needs."""
    states = np.empty((len(pieces), STATE, pieces.shape[1]), np.float32)
    state = np.zeros(states.shape[1:], np.float32)
    for t in steps:
        given, own = np.take(table, pieces[t], axis=1), matrix @ state
        gates = _sigmoid(given[: 2 * STATE] + own[: 2 * STATE])
        update, reset = gates[:STATE], gates[STATE:]
        new = np.tanh(given[2 * STATE :] + reset * own[2 * STATE :])
        trace.append((t, state, update, reset, own[2 * STATE :], new))
        state = state + update * (new - state)
        states[t] = state
    return states


def pooled_probabilities(weights: Weights, pieces: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sum of the class probabilities of the first ``size`` bytes of each piece, as (classes, n).

    The same network as in training, with arrays reused from step to step.
    """
    steps, n = pieces.shape
    given, own = np.empty((2, 3 * STATE, n), np.float32)
    half = np.float32(0.5)

    def advance(d: int, t: int, state: np.ndarray, after: np.ndarray) -> None:
        np.take(weights[f"in{d}"], pieces[t], axis=1, out=given, mode="clip")
        np.matmul(weights[f"state{d}"], state, out=own)
        gates, new = given[: 2 * STATE], own[2 * STATE :]
        gates += own[: 2 * STATE]
        gates *= half
        np.tanh(gates, out=gates)
        gates *= half
        gates += half
        new *= gates[STATE:]
        new += given[2 * STATE :]
        np.tanh(new, out=new)
        new -= state
        new *= gates[:STATE]
        np.add(state, new, out=after)

    forwards = np.empty((steps + 1, STATE, n), np.float32)
    forwards[0] = 0
    for t in range(steps):
        advance(0, t, forwards[t], forwards[t + 1])
    backwards = np.zeros((STATE, n), np.float32)
    total = np.zeros((len(weights["bias"]), n), np.float32)
    for t in range(steps - 1, -1, -1):
        advance(1, t, backwards, backwards)
        odds = weights["out"][:, :STATE] @ forwards[t + 1]
        odds += weights["out"][:, STATE:] @ backwards
        odds += weights["bias"]
        np.exp(odds, out=odds)
        odds *= (t < size) / odds.sum(axis=0)
        total += odds
    return total


def gradients(weights: Weights, pieces: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy of all positions and its gradients, by backpropagation through time."""
    steps, n = pieces.shape
    traces: tuple[list, list] = ([], [])
    orders = range(steps), range(steps - 1, -1, -1)
    states = [_read(weights[f"in{d}"], weights[f"state{d}"], pieces, orders[d], traces[d]) for d in (0, 1)]
    both = np.concatenate(states, axis=1)
    scores = np.matmul(weights["out"], both) + weights["bias"]
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    wrong = odds / odds.sum(axis=1, keepdims=True)
    loss = -float(np.log(wrong[:, labels, np.arange(n)] + 1e-9).mean())
    wrong[:, labels, np.arange(n)] -= 1
    wrong /= steps * n
    slope: Weights = {"out": np.einsum("tcn,tsn->cs", wrong, both, optimize=True), "bias": wrong.sum(axis=(0, 2))[:, None]}
    to_states = np.matmul(weights["out"].T, wrong)
    for d, trace in enumerate(traces):
        matrix, later = weights[f"state{d}"], np.zeros((STATE, n), np.float32)
        on_matrix, on_table = np.zeros_like(matrix), np.zeros((256, 3 * STATE), np.float32)
        for t, state, update, reset, own, new in reversed(trace):
            total = later + to_states[t, d * STATE : (d + 1) * STATE]
            on_new = total * update * (1 - new * new)
            on_gates = total * (new - state) * update * (1 - update), on_new * own * reset * (1 - reset)
            np.add.at(on_table, pieces[t], np.concatenate([*on_gates, on_new]).T)
            on_own = np.concatenate([*on_gates, on_new * reset])
            on_matrix += on_own @ state.T
            later = total * (1 - update) + matrix.T @ on_own
        slope |= {f"in{d}": on_table.T, f"state{d}": on_matrix}
    return loss, slope


def train(pieces: np.ndarray, labels: np.ndarray, classes: int, rounds: int = 300, batch: int = 256, rate: float = 0.02) -> Weights:
    """Fit the network to ``pieces`` (PIECE, n) of known class with the Adam rule; equal input gives equal weights."""
    rng = np.random.default_rng(7)
    weights = new_weights(classes, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for i in range(1, rounds + 1):
        chosen = rng.integers(0, len(labels), batch)
        _, slope = gradients(weights, pieces[:, chosen], labels[chosen])
        for k, g in slope.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            step = rate * (1 - i / (rounds + 1)) * np.sqrt(1 - 0.99**i) / (1 - 0.9**i)
            weights[k] -= (step * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return weights
