"""A small bidirectional GRU that classifies every byte of a window.

Both directions run in one loop, stacked on a leading axis of size two. Windows are batched on the
last axis, so each time step is a few vectorised operations. Gates and candidate states use the
softsign activation, which is shaped like tanh at a sixth of the cost.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Right-padding token. Its embedding is zero and the GRU cells have no bias terms, so the backward
# hidden state is still zero when it reaches the text.
PAD = 256


class Network(NamedTuple):
    """GRU weights or gradients. Cell weights are stacked as update gate, reset gate, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, dim: int, rng: np.random.Generator) -> "Network":
        shapes = [(2, 3 * dim, dim), (2, 3 * dim, dim), (2, n_classes, dim)]
        weights = [rng.normal(0, dim**-0.5, shape) for shape in shapes]
        embedding = np.vstack([rng.normal(0, 0.5, (PAD, dim)), np.zeros(dim)])
        return cls(
            *(
                w.astype(np.float32)
                for w in (embedding, *weights, np.zeros((n_classes, 1)))
            )
        )

    def label(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Map bytes shaped (position, window) to probabilities shaped (position, class, window)."""
        seq_len, n_windows = windows.shape
        dim = self.from_state.shape[2]
        dtype = self.embedding.dtype
        logits = (
            np.zeros((seq_len, len(self.class_bias), n_windows), dtype)
            + self.class_bias
        )
        state = np.zeros((2, dim, n_windows), dtype)
        for step in range(seq_len):
            tokens = windows[[step, -1 - step]]
            embedded = self.embedding.take(tokens, axis=0)
            x_proj = self.from_input @ embedded.mT
            h_proj = self.from_state @ state
            gates = _softsign(x_proj[:, :-dim] + h_proj[:, :-dim])
            gates += 1
            gates *= 0.5
            candidate = _softsign(x_proj[:, -dim:] + gates[:, dim:] * h_proj[:, -dim:])
            prev_state = state
            state = state + gates[:, :dim] * (candidate - state)
            forward_logits, backward_logits = self.to_class @ state
            logits[step] += forward_logits
            logits[-1 - step] += backward_logits
            if tape is not None:
                tape.append(
                    (
                        tokens,
                        embedded,
                        prev_state,
                        h_proj[:, -dim:],
                        gates,
                        candidate,
                        state,
                    )
                )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Backpropagate through time the mean cross-entropy loss over non-padding positions."""
        tape, dim = [], self.from_state.shape[2]
        error = self.label(windows, tape)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= (windows != PAD)[:, None] / np.count_nonzero(windows != PAD)
        d_embedding, d_from_input, d_from_state, d_to_class, _ = map(
            np.zeros_like, self
        )
        d_state = 0
        for step in reversed(range(len(tape))):
            tokens, embedded, prev_state, h_proj, gates, candidate, state = tape[step]
            update_gate = gates[:, :dim]
            reset_gate = gates[:, dim:]
            d_logits = error[[step, -1 - step]]
            d_to_class += d_logits @ state.mT
            d_state = d_state + self.to_class.mT @ d_logits
            d_candidate = d_state * update_gate * _softsign_derivative(candidate)
            d_gates = np.concatenate(
                [d_state * (candidate - prev_state), d_candidate * h_proj], 1
            )
            d_gates *= 0.5 * _softsign_derivative(2 * gates - 1)
            d_x_proj = np.concatenate([d_gates, d_candidate], 1)
            d_h_proj = np.concatenate([d_gates, d_candidate * reset_gate], 1)
            d_from_input += d_x_proj @ embedded
            d_from_state += d_h_proj @ prev_state.mT
            np.add.at(d_embedding, tokens, d_x_proj.mT @ self.from_input)
            d_state = d_state * (1 - update_gate) + self.from_state.mT @ d_h_proj
        d_embedding[PAD] = 0
        return Network(
            d_embedding,
            d_from_input,
            d_from_state,
            d_to_class,
            error.sum(axis=(0, 2))[:, None],
        )

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.03,
    ) -> "Network":
        """Return a copy trained with Adam for `steps` steps, with linear learning rate decay."""
        network = Network(*map(np.copy, self))
        first_moments, second_moments = (
            list(map(np.zeros_like, self)) for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = network.gradients(*batch)
            for weight, grad, m, v in zip(
                network, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-7)
        return network


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2
