"""A BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

Arrays have shape (time, direction, feature, window), so one matrix product advances both
directions of a whole batch of windows by one character. Tag 0 means "outside"; its emission score
is fixed at 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np


@dataclass
class Tagger:
    """BiLSTM-CRF model weights. ``transitions[a, b]`` scores tag ``b`` following tag ``a``."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        vocab_size: int,
        num_tags: int,
        rng: np.random.Generator,
        width: int = 8,
        hidden: int = 12,
    ) -> "Tagger":
        """Create a randomly initialised tagger with a positive forget gate bias."""

        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        recurrent = init_normal(0.15, 2, 4 * hidden, hidden + width + 1)
        recurrent[:, hidden : 2 * hidden, -1] += 0.7
        return cls(
            embedding=init_normal(1, width, vocab_size),
            recurrent=recurrent,
            output=init_normal(0.2, 2, num_tags - 1, hidden),
            bias=init_normal(0, num_tags - 1, 1) - 2,
            transitions=init_normal(0, num_tags, num_tags),
        )

    def fit(
        self, batches: Iterator[tuple[np.ndarray, ...]], steps: int, rate: float
    ) -> None:
        """Maximise the likelihood of ``(char_ids, tags)`` batches using Adam with rate decay."""
        weights = self.arrays()
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            gradients = self.loss_and_gradient(*batch)[1].arrays()
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            step_size = rate * min(1, 2.5 * (1 - step / (steps + 1)))
            step_size *= (1 - 0.98**step) ** 0.5 / (1 - 0.9**step)
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient /= max(1, grad_norm / 5)
                m += 0.1 * (gradient - m)
                v += 0.02 * (gradient * gradient - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-6)

    def decode(self, char_ids: np.ndarray) -> np.ndarray:
        """Return the most likely tags for ``char_ids``, which has one column per window."""
        scores = self.emissions(char_ids)
        candidates = np.flatnonzero(self._may_hold_spans(scores))
        tags = np.zeros(char_ids.shape, np.int8)
        if len(candidates):
            tags[:, candidates] = self.viterbi(
                _prepend_outside_scores(scores[:, :, candidates])
            )
        return tags

    def emissions(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores for all tags except 0.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        seq_len, num_windows = char_ids.shape
        hidden_size = self.output.shape[2]
        state = np.ones((2, self.recurrent.shape[2], num_windows), self.bias.dtype)
        hidden = state[:, :hidden_size]
        embedded = state[:, hidden_size:-1]
        hidden[:] = 0
        cell = np.zeros_like(hidden)
        scratch = np.empty_like(hidden)
        gates = np.empty((2, 4 * hidden_size, num_windows), state.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        scores = np.tile(self.bias, (seq_len, 1, num_windows))
        for t in range(seq_len):
            self.embedding.take(char_ids[t], axis=1, out=embedded[0], mode="clip")
            self.embedding.take(char_ids[~t], axis=1, out=embedded[1], mode="clip")
            step_inputs = (state.copy(), cell.copy()) if cache is not None else ()
            # The sigmoid is a scaled and shifted tanh, so one call activates all four gates.
            np.tanh(np.matmul(self.recurrent, state, out=gates), out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=scratch)
            np.multiply(output_gate, np.tanh(cell, out=scratch), out=hidden)
            forward, backward = self.output @ hidden
            scores[t] += forward
            scores[~t] += backward
            if cache is not None:
                cache.append((*step_inputs, gates.copy(), scratch.copy()))
        return scores

    def viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Return the tag path that maximises the sum of emission and transition scores."""
        best = scores.copy()
        for t in range(1, len(best)):
            best[t] += (best[t - 1][:, None] + self.transitions[:, :, None]).max(axis=0)
        path = np.empty((len(best), best.shape[2]), np.intp)
        path[-1] = best[-1].argmax(axis=0)
        for t in range(len(best) - 2, -1, -1):
            path[t] = (best[t] + self.transitions.take(path[t + 1], axis=1)).argmax(
                axis=0
            )
        return path

    def loss_and_gradient(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Return the mean negative log likelihood of the windows' tags, and its gradient."""
        cache: list = []
        scores = _prepend_outside_scores(self.emissions(char_ids, cache))
        loss, grad_scores, grad_transitions = _crf_loss(scores, self.transitions, tags)
        grad_scores = grad_scores[:, 1:].astype(scores.dtype)

        hidden_size = self.output.shape[2]
        states, prev_cells, gates, cell_tanh = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        grad_output = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_hidden = self.output.mT @ grad_output
        dh_dc = output_gate * (1 - cell_tanh * cell_tanh)
        # Local derivatives of the cell state with respect to each gate (of the hidden state for the
        # output gate). Backpropagation through time multiplies them by the upstream gradients.
        grad_gates = np.concatenate(
            [candidate, prev_cells, cell_tanh, input_gate * (1 - candidate**2)], axis=2
        )
        grad_gates[:, :, : 3 * hidden_size] *= (
            2 * gates[:, :, : 3 * hidden_size] * (1 - gates[:, :, : 3 * hidden_size])
        )
        grad_states = np.zeros((len(states) + 1, *states.shape[1:]), states.dtype)
        grad_cell = np.zeros_like(prev_cells[0])
        for t in range(len(states) - 1, -1, -1):
            grad_hidden_t = grad_hidden[t] + grad_states[t + 1, :, :hidden_size]
            grad_cell += grad_hidden_t * dh_dc[t]
            grad_gates[t] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden_t, grad_cell], axis=1
            )
            np.matmul(self.recurrent.mT, grad_gates[t], out=grad_states[t])
            grad_cell *= forget_gate[t]

        grad_embedded = (
            grad_states[:-1, 0, hidden_size:-1] + grad_states[-2::-1, 1, hidden_size:-1]
        )
        one_hot = np.eye(self.embedding.shape[1], dtype=states.dtype)[char_ids]
        return loss, Tagger(
            embedding=(grad_embedded @ one_hot).sum(axis=0),
            recurrent=(grad_gates @ states.mT).sum(axis=0),
            output=(grad_output @ (output_gate * cell_tanh).mT).sum(axis=0),
            bias=grad_scores.sum(axis=(0, 2))[:, None],
            transitions=grad_transitions,
        )

    def arrays(self) -> list[np.ndarray]:
        """Return the weight arrays without copying them."""
        return [getattr(self, field.name) for field in fields(self)]

    def _may_hold_spans(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask that is False for windows whose Viterbi path is provably all 0.

        ``gain`` is an upper bound on how far a run of nonzero tags ending at the current step can
        outscore tag 0, assuming the best incoming transition at every step.
        """
        relative = self.transitions - self.transitions[0, 0]
        entry_scores = relative[0, 1:, None]
        inside_scores = relative[1:, 1:].max(axis=0)[:, None]
        max_gain = gain = scores[0].max(axis=0)
        for step_scores in scores[1:]:
            gain = (np.maximum(entry_scores, inside_scores + gain) + step_scores).max(
                axis=0
            )
            max_gain = np.maximum(max_gain, gain)
        return (max_gain + relative[1:, 0].max() > 0) | (gain > 0)


def _prepend_outside_scores(scores: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(scores[:, :1]), scores], axis=1)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its emission and transition gradients using scaled forward-backward."""
    exp_scores = np.exp(scores, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0, out=scale[t, 0])
    exp_scores /= scale
    for t in range(len(exp_scores) - 1, 0, -1):
        np.matmul(exp_transitions, exp_scores[t] * backward[t], out=backward[t - 1])

    one_hot = np.eye(len(exp_transitions))[tags].mT
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    num_windows = tags.shape[1]
    grad_scores = (forward * backward - one_hot) / num_windows
    return (
        loss / num_windows,
        grad_scores,
        (expected_counts - observed_counts) / num_windows,
    )
