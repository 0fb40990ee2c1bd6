"""A BiLSTM-CRF sequence tagger (Huang et al., 2015), small enough to run on every character.

Both directions are computed together, with arrays shaped (position, direction, unit, sequence).
Softsign replaces tanh and sigmoid, which would be several times more expensive.
"""

from dataclasses import dataclass

import numpy as np

from wardlake.llm.fitting import Adam, softmax

OUTSIDE_TAG = 0

# Keep transition scores small so LSTM emissions dominate on plain text and `decode` can skip it.
_MAX_TRANSITION = 2.0


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF model and its parameters.

    Attributes:
        gates: Weights mapping (embedding, 1, hidden state) to the input, forget and output gates
            and the candidate cell state.
        transitions: Entry [a, b] is the score of a transition from tag a to tag b.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_symbols: int, n_tags: int, embed_dim: int = 7, units: int = 10
    ) -> "Tagger":
        """Initialize random weights, with open forget gates and a bias toward `OUTSIDE_TAG`."""
        normal = np.random.default_rng(0).normal
        gates = normal(0, 0.4, (2, 4 * units, embed_dim + 1 + units))
        gates[:, units : 2 * units, embed_dim] = np.linspace(0, 6, units)
        bias = 2 * np.eye(n_tags)[:, [OUTSIDE_TAG]]
        embedding = normal(0, 1, (n_symbols, embed_dim))
        output = normal(0, 0.5, (2, n_tags, units))
        parameters = embedding, gates, output, bias, np.zeros((n_tags, n_tags))
        return cls(*(values.astype(np.float32) for values in parameters))

    def fit(
        self, symbols: np.ndarray, tags: np.ndarray, steps: int, batch_size: int = 32
    ) -> None:
        """Maximize the likelihood of `tags` given `symbols`, both shaped (position, sequence)."""
        optimizer = Adam(list(vars(self).values()))
        rng = np.random.default_rng(0)
        for step in range(steps):
            batch_indices = rng.integers(symbols.shape[1], size=batch_size)
            _, gradients = self.loss_and_gradients(
                symbols[:, batch_indices], tags[:, batch_indices]
            )
            norm = max(
                1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
            )
            optimizer.step(
                [g / norm for g in gradients], rate=0.06 * min(1, 2 - 2 * step / steps)
            )
            self.transitions.clip(
                -_MAX_TRANSITION, _MAX_TRANSITION, out=self.transitions
            )

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission scores, shaped (position, tag, sequence)."""
        return self._read_out(self._run(symbols))

    def decode(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Viterbi-decode the best tags from the (tag, position) scores of concatenated texts.

        Where `OUTSIDE_TAG` leads by more than any transitions could offset, every optimal path uses
        it. The ambiguous spans between those positions are therefore decoded independently, and the
        result is still optimal for each full text.
        """
        trans = self.transitions
        entry_gain = (trans - trans[:, [OUTSIDE_TAG]]).max(0)
        exit_gain = (trans - trans[OUTSIDE_TAG]).max(1)
        max_gain = entry_gain.clip(0) + exit_gain.clip(0)
        is_ambiguous = (scores[1:] + max_gain[1:, None]).max(axis=0) >= scores[
            OUTSIDE_TAG
        ]
        is_boundary = np.zeros(len(is_ambiguous) + 1, bool)
        is_boundary[starts] = is_boundary[-1] = True
        continues_span = (
            np.pad(is_ambiguous[1:] & is_ambiguous[:-1], 1)[: len(is_boundary)]
            & ~is_boundary
        )
        span_starts = np.flatnonzero(is_ambiguous & ~continues_span[:-1])
        span_ends = np.flatnonzero(is_ambiguous & ~continues_span[1:])

        tags = np.full(len(is_ambiguous), OUTSIDE_TAG, np.int8)
        backpointers = []
        pos = span_starts
        best_scores = (
            scores.T[span_starts] + ~is_boundary[span_starts, None] * trans[OUTSIDE_TAG]
        )
        while pos.size:
            done = pos == span_ends
            exit_scores = ~is_boundary[pos[done] + 1, None] * trans[:, OUTSIDE_TAG]
            tags[pos[done]] = (best_scores[done] + exit_scores).argmax(axis=1)
            pos = pos[~done] + 1
            span_ends = span_ends[~done]
            path_scores = best_scores[~done, :, None] + trans
            backpointers.append((pos, path_scores.argmax(axis=1).astype(np.int8)))
            best_scores = path_scores.max(axis=1) + scores.T[pos]
        for pos, prev_tags in reversed(backpointers):
            tags[pos - 1] = prev_tags[np.arange(len(pos)), tags[pos]]
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the batch loss and its gradient with respect to each parameter.

        The loss is the negative log-likelihood of the tag sequences plus per-position cross-entropy.
        """
        activations: list[tuple[np.ndarray, np.ndarray]] = []
        inputs = self._run(symbols, activations)
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            self._read_out(inputs), self.transitions, tags
        )

        units = self.output.shape[2]
        embed_dim = self.embedding.shape[1]
        d_directional_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_output = (d_directional_scores @ inputs[1:, :, -units:].mT).sum(axis=0)
        d_gates = self._back_through_time(
            self.output.mT @ d_directional_scores, activations
        )
        d_embedded = self.gates[:, :, :embed_dim].mT @ d_gates
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, symbols, (d_embedded[:, 0] + d_embedded[::-1, 1]).mT)
        d_weights = (d_gates @ inputs[:-1].mT).sum(axis=0)
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return loss, [d_embedding, d_weights, d_output, d_bias, d_transitions]

    def _run(self, symbols: np.ndarray, activations: list | None = None) -> np.ndarray:
        """Run the LSTM and return the gate inputs: (embedding, 1, previous hidden state).

        One extra position at the end holds the final hidden state.
        """
        (seq_len, batch_size), units, embed_dim = (
            symbols.shape,
            self.output.shape[2],
            self.embedding.shape[1],
        )
        inputs = np.empty(
            (seq_len + 1, 2, embed_dim + 1 + units, batch_size), self.gates.dtype
        )
        inputs[:-1, 0, :embed_dim] = self.embedding.take(symbols, axis=0).mT
        inputs[:-1, 1, :embed_dim] = inputs[-2::-1, 0, :embed_dim]
        inputs[:, :, embed_dim], inputs[0, :, -units:] = 1, 0
        cell = np.zeros((2, units, batch_size), self.gates.dtype)
        for position in range(seq_len):
            gates = _softsign(self.gates @ inputs[position]).reshape(
                2, 4, units, batch_size
            )
            gates[:, :3] *= 0.5
            gates[:, :3] += 0.5
            cell = gates[:, 1] * cell
            cell += gates[:, 0] * gates[:, 3]
            np.multiply(
                gates[:, 2], _softsign(cell), out=inputs[position + 1, :, -units:]
            )
            if activations is not None:
                activations.append((gates, cell))
        return inputs

    def _read_out(self, inputs: np.ndarray) -> np.ndarray:
        states = inputs[1:, :, -self.output.shape[2] :]
        scores = self.output[0] @ states[:, 0]
        scores += self.output[1] @ states[::-1, 1]
        scores += self.bias
        return scores

    def _back_through_time(self, d_states: np.ndarray, activations: list) -> np.ndarray:
        """Backpropagate the output layer's hidden-state gradients to the gate pre-activations."""
        gates, cells = (np.stack(column) for column in zip(*activations))
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        activated_cells = _softsign(cells)
        prev_cells = np.concatenate([0 * cells[:1], cells[:-1]])
        state_to_cell = output_gate * (1 - np.abs(activated_cells)) ** 2
        d_gates = np.stack(
            [
                candidate,
                prev_cells,
                activated_cells,
                input_gate * (1 - np.abs(candidate)) ** 2,
            ],
            axis=2,
        )
        d_gates[:, :, :3] *= 2 * (0.5 - np.abs(gates[:, :, :3] - 0.5)) ** 2

        d_gates_flat = d_gates.reshape(len(activations), 2, -1, cells.shape[-1])
        recurrent_weights = self.gates[:, :, -cells.shape[2] :].mT.copy()
        d_cell = d_recurrent = np.zeros_like(cells[0])
        for position in reversed(range(len(activations))):
            d_state = d_states[position] + d_recurrent
            d_cell = d_cell + d_state * state_to_cell[position]
            d_gates_flat[position] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=1
            )
            d_cell = d_cell * forget_gate[position]
            d_recurrent = recurrent_weights @ d_gates_flat[position]
        return d_gates_flat


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients by the forward-backward algorithm."""
    probs = softmax(scores.astype(float), axis=1)
    exp_transitions = np.exp(transitions.astype(float))
    forward = probs.copy()
    backward = np.ones_like(probs)
    scales = np.empty((len(probs), 1, probs.shape[2]))
    for position in range(len(probs)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    scaled_probs = probs / scales
    for position in range(len(scaled_probs) - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            scaled_probs[position] * backward[position]
        )

    one_hot = np.eye(len(exp_transitions))[tags].mT
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (scaled_probs * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        -np.log((probs * scaled_probs * one_hot).sum(axis=1)).sum()
        - (observed_counts * transitions).sum()
    )
    d_scores = (forward * backward + probs - 2 * one_hot).astype(scores.dtype)
    return loss, d_scores, expected_counts - observed_counts
