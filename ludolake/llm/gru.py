"""A gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

Symbol ``s`` is member ``s % side`` of class ``s // side``. Its probability is
``P(class) * P(member | class)``, which requires ``2 * side`` logits instead of ``side ** 2``.
Logits are base 2. Each layer's input ends with a constant 1, so its last weight column is the bias.
"""

import math
from typing import NamedTuple

import numpy as np

from ludolake.llm.training import Adam

# End-of-document symbol. It resets the hidden state, so documents are independent.
END = 0

_MOST_LANES = 256
_FEWEST_UPDATES = 128
_TOKENS_PER_SCORED_WINDOW = 4096
_MOST_GRADIENT_NORM = 1.0
# 2 ** _SAFE_LOGIT is well below the float32 overflow limit.
_SAFE_LOGIT = 100


class _ForwardCache(NamedTuple):
    """Activations: ``inputs`` and ``gates`` by step, unit and sequence; ``outputs`` by token."""

    carried: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray


class _Softmax(NamedTuple):
    """Unnormalised probabilities (one column per token) and the flat indices of the targets."""

    odds: np.ndarray
    totals: np.ndarray
    targets: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        return np.log(np.maximum(self.odds.take(self.targets) / self.totals, 1e-37))

    def errors(self) -> np.ndarray:
        """Return the loss gradient with respect to the logits, overwriting ``odds`` in place."""
        d_logits = np.multiply(self.odds, math.log(2) / self.totals, out=self.odds)
        d_logits.ravel()[self.targets] -= math.log(2)
        return d_logits


class _WindowTokens(NamedTuple):
    """A window's non-padding tokens, sorted by target. ``order`` holds their original indices."""

    order: np.ndarray
    outputs: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    by_class: list[slice]


def _weight_shapes(side: int, hidden: int) -> list[tuple[int, ...]]:
    cell_shape = (4 * hidden, 2 * hidden + 1)
    return [
        (side * side, hidden),
        cell_shape,
        (side, hidden + 1),
        (side, side, hidden + 1),
    ]


def init_weights(frequencies: np.ndarray, hidden: int) -> np.ndarray:
    """Initialise weights to predict the unigram distribution, so training only adds context."""
    side = math.isqrt(len(frequencies))
    weights = np.zeros(sum(map(math.prod, _weight_shapes(side, hidden))), np.float32)
    network = Gru(weights, side, hidden)
    rng = np.random.default_rng(0)
    network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
    network.cell[:, :-1] = rng.normal(0, hidden**-0.5, (4 * hidden, 2 * hidden))
    probs = np.maximum(frequencies / frequencies.sum(), 1e-12).reshape(side, side)
    network.to_class[:, -1] = np.log2(probs.sum(axis=1))
    network.to_member[:, :, -1] = np.log2(probs / probs.sum(axis=1, keepdims=True))
    return weights


class Gru:
    """A GRU whose parameter matrices are views into the flat ``weights`` array.

    ``cell`` maps the hidden state and symbol embedding to four blocks in one matrix product: the
    update gate, the reset gate, and the recurrent and input terms of the candidate state.
    """

    def __init__(self, weights: np.ndarray, side: int, hidden: int):
        self.weights = weights
        self.side = side
        self.hidden = hidden
        self.padding = side * side
        shapes = _weight_shapes(side, hidden)
        parts = np.split(weights, np.cumsum([math.prod(shape) for shape in shapes]))
        self.embedding, self.cell, self.to_class, self.to_member = map(
            np.reshape, parts, shapes
        )

    def learn(self, symbols: np.ndarray, optimizer: Adam, window: int) -> None:
        """Run one pass of truncated backpropagation through time over concatenated documents.

        The stream is reshaped into a batch of parallel sequences. Each sequence's hidden state
        carries over to its next window, but gradients stop at the window boundary.
        """
        n_seqs = min(max(len(symbols) // (window * _FEWEST_UPDATES), 1), _MOST_LANES)
        n_pad = -len(symbols) % n_seqs
        inputs = (
            np.pad(symbols[:-1], (1, n_pad), constant_values=END).reshape(n_seqs, -1).T
        )
        targets = (
            np.pad(symbols, (0, n_pad), constant_values=self.padding)
            .reshape(n_seqs, -1)
            .T
        )
        state = self.blank_state(n_seqs)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradient, state = self.gradient(inputs[steps], targets[steps], state)
            optimizer.step(
                gradient / max(np.linalg.norm(gradient) / _MOST_GRADIENT_NORM, 1)
            )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each full document.

        Documents are batched by length and processed window by window, each with its own state.
        """
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _MOST_LANES):
            active = longest_first[batch_start : batch_start + _MOST_LANES]
            state, start = self.blank_state(len(active)), 0
            while len(active):
                stop = min(
                    start + _TOKENS_PER_SCORED_WINDOW // len(active), lengths[active[0]]
                )
                steps = np.arange(start, stop)[:, None]
                indices = np.minimum(offsets[active] + steps, len(symbols) - 1)
                inputs = np.where(steps > 0, symbols[indices - 1], END)
                targets = np.where(
                    steps < lengths[active], symbols[indices], self.padding
                )
                cache, state = self._unroll(inputs, state)
                tokens = self._sort(cache.outputs, targets)
                log_probs = self._classes(tokens).log_probabilities()
                log_probs += self._members(tokens).log_probabilities()
                totals[active] += np.bincount(
                    tokens.order % len(active), log_probs, len(active)
                )
                active = active[lengths[active] > stop]
                start = stop
                state = state[:, : len(active)]
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean negative log-likelihood, and its final state.

        ``inputs`` and ``targets`` have one row per time step and one column per sequence.
        """
        grads = Gru(np.zeros_like(self.weights), self.side, self.hidden)
        cache, state = self._unroll(inputs, state)
        tokens = self._sort(cache.outputs, targets)
        # Padding positions map to the all-zero gradient row after the last token.
        rows = np.full(inputs.size, len(tokens.order))
        rows[tokens.order] = np.arange(len(tokens.order))
        d_outputs = self._back_through_output(tokens, grads).take(
            rows.reshape(inputs.shape), 0
        )
        input_ids = inputs.ravel().astype(np.intp)
        for unit, d_unit in enumerate(self._back_through_time(d_outputs, cache, grads)):
            grads.embedding[:, unit] = np.bincount(
                input_ids, d_unit.ravel(), self.padding
            )
        return grads.weights / max(len(tokens.order), 1), state

    def blank_state(self, n_seqs: int) -> np.ndarray:
        return np.zeros((self.hidden, n_seqs), self.weights.dtype)

    def _separated(self, cell: np.ndarray) -> np.ndarray:
        """Copy ``cell``, zeroing the blocks that mix the candidate's recurrent and input terms."""
        size, cell = self.hidden, cell.copy()
        cell[2 * size : 3 * size, size:] = cell[3 * size :, :size] = 0
        return cell

    def _unroll(
        self, symbols: np.ndarray, state: np.ndarray
    ) -> tuple[_ForwardCache, np.ndarray]:
        size, (steps, n_seqs) = self.hidden, symbols.shape
        inputs = np.empty((steps, 2 * size + 1, n_seqs), state.dtype)
        inputs[:, size:-1], inputs[:, -1] = (
            self.embedding.take(symbols, 0).swapaxes(1, 2),
            1,
        )
        gates = np.empty((steps, 4, size, n_seqs), state.dtype)
        states = np.empty((steps, size, n_seqs), state.dtype)
        outputs = np.ones((steps, n_seqs, size + 1), state.dtype)
        cache = _ForwardCache(
            (symbols != END).astype(state.dtype, "C"), inputs, gates, outputs
        )
        # sigmoid(x) = (1 + tanh(x / 2)) / 2.
        cell = self._separated(self.cell)
        half = np.array(0.5, state.dtype)
        cell[: 2 * size] /= 2
        # Avoid per-step allocation and slicing, since a long document ends up in a batch of one.
        blocks = (gates.reshape(steps, -1, n_seqs), gates[:, :2], *gates.swapaxes(0, 1))
        views = zip(cache.carried, inputs, inputs[:, :size], states, *blocks)
        for (
            mask,
            hx,
            h_prev,
            h_next,
            fused,
            sigmoids,
            update,
            reset,
            h_proj,
            candidate,
        ) in views:
            np.multiply(state, mask, out=h_prev)
            np.matmul(cell, hx, out=fused)
            np.tanh(sigmoids, out=sigmoids)
            sigmoids *= half
            sigmoids += half
            candidate += np.multiply(reset, h_proj, out=h_next)
            state = np.subtract(h_prev, np.tanh(candidate, out=candidate), out=h_next)
            state *= update
            state += candidate
        outputs[:, :, :size] = states.swapaxes(1, 2)
        return cache, state

    def _sort(self, outputs: np.ndarray, targets: np.ndarray) -> _WindowTokens:
        order = np.argsort(targets, None, "stable")[
            : np.count_nonzero(targets != self.padding)
        ]
        classes, members = np.divmod(targets.take(order), self.side)
        bounds = np.searchsorted(classes, np.arange(self.side + 1)).tolist()
        outputs = outputs.reshape(targets.size, -1).take(order, 0)
        return _WindowTokens(
            order, outputs, classes, members, list(map(slice, bounds, bounds[1:]))
        )

    def _classes(self, tokens: _WindowTokens) -> _Softmax:
        return _softmax(self.to_class @ tokens.outputs.T, tokens.classes)

    def _members(self, tokens: _WindowTokens) -> _Softmax:
        logits = np.empty((self.side, len(tokens.order)), tokens.outputs.dtype)
        for rows, matrix in zip(tokens.by_class, self.to_member):
            np.matmul(matrix, tokens.outputs[rows].T, out=logits[:, rows])
        return _softmax(logits, tokens.members)

    def _back_through_output(self, tokens: _WindowTokens, grads: "Gru") -> np.ndarray:
        """Write output-layer gradients to ``grads`` and return each token's output gradient."""
        outputs = tokens.outputs
        d_outputs = np.zeros((len(outputs) + 1, self.hidden), outputs.dtype)
        d_logits = self._members(tokens).errors()
        for rows, matrix, d_matrix in zip(
            tokens.by_class, self.to_member, grads.to_member
        ):
            np.matmul(d_logits[:, rows], outputs[rows], out=d_matrix)
            np.matmul(d_logits[:, rows].T, matrix[:, :-1], out=d_outputs[rows])
        d_logits = self._classes(tokens).errors()
        grads.to_class[:] = d_logits @ outputs
        d_outputs[:-1] += d_logits.T @ self.to_class[:, :-1]
        return d_outputs

    def _back_through_time(
        self, d_outputs: np.ndarray, cache: _ForwardCache, grads: "Gru"
    ) -> np.ndarray:
        """Write the cell gradient to ``grads`` and return the input embedding gradients by unit."""
        size = self.hidden
        d_h_next = 0
        cell_transposed = self._separated(self.cell)[:, :-1].T.copy()
        d_embedded = np.empty((size, *d_outputs.shape[:2]), d_outputs.dtype)
        d_gates = np.empty_like(cache.gates[0])
        d_update, d_reset, d_h_proj, d_candidate = d_gates
        d_gates = d_gates.reshape(4 * size, -1)
        for step in reversed(range(len(d_outputs))):
            update, reset, h_proj, candidate = cache.gates[step]
            hx = cache.inputs[step]
            d_state = np.add(d_outputs[step, :, :size].T, d_h_next, order="C")
            d_h_prev = d_state * update
            d_state -= d_h_prev
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state * update, hx[:size] - candidate, out=d_update)
            np.multiply(d_candidate, reset, out=d_h_proj)
            np.multiply((d_candidate - d_h_proj) * reset, h_proj, out=d_reset)
            grads.cell += d_gates @ hx.T
            d_hx = cell_transposed @ d_gates
            d_embedded[:, step] = d_hx[size:]
            d_h_next = (d_h_prev + d_hx[:size]) * cache.carried[step]
        grads.cell[:] = self._separated(grads.cell)
        return d_embedded


def _softmax(logits: np.ndarray, targets: np.ndarray) -> _Softmax:
    if logits.max(initial=0) > _SAFE_LOGIT:
        logits -= logits.max(axis=0)
    exps = np.exp2(logits, out=logits)
    count = len(targets)
    return _Softmax(
        exps, exps.sum(axis=0), targets.astype(np.intp) * count + np.arange(count)
    )
