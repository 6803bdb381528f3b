"""A character-level BiLSTM-CRF sequence tagger implemented in NumPy.

Tags use BIO encoding: 0 is outside any span, and entity type k has begin tag 2k + 1 and inside tag 2k + 2. The batch
is the last array axis, so one time step over many windows takes only a few large vectorized operations.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wearwatch.llm.arrays import Ragged

# Each window scores STRIDE characters and includes OVERLAP extra characters on each side as context.
STRIDE = 224
OVERLAP = 32
WINDOWS_PER_BATCH = 768

_SYMBOLS = np.arange(129, dtype=np.uint8)
_SYMBOLS[ord("0") : ord("9") + 1] = ord("0")
_SYMBOLS[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
_SYMBOLS[: ord(" ")] = _PADDING = ord("\n")


class Tagger(NamedTuple):
    """Model weights. ``recurrent`` and ``output`` store the forward direction first, then the backward direction."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to lowercase ASCII, with one symbol each for digits, control characters and non-ASCII."""
    return _SYMBOLS[np.minimum(code_points, len(_SYMBOLS) - 1)]


def init_tagger(num_entity_types: int, hidden: int = 8, embedded: int = 7) -> Tagger:
    """Initialize weights from a fixed seed, with positive biases for the forget gate and the outside tag."""
    rng = np.random.default_rng(0)
    num_tags = 2 * num_entity_types + 1
    recurrent = rng.normal(0, 0.3, (2, 4 * hidden, hidden + embedded + 1))
    recurrent[:, hidden : 2 * hidden, -1] = 1
    embedding = rng.normal(0, 0.3, (embedded, len(_SYMBOLS)))
    params = (
        embedding,
        recurrent,
        rng.normal(0, 0.2, (2, num_tags, hidden)),
        2 * np.eye(num_tags)[0],
        np.zeros((num_tags, num_tags)),
    )
    return Tagger(*(param.astype(np.float32) for param in params))


def train(
    tagger: Tagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.04,
) -> Tagger:
    """Train with Adam on ``steps`` batches of symbols and tags, both shaped (position, example)."""
    weights = Tagger(*(param.copy() for param in tagger))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (symbols, tags) in zip(range(1, steps + 1), batches, strict=False):
        _, grads = compute_loss_and_gradient(weights, symbols, tags)
        clip_factor = 1 / max(
            1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads))) / 5
        )
        step_size = (
            learning_rate
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (clip_factor * grad - first_moment)
            second_moment += 0.01 * ((clip_factor * grad) ** 2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return weights


def compute_loss_and_gradient(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the mean loss per example and its gradient using backpropagation through time.

    The loss is the CRF negative log likelihood plus a per-character cross-entropy on the emission scores.
    The second term trains the network to classify plain text from emissions alone, so `decode_best_path` can skip it.
    """
    (seq_len, batch_size), hidden, dtype = (
        symbols.shape,
        tagger.output.shape[2],
        tagger.output.dtype,
    )
    bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
    inputs = np.zeros((seq_len + 1, 2, tagger.recurrent.shape[2], batch_size), dtype)
    inputs[:-1, :, hidden:-1], inputs[:, :, -1] = (
        tagger.embedding[:, bidirectional_symbols].transpose(1, 2, 0, 3),
        1,
    )
    gates = np.empty((seq_len, 2, 4, hidden, batch_size), dtype)
    cells = np.zeros((seq_len + 1, 2, hidden, batch_size), dtype)
    for t in range(seq_len):
        _lstm_step(
            tagger.recurrent,
            inputs[t],
            gates[t],
            cells[t],
            cells[t + 1],
            inputs[t + 1, :, :hidden],
        )
    states = inputs[1:, :, :hidden]
    direction_scores = tagger.output @ states
    loss, d_scores, d_transitions = _compute_crf_loss_and_gradients(
        direction_scores[:, 0] + direction_scores[::-1, 1] + tagger.bias[:, None],
        tags,
        tagger,
    )

    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(dtype)
    d_states = tagger.output.mT @ d_direction_scores
    input_gate, forget_gate, output_gate, cell_candidate = np.moveaxis(gates, 2, 0)
    cell_tanh = np.tanh(cells[1:])
    state_cell_derivative = output_gate * (1 - cell_tanh**2)
    d_gates = np.stack(
        [cell_candidate, cells[:-1], cell_tanh, input_gate * (1 - cell_candidate**2)],
        axis=2,
    )
    d_gates[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
    d_gates_flat = d_gates.reshape(seq_len, 2, 4 * hidden, batch_size)
    d_inputs = np.zeros_like(inputs)
    d_cell = np.zeros_like(cells[0])
    for t in reversed(range(seq_len)):
        d_state = d_states[t] + d_inputs[t + 1, :, :hidden]
        d_cell += d_state * state_cell_derivative[t]
        d_gates[t] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
        np.matmul(tagger.recurrent.mT, d_gates_flat[t], out=d_inputs[t])
        d_cell *= forget_gate[t]

    d_embedded = np.moveaxis(d_inputs[:-1, :, hidden:-1], 2, 0)
    grads = (
        np.array(
            [
                np.bincount(bidirectional_symbols.ravel(), row.ravel(), len(_SYMBOLS))
                for row in d_embedded
            ]
        ),
        (d_gates_flat @ inputs[:-1].mT).sum(axis=0),
        (d_direction_scores @ states.mT).sum(axis=0),
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    )
    return loss / batch_size, Tagger(
        *((grad / batch_size).astype(dtype) for grad in grads)
    )


def predict_tags(tagger: Tagger, texts: Ragged) -> np.ndarray:
    """Predict a tag for every code point in each text.

    The network runs on overlapping windows, and each character is scored by the window that has context on both
    sides of it. Viterbi decoding then runs over the whole text, so spans can cross window boundaries.
    """
    padding = OVERLAP + -(texts.lengths + OVERLAP) % STRIDE
    text_mask = np.repeat(
        np.tile([True, False], len(padding)),
        np.column_stack([texts.lengths, padding]).ravel(),
    )
    padded_symbols = np.full(len(text_mask) + 2 * OVERLAP, _PADDING, np.uint8)
    padded_symbols[OVERLAP:-OVERLAP][text_mask] = encode_symbols(texts.values)
    windows = sliding_window_view(padded_symbols, STRIDE + 2 * OVERLAP)[::STRIDE]
    batches = (
        windows[start : start + WINDOWS_PER_BATCH]
        for start in range(0, len(windows), WINDOWS_PER_BATCH)
    )
    return decode_best_path(
        (_score_windows(tagger, batch.T) for batch in batches),
        text_mask,
        tagger.transitions,
    )[text_mask]


def decode_best_path(
    score_batches: Iterable[np.ndarray], text_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the exact Viterbi path over consecutive score batches, each shaped (position in window, tag, window).

    Padding between texts gets tag 0. Once a position must be 0 regardless of later scores, the path up to it is
    final and its scores are released. Only one batch and the unfinished run before it are buffered, at any text length.
    """
    tags = np.zeros(len(text_mask), np.uint8)
    buffered_scores = []
    start = 0
    decoded_end = 0
    for batch in score_batches:
        scores = np.concatenate([*buffered_scores, batch], axis=2)
        stride = len(batch)
        end = start + stride * scores.shape[2]
        forward_mask, backward_mask = _find_candidate_runs(scores, transitions)
        forward_mask &= text_mask[start:end]
        forward_mask[: decoded_end - start] = False
        final_length = (
            end - start
            if end == len(text_mask)
            else np.flatnonzero(~forward_mask).max(initial=-1) + 1
        )
        tags[decoded_end : start + final_length] = _viterbi(
            scores, (forward_mask & backward_mask)[:final_length], transitions
        )[decoded_end - start :]
        buffered_scores, start, decoded_end = (
            [scores[:, :, final_length // stride :]],
            start + final_length - final_length % stride,
            start + final_length,
        )
    return tags


def _find_candidate_runs(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of positions that may have a nonzero tag, based on prefix and suffix scores respectively.

    A run of nonzero tags is on the best path only if it improves on the all-zero path and none of its prefixes or
    suffixes loses more than a transition can offset. Both are checked with cumulative sums of the maximum gain
    at each position.
    """
    max_transition_gain = transitions.max(axis=0) - transitions[0, 0]
    gain = scores[:, 1] + max_transition_gain[1]
    for tag in range(2, len(transitions)):
        np.maximum(gain, scores[:, tag] + max_transition_gain[tag], out=gain)
    cumulative_gain = np.concatenate(
        [[0], np.cumsum((gain - scores[:, 0]).T.astype(np.float64, order="C"))]
    )
    suffix_max = np.maximum.accumulate(cumulative_gain[:0:-1])[::-1]
    prefix_min = np.minimum.accumulate(cumulative_gain[:-1])
    can_improve = (
        suffix_max - prefix_min >= transitions[0, 0] - transitions[1:, 0].max()
    )
    min_gain = -np.ptp(transitions, axis=0).max()
    return cumulative_gain[1:] - prefix_min >= min_gain, can_improve & (
        suffix_max - cumulative_gain[:-1] >= min_gain
    )


def _viterbi(
    scores: np.ndarray, candidate_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the contiguous runs in ``candidate_mask`` as one batch, assigning tag 0 to all other positions."""
    starts, ends = (
        np.flatnonzero(np.diff(candidate_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    order = np.argsort(starts - ends)
    starts, lengths = starts[order], (ends - starts)[order]

    path_scores = np.full((len(starts), len(transitions)), -np.inf)
    path_scores[:, 0], backpointers = 0, []
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        window, position = np.divmod(starts[:num_active] + step, len(scores))
        candidate_scores = path_scores[:num_active, None, :] + transitions.T
        backpointers.append(candidate_scores.argmax(axis=2).astype(np.uint8))
        path_scores[:num_active] = (
            candidate_scores.max(axis=2) + scores[position, :, window]
        )
    tags = np.zeros(len(candidate_mask), np.uint8)
    current_tags = (path_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(backpointers))):
        num_active = len(backpointers[step])
        tags[starts[:num_active] + step] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[step][
            np.arange(num_active), current_tags[:num_active]
        ]
    return tags


def _lstm_step(
    weights: np.ndarray,
    inputs: np.ndarray,
    gates: np.ndarray,
    cell: np.ndarray,
    next_cell: np.ndarray,
    state: np.ndarray,
) -> None:
    """Run one LSTM step in both directions, updating ``gates``, ``next_cell`` and the hidden ``state`` in place."""
    np.matmul(weights, inputs, out=gates.reshape(2, -1, gates.shape[-1]))
    np.tanh(gates, out=gates)
    gates[:, :3] += 1
    gates[:, :3] *= 0.5
    np.multiply(gates[:, 1], cell, out=next_cell)
    next_cell += np.multiply(gates[:, 0], gates[:, 3], out=state)
    np.tanh(next_cell, out=state)
    state *= gates[:, 2]


def _score_windows(tagger: Tagger, windows: np.ndarray) -> np.ndarray:
    batch_size = windows.shape[1]
    hidden = tagger.output.shape[2]
    scores = np.zeros((STRIDE, len(tagger.bias), batch_size), np.float32)
    windows = np.ascontiguousarray(windows, np.intp)
    inputs = np.ones((2, tagger.recurrent.shape[2], batch_size), np.float32)
    gates = np.empty((2, 4, hidden, batch_size), np.float32)
    cell = np.zeros((2, hidden, batch_size), np.float32)
    state = inputs[:, :hidden]
    state[:] = 0
    for t in range(OVERLAP + STRIDE):
        tagger.embedding.take(windows[t], axis=1, out=inputs[0, hidden:-1], mode="clip")
        tagger.embedding.take(
            windows[~t], axis=1, out=inputs[1, hidden:-1], mode="clip"
        )
        _lstm_step(tagger.recurrent, inputs, gates, cell, cell, state)
        if t >= OVERLAP:
            forward, backward = tagger.output @ state
            scores[t - OVERLAP] += forward
            scores[~(t - OVERLAP)] += backward
    scores += tagger.bias[:, None]
    return scores


def _compute_crf_loss_and_gradients(
    scores: np.ndarray, tags: np.ndarray, tagger: Tagger
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients using the scaled forward-backward algorithm."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(tagger.transitions.astype(np.float64))
    num_tags = len(tagger.transitions)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for t in range(len(exp_scores)):
        if t:
            alpha[t] *= exp_transitions.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    weighted_beta = exp_scores / scales[:, None]
    for t in range(len(exp_scores) - 1, 0, -1):
        weighted_beta[t] *= beta[t]
        beta[t - 1] = exp_transitions @ weighted_beta[t]
    one_hot_tags = tags[:, None] == np.arange(num_tags)[:, None]
    transition_counts = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    ).reshape(num_tags, num_tags)
    softmax_norm = exp_scores.sum(axis=1, keepdims=True)
    loss = (
        np.log(scales).sum()
        + np.log(softmax_norm).sum()
        - 2 * scores[one_hot_tags].sum()
        - (transition_counts * tagger.transitions).sum()
    )
    d_transitions = (
        exp_transitions * (alpha[:-1] @ weighted_beta[1:].mT).sum(axis=0)
        - transition_counts
    )
    return (
        float(loss),
        alpha * beta + exp_scores / softmax_norm - 2 * one_hot_tags,
        d_transitions,
    )
