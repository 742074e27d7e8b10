"""A binary linear-chain conditional random field (Lafferty et al. 2001) for span tagging.

A token is positive if it lies in a span. The score of a tag sequence is the sum of its positive
tokens' feature weights, plus a transition weight (``coupling``) for each adjacent positive pair.
With two tags, all other transition weights can be absorbed into these. Sequences are concatenated
with zero transition weight at their boundaries, so one forward-backward pass handles a whole batch.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Feature templates: (offset from the current token, character slice start, character slice stop).
TEMPLATES = {
    "word": (0, 0, None),
    "first_4": (0, 0, 4),
    "first_5": (0, 0, 5),
    "first_7": (0, 0, 7),
    "last_4": (0, -4, None),
    "previous": (-1, 0, None),
    "next": (1, 0, None),
}
SLICE_TOKENS = 1 << 18
_MAX_SCORE = 50.0
_PRIOR_BIAS = -10.0


def minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS. ``loss`` must return its value and gradient."""
    x, (value, gradient), history = start, loss(start), []
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(np.sum(s * direction) / np.sum(s * y))
            direction = direction - alphas[-1] * y
        s, y = history[-1] if history else (1.0, 1.0 + np.abs(gradient).max())
        direction = direction * np.sum(s * y) / np.sum(y * y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += (alpha - np.sum(y * direction) / np.sum(s * y)) * s

        for step in 0.5 ** np.arange(30):
            new_value, new_gradient = loss(x + step * direction)
            if new_value <= value + 1e-4 * step * np.sum(gradient * direction):
                break
        if value - new_value <= 1e-5 * (1 + abs(value)):
            break
        history = [*history[-9:], (step * direction, new_gradient - gradient)]
        x = x + step * direction
        value = new_value
        gradient = new_gradient
    return x


def _scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting from 0.

    Two steps compose into one of the same form, so recursive halving avoids a loop over tokens.
    """
    odds = b.copy()
    if len(odds) > 1:
        (a1, a2), (b1, b2), (c1, c2) = ((term[:-1:2], term[1::2]) for term in (a, b, c))
        scale = 1 / (c2 * b1 + 1)
        composed = (
            (a2 * a1 + b2 * c1) * scale,
            (a2 * b1 + b2) * scale,
            (c2 * a1 + c1) * scale,
        )
        odds[1::2] = _scan_odds(*composed)
        prev_odds = odds[1:-1:2]
        odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's P(positive), P(it and the previous token are positive) and log Z term.

    ``transitions[t]`` is the weight between tokens ``t - 1`` and ``t``. Messages are represented as
    the odds of a positive tag.
    """
    unary = np.exp(scores)
    pairwise = np.exp(transitions)
    ones = np.broadcast_to(1.0, len(unary))
    forward = _scan_odds(unary * pairwise, unary, ones)
    backward = _scan_odds((unary * np.roll(pairwise, -1))[::-1], unary[::-1], ones)[
        ::-1
    ]
    prev_forward = np.append(0.0, forward)[:-1]
    joint = prev_forward * pairwise * backward
    normaliser = 1 + prev_forward + backward + joint
    return (backward + joint) / normaliser, joint / normaliser, np.log1p(forward)


def _incoming_messages(
    slices: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[float]:
    """Yield the log message that earlier slices add to each slice's first score.

    Each slice is a ``(scores, transitions)`` pair.
    """
    odds = 0.0
    for scores, transitions in slices:
        message = (1 + odds * np.exp(transitions[0])) / (1 + odds)
        yield np.log(message)
        unary = np.exp(scores)
        unary[0] *= message
        odds = _scan_odds(
            unary * np.exp(transitions), unary, np.broadcast_to(1.0, len(unary))
        )[-1]


def neighbour_masks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token ``(has_previous, has_next)`` masks for the given sequence offsets."""
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1], has_previous[1:]


class Chain:
    """Concatenated token sequences, delimited by ``offsets``."""

    def __init__(self, tokens: pa.Array, offsets: np.ndarray) -> None:
        encoded = tokens.dictionary_encode()
        # The empty string is the padding token for positions beyond either end of a sequence.
        self._words = pc.utf8_lower(
            pa.concat_arrays([encoded.dictionary, pa.array([""])])
        )
        self._word_at = encoded.indices.to_numpy()
        self.has_previous, self.has_next = neighbour_masks(offsets)

    def features(self) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        """Yield each template's name, value per distinct word, and word index per token."""
        pad_index = len(self._words) - 1
        word_indices = {
            -1: np.where(self.has_previous, np.roll(self._word_at, 1), pad_index),
            0: self._word_at,
            1: np.where(self.has_next, np.roll(self._word_at, -1), pad_index),
        }
        for name, (offset, start, stop) in TEMPLATES.items():
            yield name, pc.utf8_slice_codeunits(self._words, start, stop), word_indices[
                offset
            ]


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    """Clip scores so their odds cannot overflow. Probabilities already saturate at the limits."""
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)


def _to_vocab_indices(values: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocab``, or ``len(vocab)`` if it is out of vocabulary."""
    return pc.index_in(values, value_set=vocab).fill_null(len(vocab)).to_numpy()


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. ``weights`` maps each template to its feature vocabulary and weights."""

    weights: dict[str, tuple[pa.Array, np.ndarray]]
    bias: float
    coupling: float

    def scores(self, chain: Chain) -> np.ndarray:
        """Return each token's unary score for the positive tag."""
        scores = self.bias
        for name, values, word_indices in chain.features():
            vocab, weights = self.weights[name]
            scores = (
                scores
                + np.append(weights, 0.0)[_to_vocab_indices(values, vocab)][
                    word_indices
                ]
            )
        return _clip_scores(scores)

    def marginals(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each token lies in a span, given the :meth:`scores`.

        The rest of a chain affects a slice only through its first and last scores, so long chains
        are processed slice by slice with exact results.
        """
        has_previous, has_next = neighbour_masks(offsets)
        slices = [
            slice(i, i + SLICE_TOKENS) for i in range(0, len(scores), SLICE_TOKENS)
        ]
        forward = (
            (scores[part], self.coupling * has_previous[part]) for part in slices
        )
        backward = (
            (scores[part][::-1], self.coupling * has_next[part][::-1])
            for part in slices[::-1]
        )
        right_messages = np.fromiter(_incoming_messages(backward), float, len(slices))[
            ::-1
        ]
        result = scores.copy()
        for part, left, right in zip(
            slices, _incoming_messages(forward), right_messages
        ):
            view = result[part]
            view[0] += left
            view[-1] += right
            view[:] = forward_backward(view, self.coupling * has_previous[part])[0]
        return result

    @classmethod
    def fit(
        cls, chain: Chain, tags: np.ndarray, sample_weight: np.ndarray, penalty: float
    ) -> "ChainModel":
        """Fit by L2-regularised maximum likelihood, using the features seen on positive tokens.

        ``sample_weight`` gives, for each token, the number of sequences its sequence represents.
        """
        pairs = tags & np.roll(tags, 1) & chain.has_previous
        vocabs, feature_ids, support = {}, [], []
        for name, values, word_indices in chain.features():
            vocabs[name] = values.take(word_indices[tags]).unique()
            feature_ids.append(
                _to_vocab_indices(values, vocabs[name])[word_indices].astype(np.intp)
            )
            support.append(
                np.bincount(feature_ids[-1][tags], minlength=len(vocabs[name]) + 1)
            )
        # The parameter vector holds each template's weights with a trailing 0 for unknown values,
        # then the bias and the transition weight. The prior assumes positive tags are rare.
        ends = np.cumsum([len(counts) for counts in support])
        prior = np.append(np.zeros(ends[-1]), [_PRIOR_BIAS, 0.0])
        # Precondition so that frequent features take smaller steps, which speeds up convergence.
        scale = (1.0 + np.concatenate([*support, [tags.sum(), pairs.sum()]])) ** -0.25

        def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
            delta = x * scale
            *weights, (bias, transition) = np.split(prior + delta, ends)
            scores = _clip_scores(
                bias + sum(w[ids] for w, ids in zip(weights, feature_ids))
            )
            transitions = _clip_scores(transition) * chain.has_previous
            marginals, pair_marginals, log_z = forward_backward(scores, transitions)
            nll = np.sum(sample_weight * (log_z - scores * tags - transitions * pairs))

            errors = sample_weight * (marginals - tags)
            pair_errors = sample_weight * (pair_marginals - pairs) * chain.has_previous
            weight_grads = [
                np.bincount(ids, errors, len(w)) for w, ids in zip(weights, feature_ids)
            ]
            gradient = np.concatenate(
                [*weight_grads, [errors.sum(), pair_errors.sum()]]
            )
            gradient[ends - 1] = 0
            return (
                nll + penalty * np.sum(delta**2) / 2,
                (gradient + penalty * delta) * scale,
            )

        params = prior + scale * minimise_lbfgs(loss, np.zeros_like(prior))
        *weights, (bias, transition) = np.split(params, ends)
        tables = {name: (vocabs[name], w[:-1]) for name, w in zip(vocabs, weights)}
        return cls(tables, float(bias), float(_clip_scores(transition)))
