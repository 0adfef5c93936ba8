"""Skip-chain conditional random field (CRF) with loopy belief propagation over batches of documents.

Chain edges connect adjacent tokens, and skip edges connect mentions of the same word. Skip edges create cycles, so
message passing runs for a fixed number of sweeps, and a document's result is independent of the rest of its batch.

Chain edges use sum-product messages. Skip edges use mean-field messages and only reward agreement on labels other than
the background (label 0), so a mention contributes only positive evidence for the label it favours. With sum-product
messages on skip edges, twenty mentions of a name without context would outweigh the one preceded by a title.

Each sweep propagates skip messages forwards and backwards through all mentions of a word. They carry the running
maximum belief per label, so evidence isn't weakened by distance or by uncertain mentions in between. Beliefs of 0.5 or
less reach only the two adjacent mentions; otherwise, any long document would produce spurious evidence by chance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SWEEPS = 8

# Prevents message products from underflowing to subnormal floats, which are very slow on CPUs.
_MIN_LOG_POTENTIAL = -25.0
# Skip edges are initialised to enforce agreement. Training weakens them only where the samples disagree.
_INITIAL_SKIP_REWARD = 15.0


class TokenGraph(NamedTuple):
    """The concatenated tokens of a batch of documents, with their skip edges.

    A token has at most one earlier and one later skip neighbour. Edges are grouped by word and listed in text order.
    """

    features: (
        np.ndarray
    )  # row indices into the weight matrix, with shape (feature types, tokens)
    opens: np.ndarray  # index of each document's first token
    earlier: np.ndarray
    later: np.ndarray


class _Beliefs(NamedTuple):
    """Beliefs with shape (labels, tokens). For an edge, each endpoint's belief excludes the message from the other."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


def _normalise(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values


def _running_max_beliefs(beliefs: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return the maximum of each belief and any earlier belief above 0.5 in the same row and segment."""
    # Probabilities sort in the same order as their bit patterns, so the segment id packs losslessly into the high bits.
    keys = (beliefs * (beliefs > 0.5)).astype(np.float32, copy=False).view(np.int32) + (
        segment_ids << 32
    )
    return np.maximum(
        beliefs,
        np.maximum.accumulate(keys, axis=1, out=keys).astype(np.int32).view(np.float32),
    )


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log-potentials. ``weights`` has shape (features, labels); ``chain`` and ``skip`` are (labels, labels)."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns)."""
        return self._propagate(graph).tokens

    def _propagate(self, graph: TokenGraph) -> _Beliefs:
        scores = np.ascontiguousarray(
            sum(self.weights.take(indices, axis=0) for indices in graph.features).T
        )
        unary = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL))
        chain = np.exp(self.chain)
        _, doc_starts, earlier, later = graph
        first_edges = np.flatnonzero(earlier != np.r_[-1, later[:-1]])
        mentions = np.insert(later, first_edges, earlier[first_edges])
        first_mentions = first_edges + np.arange(len(first_edges))
        mention_unary = unary.take(mentions, axis=1)

        from_left = np.ones_like(unary)
        from_right = np.ones_like(unary)
        for _ in range(SWEEPS):
            from_left[:, 1:] = _normalise(chain.T @ (unary * from_left))[:, :-1]
            from_right[:, :-1] = _normalise(chain @ (unary * from_right))[:, 1:]
            from_left[:, doc_starts] = from_right[:, doc_starts - 1] = 1
            mention_beliefs = _normalise(
                mention_unary * (from_left * from_right).take(mentions, axis=1)
            )
            from_earlier, from_later = self._along_mentions(
                mention_beliefs, first_mentions
            )
            unary[:, mentions] = self._informed(mention_unary, from_earlier, from_later)
        return _Beliefs(
            _normalise(unary * from_left * from_right),
            ((unary * from_left)[:, :-1], (unary * from_right)[:, 1:]),
            (
                np.delete(from_earlier, first_mentions, axis=1),
                np.delete(from_later, first_mentions - 1, axis=1),
            ),
        )

    def _informed(
        self, beliefs: np.ndarray, from_earlier: np.ndarray, from_later: np.ndarray
    ) -> np.ndarray:
        return _normalise(
            beliefs * np.exp(self.skip.T @ from_earlier + self.skip @ from_later)
        )

    def _along_mentions(
        self, beliefs: np.ndarray, first_mentions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return skip messages from earlier and later neighbours. Each word's mentions start at ``first_mentions``."""

        def shift_messages(values: np.ndarray, offset: int) -> np.ndarray:
            values = np.roll(values, offset, axis=1)
            values[:, first_mentions if offset > 0 else first_mentions - 1] = 0
            return values

        segment_ids = np.cumsum(np.bincount(first_mentions, minlength=beliefs.shape[1]))
        from_earlier = shift_messages(_running_max_beliefs(beliefs, segment_ids), 1)
        from_later = shift_messages(
            _running_max_beliefs(beliefs[:, ::-1], -segment_ids[::-1])[:, ::-1], -1
        )
        # A confident neighbour reinforces evidence from the opposite side. The cap keeps a mention from reinforcing itself.
        updated_beliefs = self._informed(beliefs, from_earlier, from_later)
        return (
            np.maximum(
                from_earlier, np.minimum(shift_messages(updated_beliefs, 1), from_later)
            ),
            np.maximum(
                from_later,
                np.minimum(shift_messages(updated_beliefs, -1), from_earlier),
            ),
        )

    def _gradients(self, graph: TokenGraph, labels: np.ndarray) -> list[np.ndarray]:
        """Return expected minus observed counts for each parameter matrix, approximating the marginals with beliefs."""
        beliefs = self._propagate(graph)
        observed = np.eye(len(self.chain), dtype=np.float32)[:, labels]
        errors = beliefs.tokens - observed
        indices = graph.features.ravel()
        n_feature_types = len(graph.features)
        weight_grads = [
            np.bincount(indices, np.tile(error, n_feature_types), len(self.weights))
            for error in errors
        ]

        edges = np.setdiff1d(
            np.arange(len(labels) - 1), graph.opens - 1, assume_unique=True
        )
        potential, (left, right) = np.exp(self.chain), (
            _normalise(end[:, edges]) for end in beliefs.chain_ends
        )
        expected = potential * (
            left / ((potential.T @ left) * right).sum(axis=0) @ right.T
        )

        from_earlier, from_later = beliefs.skip_ends
        skip_grad = (
            from_earlier @ errors[:, graph.later].T
            + errors[:, graph.earlier] @ from_later.T
        )
        skip_grad[0] = skip_grad[:, 0] = 0
        return [
            np.transpose(weight_grads),
            expected - observed[:, edges] @ observed[:, edges + 1].T,
            skip_grad,
        ]


def fit_crf(
    batches: Sequence[tuple[TokenGraph, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int = 6,
    learning_rate: float = 0.5,
    penalty: float = 0.1,
) -> SkipChainCrf:
    """Fit a CRF to batches of (graph, token labels) by maximising the L2-regularised likelihood with AdaGrad."""
    params = [
        np.zeros((size, n_labels), np.float32)
        for size in (n_features, n_labels, n_labels)
    ]
    params[-1][1:, 1:] = _INITIAL_SKIP_REWARD * np.eye(n_labels - 1)
    accumulators = [np.ones_like(param) for param in params]
    model = SkipChainCrf(*params)
    for graph, labels in [*batches] * epochs:
        for param, accumulator, gradient in zip(
            params, accumulators, model._gradients(graph, labels)
        ):
            # Without clipping, large early gradients would permanently suppress the learning rate of frequent features.
            clipped_grad = np.clip(gradient + penalty / len(batches) * param, -5, 5)
            accumulator += clipped_grad**2
            param -= learning_rate * clipped_grad / np.sqrt(accumulator)
    return model
