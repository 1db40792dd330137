"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The model follows Lafferty et al., "Conditional Random Fields" (2001). With binary tags, the score
of a tag sequence reduces to the unary scores of its positive tokens plus a transition weight,
``coupling``, for each adjacent positive pair. Each forward or backward message reduces to a scalar:
the odds of the positive tag.
"""

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.fitting import minimise

FEATURE_BITS = 21
STEM_LENGTHS = (4, 5, 6)
ENDING_LENGTH = 4
# Feature values, in order: the word, its prefixes, its suffix, and the previous and next words.
FEATURE_VALUES = np.array([1.0, *[1.0 for _ in STEM_LENGTHS], 0.5, 0.25, 0.25])
_BIAS_VALUE = 0.25
_LOG_ODDS_LIMIT = 100
# Message passing starts in parallel at this token interval. It affects only performance.
_SEGMENT_LENGTH = 128

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Chains:
    """Token sequences as spans of ``symbols``. ``is_first`` marks each sequence's first token."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_first: np.ndarray

    def features(self) -> np.ndarray:
        """Return every token's hashed feature indices, one row per ``FEATURE_VALUES`` entry."""
        size = len(self.symbols)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(size, _BASE, np.uint64)) * self.symbols,
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(size, _INVERSE_BASE, np.uint64))

        def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

        word_hashes = hash_spans(self.starts, self.ends)
        stem_ends = [
            np.minimum(self.starts + length, self.ends) for length in STEM_LENGTHS
        ]
        hashes = np.stack(
            [
                word_hashes,
                *[hash_spans(self.starts, ends) for ends in stem_ends],
                hash_spans(
                    np.maximum(self.ends - ENDING_LENGTH, self.starts), self.ends
                ),
                np.roll(word_hashes, 1) * ~self.is_first,
                np.roll(word_hashes * ~self.is_first, -1),
            ]
        )
        hashes += np.arange(len(hashes), dtype=np.uint64)[:, None] << 32
        hashes ^= hashes >> 29
        hashes *= np.uint64(_BASE)
        return (hashes >> 64 - FEATURE_BITS).view(np.int64)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF model. Its size is fixed by ``FEATURE_BITS``."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls, chains: Chains, tags: np.ndarray, l2_penalty: float = 0.05
    ) -> "Tagger":
        """Fit by L2-regularised maximum likelihood. With no positive tags, predict none."""
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        if not tags.any():
            return cls(weights, -_LOG_ODDS_LIMIT, 0.0)
        features = chains.features()
        is_used = np.bincount(features.ravel(), minlength=len(weights)) > 0
        features, num_used = (np.cumsum(is_used) - 1)[features], is_used.sum()
        pair_ends = np.flatnonzero(~chains.is_first)
        observed_pairs = (tags[pair_ends] & tags[pair_ends - 1]).sum()

        def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias, coupling = params[-2:]
            scores = FEATURE_VALUES @ params.take(features) + bias * _BIAS_VALUE
            unary, forward, backward = forward_backward(
                scores, coupling, chains.is_first
            )
            forward_odds = unary * forward
            backward_odds = unary * backward
            residuals = _odds_to_probability(forward_odds * backward) - tags
            left_odds = forward_odds[pair_ends - 1]
            right_odds = backward_odds[pair_ends]
            pair_odds = left_odds * right_odds * np.exp(coupling)
            expected_pairs = (
                pair_odds / (1 + left_odds + right_odds + pair_odds)
            ).sum()
            feature_grad = FEATURE_VALUES @ [
                np.bincount(row, residuals, num_used) for row in features
            ]
            nll = (
                np.log1p(forward_odds).sum()
                - np.log(unary[tags]).sum()
                - coupling * observed_pairs
            )
            shared_grad = [
                residuals.sum() * _BIAS_VALUE,
                expected_pairs - observed_pairs,
            ]
            return (
                nll + l2_penalty / 2 * (params @ params),
                np.append(feature_grad, shared_grad) + l2_penalty * params,
            )

        fitted = minimise(loss_fn, num_used + 2, tolerance=1e-3)
        weights[is_used] = fitted[:-2]
        return cls(weights, fitted[-2] * _BIAS_VALUE, fitted[-1])

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each token's marginal probability of the positive tag, given its sequence."""
        scores = np.full(len(chains.starts), float(self.bias))
        for value, feature_ids in zip(FEATURE_VALUES, chains.features()):
            scores += value * self.weights.take(feature_ids)
        unary, forward, backward = forward_backward(
            scores, self.coupling, chains.is_first
        )
        return _odds_to_probability(unary * forward * backward)


def forward_backward(
    scores: np.ndarray, coupling: float, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unary potential, forward message and backward message, all as odds."""
    unary = np.exp(scores.clip(-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT))
    expm1_coupling = np.expm1(coupling)
    backward = _forward_messages(
        unary[::-1], expm1_coupling, np.roll(is_first, -1)[::-1]
    )[::-1]
    return unary, _forward_messages(unary, expm1_coupling, is_first), backward


def _forward_messages(
    unary: np.ndarray, expm1_coupling: float, is_first: np.ndarray
) -> np.ndarray:
    """Compute each token's forward message from all preceding tokens in its sequence.

    To reduce iterations on long sequences, propagation also starts at each segment boundary from
    an initial guess. The pass from the preceding segment overwrites those provisional messages
    until it computes an identical value, so the final result is exact.
    """
    has_next = np.append(~is_first[1:], False)
    messages = np.where(is_first, 1.0, np.nan)
    messages[::_SEGMENT_LENGTH] = 1.0
    frontier = np.flatnonzero(messages == 1.0)
    while len(frontier := frontier[has_next[frontier]]):
        updates = 1 + expm1_coupling * _odds_to_probability(
            unary[frontier] * messages[frontier]
        )
        targets = frontier + 1
        frontier = targets[updates != messages[targets]]
        messages[targets] = updates
    return messages


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)
