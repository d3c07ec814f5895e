"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Counts are smoothed with a hierarchical Dirichlet prior (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + s P(w | h without its first word)) / (c(h) + s)

Each history is a state, and each observed n-gram is an arc with that probability. For an unseen
n-gram this reduces to the lower-order probability times s / (c(h) + s), the failure arc's weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from slicehouse.llm.hashing import combine_hashes, positions_in_sequences, hash_words

# Marks the start and end of every text. It cannot collide with a word.
BOUNDARY_TOKEN = b" "
ROOT_STATE = 0


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order, sorted by `prefix` and then by their last `word`.

    `prefix` and `suffix` are indices into the (n-1)-grams. `counts` are occurrences in the
    training texts, and `keys` are hashes that are the same wherever an n-gram occurs.
    """

    keys: np.ndarray
    counts: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    word: np.ndarray


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as concatenated token ids, including boundary tokens, and their n-grams by order."""

    tokens: np.ndarray
    lengths: np.ndarray
    grams: list[NGrams]

    @classmethod
    def of(
        cls, texts: Sequence[bytes], is_training: np.ndarray, order: int
    ) -> TokenizedTexts:
        """Split one or more texts into lower-case words, and count n-grams up to `order`."""
        hashes, lengths = hash_words(
            [BOUNDARY_TOKEN, *text.lower().split(), BOUNDARY_TOKEN] for text in texts
        )
        positions = positions_in_sequences(lengths)
        count_mask = np.repeat(is_training, lengths) & (positions > 0)

        vocab, tokens = np.unique(hashes, return_inverse=True)
        zeros = np.zeros(len(vocab), np.int64)
        counts = np.bincount(tokens[count_mask], minlength=len(vocab))
        ngrams = [NGrams(vocab, counts, zeros, zeros, np.arange(len(vocab)))]
        ngram_ids = tokens
        for history_len in range(1, order):
            ends = np.flatnonzero(positions >= history_len)
            pairs = ngram_ids[ends - 1] * len(vocab) + tokens[ends]
            pairs, pair_ids = np.unique(pairs, return_inverse=True)
            prefix, word = np.divmod(pairs, len(vocab))
            suffix = np.empty_like(prefix)
            suffix[pair_ids] = ngram_ids[ends]
            keys = combine_hashes(ngrams[-1].keys[prefix], vocab[word])
            counts = np.bincount(pair_ids[count_mask[ends]], minlength=len(pairs))
            ngrams.append(NGrams(keys, counts, prefix, suffix, word))
            ngram_ids = np.zeros_like(tokens)
            ngram_ids[ends] = pair_ids
        return cls(tokens, lengths, ngrams)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's opening boundary token."""
        return np.cumsum(self.lengths) - self.lengths

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values` over each text's words and closing boundary token."""
        values = word_values[self.tokens]
        values[self.starts] = 0
        return np.add.reduceat(values, self.starts)


@dataclass(frozen=True)
class BackoffAutomaton:
    """Sorted `arcs`, encoded as `source state * alphabet + word`, and one failure arc per state.

    Weights are base-10 logarithms. The root has an arc for every word, so it never backs off.
    """

    alphabet: int
    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams: list[NGrams],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: float,
    ) -> BackoffAutomaton:
        """Build the part of the model that covers `ngrams` from their corpus-wide `counts`."""
        vocab_size = len(unigram_probs)
        arcs = []
        failure_arcs = [([ROOT_STATE], [0.0])]
        states = targets = np.array([ROOT_STATE])
        probs, next_state = unigram_probs, ROOT_STATE + 1
        for history_len, (level, level_counts) in enumerate(zip(ngrams, counts)):
            if history_len:
                prior = smoothing * probs[level.suffix]
                probs = (level_counts + prior) / (
                    counts[history_len - 1][level.prefix] + smoothing
                )
            sources = states[level.prefix]
            targets = targets[level.suffix]
            if history_len + 1 < len(ngrams):
                failure_arcs.append(
                    (
                        states[level.suffix],
                        np.log10(smoothing / (level_counts + smoothing)),
                    )
                )
                states = next_state + np.arange(len(level_counts))
                next_state += len(level_counts)
                targets = np.where(level_counts > 0, states, targets)
            has_arc = (level_counts > 0) | (history_len == 0)
            arc_keys = sources[has_arc] * vocab_size + level.word[has_arc]
            arcs.append((arc_keys, targets[has_arc], np.log10(probs[has_arc])))
        return cls(vocab_size, *map(np.concatenate, (*zip(*arcs), *zip(*failure_arcs))))

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off as needed, and return new states and weights."""
        arc_keys = states * self.alphabet + words
        arc_indices = np.minimum(self.arcs.searchsorted(arc_keys), len(self.arcs) - 1)
        targets = self.targets[arc_indices]
        weights = self.weights[arc_indices]
        unmatched = np.flatnonzero(self.arcs[arc_indices] != arc_keys)
        if len(unmatched):
            failed_states = states[unmatched]
            targets[unmatched], suffix_weights = self.step(
                self.failure_targets[failed_states], words[unmatched]
            )
            weights[unmatched] = self.failure_weights[failed_states] + suffix_weights
        return targets, weights

    def score(self, texts: TokenizedTexts) -> np.ndarray:
        """Return each text's log probability in one left-to-right pass, vectorized across texts."""
        longest_first = np.argsort(-texts.lengths)
        starts = texts.starts[longest_first]
        lengths = texts.lengths[longest_first]
        states, _ = self.step(np.full(len(starts), ROOT_STATE), texts.tokens[starts])
        scores = np.zeros(len(starts))
        active_counts = np.searchsorted(-lengths, -np.arange(1, lengths[0]))
        for position, count in enumerate(active_counts.tolist(), start=1):
            states, weights = self.step(
                states[:count], texts.tokens[starts[:count] + position]
            )
            scores[:count] += weights
        return scores[np.argsort(longest_first)]
