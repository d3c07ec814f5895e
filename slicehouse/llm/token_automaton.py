"""A deterministic finite automaton that accepts exactly the byte-pair encoding tokenizations.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state
with a self-loop for each symbol. Each merge of u and v, in order, then adds:

* a transition uv alongside every path u, v;
* a copy of the state after u, without the transition v, as the new target of all transitions u.

Transitions with the same label share a target state, so the table stores one target per token.
States allow nearly all tokens, so they store only the forbidden ones. Forbidding v also forbids all
tokens that later merges build by extending v to the right. Tokens are numbered so that these form
a contiguous range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

NO_TOKEN = -1


class TokenAutomaton(NamedTuple):
    """A BPE automaton. Tokens below `alphabet` are base symbols; merge n creates `alphabet + n`.

    `places` holds each token's preorder index. A state's `gaps` are the sorted starts and ends of
    the index ranges it has no transition for. `spelling` is a trie for finding the tokens that
    match a prefix of a symbol sequence.
    """

    alphabet: int
    targets: list[int]
    places: list[int]
    gaps: list[array]
    lengths: list[int]
    spelling: dict[int, int]
    longest: list[int]
    shorter: list[int]

    @classmethod
    def compile(
        cls, alphabet_size: int, merges: Sequence[tuple[int, int]]
    ) -> TokenAutomaton:
        """Build the automaton for `merges`, each of which joins two earlier tokens."""
        preorder, range_ends = _compute_preorder_ranges(alphabet_size, merges)
        targets = [0] * alphabet_size
        forbidden_ranges = [array("i")]
        token_symbols: list[tuple[int, ...]] = [
            (symbol,) for symbol in range(alphabet_size)
        ]
        for token, (left, right) in enumerate(merges, start=alphabet_size):
            new_range = array("i", (preorder[right], range_ends[right]))
            range_ends[left] = preorder[token]
            targets.append(targets[right])
            state_ranges = forbidden_ranges[targets[left]]
            insert_at = bisect_right(state_ranges, preorder[right])
            if insert_at % 2 or not token_symbols[left] or not token_symbols[right]:
                # This pair is never adjacent after earlier merges, so the token gets no transition.
                token_symbols.append(())
                continue
            token_symbols.append(token_symbols[left] + token_symbols[right])
            targets[left] = len(forbidden_ranges)
            forbidden_ranges.append(
                state_ranges[:insert_at] + new_range + state_ranges[insert_at:]
            )

        reachable = {state: index for index, state in enumerate(sorted({0, *targets}))}
        return cls(
            alphabet_size,
            [reachable[state] for state in targets],
            preorder,
            [forbidden_ranges[state] for state in reachable],
            [len(symbols) for symbols in token_symbols],
            *_build_trie(alphabet_size, token_symbols),
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether `tokens` is the canonical BPE encoding of the word it decodes to."""
        states = [0, *(self.targets[token] for token in tokens)]
        return all(
            self.lengths[token]
            and bisect_right(self.gaps[state], self.places[token]) % 2 == 0
            for state, token in zip(states, tokens)
        )

    def encode(self, symbols: Sequence[int]) -> list[int]:
        """Encode a word as the tokens on its unique path through the automaton.

        Tries the longest match first and backtracks on failure. Only one path can reach each
        position in the word, so no position is visited twice and the running time is linear.
        """
        (
            alphabet_size,
            targets,
            preorder,
            forbidden_ranges,
            lengths,
            trie,
            longest_match,
            prefix_tokens,
        ) = self
        path, position, n_symbols = [], 0, len(symbols)
        while position < n_symbols:
            node, lookahead = 0, position
            while lookahead < n_symbols and (
                child := trie.get(node * alphabet_size + symbols[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            token = longest_match[node]
            while path:
                if token == NO_TOKEN:
                    token = path.pop()
                    position -= lengths[token]
                elif (
                    bisect_right(forbidden_ranges[targets[path[-1]]], preorder[token])
                    % 2
                    == 0
                ):
                    break
                token = prefix_tokens[token]
            path.append(token)
            position += lengths[token]
        return path


def _compute_preorder_ranges(
    alphabet_size: int, merges: Sequence[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's preorder index and the end of its subtree range.

    A range covers the token itself, followed by its right extensions, latest merge first.
    """
    indexed_merges = list(enumerate(merges, start=alphabet_size))
    subtree_sizes = [1] * (alphabet_size + len(merges))
    for token, (left, _) in reversed(indexed_merges):
        subtree_sizes[left] += subtree_sizes[token]

    ends = []
    for symbol in range(alphabet_size):
        ends.append(subtree_sizes[symbol] + (ends[-1] if ends else 0))
    next_child_ends = list(ends)
    for token, (left, _) in indexed_merges:
        ends.append(next_child_ends[left])
        next_child_ends.append(next_child_ends[left])
        next_child_ends[left] -= subtree_sizes[token]
    return [end - size for end, size in zip(ends, subtree_sizes)], ends


def _build_trie(
    alphabet_size: int, token_symbols: Sequence[tuple[int, ...]]
) -> tuple[dict[int, int], list[int], list[int]]:
    """Return the transitions, each node's longest match and each token's longest proper prefix."""
    transitions = {}
    longest_match = [NO_TOKEN]
    prefix_tokens = [NO_TOKEN] * len(token_symbols)
    valid_tokens = (token for token, symbols in enumerate(token_symbols) if symbols)
    for token in sorted(valid_tokens, key=lambda token: len(token_symbols[token])):
        node = 0
        for symbol in token_symbols[token]:
            child = transitions.setdefault(
                node * alphabet_size + symbol, len(longest_match)
            )
            if child == len(longest_match):
                longest_match.append(longest_match[node])
            node = child
        prefix_tokens[token], longest_match[node] = longest_match[node], token
    return transitions, longest_match, prefix_tokens
