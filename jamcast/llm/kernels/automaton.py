"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Construction starts from a single state with a self-loop for every base symbol. Each merge
``(u, v)`` then adds a transition ``uv`` wherever ``u`` could be followed by ``v``, and redirects
``u`` to a new state with no transition on ``v`` (Berglund, Martens and van der Merwe,
"Constructing a BPE tokenization DFA", 2024).

All transitions on a token lead to the same state, so a state is identified by its incoming token.
States allow nearly every token, so the transition table stores only the missing ranges.
"""

from __future__ import annotations

import itertools
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd

from jamcast.llm.kernels.ragged import lengths_to_offsets, concat_ranges

NO_TRANSITION = -1


class MergeAutomaton:
    """A tokenization DFA built from a list of BPE merges.

    Token ids are assigned in order: first the ``n_symbols`` base symbols, then one per merge.
    Each merge is a pair of earlier token ids.
    """

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]) -> None:
        self.n_symbols = n_symbols
        self.n_tokens = n_symbols + len(merges)
        columns, subtree_ends = _assign_table_columns(n_symbols, merges)
        token_symbols: list[tuple[int, ...] | None] = [
            (symbol,) for symbol in range(n_symbols)
        ]
        missing_ranges = [array("I") for _ in range(n_symbols)]
        for token, (left, right) in enumerate(merges, n_symbols):
            has_transition = bisect_right(missing_ranges[left], columns[right]) % 2 == 0
            if has_transition and token_symbols[left] and token_symbols[right]:
                token_symbols.append(token_symbols[left] + token_symbols[right])
                missing_ranges.append(missing_ranges[right][:])
                _add_range(missing_ranges[left], columns[right], subtree_ends[right])
            else:
                token_symbols.append(None)
                missing_ranges.append(array("I"))
            subtree_ends[left] = columns[token]

        self.columns = np.array(columns)
        self.lengths = np.array([len(symbols or ()) for symbols in token_symbols])
        self.cell_type = np.min_scalar_type((self.n_tokens + 1) ** 2)
        row_offsets = np.arange(self.n_tokens, dtype=self.cell_type) * (
            self.n_tokens + 1
        )
        self.gaps = np.fromiter(
            itertools.chain.from_iterable(missing_ranges), self.cell_type
        )
        self.gaps += np.repeat(row_offsets, [len(bounds) for bounds in missing_ranges])
        self._index_spellings(token_symbols)

    @property
    def start(self) -> int:
        """The start state for each word."""
        return self.n_tokens

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has a transition on the corresponding token."""
        cells = (states * (self.n_tokens + 1) + self.columns[tokens]).astype(
            self.cell_type
        )
        codes, unique_cells = pd.factorize(cells)
        return (np.searchsorted(self.gaps, unique_cells, "right") % 2 == 0)[codes]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unique accepted tokenization, as flat tokens and per-word offsets.

        The search is vectorized across words. It tries matching tokens longest first and
        backtracks when none is allowed. No position is entered twice, so it runs in linear time.
        """
        longest_matches = self._longest_matches(symbols, offsets)
        # Each word has its own token stack, whose first slot holds the start state.
        stack_bases = offsets[:-1] + np.arange(len(offsets) - 1)
        stack = np.full(len(symbols) + len(stack_bases), self.start)
        n_tokens = np.zeros(len(stack_bases), np.int64)
        words = np.flatnonzero(np.diff(offsets))
        pos, top = offsets[words], stack_bases[words]
        candidates = longest_matches[pos]
        while len(words):
            accepted = np.flatnonzero(self.has_arc(stack[top], candidates))
            top[accepted] += 1
            stack[top[accepted]] = candidates[accepted]
            pos[accepted] += self.lengths[candidates[accepted]]
            candidates = self.shorter[candidates]
            candidates[accepted] = longest_matches[pos[accepted]]
            exhausted = np.flatnonzero(candidates == NO_TRANSITION)
            while len(exhausted):
                popped = stack[top[exhausted]]
                top[exhausted] -= 1
                pos[exhausted] -= self.lengths[popped]
                candidates[exhausted] = self.shorter[popped]
                exhausted = exhausted[candidates[exhausted] == NO_TRANSITION]
            if (done := pos == offsets[words + 1]).any():
                n_tokens[words[done]] = top[done] - stack_bases[words[done]]
                active = np.flatnonzero(~done)
                words = words[active]
                pos = pos[active]
                top = top[active]
                candidates = candidates[active]
        return stack[concat_ranges(stack_bases + 1, n_tokens)], lengths_to_offsets(
            n_tokens
        )

    def _index_spellings(self, token_symbols: Sequence[tuple[int, ...] | None]) -> None:
        """Build a trie of the tokens' symbol sequences. Edge ``i`` leads to node ``i + 1``."""
        edges: dict[int, int] = {}
        node_to_token = {}
        for token, symbols in enumerate(token_symbols):
            node = 0
            for symbol in symbols or ():
                node = edges.setdefault(node * self.n_symbols + symbol, len(edges) + 1)
            node_to_token[node] = token
        longest_prefixes = [NO_TRANSITION]
        self.shorter = np.full(self.n_tokens, NO_TRANSITION)
        for edge, node in edges.items():
            prefix_token = longest_prefixes[edge // self.n_symbols]
            longest_prefixes.append(node_to_token.get(node, prefix_token))
            if node in node_to_token:
                self.shorter[node_to_token[node]] = prefix_token
        self.edges = pd.Index(np.fromiter(edges, np.int64))
        self.deepest = np.array(longest_prefixes)

    def _longest_matches(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest matching token at each position, within word boundaries."""
        matches = np.zeros(len(symbols) + 1, np.int64)
        is_inside_word = np.ones(len(symbols) + 1, bool)
        is_inside_word[offsets] = False
        pos = np.arange(len(symbols))
        nodes = symbols.astype(np.int64) + 1
        for depth in itertools.count(1):
            matches[pos] = self.deepest[nodes]
            if not len(active := np.flatnonzero(is_inside_word[pos + depth])):
                return matches
            pos = pos[active]
            nodes = (
                self.edges.get_indexer(
                    nodes[active] * self.n_symbols + symbols[pos + depth]
                )
                + 1
            )
            active = np.flatnonzero(nodes)
            pos, nodes = pos[active], nodes[active]


def _assign_table_columns(
    n_symbols: int, merges: Sequence[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's transition table column and the exclusive end column of its subtree.

    A token is followed by its subtree: the tokens that extend it to the right, latest merge first.
    Removing a transition from a state also rules out the tokens later built on it, and this
    ordering keeps them in one contiguous range.
    """
    subtree_sizes = [1] * (n_symbols + len(merges))
    for token in reversed(range(n_symbols, len(subtree_sizes))):
        subtree_sizes[merges[token - n_symbols][0]] += subtree_sizes[token]
    subtree_ends = list(itertools.accumulate(subtree_sizes[:n_symbols]))
    free_ends = subtree_ends[:]
    for token, (left, _) in enumerate(merges, n_symbols):
        subtree_ends.append(free_ends[left])
        free_ends.append(free_ends[left])
        free_ends[left] -= subtree_sizes[token]
    return [end - size for end, size in zip(subtree_ends, subtree_sizes)], subtree_ends


def _add_range(bounds: array, start: int, end: int) -> None:
    """Merge a range in place into sorted, disjoint ranges stored as ``start, end, start, ...``."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    bounds[lo:hi] = array("I", [start] * (lo % 2 == 0) + [end] * (hi % 2 == 0))
