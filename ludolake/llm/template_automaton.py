"""Compile text templates into a single word-level automaton and match it against batches of texts.

The markup follows that of the SPDX license list:

* ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole, and may be nested.
* ``<<var;name="holder";words="1,12">>`` matches any 1 to 12 words. Without ``words``, it matches
  up to 20. Other attributes are ignored.

All other text is required. Case, whitespace and ASCII punctuation are ignored.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludolake.llm.words import (
    NOT_PUNCTUATION,
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
)

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_BOUNDS_PATTERN = re.compile(r'words="(\d+),(\d+)"')
_DEFAULT_WORD_BOUNDS = (0, 20)
_ANY_WORD = -1


class TemplateAutomaton:
    """A position automaton: each state is one word of a template, entered by reading that word."""

    def __init__(self, templates: Sequence[str]):
        self._vocabulary: dict[str, int] = {}
        self._states: list[tuple[int, int]] = []
        self._edges: list[tuple[int, int]] = []
        accepting = [
            state for item in enumerate(templates) for state in self._compile(*item)
        ]
        self._template, self._word = np.array(self._states, np.int64).reshape(-1, 2).T
        self._accepts = np.isin(np.arange(len(self._states)), accepting)
        # Edges from the start state are indexed by input word, and all others by source state.
        # One extra symbol represents all out-of-vocabulary words.
        self._symbols = len(self._vocabulary) + 1
        sorted_edges = sorted(
            (self._word[target] if source < 0 else self._symbols + source, target)
            for source, target in self._edges
        )
        sources, self._targets = np.array(sorted_edges, np.int64).reshape(-1, 2).T
        self._fanout = np.bincount(sources, minlength=self._symbols + len(self._states))
        self._first_edge = sizes_to_offsets(self._fanout)

    def find(self, words: TokenizedTexts) -> np.ndarray:
        """Return the template, start word and exclusive end word indices of every match.

        All partial matches advance in lockstep, one word per step, and never cross a text boundary.
        """
        vocabulary = pa.array(list(self._vocabulary), pa.string())
        symbols = (
            pc.index_in(words.spellings(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        start = np.flatnonzero(self._fanout[symbols])
        start, state = self._follow(start, symbols[start])
        matches, length = [np.zeros((0, 3), np.int64)], 1
        while len(start):
            accepted = self._accepts[state]
            matches.append(
                np.c_[
                    self._template[state[accepted]],
                    start[accepted],
                    start[accepted] + length,
                ]
            )
            has_next = (
                start + length
                < words.offsets[np.searchsorted(words.offsets, start, "right")]
            )
            start, state = self._follow(
                start[has_next], self._symbols + state[has_next]
            )
            is_match = (self._word[state] == symbols[start + length]) | (
                self._word[state] == _ANY_WORD
            )
            partial_matches = np.unique(
                start[is_match] * len(self._word) + state[is_match]
            )
            start, state = np.divmod(partial_matches, len(self._word))
            length += 1
        return np.concatenate(matches)

    def _follow(
        self, starts: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        fanout = self._fanout[sources]
        return (
            np.repeat(starts, fanout),
            self._targets[concat_ranges(self._first_edge[sources], fanout)],
        )

    def _compile(self, template_id: int, markup: str) -> set[int]:
        """Add a template's states and return the accepting ones.

        ``frontier`` holds the states in which the markup parsed so far can end; -1 is the start.
        """
        frontier, optional_stack = {-1}, []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                for word in (
                    TokenizedTexts(pa.array([part]), NOT_PUNCTUATION)
                    .spellings()
                    .to_pylist()
                ):
                    symbol = self._vocabulary.setdefault(word, len(self._vocabulary))
                    frontier = self._add_state(template_id, symbol, frontier)
            elif part.startswith("beginOptional"):
                optional_stack.append(frontier)
            elif part == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif part.startswith("var"):
                frontier = self._add_replaceable(template_id, part, frontier)
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template")
        if optional_stack or -1 in frontier:
            raise ValueError(
                "A template needs mandatory words, and an end to each optional region"
            )
        return frontier

    def _add_replaceable(
        self, template_id: int, tag: str, frontier: set[int]
    ) -> set[int]:
        """Add the wildcard states for a ``var`` tag and return its exit states.

        A match begins at a literal word, so a variable before the first literal consumes no words.
        """
        bounds = _WORD_BOUNDS_PATTERN.search(tag)
        min_words, max_words = (
            map(int, bounds.groups()) if bounds else _DEFAULT_WORD_BOUNDS
        )
        exit_states = frontier if min_words == 0 else frontier & {-1}
        frontier = frontier - {-1}
        for count in range(1, max_words + 1):
            frontier = self._add_state(template_id, _ANY_WORD, frontier)
            exit_states = exit_states | frontier if count >= min_words else exit_states
        return exit_states

    def _add_state(self, template_id: int, symbol: int, sources: set[int]) -> set[int]:
        self._edges += [(source, len(self._states)) for source in sources]
        self._states.append((template_id, symbol))
        return {len(self._states) - 1}
