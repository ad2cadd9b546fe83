"""Counts that describe the quality of each text, computed for many texts at once."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tillroll.llm.text import Texts, hash_spans, mix, per_text, windows, word_spans


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


SYMBOLS = _flags(b"#*$%&|<>")
CAPITALS = _flags(bytes(range(65, 91)))
DIGITS = _flags(b"0123456789")
MARKS = _flags(b".,;:!?")
REPEAT_WINDOW = 5


class Measures:
    """Per-text counts; each is computed when first asked for. Empty texts count zero throughout."""

    def __init__(self, texts: Texts):
        self.texts = texts

    @cached_property
    def _words(self):
        return word_spans(self.texts)

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, *self._words[:2])

    def count(self, flags: np.ndarray) -> np.ndarray:
        return per_text(flags[self.texts.data], self.texts.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._words[2])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words: every byte of a word that does not continue a character."""
        starts, ends, bounds = self._words
        firsts = np.concatenate([[0], np.cumsum((self.texts.data & 0xC0) != 0x80)])
        return per_text(firsts[ends] - firsts[starts], bounds)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.count(CAPITALS)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and those of them equal to an earlier line, per text."""
        data, offsets = self.texts.data, self.texts.offsets
        breaks = np.flatnonzero(data == 10)
        starts = np.concatenate([offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, offsets[1:]])
        owner = np.concatenate([np.arange(len(self.texts)), np.searchsorted(offsets, breaks, "right") - 1])
        # In order of text and place; the end of a text closes its last line.
        order = np.lexsort((starts, owner))
        starts, owner = starts[order], owner[order]
        ends = np.sort(ends)
        with_word = np.searchsorted(self._words[0], ends) > np.searchsorted(self._words[0], starts)
        starts, ends, owner = starts[with_word], ends[with_word], owner[with_word]
        hashes = hash_spans(data, starts, ends) + mix(owner + 1)
        first = np.zeros(len(hashes), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        size = len(self.texts)
        return np.bincount(owner, minlength=size), np.bincount(owner[~first], minlength=size)

    @property
    def n_lines(self) -> np.ndarray:
        return self._lines[0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside runs of five words that the text holds at least twice."""
        bounds = self._words[2]
        hashes, run_bounds = windows(self._word_hashes, bounds, REPEAT_WINDOW)
        runs = np.diff(run_bounds)
        owner = np.repeat(np.arange(len(runs)), runs)
        _, group, sizes = np.unique(hashes + mix(owner + 1), return_inverse=True, return_counts=True)
        place = np.arange(len(hashes)) - run_bounds[owner] + bounds[owner]
        twice = place[sizes[group] > 1]
        change = np.zeros(int(bounds[-1]) + REPEAT_WINDOW + 1, np.int64)
        np.add.at(change, twice, 1)
        np.add.at(change, twice + REPEAT_WINDOW, -1)
        return per_text(np.cumsum(change)[:int(bounds[-1])] > 0, bounds)

    @cached_property
    def n_echo_words(self) -> np.ndarray:
        """Words equal to the word before them."""
        same = np.zeros(len(self._word_hashes), bool)
        same[1:] = self._word_hashes[1:] == self._word_hashes[:-1]
        bounds = self._words[2]
        same[bounds[:-1][self.n_words > 0]] = False
        return per_text(same, bounds)
