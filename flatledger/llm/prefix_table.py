"""Linear-time byte-pair encoding (BPE) using a table of the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). Each prefix therefore has a unique last token:
the Aho-Corasick match ending there that is compatible with the last token of the preceding prefix.
The full tokenization is recovered by backtracking through the table.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 2**18
_NO_MERGE = -math.inf


class PrefixTable:
    """Tokenizer equivalent to BPE that merges the highest-scoring pair first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._stages = cache(self._merge_stages)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. Each out-of-vocabulary character becomes its own token."""
        last_tokens: list[str | None] = [None] * len(text)
        for end, piece in self._automaton.iter(text):
            if last_tokens[end] is None:
                prev_end = end - len(piece)
                if self._compatible(
                    last_tokens[prev_end] if prev_end >= 0 else None, piece
                ):
                    last_tokens[end] = piece
        tokens, end = [], len(text) - 1
        while end >= 0:
            tokens.append(last_tokens[end] or text[end])
            end -= len(tokens[-1])
        return tokens[::-1]

    def _merge_stages(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on ``piece`` and return (next merge score, first symbol, last symbol) per step."""
        symbols, stages = list(piece), []
        while True:
            scores = [self._scores.get(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
            best_score = max(scores, default=_NO_MERGE)
            stages.append((best_score, symbols[0], symbols[-1]))
            if best_score == _NO_MERGE:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, prev_token: str | None, piece: str) -> bool:
        """Check that BPE fully merges ``piece`` without crossing its boundary with ``prev_token``."""
        right_stages = self._stages(piece)
        if right_stages[-1][1] != piece:
            return False
        if prev_token is None:
            return True
        left_stages, i, j = self._stages(prev_token), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_stages[i],
                right_stages[j],
            )
            if left_score < self._scores.get(tail + head, _NO_MERGE) >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
