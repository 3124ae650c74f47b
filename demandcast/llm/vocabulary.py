"""Pieces of an existing subword vocabulary."""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import sentencepiece

# Marks the start of a word inside pieces.
SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Text pieces with their scores, and whether unknown characters fall back to bytes."""

    scores: dict[str, float]
    byte_fallback: bool

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a sentencepiece model; its control, unknown and byte pieces match no text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        text = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in text}, any(map(model.is_byte, ids)))

    def automaton(self, value=lambda piece, score: (len(piece), score)) -> ahocorasick.Automaton:
        """Aho-Corasick automaton over all pieces, giving ``value`` for each match."""
        found = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            found.add_word(piece, value(piece, score))
        if self.scores:
            found.make_automaton()
        return found

    def chunk_pattern(self) -> re.Pattern:
        """Cuts text where no piece can reach across, so that chunks can be tokenized alone.

        That is before a space mark after other characters, and around line breaks that
        no piece holds. A vocabulary with a piece across a space mark gets whole texts.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            return re.compile("(?s).+")
        if not self.byte_fallback:
            return re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        letters = set("".join(self.scores))
        breaks = "".join(re.escape(c) for c in "\t\n\v\f\r" if c not in letters)
        if not breaks:
            return re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        return re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|[{breaks}]")
