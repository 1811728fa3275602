"""A SentencePiece model as a lattice whose best path matches the tokenizer's segmentation.

The lattice has an edge for every occurrence of a piece, found by an Aho-Corasick automaton.

- Unigram: an edge's weight is its piece's log probability. Ties between paths to a position go to
  the longer last piece. Scores are added in double precision, where the sums are exact; the
  ``sentencepiece`` library rounds them, so it can break a near tie differently late in a long
  text.
- BPE: a segmentation matches the tokenizer's if and only if every adjacent pair, encoded alone,
  yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). An
  edge therefore has weight 0 after a compatible piece, and negative infinity after any other.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf
from os import PathLike
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from revtide.llm.shipping import ship_file, get_shipped_file
from revtide.llm.subwords.model_file import ModelSettings
from revtide.llm.words import Words

SPACE_MARK = "\u2581"
# Normalized text has no plain spaces, so the lattice uses one as the unknown-character sentinel.
UNKNOWN = " "
# SentencePiece scores an unknown character this far below its least likely piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 1 << 17


class PieceModel:
    def __init__(self, serialized: bytes):
        self.settings = ModelSettings.read(serialized)
        self.processor = processor = SentencePieceProcessor(model_proto=serialized)
        vocab = {
            processor.id_to_piece(token_id): token_id
            for token_id in range(len(processor))
        }
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        self.ids = {
            piece: token_id
            for piece, token_id in vocab.items()
            if not any(check(token_id) for check in special_checks)
        }
        self.byte_ids = {
            int(piece[1:-1], 16): token_id
            for piece, token_id in vocab.items()
            if processor.is_byte(token_id)
        }
        self.longest = max(map(len, self.ids))
        self._scores = {
            piece: processor.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self.splits_at_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids
        )

        alphabet = set().union(*self.ids)
        if not alphabet | {SPACE_MARK} <= self.ids.keys():
            raise ValueError(
                "the space mark and every character of a piece must be pieces too"
            )
        self._unknown = re.compile(f"[^{re.escape(''.join(alphabet))}]")
        self._automaton = ahocorasick.Automaton()
        weights = self._scores | {UNKNOWN: min(self._scores.values()) - UNKNOWN_PENALTY}
        for piece, score in weights.items():
            weight = 0.0 if self.settings.is_bpe else score
            self._automaton.add_word(piece, (piece, len(piece), weight))
        self._automaton.make_automaton()
        self.may_follow = lru_cache(MAX_CACHED_PAIRS)(self._may_follow)
        self._merges = lru_cache(len(weights))(self._merges_of)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, replacing spaces with ``SPACE_MARK``."""
        raw_texts = texts.to_pylist()
        if self.settings.rewrites_text:
            return pa.array(map(self.processor.normalize, raw_texts), pa.string())
        prefix = " " if self.settings.dummy_prefix else ""
        prefixed = pa.array((text and prefix + text for text in raw_texts), pa.string())
        return pc.replace_substring(prefixed, " ", SPACE_MARK)

    def words(self, normalized: pa.Array) -> Words:
        """Split before each run of space marks, unless a piece can span a word boundary."""
        if self.splits_at_words:
            normalized = pc.replace_substring(normalized, SPACE_MARK, f" {SPACE_MARK}")
            normalized = pc.replace_substring(normalized, f"{SPACE_MARK} ", SPACE_MARK)
        return Words.of_lists(pc.split_pattern(normalized, " "))

    def edges(self, text: str) -> Iterator[tuple[int, tuple[str, int, float]]]:
        """Yield (inclusive end, (piece, length, weight)) by end position, longest piece first."""
        return self._automaton.iter(self._unknown.sub(UNKNOWN, text))

    def best_paths(
        self, text: str, prev_piece: str = ""
    ) -> tuple[list[float], list[str]]:
        """Return the weight and last piece of the best (Viterbi) path for every prefix."""
        weights = [0.0] + [-inf] * len(text)
        last_pieces = [prev_piece] * (len(text) + 1)
        may_follow = self.may_follow
        for end, (piece, length, weight) in self.edges(text):
            end += 1
            weight += weights[end - length]
            if weight > weights[end] and may_follow(last_pieces[end - length], piece):
                weights[end], last_pieces[end] = weight, piece
        return weights, last_pieces

    def encode(self, text: str) -> list[int]:
        """Encode normalized text as token ids by backtracking along its best path."""
        _, last_pieces = self.best_paths(text)
        ids, end = [], len(text)
        while end:
            if last_pieces[end] == UNKNOWN:
                ids.extend(
                    reversed(self.unknown_ids(text[end - 1], last_pieces[end - 1]))
                )
            else:
                ids.append(self.ids[last_pieces[end]])
            end -= len(last_pieces[end])
        return ids[::-1]

    def unknown_ids(self, character: str, prev_piece: str) -> list[int]:
        """Encode an unknown character by byte fallback if available, else as one id per run."""
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in character.encode()]
        return [] if prev_piece == UNKNOWN else [self.processor.unk_id()]

    def after_unknown(self, text: str) -> str:
        """Strip any leading unknown characters that the preceding unknown token already covers."""
        if self.byte_ids:
            return text
        return text[len(text) - len(self._unknown.sub(UNKNOWN, text).lstrip(UNKNOWN)) :]

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Replay both pieces' BPE merges and check that no cross-boundary merge takes priority."""
        if not self.settings.is_bpe:
            return True
        left_merges = iter(self._merges(prev_piece or UNKNOWN))
        right_merges = iter(self._merges(piece))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_merges
        ), next(right_merges)
        get_score = self._scores.get
        while True:
            boundary_score = get_score(left_symbol + right_symbol, -inf)
            if left_score < boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_score, right_symbol, _ = next(right_merges)
            elif left_score > -inf:
                left_score, _, left_symbol = next(left_merges)
            else:
                return right_symbol == piece and left_symbol == (prev_piece or UNKNOWN)

    def _merges_of(self, text: str) -> list[tuple[float, str, str]]:
        """Run BPE: repeatedly merge the highest-scoring adjacent pair, the leftmost on a tie.

        Returns each merge's score, with the first and last symbols before that merge. A final
        entry, scored negative infinity, holds the first and last symbols after all merges.
        """
        symbols, merges = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            merges.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return merges
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def ship_model(spark: SparkSession, model_file: str | PathLike) -> str:
    """Distribute a model file to the executors and return its name for :func:`shipped_model`."""
    serialized = Path(model_file).read_bytes()
    ModelSettings.read(serialized)
    return ship_file(spark, serialized)


@lru_cache(maxsize=2)
def shipped_model(name: str) -> PieceModel:
    return PieceModel(get_shipped_file(name).read_bytes())
