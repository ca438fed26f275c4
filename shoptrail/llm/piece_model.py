"""A SentencePiece model file, unigram or BPE, as arrays that tasks can search."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shoptrail.llm.arrays import factorize

# SentencePiece writes a space as this character. Here pieces and texts both use the plain space.
SPACE_MARK = "▁"
# By this much an unknown character scores below the worst piece of a unigram model.
_UNKNOWN_PENALTY = 10
# A user-defined piece of a unigram model scores this much for each byte after its first, and so above all others.
_USER_DEFINED_BONUS = 0.1


class BpePairValidator:
    """Tells which pieces can be neighbours in a BPE encoding.

    Two pieces can if encoding their joined text gives these two again, and the encoding of any text is the one
    sequence of pieces in which all neighbours can. To decide it, the merges that build the two pieces are replayed in
    order of score, to see whether a merge across the border would come first.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        shape = (self._size, max(map(len, ids)))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._left_end = np.zeros(shape, np.int32)
        self._right_end = np.zeros(shape, np.int32)
        self._left_end[:, 0] = self._right_end[:, 0] = np.arange(self._size)
        self.reachable = {}
        score_of = {text: float(scores[piece]) for text, piece in ids.items()}
        joins = {self._size**2: -np.inf}
        for text, piece in ids.items():
            if not all(character in ids for character in text):
                raise ValueError(
                    f"the piece {text!r} has a character that is no piece itself"
                )
            for cut in range(1, len(text)):
                if text[:cut] in ids and text[cut:] in ids:
                    joins[ids[text[:cut]] * self._size + ids[text[cut:]]] = score_of[
                        text
                    ]
            if self._record_merges(piece, list(text), ids, score_of):
                self.reachable[text] = piece
        self._pairs = np.array(sorted(joins))
        self._pair_scores = np.array(
            [joins[pair] for pair in self._pairs.tolist()], np.float32
        )

    def _record_merges(
        self,
        piece: int,
        parts: list[str],
        ids: dict[str, int],
        score_of: dict[str, float],
    ) -> bool:
        """Note the outer parts and the next score at each step; tell whether the merges arrive at the piece."""
        for step in range(len(parts)):
            self._left_end[piece, step], self._right_end[piece, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            options = [
                score_of.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best := max(options, default=-np.inf)) == -np.inf:
                break
            self._next_score[piece, step], at = best, options.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return len(parts) == 1

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, pairs = factorize(left * self._size + right)
        width = self._next_score.shape[1]
        left_step, right_step = (
            piece * width for piece in np.divmod(pairs.to_numpy(), self._size)
        )
        allowed = np.ones(len(pairs), bool)
        undecided = np.arange(len(pairs))
        while undecided.size:
            border = self._right_end.take(left_step).astype(
                np.int64
            ) * self._size + self._left_end.take(right_step)
            at = np.searchsorted(self._pairs, border)
            across = np.where(self._pairs[at] == border, self._pair_scores[at], -np.inf)
            in_left = self._next_score.take(left_step)
            in_right = self._next_score.take(right_step)
            # Of merges with equal scores, the leftmost comes first.
            crosses = (across > in_left) & (across >= in_right)
            left_first = in_left >= in_right
            allowed[undecided[crosses]] = False
            going = np.flatnonzero(~crosses & (np.maximum(in_left, in_right) > -np.inf))
            undecided = undecided[going]
            left_step = (left_step + left_first)[going]
            right_step = (right_step + ~left_first)[going]
        return allowed[codes]


class PieceModel:
    """What encoding and decoding need of a model. Arrays are indexed by piece id; `load_piece_model` fills them."""

    searchable: np.ndarray
    spellings: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    is_user_defined: np.ndarray
    merges: BpePairValidator | None
    unknown: int
    byte_pieces: np.ndarray | None
    surfaces: pa.Array
    opens_word: np.ndarray
    dummy_prefix: bool
    normaliser: SentencePieceProcessor | None

    def normalise(self, texts: pa.Array) -> pa.Array:
        """The texts as the model sees them. Rules beyond the leading space are applied by SentencePiece itself."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.normaliser is not None:
            texts = pa.array(
                [self.normaliser.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        elif self.dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")


def load_piece_model(path: str) -> PieceModel:
    """Read the ``.model`` file at ``path``, which only the submitting process needs to see."""
    content = Path(path).read_bytes()
    proto = ModelProto.FromString(content)
    kinds = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    rules = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models that put the space before a word are supported"
        )
    if any(piece.type == kinds.UNUSED for piece in proto.pieces):
        raise ValueError("models with unused pieces are not supported")

    ids = {}
    byte_ids = {}
    surfaces = []
    model = PieceModel()
    for number, piece in enumerate(proto.pieces):
        surface = b""
        if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
            text = piece.piece.replace(SPACE_MARK, " ")
            ids[text], surface = number, text.encode()
        elif piece.type == kinds.BYTE:
            surface = bytes.fromhex(piece.piece[3:-1])
            byte_ids[surface[0]] = number
        elif piece.type == kinds.UNKNOWN:
            model.unknown, surface = number, trainer.unk_surface.encode()
        surfaces.append(surface)

    model.is_user_defined = np.array(
        [piece.type == kinds.USER_DEFINED for piece in proto.pieces]
    )
    learned = {
        text: number
        for text, number in ids.items()
        if not model.is_user_defined[number]
    }
    bonuses = [_USER_DEFINED_BONUS * (len(surface) - 1) for surface in surfaces]
    model.scores = np.where(
        model.is_user_defined, bonuses, [piece.score for piece in proto.pieces]
    )
    model.scores[model.unknown] = (
        model.scores[list(learned.values())].min() - _UNKNOWN_PENALTY
    )
    model.merges = (
        BpePairValidator(learned, model.scores)
        if trainer.model_type == TrainerSpec.BPE
        else None
    )
    texts = sorted(
        [
            *(model.merges.reachable if model.merges else learned),
            *(ids.keys() - learned.keys()),
        ]
    )
    model.searchable = np.array([ids[text] for text in texts])
    model.spellings = np.array(texts).view(np.uint32).reshape(len(texts), -1)
    model.lengths = np.ones(len(surfaces), np.int64)
    model.lengths[model.searchable] = list(map(len, texts))
    model.byte_pieces = (
        np.array([byte_ids[byte] for byte in range(256)])
        if trainer.byte_fallback
        else None
    )
    model.surfaces = pa.array(surfaces, pa.large_binary())
    model.opens_word = np.array(
        [piece.piece.startswith(SPACE_MARK) for piece in proto.pieces]
    )
    model.dummy_prefix = rules.add_dummy_prefix
    has_rules = rules.precompiled_charsmap or rules.remove_extra_whitespaces
    model.normaliser = (
        SentencePieceProcessor(model_proto=content) if has_rules else None
    )
    if any(" " in text.lstrip(" ") for text in texts):
        raise ValueError("models whose pieces span several words are not supported")
    return model
