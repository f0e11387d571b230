"""Load a SentencePiece BPE model into the arrays used for encoding and decoding."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lurescope.llm.pair_merging import MergeTable

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_NORMALIZATION_TEST_TEXT = "  \N{LATIN SMALL LIGATURE FI}\N{FULLWIDTH LATIN CAPITAL LETTER A}  e\N{COMBINING ACUTE ACCENT}\tZ "


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary that is serialized with the tasks, so only the driver needs the model file.

    A *symbol* is a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
    ``surfaces`` holds the decoded bytes of every id, followed by the variants used at the start of a text.
    """

    size: int
    begin_id: int
    end_id: int
    character_ids: dict[int, int]
    byte_ids: np.ndarray
    is_control: np.ndarray
    surfaces: pa.Array
    merges: MergeTable

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no normalization other than a prefix space.

        Raises ``ValueError`` for any other model, since the ids would differ from the reference library's.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(len(processor))
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        pieces = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if reason := _find_unsupported_reason(processor, pieces, byte_ids):
            raise ValueError(f"{path} is not supported: {reason}")

        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        special_surfaces[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        non_leading = special_surfaces | {
            piece_id: piece.encode() for piece, piece_id in pieces.items()
        }
        leading = special_surfaces | {
            piece_id: piece.removeprefix(" ").encode()
            for piece, piece_id in pieces.items()
        }
        return cls(
            size=len(ids),
            begin_id=processor.bos_id(),
            end_id=processor.eos_id(),
            character_ids={
                ord(piece): piece_id
                for piece, piece_id in pieces.items()
                if len(piece) == 1
            },
            byte_ids=np.array(byte_ids, np.int32),
            is_control=np.array([processor.is_control(piece_id) for piece_id in ids]),
            surfaces=pa.array(
                [
                    surfaces.get(piece_id, b"")
                    for surfaces in (non_leading, leading)
                    for piece_id in ids
                ]
            ),
            merges=_build_merge_table(processor, pieces),
        )

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its initial symbol, before any merges."""
        symbols = np.arange(self.size, self.size + sys.maxunicode + 1, dtype=np.int32)
        symbols[list(self.character_ids)] = list(self.character_ids.values())
        return symbols[code_points]


def _build_merge_table(
    processor: SentencePieceProcessor, pieces: dict[str, int]
) -> MergeTable:
    """Build a merge rule for every symbol pair that concatenates to a piece. Higher scores merge first."""
    vocab_size = len(processor)
    symbols = {
        character: vocab_size + ord(character)
        for piece in pieces
        for character in piece
    } | pieces
    _, ranks = np.unique(
        [-processor.get_score(piece_id) for piece_id in range(vocab_size)],
        return_inverse=True,
    )
    return MergeTable.of(
        {
            (symbols[piece[:split_point]], symbols[piece[split_point:]]): (
                int(ranks[piece_id]),
                piece_id,
            )
            for piece, piece_id in pieces.items()
            for split_point in range(1, len(piece))
            if piece[:split_point] in symbols and piece[split_point:] in symbols
        }
    )


def _find_unsupported_reason(
    processor: SentencePieceProcessor, pieces: dict[str, int], byte_ids: list[int]
) -> str | None:
    if _is_unigram(processor):
        return "it is a unigram model"
    if not all(map(processor.is_byte, byte_ids)):
        return "it has no byte fallback"
    if processor.normalize(
        _NORMALIZATION_TEST_TEXT
    ) != f" {_NORMALIZATION_TEST_TEXT}".replace(" ", SPACE_MARK):
        return "it normalises texts in another way"
    if any(re.search("[^ ] ", piece) for piece in pieces):
        return "some of its pieces span words"
    # Training assigns a score of 0 only to the first merge and to every user-defined piece.
    if sum(processor.get_score(piece_id) == 0 for piece_id in pieces.values()) > 1:
        return "it has user-defined pieces"
    if any(map(processor.is_unused, pieces.values())):
        return "it has unused pieces"
    return None


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
