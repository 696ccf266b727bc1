import random
import struct

import pytest
import sentencepiece
from tallybook.llm.merge_scores import compute_merge_scores
from tests.llm.corpus import column


def build_unigram_model_file(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model protobuf containing <unk> and the given pieces."""

    def encode_piece(text, score, piece_type):
        fields = (
            b"\n"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return b"\n" + bytes([len(fields) + 2]) + fields + bytes([0x18, piece_type])

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


def test_piece_score_sums_its_merge_scores():
    scores = compute_merge_scores(
        {"a": -9, "b": -9, "bb": -2, "ab": -1, "abb": -3, "<mask>": 0}
    )
    assert scores == pytest.approx([0, 0, 2**-2.5, 1, 1 + 3**-2.5, 6])
