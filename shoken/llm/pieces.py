"""Pieces of a SentencePiece model and their unigram scores."""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

UNIT = 1e-6  # scores are whole multiples of this, so that sums are exact and ties are ties
UNUSABLE = -1e8  # models give pieces that must not be chosen a score far below this


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Pieces:
    """`scores` maps each piece (with plain spaces) to its log-probability (in UNITs) and id.

    Characters outside the vocabulary are written as one byte piece per UTF-8 byte.
    """

    scores: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]
    byte_score: int
    longest: int
    split: str

    def segments(self, text: str) -> list[str]:
        """Parts of the text that no piece crosses; their best segmentations are independent."""
        return re.findall(self.split, " " + text)


def load_pieces(path: str) -> Pieces:
    """Read a model file. A file of merge ranks gets log-probabilities by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
              and model.get_score(i) > UNUSABLE]
    ranked = all(model.get_score(i).is_integer() for i in usable)
    scores = {model.id_to_piece(i).replace("▁", " "): (round((-math.log(2 - model.get_score(i)) if ranked else model.get_score(i)) / UNIT), i)
              for i in usable}
    if any(re.search(r"[^ ] |\n", p) for p in scores):
        split = r"(?s).+"
    elif any(p.startswith("  ") for p in scores):
        split = r" *[^ \n]+| +|\n"
    else:
        split = r" ?[^ \n]+|[ \n]"
    return Pieces(scores, tuple(byte_ids[f"<0x{b:02X}>"] for b in range(256)), min(s for s, _ in scores.values()) - round(10 / UNIT),
                  max(map(len, scores)), split)
