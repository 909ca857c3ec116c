"""Readers for public tokenizer vocabulary files. The files are only needed on the driver."""

import base64
import json
import math
import os
from pathlib import Path

import sentencepiece

_SPACE_MARK = "▁"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file, which has one base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def read_tokenizer_ranks(path: str) -> dict[bytes, int]:
    """Read plain byte-level BPE ranks from a `tokenizers` JSON file, excluding special tokens."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if (
        not is_plain_byte_level
        or alters_text
        or not all(token["special"] for token in added_tokens)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(f"The ids in {path} do not follow the order of its merges")

    # The format encodes printable bytes as themselves and remaps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    special_ids = {token["id"] for token in added_tokens}
    regular_tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank not in special_ids
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens
    }


def read_unigram_scores(path: str) -> dict[str, float]:
    """Read each piece's log-probability from a SentencePiece model, replacing space markers with spaces.

    Unigram models store log-probabilities directly. BPE models store integer merge ranks instead,
    which are converted using Zipf's law. The resulting token counts approximate those of the BPE
    model but do not match exactly.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        index
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(index).replace(_SPACE_MARK, " "): model.get_score(index)
        for index in ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }
