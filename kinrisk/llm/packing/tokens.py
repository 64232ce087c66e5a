"""Encode text as token IDs using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
# The byte-level pre-tokenizer pattern, minus the rule that attaches the last character of a
# whitespace run to the next word. Pre-splitting the text there avoids a slow regex lookahead.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE file in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


def build_encoder(
    definition: str, escape_special: bool = False
) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text as token IDs without adding special tokens.

    Special tokens that appear literally in the text map to their IDs from the definition. With
    ``escape_special``, they are encoded as ordinary characters. Plain byte-level BPE uses
    ``tiktoken``, which produces the same IDs five times as fast.
    """
    config = json.loads(definition)
    ranks = _byte_ranks(config)
    if ranks is None:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = escape_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.uint32(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    bpe = Encoding(
        "own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    special_ids = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }

    def encode_plain(text: str) -> np.ndarray:
        splits = (
            run.end() - 1
            for run in _WHITESPACE_RUN.finditer(text)
            if run.end() < len(text)
        )
        parts = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        return np.concatenate(
            [bpe.encode_to_numpy(part, disallowed_special=()) for part in parts]
        )

    if escape_special or not special_ids:
        return encode_plain
    longest_first = map(re.escape, sorted(special_ids, key=len, reverse=True))
    special_pattern = re.compile(f"({'|'.join(longest_first)})")

    def encode(text: str) -> np.ndarray:
        parts = enumerate(special_pattern.split(text))
        ids = [
            np.uint32([special_ids[part]]) if i % 2 else encode_plain(part)
            for i, part in parts
        ]
        return np.concatenate(ids)

    return encode


def _byte_ranks(config: dict[str, Any]) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in added_tokens)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and len({token["normalized"] for token in added_tokens}) <= 1
    )
    if not is_plain_bpe:
        return None
    vocab = model["vocab"]
    byte_decoder = _byte_alphabet()
    merged = ["".join(parts).replace(" ", "") for parts in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged]
    merge_ids = [vocab[token] for token in merged]
    if merge_ids != sorted(set(merge_ids)) or not vocab.keys() >= set(tokens):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Non-printable bytes use code points from 256 upward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)).difference(printable))
    return {
        **{byte: byte for byte in printable},
        **dict(enumerate(non_printable, start=0x100)),
    }
