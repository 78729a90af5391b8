"""A byte-level BPE vocabulary that is loaded on the driver and broadcast to the executors."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from surveywaves.llm.arrays import offsets

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 2**20

# Byte-level BPE splits text into pre-tokens with this pattern before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on a pre-token of a million characters.
_MAX_FAST_CHARS = 500_000


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes are stored as is, and the rest from U+0100 onwards."""
    visible_bytes = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    remapped_bytes = [value for value in range(256) if value not in visible_bytes]
    return {chr(value): value for value in visible_bytes} | {
        chr(256 + index): value for index, value in enumerate(remapped_bytes)
    }


def _build_merge_ranks(
    tokenizer: Tokenizer, special_tokens: dict[str, int]
) -> dict[bytes, int]:
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if model["type"] != "BPE" or config["normalizer"] or not is_plain_byte_level:
        raise ValueError(
            "expected a byte-level BPE tokenizer that leaves its text unchanged"
        )
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    if merged_ids != sorted(merged_ids) or tokenizer.get_vocab_size() > MAX_TOKENS:
        raise ValueError(
            f"expected at most {MAX_TOKENS} tokens, numbered in the order of their merges"
        )
    byte_decoder = _build_byte_decoder()
    return {
        bytes(map(byte_decoder.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }


class Vocabulary:
    """Encodes exactly as the `tokenizers` library does with the same file, using the faster tiktoken where possible.

    `path` defaults to `byte_bpe_50k.json` in the TOKENIZER_DIR directory. The file is only needed on the driver.
    `markers` are added as special tokens, with ids following those defined in the file.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, markers: Sequence[str] = ()
    ) -> None:
        tokenizer = Tokenizer.from_file(
            path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(markers))
        self.special = {
            token.content: rank
            for rank, token in tokenizer.get_added_tokens_decoder().items()
        }
        ranks = _build_merge_ranks(tokenizer, self.special)
        token_to_id = ranks | {
            token.encode(): rank for token, rank in self.special.items()
        }
        tokens = sorted(token_to_id, key=token_to_id.get)

        broadcast = spark.sparkContext.broadcast
        fast_encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )
        self._fast = broadcast(fast_encoding)
        self._tokenizer = broadcast(tokenizer)
        self._tokens = broadcast(pa.array(tokens, pa.binary()))
        self._lengths = broadcast(np.array([len(token) for token in tokens], np.int32))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as uint32 token ids. Special-token strings in the text are encoded as those tokens."""
        if len(text) > _MAX_FAST_CHARS:
            return np.array(
                self._tokenizer.value.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids,
                np.uint32,
            )
        return self._fast.value.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing invalid UTF-8 with U+FFFD."""
        token_bytes = self._tokens.value.take(ids)
        return str(
            memoryview(token_bytes.buffers()[2] or b"")[
                : token_bytes.total_values_length
            ],
            "utf-8",
            "replace",
        )

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offset at which each token starts, followed by the end offset of the last token."""
        return offsets(self._lengths.value[ids])
