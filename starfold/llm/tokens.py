"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import SparkSession

#: How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def vocabulary(spark: SparkSession, path: str | None = None):
    """The content of a tokenizers JSON file, by default byte_bpe_50k.json in the folder
    TOKENIZER_DIR, sent once to every executor."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def vocabulary_size(spec: str) -> int:
    """One more than the greatest id."""
    model = json.loads(spec)
    return 1 + max([*model["model"]["vocab"].values(), *[t["id"] for t in model["added_tokens"]]])


def _symbol_bytes() -> dict[str, int]:
    """The vocabulary writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenIds:
    """Little-endian 32-bit ids of texts, as the tokenizers library gives them without added special tokens.

    The vocabulary is loaded into a faster encoder that gives the same ids; only texts that
    contain a special token's string, or that it cannot split, go to the library itself.
    """

    def __init__(self, spec: str):
        import tiktoken
        import tokenizers

        self.exact = tokenizers.Tokenizer.from_str(spec)
        model = json.loads(spec)
        self.special = [t["content"] for t in model["added_tokens"]]
        #: The token that ends a text.
        self.end = model["added_tokens"][0]["id"] if self.special else 0
        to_byte = _symbol_bytes()
        ranks = {bytes(to_byte[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in self.special}
        self.plain = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        if not text:
            return b""
        if not any(s in text for s in self.special):
            try:
                return self.plain.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
            except ValueError:
                # its pattern matcher runs out of stack on about a million white-space characters in a row
                pass
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
