"""Rank files of byte-level tokenizers, and cutting texts for them."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode's white space, as the split pattern understands \s. The standard library's \s has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# White space and what follows it up to the next white space. The split pattern never joins a character to white space
# behind it, so each such piece can be split by itself, and the pieces of a corpus repeat.
PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def default_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank from a file with a base64 token and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
