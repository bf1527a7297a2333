"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file. A relative ``path`` is resolved against ``$TOKENIZER_DIR``.

    Only the driver needs the file; executors receive its contents by broadcast.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
