"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Operators ship the contents (a few megabytes) to their tasks, so executors do not need the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
