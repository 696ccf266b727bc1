"""Path resolution for tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory) / filename
