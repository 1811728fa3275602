import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    """Return the folder containing the public tokenizer vocabulary files."""
    return Path(os.environ["TOKENIZER_DIR"])
