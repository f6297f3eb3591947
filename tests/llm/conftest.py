import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from forecourt.llm.tokens import load_encoder


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encoder(spark, tokenizer_dir):
    return load_encoder(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
