"""Tokenizer fixtures for the corpus tests: ``Vocabulary`` wrappers and library reference tokenizers."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from starload.llm.vocabulary import BYTE_BPE, BYTE_BPE_RANKS, Vocabulary

# Pre-tokenization regex for byte-level BPE.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {BYTE_BPE}", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / BYTE_BPE))


@pytest.fixture(scope="session")
def by_ranks(tokenizer_dir) -> tiktoken.Encoding:
    entries = map(
        bytes.split, (tokenizer_dir / BYTE_BPE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_dir) -> Vocabulary:
    return Vocabulary(spark, BYTE_BPE, str(tokenizer_dir))


@pytest.fixture(scope="session")
def ranks(spark, tokenizer_dir) -> Vocabulary:
    return Vocabulary(spark, str(tokenizer_dir / BYTE_BPE_RANKS))
