"""Load public tokenizer files and distribute them to executors.

The file is read on the driver and broadcast, so executors do not need access to it.
"""

import base64
import os
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from starload.llm.byte_table import to_characters
from starload.llm.encoders import Encoder, json_encoder, sentencepiece_encoder

# The vocabulary used by the named queries, in Hugging Face tokenizers and tiktoken formats.
BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


class Vocabulary:
    """A broadcast tokenizer for use in Spark tasks.

    ``name`` is a Hugging Face tokenizers ``.json`` file, a ``.tiktoken`` ranks file or a
    SentencePiece ``.model``. Relative names are resolved against ``folder``, which defaults to
    the TOKENIZER_DIR environment variable.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".tiktoken", ".model"):
            raise ValueError(f"{name} is not a .json, .tiktoken or .model file")
        definition = path.read_bytes()
        if path.suffix == ".tiktoken":
            definition = tokenizer_from_ranks(definition).to_str().encode()
        self._build = sentencepiece_encoder if path.suffix == ".model" else json_encoder
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = self._build(state["definition"])
        return state["encoder"]


def tokenizer_from_ranks(content: bytes) -> Tokenizer:
    """Build a byte-level BPE tokenizer from tiktoken ranks, ordering merges by merged token rank.

    The ranks must have been trained with the library's byte-level pre-tokenization pattern.
    """
    entries = map(bytes.split, content.strip().splitlines())
    ranks = {
        to_characters(base64.b64decode(token)): int(rank) for token, rank in entries
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer
