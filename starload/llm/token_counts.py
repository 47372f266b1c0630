"""Token counting for budgets, mixing weights and context limits."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starload.llm.ragged import BLOCK_BYTES, column_blocks
from starload.llm.vocabulary import Vocabulary


def token_count(
    text: Column | str, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Count each text's tokens, without truncating or adding special tokens. Null counts as 0.

    Texts are encoded in batches of about ``block_bytes``, and only the counts are returned to
    Spark. Texts are split at boundaries that no token spans, so tokenizer memory usage does not
    grow with text length. Only a tokenizer without such boundaries receives each text unsplit.
    """

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column_blocks(batches, block_bytes):
            yield pa.array(vocabulary.encoder().count(texts))

    return count_tokens(text)
