"""Count the tokens of whole texts, however long they are.

Texts are encoded inside the tasks that read them, without a shuffle. A very
long one is encoded in overlapping chunks that are joined where both provably
agree (see :mod:`querylens.llm.tokens`), so memory follows the chunk, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.llm.tokens import encoder, text_groups


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) by a ``tokenizers`` JSON file every executor can read.

    No begin, end or padding tokens are added and nothing is cut. Null counts as
    the empty text, which has none. Rows are counted one by one, repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_file, count_only=True)
        for batch in batches:
            counts = [n for group in text_groups(batch["text"].to_pylist()) for n in known.encode_all(group)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), size, "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
