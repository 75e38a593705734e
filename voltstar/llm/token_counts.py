"""Token counts of whole texts, for budgets and context limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltstar.llm.chunks import text_column
from voltstar.llm.vocabularies import chunk_encoder


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Encoding runs in Arrow batches that return lengths only. A batch is worked through in
    blocks of equal bytes, and texts are cut at points no token crosses, so that neither a
    batch of long texts nor one very long text fills a worker. Null texts count as empty (0
    tokens), repeated rows are counted each, null ids are kept, other columns are left out.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        for batch in batches:
            texts = text_column(batch.column(1))
            n_tokens = pa.array(encoder.counts(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), n_tokens, pc.greater(n_tokens, limit)],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(id_column, text_column_name).mapInArrow(lengths, f"`{id_column}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
