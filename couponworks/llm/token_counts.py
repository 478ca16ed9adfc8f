"""Per-document token counts, for token budgets and context limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.llm.batches import apply_text_udf, text_or_empty
from couponworks.llm.encoding import Encoder


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, replacing any existing columns with those names.

    No shuffle is needed. Texts are encoded in batches of similar byte size, split only at token
    boundaries, and only the counts are returned to Spark.

    All rows are preserved, including duplicates and rows with nulls, and empty input stays empty.
    Both counts are 0 for null or empty text. Texts are not truncated, and no special tokens are
    added.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": apply_text_udf(
                docs, lambda texts: encoder.value.count(texts), "long"
            ),
        }
    )
