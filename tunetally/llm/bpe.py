"""Encode text to token ids and decode it back. Neither operation requires a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunetally.llm.tasks import add_columns, sanitize_utf8
from tunetally.llm.texts import to_binary_array
from tunetally.llm.tokenizer import Tokenizer


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and the token count ``n_tokens``.

    With ``packed``, also add ``packed_ids``: the ids as little-endian uint32, as memory-mapped by training loaders.

    No extra tokens, truncation or padding are applied, regardless of length. Special token strings are encoded as
    their ids, and pairs of equal rank merge leftmost first. Null and empty texts have no tokens. Rows are encoded
    independently, so duplicates are preserved and empty input produces empty output. Other columns pass through
    unless they share a name with a result column.
    """

    def encode(texts: pa.Array):
        token_ids = tokenizer.encode(texts).token_ids()
        yield from (token_ids, token_ids.value_lengths())
        if packed:
            data = token_ids.values.to_numpy().astype("<u4").view("u1")
            yield to_binary_array(data, 4 * token_ids.offsets.to_numpy().astype("i8"))

    schema = "token_ids array<int>, n_tokens long" + (
        ", packed_ids binary" if packed else ""
    )
    return add_columns(docs, encode, schema, sanitize_utf8())


def decode_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into the string column ``output_col``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and incomplete UTF-8
    sequences are replaced with U+FFFD.
    """

    def decode(token_ids: pa.ListArray):
        return [tokenizer.decode(token_ids)]

    return add_columns(df, decode, f"`{output_col}` string", col(ids_col))
