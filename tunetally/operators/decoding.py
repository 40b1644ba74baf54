"""Strict JSON decoding that avoids redundant parsing."""

import operator
import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

from tunetally.schemas import STRING, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# The field name is random so that input cannot spoof the envelope it is parsed in.
_SENTINEL = f"s{secrets.token_hex(8)}"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in later filters or joins.

    Predicate pushdown inlines a projected expression into every filter that uses it. Generator output is not
    inlined, so the columns are passed through a generator that yields exactly one row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def decode_json(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse ``json_col`` into a ``document`` struct column, which is null for invalid input.

    Valid input is a single well-formed JSON object whose schema fields are absent, null or of the declared type.
    Extra fields are ignored, and a number or boolean in a string field is coerced to a string.
    """
    entries = col("parsed")[_SENTINEL]
    document = get(entries, 0)
    is_well_formed = (
        col("parsed.error").isNull() & (size(entries) == 2) & get(entries, 1)[_SENTINEL]
    )

    # Spark also coerces an object or array in a string field to a string. Such values start with a brace or
    # bracket, so only those few rows are reparsed as variants to check the actual type.
    maybe_nested = _any_string_matches(
        document, schema, lambda text: text.startswith("{") | text.startswith("[")
    )
    parsed_variants = when(
        maybe_nested, _parse_with_sentinel(col(json_col), _strings_as_variants(schema))
    )
    is_nested = _any_string_matches(
        get(f"typed.{_SENTINEL}", 0),
        schema,
        lambda value: schema_of_variant(value).rlike("^(OBJECT|ARRAY)"),
    )
    matches_schema = col("typed").isNull() | (
        col("typed.error").isNull() & ~is_nested.eqNullSafe(True)
    )

    parsed_df = df.withColumn(
        "parsed", _parse_with_sentinel(col(json_col), schema)
    ).withColumn("typed", parsed_variants)
    return with_columns_evaluated_once(
        parsed_df, document=when(is_well_formed & matches_schema, document)
    ).drop("parsed", "typed")


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse the text as the first element of an array, since Spark otherwise ignores content after the first object.

    The sentinel is the array's second and last element only if the text is exactly one JSON value.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    entry_schema = StructType([*schema, *record(**{_SENTINEL: BooleanType()})])
    return from_json(
        envelope,
        record(**{_SENTINEL: ArrayType(entry_schema)}, error=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _any_string_matches(
    value: Column, data_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            operator.or_,
            (
                _any_string_matches(value[field.name], field.dataType, predicate)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _any_string_matches(
                element, data_type.elementType, predicate
            ),
        )
    return predicate(value) if isinstance(data_type, StringType) else lit(False)


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _strings_as_variants(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type
