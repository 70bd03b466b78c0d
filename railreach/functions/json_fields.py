"""JSON parsing and typed field extraction. Fields with an unexpected type are read as null."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.functions.parsing import plain_decimal

LIST_SEPARATOR = "; "

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_CONF_LOCK = threading.Lock()
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# JSON up to this size stays within Spark's size limits for a variant and for any string in it.
_MAX_SAFE_VARIANT_BYTES = 16 * 2**20


def with_parsed_json(df: DataFrame, column_name: str, source_expr: str) -> DataFrame:
    """Add a variant column parsed from the SQL expression `source_expr`; null for invalid JSON.

    For duplicate keys the last value wins, in documents up to 16 MB. `try_parse_json` accepts
    duplicate keys only if the session allows them at execution time. `from_json` captures that
    setting in the plan, so the session config can be restored afterwards. It raises on malformed
    input, so it is used only as a fallback for valid JSON that `try_parse_json` rejected.
    """
    raw_json = F.expr(source_expr)
    # Map parsing never returns partial results, so it is non-null only if the whole input is valid.
    wrapped = F.concat(F.lit('{"items":'), raw_json, F.lit("}"))
    is_valid = F.from_json(
        wrapped, "map<string, string>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    within_size_limit = F.octet_length(raw_json) <= _MAX_SAFE_VARIANT_BYTES
    fallback = F.when(within_size_limit & is_valid, F.from_json(raw_json, "variant"))
    with _allow_duplicate_keys(df.sparkSession):
        return df.withColumn(
            column_name, F.coalesce(F.try_parse_json(raw_json), fallback)
        )


@contextmanager
def _allow_duplicate_keys(spark: SparkSession) -> Iterator[None]:
    with _CONF_LOCK:
        previous_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, previous_value)


def is_object(document: str, path: str = "$") -> Column:
    """Check whether the value at `path` is a JSON object."""
    return F.expr(
        f"{_variant_get(document, path, 'struct<probe: variant>')} IS NOT NULL"
    )


def text(document: str, path: str) -> Column:
    """Extract the JSON string at `path`, or null for any other type."""
    return F.expr(
        f"CASE {_variant_type(document, path)} WHEN 'STRING' THEN {_variant_get(document, path)} END"
    )


def join_string_array(
    document: str, path: str, *, empty_is_null: bool = False
) -> Column:
    """Join a JSON string array. A missing or empty array gives `''`, or null if `empty_is_null`."""
    value_type = _variant_type(document, path)
    items = _variant_get(document, path, "array<string>")
    return F.expr(f"""CASE
        WHEN {value_type} = 'ARRAY<STRING>' AND get(sort_array({items}), 0) IS NOT NULL
            THEN array_join({items}, '{LIST_SEPARATOR}')
        WHEN coalesce({value_type}, 'VOID') = 'VOID' OR size({items}) = 0
            THEN {"NULL" if empty_is_null else "''"} END""")


def get_string_or_number(document: str, path: str) -> Column:
    """Extract a non-empty JSON string unchanged, or a JSON number as a plain decimal string."""
    value_type = _variant_type(document, path)
    string_value = _variant_get(document, path)
    is_plain = F.expr(
        f"{value_type} RLIKE '^(STRING|BIGINT|DECIMAL)' AND {string_value} != ''"
    )
    return F.when(is_plain, F.expr(string_value)).when(
        F.expr(f"{value_type} = 'DOUBLE'"),
        plain_decimal(_variant_get(document, path, "double")),
    )


def _variant_get(document: str, path: str, data_type: str = "string") -> str:
    return f"try_variant_get({document}, '{path}', '{data_type}')"


def _variant_type(document: str, path: str) -> str:
    return f"schema_of_variant({_variant_get(document, path, 'variant')})"
