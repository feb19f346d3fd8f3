"""Strict parsing of raw JSON payloads."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, from_json, lit, when

from wickline.functions.evaluation import evaluate_once

OK = "ok"
UNREADABLE = "unreadable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Key for the envelope's array and its trailing sentinel. It is random so that a payload cannot
# close the array early and forge the rest of the envelope.
_ENVELOPE_KEY = f"k{uuid.uuid4().hex[:12]}"


def _parse_payload(field: str, field_type: str) -> Column:
    # Spark ignores trailing content after a top-level object. The envelope makes it a parse error.
    envelope = concat(
        lit(f'{{"{_ENVELOPE_KEY}":['),
        col("payload"),
        lit(f',{{"{_ENVELOPE_KEY}":true}}]}}'),
    )
    schema = f"{_ENVELOPE_KEY} array<struct<{field}: {field_type}, {_ENVELOPE_KEY}: boolean>>, damaged string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_single_object(parsed_col: str) -> str:
    is_well_formed = f"get({parsed_col}.{_ENVELOPE_KEY}, 1).{_ENVELOPE_KEY} AND {parsed_col}.damaged IS NULL"
    return f"({is_well_formed} AND get({parsed_col}.{_ENVELOPE_KEY}, 0) IS NOT NULL) IS TRUE"


def with_payload_items(df: DataFrame, field: str, item_type: str) -> DataFrame:
    """Add ``readable`` (the payload is a single JSON object) and ``items`` (its array ``field``).

    Payloads that do not match the schema are reparsed as a variant. This distinguishes malformed
    JSON from a schema mismatch and sets only the mismatched items to null.
    """
    array_type = f"array<{item_type}>"
    matches_schema = _is_single_object("_typed")
    is_json = _is_single_object("_untyped")
    content = expr(f"""struct({matches_schema} OR {is_json} AS readable, CASE
            WHEN {matches_schema} THEN _typed.{_ENVELOPE_KEY}[0].{field}
            WHEN {is_json} THEN try_variant_get(_untyped.{_ENVELOPE_KEY}[0].{field}, '$', '{array_type}')
        END AS items)""")
    return (
        df.withColumn("_typed", _parse_payload(field, array_type))
        .withColumn(
            "_untyped", when(~expr(matches_schema), _parse_payload(field, "variant"))
        )
        .withColumn("_content", evaluate_once(content))
        .select("*", "_content.*")
        .drop("_typed", "_untyped", "_content")
    )
