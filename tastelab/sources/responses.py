"""Parse the JSON bodies of raw responses, stored one response per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_payload(responses: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse the given fields of ``body`` into ``payload``, which is null unless the body is one valid JSON object.

    Spark's parser stops after the first JSON value and ignores the rest, so the body is wrapped as the first
    element of a two-element array to detect trailing text. Parsing inside a generator prevents the optimizer
    from re-evaluating it for every filter on the payload.
    """
    wrapped_body = F.concat(F.lit('{"documents":['), "body", F.lit(",null]}"))
    parsed = F.from_json(
        wrapped_body,
        f"documents array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return (
        responses.select("*", F.inline(F.array(parsed)))
        .withColumn(
            "payload",
            F.expr("if(corrupt IS NULL AND size(documents) = 2, documents[0], NULL)"),
        )
        .drop("documents", "corrupt")
    )


def explode_records(responses: DataFrame, array_col: str) -> DataFrame:
    """Explode a parsed array into one ``record`` row per non-null element, with its 1-based ``position``."""
    passthrough_cols = [
        name for name in responses.columns if name not in ("body", "payload", array_col)
    ]
    return (
        responses.select(
            *passthrough_cols, F.posexplode(array_col).alias("position", "record")
        )
        .filter("record IS NOT NULL")
        .withColumn("position", F.col("position") + 1)
    )


def parse_records(responses: DataFrame, array_field: str, fields_ddl: str) -> DataFrame:
    """Return one row per record in each body's ``array_field``, skipping failed responses and missing arrays."""
    parsed_df = with_payload(responses, f"{array_field}: array<struct<{fields_ddl}>>")
    return explode_records(parsed_df, f"payload.{array_field}")
