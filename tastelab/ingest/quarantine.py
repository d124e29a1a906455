"""Response validation: flag unusable responses that must be fetched again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.sources.responses import with_payload

# Top-level field that holds each table's data. If there are several, the row's entity selects which one applies.
DATA_FIELDS = {
    "profile_pages": ("id",),
    "top_pages": ("items",),
    "recent_pages": ("items",),
    "detail_batches": ("tracks", "artists", "audio_features"),
    "playlist_pages": ("items",),
}


def validate_responses(responses: DataFrame, source: str) -> DataFrame:
    """Return every response from the ``source`` table with a failure ``reason``, which is null if it is usable.

    The ``body`` is retained only for unusable responses.
    """
    fields = DATA_FIELDS[source]
    parsed = with_payload(
        responses, ", ".join(f"{name} string" for name in ("error", *fields))
    )
    if len(fields) == 1:
        data = F.col("payload")[fields[0]]
    else:
        data = F.coalesce(
            *[
                F.when(F.col("entity") == name, F.col("payload")[name])
                for name in fields
            ]
        )
    reason = (
        F.when(F.col("body").isNull() | ~F.col("body").rlike(r"[^ \t\r\n]"), "empty")
        .when(F.col("payload").isNull(), "malformed")
        .when(F.col("payload.error").isNotNull(), "error")
        .when(data.isNull(), "no_data")
    )
    return parsed.withColumns({"source": F.lit(source), "reason": reason}).selectExpr(
        "source",
        "response_id",
        "user_id",
        "reason",
        "fetched_at",
        "if(reason IS NULL, NULL, body) AS body",
    )


def count_by_source(validated: DataFrame) -> DataFrame:
    """Count usable and unusable responses per source."""
    return validated.groupBy("source").agg(
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.count("reason").alias("unusable"),
    )
