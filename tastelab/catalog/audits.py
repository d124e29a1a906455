"""Catalogue data quality audits: missing ids and conflicting duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.numeric import is_non_constant
from tastelab.listening.plays import deduplicate_plays
from tastelab.operators.joins import skew_join
from tastelab.sources.storage import materialize_with_shuffle_cleanup


def find_conflicting_records(records: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicated ``key``, listing the columns in which its records differ."""
    attributes = [name for name in records.columns if name not in (key, "line_no")]
    versions = (
        records.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("id"), *attributes)
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    conflict_cols = [
        F.when(is_non_constant(name) | is_non_constant(F.isnull(name)), name)
        for name in attributes
    ]
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("line_no").alias("kept_line_no"),
            F.concat_ws(",", *conflict_cols).alias("differing"),
        )
        .filter("n_rows > 1")
    )


def find_missing_ids(
    listens: DataFrame, tracks: DataFrame, artists: DataFrame, audio_features: DataFrame
) -> DataFrame:
    """Return the ids that are referenced but were never collected, per ``entity``, with play and listener counts.

    Ids are looked up once per distinct track and artist list. Only listens that reference a missing id are aggregated.
    """
    explode_refs_sql = """
        inline(concat(
            array(('tracks' AS entity, track AS id), ('audio_features' AS entity, track AS id)),
            transform(array_distinct(split(credits, ',')), artist -> ('artists' AS entity, artist AS id))
        ))
    """
    join_keys = {
        "track": F.expr("ifnull(track_id, '')"),
        "credits": F.expr("ifnull(artist_ids, '')"),
    }
    play_refs = (
        listens.withColumns(join_keys)
        .select(*join_keys)
        .distinct()
        .selectExpr("*", explode_refs_sql)
    )
    catalog_refs = tracks.selectExpr("'audio_features' AS entity", "track_id AS id")
    references = play_refs.unionByName(catalog_refs, allowMissingColumns=True).filter(
        "id != ''"
    )
    collected_ids = (
        tracks.selectExpr("'tracks' AS entity", "track_id AS id")
        .union(artists.selectExpr("'artists'", "artist_id"))
        .union(audio_features.selectExpr("'audio_features'", "track_id"))
    )
    missing = materialize_with_shuffle_cleanup(
        skew_join(references, collected_ids, ["entity", "id"], "left_anti")
    )
    plays = deduplicate_plays(
        skew_join(listens.withColumns(join_keys), missing, list(join_keys), "left_semi")
    )
    play_counts = (
        plays.withColumns(join_keys)
        .groupBy("user_id", *join_keys)
        .agg(F.count("*").alias("plays"))
    )
    return (
        skew_join(play_counts, missing, list(join_keys))
        .unionByName(
            missing.selectExpr("entity", "id", "0L AS plays"), allowMissingColumns=True
        )
        .groupBy("entity", "id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
