"""Data profiling jobs and queries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.listening.interactions import REPLAY_FEATURES
from tastelab.plans.collection import collect_playlist_features
from tastelab.plans.inputs import read_interactions
from tastelab.profiling import relations, summary
from tastelab.profiling.distributions import (
    DEFAULT_BINS,
    PLOTTED_AUDIO_FEATURES,
    compute_density_curves,
    compute_histograms,
)
from tastelab.schemas import AUDIO_MEASURES
from tastelab.session import run_concurrently
from tastelab.sources.csv_files import read_csv
from tastelab.sources.storage import checkpoint, resolve_output_folder
from tastelab.sources.tables import (
    read_dataset,
    read_table,
    resolve_table_path,
    write_table,
)

_PLOTTED_FEATURES = ("popularity", *PLOTTED_AUDIO_FEATURES)


def profile_playlist_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "playlist_tracks",
) -> DataFrame:
    """Write a playlist dataset's preview, column info, summary, histograms, densities and correlations.

    Returns the summary. Histograms and densities cover popularity and the main audio features, where present.
    """
    df = _read_for_repeated_scans(spark, resolve_table_path(spark, data_dir, table))
    numeric_columns = summary.get_numeric_columns(df)
    return _write_profile(
        df, [name for name in _PLOTTED_FEATURES if name in numeric_columns], out_dir
    )


def profile_collected_playlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the playlist dataset from raw API responses and profile the resulting CSV."""
    out_dir = resolve_output_folder(spark, out_dir, "playlists")
    playlist_df = collect_playlist_features(spark, data_dir, out_dir).drop(
        "playlist_id", "page_no", "position"
    )
    csv_df = read_csv(
        spark, f"{out_dir}/playlist_features.csv", dict(playlist_df.dtypes)
    )
    return _write_profile(checkpoint(csv_df), PLOTTED_AUDIO_FEATURES, out_dir)


def playlist_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the playlist dataset in sorted order."""
    return summary.preview(read_table(spark, data_dir, "playlist_tracks"), n)


def playlist_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist dataset's row count and each column's type and non-null count."""
    return summary.get_column_info(read_table(spark, data_dir, "playlist_tracks"))


def profile_csv(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Profile a CSV with a header row, inferring its schema and computing distributions for all numeric columns."""
    df = _read_for_repeated_scans(spark, path)
    summary_df = _write_profile(df, summary.get_numeric_columns(df), out_dir)
    return (
        summary.get_column_info(df)
        .select("column_name", "data_type", "n_rows")
        .join(summary_df, "column_name")
    )


def raw_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and exact row, non-null and distinct counts of each column in the three raw tables."""

    def profile_table(table: str) -> DataFrame:
        column_stats = summary.compute_column_cardinality(
            read_table(spark, data_dir, table)
        )
        return column_stats.select(F.lit(table).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName, map(profile_table, ("tracks", "artists", "listens"))
    )


def popularity_histogram(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute the histogram of track popularity in the playlist dataset."""
    return compute_histograms(
        read_table(spark, data_dir, "playlist_tracks"), ["popularity"], bins
    ).drop("feature")


def audio_feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute histograms of the main audio features in the playlist dataset."""
    return compute_histograms(
        read_table(spark, data_dir, "playlist_tracks"), PLOTTED_AUDIO_FEATURES, bins
    )


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gaussian kernel density estimate to overlay on each histogram of the playlist dataset."""
    return compute_density_curves(
        read_table(spark, data_dir, "playlist_tracks"), _PLOTTED_FEATURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all numeric and boolean columns of the playlist dataset."""
    return relations.compute_correlations(
        read_table(spark, data_dir, "playlist_tracks")
    )


def playlist_audio_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audio feature statistics per playlist, with z-scores relative to the whole dataset."""
    return relations.compute_group_profiles(
        read_table(spark, data_dir, "playlist_tracks"),
        "playlist",
        PLOTTED_AUDIO_FEATURES,
    )


def features_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features of replayed and non-replayed pairs, including ``listen_count``, which leaks the label."""
    interactions = read_interactions(spark, data_dir)
    return relations.compare_features_by_label(
        interactions, "preference", ("listen_count", *REPLAY_FEATURES)
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the audio measures' quartiles with a single-pass sketch, for when exact ones are too expensive."""
    return summary.compute_approx_quartiles(
        read_table(spark, data_dir, "audio_features"), AUDIO_MEASURES
    )


def _read_for_repeated_scans(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset, checkpointing text formats so they are parsed only once. Parquet is cheap to rescan by column."""
    df = read_dataset(spark, path)
    return df if path.endswith(".parquet") else checkpoint(df)


def _write_profile(
    df: DataFrame, plotted_features: Sequence[str], out_dir: str | None
) -> DataFrame:
    out_dir = resolve_output_folder(df.sparkSession, out_dir, "profile")
    return run_concurrently(
        df.sparkSession,
        lambda: write_table(summary.describe_columns(df), out_dir, "summary"),
        lambda: write_table(summary.preview(df), out_dir, "preview"),
        lambda: write_table(summary.get_column_info(df), out_dir, "columns"),
        lambda: write_table(
            compute_histograms(df, plotted_features), out_dir, "histograms"
        ),
        lambda: write_table(
            compute_density_curves(df, plotted_features), out_dir, "density_curves"
        ),
        lambda: write_table(
            relations.compute_correlations(df), out_dir, "correlations"
        ),
    )[0]
