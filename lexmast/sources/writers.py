"""Write results as directories of part files, overwriting any existing output."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast import schemas
from lexmast.functions.numbers import format_two_decimals
from lexmast.session import materialize
from lexmast.sources.storage import StoragePath

# Subdirectories of a generated dataset.
POINTS_FOLDER = "points"
CENTERS_FOLDER = "centers"
# Spark's readers ignore names that start with an underscore.
REJECTS_FOLDER = "_rejects"


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header and return a DataFrame that reads them back."""
    df.write.csv(path, mode="overwrite", header=True)
    return df.sparkSession.read.csv(path, df.schema, header=True, mode="FAILFAST")


def write_word_counts(counts_df: DataFrame, path: str) -> DataFrame:
    """Write "word,occurences" files."""
    return write_csv(counts_df.select(schemas.WORD_COUNT.names), path)


def write_assignments(assignments_df: DataFrame, path: str) -> DataFrame:
    """Write "centroid,lon,lat" files."""
    return write_csv(assignments_df.select(schemas.ASSIGNMENT.names), path)


def write_points(points_df: DataFrame, path: str) -> None:
    """Write points as "x y" lines with two decimal places."""
    line = F.concat_ws(" ", format_two_decimals("x"), format_two_decimals("y"))
    points_df.select(line).write.mode("overwrite").text(path)


def write_centroids(centroids_df: DataFrame, path: str) -> None:
    """Write centroids as "id x y" lines with two decimal places."""
    line = F.concat_ws(" ", "id", format_two_decimals("x"), format_two_decimals("y"))
    centroids_df.select(line).write.mode("overwrite").text(path)


def write_generated(
    points_df: DataFrame, centroids_df: DataFrame, output_dir: str
) -> None:
    """Write the points and initial centroids of a generated clustering dataset."""
    write_points(points_df, f"{output_dir}/{POINTS_FOLDER}")
    write_centroids(centroids_df, f"{output_dir}/{CENTERS_FOLDER}")


def write_rejects(output_dir: str, **rejects: DataFrame) -> None:
    """Write a job's rejected records under its output directory, one Parquet table per category."""
    for category, df in rejects.items():
        df.write.parquet(f"{output_dir}/{REJECTS_FOLDER}/{category}", mode="overwrite")


def write_files(
    df: DataFrame, output_dir: str, name_col: str, content_col: str
) -> DataFrame:
    """Write each row's binary ``content_col`` to a file named by ``name_col``, on the executors.

    Spark has no built-in binary file writer. Retried tasks overwrite the same files.

    Returns:
        The input DataFrame without ``content_col``, after all files have been written.
    """
    uri = StoragePath(df.sparkSession, output_dir).arrow_uri

    def write_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for batch in batches:
            for file_name, data in zip(batch[name_col].to_pylist(), batch[content_col]):
                with fs.open_output_stream(f"{root}/{file_name}") as stream:
                    stream.write(data.as_buffer())
            yield batch.drop_columns(content_col)

    return materialize(df.mapInArrow(write_partition, df.drop(content_col).schema))
