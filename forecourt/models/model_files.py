"""Distribute a price model's files to executors for scoring."""

from collections.abc import Callable
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from forecourt.sources.files import zip_folder
from forecourt.workspace import make_scratch_path


def setup_with_model_files(
    spark: SparkSession, setup: Callable[[Path], object], folder: str
) -> Callable[[], object]:
    """Return a `FunctionModel` setup function that calls `setup` with a local snapshot of `folder`.

    The folder can be on any file system Spark can read. It is streamed into an archive in shared scratch
    space, which each executor fetches once, including executors added later. All tables in a run are
    therefore scored with the same files, even if the model is retrained mid-run.
    """
    archive_path = f"{make_scratch_path(spark, 'model')}.zip"
    zip_folder(spark, folder, archive_path)
    spark.sparkContext.addArchive(archive_path)
    archive_name = archive_path.rpartition("/")[2]
    return lambda: setup(Path(SparkFiles.get(archive_name)))
