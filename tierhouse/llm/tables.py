"""Reading text tables, and making this package available to executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The whole Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application.

    Python functions that run in tasks are pickled by reference, so the workers
    must be able to import them even where the package is not installed.
    """
    sc = spark.sparkContext
    name = f"{PACKAGE.name}-{sc.applicationId}.zip"
    if any(name in str(x) for x in sc._python_includes):
        return
    target = Path(tempfile.mkdtemp(prefix="package-")) / name
    with zipfile.ZipFile(target, "w") as out:
        for path in sorted(PACKAGE.rglob("*.py")):
            out.write(path, path.relative_to(PACKAGE.parent))
    sc.addPyFile(str(target))
