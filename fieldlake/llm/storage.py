"""Intermediate tables in the cluster's shared folder.

Iterative and multi-pass operators cut lineage by writing a table below
``spark.checkpoint.dir`` and reading it back, so a lost executor never costs
more than one step and nothing depends on a machine's own disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.session import checkpoint_dir, run_id


class Workspace:
    """A folder of intermediate Parquet tables for one run of an operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/fieldlake-llm/{name}-{run_id()}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
        """Write ``df`` once under ``name`` and return it read back."""
        path = self.path(name)
        df.write.option("compression", compression).parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace saved and nobody reads any more."""
        if name in self._made:
            self._made.remove(name)
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def set_names_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``df`` with numbered names for all columns but those ``used``, so that no
    name can clash with columns added to it; and the way back to the old ones,
    followed by any further columns given."""
    names = [c if c in used else f"column_{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), lambda out, *more: out.select(*[F.col(n).alias(c) for n, c in zip(names, df.columns)], *more)
