"""Tables that a job writes on its way and reads again, in the folder shared by the cluster."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rosterflow.session import shared_dir


class Staging:
    """Writes intermediate tables to a new folder of their own and deletes those that a later one replaces.

    Reading a written table cuts the lineage: a lost executor costs only the step at hand.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/{job}-{uuid4().hex}"
        self.count = 0

    def write(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write df and delete the table written before it."""
        old, new = f"{self.folder}/{self.count}", self.write(df)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(old)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return new
