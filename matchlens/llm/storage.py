"""Tables written on the way through a job, in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlens.session import scratch_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: set[str] = set()


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    not the whole lineage.  What was shuffled on the way isn't needed again, so
    Spark deletes it at once and not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    path, before = scratch_dir(spark, label), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    _made.add(path.rsplit("/", 1)[-1])
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made in this process, once all that came of them is written too."""
    for table in tables:
        jvm = table.sparkSession._jvm
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            name = folder.rsplit("/", 1)[-1]
            if name in _made:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
                _made.remove(name)
