"""Running quality metrics over silver rows as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators.quality import invalid_year
from quadro.plans import files


def metrics_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """Per table running totals: rows, NULL school ids, out-of-range years.

    A streaming aggregation on the table name: its state is one row per
    table, kept in the checkpoint.
    """
    tagged = [
        df.select(
            F.lit(name).alias("tabela"),
            F.col("co_entidade").isNull().cast("long").alias("null_id"),
            F.coalesce(invalid_year(F.col("nu_ano_censo")), F.lit(False)).cast("long").alias("bad_year"),
        )
        for name, df in streams.items()
    ]
    return reduce(DataFrame.unionByName, tagged).groupBy("tabela").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("null_id").alias("null_co_entidade"),
        F.sum("bad_year").alias("invalid_ano"),
    )


def run_metrics(spark: SparkSession, streams: dict[str, DataFrame], out: str, checkpoint: str) -> DataFrame:
    """Process every arrived row; the complete metrics are rewritten per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        metrics_stream(streams).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # a table of which nothing has arrived has no row yet
    names = spark.createDataFrame([(n,) for n in streams], "tabela string")
    schema = "tabela string, total_rows long, null_co_entidade long, invalid_ano long"
    found = spark.read.schema(schema).parquet(out) if files.exists(spark, out) else spark.createDataFrame([], schema)
    return names.join(found, "tabela", "left").na.fill(0)
