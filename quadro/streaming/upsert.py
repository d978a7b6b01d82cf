"""Continuous replace-by-key load of landed batches.

All rows of one landing time form one batch, however many files and
micro-batches they arrive in.  Arrived rows are stored; when more rows of a
landing come, that landing is applied again as a whole, and so are the later
ones that it must not override.  Rows with a NULL key part are never replaced,
so each is inserted once, when it arrives.

Each load's folder is named by micro-batch id and position and keeps its
manifest: a replayed micro-batch skips loads already published and finishes one
stopped while publishing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.plans import batch_load, files
from quadro.plans.tables import SilverTable


def apply_landings(spark: SparkSession, table: SilverTable, batch: DataFrame, batch_id: int, loads: str) -> None:
    """Apply every landing that one micro-batch adds to, and all later ones, oldest first."""
    batch.write.mode("overwrite").parquet(f"{loads}/arrived/batch={batch_id}")
    arrived = spark.read.schema(f"{batch.schema.toDDL()}, batch long").parquet(f"{loads}/arrived").where(F.col("batch") <= batch_id)
    new = F.col("batch") == batch_id
    oldest = arrived.where(new).agg(F.min("_loaded_at")).first()[0]
    if oldest is None:
        return
    keyed = reduce(lambda a, b: a & b, (F.trim(F.coalesce(k, F.lit(""))) != "" for k in table.spec.keys))
    landings = sorted(r[0] for r in arrived.where(F.col("_loaded_at") >= F.lit(oldest)).select("_loaded_at").distinct().collect())
    for index, landed_at in enumerate(landings):
        load_dir = f"{loads}/batch={batch_id}/landing={index}"
        if files.exists(spark, f"{load_dir}/_manifest.json"):
            batch_load.resume_load(spark, load_dir)
            continue
        rows = arrived.where((F.col("_loaded_at") == F.lit(landed_at)) & (new | keyed)).drop("batch")
        batch_load.run_load(spark, {table.spec.name: table}, {table.spec.name: rows}, load_dir)


def run_upsert(spark: SparkSession, table: SilverTable, stream: DataFrame, loads: str, checkpoint: str) -> DataFrame:
    """Apply everything that has arrived on ``stream`` to ``table``, then read it."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_landings(spark, table, batch, batch_id, loads)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read(spark)
