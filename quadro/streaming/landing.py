"""Landing routed CSV files continuously as they appear in a folder.

Files are read by Spark's file stream source as binary (each file once,
tracked in the checkpoint), decoded from Latin-1 and split into numbered
lines; a file name ``<zip_id>_<posicao>.csv`` says which archive member it
is.  Each micro-batch holds whole files, so the landing rules run on it as
on any lines table, and its output goes to a folder named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.sources.csv_lines import landed_values
from quadro.spec import TableSpec

FILE_NAME = r"([0-9]+)_([0-9]+)\.csv$"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_lines(files: DataFrame) -> DataFrame:
    """(zip_id, posicao, n_linha, linha) from binary file rows (path, content)."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    named = files.select(
        F.regexp_extract("path", FILE_NAME, 1).cast("long").alias("zip_id"),
        F.regexp_extract("path", FILE_NAME, 2).cast("int").alias("posicao"),
        F.regexp_replace(text, r"\r?\n$", "").alias("body"),
    )
    return named.select("zip_id", "posicao", F.posexplode(F.split("body", r"\r?\n", -1)).alias("i", "linha")).select("zip_id", "posicao", (F.col("i") + 1).cast("int").alias("n_linha"), "linha")


def run_landing(spark: SparkSession, folder: str, routes: DataFrame, specs: list[TableSpec],
                out: str, checkpoint: str) -> DataFrame:
    """Land every file that has arrived in ``folder``; returns all landed values."""
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .load(folder)
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        values = landed_values(file_lines(batch.select("path", "content")), routes, specs)
        values.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(land)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    from quadro.plans import files

    if not files.exists(spark, out):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.parquet(out).drop("batch_id")


LANDED_SCHEMA = "zip_id bigint, posicao int, n_linha int, tabela string, coluna string, valor string"
