"""Reading CSV members straight out of ZIP archives, in parallel.

A Python data source ("zip_lines") with one input partition per routed
member: each task opens its archive, streams the member through the
decompressor and yields numbered lines as Arrow batches, so no member is
unpacked to disk or held whole in memory.  Parallelism is archives times
members; a member itself cannot be split.  The archives must be readable
from the executors (a shared mount).
"""

from __future__ import annotations

import io
import json
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINES_SCHEMA = "zip_id bigint, posicao int, n_linha int, linha string"
BATCH_LINES = 8192


class MemberPartition(InputPartition):
    def __init__(self, archive: str, zip_id: int, posicao: int, membro: str, encoding: str):
        super().__init__(None)
        self.archive, self.zip_id, self.posicao, self.membro, self.encoding = archive, zip_id, posicao, membro, encoding


class ZipLinesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.members = json.loads(options["members"])
        self.encoding = options.get("encoding", "ISO-8859-1")

    def partitions(self):
        return [
            MemberPartition(m["archive"], m["zip_id"], m["posicao"], m["membro"], self.encoding)
            for m in self.members
        ]

    def read(self, partition: MemberPartition):
        import pyarrow as pa

        def batch(numbers, texts):
            n = len(numbers)
            return pa.RecordBatch.from_arrays(
                [pa.array([partition.zip_id] * n, pa.int64()), pa.array([partition.posicao] * n, pa.int32()),
                 pa.array(numbers, pa.int32()), pa.array(texts, pa.string())],
                names=["zip_id", "posicao", "n_linha", "linha"],
            )

        with zipfile.ZipFile(partition.archive) as archive, archive.open(partition.membro) as raw:
            text = io.TextIOWrapper(raw, encoding=partition.encoding, newline="\n")
            numbers, texts = [], []
            for number, line in enumerate(_lines(text), start=1):
                numbers.append(number)
                texts.append(line)
                if len(numbers) == BATCH_LINES:
                    yield batch(numbers, texts)
                    numbers, texts = [], []
            if numbers:
                yield batch(numbers, texts)


def _lines(text: io.TextIOWrapper):
    """Lines without their CRLF or LF break; a final empty piece is not a line."""
    for line in text:
        if line.endswith("\r\n"):
            yield line[:-2]
        elif line.endswith("\n"):
            yield line[:-1]
        else:
            yield line


class ZipLinesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ZipLinesReader(self.options)


def read_member_lines(spark: SparkSession, members: list[dict], encoding: str = "ISO-8859-1") -> DataFrame:
    """Numbered lines of the given members: dicts of archive, zip_id, posicao, membro.

    The member list is the archives' routing (a few entries per archive).
    """
    spark.dataSource.register(ZipLinesSource)
    return (
        spark.read.format("zip_lines")
        .option("members", json.dumps(members))
        .option("encoding", encoding)
        .load()
    )
