"""The wide table kept current while silver rows arrive.

Each micro-batch is reduced to per-key partial results — fact row counts and
sums per key, school contributions per key and dimension set — which are
written under the batch's id (a replayed batch overwrites its own folder).
The wide table is then rebuilt from all partials for the census years the
batch touched, the same per-year refresh as the batch job.  A school row
joins fact rows that arrive before or after it, since the join happens over
all partials of the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.census import KEYS
from quadro.operators.gold import DIMENSIONS, GOLD_COLUMNS, combine, fact_weights, school_contributions
from quadro.plans import files
from quadro.plans.tables import rows_of_years, write_partitioned

YEAR = "nu_ano_censo"
CONDITION_COUNTS = ["n_internet", "n_banda_larga", "n_agua_potavel", "n_energia", "n_acessibilidade", "n_conectada"]


def school_partials(schools: DataFrame) -> DataFrame:
    return school_contributions(schools).groupBy(*KEYS, *DIMENSIONS[1:]).agg(
        F.sum("e_rows").alias("e_rows"), *[F.sum(c).alias(c) for c in CONDITION_COUNTS]
    )


def merged_schools(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*KEYS, *DIMENSIONS[1:]).agg(
        F.sum("e_rows").alias("e_rows"), *[F.sum(c).alias(c) for c in CONDITION_COUNTS]
    )


def merged_facts(partials: DataFrame, prefix: str) -> DataFrame:
    return partials.groupBy(*KEYS).agg(
        F.sum(f"{prefix}_rows").alias(f"{prefix}_rows"), F.sum(f"{prefix}_sum").alias(f"{prefix}_sum")
    )


class GoldStream:
    """State folders of one running wide table."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work
        self.gold = f"{work}/gold"

    def _part(self, kind: str) -> str:
        return f"{self.work}/partials/{kind}"

    def absorb(self, schools: DataFrame, classes: DataFrame, enrolments: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's partials, then rebuild the touched years."""
        parts = {
            "escolas": school_partials(schools),
            "turmas": fact_weights(classes, "qt_tur_bas", "t"),
            "matriculas": fact_weights(enrolments, "qt_mat_bas", "m"),
        }
        years = set()
        for kind, df in parts.items():
            tagged = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            # Folder per batch id: a replayed batch replaces its own partials.
            tagged.write.mode("overwrite").parquet(f"{self._part(kind)}/batch_id={batch_id}")
            years |= {r[0] for r in df.select(YEAR).distinct().collect()}
        if years:
            self.rebuild(sorted(years, key=lambda y: (y is None, y)))

    def _read(self, kind: str) -> DataFrame | None:
        path = self._part(kind)
        if not files.exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).drop("batch_id")

    def rebuild(self, years: list) -> None:
        schools = self._read("escolas")
        if schools is None:
            fresh = None
        else:
            classes, enrolments = self._read("turmas"), self._read("matriculas")
            empty_t = self.spark.createDataFrame([], "nu_ano_censo int, co_entidade bigint, t_rows long, t_sum long")
            empty_m = self.spark.createDataFrame([], "nu_ano_censo int, co_entidade bigint, m_rows long, m_sum long")
            fresh = combine(
                merged_schools(rows_of_years(schools, years)),
                merged_facts(rows_of_years(classes, years), "t") if classes is not None else empty_t,
                merged_facts(rows_of_years(enrolments, years), "m") if enrolments is not None else empty_m,
            )
        present = set() if fresh is None else {r[0] for r in fresh.select(YEAR).distinct().collect()}
        for year in years:
            if year not in present:
                label = "__HIVE_DEFAULT_PARTITION__" if year is None else year
                files.remove_tree(self.spark, f"{self.gold}/{YEAR}={label}")
        if fresh is not None:
            write_partitioned(fresh, self.gold, mode="overwrite", dynamic=True)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.gold):
            return self.spark.createDataFrame([], combine_schema(self.spark))
        return self.spark.read.parquet(self.gold).select(*GOLD_COLUMNS)


def combine_schema(spark: SparkSession):
    empty_e = spark.createDataFrame([], "nu_ano_censo int, co_entidade bigint, sg_uf string, tp_dependencia smallint, "
                                        "tp_localizacao smallint, e_rows long, " + ", ".join(f"{c} long" for c in CONDITION_COUNTS))
    empty_t = spark.createDataFrame([], "nu_ano_censo int, co_entidade bigint, t_rows long, t_sum long")
    empty_m = spark.createDataFrame([], "nu_ano_censo int, co_entidade bigint, m_rows long, m_sum long")
    return combine(empty_e, empty_t, empty_m).schema


def run_gold(spark: SparkSession, streams: dict[str, DataFrame], work: str, checkpoint: str) -> DataFrame:
    """Run the wide-table stream over everything that has arrived, then read it."""
    state = GoldStream(spark, work)
    columns = {name: df.columns for name, df in streams.items()}
    tagged = [df.withColumn("_tabela", F.lit(name)) for name, df in streams.items()]
    merged = tagged[0].unionByName(tagged[1], allowMissingColumns=True).unionByName(
        tagged[2], allowMissingColumns=True
    )

    def absorb(batch: DataFrame, batch_id: int) -> None:
        parts = {
            name: batch.where(F.col("_tabela") == name).select(*columns[name])
            for name in ("escolas", "turmas", "matriculas")
        }
        state.absorb(parts["escolas"], parts["turmas"], parts["matriculas"], batch_id)

    query = (
        merged.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(absorb)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.read()
