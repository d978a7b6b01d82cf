"""Release discovery over stored portal pages (one row per fetched page).

Each page's anchors are parsed inside its own row with built-in regular
expressions and higher-order functions, so link extraction needs no shuffle
and grows linearly with the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.html import anchors

# A census microdata link names both words, in either order and any case.
RELEASE_LINK = r"(?is)microdados.*censo|censo.*microdados"
# The release year: the first 2010-2029 run in href followed by text.
RELEASE_YEAR = r"(20[12][0-9])"
# Host prefixed to relative links (plain concatenation, nothing resolved).
DEFAULT_BASE = "https://portal.censo.example"


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor with an href: (page_id, posicao, href, texto), posicao from 1."""
    return pages.select("page_id", F.posexplode(anchors(F.col("html"))).alias("pos", "a")).select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("posicao"),
        F.col("a.href").alias("href"),
        F.col("a.texto").alias("texto"),
    )


def release_candidates(pages: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Anchors that look like census microdata releases, with year and absolute url."""
    links = page_anchors(pages)
    s = F.concat(F.col("href"), F.col("texto"))
    year = F.regexp_extract(s, RELEASE_YEAR, 1)
    url = F.when(F.col("href").startswith("http"), F.col("href")).otherwise(F.concat(F.lit(base), F.col("href")))
    return links.where(s.rlike(RELEASE_LINK) & (year != "")).select(
        "page_id", "posicao", url.alias("url"), year.cast("int").alias("ano")
    )


def release_per_page(candidates: DataFrame) -> DataFrame:
    """Per page, the candidate with the highest year, the earliest on ties."""
    rank = F.struct(F.col("ano"), (-F.col("posicao")).alias("p"))
    best = candidates.groupBy("page_id").agg(F.max_by(F.struct("url", "ano"), rank).alias("b"))
    return best.select("page_id", "b.url", "b.ano")


def newest_release(candidates: DataFrame) -> tuple[str, int] | None:
    """(url, year) of the newest release over all pages: highest year, then
    lowest page id, then earliest anchor.  None when no page has a candidate."""
    rank = F.struct(F.col("ano"), (-F.col("page_id")).alias("pg"), (-F.col("posicao")).alias("p"))
    row = candidates.agg(F.max_by(F.struct("url", "ano"), rank).alias("b")).first()
    if row is None or row["b"] is None:
        return None
    return row["b"]["url"], row["b"]["ano"]


def release_backlog(pages: DataFrame, silver: dict[str, DataFrame], base: str = DEFAULT_BASE) -> DataFrame:
    """One row per census year that a page offers or a silver table holds, and what is left to load.

    The url is that of the page fetched last.  ``situacao`` is ``carregado`` if all
    silver tables have rows of the year, ``parcial`` if some have, else ``pendente``.
    """
    fetched = release_candidates(pages, base).join(pages.select("page_id", "coletada_em"), "page_id")
    latest = F.struct("coletada_em", -F.col("page_id"), -F.col("posicao"))
    backlog = fetched.groupBy("ano").agg(
        F.count("*").alias("links"), F.min("coletada_em").alias("visto_em"), F.max_by("url", latest).alias("url"))
    for name, rows in silver.items():
        held = rows.where(F.col("nu_ano_censo").isNotNull()).groupBy(F.col("nu_ano_censo").alias("ano"))
        backlog = backlog.join(held.agg(F.count_distinct("co_entidade").alias(name)), "ano", "full")
    present = sum((F.col(name).isNotNull().cast("int") for name in silver), F.lit(0))
    state = F.when(present == len(silver), "carregado").when(present > 0, "parcial").otherwise("pendente")
    return backlog.withColumn("situacao", state).na.fill(0, ["links", *silver])
