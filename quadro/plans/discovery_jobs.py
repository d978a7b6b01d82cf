"""Release discovery and archive routing jobs over stored pages and listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.sources import archives, links
from quadro.sources.stored import read_history, read_table

log = logging.getLogger(__name__)


class NoRelease(RuntimeError):
    """No stored page links a census microdata release."""


def page_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Every link of the stored portal pages with its target and text, in page order."""
    return links.page_anchors(read_table(spark, root, "portal_paginas"))


def release_candidates(spark: SparkSession, root: str, base: str = links.DEFAULT_BASE) -> DataFrame:
    """Links that look like census microdata releases, with year and absolute url."""
    return links.release_candidates(read_table(spark, root, "portal_paginas"), base)


def release_discovery(spark: SparkSession, root: str, base: str = links.DEFAULT_BASE) -> DataFrame:
    """The newest release linked from each page; fails when no page has one."""
    best = links.release_per_page(release_candidates(spark, root, base))
    if best.isEmpty():
        raise NoRelease("no stored page links a census microdata release")
    return best


def release_backlog(spark: SparkSession, root: str, base: str = links.DEFAULT_BASE) -> DataFrame:
    """What to load next: census years offered on the portal beside those that silver holds."""
    return links.release_backlog(read_table(spark, root, "portal_paginas"), read_history(spark, root), base)


def archive_member_routing(spark: SparkSession, root: str) -> DataFrame:
    """The member file feeding each table in every archive; NULL marks a missing one."""
    routes = archives.route_members(read_table(spark, root, "zip_membros"))
    archives.report_missing(routes)
    return routes


def discover_release(spark: SparkSession, root: str, base: str = links.DEFAULT_BASE) -> tuple[str, int]:
    """(url, year) of the newest release over all pages; raises NoRelease."""
    found = links.newest_release(release_candidates(spark, root, base))
    if found is None:
        raise NoRelease("no stored page links a census microdata release")
    log.info("newest release: %s (%s)", found[0], found[1])
    return found


def extract_release(spark: SparkSession, root: str, base: str = links.DEFAULT_BASE) -> DataFrame:
    """Newest release year plus the routed member of each table in every archive.

    Fails when no page links a release or when an archive lacks a table.
    """
    _, year = discover_release(spark, root, base)
    routes = archives.route_members(read_table(spark, root, "zip_membros"))
    archives.require_complete(routes)
    return routes.withColumn("ano", F.lit(year).cast("int"))
