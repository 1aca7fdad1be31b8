"""Curators' reports over a folder of catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curatorium.operators import curation as C
from curatorium.sources.tables import Catalog


def run_find_changed_images(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return C.find_changed_images(cat["image_registry"], cat["image_files"])


def run_find_duplicate_agents(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return C.find_duplicate_agents(cat["agent"], cat["collectingevent"])


def run_sync_zoology_redaction(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    changes, _ = C.sync_zoology_redaction(cat["image_registry"], cat["attachment"], cat["collectionobject"],
                                          cat["determination"], cat["taxon"])
    return changes


def run_export_specimens(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return C.export_specimens({t: cat[t] for t in ("collectionobject", "collectingevent", "locality", "geography",
                                                   "determination", "taxon", "agent", "attachment")})
