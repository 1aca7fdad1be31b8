"""Maintenance jobs over the catalog and the image registry: sync, purge, undo, reconcile, repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.operators import maintenance as M
from curatorium.plans.records import LOADER
from curatorium.sources.tables import Catalog

# Widths of attachment text fields in the catalog, in characters (None: unlimited).
ATTACHMENT_WIDTHS = (("AttachmentLocation", 128), ("CopyrightDate", 64), ("CopyrightHolder", 64), ("Credit", 64),
                     ("License", 64), ("Title", 255), ("MimeType", 1024), ("Subtype", 64), ("Type", 64))
PURGE_AS_OF = dt.datetime(2026, 1, 1)
PURGE_DAYS = 30


def _created_tables(cat: Catalog) -> dict:
    return {t: cat[t] for t in M.CREATED_TABLES}


def run_sync_redaction(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    changes, _ = M.sync_redaction(cat["image_registry"], cat["attachment"], cat["collectionobject"],
                                  cat["determination"], cat["taxon"])
    return changes


def latest_batch_window(cat: Catalog, agent_id: int = LOADER) -> tuple[dt.datetime, dt.datetime]:
    """The calendar day of the loader's most recent specimen, as an inclusive window."""
    last = (cat["collectionobject"].filter(F.col("CreatedByAgentID") == agent_id)
            .agg(F.max("TimestampCreated").alias("t")).first()["t"])
    if last is None:
        raise M.UnknownBatchError(f"agent {agent_id} created no specimens")
    start = dt.datetime(last.year, last.month, last.day)
    return start, start + dt.timedelta(days=1) - dt.timedelta(microseconds=1)


def run_undo_batch(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    start, end = latest_batch_window(cat)
    return M.undo_batch(_created_tables(cat), cat["taxon"], cat["image_registry"], LOADER, start, end)


def run_purge_collection(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return M.purge_collection(cat["collectionobject"], cat["attachment"], cat["determination"], cat["image_registry"])


def run_purge_recent(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return M.purge_recent(_created_tables(cat), cat["taxon"], cat["image_registry"], PURGE_DAYS, PURGE_AS_OF)


def run_repair_incomplete_attachments(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    broken, _ = M.repair_incomplete_attachments(cat["attachment"], cat["image_registry"])
    return broken


def run_find_orphan_attachments(spark: SparkSession, base: str) -> DataFrame:
    return M.find_orphan_attachments(Catalog(spark, base)["attachment"])


def run_reconcile_stores(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return M.reconcile_stores(cat["attachment"], cat["image_registry"])


def run_find_related_attachments(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return M.find_related_attachments(cat["attachment"], cat["image_registry"])


def run_find_skeletons(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return M.find_skeletons(cat["collectionobject"], cat["attachment"], cat["determination"])


def collector_year_range(collectingevent: DataFrame, agent: DataFrame) -> DataFrame:
    """Per agent: latest, earliest and exact median start year over its distinct collecting events.

    The exact median keeps a count per distinct year, so an agent on a third of all events still
    needs only one small map per task.
    """
    pairs = (collectingevent.select("CollectingEventID", F.year("StartDate").alias("year"),
                                    F.explode("collectors").alias("c"))
             .select(F.col("c.AgentID").alias("AgentID"), "CollectingEventID", "year")
             .filter(F.col("AgentID").isNotNull()).distinct())
    stats = pairs.groupBy("AgentID").agg(F.max("year").alias("max_year"), F.min("year").alias("min_year"),
                                         F.median("year").alias("median_year"))
    return agent.select("AgentID").distinct().join(stats, "AgentID", "left").select(
        F.col("AgentID").cast("bigint"), F.col("max_year").cast("int"), F.col("min_year").cast("int"),
        F.col("median_year").cast("double"))


def run_collector_year_range(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return collector_year_range(cat["collectingevent"], cat["agent"])


def fit_to_widths(attachment: DataFrame, widths=ATTACHMENT_WIDTHS) -> DataFrame:
    """Text fields cut to their catalog widths ('NULL' becomes null) and the names of cut columns."""
    out = attachment
    cut = []
    for c, w in widths:
        v = F.when(F.col(c) != "NULL", F.col(c))
        cut.append(F.when(F.length(v) > w, F.lit(c)))
        out = out.withColumn(f"_fit_{c}", F.substring(v, 1, w))
    names = F.filter(F.array(*cut), lambda x: x.isNotNull())
    out = out.withColumn("truncated", F.when(F.size(names) > 0, F.array_join(names, ",")))
    for c, _ in widths:
        out = out.withColumn(c, F.col(f"_fit_{c}")).drop(f"_fit_{c}")
    return out


def run_fit_to_widths(spark: SparkSession, base: str) -> DataFrame:
    out = fit_to_widths(Catalog(spark, base)["attachment"])
    return out.select("AttachmentID", "Title", "CopyrightHolder", "Credit", "truncated")


def run_shared_content_links(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return M.shared_content_links(cat["image_files"], cat["attachment"])


def run_fingerprint_files(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return M.fingerprint_files(cat["image_files"], cat["image_registry"])


def run_search_assets(spark: SparkSession, base: str) -> DataFrame:
    """Botany registry rows whose path contains 'undatabased', ignoring case."""
    return M.search_assets(Catalog(spark, base)["image_registry"], "original_path", "undatabased", False, "Botany")


def run_repair_filenames(spark: SparkSession, base: str) -> DataFrame:
    return M.repair_filenames(Catalog(spark, base)["image_registry"])


# Reference SQL (DuckDB; tables registered as views under their names) for the jobs above whose
# result plain SQL states.  Tests run each statement and compare it with the Spark job.

ORPHAN_ATTACHMENTS_SQL = """
SELECT AttachmentID, AttachmentLocation, OrigFilename FROM attachment WHERE CollectionObjectID IS NULL
"""

STORE_RECONCILIATION_SQL = """
WITH a AS (SELECT AttachmentLocation AS name, count(*) AS n FROM attachment
           WHERE AttachmentLocation IS NOT NULL GROUP BY 1),
     r AS (SELECT internal_filename AS name, count(*) AS n FROM image_registry
           WHERE internal_filename IS NOT NULL GROUP BY 1)
SELECT coalesce(a.name, r.name) AS name,
       CASE WHEN a.n IS NOT NULL AND r.n IS NOT NULL THEN 'both'
            WHEN a.n IS NOT NULL THEN 'catalog_only' ELSE 'registry_only' END AS side,
       coalesce(a.n, 0)::BIGINT AS n_attachments, coalesce(r.n, 0)::BIGINT AS n_registry
FROM a FULL OUTER JOIN r ON a.name = r.name
"""

SKELETON_SPECIMENS_SQL = """
SELECT c.CollectionObjectID, c.CatalogNumber, c.CollectingEventID FROM collectionobject c
WHERE c.Version = 0
  AND EXISTS (SELECT 1 FROM attachment a WHERE a.CollectionObjectID = c.CollectionObjectID)
  AND NOT EXISTS (SELECT 1 FROM determination d WHERE d.CollectionObjectID = c.CollectionObjectID)
"""

CONTENT_FINGERPRINTS_SQL = """
WITH p AS (SELECT DISTINCT lower(md5) AS md5, path FROM image_files WHERE md5 IS NOT NULL),
     k AS (SELECT DISTINCT lower(orig_md5) AS md5 FROM image_registry WHERE orig_md5 IS NOT NULL)
SELECT p.md5, count(*)::BIGINT AS n_files, string_agg(p.path, '|' ORDER BY p.path) AS paths,
       bool_or(k.md5 IS NOT NULL) AS known
FROM p LEFT JOIN k ON p.md5 = k.md5 GROUP BY p.md5
"""

COLLECTOR_YEARS_SQL = """
WITH pairs AS (
    SELECT DISTINCT c.AgentID, e.CollectingEventID, year(e.StartDate) AS y
    FROM collectingevent e, unnest(e.collectors) AS u(c) WHERE c.AgentID IS NOT NULL)
SELECT a.AgentID, max(p.y)::INT AS max_year, min(p.y)::INT AS min_year, median(p.y)::DOUBLE AS median_year
FROM (SELECT DISTINCT AgentID FROM agent) a LEFT JOIN pairs p ON p.AgentID = a.AgentID
GROUP BY a.AgentID
"""

REGISTRY_NAME_REPAIRS_SQL = """
SELECT id, original_filename AS old_name,
       CASE WHEN original_filename LIKE '%-0.jpg' THEN split_part(original_filename, '-', 1) || '.jpg'
            ELSE 'CASIZ ' || original_filename END AS new_name
FROM image_registry
WHERE original_filename LIKE '%-0.jpg' OR regexp_matches(lower(original_filename), '^[0-9]+\\.(jpg|jpeg)$')
"""

REGISTRY_SEARCH_SQL = """
SELECT id, original_filename, original_path, internal_filename, collection, orig_md5, redacted, datetime
FROM image_registry WHERE contains(lower(original_path), 'undatabased') AND lower(collection) = 'botany'
"""

SHARED_CONTENT_SQL = """
WITH cur AS (
    SELECT path, md5 FROM (
        SELECT path, md5, row_number() OVER (PARTITION BY path ORDER BY scanned_at DESC, length DESC,
                                             modified DESC, md5 DESC NULLS LAST) AS rn
        FROM image_files) WHERE rn = 1 AND md5 IS NOT NULL),
     links AS (SELECT a.OrigFilename, a.CollectionObjectID, lower(c.md5) AS md5
               FROM attachment a JOIN cur c ON c.path = a.OrigFilename WHERE a.CollectionObjectID IS NOT NULL)
SELECT md5, count(DISTINCT CollectionObjectID)::BIGINT AS n_specimens, count(DISTINCT OrigFilename)::BIGINT AS n_paths
FROM links GROUP BY md5 HAVING count(DISTINCT CollectionObjectID) >= 2
"""


def _fit(c: str, w: int) -> str:
    return f"substr(CASE WHEN {c} <> 'NULL' THEN {c} END, 1, {w})"


def _cut(c: str, w: int) -> str:
    return f"CASE WHEN length(CASE WHEN {c} <> 'NULL' THEN {c} END) > {w} THEN '{c}' END"


FITTED_ATTACHMENTS_SQL = f"""
SELECT AttachmentID, {_fit('Title', 255)} AS Title, {_fit('CopyrightHolder', 64)} AS CopyrightHolder,
       {_fit('Credit', 64)} AS Credit,
       nullif(concat_ws(',', {', '.join(_cut(c, w) for c, w in ATTACHMENT_WIDTHS)}), '') AS truncated
FROM attachment
"""

RELATED_ATTACHMENTS_SQL = """
WITH names AS (SELECT DISTINCT AttachmentLocation AS n FROM attachment WHERE AttachmentLocation IS NOT NULL),
     reg AS (SELECT id, original_filename FROM image_registry
             WHERE internal_filename IS NOT NULL AND internal_filename NOT IN (SELECT n FROM names)),
     rd AS (SELECT DISTINCT id, unnest(regexp_extract_all(original_filename, '[0-9]+')) AS d FROM reg),
     ad AS (SELECT DISTINCT AttachmentID, unnest(regexp_extract_all(regexp_extract(OrigFilename, '[^/]*$'), '[0-9]+'))
                AS d FROM attachment)
SELECT rd.id, ad.AttachmentID, min(rd.d) AS digits FROM rd JOIN ad ON rd.d = ad.d GROUP BY rd.id, ad.AttachmentID
"""

REDACTION_CHANGES_SQL = """
WITH policy AS (SELECT TaxonID FROM taxon WHERE RedactLocality),
     flagged AS (SELECT DISTINCT CollectionObjectID FROM determination
                 WHERE IsCurrent AND (TaxonID IN (SELECT TaxonID FROM policy)
                                      OR PreferredTaxonID IN (SELECT TaxonID FROM policy))),
     red AS (SELECT CollectionObjectID,
                    coalesce(YesNo2, false) OR CollectionObjectID IN (SELECT CollectionObjectID FROM flagged) AS r
             FROM collectionobject WHERE CollectionID = 4),
     per AS (SELECT a.AttachmentLocation AS internal_filename,
                    bool_or(coalesce(red.r, false) OR coalesce(a.IsPublic = false, false)) AS target
             FROM attachment a LEFT JOIN red ON red.CollectionObjectID = a.CollectionObjectID
             WHERE a.CollectionObjectID IS NOT NULL GROUP BY 1)
SELECT g.id, g.internal_filename, coalesce(g.redacted, false) AS old_redacted, per.target AS new_redacted
FROM image_registry g JOIN per ON per.internal_filename = g.internal_filename
WHERE lower(g.collection) = 'botany' AND coalesce(g.redacted, false) <> per.target
"""

COLLECTION_PURGE_SQL = """
WITH sk AS (""" + SKELETON_SPECIMENS_SQL + """),
     att AS (SELECT AttachmentID, AttachmentLocation FROM attachment
             WHERE CollectionObjectID IN (SELECT CollectionObjectID FROM collectionobject WHERE CollectionID = 4))
SELECT 'collectionobject' AS table_name, CollectionObjectID::BIGINT AS row_id FROM sk
UNION ALL SELECT DISTINCT 'collectingevent', CollectingEventID::BIGINT FROM sk WHERE CollectingEventID IS NOT NULL
UNION ALL SELECT DISTINCT 'attachment', AttachmentID::BIGINT FROM att
UNION ALL SELECT 'image_registry', id::BIGINT FROM image_registry
          WHERE lower(collection) = 'botany'
            AND internal_filename IN (SELECT AttachmentLocation FROM att WHERE AttachmentLocation IS NOT NULL)
"""
