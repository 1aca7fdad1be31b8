"""The images' nightly run: withdraw marked ones, load new ones, bring privacy flags in line, report the registry."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from curatorium.operators import maintenance as M
from curatorium.operators import publishing
from curatorium.operators.assets import registry_of
from curatorium.operators.changes import Changes
from curatorium.operators.curation import sync_zoology_redaction, with_new_flags
from curatorium.operators.freeform import describe_free_form
from curatorium.plans.freeform import analyzed, import_iz_images
from curatorium.plans.images import import_botany_images, import_fish_images
from curatorium.profiles import BOTANY, ICHTHYOLOGY, INVERTEBRATES
from curatorium.schemas import LINKS
from curatorium.session import materialize, shared_folder
from curatorium.sources.tables import Catalog
from curatorium.sources.versions import commit, current_catalog

COLLECTIONS = (BOTANY, ICHTHYOLOGY, INVERTEBRATES)


def withdraw_images(cat: Catalog, described: DataFrame | None = None) -> Changes:
    """Delete the attachments, specimen links and registry rows of zoology images whose sidecar asks for removal.

    Rows belong to a file if their path equals its path, ignoring case.  A file that only one of the two
    stores knows, or neither, loses nothing and is reported.
    """
    marked = analyzed(cat, described=described).where("status = 'removed_file'").select(F.lower("path").alias("file")).distinct()
    attached = cat["attachment"].select(F.lit("attachment").alias("table_name"), F.col("AttachmentID").alias("row_id"),
                                        F.col("OrigFilename").alias("path"))
    registered = registry_of(cat["image_registry"], INVERTEBRATES.registry_collection).select(
        F.lit("image_registry").alias("table_name"), F.col("id").alias("row_id"), F.col("original_path").alias("path"))
    rows = materialize(marked.join(attached.unionByName(registered), F.col("file") == F.lower("path")))
    stores = rows.groupBy("file").agg(F.count_distinct("table_name").alias("stores"), F.min("table_name").alias("found_in"))
    whole = stores.where("stores = 2").select("file")
    gone = materialize(rows.join(whole, "file", "left_semi").select("table_name", "row_id", "path"))
    attachments = gone.where("table_name = 'attachment'").select(F.col("row_id").alias("AttachmentID"))
    incomplete = marked.join(whole, "file", "left_anti").join(stores, "file", "left").select("file", "found_in")
    return Changes(result=gone, reports={"incomplete_removals": incomplete},
                   deletes={"attachment": attachments, LINKS: attachments,
                            "image_registry": gone.where("table_name = 'image_registry'").select(F.col("row_id").alias("id"))})


def every_link(cat: Catalog) -> DataFrame:
    """The attachments with one row for each specimen they show."""
    attachment = cat["attachment"]
    others = attachment.drop("CollectionObjectID").join(cat[LINKS].select("AttachmentID", "CollectionObjectID"), "AttachmentID")
    return attachment.unionByName(others.select(*attachment.columns))


def sync_flags(cat: Catalog) -> Changes:
    """Registry rows of all collections whose privacy flag must change, with the new flag."""
    tables = (cat["collectionobject"], cat["determination"], cat["taxon"])
    links = materialize(every_link(cat).select("AttachmentLocation", "CollectionObjectID", "IsPublic"))
    botany, _ = M.sync_redaction(cat["image_registry"], links, *tables)
    zoology, _ = sync_zoology_redaction(cat["image_registry"], links, *tables)
    flags = materialize(botany.select("id", "new_redacted").unionByName(zoology.select("id", "new_redacted")))
    changed = cat["image_registry"].join(flags.select("id"), "id", "left_semi").select(*cat["image_registry"].columns)
    return Changes(result=flags, updates={"image_registry": materialize(with_new_flags(changed, flags))})


def nightly(cat: Catalog, root: str) -> tuple[Catalog, DataFrame, DataFrame]:
    """One night's work, each step on the tables that the steps before wrote below `root`.

    Returns the catalog afterwards, a report with one row per collection, and the rejected files with
    their reasons.
    """
    before, counted = cat, []

    def count(df: DataFrame, **measures: Column) -> None:
        counted.append(df.groupBy(F.lower("collection").alias("name")).agg(*[m.alias(name) for name, m in measures.items()]))

    # The listing stays the same all night, so its free-form files are described once for both jobs that need them.
    described = materialize(describe_free_form(cat["image_files"], INVERTEBRATES.root))
    removal = withdraw_images(cat, described)
    cat = commit(removal, cat, root)
    removed = removal.deletes["image_registry"].distinct().withColumn("removed", F.lit(True))
    count(before["image_registry"].join(removed, "id", "left"), n_before=F.count(F.lit(1)), n_removed=F.count("removed"))
    rejects = []
    for load in (import_botany_images, import_fish_images, partial(import_iz_images, described=described)):
        changes = load(cat)
        rejects.append(changes.rejects)
        after = commit(changes, cat, root)
        count(after["image_registry"].join(cat["image_registry"].select("id"), "id", "left_anti"), n_added=F.count(F.lit(1)))
        cat = after
    cat = commit(sync_flags(cat), cat, root)
    count(cat["image_registry"], n_after=F.count(F.lit(1)), n_redacted=F.count_if("redacted"))

    measures = ("n_before", "n_removed", "n_added", "n_after", "n_redacted")
    sums = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counted).groupBy("name").agg(*[F.sum(m).alias(m) for m in measures])
    collections = cat.spark.createDataFrame([(p.registry_collection, p.registry_collection.lower()) for p in COLLECTIONS],
                                            "collection string, name string")
    report = collections.join(sums, "name", "left").select(
        "collection", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])
    return cat, report, reduce(DataFrame.unionByName, rejects)


def run_nightly(spark: SparkSession, base: str) -> DataFrame:
    root = shared_folder(spark, "nightly")
    return nightly(current_catalog(spark, base, root), root)[1]


def run_withdraw_images(spark: SparkSession, base: str) -> DataFrame:
    return withdraw_images(Catalog(spark, base)).result


def run_taxon_image_coverage(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return publishing.taxon_image_coverage(cat["taxon"], cat["determination"], cat["collectionobject"], cat["attachment"])


def run_export_images(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return publishing.export_images({t: cat[t] for t in ("attachment", "image_registry", "collectionobject", "determination", "taxon", "agent")})


# Reference SQL (DuckDB) for the two exports that plain SQL can state.
TAXON_COVERAGE_SQL = """
WITH RECURSIVE up(TaxonID, above) AS (
    SELECT TaxonID, TaxonID FROM taxon
    UNION SELECT u.TaxonID, p.TaxonID FROM up u JOIN taxon t ON t.TaxonID = u.above JOIN taxon p ON p.TaxonID = t.ParentID),
  placed AS (SELECT CollectionObjectID AS co, arg_min_null(TaxonID, DeterminationID) AS tx FROM determination
             WHERE IsCurrent AND CollectionObjectID IN (SELECT CollectionObjectID FROM collectionobject) GROUP BY 1),
  imaged AS (SELECT DISTINCT CollectionObjectID AS co FROM attachment)
SELECT t.TaxonID, count(*) FILTER (p.tx = t.TaxonID) AS n_own, count(p.co) AS n_specimens, count(i.co) AS n_imaged
FROM taxon t LEFT JOIN up u ON u.above = t.TaxonID LEFT JOIN placed p ON p.tx = u.TaxonID LEFT JOIN imaged i ON i.co = p.co
GROUP BY t.TaxonID
"""

_TEXT = "nullif(trim({0}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '')"
IMAGE_EXPORT_SQL = f"""
WITH d AS (SELECT CollectionObjectID AS co, arg_min_null(TaxonID, DeterminationID) AS tx FROM determination WHERE IsCurrent GROUP BY 1),
  policy AS (SELECT DISTINCT d.CollectionObjectID AS co FROM determination d JOIN taxon t
             ON t.TaxonID IN (d.TaxonID, d.PreferredTaxonID) WHERE t.RedactLocality AND d.IsCurrent),
  r AS (SELECT internal_filename, arg_min_null(url, id) AS url FROM image_registry
        GROUP BY 1 HAVING NOT bool_or(coalesce(redacted, false)))
SELECT a.AttachmentID, a.CollectionObjectID, c.CatalogNumber, t.FullName AS taxon_name, r.url,
       nullif(concat_ws(' ', {_TEXT.format('g.FirstName')}, {_TEXT.format('g.LastName')}), '') AS creator,
       {_TEXT.format('a.CopyrightHolder')} AS CopyrightHolder, {_TEXT.format('a.CopyrightDate')} AS CopyrightDate,
       {_TEXT.format('a.Credit')} AS Credit, {_TEXT.format('a.License')} AS License
FROM attachment a JOIN collectionobject c USING (CollectionObjectID) JOIN r ON r.internal_filename = a.AttachmentLocation
     LEFT JOIN d ON d.co = c.CollectionObjectID LEFT JOIN taxon t ON t.TaxonID = d.tx LEFT JOIN agent g ON g.AgentID = a.CreatorID
WHERE coalesce(a.IsPublic, true) AND NOT CASE
    WHEN c.CollectionID IN (4, 5) THEN coalesce(c.YesNo2, false) OR c.CollectionObjectID IN (SELECT co FROM policy)
    WHEN c.CollectionID = 6 THEN coalesce(c.YesNo1, false) ELSE false END
"""
