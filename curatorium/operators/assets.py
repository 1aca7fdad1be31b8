"""Linking listed image files to specimens: dedupe, format choice, imported-file checks, ordinals, redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curatorium.functions import paths as P
from curatorium.operators.numbering import number_rows
from curatorium.profiles import Profile


def specimens_by_number(collectionobject: DataFrame, collection_id: int) -> DataFrame:
    """(CatalogNumber, CollectionObjectID) of one collection; a repeated number keeps its lowest id."""
    return (collectionobject.filter(F.col("CollectionID") == collection_id)
            .filter(F.col("CatalogNumber").isNotNull())
            .groupBy("CatalogNumber").agg(F.min("CollectionObjectID").alias("CollectionObjectID")))


def link_files(keyed: DataFrame, collectionobject: DataFrame, collection_id: int, key: str = "barcode") -> DataFrame:
    """Keyed paths with the CollectionObjectID whose CatalogNumber equals the key (null when unmatched)."""
    specimens = specimens_by_number(collectionobject, collection_id)
    return keyed.join(specimens, keyed[key] == specimens["CatalogNumber"], "left").drop("CatalogNumber")


def dedupe_basenames(keyed: DataFrame, key: str = "barcode", extra: tuple = ()) -> DataFrame:
    """For each (key, file name), compared case-sensitively, keep the smallest path in byte order."""
    name = P.file_name(F.col("path"))
    return (keyed.withColumn("_name", name)
            .groupBy(key, *extra, "_name").agg(F.min("path").alias("path")).drop("_name"))


def prefer_format(keyed: DataFrame, key: str = "barcode", extra: tuple = ()) -> DataFrame:
    """For each (key, stem) keep the last JPEG by path, else the last TIFF, else the first path."""
    name = P.file_name(F.col("path"))
    ext = P.extension(name)
    return (keyed.withColumn("stem", P.stem_last_dot(name)).withColumn("_ext", ext)
            .groupBy(key, *extra, "stem")
            .agg(F.max(F.when(F.col("_ext").isin("jpg", "jpeg"), F.col("path"))).alias("_jpg"),
                 F.max(F.when(F.col("_ext").isin("tif", "tiff"), F.col("path"))).alias("_tif"),
                 F.min("path").alias("_first"))
            .select(key, *extra, "stem", F.coalesce("_jpg", "_tif", "_first").alias("path")))


def specimen_redaction(collectionobject: DataFrame, determination: DataFrame, taxon: DataFrame,
                       collection_ids: tuple[int, ...] = (4, 6)) -> DataFrame:
    """Whether each specimen's images must be redacted, by its collection's rule.

    Botany (4): YesNo2, or a current determination whose taxon or preferred taxon has RedactLocality.
    Free-form zoology (6): YesNo1.  Null flags and taxa without a policy count as false.
    """
    policy = taxon.filter(F.col("RedactLocality") == F.lit(True)).select(F.col("TaxonID").alias("_tid"))
    current = (determination.filter(F.col("IsCurrent") == F.lit(True))
               .select("CollectionObjectID",
                       F.explode(F.array_distinct(F.array("TaxonID", "PreferredTaxonID"))).alias("_tid"))
               .filter(F.col("_tid").isNotNull()))
    flagged = current.join(policy, "_tid", "left_semi").select("CollectionObjectID").distinct() \
        .withColumn("_tax_redact", F.lit(True))
    specimens = collectionobject.filter(F.col("CollectionID").isin(*collection_ids)).select(
        "CollectionObjectID", "CollectionID", "YesNo1", "YesNo2")
    joined = specimens.join(flagged, "CollectionObjectID", "left")
    redacted = (F.when(F.col("CollectionID") == 4,
                       F.coalesce(F.col("YesNo2"), F.lit(False)) | F.coalesce(F.col("_tax_redact"), F.lit(False)))
                .when(F.col("CollectionID") == 6, F.coalesce(F.col("YesNo1"), F.lit(False)))
                .otherwise(F.lit(False)))
    return joined.select("CollectionObjectID", redacted.alias("redacted"))


def highest_ordinals(attachment: DataFrame) -> DataFrame:
    """Each linked specimen's highest existing Ordinal."""
    return (attachment.filter(F.col("CollectionObjectID").isNotNull())
            .groupBy("CollectionObjectID").agg(F.max("Ordinal").alias("_max_ordinal")))


def assign_ordinals(new_links: DataFrame, attachment: DataFrame, name: str = "ordinal") -> DataFrame:
    """Number each specimen's new links on from its highest ordinal (or from 0), in path order.

    `new_links` must hold one row per (CollectionObjectID, path).  The numbering is range-partitioned,
    so a specimen with very many new files is spread over many tasks.
    """
    numbered = number_rows(new_links, ["CollectionObjectID"], ["path"], name="_seq")
    highest = highest_ordinals(attachment)
    return (numbered.join(highest, "CollectionObjectID", "left")
            .withColumn(name, (F.coalesce(F.col("_max_ordinal"), F.lit(-1)) + F.col("_seq")).cast("int"))
            .drop("_seq", "_max_ordinal"))


def registry_of(image_registry: DataFrame, collection: str) -> DataFrame:
    """Registry rows of one collection, its name compared ignoring case."""
    return image_registry.filter(F.lower(F.col("collection")) == collection.lower())


def imported_flags(files: DataFrame, image_registry: DataFrame, attachment: DataFrame) -> DataFrame:
    """The four 'already imported' tests for (path, collection, CollectionObjectID) rows.

    by_stem: stem (up to the first dot) + '.jpg' is a registry original_filename of the collection.
    by_path: the path is a registry original_path of the collection.
    by_any: the lower-cased path is a lower-cased attachment OrigFilename or registry original_path.
    by_link: an attachment has OrigFilename = path and the file's specimen (any of them).
    Every test is an equi-join against a distinct key set, so no row multiplies.
    """
    reg = image_registry.select(F.lower("collection").alias("_coll"), "original_filename", "original_path")
    stems = reg.select("_coll", F.col("original_filename").alias("_stem_name"), F.lit(True).alias("_s")) \
        .filter(F.col("_stem_name").isNotNull()).distinct()
    paths = reg.select("_coll", F.col("original_path").alias("_rpath"), F.lit(True).alias("_p")) \
        .filter(F.col("_rpath").isNotNull()).distinct()
    any_names = (attachment.select(F.lower("OrigFilename").alias("_lp"))
                 .unionByName(image_registry.select(F.lower("original_path").alias("_lp")))
                 .filter(F.col("_lp").isNotNull()).distinct().withColumn("_a", F.lit(True)))
    links = (attachment.filter(F.col("CollectionObjectID").isNotNull() & F.col("OrigFilename").isNotNull())
             .select(F.col("OrigFilename").alias("_lpath"), F.col("CollectionObjectID").alias("_lco"))
             .distinct().withColumn("_l", F.lit(True)))
    f = files.withColumn("_coll", F.lower("collection")).withColumn(
        "_stem_name", F.concat(P.stem_first_dot(P.file_name(F.col("path"))), F.lit(".jpg")))
    f = f.join(stems, ["_coll", "_stem_name"], "left")
    f = f.join(paths, (f["_coll"] == paths["_coll"]) & (f["path"] == paths["_rpath"]), "left").drop(paths["_coll"])
    f = f.join(any_names, F.lower(f["path"]) == any_names["_lp"], "left")
    f = f.join(links, (f["path"] == links["_lpath"]) & (f["CollectionObjectID"] == links["_lco"]), "left")
    return f.select(
        "path", "collection", "CollectionObjectID",
        F.coalesce("_s", F.lit(False)).alias("by_stem"), F.coalesce("_p", F.lit(False)).alias("by_path"),
        F.coalesce("_a", F.lit(False)).alias("by_any"), F.coalesce("_l", F.lit(False)).alias("by_link"))


def drop_imported(files: DataFrame, image_registry: DataFrame, attachment: DataFrame, by: str) -> DataFrame:
    """Keep the files whose chosen 'already imported' test is false."""
    flags = imported_flags(files, image_registry, attachment)
    return flags.filter(~F.col(by)).drop("by_stem", "by_path", "by_any", "by_link")
