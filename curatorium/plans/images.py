"""Image loads of the barcode (botany) and series (ichthyology) profiles.

Files are keyed from their names, linked to specimens, deduplicated, checked against what is
already loaded, registered and attached, in one lazy plan.  Rejected files come back with a reason
instead of stopping the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.functions import paths as P
from curatorium.operators.assets import (
    assign_ordinals, dedupe_basenames, link_files, prefer_format, registry_of, specimen_redaction)
from curatorium.operators.changes import Changes
from curatorium.operators.keys import extract_barcodes, extract_series_numbers, filter_images
from curatorium.operators.registry import attachment_links, attachment_rows, create_attachments, internal_name, register_assets
from curatorium.plans import RUN_TIME
from curatorium.profiles import BOTANY, ICHTHYOLOGY, Profile
from curatorium.schemas import LINKS
from curatorium.session import materialize
from curatorium.sources.tables import Catalog


def _reject(df: DataFrame, reason: str) -> DataFrame:
    return df.select("path", F.lit(reason).alias("reason"))


def _finish(cat: Catalog, profile: Profile, new: DataFrame, key_col: str, redacted: DataFrame | None,
            rejects: DataFrame, actor: int, run_time: dt.datetime, converted_name: bool,
            with_writes: bool = True) -> Changes:
    """Ordinals, redaction, registry rows and attachments for the files that survived the checks."""
    links = assign_ordinals(new.select("CollectionObjectID", key_col, "path"), cat["attachment"], "ordinal")
    if redacted is not None:
        links = links.join(redacted, "CollectionObjectID", "left").withColumn(
            "redacted", F.coalesce(F.col("redacted"), F.lit(False)))
    else:
        links = links.withColumn("redacted", F.lit(False))
    result = links.select(
        F.col("CollectionObjectID").cast("bigint"), F.col(key_col).alias("CatalogNumber"), "path",
        F.col("ordinal").cast("int"), F.col("redacted").cast("boolean"))
    if not with_writes:
        return Changes(result=result, rejects=rejects)
    # The registry, the attachments and their links are all made from these rows.
    result = materialize(result)
    per_path = result.groupBy("path").agg(F.max("redacted").alias("redacted"))
    registry_rows, registry_rejects = register_assets(
        per_path, cat["image_registry"], cat["image_files"], profile.registry_collection, run_time,
        profile.image_base_url, converted_name=converted_name, reject_known=not converted_name)
    linked = result.select(
        "CollectionObjectID", "path", "redacted", F.col("ordinal"), F.lit(None).cast("boolean").alias("is_public"),
        internal_name(F.lit(profile.registry_collection), F.col("path")).alias("internal_filename"))
    created = materialize(create_attachments(linked, cat["attachment"], actor, run_time))
    return Changes(
        result=result,
        inserts={"image_registry": registry_rows, "attachment": attachment_rows(created), LINKS: attachment_links(created)},
        rejects=rejects.unionByName(registry_rejects),
    )


def import_botany_images(cat: Catalog, profile: Profile = BOTANY, actor: int = 1,
                         run_time: dt.datetime = RUN_TIME, with_writes: bool = True) -> Changes:
    """Load new botany images: barcode keys, specimen links, registry rows and attachments.

    Candidates are distinct listed image paths under the profile root whose names carry a barcode.
    Per (barcode, file name) the first path is kept, then per (barcode, stem) the last JPEG, else the
    last TIFF, else the first file.  Names with more than one dot are rejected; a file whose stem +
    '.jpg' is already registered is skipped.  Result: (CollectionObjectID, CatalogNumber, path,
    ordinal, redacted).  Because registered names are the converted '<stem>.jpg', a rerun after the
    writes adds nothing.  `with_writes=False` returns the result and rejects without building the
    registry and attachment rows.
    """
    candidates = filter_images(cat["image_files"], "barcode", profile.root).select("path")
    keyed = extract_barcodes(candidates, profile.catalog_width)
    linked = link_files(keyed, cat["collectionobject"], profile.collection_id, "barcode")
    unmatched = linked.filter(F.col("CollectionObjectID").isNull())
    matched = linked.filter(F.col("CollectionObjectID").isNotNull())
    deduped = dedupe_basenames(matched, "barcode", extra=("CollectionObjectID",))
    preferred = prefer_format(deduped, "barcode", extra=("CollectionObjectID",)).drop("stem")
    name = P.file_name(F.col("path"))
    multi_dot = F.size(F.split(name, r"\.")) > 2
    single = preferred.filter(~multi_dot)
    registered = (registry_of(cat["image_registry"], profile.registry_collection)
                  .select(F.col("original_filename").alias("_reg_name")).filter(F.col("_reg_name").isNotNull())
                  .distinct())
    with_name = single.withColumn("_reg_name", F.concat(P.stem_first_dot(name), F.lit(".jpg")))
    new = with_name.join(registered, "_reg_name", "left_anti").drop("_reg_name")
    already = with_name.join(registered, "_reg_name", "left_semi")
    rejects = (_reject(unmatched, "no_specimen")
               .unionByName(_reject(preferred.filter(multi_dot), "multiple_dots"))
               .unionByName(_reject(already, "already_imported")))
    redacted = specimen_redaction(cat["collectionobject"], cat["determination"], cat["taxon"], (profile.collection_id,))
    return _finish(cat, profile, new, "barcode", redacted, rejects, actor, run_time, converted_name=True,
                   with_writes=with_writes)


def import_fish_images(cat: Catalog, profile: Profile = ICHTHYOLOGY, actor: int = 4,
                       run_time: dt.datetime = RUN_TIME, with_writes: bool = True) -> Changes:
    """Load new ichthyology images keyed by series catalog numbers ('CAS-ICH' / 'CAS-SU ' + 6 digits).

    Files already registered under their exact path, or already linked to the same specimen, are
    skipped.  The series profile never redacts.
    """
    candidates = filter_images(cat["image_files"], "series", profile.root).select("path")
    keyed = extract_series_numbers(candidates, profile.catalog_width)
    malformed = keyed.filter(F.col("rejected"))
    keyed = keyed.filter(~F.col("rejected")).drop("rejected")
    linked = link_files(keyed, cat["collectionobject"], profile.collection_id, "catalog_number")
    unmatched = linked.filter(F.col("CollectionObjectID").isNull())
    matched = linked.filter(F.col("CollectionObjectID").isNotNull())
    deduped = dedupe_basenames(matched, "catalog_number", extra=("CollectionObjectID",))
    preferred = prefer_format(deduped, "catalog_number", extra=("CollectionObjectID",)).drop("stem")
    reg_paths = (registry_of(cat["image_registry"], profile.registry_collection)
                 .select(F.col("original_path").alias("path")).filter(F.col("path").isNotNull()).distinct())
    linked_before = (cat["attachment"].filter(F.col("CollectionObjectID").isNotNull())
                     .select("CollectionObjectID", F.col("OrigFilename").alias("path")).distinct())
    not_registered = preferred.join(reg_paths, "path", "left_anti")
    new = not_registered.join(linked_before, ["CollectionObjectID", "path"], "left_anti")
    rejects = (_reject(malformed, "malformed_name")
               .unionByName(_reject(unmatched, "no_specimen"))
               .unionByName(_reject(preferred.join(reg_paths, "path", "left_semi"), "already_registered"))
               .unionByName(_reject(not_registered.join(linked_before, ["CollectionObjectID", "path"], "left_semi"),
                                    "already_linked")))
    return _finish(cat, profile, new, "catalog_number", None, rejects, actor, run_time, converted_name=False,
                   with_writes=with_writes)


def run_import_botany_images(spark: SparkSession, base: str) -> DataFrame:
    """Botany image load over the catalog folder `base`; returns the linked files."""
    return import_botany_images(Catalog(spark, base), with_writes=False).result


def run_import_fish_images(spark: SparkSession, base: str) -> DataFrame:
    """Ichthyology image load over the catalog folder `base`; returns the linked files."""
    return import_fish_images(Catalog(spark, base), with_writes=False).result


# Steps of the image loads, each over the whole listing.

BOTANY_ROOT, FISH_ROOT, IZ_ROOT = BOTANY.root, ICHTHYOLOGY.root, "/data/iz/"


def botany_keyed(cat: Catalog) -> DataFrame:
    """Distinct botany paths keyed by barcode."""
    paths = cat["image_files"].filter(F.col("path").startswith(BOTANY_ROOT)).select("path").distinct()
    return extract_barcodes(paths, BOTANY.catalog_width)


def run_filter_images(spark: SparkSession, base: str) -> DataFrame:
    return filter_images(Catalog(spark, base)["image_files"], "barcode")


def run_extract_barcodes(spark: SparkSession, base: str) -> DataFrame:
    return botany_keyed(Catalog(spark, base))


def run_extract_series_numbers(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    paths = cat["image_files"].filter(F.col("path").startswith(FISH_ROOT)).select("path").distinct()
    return extract_series_numbers(paths, ICHTHYOLOGY.catalog_width)


def run_link_files(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return link_files(botany_keyed(cat), cat["collectionobject"], BOTANY.collection_id, "barcode").select(
        "path", "barcode", F.col("CollectionObjectID").cast("bigint"))


def run_dedupe_basenames(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_basenames(botany_keyed(Catalog(spark, base)), "barcode").select("barcode", "path")


def run_prefer_format(spark: SparkSession, base: str) -> DataFrame:
    kept = dedupe_basenames(botany_keyed(Catalog(spark, base)), "barcode")
    return prefer_format(kept, "barcode").select("barcode", "stem", "path")


def run_specimen_redaction(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return specimen_redaction(cat["collectionobject"], cat["determination"], cat["taxon"])


def run_register_assets(spark: SparkSession, base: str) -> DataFrame:
    """Registry rows for the distinct botany paths not yet registered under their exact path."""
    cat = Catalog(spark, base)
    paths = cat["image_files"].filter(F.col("path").startswith(BOTANY_ROOT)).select("path").distinct()
    rows, _ = register_assets(paths, cat["image_registry"], cat["image_files"], BOTANY.registry_collection, RUN_TIME,
                              BOTANY.image_base_url)
    return rows.select("id", "original_filename", "original_path", "collection", "redacted", "internal_filename", "url",
                       "datetime", "orig_md5")


def create_skeletons(cat: Catalog, existing_only: bool = False, actor: int = 1,
                     run_time: dt.datetime = RUN_TIME) -> Changes:
    """One empty event and one version-0 specimen per unmatched botany image barcode."""
    from curatorium.operators.numbering import assign_ids, table_max

    candidates = filter_images(cat["image_files"], "barcode", BOTANY_ROOT).select("path")
    keyed = extract_barcodes(candidates, BOTANY.catalog_width)
    linked = link_files(keyed, cat["collectionobject"], BOTANY.collection_id, "barcode")
    barcodes = linked.filter(F.col("CollectionObjectID").isNull()).select(F.col("barcode").alias("CatalogNumber")).distinct()
    if existing_only:
        barcodes = barcodes.limit(0)
    rows = assign_ids(barcodes, table_max(cat["collectionobject"], "CollectionObjectID"), ["CatalogNumber"],
                      "CollectionObjectID")
    rows = rows.join(assign_ids(barcodes, table_max(cat["collectingevent"], "CollectingEventID"), ["CatalogNumber"],
                                "CollectingEventID"), "CatalogNumber")
    stamp = F.lit(run_time).cast("timestamp_ntz")
    result = rows.select("CatalogNumber", F.lit(BOTANY.collection_id).cast("bigint").alias("CollectionID"),
                         F.lit(0).alias("Version"), "CollectionObjectID", "CollectingEventID")
    events = rows.select("CollectingEventID", stamp.alias("TimestampCreated"),
                         F.lit(actor).cast("bigint").alias("CreatedByAgentID"),
                         F.md5(F.concat(F.lit("skeleton-event\u0001"), "CatalogNumber")).alias("GUID"))
    specimens = result.select("CollectionObjectID", "CatalogNumber", "CollectingEventID", "CollectionID", "Version",
                              stamp.alias("TimestampCreated"), F.lit(actor).cast("bigint").alias("CreatedByAgentID"),
                              F.md5(F.concat(F.lit("skeleton\u0001"), "CatalogNumber")).alias("GUID"))
    return Changes(result=result, inserts={"collectingevent": events, "collectionobject": specimens})


def run_create_skeletons(spark: SparkSession, base: str) -> DataFrame:
    return create_skeletons(Catalog(spark, base)).result


def keyed_files(cat: Catalog) -> DataFrame:
    """(profile, catalog_key, path) of every loadable image under the three roots; a file may
    carry several keys."""
    from curatorium.operators import freeform as FF

    files = cat["image_files"]
    bot = extract_barcodes(filter_images(files, "barcode", BOTANY_ROOT).select("path"), BOTANY.catalog_width)
    fish = extract_series_numbers(filter_images(files, "series", FISH_ROOT).select("path"), ICHTHYOLOGY.catalog_width)
    iz_paths = filter_images(files, "free_form", IZ_ROOT).select("path")
    tags = FF.read_tags(files.filter(F.col("path").startswith(IZ_ROOT)))
    iz = FF.resolve_catalog_ids(iz_paths, tags).select("path", F.explode("ids").alias("_id"))
    return (bot.select(F.lit("barcode").alias("profile"), F.col("barcode").alias("catalog_key"), "path")
            .unionByName(fish.filter(~F.col("rejected")).select(F.lit("series").alias("profile"),
                                                                  F.col("catalog_number").alias("catalog_key"), "path"))
            .unionByName(iz.select(F.lit("free_form").alias("profile"), F.col("_id").cast("string").alias("catalog_key"),
                                   "path")))


def run_group_files_by_key(spark: SparkSession, base: str) -> DataFrame:
    keyed = keyed_files(Catalog(spark, base)).distinct()
    return keyed.groupBy("profile", "catalog_key").agg(
        F.count(F.lit(1)).alias("n_files"), F.array_join(F.array_sort(F.collect_list("path")), "|").alias("paths"))


def human_size(n) -> F.Column:
    """Base-1024 size with one decimal and the largest unit whose value is at least 1."""
    n = n.cast("double")
    return (F.when(n >= 1024 ** 3, F.concat(F.format_string("%.1f", n / 1024 ** 3), F.lit("GB")))
            .when(n >= 1024 ** 2, F.concat(F.format_string("%.1f", n / 1024 ** 2), F.lit("MB")))
            .when(n >= 1024, F.concat(F.format_string("%.1f", n / 1024), F.lit("KB")))
            .otherwise(F.concat(F.format_string("%.1f", n), F.lit("B"))))


def report_duplicate_names(cat: Catalog) -> DataFrame:
    """Botany paths whose (barcode, file name) pair has two or more distinct paths, with sizes.

    Counts are a grouped aggregate joined back, so a hot pair is combined map-side and the join
    can be split by adaptive skew handling instead of one window partition holding it all.
    """
    from curatorium.operators.listing import current_files

    keyed = botany_keyed(cat).withColumn("file_name", P.file_name(F.col("path")))
    counts = keyed.groupBy("barcode", "file_name").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    dup = keyed.join(counts.drop("_n"), ["barcode", "file_name"], "left_semi")
    sizes = current_files(cat["image_files"].join(dup.select("path"), "path", "left_semi"), ("length",))
    return dup.join(sizes, "path", "left").select("barcode", "file_name", "path", human_size(F.col("length")).alias("size"))


def run_report_duplicate_names(spark: SparkSession, base: str) -> DataFrame:
    return report_duplicate_names(Catalog(spark, base))


def drop_imported_flags(cat: Catalog) -> DataFrame:
    """The four 'already imported' flags of every listed path with a specimen."""
    from curatorium.operators import freeform as FF
    from curatorium.operators.assets import imported_flags

    files = cat["image_files"]
    co = cat["collectionobject"]
    bot = link_files(botany_keyed(cat), co, BOTANY.collection_id, "barcode").filter(
        F.col("CollectionObjectID").isNotNull()).select("path", "CollectionObjectID",
                                                        F.lit(BOTANY.registry_collection).alias("collection"))
    fish_paths = files.filter(F.col("path").startswith(FISH_ROOT)).select("path").distinct()
    fish = extract_series_numbers(fish_paths).filter(~F.col("rejected"))
    fish = link_files(fish, co, ICHTHYOLOGY.collection_id, "catalog_number").filter(
        F.col("CollectionObjectID").isNotNull()).select("path", "CollectionObjectID",
                                                        F.lit(ICHTHYOLOGY.registry_collection).alias("collection"))
    iz_paths = files.filter(F.col("path").startswith(IZ_ROOT)).select("path").distinct()
    iz_ids = FF.resolve_catalog_ids(iz_paths, FF.read_tags(files.filter(F.col("path").startswith(IZ_ROOT))))
    iz = FF.link_to_specimens(iz_ids.withColumn("status", F.lit("success")), co, 6).withColumn("collection", F.lit("IZ"))
    linked = bot.unionByName(fish).unionByName(iz)
    flags = imported_flags(linked, cat["image_registry"], cat["attachment"])
    return flags.groupBy("path").agg(*[F.bool_or(c).alias(c) for c in ("by_stem", "by_path", "by_any", "by_link")])


def run_drop_imported(spark: SparkSession, base: str) -> DataFrame:
    return drop_imported_flags(Catalog(spark, base))


def specimen_image_status(cat: Catalog) -> DataFrame:
    """Per specimen: distinct listed images carrying its number, how many are registered under
    their exact path, and how many attachments link to it."""
    co = cat["collectionobject"]
    keyed = keyed_files(cat).distinct()
    coll = F.when(F.col("profile") == "barcode", 4).when(F.col("profile") == "series", 5).otherwise(6)
    keyed = keyed.withColumn("_coll", coll)
    specimens = co.select("CollectionObjectID", F.col("CollectionID").alias("_coll"),
                          F.col("CatalogNumber").alias("catalog_key"))
    lowest = specimens.groupBy("_coll", "catalog_key").agg(F.min("CollectionObjectID").alias("_botany_id"))
    matched = keyed.join(specimens, ["_coll", "catalog_key"])
    matched = matched.join(lowest, ["_coll", "catalog_key"]).filter(
        (F.col("_coll") != 4) | (F.col("CollectionObjectID") == F.col("_botany_id")))
    registered = cat["image_registry"].select(F.col("original_path").alias("path")).filter(
        F.col("path").isNotNull()).distinct().withColumn("_reg", F.lit(1))
    per = (matched.select("CollectionObjectID", "path").distinct().join(registered, "path", "left")
           .groupBy("CollectionObjectID").agg(F.count(F.lit(1)).alias("n_listed"),
                                              F.count("_reg").alias("n_registered")))
    att = cat["attachment"].filter(F.col("CollectionObjectID").isNotNull()).groupBy("CollectionObjectID").agg(
        F.count(F.lit(1)).alias("n_attached"))
    out = co.select("CollectionObjectID").distinct().join(per, "CollectionObjectID", "left").join(
        att, "CollectionObjectID", "left")
    return out.select(F.col("CollectionObjectID").cast("bigint"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_listed", "n_registered", "n_attached")])


def run_specimen_image_status(spark: SparkSession, base: str) -> DataFrame:
    return specimen_image_status(Catalog(spark, base))


SCAN_ROOTS = (BOTANY_ROOT, FISH_ROOT, IZ_ROOT)


def run_scan_files(spark: SparkSession, base: str) -> DataFrame:
    from curatorium.operators.listing import scan_files

    return scan_files(Catalog(spark, base)["image_files"], SCAN_ROOTS)


def run_describe_paths(spark: SparkSession, base: str) -> DataFrame:
    from curatorium.operators.workplans import describe_paths

    return describe_paths(Catalog(spark, base)["image_files"])


def run_plan_conversions(spark: SparkSession, base: str) -> DataFrame:
    from curatorium.operators.workplans import plan_conversions

    return plan_conversions(Catalog(spark, base)["image_files"])


def run_plan_resizes(spark: SparkSession, base: str) -> DataFrame:
    from curatorium.operators.workplans import plan_resizes

    return plan_resizes(Catalog(spark, base)["image_files"])


def run_select_batch_folders(spark: SparkSession, base: str) -> DataFrame:
    from curatorium.operators.workplans import select_batch_folders

    return select_batch_folders(Catalog(spark, base)["image_files"])


# Reference SQL (DuckDB) for the barcode keying and the botany link: first digit run of the file
# name without leading zeros, padded to nine digits, matched to the lowest botany specimen id.
BOTANY_BARCODES_SQL = """
WITH p AS (SELECT DISTINCT path, regexp_extract(regexp_extract(path, '[^/]*$'), '[0-9]+') AS d
           FROM image_files WHERE starts_with(path, '/data/botany/')),
     k AS (SELECT path, coalesce(nullif(ltrim(d, '0'), ''), '0') AS s FROM p WHERE d <> '')
SELECT path, CASE WHEN length(s) >= 9 THEN s ELSE lpad(s, 9, '0') END AS barcode FROM k
"""

BOTANY_LINKS_SQL = """
WITH b AS (""" + BOTANY_BARCODES_SQL + """),
     s AS (SELECT CatalogNumber, min(CollectionObjectID) AS id FROM collectionobject
           WHERE CollectionID = 4 GROUP BY CatalogNumber)
SELECT b.path, b.barcode, s.id::BIGINT AS CollectionObjectID FROM b LEFT JOIN s ON s.CatalogNumber = b.barcode
"""

BASENAME_DEDUPE_SQL = """
WITH b AS (""" + BOTANY_BARCODES_SQL + """)
SELECT barcode, min(path) AS path FROM b GROUP BY barcode, regexp_extract(path, '[^/]*$')
"""

SPECIMEN_REDACTION_SQL = """
WITH policy AS (SELECT TaxonID FROM taxon WHERE RedactLocality),
     flagged AS (SELECT DISTINCT CollectionObjectID FROM determination
                 WHERE IsCurrent AND (TaxonID IN (SELECT TaxonID FROM policy)
                                      OR PreferredTaxonID IN (SELECT TaxonID FROM policy)))
SELECT c.CollectionObjectID,
       CASE WHEN c.CollectionID = 4
            THEN coalesce(c.YesNo2, false) OR c.CollectionObjectID IN (SELECT CollectionObjectID FROM flagged)
            ELSE coalesce(c.YesNo1, false) END AS redacted
FROM collectionobject c WHERE c.CollectionID IN (4, 6)
"""

CONVERSION_PLAN_SQL = """
WITH cur AS (
    SELECT path, length FROM (
        SELECT path, length, row_number() OVER (PARTITION BY path ORDER BY scanned_at DESC, length DESC,
                                                modified DESC, md5 DESC NULLS LAST) AS rn
        FROM image_files) WHERE rn = 1),
     e AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS name FROM cur),
     x AS (SELECT path, length, CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '[^.]*$')) END AS ext
           FROM e)
SELECT path,
       CASE WHEN ext IN ('jpg', 'jpeg') THEN CASE WHEN length < 1000 THEN 'reject' ELSE 'pass' END
            WHEN ext IN ('tif', 'tiff') THEN 'convert' WHEN ext = 'dng' THEN 'convert_via_tiff' ELSE 'pass' END AS action,
       CASE WHEN ext IN ('tif', 'tiff', 'dng') THEN regexp_replace(path, '\\.[^./]*$', '.jpg') END AS target
FROM x
"""

FORMAT_PREFERENCE_SQL = """
WITH k AS (""" + BASENAME_DEDUPE_SQL + """),
     n AS (SELECT barcode, path, regexp_extract(path, '[^/]*$') AS name FROM k),
     s AS (SELECT barcode, path,
                  CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '^(.*)\\.[^.]*$', 1) ELSE name END AS stem,
                  CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '[^.]*$')) END AS ext
           FROM n)
SELECT barcode, stem,
       coalesce(max(path) FILTER (WHERE ext IN ('jpg', 'jpeg')), max(path) FILTER (WHERE ext IN ('tif', 'tiff')),
                min(path)) AS path
FROM s GROUP BY barcode, stem
"""

PATH_PARTS_SQL = """
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM image_files),
     x AS (SELECT path, name, CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '[^.]*$')) END AS ext
           FROM p)
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, name AS file_name,
       CASE WHEN strpos(name, '.') > 0 THEN regexp_extract(name, '^(.*)\\.[^.]*$', 1) ELSE name END AS stem,
       ext AS extension, regexp_extract(path, '[^/]*/[^/]*$') AS tail,
       CASE WHEN ext IN ('tif', 'tiff') THEN 'image/tiff' WHEN ext IN ('jpg', 'jpeg') THEN 'image/jpeg'
            WHEN ext = 'gif' THEN 'image/gif' WHEN ext = 'png' THEN 'image/png'
            WHEN ext = 'pdf' THEN 'application/pdf' END AS mime
FROM x
"""

SCANNED_FILES_SQL = """
WITH r AS (SELECT *, CASE WHEN starts_with(path, '/data/botany/') THEN '/data/botany/'
                          WHEN starts_with(path, '/data/ichthyology/') THEN '/data/ichthyology/'
                          WHEN starts_with(path, '/data/iz/') THEN '/data/iz/' END AS root
           FROM image_files),
     v AS (SELECT * FROM r WHERE root IS NOT NULL
             AND NOT regexp_matches('/' || regexp_extract(substr(path, length(root) + 1), '^(.*)/[^/]*$', 1), '/\\.')),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY scanned_at DESC, length DESC, modified DESC,
                                             md5 DESC NULLS LAST) AS rn FROM v)
SELECT path, root, length, modified, md5 FROM ranked WHERE rn = 1
"""

BARCODE_IMAGES_SQL = """
WITH c AS (SELECT path, magic FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY scanned_at DESC, length DESC, modified DESC,
                                 md5 DESC NULLS LAST, magic DESC NULLS LAST) AS rn FROM image_files) WHERE rn = 1),
     n AS (SELECT path, magic, regexp_extract(path, '[^/]*$') AS name FROM c),
     x AS (SELECT *, CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '[^.]*$')) END AS ext FROM n)
SELECT path, name AS file_name FROM x
WHERE strpos(name, '.') > 0
  AND (ext IN ('tif', 'tiff') OR coalesce(starts_with(lower(magic), 'ffd8ff') OR starts_with(lower(magic), '49492a00')
       OR starts_with(lower(magic), '4d4d002a') OR starts_with(lower(magic), '89504e47'), false))
  AND regexp_matches(lower(name), '^cas[0-9]*[-_]*[a-z0-9]?.(jpg|jpeg|tif)')
"""

SERIES_NUMBERS_SQL = """
WITH p AS (SELECT DISTINCT path, lower(regexp_extract(path, '[^/]*$')) AS n FROM image_files
           WHERE starts_with(path, '/data/ichthyology/')),
     m AS (SELECT path, regexp_matches(n, '^cas-(ich)?(su)?-([0-9]+)') AS ok,
                  regexp_extract(n, '^cas-(ich)?(su)?-([0-9]+)', 1) AS ich, regexp_extract(n, '^cas-(ich)?(su)?-([0-9]+)', 2) AS su,
                  coalesce(nullif(ltrim(regexp_extract(n, '^cas-(ich)?(su)?-([0-9]+)', 3), '0'), ''), '0') AS d FROM p),
     k AS (SELECT path, CASE WHEN ok AND ich <> '' THEN 'CAS-ICH' WHEN ok AND su <> '' THEN 'CAS-SU ' END AS prefix, d FROM m)
SELECT path, CASE WHEN prefix IS NOT NULL THEN prefix || CASE WHEN length(d) >= 6 THEN d ELSE lpad(d, 6, '0') END END
       AS catalog_number, prefix IS NULL AS rejected
FROM k
"""

SKELETON_BARCODES_SQL = """
WITH img AS (""" + BARCODE_IMAGES_SQL + """),
     k AS (SELECT path, regexp_extract(file_name, '[0-9]+') AS d FROM img),
     b AS (SELECT DISTINCT CASE WHEN length(coalesce(nullif(ltrim(d, '0'), ''), '0')) >= 9
                                THEN coalesce(nullif(ltrim(d, '0'), ''), '0')
                                ELSE lpad(coalesce(nullif(ltrim(d, '0'), ''), '0'), 9, '0') END AS CatalogNumber
           FROM k WHERE d <> '' AND starts_with(path, '/data/botany/')),
     u AS (SELECT CatalogNumber FROM b WHERE CatalogNumber NOT IN (
               SELECT CatalogNumber FROM collectionobject WHERE CollectionID = 4 AND CatalogNumber IS NOT NULL))
SELECT CatalogNumber, 4::BIGINT AS CollectionID, 0 AS Version,
       ((SELECT max(CollectionObjectID) FROM collectionobject) + row_number() OVER (ORDER BY CatalogNumber))::BIGINT
           AS CollectionObjectID,
       ((SELECT max(CollectingEventID) FROM collectingevent) + row_number() OVER (ORDER BY CatalogNumber))::BIGINT
           AS CollectingEventID
FROM u
"""
