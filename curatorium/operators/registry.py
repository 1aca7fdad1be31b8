"""The image registry and catalog attachments: register new files, attach them, number the links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from curatorium.functions import paths as P
from curatorium.operators.assets import assign_ordinals, registry_of
from curatorium.operators.listing import current_files
from curatorium.operators.numbering import assign_ids, table_max
from curatorium.session import broadcast_if_few, materialize


def internal_name(collection, path) -> F.Column:
    """A 32-hex-character registry name + '.jpg', a deterministic function of collection and path."""
    return F.concat(F.md5(F.concat_ws("\u0001", collection, path)), F.lit(".jpg"))


def register_assets(paths: DataFrame, image_registry: DataFrame, image_files: DataFrame, collection: str,
                    run_time: dt.datetime, base_url: str = "https://images.example.org",
                    converted_name: bool = False, reject_known: bool = True) -> tuple[DataFrame, DataFrame]:
    """Registry rows for new files, and the rejected ones.

    `paths` holds distinct paths and optionally a `redacted` flag.  A path that is already an
    original_path of the collection is rejected.  `converted_name` registers the JPEG produced by
    conversion (stem + '.jpg') instead of the listed file name.  `reject_known=False` registers every
    given path, for a load that decides what is new by its own test.
    Returns (new registry rows, rejects(path, reason)).
    """
    if "redacted" not in paths.columns:
        paths = paths.withColumn("redacted", F.lit(False))
    known = registry_of(image_registry, collection).select(F.col("original_path").alias("path")).distinct()
    if reject_known:
        rejects = paths.join(known, "path", "left_semi").select("path", F.lit("already_registered").alias("reason"))
        fresh = paths.join(known, "path", "left_anti")
    else:
        rejects = paths.limit(0).select("path", F.lit("already_registered").alias("reason"))
        fresh = paths
    # Stored, because it is read three times, and because a count can then keep the whole listing from being shuffled.
    fresh = materialize(fresh)
    md5 = current_files(image_files.join(broadcast_if_few(fresh.select("path")), "path", "left_semi"), ("md5",))
    fresh = fresh.join(md5, "path", "left")
    name = P.file_name(F.col("path"))
    if converted_name:
        name = F.concat(P.stem_last_dot(name), F.lit(".jpg"))
    internal = internal_name(F.lit(collection), F.col("path"))
    rows = fresh.select(
        name.alias("original_filename"), F.col("path").alias("original_path"), F.lit(collection).alias("collection"),
        F.coalesce(F.col("redacted"), F.lit(False)).alias("redacted"), internal.alias("internal_filename"),
        F.col("md5").alias("orig_md5"), F.lit(run_time).cast("timestamp_ntz").alias("datetime"))
    rows = rows.withColumn(
        "url", F.concat(F.lit(f"{base_url}/static/{collection.lower()}/originals/"), F.col("internal_filename"))
    ).withColumn(
        "universal_url",
        F.concat(F.lit(f"{base_url}/fileget?coll={collection}&type=O&filename="), F.col("internal_filename")))
    rows = assign_ids(rows, table_max(image_registry, "id"), ["original_path"], "id")
    return rows, rejects


def create_attachments(linked: DataFrame, attachment: DataFrame, actor: int, run_time: dt.datetime) -> DataFrame:
    """One attachment and link per new (specimen, path); an existing attachment of the same file is reused.

    `linked` holds CollectionObjectID, path, internal_filename, is_public and redacted, and may carry
    precomputed `ordinal` values.  A link that already exists gives no row.  New AttachmentIDs follow
    the table's largest, one per path.  Returns attachment rows (link folded in) ready to append.
    """
    has_ordinal = "ordinal" in linked.columns
    keep = ["CollectionObjectID", "path", "internal_filename", "is_public", "redacted"] + (["ordinal"] if has_ordinal else [])
    links = (linked.select(*keep).groupBy("CollectionObjectID", "path")
             .agg(*[F.min(c).alias(c) for c in keep[2:]]))
    existing = (attachment.filter(F.col("OrigFilename").isNotNull() & F.col("AttachmentLocation").isNotNull())
                .groupBy(F.col("OrigFilename").alias("path"), F.col("AttachmentLocation").alias("internal_filename"))
                .agg(F.min("AttachmentID").alias("_existing_id")))
    linked_already = (attachment.filter(F.col("CollectionObjectID").isNotNull())
                      .select("CollectionObjectID", F.col("OrigFilename").alias("path")).distinct())
    links = links.join(linked_already, ["CollectionObjectID", "path"], "left_anti")
    links = materialize(links.join(existing, ["path", "internal_filename"], "left"))
    new_paths = links.filter(F.col("_existing_id").isNull()).select("path").distinct()
    new_ids = assign_ids(new_paths, table_max(attachment, "AttachmentID"), ["path"], "_new_id")
    links = links.join(new_ids, "path", "left")
    if not has_ordinal:
        links = assign_ordinals(links, attachment, name="ordinal")
    name = P.file_name(F.col("path"))
    return links.select(
        "CollectionObjectID", "path",
        F.coalesce("_existing_id", "_new_id").alias("AttachmentID"),
        P.stem_last_dot(name).alias("Title"),
        P.mime_type(P.extension(name)).alias("MimeType"),
        F.lit("StillImage").alias("Type"),
        F.coalesce(F.col("is_public"), ~F.coalesce(F.col("redacted"), F.lit(False))).alias("IsPublic"),
        F.col("ordinal").cast("int").alias("Ordinal"),
        F.col("internal_filename").alias("AttachmentLocation"),
        F.lit(run_time).cast("timestamp_ntz").alias("TimestampCreated"),
        F.lit(actor).cast("bigint").alias("CreatedByAgentID"),
        F.md5(F.concat_ws("\u0001", F.lit("attachment"), F.col("path"), F.col("CollectionObjectID").cast("string")))
        .alias("GUID"),
    )


def attachment_rows(created: DataFrame) -> DataFrame:
    """New attachment-table rows from `create_attachments` output, one per AttachmentID.

    The table has room for one specimen, the lowest; `attachment_links` has them all.
    """
    firsts = created.groupBy("AttachmentID").agg(F.min_by(F.struct(*[c for c in created.columns if c != "AttachmentID"]), "CollectionObjectID").alias("_row"))
    return firsts.select("AttachmentID", "_row.*").select(
        "AttachmentID", "AttachmentLocation", F.col("path").alias("OrigFilename"), "Title", "MimeType", "IsPublic",
        "Type", "CollectionObjectID", "Ordinal", "TimestampCreated", "CreatedByAgentID", "GUID")


def attachment_links(created: DataFrame) -> DataFrame:
    """Every link of `create_attachments` output: an attachment can belong to several specimens."""
    return created.select("CollectionObjectID", "AttachmentID", "Ordinal")
