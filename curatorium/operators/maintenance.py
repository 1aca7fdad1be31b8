"""Maintenance of the two stores: orphans, reconciliation, purges, removals, redaction sync and undo.

Every deleting job returns (table_name, row_id) rows; the new tables are the old ones anti-joined
with them (`Changes.new_table`), written as new versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from curatorium.functions import paths as P
from curatorium.operators.assets import registry_of, specimen_redaction
from curatorium.operators.listing import current_files
from curatorium.session import broadcast_if_few, materialize

DELETE_ORDER = ["attachment", "determination", "collectionobject", "collectingevent", "locality", "agent",
                "taxon", "image_registry"]


def deleted(df: DataFrame, table: str, key: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_id"))


def find_orphan_attachments(attachment: DataFrame) -> DataFrame:
    """Attachments that no specimen links to."""
    return attachment.filter(F.col("CollectionObjectID").isNull()).select(
        "AttachmentID", "AttachmentLocation", "OrigFilename")


def reconcile_stores(attachment: DataFrame, image_registry: DataFrame) -> DataFrame:
    """Attachments against registry rows by internal name: 'both', 'catalog_only' or 'registry_only'."""
    a = (attachment.filter(F.col("AttachmentLocation").isNotNull())
         .groupBy(F.col("AttachmentLocation").alias("name")).agg(F.count(F.lit(1)).alias("n_attachments")))
    r = (image_registry.filter(F.col("internal_filename").isNotNull())
         .groupBy(F.col("internal_filename").alias("name")).agg(F.count(F.lit(1)).alias("n_registry")))
    j = a.join(r, "name", "full_outer")
    side = (F.when(F.col("n_attachments").isNotNull() & F.col("n_registry").isNotNull(), "both")
            .when(F.col("n_attachments").isNotNull(), "catalog_only").otherwise("registry_only"))
    return j.select("name", side.alias("side"),
                    F.coalesce("n_attachments", F.lit(0)).cast("bigint").alias("n_attachments"),
                    F.coalesce("n_registry", F.lit(0)).cast("bigint").alias("n_registry"))


def registry_only(attachment: DataFrame, image_registry: DataFrame) -> DataFrame:
    """Registry rows whose internal name is no attachment's location."""
    locations = attachment.select(F.col("AttachmentLocation").alias("internal_filename")).filter(
        F.col("internal_filename").isNotNull()).distinct()
    return image_registry.join(locations, "internal_filename", "left_anti")


def catalog_only(attachment: DataFrame, image_registry: DataFrame) -> DataFrame:
    """Attachments whose location is no registry internal name."""
    names = image_registry.select(F.col("internal_filename").alias("AttachmentLocation")).filter(
        F.col("AttachmentLocation").isNotNull()).distinct()
    return attachment.join(names, "AttachmentLocation", "left_anti")


def find_related_attachments(attachment: DataFrame, image_registry: DataFrame) -> DataFrame:
    """For each registry-only image, attachments whose file name carries one of its digit runs.

    Digit runs are whole maximal runs, so '123' does not relate to '1234'; names without digits
    relate to nothing.  An equi-join on exploded runs, never a substring scan.  Short runs like '1' relate
    very many rows; a pair is given once, by the smallest run that both names hold, so that no pair
    needs to be shuffled to find its repeats.
    """
    reg = registry_only(attachment, image_registry).filter(F.col("internal_filename").isNotNull())
    reg = materialize(_digit_runs(reg, "id", F.col("original_filename")))
    att = _digit_runs(attachment, "AttachmentID", P.file_name(F.col("OrigFilename")))
    pairs = att.withColumnRenamed("smaller", "_smaller").join(broadcast_if_few(reg), "digits")
    return pairs.filter(~F.arrays_overlap("smaller", "_smaller")).select("id", "AttachmentID", "digits")


def _digit_runs(rows: DataFrame, key: str, name: Column) -> DataFrame:
    """(key, digits, smaller): each digit run of a key's names, with the key's runs that sort before it."""
    runs = rows.select(key, F.explode(F.regexp_extract_all(name, F.lit(r"(\d+)"), 1)).alias("digits"))
    runs = runs.groupBy(key).agg(F.array_sort(F.collect_set("digits")).alias("_runs"))
    return runs.select(key, "_runs", F.posexplode("_runs").alias("_at", "digits")).select(
        key, "digits", F.slice("_runs", F.lit(1), F.col("_at")).alias("smaller"))


def find_skeletons(collectionobject: DataFrame, attachment: DataFrame, determination: DataFrame) -> DataFrame:
    """Specimens at Version 0 that have an attachment and no determination."""
    linked = attachment.select("CollectionObjectID").filter(F.col("CollectionObjectID").isNotNull())
    determined = determination.select("CollectionObjectID").filter(F.col("CollectionObjectID").isNotNull())
    return (collectionobject.filter(F.col("Version") == 0)
            .join(linked, "CollectionObjectID", "left_semi")
            .join(determined, "CollectionObjectID", "left_anti")
            .select("CollectionObjectID", "CatalogNumber", "CollectingEventID"))


def purge_collection(collectionobject: DataFrame, attachment: DataFrame, determination: DataFrame,
                     image_registry: DataFrame, collection_id: int = 4, collection: str = "Botany") -> DataFrame:
    """Skeleton specimens and their events, every attachment of the collection's specimens, and their
    registry rows of the collection."""
    skeletons = find_skeletons(collectionobject, attachment, determination)
    members = collectionobject.filter(F.col("CollectionID") == collection_id).select("CollectionObjectID")
    gone_att = attachment.join(members, "CollectionObjectID", "left_semi")
    locations = gone_att.select(F.col("AttachmentLocation").alias("internal_filename")).filter(
        F.col("internal_filename").isNotNull()).distinct()
    gone_reg = registry_of(image_registry, collection).join(locations, "internal_filename", "left_semi")
    return (deleted(skeletons, "collectionobject", "CollectionObjectID")
            .unionByName(deleted(skeletons.filter(F.col("CollectingEventID").isNotNull()).select("CollectingEventID")
                                 .distinct(), "collectingevent", "CollectingEventID"))
            .unionByName(deleted(gone_att.select("AttachmentID").distinct(), "attachment", "AttachmentID"))
            .unionByName(deleted(gone_reg, "image_registry", "id")))


CREATED_TABLES = {
    "collectionobject": "CollectionObjectID", "collectingevent": "CollectingEventID", "locality": "LocalityID",
    "determination": "DeterminationID", "agent": "AgentID", "attachment": "AttachmentID",
}


def purge_recent(tables: dict[str, DataFrame], taxon: DataFrame, image_registry: DataFrame, days: int,
                 as_of: dt.datetime) -> DataFrame:
    """Rows created in the last `days` days by anyone; taxa only where no remaining node hangs below."""
    from curatorium.operators.tree import prune_batch

    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    out = None
    for table, key in CREATED_TABLES.items():
        part = deleted(tables[table].filter(F.col("TimestampCreated") >= cutoff), table, key)
        out = part if out is None else out.unionByName(part)
    out = out.unionByName(deleted(image_registry.filter(F.col("datetime") >= cutoff), "image_registry", "id"))
    taxa = prune_batch(taxon, F.col("TimestampCreated") >= cutoff)
    return out.unionByName(deleted(taxa, "taxon", "TaxonID"))


def named_rows(targets: DataFrame, image_registry: DataFrame, attachment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(target, id) registry rows and (target, AttachmentID) attachments each target names.

    The OR of the naming rules is a union of equi-joins, so no join falls back to a nested loop.
    """
    t = targets.select(F.col("target")).filter(F.col("target").isNotNull()).distinct()
    reg = image_registry.select("id", "original_path", "internal_filename")
    reg_named = (t.join(reg, t["target"] == reg["original_path"]).select("target", "id", "internal_filename")
                 .unionByName(t.join(reg, t["target"] == reg["internal_filename"])
                              .select("target", "id", "internal_filename"))).distinct()
    att = attachment.select("AttachmentID", "OrigFilename", "AttachmentLocation")
    att_named = (t.join(att, t["target"] == att["OrigFilename"]).select("target", "AttachmentID")
                 .unionByName(t.join(att, t["target"] == att["AttachmentLocation"]).select("target", "AttachmentID"))
                 .unionByName(reg_named.join(att, reg_named["internal_filename"] == att["AttachmentLocation"])
                              .select("target", "AttachmentID"))).distinct()
    return reg_named.select("target", "id"), att_named


def remove_assets(targets: DataFrame, image_registry: DataFrame, attachment: DataFrame,
                  strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Delete images named by path or internal name from the registry and the catalog.

    Strict mode needs a target in both stores; a target missing from either deletes nothing and is
    reported.  Returns (deleted (table_name, row_id), report (target, missing)).
    """
    reg_named, att_named = named_rows(targets, image_registry, attachment)
    t = targets.select("target").filter(F.col("target").isNotNull()).distinct()
    in_reg = reg_named.select("target").distinct().withColumn("_r", F.lit(True))
    in_att = att_named.select("target").distinct().withColumn("_a", F.lit(True))
    status = t.join(in_reg, "target", "left").join(in_att, "target", "left")
    missing = F.when(F.col("_r").isNull() & F.col("_a").isNull(), "both").when(
        F.col("_r").isNull(), "registry").when(F.col("_a").isNull(), "catalog")
    report = status.select("target", missing.alias("missing")).filter(F.col("missing").isNotNull())
    if strict:
        complete = status.filter(F.col("_r") & F.col("_a")).select("target")
        reg_named = reg_named.join(complete, "target", "left_semi")
        att_named = att_named.join(complete, "target", "left_semi")
    out = (deleted(reg_named.select("id").distinct(), "image_registry", "id")
           .unionByName(deleted(att_named.select("AttachmentID").distinct(), "attachment", "AttachmentID")))
    return out, report


ROWS_PER_LIST = 100  # registry rows that share one copy of a list of attachments


def with_related_attachments(attachment: DataFrame, image_registry: DataFrame) -> DataFrame:
    """(id, internal_filename, related): registry-only images with their related AttachmentIDs as one sorted text.

    Runs like '1' relate a large share of the attachments to very many images.  So the attachments of each image's
    most frequent run are found and listed once per run, and those of its other runs once per image.  The lists
    are copied to groups of images and become text there, so that neither pairs nor texts are shuffled.
    """
    def runs(name: Column) -> Column:
        return F.explode(F.regexp_extract_all(name, F.lit(r"(\d+)"), 1)).alias("digits")

    def found(names: DataFrame, column: str) -> DataFrame:
        return find_related_attachments(attachment, names).groupBy("id").agg(F.collect_set("AttachmentID").alias(column))

    spread = int(attachment.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    images = materialize(registry_only(attachment, image_registry).select("id", "internal_filename", "original_filename"))
    held = attachment.select(runs(P.file_name(F.col("OrigFilename")))).groupBy("digits").agg(F.count(F.lit(1)).alias("_n"))
    names = (images.filter(F.col("internal_filename").isNotNull()).select("id", "internal_filename", runs(F.col("original_filename")))
             .join(held, "digits").groupBy("id")
             .agg(F.min("internal_filename").alias("internal_filename"), F.collect_set("digits").alias("_runs"),
                  F.max(F.struct("_n", "digits"))["digits"].alias("_main")))
    names = materialize(names.withColumn("_others", F.array_join(F.array_except("_runs", F.array("_main")), " ")))
    mains = materialize(names.groupBy("_main").agg(F.min(F.struct("id", "internal_filename")).alias("_first"),
                                                   F.ceil(F.count(F.lit(1)) / ROWS_PER_LIST).alias("_copies")))

    many = found(mains.select("_first.*", F.col("_main").alias("original_filename")), "_many")
    few = found(names.filter("_others <> ''").select("id", "internal_filename", F.col("_others").alias("original_filename")), "_few")
    lists = many.join(mains.withColumn("id", F.col("_first.id")), "id").select(
        "_main", "_many", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy"))
    placed = names.select("id", "_main").join(mains.select("_main", "_copies"), "_main").join(few, "id", "left")
    placed = images.select("id", "internal_filename").join(placed, "id", "left").withColumn(
        "_copy", F.pmod(F.xxhash64("id", "internal_filename"), F.coalesce("_copies", F.lit(spread))))
    keys = ["_main", "_copy"]
    joined = placed.repartition(spread, *keys).join(lists.repartition(spread, *keys), keys, "left")
    ids = F.sort_array(F.array_union("_many", F.coalesce("_few", F.array().cast("array<bigint>"))))
    return joined.select("id", "internal_filename", F.array_join(ids.cast("array<string>"), ",").alias("related"))


def repair_incomplete_attachments(attachment: DataFrame, image_registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Half-loaded images: orphan attachments, catalog-only and registry-only files, with the
    attachments related to each registry-only file; then the non-strict removal of the broken halves.

    Returns (broken rows (kind, row_id, name, related), deleted rows).
    """
    orphans = find_orphan_attachments(attachment)
    cat_only = catalog_only(attachment, image_registry).join(orphans.select("AttachmentID"), "AttachmentID",
                                                           "left_anti")
    broken = (orphans.select(F.lit("orphan").alias("kind"), F.col("AttachmentID").alias("row_id"),
                             F.col("AttachmentLocation").alias("name"), F.lit(None).cast("string").alias("related"))
              .unionByName(cat_only.select(F.lit("catalog_only").alias("kind"), F.col("AttachmentID").alias("row_id"),
                                           F.col("AttachmentLocation").alias("name"),
                                           F.lit(None).cast("string").alias("related")))
              .unionByName(with_related_attachments(attachment, image_registry).select(
                  F.lit("registry_only").alias("kind"), F.col("id").alias("row_id"),
                  F.col("internal_filename").alias("name"), "related")))
    targets = broken.select(F.col("name").alias("target"))
    removed, _ = remove_assets(targets, image_registry, attachment, strict=False)
    return broken.withColumn("row_id", F.col("row_id").cast("bigint")), removed


def sync_redaction(image_registry: DataFrame, attachment: DataFrame, collectionobject: DataFrame,
                   determination: DataFrame, taxon: DataFrame, collection: str = "Botany",
                   collection_id: int = 4) -> tuple[DataFrame, DataFrame]:
    """Registry redaction flags that must change, in either direction, and the unlinked registry rows.

    Target = any linked specimen is redacted, or any linked attachment is not public.
    Returns (changes (id, internal_filename, old_redacted, new_redacted), unlinked registry rows).
    """
    reg = registry_of(image_registry, collection).select("id", "internal_filename", "redacted")
    links = attachment.filter(F.col("CollectionObjectID").isNotNull()).select(
        F.col("AttachmentLocation").alias("internal_filename"), "CollectionObjectID", "IsPublic")
    redaction = specimen_redaction(collectionobject, determination, taxon, (collection_id,))
    per_name = (links.join(redaction, "CollectionObjectID", "left")
                .groupBy("internal_filename")
                .agg(F.bool_or(F.coalesce(F.col("redacted"), F.lit(False)) |
                               F.coalesce(F.col("IsPublic") == F.lit(False), F.lit(False))).alias("_target")))
    joined = reg.join(per_name, "internal_filename", "left")
    unlinked = joined.filter(F.col("_target").isNull()).select("id", "internal_filename")
    old = F.coalesce(F.col("redacted"), F.lit(False))
    changes = joined.filter(F.col("_target").isNotNull() & (old != F.col("_target"))).select(
        "id", "internal_filename", old.alias("old_redacted"), F.col("_target").alias("new_redacted"))
    return changes, unlinked


def batch_rows(tables: dict[str, DataFrame], agent_id: int, start: dt.datetime, end: dt.datetime) -> dict:
    """Rows of each created-by table made by `agent_id` within [start, end]."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    rule = (F.col("CreatedByAgentID") == agent_id) & F.col("TimestampCreated").between(lo, hi)
    return {t: tables[t].filter(rule) for t in CREATED_TABLES}


class UnknownBatchError(ValueError):
    pass


def undo_batch(tables: dict[str, DataFrame], taxon: DataFrame, image_registry: DataFrame, agent_id: int,
               start: dt.datetime, end: dt.datetime, check: bool = True, keep_older_uploads: bool = False) -> DataFrame:
    """Everything one loader created inside a batch window, in delete order, plus emptied taxon leaves.

    Registry rows go with their deleted attachments; collector entries live inside their events.
    `keep_older_uploads` spares those that were registered before the window.
    An unknown or empty batch raises `UnknownBatchError` instead of returning nothing.
    """
    from curatorium.operators.tree import prune_batch

    rows = batch_rows(tables, agent_id, start, end)
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    taxa = prune_batch(taxon, (F.col("CreatedByAgentID") == agent_id) & F.col("TimestampCreated").between(lo, hi))
    locations = rows["attachment"].select(F.col("AttachmentLocation").alias("internal_filename")).filter(
        F.col("internal_filename").isNotNull()).distinct()
    reg = image_registry.join(locations, "internal_filename", "left_semi")
    if keep_older_uploads:
        reg = reg.filter(F.col("datetime") >= lo)
    parts = [deleted(rows[t], t, CREATED_TABLES[t]) for t in DELETE_ORDER if t in CREATED_TABLES]
    parts += [deleted(taxa, "taxon", "TaxonID"), deleted(reg, "image_registry", "id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if check and out.isEmpty():
        raise UnknownBatchError(f"no rows of agent {agent_id} between {start} and {end}")
    return out


def fingerprint_files(image_files: DataFrame, image_registry: DataFrame) -> DataFrame:
    """Listed files grouped by content hash, and whether that content is already registered.

    Paths are deduplicated per hash before the grouping, so repeated sightings collapse map-side.
    """
    pairs = (image_files.filter(F.col("md5").isNotNull())
             .select(F.lower("md5").alias("md5"), "path").distinct())
    known = (image_registry.filter(F.col("orig_md5").isNotNull())
             .select(F.lower("orig_md5").alias("md5")).distinct().withColumn("_k", F.lit(True)))
    groups = pairs.groupBy("md5").agg(F.count(F.lit(1)).alias("n_files"),
                                      F.array_join(F.array_sort(F.collect_list("path")), "|").alias("paths"))
    return groups.join(known, "md5", "left").select(
        "md5", F.col("n_files").cast("bigint"), "paths", F.coalesce("_k", F.lit(False)).alias("known"))


SEARCH_COLUMNS = ("original_filename", "original_path", "orig_md5", "internal_filename")


def search_assets(image_registry: DataFrame, column: str, term: str, exact: bool = False,
                  collection: str | None = None) -> DataFrame:
    """Registry rows whose file name or path equals or contains `term`, or whose md5 or internal name
    equals it; case is ignored.  Optionally within one collection."""
    if column not in SEARCH_COLUMNS:
        raise ValueError(f"cannot search by {column!r}")
    value = F.lower(F.col(column))
    needle = F.lit(term.lower())
    cond = (value == needle) if (exact or column in ("orig_md5", "internal_filename")) else value.contains(needle)
    out = image_registry.filter(F.coalesce(cond, F.lit(False)))
    if collection is not None:
        out = out.filter(F.lower("collection") == collection.lower())
    return out.select("id", "original_filename", "original_path", "internal_filename", "collection", "orig_md5",
                      "redacted", "datetime")


def repair_filenames(image_registry: DataFrame) -> DataFrame:
    """Registry names to repair: '-0.jpg' names cut at their first hyphen; all-digit JPEG names prefixed."""
    name = F.col("original_filename")
    new = (F.when(name.endswith("-0.jpg"), F.concat(F.substring_index(name, "-", 1), F.lit(".jpg")))
           .when(name.rlike(r"^[0-9]+\.(?i:jpg|jpeg)$"), F.concat(F.lit("CASIZ "), name)))
    return image_registry.select("id", name.alias("old_name"), new.alias("new_name")).filter(
        F.col("new_name").isNotNull())


def count_locality_sharing(collectingevent: DataFrame, locality: DataFrame) -> DataFrame:
    """Distinct collecting events per locality, 0 for unused ones.

    Events are counted per locality with partial aggregation first, so a locality shared by a third
    of all events costs one combined row per task before the shuffle.
    """
    counts = (collectingevent.filter(F.col("LocalityID").isNotNull())
              .groupBy("LocalityID").agg(F.count_distinct("CollectingEventID").alias("n_events")))
    return locality.select("LocalityID").join(counts, "LocalityID", "left").select(
        "LocalityID", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


def batch_report(results: DataFrame, taxon: DataFrame) -> DataFrame:
    """Per (batch, action, outcome): distinct (id, path) pairs, ids and files, and the batch's new taxa."""
    pair = F.when(F.col("catalog_id").isNotNull() & F.col("path").isNotNull(),
                  F.struct(F.col("catalog_id"), F.col("path")))
    summary = results.groupBy("batch", "action", "outcome").agg(
        F.count_distinct(pair).alias("n_pairs"), F.count_distinct("catalog_id").alias("n_ids"),
        F.count_distinct("path").alias("n_files"))
    new_taxa = taxon.groupBy(F.to_date("TimestampCreated").alias("batch")).agg(F.count(F.lit(1)).alias("new_taxa"))
    return summary.join(new_taxa, "batch", "left").select(
        "batch", "action", "outcome", F.col("n_pairs").cast("bigint"), F.col("n_ids").cast("bigint"),
        F.col("n_files").cast("bigint"), F.coalesce("new_taxa", F.lit(0)).cast("bigint").alias("new_taxa"))


def shared_content_links(image_files: DataFrame, attachment: DataFrame) -> DataFrame:
    """Identical content (md5) attached to two or more distinct specimens."""
    md5 = current_files(image_files, ("md5",)).filter(F.col("md5").isNotNull()).select(
        F.col("path").alias("OrigFilename"), F.lower("md5").alias("md5"))
    links = attachment.filter(F.col("CollectionObjectID").isNotNull()).select("OrigFilename", "CollectionObjectID")
    joined = links.join(md5, "OrigFilename")
    return (joined.groupBy("md5").agg(F.count_distinct("CollectionObjectID").alias("n_specimens"),
                                       F.count_distinct("OrigFilename").alias("n_paths"))
            .filter(F.col("n_specimens") >= 2)
            .select("md5", F.col("n_specimens").cast("bigint"), F.col("n_paths").cast("bigint")))


def undone_ledger_rows(batches: DataFrame, removed: DataFrame, agent_id: int, start: dt.datetime,
                       end: dt.datetime) -> DataFrame:
    """Ledger rows of the undone batch: the agent's rows whose widened window covers [start, end],
    kept only when the undo removed catalog rows (registry-only removals leave the ledger alone)."""
    catalog = removed.filter(F.col("table_name") != "image_registry").limit(1).select(F.lit(True).alias("_any"))
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    rows = batches.filter((F.col("CreatedByAgentID") == agent_id) & (F.col("StartTimeStamp") <= lo)
                          & (F.col("EndTimeStamp") >= hi))
    return rows.join(F.broadcast(catalog), F.lit(True), "left_semi")
