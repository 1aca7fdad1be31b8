"""The free-form (invertebrate zoology) image load and its steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.functions import paths as P
from curatorium.functions import text as X
from curatorium.operators import freeform as FF
from curatorium.operators.changes import Changes
from curatorium.operators.listing import under_root
from curatorium.operators.numbering import assign_ids, table_max
from curatorium.operators.assets import assign_ordinals
from curatorium.operators.registry import internal_name, register_assets
from curatorium.plans import RUN_TIME
from curatorium.plans.maintenance import fit_to_widths
from curatorium.profiles import INVERTEBRATES, Profile
from curatorium.schemas import LINKS
from curatorium.session import materialize
from curatorium.sources.sinks import write_tsv
from curatorium.sources.tables import Catalog


def analyzed(cat: Catalog, profile: Profile = INVERTEBRATES, described: DataFrame | None = None) -> DataFrame:
    return materialize(FF.analyze_free_form(cat["image_files"], cat["image_registry"], cat["attachment"],
                                            profile.root, profile.registry_collection, described))


def attachments_with_rights(files: DataFrame, links: DataFrame, cat: Catalog, profile: Profile, actor: int,
                            run_time: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(attachment rows, links, cut values) of newly loaded files.

    A file gives one attachment with its rights metadata, however many specimens it shows; `links` holds
    a row for each of them, and the attachment row itself names the lowest.  The creator written in a
    sidecar is matched with an agent by name; if it is an agent's id, that agent also counts as the one
    who made the row, in place of `actor`.  Texts are cut to the catalog's widths, and every file whose
    values were cut is reported with the columns.
    """
    links = assign_ordinals(links.select("CollectionObjectID", "path").distinct(), cat["attachment"], "Ordinal")
    first = links.groupBy("path").agg(F.min(F.struct("CollectionObjectID", "Ordinal")).alias("first")).select("path", "first.*")
    rows = assign_ids(files.join(first, "path"), table_max(cat["attachment"], "AttachmentID"), ["path"], "AttachmentID")

    rows = rows.withColumn("creator_name", X.strip_ws("creator"))
    names = rows.select(F.col("creator_name").alias("name")).filter(F.col("name").isNotNull() & ~F.col("name").rlike("^[0-9]*$")).distinct()
    people = FF.fuzzy_match_agents(names, cat["agent"]).select(F.col("name").alias("creator_name"), F.col("AgentID").alias("CreatorID"))
    known = cat["agent"].select(F.col("AgentID").alias("known_id")).distinct()
    rows = rows.join(people, "creator_name", "left").join(known, X.to_long("creator_name") == F.col("known_id"), "left")

    name, no_text = P.file_name(F.col("path")), F.lit(None).cast("string")
    rows = rows.select(
        "AttachmentID", internal_name(F.lit(profile.registry_collection), F.col("path")).alias("AttachmentLocation"),
        F.col("path").alias("OrigFilename"), P.stem_last_dot(name).alias("Title"), P.mime_type(P.extension(name)).alias("MimeType"),
        F.col("is_public").alias("IsPublic"), F.col("copyright_date").alias("CopyrightDate"), F.col("holder").alias("CopyrightHolder"),
        F.col("credit").alias("Credit"), F.col("license").alias("License"),
        F.when(F.col("remarks") == "NULL", no_text).otherwise(F.col("remarks")).alias("Remarks"),
        F.col("subtype").alias("Subtype"), F.col("type").alias("Type"), "CreatorID", "CollectionObjectID", "Ordinal",
        F.lit(run_time).cast("timestamp_ntz").alias("TimestampCreated"),
        F.coalesce("known_id", F.lit(actor)).cast("bigint").alias("CreatedByAgentID"),
        F.md5(F.concat_ws("\u0001", F.lit("attachment"), F.col("path"))).alias("GUID"))
    fitted = materialize(fit_to_widths(rows))
    links = links.join(fitted.select("AttachmentID", F.col("OrigFilename").alias("path")), "path").select(
        "AttachmentID", "CollectionObjectID", "Ordinal")
    cut = fitted.filter(F.col("truncated").isNotNull()).select(F.col("OrigFilename").alias("path"), F.col("truncated").alias("columns"))
    return fitted.drop("truncated"), links, cut


def import_iz_images(cat: Catalog, profile: Profile = INVERTEBRATES, actor: int = 3,
                     run_time: dt.datetime = RUN_TIME, with_writes: bool = True, described: DataFrame | None = None) -> Changes:
    """Give every listed free-form file a status, catalog ids and rights metadata; register and
    attach successful files to every specimen one of their ids names.  Public files stay public;
    redaction is exactly 'not public'.  `described` spares a second look at the listing (see `analyze_free_form`)."""
    files = analyzed(cat, profile, described)
    links = FF.link_to_specimens(files, cat["collectionobject"], profile.collection_id)
    per_path = links.groupBy("path").agg(
        FF.ids_text(F.array_sort(F.collect_set("CollectionObjectID"))).alias("specimen_ids"))
    out = files.join(per_path, "path", "left")
    result = out.select(
        "path", "status", FF.ids_text(F.col("ids")).alias("casiz_ids"), "id_source",
        F.col("holder").alias("copyright"), "copyright_source", "is_public", "copyright_date",
        F.when(F.col("status") == "success", F.col("specimen_ids")).alias("specimen_ids"))
    if not with_writes:
        return Changes(result=result)
    links = materialize(links)
    linked = links.join(files.select("path", "is_public"), "path").withColumn("redacted", ~F.col("is_public"))
    per_file = linked.groupBy("path").agg(F.max("redacted").alias("redacted"))
    registry, reg_rejects = register_assets(per_file, cat["image_registry"], cat["image_files"],
                                            profile.registry_collection, run_time, profile.image_base_url)
    attachments, attachment_links, cut = attachments_with_rights(files, links, cat, profile, actor, run_time)
    tag_plan = FF.plan_tag_writes(files)
    rejects = files.filter(F.col("status") != "success").select("path", F.col("status").alias("reason"))
    return Changes(result=result, inserts={"image_registry": registry, "attachment": attachments, LINKS: attachment_links},
                   rejects=rejects.unionByName(reg_rejects),
                   reports={"tag_writes": tag_plan, "audit_log": FF.audit_log(files), "cut_values": cut})


def write_audit_log(cat: Catalog, out_path: str | None = None, profile: Profile = INVERTEBRATES) -> DataFrame:
    """The per-file audit rows; with `out_path`, also written as one tab-separated file with header."""
    log = FF.audit_log(analyzed(cat, profile))
    if out_path is not None:
        write_tsv(log, out_path, single_file=True)
    return log


def run_import_iz_images(spark: SparkSession, base: str) -> DataFrame:
    return import_iz_images(Catalog(spark, base), with_writes=False).result


def run_write_audit_log(spark: SparkSession, base: str) -> DataFrame:
    return write_audit_log(Catalog(spark, base))


def _iz_paths(cat: Catalog, profile: Profile = INVERTEBRATES) -> DataFrame:
    return under_root(cat["image_files"], profile.root).select("path").distinct()


def run_extract_catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    """Catalog numbers mined from each free-form file name."""
    cat = Catalog(spark, base)
    paths = _iz_paths(cat).withColumn("file_name", P.file_name(F.col("path")))
    names = paths.select("file_name").distinct().select(
        "file_name", FF.catalog_numbers(F.col("file_name")).alias("_ids"))
    return paths.join(names, "file_name", "left").select("path", "file_name", FF.ids_text(F.col("_ids")).alias("ids"))


def run_resolve_catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    paths = _iz_paths(cat)
    tags = FF.read_tags(under_root(cat["image_files"], INVERTEBRATES.root))
    out = FF.resolve_catalog_ids(paths, tags)
    return out.select("path", FF.ids_text(F.col("ids")).alias("ids"), "source")


def _with_metadata(cat: Catalog) -> DataFrame:
    files = FF.free_form_files(cat["image_files"], INVERTEBRATES.root)
    tags = FF.read_tags(under_root(cat["image_files"], INVERTEBRATES.root))
    files = FF.with_sidecars(files.drop("tags").join(tags, "path", "left"), cat["image_files"])
    return FF.build_attachment_metadata(FF.resolve_copyright(files))


def run_resolve_copyright(spark: SparkSession, base: str) -> DataFrame:
    out = _with_metadata(Catalog(spark, base))
    return out.select("path", "holder", F.col("copyright_source").alias("source"))


def run_build_attachment_metadata(spark: SparkSession, base: str) -> DataFrame:
    out = _with_metadata(Catalog(spark, base))
    return out.select("path", "copyright_date", "credit", "license", "remarks", "subtype", "metadata_text", "creator",
                      "is_public", "type")


def run_plan_tag_writes(spark: SparkSession, base: str) -> DataFrame:
    return FF.plan_tag_writes(_with_metadata(Catalog(spark, base)))


def run_classify_files(spark: SparkSession, base: str) -> DataFrame:
    return analyzed(Catalog(spark, base)).select("path", "status")


def run_inherit_sidecars(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    files = FF.free_form_files(cat["image_files"], INVERTEBRATES.root).select("path")
    return FF.inherit_sidecars(files, cat["image_files"])


def run_read_sidecars(spark: SparkSession, base: str) -> DataFrame:
    return FF.read_sidecars(Catalog(spark, base)["image_files"])


def run_read_tags(spark: SparkSession, base: str) -> DataFrame:
    return FF.read_tags(Catalog(spark, base)["image_files"])


def run_fuzzy_match_agents(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    names = FF.creator_names(FF.read_sidecars(cat["image_files"]))
    return FF.fuzzy_match_agents(names, cat["agent"])
