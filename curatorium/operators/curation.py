"""Curators' reports over the whole catalog: changed images, people entered twice, publishable specimens, zoology privacy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from curatorium.functions import text as X
from curatorium.operators.assets import registry_of, specimen_redaction
from curatorium.operators.components import connected_components
from curatorium.operators.tree import ancestor_walk
from curatorium.session import materialize

BARCODE_RULE, FREE_FORM_RULE = 4, 6
ZOOLOGY_RULES = {"IZ": FREE_FORM_RULE, "Ichthyology": BARCODE_RULE}


def find_changed_images(image_registry: DataFrame, image_files: DataFrame) -> DataFrame:
    """Compare each registered image's checksum with the newest listing of its path, ignoring case.

    A path listed twice at its latest time counts with its smallest checksum.
    """
    sightings = image_files.groupBy(F.lower("path").alias("_path"), "scanned_at").agg(F.min(F.lower("md5")).alias("md5"))
    newest = sightings.groupBy("_path").agg(F.max(F.struct("scanned_at", "md5")).alias("_newest"))
    joined = image_registry.join(newest, F.lower("original_path") == F.col("_path"), "left")
    listed = F.col("_newest.md5")
    status = (F.when(F.col("_path").isNull(), "missing")
              .when(F.col("orig_md5").isNull() | listed.isNull(), "unknown")
              .when(F.lower("orig_md5") == listed, "unchanged").otherwise("changed"))
    return joined.select("id", "original_path", status.alias("status"), listed.alias("listed_md5"))


def _one_letter_away(last_name: str) -> Column:
    """The name and each form of it that lacks one letter: names at most one edit apart share one of these."""
    name = F.col(last_name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), shorter))


def find_duplicate_agents(agent: DataFrame, collectingevent: DataFrame) -> DataFrame:
    """Groups of people whose names agree but for at most one letter of the last name, chains included.

    First and last name must be given.  `keep_id` is a group's lowest AgentID, and `n_events` counts the
    collecting events that list the agent.  Equal names are one node, so that copies make no pairs.
    """
    def plain(name: str) -> Column:
        return F.coalesce(F.lower(X.strip_ws(F.col(name))), F.lit("")).alias(name)

    names = ["FirstName", "MiddleInitial", "LastName"]
    people = agent.select("AgentID", *map(plain, names)).where("AgentID is not null and FirstName <> '' and LastName <> ''").distinct()
    nodes = materialize(people.groupBy(*names).agg(F.min("AgentID").alias("node")))
    keyed = nodes.select("FirstName", "MiddleInitial", "LastName", "node", F.explode(_one_letter_away("LastName")).alias("form"))
    other = keyed.select("FirstName", "MiddleInitial", "form", F.col("LastName").alias("_last"), F.col("node").alias("b"))
    links = (keyed.join(other, ["FirstName", "MiddleInitial", "form"])
             .where((F.col("node") < F.col("b")) & (F.levenshtein("LastName", "_last") <= 1))
             .select(F.col("node").alias("a"), "b").distinct())
    placed = (people.join(nodes, names).join(connected_components(links), "node", "left")
              .select("AgentID", F.coalesce("component", "node").alias("keep_id")).distinct())
    groups = placed.groupBy("keep_id").count().where("count > 1").select("keep_id")
    found = materialize(placed.join(groups, "keep_id").select("AgentID", "keep_id"))
    events = (collectingevent.select("CollectingEventID", F.explode("collectors.AgentID").alias("AgentID"))
              .join(found.select("AgentID"), "AgentID", "left_semi").distinct().groupBy("AgentID").agg(F.count("CollectingEventID").alias("n_events")))
    return found.join(events, "AgentID", "left").select("AgentID", "keep_id", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


def sync_zoology_redaction(image_registry: DataFrame, attachment: DataFrame, collectionobject: DataFrame,
                           determination: DataFrame, taxon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry flags of zoology and ichthyology images that must change, and registry rows without a specimen.

    The registry row's collection chooses the rule by which its specimens are redacted; an attachment
    that is not public redacts its image as well.
    """
    links = attachment.select(F.col("AttachmentLocation").alias("internal_filename"), "CollectionObjectID", "IsPublic")
    linked = []
    for collection, rule in ZOOLOGY_RULES.items():
        redaction = specimen_redaction(collectionobject.withColumn("CollectionID", F.lit(rule)), determination, taxon, (rule,))
        hidden = F.col("redacted") | ~F.coalesce("IsPublic", F.lit(True))
        targets = links.join(redaction, "CollectionObjectID").groupBy("internal_filename").agg(F.bool_or(hidden).alias("new_redacted"))
        rows = registry_of(image_registry, collection).select("id", F.lit(collection).alias("collection"), "internal_filename",
                                                              F.coalesce("redacted", F.lit(False)).alias("old_redacted"))
        linked.append(rows.join(targets, "internal_filename", "left"))
    both = reduce(DataFrame.unionByName, linked).select("id", "collection", "internal_filename", "old_redacted", "new_redacted")
    return both.where("old_redacted <> new_redacted"), both.where("new_redacted is null").select("id", "collection", "internal_filename")


def with_new_flags(image_registry: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry with the flags of `changes` (id, new_redacted) applied; other rows stay as they are."""
    joined = image_registry.join(changes.select("id", "new_redacted"), "id", "left")
    return joined.withColumn("redacted", F.coalesce("new_redacted", "redacted")).select(*image_registry.columns)


def _collector_names(collectingevent: DataFrame, agent: DataFrame) -> DataFrame:
    """Per event, its collectors' last names in order, each person once."""
    people = agent.select("AgentID", X.strip_ws(F.col("LastName")).alias("_name")).where("_name <> ''")
    listed = collectingevent.select("CollectingEventID", F.inline("collectors")).groupBy("CollectingEventID", "AgentID").agg(
        F.min("OrderNumber").alias("_order"))
    entry = F.struct(F.col("_order").isNull().alias("last"), "_order", "AgentID", "_name")
    return listed.join(people, "AgentID").groupBy("CollectingEventID").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_name"]), "; ").alias("collectors"))


def export_specimens(tables: dict[str, DataFrame]) -> DataFrame:
    """One publishable record per specimen; a redacted specimen shows no locality, coordinates or images.

    The barcode rule of redaction serves ichthyology (5) too.  What can't be found is null.
    """
    specimens, taxon = tables["collectionobject"], tables["taxon"]
    ruled = specimens.withColumn("CollectionID", F.when(F.col("CollectionID") == 5, BARCODE_RULE).otherwise(F.col("CollectionID")))
    redaction = specimen_redaction(ruled, tables["determination"], taxon, (BARCODE_RULE, FREE_FORM_RULE))
    current = tables["determination"].where("IsCurrent").groupBy("CollectionObjectID").agg(
        F.min(F.struct("DeterminationID", "TaxonID")).alias("_current")).select("CollectionObjectID", "_current.TaxonID")
    families = taxon.where("RankID = 140").select(F.col("TaxonID").alias("node"), F.col("FullName").alias("family"))
    nearest = ancestor_walk(taxon).join(families, "node").groupBy("TaxonID").agg(F.min_by("family", "step").alias("family"))
    images = tables["attachment"].where("CollectionObjectID is not null and coalesce(IsPublic, true)").groupBy(
        "CollectionObjectID").agg(F.count(F.lit(1)).alias("_images"))
    places = tables["locality"].join(tables["geography"].select("GeographyID", F.col("FullName").alias("place")), "GeographyID", "left").select(
        "LocalityID", "place", "LocalityName", "Latitude1", "Longitude1")
    events = tables["collectingevent"].select("CollectingEventID", "LocalityID", "StartDate")
    joined = (specimens.select("CollectionObjectID", "CollectionID", "CatalogNumber", "CollectingEventID")
              .join(redaction, "CollectionObjectID", "left").join(current, "CollectionObjectID", "left")
              .join(images, "CollectionObjectID", "left")
              .join(taxon.select("TaxonID", F.col("FullName").alias("taxon_name")), "TaxonID", "left").join(nearest, "TaxonID", "left")
              .join(events, "CollectingEventID", "left")
              .join(_collector_names(tables["collectingevent"], tables["agent"]), "CollectingEventID", "left")
              .join(places, "LocalityID", "left"))
    redacted = F.coalesce("redacted", F.lit(False))
    shown = [F.when(~redacted, F.col(c)).alias(c) for c in ("LocalityName", "Latitude1", "Longitude1")]
    return joined.select(
        "CollectionObjectID", "CollectionID", "CatalogNumber", "taxon_name", "family", "place", *shown, "StartDate", "collectors",
        F.when(redacted, 0).otherwise(F.coalesce("_images", F.lit(0))).cast("bigint").alias("n_images"), redacted.alias("redacted"))
