"""What the public may see, and what it still lacks: publishable image records and image coverage by taxon."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curatorium.functions import text as X
from curatorium.operators.assets import specimen_redaction
from curatorium.operators.curation import BARCODE_RULE, FREE_FORM_RULE
from curatorium.session import materialize


def current_taxa(determination: DataFrame) -> DataFrame:
    """(CollectionObjectID, TaxonID) by each specimen's current determination, the lowest id if several are current."""
    return determination.where("IsCurrent").groupBy("CollectionObjectID").agg(
        F.min(F.struct("DeterminationID", "TaxonID")).alias("current")).select("CollectionObjectID", "current.TaxonID")


def taxa_above(taxon: DataFrame) -> DataFrame:
    """(TaxonID, above) for every taxon, itself included, and all its ancestors, at any depth.

    Known steps are joined end to end, so their reach doubles each time; members of a cycle lie above
    each other, and a parent that is no taxon ends the chain.
    """
    known = taxon.select(F.col("TaxonID").alias("above"))
    itself = taxon.select("TaxonID", F.col("TaxonID").alias("above"))
    parents = taxon.select("TaxonID", F.col("ParentID").alias("above")).join(known, "above", "left_semi").select("TaxonID", "above")
    pairs = materialize(itself.unionByName(parents).distinct())
    size, before = pairs.count(), 0
    while size != before:
        further = pairs.join(pairs.select(F.col("TaxonID").alias("above"), F.col("above").alias("top")), "above")
        pairs = materialize(further.select("TaxonID", F.col("top").alias("above")).distinct())
        size, before = pairs.count(), size
    return pairs


def taxon_image_coverage(taxon: DataFrame, determination: DataFrame, collectionobject: DataFrame,
                         attachment: DataFrame) -> DataFrame:
    """Per taxon: specimens determined as it (`n_own`), at or below it (`n_specimens`), and those of them with an image.

    Specimens are counted per taxon before the counts move up the tree, so a taxon with very many of them
    costs one row.
    """
    imaged = attachment.select("CollectionObjectID").where("CollectionObjectID is not null").distinct().withColumn("imaged", F.lit(1))
    placed = (current_taxa(determination).join(collectionobject.select("CollectionObjectID"), "CollectionObjectID", "left_semi")
              .join(imaged, "CollectionObjectID", "left"))
    own = placed.groupBy("TaxonID").agg(F.count(F.lit(1)).alias("own"), F.count("imaged").alias("own_imaged"))
    counts = taxa_above(taxon).join(own, "TaxonID").groupBy(F.col("above").alias("TaxonID")).agg(
        F.sum(F.when(F.col("TaxonID") == F.col("above"), F.col("own"))).alias("n_own"), F.sum("own").alias("n_specimens"),
        F.sum("own_imaged").alias("n_imaged"))
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_own", "n_specimens", "n_imaged")]
    return taxon.select("TaxonID").join(counts, "TaxonID", "left").select("TaxonID", *filled)


def export_images(tables: dict[str, DataFrame]) -> DataFrame:
    """One publishable record per attachment that may be shown.

    It needs a specimen that isn't redacted, and a registered image none of whose uploads is redacted;
    an attachment marked as not public stays out.  Missing flags withhold nothing, blank texts are null.
    """
    specimens, taxon = tables["collectionobject"], tables["taxon"]
    ruled = specimens.withColumn("CollectionID", F.when(F.col("CollectionID") == 5, BARCODE_RULE).otherwise(F.col("CollectionID")))
    hidden = specimen_redaction(ruled, tables["determination"], taxon, (BARCODE_RULE, FREE_FORM_RULE)).where("redacted")
    shown = specimens.select("CollectionObjectID", "CatalogNumber").join(hidden, "CollectionObjectID", "left_anti")
    uploads = tables["image_registry"].groupBy(F.col("internal_filename").alias("AttachmentLocation")).agg(
        F.min_by("url", "id").alias("url"), F.bool_or(F.coalesce("redacted", F.lit(False))).alias("withheld")).where("not withheld")
    names = taxon.select("TaxonID", F.col("FullName").alias("taxon_name"))
    creator = F.concat_ws(" ", X.blank_to_null("FirstName"), X.blank_to_null("LastName"))
    people = tables["agent"].select(F.col("AgentID").alias("CreatorID"), F.when(creator != "", creator).alias("creator"))
    rights = [X.blank_to_null(c).alias(c) for c in ("CopyrightHolder", "CopyrightDate", "Credit", "License")]
    return (tables["attachment"].where("coalesce(IsPublic, true)")
            .select("AttachmentID", "CollectionObjectID", "AttachmentLocation", "CreatorID", *rights)
            .join(shown, "CollectionObjectID").join(uploads, "AttachmentLocation")
            .join(current_taxa(tables["determination"]), "CollectionObjectID", "left").join(names, "TaxonID", "left")
            .join(people, "CreatorID", "left")
            .select("AttachmentID", "CollectionObjectID", "CatalogNumber", "taxon_name", "url", "creator", "CopyrightHolder",
                    "CopyrightDate", "Credit", "License"))
