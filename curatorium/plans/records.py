"""Transcription-batch jobs: clean, route, resolve and split a record batch into catalog rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from curatorium.functions import text as X
from curatorium.operators import records as R
from curatorium.operators import taxonomy as TX
from curatorium.operators.changes import Changes
from curatorium.operators.numbering import assign_ids, table_max
from curatorium.plans import RUN_TIME
from curatorium.profiles import RecordDefaults
from curatorium.schemas import LINKS
from curatorium.session import broadcast_if_few, materialize
from curatorium.sources.tables import Catalog

KEY = list(R.RECORD_KEY)
LOADER = 2


def prepared(cat: Catalog) -> DataFrame:
    """Distinct batch lines with null tokens folded, booleans read and dates unquoted."""
    return R.normalize_values(R.distinct_lines(cat["label_records"]))


def loadable(cat: Catalog, recs: DataFrame | None = None) -> DataFrame:
    """First line per catalog number, routed to 'record' or 'both'."""
    recs = prepared(cat) if recs is None else recs
    routed = R.route_records(recs, cat["collectionobject"], cat["image_registry"])
    firsts = R.dedupe_records(routed)
    return materialize(firsts.filter(F.col("action").isin("record", "both")))


def split_records(cat: Catalog, actor: int = LOADER, run_time: dt.datetime = RUN_TIME,
                  taxon: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(per-record values, records with every resolved column) of the records that load."""
    recs = loadable(cat)
    taxon = cat["taxon"] if taxon is None else taxon
    ids = R.standardize_identifiers(recs, columns=("CatalogNumber",))
    geo = R.lookup_geography(ids, cat["geography"])
    loc = R.standardize_localities(geo.drop("bad"))
    composed = TX.compose_taxon_names(loc.drop("bad"))
    named = TX.apply_name_matches(composed, taxon)
    policy = taxon.select(F.col("TaxonID").alias("_tx"), F.col("RedactLocality").alias("_redact"))
    named = named.join(policy, named["TaxonID"] == policy["_tx"], "left").drop("_tx")
    out = named.select(
        "CatalogNumber", F.col("accession_number").alias("AltCatalogNumber"), F.col("herb_code").alias("Modifier"),
        F.col("specimen_desc").alias("Text1"), F.col("collector_number").alias("StationFieldNumber"),
        F.col("label_data").alias("VerbatimLocality"), F.col("habitat").alias("event_remarks"), "LocalityName",
        F.col("GeographyID").cast("bigint"),
        F.col("northing").isNotNull().alias("has_detail"), F.col("TaxonID").cast("bigint"),
        F.col("TaxonID").isNotNull().alias("has_determination"),
        F.coalesce(F.col("_redact"), F.lit(False)).alias("YesNo2"))
    return out, named


def split_changes(cat: Catalog, named: DataFrame, actor: int, run_time: dt.datetime,
                  defaults: RecordDefaults = RecordDefaults(), collectors: DataFrame | None = None) -> dict:
    """Insert rows for locality (with its detail), event (with its collectors), specimen and
    determination.  `named` holds standardized dates (start_date/end_date with precisions)."""
    stamp = F.lit(run_time).cast("timestamp_ntz")
    who = F.lit(actor).cast("bigint")
    order = ["source_file", "line_no"]
    keyed = assign_ids(named, table_max(cat["locality"], "LocalityID"), order, "LocalityID")
    keyed = keyed.join(assign_ids(named.select(*order), table_max(cat["collectingevent"], "CollectingEventID"),
                                  order, "CollectingEventID"), order)
    keyed = keyed.join(assign_ids(named.select(*order), table_max(cat["collectionobject"], "CollectionObjectID"),
                                  order, "CollectionObjectID"), order)
    keyed = keyed.join(assign_ids(named.filter(F.col("TaxonID").isNotNull()).select(*order),
                                  table_max(cat["determination"], "DeterminationID"), order, "DeterminationID"),
                       order, "left")
    details = assign_ids(named.filter(F.col("northing").isNotNull()).select(*order),
                         table_max(cat["locality"].select("detail.*"), "LocalityDetailID"), order, "LocalityDetailID")
    keyed = keyed.join(details, order, "left")

    def guid(t):
        return F.md5(F.concat_ws("\u0001", F.lit(t), "source_file", F.col("line_no").cast("string")))

    if collectors is not None:
        keyed = keyed.join(collectors, order, "left")
    else:
        keyed = keyed.withColumn("collectors", F.lit(None).cast(cat["collectingevent"].schema["collectors"].dataType))
    keyed = materialize(keyed)

    detail = F.when(F.col("LocalityDetailID").isNotNull(), F.struct(
        F.col("LocalityDetailID"), F.lit(None).cast("string").alias("Township"), F.lit(None).cast("string").alias("RangeDesc"),
        F.lit(None).cast("string").alias("Section"), X.to_number("easting").cast("decimal(19,2)").alias("UtmEasting"),
        X.to_number("northing").cast("decimal(19,2)").alias("UtmNorthing"), X.to_long("zone").cast("int").alias("UtmZone"),
        F.col("utm_datum").alias("UtmDatum")))
    locality = keyed.select("LocalityID", "GeographyID", "LocalityName", F.col("datum").alias("Datum"),
                            F.col("latitude").alias("Lat1Text"), F.col("longitude").alias("Long1Text"), "Latitude1",
                            "Longitude1", X.to_number("min_elevation").alias("MinElevation"),
                            X.to_number("max_elevation").alias("MaxElevation"),
                            F.col("elevation_unit").alias("OriginalElevationUnit"),
                            F.col("unit").alias("OriginalLatLongUnit"), F.col("unit").alias("SrcLatLongUnit"),
                            detail.alias("detail"), stamp.alias("TimestampCreated"), who.alias("CreatedByAgentID"),
                            guid("locality").alias("GUID"))
    def as_date(text, precision):
        # Partial dates are stored at their first day; the precision code keeps what was known.
        padded = F.when(precision == 2, F.concat(text, F.lit("-01"))).when(
            precision == 3, F.concat(text, F.lit("-01-01"))).otherwise(text)
        return F.try_to_date(padded, "yyyy-MM-dd")

    event = keyed.select("CollectingEventID", "LocalityID", as_date(F.col("start_date"), F.col("start_precision"))
                         .alias("StartDate"), as_date(F.col("end_date"), F.col("end_precision")).alias("EndDate"),
                         F.col("verbatim_date").alias("VerbatimDate"),
                         F.col("collector_number").alias("StationFieldNumber"),
                         F.col("label_data").alias("VerbatimLocality"), F.col("habitat").alias("Remarks"),
                         "collectors", stamp.alias("TimestampCreated"), who.alias("CreatedByAgentID"),
                         guid("event").alias("GUID"))
    specimen = keyed.select("CollectionObjectID", "CatalogNumber", F.col("accession_number").alias("AltCatalogNumber"),
                            F.col("herb_code").alias("Modifier"), "CollectingEventID",
                            F.lit(defaults.collection_id).cast("bigint").alias("CollectionID"),
                            F.lit(run_time.date()).alias("CatalogedDate"), F.col("specimen_desc").alias("Text1"),
                            F.concat_ws(" ", "sheet_notes", "cover_notes").alias("Remarks"),
                            F.coalesce(F.col("_redact"), F.lit(False)).alias("YesNo2"), F.lit(0).alias("Version"),
                            stamp.alias("TimestampCreated"), who.alias("CreatedByAgentID"), guid("specimen").alias("GUID"))
    determination = keyed.filter(F.col("TaxonID").isNotNull()).select(
        "DeterminationID", "CollectionObjectID", "TaxonID", F.col("TaxonID").alias("PreferredTaxonID"),
        F.lit(True).alias("IsCurrent"), F.col("qualifier").alias("Qualifier"), stamp.alias("TimestampCreated"),
        who.alias("CreatedByAgentID"), guid("determination").alias("GUID"))
    return {"locality": locality, "collectingevent": event, "collectionobject": specimen, "determination": determination}


def resolve_batch(cat: Catalog, actor: int = LOADER, run_time: dt.datetime = RUN_TIME):
    """Everything a record load decides before writing: routed lines, loading lines, new taxa and
    agents, matched collectors, and per record its resolved places, names and dates."""
    recs = materialize(prepared(cat))
    routed = materialize(R.route_records(recs, cat["collectionobject"], cat["image_registry"]))
    loads = materialize(R.dedupe_records(routed).filter(F.col("action").isin("record", "both")))
    composed = materialize(TX.compose_taxon_names(loads))
    looked = materialize(TX.lookup_taxa(composed, cat["taxon"]))
    new_taxa = TX.insert_taxa(looked, cat["taxon"], actor, run_time)
    taxon_new = materialize(TX.taxon_rows(new_taxa, cat["taxon"], actor, run_time))
    taxon_all = cat["taxon"].unionByName(taxon_new, allowMissingColumns=True)
    resolved = TX.lookup_taxa(composed.drop("TaxonID", "new_genus"), taxon_all)

    people = R.unpivot_collectors(loads)
    matched = R.match_agents(people, cat["agent"])
    created = R.create_agents(matched, cat["agent"], actor, run_time)
    ordered = R.order_collectors(loads, matched)
    n_coll = ordered.groupBy(*KEY).agg(F.count(F.lit(1)).cast("int").alias("n_collectors"))

    ids = R.standardize_identifiers(resolved, columns=("CatalogNumber",)).drop("bad")
    geo = R.lookup_geography(ids, cat["geography"])
    dates = R.standardize_dates(geo).drop("bad")
    loc = R.standardize_localities(dates).drop("bad")
    policy = taxon_all.select(F.col("TaxonID").alias("_tx"), F.col("RedactLocality").alias("_redact"))
    out = loc.join(n_coll, KEY, "left")
    out = materialize(out.join(policy, out["TaxonID"] == policy["_tx"], "left").drop("_tx"))

    return recs, routed, loads, taxon_new, taxon_all, matched, created, out


def batch_result(out: DataFrame) -> DataFrame:
    return out.select("CatalogNumber", F.col("GeographyID").cast("bigint"), F.col("TaxonID").cast("bigint"),
                      F.coalesce("n_collectors", F.lit(0)).cast("int").alias("n_collectors"), "start_date",
                      "LocalityName")


def import_label_records(cat: Catalog, actor: int = LOADER, run_time: dt.datetime = RUN_TIME,
                         batch: str = "batch") -> Changes:
    """Load a transcription batch: resolve places, names and collectors, add missing agents and
    taxa, and split each loading record into catalog rows.

    Result per loaded record: CatalogNumber (padded), GeographyID, TaxonID (after new taxa are
    added), n_collectors, start_date and LocalityName.
    """
    recs, routed, loads, taxon_new, taxon_all, matched, created, out = resolve_batch(cat, actor, run_time)
    rejects = R.route_rejects(routed)
    result = batch_result(out)

    # Collectors with final agent ids: matched ones, else the agent created for the name.
    names = ("first_name", "middle_name", "last_name", "title")
    made = created.select(*[F.col(c).alias(f"_c_{c}") for c in names], F.col("AgentID").alias("_new_id"))
    blanked = matched.select(*[c for c in matched.columns if c not in names],
                             *[X.blank_to_null(c).alias(c) for c in names])
    cond = None
    for c in names:
        term = blanked[c].eqNullSafe(made[f"_c_{c}"])
        cond = term if cond is None else cond & term
    final = blanked.join(made, cond & blanked["AgentID"].isNull(), "left").withColumn(
        "AgentID", F.coalesce("AgentID", "_new_id")).select(*matched.columns)
    final_order = R.order_collectors(loads, final)
    collectors = final_order.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct(
        "OrderNumber", "AgentID", "IsPrimary"))).alias("_c")).select(
        *KEY, F.transform("_c", lambda c: F.struct(c["AgentID"].alias("AgentID"), c["OrderNumber"].alias("OrderNumber"),
                                                   c["IsPrimary"].alias("IsPrimary"))).alias("collectors"))
    rows = split_changes(cat, out, actor, run_time, collectors=collectors)

    # The batch's images: files the routed records name, loaded against the new specimens too.
    from curatorium.operators.changes import conform
    from curatorium.plans.images import import_botany_images

    manifest = broadcast_if_few(materialize(R.restrict_to_manifest(cat["image_files"], routed)))
    specimens = cat["collectionobject"].unionByName(conform(rows["collectionobject"], "collectionobject"))
    image_cat = cat.with_tables(image_files=materialize(cat["image_files"].join(manifest, "path", "left_semi")),
                                collectionobject=specimens)
    images = import_botany_images(image_cat, actor=actor, run_time=run_time)

    ledger = R.record_batch(recs, actor, run_time, run_time)
    archive = R.archive_batch(recs, cat["collectionobject"])
    inserts = {"agent": R.agent_rows(created), "taxon": taxon_new, **rows,
               "image_registry": images.inserts["image_registry"], "attachment": images.inserts["attachment"],
               LINKS: images.inserts[LINKS]}
    return Changes(result=result, inserts=inserts,
                   rejects=rejects.select(F.concat_ws(":", "source_file", F.col("line_no").cast("string")).alias("path"),
                                          "reason").unionByName(images.rejects),
                   reports={"batches": ledger, "archive": archive, "attached_images": images.result})


def run_import_label_records(spark: SparkSession, base: str) -> DataFrame:
    """The per-record result of a load, without building the rows it would write."""
    return batch_result(resolve_batch(Catalog(spark, base))[-1])


def run_normalize_values(spark: SparkSession, base: str) -> DataFrame:
    return prepared(Catalog(spark, base)).select(
        *KEY, "CatalogNumber", "accession_number", "start_date", "Hybrid", "duplicate", "image_valid", "is_barcode_match")


def run_route_records(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    routed = R.route_records(prepared(cat), cat["collectionobject"], cat["image_registry"])
    return routed.select(*KEY, "action", "barcode_present", "image_present_db")


def run_dedupe_records(spark: SparkSession, base: str) -> DataFrame:
    return R.dedupe_records(prepared(Catalog(spark, base))).select("CatalogNumber", *KEY)


def run_standardize_identifiers(spark: SparkSession, base: str) -> DataFrame:
    out = R.standardize_identifiers(prepared(Catalog(spark, base)))
    return out.select(*KEY, "CatalogNumber", "folder_barcode", "parent_CatalogNumber", "bad")


def run_standardize_dates(spark: SparkSession, base: str) -> DataFrame:
    out = R.standardize_dates(prepared(Catalog(spark, base)))
    return out.select(*KEY, "start_date", "start_precision", "end_date", "end_precision", "bad")


def run_standardize_localities(spark: SparkSession, base: str) -> DataFrame:
    out = R.standardize_localities(prepared(Catalog(spark, base)))
    return out.select(*KEY, "Latitude1", "Longitude1", "unit", "MinElevation", "MaxElevation", "LocalityName", "bad")


def run_unpivot_collectors(spark: SparkSession, base: str) -> DataFrame:
    return R.unpivot_collectors(prepared(Catalog(spark, base)))


def _matched(cat: Catalog) -> DataFrame:
    return R.match_agents(R.unpivot_collectors(prepared(cat)), cat["agent"])


def run_match_agents(spark: SparkSession, base: str) -> DataFrame:
    return _matched(Catalog(spark, base)).select(*KEY, "slot", "AgentID")


def run_create_agents(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    out = R.create_agents(_matched(cat), cat["agent"], LOADER, RUN_TIME)
    return out.select("first_name", "middle_name", "last_name", "title", "n_records", "AgentID", "AgentType")


def run_order_collectors(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    return R.order_collectors(prepared(cat), _matched(cat))


def run_lookup_geography(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    out = R.lookup_geography(prepared(cat), cat["geography"])
    return out.select(*KEY, "full_name", F.col("GeographyID").cast("bigint"))


def run_split_records(spark: SparkSession, base: str) -> DataFrame:
    return split_records(Catalog(spark, base))[0]


def run_clean_label_text(spark: SparkSession, base: str) -> DataFrame:
    recs = R.distinct_lines(Catalog(spark, base)["label_records"])
    return R.clean_label_text(recs).select(*KEY, "verbatim_date", "label_data")


def run_plan_sheet_copies(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    copies, _ = R.plan_sheet_copies(prepared(cat), cat["image_files"], cat["image_registry"])
    return copies.select(*KEY, "source", "target")


def run_restrict_to_manifest(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    routed = R.route_records(prepared(cat), cat["collectionobject"], cat["image_registry"])
    return R.restrict_to_manifest(cat["image_files"], routed)


def run_archive_batch(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    recs = R.distinct_lines(cat["label_records"])
    return R.archive_batch(recs, cat["collectionobject"]).select(*KEY, "CatalogNumber", "barcode_present")


def run_record_batch(spark: SparkSession, base: str) -> DataFrame:
    recs = R.distinct_lines(Catalog(spark, base)["label_records"])
    return R.record_batch(recs, LOADER, RUN_TIME, RUN_TIME + dt.timedelta(minutes=5))


def run_assign_keys(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalog(spark, base)
    rows = R.new_specimen_lines(prepared(cat), cat["collectionobject"]).select(*KEY)
    return R.assign_keys(rows, cat["collectionobject"], "CollectionObjectID").select(*KEY, "CollectionObjectID", "GUID")


class NoBatch(ValueError):
    pass


def read_latest_batch(records: DataFrame) -> DataFrame:
    """Lines of the newest batch file: the one whose name reduced to its digits is the largest
    number (compared exactly, as digit strings), the greater name on ties; row_id = line_no."""
    digits = F.regexp_replace(F.regexp_replace("source_file", r"[^0-9]", ""), r"^0+", "")
    files = records.select("source_file").distinct().select(
        "source_file", F.struct(F.length(digits).alias("n"), digits.alias("d"), F.col("source_file").alias("f")).alias("k"))
    newest = files.agg(F.max("k").alias("k")).select(F.col("k.f").alias("source_file"))
    if newest.filter(F.col("source_file").isNotNull()).isEmpty():
        raise NoBatch("no transcription batch found")
    return records.join(newest, "source_file", "left_semi").withColumn("row_id", F.col("line_no"))


def run_read_latest_batch(spark: SparkSession, base: str) -> DataFrame:
    recs = R.distinct_lines(Catalog(spark, base)["label_records"])
    return read_latest_batch(recs).select("source_file", "line_no", "row_id", "CatalogNumber", "image_path")


# Reference SQL (DuckDB) for the record-batch steps whose result plain SQL states.  Null tokens
# are folded after trimming white space; booleans read by their spellings of true; dates lose leading apostrophes.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_TOKENS = "('', 'nan', 'NaN', 'None', '<NA>', 'NULL', 'NA')"


def _fold(col: str) -> str:
    return f"CASE WHEN trim({col}, {_WS}) IN {_TOKENS} THEN NULL ELSE {col} END"


def _bool(col: str) -> str:
    return f"CASE WHEN ({_fold(col)}) IS NULL THEN NULL ELSE lower(trim({col}, {_WS})) IN {X.TRUE_WORDS} END"


NORMALIZED_LINES_SQL = f"""
SELECT DISTINCT source_file, line_no, {_fold('CatalogNumber')} AS CatalogNumber,
       {_fold('accession_number')} AS accession_number,
       regexp_replace({_fold('start_date')}, '^''+', '') AS start_date,
       {_bool('Hybrid')} AS Hybrid, {_bool('duplicate')} AS duplicate, {_bool('image_valid')} AS image_valid,
       {_bool('is_barcode_match')} AS is_barcode_match
FROM label_records
"""

FIRST_LINES_SQL = f"""
WITH n AS (SELECT DISTINCT source_file, line_no, trim({_fold('CatalogNumber')}, {_WS}) AS cn FROM label_records)
SELECT cn AS CatalogNumber, arg_min(source_file, (source_file, line_no)) AS source_file,
       arg_min(line_no, (source_file, line_no)) AS line_no
FROM n WHERE cn IS NOT NULL GROUP BY cn
"""

ARCHIVED_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT source_file, line_no, CatalogNumber, trim(CatalogNumber, {_WS}) AS t FROM label_records),
     k AS (SELECT source_file, line_no, CatalogNumber,
                  CASE WHEN regexp_matches(t, '^[0-9]+$') AND length(t) < 9 THEN lpad(t, 9, '0') ELSE t END AS num
           FROM l),
     s AS (SELECT DISTINCT CatalogNumber AS num FROM collectionobject
           WHERE CollectionID = 4 AND CatalogNumber IS NOT NULL)
SELECT k.source_file, k.line_no, k.CatalogNumber, coalesce(s.num IS NOT NULL, false) AS barcode_present
FROM k LEFT JOIN s ON s.num = k.num
"""

BATCH_LEDGER_SQL = """
SELECT source_file, md5('batch:' || source_file) AS batch_MD5, count(*)::INT AS batch_size,
       TIMESTAMP '2026-01-15 11:59:45' AS StartTimeStamp, TIMESTAMP '2026-01-15 12:05:15' AS EndTimeStamp,
       2::BIGINT AS CreatedByAgentID
FROM (SELECT DISTINCT source_file, line_no FROM label_records) GROUP BY source_file
"""

_PAD9 = "CASE WHEN regexp_matches({x}, '^[0-9]+$') AND length({x}) < 9 THEN lpad({x}, 9, '0') ELSE {x} END"

ROUTED_LINES_SQL = f"""
WITH n AS (SELECT DISTINCT source_file, line_no, trim({_fold('CatalogNumber')}, {_WS}) AS t,
                  {_fold('image_path')} AS image_path,
                  {_bool('image_valid')} AS image_valid, {_bool('is_barcode_match')} AS is_barcode_match
           FROM label_records),
     s AS (SELECT DISTINCT CatalogNumber FROM collectionobject WHERE CollectionID = 4 AND CatalogNumber IS NOT NULL),
     r AS (SELECT DISTINCT lower(original_filename) AS f FROM image_registry
           WHERE lower(collection) = 'botany' AND original_filename IS NOT NULL),
     f AS (SELECT n.*, coalesce(s.CatalogNumber IS NOT NULL, false) AS barcode_present,
                  coalesce(r.f IS NOT NULL, false) AS image_present_db
           FROM n LEFT JOIN s ON s.CatalogNumber = {_PAD9.format(x='n.t')}
                  LEFT JOIN r ON r.f = lower(regexp_extract(n.image_path, '[^/]*$')))
SELECT source_file, line_no,
       CASE WHEN coalesce(image_valid = false OR is_barcode_match = false, false) THEN 'error'
            WHEN barcode_present AND image_present_db THEN 'skip' WHEN barcode_present THEN 'image'
            WHEN image_present_db THEN 'record' ELSE 'both' END AS action,
       barcode_present, image_present_db
FROM f
"""

MANIFEST_FILES_SQL = f"""
WITH routed AS ({ROUTED_LINES_SQL}),
     named AS (SELECT DISTINCT lower({_fold('l.image_path')}) AS p FROM label_records l
               JOIN routed r ON r.source_file = l.source_file AND r.line_no = l.line_no
               WHERE r.action IN ('image', 'both'))
SELECT DISTINCT path FROM image_files WHERE lower(path) IN (SELECT p FROM named WHERE p IS NOT NULL)
"""

GEOGRAPHY_MATCH_SQL = f"""
WITH n AS (SELECT DISTINCT source_file, line_no,
                  regexp_replace(concat_ws(', ', coalesce({_fold('County')}, ''), coalesce({_fold('State')}, ''),
                                           coalesce({_fold('Country')}, '')), '^[, ]+|[, ]+$', '', 'g') AS full_name
           FROM label_records),
     g AS (SELECT lower(FullName) AS k, min(GeographyID) AS id FROM geography WHERE FullName IS NOT NULL GROUP BY 1)
SELECT n.source_file, n.line_no, n.full_name, g.id::BIGINT AS GeographyID
FROM n LEFT JOIN g ON g.k = lower(n.full_name) AND n.full_name <> ''
"""

NEWEST_BATCH_SQL = """
WITH f AS (SELECT DISTINCT source_file,
                  ltrim(regexp_replace(source_file, '[^0-9]', '', 'g'), '0') AS d FROM label_records),
     top AS (SELECT source_file FROM f ORDER BY length(d) DESC, d DESC, source_file DESC LIMIT 1)
SELECT DISTINCT source_file, line_no, line_no AS row_id, CatalogNumber, image_path
FROM label_records WHERE source_file = (SELECT source_file FROM top)
"""

_FOLDED_TAXA = ", ".join(f"trim({_fold(c)}, {_WS}) AS {c}" for c in ("Family", "Epithet1", "Epithet2", "Rank1", "Rank2"))
TAXON_RULES_SQL = f"""
WITH n AS (SELECT DISTINCT source_file, line_no, {_FOLDED_TAXA},
                  nullif(trim({_fold('folder_barcode')}, {_WS}), '') AS folder FROM label_records),
     v AS (SELECT 'no_family' AS rule, * FROM n WHERE coalesce(Family, '') = ''
           UNION ALL
           SELECT 'missing_rank', * FROM n WHERE coalesce(Epithet1, '') <> '' AND coalesce(Epithet2, '') <> ''
                                             AND coalesce(Rank1, '') = '' AND coalesce(Rank2, '') = '')
SELECT rule, count(*)::BIGINT AS n_rows,
       coalesce(array_to_string(list_sort(list_distinct(list(folder) FILTER (WHERE folder IS NOT NULL))), ','), '')
           AS folders,
       array_to_string(list_sort(list_distinct(list(source_file))), ',') AS batches
FROM v GROUP BY rule
"""


def _ident(c: str) -> str:
    t = f"regexp_replace(trim({_fold(c)}, {_WS}), '_[0-9]+$', '')"
    zf = f"coalesce(regexp_matches({t}, '^[0-9]+\\.0*$'), false)"
    digits = f"CASE WHEN {zf} THEN regexp_extract({t}, '^([0-9]+)', 1) ELSE regexp_replace({t}, '[^0-9]', '', 'g') END"
    value = f"CASE WHEN coalesce({digits}, '') = '' THEN '0' ELSE coalesce(nullif(ltrim({digits}, '0'), ''), '0') END"
    padded = f"CASE WHEN length({value}) >= 9 THEN {value} ELSE lpad({value}, 9, '0') END"
    bad = f"coalesce(NOT {zf} AND regexp_matches({t}, '[^0-9]'), false)"
    return padded, bad


_IDS = {c: _ident(c) for c in ("CatalogNumber", "folder_barcode", "parent_CatalogNumber")}
IDENTIFIERS_SQL = f"""
SELECT DISTINCT source_file, line_no, {_IDS['CatalogNumber'][0]} AS CatalogNumber,
       {_IDS['folder_barcode'][0]} AS folder_barcode, {_IDS['parent_CatalogNumber'][0]} AS parent_CatalogNumber,
       ({_IDS['CatalogNumber'][1]} OR {_IDS['folder_barcode'][1]} OR {_IDS['parent_CatalogNumber'][1]}) AS bad
FROM label_records
"""

_TITLES = "('Dr.', 'Mr.', 'Mrs.', 'Ms.', 'Prof.', 'jr.', 'Jr.', 'Sr.', 'sr.', 'II', 'III', 'IV')"


def _tokens(x: str) -> str:
    return f"list_filter(string_split_regex(coalesce(trim({x}, {_WS}), ''), '\\s+'), lambda t: t <> '')"


def _slot(n: int) -> str:
    f, m, la = (_fold(f"collector_first_name{n}"), _fold(f"collector_middle_name{n}"),
                _fold(f"collector_last_name{n}"))
    return f"""SELECT DISTINCT source_file, line_no, {n} AS slot, {f} AS f, {m} AS m, {la} AS l,
                  {_fold(f'agent_id{n}')} AS a FROM label_records WHERE ({f}) IS NOT NULL OR ({la}) IS NOT NULL"""


COLLECTOR_SLOTS_SQL = f"""
WITH s AS ({' UNION ALL '.join(_slot(n) for n in range(1, 6))}),
     t AS (SELECT *, {_tokens('f')} AS ft, {_tokens('l')} AS lt FROM s),
     k AS (SELECT *, coalesce(ft[1] IN {_TITLES}, false) AS ftit,
                  coalesce(len(lt) > 0 AND lt[-1] IN {_TITLES}, false) AS ltit FROM t)
SELECT source_file, line_no, slot,
       CASE WHEN ftit THEN CASE WHEN len(ft) > 1 THEN array_to_string(ft[2:], ' ') END ELSE trim(f, {_WS}) END
           AS first_name,
       trim(m, {_WS}) AS middle_name,
       CASE WHEN NOT ftit AND ltit THEN CASE WHEN len(lt) > 1 THEN array_to_string(lt[:-2], ' ') END
            ELSE trim(l, {_WS}) END AS last_name,
       CASE WHEN ftit THEN ft[1] WHEN ltit THEN lt[-1] END AS title,
       CASE WHEN regexp_matches(trim(a, {_WS}), '^[+-]?[0-9]+(\\.0*)?$')
            THEN TRY_CAST(regexp_replace(trim(a, {_WS}), '\\.0*$', '') AS BIGINT) END AS agent_id
FROM k
"""


def _blank(x: str) -> str:
    return f"nullif(trim({x}, {_WS}), '')"


MATCHED_COLLECTORS_SQL = f"""
WITH p AS ({COLLECTOR_SLOTS_SQL}),
     a AS (SELECT {_blank('FirstName')} AS f, {_blank('LastName')} AS l, {_blank('MiddleInitial')} AS m,
                  {_blank('Title')} AS t, min(AgentID) AS id FROM agent GROUP BY 1, 2, 3, 4),
     ids AS (SELECT DISTINCT AgentID FROM agent)
SELECT p.source_file, p.line_no, p.slot, p.first_name, p.middle_name, p.last_name, p.title,
       coalesce(g.AgentID, a.id)::BIGINT AS AgentID
FROM p LEFT JOIN a ON a.f IS NOT DISTINCT FROM {_blank('p.first_name')} AND a.l IS NOT DISTINCT FROM {_blank('p.last_name')}
                  AND a.m IS NOT DISTINCT FROM {_blank('p.middle_name')} AND a.t IS NOT DISTINCT FROM {_blank('p.title')}
       LEFT JOIN ids g ON g.AgentID = p.agent_id
"""

AGENT_MATCHES_SQL = f"SELECT source_file, line_no, slot, AgentID FROM ({MATCHED_COLLECTORS_SQL})"

ORDERED_COLLECTORS_SQL = f"""
WITH m AS ({MATCHED_COLLECTORS_SQL}),
     k AS (SELECT * FROM m WHERE NOT coalesce(lower(trim(last_name, {_WS})) = 'collector unknown', false)),
     d AS (SELECT *, CASE WHEN AgentID IS NOT NULL
                          THEN row_number() OVER (PARTITION BY source_file, line_no, AgentID ORDER BY slot) END AS r
           FROM k),
     o AS (SELECT source_file, line_no, slot, AgentID,
                  row_number() OVER (PARTITION BY source_file, line_no ORDER BY slot) - 1 AS OrderNumber
           FROM d WHERE r IS NULL OR r = 1),
     lines AS (SELECT DISTINCT source_file, line_no FROM label_records)
SELECT source_file, line_no, OrderNumber::INT AS OrderNumber, slot::INT AS slot, AgentID::BIGINT AS AgentID,
       OrderNumber = 0 AS IsPrimary FROM o
UNION ALL
SELECT l.source_file, l.line_no, 0, NULL::INT, 9::BIGINT, true FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.source_file = l.source_file AND o.line_no = l.line_no)
"""

NEW_AGENTS_SQL = f"""
WITH m AS ({MATCHED_COLLECTORS_SQL}),
     need AS (SELECT DISTINCT source_file, line_no, {_blank('first_name')} AS f, {_blank('middle_name')} AS mi,
                     {_blank('last_name')} AS l, {_blank('title')} AS t
              FROM m WHERE AgentID IS NULL AND NOT coalesce(lower(trim(last_name, {_WS})) = 'collector unknown', false)),
     g AS (SELECT f, mi, l, t, count(DISTINCT (source_file, line_no)) AS n FROM need GROUP BY f, mi, l, t)
SELECT f AS first_name, mi AS middle_name, l AS last_name, t AS title, n::BIGINT AS n_records,
       ((SELECT max(AgentID) FROM agent) + row_number() OVER (
           ORDER BY coalesce(l, ''), coalesce(f, ''), coalesce(mi, ''), coalesce(t, ''),
                    l IS NULL, f IS NULL, mi IS NULL, t IS NULL))::BIGINT AS AgentID,
       1 AS AgentType
FROM g
"""

_DEC = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DMS = "'^\\s*([0-9]+(?:\\.[0-9]+)?)\\s*°\\s*([0-9]+(?:\\.[0-9]+)?)\\s*''\\s*([0-9]+(?:\\.[0-9]+)?)\\s*\"\\s*([NSEWnsew])\\s*$'"
_DDM = "'^\\s*([0-9]+(?:\\.[0-9]+)?)\\s*°\\s*([0-9]+(?:\\.[0-9]+)?)\\s*''\\s*([NSEWnsew])\\s*$'"


def _number(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}, {_WS}), {_DEC}) THEN TRY_CAST(trim({x}, {_WS}) AS DOUBLE) END"


def _coordinate(x: str) -> tuple[str, str, str]:
    def g(rx, i):
        return f"TRY_CAST(regexp_extract({x}, {rx}, {i}) AS DOUBLE)"

    def sign(rx, i):
        return f"CASE WHEN upper(regexp_extract({x}, {rx}, {i})) IN ('S', 'W') THEN -1 ELSE 1 END"

    dms = f"round_even({sign(_DMS, 4)} * ({g(_DMS, 1)} + {g(_DMS, 2)} / 60 + {g(_DMS, 3)} / 3600), 7)"
    ddm = f"round_even({sign(_DDM, 3)} * ({g(_DDM, 1)} + {g(_DDM, 2)} / 60), 7)"
    dec = _number(x)
    value = (f"CASE WHEN ({dec}) IS NOT NULL THEN {dec} WHEN regexp_matches({x}, {_DMS}) THEN {dms} "
             f"WHEN regexp_matches({x}, {_DDM}) THEN {ddm} END")
    unit = (f"CASE WHEN ({dec}) IS NOT NULL THEN 0 WHEN regexp_matches({x}, {_DMS}) THEN 1 "
            f"WHEN regexp_matches({x}, {_DDM}) THEN 2 ELSE 0 END")
    bad = f"({x} IS NOT NULL AND ({value}) IS NULL)"
    return value, unit, bad


_LAT = _coordinate("lat")
_LON = _coordinate("lon")
LOCALITY_VALUES_SQL = f"""
WITH n AS (SELECT DISTINCT source_file, line_no, {_fold('latitude')} AS lat, {_fold('longitude')} AS lon,
                  {_fold('min_elevation')} AS lo, {_fold('max_elevation')} AS hi, {_fold('locality')} AS loc
           FROM label_records)
SELECT source_file, line_no, {_LAT[0]} AS Latitude1, {_LON[0]} AS Longitude1,
       CASE WHEN {_LAT[1]} > 0 THEN {_LAT[1]} ELSE {_LON[1]} END AS unit,
       {_number('lo')} AS MinElevation, {_number('hi')} AS MaxElevation,
       coalesce(loc, '[unspecified]') AS LocalityName,
       ({_LAT[2]} OR {_LON[2]} OR (lo IS NOT NULL AND ({_number('lo')}) IS NULL)
        OR (hi IS NOT NULL AND ({_number('hi')}) IS NULL)) AS bad
FROM n
"""
