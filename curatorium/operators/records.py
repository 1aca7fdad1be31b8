"""Transcription batches: clean the wide all-text records, route them, and resolve people and places.

Record order is (source_file, line_no): the file name in byte order, then the line within it. It
is carried as columns, so no step depends on how Spark happens to order rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from curatorium.functions import paths as P
from curatorium.functions import text as X
from curatorium.operators.assets import registry_of
from curatorium.operators.numbering import assign_ids, number_rows, table_max
from curatorium.profiles import RecordDefaults
from curatorium.schemas import LABEL_COLUMNS

BOOL_COLUMNS = ("Hybrid", "duplicate", "image_valid", "is_barcode_match")
DATE_COLUMNS = ("verbatim_date", "start_date", "end_date")
RECORD_KEY = ("source_file", "line_no")


def distinct_lines(records: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); repeated lines of a batch are exact copies."""
    return records.dropDuplicates(list(RECORD_KEY))


def normalize_values(records: DataFrame) -> DataFrame:
    """Fold null tokens to null, read the four boolean columns and strip leading apostrophes of dates."""
    out = []
    for name in records.columns:
        if name in RECORD_KEY or name not in LABEL_COLUMNS:
            out.append(F.col(name))
            continue
        v = X.fold_null(name)
        if name in BOOL_COLUMNS:
            v = X.read_bool(v)
        elif name in DATE_COLUMNS:
            v = F.regexp_replace(v, r"^'+", "")
        out.append(v.alias(name))
    return records.select(*out)


def botany_numbers(collectionobject: DataFrame, collection_id: int = 4) -> DataFrame:
    """Distinct catalog numbers of one collection's specimens."""
    return (collectionobject.filter((F.col("CollectionID") == collection_id) & F.col("CatalogNumber").isNotNull())
            .select("CatalogNumber").distinct())


def flag_present(df: DataFrame, number, collectionobject: DataFrame, name: str = "barcode_present",
                 collection_id: int = 4) -> DataFrame:
    """Add `name`: whether `number` is the CatalogNumber of a specimen of the collection."""
    known = botany_numbers(collectionobject, collection_id).select(
        F.col("CatalogNumber").alias("_known"), F.lit(True).alias("_hit"))
    out = df.withColumn("_num", number).join(known, F.col("_num") == F.col("_known"), "left")
    return out.withColumn(name, F.coalesce("_hit", F.lit(False))).drop("_num", "_known", "_hit")


def route_records(records: DataFrame, collectionobject: DataFrame, image_registry: DataFrame,
                  collection: str = "Botany") -> DataFrame:
    """Add action, barcode_present and image_present_db to normalized records.

    'error' for an invalid image or a barcode mismatch (null counts as valid); otherwise the two
    presence flags choose 'skip' (both), 'image' (barcode only), 'record' (image only) or 'both'.
    """
    out = flag_present(records, X.pad_if_digits("CatalogNumber", 9), collectionobject)
    names = (registry_of(image_registry, collection).filter(F.col("original_filename").isNotNull())
             .select(F.lower("original_filename").alias("_reg")).distinct().withColumn("_img", F.lit(True)))
    out = out.withColumn("_name", F.lower(P.file_name(F.col("image_path"))))
    out = out.join(names, F.col("_name") == F.col("_reg"), "left").drop("_name", "_reg")
    out = out.withColumn("image_present_db", F.coalesce("_img", F.lit(False))).drop("_img")
    error = (F.col("image_valid") == F.lit(False)) | (F.col("is_barcode_match") == F.lit(False))
    action = (F.when(F.coalesce(error, F.lit(False)), "error")
              .when(F.col("barcode_present") & F.col("image_present_db"), "skip")
              .when(F.col("barcode_present"), "image")
              .when(F.col("image_present_db"), "record")
              .otherwise("both"))
    return out.withColumn("action", action)


def route_rejects(routed: DataFrame) -> DataFrame:
    """Error rows with their reason."""
    reason = (F.when(F.col("image_valid") == F.lit(False), "invalid_image")
              .otherwise("barcode_mismatch"))
    return routed.filter(F.col("action") == "error").select(*RECORD_KEY, reason.alias("reason"))


class RejectedRecords(ValueError):
    pass


def require_no_errors(routed: DataFrame) -> None:
    """Strict mode: fail the run when any record routes to 'error'."""
    bad = routed.filter(F.col("action") == "error").select(*RECORD_KEY).limit(5).collect()
    if bad:
        raise RejectedRecords(f"records with invalid images or barcode mismatches: {[tuple(r) for r in bad]}")


def dedupe_records(records: DataFrame) -> DataFrame:
    """First line, by (source_file, line_no), of each trimmed CatalogNumber; null numbers dropped.

    A min over a struct is a hash aggregate with map-side partial results, so a catalog number
    repeated on many lines costs one row per task before the shuffle.
    """
    keyed = records.withColumn("_cn", X.strip_ws("CatalogNumber")).filter(F.col("_cn").isNotNull())
    first = keyed.groupBy("_cn").agg(F.min(F.struct("source_file", "line_no")).alias("_first"))
    firsts = first.select(F.col("_first.source_file").alias("source_file"), F.col("_first.line_no").alias("line_no"))
    return keyed.join(firsts, list(RECORD_KEY), "left_semi").withColumn("CatalogNumber", F.col("_cn")).drop("_cn")


def standardize_identifiers(records: DataFrame, columns=("CatalogNumber", "folder_barcode", "parent_CatalogNumber"),
                            width: int = 9) -> DataFrame:
    """Padded identifier columns (verbatim kept as `<col>_verbatim`) and a `bad` flag."""
    out = records
    bads = []
    for c in columns:
        value, bad = X.clean_identifier(c, width)
        out = out.withColumn(f"{c}_verbatim", F.col(c)).withColumn(c, value)
        bads.append(bad)
    return out.withColumn("bad", F.greatest(*bads) if len(bads) > 1 else bads[0])


def standardize_dates(records: DataFrame) -> DataFrame:
    """start_date / end_date as YYYY[-MM[-DD]] text with precision codes; `bad` for unreadable values."""
    out = records
    bads = []
    for c in ("start_date", "end_date"):
        # Trim once into a column, so the parser's many references read a column, not a function.
        out = out.withColumn(f"{c}_verbatim", F.col(c)).withColumn(f"_{c}_t", X.strip_ws(c))
        value, prec = X.parse_date(F.col(f"_{c}_t"))
        bads.append(F.col(f"{c}_verbatim").isNotNull() & F.col(c).isNull())
        prefix = c.split("_")[0]
        out = out.withColumn(c, value).withColumn(f"{prefix}_precision", prec).drop(f"_{c}_t")
    return out.withColumn("bad", bads[0] | bads[1])


def standardize_localities(records: DataFrame) -> DataFrame:
    """Decimal coordinates with a format code, numeric elevations and a default locality name."""
    lat, lat_unit, lat_bad = X.parse_coordinate("latitude")
    lon, lon_unit, lon_bad = X.parse_coordinate("longitude")
    lo, lo_bad = X.parse_number("min_elevation")
    hi, hi_bad = X.parse_number("max_elevation")
    unit = F.when(lat_unit > 0, lat_unit).otherwise(lon_unit)
    return records.select(
        "*", lat.alias("Latitude1"), lon.alias("Longitude1"), unit.alias("unit"),
        lo.alias("MinElevation"), hi.alias("MaxElevation"),
        F.coalesce(F.col("locality"), F.lit("[unspecified]")).alias("LocalityName"),
        (lat_bad | lon_bad | lo_bad | hi_bad).alias("bad"))


def _split_title(first, last):
    """(first, last, title): a title leaves the first name's first token, else the last name's last."""
    ft = X.tokens(first)
    lt = X.tokens(last)
    first_is_title = F.coalesce(F.get(ft, 0).isin(*X.TITLES), F.lit(False))
    last_is_title = F.coalesce(F.try_element_at(lt, F.lit(-1)).isin(*X.TITLES), F.lit(False)) & (F.size(lt) > 0)
    rest_first = F.array_join(F.slice(ft, 2, F.greatest(F.size(ft) - 1, F.lit(1))), " ")
    rest_last = F.array_join(F.slice(lt, 1, F.greatest(F.size(lt) - 1, F.lit(0))), " ")
    new_first = F.when(first_is_title, F.when(F.size(ft) > 1, rest_first)).otherwise(X.strip_ws(first))
    new_last = F.when(~first_is_title & last_is_title, F.when(F.size(lt) > 1, rest_last)).otherwise(X.strip_ws(last))
    title = F.when(first_is_title, F.get(ft, 0)).when(last_is_title, F.try_element_at(lt, F.lit(-1)))
    return new_first, new_last, title


def unpivot_collectors(records: DataFrame, slots: int = 5) -> DataFrame:
    """One row per filled collector slot: names trimmed, a title split off, agent_id as a number."""
    structs = [F.struct(F.lit(n).alias("slot"),
                        F.col(f"collector_first_name{n}").alias("first"),
                        F.col(f"collector_middle_name{n}").alias("middle"),
                        F.col(f"collector_last_name{n}").alias("last"),
                        F.col(f"agent_id{n}").alias("agent_id")) for n in range(1, slots + 1)]
    people = records.select(*RECORD_KEY, F.explode(F.array(*structs)).alias("p")).select(*RECORD_KEY, "p.*")
    people = people.filter(F.col("first").isNotNull() | F.col("last").isNotNull())
    first, last, title = _split_title(F.col("first"), F.col("last"))
    return people.select(
        *RECORD_KEY, F.col("slot").cast("int"), first.alias("first_name"),
        X.strip_ws("middle").alias("middle_name"), last.alias("last_name"), title.alias("title"),
        X.to_long("agent_id").alias("agent_id"))


def match_agents(people: DataFrame, agent: DataFrame) -> DataFrame:
    """AgentID per person: a given id of an existing agent, else the lowest null-safe name match.

    Blanks count as null on both sides; the match is an equi-join on four null-safe keys against
    agents grouped by name, so it never compares a person with every agent.
    """
    keys = ("_f", "_l", "_m", "_t")
    names = (agent.select(X.blank_to_null("FirstName").alias("_f"), X.blank_to_null("LastName").alias("_l"),
                          X.blank_to_null("MiddleInitial").alias("_m"), X.blank_to_null("Title").alias("_t"),
                          "AgentID")
             .groupBy(*keys).agg(F.min("AgentID").alias("_matched")))
    p = people.select("*", X.blank_to_null("first_name").alias("_pf"), X.blank_to_null("last_name").alias("_pl"),
                      X.blank_to_null("middle_name").alias("_pm"), X.blank_to_null("title").alias("_pt"))
    cond = (p["_pf"].eqNullSafe(names["_f"]) & p["_pl"].eqNullSafe(names["_l"])
            & p["_pm"].eqNullSafe(names["_m"]) & p["_pt"].eqNullSafe(names["_t"]))
    joined = p.join(names, cond, "left")
    ids = agent.select(F.col("AgentID").alias("_given")).distinct()
    joined = joined.join(ids, joined["agent_id"] == ids["_given"], "left")
    return joined.select(*people.columns, F.coalesce("_given", "_matched").cast("bigint").alias("AgentID"))


def is_unknown_collector(last_name) -> F.Column:
    return F.coalesce(F.lower(X.strip_ws(last_name)) == "collector unknown", F.lit(False))


def create_agents(matched: DataFrame, agent: DataFrame, actor: int, run_time: dt.datetime,
                  agent_type: int = 1) -> DataFrame:
    """One new agent per distinct unmatched name (null equal to null); never 'collector unknown'."""
    need = matched.filter(F.col("AgentID").isNull() & ~is_unknown_collector(F.col("last_name")))
    need = need.select(*RECORD_KEY, X.blank_to_null("first_name").alias("first_name"),
                       X.blank_to_null("middle_name").alias("middle_name"),
                       X.blank_to_null("last_name").alias("last_name"), X.blank_to_null("title").alias("title"))
    names = need.groupBy("first_name", "middle_name", "last_name", "title").agg(
        F.count_distinct(F.struct(*RECORD_KEY)).alias("n_records"))
    order = [F.coalesce(F.col(c), F.lit("")) for c in ("last_name", "first_name", "middle_name", "title")] + [
        F.col(c).isNull() for c in ("last_name", "first_name", "middle_name", "title")]
    out = assign_ids(names, table_max(agent, "AgentID"), order, "AgentID")
    guid = F.md5(F.concat_ws("\u0001", F.lit("agent"), *[F.coalesce(F.col(c), F.lit("\u0000"))
                                                          for c in ("first_name", "middle_name", "last_name", "title")]))
    return out.select("first_name", "middle_name", "last_name", "title", F.col("n_records").cast("bigint"),
                      "AgentID", F.lit(agent_type).cast("int").alias("AgentType"), guid.alias("GUID"),
                      F.lit(run_time).cast("timestamp_ntz").alias("TimestampCreated"),
                      F.lit(actor).cast("bigint").alias("CreatedByAgentID"))


def agent_rows(created: DataFrame) -> DataFrame:
    """Agent-table rows from `create_agents` output."""
    return created.select("AgentID", "AgentType", F.col("first_name").alias("FirstName"),
                          F.col("middle_name").alias("MiddleInitial"), F.col("last_name").alias("LastName"),
                          F.col("title").alias("Title"), "TimestampCreated", "CreatedByAgentID", "GUID")


def order_collectors(records: DataFrame, matched: DataFrame, defaults: RecordDefaults = RecordDefaults()) -> DataFrame:
    """Ordered collector rows of each record (OrderNumber from 0, primary first).

    'collector unknown' people drop out; a record left with nobody gets the unspecified agent.
    A repeated agent keeps its first slot.  Windows are per record, a handful of rows each.
    """
    from pyspark.sql import Window

    known = matched.filter(~is_unknown_collector(F.col("last_name")))
    w_agent = Window.partitionBy(*RECORD_KEY, "AgentID").orderBy("slot")
    known = known.withColumn("_r", F.when(F.col("AgentID").isNotNull(), F.row_number().over(w_agent)))
    known = known.filter(F.col("_r").isNull() | (F.col("_r") == 1)).drop("_r")
    w = Window.partitionBy(*RECORD_KEY).orderBy("slot")
    rows = known.select(*RECORD_KEY, "slot", "AgentID", (F.row_number().over(w) - 1).alias("OrderNumber"))
    lines = records.select(*RECORD_KEY).distinct()
    empty = lines.join(rows.select(*RECORD_KEY).distinct(), list(RECORD_KEY), "left_anti").select(
        *RECORD_KEY, F.lit(None).cast("int").alias("slot"),
        F.lit(defaults.unspecified_agent_id).cast("bigint").alias("AgentID"), F.lit(0).alias("OrderNumber"))
    out = rows.unionByName(empty)
    return out.select(*RECORD_KEY, F.col("OrderNumber").cast("int"), F.col("slot").cast("int"),
                      F.col("AgentID").cast("bigint"), (F.col("OrderNumber") == 0).alias("IsPrimary"))


def lookup_geography(records: DataFrame, geography: DataFrame) -> DataFrame:
    """Add full_name ('County, State, Country' trimmed of commas and spaces at the ends) and GeographyID."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("County", "State", "Country")]
    full = F.regexp_replace(F.concat_ws(", ", *parts), r"^[, ]+|[, ]+$", "")
    geo = (geography.filter(F.col("FullName").isNotNull())
           .groupBy(F.lower("FullName").alias("_g")).agg(F.min("GeographyID").alias("GeographyID")))
    out = records.withColumn("full_name", full)
    out = out.join(geo, (F.lower(F.col("full_name")) == geo["_g"]) & (F.col("full_name") != ""), "left").drop("_g")
    return out


def clean_label_text(records: DataFrame, columns=("verbatim_date", "label_data")) -> DataFrame:
    """Roman-numeral runs to their values, then isolated doubled apostrophes to one."""
    out = records
    for c in columns:
        out = out.withColumn(c, X.collapse_double_apostrophes(X.roman_to_decimal(c)))
    return out


def plan_sheet_copies(records: DataFrame, image_files: DataFrame, image_registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(copies, records): each duplicate sheet gets '<folder>/<CatalogNumber>.tif' unless that file is
    listed or '<CatalogNumber>.tif' is a registered file name (both ignoring case)."""
    dup = records.filter((F.col("duplicate") == F.lit(True)) & F.col("image_path").isNotNull()
                         & F.col("CatalogNumber").isNotNull())
    dup = dup.select(*RECORD_KEY, F.col("image_path").alias("source"),
                     F.concat(P.folder(F.col("image_path")), F.lit("/"), X.strip_ws("CatalogNumber"),
                              F.lit(".tif")).alias("target"),
                     F.lower(F.concat(X.strip_ws("CatalogNumber"), F.lit(".tif"))).alias("_name"))
    listed = image_files.select(F.lower("path").alias("_lt")).distinct()
    registered = image_registry.select(F.lower("original_filename").alias("_name")).filter(
        F.col("_name").isNotNull()).distinct()
    copies = (dup.join(listed, F.lower(dup["target"]) == listed["_lt"], "left_anti")
              .join(registered, "_name", "left_anti").drop("_name"))
    renamed = records.join(copies.select(*RECORD_KEY, "target"), list(RECORD_KEY), "left").withColumn(
        "image_path", F.coalesce("target", "image_path")).drop("target")
    return copies, renamed


def restrict_to_manifest(image_files: DataFrame, routed: DataFrame) -> DataFrame:
    """Distinct listed paths named (ignoring case) by a record routed to 'image' or 'both'."""
    named = (routed.filter(F.col("action").isin("image", "both") & F.col("image_path").isNotNull())
             .select(F.lower("image_path").alias("_lp")).distinct())
    paths = image_files.select("path").distinct()
    return paths.join(named, F.lower(paths["path"]) == named["_lp"], "left_semi")


def archive_batch(records: DataFrame, collectionobject: DataFrame) -> DataFrame:
    """Every line with barcode_present: its trimmed (padded when all digits) number is a botany specimen."""
    return flag_present(records, X.pad_if_digits("CatalogNumber", 9), collectionobject)


def write_archive(archived: DataFrame, path: str) -> None:
    """Write the archive partitioned by batch file, so a rerun reads only its own batch."""
    archived.write.mode("errorifexists").partitionBy("source_file").parquet(path)


def record_batch(records: DataFrame, actor: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Ledger row per batch file: md5 token, line count, actor and the run window widened by 15 s."""
    margin = dt.timedelta(seconds=15)
    return records.groupBy("source_file").agg(F.count(F.lit(1)).alias("batch_size")).select(
        "source_file", F.md5(F.concat(F.lit("batch:"), F.col("source_file"))).alias("batch_MD5"),
        F.col("batch_size").cast("int"),
        F.lit(start - margin).cast("timestamp_ntz").alias("StartTimeStamp"),
        F.lit(end + margin).cast("timestamp_ntz").alias("EndTimeStamp"),
        F.lit(actor).cast("bigint").alias("CreatedByAgentID"))


def new_specimen_lines(records: DataFrame, collectionobject: DataFrame) -> DataFrame:
    """First lines per catalog number whose padded number is not yet a botany specimen."""
    firsts = dedupe_records(records)
    flagged = flag_present(firsts, X.pad_if_digits("CatalogNumber", 9), collectionobject)
    return flagged.filter(~F.col("barcode_present")).drop("barcode_present")


def assign_keys(rows: DataFrame, table: DataFrame, key: str, order=RECORD_KEY, batch: str = "batch") -> DataFrame:
    """Surrogate keys above the table's largest, gap-free in `order`, and a deterministic GUID."""
    out = assign_ids(rows, table_max(table, key), list(order), key)
    guid = F.md5(F.concat_ws("\u0001", F.lit(batch), F.lit(key), *[F.col(c).cast("string") for c in order]))
    return out.withColumn("GUID", guid)


def append_rows(rows: DataFrame, table: DataFrame, key: str, defaults: dict, actor: int, as_of: dt.datetime,
                order: list) -> DataFrame:
    """New rows with audit columns: null-like text becomes null, then column defaults apply.

    `order` gives a deterministic order for the new keys; repeated input rows each get a row.
    """
    out = rows
    for name, typ in rows.dtypes:
        if typ == "string" and name not in order:
            out = out.withColumn(name, X.fold_null(name))
    for name, value in defaults.items():
        if name in out.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
        else:
            out = out.withColumn(name, F.lit(value))
    numbered = number_rows(out, [], order, name="_seq")
    numbered = numbered.withColumn(key, (F.coalesce(table_max(table, key), F.lit(0)) + F.col("_seq")).cast("bigint"))
    data_cols = [c for c in rows.columns if c not in order]
    guid = F.md5(F.concat_ws("\u0001", F.col(key).cast("string"),
                             *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in data_cols]))
    return numbered.drop("_seq").withColumn("TimestampCreated", F.lit(as_of).cast("timestamp_ntz")).withColumn(
        "CreatedByAgentID", F.lit(actor).cast("bigint")).withColumn("GUID", guid)
