"""The free-form profile: files whose catalog numbers and rights come from their names, folders,
inherited key.csv sidecars and exported image tags.

Folder-level work (sidecar inheritance, ids in folder names) runs once per distinct folder or
folder name and is joined back to files, so it grows with the number of folders, not files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from curatorium.functions import paths as P
from curatorium.functions import text as X
from curatorium.functions.catalog_numbers import catalog_numbers
from curatorium.functions.udfs import SHORT_TEXT, lacking_letters, letter_bits, sequence_ratio, shared_letters, shortened_texts
from curatorium.operators.assets import registry_of
from curatorium.operators.listing import current_files, under_root
from curatorium.session import broadcast_if_few, materialize

SIDECAR = "key.csv"
DECODER = "decoder_ring.tsv"

# Known sidecar keys (matched ignoring case) and the field each feeds; 'creator' is an alias.
SIDECAR_FIELDS = ("CopyrightDate", "CopyrightHolder", "Credit", "License", "Remarks", "IsPublic", "subType",
                  "createdByAgent", "metadataText", "remove", "erase_exif_fields")
SIDECAR_ALIASES = {"creator": "createdByAgent"}

# Tags searched for catalog numbers, in priority order.
ID_TAGS = ("IPTC:Keywords", "XMP-dc:Subject", "XMP-lr:HierarchicalSubject", "IPTC:Caption-Abstract",
           "XMP:Description", "XMP-dc:Description", "EXIF:ImageDescription", "XMP:Title",
           "XMP-iptcCore:CreatorWorkURL")
# Tags holding a copyright notice, in priority order.
COPYRIGHT_TAGS = ("EXIF:Copyright", "IPTC:CopyrightNotice")
# Tag with the capture date, searched for a year.
CREATE_DATE_TAG = "EXIF:CreateDate"

# Properties written back into image tags, each fanned out to its tags.
TAG_FANOUT = (
    ("creator", ("Artist", "By-line", "XMP:Creator")),
    ("date_imaged", ("EXIF:CreateDate", "XMP:DateCreated")),
    ("title", ("ImageDescription", "Caption-Abstract", "XMP:Title")),
    ("holder", ("CopyrightNotice", "EXIF:Copyright", "XMP:Rights", "IFD0:Copyright")),
    ("credit", ("XMP:Credit", "PlusImageSupplierName", "Photoshop:Credit")),
    ("license", ("Usage", "UsageTerms", "RightsUsageTerms")),
    ("file_date", ("XMP:CreateDate",)),
)
ERASED_TAGS = ("ImageDescription", "Caption-Abstract", "XMP:Title")

IMAGE_EXTENSIONS = ("jpg", "jpeg", "tiff", "tif", "png", "dng")
STATUSES = ("invalid_path", "skipped_file", "no_casiz_source", "removed_file", "already_processed", "success")


def free_form_files(image_files: DataFrame, root: str) -> DataFrame:
    """Distinct non-sidecar paths under `root`, with their latest tags."""
    scoped = under_root(image_files, root).filter(~P.file_name(F.col("path")).isin(SIDECAR, DECODER))
    return current_files(scoped, ("tags",))


def read_sidecars(image_files: DataFrame) -> DataFrame:
    """One row per listed key.csv: its folder and the eleven known fields as text (null without content).

    Content is UTF-8 when valid, else Latin-1.  Each line is a two-field CSV record; keys are
    trimmed and matched ignoring case, the later line wins, blanks become null.
    """
    files = image_files.filter(P.file_name(F.col("path")) == SIDECAR)
    latest = current_files(files, ("content",))
    as_utf8 = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(F.col("content"), "ISO-8859-1"))
    lines = latest.select(P.folder(F.col("path")).alias("dir"),
                          F.posexplode(F.split(text, r"\r\n|\n|\r")).alias("pos", "line"))
    marker = "\u0000none\u0000"
    parsed = lines.select("dir", "pos", F.from_csv(
        "line", "k STRING, v STRING",
        {"sep": ",", "quote": '"', "escape": '"', "nullValue": marker, "emptyValue": "", "mode": "PERMISSIVE"}
    ).alias("r"))
    key = F.lower(X.strip_ws("r.k"))
    for alias, target in SIDECAR_ALIASES.items():
        key = F.when(key == alias, F.lit(target.lower())).otherwise(key)
    parsed = parsed.filter(F.col("r.v").isNotNull()).select("dir", "pos", key.alias("key"),
                                                             X.blank_to_null("r.v").alias("value"))
    parsed = parsed.filter(F.col("key").isin(*[f.lower() for f in SIDECAR_FIELDS]))
    aggs = [F.max_by(F.col("value"), F.when(F.col("key") == f.lower(), F.col("pos"))).alias(f) for f in SIDECAR_FIELDS]
    found = parsed.groupBy("dir").agg(*aggs)
    dirs = latest.select(P.folder(F.col("path")).alias("dir")).distinct()
    return dirs.join(found, "dir", "left").select("dir", *SIDECAR_FIELDS)


def tag_map(tags: Column) -> Column:
    """A tag list as a map; a repeated tag keeps its last value."""
    last = F.filter(tags, lambda x, i: ~F.exists(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                                lambda y: y["tag"] == x["tag"]))
    return F.map_from_entries(F.transform(F.filter(last, lambda x: x["tag"].isNotNull()),
                                          lambda x: F.struct(x["tag"], x["value"])))


def read_tags(image_files: DataFrame) -> DataFrame:
    """(path, tags map) for paths whose latest listing row carries a tag list."""
    latest = current_files(image_files, ("tags",)).filter(F.col("tags").isNotNull())
    return latest.select("path", tag_map(F.col("tags")).alias("tags"))


def _nearest_holder(folders: DataFrame, holders: DataFrame, name: str) -> DataFrame:
    """(folder, name): the longest ancestor-or-self of each folder found in `holders.dir`.

    Each distinct folder is exploded into its prefixes ('/' excluded) and equi-joined with the
    holder folders; the deepest hit wins.
    """
    prefixes = folders.select("folder", F.explode(
        F.transform(F.sequence(F.lit(2), F.size(F.split("folder", "/"))),
                    lambda k: F.array_join(F.slice(F.split("folder", "/"), 1, k), "/"))).alias("dir"))
    hits = prefixes.join(holders.select("dir").distinct(), "dir")
    return hits.groupBy("folder").agg(F.max_by("dir", F.length("dir")).alias(name))


def inherit_sidecars(files: DataFrame, image_files: DataFrame) -> DataFrame:
    """(path, sidecar_dir, decoder_dir): the nearest folder holding key.csv / decoder_ring.tsv."""
    listed = image_files.select("path").distinct()
    holders = listed.select(P.file_name(F.col("path")).alias("_n"), P.folder(F.col("path")).alias("dir"))
    side = holders.filter(F.col("_n") == SIDECAR)
    dec = holders.filter(F.col("_n") == DECODER)
    with_folder = files.select("path", P.folder(F.col("path")).alias("folder"))
    folders = with_folder.select("folder").distinct().filter(F.col("folder") != "")
    out = (with_folder.join(_nearest_holder(folders, side, "sidecar_dir"), "folder", "left")
           .join(_nearest_holder(folders, dec, "decoder_dir"), "folder", "left"))
    return out.select("path", "sidecar_dir", "decoder_dir")


def with_sidecars(files: DataFrame, image_files: DataFrame) -> DataFrame:
    """Files with their inherited sidecar's fields (prefixed 'sc_'), applied whole."""
    inherited = inherit_sidecars(files, image_files)
    sc = read_sidecars(image_files)
    sc = sc.select(F.col("dir").alias("sidecar_dir"), *[F.col(f).alias(f"sc_{f}") for f in SIDECAR_FIELDS])
    return files.join(inherited, "path", "left").join(sc, "sidecar_dir", "left")


def resolve_catalog_ids(files: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """(path, ids array, source): the file name's ids, else the union over its folders' names,
    else the first listed tag whose value yields any ('Filename', 'Directory', 'EXIF').

    Folder names are mined once for each distinct folder.
    """
    paths = files.select("path").distinct().select(
        "path", P.folder(F.col("path")).alias("_folder"), catalog_numbers(P.file_name(F.col("path"))).alias("_name_ids"))
    in_folder = F.flatten(F.transform(F.split("_folder", "/"), catalog_numbers))
    folders = paths.select("_folder").distinct().select("_folder", F.array_sort(F.array_distinct(in_folder)).alias("_dir_ids"))
    out = paths.join(folders.filter(F.size("_dir_ids") > 0), "_folder", "left")
    if tags is not None:
        values = F.array(*[F.element_at(F.col("tags"), F.lit(x)) for x in ID_TAGS])
        mined = F.filter(F.transform(values, catalog_numbers), lambda x: F.size(x) > 0)
        tagged = tags.select("path", F.get(mined, F.lit(0)).alias("_tag_ids")).filter(F.col("_tag_ids").isNotNull())
        out = out.join(tagged, "path", "left")
    else:
        out = out.withColumn("_tag_ids", F.lit(None).cast("array<bigint>"))
    named = F.size("_name_ids") > 0
    ids = F.when(named, F.col("_name_ids")).otherwise(F.coalesce("_dir_ids", "_tag_ids"))
    source = (F.when(named, F.lit("Filename")).when(F.col("_dir_ids").isNotNull(), F.lit("Directory"))
              .when(F.col("_tag_ids").isNotNull(), F.lit("EXIF")))
    return out.select("path", ids.alias("ids"), source.alias("source"))


def ids_text(ids: Column, sep: str = ",") -> Column:
    return F.when(F.size(ids) > 0, F.array_join(F.transform(ids, lambda i: i.cast("string")), sep))


_MARKER = r"(?i)copyright|©"


def copyright_from_name(name: Column) -> Column:
    """Text after the last 'copyright' (any case) or '©', trimmed and cut before the first '_';
    null when the name has no marker (an empty result still counts as found)."""
    after = F.regexp_extract(name, r"(?is)^.*(?:copyright|©)(.*)$", 1)
    holder = F.regexp_replace(X.strip_ws(after), r"(?s)\s*_.*$", "")
    return F.when(name.rlike(_MARKER), holder)


def copyright_from_tags(tags: Column) -> Column:
    """The first present copyright tag, trimmed, less a leading 'Â'; null when rejected (two
    characters or fewer, seven NULs in a row, or just 'copyright')."""
    first = None
    for key in reversed(COPYRIGHT_TAGS):
        value = F.element_at(tags, F.lit(key))
        present = F.coalesce(F.map_contains_key(tags, F.lit(key)), F.lit(False))
        first = F.when(present, value) if first is None else F.when(present, value).otherwise(first)
    v = F.regexp_replace(X.strip_ws(first), r"^Â", "")
    ok = (F.length(v) > 2) & ~v.contains("\u0000" * 7) & (F.lower(v) != "copyright")
    return F.when(ok, v)


def resolve_copyright(files: DataFrame) -> DataFrame:
    """Add holder and source: sidecar ('file key'), tags ('exif'), deepest marked folder
    ('directory') or the file name ('filename').  Expects sc_CopyrightHolder and tags columns."""
    tags = F.col("tags") if "tags" in files.columns else F.lit(None).cast("map<string,string>")
    exif = copyright_from_tags(tags)
    folders = F.filter(F.split(P.folder(F.col("path")), "/"), lambda c: c.rlike(_MARKER))
    directory = copyright_from_name(F.try_element_at(folders, F.lit(-1)))
    directory = F.when(F.size(folders) > 0, directory)
    fname = copyright_from_name(P.file_name(F.col("path")))
    sidecar = F.col("sc_CopyrightHolder")
    holder = F.coalesce(sidecar, exif, directory, fname)
    source = (F.when(sidecar.isNotNull(), "file key").when(exif.isNotNull(), "exif")
              .when(directory.isNotNull(), "directory").when(fname.isNotNull(), "filename"))
    return files.withColumn("holder", holder).withColumn("copyright_source", source)


def _year_of_date_text(c: Column) -> Column:
    text, prec = X.parse_date(c, with_month_only=False)
    return F.substring(text, 1, 4)


def build_attachment_metadata(files: DataFrame) -> DataFrame:
    """Add copyright_date, credit, license, remarks, subtype, metadata_text, creator, is_public, type."""
    tags = F.col("tags") if "tags" in files.columns else F.lit(None).cast("map<string,string>")
    created = F.element_at(tags, F.lit(CREATE_DATE_TAG))
    tag_year = F.regexp_extract(created, r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    year = F.coalesce(_year_of_date_text(F.col("sc_CopyrightDate")), F.when(tag_year != "", tag_year))
    return files.select(
        "*", year.alias("copyright_date"), F.col("sc_Credit").alias("credit"), F.col("sc_License").alias("license"),
        F.col("sc_Remarks").alias("remarks"), F.col("sc_subType").alias("subtype"),
        F.col("sc_metadataText").alias("metadata_text"), F.col("sc_createdByAgent").alias("creator"),
        F.coalesce(F.lower(X.strip_ws("sc_IsPublic")) == "true", F.lit(False)).alias("is_public"),
        F.lit("StillImage").alias("type"))


def plan_tag_writes(meta: DataFrame) -> DataFrame:
    """(path, tag, value) to write: non-empty properties fanned out to their tags, plus blank
    title tags when the sidecar asks to erase them."""
    props = {"creator": F.col("creator"), "date_imaged": F.col("copyright_date"), "title": F.lit(None).cast("string"),
             "holder": F.col("holder"), "credit": F.col("credit"), "license": F.col("license"),
             "file_date": F.lit(None).cast("string")}
    entries = []
    for prop, tags in TAG_FANOUT:
        for tag in tags:
            entries.append(F.struct(F.lit(tag).alias("tag"), props[prop].alias("value")))
    erase = F.coalesce(F.lower(X.strip_ws("sc_erase_exif_fields")) == "true", F.lit(False))
    for tag in ERASED_TAGS:
        entries.append(F.struct(F.lit(tag).alias("tag"), F.when(erase, F.lit("")).alias("value")))
    rows = meta.select("path", F.explode(F.array(*entries)).alias("e")).select("path", "e.tag", "e.value")
    rows = rows.filter(F.col("value").isNotNull() & ((F.col("value") != "") | F.col("tag").isin(*ERASED_TAGS)))
    return rows.groupBy("path", "tag").agg(F.max("value").alias("value"))


def classify_files(files: DataFrame, image_registry: DataFrame, attachment: DataFrame,
                   collection: str = "IZ") -> DataFrame:
    """Add status: the first failing check wins.  Expects ids and sc_remove columns."""
    lower = F.lower(F.col("path"))
    ext = P.extension(P.file_name(lower))
    invalid = lower.contains("crrf") | ~F.coalesce(ext.isin(*IMAGE_EXTENSIONS), F.lit(False))
    skipped = P.file_name(F.col("path")).startswith(".")
    no_ids = ~F.coalesce(F.size("ids") > 0, F.lit(False))
    removed = F.coalesce(F.lower(X.strip_ws("sc_remove")) == "true", F.lit(False))
    loaded = (attachment.select(F.lower("OrigFilename").alias("_lp"))
              .unionByName(registry_of(image_registry, collection).select(F.lower("original_path").alias("_lp")))
              .filter(F.col("_lp").isNotNull()).distinct().withColumn("_done", F.lit(True)))
    out = files.join(loaded, lower == loaded["_lp"], "left").drop("_lp")
    status = (F.when(invalid, "invalid_path").when(skipped, "skipped_file").when(no_ids, "no_casiz_source")
              .when(removed, "removed_file").when(F.col("_done").isNotNull(), "already_processed")
              .otherwise("success"))
    return out.withColumn("status", status).drop("_done")


def link_to_specimens(classified: DataFrame, collectionobject: DataFrame, collection_id: int = 6) -> DataFrame:
    """(path, CollectionObjectID) for successful files: specimens whose CatalogNumber is one of the ids."""
    ok = classified.filter(F.col("status") == "success").select("path", F.explode("ids").alias("_id"))
    specimens = collectionobject.filter(F.col("CollectionID") == collection_id).select(
        "CollectionObjectID", F.col("CatalogNumber").alias("_cn"))
    return ok.join(specimens, ok["_id"].cast("string") == specimens["_cn"]).select("path", "CollectionObjectID")


def audit_log(rows: DataFrame) -> DataFrame:
    """Per-file audit rows, all text, '-' for missing values and '*' for accepted files."""

    def dash(c):
        return F.coalesce(c, F.lit("-"))

    return rows.select(
        dash(ids_text(F.col("ids"), ", ")).alias("ids"), P.file_name(F.col("path")).alias("file_name"),
        dash(F.col("id_source")).alias("id_source"), dash(F.col("copyright_source")).alias("copyright_source"),
        dash(F.col("holder")).alias("copyright"),
        F.when(F.col("status") == "success", F.lit("*")).otherwise(F.col("status")).alias("rejection"), "path")


def numbered_characters(text: Column) -> Column:
    """The characters of a text, each with its count so far: 'anna' gives a1, n1, n2, a2."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return F.transform(chars, lambda c, k: F.concat(c, F.size(F.filter(F.slice(chars, F.lit(1), k + 1), lambda x: x == c)).cast("string")))


def ratio_bound(a: str, b: str) -> Column:
    """The greatest ratio two strings can have, from their `numbered_characters`."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def pairs_of_short(tokens: DataFrame, cands: DataFrame, cutoff: float) -> DataFrame:
    """(_tok, _cand) of at most `SHORT_TEXT` characters each that share enough of them, in order, to reach the cutoff."""
    def keyed(rows: DataFrame, column: str) -> DataFrame:
        short = rows.filter(F.length(column) <= SHORT_TEXT)
        return short.select(column, F.explode(shortened_texts(F.col(column), cutoff)).alias("_part"))

    pairs = keyed(tokens, "_tok").join(keyed(cands, "_cand"), "_part")
    return pairs.filter(F.length("_part") == shared_letters("_tok", "_cand", cutoff)).select("_tok", "_cand")


def pairs_with_long(tokens: DataFrame, cands: DataFrame, cutoff: float) -> DataFrame:
    """(_tok, _cand), one of them longer than `SHORT_TEXT`, whose lengths and characters allow the cutoff.

    A ratio of at least r needs the shorter string to have at least r / (2 - r) of the longer one's length.
    """
    shortest = cutoff / (2 - cutoff)
    lo = F.ceil(F.length("_tok") * shortest - 1e-9).cast("int")
    hi = F.floor(F.length("_tok") / shortest + 1e-9).cast("int")
    lengths = F.filter(F.sequence(lo, hi), lambda n: F.greatest(n, F.length("_tok")) > SHORT_TEXT)
    probe = tokens.withColumn("_len", F.explode(lengths)).withColumns(
        {"_tb": letter_bits("_tok"), "_tc": numbered_characters(F.col("_tok"))})
    entries = materialize(cands.filter(F.length("_cand") >= math.floor(SHORT_TEXT * shortest)).withColumns(
        {"_len": F.length("_cand"), "_cb": letter_bits("_cand"), "_cc": numbered_characters(F.col("_cand"))}))
    unmatched = lacking_letters("_tb", "_cb") + lacking_letters("_cb", "_tb")
    near = unmatched <= (1 - cutoff) * (F.length("_tok") + F.col("_len")) + 1e-9
    pairs = materialize(probe).join(broadcast_if_few(entries), "_len")
    return pairs.filter(near).filter(ratio_bound("_tc", "_cc") >= cutoff).select("_tok", "_cand")


def fuzzy_match_agents(names: DataFrame, agent: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """(name, AgentID): the first and last token each pick their most similar agent first / last
    name (Ratcliff-Obershelp ratio >= cutoff, ties to the greater string); one agent must carry both.

    A token that is itself an agent's name picks it.  For the others, two short strings are compared only if they
    have a text in common once letters are left out (see `shortened_texts`), found by an equi-join, so the work
    grows with the names that are alike and not with all pairs.  Where one of the two is longer, which few names
    are, candidates come from a join on the lengths that the ratio allows, and from the characters they share.
    Both ways find every pair that reaches the cutoff.
    """
    n = names.select(X.strip_ws("name").alias("name")).filter(F.col("name").isNotNull()).distinct()
    toks = X.tokens("name")
    n = materialize(n.select("name", F.when(F.size(toks) >= 2, F.get(toks, 0)).alias("_first"),
                             F.when(F.size(toks) >= 2, F.try_element_at(toks, F.lit(-1))).alias("_last")))

    spread = int(agent.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pick(token_col: str, agent_col: str) -> DataFrame:
        tokens = n.select(F.col(token_col).alias("_tok")).filter(F.col("_tok").isNotNull()).distinct()
        cands = materialize(agent.select(F.col(agent_col).alias("_cand")).filter(F.col("_cand").isNotNull()).distinct())
        same = F.col("_tok") == F.col("_cand")
        probe = materialize(tokens.join(cands, same, "left_anti").repartition(spread))
        pairs = pairs_of_short(probe, cands.repartition(spread), cutoff).unionByName(pairs_with_long(probe, cands, cutoff))
        # Pairs are few bytes but much work, so a fixed number of partitions keeps them spread.
        pairs = pairs.repartition(spread, "_tok", "_cand").distinct()
        pairs = pairs.withColumn("_score", sequence_ratio(F.col("_cand"), F.col("_tok")))
        best = (pairs.filter(F.col("_score") >= cutoff).groupBy("_tok")
                .agg(F.max_by("_cand", F.struct("_score", "_cand")).alias("_pick")))
        return tokens.join(cands, same).select("_tok", F.col("_cand").alias("_pick")).unionByName(best)

    firsts = pick("_first", "FirstName").select(F.col("_tok").alias("_first"), F.col("_pick").alias("_fp"))
    lasts = pick("_last", "LastName").select(F.col("_tok").alias("_last"), F.col("_pick").alias("_lp"))
    people = (agent.filter(F.col("FirstName").isNotNull() & F.col("LastName").isNotNull())
              .groupBy(F.col("FirstName").alias("_fp"), F.col("LastName").alias("_lp"))
              .agg(F.min("AgentID").alias("AgentID")))
    out = n.join(firsts, "_first", "left").join(lasts, "_last", "left").join(people, ["_fp", "_lp"], "left")
    return out.select("name", F.col("AgentID").cast("bigint"))


def creator_names(sidecars: DataFrame) -> DataFrame:
    """Distinct non-numeric creator names of the sidecars, trimmed."""
    v = X.strip_ws("createdByAgent")
    return sidecars.select(v.alias("name")).filter(F.col("name").isNotNull() & (F.col("name") != "")
                                                   & ~F.col("name").rlike(r"^[0-9]+$")).distinct()


def describe_free_form(image_files: DataFrame, root: str) -> DataFrame:
    """Every free-form file with its tags, sidecar fields, ids, copyright and metadata.

    Many steps look at the files and at the sidecars, so both are taken from the listing once and stored.
    """
    sidecars = materialize(image_files.drop("tags", "magic").filter(P.file_name(F.col("path")).isin(SIDECAR, DECODER)))
    tags = read_tags(under_root(image_files, root))
    listed = materialize(free_form_files(image_files, root).drop("tags").join(tags, "path", "left"))
    files = with_sidecars(listed, sidecars)
    ids = resolve_catalog_ids(listed, listed.filter(F.col("tags").isNotNull()))
    files = files.join(ids.withColumnRenamed("source", "id_source"), "path", "left")
    return build_attachment_metadata(resolve_copyright(files))


def analyze_free_form(image_files: DataFrame, image_registry: DataFrame, attachment: DataFrame, root: str,
                      collection: str = "IZ", described: DataFrame | None = None) -> DataFrame:
    """Every free-form file with its tags, sidecar fields, ids, copyright, metadata and status.

    `described` is what `describe_free_form` gave for the same listing, if a job needs the status more than once.
    """
    files = describe_free_form(image_files, root) if described is None else described
    return classify_files(files, image_registry, attachment, collection)
