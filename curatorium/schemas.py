"""Explicit schemas of the catalog tables and raw inputs, so reads never depend on inference."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType(), T.TimestampNTZType()
DATE = T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


TAG = _struct(("tag", S), ("value", S))
COLLECTOR = _struct(("AgentID", L), ("OrderNumber", I), ("IsPrimary", B))
DETAIL = _struct(
    ("LocalityDetailID", L), ("Township", S), ("RangeDesc", S), ("Section", S),
    ("UtmEasting", T.DecimalType(19, 2)), ("UtmNorthing", T.DecimalType(19, 2)), ("UtmZone", I), ("UtmDatum", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "image_files": _struct(
        ("path", S), ("length", L), ("modified", TS), ("scanned_at", TS), ("magic", S), ("md5", S),
        ("content", T.BinaryType()), ("tags", T.ArrayType(TAG)),
    ),
    "image_registry": _struct(
        ("id", L), ("original_filename", S), ("url", S), ("universal_url", S), ("original_path", S), ("redacted", B),
        ("internal_filename", S), ("notes", S), ("datetime", TS), ("collection", S), ("orig_md5", S),
    ),
    "attachment": _struct(
        ("AttachmentID", L), ("AttachmentLocation", S), ("OrigFilename", S), ("Title", S), ("MimeType", S),
        ("IsPublic", B), ("CopyrightDate", S), ("CopyrightHolder", S), ("Credit", S), ("License", S), ("Remarks", S),
        ("Subtype", S), ("Type", S), ("CreatorID", L), ("CollectionObjectID", L), ("Ordinal", I),
        ("TimestampCreated", TS), ("CreatedByAgentID", L), ("GUID", S),
    ),
    "collectionobject": _struct(
        ("CollectionObjectID", L), ("CatalogNumber", S), ("AltCatalogNumber", S), ("Modifier", S),
        ("CollectingEventID", L), ("CollectionID", L), ("CatalogedDate", DATE), ("Remarks", S), ("Text1", S),
        ("ReservedText", S), ("YesNo1", B), ("YesNo2", B), ("Version", I), ("TimestampCreated", TS),
        ("TimestampModified", TS), ("CreatedByAgentID", L), ("ModifiedByAgentID", L), ("GUID", S),
    ),
    "collectingevent": _struct(
        ("CollectingEventID", L), ("LocalityID", L), ("StartDate", DATE), ("EndDate", DATE), ("VerbatimDate", S),
        ("StationFieldNumber", S), ("VerbatimLocality", S), ("Remarks", S), ("collectors", T.ArrayType(COLLECTOR)),
        ("TimestampCreated", TS), ("CreatedByAgentID", L), ("GUID", S),
    ),
    "locality": _struct(
        ("LocalityID", L), ("GeographyID", L), ("LocalityName", S), ("Datum", S), ("LatLongType", S),
        ("Lat1Text", S), ("Long1Text", S), ("Latitude1", D), ("Longitude1", D), ("Latitude2", D), ("Longitude2", D),
        ("MinElevation", D), ("MaxElevation", D), ("OriginalElevationUnit", S), ("OriginalLatLongUnit", I),
        ("SrcLatLongUnit", I), ("Text2", S), ("detail", DETAIL), ("TimestampCreated", TS), ("CreatedByAgentID", L),
        ("GUID", S),
    ),
    "geography": _struct(("GeographyID", L), ("Name", S), ("FullName", S), ("RankID", I), ("ParentID", L), ("GUID", S)),
    "taxon": _struct(
        ("TaxonID", L), ("ParentID", L), ("FullName", S), ("Name", S), ("Author", S), ("RankID", I),
        ("TaxonTreeDefItemID", I), ("IsAccepted", B), ("IsHybrid", B), ("Source", S), ("RedactLocality", B),
        ("TimestampCreated", TS), ("CreatedByAgentID", L), ("GUID", S),
    ),
    "determination": _struct(
        ("DeterminationID", L), ("CollectionObjectID", L), ("TaxonID", L), ("PreferredTaxonID", L),
        ("IsCurrent", B), ("Qualifier", S), ("TimestampCreated", TS), ("CreatedByAgentID", L), ("GUID", S),
    ),
    "agent": _struct(
        ("AgentID", L), ("AgentType", I), ("FirstName", S), ("MiddleInitial", S), ("LastName", S), ("Title", S),
        ("TimestampCreated", TS), ("CreatedByAgentID", L), ("GUID", S),
    ),
}

# The ledger of record loads: which actor loaded which batch file, and when.
LEDGER = "batches"
SCHEMAS[LEDGER] = _struct(("source_file", S), ("batch_MD5", S), ("batch_size", I), ("StartTimeStamp", TS),
                          ("EndTimeStamp", TS), ("CreatedByAgentID", L))

# Every specimen that an attachment shows; the attachment table itself has room for one.
LINKS = "attachment_link"
SCHEMAS[LINKS] = _struct(("AttachmentID", L), ("CollectionObjectID", L), ("Ordinal", I))

# Transcription batch columns, all read as text (leading zeros and verbatim forms survive).
LABEL_COLUMNS = [
    "CatalogNumber", "folder_barcode", "parent_CatalogNumber", "accession_number", "herb_code", "collector_number",
    "specimen_desc", "sheet_notes", "cover_notes", "label_data", "verbatim_date", "start_date", "end_date", "habitat",
    "locality", "County", "State", "Country", "latitude", "longitude", "coordinate_format", "datum", "min_elevation",
    "max_elevation", "elevation_unit", "northing", "easting", "zone", "utm_datum", "Family", "Genus", "Species",
    "qualifier", "Rank1", "Epithet1", "Rank2", "Epithet2", "Hybrid", "name_matched", "matched_name_author",
    "overall_score", "image_path", "image_valid", "is_barcode_match", "duplicate",
] + [f"{part}{n}" for n in range(1, 6) for part in (
    "agent_id", "collector_first_name", "collector_middle_name", "collector_last_name")]

# Field-patch columns, in header order; all text.
PATCH_COLUMNS = [
    "barcode", "accession_number", "Modifier", "Habitat", "LocalityName", "Lat1Text", "Long1Text", "Lat2Text",
    "Long2Text", "Datum", "Latitude1", "Longitude1", "Latitude2", "Longitude2", "MinElevation", "MaxElevation",
    "OriginalElevationUnit", "OriginalLatLongUnit", "SrcLatLongUnit", "Township", "Range", "RangeDesc", "Section",
    "UtmNorthing", "UtmEasting", "UtmDatum", "UtmZone", "CollectingEventID", "Text2",
]

SCHEMAS["label_records"] = T.StructType(
    [T.StructField("source_file", S), T.StructField("line_no", L)] + [T.StructField(c, S) for c in LABEL_COLUMNS]
)
SCHEMAS["field_patches"] = T.StructType(
    [T.StructField("source_file", S), T.StructField("line_no", L)] + [T.StructField(c, S) for c in PATCH_COLUMNS]
)
