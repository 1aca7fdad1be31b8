"""Ingest profiles: the patterns, widths, collection ids and defaults that differ between collections.

A profile is a value, never a subclass: every operator takes the profile it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Profile:
    name: str                      # 'barcode', 'series' or 'free_form'
    root: str                      # listing prefix of the collection's image roots
    collection_id: int             # CollectionID of its specimens
    registry_collection: str       # collection name in the image registry
    catalog_width: int = 9
    redaction: str = "none"        # 'barcode', 'free_form' or 'none'
    image_base_url: str = "https://images.example.org"


# Magic-number prefixes (hex of the first bytes) that identify image content.
IMAGE_MAGIC = ("ffd8ff", "49492a00", "4d4d002a", "89504e47")

# Barcode file names, lower-cased, matched from the start (the end stays open).
BARCODE_NAME_PATTERN = r"^cas[0-9]*[-_]*[a-z0-9]?.(jpg|jpeg|tif)"

# Extensions a free-form load accepts.
FREE_FORM_EXTENSIONS = ("jpg", "jpeg", "tiff", "tif", "png", "dng")

BOTANY = Profile("barcode", "/data/botany/", 4, "Botany", 9, "barcode")
ICHTHYOLOGY = Profile("series", "/data/ichthyology/", 5, "Ichthyology", 6, "none")
INVERTEBRATES = Profile("free_form", "/data/iz/", 6, "IZ", 0, "free_form")

PROFILES = {p.name: p for p in (BOTANY, ICHTHYOLOGY, INVERTEBRATES)}


@dataclass(frozen=True)
class RecordDefaults:
    """Constants of the transcription load that are catalog values rather than rules."""
    collection_id: int = 4
    discipline_id: int = 3
    division_id: int = 2
    unspecified_agent_id: int = 9
    new_agent_type: int = 1
    loader_agent_id: int = 2
    titles: tuple = field(default=("Dr.", "Mr.", "Mrs.", "Ms.", "Prof.", "jr.", "Jr.", "Sr.", "sr.", "II", "III", "IV"))
