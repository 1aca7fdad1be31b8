"""Catalog keys from file names: barcodes, series numbers, and the image-type filter of each profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from curatorium.functions import paths as P
from curatorium.operators.listing import current_files, under_root
from curatorium.profiles import BARCODE_NAME_PATTERN, FREE_FORM_EXTENSIONS, IMAGE_MAGIC, Profile


def pad_number(digits: Column, width: int) -> Column:
    """Digits without leading zeros (all zeros gives '0'), left-padded to `width`; longer values stay whole."""
    stripped = F.regexp_replace(digits, r"^0+(?=.)", "")
    return F.when(F.length(stripped) >= width, stripped).otherwise(F.lpad(stripped, width, "0"))


def barcode_of(name: Column, width: int = 9) -> Column:
    """First digit run of a file name as a padded barcode; null when the name has no digit."""
    digits = F.regexp_extract(name, r"[0-9]+", 0)
    return F.when(digits != "", pad_number(digits, width))


def looks_like_image(magic: Column, name: Column) -> Column:
    """Magic bytes of JPEG, TIFF or PNG, or a TIFF extension, which passes regardless of content."""
    ext = P.extension(name)
    magic_ok = F.lit(False)
    for prefix in IMAGE_MAGIC:
        magic_ok = magic_ok | F.coalesce(F.lower(magic).startswith(prefix), F.lit(False))
    return ext.isin("tif", "tiff") | magic_ok


def image_filter(profile_name: str, path: Column, name: Column, magic: Column) -> Column:
    """Whether a listed file is a loadable image for the profile."""
    if profile_name in ("barcode", "series"):
        cond = F.coalesce(F.instr(name, ".") > 0, F.lit(False)) & looks_like_image(magic, name)
        if profile_name == "barcode":
            cond = cond & F.lower(name).rlike(BARCODE_NAME_PATTERN)
        return F.coalesce(cond, F.lit(False))
    ext = P.extension(name)
    return F.coalesce(
        ext.isin(*FREE_FORM_EXTENSIONS) & ~name.startswith(".") & ~F.lower(path).contains("crrf"), F.lit(False))


def filter_images(files: DataFrame, profile_name: str, root: str | None = None) -> DataFrame:
    """Distinct listed paths that are loadable images for a profile, with the file name.

    The magic bytes come from each path's latest sighting.
    """
    scoped = under_root(files, root) if root else files
    cur = current_files(scoped, ("magic",))
    name = P.file_name(F.col("path"))
    return cur.filter(image_filter(profile_name, F.col("path"), name, F.col("magic"))).select(
        "path", name.alias("file_name"))


def extract_barcodes(paths: DataFrame, width: int = 9) -> DataFrame:
    """Key paths by the first digit run of the file name, padded to `width`; names without digits drop out."""
    name = P.file_name(F.col("path"))
    return paths.select("path", barcode_of(name, width).alias("barcode")).filter(F.col("barcode").isNotNull())


SERIES_PATTERN = r"^cas-(ich)?(su)?-([0-9]+)"


def extract_series_numbers(paths: DataFrame, width: int = 6) -> DataFrame:
    """Series catalog numbers ('CAS-ICH' or 'CAS-SU ' + padded digits) from file names.

    Names that do not match, or that carry neither series code (such as 'cas--123'), are rejected.
    """
    lower = F.lower(P.file_name(F.col("path")))
    matched = lower.rlike(SERIES_PATTERN)
    ich = F.regexp_extract(lower, SERIES_PATTERN, 1) != ""
    su = F.regexp_extract(lower, SERIES_PATTERN, 2) != ""
    digits = F.regexp_extract(lower, SERIES_PATTERN, 3)
    prefix = F.when(ich, F.lit("CAS-ICH")).when(su, F.lit("CAS-SU "))
    number = F.when(matched & prefix.isNotNull(), F.concat(prefix, pad_number(digits, width)))
    return paths.select("path", number.alias("catalog_number"), number.isNull().alias("rejected"))
