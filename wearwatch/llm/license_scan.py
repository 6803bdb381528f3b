"""Detect document licences by looking up digests of canonicalized text, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from wearwatch.llm.blocks import text_digest, sanitized_text
from wearwatch.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    Catalog,
    known_licenses,
)
from wearwatch.sources.scratch import create_small_dataframe

# Maps equivalent spellings and terms in licence texts to their canonical form.
EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "distributed": "licensed",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "released": "licensed",
    "utilis": "utiliz",
    "whilst": "while",
}
MIN_PARAGRAPH_LETTERS = 80

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4}).*?(?=all rights reserved|$)"
_LEADING_RESERVATION = r"\A\n*+allrightsreserved\n++(?=.)"
_LIST_NUMBER = r"\(?\d[.)](?=[ \t]++\p{L})"


def canonical_lines(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric lines with canonical spelling and no copyright lines or list numbers."""
    normalized = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    for variant, canonical in EQUIVALENTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(normalized, r"[^a-z\n\p{L}\p{N}]++", "")


def canonical_digest(text: Column) -> Column:
    """Compute the full-text lookup digest, as stored in a catalog's ``KnownDigest`` entries."""
    return _digest(canonical_lines(text))


def scan_licenses(docs: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``licenses``, strictest ``category`` and ``is_license_text`` flag.

    The full text is looked up in the catalog, which defaults to ``known_licenses()``. On a match, ``is_license_text``
    is true and only that licence is reported, even if the text quotes others. Each complete line, paragraph and pair
    of adjacent paragraphs is also looked up, to detect notices and headers in longer texts. There is no fuzzy
    matching: one changed word prevents a match. "All rights reserved" is reported only if no other licence matches.

    Unmatched texts, including null and empty ones, get no licences and a null category. Long texts are not truncated.
    Rows are deduplicated by id (including null) and text. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(
        "doc_id",
        text_digest().alias("document"),
        canonical_lines(sanitized_text()).alias("lines"),
    )
    full_text = regexp_replace("lines", _LEADING_RESERVATION, "")
    passages = when(col("lines").contains("\n\n"), _passages()).otherwise(array())
    parts = concat(array(full_text), passages, split("lines", "\n"))
    keys = texts.select("doc_id", "document", posexplode(parts).alias("place", "part"))
    keys = keys.select(
        "doc_id",
        "document",
        (col("place") == 0).alias("entire"),
        _digest("part").alias("digest"),
    )

    # Safe to broadcast: the catalog already fits in driver memory, and its digests are smaller.
    lookup = broadcast(
        _build_digest_lookup(
            docs.sparkSession, known_licenses() if catalog is None else catalog
        )
    )
    matches = keys.join(lookup, "digest", "left").where(
        col("entire") | col("license").isNotNull()
    )
    doc_matches = matches.groupBy("doc_id", "document").agg(
        sort_array(collect_set("license")).alias("found"),
        collect_set(when(col("entire"), col("license"))).alias("whole"),
    )
    is_full_match = size("whole") > 0
    grants = F.filter(
        "found", lambda entry: entry["id"] != ALL_RIGHTS_RESERVED.license_id
    )
    licenses = (
        when(is_full_match, col("whole"))
        .when(size(grants) > 0, grants)
        .otherwise(col("found"))
    )
    category = get(lit(list(CATEGORIES)), array_max(licenses["strictness"]))
    output_cols = (
        licenses["id"].alias("licenses"),
        category.alias("category"),
        is_full_match.alias("is_license_text"),
    )
    return doc_matches.select("doc_id", *output_cols)


def _build_digest_lookup(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Map each precomputed, full-text or long-passage ``digest`` to its ``license``, dropping ambiguous digests."""
    records = [
        {"strictness": CATEGORIES.index(entry.category), "text": None, "digest": None}
        | entry._asdict()
        for entry in catalog
    ]
    entries = create_small_dataframe(
        spark, records, "license_id string, strictness int, text string, digest string"
    )
    license_col = struct(col("license_id").alias("id"), "strictness").alias("license")
    texts = entries.select(
        license_col, "digest", canonical_lines(col("text")).alias("lines")
    )
    passages = F.filter(
        _passages(), lambda passage: length(passage) >= MIN_PARAGRAPH_LETTERS
    )
    parts = texts.select(
        "license",
        "digest",
        explode_outer(array_append(passages, col("lines"))).alias("part"),
    )
    by_digest = parts.groupBy(coalesce("digest", _digest("part")).alias("digest"))
    digest_licenses = by_digest.agg(collect_set("license").alias("owners"))
    return digest_licenses.where(size("owners") == 1).select(
        "digest", col("owners")[0].alias("license")
    )


def _passages() -> Column:
    """Return all paragraphs and adjacent pairs. Pairs distinguish licences that differ only by an omitted clause."""
    paragraphs = split("lines", "\n\n+")
    next_paragraphs = F.slice(paragraphs, 2, size(paragraphs))
    pairs = zip_with(
        paragraphs, next_paragraphs, lambda first, second: concat(first, second)
    )
    return concat(paragraphs, array_compact(pairs))


def _digest(lines: Column | str) -> Column:
    return sha2(replace(lines, lit("\n"), lit("")), 256)
