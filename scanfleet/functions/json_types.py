"""Strict, per-decoder typing of scanner-report JSON.

A report is parsed once into Spark's VARIANT type. Each consumer of the
report (identity, counts, findings, detail view) accepts or refuses the
*whole* document depending only on the JSON types of the fields it reads:
a string field must hold a string or null, an array field an array or null,
an object an object or null. A missing field or a JSON null is never an
error. Typed ``variant_get`` alone cannot check this, because it converts a
number or an object to a string, so string fields are checked with
``schema_of_variant``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanfleet.functions.expressions import let

Pred = Callable[[Column], Column]

#: A VARIANT holds 128 MB at most. Larger documents can't be parsed, whether valid or not.
MAX_DOCUMENT_BYTES = 128 * 1024 * 1024


def parse_document(raw: Column) -> Column:
    """The root value of ``raw`` as VARIANT, or null unless ``raw`` is exactly one JSON text.

    Spark's JSON parser ignores text after the first value, so the document is
    parsed as the first of exactly two elements of an array. The second is a hash
    of the document, which no trailing text can hold: text that closes the array
    early hides it, and text with more elements moves it.
    """
    seal = F.md5(raw.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"'), seal, F.lit('"]')))

    def first_of_two(w: Column) -> Column:
        sealed = F.try_variant_get(w["parsed"], "$[1]", "string") == w["seal"]
        return F.when(sealed, F.try_variant_get(w["parsed"], "$[0]", "variant"))

    return let(F.struct(wrapped.alias("parsed"), seal.alias("seal")), first_of_two)


def field(value: Column, path: str) -> Column:
    """The variant at ``path`` (for example ``$.Metadata.ImageID``); SQL null when missing."""
    return F.try_variant_get(value, path, "variant")


def is_absent(value: Column) -> Column:
    """Missing (SQL null) or JSON null."""
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


def is_string_or_null(value: Column) -> Column:
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def is_array_or_null(value: Column) -> Column:
    return is_absent(value) | as_array(value).isNotNull()


def is_object_or_null(value: Column) -> Column:
    return is_absent(value) | F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def elements(value: Column) -> Column:
    """The elements of an array value; [] when missing, null or not an array."""
    return F.coalesce(as_array(value), F.array().cast("array<variant>"))


def text(value: Column, path: str) -> Column:
    """A string field as text; '' when missing or null. Only call after the type check."""
    return F.coalesce(F.try_variant_get(value, path, "string"), F.lit(""))


def sections(root: Column) -> Column:
    """Results[] of a report."""
    return elements(field(root, "$.Results"))


def entries(section: Column) -> Column:
    """Vulnerabilities[] of one Results section."""
    return elements(field(section, "$.Vulnerabilities"))


def _strings_ok(value: Column, names: Iterable[str]) -> Column:
    out = F.lit(True)
    for name in names:
        out = out & is_string_or_null(field(value, f"$.{name}"))
    return out


def results_ok(root: Column, section_fields: Iterable[str], entry_fields: Iterable[str]) -> Column:
    """Results is an array or null, every section an object or null with the given
    string fields and an array-or-null Vulnerabilities, and every entry an object or
    null with the given string fields."""
    section_fields = list(section_fields)
    entry_fields = list(entry_fields)

    def entry_ok(e: Column) -> Column:
        return is_object_or_null(e) & _strings_ok(e, entry_fields)

    def section_ok(s: Column) -> Column:
        return (
            is_object_or_null(s)
            & _strings_ok(s, section_fields)
            & is_array_or_null(field(s, "$.Vulnerabilities"))
            & F.forall(entries(s), entry_ok)
        )

    return is_array_or_null(field(root, "$.Results")) & F.forall(sections(root), section_ok)


# Fields each decoder of the report reads, by purpose.
IDENTITY_STRING_FIELDS = ["ArtifactName", "ArtifactType"]
METADATA_STRING_FIELDS = ["ImageID"]
METADATA_ARRAY_FIELDS = ["RepoTags", "RepoDigests"]
SECTION_STRING_FIELDS = ["Target", "Class", "Type"]
COUNT_ENTRY_FIELDS = ["Severity"]
FINDING_ENTRY_FIELDS = ["VulnerabilityID", "PkgName", "InstalledVersion", "FixedVersion", "Severity", "Title"]
VIEW_ENTRY_FIELDS = [
    "VulnerabilityID", "PkgName", "InstalledVersion", "PkgVersion", "FixedVersion", "Severity", "Title",
]


def metadata_ok(root: Column) -> Column:
    """Root is an object or null, and the identity fields have their JSON types."""
    out = is_object_or_null(root) & _strings_ok(root, IDENTITY_STRING_FIELDS)
    meta = field(root, "$.Metadata")
    out = out & is_object_or_null(meta) & _strings_ok(meta, METADATA_STRING_FIELDS)
    for name in METADATA_ARRAY_FIELDS:
        arr = field(meta, f"$.{name}")
        out = out & is_array_or_null(arr) & F.forall(elements(arr), is_string_or_null)
    return out


def counts_ok(root: Column) -> Column:
    """Typing the severity counter needs: Results, Vulnerabilities and Severity."""
    return results_ok(root, [], COUNT_ENTRY_FIELDS)


def findings_ok(root: Column) -> Column:
    """Typing the finding extractor needs: both arrays and six entry fields."""
    return results_ok(root, [], FINDING_ENTRY_FIELDS)


def view_ok(root: Column) -> Column:
    """Typing the detail view needs: section strings and all seven entry strings."""
    return results_ok(root, SECTION_STRING_FIELDS, VIEW_ENTRY_FIELDS)


def full_report_ok(root: Column) -> Column:
    """Every known field of the report has its JSON type."""
    return metadata_ok(root) & view_ok(root)
