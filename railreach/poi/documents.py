"""Flatten JSON-LD documents into rows of string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions.json_fields import (
    is_object,
    join_string_array,
    text,
    get_string_or_number,
    with_parsed_json,
)
from railreach.operators.frames import with_columns_no_pushdown

INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"

BRONZE_COLUMNS = (
    "id identifier type comment_fr label_fr contact_email contact_telephone address_locality "
    "address_postalcode address_streetaddress department_fr region_fr latitude longitude "
    "lastupdate lastupdatedatatourisme source_file"
).split()

# JSON paths of the source fields. Only the first contact, location and address are used.
_CONTACT_PATH = "$.hasContact[0]"
_GEO_PATH = "$.isLocatedAt[0].schema:geo"
_ADDRESS_PATH = "$.isLocatedAt[0].schema:address[0]"
_DEPARTMENT_PATH = f"{_ADDRESS_PATH}.hasAddressCity.isPartOfDepartment"
_FRENCH_LABEL_PATH = "rdfs:label.fr[0]"


def flatten(files: DataFrame) -> DataFrame:
    """Replace each file's `body` with the bronze columns. Also supports streaming DataFrames.

    `fault` is null for a JSON object and otherwise holds the rejection reason. A malformed field
    becomes null without rejecting its document. For duplicate keys, the last value is used.
    """
    # The parser stops after the first value and ignores trailing content. Parsing `[body, hash]` and
    # finding the hash as the second element verifies that the body is exactly one JSON value.
    wrapped = with_parsed_json(
        files, "sealed", "concat('[', body, ',', string(xxhash64(body)), ']')"
    )
    document = F.expr(
        """CASE WHEN try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(body)
        THEN try_variant_get(sealed, '$[0]') END"""
    )
    parsed = with_columns_no_pushdown(wrapped, document=document)
    reject_reason = F.when(F.isnull("document"), INVALID_JSON).when(
        ~is_object("document"), NOT_OBJECT
    )
    flattened = parsed.withColumns({**_fields("document"), "fault": reject_reason})
    return flattened.drop("body", "sealed", "document")


def filter_valid_documents(flattened: DataFrame) -> DataFrame:
    """Return one bronze row per file that contains a JSON object."""
    return flattened.filter(F.isnull("fault")).select(*BRONZE_COLUMNS)


def _fields(document: str) -> dict[str, Column]:
    def get_contact_field(key: str) -> Column:
        joined_values = join_string_array(document, f"{_CONTACT_PATH}.{key}")
        return F.when(is_object(document, _CONTACT_PATH), joined_values)

    street = join_string_array(
        document, f"{_ADDRESS_PATH}.schema:streetAddress", empty_is_null=True
    )
    return {
        "id": text(document, "$.@id"),
        "identifier": text(document, "$.dc:identifier"),
        "type": join_string_array(document, "$.@type"),
        "comment_fr": text(document, "$.rdfs:comment.fr[0]"),
        "label_fr": text(document, f"$.{_FRENCH_LABEL_PATH}"),
        "contact_email": get_contact_field("schema:email"),
        "contact_telephone": get_contact_field("schema:telephone"),
        "address_locality": text(document, f"{_ADDRESS_PATH}.schema:addressLocality"),
        "address_postalcode": text(document, f"{_ADDRESS_PATH}.schema:postalCode"),
        "address_streetaddress": street,
        "department_fr": text(document, f"{_DEPARTMENT_PATH}.{_FRENCH_LABEL_PATH}"),
        "region_fr": text(
            document, f"{_DEPARTMENT_PATH}.isPartOfRegion.{_FRENCH_LABEL_PATH}"
        ),
        "latitude": get_string_or_number(document, f"{_GEO_PATH}.schema:latitude"),
        "longitude": get_string_or_number(document, f"{_GEO_PATH}.schema:longitude"),
        "lastupdate": text(document, "$.lastUpdate"),
        "lastupdatedatatourisme": text(document, "$.lastUpdateDatatourisme"),
    }
