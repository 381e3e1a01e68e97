"""Decoding and encoding of cost messages (one JSON object per snapshot).

Messages arrive as topic records, landing objects or files. Their text is
parsed once into a semi-structured ``VARIANT`` and the five fields are taken by
name, so key order, escapes and extra fields do not matter, a quoted number
still counts as a cost, and a non-string value in a text field gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions import columns as C

TEXT_FIELDS = ["UsageDate", "ResourceGroup", "ResourceId", "Currency"]


def _field_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def decode_object(text: Column) -> dict[str, Column]:
    """Column expressions for ``valid`` and the five message fields of JSON text.

    ``valid`` is true when the text is one JSON object and nothing more;
    otherwise every field is NULL. The parser stops after the first value, so
    the text is parsed as the first item of a list whose second, a checksum
    of the text, has to follow right after it. Where an object repeats a key,
    the last value counts (in sessions set up by :mod:`costlens.session`).
    """
    return _message_fields(*_parse(text))


def _parse(text: Column) -> tuple[Column, Column]:
    """The parsed list of JSON text and its checksum, and that checksum again."""
    mark = F.crc32(text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), mark


def _message_fields(listed: Column, mark: Column) -> dict[str, Column]:
    v = F.try_variant_get(listed, "$[0]", "variant")
    ends = F.try_variant_get(listed, "$[1]", "long") == mark
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & ends, F.lit(False))
    cost_type = _field_type(v, "PreTaxCost")
    out = {
        "valid": is_object,
        "PreTaxCost": F.when(
            is_object & (cost_type == "STRING"), C.lenient_double(F.try_variant_get(v, "$.PreTaxCost", "string"))
        ).when(is_object & (cost_type != "BOOLEAN"), F.try_variant_get(v, "$.PreTaxCost", "double")),
    }
    for field in TEXT_FIELDS:
        out[field] = F.when(
            is_object & (_field_type(v, field) == "STRING"), F.try_variant_get(v, f"$.{field}", "string")
        )
    return out


def utf8_text(binary: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else NULL."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _worked_out(rows: DataFrame, keep: tuple[str, ...], columns: dict[str, Column]) -> DataFrame:
    """The ``keep`` columns and ``columns``, each computed once per row.

    They pass through a list of one item. Without it, later steps would
    put the expressions in place of the columns and compute them at every use.
    """
    made = rows.select(*keep, F.struct(*[column.alias(name) for name, column in columns.items()]).alias("__made"))
    return made.select(*keep, F.explode(F.array("__made")).alias("__made")).select(*keep, "__made.*")


def with_fields(rows: DataFrame, text: Column, *keep: str, valid: str = "valid") -> DataFrame:
    """The ``keep`` columns, ``valid`` and the five fields of JSON ``text``, parsed once per row."""
    listed, mark = _parse(text)
    parsed = _worked_out(rows, keep, {"__listed": listed, "__mark": mark})
    fields = _message_fields(F.col("__listed"), F.col("__mark"))
    return _worked_out(parsed, keep, {valid: fields["valid"]} | {c: fields[c] for c in schemas.MESSAGE_COLUMNS})


def decode_topic(records: DataFrame, *keep: str) -> DataFrame:
    """Decode topic records (``offset``, ``timestamp``, binary ``value``) into message columns.

    Works on batch and streaming DataFrames with the columns of a topic source.
    Records that are not one JSON object keep their offset with ``valid``
    false and NULL fields; resent records stay separate rows. Columns named in
    ``keep`` are passed on.
    """
    return with_fields(records, utf8_text(F.col("value")), "offset", "timestamp", *keep)


def quarantine_topic(records: DataFrame) -> DataFrame:
    """Records that do not decode to a JSON object, with their offset and raw value."""
    fields = decode_object(utf8_text(F.col("value")))
    return records.where(~fields["valid"]).select("offset", "timestamp", "value")


def with_landing_key(decoded: DataFrame) -> DataFrame:
    """Keep records that can land (valid, with UsageDate and ResourceId) and add their key."""
    return decoded.where(
        F.col("valid") & F.col("UsageDate").isNotNull() & F.col("ResourceId").isNotNull()
    ).withColumn("landing_key", C.landing_key("ResourceId", "UsageDate"))


def encode_messages(df: DataFrame) -> DataFrame:
    """One keyless UTF-8 JSON ``value`` per row with exactly the five message fields."""
    body = F.to_json(F.struct(*[F.col(c) for c in schemas.MESSAGE_COLUMNS]), {"ignoreNullFields": "false"})
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"))


def landing_objects_in_folder(objects: DataFrame, folder: str) -> DataFrame:
    """Objects directly in ``folder`` whose name ends with ``.json`` (no subfolders)."""
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return objects.where(
        F.col("path").startswith(prefix) & ~rest.contains("/") & F.col("path").endswith(".json")
    )


def read_landing_objects(objects: DataFrame, folder: str) -> DataFrame:
    """Decode the top-level JSON objects of a landing folder listing (``path``, ``body``).

    An empty body gives no row; a body that is not one JSON object gives a row
    with ``parsed`` false and NULL fields.
    """
    objects = landing_objects_in_folder(objects, folder).where(F.col("body").isNotNull() & (F.length("body") > 0))
    return with_fields(objects, F.col("body"), "path", valid="parsed")
