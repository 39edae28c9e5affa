"""Upload bodies as a server receives them, decoded with Spark's VARIANT type.

A body is valid when it is one JSON object whose ``userId`` is a string and whose ``smsData`` is
an array. Each element of ``smsData`` that is an object with an integer ``timestamp`` is one
message. Variants keep the JSON types, so an integer is told apart from a string of digits or a
decimal without leaving the JVM. Nothing is dropped silently: every invalid body and every
unreadable element gets a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgledger.functions.times import from_epoch_ms

# Reasons, in the order they are checked.
INVALID_JSON, NO_USER, NO_MESSAGES, BAD_MESSAGE = "invalid_json", "no_user", "no_messages", "bad_message"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Integers beyond 64 bits, which no other number gives.
_LARGE_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"

_BODY = "struct<userId:variant,smsData:array<variant>,end:string>"
# Standard JSON only, and strings of any length.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": "2147483647"}

MESSAGE_COLUMNS = ["upload_id", "pos", "user_id", "sender", "content", "ts"]


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _one_object(body: Column) -> Column:
    """The fields of a body that is exactly one JSON object; null for anything else.

    A JSON reader stops at the end of the first value. The body is therefore read as the first of two
    array elements, and the second, which holds the body's own digest, shows that nothing else follows.
    """
    end = F.sha2(body, 256)
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), end, F.lit('"}]')), f"array<{_BODY}>",
                       _JSON_OPTIONS)
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1)).getField("end") == end), F.get(both, F.lit(0)))


def _elements_one_by_one(body: Column) -> Column:
    """The elements of ``smsData`` where reading them together fails because one repeats a key.

    Each element is read on its own, and the last of its repeated keys counts. In such a body only, a string
    that itself spells an object is read as that object.
    """
    texts = F.from_json(body, "struct<smsData:array<string>>", _JSON_OPTIONS)["smsData"]
    fields = "struct<timestamp:variant,sender:variant,content:variant>"
    return F.transform(texts, lambda text: F.when(
        text.startswith("{"), F.to_variant_object(F.from_json(text, fields, _JSON_OPTIONS))
    ).otherwise(F.parse_json(F.lit("null"))))


def _is_message(element: Column) -> Column:
    """Whether an element is an object with an integer ``timestamp``."""
    kind = _type_of(element, "$.timestamp")
    return F.coalesce(F.schema_of_variant(element).startswith("OBJECT")
                      & (kind.isin(_INTEGER_TYPES) | kind.rlike(_LARGE_INTEGER)), F.lit(False))


def decode_bodies(uploads: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per upload: upload_id, received_at, user_id, reason (null when valid), elements."""
    parsed = uploads.select("upload_id", "received_at", F.col(body_col).alias("_body"),
                            _one_object(F.col(body_col)).alias("_doc"))
    elements = F.coalesce("_doc.smsData", F.when(F.col("_doc").isNotNull(), _elements_one_by_one(F.col("_body"))))
    parsed = parsed.withColumn("_elements", elements)
    has_user = F.coalesce(F.schema_of_variant("_doc.userId") == "STRING", F.lit(False))
    return parsed.select(
        "upload_id",
        "received_at",
        # The user of a body whose userId is not a string is unknown.
        F.when(has_user, F.try_variant_get("_doc.userId", "$", "string")).alias("user_id"),
        F.when(F.col("_doc").isNull(), F.lit(INVALID_JSON))
        .when(~has_user, F.lit(NO_USER))
        .when(F.col("_elements").isNull(), F.lit(NO_MESSAGES)).alias("reason"),
        F.col("_elements").alias("elements"),
    )


def decode_elements(bodies: DataFrame) -> DataFrame:
    """One row per element of every valid body, with reason ``bad_message`` or null.

    A message whose time no timestamp can hold keeps its row, with a null ``ts``.
    """
    valid = bodies.filter(F.col("reason").isNull())
    exploded = valid.select("upload_id", "received_at", "user_id",
                            F.posexplode("elements").alias("pos", "_e"))
    e = F.col("_e")
    good = _is_message(e)
    return exploded.select(
        "upload_id",
        F.col("pos").cast("int").alias("pos"),
        "received_at",
        "user_id",
        F.when(good, F.try_variant_get(e, "$.sender", "string")).alias("sender"),
        F.when(good, F.try_variant_get(e, "$.content", "string")).alias("content"),
        F.when(good, from_epoch_ms(F.try_variant_get(e, "$.timestamp", "bigint"))).alias("ts"),
        F.when(~good, F.lit(BAD_MESSAGE)).alias("reason"),
    )


def upload_messages(elements: DataFrame) -> DataFrame:
    """The readable messages: upload_id, pos, user_id, sender, content, ts."""
    return elements.filter(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def upload_rejects(bodies: DataFrame, elements: DataFrame) -> DataFrame:
    """Rejected bodies (pos null) and rejected elements of valid bodies, each with its reason."""
    body_level = bodies.filter(F.col("reason").isNotNull()).select(
        "upload_id", F.lit(None).cast("int").alias("pos"), "reason", "received_at")
    element_level = elements.filter(F.col("reason").isNotNull()).select(
        "upload_id", "pos", "reason", "received_at")
    return body_level.unionByName(element_level)


def upload_status(bodies: DataFrame) -> DataFrame:
    """Per upload: COMPLETED, or FAILED with the body's reason; message and reject counts."""
    is_valid = F.col("reason").isNull()
    n_elements = F.when(is_valid, F.size("elements")).otherwise(F.lit(0)).cast("long")
    counted = bodies.withColumn("n_messages", F.when(
        is_valid, F.size(F.filter("elements", _is_message))).otherwise(F.lit(0)).cast("long"))
    return counted.select(
        "upload_id",
        "received_at",
        "user_id",
        F.when(is_valid, F.lit("COMPLETED")).otherwise(F.lit("FAILED")).alias("status"),
        F.col("reason").alias("error"),
        "n_messages",
        (n_elements - F.col("n_messages")).alias("n_rejected"),
    )
