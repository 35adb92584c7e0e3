"""Encode and decode broker messages: JSON objects holding a business key and an amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from synthledger.functions import json_text
from synthledger.functions.text import empty_to_null
from synthledger.schemas import BUSINESS_KEY, INT, SOURCE_ID_COL

BODY_FIELDS = (*BUSINESS_KEY, "amount")


def encode(rows: DataFrame, message_id: Column, sent_at: Column) -> DataFrame:
    """Serialize each row as a message with a JSON body."""
    return rows.select(
        message_id.alias("message_id"),
        json_text.to_json_object(*BODY_FIELDS).alias("body"),
        sent_at.alias("received_at"),
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse messages into typed fields, with the id as `source_id` and timestamp as `created_at`.

    For a malformed message, `reason` holds the error code and `payload` holds the raw body.
    """
    parsed_body = json_text.parse_json_document(
        col("body"), json_text.string_struct_type(BODY_FIELDS)
    )
    fields = col("fields")
    typed_cols = {
        "registrar_type_id": empty_to_null(fields["registrar_type_id"]),
        "registrar_id": empty_to_null(fields["registrar_id"]),
        "row": json_text.cast_json_field(fields["row"], INT),
        "amount": json_text.cast_json_field(fields["amount"], INT),
    }
    error_reason = (
        when(fields.isNull(), "not_an_object")
        .when(isnull("amount"), "bad_amount")
        .when(fields["row"].isNotNull() & isnull("row"), "bad_row")
    )
    return (
        messages_df.withColumn("document", parsed_body)
        .withColumn("fields", json_text.extract_single_object(col("document")))
        .withColumns(typed_cols)
        .select(
            col("message_id").alias(SOURCE_ID_COL),
            col("received_at").alias("created_at"),
            *BODY_FIELDS,
            error_reason.alias("reason"),
            when(error_reason.isNotNull(), col("body")).alias("payload"),
        )
    )
