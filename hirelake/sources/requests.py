"""Decoding insert request bodies into one row per record element.

A body is parsed once into a VARIANT. An array body yields its elements at
positions 0, 1, ...; any other JSON value is a single element at position 0.
A null body, text that is not JSON, or JSON followed by anything else, is an
invalid body and yields no elements. Redeliveries of a request are identical
rows, so each request_id is decoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.json_text import element_texts
from hirelake.functions.json_values import is_object

_ARRAY = r"\A[ \t\n\r]*\["
# Numbers of this many digits, or with an exponent, may lose some in a VARIANT.
_INEXACT_NUMBER = r"[0-9.]{17}|[0-9][eE]"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered copies are identical rows.

    The requests are hash-partitioned by request_id into the session's
    shuffle partition count and the de-duplication reuses that partitioning,
    so it is one shuffle. The explicit count also keeps adaptive execution
    from merging the partitions: bodies are few bytes for the per-record
    decoding and checking that follows, which needs many tasks.
    """
    n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(n, "request_id").dropDuplicates(["request_id"])


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Adds ``valid_body`` and ``elements``, null for an invalid body: each element's
    ``value`` (VARIANT) and, where the body has numbers that one may not hold exactly, its
    ``text`` as sent.

    The parser stops at the end of the first document. A body is one document only
    if it is the one element of an array and also a value that another key can follow.
    """
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    followed = F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit(',"end":0}')))
    valid = F.coalesce((F.size(alone) == 1) & F.try_variant_get(followed, "$.end", "int").isNotNull(), F.lit(False))
    is_array = F.col("body").rlike(_ARRAY)
    values = F.when(is_array, F.try_variant_get(F.get("alone", F.lit(0)), "$", "array<variant>")).otherwise(F.col("alone"))
    listed = F.when(is_array, F.col("body")).otherwise(F.concat(F.lit("["), "body", F.lit("]")))
    texts = element_texts(F.when(F.col("body").rlike(_INEXACT_NUMBER), listed))
    return (requests.withColumns({"valid_body": valid, "alone": alone})
            .withColumns({"value": values, "text": F.coalesce(texts, F.array().cast("array<string>"))})
            .withColumn("elements", F.when(F.col("valid_body"), F.arrays_zip("value", "text")))
            .drop("body", "alone", "value", "text"))


def request_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of a valid body: pos, element, is_object and the object's keys.

    Bodies without elements are dropped after the explode: a filter before it would parse
    every body again.
    """
    exploded = (parsed
                .select("request_id", "table_name", *(["received_at"] if "received_at" in parsed.columns else []),
                        F.posexplode_outer("elements").alias("pos", "e"))
                .where(F.col("pos").isNotNull())
                .select("*", F.col("e.value").alias("element"), F.col("e.text").alias("element_text")).drop("e"))
    as_map = F.try_variant_get(F.col("element"), "$", "map<string,variant>")
    return (exploded.withColumn("pos", F.col("pos").cast("int"))
            .withColumn("keys", F.sort_array(F.map_keys(as_map)))
            .withColumn("is_object", is_object(F.col("element"))))


def decode_requests(requests: DataFrame) -> DataFrame:
    """request_id, table_name, pos, is_object, keys for every element of every distinct request."""
    return (request_elements(parse_bodies(distinct_requests(requests)))
            .select("request_id", "table_name", "pos", "is_object", "keys"))


def request_sizes(requests: DataFrame) -> DataFrame:
    """Per distinct request: whether its body is valid and how many elements it has."""
    parsed = parse_bodies(distinct_requests(requests))
    elements = F.when(F.col("valid_body"), F.size("elements")).cast("int")
    return parsed.select(
        "request_id", "table_name", "valid_body", elements.alias("elements"),
        F.when(F.col("valid_body"), (elements == 0) | (elements > 1000)).alias("out_of_bounds"))


def redelivered_requests(requests: DataFrame) -> DataFrame:
    return (requests.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("deliveries") > 1))


def request_volume_by_hour(requests: DataFrame) -> DataFrame:
    """Deliveries, distinct requests, elements and invalid bodies per hour of arrival.

    Bodies are decoded once per request; the per-hour counts join those
    per-request sizes to the (hour, request) pairs of the deliveries.
    """
    sizes = request_sizes(requests).select(
        "request_id", "valid_body", F.coalesce("elements", F.lit(0)).alias("elements"))
    deliveries = requests.select("request_id", F.date_trunc("hour", "received_at").alias("hour"))
    per_hour_request = (deliveries.groupBy("hour", "request_id")
                        .agg(F.count(F.lit(1)).alias("deliveries"))
                        .join(sizes, "request_id"))
    return per_hour_request.groupBy("hour").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("elements").cast("bigint").alias("elements"),
        F.count_if(~F.col("valid_body")).alias("invalid_bodies"))
