"""Event properties kept as JSON text, read as VARIANT values without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$"


def json_object(text: Column) -> Column:
    """The text as VARIANT; null unless it is one whole JSON object.

    The parser stops after the first value. Inside a list and inside an object
    the text is followed by different marks, so only a whole value fits both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    whole = inside.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull() & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def reject_reason(props: Column) -> Column:
    """Why an event's properties can't be read; null when they can."""
    return F.when(props.isNull(), "no properties").when(json_object(props).isNull(), "not a JSON object")


def event_props(events: DataFrame) -> DataFrame:
    """Fields of the events' properties per event type: how many events have each, how many hold a number, and their sum.

    Events whose properties aren't one JSON object count under a null field.
    """
    spark = events.sparkSession
    # A field that an object names twice is read once, not an error.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    read = events.select("event_type", json_object(F.col("props")).alias("v"))
    fields = spark.sql("select event_type, e.key field, e.value from {read}, lateral variant_explode(v) e", read=read)
    number = F.when(F.schema_of_variant("value").rlike(NUMBER), F.try_variant_get("value", "$", "double"))
    counted = fields.groupBy("event_type", "field").agg(F.count("*").alias("n"), F.count(number).alias("n_numbers"), F.sum(number).alias("total"))
    none = F.lit(None)
    rejected = read.where("v is null").groupBy("event_type").agg(F.count("*").alias("n")).select(
        "event_type", none.cast("string").alias("field"), "n", F.lit(0).cast("bigint").alias("n_numbers"), none.cast("double").alias("total"))
    return counted.unionByName(rejected)
