"""JSON envelopes: wrapping rows as JSON text and splitting response bodies.

Bodies are handled as columns of many responses at once: parsing,
splitting and re-serialising are built-in JSON and VARIANT expressions.
The one per-row Python helper is :func:`upper_keys`, since renaming keys
at every depth of schemaless JSON has no built-in form; it runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Timestamps inside JSON envelopes: UTC with microseconds and a 'Z'.
ENVELOPE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def json_envelope(df: DataFrame, extract_date: dt.datetime | None = None) -> DataFrame:
    """One row per input row: ``value`` (all columns as a JSON object, nulls
    kept) and, when given, a constant ``extract_date``."""
    value = F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]),
        {"ignoreNullFields": "false", "timestampFormat": ENVELOPE_TIMESTAMP_FORMAT},
    )
    out = df.select(value.alias("value"))
    if extract_date is not None:
        out = out.withColumn("extract_date", F.lit(extract_date).cast("timestamp"))
    return out


def split_body(body: Column) -> Column:
    """Elements of a JSON array body, or the body itself as one element.

    Returns an array of JSON texts; an empty array body gives an empty array.
    Bodies that VARIANT refuses, such as those with a repeated key, are split as text.
    """
    parsed = F.try_parse_json(body)
    as_array = F.try_variant_get(parsed, "$", "array<variant>")
    texts = F.transform(F.coalesce(as_array, F.array(parsed)), lambda v: F.to_json(v))
    elements = F.when(F.startswith(F.ltrim(body), F.lit("[")), F.from_json(body, "array<string>"))
    return F.when(parsed.isNull() & body.isNotNull(), F.coalesce(elements, F.array(body))).otherwise(texts)


def split_response(pages: DataFrame, keep: tuple[str, ...] = ("page_id",), extract_date: dt.datetime | None = None) -> DataFrame:
    """One row per element of array bodies, one row per other body.

    Columns: ``*keep, position, value`` (JSON text, nulls kept) and, when
    given, ``extract_date``.
    """
    out = pages.select(*keep, F.posexplode(split_body(F.col("body"))).alias("position", "value")).withColumn("position", F.col("position").cast("int"))
    if extract_date is not None:
        out = out.withColumn("extract_date", F.lit(extract_date).cast("timestamp"))
    return out


def document_rows(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Each body whole, arrays included, as one JSON text row.

    The landed text already is the document, so it is kept as it is
    rather than parsed and written again.
    """
    return pages.select(*keep, F.col("body").alias("value"))


def _spark_type(variant_type: str) -> str:
    """Turn a VARIANT schema string into a DDL type the JSON parser reads.

    Objects become structs, never-valued fields strings, decimals doubles:
    the same choices Spark's JSON schema inference makes.
    """
    ddl = variant_type.replace("OBJECT<", "STRUCT<")
    ddl = re.sub(r"\bVOID\b", "STRING", ddl)
    return re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)


# The schema where there is nothing to infer one from: the record list that responses have.
NO_BODIES = "STRUCT<results: ARRAY<STRING>>"


def infer_json_schema(texts: DataFrame, column: str = "body") -> str:
    """The merged schema of all JSON texts in a column, as a DDL string.

    One distributed aggregate (``schema_of_variant_agg``) merges the
    per-row shapes; only the schema string reaches the driver.
    """
    merged = texts.select(F.schema_of_variant_agg(F.try_parse_json(F.col(column))).alias("s")).first()["s"]
    return _spark_type(merged) if merged and merged != "VOID" else NO_BODIES


def typed_envelope(bodies: DataFrame, column: str = "body", extract_date: dt.datetime | None = None, schema: str | None = None) -> DataFrame:
    """One row per body: ``results`` (the whole body as a typed struct, its
    schema inferred from all bodies unless given) and ``extract_date``."""
    ddl = schema or infer_json_schema(bodies, column)
    out = bodies.select(F.from_json(F.col(column), ddl).alias("results"))
    if extract_date is not None:
        out = out.withColumn("extract_date", F.lit(extract_date).cast("timestamp"))
    return out


def _upper_text(text: str | None) -> str | None:
    if text is None:
        return None
    # The hook sees every object, inner ones first, with its pairs in text
    # order: of two keys that become equal the later wins.
    parsed = json.loads(text, object_pairs_hook=lambda pairs: {k.upper(): v for k, v in pairs})
    return json.dumps(parsed, ensure_ascii=False, separators=(",", ":"))


@F.pandas_udf(T.StringType())
def upper_keys_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_upper_text)


def upper_keys(records: DataFrame, column: str = "value") -> DataFrame:
    """Upper-case every object key of a JSON text column at every depth."""
    return records.withColumn(column, upper_keys_udf(F.col(column)))
