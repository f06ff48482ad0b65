"""Declared schemas of the citation tables.

Citation records are always read with these types, never with schema
inference: inference over nested files turns a heading list that holds a
single heading into a struct instead of a list, and costs an extra pass.
"""

from pyspark.sql import types as T

QUALIFIER = T.StructType([
    T.StructField("qualifier_ui", T.StringType()),
    T.StructField("qualifier_name", T.StringType()),
    T.StructField("qualifier_major", T.StringType()),
])

HEADING = T.StructType([
    T.StructField("descriptor_ui", T.StringType()),
    T.StructField("descriptor_name", T.StringType()),
    T.StructField("descriptor_major", T.StringType()),
    T.StructField("qualifiers", T.ArrayType(QUALIFIER)),
])

CITATION = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("date_revised", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("journal_id", T.StringType()),
    T.StructField("pub_year", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("mesh_headings", T.ArrayType(HEADING)),
])

CITATION_COLUMNS = [f.name for f in CITATION.fields]

DELETION = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
])

PATH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("from_topic", T.StringType()),
    T.StructField("to_topic", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])
