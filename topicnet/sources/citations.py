"""Citation deliveries: reading with the declared schema, validation, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnet.schemas import CITATION, CITATION_COLUMNS, DELETION
from topicnet.storage import VersionedTable


def read_citations(spark: SparkSession, path: str) -> DataFrame:
    """Citation rows from Parquet, with the declared nested schema."""
    return spark.read.schema(CITATION).parquet(path)


def read_deletions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DELETION).parquet(path)


def invalid_reason(df: DataFrame) -> Column:
    """Why a delivered row is rejected, or null when it is valid."""
    return (
        F.when(F.col("pmid").isNull(), F.lit("pmid is null"))
        .when(F.col("pmid") <= 0, F.lit("pmid is not positive"))
        .when(F.col("date_revised").isNull(), F.lit("date_revised is null"))
        .when(F.col("loaded_at").isNull(), F.lit("loaded_at is null"))
    )


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", invalid_reason(df))
    valid = tagged.where(F.col("reason").isNull()).select(*CITATION_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def clean_citations(df: DataFrame) -> DataFrame:
    """Valid rows, each distinct row once; values stay as delivered.

    Identical repeats share ``pmid``, so the de-duplication shuffles by that
    key first; the aggregate keeps no more than one copy per distinct row and
    needs no comparison of whole groups.
    """
    valid, _ = split_valid(df)
    return valid.dropDuplicates(CITATION_COLUMNS)


def ingest_citations(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read deliveries, write the clean table and the quarantine, return the clean rows.

    Each run writes a new committed version of both tables from the whole
    input, so a rerun or a restart after a stop yields the same table: rows
    are neither lost nor doubled, and a half-written version is never read.
    """
    delivered = read_citations(spark, source)
    _, quarantine = split_valid(delivered)
    VersionedTable(spark, quarantine_path).write(quarantine.withColumn("quarantined_at", F.current_timestamp()))
    return VersionedTable(spark, clean_path).write(clean_citations(delivered))
