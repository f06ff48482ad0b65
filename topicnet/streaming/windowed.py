"""Weekly counts of major topics by revision time, from the delivery stream.

Each valid row, identical repeats once, adds its major topics to the week of
its ``date_revised``, Monday to Monday. A week closes some days after its end. Whether a row
is late depends on the row alone: on its own arrival time and its week's
closing time. So the counts are the same in whatever order and number the
files arrive. Rows of the baseline load are never late. Late rows go to a side
table.

The stream appends topic occurrences; :func:`weekly_topic_counts` adds them up,
weeks still open included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicnet.functions.topics import major_topic_names
from topicnet.streaming.ingest import citation_stream, once, valid_rows

BASELINE_PREFIX = "cit_base_"


def by_week(stream: DataFrame, lateness_days: int) -> DataFrame:
    """Valid rows, repeats included, with ``week_start`` and whether they came ``late``; rows without a revision time have no week."""
    week = F.date_trunc("week", F.col("date_revised"))
    closes = week + F.make_dt_interval(days=F.lit(7 + lateness_days))
    late = (F.col("loaded_at") >= closes) & ~F.col("file_name").startswith(BASELINE_PREFIX)
    rows = valid_rows(stream).where(F.col("date_revised").isNotNull())
    return rows.withColumns({"week_start": week.cast("date"), "late": late})


def start_weekly_topic_counts(spark: SparkSession, source: str, occurrences: str, late: str, checkpoints: str,
                              lateness_days: int = 30, files_per_trigger: int = 4) -> list[StreamingQuery]:
    """Start two queries: topic occurrences of rows in time, and the late rows."""

    def rows() -> DataFrame:
        return by_week(citation_stream(spark, source, files_per_trigger), lateness_days)

    # Equal rows have equal weeks, topics and lateness, so repeats are looked for among what is written, not among whole rows.
    topics = major_topic_names(F.col("mesh_headings")).alias("topics")
    written = {
        occurrences: once(rows().where(~F.col("late")).select("_digest", "week_start", topics).where(F.size("topics") > 0))
        .select("week_start", F.explode("topics").alias("topic")),
        late: once(rows().where("late").drop("late")),
    }
    return [
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoints}/{name}")
        .start(path)
        for name, (path, df) in zip(("occurrences", "late"), written.items())
    ]


def weekly_topic_counts(occurrences: DataFrame) -> DataFrame:
    """(week_start, topic, cnt) from the occurrences written so far."""
    return occurrences.groupBy("week_start", "topic").agg(F.count(F.lit(1)).alias("cnt"))
