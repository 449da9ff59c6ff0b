"""The archive of live predictions: small files from the stream, merged into few per date behind the readers' backs.

The stream appends files below ``event_date=...``. A merge writes the rows of a date's files anew, and lists
in the next version of ``_merged`` which files take the place of which. Readers take one version of that list and
every file that it does not replace, so they see each row once, whatever the stream and a merge do meanwhile.
Replaced files stay where they are; ``replaced_files`` names them for the archive's owner to remove.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.operators import predictions as pred
from sevcast.sources.versions import matching_files, newest_version, write_version
from sevcast.streaming.sources import run

ROWS = "lat double, lon double, severity double, risk double, crime_type string, event_time timestamp, message_id string"
# A merge aims at files of this size.
FILE_BYTES = 128 << 20
LIST = "event_date string, file string, bytes bigint, replaced boolean"


def date_of(file: str) -> str:
    return file.rsplit("event_date=", 1)[1].split("/")[0]


def file_list(spark: SparkSession, archive: str) -> DataFrame:
    """Merged files and the files they replace, of all dates that were ever merged."""
    newest = newest_version(spark, f"{archive}/_merged")
    return spark.read.schema(LIST).parquet(f"{newest}/files") if newest else spark.createDataFrame([], LIST)


def current_files(spark: SparkSession, archive: str, dates: Sequence[str] | None = None) -> dict[str, list[tuple[str, int]]]:
    """The files (path, bytes) that hold each date's rows now; only of ``dates``, if given."""
    # The list comes first: a file that a later version replaces is then still taken, and its merged copy is not.
    listed = file_list(spark, archive)
    listed = (listed if dates is None else listed.where(F.col("event_date").isin(list(dates)))).collect()
    replaced = {r.file for r in listed if r.replaced}
    files = defaultdict(list)
    for r in listed:
        if not r.replaced:
            files[r.event_date].append((r.file, r.bytes))
    folders = "*" if dates is None else "{" + ",".join(dates) + "}"
    for file, size in matching_files(spark, f"{archive}/event_date={folders}/*.parquet"):
        if file not in replaced:
            files[date_of(file)].append((file, size))
    return dict(files)


def read_files(spark: SparkSession, files: dict[str, list[tuple[str, int]]]) -> DataFrame:
    paths = [file for of_date in files.values() for file, _ in of_date]
    return spark.read.schema(ROWS).parquet(*paths) if paths else spark.createDataFrame([], ROWS)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived predictions; an archive that nothing was written to has no rows."""
    rows = read_files(spark, current_files(spark, archive))
    return rows.withColumn("event_date", F.to_date("event_time")).select(*pred.PREDICTION_COLUMNS)


def with_message_id(df: DataFrame) -> DataFrame:
    return df.withColumn("message_id", F.sha2(F.col("value"), 256))


def archive_batch(spark: SparkSession, archive: str, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's distinct valid payloads that the archive does not hold yet.

    Copies share their event time, so a payload can only already sit in the
    partition of its own event date. The lookup opens the files of the dates
    this batch touches, and the batch's range of event times skips their other
    row groups, as files are sorted by event time.
    """
    batch_rows = (pred.parse_predictions(with_message_id(batch), keep=("message_id",))
                  .dropDuplicates(["message_id"]).persist())
    try:
        touched = batch_rows.groupBy("event_date").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).collect()
        current = current_files(spark, archive, [str(r["event_date"]) for r in touched])
        rows = batch_rows
        if current:
            known = read_files(spark, current).where(
                F.col("event_time").between(min(r["first"] for r in touched), max(r["last"] for r in touched)))
            rows = rows.join(known.select("message_id"), "message_id", "left_anti")
        if touched:
            # Dates are dealt by their volume, a small one to a single file.
            (rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", "event_time")
             .write.mode("append").partitionBy("event_date").parquet(archive))
    finally:
        batch_rows.unpersist()


def start_archive(spark: SparkSession, messages: DataFrame, archive: str, checkpoint: str, trigger=None):
    """Append distinct valid predictions to a table partitioned by event_date."""
    writer = messages.writeStream.foreachBatch(lambda df, bid: archive_batch(spark, archive, df, bid))
    return run(writer, checkpoint, trigger)


def merge_files(spark: SparkSession, archive: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of every date that has more than its size needs. One that is broken off leaves the archive as it was."""
    current = current_files(spark, archive)
    wanted = {date: ceil(sum(size for _, size in files) / file_bytes) for date, files in current.items()}
    merged = {date: files for date, files in current.items() if len(files) > max(wanted[date], 1)}
    if not merged:
        return
    known = file_list(spark, archive)

    def write(folder: str) -> None:
        parts = spark.createDataFrame([(date, max(wanted[date], 1)) for date in merged], "event_date string, parts int")
        rows = read_files(spark, merged).withColumn("event_date", F.to_date("event_time").cast("string"))
        part = F.pmod(F.xxhash64("message_id"), F.col("parts")).alias("part")
        (rows.join(F.broadcast(parts), "event_date").select(*rows.columns, part).repartition("event_date", "part")
         .drop("part").sortWithinPartitions("event_date", "event_time").write.partitionBy("event_date").parquet(f"{folder}/rows"))
        new = [(date_of(file), file, size, False) for file, size in matching_files(spark, f"{folder}/rows/event_date=*/*.parquet")]
        old = [(date, file, size, True) for date, files in merged.items() for file, size in files]
        gone = spark.createDataFrame(old, LIST)
        kept = known.join(gone.select("file"), "file", "left_anti").select(*known.columns)
        kept.unionByName(spark.createDataFrame(new, LIST)).unionByName(gone).coalesce(1).write.parquet(f"{folder}/files")

    write_version(spark, f"{archive}/_merged", write)


def replaced_files(spark: SparkSession, archive: str) -> DataFrame:
    """Files that no new reader opens any more."""
    return file_list(spark, archive).where("replaced").select("event_date", "file", "bytes")
