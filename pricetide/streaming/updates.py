"""Applying streamed price-update files.

Update files are read with Structured Streaming's file source, whose
checkpoint records which files each micro-batch took, so a restart neither
skips nor re-reads a file. Each micro-batch writes what it contributes to a
log partition named by its batch id; a re-run of the same batch after a
failure overwrites that partition, so nothing is applied twice. Because the
card merge is a maximum per card and platform, the log is merged by taking
maxima again: arrival order, late rows and files delivered twice do not change
the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricetide.operators.updates import card_maxima, latest_update_parts
from pricetide.schemas import CARD_KEY, PRICE_UPDATES_SCHEMA

# Files of an update folder, matched by name.
UPDATE_FILE_PATTERN = "price_updates*.parquet"


def update_source(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the update files at ``source`` (folder or glob)."""
    reader = spark.readStream.schema(PRICE_UPDATES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process every file available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if there is no such path. Any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class BatchLog:
    """A table with one partition per micro-batch; rewriting a batch replaces it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of a micro-batch and return them as written."""
        df.write.mode("overwrite").parquet(path := f"{self.path}/batch_id={batch_id}")
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path)


class CardLog(BatchLog):
    """Per-card update maxima of every applied micro-batch."""

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the maxima of a micro-batch and return them, one row per card."""
        return self.write(card_maxima(latest_update_parts(batch)), batch_id)

    def state(self, empty_from: DataFrame) -> DataFrame:
        """The maxima of all batches (none before the first); a card has a row for each batch that has it."""
        log = self.read()
        if log is None:
            return card_maxima(latest_update_parts(empty_from.limit(0)))
        return log.drop("batch_id")


def changed_keys(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("player_id").isNotNull()).select(*CARD_KEY).distinct()
