"""Streaming ingestion of raw rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import utc_year
from halfstar.sources.filesystem import exists, iter_matching_names, move
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_SCHEMA, create_small_table
from halfstar.sources.text import bad_lines, select_valid_ratings, parse_rating_lines
from halfstar.sources.versions import VersionedOutput, Version
from halfstar.streaming.job import build_checkpointed_writer


class RatingIngest:
    """Appends valid ratings to `<folder>/ratings`, partitioned by year, and rejected lines to `<folder>/bad_lines`.

    Each micro-batch is parsed once, staged in full and then moved into both tables. A batch replayed after a
    restart reuses its staged output and moves only what remains, so every line is ingested exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._staging = VersionedOutput(spark, f"{folder}/staging")

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of lines, resuming from the checkpoint if one exists."""
        return (
            build_checkpointed_writer(lines, f"{self.folder}/checkpoint", interval)
            .foreachBatch(self.commit)
            .start()
        )

    def commit(self, lines: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping any partitions that are already in place."""

        def stage_batch(version: Version) -> None:
            parsed_df = parse_rating_lines(lines).withColumn(
                "line", F.expr("if(status = 'ok', NULL, line)")
            )
            parsed_df = materialize(parsed_df, self.spark)
            version.write(
                "ratings",
                select_valid_ratings(parsed_df).withColumn("year", utc_year()),
                partition_by=["year"],
            )
            version.write("bad_lines", bad_lines(parsed_df))

        staged = self._staging.ensure(f"batch {batch_id}", stage_batch)
        year_partitions = [
            f"ratings/{year}"
            for year in iter_matching_names(self.spark, f"{staged.path}/ratings/year=*")
        ]
        for subdir in [
            *year_partitions,
            *iter_matching_names(self.spark, f"{staged.path}/bad_lines"),
        ]:
            move(
                self.spark,
                f"{staged.path}/{subdir}",
                f"{self.folder}/{subdir}/batch={batch_id}",
            )
        self._staging.free(staged.number - 1)

    def ratings(self) -> DataFrame:
        """Return the valid ratings ingested so far."""
        return self._read("ratings", f"{RATING_SCHEMA}, year INT")

    def bad_lines(self) -> DataFrame:
        """Return the lines rejected so far, with the rejection reason in `status`."""
        return self._read("bad_lines", "line STRING, status STRING")

    def result(self) -> DataFrame:
        """Return the row count, distinct users and mean rating per year, plus an `n`-only row for any bad lines."""
        yearly_stats = (
            self.ratings()
            .groupBy("year")
            .agg(
                F.expr("count(*) AS n"),
                F.expr("count(DISTINCT user_id) AS n_users"),
                F.expr("avg(rating) AS mean_rating"),
            )
        )
        return yearly_stats.unionByName(
            self.bad_lines().selectExpr("count(*) AS n").filter("n > 0"),
            allowMissingColumns=True,
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/{name}"):
            return create_small_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .drop("batch")
        )
