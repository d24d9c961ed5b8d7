"""Streaming silver loads: one load per UTC landing day, or per micro-batch.

Daily loads.  Each micro-batch of landed rows is first staged, partitioned by
the UTC date of ``landed_at`` (``staging/batch=<id>/batch_date=<day>``;
rewriting it on replay is harmless).  A landing day is complete once the
clock has passed its end, since ``landed_at`` is the append time.  Complete
days that were not applied yet are applied in ascending order.  Keyed
replacement composes, so the table after several days is one upsert of the
record that each id has on its last day.  The changes of all pending days are
found in one pass, by day and id, however many days there are.  The table and
the changes are then combined and written once as a new version, partitioned
by location.

Loads are numbered.  Before a load writes its version it lists the staged
(batch, day) folders that it applies; they count as applied once that version is
complete, so a stopped run neither skips a folder nor applies it twice.  A file
can bring rows for a day that was applied before.  The load then starts from the
newest version that holds only earlier days, with all their rows, and applies
every staged day from there again, so the later day still wins.  The final table
does not depend on how rows were spread over files or on where a run stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow import storage
from tierflow.functions.time import utc_date
from tierflow.jobs.dated_table import daily_changes
from tierflow.jobs.silver import load_once
from tierflow.operators.upsert import upsert
from tierflow.sources.landing import usable_condition
from tierflow.specs import BREWERY_TABLE, LANDING_COLUMNS, TableSpec
from tierflow.streaming.runner import landing_stream, run_available_now

_EPOCH = dt.date(1970, 1, 1)
#: A version's number is its load's number times this, plus its last day's number.
_DAYS = 100_000


def _day_number(day: dt.date) -> int:
    return (day - _EPOCH).days


class DailySilverLoader:
    """``foreachBatch`` function applying complete landing days in order."""

    def __init__(
        self,
        base: DataFrame | None,
        work: str,
        spec: TableSpec = BREWERY_TABLE,
        clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
    ):
        self.base = base
        self.table_root = f"{work}/table"
        self.staging = f"{work}/staging"
        self.loads_root = f"{work}/loads"
        self.spec = spec
        self.clock = clock

    def _staged(self, spark: SparkSession) -> set[tuple[str, int]]:
        """(batch folder, day number) of everything staged."""
        found = set()
        for b in storage.list_dir(spark, self.staging):
            for d in storage.list_dir(spark, f"{self.staging}/{b}"):
                if d.startswith("batch_date="):
                    found.add((b, _day_number(dt.date.fromisoformat(d.split("=", 1)[1]))))
        return found

    def _loads(self, spark: SparkSession) -> tuple[dict[tuple[str, int], int], int]:
        """The complete load that first applied each folder, and the last load
        number in use."""
        complete = {v // _DAYS for v in storage.complete_versions(spark, self.table_root)}
        applied: dict[tuple[str, int], int] = {}
        last = max(complete, default=0)
        for name in storage.list_dir(spark, self.loads_root):
            load = int(name.removeprefix("load="))
            last = max(last, load)
            for folder in storage.list_dir(spark, f"{self.loads_root}/{name}"):
                if folder == "nothing-usable":
                    complete.add(load)
            if load in complete:
                for folder in storage.list_dir(spark, f"{self.loads_root}/{name}"):
                    if "@" in folder:
                        batch, day = folder.rsplit("@", 1)
                        key = (batch, int(day))
                        applied[key] = min(load, applied.get(key, load))
        return applied, last

    def _start(self, spark: SparkSession, first_day: int, applied: dict[tuple[str, int], int]) -> int | None:
        """The newest version that holds only days before ``first_day`` and every
        row applied so far for them."""
        for version in reversed(storage.complete_versions(spark, self.table_root)):
            load, day = divmod(version, _DAYS)
            if day < first_day and all(at <= load for (_, d), at in applied.items() if d <= day):
                return version
        return None

    def table(self, spark: SparkSession) -> DataFrame | None:
        """The table as the last load left it."""
        return self._table_at(spark, storage.latest_version(spark, self.table_root))

    def _table_at(self, spark: SparkSession, version: int | None) -> DataFrame | None:
        if version is not None:
            return storage.read_version(spark, self.table_root, self.spec.schema, version)
        if self.base is None:
            return None
        # Stored as the partitioned table stores it: "" in a partition column reads back as null.
        return self.base.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in self.spec.partitions})

    def _apply(self, table: DataFrame | None, changes: DataFrame) -> DataFrame:
        if table is None:
            return changes
        return upsert(table.select(*[f.name for f in self.spec.schema.fields]), changes, self.spec.keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.select(*LANDING_COLUMNS)
            .withColumn("batch_date", utc_date("landed_at"))
            .write.mode("overwrite")
            .partitionBy("batch_date")
            .parquet(f"{self.staging}/batch={batch_id}")
        )
        self.apply_complete_days(spark)

    def apply_complete_days(self, spark: SparkSession) -> list[dt.date]:
        today = _day_number(self.clock().astimezone(dt.timezone.utc).date())
        complete = {(b, day) for b, day in self._staged(spark) if day < today}
        applied, last_load = self._loads(spark)
        new = complete - applied.keys()
        if not new:
            return []
        start = self._start(spark, min(day for _, day in new), applied)
        after = -1 if start is None else start % _DAYS
        pending = sorted({_EPOCH + dt.timedelta(days=day) for _, day in complete if day > after})
        load = last_load + 1
        for b, day in new:
            storage.touch(spark, f"{self.loads_root}/load={load}/{b}@{day}")
        staged = (
            spark.read.option("basePath", self.staging)
            .parquet(self.staging)
            .where(F.col("batch_date").isin(pending))
            .select("batch_date", *LANDING_COLUMNS)
        )
        current = self._table_at(spark, start)
        # Mostly the newest day has a usable page; only without one are the other days searched.
        usable = staged.where(usable_condition())
        last_loaded = pending[-1]
        if usable.where(F.col("batch_date") == last_loaded).isEmpty():
            last_loaded = usable.agg(F.max("batch_date")).first()[0]
        if last_loaded is None:
            storage.touch(spark, f"{self.loads_root}/load={load}/nothing-usable")
        else:
            # Of an id's records the last day's stays; each day inserts its records without an id.
            changes = daily_changes(staged, self.clock(), self.spec.keys)
            changes = changes.select(*self.spec.columns).checkpoint(eager=True)
            storage.write_version(
                self._apply(current, changes), self.table_root, load * _DAYS + _day_number(last_loaded),
                self.spec.partitions,
            )
        return pending


def run_daily_loads(spark: SparkSession, source: str, base: DataFrame | None, work: str) -> DataFrame:
    """Consume the landing table at ``source`` and apply every complete day;
    returns the table after the last applied day."""
    loader = DailySilverLoader(base, work)
    writer = landing_stream(spark, source).writeStream.foreachBatch(loader)
    run_available_now(writer, f"{work}/_chk/daily")
    table = loader.table(spark)
    if table is None:
        return spark.createDataFrame([], BREWERY_TABLE.schema)
    return table


class MicroBatchSilverLoader:
    """``foreachBatch`` function applying each micro-batch as one load."""

    def __init__(self, base: DataFrame | None, work: str, spec: TableSpec = BREWERY_TABLE):
        self.base = base
        self.table_root = f"{work}/table"
        self.spec = spec

    def table(self, spark: SparkSession) -> DataFrame | None:
        current = storage.read_version(spark, self.table_root, self.spec.schema)
        return current if current is not None else self.base

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if version in storage.complete_versions(spark, self.table_root):
            return  # a replay of a batch already applied
        if not batch.where(usable_condition()).limit(1).count():
            return
        merged = load_once(self.table(spark), batch.select(*LANDING_COLUMNS), dt.datetime.now(dt.timezone.utc))
        storage.write_version(merged, self.table_root, version, self.spec.partitions)


def run_continuous_loads(
    spark: SparkSession, source: str, base: DataFrame | None, work: str,
    max_files: int | None = None, trigger_seconds: float | None = None,
) -> DataFrame:
    """Upsert landed pages as they arrive, one load per micro-batch.  With
    ``trigger_seconds`` the stream keeps running and the query is returned
    through ``spark.streams``; otherwise it runs until caught up."""
    loader = MicroBatchSilverLoader(base, work)
    writer = landing_stream(spark, source, max_files).writeStream.foreachBatch(loader)
    if trigger_seconds:
        writer.option("checkpointLocation", f"{work}/_chk/continuous").trigger(
            processingTime=f"{trigger_seconds} seconds"
        ).start()
        return loader.table(spark)
    run_available_now(writer, f"{work}/_chk/continuous")
    return loader.table(spark)
