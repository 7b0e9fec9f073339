"""The per-patient summary that serves as the dashboard's cache, updated from four CDC streams.

The placeholder patient is a hot key that appears in every batch and has a large share of all
records, so recomputing each affected patient is too costly. Totals are updated incrementally: a
record's before-image is subtracted from its old patient and its after-image added to its new one.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, isnotnull, lit, struct, upper, when
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions import clock
from wardlake.functions.numbers import total
from wardlake.functions.text import trim_upper
from wardlake.operators.cdc import CHANGE_ORDER, is_live, get_latest_changes
from wardlake.operators.combine import union_with_label, union_all
from wardlake.operators.skew import semi_join_keys
from wardlake.session import materialize
from wardlake.sources import schemas
from wardlake.sources.schemas import ENCOUNTERS, PATIENTS, Entity
from wardlake.streaming.sinks import KeyedTable, Lag, UpsertTable, bind_inputs, start

SUMMARY_LAG = "15 minutes"

_ENTITIES_BY_COUNT_COLUMN = {
    "total_encounters": ENCOUNTERS,
    "total_prescriptions": schemas.PRESCRIPTIONS,
    "total_lab_results": schemas.LAB_RESULTS,
}
SUMMARY_ENTITIES = (PATIENTS, *_ENTITIES_BY_COUNT_COLUMN.values())

_RECORD_KEY = ["entity", "record_id"]


class _RecordTable(KeyedTable):
    """The latest change per record across the four logs, with only the summary's input columns."""

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_changes(df, self.keys)


class SummaryTable:
    """The patient summary table. Each batch upserts only the patients it affects.

    Totals for unknown and deleted patients are kept but hidden, in case the patient arrives later.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._totals = UpsertTable(spark, f"{path}/totals", ["patient_id"])
        self._records = _RecordTable(spark, f"{path}/records", _RECORD_KEY)

    def read(self, as_of: datetime) -> DataFrame:
        """Return one row per current patient. Age changes over time, so it is computed on read."""
        return (
            self._totals.read()
            .filter("person.is_current")
            .select(
                "patient_id",
                "person.first_name",
                "person.last_name",
                "person.date_of_birth",
                clock.age(as_of, "person.date_of_birth").alias("age"),
                "person.gender",
                "person.state",
                *_ENTITIES_BY_COUNT_COLUMN,
                "last_encounter_date",
                when(col("charged") > 0, col("charges")).alias("lifetime_charges"),
                "summary_updated_at",
            )
        )

    def add(self, batch_df: DataFrame, batch_id: int, as_of: datetime) -> None:
        """Apply one batch. Records are committed last, so a replay sees their pre-batch state."""
        if self._records.has(batch_id):
            return
        part = self._records.stage_batch(batch_df, batch_id)
        if not self._totals.has(batch_id):
            totals = self._new_totals(self._records.preview(part)).drop(
                "last_withdrawn"
            )
            timestamped_totals = totals.withColumn(
                "summary_updated_at", clock.timestamp_lit(as_of)
            )
            self._totals.add(timestamped_totals, batch_id)
        self._records.commit_batch(part)

    def _new_totals(self, changes: DataFrame) -> DataFrame:
        if not self._records.exists():
            return _aggregate_patient_totals(
                [
                    _extract_patient_details(changes),
                    _compute_patient_deltas(changes.withColumn("sign", lit(1))),
                ]
            )

        signed_images = _build_signed_images(
            self._records.lookup(changes.select(*_RECORD_KEY)), changes
        )
        deltas = materialize(
            _aggregate_patient_totals(
                [
                    _extract_patient_details(changes),
                    _compute_patient_deltas(signed_images),
                ]
            )
        )
        existing_totals = self._totals.lookup(deltas.select("patient_id"))
        totals = materialize(_aggregate_patient_totals([deltas, existing_totals]))
        needs_recompute = col("last_withdrawn") >= col("last_encounter_date")
        ids_to_recompute = totals.filter(needs_recompute).select("patient_id")
        if ids_to_recompute.isEmpty():
            return totals
        last_date = when(needs_recompute, col("found")).otherwise(
            col("last_encounter_date")
        )
        return (
            totals.join(
                self._last_encounters(ids_to_recompute, changes), "patient_id", "left"
            )
            .withColumn("last_encounter_date", last_date)
            .drop("found")
        )

    def _last_encounters(self, patient_ids: DataFrame, changes: DataFrame) -> DataFrame:
        """Recompute last encounter dates, since a maximum cannot be retracted incrementally."""
        versions = changes.unionByName(self._records.unmerged()).filter(
            _is_entity(ENCOUNTERS)
        )
        candidate_ids = materialize(
            semi_join_keys(versions, patient_ids).select("record_id")
        )
        current_df = self._records.merge(
            semi_join_keys(versions, candidate_ids)
        ).filter(is_live())
        return current_df.groupBy("patient_id").agg(
            F.max("encounter_date").alias("found")
        )


def _is_entity(entity: Entity) -> Column:
    return col("entity") == entity.name


def _build_signed_images(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return after-images (``sign`` 1) and before-images (-1), ignoring stale or duplicate changes."""
    images = existing_df.withColumn("sign", lit(-1)).unionByName(
        changes.withColumn("sign", lit(1))
    )
    newest_first = Window.partitionBy(*_RECORD_KEY).orderBy(
        *map(desc, CHANGE_ORDER), "sign"
    )
    return images.withColumn("winner", first("sign").over(newest_first)).filter(
        "winner = 1"
    )


def _compute_patient_deltas(signed_images: DataFrame) -> DataFrame:
    """Aggregate signed images into per-patient deltas to apply to the totals."""
    sign = col("sign")
    charge = col("total_charges")
    encounter_date = col("encounter_date")
    return (
        signed_images.filter(
            is_live() & isnotnull("patient_id") & ~_is_entity(PATIENTS)
        )
        .groupBy("patient_id")
        .agg(
            *(
                F.sum(when(_is_entity(entity), sign)).alias(name)
                for name, entity in _ENTITIES_BY_COUNT_COLUMN.items()
            ),
            F.sum(when(charge.isNotNull(), sign)).alias("charged"),
            F.sum(when(sign > 0, charge).otherwise(-charge)).alias("charges"),
            F.max(when(sign > 0, encounter_date)).alias("last_encounter_date"),
            F.max(when(sign < 0, encounter_date)).alias("last_withdrawn"),
        )
        .withColumn("last_withdrawn", _unless_superseded(col("last_withdrawn")))
    )


def _unless_superseded(retracted_date: Column) -> Column:
    """Null out a retracted date if the batch adds an equal or later one, as the max cannot drop."""
    return when(col("last_encounter_date") >= retracted_date, None).otherwise(
        retracted_date
    )


def _extract_patient_details(changes: DataFrame) -> DataFrame:
    """Return patient details in a struct with the CDC order first, so ``max`` picks the latest."""
    person = struct(*CHANGE_ORDER, is_live().alias("is_current"), "details.*")
    return changes.filter(_is_entity(PATIENTS)).select(
        "patient_id", person.alias("person")
    )


def _aggregate_patient_totals(dfs: list[DataFrame]) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy("patient_id")
        .agg(
            *(
                total(name).alias(name)
                for name in [*_ENTITIES_BY_COUNT_COLUMN, "charged"]
            ),
            F.sum("charges").cast("decimal(28,2)").alias("charges"),
            F.max("person").alias("person"),
            F.max("last_encounter_date").alias("last_encounter_date"),
            F.max("last_withdrawn").alias("last_withdrawn"),
        )
    )


def _select_summary_columns(changes: DataFrame, entity: Entity) -> DataFrame:
    columns = [col(entity.key).alias("record_id"), "patient_id", *schemas.CDC_COLUMNS]
    if entity == ENCOUNTERS:
        columns += ["encounter_date", "total_charges"]
    elif entity == PATIENTS:
        name_columns = [
            trim_upper(name).alias(name) for name in ("first_name", "last_name")
        ]
        code_columns = [upper(name).alias(name) for name in ("gender", "state")]
        columns.append(
            struct(*name_columns, "date_of_birth", *code_columns).alias("details")
        )
    return changes.select(*columns)


def stream_patient_summary(
    streams: Mapping[Entity, DataFrame],
    table: SummaryTable,
    lag: Lag = SUMMARY_LAG,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Update ``table`` from the four streams in one query, so each batch is atomic across them.

    ``as_of`` sets the recorded update time, which defaults to each batch's processing time.
    """
    bind_inputs(table.path, *streams.values())
    records = union_with_label(
        {
            entity.name: _select_summary_columns(streams[entity], entity)
            for entity in SUMMARY_ENTITIES
        },
        "entity",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_df, batch_id, as_of or clock.utc_now())

    return start(records.writeStream.foreachBatch(process_batch), table.path, lag)
