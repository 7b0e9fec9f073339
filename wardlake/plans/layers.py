"""Access to the raw and derived data layers that queries read from."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.operators.cdc import (
    cdc_current_state,
    filter_current_state_selective,
    filter_current_state,
)
from wardlake.operators.curated import conform_curated
from wardlake.operators.facts import FACTS
from wardlake.operators.staging import STAGING_TRANSFORMS
from wardlake.sources.files import Location
from wardlake.sources.readers import BULK_FILES, read_source, read_stream, source_path
from wardlake.sources.schemas import CLINICAL_NOTES, OUTSIDE_NOTES, Entity, Source
from wardlake.sources.tables import ChangeLog
from wardlake.streaming.state import SharedState

# Default as-of timestamp for queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 1, 30, 23, 59)


@dataclass(frozen=True)
class Layers:
    """Lazy views of a data directory's raw, current, curated, staged and fact layers."""

    spark: SparkSession
    data_dir: str

    def raw(self, source: Source) -> DataFrame:
        return read_source(self.spark, self.data_dir, source)

    def raw_tables(self, *sources: Source) -> dict[str, DataFrame]:
        return {source.name: self.raw(source) for source in sources}

    def notes(self) -> dict[str, DataFrame]:
        """Return the clinical notes, plus notes from external practices if present."""
        has_outside_notes = Location(
            self.spark, source_path(self.data_dir, OUTSIDE_NOTES)
        ).exists()
        return self.raw_tables(
            CLINICAL_NOTES, *([OUTSIDE_NOTES] if has_outside_notes else [])
        )

    def stream(self, source: Source, files_per_batch: int = BULK_FILES) -> DataFrame:
        return read_stream(
            self.spark, source_path(self.data_dir, source), source, files_per_batch
        )

    def state(self, entity: Entity) -> SharedState:
        """Return a handle to the entity's shared current-state table, which a stream may maintain.

        The path is scoped to the change log generation, so a reload resets the stream and table.
        """
        generation = ChangeLog(
            self.spark, source_path(self.data_dir, entity)
        ).generation()
        path = f"{self.data_dir}/current/{entity.name}/load-{generation}"
        return SharedState(self.spark, path, entity)

    def current(self, entity: Entity, predicate: Column | None = None) -> DataFrame:
        """Return the current state of the full change log, regardless of stream progress.

        ``predicate`` filters the result and allows older parts of the log to be skipped.
        """
        change_log = self.raw(entity)
        shared_state = self.state(entity)
        if shared_state.exists():
            current_rows = shared_state.read(shared_state.unconsumed(change_log))
            return current_rows if predicate is None else current_rows.filter(predicate)
        if predicate is None:
            return cdc_current_state(change_log, [entity.key])
        return filter_current_state(change_log, [entity.key], predicate)

    def records(self, entity: Entity) -> DataFrame:
        """Return current rows in the source database schema, without CDC metadata columns."""
        return self.current(entity).select(*entity.record_columns)

    def curated(self, entity: Entity, predicate: Column | None = None) -> DataFrame:
        return conform_curated(self.current(entity, predicate), entity)

    def curated_for(
        self, entity: Entity, patient_ids: Sequence[str] | None
    ) -> DataFrame:
        """Return curated rows for ``patient_ids``, or for all patients if it is None."""
        if patient_ids is None:
            return self.curated(entity)
        patient_filter = col("patient_id").isin(list(patient_ids))
        versions = self.raw(entity)
        shared_state = self.state(entity)
        if shared_state.exists():
            pending_changes = shared_state.unconsumed(versions)
            state_rows = shared_state.unmerged()
            versions = (
                state_rows
                if pending_changes is None
                else state_rows.unionByName(pending_changes)
            )
        return conform_curated(
            filter_current_state_selective(versions, [entity.key], patient_filter),
            entity,
        )

    def staged(self, entity: Entity, as_of: datetime) -> DataFrame:
        return STAGING_TRANSFORMS[entity](self.current(entity), as_of)

    def fact(self, entity: Entity, as_of: datetime) -> DataFrame:
        return FACTS[entity].from_staged(self.staged(entity, as_of), as_of)
