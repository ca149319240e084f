"""Model artifact store shared by the tuning, training and forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casetide import schemas
from casetide.operators.frames import materialize
from casetide.operators.model_store import MODELS_FOLDER, TUNING_FOLDER
from casetide.sources import files, folders
from casetide.sources.warehouse import Warehouse

# Default model directory for jobs that require one, relative to the output directory.
DEFAULT_FOLDER = "model_files"
_SEEDED_MARKER = "_filled"


class ModelStore:
    """Stores tuning results and models as files in ``folder``, or else in a warehouse table.

    When ``folder`` is set, reads use only the files, so all jobs and applications that use that
    directory see the same store. New objects are still appended to the table first, as a
    write-ahead log from which a restarted job rewrites identical files.
    """

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self.folder = str(folder).rstrip("/") if folder else None

    @classmethod
    def in_folder(cls, warehouse: Warehouse, folder: str | None) -> ModelStore:
        """Return a seeded file-backed store, located under the output directory by default."""
        return cls(
            warehouse, folder or f"{warehouse.output_dir}/{DEFAULT_FOLDER}"
        ).fill()

    def fill(self) -> ModelStore:
        """Seed the directory from the table once, without overwriting existing files.

        Objects that cannot be written as files are reported in ``unfiled_objects``.
        """
        if self.folder and not files.exists(
            self._spark, f"{self.folder}/{_SEEDED_MARKER}"
        ):
            files.make_folder(self._spark, self.folder)
            if self._warehouse.is_loaded(schemas.MODEL_STORE):
                objects_df = folders.with_unwritable_reason(
                    self._warehouse.read(schemas.MODEL_STORE)
                )
                is_writable = col("reason").isNull()
                self._warehouse.report(
                    schemas.UNFILED_OBJECTS, objects_df.filter(~is_writable)
                )
                folders.write_object_folder(
                    objects_df.filter(is_writable), self.folder, replace=False
                )
                files.write_text(self._spark, f"{self.folder}/{_SEEDED_MARKER}")
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of all objects."""
        return self._below(None)

    def tuning_results(self) -> DataFrame:
        """Return a snapshot of at least the tuning results, without opening any model files."""
        return self._below(TUNING_FOLDER)

    def model_paths(self) -> DataFrame:
        """List the ``object_path`` of all models, and possibly other objects. Opens no files."""
        if not self.folder:
            return self._warehouse.read(schemas.MODEL_STORE)[["object_path"]]
        if not files.exists(self._spark, f"{self.folder}/{MODELS_FOLDER}"):
            return self._nothing()[["object_path"]]
        return folders.list_object_folder(self._spark, self.folder, MODELS_FOLDER)

    def add(self, objects_df: DataFrame, tag: str) -> None:
        """Upsert objects. Reusing a tag rewrites the objects originally logged under it instead."""
        logged_df = (
            self._warehouse.table(schemas.MODEL_STORE).append(objects_df, tag).read()
        )
        if self.folder:
            folders.write_object_folder(
                logged_df.filter(folders.is_valid_file_path()), self.folder
            )

    def added(self, tag: str) -> DataFrame:
        """Return the objects added under ``tag``, read from files if the store is file-backed."""
        logged_df = self._warehouse.table(schemas.MODEL_STORE).read_tagged(tag)
        return (
            materialize(folders.read_objects(logged_df, self.folder))
            if self.folder
            else logged_df
        )

    def _nothing(self) -> DataFrame:
        return self._spark.createDataFrame([], schemas.MODEL_STORE.schema).limit(0)

    def _below(self, subfolder: str | None) -> DataFrame:
        if not self.folder:
            return self._warehouse.read(schemas.MODEL_STORE)
        if subfolder and not files.exists(self._spark, f"{self.folder}/{subfolder}"):
            return self._nothing()
        # Materialize to guard against later overwrites and avoid rereading thousands of files.
        return materialize(
            folders.read_object_folder(self._spark, self.folder, subfolder)
        )
