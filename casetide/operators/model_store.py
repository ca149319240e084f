"""Path layout, parsing and serialization of the model store's JSON objects.

``tuning_results/<code>/<code>_params.json``: a disease's best orders and their metrics.
``models/model_for_<code>/<model_id>.model``: coefficients, latest observations and residuals.
``models/model_for_<code>/<model_id>_metadata.json``: the date of the last training observation.

A model ID starts with its run timestamp, so the maximum ID identifies the latest model.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    forall,
    format_string,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    regexp_extract,
    struct,
    when,
)

from casetide.functions.dates import iso_date, utc_timestamp
from casetide.functions.documents import parse_json_object, to_json_object
from casetide.functions.text import name_uuid
from casetide.operators.frames import with_columns_evaluated_once
from casetide.operators.sarima import COEFFICIENTS, ORDERS_TYPE, order_values

MODELS_FOLDER = "models"
TUNING_FOLDER = "tuning_results"
# The keys of ``best_params``, in the same order as the fields of ``orders``.
PARAMETER_KEYS = ("p", "d", "q", "P", "D", "Q", "s")
MAX_ORDER = 999

_MODEL_SUFFIX = ".model"
_METADATA_SUFFIX = "_metadata.json"
_MODEL_OBJECT_PATTERN = (
    rf"(?s)^{MODELS_FOLDER}/model_for_([0-9]+)/(.+)(\.model|_metadata\.json)\z"
)
_MODEL_ARRAY_FIELDS = (*COEFFICIENTS, "history", "residuals")


def _tuning_path() -> Column:
    return format_string(f"{TUNING_FOLDER}/%1$s/%1$s_params.json", "disease")


def model_path(suffix: str = _MODEL_SUFFIX) -> Column:
    """Build a model's object path from the ``disease`` and ``model_id`` columns."""
    return format_string(
        f"{MODELS_FOLDER}/model_for_%s/%s{suffix}", "disease", "model_id"
    )


def is_disease_code(disease_col: str) -> Column:
    """Check that a column contains only digits, which the store requires to discover a model."""
    return col(disease_col).rlike(r"^[0-9]+\z")


def is_model_object(path_col: str) -> Column:
    """Check that a column holds a model or metadata path under a numeric disease code."""
    return col(path_col).rlike(_MODEL_OBJECT_PATTERN)


def list_model_objects(store: DataFrame) -> DataFrame:
    """Extract ``disease`` and ``model_id`` for each model and metadata object, using only paths."""
    return store.filter(is_model_object("object_path")).select(
        regexp_extract("object_path", _MODEL_OBJECT_PATTERN, 1).alias("disease"),
        regexp_extract("object_path", _MODEL_OBJECT_PATTERN, 2).alias("model_id"),
        col("object_path").endswith(_MODEL_SUFFIX).alias("is_model"),
    )


def _with_body(
    rows: DataFrame, store: DataFrame, path: Column, suffix: str
) -> DataFrame:
    """Add the ``body`` of the object at each row's path, or null if it does not exist.

    Spark estimates the size of objects read from a folder from the size of their path listing.
    Without the merge hint, it would broadcast all the bodies through the driver.
    """
    objects = store.filter(col("object_path").endswith(suffix)).select(
        "object_path", "body"
    )
    rows_with_path = rows.withColumn("object_path", path)
    return rows_with_path.join(objects.hint("merge"), "object_path", "left").drop(
        "object_path"
    )


def with_tuned_orders(diseases: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``has_tuning``, and the stored ``orders`` if they are complete and within range."""
    param_fields = ", ".join(f"{key}: int" for key in PARAMETER_KEYS)
    document = parse_json_object(col("body"), f"best_params struct<{param_fields}>")
    # Spark resolves the fields p and P case-insensitively, so rename them by position with a cast.
    stored_orders = document.cast(f"struct<orders: {ORDERS_TYPE}>")["orders"]
    in_range = forall(array(*order_values("stored")), lambda v: v.between(0, MAX_ORDER))
    joined = _with_body(diseases, store, _tuning_path(), "_params.json")
    return with_columns_evaluated_once(joined, stored=stored_orders).select(
        *diseases.columns,
        col("body").isNotNull().alias("has_tuning"),
        when(in_range & (col("stored.s") >= 2), col("stored")).alias("orders"),
    )


def extract_tuning_mse(results: DataFrame) -> DataFrame:
    """Parse ``disease`` and ``tuning_mse`` from each tuning result."""
    document = parse_json_object(col("body"), "disease_code string, MSE double")
    return (
        with_columns_evaluated_once(results, stated=document)
        .select("stated.*")
        .toDF("disease", "tuning_mse")
    )


def with_metadata(models: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``has_metadata``, and ``last_training_date`` if it can be parsed from the metadata."""
    metadata = parse_json_object(col("body"), "last_training_date string")
    joined = _with_body(models, store, model_path(_METADATA_SUFFIX), _METADATA_SUFFIX)
    return with_columns_evaluated_once(
        joined, date_text=metadata["last_training_date"]
    ).select(
        *models.columns,
        col("body").isNotNull().alias("has_metadata"),
        iso_date(col("date_text")).alias("last_training_date"),
    )


def get_latest_model_ids(store: DataFrame) -> DataFrame:
    """Return the model count and latest ``model_id`` for each disease, using only paths."""
    return (
        list_model_objects(store)
        .filter("is_model")
        .groupBy("disease")
        .agg(count("*").alias("n_models"), F.max("model_id").alias("model_id"))
    )


def get_latest_models(store: DataFrame) -> DataFrame:
    """Return each disease's latest model with its metadata, never falling back to an older one."""
    return with_metadata(get_latest_model_ids(store), store)


def load_models(models: DataFrame, store: DataFrame) -> DataFrame:
    """Add each model's parsed contents, and a ``reason`` if the model is unusable."""
    array_fields = ", ".join(f"{name} array<double>" for name in _MODEL_ARRAY_FIELDS)
    contents = parse_json_object(
        col("body"), f"d int, seasonal_d int, s int, {array_fields}"
    )
    is_valid = (
        col("d").between(0, MAX_ORDER)
        & col("seasonal_d").between(0, MAX_ORDER)
        & col("s").between(1, MAX_ORDER)
        & forall(concat(*_MODEL_ARRAY_FIELDS), isnotnull)
    )
    reason = when(col("last_training_date").isNull(), "no_training_date").when(
        ~is_valid.eqNullSafe(True), "bad_model"
    )
    joined = _with_body(models, store, model_path(), _MODEL_SUFFIX)
    loaded = with_columns_evaluated_once(joined, contents=contents).select(
        *models.columns, "contents.*"
    )
    return loaded.withColumn("reason", reason)


def build_tuning_records(
    tuning_results: DataFrame, run_id: str, now: datetime
) -> DataFrame:
    """Build one tuning record per disease. ``best_params`` is null if no orders were selected."""
    best_params = map_from_arrays(lit(list(PARAMETER_KEYS)), array(*order_values()))
    model_uuid = name_uuid(lit(run_id), col("disease"))
    id_format = f"sarima_model_%s_{now:%Y%m%d%H%M%S}_%s_tuned"
    return tuning_results.select(
        "disease",
        col("disease").alias("disease_code"),
        format_string(id_format, "disease", model_uuid).alias("model_id"),
        lit(now.isoformat()).alias("created_at"),
        when(col("orders").isNotNull(), best_params).alias("best_params"),
        col("mse").alias("MSE"),
        col("mae").alias("MAE"),
        col("r2").alias("R_squared"),
    )


def _object_struct(path: Column, body: Column, now: datetime) -> Column:
    updated_at = utc_timestamp(now).alias("updated_at")
    return struct(path.alias("object_path"), updated_at, body.alias("body"))


def serialize_tuning_records(records: DataFrame, now: datetime) -> DataFrame:
    """Serialize tuning records to model store objects."""
    body = to_json_object(*records.drop("disease").columns)
    return records.select(inline(array(_object_struct(_tuning_path(), body, now))))


def serialize_trained_models(models: DataFrame, now: datetime) -> DataFrame:
    """Serialize each trained model to two store objects: the model and its metadata."""
    model = to_json_object(
        "orders.d", "orders.seasonal_d", "orders.s", *_MODEL_ARRAY_FIELDS
    )
    metadata = to_json_object(
        "last_training_date", "model_id", col("disease").alias("disease_code")
    )
    objects = array(
        _object_struct(model_path(), model, now),
        _object_struct(model_path(_METADATA_SUFFIX), metadata, now),
    )
    return models.select(inline(objects))
