"""Jobs that load the disease dictionary, symptom and census dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetide import schemas
from casetide.operators import census, diseases
from casetide.sources.folders import read_state_list
from casetide.sources.warehouse import Warehouse


def dictionary_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tracked: bool = False,
) -> DataFrame:
    """Insert labels for codes missing from the dictionary, leaving existing rows unchanged.

    Labels come from the disease sheets or, with ``tracked``, from the built-in list of ten
    diseases. Returns the full dictionary, with inserted rows flagged by ``is_new``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    dictionary = warehouse.table(schemas.DICTIONARY)
    if tracked:
        labels = diseases.get_tracked_labels(spark)
    else:
        labels = diseases.get_sheet_labels(warehouse.read(schemas.DISEASE_SHEETS))
    existing = dictionary.read()
    existing_codes = existing.select("disease_code").distinct()
    inserted = dictionary.append(
        labels.join(existing_codes, "disease_code", "left_anti")
    ).read()
    return existing.withColumn("is_new", lit(False)).union(
        inserted.withColumn("is_new", lit(True))
    )


def symptom_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    marks_as_null: bool = False,
) -> DataFrame:
    """Rebuild ``symptom`` with the seven text sections from each disease's latest sheet.

    Sheets with a missing section are reported in ``incomplete_sheets``. ``marks_as_null`` converts
    the ``N/A`` placeholder to null.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    sheets = warehouse.read(schemas.DISEASE_SHEETS)
    warehouse.report(schemas.INCOMPLETE_SHEETS, diseases.incomplete_sheets(sheets))
    symptoms = diseases.build_symptom_table(sheets, marks_as_null)
    return warehouse.table(schemas.SYMPTOMS).replace(symptoms).read()


def _read_states_and_responses(
    warehouse: Warehouse, state_list: str | None
) -> tuple[DataFrame, DataFrame]:
    if state_list:
        lines = read_state_list(warehouse.spark, state_list)
    else:
        lines = warehouse.read(schemas.STATE_LINES)
    return census.state_codes(lines), census.parse_replies(
        warehouse.read(schemas.CENSUS_REPLIES)
    )


def census_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_list: str | None = None,
) -> DataFrame:
    """Rebuild ``census_data`` from the latest valid census API response for each listed state.

    States are read from ``state_lines`` or from the ``state_list`` file. States with no census
    data are reported in ``unloaded_states``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    states, responses = _read_states_and_responses(warehouse, state_list)
    outcomes = census.fetch_outcomes(states, responses)
    warehouse.report(
        schemas.UNLOADED_STATES, outcomes.filter(col("outcome") != "loaded")
    )
    return (
        warehouse.table(schemas.CENSUS)
        .replace(census.census_table(states, responses))
        .read()
    )


def census_fetch_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_list: str | None = None,
) -> DataFrame:
    """Return the code, response counts and census load outcome for each listed state.

    The outcome is one of ``loaded``, ``no_code``, ``no_reply`` or ``no_usable_reply``. A response
    is valid if the request succeeded and returned all six values as integers.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return census.fetch_outcomes(*_read_states_and_responses(warehouse, state_list))
