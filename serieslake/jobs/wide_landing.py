"""A wide landing table with one column per record key, so API schema drift loses no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.operators.fields import extract_record_fields
from serieslake.operators.frames import repartition_by_keys
from serieslake.operators.responses import is_valid_response, with_records
from serieslake.session import materialize_as_parquet, session_settings
from serieslake.sources.lake import Lake
from serieslake.sources.tables import PlainTable

_RECORD_ID_COLUMNS = {
    "response_id": "bigint",
    "record_no": "int",
    "series_id": "bigint",
}


def wide_landing(lake: Lake) -> PlainTable:
    """Return the wide CSV table: three record id columns, then one per key in sorted order."""
    return lake.plain_table("wide_landing", "csv")


def land_all_fields(lake: Lake, responses: DataFrame, most_keys: int = 10_000) -> None:
    """Overwrite the wide landing table with records from valid responses and quarantine the rest.

    Keys that differ only in case or whitespace get separate columns. More than ``most_keys`` keys
    would make the CSV header unusable, so the run fails and leaves the existing table unchanged.
    """
    raw_df = responses.select("response_id", "series_id", "status", "body")
    parsed_df = materialize_as_parquet(
        with_records(
            repartition_by_keys(raw_df.dropDuplicates(["response_id"]), "response_id")
        )
    )
    rejected_df = parsed_df.filter(~is_valid_response()).select(
        *raw_df.columns, F.col("outcome").alias("reason")
    )
    lake.set_aside("bad_responses", rejected_df)

    records_df = materialize_as_parquet(
        extract_record_fields(parsed_df.filter(is_valid_response()))
    )
    key_rows = (
        records_df.select(F.explode(F.map_keys("fields")))
        .distinct()
        .take(most_keys + 1)
    )
    if len(key_rows) > most_keys:
        raise ValueError(f"the service has sent more than {most_keys} different keys")
    keys, prefix = sorted(key for (key,) in key_rows), ""
    while any(prefix + name in keys for name in _RECORD_ID_COLUMNS):
        prefix += "_"
    with session_settings(lake.spark, {"spark.sql.caseSensitive": True}):
        wide_df = records_df.select(
            *_RECORD_ID_COLUMNS, *(F.col("fields")[key] for key in keys)
        )
        wide_landing(lake).replace(
            wide_df.toDF(*(prefix + name for name in _RECORD_ID_COLUMNS), *keys)
        )


def read_landing_unpivoted(lake: Lake) -> DataFrame:
    """Unpivot the wide landing table to one ``field_name``, ``field_text`` row per non-empty cell."""
    table = wide_landing(lake)
    keys_by_alias = {
        f"key{i}": key
        for i, key in enumerate(table.column_names()[len(_RECORD_ID_COLUMNS) :])
    }
    column_types = _RECORD_ID_COLUMNS | dict.fromkeys(keys_by_alias, "string")
    field_map = F.create_map(
        *(
            expr
            for name, key in keys_by_alias.items()
            for expr in (F.lit(key), F.col(name))
        )
    )
    field_cols = F.explode(field_map.cast("map<string, string>")).alias(
        "field_name", "field_text"
    )
    return (
        table.read(
            ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
        )
        .select(*_RECORD_ID_COLUMNS, field_cols)
        .filter("field_text != ''")
        .select("response_id", "record_no", "field_name", "series_id", "field_text")
    )
