"""Extract all fields from API response records without assuming a schema."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}:,]|[^][{}:,\s"]++')
_DEPTH_CHANGE = {"[": 1, "{": 1, "]": -1, "}": -1}
_SURROGATE = re.compile("[\ud800-\udfff]")
_FIELDS = pa.map_(pa.string(), pa.string())
_RESPONSES_PER_BATCH = 64


def _decode_json_string(text: str) -> str:
    if not text.startswith('"'):
        return "" if text == "null" else text
    return _SURROGATE.sub("?", json.loads(text)) if "\\" in text else text[1:-1]


def parse_raw_records(body: str) -> list[dict[str, str | None]]:
    """Parse a well-formed JSON array of objects, decoding strings and keeping other values raw.

    A full JSON parser would reformat numbers and escapes inside nested values, so this only tracks
    nesting depth. Nulls and empty strings become None, and duplicate keys keep their last value.
    """
    records, field_tokens, depth = [], [], 0
    for token in _TOKEN.findall(body):
        if depth == 1 and token == "{":
            records.append({})
        elif depth == 2 and token in (",", "}"):
            if field_tokens:
                records[-1][_decode_json_string(field_tokens[0])] = (
                    _decode_json_string("".join(field_tokens[2:])) or None
                )
            field_tokens = []
        elif depth >= 2:
            field_tokens.append(token)
        depth += _DEPTH_CHANGE.get(token, 0)
    return records


def extract_record_fields(responses: DataFrame) -> DataFrame:
    """Explode valid responses into ``response_id, record_no, series_id`` and a ``fields`` map."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                records = pa.array(
                    map(parse_raw_records, chunk["body"].to_pylist()), pa.list_(_FIELDS)
                )
                yield chunk.drop_columns("body").append_column("records", records)

    schema = "response_id bigint, series_id bigint, records array<map<string, string>>"
    return (
        responses.select("response_id", "series_id", "body")
        .mapInArrow(parse_batches, schema)
        .selectExpr(
            "response_id", "series_id", "posexplode(records) AS (position, fields)"
        )
        .selectExpr("response_id", "position + 1 AS record_no", "series_id", "fields")
    )
