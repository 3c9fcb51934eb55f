"""CSV reading, type inference and file utilities for any file system that Spark supports."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serieslake.functions.parsing import is_integer, parse_iso_date, parse_number

# These options preserve whitespace, quotes and line breaks inside fields on a CSV round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TIMESTAMP = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?\z"

# Candidate types in inference order. Each parser returns null for strings it cannot parse.
_TYPE_PARSERS = {
    "bigint": lambda text: F.when(is_integer(text), text.try_cast("bigint")),
    "double": parse_number,
    "date": parse_iso_date,
    "timestamp_ntz": lambda text: F.when(
        text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz")
    ),
}
# Remaining candidate types for a column, keyed by the type inferred so far.
_WIDENINGS = {
    None: list(_TYPE_PARSERS),
    "bigint": ["bigint", "double"],
    "double": ["double"],
    "date": ["date", "timestamp_ntz"],
    "timestamp_ntz": ["timestamp_ntz"],
    "string": [],
}
_TYPE_BITS = {name: 1 << i for i, name in enumerate([*_TYPE_PARSERS, "string"])}
_INFERENCE_SAMPLE_ROWS = 1000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory recursively. All files must have the same header.

    Large files are split across tasks, unless an initial scan finds a multiline quoted field.
    Columns are strings unless a schema is given or ``infer`` is set, which adds a full scan.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    options = {
        "multiLine": lines_df.filter(n_quotes % 2 == 1).count() > 0,
        "recursiveFileLookup": True,
        "enforceSchema": schema is not None,
    }
    df = spark.read.options(**CSV_OPTIONS | options).csv(path, schema=schema)
    return _with_inferred_types(df) if infer and schema is None else df


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits. All-null columns stay strings."""
    return _cast_columns(df, _infer_column_types(df, _infer_sample_types(df)))


def write_with_inferred_types(df: DataFrame, write: Callable[[DataFrame], str]) -> str:
    """Cast string columns to their inferred types, write them, and return the final write's name.

    Types are inferred from a sample of the first rows and validated against every value during the
    write, in a single pass. If any value needs a wider type, ``write`` is called a second time,
    so it must not publish anything.
    """
    sample_types = _infer_sample_types(df)
    positional_df = _with_positional_names(df)
    observation = Observation()
    type_bits = _type_bits(positional_df, sample_types)
    observed_df = positional_df.withColumns(type_bits).observe(
        observation, *(F.bit_or(name).alias(name) for name in type_bits)
    )
    write_name = write(
        _cast_columns(observed_df.drop(*type_bits).toDF(*df.columns), sample_types)
    )
    type_masks = observation.get
    required_types = [_common_type(type_masks[name]) for name in type_bits]
    return (
        write_name
        if required_types == sample_types
        else write(_cast_columns(df, required_types))
    )


def _infer_sample_types(df: DataFrame) -> list[str | None]:
    """Infer column types from the first rows, so the full scan can skip the types they rule out."""
    return _infer_column_types(
        df.limit(_INFERENCE_SAMPLE_ROWS), [None] * len(df.columns)
    )


def _infer_column_types(
    df: DataFrame, min_types: Sequence[str | None]
) -> list[str | None]:
    positional_df = _with_positional_names(df)
    type_masks = positional_df.agg(
        *map(F.bit_or, _type_bits(positional_df, min_types).values())
    ).first()
    return list(map(_common_type, type_masks))


def _type_bits(df: DataFrame, min_types: Sequence[str | None]) -> dict[str, Column]:
    """Build an expression per column giving the bit flag of the first candidate type that fits."""

    def infer_type_bit(text: Column, min_type: str | None) -> Column:
        candidate_bits = [
            F.when(_TYPE_PARSERS[name](text).isNotNull(), _TYPE_BITS[name])
            for name in _WIDENINGS[min_type]
        ]
        return F.when(
            text.isNotNull(), F.coalesce(*candidate_bits, F.lit(_TYPE_BITS["string"]))
        )

    column_types = zip(df.columns, min_types)
    return {
        f"{name}_type": infer_type_bit(F.col(name), min_type)
        for name, min_type in column_types
    }


def _common_type(seen: int | None) -> str | None:
    """Return the narrowest common type for the bitmask ``seen``, or None if it is empty."""
    types = {name for name, bit in _TYPE_BITS.items() if (seen or 0) & bit}
    for narrow, wide in (("bigint", "double"), ("date", "timestamp_ntz")):
        if types and types <= {narrow, wide}:
            return wide if wide in types else narrow
    return "string" if types else None


def _cast_columns(df: DataFrame, types: Sequence[str | None]) -> DataFrame:
    positional_df = _with_positional_names(df)
    typed_cols = (
        F.col(name).try_cast(dtype or "string")
        for name, dtype in zip(positional_df.columns, types)
    )
    return positional_df.select(*typed_cols).toDF(*df.columns)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since headers may contain special characters."""
    return df.toDF(*(f"column{i}" for i in range(len(df.columns))))


class Folder:
    """Directory listing and small text file I/O under a path, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self.path = path.rstrip("/")
        self._file_system = self._child("").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._child("")).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._file_system.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.has(subfolder):
            return []
        entries = self._file_system.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._file_system.getFileStatus(self._child("")).isFile()

    def size(self, subfolder: str = "") -> int:
        """Return the size of a subdirectory in bytes, including nested directories."""
        return self._file_system.getContentSummary(self._child(subfolder)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or subdirectory. Raises ``FileExistsError`` if the destination exists."""
        if self.has(dst) or not self._file_system.rename(
            self._child(src), self._child(dst)
        ):
            raise FileExistsError(f"{self.path}/{dst}")
