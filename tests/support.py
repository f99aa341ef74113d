"""Helpers for writing small source tables, querying them with DuckDB and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from offerscore.queries import sql
from offerscore.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def sample_folder(name: str) -> Path:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"], name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_source_file(
    folder: Path | str, name: str, rows: list[tuple], part: int = 0
) -> None:
    """Write one Parquet part file of a source table."""
    fields = dict(field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema(
        {field: ARROW_TYPES[data_type] for field, data_type in fields.items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], schema
    )
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{part}.parquet")


class Tables:
    """A directory of source tables exposed as DuckDB views."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._connection = duckdb.connect()
        for name in SCHEMAS:
            table_path = folder / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
            )

    @classmethod
    def write(cls, folder: Path, **rows: list[tuple]) -> "Tables":
        """Write all source tables, leaving unspecified tables empty."""
        for name in SCHEMAS:
            write_source_file(folder, name, rows.get(name, []))
        return cls(folder)

    def expected(self, name: str, query: str = "SELECT * FROM result") -> pa.Table:
        """Run ``query`` in DuckDB with the named library SQL file as the ``result`` CTE."""
        return self.sql(f"WITH result AS ({sql.build_statement(name)}) {query}")

    def sql(self, query: str) -> pa.Table:
        return self._connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*[column.to_pylist() for column in columns], strict=True), key=_row_sort_key
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that two results match, ignoring row order and floating-point rounding errors."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_row_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert row == expected_row or row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row} instead of {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_uncommitted(rows: DataFrame, path: str) -> None:
    """Simulate a failed commit by writing data files without a ``_SUCCESS`` marker."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)


def list_data_files(folder: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark generates new file names on every write."""
    return set(Path(folder).rglob("*.parquet"))


class EventLog:
    """Reader for the Spark event log, which records the plan of every executed statement."""

    def __init__(self, folder: Path):
        self._folder = folder
        self.settings = {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }

    def position(self) -> int:
        return self._file().stat().st_size

    def mentions(self, terms: list[str], offset: int = 0) -> set[str]:
        """Return the search terms found in the log from byte ``offset`` onward."""
        with self._file().open("rb") as log:
            log.seek(offset)
            return {term for line in log for term in terms if term.encode() in line}

    def events(self, event_type: str, offset: int) -> list[dict]:
        """Return events of the given type from byte ``offset`` onward."""
        with self._file().open("rb") as log:
            log.seek(offset)
            prefix = f'{{"Event":"SparkListener{event_type}"'.encode()
            return [json.loads(line) for line in log if line.startswith(prefix)]

    def rows_read(self, offset: int) -> int:
        """Return the number of rows that tasks read from files since ``offset``."""
        tasks = self.events("TaskEnd", offset)
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks
        )

    def rows_shuffled(self, offset: int) -> int:
        """Return the number of shuffle records written since ``offset``."""
        task_metrics = [task["Task Metrics"] for task in self.events("TaskEnd", offset)]
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    def rows_made(self, offset: int) -> list[int]:
        """Return each operator's output row count since ``offset``."""
        output_counts = Counter()
        for task in self.events("TaskEnd", offset):
            for metric in task["Task Info"]["Accumulables"]:
                if metric["Name"] == "number of output rows":
                    output_counts[metric["ID"]] += int(metric["Update"])
        return list(output_counts.values())

    def _file(self) -> Path:
        SparkSession.active().sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return next(self._folder.glob("local-*"))


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
