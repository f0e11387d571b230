"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import reduce
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescope.cli import main
from lurescope.plans.rescoring import read_scores
from lurescope.queries.sql import with_ctes
from lurescope.rulebook import LureGroup, RuleBook
from lurescope.sources import releases
from lurescope.sources.context_store import load_context
from lurescope.sources.tables import POSTS_SCHEMA, read_parquet_stream

Record = dict[str, Any]

START = datetime(2025, 3, 4)

_GROUPS_SCHEMA = pa.schema(
    zip(LureGroup._fields, ["string", "string", "int32", "bool", "int32"], strict=True)
)


def at(seconds: float = 0, *, hours: float = 0) -> str:
    """Return the ISO 8601 timestamp at the given offset from ``START``."""
    return (START + timedelta(seconds=seconds, hours=hours)).isoformat(
        timespec="milliseconds"
    ) + "Z"


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def make_posts_df(spark: SparkSession, posts: Iterable[Mapping]) -> DataFrame:
    """Create a posts DataFrame, with ``post_id`` defaulting to a sequence starting at 1."""
    return make_df(
        spark,
        [{"post_id": post_id, **post} for post_id, post in enumerate(posts, start=1)],
        POSTS_SCHEMA,
    )


def write_data_folder(data_dir: Path, rules: RuleBook, **tables: DataFrame) -> str:
    """Write the rule book and the given tables as Parquet files in the layout the queries expect."""
    term_rows = [
        {"term": term, "list_name": name}
        for name, terms in rules.lexicon._asdict().items()
        for term in terms
    ]
    rule_tables = {
        "lexicon_terms": pa.Table.from_pylist(term_rows),
        "lure_patterns": pa.Table.from_pylist(
            [pattern._asdict() for pattern in rules.patterns]
        ),
        "lure_groups": pa.Table.from_pylist(
            [group._asdict() for group in rules.groups], _GROUPS_SCHEMA
        ),
    }
    for name, arrow_table in (
        rule_tables | {name: df.toArrow() for name, df in tables.items()}
    ).items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def records(table: DataFrame | pa.Table) -> list[Record]:
    """Collect all rows as dicts, converting timestamps to naive UTC."""

    def to_naive_utc(value: Any) -> Any:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def collect_by_key(table: DataFrame | list[Record], key: str) -> dict[Any, Record]:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = table if isinstance(table, list) else records(table)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_same_rows(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""

    def sort_rows(table: DataFrame | list[Record]) -> list[Record]:
        def sort_key(row: Record) -> tuple:
            non_floats = [
                repr(value) for value in row.values() if not isinstance(value, float)
            ]
            return non_floats, [
                value for value in row.values() if isinstance(value, float)
            ]

        return sorted(
            table if isinstance(table, list) else records(table), key=sort_key
        )

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert list(actual_row) == list(expected_row)
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                is_equal = math.isclose(
                    value, expected_row[name], rel_tol=1e-10, abs_tol=1e-11
                )
                is_equal = is_equal or (
                    math.isnan(value) and math.isnan(expected_row[name])
                )
            else:
                is_equal = value == expected_row[name]
            assert is_equal, f"{name}: {actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .treeString(True, False, 10_000, False, False)
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class SqlEngine:
    """DuckDB connection with a view per table in a data directory; ``filters`` maps tables to WHERE predicates."""

    def __init__(self, data_dir: str, **filters: str) -> None:
        self.connection = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{files}' WHERE {filters.get(path.stem, 'true')}"
            )

    def add_table(
        self, name: str, rows: Iterable[Iterable], columns: Sequence[str]
    ) -> None:
        self.connection.register(
            name,
            pa.Table.from_pylist(
                [dict(zip(columns, row, strict=True)) for row in rows]
            ),
        )

    def select(self, query: str) -> list[Record]:
        """Run a SELECT that may reference any CTE defined in ``lurescope.queries.sql``."""
        return records(self.connection.sql(with_ctes(query)).to_arrow_table())

    def rows(self, relation: str) -> list[Record]:
        return self.select(f"SELECT * FROM {relation}")


def assert_store_matches_sql(
    spark: SparkSession, store_dir: Path, engine: SqlEngine
) -> None:
    """Assert that the stored scores and context match the reference SQL results for the engine's posts."""
    context = load_context(spark, str(store_dir))
    for stored_df, from_clause in (
        (read_scores(spark, str(store_dir)), "explained"),
        (
            context.authors,
            "author_activity_stats JOIN author_risk_scores USING (author_hash, post_count)",
        ),
        (
            context.clusters,
            "narrative_cluster_stats JOIN coordinated_clusters USING (narrative_signature)",
        ),
    ):
        expected = engine.select(f"SELECT * FROM {from_clause}")
        common_cols = [
            name for name in stored_df.columns if not expected or name in expected[0]
        ]
        assert_same_rows(
            stored_df.select(*common_cols),
            [{name: row[name] for name in common_cols} for row in expected],
        )


def read_latest_release_rows(
    spark: SparkSession, store_dir: Path, table: str
) -> list[Record]:
    """Return the rows that the current release wrote to a table."""
    release = releases.Catalog(spark, str(store_dir)).in_force()
    return records(
        release.scan(
            table,
            [part for part in release.parts[table] if part.added_in == release.number],
        )
    )


def command(spark: SparkSession, *args: object) -> Any:
    """Run a CLI command and return its parsed JSON summary, or None if it prints nothing."""
    with redirect_stdout(io.StringIO()) as stdout:
        main([str(arg) for arg in args], spark)
    return json.loads(stdout.getvalue() or "null")


def submit_for_selected_tests(
    request: pytest.FixtureRequest, run_case: Callable[[str], Any]
) -> Iterator[dict[str, Future]]:
    """Run ``run_case(name)`` concurrently for each selected test using the fixture; small jobs leave most cores idle."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [
        item.callspec.params["name"]
        for item in module_tests
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_case, name) for name in names}
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def torn_writes(tables: Sequence[str]) -> Iterator[None]:
    """Inject a job failure while writing a part of any of these tables, and expect the block to raise."""
    original_write_table = releases.write_table

    def write_or_fail(df: DataFrame, folder: str, part: str) -> DataFrame:
        failing_df = df.sparkSession.sql("SELECT int(raise_error('made-up power cut'))")
        return original_write_table(
            failing_df if part.rpartition("/")[0] in tables else df, folder, part
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(releases, "write_table", write_or_fail)
        yield


@contextmanager
def lost_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output halfway through each Parquet write or Arrow collect.

    Even-numbered tasks of the final stage run first and keep their results from the original shuffle. The
    rest read a recomputed shuffle. The block fails unless at least one shuffle was recomputed.
    """
    sc = spark.sparkContext
    df_class = type(spark.range(0))
    tracker = sc._jsc.sc().env().mapOutputTracker()
    recomputed_shuffles = []
    write_parquet = DataFrameWriter.parquet
    to_arrow = df_class.toArrow

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def inject_shuffle_loss(df: DataFrame) -> DataFrame:
        def collect_partitions(partition_ids: range) -> dict:
            java_ids = sc._gateway.new_array(sc._jvm.int, len(partition_ids))
            java_ids[:] = partition_ids
            return dict(
                zip(partition_ids, java_rdd.collectPartitions(java_ids), strict=True)
            )

        existing_shuffles = get_shuffle_ids()
        java_rdd = df.select("*")._jdf.toJavaRDD()
        partition_ids = range(java_rdd.getNumPartitions())
        results = collect_partitions(partition_ids[::2])
        tracker.removeOutputsOnExecutor(sc.getConf().get("spark.executor.id"))
        results |= collect_partitions(partition_ids[1::2])
        recomputed_shuffles.extend(
            filter(
                tracker.getNumAvailableOutputs, get_shuffle_ids() - existing_shuffles
            )
        )
        partition_rdds = (
            sc._jsc.parallelize(results[partition_id], 1)
            for partition_id in partition_ids
        )
        combined_rdd = reduce(
            lambda acc, rdd: acc.union(rdd), partition_rdds, sc._jsc.emptyRDD()
        )
        return DataFrame(
            spark._jsparkSession.createDataFrame(combined_rdd, df._jdf.schema()), spark
        )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                DataFrameWriter,
                "parquet",
                lambda writer, path: write_parquet(
                    inject_shuffle_loss(writer._df).write, path
                ),
            )
            patch.setattr(
                df_class, "toArrow", lambda df: to_arrow(inject_shuffle_loss(df))
            )
            yield
    assert recomputed_shuffles, "no stage had to be run again"
