"""Read roster workbooks in parallel, with each task processing one file at a time."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    map_filter,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterloom import files
from rosterloom.operators.skew import hint_hash_join, lookup
from rosterloom.schema import CELL_NAMES, POSITION_COLUMNS, RAW_CELLS
from rosterloom.sources import folders, xlsx
from rosterloom.workspace import materialize, materialize_with_metrics

# Pickle these modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(folders)
cloudpickle.register_pickle_by_value(xlsx)

# Cell values read as null, matching those that pandas readers treat as missing.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FILES_SCHEMA = "file_path string, file_bytes binary"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_path`` and ``file_bytes`` of each input file.

    ``path`` is a folder of workbooks or a ``.parquet`` table of packed workbooks. Prefer the packed
    format for millions of small files, since it avoids listing and opening each one.
    """
    if path.rstrip("/").endswith(".parquet"):
        return repartition_across_cores(
            spark.read.schema(_FILES_SCHEMA).parquet(files.literal(path))
        )
    return read_folder(spark, path)


def repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition by file path if there are fewer input files than cores.

    Spark sizes scan tasks by bytes, which leaves cores idle when the input is zipped XML.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if len(files_df.inputFiles()) >= num_cores:
        return files_df
    return files_df.repartition(num_cores, "file_path")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file directly under ``folder``, without filtering by name."""
    list_files = partial(folders.list_files, files.qualify_path(spark, folder))
    paths_df = spark.range(0, 1, 1, 1).mapInArrow(
        list_files, from_arrow_schema(folders.NAMES_SCHEMA)
    )
    return fetch_files(paths_df, folder)


def fetch_files(
    paths_df: DataFrame, folder: str, reader: folders.Reader = folders.read_patiently
) -> DataFrame:
    """Fetch ``file_bytes`` for each ``file_path`` in a folder, setting ``read_error`` on failure."""
    spark = paths_df.sparkSession
    fetch = partial(folders.fetch_files, files.qualify_path(spark, folder), reader)
    repartitioned_df = paths_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return repartitioned_df.select("file_path").mapInArrow(
        fetch, from_arrow_schema(folders.FILES_SCHEMA)
    )


@dataclass(frozen=True)
class UnpackedSheets:
    """Records parsed from the first sheet of each workbook."""

    records: DataFrame

    @classmethod
    def unpack(
        cls, files_df: DataFrame, held_string_bytes: int = xlsx.MAX_CACHED_STRING_BYTES
    ) -> UnpackedSheets:
        """Parse each file once and materialize the result, since parsing dominates the cost.

        A corrupt file yields no rows, even if it was partially parsed. ``held_string_bytes`` limits
        each task's shared string cache; it affects the query plan but not the result.
        """
        unpack = partial(xlsx.unpack_files, held_string_bytes=held_string_bytes)
        records_df = files_df.mapInArrow(unpack, from_arrow_schema(xlsx.RECORD_SCHEMA))
        is_partial_failure = col("error").isNotNull() & (col("earlier_records") > 0)
        records_df, metrics = materialize_with_metrics(
            _flag_non_empty_rows(_expand_cells_to_columns(records_df)),
            damaged_files=count_if(is_partial_failure),
            loose_strings=count("string"),
        )
        if corrupt_count := metrics["damaged_files"]:
            corrupt_files_df = hint_hash_join(
                records_df.where(is_partial_failure).select("file_path"), corrupt_count
            )
            valid_df = records_df.join(corrupt_files_df, "file_path", "left_anti")
            records_df = valid_df.unionByName(records_df.where(is_partial_failure))
        if metrics["loose_strings"]:
            records_df = materialize(
                _flag_non_empty_rows(_resolve_shared_strings(records_df))
            )
        return cls(records_df)

    @property
    def rows(self) -> DataFrame:
        """The position and 23 known cells of each row where at least one of those cells is non-null."""
        return self.records.where("filled").select(*POSITION_COLUMNS, *RAW_CELLS)

    @property
    def typed_cells(self) -> DataFrame:
        """Cells in known columns that are not plain text or numbers, with their parsed text."""
        cells_df = self.records.select(*POSITION_COLUMNS, inline("typed_cells"))
        text = when(~col("text").isin(*NULL_MARKERS), col("text"))
        return (
            cells_df.where(col("header").isin(*CELL_NAMES))
            .replace(CELL_NAMES, subset="header")
            .select(*POSITION_COLUMNS, "header", "kind", text)
            .toDF(*POSITION_COLUMNS, "column_name", "cell_kind", "cell_text")
        )

    @property
    def layouts(self) -> DataFrame:
        """Each file's ``headers`` and ``sheet_count``, or the ``error`` that made it unreadable.

        ``byte_count`` and ``content_hash`` are null only if the file's bytes could not be fetched.
        """
        columns = [
            "file_path",
            "headers",
            "sheet_count",
            "byte_count",
            "content_hash",
            "error",
        ]
        return self.records.where(col("row_no") == 0).select(*columns)

    @property
    def unreadable(self) -> DataFrame:
        """The ``file_path`` and failure ``reason`` of each file that is not a readable workbook."""
        failed_df = self.layouts.dropna(subset="error")
        return failed_df.select("file_path", col("error").alias("reason"))


def _expand_cells_to_columns(records_df: DataFrame) -> DataFrame:
    non_null_cells = map_filter("cells", lambda _, text: ~text.isin(*NULL_MARKERS))
    cell_columns = {name: col("cells")[header] for header, name in CELL_NAMES.items()}
    return (
        records_df.withColumn("cells", non_null_cells)
        .withColumns(cell_columns)
        .drop("cells")
    )


def _flag_non_empty_rows(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("filled", coalesce(*RAW_CELLS).isNotNull())


def _resolve_shared_strings(records_df: DataFrame) -> DataFrame:
    """Join uncached shared strings back to the cells that reference them."""
    is_shared_string = col("string").isNotNull()
    strings_df = records_df.where(is_shared_string).select("file_path", "string.*")
    references_df = records_df.select(
        *POSITION_COLUMNS, explode("string_numbers").alias("header", "number")
    )
    typed_cell = when(col("kind").isNotNull(), struct("header", "kind", "text"))
    row_cells_df = (
        lookup(references_df, strings_df, ["file_path", "number"])
        .groupBy(*POSITION_COLUMNS)
        .agg(
            map_from_entries(collect_list(struct("header", "text"))).alias("cells"),
            collect_list(typed_cell).alias("typed_cells"),
        )
    )
    resolved_df = _expand_cells_to_columns(row_cells_df).select(
        *POSITION_COLUMNS, struct("*").alias("found")
    )
    all_typed_cells = flatten(array_compact(array("typed_cells", "found.typed_cells")))
    return (
        records_df.where(~is_shared_string)
        .join(resolved_df, list(POSITION_COLUMNS), "left")
        .withColumns({name: coalesce(name, f"found.{name}") for name in RAW_CELLS})
        .withColumn("typed_cells", all_typed_cells)
        .drop("found")
    )
