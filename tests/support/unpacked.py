"""Build SQL-readable reference tables from the workbooks in a data folder."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rosterloom.sources.workbooks import UnpackedSheets, read_files
from rosterloom.statements import load_statement
from tests.support.compare import records, run_sql
from tests.support.rosters import make_raw_table


def write_folder(spark, data_dir, output_dir):
    """Link the input tables, and write ``unpacked_rows`` by ``delivery`` and ``unpacked_profiles``.

    The library's reader is used only to extract cells. The tables are built in SQL, with one
    subfolder per delivery that holds the extracted cells as its ``roster_rows``.
    """
    deliveries = {
        name: records(
            UnpackedSheets.unpack(read_files(spark, f"{data_dir}/{name}.parquet")).rows
        )
        for name in ("workbook_files", "delivery_files")
    }
    delivery_files = pq.read_table(f"{data_dir}/delivery_files.parquet").to_pylist()
    shift_by_path = {
        file["file_path"]: file["modified_at"].hour // 8 for file in delivery_files
    }
    for shift in range(3):
        rows = deliveries["delivery_files"]
        deliveries[f"shift {shift}"] = [
            row for row in rows if shift_by_path[row["file_path"]] == shift
        ]

    delivery_tables = []
    for name, rows in deliveries.items():
        _symlink_tables(data_dir, output_dir / name, "stored_*")
        pq.write_table(make_raw_table(rows), output_dir / name / "roster_rows.parquet")
        sql = f"SELECT *, '{name}' AS delivery FROM ({load_statement('digested_rows')}) WHERE is_built"
        delivery_tables.append(run_sql(output_dir / name, sql))
    _symlink_tables(data_dir, output_dir, "*")
    pq.write_table(
        pa.concat_tables(delivery_tables), output_dir / "unpacked_rows.parquet"
    )
    profiles = run_sql(output_dir / "workbook_files", load_statement("profile_table"))
    pq.write_table(profiles, output_dir / "unpacked_profiles.parquet")
    return output_dir


def _symlink_tables(data_dir, output_dir, pattern):
    output_dir.mkdir(exist_ok=True)
    for path in Path(data_dir).glob(f"{pattern}.parquet"):
        (output_dir / path.name).symlink_to(path)
