"""A small test table, and stores that simulate write failures and concurrent writers."""

from rosterloom import ParquetStore, schema
from rosterloom.sinks.constraints import with_audit_times
from tests.support.rosters import frame, utc

PAGES = schema.Table("pages", schema.text_columns("id", "url") | schema.AUDIT_COLUMNS)
MONDAY = utc(2026, 1, 5, 1, 2, 3, 456_789)
TUESDAY = utc(2026, 1, 6)


def pages(spark, run_time, *rows):
    return with_audit_times(frame(spark, "id url", rows), run_time)


def make_numbered_pages(spark, run_time, page_ids, url):
    return pages(spark, run_time, *((f"{page_id}", url) for page_id in page_ids))


def list_data_files(folder):
    return sorted(folder.rglob("part-*.parquet"))


class FlakyStore(ParquetStore):
    """Store that logs the order of its writes and fails on the contacts table."""

    def __init__(self, *args):
        super().__init__(*args)
        self.log = []

    def _merge(self, table, batch):
        self.log.append(("begin", table))
        if table is schema.CONTACTS:
            raise OSError("no space left")
        result = super()._merge(table, batch)
        self.log.append(("end", table))
        return result


class ConcurrentWriteStore(ParquetStore):
    """Store that runs the next of ``concurrent_writes`` just before each commit to ``table``."""

    def __init__(self, spark, root, table, *concurrent_writes, **options):
        super().__init__(spark, root, **options)
        self._contested = table.name
        self._rivals = list(concurrent_writes)

    def publish(self, table, before, after):
        if table.name == self._contested and self._rivals:
            self._rivals.pop(0)()
        return super().publish(table, before, after)
