"""Export history API pages as flat message files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorloom.functions.times import in_day_range
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import DATE, INT, LONG, STRING, struct
from sensorloom.settings import ALL_DAYS, DayRange
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.history import RECORD_SCHEMA, explode_page_records, parse_pages

_REQUEST_SCHEMA = struct(page_id=LONG, pull_no=INT, network_id=LONG, request_day=DATE)

EXPORT_TABLES = {
    "records": Table(
        struct(struct(page_id=LONG, record_pos=INT, pull_no=INT), RECORD_SCHEMA),
        "csv",
        folder_by=("pull_no",),
        rebalance=False,
    ),
    "exported_pages": Table(_REQUEST_SCHEMA),
    "bad_pages": Table(struct(_REQUEST_SCHEMA, http_status=INT, problem=STRING)),
}


def export_history(
    pages: DataFrame, target: str, days: DayRange = ALL_DAYS
) -> TableSet:
    """Append records from pages that have not been exported yet, as CSV partitioned by pull.

    Failed or unparseable pages are recorded in ``bad_pages`` and do not fail the export.
    """
    output = TableSet(pages.sparkSession, target, EXPORT_TABLES)
    new_pages = output.unseen(
        "exported_pages", pages.where(in_day_range("request_day", days)), ["page_id"]
    )
    is_valid = col("problem").isNull()
    with staged(parse_pages(new_pages).drop("payload")) as parsed:
        output.commit(
            append={
                "records": explode_page_records(parsed),
                "exported_pages": parsed.where(is_valid),
                "bad_pages": output.unseen(
                    "bad_pages", parsed.where(~is_valid), ["page_id"]
                ),
            }
        )
    return output
