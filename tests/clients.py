"""Client history and staging tables small enough to verify expected results by hand."""

from layerwarden.model import Table, TablePair
from tests.support import create_df, march_datetime

STAGING_SCHEMA = (
    "id bigint, name string, city string, note string, tech_load_ts timestamp_ntz, "
    "tech_job_id bigint"
)
HISTORY_SCHEMA = f"{STAGING_SCHEMA}, tech_is_deleted int"

EARLIER_LOADS = [
    (1, "Ann", "Oslo", None, march_datetime(1), 1, 0),
    (2, "Bob", "Rome", "", march_datetime(1), 1, 0),
    (3, "Иван", None, None, march_datetime(1), 1, 0),
    (4, "Dan", "Oslo", None, march_datetime(1), 1, 0),
    (5, "Eve", "Oslo", None, march_datetime(1), 1, 0),
    (2, "Bob", "Paris", "", march_datetime(5), 2, 0),
    (5, "Eve", "Oslo", None, march_datetime(5), 2, 1),
    (6, "Fay", "Bern", None, march_datetime(5), 2, 1),
]
# Bob is updated, Dan is soft-deleted, Eve is restored and Gus is inserted.
LAST_LOAD = [
    (2, "Bob", "Lyon", "", march_datetime(11), 3, 0),
    (4, "Dan", "Oslo", None, march_datetime(11), 3, 1),
    (5, "Eve", "Oslo", None, march_datetime(11), 3, 0),
    (7, "Gus", None, None, march_datetime(11), 3, 0),
]
SNAPSHOT = [
    (1, "Ann", "Oslo", None, march_datetime(11), 3),
    (2, "Bob", "Lyon", "", march_datetime(11), 3),
    (3, "Иван", None, None, march_datetime(11), 3),
    (5, "Eve", "Oslo", None, march_datetime(11), 3),
    (7, "Gus", None, None, march_datetime(11), 3),
    (7, "Gus", None, None, march_datetime(11), 3),
]


def history(spark, rows=(*EARLIER_LOADS, *LAST_LOAD)):
    return create_df(spark, HISTORY_SCHEMA, rows)


def staging(spark, rows=SNAPSHOT):
    return create_df(spark, STAGING_SCHEMA, rows)


def pair(spark, name="client"):
    max_lengths = {"name": 8, "city": 10, "note": 5}
    return TablePair(
        Table("ODS_CRM", name, history(spark), ("id", "tech_load_ts"), max_lengths),
        Table("STG_CRM", name, staging(spark), ("id",), max_lengths),
    )
