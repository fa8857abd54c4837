"""Work locations from the HR listing, on rows made up for the test, and the contact plan over its people view."""

import datetime as dt
import os

import pytest

from tablesync.plans import contacts, locations
from tablesync.session import read_table

DAY = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def profile(name, *groups):
    return {"id": name, "job_title": {"title": f"title of {name}"}, "links": {"groups": [{"id": g, "name": "old name"} for g in groups]}}


def group(name, kind="work_location"):
    return {"id": name, "title": f"{name} now", "links": {"group_type": kind}}


@pytest.fixture(scope="module")
def pages(spark, data_root):
    schema = read_table(spark, os.path.join(data_root, "sf0.01"), "hr_pages").schema
    later = DAY + dt.timedelta(hours=1)
    return spark.createDataFrame([
        ("groups", DAY, 1, None, [group("north"), group("south"), group("closed")]),
        ("groups", later, 1, None, [group("north"), group("staff", "team"), None]),
        ("groups", later, 4, None, [group("south")]),
        ("groups", later + dt.timedelta(hours=1), 1, None, []),
        ("profiles", DAY, 1, [profile("a", "south"), profile("b", "north")], None),
        ("profiles", later, 1, [profile("a", "north"), profile("c", "closed", "staff"), None], None),
        ("profiles", later, 2, [profile("a", "north", "south", "south", "staff"), {"id": "d"}], None),
    ], schema)


def test_last_open_location_is_the_main_one(pages):
    found = sorted(tuple(r) for r in locations.listed_locations(pages).collect())
    assert found == [("a", 0, "north", "north now", False), ("a", 1, "south", "south now", False), ("a", 2, "south", "south now", True), ("b", 0, "north", "north now", True)]


def test_absent_employees_count_once_a_day(spark, pages):
    def day(n):
        return dt.date(2024, 2, n)

    requests = [("a", True, None, day(27), day(29)), ("a", True, False, day(28), day(28)), ("b", True, None, day(28), day(28)), ("b", True, True, day(1), day(2)),
                ("b", False, None, day(1), day(2)), ("b", None, None, day(1), day(2)), ("b", True, None, day(5), day(4)), ("c", True, None, day(28), day(28)), ("x", True, None, day(28), day(28))]
    table = spark.createDataFrame(requests, "guid string, approved boolean, record_deleted boolean, leave_start date, leave_end date")
    found = {(r.location_id, r.day.day): r.absent for r in locations.absences(table, locations.listed_locations(pages)).collect()}
    assert found == {("south", 27): 1, ("south", 28): 1, ("south", 29): 1, ("north", 28): 1, (None, 28): 2}


def test_contact_plan_reads_the_people_view(spark, data_root, tmp_dir):
    root = os.path.join(data_root, "sf0.01")
    people = locations.contact_people_from_hr(spark, root)
    assert people.schema.simpleString() == read_table(spark, root, "contact_people").schema.simpleString()
    people.write.parquet(f"{tmp_dir}/people")
    contacts.run_contact_sync_plan(spark, f"{tmp_dir}/people", os.path.join(root, "contact_pages.parquet"), f"{tmp_dir}/sync")
    planned = spark.read.parquet(f"{tmp_dir}/sync/plan").where("action = 'create'")
    assert not planned.isEmpty()
