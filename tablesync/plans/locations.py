"""Work locations of employees from the landed HR listing, and what is told by them.

A listing entry links a profile with its groups of all kinds, under names that may
be out of date. The group listing says which of them are work locations and what
they are called now. Both are taken from the newest answers that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.plans.hr_feeds import listing_pages
from tablesync.plans.profiles import WORK_LOCATION_TYPE, live_profiles
from tablesync.plans.time_off import REFRESHED_TIME_OFF_SQL, refresh_time_off_table
from tablesync.session import read_table
from tablesync.sources.tables import written

#: Columns of the people view that the contact plans read.
PEOPLE_COLUMNS = [
    "id", "active_employee", "first_name", "last_name", "full_name", "email", "personal_email", "job_title", "group_name",
    "mobile_phone", "office_direct_dial", "home_phone", "dob", "streetaddress", "city", "region", "postalcode", "countrycode",
    "family_info",
]


def last_listings(pages: DataFrame) -> DataFrame:
    """Each profile's last entry in the listing (by run, page and position): ``profile_id, job_title, group_ids``."""
    entries = listing_pages(pages, "profiles").select("run_at", "page", F.posexplode("_records").alias("pos", "_p"))
    entry = F.struct(F.col("_p.job_title.title").alias("job_title"), F.col("_p.links.groups.id").alias("group_ids"))
    last = entries.where("_p.id IS NOT NULL").groupBy(F.col("_p.id").alias("profile_id")).agg(
        F.max_by(entry, F.struct("run_at", "page", "pos")).alias("_last")
    )
    return last.select("profile_id", "_last.*")


def open_locations(pages: DataFrame, group_type: str = WORK_LOCATION_TYPE) -> DataFrame:
    """``group_id, location_title`` of the groups of one type in the last run that listed any group.

    Groups missing from that run are closed. Of a group listed twice the later entry counts.
    """
    entries = listing_pages(pages, "groups").select("run_at", "page", F.posexplode("_records").alias("pos", "_g")).where("_g.id IS NOT NULL")
    newest = entries.groupBy(F.col("_g.id").alias("group_id")).agg(F.max_by(F.struct("run_at", "_g"), F.struct("run_at", "page", "pos")).alias("_last"))
    last_run = entries.agg(F.max("run_at").alias("_run"))
    listed = newest.join(F.broadcast(last_run), F.col("_last.run_at") == F.col("_run"))  # one row
    return listed.where(F.col("_last._g.links.group_type") == F.lit(group_type)).select("group_id", F.col("_last._g.title").alias("location_title"))


def listed_locations(pages: DataFrame) -> DataFrame:
    """The work locations among each profile's group links, in their order; the last one is its main location.

    Columns: ``profile_id, link_pos, group_id, location_title, is_main``. A location
    linked twice gives two rows.
    """
    links = last_listings(pages).select("profile_id", F.posexplode("group_ids").alias("link_pos", "group_id"))
    link = F.struct("link_pos", "group_id", "location_title")
    # A profile's links come from one entry, so its array is small.
    kept = links.join(open_locations(pages), "group_id").groupBy("profile_id").agg(F.array_sort(F.collect_list(link)).alias("_links"))
    rows = kept.select("profile_id", F.posexplode("_links").alias("_at", "_link"), F.size("_links").alias("_n"))
    return rows.select("profile_id", "_link.*", (F.col("_at") == F.col("_n") - 1).alias("is_main"))


def people_view(log: DataFrame, pages: DataFrame) -> DataFrame:
    """The flat people view of the contact plans: current profiles with the job title and main location last listed.

    ``family_info`` stays NULL, as neither source knows relatives. Profiles that were
    never listed keep their row.
    """
    first_name = F.coalesce(F.nullif("preferred_name", F.lit("")), "first_name")
    values = {
        "active_employee": F.when(F.col("user_status") == "active", True).when(F.col("user_status") == "inactive", False),
        "first_name": first_name, "full_name": F.concat(first_name, F.lit(" "), "last_name"),
        "group_name": F.col("location_title"), "family_info": F.lit(None).cast("string"),
        "streetaddress": F.col("home_address_1"), "city": F.col("home_city"), "region": F.col("home_state_id"),
        "postalcode": F.col("home_zip"), "countrycode": F.col("home_country_id"),
    }
    titles = last_listings(pages).select(F.col("profile_id").alias("id"), "job_title")
    main = listed_locations(pages).where("is_main").select(F.col("profile_id").alias("id"), "location_title")
    rows = live_profiles(log).join(titles, "id", "left").join(main, "id", "left")
    return rows.select(*[values.get(name, F.col(name)).alias(name) for name in PEOPLE_COLUMNS])


def absences(time_off: DataFrame, locations: DataFrame) -> DataFrame:
    """Employees on approved leave per main work location and calendar day.

    Days run from ``leave_start`` to ``leave_end``, both included. An employee with
    several requests for a day counts once; those without a location are counted
    under NULL.
    """
    valid = "approved AND NOT coalesce(record_deleted, false) AND leave_start <= leave_end"
    leave = time_off.where(valid).select("guid", "leave_start", "leave_end").distinct()
    main = locations.where("is_main").select(F.col("profile_id").alias("guid"), F.col("group_id").alias("location_id"))
    days = leave.join(main, "guid", "left").select("location_id", "guid", F.explode(F.sequence("leave_start", "leave_end")).alias("day"))
    return days.groupBy("location_id", "day").agg(F.count_distinct("guid").alias("absent"))


# ---------------------------------------------------------------------------
# Table-level entry points.


def listed_work_locations(spark: SparkSession, root: str) -> DataFrame:
    """Work locations of every listed employee, the main one marked."""
    return listed_locations(read_table(spark, root, "hr_pages"))


def contact_people_from_hr(spark: SparkSession, root: str) -> DataFrame:
    """The people view for the contact plans, written as a table that they can read."""
    return written(people_view(read_table(spark, root, "profile_log"), read_table(spark, root, "hr_pages")), "contact-people")


def absences_by_location_day(spark: SparkSession, root: str) -> DataFrame:
    """Employees on approved leave per work location and day, after the time-off refresh."""
    current = refresh_time_off_table(read_table(spark, root, "timeoff_events"), read_table(spark, root, "timeoff_stage"))
    return absences(current, listed_locations(read_table(spark, root, "hr_pages")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows.

_LISTED = """
entries AS (SELECT run_at, page, unnest(profiles) AS p, generate_subscripts(profiles, 1) AS pos FROM hr_pages WHERE endpoint = 'profiles'),
listed AS (SELECT DISTINCT ON (p.id) p.id AS profile_id, p.job_title.title AS job_title, p.links.groups AS links
           FROM entries WHERE p.id IS NOT NULL ORDER BY p.id, run_at DESC, page DESC, pos DESC),
group_entries AS (SELECT run_at, page, unnest(groups) AS g, generate_subscripts(groups, 1) AS pos FROM hr_pages WHERE endpoint = 'groups'),
open_groups AS (SELECT DISTINCT ON (g.id) g.id AS group_id, g.title AS location_title, g.links.group_type AS group_type
                FROM group_entries WHERE run_at = (SELECT max(run_at) FROM group_entries WHERE g.id IS NOT NULL) ORDER BY g.id, page DESC, pos DESC),
links AS (SELECT profile_id, unnest(links).id AS group_id, CAST(generate_subscripts(links, 1) - 1 AS INTEGER) AS link_pos FROM listed),
locations AS (SELECT profile_id, link_pos, group_id, location_title, link_pos = max(link_pos) OVER (PARTITION BY profile_id) AS is_main
              FROM links JOIN open_groups USING (group_id) WHERE group_type = 'work_location')
"""

LISTED_LOCATIONS_SQL = f"WITH {_LISTED} SELECT * FROM locations"

PEOPLE_VIEW_SQL = f"""
WITH {_LISTED},
people AS (SELECT * EXCLUDE (first_name), CASE WHEN preferred_name <> '' THEN preferred_name ELSE first_name END AS first_name
           FROM (SELECT DISTINCT ON (id) * FROM profile_log ORDER BY id, _synced DESC NULLS LAST)
           WHERE _deleted = false AND id NOT IN ('00000000-0000-4000-8000-00000000a001', '00000000-0000-4000-8000-00000000a002'))
SELECT id, CASE user_status WHEN 'active' THEN true WHEN 'inactive' THEN false END AS active_employee, first_name, last_name,
       first_name || ' ' || last_name AS full_name, email, personal_email, listed.job_title, location_title AS group_name, mobile_phone,
       office_direct_dial, home_phone, dob, home_address_1 AS streetaddress, home_city AS city, home_state_id AS region,
       home_zip AS postalcode, home_country_id AS countrycode, CAST(NULL AS VARCHAR) AS family_info
FROM people LEFT JOIN listed ON listed.profile_id = id LEFT JOIN (SELECT * FROM locations WHERE is_main) m ON m.profile_id = id
"""

ABSENCES_SQL = f"""
WITH {_LISTED},
days AS (SELECT guid, CAST(unnest(generate_series(leave_start, leave_end, INTERVAL 1 DAY)) AS DATE) AS day
         FROM ({REFRESHED_TIME_OFF_SQL}) WHERE approved AND record_deleted IS DISTINCT FROM true)
SELECT group_id AS location_id, day, count(DISTINCT guid) AS absent
FROM days LEFT JOIN (SELECT * FROM locations WHERE is_main) ON profile_id = guid GROUP BY ALL
"""
