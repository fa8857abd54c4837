"""Contact directory sync: plan creates, updates and deletes from the HR people view.

Each person gets directory contacts on two lists: 'standard' for active
employees and 'executive' for everyone with a known status. A contact carries
its external id as the ``userDefined`` entry with key 'GUID', valued
``<person id>-Standard`` or ``<person id>-Exec``. The existing directory arrives
as landed listing pages linked by next-page tokens; page order decides which
contact wins when an external id is held twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions import base_key, first_non_empty
from tablesync.operators import assign_chunks, follow_chain
from tablesync.plans.profiles import live_profiles, work_locations
from tablesync.session import cut_lineage, new_work_dir, read_table, table_path

# Key of the userDefined entry holding the external id, and the list suffixes.
EXTERNAL_ID_KEY = "GUID"
STANDARD_SUFFIX = "-Standard"
EXECUTIVE_SUFFIX = "-Exec"
# Text whose presence protects a contact from deletion.
PROTECTED_TEXT = "00000000a001"
# Per-call limits of the directory's batch endpoints, and the order actions are sent in.
CHUNK_SIZES = {"update": 199, "create": 199, "delete": 500}
SEND_ORDER = {"delete": 1, "update": 2, "create": 3}
# Fields of a contact, which a request writes and reads back.
CONTACT_FIELDS = ["names", "emailAddresses", "phoneNumbers", "organizations", "memberships", "userDefined", "addresses", "birthdays", "relations"]
DEFAULT_ORGANIZATION = "Company"
# Contact group each list's contacts are members of.
LIST_LABELS = {"standard": "contactGroups/standard", "executive": "contactGroups/executive"}

REQUEST_SCHEMA = "action string, send_order int, batch_no int, items int, body string"
PLAN_COLUMNS = ["action", "external_id", "contact_type", "resource_name", "etag"]
ENTRY_ORDER = ["listing", "page_no", "pos", "_upos"]


# ---------------------------------------------------------------------------
# Existing directory


def page_order(pages: DataFrame) -> DataFrame:
    """(listing, page_token, page_no) for every page reached from a listing's first page."""
    return follow_chain(pages, ["listing"], "page_token", "nextPageToken", "page_no")


def _renamed_order(pages: DataFrame) -> DataFrame:
    return page_order(pages).select(F.col("listing").alias("_ol"), F.col("page_token").alias("_ot"), "page_no")


def page_chain(pages: DataFrame) -> DataFrame:
    """Reached pages in order with their number of contacts."""
    sizes = pages.select(
        "listing", "page_token",
        F.when(F.col("connections").isNull(), F.lit(0)).otherwise(F.size("connections")).cast("int").alias("connections"),
    ).dropDuplicates(["listing", "page_token"])
    order = _renamed_order(pages)
    cond = [F.col("_ol") == F.col("listing"), F.col("_ot").eqNullSafe(F.col("page_token"))]
    return order.join(sizes, cond, "inner").select("listing", "page_no", "page_token", "connections")


def existing_entries(pages: DataFrame) -> DataFrame:
    """One row per 'GUID' entry of a contact on a reached page, with its order.

    Columns: listing, page_no, pos (contact position in the page), _upos
    (entry position in userDefined), external_id, resource_name, etag.
    """
    order = _renamed_order(pages)
    cond = [F.col("_ol") == F.col("listing"), F.col("_ot").eqNullSafe(F.col("page_token"))]
    reached = pages.join(order, cond, "inner").select("listing", "page_no", "connections")
    contacts = reached.select("listing", "page_no", F.posexplode("connections").alias("pos", "_c"))
    entries = contacts.select(
        "listing", "page_no", F.col("pos").cast("int").alias("pos"),
        F.col("_c.resourceName").alias("resource_name"), F.col("_c.etag").alias("etag"),
        F.posexplode("_c.userDefined").alias("_upos", "_u"),
    )
    found = entries.where(F.col("_u.key") == F.lit(EXTERNAL_ID_KEY)).select(
        "listing", "page_no", "pos", "_upos", F.col("_u.value").alias("external_id"), "resource_name", "etag"
    )
    # A page that landed twice: its entries are compared, which are narrow, not the pages.
    return found.dropDuplicates(ENTRY_ORDER)


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in ENTRY_ORDER])


def first_entries(entries: DataFrame) -> DataFrame:
    """Per external id, the resource name and etag of its first entry in page order."""
    first = F.min_by(F.struct("resource_name", "etag"), _order_struct())
    return (
        entries.where(F.col("external_id").isNotNull())
        .groupBy("external_id")
        .agg(first.alias("_f"))
        .select("external_id", F.col("_f.resource_name").alias("resource_name"), F.col("_f.etag").alias("etag"))
    )


def duplicate_ids(entries: DataFrame) -> DataFrame:
    """External ids held by more than one distinct contact."""
    return (
        entries.where(F.col("external_id").isNotNull())
        .groupBy("external_id")
        .agg(F.count_distinct("resource_name").alias("contacts"))
        .where(F.col("contacts") > 1)
    )


# ---------------------------------------------------------------------------
# Desired contacts and the plan


def desired_contacts(people: DataFrame, id_col: str = "id", active: Column | None = None) -> DataFrame:
    """Contacts each person should have: active gives standard and executive, inactive executive only.

    NULL status gives none; repeated people repeat their contacts. Keeps all
    input columns and adds external_id and contact_type.
    """
    flag = F.col("active_employee") if active is None else active
    standard = F.struct(F.lit(STANDARD_SUFFIX).alias("suffix"), F.lit("standard").alias("contact_type"))
    executive = F.struct(F.lit(EXECUTIVE_SUFFIX).alias("suffix"), F.lit("executive").alias("contact_type"))
    kinds = F.when(flag, F.array(standard, executive)).when(~flag, F.array(executive))
    exploded = people.withColumn("_kind", F.explode(kinds))
    return exploded.withColumn("external_id", F.concat(F.col(id_col), F.col("_kind.suffix"))).withColumn(
        "contact_type", F.col("_kind.contact_type")
    ).drop("_kind")


def stale_entries(
    entries: DataFrame, inactive_ids: DataFrame, protected: str = PROTECTED_TEXT
) -> DataFrame:
    """Standard contacts of inactive people: (resource_name, base_id), once per resource.

    Every '-Standard' is removed from the external id; the rest must be the id
    of an inactive person and must not contain the protected text. The base id
    comes from the resource's first qualifying entry.
    """
    candidates = entries.where(F.col("external_id").contains(STANDARD_SUFFIX)).withColumn(
        "base_id", base_key("external_id", STANDARD_SUFFIX)
    ).where(~F.col("base_id").contains(protected))
    ids = inactive_ids.select(F.col("id").alias("base_id"))
    qualifying = candidates.join(ids, on="base_id", how="left_semi")
    return qualifying.groupBy("resource_name").agg(F.min_by("base_id", _order_struct()).alias("base_id"))


def plan_sync(desired: DataFrame, entries: DataFrame, inactive_ids: DataFrame, protected: str = PROTECTED_TEXT) -> DataFrame:
    """The change plan: 'update', 'create' and 'delete' rows.

    A desired contact whose external id exists is an update of that id's first
    entry (one row per resource name); otherwise a create (one row each).
    Deletes come from :func:`stale_entries`.
    """
    first = first_entries(entries).withColumn("_known", F.lit(True))
    planned = desired.select("external_id", "contact_type").join(first, on="external_id", how="left")
    updates = planned.where("_known").groupBy("resource_name").agg(F.min(F.struct("external_id", "contact_type", "etag")).alias("_u")).select(
        F.lit("update").alias("action"), "_u.external_id", "_u.contact_type", "resource_name", "_u.etag"
    )
    creates = planned.where(F.col("_known").isNull()).select(
        F.lit("create").alias("action"), "external_id", "contact_type",
        F.lit(None).cast("string").alias("resource_name"), F.lit(None).cast("string").alias("etag"),
    )
    deletes = stale_entries(entries, inactive_ids, protected).select(
        F.lit("delete").alias("action"), F.lit(None).cast("string").alias("external_id"),
        F.lit(None).cast("string").alias("contact_type"), "resource_name", F.lit(None).cast("string").alias("etag"),
    )
    return updates.unionByName(creates).unionByName(deletes).select(*PLAN_COLUMNS)


def plan_summary(plan: DataFrame) -> DataFrame:
    """Planned changes per action; actions without rows do not appear."""
    return plan.groupBy("action").agg(F.count(F.lit(1)).alias("contacts"))


def chunk_plan(plan: DataFrame, sizes: dict[str, int] = CHUNK_SIZES) -> DataFrame:
    """Plan rows with their request chunk (``batch_no``) and ``send_order``."""
    chunked = assign_chunks(plan, "action", sizes, "batch_no")
    order = F.create_map(*[x for a, n in SEND_ORDER.items() for x in (F.lit(a), F.lit(n))])
    return chunked.withColumn("send_order", order[F.col("action")].cast("int"))


def outbox(chunked: DataFrame) -> DataFrame:
    """One row per request chunk: action, send order, chunk number, items."""
    return chunked.groupBy("action", "send_order", "batch_no").agg(F.count(F.lit(1)).cast("int").alias("items"))


# ---------------------------------------------------------------------------
# Contact bodies (flat HR people view)


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _items(*pairs: tuple[Column, Column]) -> Column:
    """Array of the items whose condition holds; NULL when none does."""
    arr = F.array_compact(F.array(*[F.when(cond, item) for cond, item in pairs]))
    return F.when(F.size(arr) > 0, arr)


PHONES = "array<struct<value:string,type:string,metadata:struct<primary:boolean>>>"


def _phone(column: str, kind: str, primary: bool = False) -> Column:
    """One phone number of a contact; JSON text leaves out the mark of those that are not the primary one."""
    mark = F.struct(F.lit(True).alias("primary")) if primary else F.lit(None).cast("struct<primary:boolean>")
    return F.struct(F.col(column).alias("value"), F.lit(kind).alias("type"), mark.alias("metadata"))


def relations(family_info: Column) -> Column:
    """Array of {person, type} from family-information JSON; NULL unless a JSON array."""
    v = F.try_parse_json(family_info)
    is_array = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    elems = F.try_variant_get(v, "$", "array<variant>")
    parsed = F.transform(
        elems,
        lambda e: F.struct(
            F.try_variant_get(e, "$.person", "string").alias("person"),
            F.try_variant_get(e, "$.type", "string").alias("type"),
        ),
    )
    return F.when(is_array, parsed)


def family_rows(people: DataFrame) -> DataFrame:
    """One row per family-information element: id, pos, person, type."""
    return people.select("id", F.posexplode(relations(F.col("family_info"))).alias("pos", "_r")).select(
        "id", F.col("pos").cast("int").alias("pos"), F.col("_r.person").alias("person"), F.col("_r.type").alias("type")
    )


def contact_body(organization: str = DEFAULT_ORGANIZATION) -> Column:
    """Nested directory contact for a desired contact row of the flat people view."""
    executive = F.col("contact_type") == F.lit("executive")
    label = F.when(executive, F.lit(LIST_LABELS["executive"])).otherwise(F.lit(LIST_LABELS["standard"]))
    has_group = _non_empty(F.col("group_name"))
    phones = F.coalesce(
        _items(
            (_non_empty(F.col("mobile_phone")), _phone("mobile_phone", "mobile", primary=True)),
            (_non_empty(F.col("office_direct_dial")), _phone("office_direct_dial", "Office")),
            (executive & _non_empty(F.col("home_phone")), _phone("home_phone", "home")),
        ),
        F.array().cast(PHONES),
    )
    emails = _items(
        (_non_empty(F.col("email")), F.struct(F.col("email").alias("value"), F.lit("primary").alias("type"))),
        (executive & _non_empty(F.col("personal_email")), F.struct(F.col("personal_email").alias("value"), F.lit("personal").alias("type"))),
    )
    address = F.struct(
        F.col("streetaddress").alias("streetAddress"), F.col("city"), F.col("region"),
        F.col("postalcode").alias("postalCode"), F.col("countrycode").alias("countryCode"), F.lit("Home").alias("type"),
    )
    birthday = F.struct(
        F.struct(F.year("dob").alias("year"), F.month("dob").alias("month"), F.dayofmonth("dob").alias("day")).alias("date")
    )
    return F.struct(
        F.array(F.struct(
            F.col("first_name").alias("givenName"), F.col("last_name").alias("familyName"),
            F.col("full_name").alias("displayName"),
        )).alias("names"),
        emails.alias("emailAddresses"),
        F.when(has_group, F.array(F.struct(
            F.lit(organization).alias("name"), F.col("job_title").alias("title"), F.col("group_name").alias("department"),
        ))).alias("organizations"),
        phones.alias("phoneNumbers"),
        F.array(F.struct(F.struct(label.alias("contactGroupResourceName")).alias("contactGroupMembership"))).alias("memberships"),
        F.array(
            F.struct(F.lit("work_location").alias("key"), F.col("group_name").alias("value")),
            F.struct(F.lit(EXTERNAL_ID_KEY).alias("key"), F.col("external_id").alias("value")),
        ).alias("userDefined"),
        F.when(executive & _non_empty(F.col("streetaddress")), F.array(address)).alias("addresses"),
        F.when(executive & F.col("dob").isNotNull(), F.array(birthday)).alias("birthdays"),
        F.when(executive, relations(F.col("family_info"))).alias("relations"),
    )


def bodies(people: DataFrame, organization: str = DEFAULT_ORGANIZATION) -> DataFrame:
    """Every desired contact with its nested body and the body as JSON text."""
    desired = desired_contacts(people)
    return desired.select(
        "id", "external_id", "contact_type", contact_body(organization).alias("person")
    ).withColumn("body", F.to_json("person"))


def request_bodies(chunked: DataFrame, contact_bodies: DataFrame) -> DataFrame:
    """One JSON request body per chunk, with the chunk's ``items``.

    Creates list ``contactPerson`` bodies, updates map resource names to bodies (with
    resource name and etag), deletes list resource names. Creates and updates name the
    contact's fields in masks. Each chunk is at most one request's worth of rows. A
    person in several groups has several rows under one external id; the plan's rows
    for that id take them in turn.
    """
    same_id = Window.partitionBy("external_id")
    person = contact_bodies.select(
        "external_id", "person", (F.row_number().over(same_id.orderBy(F.to_json("person"))) - 1).alias("_turn"),
        F.count(F.lit(1)).over(same_id).alias("_turns"),
    )
    turns = person.select("external_id", "_turns").distinct()
    order = F.row_number().over(Window.partitionBy("external_id", "resource_name").orderBy("batch_no")) - 1
    rows = chunked.join(turns, on="external_id", how="left").withColumn("_turn", F.pmod(order, F.coalesce("_turns", F.lit(1))))
    rows = rows.drop("_turns").join(person.drop("_turns"), on=["external_id", "_turn"], how="left")
    known = F.col("person").withField("resourceName", F.col("resource_name")).withField("etag", F.col("etag"))
    update = F.when((F.col("action") == "update") & F.col("resource_name").isNotNull(), F.struct("resource_name", known))
    grouped = rows.groupBy("action", "send_order", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.collect_list(F.when(F.col("action") == "create", F.struct(F.col("person").alias("contactPerson")))).alias("_creates"),
        F.map_from_entries(F.collect_list(update)).alias("_updates"),
        F.collect_list("resource_name").alias("_names"),
    )
    mask = F.lit(",".join(CONTACT_FIELDS))
    body = (
        F.when(F.col("action") == "create", F.to_json(F.struct(F.col("_creates").alias("contacts"), mask.alias("readMask"))))
        .when(F.col("action") == "update", F.to_json(F.struct(
            F.col("_updates").alias("contacts"), mask.alias("updateMask"), mask.alias("readMask"),
        )))
        .otherwise(F.to_json(F.struct(F.col("_names").alias("resourceNames"))))
    )
    return grouped.select("action", "send_order", "batch_no", "items", body.alias("body"))


# ---------------------------------------------------------------------------
# Table-level entry points (flat people view).


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contact_people")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return existing_entries(read_table(spark, root, "contact_pages"))


def _inactive(people: DataFrame) -> DataFrame:
    return people.where(F.col("active_employee") == F.lit(False)).select("id")


def plan_contact_sync(spark: SparkSession, root: str) -> DataFrame:
    """Directory creates, updates and deletes from the flat HR people view, written before any request is."""
    work = new_work_dir(spark, "contact-sync")
    run_contact_sync_plan(spark, table_path(root, "contact_people"), table_path(root, "contact_pages"), work)
    return spark.read.parquet(f"{work}/plan")


def contact_plan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Planned changes per action."""
    people = _people(spark, root)
    return plan_summary(plan_sync(desired_contacts(people), _entries(spark, root), _inactive(people)))


def contact_request_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Request chunks of the plan within the per-call limits, each with its request body written."""
    work = new_work_dir(spark, "contact-sync")
    return run_contact_sync_plan(spark, table_path(root, "contact_people"), table_path(root, "contact_pages"), work)


def contact_request_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The JSON request body of every chunk, as written for sending."""
    work = new_work_dir(spark, "contact-sync")
    run_contact_sync_plan(spark, table_path(root, "contact_people"), table_path(root, "contact_pages"), work)
    return spark.read.schema(REQUEST_SCHEMA).json(f"{work}/requests")


def existing_contact_ids(spark: SparkSession, root: str) -> DataFrame:
    """External id, resource name and etag of every directory contact carrying one."""
    return _entries(spark, root).drop("_upos")


def stale_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Standard contacts of inactive people, except protected ids."""
    return stale_entries(_entries(spark, root), _inactive(_people(spark, root)))


def duplicate_external_ids(spark: SparkSession, root: str) -> DataFrame:
    """External ids held by more than one contact."""
    return duplicate_ids(_entries(spark, root))


def family_relations(spark: SparkSession, root: str) -> DataFrame:
    """Relation rows parsed from each person's family information."""
    return family_rows(_people(spark, root))


def contact_page_chain(spark: SparkSession, root: str) -> DataFrame:
    """Page sequence of each contact listing."""
    return page_chain(read_table(spark, root, "contact_pages"))


def contact_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Nested directory contact of every desired contact."""
    return bodies(_people(spark, root))


# ---------------------------------------------------------------------------
# Nested variant: current HR profiles with their group links.


def profile_people(profile_log: DataFrame, group_log: DataFrame) -> DataFrame:
    """People from current profiles: status from ``user_status``, main work location from group links."""
    profiles = live_profiles(profile_log)
    main = work_locations(profiles, group_log).where(F.col("is_main")).select(
        F.col("profile_id").alias("id"), F.col("location_title").alias("work_location")
    )
    status = F.when(F.col("user_status") == "active", F.lit(True)).when(F.col("user_status") == "inactive", F.lit(False))
    return profiles.select(
        "id",
        status.alias("active_employee"),
        first_non_empty("preferred_name", "first_name").alias("given_name"),
        "last_name",
        "email",
    ).join(main, on="id", how="left")


def plan_contact_sync_nested(spark: SparkSession, root: str) -> DataFrame:
    """Directory creates, updates and deletes from nested HR profiles."""
    people = profile_people(read_table(spark, root, "profile_log"), read_table(spark, root, "group_log"))
    return plan_sync(desired_contacts(people), _entries(spark, root), _inactive(people))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered by name; the tests
# run each statement beside its query and compare the rows. The page walk is a
# recursive CTE here.

_ENTRIES_CTES = """
WITH RECURSIVE pages AS (SELECT DISTINCT ON (listing, page_token) * FROM contact_pages),
chain(listing, page_token, next_token, page_no, visited) AS (
  SELECT listing, page_token, nextPageToken, 1, CAST([] AS VARCHAR[]) FROM pages WHERE page_token IS NULL
  UNION ALL
  SELECT p.listing, p.page_token, p.nextPageToken, c.page_no + 1, list_append(c.visited, p.page_token)
  FROM chain c JOIN pages p ON p.listing = c.listing AND p.page_token = c.next_token
  WHERE NOT list_contains(c.visited, p.page_token)),
conns AS (
  SELECT c.listing, c.page_no, generate_subscripts(p.connections, 1) - 1 AS pos, unnest(p.connections) AS conn
  FROM chain c JOIN pages p ON p.listing = c.listing AND p.page_token IS NOT DISTINCT FROM c.page_token),
ents AS (
  SELECT listing, page_no, pos, generate_subscripts(conn.userDefined, 1) - 1 AS upos, unnest(conn.userDefined) AS u,
         conn.resourceName AS resource_name, conn.etag AS etag
  FROM conns),
entries AS (
  SELECT listing, page_no, pos, upos, u.value AS external_id, resource_name, etag FROM ents WHERE u.key = 'GUID'),
first_entry AS (
  SELECT external_id, resource_name, etag FROM (
    SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY listing, page_no, pos, upos) AS rn
    FROM entries WHERE external_id IS NOT NULL) WHERE rn = 1),
stale AS (
  SELECT resource_name, base_id FROM (
    SELECT resource_name, replace(external_id, '-Standard', '') AS base_id,
           row_number() OVER (PARTITION BY resource_name ORDER BY listing, page_no, pos, upos) AS rn
    FROM entries
    WHERE contains(external_id, '-Standard')
      AND NOT contains(replace(external_id, '-Standard', ''), '00000000a001')
      AND replace(external_id, '-Standard', '') IN (SELECT id FROM contact_people WHERE active_employee = false))
  WHERE rn = 1),
desired AS (
  SELECT id || '-Standard' AS external_id, 'standard' AS contact_type FROM contact_people WHERE active_employee
  UNION ALL
  SELECT id || '-Exec', 'executive' FROM contact_people WHERE active_employee IS NOT NULL),
plan AS (
  SELECT 'update' AS action, external_id, contact_type, resource_name, etag FROM (
    SELECT d.external_id, d.contact_type, f.resource_name, f.etag,
           row_number() OVER (PARTITION BY f.resource_name ORDER BY d.external_id, d.contact_type, f.etag) AS rn
    FROM desired d JOIN first_entry f ON d.external_id = f.external_id) WHERE rn = 1
  UNION ALL
  SELECT 'create', external_id, contact_type, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM desired d
  WHERE NOT EXISTS (SELECT 1 FROM first_entry f WHERE f.external_id = d.external_id)
  UNION ALL
  SELECT 'delete', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), resource_name, CAST(NULL AS VARCHAR) FROM stale)
"""

EXISTING_ENTRIES_SQL = _ENTRIES_CTES + """
SELECT listing, CAST(page_no AS INTEGER) AS page_no, CAST(pos AS INTEGER) AS pos, external_id, resource_name, etag
FROM entries
"""

PAGE_CHAIN_SQL = _ENTRIES_CTES + """
SELECT c.listing, CAST(c.page_no AS INTEGER) AS page_no, c.page_token,
       CAST(coalesce(len(p.connections), 0) AS INTEGER) AS connections
FROM chain c JOIN pages p ON p.listing = c.listing AND p.page_token IS NOT DISTINCT FROM c.page_token
"""

CONTACT_PLAN_SQL = _ENTRIES_CTES + "SELECT * FROM plan"

PLAN_SUMMARY_SQL = _ENTRIES_CTES + "SELECT action, count(*) AS contacts FROM plan GROUP BY action"

STALE_CONTACTS_SQL = _ENTRIES_CTES + "SELECT resource_name, base_id FROM stale"

DUPLICATE_EXTERNAL_IDS_SQL = _ENTRIES_CTES + """
SELECT external_id, count(DISTINCT resource_name) AS contacts FROM entries
WHERE external_id IS NOT NULL GROUP BY external_id HAVING count(DISTINCT resource_name) > 1
"""

FAMILY_RELATIONS_SQL = """
SELECT id, CAST(i AS INTEGER) AS pos,
       json_extract_string(family_info, '$[' || i || '].person') AS person,
       json_extract_string(family_info, '$[' || i || '].type') AS type
FROM contact_people,
     range(CASE WHEN json_valid(family_info) AND json_type(family_info) = 'ARRAY'
                THEN CAST(json_array_length(family_info) AS BIGINT) ELSE 0 END) AS t(i)
"""


# ---------------------------------------------------------------------------
# Runs


def run_contact_sync_plan(spark: SparkSession, people_path: str, pages_path: str, out_root: str) -> DataFrame:
    """Write the plan, then one request body per chunk in sending order (deletes, updates, creates).

    Returns the outbox (one row per chunk). Sending reads the bodies in
    ``send_order`` and ``batch_no`` order.
    """
    from tablesync.sources.files import write_json
    from tablesync.sources.tables import overwrite_table

    people = spark.read.parquet(people_path)
    # Used three times below.
    entries = cut_lineage(existing_entries(spark.read.parquet(pages_path)))
    plan = plan_sync(desired_contacts(people), entries, _inactive(people))
    root = out_root.rstrip("/")
    overwrite_table(plan, f"{root}/plan")
    chunked = chunk_plan(spark.read.parquet(f"{root}/plan"))
    write_json(request_bodies(chunked, bodies(people)).orderBy("send_order", "batch_no"), f"{root}/requests")
    return outbox(chunked)


def nested_contact_body(organization: str = DEFAULT_ORGANIZATION) -> Column:
    """Nested directory contact for a desired contact built from a current HR profile.

    Given name is the preferred name, else the first name; the organization
    always carries the job title and the main work location, which is the last
    of those that the contact lists; the mobile phone
    is listed for active people even when empty; executive contacts add home
    phone, birthday, personal email, the home address and the emergency contact
    as a relation when one is named.
    """
    executive = F.col("contact_type") == F.lit("executive")
    label = F.when(executive, F.lit(LIST_LABELS["executive"])).otherwise(F.lit(LIST_LABELS["standard"]))
    given = first_non_empty("preferred_name", "first_name")
    phones = F.coalesce(
        _items(
            (F.col("active_employee"), _phone("mobile_phone", "mobile", primary=True)),
            (_non_empty(F.col("office_direct_dial")), _phone("office_direct_dial", "Office")),
            (executive & _non_empty(F.col("home_phone")), _phone("home_phone", "home")),
        ),
        F.array().cast(PHONES),
    )
    emails = _items(
        (F.lit(True), F.struct(F.col("email").alias("value"), F.lit("primary").alias("type"))),
        (executive & _non_empty(F.col("personal_email")), F.struct(F.col("personal_email").alias("value"), F.lit("personal").alias("type"))),
    )
    address = F.struct(
        F.concat_ws(" ", "home_address_1", "home_address_2").alias("streetAddress"), F.col("home_city").alias("city"),
        F.col("home_state_id").alias("region"), F.col("home_zip").alias("postalCode"),
        F.col("home_country_id").alias("countryCode"), F.lit("Home").alias("type"),
    )
    birthday = F.struct(
        F.struct(F.year("dob").alias("year"), F.month("dob").alias("month"), F.dayofmonth("dob").alias("day")).alias("date")
    )
    relation = F.struct(F.col("emergency_contact").alias("person"), F.col("emergency_contact_relationship").alias("type"))
    return F.struct(
        F.array(F.struct(
            given.alias("givenName"), F.col("last_name").alias("familyName"),
            F.concat_ws(" ", given, F.col("last_name")).alias("displayName"),
        )).alias("names"),
        emails.alias("emailAddresses"),
        F.array(F.struct(
            F.lit(organization).alias("name"), F.col("job_title").alias("title"), F.try_element_at("work_locations", F.lit(-1)).alias("location"),
        )).alias("organizations"),
        phones.alias("phoneNumbers"),
        F.array(F.struct(F.struct(label.alias("contactGroupResourceName")).alias("contactGroupMembership"))).alias("memberships"),
        F.concat(
            F.coalesce(
                F.transform("work_locations", lambda title: F.struct(F.lit("Work Location").alias("key"), title.alias("value"))),
                F.array().cast("array<struct<key:string,value:string>>"),
            ),
            F.array(F.struct(F.lit(EXTERNAL_ID_KEY).alias("key"), F.col("external_id").alias("value"))),
        ).alias("userDefined"),
        F.when(executive, F.array(address)).alias("addresses"),
        F.when(executive & F.col("dob").isNotNull(), F.array(birthday)).alias("birthdays"),
        F.when(executive & _non_empty(F.col("emergency_contact")), F.array(relation)).alias("relations"),
    )


def nested_bodies(profile_log: DataFrame, group_log: DataFrame, organization: str = DEFAULT_ORGANIZATION) -> DataFrame:
    """Every desired contact of the current HR profiles with its nested body."""
    profiles = live_profiles(profile_log)
    in_order = F.array_sort(F.collect_list(F.when(F.col("location_title").isNotNull(), F.struct("link_pos", "location_title"))))
    places = work_locations(profiles, group_log).groupBy(F.col("profile_id").alias("id")).agg(
        in_order.getField("location_title").alias("work_locations")
    )
    status = F.when(F.col("user_status") == "active", F.lit(True)).when(F.col("user_status") == "inactive", F.lit(False))
    people = profiles.withColumn("active_employee", status).join(places, on="id", how="left")
    people = people.withColumn("job_title", F.get_json_object("team_positions", "$[0].title"))
    desired = desired_contacts(people)
    return desired.select("id", "external_id", "contact_type", nested_contact_body(organization).alias("person")).withColumn(
        "body", F.to_json("person")
    )


def contact_bodies_nested(spark: SparkSession, root: str) -> DataFrame:
    """Nested directory contact of every desired contact of the current HR profiles."""
    return nested_bodies(read_table(spark, root, "profile_log"), read_table(spark, root, "group_log"))
