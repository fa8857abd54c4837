"""The contacts in request bodies against a plain-Python version built from the people view."""

import json
import os
from collections import Counter, defaultdict

import pytest

from tablesync.plans import contacts
from tablesync.session import read_table


def relatives(text):
    try:
        found = json.loads(text or "")
    except ValueError:
        return None
    if not isinstance(found, list):
        return None
    return [{k: r[k] for k in ("person", "type") if isinstance(r, dict) and r.get(k) is not None} for r in found]


def contact(p, executive, external_id):
    found = {
        "names": [{"givenName": p.first_name, "familyName": p.last_name, "displayName": p.full_name}],
        "emailAddresses": [{"type": "primary", "value": p.email}, {"type": "personal", "value": executive and p.personal_email}],
        "phoneNumbers": [
            {"type": "mobile", "value": p.mobile_phone, "metadata": {"primary": True}}, {"type": "Office", "value": p.office_direct_dial},
            {"type": "home", "value": executive and p.home_phone},
        ],
        "userDefined": [{"key": "work_location", "value": p.group_name}, {"key": "GUID", "value": external_id}],
    }
    for name in ("emailAddresses", "phoneNumbers"):
        found[name] = [item for item in found[name] if item["value"]]
    if p.group_name:
        found["organizations"] = [{"title": p.job_title, "department": p.group_name}]
    if executive:
        if p.dob:
            found["birthdays"] = [{"date": {"year": p.dob.year, "month": p.dob.month, "day": p.dob.day}}]
        if p.streetaddress:
            found["addresses"] = [{
                "type": "Home", "streetAddress": p.streetaddress, "city": p.city, "region": p.region, "postalCode": p.postalcode, "countryCode": p.countrycode,
            }]
        found["relations"] = relatives(p.family_info)
    return found


def plain(value):
    """Without NULL and empty members, which JSON may leave out."""
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items() if v is not None and v != []}
    return [plain(v) for v in value] if isinstance(value, list) else value


def text(person):
    person = {k: v for k, v in person.items() if k not in ("memberships", "resourceName", "etag")}
    for organization in person.get("organizations", []):
        organization.pop("name", None)
    return json.dumps(plain(person), sort_keys=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bodies_hold_every_planned_contact(spark, data_root, folder):
    root, wanted = os.path.join(data_root, folder), defaultdict(list)
    for p in read_table(spark, root, "contact_people").collect():
        for suffix, is_wanted in (("-Standard", p.active_employee), ("-Exec", p.active_employee is not None)):
            if is_wanted:
                wanted[p.id + suffix].append(text(contact(p, suffix == "-Exec", p.id + suffix)))
    plan = contacts.plan_contact_sync(spark, root).collect()
    created = Counter(body for external_id in {r.external_id for r in plan if r.action == "create"} for body in wanted[external_id])
    updates = {r.resource_name: r for r in plan if r.action == "update"}

    found, deleted, updated = Counter(), Counter(), set()
    for r in contacts.contact_request_bodies(spark, root).collect():
        body = json.loads(r.body)
        if r.action == "delete":
            deleted.update(body["resourceNames"])
            assert r.items == len(body["resourceNames"]) and r.send_order == 1
            continue
        assert set(body["readMask"].split(",")) == set(contacts.CONTACT_FIELDS) and r.items == len(body["contacts"])
        if r.action == "create":
            found.update(text(c["contactPerson"]) for c in body["contacts"])
            continue
        for name, person in body["contacts"].items():
            row = updates[name]
            assert (person["resourceName"], person.get("etag")) == (name, row.etag) and name not in updated
            # Several external ids may name one contact: any of their people will do.
            assert text(person) in wanted[next(u["value"] for u in person["userDefined"] if u["key"] == "GUID")]
            assert len(person["memberships"]) == 1
            updated.add(name)
    assert found == created and updated == set(updates)
    assert deleted == Counter(r.resource_name for r in plan if r.action == "delete")
