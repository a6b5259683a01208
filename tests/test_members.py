"""Membership pages: side-loaded lookups by (type, id), gifts, e-mails."""

from __future__ import annotations

from decimal import Decimal

from gyre.operators import members as M
from tests.fixtures import frame


def _member(mid, status, user_id, tiers, entitled=500, lifetime=1200, charge="2024-05-03T00:00:00Z",
            charge_status="Paid", name="Member"):
    return {"id": mid, "type": "member",
            "attributes": {"full_name": name, "patron_status": status,
                           "currently_entitled_amount_cents": entitled, "last_charge_date": charge,
                           "last_charge_status": charge_status, "lifetime_support_cents": lifetime,
                           "pledge_relationship_start": "2021-02-03T00:00:00Z"},
            "relationships": {"user": {"data": None if user_id is None else {"id": user_id}},
                              "currently_entitled_tiers": {"data": [{"id": t} for t in tiers]}}}


def _included(kind, ident, email=None, title=None, cents=None):
    return {"id": ident, "type": kind,
            "attributes": {"email": email, "full_name": None, "title": title, "amount_cents": cents}}


def _pages(spark):
    # made-up member pages for the test
    pages = [
        {"page_id": 1, "fetched_at": "2024-06-01 00:00:00", "next_cursor": None,
         "data": [_member("m1", "active_patron", "7", ["7", "8"]),
                  _member("m2", "former_patron", "9", [], lifetime=0),
                  _member("m3", None, None, [])],
         "included": [_included("tier", "7", title="Gold", cents=500),
                      _included("user", "7", email="gold-user@example.org"),
                      _included("tier", "8", title=None),
                      _included("user", "9", email="")]},
        {"page_id": 2, "fetched_at": "2024-05-01 00:00:00", "next_cursor": None,
         "data": [_member("m1", "declined_patron", "7", [])],
         "included": []},
    ]
    return frame(spark, "member_pages", pages)


def test_member_rows_latest_page_and_typed_lookups(spark):
    rows = {r.member_id: r for r in M.member_rows(_pages(spark)).collect()}
    assert rows["m1"].patron_status == "active_patron"
    assert rows["m1"].user_email == "gold-user@example.org"
    assert rows["m1"].tier_titles == ["Gold", ""]
    assert rows["m3"].user_id is None and rows["m3"].tier_titles == []


def test_member_gifts_and_gate(spark):
    members = M.member_rows(_pages(spark))
    gifts = {r.shopify_line_item_id: r for r in M.member_gifts(members).collect()}
    assert set(gifts) == {"patreon:m1:lifetime", "patreon:m1:2024-05-03"}
    assert gifts["patreon:m1:lifetime"].amount == Decimal("12.000000")
    assert gifts["patreon:m1:2024-05-03"].shopify_order_name == "Patreon 2024-05"
    assert gifts["patreon:m1:lifetime"].campaign == "Patreon - Gold, "
    gate = {(r.patron_status, r.outcome): r.n for r in M.member_gate(members).collect()}
    assert gate == {("active_patron", "both"): 1, ("former_patron", "none"): 1, (None, "skipped"): 1}


def test_pledge_email_overrides_member_email(spark):
    pledges = frame(spark, "pledge_pages", [
        {"page_id": 3, "fetched_at": "2024-06-02 00:00:00",
         "included": [_included("user", "9", email="first@example.org"),
                      _included("user", "9", email="last@example.org"),
                      _included("tier", "7", email="tier@example.org")]},
    ])
    members = M.member_rows(_pages(spark))
    emails = {r.member_id: (r.email, r.origin)
              for r in M.member_email(members, M.pledge_emails(pledges)).collect()}
    assert emails == {"m1": ("gold-user@example.org", "member"), "m2": ("last@example.org", "pledge"),
                      "m3": (None, None)}
