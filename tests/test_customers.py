"""Tests for customer identity resolution and point-in-time attributes against hand-computed rows. All people are fictional."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.plans.accounts.networks import duplicate_accounts
from tallyhouse.plans.sales.loyalty import repeat_purchase_curve
from tallyhouse.plans.sales.revenue import weekly_revenue_by_segment
from tests.support import assert_same_rows, write_input_file


def march_date(day):
    return datetime(2024, 3, day)


def test_unicode_equivalent_names_with_same_postcode_are_duplicates(spark, tmp_path):
    def make_account(account_id, name, postcode, email=None):
        address = {"country": "ES", "postcode": postcode}
        return {
            "account_id": account_id,
            "full_name": name,
            "address": address,
            "email": email,
        }

    accounts = [
        make_account(1, "Jos\u00e9 M", "28001"),
        make_account(2, " JOSE\u0301  m", "28001", "jm@example.com"),
        make_account(3, "Someone Else", "08001", "JM@example.com"),
        make_account(4, "Jose M", "28001"),
        make_account(5, "Jos\u00e9 M", "28002"),
    ]
    duplicates_df = duplicate_accounts(
        spark, write_input_file(tmp_path, "accounts", accounts)
    )
    assert_same_rows(duplicates_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3)])


def test_uses_segment_as_of_checkout_and_separates_guests_from_unknown_accounts(
    spark, tmp_path
):
    write_input_file(
        tmp_path,
        "accounts",
        [{"account_id": 1, "segment": "business", "updated_at": march_date(7)}],
    )
    changes = [(5, "update", "student"), (7, "update", "staff"), (9, "delete", None)]
    updates = [
        {
            "update_id": day,
            "account_id": 1,
            "changed_at": march_date(day),
            "change_kind": kind,
            "segment": segment,
        }
        for day, kind, segment in changes
    ]
    write_input_file(tmp_path, "account_updates", updates + updates)
    usd_currency = {"currency": "USD"}
    write_input_file(
        tmp_path,
        "fx_rates",
        [
            usd_currency
            | {"rate_id": 1, "valid_from": march_date(1), "usd_per_unit": Decimal(1)}
        ],
    )
    purchases = [(1, 4, 1), (1, 6, 2), (1, 7, 4), (1, 10, 8), (None, 6, 16), (2, 6, 32)]
    checkouts = [
        usd_currency
        | {
            "checkout_id": usd,
            "account_id": account_id,
            "placed_at": march_date(day),
            "total_cents": 100 * usd,
        }
        for account_id, day, usd in purchases
    ]
    revenue_df = weekly_revenue_by_segment(
        spark, write_input_file(tmp_path, "checkouts", checkouts)
    )
    expected = [("account", "student", 1, 0, 2.0), ("account", "business", 1, 0, 4.0)]
    expected += [("guest", None, 1, 0, 16.0), ("unknown", None, 3, 0, 41.0)]
    assert_same_rows(revenue_df, [(date(2024, 3, 4), *row) for row in expected])


def test_only_accounts_created_since_data_start_are_new_buyers(spark, tmp_path):
    creation_times = {1: datetime(2021, 1, 1), 2: march_date(5), 3: march_date(6)}
    write_input_file(
        tmp_path,
        "accounts",
        [
            {"account_id": account_id, "created_at": created_at}
            for account_id, created_at in creation_times.items()
        ],
    )
    purchases = [(1, 4), (1, 5), (2, 6), (2, 8), (3, 7), (9, 10)]
    checkouts = [
        {
            "checkout_id": n,
            "account_id": account_id,
            "placed_at": march_date(day),
            "channel": "web",
        }
        for n, (account_id, day) in enumerate(purchases)
    ]
    curves_df = repeat_purchase_curve(
        spark, write_input_file(tmp_path, "checkouts", checkouts)
    )
    new_buyer_rows = [(True, "web", 2, 2, 1, 0.5), (True, "web", 3, 1, 0, 0.5)]
    assert_same_rows(
        curves_df,
        [*new_buyer_rows, (False, "web", 0, 2, 0, 0.0), (False, "web", 1, 1, 1, 1.0)],
    )
