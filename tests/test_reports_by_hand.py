"""Test the business reports against hand-calculated results for a small synthetic dataset."""

from datetime import date

import pytest

from martwright.cli import discover_queries
from tests.support import assert_same_rows, write_tables

# (order ID, customer, purchase date, [(product, price, freight) per item]). The last purchase counted is on 2018-06-30.
ORDERS = [
    ("o1", "ana", "2017-06-10", [("tea", 90.0, 10.0)]),
    ("o2", "ana", "2018-06-30", [("pan", 180.0, 20.0)]),
    ("o3", "bo", "2017-05-27", [("tea", 15.0, 5.0)]),
    ("o4", "bo", "2017-05-27", [("tea", 25.0, 5.0)]),
    ("o5", "cy", "2017-05-26", [("pan", 240.0, 10.0)]),
    ("o6", "di", "2018-06-29", [("pan", 140.0, 10.0), ("pan", 140.0, 10.0)]),
    ("o7", "ed", "2018-06-29", [("tea", 45.0, 5.0), ("tea", None, 3.0)]),
    ("o8", "flo", "2018-04-02", [("unlisted", 20.0, 0.0)]),
    ("o9", "gus", "2017-05-26", [("tea", 250.0, 0.0)]),
    ("late", "ana", "2019-01-05", [("tea", 7.0, 0.0)]),
]
UNMATCHED_ITEMS = [
    (" o1", 2, "tea", "s", None, 1.0, 0.0),
    ("nowhere", 1, "tea", "s", None, 2.0, 0.0),
    ("o1", 3, None, "s", None, 4.0, 0.0),
]
PAYMENTS = [
    ("o6", 1, "voucher", 1, 100.0),
    ("o6 ", 2, "voucher", 4, 50.0),
    ("o6", 3, "boleto", 1, 150.0),
]
PAN_CATEGORIES = ("cozinha", "jardim")

EXPECTED = {
    "rfm_metrics": [
        ("ana", date(2018, 6, 30), 1, 2, 300),
        ("bo", date(2017, 5, 27), 400, 2, 50),
        ("cy", date(2017, 5, 26), 401, 1, 250),
        ("di", date(2018, 6, 29), 2, 1, 300),
        ("ed", date(2018, 6, 29), 2, 1, 50),
        ("flo", date(2018, 4, 2), 90, 1, 40),
        ("gus", date(2017, 5, 26), 401, 1, 250),
    ],
    # The quintile boundaries are 2, 2, 400 and 401 days; 1, 1, 1 and 2 orders; and 50, 50, 250 and 300 in spend.
    "rfm_segments": [
        ("ana", 1, 2, 300, 5, 4, 4, "Champions"),
        ("bo", 400, 2, 50, 3, 4, 1, "Loyal Customers"),
        ("cy", 401, 1, 250, 2, 1, 3, "At-Risk Customers"),
        ("di", 2, 1, 300, 5, 1, 4, "Potential Loyalists"),
        ("ed", 2, 1, 50, 5, 1, 1, "Promising"),
        ("flo", 90, 1, 40, 3, 1, 1, "Need Attention"),
        ("gus", 401, 1, 250, 2, 1, 3, "At-Risk Customers"),
    ],
    "segment_summary": [
        ("At-Risk Customers", 2, 200 / 7, 500, 500 / 12.4, 250.0, 401.0),
        ("Champions", 1, 100 / 7, 300, 300 / 12.4, 300.0, 1.0),
        ("Loyal Customers", 1, 100 / 7, 50, 50 / 12.4, 50.0, 400.0),
        ("Need Attention", 1, 100 / 7, 40, 40 / 12.4, 40.0, 90.0),
        ("Potential Loyalists", 1, 100 / 7, 300, 300 / 12.4, 300.0, 2.0),
        ("Promising", 1, 100 / 7, 50, 50 / 12.4, 50.0, 2.0),
    ],
    "repeat_buyer_stats": [(7, 5, 2, 9 / 7, 500 / 7)],
    "retention_campaign_targets": [
        ("ana", "protect", 300, 1, "cozinha"),
        ("cy", "win_back", 250, 1, "cozinha"),
        ("ed", "second_purchase", 50, 1, "chá"),
        ("gus", "win_back", 250, 2, "chá"),
    ],
    "cohort_retention": [
        (date(2017, 5, 1), 0, 3, 3, 1.0, 550),
        (date(2017, 6, 1), 0, 1, 1, 1.0, 100),
        (date(2017, 6, 1), 12, 1, 1, 1.0, 200),
        (date(2018, 4, 1), 0, 1, 1, 1.0, 40),
        (date(2018, 6, 1), 0, 2, 2, 1.0, 350),
    ],
    "monthly_sales": [
        (2017, 5, 550, 4),
        (2017, 6, 100, 1),
        (2018, 4, 20, 1),
        (2018, 6, 550, 3),
    ],
    "sales_summary": [
        (2017, 5, 550, None, None, True, 1220),
        (2017, 6, 100, None, None, False, 1220),
        (2018, 4, 20, None, None, False, 1220),
        (2018, 6, 550, 100, 5.5, True, 1220),
    ],
    "fiscal_period_sales": [
        (2017, 4, 550, 4, 4, 550),
        (2017, 5, 100, 1, 1, 650),
        (2018, 2, 20, 1, 1, 20),
        (2018, 5, 550, 5, 3, 570),
        (2018, 11, 7, 1, 1, 577),
    ],
    "category_performance": [
        ("chá", "infusions", 457, 7, 72.0, 3, 1),
        *((category, category, 750, 4, 175.0, 1, 2) for category in PAN_CATEGORIES),
    ],
    "sales_by_state_and_category": [
        (2017, 2, "SP", "chá", 1, 1, 1, 100, 10, 1),
        (2017, 2, "RJ", "chá", 3, 3, 2, 300, 10, 0),
        (2018, 2, "RJ", "chá", 2, 1, 1, 50, 8, 0),
        *(
            (2017, 2, "RJ", category, 1, 1, 1, 250, 10, 0)
            for category in PAN_CATEGORIES
        ),
        *(
            (2018, 2, "SP", category, 1, 1, 1, 200, 20, 1)
            for category in PAN_CATEGORIES
        ),
        *(
            (2018, 2, "RJ", category, 2, 1, 1, 300, 20, 0)
            for category in PAN_CATEGORIES
        ),
    ],
    "order_totals_without_fan_out": [
        ("o6", 2, 300, 3, 300, "boleto", 4, 3.5),
        ("o7", 2, 50, 0, 0, None, None, None),
        *(
            (order_id, 1, total, 0, 0, None, None, None)
            for order_id, total in dict(
                o1=100, o2=200, o3=20, o4=30, o5=250, o8=20, o9=250, late=7
            ).items()
        ),
    ],
    "fact_coverage": [
        ("counted once", 12, 1227),
        ("item lacks an id", 1, 4),
        ("padded order id", 1, 1),
        ("unknown order", 1, 2),
    ],
    "seller_retention": [
        ("s", date(2017, 5, 26), date(2018, 6, 30), 4, 11, 9, 1220, 0, 7, 2, 3.5)
    ],
}
EXPECTED["rfm_scores"] = [row[:-1] for row in EXPECTED["rfm_segments"]]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    customers = [
        (f"c_{order_id}", customer, None, None, "sp" if customer == "ana" else "RJ")
        for order_id, customer, *_ in ORDERS
    ]
    items = [
        (order_id, item_id, product_id, "s", None, price, freight)
        for order_id, *_, line_items in ORDERS
        for item_id, (product_id, price, freight) in enumerate(line_items, 1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_orders=[
            (order_id, f"c_{order_id}", "delivered", f"{purchase_date} 23:59:59")
            for order_id, _, purchase_date, _ in ORDERS
        ],
        raw_customers=[*customers, ("c_o8", "flo")],
        raw_order_items=items + UNMATCHED_ITEMS,
        raw_products=[
            ("tea", "chá"),
            *(("pan", category) for category in PAN_CATEGORIES),
        ],
        raw_category_translation=[
            ("chá", "tea"),
            ("chá", "infusions"),
            ("jardim", None),
        ],
        raw_sellers=[("s", None, None, " sp ")],
        raw_order_payments=PAYMENTS,
        raw_order_reviews=[("r1", "o6", 5), ("r2", "o6", 2), ("r3", "o6", 10)],
    )
    return lambda name: discover_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(report, name):
    assert_same_rows(report(name), EXPECTED[name])


def test_weekly_sales_fills_missing_weeks_and_compares_with_prior_year(report):
    weekly_df = report("weekly_sales_against_prior_year")
    assert weekly_df.count() == 58
    assert_same_rows(
        weekly_df.filter("revenue > 0 OR prior_year_revenue > 0"),
        [
            (date(2017, 5, 21), 550, 4, None, None),
            (date(2017, 6, 4), 100, 1, None, None),
            (date(2018, 4, 1), 20, 1, None, None),
            (date(2018, 5, 20), 0, 0, 550, 0.0),
            (date(2018, 6, 3), 0, 0, 100, 0.0),
            (date(2018, 6, 24), 550, 3, 0, None),
        ],
    )
