"""Billing data for a fictional company with five customers, small enough to check by hand."""

from datetime import date

AS_OF = date(2024, 6, 15)

BILLING_ROWS = {
    "products": [(1, "Taskwend", "Chores")],
    "customers": [
        (n, f"Customer {n}", f"c{n}@example.com", None, "Credit") for n in range(1, 6)
    ],
    "plans": [
        (1, 1, "Free", 0, "monthly"),
        (2, 1, "Pro", 30, "monthly"),
        (3, 1, "Premium", 60, "monthly"),
        (4, 1, "Pro", 240, "yearly"),
        (5, 1, "Premium", 480, "yearly"),
    ],
    "subscriptions": [
        (1, 1, 2, "2024-01-01", "2024-03-31", "cancelled", "2024-03-31"),
        (2, 2, 5, "2023-05-10", None, "active", None),
        (3, 3, 2, "2024-02-05", "2024-04-05", "upgraded", None),
        (4, 3, 3, "2024-04-05", "2024-05-20", "downgraded", None),
        (5, 3, 1, "2024-05-20", None, "active", None),
        (6, 4, 2, "2024-03-01", "2024-05-01", "upgraded", None),
        (7, 4, 5, "2024-05-01", None, "active", None),
        (8, 5, 4, "2024-01-15", "2024-04-15", "upgraded", None),
        (9, 5, 3, "2024-04-15", None, "active", None),
    ],
    "invoices": [
        (11, 1, "2024-01-01", 30, "paid"),
        (12, 1, "2024-02-01", 24, "paid"),
        (13, 1, "2024-03-01", 30, "past_due"),
        (21, 2, "2023-05-10", 480, "paid"),
        (22, 2, "2024-05-10", 360, "paid"),
        (31, 3, "2024-02-05", 30, "paid"),
        (41, 4, "2024-04-05", 60, "past_due"),
        (71, 7, "2024-05-01", 480, "past_due"),
        (81, 8, "2024-01-15", 240, "paid"),
    ],
    "payments": [
        (1, 11, "2024-01-01", 30, "Credit", "failed"),
        (2, 11, "2024-02-02", 30, "Credit", "success"),
        (3, 12, "2024-02-01", 12, "Credit", "success"),
        (4, 12, "2024-02-09", 12, "Credit", "success"),
        (5, 13, "2024-03-01", 30, "Credit", "failed"),
        (6, 21, "2023-05-10", 480, "Credit", "success"),
        (7, 22, "2024-05-10", 360, "Credit", "success"),
        (8, 31, "2024-02-05", 30, "Credit", "success"),
        (9, 41, "2024-04-05", 60, "Credit", "pending"),
        (10, 71, "2024-05-01", 240, "Credit", "success"),
        (11, 81, "2024-01-15", 240, "Credit", "success"),
    ],
}


def billing_rows_with(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    return BILLING_ROWS | {
        table: [*BILLING_ROWS.get(table, []), *rows]
        for table, rows in extra_rows.items()
    }
