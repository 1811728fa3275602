"""Generate small synthetic billing tables with frequent data quality issues of every kind.

Values are sampled from short lists to force collisions: aligned plan changes, double-billed months
and duplicate IDs. Foreign keys are skewed so that a third of child rows reference one parent.
"""

import random
from datetime import date, datetime, timedelta

DAYS = [date.fromisoformat(day) for day in """
        2023-01-31 2023-02-28 2023-03-01 2023-06-15 2023-06-22 2023-06-30 2024-01-31 2024-02-29
        2024-03-01 2024-03-31 2024-06-15 2024-12-31 2025-02-28 2025-06-30 2025-07-01 2025-09-30
        2025-10-01 2025-10-02 2025-11-01 2025-12-01 2025-12-02 2025-12-31 2026-01-01 2026-03-10
    """.split()]
NAMES = [
    "Ann",
    " ann ",
    "",
    "Zoe\u0308",
    "Zoë",
    "Иван",
    'say "hi", \\N',
    "two\r\nlines\n",
    "\t🙂",
]
AMOUNTS = [0.0, 0.07, 10.0, 10.0, 19.99, 19.99, 29.0, 120.0, 1299.95, -10.0, -0.07]
METHODS = ["Credit", "Credit", "Debit", "Paypal", "N/A", "Credit ", ""]

PRODUCTS = [(1, "Taskwend", "Chores"), (2, "Plotquill", ""), (3, "retired", None)]
PLANS = [
    (1, 1, "Free", 0.0, "monthly"),
    (2, 1, "Pro", 10.0, "monthly"),
    (3, 1, "Pro", 120.0, "yearly"),
    (4, 2, "Premium", 29.99, "monthly"),
    (5, 2, "Premium", 299.9, "yearly"),
    (6, 2, "Free", 0.0, "yearly"),
    (7, None, "pro ", 19.0, "monthly"),
    (8, 9, None, 54.0, "quarterly"),
    (9, 1, "Pro", None, "yearly"),
    (10, 2, "Pro", -5.0, "monthly"),
    (11, 1, "Pro", 12.5, None),
]


class _RandomDataGenerator(random.Random):
    def value(self, choices: list, null_rate: float = 0.06):
        return None if self.random() < null_rate else self.choice(choices)

    def ids(self, count: int) -> list[int]:
        """Return sequential IDs, plus a negative ID and IDs that exceed 32 and 53 bits."""
        return [*range(1, count - 2), -7, 2**40, 2**62 + 1]

    def parent(self, ids: list[int]) -> int | None:
        return ids[0] if self.random() < 1 / 3 else self.value([*ids, 999_999])

    def loads(self, ids: list[int], make_fields) -> list[tuple]:
        """Generate one or more row versions per ID, including duplicates, in random order."""
        rows = []
        for position, row_id in enumerate(ids):
            num_versions = 20 if position == 3 else self.choice([1, 1, 1, 1, 2, 3])
            fields = make_fields()
            for day in self.sample(DAYS, num_versions):
                fields = fields if self.random() < 0.3 else make_fields()
                offset = timedelta(microseconds=self.choice([0, 1, 9_000_500_000]))
                row = (row_id, *fields, datetime(day.year, day.month, day.day) + offset)
                rows += [row] * (9 if position == 1 else self.choice([1, 1, 1, 1, 2]))
        self.shuffle(rows)
        return rows


def generate_messy_rows(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    sample, sample_parent_id = rng.value, rng.parent
    customer_ids = rng.ids(25)
    subscription_ids = rng.ids(160)
    invoice_ids = rng.ids(500)
    plan_ids = [plan[0] for plan in PLANS] + [2, 3, 4, 5, 99]
    contacts = [
        email
        for n in range(22)
        for email in (f"é{n}@example.com", f" É{n}@Example.com ")
    ]
    statuses = ["active", "cancelled", "upgraded", "downgraded"] * 3 + ["Active"]

    def make_customer():
        return (
            sample(NAMES),
            sample([*contacts, ""]),
            sample([*contacts, " "], 0.4),
            sample(METHODS),
        )

    def make_subscription():
        end_date = sample(DAYS[4:], 0.25)
        cancel_date = sample(DAYS, 0.7)
        return (
            sample_parent_id(customer_ids),
            sample(plan_ids),
            sample(DAYS),
            end_date,
            sample(statuses),
            cancel_date,
        )

    def make_invoice():
        return (
            sample_parent_id(subscription_ids),
            sample(DAYS),
            sample(AMOUNTS),
            sample(["paid", "past_due", "x"]),
        )

    def make_payment():
        status = sample(
            ["success", "success", "failed", "failed", "failed", "pending", "Success"]
        )
        return (
            sample_parent_id(invoice_ids),
            sample(DAYS),
            sample(AMOUNTS),
            sample(METHODS),
            status,
        )

    def make_line_item():
        line_type = sample(["charge", "discount"])
        return (
            sample_parent_id(invoice_ids),
            sample(plan_ids),
            sample(AMOUNTS),
            sample(NAMES),
            line_type,
        )

    def make_discount():
        terms = (
            sample(["A", "a", "B"]),
            sample(["percentage", "fixed", "gift"]),
            sample([12.5, 50.0]),
        )
        limits = sample([1, 2, 7], 0.5), sample(plan_ids, 0.5)
        return (
            *terms,
            sample(DAYS[:12]),
            sample(DAYS[8:]),
            *limits,
            sample([True, False], 0.2),
        )

    def make_subscription_discount():
        return (
            sample_parent_id(subscription_ids),
            sample(list(range(14))),
            sample(DAYS),
            sample(DAYS[6:], 0.3),
        )

    # Simulate an outage: a day of successful payments, then a day when all twelve payments fail.
    outage_payments = [
        (1_000 + n, 1 + n, day, 10.0, "Debit", status, datetime(2024, 9, 3))
        for n, (day, status) in enumerate(
            [(date(2024, 9, 1), "success"), (date(2024, 9, 2), "failed")] * 12
        )
    ]
    # An invoice that is charged three times and refunded once.
    overcharged_invoice = (1_000, 2, DAYS[0], 10.0, "paid", datetime(2023, 2, 1))
    overcharge_payments = [
        (2_000 + n, 1_000, DAYS[0], amount, "Debit", "success", datetime(2023, 2, 1))
        for n, amount in enumerate([10.0, 10.0, 10.0, -10.0])
    ]
    return {
        "products": PRODUCTS,
        "plans": PLANS,
        "discounts": [(discount_id, *make_discount()) for discount_id in range(12)],
        "customers": rng.loads(customer_ids, make_customer),
        "subscriptions": rng.loads(subscription_ids, make_subscription),
        "invoices": [*rng.loads(invoice_ids, make_invoice), overcharged_invoice],
        "payments": rng.loads(rng.ids(900), make_payment)
        + outage_payments
        + overcharge_payments,
        "line_items": rng.loads(rng.ids(500), make_line_item),
        "subscription_discounts": rng.loads(rng.ids(120), make_subscription_discount),
    }
