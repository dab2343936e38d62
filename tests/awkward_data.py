"""Small synthetic input tables with a high density of edge cases that are rare in real data.

Every ID column is skewed, with a third of the rows sharing one key. Timestamps use a coarse grid to produce ties and
hit every boundary, including both daylight-saving transitions. Strings may be padded, mixed-case, empty or null.
"""

import random
from datetime import datetime, timedelta

from tests.support import make_order
from tiffin.settings import STATUSES

_HISTORY_DAYS = [
    "2023-12-31",
    "2024-02-29",
    "2024-03-10",
    "2024-03-11",
    "2024-04-09",
    "2024-06-30",
    "2024-07-01",
]
_HISTORY_DAYS += [
    "2024-09-30",
    "2024-10-01",
    "2024-11-03",
    "2024-12-01",
    "2024-12-02",
    "2024-12-31",
    "2025-01-01",
]
_FEED_DAYS = [
    "2024-03-10",
    "2024-11-03",
    "2024-12-31",
    "2025-01-01",
    "2025-01-31",
    "2025-02-01",
]
_OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    120,
    120.000001,
    3599.999999,
    3600,
    7200,
    9000,
    14400,
    14400.5,
    41400,
    75599,
    86399.5,
]
_NAMES = [
    "Ana Cruz",
    "ana cruz ",
    "Ana Kruz",
    "Aña Cruz",
    "Ana Cruz II",
    "A",
    "",
    "飯🍜",
    'Bo "B", Jr\n\\',
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table except the landed files."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(prefix: str, max_id: int, dirty_rate: float = 0.1) -> str | None:
        clean_id = f"{prefix}{1 if rng.random() < 1 / 3 else rng.randint(2, max_id)}"
        return (
            choice([None, "", "  ", f" {clean_id} ", f"\t{clean_id}", clean_id.lower()])
            if rng.random() < dirty_rate
            else clean_id
        )

    def random_timestamp(days: list[str]) -> datetime:
        return datetime.fromisoformat(choice(days)) + timedelta(
            seconds=choice(_OFFSET_SECONDS)
        )

    def random_city() -> str | None:
        return choice(
            [
                "Cebu",
                "Cebu",
                " cebu",
                "MANILA ",
                "Manila",
                "Davao",
                "puerto añilao",
                "Cebu ",
                "",
                None,
            ]
        )

    def random_cuisine() -> str | None:
        return choice(
            [
                "Noodles",
                "Noodles",
                " noodles",
                "Pizza",
                "Pizza",
                "Café",
                "Curry",
                " ",
                None,
            ]
        )

    def random_order(days: list[str]) -> dict:
        return make_order(
            random_id("O", 900),
            random_timestamp(days) if rng.random() < 0.97 else None,
            customer_id=random_id("C", 60),
            rider_id=random_id("R", 12),
            restaurant_id=random_id("T", 20),
            city=random_city(),
            cuisine_type=random_cuisine(),
            item_count=choice([1, 2, 8, 300, 0, -1, None]),
            order_total=choice(
                [100, 100, 100, "499.99", 500, "500.01", "2971.00", 0, -80, None]
            ),
            delivery_fee=choice([29, "32.50", 0, -29, None]),
            payment_method=choice(["Cash", "Cash", "cash", " Card", "", None]),
            delivery_status=choice([*STATUSES, "Delivered ", "delivered", "", None]),
            customer_rating=choice(
                [5, 5, 5, 5, "4.45", "4.949999", 1, "5.04", "0.96", None]
            ),
        )

    def random_customer() -> dict:
        phone_suffix = rng.randint(1, 40)
        phones = [
            f"0917-000-{phone_suffix:04d}",
            f"+63 917 000 {phone_suffix:04d}",
            "0" * 11,
            "123",
            None,
        ]
        return {
            "customer_id": random_id("C", 70),
            "customer_name": choice([*_NAMES, *(f"Customer {i}" for i in range(30))]),
            "city": random_city(),
            "phone": choice(phones),
            "signup_date": choice(["2022-01-01", "2024-03-11", "2024-12-31", None]),
        }

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), k=len(rows) + len(rows) // 8
        )

    customer_states = [random_customer() for _ in range(3)] + [{}]
    tables = {
        "raw_orders": [random_order(_HISTORY_DAYS) for _ in range(1500)] + [{}],
        "raw_customers": [random_customer() for _ in range(90)] + [{}],
        "raw_riders": [
            dict(
                rider_id=random_id("R", 14),
                rider_name=choice(_NAMES),
                city=random_city(),
                vehicle=choice(_NAMES),
            )
            for _ in range(20)
        ],
        "raw_restaurants": [
            dict(
                restaurant_id=random_id("T", 24),
                restaurant_name=choice(_NAMES),
                cuisine_type=random_cuisine(),
                city=random_city(),
            )
            for _ in range(60)
        ],
        "order_feed": [
            dict(
                random_order(_FEED_DAYS),
                record_id=i,
                arrived_at=random_timestamp(_FEED_DAYS[1:5]),
            )
            for i in range(400)
        ],
        "customer_updates": [
            {
                **choice(customer_states),
                "update_id": i,
                "changed_at": random_timestamp(_HISTORY_DAYS),
                "is_deleted": rng.random() < 0.25,
                "customer_id": random_id("C", 80, dirty_rate=0),
            }
            for i in range(200)
        ],
    }
    return {name: shuffle_with_duplicates(rows) for name, rows in tables.items()}
