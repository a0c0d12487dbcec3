"""Generate small random shop datasets with a high rate of edge cases.

All values are synthetic, including the IP addresses and the intentionally malformed timestamps and files.
They are sampled from small pools so that ties, duplicates and boundary values occur frequently.
"""

import json
import random
from datetime import datetime, timedelta

USERS = ["user_000001"] * 6 + [
    "user_000042",
    "User_000042",
    "user_000042 ",
    "",
    "ü",
    *(f"u{n}" for n in range(14)),
]
PRODUCTS = ["prod_00000"] * 5 + [
    "PROD_00000",
    "",
    "～",
    "\U0001f600",
    *(f"p{n}" for n in range(10)),
]
PAGES = ["home", "search", "cart", "checkout", "confirmation", "Cart", "(start)"] + [
    "product_detail"
] * 3
AMOUNTS = [0, 0.01, 0.05, 0.1, 9.99, 25, 49.99, 50, 150, 333.33, -0.01, -20.05, 100000]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "17/03/2026 14:05",
    "2026-02-30T10:00:00",
    "0000-00-00T00:00:00",
    "12345",
]

# 02:30 on 8 March falls in the daylight saving gap in New York, the time zone used by the tests.
_BASE_TIMESTAMPS = [
    "2026-02-28T23:30",
    "2026-03-01T00:00",
    "2026-03-08T02:30",
    "2026-03-15T23:45",
    "2026-03-31T00:00",
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 15, 30, 60, 120, 168 * 60)
]
_TIME_JITTERS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, -1, 999, 1500000)
]


class _RecordGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def pick(self, pool):
        return self.maybe(self.choice(pool))

    def several(self, make_item, max_count: int):
        return self.maybe(
            [self.maybe(make_item(), 0.04) for _ in range(self.randint(0, max_count))]
        )

    def moment(self) -> str:
        return (
            datetime.fromisoformat(self.choice(_BASE_TIMESTAMPS))
            + self.choice(_TIME_OFFSETS)
            + self.choice(_TIME_JITTERS)
        ).isoformat()

    def time_text(self):
        return (
            self.pick(INVALID_TIMESTAMPS)
            if self.random() < 0.08
            else self.maybe(self.moment(), 0.04)
        )

    def place(self) -> dict:
        return {
            "city": self.pick(["Ås", "", 'a "b"\n']),
            "state": self.pick(["N"]),
            "country": self.pick(["A", "B"]),
        }

    def device(self):
        return self.maybe(
            {
                "type": self.pick(["mobile", "Mobile", "desktop "]),
                "os": "x",
                "browser": None,
            }
        )

    def address(self):
        return self.pick(["", "192.0.2.1", *(f"198.51.100.{n}" for n in range(250))])

    def user(self, user_id) -> dict:
        timestamps = {
            "registration_date": self.time_text(),
            "last_active": self.time_text(),
        }
        return {"user_id": user_id, "geo_data": self.maybe(self.place())} | timestamps

    def category(self, category_id: str) -> dict:
        def make_subcategory():
            return {
                "subcategory_id": self.pick(["s0", "s1"]),
                "profit_margin": self.pick([0.1, 0.25, None]),
            }

        name = self.pick(["Audio", "Audio", "audio", None])
        return {
            "category_id": category_id,
            "name": name,
            "subcategories": self.several(make_subcategory, 4),
        }

    def product(self, product_id: str) -> dict:
        return {
            "product_id": product_id,
            "name": self.pick(["Lamp", "Ünï"]),
            "category_id": self.pick(["c0", "c1", "c2", "c3", "gone"]),
            "subcategory_id": self.pick(["s0", "s1", "s2"]),
            "base_price": self.pick(AMOUNTS),
            "current_stock": (
                90
                if product_id == "prod_00000"
                else self.pick([-2, 0, 1, 7, 32, 33, 60, 5000])
            ),
            "is_active": product_id == "prod_00000" or self.pick([True] * 5 + [False]),
            "price_history": self.several(
                lambda: {"price": self.pick(AMOUNTS), "date": self.time_text()}, 9
            ),
            "creation_date": self.time_text(),
        }

    def quantity(self):
        return self.pick([1, 1, 1, 2, 3, 20, 47, 0, -1])

    def line(self) -> dict:
        quantity = self.quantity()
        price = self.pick(AMOUNTS)
        correct_subtotal = round((quantity or 0) * (price or 0), 2)
        subtotal = correct_subtotal if self.random() < 0.8 else self.pick(AMOUNTS)
        return {
            "product_id": self.pick(PRODUCTS),
            "quantity": quantity,
            "unit_price": price,
            "subtotal": subtotal,
        }

    def order(self, transaction_id: str) -> dict:
        return {
            "transaction_id": transaction_id,
            "session_id": self.maybe(f"s{self.randrange(170)}", 0.4),
            "user_id": self.pick(USERS),
            "timestamp": self.time_text(),
            "items": self.several(self.line, 7),
            **{
                field: self.pick(AMOUNTS) for field in ("subtotal", "discount", "total")
            },
            "payment_method": self.pick(["paypal", "PayPal", ""]),
            "status": self.pick(["completed", "shipped", ""]),
        }

    def session(self, session_id: str) -> dict:
        def make_page_view():
            view_duration = self.pick([-1, 0, 5, 9, 600])
            return {
                "page_type": self.pick(PAGES),
                "product_id": self.pick(PRODUCTS),
                "view_duration": view_duration,
            }

        def make_cart_entry():
            return self.maybe(
                {"quantity": self.quantity(), "price": self.pick(AMOUNTS)}
            )

        return {
            "session_id": session_id,
            "user_id": self.pick(USERS),
            "start_time": self.time_text(),
            "end_time": self.time_text(),
            "duration_seconds": self.pick([-5, 0, 1, 2, 30, 3600]),
            "geo_data": self.maybe(self.place() | {"ip_address": self.address()}),
            "device_profile": self.device(),
            "viewed_products": self.several(lambda: self.choice(PRODUCTS), 3),
            "page_views": self.several(make_page_view, 25),
            "cart_contents": self.maybe(
                {
                    self.choice(PRODUCTS): make_cart_entry()
                    for _ in range(self.randint(0, 3))
                }
            ),
            "conversion_status": self.pick(
                ["converted", "abandoned", "abandoned", "browsed", "Converted"]
            ),
            "referrer": self.pick(["email", "direct", ""]),
        }

    def event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "session_id": self.pick(["busy"] * 20 + [f"v{n}" for n in range(60)]),
            "user_id": self.maybe(self.choice(USERS), 0.3),
            "ts": self.maybe(self.moment()),
            "page_type": self.pick(PAGES),
            "product_id": self.maybe(self.choice(PRODUCTS), 0.4),
            "cart_quantity": self.maybe(self.quantity(), 0.6),
            "paid": self.pick([True, False, False, False]),
            "device_profile": self.device(),
            "referrer": self.pick(["email", "direct"]),
            "ip_address": self.address(),
        }

    def deliveries(self, make_record, id_prefix: str, count: int) -> list[dict]:
        """Generate up to three versions of each record, any of which may appear twice."""
        rows = []
        for i in range(count):
            for chunk_no in self.sample(range(9), self.choice([1, 1, 2, 3])):
                rows += [
                    make_record(f"{id_prefix}{i}") | {"chunk_no": chunk_no}
                ] * self.choice([1, 1, 1, 2])
        return self.sample(rows, len(rows))

    def landed_files(self, batch_id: int) -> list[dict]:
        edge_case_fields = {
            "total": self.pick(["n/a", 1.005, -2.675, 473.65999999999997]),
            "note": {"by": [1]},
        }
        records_by_file = {
            "users.json": [
                self.user(self.pick(USERS)) for _ in range(self.randint(0, 3))
            ],
            "transactions.json": [
                self.order("t") | edge_case_fields for _ in range(self.randint(0, 3))
            ],
            f"sessions_{batch_id}.json": [
                self.session("s") for _ in range(self.randint(0, 3))
            ],
            self.choice(
                [
                    "Users.json",
                    "sessions_.json",
                    "users.json.bak",
                    "products.json",
                    "sessions.json",
                ]
            ): [{}],
        }
        files = []
        for file_name, records in records_by_file.items():
            text = json.dumps(
                records, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
            )
            malformed_contents = [
                None,
                "",
                " \n",
                text[:-1],
                text + text,
                text + "]",
                "<html>502</html>",
                "null",
                "{}",
            ]
            content = (
                text
                if self.random() < 0.6
                else self.choice(
                    [*malformed_contents, "[1]", "[{}, null]", '["{}"]', "[[]]"]
                )
            )
            landed_at = self.choice(["2026-04-20T00:00:00", "2026-04-21T00:00:00"])
            files.append(
                {
                    "file_path": f"drop_{batch_id}/{file_name}",
                    "landed_at": landed_at,
                    "content": content,
                }
            )
        return files


def generate_datasets(seed: int) -> dict[str, list[dict]]:
    """Generate records for all seven datasets, keyed by dataset name."""
    generator = _RecordGenerator(seed)
    events = [generator.event(event_id) for event_id in range(500)]
    return {
        "categories": [generator.category(f"c{i}") for i in range(5)],
        "products": [
            generator.product(product_id)
            for product_id in [*dict.fromkeys(PRODUCTS[:-2]), "never sold"]
        ],
        "users": [
            generator.user(user_id)
            for user_id in [*dict.fromkeys(USERS[:-3]), "never seen"]
        ],
        "transactions": generator.deliveries(generator.order, "t", 150),
        "sessions": generator.deliveries(generator.session, "s", 150),
        "page_events": generator.sample(events, len(events))
        + generator.sample(events, 60),
        "export_files": [
            file for batch_id in range(25) for file in generator.landed_files(batch_id)
        ],
    }
