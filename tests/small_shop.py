"""Shop test data small enough to calculate every report's expected results by hand."""

from tests.rows import line, order, session


def _make_cart(**quantities: int) -> dict:
    prices = {"p0": 10, "p1": 25}
    return {
        product_id: {"quantity": quantity, "price": prices[product_id]}
        for product_id, quantity in quantities.items()
    }


def _make_session_fields(
    duration_seconds: int,
    device_type: str,
    viewed_products: list[str],
    cart: dict,
    conversion_status: str,
) -> dict:
    return {
        "duration_seconds": duration_seconds,
        "device_profile": {"type": device_type},
        "viewed_products": viewed_products,
        "cart_contents": cart,
        "conversion_status": conversion_status,
    }


DATASETS = {
    "categories": [
        {"category_id": "c0", "name": "Audio"},
        {"category_id": "c1", "name": "Garden"},
    ],
    "products": [
        {
            "product_id": "p0",
            "name": "Cable",
            "category_id": "c0",
            "current_stock": 5,
            "is_active": True,
        },
        {
            "product_id": "p1",
            "name": "Earbuds",
            "category_id": "c0",
            "current_stock": 0,
            "is_active": True,
        },
        {
            "product_id": "p2",
            "name": "Hose",
            "category_id": "c1",
            "current_stock": 3,
            "is_active": True,
        },
    ],
    "users": [
        {"user_id": "u1", "registration_date": "2025-10-03T08:00:00"},
        {"user_id": "u2", "registration_date": "2025-10-31T23:59:59.999999"},
        {"user_id": "u3", "registration_date": "2025-11-01T00:00:00"},
    ],
    "transactions": [
        order("t1", "u1", "2026-03-01T10:05:00", line("p0", 2), line("p1", 1, 25)),
        order(
            "t2",
            "u1",
            "2026-03-31T09:00:00",
            line("p0", 4),
            line("p1", 2, 25),
            line("p2", 1, 100),
        )
        | {"discount": 19, "total": 171, "status": "shipped"},
        order(
            "t3", "u2", "2026-04-02T12:00:00", line("p0"), discount=None, status=None
        ),
        order("t4", "u2", "2026-04-03T12:00:00", total=40),
    ],
    "sessions": [
        session("s1", "u1", "2026-03-01T10:00:00")
        | _make_session_fields(
            300, "mobile", ["p0", "p1"], _make_cart(p0=2, p1=1), "converted"
        ),
        session("s2", "u1", "2026-03-30T23:59:00")
        | _make_session_fields(120, "desktop", ["p0"], _make_cart(p0=1), "abandoned"),
        session("s3", "u2", "2026-03-31T08:00:00")
        | _make_session_fields(0, "mobile", ["p2"], {}, "browsed"),
    ],
}
