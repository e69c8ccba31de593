"""Generate raw tables with a high proportion of edge-case values.

All data is synthetic, including the IP addresses and the corrupted text.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import files
from tests.support.tables import TABLES, make_profile_document

_CUSTOMERS = [f"CUST-{number}" for number in range(1, 90)]
_PRODUCTS = [f"SKU-{number}" for number in range(1, 26)]
_CATEGORIES = ["Bedding", "Décor", "Add-Ons"]
_CHANNELS = ["Email", "Affiliate", "Paid Video", "Referral"]
_REGIONS = ["Coast", "Metro", "Lakes", "Hills"]
_MONTHS = ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-05"]

_EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "DÉCOR",
    "\tEmail\xa0",
    "email",
    "(none)",
    "None",
    "\U0001f6cf",
    "Ａ",
]
_EDGE_CASE_AMOUNTS = [None, math.nan, 0.0, -0.0, -3.25]
_EDGE_CASE_IDS = [None, "", " \u2003", "guest", "\tguest\xa0"]
_EDGE_CASE_IDS += [" CUST-2 ", "app:CUST-3/b", "cust-4", "CUST-"]
_EDGE_CASE_DATES = [
    *(None, "", "\u3000", "pending", "2024-03", "2024-3-1", "2023-02-29", "0000-01-01"),
    *(
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        "2024-01-01T10:00:00Z",
        "2024-01-01 10:00:60",
    ),
    *(
        "2024-02-29",
        "\xa02024-01-31T23:59:59\n",
        "2024-03-10 02:30:00",
        "2023-11-05 01:30:00",
    ),
]
_EDGE_CASE_LOGS = [
    *(
        None,
        "",
        "junk",
        "|||",
        "=",
        "src=|=7",
        " SRC\xa0= app |pay=a=b|pay= ",
        "src=a|Src=b|x=1",
    ),
    *(
        'note="quoted", twice""',
        "note=one\ntwo\r\nthree\rfour\n",
        "note=back\\slash\\",
        '\\"',
        '"',
    ),
    *(
        "#note=午後|É=1|é=2",
        "note=" + "long, " * 4_000,
        "None",
        "\ufeffnote=x",
        "note=nul\0byte",
    ),
]
_EDGE_CASE_PROFILES = [
    *("{}", "null", "", "[1]", '"text"', '{"sys_meta": {"last_login_ip": "cut'),
    '{"financial_metrics_v2": 7, "acquisition_telemetry": {"source": {"utm_medium": "Email"}}}',
    '{"financial_metrics_v2": {"risk_factors": [true], "status": {"tier": "Plus"}}}',
    '{"acquisition_telemetry": {"source": {"utm_medium": "Email"}}} and more',
    '{"poll": {"fraud_lock": true, "tier": "trial"}, "account_details": null}',
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12.5\xa0",
    "+7",
    ".5",
    "1e2",
    "4,2",
    "1d",
    "NaN",
    "٣",
    "9" * 20,
]


class _RandomDataGenerator(Random):
    def mostly(
        self, typical_value: object, edge_cases: list, share: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < share else typical_value

    def amount(self, upper_bound: int) -> float | None:
        return self.mostly(
            self.randrange(1, 100 * upper_bound) / 100, _EDGE_CASE_AMOUNTS
        )

    def whole(self, upper_bound: int) -> int | None:
        return self.mostly(self.randint(1, upper_bound), [None, 0, -1])

    def label(self, typical_labels: list[str]) -> str | None:
        return self.mostly(self.choice(typical_labels), _EDGE_CASE_LABELS)


def _generate_ledger_rows(rng: _RandomDataGenerator) -> list[dict]:
    lines = []
    for order_number in range(420):
        day = date(2023, 11, 1) + timedelta(rng.choice([*range(150), *range(185, 210)]))
        customer = rng.mostly(rng.choice(_CUSTOMERS), ["CUST-1"], share=0.33)
        order = {
            "order_id": rng.mostly(f"ORD-{order_number}", [None, "", "ORD-1"]),
            "order_date": rng.mostly(
                f"{day} {rng.randrange(24):02d}:30:00", _EDGE_CASE_DATES
            ),
            "customer_id": rng.mostly(customer, _EDGE_CASE_IDS),
            "ship_region": rng.label(["Coast", "Metro"]),
        }
        group_start = rng.randrange(0, len(_PRODUCTS), 5)
        product_group = _PRODUCTS[group_start : group_start + 5]
        for _ in range(rng.randint(1, 3)):
            item = {
                "product_id": rng.mostly(rng.choice(product_group), [None, "SKU-1 "]),
                "category": rng.label(_CATEGORIES),
                "quantity": rng.whole(4),
                "selling_price": rng.amount(90),
                "cost_price": rng.amount(50),
                "shipping_cost": rng.amount(9),
                "payment_processing_fee": rng.amount(3),
                "shipping_provider": rng.label(["Post", 'Cart, "Ltd"']),
                "return_flag": rng.mostly(0, [1, 1, 1, None, 2], share=0.3),
                "transaction_log": rng.mostly(
                    "src=web|pay=card|promo=X", _EDGE_CASE_LOGS, share=0.3
                ),
            }
            lines.append(order | item)
    lines += rng.sample(lines, 40)
    lines.append({"customer_id": " ", "order_date": "2024-06-20"})
    return [{"row_id": 7 * index - 500, **line} for index, line in enumerate(lines)]


def _generate_profile_document(rng: _RandomDataGenerator) -> dict:
    attributes = {
        "ip": rng.mostly(
            f"192.0.2.{rng.randrange(150)}", [None, "", " ", "proxy", "c7"]
        ),
        "click": rng.mostly(f"c{rng.randrange(150)}", [None, "", "\xa0", 7]),
        "region": rng.mostly(rng.choice(_REGIONS), [None, 5, [1, "a"]]),
        "goals": rng.mostly(
            ["Hosting", "Café"], [None, [], [None], ["", 3, None], "x", {}], 0.5
        ),
        "channel": rng.label(_CHANNELS),
        "tier": rng.mostly(
            rng.choice(["Basic", "Élite"]), [None, "", True, {"a": 1}, '{"b"']
        ),
        "points": rng.mostly(
            rng.randrange(999), [*_EDGE_CASE_NUMBERS, 1.5, 2**63], share=0.4
        ),
        "ltv": rng.mostly(
            rng.randrange(99_900) / 100, [*_EDGE_CASE_NUMBERS[:-1], True, [5]], 0.3
        ),
        "risk": rng.mostly(rng.randrange(200) / 10, _EDGE_CASE_NUMBERS[:-1]),
        "updated": rng.mostly(
            "2024-05-01", ["never", None, 20240501, *_EDGE_CASE_DATES[-4:]], 0.4
        ),
        "lock": rng.mostly(False, [True, True, None, "false", 0, {}], share=0.25),
    }
    return make_profile_document(
        **{name: value for name, value in attributes.items() if rng.random() < 0.93}
    )


def _generate_profile_rows(rng: _RandomDataGenerator) -> list[dict]:
    keys = [
        f"usr_profile_{customer}"
        for customer in (*_CUSTOMERS[:-9], "CUST-999", "guest", "")
    ]
    keys += [
        *_CUSTOMERS[:9],
        "usr_profile_CUST-5_old",
        "usr_profile_usr_profile_CUST-6",
        " ",
    ]
    payloads = (
        rng.mostly(
            json.dumps(_generate_profile_document(rng)), _EDGE_CASE_PROFILES, share=0.2
        )
        for _ in keys
    )
    return [
        {"profile_key": key, "profile_json": payload}
        for key, payload in zip(keys, payloads)
    ]


def _generate_export_rows(rng: _RandomDataGenerator) -> list[dict]:
    def generate_entry() -> str:
        key = rng.mostly(
            f"usr_profile_CUST-{rng.randrange(70, 100)}", ["", "{a", "é.b"]
        )
        value = rng.mostly(
            _generate_profile_document(rng),
            [None, 3, [], json.dumps(_generate_profile_document(rng))],
            share=0.3,
        )
        return (
            f"{json.dumps(key)} :\n{json.dumps(value, ensure_ascii=rng.random() < 0.5)}"
        )

    payloads = [
        "{" + ",".join(generate_entry() for _ in range(9)) + "}\n" for _ in range(9)
    ]
    payloads += [
        "",
        "{}",
        "null",
        f"[{payloads[0]}]",
        payloads[1][:-2],
        payloads[2] * 2,
        payloads[3] + "}",
    ]
    return [
        {
            "file_name": f"{n}.json",
            "exported_at": datetime(2024, 6, 1 + n % 3),
            "file_text": payload,
        }
        for n, payload in enumerate(payloads)
    ]


def _generate_product_row(rng: _RandomDataGenerator, product_id: str) -> dict:
    return {
        "product_id": product_id,
        "category": rng.label(_CATEGORIES),
        "color": rng.mostly(
            "Oat", [None, "", "N/A", "none", " None", 'a,"b"\nc'], share=0.6
        ),
        "eco_friendly": rng.choice(
            ["True", "False", "YES", "1", "y", " True", "true\n", None]
        ),
        "total_revenue": rng.amount(5_000),
        "total_units_sold": rng.whole(200),
        "gross_margin": rng.mostly(
            rng.choice([0.2, 0.45, 0.5, 0.7]), _EDGE_CASE_AMOUNTS
        ),
        "average_days_in_inventory": rng.choice([10, 60, 61, 61, 120, None]),
        "return_rate": rng.mostly(rng.choice([0.05, 0.1, 0.3]), [None, math.nan]),
        "storage_cost_per_unit": rng.mostly(
            rng.choice([0.5, 0.752]), _EDGE_CASE_AMOUNTS
        ),
    }


def _generate_shift_row(rng: _RandomDataGenerator) -> dict:
    fields = [rng.label(_MONTHS), rng.label(["A. Ash", '"B. Birch'])]
    fields += [
        rng.mostly(str(rng.randrange(500)), _EDGE_CASE_NUMBERS[:-1]) for _ in range(8)
    ]
    included_fields = fields[: rng.mostly(9, [0, 1, 5, 10])]
    return {"raw_line": "~".join(field or "" for field in included_fields)}


def _generate_pnl_row(rng: _RandomDataGenerator) -> dict:
    amounts = {
        field.name: rng.amount(9_000) if field.kind == "double" else rng.whole(900)
        for field in TABLES["monthly_pnl"].fields
    }
    month = rng.mostly(
        rng.choice(_MONTHS[1:]), [None, "2024-01 ", "2025-07"], share=0.3
    )
    return amounts | {"pnl_month": month}


def _generate_ad_spend_row(rng: _RandomDataGenerator) -> dict:
    edge_case_months = [
        None,
        "",
        " 2024-01",
        "2024-02\t",
        "2024-03-01 00:00:00",
        "2026-01",
        "soon",
    ]
    return {
        "spend_month": rng.mostly(rng.choice(_MONTHS), edge_case_months),
        "channel": rng.label([*_CHANNELS, "Podcast"]),
        "ad_spend": rng.amount(200),
    }


def generate_raw_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    fees = [
        ("Bedding", "Standard", 0.5),
        ("Bedding", "Standard", 0.5),
        ("Décor", "Standard", 0.75),
        ("DÉCOR\xa0", " standard", 0.9),
        ("Décor", "Eco-Friendly", math.nan),
        ("Add-Ons", "Eco-Friendly", 0.1),
        ("Add-Ons", "Eco-Friendly", 0.2),
        ("kids' 2nd-hand  élan", None, None),
        (None, "Standard", 9.0),
        ("", "Standard", 1.0),
    ]
    rate_card_columns = [field.name for field in TABLES["rate_card"].fields]
    xlsx_bytes = files.build_xlsx(
        [["Month", "Channel", "AdSpend"], ["2024-01", "Email", 5]]
    )
    sqlite_bytes = files.build_sqlite_db(
        {"sales (customer, date, amount)": [("CUST-1", "2024-01-01", 5)]}
    )
    return {
        "order_ledger": _generate_ledger_rows(rng),
        "customer_profiles": _generate_profile_rows(rng),
        "profile_exports": _generate_export_rows(rng),
        "sku_catalog": [
            _generate_product_row(rng, sku)
            for sku in (*_PRODUCTS[:-2], "SKU-99", "NA", "")
        ],
        "ops_log": [_generate_shift_row(rng) for _ in range(150)],
        "monthly_pnl": [_generate_pnl_row(rng) for _ in range(20)],
        "marketing_spend": [_generate_ad_spend_row(rng) for _ in range(250)],
        "rate_card": [dict(zip(rate_card_columns, fee)) for fee in fees],
        "spend_files": [
            {"file_name": "whole.xlsx", "file_bytes": xlsx_bytes},
            {"file_name": "cut.xlsx", "file_bytes": xlsx_bytes[:99]},
        ],
        "shop_databases": [
            {"file_name": "shop.db", "file_bytes": sqlite_bytes},
            {"file_name": "junk.db", "file_bytes": b"junk" * 99},
        ],
    }
