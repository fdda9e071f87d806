"""Small raw tables covering edge cases. All values, including malformed ones, are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from crisper.schemas import CHUNK_HEADERS, PERISHABLE_CATEGORIES

NAN = float("nan")
FIRST_DAY = date(2024, 1, 25)
# Two date ranges, chosen to cover three months, a leap day and a daylight saving time transition.
DAYS = [FIRST_DAY + timedelta(offset) for offset in (*range(10), *range(33, 47))]
STORES = ["S1", "S2", "S3", "S4", "s1", "S1 "]
PRODUCTS = ["P1", "P1", "P1", "P2", "P3", "P4", "p1", "Ü5", "😀", "～"]
BAD_DATES = [
    *(None, "", "n/a", "2024-02-30", "31/12/2023", "2024-1-5", "2/29/2023", "1/5/24"),
    *(
        " 2024-02-01",
        "2024-02-01\n",
        "2024-02-01T00:00",
        "2024-02-1 ",
        "2024-02",
        "٢٠٢٤-٠٢-٠١",
    ),
]
EDGE_CASE_TEXTS = [
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    " padded ",
    "豆腐",
    "NaN",
    "",
]
HEADER = list(CHUNK_HEADERS.values())


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case records for every raw table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    hot_day = {"weather_date": str(FIRST_DAY), "meantemp": 26.0, "humidity": 81.0}
    hot_day_receipt = {
        "product_id": "P2",
        "category": "Dairy",
        "date_received": str(FIRST_DAY),
    }
    boundary_receipts = [
        {**hot_day_receipt, "stock_quantity": stock} for stock in (-3, 49, 49, 50, None)
    ]
    receipts = generator.numbered(
        [generator.receipt() for _ in range(70)] + boundary_receipts
    )
    return {
        "store_inventory": generator.numbered(generator.inventory()),
        "product_receipts": receipts,
        "spoilage_labels": [
            {
                "receipt_line_no": receipt["line_no"],
                "spoiled": generator.choice([0, 0, 1, 1, 7]),
            }
            for receipt in receipts[:50]
        ],
        "weather_history": generator.numbered(
            [{}, hot_day, *generator.weather(DAYS[:17])]
        ),
        "weather_recent": generator.numbered(
            [{}, *generator.weather(DAYS[15:], wind_speed=4.5)]
        ),
        "promo_customers": [
            generator.card_holder(
                resp=generator.mostly(generator.randint(0, 1), None, 9)
            )
            for _ in range(90)
        ],
        "promo_targets": [generator.card_holder() for _ in range(40)],
        "chunk_messages": generator.messages(),
        "handover_bundles": [
            {
                "bundle_id": bundle_id,
                "received_at": datetime(2024, 1, 1),
                "payload": payload,
            }
            for bundle_id, payload in enumerate(generator.payloads())
        ],
        "product_terms": generator.master_file(
            "product_id",
            PRODUCTS,
            14,
            shelf_life_days=8,
            purchase_cents=90,
            sale_cents=200,
        ),
        "store_capacity": generator.master_file(
            "store_id", STORES, 7, capacity_units=400
        ),
        "central_supply": generator.master_file(
            "product_id", PRODUCTS, 70, day_no=7, units=90
        ),
    }


def csv_text(header: list[str], rows: list[list], line_terminator: str = "\n") -> str:
    """Serialize the header and rows to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue()


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_value, *edge_cases):
        return typical_value if self.random() < 0.85 else self.choice(edge_cases)

    def numbered(self, records: list[dict]) -> list[dict]:
        """Assign sparse line numbers and return the records in random order."""
        lines = [{**record, "line_no": n**3 - 50} for n, record in enumerate(records)]
        return self.sample(lines, len(lines))

    def master_file(
        self, key_column: str, ids: list[str], num_rows: int, **max_values: int
    ) -> list[dict]:
        def make_record() -> dict:
            values = {
                name: self.mostly(self.randint(1, max_value), None, 0, -2)
                for name, max_value in max_values.items()
            }
            return {key_column: self.mostly(self.choice(ids), None, ""), **values}

        return self.numbered([make_record() for _ in range(num_rows)])

    def spelled(self, day: date) -> str | None:
        date_strings = [
            day.isoformat(),
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
        ]
        return self.mostly(self.choice(date_strings), *BAD_DATES)

    def category(self) -> str | None:
        return self.mostly(
            self.choice(PERISHABLE_CATEGORIES), None, "", "dairy", "Home, Garden"
        )

    def report(self, store: str) -> dict:
        inventory_level = self.randint(0, 80)
        return {
            "store_id": self.mostly(store, store, None, ""),
            "product_id": self.mostly(self.choice(PRODUCTS), "P9", None, ""),
            "category": self.category(),
            "store_region": self.mostly("North", "South", "north", None, ""),
            "inventory_level": self.mostly(inventory_level, None, -3, 0),
            "units_sold": self.mostly(
                min(inventory_level, self.randint(0, 50)), None, -2, 9000
            ),
            "units_ordered": self.mostly(self.randint(0, 60), None, -1),
            "demand_forecast": self.mostly(
                self.randint(-40, 600) / 10, None, NAN, 20.0
            ),
            "price": self.mostly(
                self.randint(100, 900) / 100, None, NAN, 0.0, -1.0, 1e-5, 2.5e7
            ),
            "discount": self.mostly(self.choice([0, 0, 10, 20]), None, -5, 100, 150),
            "weather_condition": self.mostly(
                "Sunny", None, "long, " * 2000, *EDGE_CASE_TEXTS
            ),
            "holiday_promotion": self.mostly(0, 1, 1, 2, None),
            "competitor_pricing": self.mostly(self.randint(100, 900) / 100, None, NAN),
            "seasonality": self.mostly(self.choice(["Winter", "Spring"]), None, ""),
        }

    def inventory(self) -> list[dict]:
        lines = [
            {
                "inventory_date": self.spelled(self.choice(DAYS)),
                **self.report(self.choice(STORES)),
            }
            for _ in range(900)
        ]
        hot_key = {"inventory_date": "2024-03-01", "store_id": "S1", "product_id": "P1"}
        lines += [{**self.report("S1"), **hot_key} for _ in range(450)]
        for day in DAYS:
            zero_sales = {
                "inventory_date": str(day),
                "product_id": "P2",
                "units_sold": 0,
            }
            lines.append({**self.report("S5"), **zero_sales})
        return [{}, *self.sample(lines, len(lines))]

    def receipt(self) -> dict:
        prices = [
            "4.50",
            "$4.50 ",
            "$1,149.00",
            "ask",
            "$1.234",
            "$.5",
            "-$2",
            None,
            "",
        ]
        return {
            "product_id": self.mostly(self.choice(PRODUCTS), "P8", None, ""),
            "product_name": self.choice(
                ["Milk", "Milk", "milk", None, self.choice(EDGE_CASE_TEXTS)]
            ),
            "category": self.mostly("Dairy", self.category()),
            "unit_price": self.choice(["$4.50", self.choice(prices)]),
            "stock_quantity": self.mostly(self.randint(0, 400), None, -3, 4, 5, 49, 50),
            "date_received": self.mostly(
                self.spelled(self.choice(DAYS)), "7/4/2031", "1/1/1500"
            ),
        }

    def weather(self, days: list[date], **extra_fields: float) -> list[dict]:
        return [
            {
                "weather_date": self.spelled(day),
                "meantemp": self.mostly(
                    self.choice([30.5, 26.0, 25.0, 21.0]), None, NAN, -9.0
                ),
                "humidity": self.mostly(
                    self.choice([95.0, 81.0, 80.0, 71.0]), None, NAN, 140.0
                ),
                **{
                    name: self.mostly(value, None, NAN)
                    for name, value in extra_fields.items()
                },
            }
            for day in days
            for _ in range(self.choice([0, 1, 1, 1, 1, 2]))
        ]

    def card_holder(self, **extra_fields: int | None) -> dict:
        return {
            "customer_id": self.choice(
                [1, None, self.randint(2, 40), self.randint(2, 40)]
            ),
            "card_tenure": self.mostly(
                self.randint(0, 20) * 5.0, None, NAN, float("inf")
            ),
            "num_promoted": self.mostly(self.randint(0, 4), None),
            "avg_bal": self.mostly(self.randint(0, 9000) / 4, None, NAN, -50.0, 1e12),
            **extra_fields,
        }

    def feed_file(self, store: str, day: date) -> str:
        header = self.choice(
            [
                HEADER,
                HEADER[::-1],
                HEADER[:-2],
                [*HEADER, "Product_ID", "Stock Quantity"],
                [
                    name.replace("Category", "Catagory").replace(" ", "_")
                    for name in HEADER
                ],
            ]
        )
        rows = []
        for _ in range(self.randint(0, 7)):
            values = {"day": self.spelled(day), **self.report(store)}
            values["discount"] = self.mostly(
                values["discount"], "ten", "5.0", "+5", " 5", 2**31
            )
            fields = {CHUNK_HEADERS[name]: value for name, value in values.items()}
            row = [
                fields.get(name.replace("_", " ").replace("Cata", "Cate"))
                for name in header
            ]
            rows.append(self.mostly(row, row, [], row[:4], [*row, "extra"]))
        return csv_text(header, rows, self.choice(["\n", "\r\n"]))

    def messages(self) -> list[dict]:
        messages = []
        for message_id in range(1, 120):
            store = self.choice(STORES)
            day = self.choice(DAYS[-9:]) + timedelta(2)
            filename = self.mostly(f"inventory_chunk_{store}_{day}.csv", "nameless.csv")
            content = {"file": filename, "data": self.feed_file(store, day)}
            body = json.dumps(content)
            malformed_bodies = [
                None,
                "",
                "ping",
                "null",
                body[:-9],
                f"{body} x",
                body * 2,
                f"[{body}]",
            ]
            for invalid_value in (7, "", None):
                malformed_bodies += [
                    json.dumps({**content, key: invalid_value}) for key in content
                ]
            enqueued_at = datetime.fromordinal(day.toordinal()) + timedelta(
                hours=self.randint(-2, 12) * 8
            )
            message = {"message_id": message_id, "enqueued_at": enqueued_at}
            messages += [
                {**message, "body": self.mostly(body, *malformed_bodies)}
            ] * self.mostly(1, 2, 3)
        return self.sample(messages, len(messages))

    def payloads(self) -> list[str | None]:
        def make_fact_record() -> dict:
            return {
                "Product_ID": self.mostly(self.choice(PRODUCTS), None, "", NAN, "NaN"),
                "Category": self.mostly(
                    "Dairy", NAN, 'quoted ": NaN', *EDGE_CASE_TEXTS
                ),
                "Stock_Quantity": self.mostly(
                    self.choice([12, 12.0, 70]), 12.5, NAN, "", "few"
                ),
                self.choice(["Units_Sold", "Units Sold"]): self.mostly(
                    self.randint(0, 90), None
                ),
                "meantemp": self.mostly(self.choice([26, 21.5]), NAN, "", None),
                "humidity": self.mostly(85.25, NAN, "wet"),
                "Date_Received": self.spelled(self.choice(DAYS)),
            }

        payloads = [
            json.dumps(
                {
                    "status": "ok",
                    "fact": [
                        self.mostly(make_fact_record(), {}, None, 5)
                        for _ in range(self.randint(0, 9))
                    ],
                    "dim_products": [{"Product_ID": "P1", "Product_Name": "Milk"}],
                    "dim_dates": self.choice([[], None, [{"Date": "2024-01-25"}]]),
                },
                indent=self.choice([None, 1]),
            )
            for _ in range(20)
        ]
        longest = max(payloads, key=len)
        malformed_payloads = [
            None,
            "",
            "null",
            longest[:-20],
            longest + longest,
            f"[{longest}]",
        ]
        return [*payloads, longest, "{}", '{"fact": 5}', *malformed_payloads]
