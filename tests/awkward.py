"""Small synthetic tables with a high proportion of edge cases.

All values are generated for the tests, and malformed values are intentional. IDs come from
small ranges, so order IDs repeat across products, shipments tie on their dates, and
late-arriving rows collide with rows already loaded.
"""

from __future__ import annotations

import csv
import random
from datetime import UTC, date, datetime, timedelta

from tallydock.feeds import FULFILLMENT, ORDERS
from tests.support import to_export_record, csv_text

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_BAD_DATES = (
    "",
    "tbd",
    "2025",
    "2025-02-30",
    "13/01/2025",
    "3/4/25",
    " 2025-03-04",
    "2025-03-04\n",
    "0000-01-01",
)
_NOTES = (
    *[None] * 5,
    "",
    " ",
    "Partial, 3 on backorder",
    "IMPARTIAL count",
    "2 ON BACKORDER, then 5 on backorder",
    "1234567890 on backorder",
    "4  on backorder",
    'said "ok",\r\nleft at dock\\2',
    "entregado en recepción",
)
_BROKEN_FIELDS = {
    ORDERS: {
        "order_id": (None, " ", "12.0", "9" * 20, "١٢"),
        "customer_code": ("", "\t"),
        "product_code": (None, NO_BREAK_SPACE),
        "ordered_qty": ("", "0", "-1", "six", "2.5"),
        "order_date": ("", "2025-02-30", "15-01-2024"),
        "requested_ship_date": ("soon",),
        "region": ("west", "UNKNOWN"),
    },
    FULFILLMENT: {
        "fulfillment_id": (None, "F-123", "f-1234", "F-1234x"),
        "sku": ("  ",),
        "shipped_qty": (None, "0", "1e3"),
        "ship_date": ("", None),
        "carrier": ("ups", "Pigeon"),
    },
}


class _RecordGenerator(random.Random):
    def product(self) -> str:
        number = self.choice((0, 0, 0, 1, *[self.randrange(70)] * 6))
        return self.choice(
            (*["AB-{}-X"] * 9, "ab{}x", " -AB-{}X- ", "AB-{}-É", "AB\N{EN DASH}{}X")
        ).format(number)

    def date_text(self, month_first: bool, valid: bool) -> str:
        if not valid and self.random() < 0.08:
            return self.choice(_BAD_DATES)
        day = date(2025, 5, 20) + timedelta(
            self.randrange(0, 160, self.choice((1, 10)))
        )
        if month_first:
            return self.choice((f"{day:%m/%d/%Y}", f"{day.month}/{day.day}/{day.year}"))
        return self.choice((str(day), str(day), f"{day.year}-{day.month}-{day.day}"))

    def order(self, valid: bool = False) -> dict:
        return {
            "order_id": self.randrange(-2, 330),
            "customer_code": f"C-{self.randrange(14)}",
            "customer_name": self.choice(
                (
                    None,
                    "",
                    " ",
                    "Elm  Clinic",
                    f"Elm{NO_BREAK_SPACE}Clinic\t",
                    "ELM",
                    "Élm",
                )
            ),
            "product_code": self.product() if valid or self.random() > 0.01 else "-",
            "product_description": self.choice((None, "", "Mesh", 'Mesh, 5"', "mesh")),
            "ordered_qty": self.choice(
                (1, 2, 2, 2, 3, 10) if valid else (-40, 0, 1, 2, 2, 2, 2, 3, 3, 10)
            ),
            "order_date": self.date_text(self.random() < 0.5, valid),
            "requested_ship_date": self.choice(
                (None, "12/31/2099", *[self.date_text(False, valid)] * 6)
            ),
            "region": self.choice(
                (None, "WEST", "SOUTH")
                if valid
                else (None, "WEST", "SOUTH", "UNKNOWN", "west", "")
            ),
            "rep_id": self.choice((None, "R-1")),
        }

    def shipment(self, valid: bool = False) -> dict:
        order_id = self.choice((7, *[self.randrange(-2, 350)] * 12))
        order_ref = self.choice(
            (*["{}"] * 12, " {}\t", "+0{}", "{}.0", "PO-{}", "", "none", "9" * 20)
        ).format(order_id)
        return {
            "fulfillment_id": f"F-{self.choice((1, *[self.randrange(600)] * 30)):04d}",
            "order_ref": None if self.random() < 0.25 else order_ref,
            "account_id": self.choice(
                (None, "C-1", f"A-{self.randrange(40)}", *[f"A-{order_id % 25}"] * 4)
            ),
            "sku": self.product().replace("-", "", self.randrange(3))
            + self.choice(("Q", *[""] * 20)),
            "shipped_qty": self.choice(
                (1, 2, 2, 2, 3) if valid else (-1, 0, 300, *[1, 2, 2, 2, 3] * 4)
            ),
            "ship_date": self.date_text(False, valid),
            "carrier": self.choice(
                (None, "UPS", "FedEx") if valid else (None, "UPS", "FedEx", "ups", "")
            ),
            "delivery_confirmed": self.choice((None, True, False)),
            "notes": self.choice(_NOTES),
        }

    def with_repeats(self, rows: list[dict], make_record=None) -> list[dict]:
        """Add exact duplicates and, if ``make_record`` is given, near-duplicates with one column regenerated."""
        duplicates = self.choices(rows, k=len(rows) // 12)
        for row in self.choices(rows, k=len(rows) // 8) if make_record else []:
            column = self.choice(list(row)[1:])
            duplicates.append(row | {column: make_record()[column]})
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def late(self, make_record) -> list[dict]:
        start = datetime(2025, 9, 1, 23, 30, tzinfo=UTC)
        arrivals = [
            {
                "arrival_id": arrival_id,
                **make_record(),
                "arrived_at": start + timedelta(minutes=20 * self.randrange(12)),
            }
            for arrival_id in range(90)
        ]
        return self.with_repeats(arrivals)

    def exported(self, record: dict) -> dict:
        """Convert a record's values to strings and add noise that does not fail validation."""
        record = to_export_record(record)
        column = self.choice([name for name in record if name != "ship_date"])
        if self.random() < 0.2:
            record[column] = self.choice(
                (" {}", "{}\t", NO_BREAK_SPACE + "{}", "{}")
            ).format(record[column] or "")
        if "delivery_confirmed" in record:
            record["delivery_confirmed"] = self.choice(
                (None, "TRUE", " Yes", "0", "y", "unsure")
            )
        return record

    def archive(
        self, feed, records: list[dict], make_record, failure_modes: list[str]
    ) -> list[dict]:
        rows = []
        for offset, failure_mode in enumerate(failure_modes):
            records = [
                (
                    record
                    if self.random() > 0.1
                    else make_record() | {feed.key: record[feed.key]}
                )
                for record in records
            ]
            export = [
                self.exported(record) for record in records if self.random() > 0.1
            ]
            if failure_mode == "missing":
                continue
            if failure_mode == "broken":
                export += [
                    export[0] | {name: value}
                    for name, values in _BROKEN_FIELDS[feed].items()
                    for value in values
                ]
                export.append(dict.fromkeys(feed.columns))
            if failure_mode == "repeated id":
                export.append(
                    self.exported(make_record())
                    | {"order_id": f"+0{export[0]['order_id'].strip()}"}
                )
            if failure_mode == "unreadable date":
                export.append(export[0] | {"ship_date": "pending"})
            rows += [
                record | {"export_date": date(2026, 1, 1 + 2 * offset)}
                for record in export
            ]
        return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]

    def file(self, file_id: int) -> dict:
        feed, make_record = self.choice(
            ((ORDERS, self.order), (FULFILLMENT, self.shipment))
        )
        records = [
            self.exported(make_record(valid=True))
            for _ in range(self.choice((0, 1, 3, 25)))
        ]
        columns = self.sample(feed.columns, len(feed.columns)) + self.choice(
            ([], [], ["memo"], ["z, y", "Sku", ""])
        )
        if self.random() < 0.25:
            columns.remove(self.choice((feed.columns[-2], feed.columns[-2], feed.key)))
        if records and self.random() < 0.2:
            name, values = self.choice(list(_BROKEN_FIELDS[feed].items()))
            records[-1][name] = self.choice(values)
        line_end = self.choice(("\n", "\r\n"))
        quoting = self.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        text = csv_text(
            feed, records, columns, lineterminator=line_end, quoting=quoting
        )
        newline_variants = (
            *[text] * 12,
            text.removesuffix(line_end),
            text + line_end * 2,
        )
        malformed_variants = (
            "",
            line_end + text,
            text + "1,2",
            text + '""',
            text + " \n",
            text + "1," * 20 + '5" roll',
        )
        return {
            "file_id": file_id,
            "feed": self.choice((*[feed.name] * 20, "Orders")),
            "file_name": f"office {self.randrange(50)}/é.csv",
            "received_at": datetime(2025, 8, 1 + self.randrange(3), tzinfo=UTC),
            "csv_text": self.choice(newline_variants + malformed_variants),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables."""
    generator = _RecordGenerator(seed)
    exported_orders = [
        generator.order(valid=True) | {"order_id": order_id}
        for order_id in range(0, 330, 4)
    ]
    exported_shipments = [generator.shipment(valid=True) for _ in range(120)]
    order_failure_modes = [
        "broken",
        "",
        "repeated id",
        "missing",
        "",
        "",
        "",
        "",
        "broken",
    ]
    shipment_failure_modes = [
        "",
        "",
        "",
        "",
        "broken",
        "",
        "unreadable date",
        "broken",
        "missing",
    ]
    return {
        "raw_orders": generator.with_repeats(
            [generator.order() for _ in range(260)], generator.order
        ),
        "raw_fulfillment": generator.with_repeats(
            [generator.shipment() for _ in range(420)], generator.shipment
        ),
        "late_orders": generator.late(generator.order),
        "late_fulfillment": generator.late(generator.shipment),
        "order_export": generator.archive(
            ORDERS,
            exported_orders,
            lambda: generator.order(valid=True),
            order_failure_modes,
        ),
        "fulfillment_export": generator.archive(
            FULFILLMENT,
            exported_shipments,
            lambda: generator.shipment(valid=True),
            shipment_failure_modes,
        ),
        "export_files": [generator.file(file_id) for file_id in range(80)],
    }
