"""Small test tables covering edge cases: ties, duplicates, nulls, extreme values and a hot key.

All data here, including the malformed responses and CSV lines, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import accumulate, product

from ledgerloom.functions.rules import ACCOUNTING_IDENTITIES
from ledgerloom.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME_STATEMENT,
    LONG_COLUMNS,
    OVERVIEW,
    STATEMENT_TYPES,
)
from tests.support import add_row_ids

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)

TICKERS = [
    "HOT",
    "NA",
    "aaa",
    "AAA",
    "AAA ",
    "",
    "#1",
    "Ü",
    "ｚ",
    "\U0001f600",
    "B,B",
    "CCC",
]
UNREGISTERED_TICKERS = ["NEW", " HOT", "A.VERY.LONG.TICKER", "null"]
COMPANY_NAMES = [
    "Hot, Inc.",
    'Q "uoted"',
    None,
    "",
    "a\\b\\",
    " pad ",
    "a\nb",
    "c\r\nd",
    "e\rf",
    "é",
]
DATES = [
    date(1500, 3, 1),
    date(2019, 12, 31),
    date(2020, 12, 15),
    date(2021, 12, 30),
    date(2022, 1, 31),
    date(2022, 12, 31),
    date(2024, 2, 29),
]
INVALID_DATES = [
    None,
    "",
    "2024",
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    " 2022-12-31",
    "2022-12-31T",
]
METRICS = {
    INCOME_STATEMENT: [
        "totalRevenue",
        "grossProfit",
        "operatingIncome",
        "netIncome",
        "costOfSales",
    ],
    BALANCE_SHEET: ["totalCurrentAssets", "totalCurrentLiabilities", "bookAssets"],
    CASH_FLOW: ["netIncome"],
}
EDGE_CASE_METRICS = [
    "revenueTotal",
    "NetIncome",
    "netIncome ",
    "a b-c",
    "a_b_c",
    "x.`y`",
    "Ticker",
    "",
]
EDGE_CASE_VALUES = [
    *[
        '" 12 "',
        '"+5"',
        '"007"',
        "42",
        "-0",
        f'"{LONG_MAX}"',
        f"{LONG_MIN}",
        f"{LONG_MAX + 1}",
    ],
    *[
        "null",
        '"None"',
        '"--"',
        '""',
        '"1.5"',
        "2.0",
        "1e3",
        '"1,000"',
        '"\\t7"',
        '"7\\n"',
        '"٣"',
    ],
    *["true", "[1]", '{"a": 1}', '"- 1"', '"000000000000000000000009"'],
]
THROTTLED_BODY = '{"Information": "over the API call frequency"}'
FAILED_BODIES = [
    *[None, "", "null", "[]", "[{}]", "{}", "<html>", '{"annualReports": [{"a": "1"'],
    *['{"annualReports": []} x', '{"annualReports": []}{}', "{'annualReports': []}"],
    *['{"annualReports": null}', '{"annualReports": "[]"}', '{"annualReports": {}}'],
    *[
        '{"annualReports": [{}, null]}',
        '{"annualReports": [[]]}',
        '{"AnnualReports": []}',
    ],
    '{"annualReports": [1], "Information": "API call frequency"}',
    '{"annualReports": [], "Information": "API call frequency"}',
    '{"annualReports": [{}], "annualReports": []}',
    '{"annualReports": 5, "annualReports": [{}]}',
    '{"annualReports": [{}], "annualReports": "[]"}',
    '{"Information": "api call frequency"}',
    '{"Information": "API\\u0020call frequency"}',
    '{"Information": "API call frequency"',
    '{"Information": null, "Error Message": "Unknown"}',
    '{"nested": {"Information": "API call frequency", "annualReports": []}}',
    ' {\n"annualReports":\n[ {} ]\n}\n',
]
OVERVIEW_BODIES = [
    *[
        '{"Name": "First Name"}',
        '{"Name": " Second "}',
        '{"Name": null}',
        '{"Name": ""}',
        "{}",
    ],
    *[
        '{"Listing": {"Name": "Inner"}}',
        '{"Name": "Cut',
        '{"Name": "a", "Name": "b"}',
        None,
    ],
]
EDGE_CASE_CSV_LINES = [
    *["", ",,,,", '"","","","",""', ",".join(LONG_COLUMNS), "HOT,Hot,2022-12-31"],
    ",".join(f'"{name}"' for name in LONG_COLUMNS),
    *[
        f"HOT,Hot,2022-12-31,netIncome,{v}"
        for v in ["", "--", '"1,000"', " 5", "+5", '"7"', "1,"]
    ],
    *[
        f"HOT,{name},2022-12-31,netIncome,1"
        for name in ['"open', 'mid"dle', '"a"b', '""""', "a\\"]
    ],
    f"HOT,Hot,2022-12-31,grossProfit,{LONG_MAX + 1}",
    f"BIG,Big,2022-12-31,grossProfit,{LONG_MAX}",
    *[f"HOT,Hot,{text or ''},netIncome,1" for text in INVALID_DATES],
]

# Timestamps near midnight, month end, and both daylight saving time transitions.
TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 59, 50),
    datetime(2025, 3, 9, 1, 55),
    datetime(2025, 3, 9, 2, 55),
    datetime(2025, 11, 2, 1, 55),
]
OFFSETS = [0, 0, 10, 14.999999, 15, 30, 300, 600, 600.000001, 900]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all input tables, skewed so ``HOT`` (company 1) has about a third of the rows."""
    generator = _TableGenerator(seed)
    facts = generator.facts()
    return {
        "watchlist": add_row_ids(
            zip([*UNREGISTERED_TICKERS, None, *TICKERS[:-1], "NEW", None])
        ),
        "companies": generator.companies(),
        "financial_statements": facts,
        "staged_facts": generator.staged(facts),
        "payloads": generator.payloads(),
        "ingest_runs": generator.runs(),
        "export_lines": generator.lines(facts),
        "expected_fields": [
            (statement, metric, index < 2)
            for statement, metrics in METRICS.items()
            for index, metric in enumerate(metrics)
        ],
        "quarantined_reports": generator.quarantined(),
        "quarantine_reviews": generator.reviews(),
    }


class _TableGenerator(random.Random):
    def mostly(self, default, alternatives, alternative_rate=0.15):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def moment(self):
        return self.choice(TIMESTAMPS) + timedelta(seconds=self.choice(OFFSETS))

    def value(self):
        extremes = [0, 0, -100, -7, 10**8, 10**10, LONG_MAX, LONG_MIN]
        return self.mostly(self.choice([100, 100, 200, 267]), extremes, 0.3)

    def date_text(self):
        return self.mostly(self.choice(DATES).isoformat(), INVALID_DATES)

    def companies(self):
        names = [*COMPANY_NAMES, *TICKERS[len(COMPANY_NAMES) :]]
        edge_case_timestamps = [None, datetime(2026, 1, 1)]
        timestamps = [
            self.mostly(self.choice(TIMESTAMPS), edge_case_timestamps, 0.4)
            for _ in names
        ]
        return add_row_ids(zip(TICKERS, names, timestamps))

    def facts(self):
        rows = []
        for company_id, fiscal_date, statement in product(
            [*range(1, 12), 99], DATES, STATEMENT_TYPES
        ):
            if self.random() < 0.7:
                for metric in [*METRICS[statement], self.choice(EDGE_CASE_METRICS)]:
                    row = (company_id, statement, fiscal_date, metric, self.value())
                    rows.append(
                        tuple(self.mostly(value, [None], 0.03) for value in row)
                    )
        rows += [
            (1, statement_type, DATES[-1], "netIncome", 5)
            for statement_type in ("", "cash_flow", "a/b=c")
        ]
        return add_row_ids(rows)

    def staged(self, facts):
        stored_facts = [fact[1:] for fact in facts if None not in fact]
        rows = []
        for batch_id in range(150):
            staged_at = self.moment()
            for _ in range(6):
                company_id, statement, fiscal_date, metric, value = self.choice(
                    stored_facts
                )
                key = (
                    company_id,
                    statement,
                    self.mostly(fiscal_date.isoformat(), [self.date_text()], 0.4),
                )
                key += (self.mostly(metric, EDGE_CASE_METRICS),)
                key = self.mostly(
                    key, [(1, INCOME_STATEMENT, "2022-12-31", "totalRevenue")], 0.33
                )
                rows.append(
                    (batch_id, staged_at, *key, self.mostly(value, [self.value()], 0.4))
                )
        for batch_id, rule in product(range(150, 170), ACCOUNTING_IDENTITIES):
            key = (self.choice([1, 1, 2, 99]), rule.statement, self.date_text())
            for metric in [rule.total, *rule.parts, rule.total][self.mostly(0, [2]) :]:
                value = self.mostly(0, [1, LONG_MAX, LONG_MIN])
                rows.append((batch_id, self.moment(), *key, metric, value))
        return add_row_ids(rows)

    def quarters(self):
        gaps = self.choices([79, 80, 91, 91, 91, 100, 101], k=12)
        fiscal_dates = [
            date(2020, 1, 1) + timedelta(offset) for offset in accumulate(gaps)
        ]
        json_prefixes = [
            self.report(INCOME_STATEMENT).removesuffix("}") for _ in fiscal_dates
        ]
        reports = [
            f'{prefix}, "fiscalDateEnding": "{day}"}}'
            for prefix, day in zip(json_prefixes, fiscal_dates)
        ]
        return f'{{"quarterlyReports": [{", ".join(reports + reports[:2])}]}}'

    def quarantined(self):
        rows = []
        for _ in range(120):
            ticker = self.mostly("HOT", TICKERS + UNREGISTERED_TICKERS, 0.6)
            statement = self.choice(STATEMENT_TYPES)
            report = self.mostly(self.report(statement), FAILED_BODIES[:10])
            rows.append((self.moment(), ticker, statement, "not_integer", report))
        return add_row_ids(rows)

    def reviews(self):
        fixes = [
            ("fiscalDateEnding", text)
            for text in ("2022-12-31", "2030-01-01", "soon", None)
        ]
        fixes += [
            ("totalRevenue", " 7 "),
            ("totalRevenue", None),
            ("new", "1"),
            (None, "1"),
            None,
        ]
        rows = []
        for _ in range(220):
            decision = self.mostly(
                "approve", ["reject", "defer", "Approve", "approve ", None], 0.3
            )
            corrections = self.mostly(self.choices(fixes, k=self.randrange(4)), [None])
            rows.append(
                (self.randrange(125), self.choice(TIMESTAMPS), decision, corrections)
            )
        rows = add_row_ids(rows)
        return rows + rows[:10]

    def report(self, statement):
        entries = [("fiscalDateEnding", json.dumps(self.date_text()))]
        entries.append(
            ("reportedCurrency", self.mostly('"USD"', ['"XTS"', '"None"'], 0.03))
        )
        for metric in [*METRICS[statement], self.choice(EDGE_CASE_METRICS)]:
            entries.append(
                (metric, self.mostly(f'"{self.value()}"', EDGE_CASE_VALUES, 0.25))
            )
        entries = [entry for entry in entries if self.random() < 0.93]
        duplicate_fields = {
            "fiscalDateEnding": '"2023-06-30"',
            "netIncome": "null",
            "totalRevenue": "9",
        }
        entries += self.mostly([], [[field] for field in duplicate_fields.items()])
        return (
            "{"
            + ", ".join(f"{json.dumps(key)}: {value}" for key, value in entries)
            + "}"
        )

    def body(self, api_function):
        if api_function == OVERVIEW:
            return self.choice(OVERVIEW_BODIES)
        reports = ", ".join(self.report(api_function) for _ in range(self.randrange(6)))
        valid_body = self.mostly(
            f'{{"annualReports": [{reports}]}}', ['{"annualReports": []}'], 0.2
        )
        return self.mostly(
            self.mostly(valid_body, FAILED_BODIES, 0.3), [THROTTLED_BODY], 0.2
        )

    def payloads(self):
        rows = []
        for _ in range(900):
            request = (
                self.randrange(12),
                self.choice([*TICKERS, *UNREGISTERED_TICKERS[:-1], "UNLISTED"]),
                self.choice([*STATEMENT_TYPES, OVERVIEW]),
            )
            request = self.mostly(request, [(1, "HOT", INCOME_STATEMENT)], 0.3)
            rows.append((*request, self.mostly(1, [2, 2, 2, 3], 0.35), self.moment()))
        rows = [(*row, self.body(row[2])) for row in rows]
        for ticker in [*TICKERS, "HOT", "HOT"]:
            rows.append(
                (12, ticker, INCOME_STATEMENT, 1, self.moment(), self.quarters())
            )
        rows = add_row_ids(rows)
        return rows + self.choices(rows, k=40) + [rows[0]] * 50

    def runs(self):
        rows = []
        for _ in range(120):
            started_at = self.moment()
            finished_at = self.mostly(self.moment(), [None, started_at], 0.3)
            account = self.mostly("main", ["Main", "spare", ""], 0.4)
            rows.append(
                (account, started_at, finished_at, self.mostly(0, [1, None], 0.3))
            )
        return add_row_ids(rows)

    def lines(self, facts):
        csv_lines = EDGE_CASE_CSV_LINES * 2
        complete_facts = [
            fact for fact in facts if None not in fact and abs(fact[5]) < 2**53
        ]
        for _, company_id, _, fiscal_date, metric, value in self.choices(
            complete_facts, k=500
        ):
            ticker = self.mostly(
                TICKERS[min(company_id, len(TICKERS)) - 1], ["HOT", "NEW"], 0.4
            )
            name = self.mostly("Plain", ['"Hot, Inc."', '"Q ""uoted"""', " pad "])
            csv_lines.append(
                f'"{ticker}",{name},{fiscal_date},{metric},{self.mostly(value, [3])}'
            )
        return add_row_ids((self.randrange(4), line) for line in csv_lines)
