"""Data quality rules for financial statements, shared by audits, validation and alerts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT


@dataclass(frozen=True)
class AccountingIdentity:
    """A rule that ``total`` equals the signed sum of ``parts`` from the same statement."""

    name: str
    statement: str
    total: str
    parts: Mapping[str, int]

    def sides(self, get_metric: Callable[[str, str], Column]) -> tuple[Column, Column]:
        """Return ``reported`` and ``derived`` totals, using ``get_metric(statement, metric)``."""
        derived = sum(
            sign * get_metric(self.statement, part) for part, sign in self.parts.items()
        )
        return get_metric(self.statement, self.total).alias("reported"), derived.alias(
            "derived"
        )


ACCOUNTING_IDENTITIES = (
    AccountingIdentity(
        "gross_profit",
        INCOME_STATEMENT,
        "grossProfit",
        {"totalRevenue": 1, "costOfSales": -1},
    ),
    AccountingIdentity(
        "net_income",
        INCOME_STATEMENT,
        "netIncome",
        {"pretaxResult": 1, "taxCharge": -1},
    ),
    AccountingIdentity(
        "assets", BALANCE_SHEET, "bookAssets", {"bookLiabilities": 1, "ownersEquity": 1}
    ),
    AccountingIdentity(
        "cash_change",
        CASH_FLOW,
        "netCashChange",
        {"cashFromOperations": 1, "capitalSpend": -1, "cashFromFunding": 1},
    ),
)


def business_rules(revenue: Column, gross_profit: Column) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null operand is not a violation."""
    return {
        "negative_revenue": revenue < 0,
        "gross_above_revenue": gross_profit > revenue,
    }


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the violated rules as an array, in the given order."""
    return F.array_compact(
        F.array(*[F.when(violated, name) for name, violated in rules.items()])
    )
