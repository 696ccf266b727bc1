"""Registry of reports that only require a processed journal. All preserve the exact posting amounts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallybook.models import trends
from tallybook.operators import (
    audit,
    balances,
    flows,
    reports,
    settlements,
    spending,
    statements,
)

BOOK_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trial_balance": reports.trial_balance,
    "general_ledger": reports.general_ledger,
    "income_statement": reports.income_statement,
    "cash_flow_statement": reports.cash_flow_statement,
    "net_worth_by_month": statements.net_worth,
    "average_daily_balance": balances.average_daily_balances,
    "overdrawn_periods": balances.overdrawn_periods,
    "open_item_ageing": settlements.open_items,
    "settlement_matching": settlements.match_repayments,
    "account_flows": flows.account_flows,
    "top_payees": spending.top_payees,
    "spending_trend": spending.spending_trend,
    "recurring_payments": spending.recurring_payments,
    "duplicate_payments": spending.duplicate_payments,
    "refund_matching": spending.match_refunds,
    "unbalanced_causes": audit.unbalanced_causes,
    "profit_transfer_check": audit.profit_transfers,
    "amount_outliers": audit.amount_outliers,
    "expense_trend_fit": trends.expense_trends,
}
# These reports use the posting number as a key, but legs of a split entry may share one if all legs were kept.
REPORTS_REQUIRING_UNIQUE_POSTING_NO = frozenset(
    {
        "general_ledger",
        "open_item_ageing",
        "settlement_matching",
        "duplicate_payments",
        "refund_matching",
    }
)


class SharedNumbersError(ValueError):
    """Raised when a report requires unique posting numbers but the journal contains duplicates."""


def build_book_report(name: str, postings: DataFrame) -> DataFrame:
    """Build the named report from ``BOOK_REPORTS``, formatting months as strings."""
    if name in REPORTS_REQUIRING_UNIQUE_POSTING_NO:
        duplicate = (
            postings.groupBy("ledger_id", "posting_no")
            .count()
            .filter("count > 1")
            .first()
        )
        if duplicate:
            raise SharedNumbersError(
                f"{name} needs unique numbers, but ledger {duplicate[0]} repeats {duplicate[1]}"
            )
    report = BOOK_REPORTS[name](postings)
    return statements.spell_months(report) if "month" in report.columns else report
