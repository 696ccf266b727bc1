"""Account classification. Only the ``subject_code`` prefix determines the class, as account names are unreliable."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The first digit of each account class.
ASSET = "1"
LIABILITY = "2"
EQUITY = "3"
INCOME = "4"
EXPENSE = "5"
PROFIT_AND_LOSS = "6"

CASH = "10"
RETAINED_EARNINGS = "300"


class ClassPrefixes(NamedTuple):
    """The account code prefixes that define the four balance sheet totals."""

    assets: str
    liabilities: str
    income: str
    expenses: str


# BROAD totals entire account classes; NARROW totals only the main account of each class.
BROAD = ClassPrefixes(ASSET, LIABILITY, INCOME, EXPENSE)
NARROW = ClassPrefixes("100", "200", "400", "500")


def in_class(*prefixes: str, code: str = "subject_code") -> Column:
    """Return whether the account code starts with any of the prefixes."""
    return reduce(operator.or_, (col(code).startswith(prefix) for prefix in prefixes))


def is_carried_forward(code: str = "subject_code") -> Column:
    """Return whether the account is an asset or liability, the only classes carried into the next month."""
    return in_class(ASSET, LIABILITY, code=code)


def is_expense_debit() -> Column:
    """Return whether the posting is a debit to an expense account, which excludes refunds."""
    return in_class(EXPENSE) & (col("amount") > 0)


def classify_account(prefixes: ClassPrefixes) -> Column:
    """Map the account code to the name of its balance sheet total, or null if no prefix matches."""
    return (
        when(in_class(prefixes.assets), "asset")
        .when(in_class(prefixes.liabilities), "liability")
        .when(in_class(prefixes.income), "income")
        .when(in_class(prefixes.expenses), "expense")
    )


def account_class() -> Column:
    """Map the account code to its class name, including classes excluded from the totals."""
    return (
        classify_account(BROAD)
        .when(in_class(EQUITY), "equity")
        .when(in_class(PROFIT_AND_LOSS), "profit_and_loss")
        .otherwise("other")
    )
