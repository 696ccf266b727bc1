"""Standard accounting reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    grouping,
    lead,
    month,
    when,
    year,
)

from tallybook.functions.accounts import (
    ASSET,
    CASH,
    EQUITY,
    EXPENSE,
    INCOME,
    LIABILITY,
    in_class,
)
from tallybook.functions.money import safe_divide, sum_credits, sum_debits, sum_where
from tallybook.functions.numbering import entry_no
from tallybook.operators.charts import ACCOUNT_KEY, attach_categories
from tallybook.operators.journal import POSTING_KEY
from tallybook.operators.running import row_number, total, with_running_measures
from tallybook.operators.statements import (
    MONTH_KEY,
    accumulate,
    monthly_totals,
    with_month,
)


def trial_balance(postings: DataFrame) -> DataFrame:
    """Return the opening balance, debits, credits and closing balance per year for every account used to date."""
    yearly_totals = postings.groupBy(
        *ACCOUNT_KEY, year("posting_date").alias("used_in")
    ).agg(sum_debits().alias("year_debits"), sum_credits().alias("year_credits"))
    movement = F.expr("year_debits - year_credits")
    ledger_years = (
        yearly_totals.groupBy("ledger_id", col("used_in").alias("posting_year"))
        .agg(F.sum(movement).alias("out_of_balance"))
        .transform(accumulate, ["out_of_balance"], period="posting_year")
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("used_in")
    account_balances = yearly_totals.withColumns(
        {
            "closing": F.sum(movement).over(account_window),
            "next_used_in": lead("used_in").over(account_window),
        }
    )
    return (
        account_balances.join(ledger_years, "ledger_id")
        .filter(
            "posting_year >= used_in AND (next_used_in IS NULL OR posting_year < next_used_in)"
        )
        .selectExpr(
            "ledger_id",
            "posting_year",
            "subject_code",
            "closing - if(posting_year = used_in, year_debits - year_credits, 0) AS opening",
            "if(posting_year = used_in, year_debits, 0) AS debits",
            "if(posting_year = used_in, year_credits, 0) AS credits",
            "closing",
            "out_of_balance",
        )
    )


def general_ledger(postings: DataFrame) -> DataFrame:
    """Return every posting with its contra account and its row number and running balance within its account."""
    entry_window = Window.partitionBy("ledger_id", entry_no())
    amount = col("amount")
    code = col("subject_code")
    opposite_codes = when(
        amount > 0, collect_set(when(amount < 0, code)).over(entry_window)
    ).when(amount < 0, collect_set(when(amount > 0, code)).over(entry_window))
    contra_code = F.expr("if(array_size(other_side) > 1, 'split', get(other_side, 0))")
    with_contra = postings.withColumn("other_side", opposite_codes).withColumn(
        "contra_code", contra_code
    )
    with_balances = with_running_measures(
        with_contra,
        ACCOUNT_KEY,
        ["posting_date", "posting_no"],
        {"row_no": row_number(), "balance": total("amount")},
    )
    return with_balances.select(
        *POSTING_KEY,
        "subject_code",
        "posting_date",
        "amount",
        "row_no",
        "balance",
        "contra_code",
    )


def income_statement(postings: DataFrame) -> DataFrame:
    """Return monthly income and expenses per account, both positive, with year-to-date and prior-year amounts."""
    is_income = in_class(INCOME)
    month_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(
        year("month") * 12 + month("month")
    )
    ytd_window = Window.partitionBy(*ACCOUNT_KEY, year("month")).orderBy("month")
    section_window = Window.partitionBy(*MONTH_KEY, "section")
    return (
        monthly_totals(postings.filter(in_class(INCOME, EXPENSE)))
        .repartition("ledger_id")
        .select(
            *MONTH_KEY,
            "subject_code",
            when(is_income, "income").otherwise("expense").alias("section"),
            (when(is_income, -1).otherwise(1) * col("amount")).alias("amount"),
        )
        .withColumns(
            {
                "year_to_date": F.sum("amount").over(ytd_window),
                "prior_year": F.sum("amount").over(month_window.rangeBetween(-12, -12)),
                "section_share": safe_divide(
                    "amount", F.sum("amount").over(section_window)
                ),
            }
        )
    )


def cash_flow_statement(postings: DataFrame) -> DataFrame:
    """Return the monthly change in cash, broken down by the non-cash legs of the entries involving cash."""
    is_cash = in_class(CASH)
    aggregates = {
        "operating": -sum_where(in_class(INCOME, EXPENSE)),
        "investing": -sum_where(in_class(ASSET) & ~is_cash),
        "financing": -sum_where(in_class(LIABILITY, EQUITY)),
        "cash_change": sum_where(is_cash),
    }
    return (
        with_month(postings)
        .groupBy(*MONTH_KEY, entry_no())
        .agg(
            bool_or(is_cash).alias("moves_cash"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .filter("moves_cash")
        .groupBy(*MONTH_KEY)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .selectExpr(
            *MONTH_KEY,
            "operating",
            "investing",
            "financing",
            "cash_change - operating - investing - financing AS unexplained",
            "cash_change",
            "cash_change AS closing_cash",
        )
        .transform(accumulate, ["closing_cash"])
    )


def category_rollup(
    postings: DataFrame, ledgers: DataFrame, category_files: DataFrame
) -> DataFrame:
    """Return yearly expenses per account, with subtotals per category, per ledger and across all ledgers."""
    keys = ["posting_year", "ledger_id", "category", "subject_code"]
    level = (
        when(grouping("ledger_id") == 1, "all")
        .when(grouping("category") == 1, "ledger")
        .when(grouping("subject_code") == 1, "category")
        .otherwise("account")
    )
    return (
        postings.filter(in_class(EXPENSE))
        .groupBy(year("posting_date").alias("posting_year"), *ACCOUNT_KEY)
        .agg(F.sum("amount").alias("amount"), count("*").alias("posting_count"))
        .transform(attach_categories, ledgers, category_files)
        .groupingSets([keys[:length] for length in range(1, len(keys) + 1)], *keys)
        .agg(
            level.alias("level"),
            F.sum("amount").alias("amount"),
            F.sum("posting_count").alias("posting_count"),
        )
        .select("level", *keys, "amount", "posting_count")
    )
