"""Fund flows between the accounts of a ledger, both direct and through chains of entries.

Chains are traversed on one row per account pair, so the data per ledger is bounded by its chart of accounts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tallybook.functions.accounts import ASSET, EXPENSE, INCOME, in_class
from tallybook.functions.money import safe_divide
from tallybook.functions.numbering import entry_no
from tallybook.operators.rows import union_frames, estimate_task_count
from tallybook.workspace import materialize, materialize_with_metrics

LINK_KEY = ["ledger_id", "from_code", "to_code"]
_ENTRY_KEY = ["ledger_id", "entry_no"]


def account_flows(postings: DataFrame) -> DataFrame:
    """Return the total flow between each pair of accounts, allocating each credit pro rata to its entry's debits.

    A single sort groups the few legs of each entry, so tasks need no join or in-memory table of entries.
    The task count scales with the input to keep task size bounded.
    """
    entry_window = Window.partitionBy(*_ENTRY_KEY).orderBy("subject_code", "amount")
    full_entry_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_debit = col("amount") > 0
    debit = struct(col("subject_code").alias("to_code"), "amount")
    # Count an entry once per account pair, at each account's first leg. An account's credits sort before its debits.
    is_first_leg = (
        ~lag(struct("subject_code"))
        .over(entry_window)
        .eqNullSafe(struct("subject_code"))
    )
    is_first_pair = expr(
        "is_first_leg AND (place = 0 OR NOT get(debits, place - 1).to_code <=> debit.to_code)"
    )
    legs = postings.select(
        "ledger_id", entry_no().alias("entry_no"), "subject_code", "amount"
    )
    legs = legs.filter("amount != 0 AND ledger_id IS NOT NULL AND entry_no IS NOT NULL")
    if num_partitions := estimate_task_count(postings):
        legs = legs.repartition(num_partitions, *_ENTRY_KEY)
    return (
        legs.withColumns(
            {
                "debits": collect_list(when(is_debit, debit)).over(full_entry_window),
                "debited": F.sum(when(is_debit, col("amount"))).over(full_entry_window),
                "is_first_leg": is_first_leg,
            }
        )
        .filter(~is_debit)
        .select("*", posexplode("debits").alias("place", "debit"))
        .groupBy(
            "ledger_id",
            col("subject_code").alias("from_code"),
            col("debit.to_code").alias("to_code"),
        )
        .agg(
            F.sum(-col("amount") * safe_divide("debit.amount", "debited")).alias(
                "flow"
            ),
            count_if(is_first_pair).alias("entry_count"),
        )
    )


def trace_funds(postings: DataFrame) -> DataFrame:
    """Return the accounts reachable from each income account along edges with non-decreasing dates.

    An earlier arrival never rules out an outgoing edge, so iteration n keeps only the earliest arrival
    within n hops and extends only the paths that the previous iteration improved.
    """
    credits, debits = _split_credits_debits(postings)
    edges = materialize(
        credits.join(debits, _ENTRY_KEY)
        .filter("from_code != to_code")
        .groupBy(*LINK_KEY)
        .agg(collect_set("posting_date").alias("dates"))
    )
    initial_paths = edges.filter(in_class(INCOME, code="from_code")).selectExpr(
        "ledger_id",
        "from_code AS source_code",
        "to_code AS reached_code",
        "array_min(dates) AS first_date",
        "1 AS fewest_links",
        "1 AS link_count",
        "true AS is_unsettled",
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended_paths = (
            paths.filter("is_unsettled")
            .withColumnRenamed("reached_code", "from_code")
            .join(edges, ["ledger_id", "from_code"])
            .filter("to_code != source_code AND array_max(dates) >= first_date")
            .selectExpr(
                "ledger_id",
                "source_code",
                "to_code AS reached_code",
                "array_min(filter(dates, day -> day >= first_date)) AS new_date",
                "link_count + 1 AS link_count",
            )
        )
        return (
            union_frames(paths, extended_paths)
            .repartition("ledger_id")
            .groupBy("ledger_id", "source_code", "reached_code")
            .agg(
                expr("least(min(first_date), min(new_date)) AS first_date"),
                expr("coalesce(min(fewest_links), max(link_count)) AS fewest_links"),
                expr("max(link_count) AS link_count"),
                expr(
                    "min(first_date) IS NULL OR min(new_date) < min(first_date) AS is_unsettled"
                ),
            )
        )

    return _iterate_until_converged(initial_paths, extend_paths).drop("link_count")


def attribute_funding_sources(flows: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Attribute each expense account's inflow to the accounts where the funds originated.

    An asset account with inflows is an intermediary: it forwards funds in the proportions it received them.
    Every other account is an origin.
    """
    flows = materialize(flows.filter("from_code != to_code").select(*LINK_KEY, "flow"))
    asset_inflows = flows.filter(in_class(ASSET, code="to_code"))
    intermediaries = asset_inflows.selectExpr(
        "ledger_id", "to_code AS from_code", "true AS passes_on"
    ).distinct()

    def flag_intermediaries(df: DataFrame) -> DataFrame:
        return df.join(intermediaries, ["ledger_id", "from_code"], "left").fillna(
            False, "passes_on"
        )

    def double_path_length(shares: DataFrame) -> DataFrame:
        is_unsettled = ~col("passes_on") & (col("gain") > col("flow") * tolerance)
        return _normalize_inflows(
            _expand_intermediaries(shares, shares).withColumn(
                "is_unsettled", is_unsettled
            )
        )

    shares = _iterate_until_converged(
        materialize(flag_intermediaries(_normalize_inflows(asset_inflows))),
        double_path_length,
    )
    expense_inflows = flag_intermediaries(
        flows.filter(in_class(EXPENSE, code="to_code"))
    )
    return _expand_intermediaries(
        expense_inflows, shares.filter("NOT passes_on")
    ).selectExpr(
        "ledger_id",
        "to_code AS expense_code",
        "from_code AS origin_code",
        "flow AS funded",
    )


def _iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row is ``is_unsettled``. Converged ledgers are excluded from later iterations."""
    is_active = count_if("is_unsettled").over(Window.partitionBy("ledger_id")) > 0
    converged_dfs = []
    while True:
        df, metrics = materialize_with_metrics(
            step(df).withColumn("is_active", is_active), active=count_if("is_active")
        )
        converged_dfs.append(df.filter("NOT is_active"))
        if not metrics["active"]:
            return union_frames(*converged_dfs).drop("is_active", "is_unsettled")
        df = df.filter("is_active")


def _normalize_inflows(flows: DataFrame) -> DataFrame:
    """Scale each account's inflows to sum to 1.

    Funds that return to an account through a cycle already have its source proportions, so self-loops are
    dropped, which resolves simple cycles immediately. A self-loop is kept only if there is no other inflow.
    """
    is_self_loop = col("from_code") == col("to_code")
    external_inflow = F.sum(when(~is_self_loop, col("flow"))).over(
        Window.partitionBy("ledger_id", "to_code")
    )
    return (
        flows.withColumn("from_others", external_inflow)
        .filter(~is_self_loop | isnull("from_others"))
        .withColumn("flow", coalesce(try_divide("flow", "from_others"), lit(1.0)))
        .drop("from_others")
    )


def _expand_intermediaries(flows: DataFrame, shares: DataFrame) -> DataFrame:
    """Replace each intermediary with its upstream sources. ``gain`` is the flow added by this substitution."""
    indirect_flows = (
        flows.filter("passes_on")
        .selectExpr("ledger_id", "from_code AS via_code", "to_code", "flow AS passed")
        .join(
            shares.withColumnRenamed("to_code", "via_code"), ["ledger_id", "via_code"]
        )
        .selectExpr(
            *LINK_KEY, "passes_on", "passed * flow AS flow", "passed * flow AS gain"
        )
    )
    direct_flows = flows.filter("NOT passes_on").select(*LINK_KEY, "passes_on", "flow")
    return (
        union_frames(direct_flows, indirect_flows)
        .repartition("ledger_id")
        .groupBy(*LINK_KEY, "passes_on")
        .agg(F.sum("flow").alias("flow"), F.sum("gain").alias("gain"))
    )


def _split_credits_debits(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split postings into credits and debits, keyed by entry.

    An entry's legs differ only in the last digit of their posting number, so joining the two sides has low fan-out.
    """
    legs = postings.withColumn("entry_no", entry_no())
    return (
        legs.filter("amount < 0").selectExpr(
            *_ENTRY_KEY, "subject_code AS from_code", "-amount AS credit"
        ),
        legs.filter("amount > 0").selectExpr(
            *_ENTRY_KEY, "subject_code AS to_code", "amount AS debit", "posting_date"
        ),
    )
