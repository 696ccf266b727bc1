"""Mine association rules between the accounts in split entries, to suggest an entry's missing leg."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, array_size, col, collect_set, explode

from tallybook.functions.numbering import entry_no
from tallybook.operators.rows import join_lookup
from tallybook.workspace import materialize

MIN_SPLIT_ENTRY_CODES = 3


def mine_association_rules(
    postings: DataFrame,
    min_baskets: int = 5,
    min_support_denominator: int = 1000,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules between account codes from the split entries of all ledgers.

    A basket is the set of codes in one split entry. A rule's itemset must appear in at least
    ``min_baskets`` baskets and have a support of at least ``1 / min_support_denominator``.
    """
    baskets = materialize(
        postings.select("ledger_id", entry_no().alias("entry_no"), "subject_code")
        .repartition("ledger_id", "entry_no")
        .groupBy("ledger_id", "entry_no")
        .agg(collect_set("subject_code").alias("items"))
        .filter(array_size("items") >= MIN_SPLIT_ENTRY_CODES)
        .select("items")
    )
    total_baskets = baskets.count()
    min_count = max(min_baskets, -(-total_baskets // min_support_denominator))
    # FPGrowth takes support as a fraction and rounds it up to a count; subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(total_baskets, min_count))
    itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .selectExpr("sort_array(items) AS codes", "freq")
    )
    antecedents = itemsets.selectExpr("codes AS antecedent", "freq AS antecedent_count")
    consequents = itemsets.filter("size(codes) = 1").selectExpr(
        "codes[0] AS consequent", "freq AS consequent_count"
    )
    return (
        itemsets.withColumn("consequent", explode("codes"))
        .withColumn("antecedent", array_remove("codes", col("consequent")))
        .transform(join_lookup, antecedents, ["antecedent"], "inner")
        .transform(join_lookup, consequents, ["consequent"], "inner")
        .selectExpr(
            "array_join(antecedent, ',') AS antecedent",
            "consequent",
            "freq AS basket_count",
            "freq / antecedent_count AS confidence",
            f"(freq / antecedent_count) / (consequent_count / {total_baskets}) AS lift",
        )
        .filter(col("confidence") >= min_confidence)
    )
