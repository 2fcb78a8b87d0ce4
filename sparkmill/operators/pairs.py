"""Key/value pair feeds: inventor-patent pairs and department salaries.

Hot keys (one inventor or department may hold a large share of pairs) are
handled by aggregating in two steps: first by ``(key, value)`` or with
partial aggregates, so no reducer receives a hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.operators.ranking import top_k
from sparkmill.operators.states import marks, summarize
from sparkmill.sources.records import parse_key_value_pairs, parse_salary_pairs

MEDIAN_ACCURACY = 10000
# Exact decimal type used to sum salaries independently of order.
EXACT_SUM_TYPE = "decimal(38,10)"
# Larger amounts are summed as double, so that sums stay within that type.
EXACT_BELOW = 1e18


def inventor_pairs(lines: DataFrame) -> DataFrame:
    """``src_file, byte_pos, pair_no, key, value``; odd lines are quarantined."""
    return parse_key_value_pairs(lines, " ").accepted


def patent_count(lines: DataFrame) -> DataFrame:
    """``key, n``: pairs per key, repeats included."""
    return entries_per_key(inventor_pairs(lines), "key")


def entries_per_key(df: DataFrame, key: str) -> DataFrame:
    """``key, n``: rows per value of ``key`` rendered as text, repeats included."""
    keys = df.select(F.col(key).cast("string").alias("key"), *marks(df))
    return summarize(keys, ["key"], lambda own: F.count(own(F.lit(1))), "n")


def distinct_patents_per_inventor(pairs: DataFrame) -> DataFrame:
    """``key, entries, patents``: pairs and distinct values per key."""
    per_value = pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("key").agg(F.sum("c").cast("bigint").alias("entries"),
                                        F.count(F.lit(1)).alias("patents"))


def top_inventors(per_key: DataFrame, k: int = 10) -> DataFrame:
    """``rank, key, patents``: most distinct patents first, ties by key."""
    ranked = top_k(per_key, [F.col("patents").desc(), F.col("key")], k)
    return ranked.select(F.col("rank").cast("int"), "key", "patents")


def salary_pairs(lines: DataFrame) -> DataFrame:
    """``src_file, byte_pos, pair_no, dept, salary``; rejected lines are quarantined."""
    return parse_salary_pairs(lines).accepted.select(
        "src_file", "byte_pos", "pair_no", "dept", "salary")


def exact_mean(amount_text: Column, amount: Column) -> Column:
    """Mean whose sum does not depend on row order or partitioning.

    Amounts are summed as exact decimals parsed from their text.  What a
    decimal can't hold, very small digits or very large values, is summed as
    double beside them.  Null amounts don't count.
    """
    exact = F.when(F.abs(amount) < EXACT_BELOW, amount_text.try_cast(EXACT_SUM_TYPE))
    rest = amount - F.coalesce(exact.cast("double"), F.lit(0.0))
    return (F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)) / F.count(amount)


def cents_mean(amount: Column) -> Column:
    """Mean of amounts taken as exact two-decimal values, rounded once.

    Each amount is rounded to whole cents as a decimal; the integer sum of
    cents and the count are exact, so one floating-point division yields the
    correctly rounded mean, whatever the order of rows.
    """
    cents = (amount.cast("decimal(18,2)") * 100).cast("bigint")
    return F.sum(cents).cast("double") / (F.count(F.lit(1)) * 100).cast("double")


def mean_per_key(df: DataFrame, key: str, amount: str) -> DataFrame:
    """``key, avg_salary``: exact-cents mean of ``amount`` per ``key`` as text."""
    return df.groupBy(F.col(key).cast("string").alias("key")).agg(
        cents_mean(F.col(amount)).alias("avg_salary"))


def average_salary(lines: DataFrame) -> DataFrame:
    """``key, avg_salary``: the arithmetic mean per department, layout-free."""
    rows = parse_salary_pairs(lines).accepted
    return summarize(rows.withColumnRenamed("dept", "key"), ["key"],
                     lambda own: exact_mean(own(F.col("salary_text")), own(F.col("salary"))), "avg_salary")


def salary_stats_by_department(lines: DataFrame) -> DataFrame:
    """``dept, n, min_salary, max_salary, avg_salary, stddev_salary``."""
    rows = parse_salary_pairs(lines).accepted
    return rows.groupBy("dept").agg(
        F.count(F.lit(1)).alias("n"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        exact_mean(F.col("salary_text"), F.col("salary")).alias("avg_salary"),
        F.stddev_samp("salary").alias("stddev_salary"))


def median_salary_approx(pairs: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """``dept, median_est``: a salary within ``n / accuracy`` ranks of the median."""
    return pairs.groupBy("dept").agg(F.percentile_approx("salary", 0.5, accuracy).alias("median_est"))
