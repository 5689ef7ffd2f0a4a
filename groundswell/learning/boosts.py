"""Detection of bursts of yes answers from coordinated accounts.

A burst is one event's yes answers in a one-minute window. Each account in it is checked for these
fraud signals:

- `linked`: another account belonging to the same person is in the burst.
- `lockstep`: it also appears in a burst of another event, with several accounts from this burst.
- `rapid`: it answers yes to many events in this minute.
- `repeating`: it repeatedly answers yes to this event in this minute.

Organic bursts also show these signals, at baseline rates estimated from all bursts of similar size.
A burst is flagged if its share of accounts with a signal is significantly above the baseline.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.functions.records import all_not_null, is_scorable
from groundswell.functions.times import MINUTE_MS, floor_div
from groundswell.operators.identity import resolve_person_ids
from groundswell.operators.overlap import find_overlapping_pairs
from groundswell.operators.ranking import top
from groundswell.operators.skew import skew_aware_join, tiled_join
from groundswell.storage import materialize

FRAUD_SIGNALS = ("linked", "lockstep", "rapid", "repeating")
MIN_COLLUDING_ACCOUNTS = 3
# Significance level: the probability that a burst has a lockstep match purely by chance.
LOCKSTEP_SIGNIFICANCE = 1e-2
RAPID_EVENTS_THRESHOLD = 5
REPEATED_ROWS_THRESHOLD = 3
# Minimum sample size for a size class to get its own baseline rate.
MIN_BURSTS_PER_SIZE_CLASS = 20

_BURST_KEYS = ["event_id", "minute_no"]


def detect_boosts(
    answers: DataFrame,
    max_false_positives: float = 0.05,
    rule: ScoreRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the most anomalous burst for each event, with an `is_flagged` column.

    `surprise` is the negative log of a bound on the probability that at least this many accounts
    show the signal named in `sign`. `added_score` is the burst's contribution to the trend score,
    and `suspect_score` is the portion from accounts with any signal. The threshold is
    Bonferroni-corrected, so the expected number of flags across all organic bursts is at most
    `max_false_positives`.
    """
    suspect_rows = F.when(
        F.expr(" OR ".join(FRAUD_SIGNALS)), F.col("yes_rows")
    ).otherwise(0)
    bursts = materialize(
        _compute_account_signals(answers)
        .groupBy(*_BURST_KEYS)
        .agg(
            F.count("*").alias("accounts"),
            F.floor(F.log2(F.count("*"))).alias("size_class"),
            (rule.weight * F.sum("yes_rows")).alias("added_score"),
            (rule.weight * F.sum(suspect_rows)).alias("suspect_score"),
            *(F.count_if(signal).alias(signal) for signal in FRAUD_SIGNALS),
        )
    )
    burst_count, baseline_rates = _estimate_baseline_rates(bursts)
    signal_scores = (
        F.struct(
            _chernoff_exponent(
                F.col(signal), F.col("accounts"), baseline_rates[signal]
            ).alias("surprise"),
            F.col(signal).alias("suspect_accounts"),
            F.when(F.col(signal) > 0, signal).alias("sign"),
        )
        for signal in FRAUD_SIGNALS
    )
    scored_bursts = bursts.withColumn("finding", F.greatest(*signal_scores)).select(
        *_BURST_KEYS, "accounts", "added_score", "suspect_score", "finding.*"
    )
    threshold = math.log(max(burst_count, 1) * len(FRAUD_SIGNALS) / max_false_positives)
    is_flagged = (F.col("surprise") > threshold) & (
        F.col("suspect_accounts") >= MIN_COLLUDING_ACCOUNTS
    )
    order_by = [
        F.desc("is_flagged"),
        F.desc("surprise"),
        F.desc("added_score"),
        "minute_no",
    ]
    return top(
        scored_bursts.withColumn("is_flagged", is_flagged), 1, ["event_id"], order_by
    ).drop("place")


def _compute_account_signals(answers: DataFrame) -> DataFrame:
    """Return one row per burst and account, with a boolean column for each fraud signal."""
    burst_accounts = materialize(
        answers.filter(is_scorable() & all_not_null("member_id"))
        .groupBy(
            "event_id",
            floor_div(F.col("mtime"), MINUTE_MS).alias("minute_no"),
            "member_id",
        )
        .agg(F.count("*").alias("yes_rows"))
    )
    burst_accounts = materialize(
        skew_aware_join(
            burst_accounts, resolve_person_ids(answers), ["member_id"], "event_id"
        )
    )
    matches_by_signal = {
        "linked": burst_accounts.groupBy(*_BURST_KEYS, "person_id")
        .count()
        .filter("count > 1"),
        "lockstep": _find_lockstep_accounts(burst_accounts),
        "rapid": burst_accounts.groupBy("member_id", "minute_no")
        .count()
        .filter(f"count >= {RAPID_EVENTS_THRESHOLD}"),
    }
    account_signals = burst_accounts.withColumns(
        {
            "repeating": F.col("yes_rows") >= REPEATED_ROWS_THRESHOLD,
            "visit": F.hash("event_id", "member_id"),
        }
    )
    for signal, matches in matches_by_signal.items():
        keys = matches.drop("count")
        account_signals = skew_aware_join(
            account_signals,
            keys.withColumn(signal, F.lit(True)),
            keys.columns,
            "visit",
            "left",
        )
    return account_signals.fillna(False, list(FRAUD_SIGNALS))


def _find_lockstep_accounts(burst_accounts: DataFrame) -> DataFrame:
    """Return the accounts each burst shares with a significantly overlapping burst of another event."""
    burst_id = F.struct(*_BURST_KEYS).alias("set_id")
    members = burst_accounts.select(burst_id, F.col("member_id").alias("element"))
    burst_count, member_count = members.agg(
        *map(F.count_distinct, members.columns)
    ).first()
    min_size = F.least("size_a", "size_b")
    max_size = F.greatest("size_a", "size_b")
    overlap_score = _chernoff_exponent(
        F.col("shared"), min_size, max_size / max(member_count, 1)
    )
    lockstep_pairs = (
        find_overlapping_pairs(members, least_shared=MIN_COLLUDING_ACCOUNTS)
        .filter("set_a.event_id != set_b.event_id")
        .filter(overlap_score > math.log(max(burst_count, 1) / LOCKSTEP_SIGNIFICANCE))
        .selectExpr(
            "if(size_a < size_b, set_a, set_b) AS set_id",
            "if(size_a < size_b, set_b, set_a) AS other",
        )
    )
    shared_members = tiled_join(
        materialize(lockstep_pairs), members, "set_id", "other", "element"
    ).join(members.toDF("other", "element"), ["other", "element"], "left_semi")
    lockstep_accounts = shared_members.select(
        F.inline(F.array("set_id", "other")), F.col("element").alias("member_id")
    )
    return lockstep_accounts.distinct()


def _estimate_baseline_rates(bursts: DataFrame) -> tuple[int, dict[str, Column]]:
    """Return the burst count and, per signal, the expected share of a burst's accounts showing it.

    The baseline is the median rate in the burst's size class, which is robust to a minority of
    fraudulent bursts. The overall rate across all accounts serves as a lower bound.
    """
    signal_aggs = (
        F.struct(
            F.sum(signal), F.percentile_approx(F.col(signal) / F.col("accounts"), 0.5)
        ).alias(signal)
        for signal in FRAUD_SIGNALS
    )
    class_stats = (
        bursts.groupBy("size_class")
        .agg(
            F.count("*").alias("bursts"),
            F.sum("accounts").alias("accounts"),
            *signal_aggs,
        )
        .collect()
    )
    total_accounts = sum(row.accounts for row in class_stats)
    baseline_rates = {}
    for signal in FRAUD_SIGNALS:
        overall_rate = (sum(row[signal][0] for row in class_stats) + 1) / (
            total_accounts + 2
        )
        rates_by_class = [overall_rate] * 64
        for row in class_stats:
            if row.bursts >= MIN_BURSTS_PER_SIZE_CLASS:
                rates_by_class[row.size_class] = max(overall_rate, row[signal][1])
        baseline_rates[signal] = F.lit(rates_by_class)[F.col("size_class")]
    return sum(row.bursts for row in class_stats), baseline_rates


def _chernoff_exponent(
    successes: Column, trials: Column, baseline_rate: Column
) -> Column:
    """Return the Chernoff exponent for at least `successes` in `trials`; 0 at or below baseline."""
    observed_rate = successes / trials
    failure_term = F.when(
        successes < trials,
        (trials - successes) * F.log((1 - observed_rate) / (1 - baseline_rate)),
    )
    exponent = successes * F.log(observed_rate / baseline_rate) + F.coalesce(
        failure_term, F.lit(0.0)
    )
    return F.when(observed_rate > baseline_rate, exponent).otherwise(0.0)
