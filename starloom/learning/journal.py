"""Detect days on which an employee entered more manual refunds, corrections or charges than their baseline.

Some employees make several entries a day as part of their job, but the data does not identify them. A baseline
is therefore estimated per employee and entry kind, using the median because it is robust to outliers.
"""

from pyspark.sql import DataFrame

from starloom.functions.money import total
from starloom.functions.times import to_date_expr
from starloom.learning.anomalies import poisson_excess_score
from starloom.operators.frames import aggregate
from starloom.operators.skew import lookup_join
from starloom.storage.scratch import materialize, materialize_with_metric

PRIOR_DAYS = 4
"""Single-entry days added to every baseline as a prior. It takes more high-volume days than this to raise the median."""


def aggregate_journal_days(journal: DataFrame, payment: DataFrame) -> DataFrame:
    """Count distinct ``entries`` and sum their ``amount`` per employee, day and ``kind``.

    An entry whose id matches a payment is a correction. Any other entry is a refund if negative, otherwise a charge.
    """
    payment_ids = payment.selectExpr("payment_id", "true AS corrects").distinct()
    kind_expr = "CASE WHEN corrects THEN 'correction' WHEN amount < 0 THEN 'refund' ELSE 'charge' END AS kind"
    return aggregate(
        lookup_join(
            journal.distinct(), payment_ids, "payment_id", "left", keys_from=journal
        ),
        ["staff_id", f"{to_date_expr('payment_date')} AS payment_day", kind_expr],
        "count(*) AS entries",
        f"{total('amount')} AS amount",
    )


def score_journal_days(
    journal: DataFrame, payment: DataFrame, threshold: float
) -> DataFrame:
    """Add the ``usual_entries`` baseline, a ``score`` and ``is_anomaly`` to the output of ``aggregate_journal_days``.

    Entries after the first of each day are modelled as Poisson events. Their rate is the baseline minus one, plus the
    rate at which employees with a baseline of one make a second entry. Scores that reach ``threshold`` are flagged.
    """
    journal_days = materialize(aggregate_journal_days(journal, payment))
    # With one row per day, each collected list stays small, even for the self-service account.
    sorted_counts = (
        f"concat(array_repeat(1L, {PRIOR_DAYS}), sort_array(collect_list(entries)))"
    )
    baselines = aggregate(
        journal_days,
        ["staff_id", "kind"],
        f"{sorted_counts}[(count(*) + {PRIOR_DAYS - 1}) DIV 2] AS usual_entries",
    )
    two_entry_days, one_entry_days = (
        f"(count_if(usual_entries = 1 AND entries = {entries}) + 1)"
        for entries in (2, 1)
    )
    days_with_baseline, second_entry_rate = materialize_with_metric(
        journal_days.join(baselines, ["staff_id", "kind"]),
        f"{two_entry_days} / {one_entry_days}",
    )
    days_with_rates = days_with_baseline.selectExpr(
        "*",
        "entries - 1 AS further",
        f"usual_entries - 1 + {second_entry_rate}D AS expected_further",
    )
    score = poisson_excess_score("further")
    return days_with_rates.selectExpr(
        *journal_days.columns,
        "usual_entries",
        f"{score} AS score",
        f"score >= {threshold} AS is_anomaly",
    )
