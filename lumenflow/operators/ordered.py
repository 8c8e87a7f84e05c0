"""Order-dependent uniqueness resolved in parallel rounds.

Requests claim unique values (a username and an email); processed one by one
in ``seq`` order, a request is accepted unless an earlier *accepted* request
or an existing row holds one of its values. A rejected request never blocks a
later one, so the outcome depends on order - but not on a single-threaded
loop: a request whose ``seq`` is the lowest still undecided for each of its
values has all its predecessors decided and can be accepted at once, and
accepting it settles every later request sharing a value with it. Each round
settles at least the lowest undecided request and usually nearly all, and a
value claimed by many requests is settled in a single round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.session import cut_lineage, cut_lineage_counted, ensure_checkpoint_dir


def first_claims(requests: DataFrame, seq: str, values: Sequence[str]) -> DataFrame:
    """Accepted ``seq`` values among ``requests`` (columns ``seq`` + ``values``).

    Rows must already exclude requests that clash with existing rows (those
    are rejected whatever happens and so block nothing). Lineage is cut with
    a reliable checkpoint after every round.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    undecided, left = cut_lineage_counted(requests.select(seq, *values))
    accepted = spark.createDataFrame([], requests.select(seq).schema)
    while left:
        ready = undecided
        for v in values:
            lowest = undecided.groupBy(v).agg(F.min(seq).alias(f"_min_{v}"))
            ready = ready.join(lowest, v).where(F.col(seq) == F.col(f"_min_{v}")).drop(f"_min_{v}")
        # used three times below; cached for the round, released after it
        winners = ready.select(seq, *values).persist()
        accepted = cut_lineage(accepted.unionByName(winners.select(seq)))
        remaining = undecided.join(winners.select(seq), seq, "left_anti")
        for v in values:
            remaining = remaining.join(winners.select(v), v, "left_anti")
        before = left
        undecided, left = cut_lineage_counted(remaining)
        winners.unpersist()
        if left == before:
            raise RuntimeError(f"{left} requests cannot be decided; is {seq} unique and never NULL?")
    return accepted
