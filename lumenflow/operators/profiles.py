"""Profile patches applied in ``seq`` order with unique emails, all at once.

Fields other than email never conflict: after deciding which requests are
accepted, each field is simply its last non-NULL value among an account's
accepted requests. Only requests that set an email can be rejected (when
another account holds that email at that moment), and holding depends on
earlier decisions. So all are first taken as accepted, which says how long each
account would keep an email; then every email is given out in ``seq`` order,
and this is repeated with the new decisions until none changes. A decision
depends on earlier ones only, so the result is that of one request at a time,
and a chain of accounts that take over each other's emails is settled at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.operators.chat import requests_of
from lumenflow.session import ensure_checkpoint_dir

FIELDS = {
    "firstName": "first_name",
    "lastName": "last_name",
    "email": "email",
    "bio": "bio",
    "phoneNumber": "phone_number",
}


def profile_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Update requests from known accounts, one column per payload member."""
    asks = requests_of(requests, "update_profile").join(
        accounts.select(F.col("id").alias("actor_id")), "actor_id", "left_semi"
    )
    return asks.select("seq", "actor_id", "received_at", *[F.col(f"p.{k}").alias(v) for k, v in FIELDS.items()])


def decide_email_requests(email_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``seq, accepted`` for every request that sets an email.

    A request is rejected when another account holds its email at that moment
    and the actor doesn't. Signups may take part with a ``username`` (NULL for
    other requests) and an ``actor_id`` no account has: they also need a
    username that no earlier accepted signup took.
    """
    if "username" not in email_requests.columns:
        email_requests = email_requests.withColumn("username", F.lit(None).cast("string"))
    ensure_checkpoint_dir(email_requests.sparkSession)
    claims = _contested_claims(email_requests, accounts).checkpoint()
    if not claims.where("NOT start AND seq IS NULL").isEmpty():
        raise RuntimeError("email requests whose seq is NULL cannot be decided")
    while not claims.where("changed").isEmpty():
        claims = _decide_again(claims).checkpoint()
    rejected = claims.where("NOT accepted").select("seq", F.lit(False).alias("accepted")).distinct()
    return email_requests.select("seq").join(rejected, "seq", "left").select(
        "seq", F.coalesce("accepted", F.lit(True)).alias("accepted"))


def _contested_claims(email_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Claims on emails of everyone who competes for an email or username, all taken as accepted.

    Emails held from the start are claims too (``start``). A claim that nobody
    competes with is accepted whatever the order; it only matters as the moment
    when a competitor gives up another email.
    """
    asked = email_requests.select("seq", "actor_id", "target", "username", F.lit(False).alias("start"))
    held = accounts.select(
        F.lit(None).cast(asked.schema["seq"].dataType).alias("seq"), F.col("id").alias("actor_id"),
        F.col("email").alias("target"), F.lit(None).cast("string").alias("username"), F.lit(True).alias("start"),
    ).join(asked.select("target"), "target", "left_semi")
    email = Window.partitionBy("target")
    rivals = (F.min("actor_id").over(email) != F.max("actor_id").over(email)) | (F.count("username").over(_same_name()) > 1)
    return (
        asked.unionByName(held).distinct()
        .withColumn("_rivals", rivals)
        .withColumn("_competes", F.max("_rivals").over(Window.partitionBy("actor_id")))
        .where(F.col("_competes") & (F.col("_rivals") | F.col("seq").isNotNull()))
        .select("seq", "actor_id", "target", "username", "start",
                *[F.lit(True).alias(c) for c in ("accepted", "named", "changed")])
    )


def _same_name() -> Window:
    """Signups with one username; every other request is on its own."""
    return Window.partitionBy("username", F.when(F.col("username").isNull(), F.col("seq")))


def _decide_again(claims: DataFrame) -> DataFrame:
    """Decide all claims, given how long each account keeps an email by the decisions so far.

    ``named`` tells whether a claim has its username, ``changed`` whether a decision is new.
    """
    spans = _email_spans(claims)
    ordered = spans.repartition("target").sortWithinPartitions("target", F.desc("start"), "seq", "actor_id")
    given = ordered.mapInArrow(_give_out_emails, spans.withColumn("free", F.lit(True)).schema)
    first = F.min(F.when(F.col("free") & ~F.col("start"), F.col("seq"))).over(_same_name())
    named = F.col("username").isNull() | F.coalesce(first >= F.col("seq"), F.lit(True))
    return given.withColumn("_named", named).select(
        "seq", "actor_id", "target", "username", "start",
        (F.col("free") & F.col("_named")).alias("accepted"), F.col("_named").alias("named"),
        ((F.col("accepted") != (F.col("free") & F.col("_named"))) | (F.col("named") != F.col("_named"))).alias("changed"),
    )


def _email_spans(claims: DataFrame) -> DataFrame:
    """Add to each claim ``until``, when its account would move on to another email (NULL: never),
    and ``kept``: whether the account still has the email from the start."""
    account = Window.partitionBy("actor_id")
    earlier = account.orderBy(F.desc("start"), "seq", "target").rowsBetween(Window.unboundedPreceding, -1)
    later = account.orderBy("start", F.desc("seq"), F.desc("target")).rowsBetween(Window.unboundedPreceding, -1)
    accepted, target = F.col("accepted"), F.col("target")
    before = F.last(F.when(accepted, target), ignorenulls=True).over(earlier)
    moves = F.when(accepted & ~before.eqNullSafe(target), F.col("seq"))
    first_email = F.max(F.when(F.col("start"), target)).over(account)
    # Of the next accepted claim: when it is, on what, and when the account moves on from there.
    following = F.last(F.when(accepted, F.struct("seq", "target", "_then")), ignorenulls=True).over(later)
    return (
        claims.withColumns({"_moves": moves, "_first": first_email})
        .withColumns({
            "_then": F.last("_moves", ignorenulls=True).over(later),
            "_left": F.min(F.when(accepted & (target != F.col("_first")), F.col("seq"))).over(account),
        })
        .withColumn("_next", following)
        .select(
            "seq", "actor_id", "target", "username", "start", "accepted", "named",
            F.when(F.col("_next.target") != target, F.col("_next.seq")).otherwise(F.col("_next._then")).alias("until"),
            F.coalesce((target == F.col("_first")) & (F.col("_left").isNull() | (F.col("_left") >= F.col("seq"))),
                       F.lit(False)).alias("kept"),
        )
    )


def _give_out_emails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``free`` to claims sorted by email and time: whether no other account holds the email.

    An account that still has its email from the start may keep it, even if it
    shares it. Only the two holders who keep an email longest are remembered:
    at least one of them isn't the account that asks.
    """
    email, holders = None, {}
    for batch in batches:
        free = []
        columns = [batch.column(c).to_pylist() for c in ("target", "actor_id", "seq", "until", "start", "kept", "named")]
        for target, account, seq, until, start, kept, named in zip(*columns):
            if target != email:
                email, holders = target, {}
            free.append(start or kept or all(who == account or end < seq for who, end in holders.items()))
            if free[-1] and named:
                holders[account] = float("inf") if until is None else until
                if len(holders) > 2:
                    del holders[min(holders, key=holders.get)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(free, pa.bool_())], [*batch.schema.names, "free"])


def profile_email_claims(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profile updates that set an email, as claims on it."""
    asks = profile_requests(requests, accounts).where(F.col("email").isNotNull())
    return asks.select("seq", "actor_id", F.col("email").alias("target"))


def patch_profiles(requests: DataFrame, accounts: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Accounts after their accepted profile updates (only accounts with one).

    ``verdicts`` (``seq, accepted``) decides the updates that set an email;
    without it they are decided among themselves.

    NULL (absent) members keep the value, '' overwrites, except that an empty
    phone keeps the current phone; ``updated_at`` is the last accepted
    request's time.
    """
    asks = profile_requests(requests, accounts)
    if verdicts is None:
        verdicts = decide_email_requests(profile_email_claims(requests, accounts), accounts)
    accepted = asks.join(verdicts, "seq", "left").where(F.coalesce("accepted", F.lit(True)))
    phone = F.when(F.col("phone_number") != "", F.col("phone_number"))
    patches = accepted.groupBy("actor_id").agg(
        F.max_by("first_name", F.when(F.col("first_name").isNotNull(), F.col("seq"))).alias("first_name"),
        F.max_by("last_name", F.when(F.col("last_name").isNotNull(), F.col("seq"))).alias("last_name"),
        F.max_by("email", F.when(F.col("email").isNotNull(), F.col("seq"))).alias("email"),
        F.max_by("bio", F.when(F.col("bio").isNotNull(), F.col("seq"))).alias("bio"),
        F.max_by(phone, F.when(phone.isNotNull(), F.col("seq"))).alias("phone_number"),
        F.max_by("received_at", "seq").alias("updated_at"),
    )
    base = accounts.select(F.col("id").alias("actor_id"), *[F.col(c).alias(f"_{c}") for c in FIELDS.values()])
    joined = patches.join(base, "actor_id", "inner")
    return joined.select(
        F.col("actor_id").alias("id"),
        *[F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) for c in FIELDS.values()],
        "updated_at",
    )
