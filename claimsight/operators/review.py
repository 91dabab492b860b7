"""What people outside the pipeline get to see: a work list for investigators, the history of each claim for auditors,
a comparison of the two ingest paths, and claims without identities for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.functions.parsing import parse_submitted_at, trim_spaces
from claimsight.operators.gold import provider_daily_billing
from claimsight.operators.pricing import double_billed_services
from claimsight.operators.silver import LATEST_ORDER
from claimsight.schemas import SILVER_COLUMNS


def review_queue(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Claims that a check puts in doubt, each once with all its reasons in alphabetical order.

    Reasons: ``double_billed`` (see ``double_billed_services``), ``over_ceiling`` (above its procedure's highest price),
    ``spike_day`` (on a spike day of its provider) and ``unknown_procedure`` (a code, also a blank one, that
    the catalogue lacks). ``silver`` is read several times, so it should be a stored table.
    """
    prices = broadcast_if_small(catalog.select(F.col("procedure_code").alias("_code"), F.col("high_amount").alias("_high")))
    doubled = double_billed_services(silver).select(F.explode("claim_ids").alias("_doubled"))
    spikes = (provider_daily_billing(silver).where("is_billing_spike and claim_date is not null")
              .select(F.col("provider_id").alias("_provider"), F.col("claim_date").alias("_day")))
    day = F.date_trunc("day", "submitted_at")
    reasons = {"double_billed": F.col("_doubled").isNotNull(), "over_ceiling": F.col("billed_amount") > F.col("_high"),
               "spike_day": F.col("_day").isNotNull(), "unknown_procedure": F.col("procedure_code").isNotNull() & F.col("_code").isNull()}
    listed = F.array_compact(F.array(*[F.when(holds, name) for name, holds in sorted(reasons.items())]))
    return (silver.join(prices, F.col("procedure_code") == F.col("_code"), "left")
            .join(doubled, F.col("claim_id") == F.col("_doubled"), "left")
            .join(spikes, (F.col("provider_id") == F.col("_provider")) & (day == F.col("_day")), "left")
            .select("claim_id", "provider_id", "patient_id", "procedure_code", "billed_amount", "submitted_at", listed.alias("reasons"))
            .where(F.size("reasons") > 0))


def reconcile_paths(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Silver claims that only one of two ingest paths has, or that differ between them, and in which columns."""
    compared = sorted(c for c in SILVER_COLUMNS if c != "claim_id")
    side = lambda rows, name: rows.select(F.col("claim_id").alias(f"_{name}_id"), F.struct(*compared).alias(name))
    both = side(batch, "batch").join(side(stream, "stream"), F.col("_batch_id") == F.col("_stream_id"), "full")
    unequal = F.array_compact(F.array(*[F.when(~F.col(f"batch.{c}").eqNullSafe(F.col(f"stream.{c}")), c) for c in compared]))
    one_side = F.when(F.col("_stream_id").isNull(), "batch_only").when(F.col("_batch_id").isNull(), "stream_only")
    return (both.select(F.coalesce("_batch_id", "_stream_id").alias("claim_id"), F.coalesce(one_side, F.lit("different")).alias("status"),
                        F.when(one_side.isNull(), unequal).otherwise(F.array().cast("array<string>")).alias("different_columns"),
                        F.col("batch.billed_amount").alias("batch_amount"), F.col("stream.billed_amount").alias("stream_amount"))
            .where((F.col("status") != "different") | (F.size("different_columns") > 0)))


def audit_trail(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every state that a claim has been in, with the period it was in force.

    A claim's submissions come first, by their time as text (of several rows with one time the one that Silver would
    keep), then corrections of its amount by version. A step that leaves provider, patient, procedure and amount
    as they were begins no new state. Amounts are as sent; ids are trimmed as in Silver.
    """
    rest = LATEST_ORDER[1:]
    sent = (raw.where("claim_id is not null").groupBy("claim_id", "submitted_at").agg(F.max(F.struct(*rest)).alias("row"))
            .select("claim_id", F.lit(None).cast("long").alias("version"), "submitted_at", parse_submitted_at("submitted_at").alias("valid_from"),
                    F.struct(*[trim_spaces(f"row.{c}").alias(c) for c in ("provider_id", "patient_id", "procedure_code")]).alias("ids"),
                    F.col("row.billed_amount").alias("billed_amount")))
    corrected = (corrections.select("claim_id", "version", "billed_amount", "committed_at").distinct()
                 .select("claim_id", "version", F.lit(None).cast("string").alias("submitted_at"), F.col("committed_at").alias("valid_from"),
                         F.lit(None).cast(sent.schema["ids"].dataType).alias("ids"), "billed_amount"))
    # Submissions have no version and so come first.
    steps = Window.partitionBy("claim_id").orderBy(F.col("version").asc_nulls_first(), F.col("submitted_at").asc_nulls_first())
    state = F.struct("ids", "billed_amount")
    states = (sent.unionByName(corrected).withColumn("ids", F.last("ids", ignorenulls=True).over(steps))
              .where("ids is not null")  # corrections of claims that were never submitted
              .withColumn("_new", (F.row_number().over(steps) == 1) | ~state.eqNullSafe(F.lag(state).over(steps))).where("_new"))
    following = F.lead(F.struct("valid_from")).over(steps)
    return states.select("claim_id", F.row_number().over(steps).cast("long").alias("state_no"),
                         F.when(F.col("version").isNull(), "submission").otherwise("correction").alias("source"), "ids.*", "billed_amount",
                         "valid_from", following["valid_from"].alias("valid_to"), following.isNull().alias("is_current"))


def deidentify(silver: DataFrame, secret: str) -> DataFrame:
    """The claims with tokens in place of ids, and with each patient's dates moved by a number of days of their own.

    Tokens are keyed hashes: they can't be computed or checked without ``secret``, and another secret gives others.
    Days between a patient's claims stay as they were. Descriptions are left out, as notes in them may name people.
    The secret is part of the query's plan, so plans and event logs of this job must be kept as safe as it.
    """
    def keyed(kind: str, value: Column) -> Column:
        # Two rounds, as in HMAC, so that a token doesn't help to compute those of longer ids.
        inner = F.sha2(F.concat(F.lit(f"{kind}:{secret}:"), value).cast("binary"), 256)
        return F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), inner).cast("binary"), 256)

    token = lambda kind: keyed(kind, F.col(f"{kind}_id")).alias(f"{kind}_token")
    # All claims without a patient move together; no id gives the same text.
    patient = F.coalesce(F.concat(F.lit("="), F.col("patient_id")), F.lit("none"))
    days = F.conv(F.left(keyed("date", patient), F.lit(12)), 16, 10).cast("long") % 361 - 180
    return silver.select(token("claim"), token("patient"), token("provider"), "procedure_code",
                         F.date_add(F.to_date("submitted_at"), days.cast("int")).alias("claim_date"), "billed_amount"
                         ).select("claim_token", "patient_token", "provider_token", "procedure_code", "claim_date", "billed_amount")
