"""What the provider network looks like: who belongs to whom, where they practise, how it grows, and who was nearly lost.

Each job of (spark, folder) has its work in a function of the curated tables, so that it
runs on a warehouse's tables as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.functions import compact_array, is_blank
from rosterkit.operators.ranking import ranking_key
from rosterkit.operators.transforms import display_name, ts_literal
from rosterkit.plans import layers
from rosterkit.plans.curated import one_shot
from rosterkit.plans.runs import snapshot_history

LOCATION = ("address_line_1", "city", "state", "zip5")
#: What gaps of the dimension are filled with: columns that come from one record, and those that it must have.
FILLED = {
    "name": (("provider_type", "provider_display_name", "provider_first_name", "provider_last_name", "organization_name"),
             ("provider_display_name",)),
    "address": (("address_line_1", "address_line_2", "city", "state", "zip5"), ("address_line_1", "city")),
    **{c: ((c,), (c,)) for c in ("taxonomy_code", "credential", "gender", "network_status", "phone", "email")},
}
CENSUS_TIMES = (datetime(2026, 2, 1), datetime(2026, 3, 1), datetime(2026, 4, 1))
#: Reasons that a record of a known provider can have for want of a usable NPI.
NPI_REASONS = ("NPI_NULL", "NPI_NOT_10_DIGITS")


def tin_members(dimension: DataFrame) -> DataFrame:
    """Each provider with the organisation that shares its TIN; none is named where there are several."""
    is_org = F.col("provider_type").eqNullSafe("ORGANIZATION")
    org = F.when(is_org, F.struct("npi", "organization_name"))
    groups = dimension.groupBy(F.col("tin").alias("_tin")).agg(
        F.count_if(is_org).alias("n_organizations"), F.count_if(~is_org).alias("n_providers"), F.max(org).alias("_only"))
    owner = F.when(is_org, org).when(F.col("n_organizations") == 1, F.col("_only"))
    return (dimension.join(groups, F.col("tin").eqNullSafe(F.col("_tin"))).withColumn("_owner", owner)
            .select("npi", "tin", F.when(is_org, "organization").otherwise("provider").alias("level"), "n_organizations", "n_providers",
                    F.col("_owner.npi").alias("organization_npi"), F.col("_owner.organization_name").alias("organization_name")))


def tin_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Which organisation each current provider belongs to through a shared TIN."""
    return tin_members(one_shot(spark, folder).dimension)


def locations(validated: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each address that valid records report for a provider, when it was seen, and whether it is the current one."""
    seen = (validated.filter(F.col("is_valid_record") & ~is_blank("address_line_1")).groupBy("npi", *LOCATION)
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("source_system").alias("n_systems"),
                 F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen")))
    now = dimension.select("npi", F.struct(*LOCATION).alias("_now"))
    return (seen.join(now, "npi", "left").withColumn("is_current", F.struct(*LOCATION).eqNullSafe(F.col("_now"))).drop("_now"))


def provider_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Practice locations of every provider, past and current."""
    built = one_shot(spark, folder)
    return locations(built.validated, built.dimension)


def recovered(rejects: DataFrame, validated: DataFrame, clean: DataFrame) -> DataFrame:
    """Records rejected for their NPI alone, with the one that the source's valid records have for the same provider.

    Several candidates are counted but never decided between. ``becomes_current`` tells whether
    the record would then be the provider's winning one.
    """
    known = (validated.filter("is_valid_record").groupBy("source_system", "provider_id")
             .agg(F.count_distinct("npi").alias("n_candidates"), F.min("npi").alias("_npi")))
    winner = clean.select(F.col("npi").alias("recovered_npi"), ranking_key(layers.WINNER_ORDER, name="_winner"))
    own = ranking_key(layers.WINNER_ORDER, name="_own")
    return (rejects.filter(F.col("reject_reason_text").isin(*NPI_REASONS)).withColumn("_own", own)
            .join(known, ["source_system", "provider_id"], "left")
            .withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)))
            .withColumn("recovered_npi", F.when(F.col("n_candidates") == 1, F.col("_npi")))
            .join(winner, "recovered_npi", "left")
            .select("bronze_record_key", "source_system", "provider_id", "reject_reason_text", "n_candidates", "recovered_npi",
                    (F.col("_own") > F.col("_winner")).alias("becomes_current")))


def recover_missing_npis(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs for the rejected records that lack nothing else."""
    built = one_shot(spark, folder)
    return recovered(built.rejects, built.validated, built.clean)


def without_gaps(validated: DataFrame) -> DataFrame:
    """Each provider's winning record, where what it leaves empty comes from the newest valid record that has it.

    A name and an address each come whole from one record. ``filled`` lists what wasn't the winner's own.
    """
    named = display_name("provider_type", "provider_first_name", "provider_last_name", "organization_name")
    valid = validated.filter("is_valid_record").withColumn("provider_display_name", named)
    columns = [c for taken, _ in FILLED.values() for c in taken]
    best = [F.max(ranking_key(layers.WINNER_ORDER, payload=["tin", *columns])).alias("_winner")]
    for part, (taken, needed) in FILLED.items():
        has_it = ~reduce(or_, map(is_blank, needed))
        best.append(F.max(F.when(has_it, ranking_key(layers.WINNER_ORDER, payload=taken))).alias(f"_{part}"))
    own, values, gaps = F.col("_winner.row"), {"tin": F.col("_winner.row.tin")}, []
    for part, (taken, needed) in FILLED.items():
        gap = reduce(or_, [is_blank(own[c]) for c in needed]) & F.col(f"_{part}").isNotNull()
        gaps.append(F.when(gap, F.lit(part)))
        values |= {c: F.when(gap, F.col(f"_{part}.row")[c]).otherwise(own[c]) for c in taken}
    return valid.groupBy("npi").agg(*best).select("npi", *(v.alias(c) for c, v in values.items()), compact_array(*gaps).alias("filled"))


def filled_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The provider dimension without gaps that older valid records can fill."""
    return without_gaps(one_shot(spark, folder).validated)


def census(history: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Active providers by state and specialty at each time, and how many joined and left each group since the time before."""
    in_force = F.filter(F.array(*map(ts_literal, times)),
                        lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    active = history.filter("network_status = 'ACTIVE'").select("npi", "state", "taxonomy_code", F.explode(in_force).alias("census_at"))
    following = F.create_map(*[ts_literal(t) for pair in zip(times, times[1:]) for t in pair]) if len(times) > 1 else None
    here = active.select("*", F.lit(True).alias("now"), F.lit(False).alias("before"))
    if following is not None:
        later = active.withColumn("census_at", F.try_element_at(following, F.col("census_at"))).filter(F.col("census_at").isNotNull())
        here = here.unionByName(later.select("*", F.lit(False).alias("now"), F.lit(True).alias("before")))
    each = here.groupBy("npi", "census_at", "state", "taxonomy_code").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    return each.groupBy("census_at", "state", "taxonomy_code").agg(
        F.count_if("now").alias("active_providers"), F.count_if(F.col("now") & ~F.col("before")).alias("joined"),
        F.count_if(~F.col("now") & F.col("before")).alias("left_group"))


def monthly_network_census(spark: SparkSession, folder: str) -> DataFrame:
    """The network's size at the end of each month."""
    return census(snapshot_history(spark, folder), CENSUS_TIMES)
