"""Steward and operator reports over the curated provider tables (one-shot build)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rosterkit.functions import safe_rate
from rosterkit.operators.aggregates import records_per_file as _records_per_file
from rosterkit.operators.incremental import delete_insert, merge_upsert
from rosterkit.operators.ranking import latest_per_key
from rosterkit.operators.validation import RULE_CODES
from rosterkit.operators.transforms import ts_literal
from rosterkit.plans import layers
from rosterkit.plans.curated import one_shot
from rosterkit.plans.inputs import load_inputs
from rosterkit.schemas import FEED_COLUMNS

# Attributes compared across source systems.
CROSS_SYSTEM_COLUMNS = ["tin", "taxonomy_code", "credential", "network_status", "address_line_1", "city",
                        "state", "zip5", "phone", "email"]


def records_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records per delivered file name."""
    return _records_per_file(one_shot(spark, folder).bronze)


def reject_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per system, file and reason combination, largest first."""
    rejects = one_shot(spark, folder).rejects
    return (rejects.groupBy("source_system", "source_file_name", "reject_reason_text")
                   .agg(F.count(F.lit(1)).alias("rejected_records"))
                   .orderBy(F.col("rejected_records").desc()))


def provider_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Current directory: name, contact details and status per NPI, by NPI."""
    dim = one_shot(spark, folder).dimension
    return dim.select("npi", "provider_display_name", "address_line_1", "city", "state", "zip5", "phone",
                      "email", "network_status").orderBy("npi")


def dimension_counts_by_state_status(spark: SparkSession, folder: str) -> DataFrame:
    """Providers per state, type and status in the current dimension."""
    dim = one_shot(spark, folder).dimension
    return dim.groupBy("state", "provider_type", "network_status").agg(F.count(F.lit(1)).alias("n_providers"))


def top_npis_by_records(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` NPIs with the most validated records (a top-k report)."""
    v = one_shot(spark, folder).validated.filter(F.col("npi").isNotNull())
    top = (v.groupBy("npi").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("n_rows").desc(), F.col("npi").asc()).limit(k))
    # ``top`` has at most k rows: it can be broadcast, and the rank window runs over a bounded set.
    distinct = (v.select("npi", "source_system", "provider_id").join(F.broadcast(top), "npi")
                 .groupBy("npi", "n_rows").agg(F.count_distinct("source_system").alias("n_systems"),
                                               F.count_distinct("provider_id").alias("n_provider_ids")))
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("n_rows").desc(), F.col("npi").asc()))
    return distinct.select(rank.cast("int").alias("npi_rank"), "npi", "n_rows", "n_systems", "n_provider_ids")


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule fires, alone or with others, plus rows failing several rules."""
    v = one_shot(spark, folder).validated
    r = F.col("reject_reasons")
    aggs = []
    for i, code in enumerate(RULE_CODES):
        aggs += [F.count_if(F.array_contains(r, code)).alias(f"f{i}"),
                 F.count_if((F.size(r) == 1) & (F.get(r, 0) == F.lit(code))).alias(f"s{i}")]
    aggs.append(F.count_if(F.size(r) >= 2).alias("multi"))
    counts = v.agg(*aggs)
    entries = [F.struct(F.lit(code).alias("reason_code"), F.col(f"f{i}").alias("rows_fired"),
                        F.col(f"s{i}").alias("rows_sole")) for i, code in enumerate(RULE_CODES)]
    entries.append(F.struct(F.lit("MULTIPLE").alias("reason_code"), F.col("multi").alias("rows_fired"),
                            F.lit(0).cast("bigint").alias("rows_sole")))
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.reason_code", F.col("e.rows_fired").cast("bigint").alias("rows_fired"),
        F.col("e.rows_sole").cast("bigint").alias("rows_sole"))


def reject_reason_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reasons firing on the same record; reasons are few per row, so pairs stay bounded."""
    rejects = one_shot(spark, folder).rejects
    pairs = F.expr("flatten(transform(sequence(0, size(reject_reasons) - 1), "
                   "i -> transform(slice(reject_reasons, i + 2, size(reject_reasons)), "
                   "b -> named_struct('reason_a', reject_reasons[i], 'reason_b', b))))")
    return (rejects.filter(F.size("reject_reasons") >= 2).select(F.explode(pairs).alias("p"))
                   .groupBy("p.reason_a", "p.reason_b").agg(F.count(F.lit(1)).alias("n_rows")))


def reject_rate_by_system_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per source system and delivery run."""
    s = one_shot(spark, folder)
    counts = (s.validated.groupBy("source_system", "batch_id")
              .agg(F.count(F.lit(1)).alias("total_records"), F.count_if(~F.col("is_valid_record")).alias("rejected_records")))
    return (counts.join(s.inputs.batches.select("batch_id", "run_ts"), "batch_id", "left")
                  .select("source_system", "batch_id", "run_ts", "total_records", "rejected_records",
                          safe_rate("rejected_records", "total_records").alias("reject_rate")))


def superseded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records that lost to another record of their NPI, with the winner.

    Valid rows are counted by the four columns that the report shows, and each count
    meets its NPI's winner in one join. A winner is one of the rows counted under its
    own four values, so that count is one less; every other row lost.
    """
    s = one_shot(spark, folder)
    shown = ["bronze_record_key", "npi", "ingested_at", "source_system"]
    rows = s.validated.filter("is_valid_record").groupBy(*shown).agg(F.count(F.lit(1)).alias("n"))
    winners = s.clean.select("npi", F.struct(*shown).alias("winner"))
    won = F.struct(*shown).eqNullSafe(F.col("winner")).cast("int")
    return (rows.join(winners, "npi").withColumn("copy", F.explode(F.array_repeat(F.lit(1), (F.col("n") - won).cast("int"))))
                .select(*shown, F.col("winner.bronze_record_key").alias("winner_bronze_record_key"),
                        F.col("winner.ingested_at").alias("winner_ingested_at")))


def npi_tin_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs reported with more than one TIN among valid records."""
    valid = one_shot(spark, folder).validated.filter("is_valid_record")
    return (valid.groupBy("npi").agg(F.count_distinct("tin").alias("n_tins"),
                                     F.sort_array(F.collect_set("tin")).alias("tins"),
                                     F.count(F.lit(1)).alias("n_rows"))
                 .filter(F.col("n_tins") >= 2))


def npis_missing_from_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs that arrived only in rejected records."""
    v = one_shot(spark, folder).validated.filter(F.col("npi").isNotNull())
    return (v.groupBy("npi").agg(F.count_if(F.col("is_valid_record")).alias("n_valid"),
                                 F.count(F.lit(1)).alias("n_rejected"),
                                 F.sort_array(F.collect_set(F.array_join("reject_reasons", "|"))).alias("reason_texts"))
             .filter(F.col("n_valid") == 0).select("npi", "n_rejected", "reason_texts"))


def npi_record_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per NPI: records received, accepted and rejected, systems, time range and display name."""
    s = one_shot(spark, folder)
    v = s.validated.filter(F.col("npi").isNotNull())
    prof = v.groupBy("npi").agg(F.count(F.lit(1)).alias("n_records"),
                                F.count_if(F.col("is_valid_record")).alias("n_valid"),
                                F.count_if(~F.col("is_valid_record")).alias("n_rejected"),
                                F.count_distinct("source_system").alias("n_systems"),
                                F.min("ingested_at").alias("first_ingested_at"),
                                F.max("ingested_at").alias("last_ingested_at"))
    dim = s.dimension.select("npi", "provider_display_name", F.lit(True).alias("_in"))
    return (prof.join(dim, "npi", "left")
                .select("npi", "n_records", "n_valid", "n_rejected", "n_systems", "first_ingested_at",
                        "last_ingested_at", F.coalesce(F.col("_in"), F.lit(False)).alias("in_dimension"),
                        "provider_display_name"))


def cross_system_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked attributes whose latest values differ between the systems reporting an NPI."""
    valid = one_shot(spark, folder).validated.filter(F.col("is_valid_record") & F.col("source_system").isNotNull())
    cols = ["npi", "source_system"] + CROSS_SYSTEM_COLUMNS + [c for c in layers.WINNER_ORDER]
    latest = latest_per_key(valid.select(*dict.fromkeys(cols)), ["npi", "source_system"], layers.WINNER_ORDER)
    per_npi = latest.groupBy("npi").agg(
        F.count(F.lit(1)).alias("n_systems"),
        *[F.size(F.collect_set(F.struct(F.col(c).alias("v")))).alias(f"n_{c}") for c in CROSS_SYSTEM_COLUMNS])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("bigint").alias("n_values"))
                        for c in CROSS_SYSTEM_COLUMNS])
    return (per_npi.select("npi", "n_systems", F.explode(entries).alias("e"))
                   .filter(F.col("e.n_values") >= 2)
                   .select("npi", "e.column_name", "n_systems", "e.n_values"))


def shared_phone_npis(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers held by several current providers."""
    dim = one_shot(spark, folder).dimension.filter(F.col("phone").isNotNull() & (F.col("phone") != ""))
    return (dim.groupBy("phone").agg(F.count_distinct("npi").alias("n_npis"),
                                     F.sort_array(F.collect_set("npi")).alias("npis"))
               .filter(F.col("n_npis") >= 2))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows repeated exactly, in all columns including the batch."""
    feed = load_inputs(spark, folder).feed
    return (feed.groupBy(*FEED_COLUMNS, "batch_id").agg(F.count(F.lit(1)).alias("n_copies"))
                .filter(F.col("n_copies") > 1)
                .select("source_system", "source_file_name", "source_record_number", "batch_id", "npi", "n_copies"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records taken before the previous run but landed only in this batch."""
    inp = load_inputs(spark, folder)
    b = inp.batches
    prev = b.select((F.col("batch_id") + 1).alias("batch_id"), F.col("run_ts").alias("prev_run_ts"))
    runs = b.select("batch_id", "run_ts").join(prev, "batch_id", "inner")
    late = (inp.feed.select("source_system", "batch_id", "ingested_at").join(runs, "batch_id")
                    .filter(F.col("ingested_at") < F.col("prev_run_ts")))
    lag = F.expr("timestampdiff(SECOND, ingested_at, run_ts)")
    return late.groupBy("source_system", "batch_id").agg(F.count(F.lit(1)).alias("late_rows"),
                                                         F.max(lag).cast("bigint").alias("max_lag_seconds"))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the newest landed record at each run: pass, warn after 24 h, error after 48 h."""
    from rosterkit.operators.checks import freshness_status
    inp = load_inputs(spark, folder)
    newest = inp.feed.groupBy("batch_id").agg(F.max("ingested_at").alias("max_ingested_at"))
    age = F.expr("timestampdiff(SECOND, max_ingested_at, run_ts)").cast("bigint")
    return (inp.batches.select("batch_id", "run_ts").join(newest, "batch_id", "left")
               .withColumn("age_seconds", age)
               .withColumn("status", freshness_status(F.col("max_ingested_at"), F.col("age_seconds")))
               .select("batch_id", "run_ts", "max_ingested_at", "age_seconds", "status"))


def approx_distinct_npis_per_system(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct valid NPIs per source system (HyperLogLog++, 1% relative error)."""
    valid = one_shot(spark, folder).validated.filter("is_valid_record")
    return valid.groupBy("source_system").agg(F.approx_count_distinct("npi", rsd=0.01).cast("double").alias("approx_npis"))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of landing lag in hours per source system."""
    inp = load_inputs(spark, folder)
    rows = (inp.feed.filter(F.col("ingested_at").isNotNull()).select("source_system", "batch_id", "ingested_at")
                .join(inp.batches.select("batch_id", "run_ts"), "batch_id"))
    lag = (F.unix_micros(F.col("run_ts").cast("timestamp")) - F.unix_micros(F.col("ingested_at").cast("timestamp"))) / F.lit(3.6e9)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 100000)
    return (rows.groupBy("source_system").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
                .select("source_system", "n_rows", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
                        F.col("q")[2].alias("p99_hours")))


def approx_heavy_npis(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """NPIs holding at least ``share`` of all validated records.

    Counting per NPI with map-side combining is exact and costs one shuffle of at
    most (distinct NPIs x input partitions) rows, so no sketch is needed.
    """
    v = one_shot(spark, folder).validated.filter(F.col("npi").isNotNull()).select("npi")
    counts = v.groupBy("npi").agg(F.count(F.lit(1)).alias("n"))
    total = v.count()
    return (counts.filter(F.col("n") >= F.lit(share * total))
                  .select("npi", F.col("n").cast("double").alias("approx_rows"),
                          (F.col("n") / F.lit(float(total))).alias("share")))


def _run_ts_of(inp, batch_id: int):
    row = inp.batches.filter(F.col("batch_id") == batch_id).select("run_ts").collect()
    return row[0]["run_ts"]


def merge_upsert_by_key(spark: SparkSession, folder: str, split_batch: int = 45) -> DataFrame:
    """Merge the later winners per NPI into the earlier ones: update matches, insert the rest."""
    s = one_shot(spark, folder)
    valid = s.validated
    target = layers.clean_rows(valid.filter(F.col("batch_id") <= split_batch))
    source = layers.clean_rows(valid.filter(F.col("batch_id") > split_batch))
    return merge_upsert(target, source, "npi", check_unique=True)


def delete_insert_by_key(spark: SparkSession, folder: str, split_batch: int = 45) -> DataFrame:
    """Replace earlier reject-summary rows whose key appears in the later summary."""
    s = one_shot(spark, folder)
    early = _run_ts_of(s.inputs, split_batch)
    target = layers.reject_summary_rows(
        layers.reject_rows(s.validated.filter(F.col("batch_id") <= split_batch), s.inputs.run_ts), ts_literal(early))
    source = layers.reject_summary_rows(
        layers.reject_rows(s.validated.filter(F.col("batch_id") > split_batch), s.inputs.run_ts), s.inputs.run_ts)
    return delete_insert(target, source, "audit_key")
