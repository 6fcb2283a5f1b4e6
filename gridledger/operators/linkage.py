"""Tiered linkage of facility report rows to the power station register.

Each tier is an equi-join against a lookup holding one station per key.  The
tiers are tried in order and the first candidate ends the search, even when
validation later rejects it.  Matching runs on the distinct facility keys of
eligible rows (far fewer than report rows) and the result is joined back once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.operators.cleaning import STATION_COLUMNS
from gridledger.operators.keys import best_row_per_key

OUTSIDE_SCOPE = "outside_cer_scope_nonrenewable"
UNMATCHED = "unmatched"
UNMATCHED_ELIGIBLE = "unmatched_eligible"
REJECTED_FUEL = "rejected_fuel_family_mismatch"
REJECTED_FUTURE = "rejected_future_accreditation"
MATCHED = "matched"

_COMBO = ["state", "facility_name_key", "facility_name_canonical", "facility_name_core", "primary_fuel_family"]
CASCADE_COLUMNS = ("nger_row_id", *_COMBO)  # what cascade_match reads of the reports


def station_preference(stations: DataFrame):
    """Ordering (ascending) of stations competing for one key."""
    unsuspended = F.coalesce(F.lower(F.col("suspension_status")) == "unsuspended", F.lit(False))
    cap = F.col("installed_capacity")
    return [
        (~unsuspended).cast("int"),
        cap.isNull().cast("int"), -cap,
        F.col("power_station_name").isNull().cast("int"), F.col("power_station_name"),
        F.col("accreditation_code").isNull().cast("int"), F.col("accreditation_code"),
    ]


def tier_keys(stations: DataFrame, tier: str, key_col: str, use_fuel: bool) -> DataFrame:
    """Register rows carrying one tier's key: (tier, state, join_key, key_fuel_family, ...)."""
    fuel = F.col("fuel_family") if use_fuel else F.lit(None).cast("string")
    keyed = stations.filter(F.col(key_col).isNotNull() & (F.col(key_col) != ""))
    return keyed.select(F.lit(tier).alias("tier"), "state", F.col(key_col).alias("join_key"),
                        fuel.alias("key_fuel_family"), *STATION_COLUMNS)


def station_lookup(stations: DataFrame, tiers=vocab.MATCH_TIERS) -> DataFrame:
    """One winning register row per tier and key, as a ``station`` struct."""
    out = None
    for tier, _, key_col, use_fuel in tiers:
        keyed = tier_keys(stations, tier, key_col, use_fuel)
        attrs = [c for c in STATION_COLUMNS if c != "state"]
        best = best_row_per_key(keyed, ["tier", "state", "join_key", "key_fuel_family"],
                                station_preference(keyed), attrs)
        best = best.select("tier", "state", "join_key", "key_fuel_family",
                           F.struct(*STATION_COLUMNS).alias("station"))
        out = best if out is None else out.unionByName(best)
    return out


def station_lookup_table(stations: DataFrame) -> DataFrame:
    """Flat lookup listing: tier, state, join_key, key_fuel_family, winning accreditation_code."""
    return station_lookup(stations).select("tier", "state", "join_key", "key_fuel_family",
                                           F.col("station.accreditation_code").alias("accreditation_code"))


def _eligible() -> F.Column:
    return F.col("primary_fuel_family").isin(*vocab.MATCHABLE_FUEL_FAMILIES)


def match_candidates(reports: DataFrame, lookup: DataFrame, tiers=vocab.MATCH_TIERS) -> DataFrame:
    """Per distinct eligible facility key combination: method and candidate station struct."""
    combos = reports.filter(_eligible()).select(*_COMBO).distinct()
    cand = None
    method = None
    for i, (tier, fac_col, _, use_fuel) in enumerate(tiers):
        lk = lookup.filter(F.col("tier") == tier).select(
            F.col("state").alias(f"_s{i}"), F.col("join_key").alias(f"_k{i}"),
            F.col("key_fuel_family").alias(f"_f{i}"), F.col("station").alias(f"_st{i}"))
        cond = (F.col("state") == F.col(f"_s{i}")) & (F.col(fac_col) == F.col(f"_k{i}"))
        if use_fuel:
            cond = cond & (F.col("primary_fuel_family") == F.col(f"_f{i}"))
        combos = combos.join(lk, cond, "left").drop(f"_s{i}", f"_k{i}", f"_f{i}")
        hit = F.col(f"_st{i}").isNotNull()
        cand = F.when(hit, F.col(f"_st{i}")) if cand is None else cand.when(hit, F.col(f"_st{i}"))
        method = F.when(hit, F.lit(tier)) if method is None else method.when(hit, F.lit(tier))
    return combos.select(*_COMBO, method.otherwise(F.lit(UNMATCHED)).alias("facility_match_method"),
                         cand.alias("candidate"))


def attach_candidates(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Report rows with facility_match_method and the candidate station struct (null if none)."""
    matches = match_candidates(reports, station_lookup(stations))
    m = matches.select(*[F.col(c).alias(f"_m_{c}") for c in _COMBO], "facility_match_method", "candidate")
    cond = None
    for c in _COMBO:
        e = F.col(c).eqNullSafe(F.col(f"_m_{c}"))
        cond = e if cond is None else cond & e
    j = reports.join(m, cond & _eligible(), "left").drop(*[f"_m_{c}" for c in _COMBO])
    method = F.when(~_eligible(), F.lit(OUTSIDE_SCOPE)).otherwise(
        F.coalesce(F.col("facility_match_method"), F.lit(UNMATCHED)))
    return j.withColumn("facility_match_method", method)


def cascade_match(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """nger_row_id, facility_match_method, candidate_accreditation_code for every report row."""
    return attach_candidates(reports, stations).select(
        "nger_row_id", "facility_match_method",
        F.col("candidate.accreditation_code").alias("candidate_accreditation_code"))


def match_status() -> F.Column:
    cand = F.col("candidate")
    return (
        F.when(~_eligible(), F.lit(OUTSIDE_SCOPE))
        .when(cand.isNull(), F.lit(UNMATCHED_ELIGIBLE))
        .when(F.col("primary_fuel_family") != cand["fuel_family"], F.lit(REJECTED_FUEL))
        .when(cand["accreditation_start_year"] > F.col("reporting_year_end"), F.lit(REJECTED_FUTURE))
        .otherwise(F.lit(MATCHED))
    )


def consolidated_facility_year(reports: DataFrame, stations: DataFrame, wide: DataFrame) -> DataFrame:
    """Every report row with its validated station match and its state's indicators."""
    j = attach_candidates(reports, stations).withColumn("facility_match_status", match_status())
    matched = F.col("facility_match_status") == MATCHED
    cand_cols = [F.col(f"candidate.{src}").alias(f"candidate_{name}") for name, src in vocab.STATION_ATTRIBUTES]
    matched_cols = [F.when(matched, F.col(f"candidate.{src}")).alias(f"matched_{name}")
                    for name, src in vocab.STATION_ATTRIBUTES]
    base = [c for c in reports.columns]
    out = j.select(
        *base, *cand_cols, "facility_match_method", "facility_match_status", *matched_cols,
        matched.alias("facility_match_found"), matched.alias("matched_is_renewable_power_station"),
    )
    # The wide indicator table has one row per state and year: bounded.
    out = out.join(wide, ["state", "abs_reference_year"], "left")
    order = (base + [f"candidate_{n}" for n, _ in vocab.STATION_ATTRIBUTES]
             + ["facility_match_method", "facility_match_status"]
             + [f"matched_{n}" for n, _ in vocab.STATION_ATTRIBUTES]
             + ["facility_match_found", "matched_is_renewable_power_station"] + list(vocab.MEASURE_COLUMNS))
    return out.select(*order)


def match_review_queue(consolidated: DataFrame) -> DataFrame:
    """Rows with a candidate station that validation rejected."""
    return consolidated.filter(
        F.col("candidate_power_station_name").isNotNull() & ~F.col("facility_match_found")
    ).select("nger_row_id", "facility_name", "state", "reporting_period", "facility_match_method",
             "facility_match_status", "candidate_power_station_name", "candidate_accreditation_code")


def match_status_counts(consolidated: DataFrame) -> DataFrame:
    return consolidated.groupBy("facility_match_status").agg(F.count(F.lit(1)).alias("row_count"))


def match_tier_summary(consolidated: DataFrame) -> DataFrame:
    """Rows and distinct (name key, state) facilities per match method and status."""
    fac = F.when(F.col("facility_name_key").isNotNull(), F.struct("facility_name_key", "state"))
    return consolidated.groupBy("facility_match_method", "facility_match_status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(fac).alias("facility_count"))


def unmatched_stations(stations: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Register codes never matched, flagged when some row proposed them as candidate."""
    codes = stations.select("accreditation_code").filter(F.col("accreditation_code").isNotNull()).distinct()
    matched = consolidated.select(F.col("matched_accreditation_code").alias("accreditation_code")).filter(
        F.col("accreditation_code").isNotNull())
    cands = consolidated.select(F.col("candidate_accreditation_code").alias("accreditation_code")).filter(
        F.col("accreditation_code").isNotNull()).distinct().withColumn("ever_candidate", F.lit(True))
    left = codes.join(matched, "accreditation_code", "left_anti")
    return left.join(cands, "accreditation_code", "left").select(
        "accreditation_code", F.coalesce(F.col("ever_candidate"), F.lit(False)).alias("ever_candidate"))


def station_key_collisions(stations: DataFrame, tiers=vocab.MATCH_TIERS) -> DataFrame:
    """Tier keys held by more than one accreditation code, with the chosen winner."""
    out = None
    for tier, _, key_col, use_fuel in tiers:
        keyed = tier_keys(stations, tier, key_col, use_fuel)
        g = keyed.groupBy("tier", "state", "join_key", "key_fuel_family").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("accreditation_code").alias("code_count"),
            F.min_by(F.col("accreditation_code"),
                     F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(station_preference(keyed))]))
            .alias("chosen_code"))
        g = g.filter(F.col("code_count") > 1)
        out = g if out is None else out.unionByName(g)
    return out
