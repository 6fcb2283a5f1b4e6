"""Similar station names against all pairs compared in Python, operator history by hand, review scores by their error."""

from __future__ import annotations

import os
import random

from gridledger.operators import ownership, similar_names


def _similarity(a: str, b: str) -> float:
    x, y = ({f" {t} "[i:i + 3] for i in range(len(t))} for t in (a, b))
    return len(x & y) / len(x | y)


def test_every_similar_pair_is_found(spark):
    draw = random.Random(4)
    parts = ["alder", "brook", "hill", "hil", "creek", "a", "é", "west", "wester", "north", "🌞"]
    names = lambda: [(draw.choice(["NSW", "VIC", None]), draw.choice(["wind", "solar"]),
                      " ".join(draw.choices(parts, k=draw.randint(1, 3)))) for _ in range(80)] + [("NSW", "wind", ""), ("NSW", "wind", None)]
    ours, theirs = names(), names()
    schema = "state string, fuel_family string, core string"
    found = similar_names.similar_pairs(spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema)).collect()
    expected = {(*a, b[2]): _similarity(a[2], b[2]) for a in ours for b in theirs if a[:2] == b[:2] and a[0] and a[2] and b[2]}
    assert {tuple(r)[:4]: r.similarity for r in found} == {k: s for k, s in expected.items() if s >= 0.3}
    assert len(found) == len({tuple(r)[:4] for r in found}) > 50


def test_similar_stations_of_open_facilities(spark):
    # made-up facilities; the second was matched in one of its years
    linked = spark.createDataFrame(
        [("alder hil", "NSW", "wind", "alder hil", "unmatched_eligible")] * 2
        + [("brook", "NSW", "wind", "brook", "matched"), ("brook", "NSW", "wind", "brook", "unmatched_eligible"),
           ("coal hill", "NSW", "coal", "alder hill", "outside_cer_scope_nonrenewable"), (None, "NSW", "wind", "alder hill", "unmatched_eligible")],
        "facility_name_key string, state string, primary_fuel_family string, facility_name_core string, facility_match_status string")
    stations = spark.createDataFrame(
        [("S2", "NSW", "wind", "alder hill"), ("S1", "NSW", "wind", "alder hill"), ("S1", "NSW", "wind", "zzz"), ("S3", "NSW", "wind", "alder"),
         ("S4", "VIC", "wind", "alder hil"), ("S5", "NSW", "solar", "alder hil")],
        "accreditation_code string, state string, fuel_family string, power_station_name_core string")
    got = similar_names.similar_station_names(linked, stations).orderBy("suggestion_rank").collect()
    alike, less = _similarity("alder hil", "alder hill"), _similarity("alder hil", "alder")
    assert [tuple(r) for r in got] == [("alder hil", "NSW", 1, "S1", alike), ("alder hil", "NSW", 2, "S2", alike), ("alder hil", "NSW", 3, "S3", less)]


def test_operator_history(spark):
    # made-up reports: nobody reports 2016, only b reports 2018, both report 2019
    rows = [("f", "a", 2015, 1.0), ("f", "a", 2015, 2.0), ("f", "a", 2017, None), ("f", "b", 2018, None), ("f", "b", 2019, None), ("f", "a", 2019, 5.0),
            ("f", "", 2020, 1.0), ("f", "a", None, 1.0), (None, "a", 2021, 1.0)]
    reports = spark.createDataFrame([(f, "NSW", *r) for f, *r in rows], "facility_name_key string, state string, reporting_entity_key string,"
                                    "reporting_year_start int, total_emissions_t_co2_e double")
    got = ownership.facility_operator_history(reports).orderBy("first_year", "reporting_entity_key").collect()
    assert [tuple(r)[2:] for r in got] == [("a", 2015, 2017, 2, 3.0, False), ("b", 2018, 2019, 2, 0.0, True), ("a", 2019, 2019, 1, 5.0, True)]


def test_only_the_best_owners_leave_a_block(spark):
    # made-up names: one owner has two, one has no code, and all but one are equally similar
    names = spark.createDataFrame([("NSW", "alder hill"), ("VIC", "zzz")], "state string, core string")
    stations = spark.createDataFrame(
        [("NSW", "alder hill", "S9"), ("NSW", "alder", "S9")] + [("NSW", "alder hil", f"S{i}") for i in range(1, 9)]
        + [("NSW", "alder hil", None), ("VIC", "brook", "S1")], "state string, core string, owner string")
    got = similar_names.most_similar(names, stations, ["state"], best=3).collect()
    less = _similarity("alder hill", "alder hil")
    assert {(r.state, r.core, r.owner, r.similarity) for r in got} == {
        ("NSW", "alder hill", "S9", 1.0), ("NSW", "alder hill", None, less), ("NSW", "alder hill", "S1", less)}
    assert len(got) == 3
