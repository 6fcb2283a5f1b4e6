"""Coordinates for facilities from stored geocoder responses.

The response table plays the part of a geocoder cache: each facility expands to
an ordered list of address queries, each query is tried with the primary
provider and then the fallback, and the first stored hit wins.  Everything is a
join between the query list and the decoded responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.functions.text import scrub_place_name
from gridledger.functions.values import NUMBER_PATTERN

_PRIMARY_SCHEMA = "status string, results array<struct<geometry: struct<location: struct<lat: string, lng: string>>>>"
_FALLBACK_SCHEMA = "array<struct<lat: string, lon: string>>"


def provider_rank(col: str = "provider") -> F.Column:
    """1 for the primary provider, 2 for the fallback, null for anything else."""
    expr = None
    for i, p in enumerate(vocab.GEOCODE_PROVIDERS, start=1):
        hit = F.col(col) == p
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr


def _number(text: F.Column) -> F.Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def decode_response_rows(responses: DataFrame) -> DataFrame:
    """One row per stored response with is_hit, latitude and longitude (null on a miss)."""
    primary = F.from_json(F.col("body"), _PRIMARY_SCHEMA)
    fallback = F.from_json(F.col("body"), _FALLBACK_SCHEMA)
    p_loc = F.try_element_at(primary["results"], F.lit(1))["geometry"]["location"]
    f_first = F.try_element_at(fallback, F.lit(1))
    # from_json also takes an object for an array and ignores what follows; as the only item of a list, a body shows both
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    kind = F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.schema_of_variant(listed))
    ok = F.col("http_status") == 200
    is_p = (F.col("provider") == "primary") & kind.startswith("ARRAY<OBJECT")
    is_f = (F.col("provider") == "fallback") & kind.startswith("ARRAY<ARRAY")
    lat = F.when(ok & is_p & (primary["status"] == "OK"), _number(p_loc["lat"])).when(
        ok & is_f, _number(f_first["lat"]))
    lon = F.when(ok & is_p & (primary["status"] == "OK"), _number(p_loc["lng"])).when(
        ok & is_f, _number(f_first["lon"]))
    d = responses.select("query", "provider", "fetched_at", lat.alias("latitude"), lon.alias("longitude"))
    hit = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return d.withColumn("is_hit", hit).withColumn(
        "latitude", F.when(hit, F.col("latitude"))).withColumn("longitude", F.when(hit, F.col("longitude")))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Per (query, provider): any hit, and the coordinates of the latest hit.

    Ties on fetched_at take the smaller latitude, then the smaller longitude.
    """
    rows = decode_response_rows(responses)
    order = F.when(F.col("is_hit"), F.struct(F.col("fetched_at"), -F.col("latitude"), -F.col("longitude")))
    g = rows.groupBy("query", "provider").agg(
        F.bool_or("is_hit").alias("hit"),
        F.max_by(F.struct("latitude", "longitude"), order).alias("c"),
    )
    return g.select("query", "provider", "hit", F.col("c.latitude").alias("latitude"),
                    F.col("c.longitude").alias("longitude"))


def distinct_facilities(reports: DataFrame) -> DataFrame:
    """Distinct (facility_name, state) with a name; texts compare exactly."""
    return reports.select("facility_name", "state").filter(F.col("facility_name").isNotNull()).distinct()


def facilities_with_stations(consolidated: DataFrame) -> DataFrame:
    """distinct_facilities with station_name, the matched station of the latest period that has one (ties: least name)."""
    year, name = F.col("reporting_year_end"), F.col("matched_power_station_name")
    latest = F.struct(year.isNull().alias("undated"), (-year).alias("age"), name.alias("name"))
    named = consolidated.filter(F.col("facility_name").isNotNull())
    return named.groupBy("facility_name", "state").agg(F.min(F.when(name.isNotNull(), latest))["name"].alias("station_name"))


def scrubbed_names(facilities: DataFrame) -> DataFrame:
    names = facilities.select("facility_name").distinct()
    return names.select("facility_name", scrub_place_name(F.col("facility_name")).alias("scrubbed"))


def full_state_name(state: F.Column) -> F.Column:
    m = F.create_map(*[F.lit(x) for kv in vocab.STATE_FULL_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.lower(state)), state)


def _address_queries(matched_name_col: str | None) -> F.Column:
    full = full_state_name(F.col("state"))
    s = scrub_place_name(F.col("facility_name"))
    s = F.when(s != "", s)

    def q(x):
        return F.when(x.isNotNull(), F.concat_ws(", ", x, full, F.lit("Australia")))

    parts = []
    if matched_name_col:
        m = F.col(matched_name_col)
        ms = scrub_place_name(m)
        parts += [q(m), q(F.when(ms != "", ms))]
    parts += [q(F.col("facility_name")), q(s),
              F.when(s.isNotNull(), F.concat_ws(", ", s, F.lit("Australia")))]
    return F.array_distinct(F.array_compact(F.array(*parts)))


def geocode_queries(facilities: DataFrame, matched_name_col: str | None = None) -> DataFrame:
    """Ordered, distinct address queries per facility: (facility_name, state, query_rank, query).

    Candidates: '<name>, <state>, Australia', '<scrubbed>, <state>, Australia',
    '<scrubbed>, Australia'; an optional matched station name adds its own two
    queries first.  Empty scrubs are skipped and repeats keep their first slot.
    """
    out = facilities.select("facility_name", "state", F.posexplode(_address_queries(matched_name_col)).alias("pos", "query"))
    return out.select("facility_name", "state", (F.col("pos") + 1).cast("int").alias("query_rank"), "query")


def with_station_queries(located: DataFrame, facilities: DataFrame) -> DataFrame:
    """located with each facility's station_name and the text of the query that found it."""
    names = facilities.select(F.col("facility_name").alias("_name"), F.col("state").alias("_state"), "station_name")
    same = (F.col("facility_name") == F.col("_name")) & F.col("state").eqNullSafe(F.col("_state"))
    return located.join(names, same).drop("_name", "_state").withColumn(
        "resolved_query", F.get(_address_queries("station_name"), F.col("resolved_query_rank") - 1))


def geocode_resolve(facilities: DataFrame, queries: DataFrame, decoded: DataFrame) -> DataFrame:
    """First hit per facility by (query_rank, provider order); misses keep null columns."""
    hits = decoded.filter(F.col("hit")).select("query", "provider", "latitude", "longitude",
                                               provider_rank().alias("provider_rank"))
    j = queries.join(hits, "query")
    best = j.groupBy("facility_name", "state").agg(F.min_by(
        F.struct("latitude", "longitude", F.col("query_rank").alias("resolved_query_rank"),
                 F.col("provider").alias("resolved_provider")),
        F.struct("query_rank", "provider_rank")).alias("b"))
    out = facilities.join(best, ["facility_name", "state"], "left")
    return out.select("facility_name", "state", F.col("b.latitude").alias("latitude"),
                      F.col("b.longitude").alias("longitude"),
                      F.col("b.resolved_query_rank").cast("int").alias("resolved_query_rank"),
                      F.col("b.resolved_provider").alias("resolved_provider"))


def locate_facilities(queries: DataFrame, decoded: DataFrame) -> DataFrame:
    """What geocode_resolve finds for each facility of ``queries``, and how far its search went.

    pairs_tried counts the (query, provider) pairs up to the first hit, or all
    without one; pairs_unanswered those of them that no stored response answers.
    """
    providers = F.array(*[F.struct(F.lit(p).alias("provider"), F.lit(i).alias("provider_rank"))
                          for i, p in enumerate(vocab.GEOCODE_PROVIDERS, start=1)])
    tried = queries.select("*", F.inline(providers)).join(decoded, ["query", "provider"], "left")
    place = (F.col("query_rank") - 1) * len(vocab.GEOCODE_PROVIDERS) + F.col("provider_rank")
    found = F.struct("latitude", "longitude", F.col("query_rank").alias("resolved_query_rank"),
                     F.col("provider").alias("resolved_provider"))
    walk = tried.groupBy("facility_name", "state").agg(
        F.min_by(found, F.when(F.col("hit"), place)).alias("found"),
        F.coalesce(F.min(F.when(F.col("hit"), place)), F.max(place)).cast("int").alias("pairs_tried"),
        F.collect_list(F.when(F.col("hit").isNull(), place)).alias("unanswered"))  # a facility has a few pairs only
    return walk.select("facility_name", "state", "found.*", "pairs_tried",
                       F.size(F.filter("unanswered", lambda p: p <= F.col("pairs_tried"))).alias("pairs_unanswered"))


def attach_coordinates(consolidated: DataFrame, resolved: DataFrame) -> DataFrame:
    """Consolidated rows plus latitude and longitude joined on the exact (name, state)."""
    coords = resolved.select("facility_name", "state", "latitude", "longitude")
    out = consolidated.join(coords, ["facility_name", "state"], "left")
    return out.select(*consolidated.columns, "latitude", "longitude")


def geocode_miss_report(resolved: DataFrame) -> DataFrame:
    """missing_count, total_count and missing_pct over distinct facilities."""
    g = resolved.agg(F.count_if(F.col("latitude").isNull()).alias("missing_count"),
                     F.count(F.lit(1)).alias("total_count"))
    return g.select(F.col("missing_count").cast("long"), F.col("total_count").cast("long"),
                    F.try_divide(F.col("missing_count") * 100.0, F.col("total_count")).alias("missing_pct"))


def geocode_failures(resolved: DataFrame, n: int = 10) -> DataFrame:
    """The first n facilities without coordinates, by name then state (a review list)."""
    return resolved.filter(F.col("latitude").isNull()).orderBy("facility_name", "state").limit(n)


def join_reconciliation(consolidated: DataFrame, geocoded: DataFrame) -> DataFrame:
    """rows_before, rows_after and rows_without_coordinates in one aggregate."""
    before = consolidated.select(F.lit(1).alias("b"), F.lit(0).alias("a"), F.lit(0).alias("m"))
    after = geocoded.select(F.lit(0).alias("b"), F.lit(1).alias("a"),
                            F.col("latitude").isNull().cast("int").alias("m"))
    g = before.unionByName(after).agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"),
                                      F.sum("m").alias("rows_without_coordinates"))
    return g.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("rows_before", "rows_after", "rows_without_coordinates")])


def queries_to_fetch(queries: DataFrame, resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """(query, provider) pairs visited before each facility's first hit with no stored row."""
    providers = F.explode(F.array(*[F.struct(F.lit(p).alias("provider"), F.lit(i).alias("provider_rank"))
                                    for i, p in enumerate(vocab.GEOCODE_PROVIDERS, start=1)]))
    pairs = queries.select("facility_name", "state", "query_rank", "query", providers.alias("p")).select(
        "facility_name", "state", "query_rank", "query", "p.provider", "p.provider_rank")
    stop = resolved.select("facility_name", "state", "resolved_query_rank",
                           provider_rank("resolved_provider").alias("resolved_provider_rank"))
    j = pairs.join(stop, ["facility_name", "state"], "left")
    visited = j.filter(
        F.col("resolved_query_rank").isNull()
        | (F.col("query_rank") < F.col("resolved_query_rank"))
        | ((F.col("query_rank") == F.col("resolved_query_rank"))
           & (F.col("provider_rank") <= F.col("resolved_provider_rank"))))
    stored = responses.select("query", "provider").distinct()
    return visited.select("query", "provider").distinct().join(stored, ["query", "provider"], "left_anti")


def geocode_coverage_by_state(resolved: DataFrame) -> DataFrame:
    g = resolved.groupBy("state").agg(F.count(F.lit(1)).alias("facilities"),
                                      F.count_if(F.col("latitude").isNotNull()).alias("located"))
    return g.select("state", F.col("facilities").cast("long"), F.col("located").cast("long"),
                    (F.col("located") / F.col("facilities")).alias("located_share"))
