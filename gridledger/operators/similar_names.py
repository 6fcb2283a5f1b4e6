"""Register stations whose names resemble those of facilities without a validated station.

Names are compared as sets of three-character substrings (trigrams), within one
state and fuel family.  Both sides are cut into blocks of bounded size, and each
task compares a block with a block: lists of the stations that hold a trigram tell
how many trigrams a name shares with each of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger import vocab
from gridledger.operators.linkage import MATCHED
from gridledger.session import shuffle_partitions

SUGGESTIONS = 5
LEAST_SIMILARITY = 0.3
NAMES_A_BLOCK = 1 << 12
STATIONS_A_BLOCK = 1 << 15
_NAME = ["state", "fuel_family", "core"]


def _trigrams(core: str) -> set[str]:
    text = f" {core} "
    return {text[i:i + 3] for i in range(len(core))}


class _Stations:
    """Names of stations by trigram; ``owners`` ascend, null first."""

    def __init__(self, names: pd.DataFrame):
        owner, self.owners = pd.factorize(names["owner"], sort=True, use_na_sentinel=False)
        if self.owners.hasnans:
            owner, self.owners = (owner + 1) % len(self.owners), np.roll(self.owners, 1)
        order = np.argsort(owner, kind="stable")
        self._first = np.searchsorted(owner[order], np.arange(len(self.owners)))
        holders: dict[str, list[int]] = {}
        sizes = []
        for place, core in enumerate(names["core"].to_numpy()[order]):
            grams = _trigrams(core)
            sizes.append(len(grams))
            for gram in grams:
                holders.setdefault(gram, []).append(place)
        self._sizes = np.array(sizes)
        self._holders = {gram: np.array(places) for gram, places in holders.items()}

    def similarity(self, core: str) -> np.ndarray:
        """How similar ``core`` is to each owner's most similar name."""
        grams = _trigrams(core)
        places = [self._holders[g] for g in grams if g in self._holders]
        shared = np.bincount(np.concatenate(places), minlength=len(self._sizes)) if places else np.zeros(len(self._sizes))
        found = shared / (self._sizes + len(grams) - shared)
        return found if len(found) == len(self.owners) else np.maximum.reduceat(found, self._first)


def _nearest(similarity: np.ndarray, least: float, best: int | None) -> np.ndarray:
    """Places of at least that similarity, only the ``best`` highest if given; of equal ones the first."""
    near = np.flatnonzero(similarity >= least)
    if best is None or len(near) <= best:
        return near
    near = near[similarity[near] >= np.partition(similarity[near], -best)[-best]]
    return near[np.argsort(-similarity[near], kind="stable")[:best]]


def _comparison(within: list[str], least: float, best: int | None) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(key: tuple, names: pd.DataFrame, stations: pd.DataFrame) -> pd.DataFrame:
        cores, owners, found = [], [], []
        if len(names) and len(stations):
            known = _Stations(stations)
            for core in names["core"]:
                similarity = known.similarity(core)
                near = _nearest(similarity, least, best)
                cores += [core] * len(near)
                owners.extend(known.owners[near])
                found.extend(similarity[near])
        texts = {**{c: [v] * len(cores) for c, v in zip(within, key)}, "core": cores, "owner": owners}
        return pd.DataFrame(texts, dtype=object).assign(similarity=np.array(found, dtype=float))
    return compare


def most_similar(names: DataFrame, stations: DataFrame, within: list[str], least: float = LEAST_SIMILARITY,
                 best: int | None = None) -> DataFrame:
    """(within..., core, owner, similarity) for each core of ``names`` and each similar owner of a core of ``stations``.

    Only rows equal in the columns ``within`` are compared.  An owner is as similar as
    its most similar core.  With ``best``, a core has at least that many of its most
    similar owners, where it has as many; ties go to the smaller owner.
    """
    def usable(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*within, "core", *columns).dropna(subset=[*within, "core"]).filter(F.col("core") != "").distinct()

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(*within).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    def own_block(column: str, number: str) -> Column:
        return F.pmod(F.xxhash64(column), F.col(number)).cast("int")

    def every_block(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    ours, theirs = usable(names), usable(stations, "owner")
    numbers = blocks(ours, NAMES_A_BLOCK, "ours").join(blocks(theirs, STATIONS_A_BLOCK, "theirs"), within)
    cell = [*within, "our_block", "their_block"]
    tasks = shuffle_partitions(names.sparkSession)  # a number of our own: the rows are few for the work they make
    ours = ours.join(numbers, within).select(*within, "core", own_block("core", "ours").alias("our_block"),
                                             every_block("theirs").alias("their_block")).repartition(tasks, *cell)
    theirs = theirs.join(numbers, within).select(*within, "core", "owner", own_block("owner", "theirs").alias("their_block"),
                                                 every_block("ours").alias("our_block")).repartition(tasks, *cell)
    schema = "".join(f"{c} string, " for c in within) + "core string, owner string, similarity double"
    return ours.groupBy(*cell).cogroup(theirs.groupBy(*cell)).applyInPandas(_comparison(within, least, best), schema)


def similar_pairs(facility_names: DataFrame, station_names: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(state, fuel_family, core, station_core, similarity) of all pairs of names with at least that similarity.

    Both tables hold state, fuel_family and core; similarity is the number of
    trigrams in both names over the number in either.  Rows with a null, or an
    empty core, have no partner.
    """
    return most_similar(facility_names, station_names.withColumn("owner", F.col("core")), _NAME[:2], least).withColumnRenamed("owner", "station_core")


def similar_station_names(linked: DataFrame, stations: DataFrame) -> DataFrame:
    """The ``SUGGESTIONS`` stations most alike in name for each facility that never had a validated station.

    ``linked`` holds report rows with their facility_match_status.  A facility
    and a station are as similar as their most similar names; ties go to the
    smaller accreditation code.
    """
    facility = ["facility_name_key", "state"]
    name = F.struct(F.col("primary_fuel_family").alias("fuel_family"), F.col("facility_name_core").alias("core"))
    renewable = F.col("primary_fuel_family").isin(*vocab.MATCHABLE_FUEL_FAMILIES)
    # a facility has few names: one spelling key and a handful of fuel families
    open_ = linked.filter(F.col("facility_name_key") != "").groupBy(*facility).agg(
        F.bool_or(F.col("facility_match_status") == MATCHED).alias("matched"), F.collect_set(F.when(renewable, name)).alias("names"))
    named = open_.filter(~F.col("matched")).select(*facility, F.inline("names"))
    codes = stations.select("state", "fuel_family", F.col("power_station_name_core").alias("core"), F.col("accreditation_code").alias("owner"))

    similar = most_similar(named, codes, _NAME[:2], best=SUGGESTIONS).withColumnRenamed("owner", "accreditation_code")
    found = named.join(similar, _NAME)
    best = found.groupBy(*facility, "accreditation_code").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy(*facility).orderBy(F.desc("similarity"), "accreditation_code")
    return best.withColumn("suggestion_rank", F.row_number().over(order)).filter(F.col("suggestion_rank") <= SUGGESTIONS).select(
        *facility, "suggestion_rank", "accreditation_code", "similarity")
