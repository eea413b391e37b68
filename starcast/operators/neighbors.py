"""Item-based collaborative filtering: routing, neighbours, weights and scores.

For a validation pair (u, i) whose user and business are both known (a
*warm* pair), every business j in u's current history is a candidate
neighbour (j = i included when u already rated i).  Its weight is the
Pearson weight of (i, j) when they share raters, and the ratio of the
smaller to the larger business mean when they share none.  The K largest
weights are kept, of those the positive ones, and the prediction is their
weighted average of u's ratings, clamped to the scale (3.0 when none is
positive).  Pairs with a new user and/or business take a cold-start mean.

Plan shape, chosen for scale:

* the Pearson sums are only computed for the pairs of businesses that some
  candidate needs (:func:`starcast.operators.similarity.coded_pair_sums`),
  never for the whole item x item matrix;
* the no-co-rater ratio is evaluated per candidate from the two means, so
  the dense fallback never materialises either;
* co-ratings and candidates outnumber the ratings many times, so they are
  shuffled as short rows of numbers: ids are replaced by codes before and put
  back after;
* the co-ratings of a user grow with the square of its ratings, so those of the
  few busiest users are never listed: each candidate looks up the ones it needs
  (:func:`starcast.operators.similarity.busy_raters`);
* R and the value statistics are persisted once per job
  (:class:`RatingIndex`), because the plan reads them in several branches;
* top-K is a ``row_number`` filter, which Spark turns into a partial
  ``WindowGroupLimit`` ahead of the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.scalars import clamp_rating, rounded_weight
from starcast.operators import ratings as rt
from starcast.operators import similarity as sim

PAIR = ["user_id", "business_id"]


@dataclass(frozen=True)
class CFSettings:
    """Knobs of the item-based predictor.

    ``k``: neighbours kept per pair.  ``mean_mode``: centring mean of the
    weights (``"distinct"`` or ``"all"``).  ``both_new_score``: prediction when
    user and business are both new.  ``no_neighbor_score``: prediction of a
    warm pair without a positive neighbour.  ``default_vote``: pad co-rating
    vectors to ``vote_overlap`` entries with this vote (``None`` disables).
    ``exclude_self``: a pair that is also in training may not use its own
    business as a neighbour.
    """

    k: int = 50
    mean_mode: str = "distinct"
    both_new_score: float = 2.5
    no_neighbor_score: float = 3.0
    default_vote: float | None = None
    vote_overlap: int = sim.DEFAULT_VOTE_OVERLAP
    exclude_self: bool = False

    def with_(self, **changes) -> "CFSettings":
        return replace(self, **changes)


# The item-based job: distinct-value means, 50 neighbours, 2.5 when both ids are new.
ITEM_CF = CFSettings()
# The collaborative half of the hybrid job: all-rater means, 25 neighbours, 3.0.
HYBRID_CF = CFSettings(k=25, mean_mode="all", both_new_score=3.0)


class RatingIndex:
    """The training-side tables every CF step reads, derived from raw reviews.

    ``valid`` keeps redelivered copies (the statistics below are insensitive
    to identical copies), ``latest`` is R; ``user_stats`` and
    ``business_stats`` hold count and total of the distinct star values.

    A CF plan reads R and the statistics in several branches, each with its
    own column pruning, so Spark cannot reuse their shuffles; without
    persistence every branch would scan and aggregate the reviews again.
    ``persist`` (the default) keeps the three tables in executor memory and
    local disk the first time they are computed; ``unpersist`` releases them.

    ``latest`` replaces R where another rule than the review date decides which
    rating of a pair is current; ``reviews`` then only needs ids and stars.
    """

    def __init__(self, reviews: DataFrame, persist: bool = True, latest: DataFrame | None = None):
        self.valid = rt.valid_rating_rows(reviews).select(
            *(rt.RATING_COLUMNS if latest is None else [*PAIR, "stars"])
        )
        self.latest = rt.latest_ratings(self.valid) if latest is None else latest
        self.user_stats = rt.user_distinct_stats(self.valid)
        self.business_stats = rt.business_distinct_stats(self.valid)
        self._all_rater_stats = None
        self._held: list[DataFrame] = []
        if persist:
            self.persist()

    def persist(self) -> "RatingIndex":
        level = StorageLevel.MEMORY_AND_DISK
        self.latest = self.latest.persist(level)
        self.user_stats = self.user_stats.persist(level)
        self.business_stats = self.business_stats.persist(level)
        return self

    def unpersist(self) -> None:
        self.release_held()
        for df in (self.latest, self.user_stats, self.business_stats, self._all_rater_stats):
            if df is not None:
                df.unpersist()

    def release_held(self) -> None:
        """Release the intermediates only; the tables stay for the next prediction."""
        for df in self._held:
            df.unpersist()
        self._held = []

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist an intermediate of this index's jobs; released by ``unpersist``."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def centring_stats(self, mean_mode: str) -> DataFrame:
        if mean_mode == "distinct":
            return self.business_stats.select(
                "business_id", F.col("n_values").alias("cnt"), "total"
            )
        if self._all_rater_stats is None:
            stats = sim.centring_stats(self.valid, self.latest, mean_mode)
            if self.latest.storageLevel.useMemory or self.latest.storageLevel.useDisk:
                stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
            self._all_rater_stats = stats
        return self._all_rater_stats


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """The distinct (user_id, business_id) of a validation table."""
    return pairs.select(*PAIR).distinct()


def route_pairs(pairs: DataFrame, index: RatingIndex) -> DataFrame:
    """Distinct pairs with their cold-start route and the two fallback means.

    A user or business is known when it has a current rating; the distinct
    value statistics cover exactly the known ids, so one left join each
    yields both the route and the fallback mean.
    """
    users = index.user_stats.select(
        "user_id", (F.col("total") / F.col("n_values")).alias("user_mean")
    )
    businesses = index.business_stats.select(
        "business_id", (F.col("total") / F.col("n_values")).alias("business_mean")
    )
    routed = distinct_pairs(pairs).join(users, "user_id", "left").join(
        businesses, "business_id", "left"
    )
    uk = F.col("user_mean").isNotNull()
    bk = F.col("business_mean").isNotNull()
    route = (
        F.when(uk & bk, F.lit("warm"))
        .when(uk, F.lit("new_business"))
        .when(bk, F.lit("new_user"))
        .otherwise(F.lit("both_new"))
    )
    return routed.select(*PAIR, route.alias("route"), "user_mean", "business_mean")


def cold_start_routes(pairs: DataFrame, index: RatingIndex) -> DataFrame:
    return route_pairs(pairs, index).select(*PAIR, "route")


def cold_start_fill(pairs: DataFrame, index: RatingIndex, both_new_score: float) -> DataFrame:
    """Fallback predictions of the pairs that are not warm."""
    routed = route_pairs(pairs, index).where(F.col("route") != "warm")
    return routed.select(*PAIR, "route", _fallback(both_new_score).alias("prediction"))


def _fallback(both_new_score: float):
    return (
        F.when(F.col("route") == "new_business", F.col("user_mean"))
        .when(F.col("route") == "new_user", F.col("business_mean"))
        .otherwise(F.lit(both_new_score))
    )


def warm_pairs(pairs: DataFrame, index: RatingIndex) -> DataFrame:
    return route_pairs(pairs, index).where(F.col("route") == "warm").select(*PAIR)


def known_business_pairs(pairs: DataFrame, index: RatingIndex) -> DataFrame:
    """Distinct pairs whose business has current ratings; the user may be new."""
    return distinct_pairs(pairs).join(
        rt.rated_businesses(index.latest), "business_id", "left_semi"
    ).select(*PAIR)


def candidate_neighbors(warm: DataFrame, latest: DataFrame, exclude_self: bool = False) -> DataFrame:
    """Expand each warm pair to every business of the user's current history."""
    history = latest.select(
        "user_id",
        F.col("business_id").alias("neighbor_id"),
        F.col("stars").alias("neighbor_rating"),
    )
    cands = warm.join(history, "user_id")
    if exclude_self:
        cands = cands.where(F.col("neighbor_id") != F.col("business_id"))
    return cands.select("user_id", "business_id", "neighbor_id", "neighbor_rating")


def grouped_candidates(warm: DataFrame, latest: DataFrame, groups: int = 256, block: int = 1000) -> DataFrame:
    """:func:`candidate_neighbors` with the ``user_group`` (0 to ``groups`` - 1) of each user.

    The pairs of a user are dealt to blocks of about ``block``, each with a copy
    of the user's history, so a user with many pairs and a long history is
    expanded by several tasks.
    """
    history = latest.select(
        "user_id", F.col("business_id").alias("neighbor_id"), F.col("stars").alias("neighbor_rating")
    )
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int")
    return _expand(warm.select(*PAIR), history, block).select(
        *PAIR, "neighbor_id", "neighbor_rating", group.alias("user_group")
    )


def _expand(pairs: DataFrame, history: DataFrame, block: int) -> DataFrame:
    """``pairs`` joined with ``history`` on the user, about ``block`` pairs of a user in each task."""
    blocks = pairs.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = pairs.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("business_id"), F.col("blocks")))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    copied = history.join(blocks, "user_id").withColumn("block", copies)
    return dealt.drop("blocks").join(copied.drop("blocks"), ["user_id", "block"]).drop("block")


def _coded_history(index: RatingIndex, settings: CFSettings) -> tuple[DataFrame, DataFrame]:
    """The known businesses, and R with what the weights need of each rating.

    ``code`` stands for the business, ``place`` for its position by id among the
    user's businesses, ``d`` is the scaled deviation from the business's ``mean`` and
    ``vote`` that of a default vote.  ``busy`` has the deviations of the business's
    busy raters, and ``is_busy`` tells whether the rating is by one.
    """
    voting = settings.default_vote is not None
    scale = 10.0 if voting else 1.0
    stats = index.hold(sim.with_codes(index.centring_stats(settings.mean_mode), "business_id"))
    vote = F.lit(round((settings.default_vote or 0.0) * scale, 9)) * F.col("cnt") - F.lit(scale) * F.col("total")
    d = F.lit(scale) * (F.col("stars") * F.col("cnt") - F.col("total"))
    busy = sim.busy_raters(index.latest.select(*PAIR, "stars"), stats, d)
    stats = stats.join(busy, "business_id", "left").withColumn("mean", F.col("total") / F.col("cnt"))
    known = ["code", "mean", "busy"]
    if voting:
        stats = stats.withColumn("vote", vote)
        known.append("vote")
    stats = index.hold(stats)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("business_id"))
    is_busy = F.count(F.lit(1)).over(Window.partitionBy("user_id")) > sim.BUSY
    history = index.latest.select(*PAIR, "stars").join(stats, "business_id")
    history = history.select(*PAIR, "stars", *known, d.alias("d"), place.alias("place"), is_busy.alias("is_busy"))
    return stats.select("business_id", *known), index.hold(history)


def _weighted_candidates(
    asked: DataFrame, index: RatingIndex, settings: CFSettings, named: bool = False
) -> DataFrame:
    """Weight, case and rating of every candidate neighbour of the coded warm pairs ``asked``.

    A candidate is known by the ``code`` of its pair and by ``neighbor``: the
    neighbour's id if ``named``, else its place in the user's history, which sorts
    alike.  So the many candidates are short rows while they are shuffled, first to
    the sums of their two businesses and then to their pair.

    Cases: ``pearson`` and ``zero_norm`` for pairs with co-raters (a business
    paired with itself included, whose weight is 1), ``mean_ratio`` for pairs
    without.
    """
    businesses, history = _coded_history(index, settings)
    voting = settings.default_vote is not None
    businesses = businesses.withColumnsRenamed({"code": "code_i", "mean": "mean_i", "busy": "busy_i", "vote": "vote_i"})
    asked = asked.select(*PAIR, F.col("code").alias("asked")).join(businesses, "business_id")
    cands = _expand(asked, history.withColumnRenamed("business_id", "neighbor_id"), block=100)
    if settings.exclude_self:
        cands = cands.where("code_i != code")
    i_first = F.col("code_i") <= F.col("code")
    votes = [
        F.when(i_first, F.col("vote_i")).otherwise(F.col("vote")).alias("vote_low"),
        F.when(i_first, F.col("vote")).otherwise(F.col("vote_i")).alias("vote_high"),
    ]
    cands = cands.select(
        "asked",
        sim.pair_code("code_i", "code").alias("pair"),
        F.col("neighbor_id" if named else "place").alias("neighbor"),
        F.col("stars").alias("neighbor_rating"),
        (F.least("mean_i", "mean") / F.greatest("mean_i", "mean")).alias("ratio"),
        sim.busy_sums("busy_i", "busy", i_first).alias("busy"),
        *(votes if voting else []),
    )
    weighted = cands.join(sim.coded_pair_sums(history.where("not is_busy"), cands), "pair", "left")
    weighted = sim.with_busy_sums(weighted, "busy")
    if voting:
        m = F.greatest(F.lit(0), F.lit(settings.vote_overlap) - F.col("n_co"))
        low, high = F.col("vote_low"), F.col("vote_high")
        weighted = weighted.withColumns({
            "sxy_s": F.col("sxy_s") + m * low * high,
            "sxx_s": F.col("sxx_s") + m * low * low,
            "syy_s": F.col("syy_s") + m * high * high,
        })
    no_co = F.col("n_co").isNull()
    kind = (
        F.when(no_co, F.lit("mean_ratio"))
        .when(sim.zero_norm(), F.lit("zero_norm"))
        .otherwise(F.lit("pearson"))
    )
    weight = (
        F.when(no_co, F.col("ratio"))
        .when(sim.is_self("pair"), F.lit(1.0))
        .otherwise(sim.pearson_weight())
    )
    return weighted.select("asked", "neighbor", weight.alias("weight"), "neighbor_rating", kind.alias("kind"))


def _with_pairs(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """Rows of coded pairs with the ids of their pair."""
    return rows.join(asked.select(F.col("code").alias("asked"), *PAIR), "asked")


def _coded_pairs(pairs: DataFrame, index: RatingIndex) -> DataFrame:
    return index.hold(sim.with_codes(pairs, *PAIR))


def neighbor_weights(
    warm: DataFrame, index: RatingIndex, settings: CFSettings
) -> DataFrame:
    """Every candidate neighbour of every warm pair with its weight and case."""
    asked = _coded_pairs(warm, index)
    return _with_pairs(_weighted_candidates(asked, index, settings, named=True), asked).select(
        *PAIR, F.col("neighbor").alias("neighbor_id"), "weight", "neighbor_rating", "kind"
    )


def weight_case_counts(warm: DataFrame, index: RatingIndex, settings: CFSettings) -> DataFrame:
    """How many candidate weights fall in each case, and how many are positive."""
    weights = _weighted_candidates(_coded_pairs(warm, index), index, settings)
    return weights.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_weights"),
        F.count(F.when(F.col("weight") > 0, 1)).alias("n_positive"),
    )


def _best(weighted: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("asked").orderBy(rounded_weight("weight").desc(), F.col("neighbor").asc())
    return weighted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_neighbors(warm: DataFrame, index: RatingIndex, settings: CFSettings) -> DataFrame:
    """The ``settings.k`` highest signed weights per pair; ties by neighbour id ascending.

    Weights are compared after rounding to 9 decimals.  Negative weights are
    kept; positivity is applied by the scorer.
    """
    asked = _coded_pairs(warm, index)
    best = _best(_weighted_candidates(asked, index, settings, named=True), settings.k)
    return _with_pairs(best, asked).select(
        *PAIR, F.col("neighbor").alias("neighbor_id"), "rank", "weight", "neighbor_rating"
    )


def weighted_rating_scores(
    top: DataFrame, no_neighbor_score: float = 3.0, keys: tuple[str, ...] = tuple(PAIR)
) -> DataFrame:
    """Weighted average of the positive kept neighbours' ratings, clamped.

    Pairs whose kept weights are all at most 0 score ``no_neighbor_score``
    and stay warm.  ``keys`` tell the pairs apart.
    """
    pos = F.col("weight") > 0
    agg = top.groupBy(*keys).agg(
        F.sum(F.when(pos, 1).otherwise(0)).cast("int").alias("n_positive"),
        F.sum(F.when(pos, F.col("weight") * F.col("neighbor_rating"))).alias("num"),
        F.sum(F.when(pos, F.col("weight"))).alias("den"),
    )
    score = F.when(F.col("n_positive") == 0, F.lit(no_neighbor_score)).otherwise(
        clamp_rating(F.col("num") / F.col("den"))
    )
    return agg.select(*keys, "n_positive", score.alias("score"))


def _coded_scores(asked: DataFrame, index: RatingIndex, settings: CFSettings) -> DataFrame:
    best = _best(_weighted_candidates(asked, index, settings), settings.k)
    return weighted_rating_scores(best, settings.no_neighbor_score, ("asked",))


def warm_scores(warm: DataFrame, index: RatingIndex, settings: CFSettings) -> DataFrame:
    """user_id, business_id, n_positive, score for warm pairs (user_id, business_id)."""
    asked = _coded_pairs(warm, index)
    return _with_pairs(_coded_scores(asked, index, settings), asked).select(*PAIR, "n_positive", "score")


def predict_with_routes(pairs: DataFrame, index: RatingIndex, settings: CFSettings) -> DataFrame:
    """One prediction per distinct pair, with its route.

    The routed pairs are computed once; the warm ones feed the neighbour
    weighting and the scores are joined back onto all of them.
    """
    routed = _coded_pairs(route_pairs(pairs, index), index)
    scores = _coded_scores(routed.where(F.col("route") == "warm"), index, settings)
    joined = routed.join(scores.select(F.col("asked").alias("code"), "score"), "code", "left")
    prediction = F.when(
        F.col("route") == "warm", F.coalesce(F.col("score"), F.lit(settings.no_neighbor_score))
    ).otherwise(_fallback(settings.both_new_score))
    return joined.select(*PAIR, "route", prediction.alias("prediction"))


def predict(pairs: DataFrame, index: RatingIndex, settings: CFSettings = ITEM_CF) -> DataFrame:
    """user_id, business_id, prediction for every distinct pair of ``pairs``."""
    return predict_with_routes(pairs, index, settings).select(*PAIR, "prediction")
