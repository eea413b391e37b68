"""Item-item Pearson similarity over co-raters.

The weight of businesses i and j is computed over C, the users who rated
both, but centred on each business's *whole* mean (not the mean over C):

    sxy = sum_C (r_ci - mu_i)(r_cj - mu_j)
    sxx = sum_C (r_ci - mu_i)^2          syy = sum_C (r_cj - mu_j)^2
    w   = 1                          if sxx = 0 or syy = 0
        = sxy / (sqrt(sxx) sqrt(syy)) otherwise

so it is not ``F.corr``.  Two centring means are supported: the mean of a
business's distinct star values over valid reviews (``"distinct"``) and the
mean over its current ratings (``"all"``).

Exactness: a mean is held as ``total / cnt`` and a rating is centred as
``d = scale * (r * cnt - total)``, which scales every deviation of business i
by the same factor ``scale * cnt_i``.  The factors cancel in ``w``, and for
half-star ratings every ``d``, product and sum is an integer (or half-integer)
that floating point represents exactly, so the zero-norm test and ties
between weights do not depend on the order of addition.  Default voting pads
with 3.7, so it uses ``scale = 10`` to keep the padding deviation
``37 * cnt - 10 * total`` integral as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators import ratings as rt

MEAN_MODES = ("distinct", "all")

# Default voting: co-rating vectors shorter than DEFAULT_VOTE_OVERLAP are
# padded with votes of DEFAULT_VOTE for both businesses.
DEFAULT_VOTE = 3.7
DEFAULT_VOTE_OVERLAP = 50

# Groups in which rows are numbered side by side (with_codes).
CODE_GROUPS = 1024

# Users with more current ratings than this are busy: their co-ratings are looked up, not listed.
BUSY = 1000


def centring_stats(valid: DataFrame, latest: DataFrame, mean_mode: str) -> DataFrame:
    """business_id, cnt, total such that the centring mean is total / cnt."""
    if mean_mode == "distinct":
        stats = rt.business_distinct_stats(valid).withColumnRenamed("n_values", "cnt")
    elif mean_mode == "all":
        stats = rt.business_rater_stats(latest).withColumnRenamed("n_raters", "cnt")
    else:
        raise ValueError(f"mean_mode must be one of {MEAN_MODES}, got {mean_mode!r}")
    return stats.select("business_id", "cnt", "total")


def co_ratings(latest: DataFrame) -> DataFrame:
    """One row per co-rater u of each business pair i < j, with u's two ratings.

    This is the self-join of the rating matrix on user_id; a user with n
    ratings contributes n(n-1)/2 rows.  The join is a shuffle join on user_id,
    and adaptive execution splits a hot user's partition on both sides.
    """
    left = latest.select("user_id", "business_id", F.col("stars").alias("rating_i"))
    right = latest.select(
        "user_id", F.col("business_id").alias("neighbor_id"), F.col("stars").alias("rating_j")
    )
    return (
        left.join(right, "user_id")
        .where(F.col("business_id") < F.col("neighbor_id"))
        .select("business_id", "neighbor_id", "user_id", "rating_i", "rating_j")
    )


def co_rater_counts(latest: DataFrame) -> DataFrame:
    """Number of common raters of every co-rated business pair i < j.

    Few co-ratings of a pair meet in one task before the shuffle, so counting starts
    after it: a table of all pairs that a task meets would fill its memory in vain.
    """
    pair = ["business_id", "neighbor_id"]
    return co_ratings(latest).select(*pair).repartition(*pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("n_co"))


def with_codes(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with a small whole number ``code`` for each, a short stand-in for its ``keys``.

    ``keys`` must be unique.  The code is the row's place by ``keys`` within one of
    ``CODE_GROUPS`` groups, and the group: it depends on the keys alone, so computing
    it again, with any partitions, gives the same codes.
    """
    grouped = rows.withColumn("code_group", F.pmod(F.xxhash64(*keys), F.lit(CODE_GROUPS)))
    place = F.row_number().over(Window.partitionBy("code_group").orderBy(*keys)).cast("long") - 1
    return grouped.withColumn("code", place * CODE_GROUPS + F.col("code_group")).drop("code_group")


def _by_pair(history: DataFrame, businesses: DataFrame, values: list[str], sums: list[Column]) -> DataFrame:
    """``sums`` over the common raters of each pair of businesses, and what ``businesses`` has of the rarer one.

    ``history`` has the ``code`` and ``n_raters`` of each rated business and ``values``,
    which ``sums`` finds under the prefixes ``rarer_`` and ``other_``.  Few co-ratings of
    a pair meet in one task before the shuffle, so each is sent once, to the business
    with fewer raters: there all of its pairs are summed and get its id, and no task
    gets the many co-ratings of a popular one.
    """
    sides = [
        history.select("user_id", *[F.col(c).alias(f"{side}_{c}") for c in ("business_id", "n_raters", "code", *values)])
        for side in ("rarer", "other")
    ]
    order = [F.struct(f"{side}_n_raters", f"{side}_business_id") for side in ("rarer", "other")]
    both = sides[0].join(sides[1], "user_id").where(order[0] < order[1])
    both = both.select(
        "rarer_code", F.col("other_business_id").alias("other_id"), *[f"{s}_{c}" for s in ("rarer", "other") for c in values]
    )
    summed = both.repartition("rarer_code").groupBy("rarer_code", "other_id").agg(*sums)
    return summed.join(businesses.withColumnsRenamed({"code": "rarer_code", "business_id": "rarer_id"}), "rarer_code")


def all_pair_sums(latest: DataFrame, stats: DataFrame, scale: float = 1.0) -> DataFrame:
    """Scaled moment sums for every co-rated pair business_id < neighbor_id."""
    raters = rt.business_rater_stats(latest).select("business_id", "n_raters")
    businesses = with_codes(stats.join(raters, "business_id"), "business_id")
    d = F.lit(scale) * (F.col("stars") * F.col("cnt") - F.col("total"))
    history = latest.join(businesses, "business_id").withColumn("d", d)
    rarer, other = F.col("rarer_d"), F.col("other_d")
    sums = _by_pair(history, businesses, ["d", "cnt", "total"], [
        F.count(F.lit(1)).alias("n_co"),
        F.sum(rarer * other).alias("sxy_s"),
        F.sum(rarer * rarer).alias("rarer_s"),
        F.sum(other * other).alias("other_s"),
        F.first("other_cnt").alias("other_cnt"),
        F.first("other_total").alias("other_total"),
    ]).withColumnsRenamed({"cnt": "rarer_cnt", "total": "rarer_total"})

    rarer_first = F.col("rarer_id") < F.col("other_id")

    def ordered(column: str, i: str, j: str) -> list[Column]:
        rarer, other = F.col(f"rarer_{column}"), F.col(f"other_{column}")
        return [F.when(rarer_first, rarer).otherwise(other).alias(i), F.when(rarer_first, other).otherwise(rarer).alias(j)]

    return sums.select(
        *ordered("id", "business_id", "neighbor_id"),
        *ordered("cnt", "cnt_i", "cnt_j"),
        *ordered("total", "total_i", "total_j"),
        "n_co",
        "sxy_s",
        *ordered("s", "sxx_s", "syy_s"),
    )


def pair_code(a: str, b: str) -> Column:
    """One number for two businesses in either order, from their codes (below 2**31)."""
    return F.shiftleft(F.least(a, b), 32).bitwiseOR(F.greatest(a, b))


def is_self(pair: str) -> Column:
    """Whether a :func:`pair_code` stands for a business and itself."""
    return F.shiftright(pair, 32) == F.col(pair).bitwiseAND(F.lit((1 << 32) - 1))


def coded_pair_sums(history: DataFrame, needed: DataFrame) -> DataFrame:
    """Scaled moment sums of each co-rated ``pair`` that occurs in ``needed``.

    ``history`` has the ``code`` of each rated business and the centred rating ``d``.
    ``sxx_s`` belongs to the business of the lower code.  Few co-ratings of a pair meet
    in one task before the shuffle, so they are not aggregated there; after it, those
    of pairs that nobody needs are dropped first.
    """
    low = history.select("user_id", F.col("code").alias("low"), F.col("d").alias("d_low"))
    high = history.select("user_id", F.col("code").alias("high"), F.col("d").alias("d_high"))
    both = low.join(high, "user_id").where("low <= high").select(pair_code("low", "high").alias("pair"), "d_low", "d_high")
    return both.join(needed.select("pair"), "pair", "left_semi").groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_co"),
        F.sum(F.col("d_low") * F.col("d_high")).alias("sxy_s"),
        F.sum(F.col("d_low") * F.col("d_low")).alias("sxx_s"),
        F.sum(F.col("d_high") * F.col("d_high")).alias("syy_s"),
    )


def busy_raters(latest: DataFrame, stats: DataFrame, d: Column) -> DataFrame:
    """business_id and ``busy``: the deviation ``d`` of each of its busy raters, by a number for the user.

    A user with n ratings has n(n-1)/2 co-ratings, so one with very many would
    outnumber all others.  There are few such users, so a business can carry its
    ratings by them, and a pair of businesses finds the common ones by itself.
    """
    busy = latest.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY)
    rated = latest.join(with_codes(busy, "user_id").select("user_id", F.col("code").alias("rater")), "user_id")
    rated = rated.join(stats, "business_id").select("business_id", "rater", d.alias("d"))
    return rated.groupBy("business_id").agg(F.map_from_entries(F.collect_list(F.struct("rater", "d"))).alias("busy"))


def busy_sums(a: str, b: str, a_first: Column) -> Column:
    """Moment sums over the common busy raters of two businesses; null if they have none.

    ``sxx`` belongs to ``a`` if ``a_first``, else to ``b``.
    """
    common = F.array_intersect(F.map_keys(a), F.map_keys(b))

    def total(x: str, y: str) -> Column:
        return F.aggregate(common, F.lit(0.0), lambda s, rater: s + F.col(x)[rater] * F.col(y)[rater])

    sums = F.struct(
        F.size(common).cast("long").alias("n"),
        total(a, b).alias("sxy"),
        F.when(a_first, total(a, a)).otherwise(total(b, b)).alias("sxx"),
        F.when(a_first, total(b, b)).otherwise(total(a, a)).alias("syy"),
    )
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.size(common) > 0), sums)


def with_busy_sums(sums: DataFrame, busy: str) -> DataFrame:
    """Pair sums over all raters, from those over the others (null if none) and :func:`busy_sums`."""
    parts = {"n_co": "n", "sxy_s": "sxy", "sxx_s": "sxx", "syy_s": "syy"}
    return sums.withColumns({
        c: F.coalesce(F.col(c) + F.col(f"{busy}.{part}"), F.col(c), F.col(f"{busy}.{part}")) for c, part in parts.items()
    }).drop(busy)


def with_default_votes(
    sums: DataFrame,
    vote: float = DEFAULT_VOTE,
    overlap: int = DEFAULT_VOTE_OVERLAP,
    scale: float = 10.0,
) -> DataFrame:
    """Pad each co-rating vector with ``max(0, overlap - n_co)`` votes of ``vote``.

    Closed form of appending the padding votes: the means are unchanged, so
    each extra co-rater adds the product / squares of the padding deviations.
    ``sums`` must have been computed with the same ``scale``.
    """
    scaled_vote = round(vote * scale, 9)
    m = F.greatest(F.lit(0), F.lit(overlap) - F.col("n_co"))
    p_i = F.lit(scaled_vote) * F.col("cnt_i") - F.lit(scale) * F.col("total_i")
    p_j = F.lit(scaled_vote) * F.col("cnt_j") - F.lit(scale) * F.col("total_j")
    return (
        sums.withColumn("sxy_s", F.col("sxy_s") + m * p_i * p_j)
        .withColumn("sxx_s", F.col("sxx_s") + m * p_i * p_i)
        .withColumn("syy_s", F.col("syy_s") + m * p_j * p_j)
    )


def zero_norm(sxx: str = "sxx_s", syy: str = "syy_s"):
    return (F.col(sxx) == 0) | (F.col(syy) == 0)


def pearson_weight(sxy: str = "sxy_s", sxx: str = "sxx_s", syy: str = "syy_s"):
    """1 when either norm is zero, else sxy / (sqrt(sxx) sqrt(syy)), kept within -1 and 1."""
    weight = F.col(sxy) / (F.sqrt(F.col(sxx)) * F.sqrt(F.col(syy)))
    return F.when(zero_norm(sxx, syy), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), weight))
    )


def pair_moments(valid: DataFrame, latest: DataFrame, mean_mode: str = "distinct") -> DataFrame:
    """Centred cross-product and sums of squares of every co-rated pair i < j."""
    sums = all_pair_sums(latest, centring_stats(valid, latest, mean_mode))
    scale_i = F.col("cnt_i")
    scale_j = F.col("cnt_j")
    return sums.select(
        "business_id",
        "neighbor_id",
        "n_co",
        (F.col("sxy_s") / (scale_i * scale_j)).alias("sxy"),
        (F.col("sxx_s") / (scale_i * scale_i)).alias("sxx"),
        (F.col("syy_s") / (scale_j * scale_j)).alias("syy"),
    )


def pearson_similarity(
    valid: DataFrame, latest: DataFrame, mean_mode: str = "distinct"
) -> DataFrame:
    """Pearson weight of every co-rated pair business_id < neighbor_id."""
    sums = all_pair_sums(latest, centring_stats(valid, latest, mean_mode))
    return sums.select("business_id", "neighbor_id", "n_co", pearson_weight().alias("weight"))


def default_vote_similarity(
    valid: DataFrame,
    latest: DataFrame,
    vote: float = DEFAULT_VOTE,
    overlap: int = DEFAULT_VOTE_OVERLAP,
) -> DataFrame:
    """Pearson weights with default voting, distinct-value means, pairs i < j."""
    scale = 10.0
    sums = all_pair_sums(latest, centring_stats(valid, latest, "distinct"), scale)
    padded = with_default_votes(sums, vote, overlap, scale)
    return padded.select("business_id", "neighbor_id", "n_co", pearson_weight().alias("weight"))
