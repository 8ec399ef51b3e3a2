"""Duplicate detection over the person dimension.

* Candidates: records sharing a match key, in three priority tiers.
* Scores: weighted field agreement of candidate pairs.
* Clusters: people linked by reviewer-confirmed matches.
* Weights: field-agreement weights estimated from reviewer verdicts.

Match blocks can be very uneven (a placeholder SSN can gather a large share of
the records), and pairs grow with the square of a block. Scoring therefore
splits any block larger than ``block_rows`` into sub-blocks and spreads the
pairs of each block over many tasks, one per pair of sub-blocks; every pair is
still examined exactly once, so no pair is dropped or capped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdflow.catalog import saved, shared_dir
from mdflow.operators.graph import connected_components
from mdflow.operators.relational import hot_keys, keep_first, skew_join, union_all, union_priority
from mdflow.plans.merges import current_ids

# Match tiers in priority order: the fields of each tier's blocking key.
TIERS = (
    ("last_name", "birth_date", "sex"),
    ("ssn", "birth_date"),
    ("ssn", "last_name"),
)

# Agreement weights of the compared fields (they sum to 32).
SCORE_WEIGHTS = {"last_name": 8, "first_name": 3, "middle_name": 1, "sex": 1, "birth_date": 7, "ssn": 12}


def _key_text(c: str, df: DataFrame) -> Column:
    t = df.schema[c].dataType.typeName()
    return F.date_format(F.col(c), "yyyy-MM-dd") if t == "date" else F.col(c).cast("string")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``rid`` and freeze it with a reliable checkpoint, so every
    later use of the rows sees the same numbering. Project to the columns needed first."""
    shared_dir(df.sparkSession)
    return df.withColumn("rid", F.monotonically_increasing_id()).checkpoint(eager=True)


def tier_members(rows: DataFrame, tier: int, parts: tuple[str, ...], hot_rows: int = 1_000_000) -> DataFrame:
    """Rows whose complete tier key is shared with at least one other row."""
    keyed = rows
    for p in parts:
        keyed = keyed.filter(F.col(p).isNotNull())
    shared = keyed.groupBy(*parts).count().filter(F.col("count") > 1).drop("count")
    # A placeholder key can hold a large share of the rows: salt it across tasks.
    members = skew_join(keyed, shared, list(parts), "left_semi", hot_rows)
    key = F.concat_ws("#", *[_key_text(p, rows) for p in parts])
    return members.select("rid", "ent_id", F.lit(tier).alias("tier"), key.alias("match_key"))


def duplicate_candidates(dim_with_ids: DataFrame, tiers=TIERS) -> DataFrame:
    """Each candidate record once, in the lowest tier it qualifies for, with that tier's key."""
    per_tier = [tier_members(dim_with_ids, i + 1, parts) for i, parts in enumerate(tiers)]
    return union_priority(per_tier, "rid").select("ent_id", "tier", "match_key")


def _score(weights: dict[str, int]) -> Column:
    total = F.lit(0)
    for field, w in weights.items():
        eq = F.coalesce(F.col(f"l.{field}") == F.col(f"r.{field}"), F.lit(False))
        total = total + F.when(eq, F.lit(w)).otherwise(F.lit(0))
    return total.cast("int")


def block_pairs(rows: DataFrame, parts: tuple[str, ...], fields: list[str],
                block_rows: int = 5000) -> DataFrame:
    """All pairs of rows with equal complete keys, distinct ``ent_id`` and ``l.ent_id < r.ent_id``.

    Blocks larger than ``block_rows`` are cut into ``g`` sub-blocks by a hash
    of the row id; each row is copied to the ``g`` cells ``(min(s, j), max(s, j))``
    of its sub-block ``s``, and a cell joins only rows from its two sub-blocks,
    so each pair is produced in exactly one cell and the work spreads over
    ``g * (g + 1) / 2`` tasks.
    """
    keyed = rows
    for p in parts:
        keyed = keyed.filter(F.col(p).isNotNull())
    keyed = keyed.select("rid", "ent_id", *[c for c in dict.fromkeys([*parts, *fields]) if c != "ent_id"])
    sizes = keyed.groupBy(*parts).count().filter(F.col("count") > block_rows)
    big = sizes.select(*parts, F.ceil(F.col("count") / block_rows).cast("int").alias("_g"))
    g = F.coalesce(F.col("_g"), F.lit(1))
    cut = (keyed.join(big, list(parts), "left")
           .withColumn("_sub", F.pmod(F.xxhash64("rid"), g.cast("long")).cast("int"))
           .withColumn("_cell", F.explode(F.transform(
               F.sequence(F.lit(0), g - 1),
               lambda j: F.struct(F.least(F.col("_sub"), j).alias("p"), F.greatest(F.col("_sub"), j).alias("q")))))
           .drop("_g"))
    left, right = cut.alias("l"), cut.alias("r")
    cond = [F.col(f"l.{p}") == F.col(f"r.{p}") for p in parts] + [
        F.col("l._cell") == F.col("r._cell"),
        F.col("l.ent_id") < F.col("r.ent_id"),
        ((F.col("l._sub") == F.col("l._cell.p")) & (F.col("r._sub") == F.col("r._cell.q")))
        | ((F.col("l._sub") == F.col("l._cell.q")) & (F.col("r._sub") == F.col("r._cell.p"))),
    ]
    return left.join(right, cond, "inner")


def duplicate_scores(dim_with_ids: DataFrame, tiers=TIERS, weights: dict[str, int] | None = None,
                     block_rows: int = 5000) -> DataFrame:
    """Highest agreement score of every pair of people sharing any tier key.

    A pair is reported once per unordered pair of distinct enterprise ids,
    with ``ent_id_a < ent_id_b``; the score sums the weights of fields that
    are equal and non-NULL on both sides. No threshold is applied.
    """
    weights = weights or SCORE_WEIGHTS
    fields = list(dict.fromkeys([*weights, *(p for parts in tiers for p in parts)]))

    def shared(parts: tuple[str, ...]) -> Column:
        return reduce(and_, [F.coalesce(F.col(f"l.{p}") == F.col(f"r.{p}"), F.lit(False)) for p in parts])

    # Two rows that share several tiers are paired in the first of them only.
    first = lambda tier: reduce(and_, [~shared(earlier) for earlier in tiers[:tier]], F.lit(True))
    scored = [block_pairs(dim_with_ids, parts, fields, block_rows).filter(first(tier))
              .select(F.col("l.ent_id").alias("ent_id_a"), F.col("r.ent_id").alias("ent_id_b"),
                      _score(weights).alias("score"))
              for tier, parts in enumerate(tiers)]
    return union_all(scored).groupBy("ent_id_a", "ent_id_b").agg(F.max("score").alias("score"))


def verified_clusters(reviews: DataFrame) -> DataFrame:
    """Clusters of enterprise ids linked by confirmed (``verified = 1``) match pairs."""
    edges = reviews.filter((F.col("verified") == 1) & F.col("ent_id").isNotNull()
                           & F.col("match_ent_id").isNotNull()).select("ent_id", "match_ent_id")
    cc = connected_components(edges, "ent_id", "match_ent_id")
    return cc.select(F.col("vertex").alias("ent_id"), F.col("component").alias("cluster_id"))


def learn_match_weights(reviews: DataFrame, people: DataFrame, fields: list[str] | None = None,
                        smoothing: float = 0.5, hot_rows: int = 1_000_000) -> DataFrame:
    """Field-agreement weights estimated from reviewer verdicts (Fellegi-Sunter style).

    For reviewed pairs with a verdict (``verified`` 1 = same person, 2 =
    different people), each field's agreement rate among matches (m) and
    non-matches (u) is counted, with additive smoothing; the agreement weight
    is log2(m / u) and the disagreement weight log2((1 - m) / (1 - u)).
    ``people`` gives one attribute row per enterprise id.
    """
    fields = fields or list(SCORE_WEIGHTS)
    one = keep_first(people.select("ent_id", *fields), ["ent_id"],
                     [F.col(f).isNull() for f in fields] + [F.col(f) for f in fields])
    pairs = reviews.filter(F.col("verified").isin(1, 2)).select("match_id", "ent_id", "match_ent_id", "verified")
    a = one.select(F.col("ent_id").alias("_a"), *[F.col(f).alias(f"a_{f}") for f in fields])
    b = one.select(F.col("ent_id").alias("_b"), *[F.col(f).alias(f"b_{f}") for f in fields])
    # One entity can recur in many reviewed pairs: salt hot ids on the pair side.
    joined = skew_join(pairs.withColumnRenamed("ent_id", "_a"), a, ["_a"], "inner", hot_rows)
    joined = skew_join(joined.withColumnRenamed("match_ent_id", "_b"), b, ["_b"], "inner", hot_rows)
    is_match = F.col("verified") == 1
    aggs = [F.sum(F.when(is_match, 1).otherwise(0)).alias("n_match"),
            F.sum(F.when(~is_match, 1).otherwise(0)).alias("n_non")]
    for f in fields:
        agree = F.coalesce(F.col(f"a_{f}") == F.col(f"b_{f}"), F.lit(False))
        aggs.append(F.sum(F.when(is_match & agree, 1).otherwise(0)).alias(f"m_{f}"))
        aggs.append(F.sum(F.when(~is_match & agree, 1).otherwise(0)).alias(f"u_{f}"))
    counts = joined.agg(*aggs)
    rows = counts.select("n_match", "n_non", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("agree_match"),
                 F.col(f"u_{f}").alias("agree_non")) for f in fields])).alias("x"))
    m = (F.col("x.agree_match") + smoothing) / (F.col("n_match") + 2 * smoothing)
    u = (F.col("x.agree_non") + smoothing) / (F.col("n_non") + 2 * smoothing)
    return rows.select(
        F.col("x.field").alias("field"), F.col("n_match").cast("long").alias("match_pairs"),
        F.col("n_non").cast("long").alias("nonmatch_pairs"), m.alias("m"), u.alias("u"),
        (F.log2(m) - F.log2(u)).alias("agree_weight"),
        (F.log2(1 - m) - F.log2(1 - u)).alias("disagree_weight"))



def best_matches(records: DataFrame, people: DataFrame, tiers=TIERS, weights: dict[str, int] | None = None,
                 hot_rows: int = 1_000_000) -> DataFrame:
    """``records`` with the best scored person of each: ent_id, score and tied, the number of persons with that score.

    A record and a person are compared if they agree on all fields of a tier.
    Both become one row for each complete tier key and meet in one join;
    records that are equal in all compared fields are matched once. Empty text
    counts as NULL. Without a candidate, ent_id and score are NULL and tied is 0.
    """
    weights = weights or SCORE_WEIGHTS
    fields = list(weights)
    clean = lambda df: [(F.nullif(F.col(c), F.lit("")) if df.schema[c].dataType.typeName() == "string" else F.col(c)).alias(f"_{c}") for c in fields]

    def keyed(df: DataFrame) -> DataFrame:
        keys = [F.when(F.array_size(F.array_compact(F.array(*[F.col(f"_{p}").cast("string") for p in parts]))) == len(parts), F.concat_ws(
            "\u0000", F.lit(n), *[F.col(f"_{p}").cast("string") for p in parts])) for n, parts in enumerate(tiers)]
        return df.withColumn("_key", F.explode(F.filter(F.array(*keys), lambda k: k.isNotNull())))

    own = [f"_{c}" for c in fields]
    left = keyed(records.select(*clean(records)).distinct())
    right = keyed(people.select("ent_id", *clean(people)).distinct()).select("_key", "ent_id", *[F.col(c).alias(f"{c}_p") for c in own])
    score = sum((F.when(F.col(f"_{c}") == F.col(f"_{c}_p"), w).otherwise(0) for c, w in weights.items()), F.lit(0)).cast("int")
    pairs = skew_join(left, right, ["_key"], "inner", hot_rows).select(*own, "ent_id", score.alias("score"))
    ranked = pairs.groupBy(*own, "score").agg(F.min("ent_id").alias("ent_id"), F.countDistinct("ent_id").alias("tied"))
    best = ranked.groupBy(*own).agg(F.max(F.struct("score", "ent_id", "tied")).alias("_best"))
    rows = records.select("*", *[c.alias(f"{n}_r") for c, n in zip(clean(records), own, strict=True)])
    same = [F.col(f"{c}_r").eqNullSafe(F.col(c)) for c in own]
    return rows.join(best, same, "left").select(
        *[F.col(c) for c in records.columns if c not in ("ent_id", "score", "tied")], "_best.ent_id", "_best.score",
        F.coalesce("_best.tied", F.lit(0)).cast("long").alias("tied"))


def open_pairs(scores: DataFrame, reviews: DataFrame, merges: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Possible duplicates that no verdict or merge has settled, with their groups.

    Pairs come from ``scores`` (ent_id_a, ent_id_b, score) and from open reviews. Settled are those reviewed as different
    people, those that confirmed matches put in one cluster, and those that merges lead to one id. ``group_id`` is
    the least id among all that chains of the remaining pairs connect.
    """
    pair = [F.least("ent_id", "match_ent_id").alias("ent_id_a"), F.greatest("ent_id", "match_ent_id").alias("ent_id_b")]
    reviewed = reviews.filter("ent_id != '' AND match_ent_id != '' AND ent_id != match_ent_id").groupBy(*pair).agg(
        F.count_if(F.col("verified") == 0).alias("open_reviews"), F.count_if(F.col("verified") == 2).alias("_different"))
    pairs = scores.filter("ent_id_a != '' AND ent_id_b != ''").join(reviewed, ["ent_id_a", "ent_id_b"], "full").filter(
        "coalesce(_different, 0) = 0 AND (score IS NOT NULL OR open_reviews > 0)").drop("_different")
    pairs = saved(pairs, "pairs")
    hot = {side: hot_keys(pairs, [f"ent_id_{side}"], hot_rows) for side in ("a", "b")}  # counted once for all lookups
    for same in (verified_clusters(reviews).select("ent_id", F.col("cluster_id").alias("_same")), current_ids(merges).select(F.col("id").alias("ent_id"), F.col("current").alias("_same"))):
        for side in ("a", "b"):
            known = same.select(F.col("ent_id").alias(f"ent_id_{side}"), F.col("_same").alias(f"_same_{side}"))
            pairs = skew_join(pairs, known, [f"ent_id_{side}"], "left", hot=hot[side]).withColumn(f"_same_{side}", F.coalesce(f"_same_{side}", f"ent_id_{side}"))
        pairs = pairs.filter("_same_a != _same_b").drop("_same_a", "_same_b")
    pairs = saved(pairs, "pairs")
    groups = connected_components(pairs, "ent_id_a", "ent_id_b").select(F.col("vertex").alias("ent_id_a"), F.col("component").alias("group_id"))
    return skew_join(pairs, groups, ["ent_id_a"], "inner", hot=hot["a"]).select(
        "ent_id_a", "ent_id_b", "score", F.coalesce("open_reviews", F.lit(0)).cast("long").alias("open_reviews"), "group_id")
