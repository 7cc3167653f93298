"""Recommendation jobs over a table folder holding ``user_plays``,
``alias_lines`` and ``item_name_lines``.

The flow is: parse names and aliases, resolve aliases in the play counts
(one hop), split 90/10 by a seeded hash of (user, delivered item), fit
implicit-feedback factors on the train part, and evaluate any scorer by mean
per-user AUC of held-out plays against sampled negatives.

The ``*_SQL`` constants state results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import interactions as inter
from tessera.operators import ranking
from tessera.operators import recommend as rec
from tessera.operators import related
from tessera.operators.sampling import split_parts
from tessera.sources import plays as src
from tessera.tables import new_run_dir, read_table, write_table

GUEST_USER = 1000000
SEED = 42
ALS_PARAMS = {"rank": 50, "max_iter": 10, "reg_param": 1.0, "alpha": 40.0}
ALS_GRID = [
    (rank, reg, alpha) for rank in (10, 50) for reg in (1.0, 0.0001) for alpha in (1.0, 40.0)
]


def _plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_plays")


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.parse_item_names(read_table(spark, base_dir, "item_name_lines"))


def parsed_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alias table parsed from ``alias_lines`` (one target per alias)."""
    return src.parse_aliases(read_table(spark, base_dir, "alias_lines"))


def _canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.canonical_interactions(_plays(spark, base_dir), parsed_aliases(spark, base_dir))


def split_interactions_of(canonical: DataFrame, seed: int = SEED) -> DataFrame:
    """90% train, 10% test, keyed by (user, delivered item)."""
    return split_parts(canonical, ["user_id", "raw_item_id"], [0.9, 0.1], ["train", "test"], seed)


def ingest_item_names(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and write the item names table."""
    out_dir = out_dir or new_run_dir(spark, "ingest_item_names")
    return write_table(_names(spark, base_dir), f"{out_dir}/item_names")


def ingest_aliases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and write the alias table (one target per alias)."""
    out_dir = out_dir or new_run_dir(spark, "ingest_aliases")
    return write_table(parsed_aliases(spark, base_dir), f"{out_dir}/aliases")


def ingest_interactions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate play rows, resolve aliases and write the canonical interactions."""
    out_dir = out_dir or new_run_dir(spark, "ingest_interactions")
    return write_table(_canonical(spark, base_dir), f"{out_dir}/interactions")


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw item ids played by the guest account."""
    return inter.user_history(_plays(spark, base_dir), GUEST_USER)


def user_history_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of the items played by the guest account."""
    return inter.user_history_names(_plays(spark, base_dir), _names(spark, base_dir), GUEST_USER)


def item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total plays per canonical item."""
    return inter.item_popularity(_canonical(spark, base_dir))


def distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue of canonical items."""
    return inter.distinct_items(_canonical(spark, base_dir))


def take_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 lowest user ids."""
    return inter.take_users(_plays(spark, base_dir), 100)


def approx_item_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct listeners per canonical item."""
    return inter.approx_item_listeners(_canonical(spark, base_dir))


def top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most played canonical items with their names."""
    return inter.top_items(inter.item_popularity(_canonical(spark, base_dir)), _names(spark, base_dir), 20)


def similar_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten items whose listeners overlap most with those of each canonical item."""
    return related.similar_items(_canonical(spark, base_dir))


def split_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical interactions with part ``train`` (90%) or ``test`` (10%)."""
    return split_interactions_of(_canonical(spark, base_dir))


def _written_split(spark: SparkSession, base_dir: str, run_dir: str) -> DataFrame:
    return write_table(split_interactions_of(_canonical(spark, base_dir)), f"{run_dir}/split")


def _negatives(split: DataFrame, run_dir: str, seed: int = SEED) -> DataFrame:
    positives = split.filter(F.col("part") == "test")
    catalogue = inter.distinct_items(split)
    return write_table(ranking.sample_negatives(positives, catalogue, seed), f"{run_dir}/negatives")


def sample_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random non-positive catalogue items per user with held-out plays."""
    run_dir = new_run_dir(spark, "sample_negatives")
    split = _written_split(spark, base_dir, run_dir)
    return _negatives(split, run_dir)


def popularity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every interaction scored by its item's total train plays."""
    return ranking.popularity_scores(split_interactions_of(_canonical(spark, base_dir)))


def _popularity_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "popularity_auc")
    split = _written_split(spark, base_dir, run_dir)
    negatives = _negatives(split, run_dir)
    positives = split.filter(F.col("part") == "test")
    pairs = positives.select("user_id", "item_id", F.lit(1).alias("is_pos")).unionByName(negatives.withColumn("is_pos", F.lit(0)))
    return ranking.auc_by_user(ranking.score_by_popularity(pairs, split))


def per_user_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user AUC of the popularity baseline."""
    return _popularity_auc(spark, base_dir)


def mean_auc_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-user AUC of the popularity baseline."""
    return ranking.mean_auc(_popularity_auc(spark, base_dir))


def _fit(split: DataFrame, run_dir: str, params: dict | None = None, seed: int = SEED) -> rec.FactorModel:
    p = dict(ALS_PARAMS, **(params or {}))
    model = rec.train_implicit_als(split.filter(F.col("part") == "train"), seed=seed, work_dir=f"{run_dir}/als_input", **p)
    model.save(f"{run_dir}/model")
    return model


def train_implicit_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the factor model; returns its factors per user and item."""
    run_dir = new_run_dir(spark, "train_implicit_als")
    model = _fit(_written_split(spark, base_dir, run_dir), run_dir)
    return model.factors()


def score_user_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out (user, item) pairs scored by the factor model."""
    run_dir = new_run_dir(spark, "score_user_items")
    split = _written_split(spark, base_dir, run_dir)
    model = _fit(split, run_dir)
    return rec.score_pairs(model, split.filter(F.col("part") == "test"))


def new_user_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors of users who joined after the fit: every fifth user, by a hash of the
    id, is kept out of it and gets factors from their plays and the fitted items."""
    run_dir = new_run_dir(spark, "new_user_factors")
    plays = write_table(_canonical(spark, base_dir).withColumn("joined_late", F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0), f"{run_dir}/plays")
    model = rec.train_implicit_als(plays.where("NOT joined_late"), seed=SEED, work_dir=f"{run_dir}/als_input", **ALS_PARAMS)
    return rec.fold_in_users(model, plays.where("joined_late"), ALS_PARAMS["reg_param"], ALS_PARAMS["alpha"])


def _top_k(spark: SparkSession, base_dir: str, run_dir: str) -> DataFrame:
    split = _written_split(spark, base_dir, run_dir)
    model = _fit(split, run_dir)
    users = inter.take_users(_plays(spark, base_dir), 100)
    return write_table(rec.recommend_top_k(model, users, 5), f"{run_dir}/top_k")


def recommend_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best items for each of the 100 lowest user ids."""
    return _top_k(spark, base_dir, new_run_dir(spark, "recommend_top_k"))


def recommended_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of the recommended items."""
    recs = _top_k(spark, base_dir, new_run_dir(spark, "recommended_names"))
    return rec.recommended_names(recs, _names(spark, base_dir))


def recommendation_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line of recommended item ids per user, in rank order."""
    return rec.recommendation_lists(_top_k(spark, base_dir, new_run_dir(spark, "recommendation_lists")))


def recommend_for_users(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole recommendation job.

    Writes item names, aliases and canonical interactions; splits 90/10;
    fits and saves the factor model; writes five recommendations for each of
    the 100 lowest user ids and returns them as lists.
    """
    run_dir = out_dir or new_run_dir(spark, "recommend_for_users")
    write_table(_names(spark, base_dir), f"{run_dir}/item_names")
    aliases = write_table(parsed_aliases(spark, base_dir), f"{run_dir}/aliases")
    canonical = write_table(src.canonical_interactions(_plays(spark, base_dir), aliases), f"{run_dir}/interactions")
    split = split_interactions_of(canonical)  # a hash per written row: not worth writing again
    model = _fit(split, run_dir)
    users = inter.take_users(canonical, 100)
    recs = write_table(rec.recommend_top_k(model, users, 5), f"{run_dir}/top_k")
    return write_table(rec.recommendation_lists(recs), f"{run_dir}/recommendation_lists")


def _model_auc(model: rec.FactorModel, split: DataFrame, negatives: DataFrame) -> DataFrame:
    pos = rec.score_pairs(model, split.filter(F.col("part") == "test"))
    neg = rec.score_pairs(model, negatives)
    return ranking.mean_auc(ranking.per_user_auc(pos, neg))


def mean_auc_als(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-user AUC of the factor model on held-out plays."""
    run_dir = new_run_dir(spark, "mean_auc_als")
    split = _written_split(spark, base_dir, run_dir)
    negatives = _negatives(split, run_dir)
    return _model_auc(_fit(split, run_dir), split, negatives)


def als_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the held-out part the factor model can score: held-out
    rows, users and items, and how many of each have factors. The mean AUC
    of the model is taken over the covered part only."""
    run_dir = new_run_dir(spark, "als_coverage")
    split = _written_split(spark, base_dir, run_dir)
    train, test = (split.filter(F.col("part") == p).select("user_id", "item_id") for p in ("train", "test"))
    # The model has factors for exactly the users and items of the train part.
    known_u = train.select("user_id", F.lit(True).alias("ku")).distinct()
    known_i = train.select("item_id", F.lit(True).alias("ki")).distinct()
    flagged = test.join(known_u, "user_id", "left").join(known_i, "item_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("ku").isNotNull() & F.col("ki").isNotNull()).alias("scored_rows"),
        F.count_distinct("user_id").alias("test_users"),
        F.count_distinct(F.when(F.col("ku").isNotNull(), F.col("user_id"))).alias("known_users"),
        F.count_distinct("item_id").alias("test_items"),
        F.count_distinct(F.when(F.col("ki").isNotNull(), F.col("item_id"))).alias("known_items"),
    )


def tune_als(spark: SparkSession, base_dir: str, grid=None, parallelism: int = 2) -> DataFrame:
    """Mean AUC for each (rank, regularization, alpha), best first.

    The split, the negatives and the prepared ratings (sums and id maps) are
    written once and shared by every candidate; up to ``parallelism``
    candidates are fitted and scored at the same time.
    """
    run_dir = new_run_dir(spark, "tune_als")
    split = _written_split(spark, base_dir, run_dir)
    negatives = _negatives(split, run_dir)
    prepared = rec.prepare_ratings(split.filter(F.col("part") == "train"), f"{run_dir}/als_input")
    candidates = list(enumerate(grid or ALS_GRID))

    def evaluate(candidate) -> DataFrame:
        n, (rank, reg, alpha) = candidate
        model = rec.fit_prepared(prepared, rank=rank, max_iter=ALS_PARAMS["max_iter"], reg_param=reg, alpha=alpha, seed=SEED)
        model.save(f"{run_dir}/candidate_{n}")
        auc = _model_auc(model, split, negatives).select(
            F.lit(rank).alias("rank"), F.lit(float(reg)).alias("regularization"), F.lit(float(alpha)).alias("alpha"), "mean_auc"
        )
        return write_table(auc, f"{run_dir}/auc_{n}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(evaluate, candidates))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.orderBy(F.desc("mean_auc"), "rank", "regularization", "alpha")


# The same results as DuckDB statements over the raw tables, for the tests.

_TAB = "chr(9)"
_ID_TEXT = f"substr(value, 1, strpos(value, {_TAB}) - 1)"

_NAMES_CTE = f"""
names AS (
  SELECT line_no, CAST({_ID_TEXT} AS BIGINT) AS item_id,
    regexp_replace(substr(value, strpos(value, {_TAB}) + 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name
  FROM item_name_lines
  WHERE strpos(value, {_TAB}) > 0 AND regexp_full_match({_ID_TEXT}, '[+-]?[0-9]+')
    AND TRY_CAST({_ID_TEXT} AS BIGINT) IS NOT NULL
)"""

_CANONICAL_CTE = f"""
alias_fields AS (SELECT string_split(value, {_TAB}) AS f FROM alias_lines),
aliases AS (
  SELECT CAST(f[1] AS BIGINT) AS alias_id, max(CAST(f[2] AS BIGINT)) AS item_id
  FROM alias_fields WHERE f[1] <> '' GROUP BY 1
),
canonical AS (
  SELECT p.user_id, p.item_id AS raw_item_id, coalesce(a.item_id, p.item_id) AS item_id, p.plays
  FROM user_plays p LEFT JOIN aliases a ON p.item_id = a.alias_id
),
split AS (
  SELECT *, CASE WHEN CAST('0x' || substr(md5(concat_ws(':', {SEED}, user_id, raw_item_id)), 1, 8) AS BIGINT)
      / 4294967296.0 < 0.9 THEN 'train' ELSE 'test' END AS part
  FROM canonical
)"""

INGEST_ITEM_NAMES_SQL = "WITH " + _NAMES_CTE + " SELECT line_no, item_id, name FROM names"

INGEST_ALIASES_SQL = "WITH " + _CANONICAL_CTE + " SELECT alias_id, item_id FROM aliases"

INGEST_INTERACTIONS_SQL = "WITH " + _CANONICAL_CTE + " SELECT user_id, raw_item_id, item_id, plays FROM canonical"

USER_HISTORY_SQL = f"SELECT DISTINCT item_id FROM user_plays WHERE user_id = {GUEST_USER}"

USER_HISTORY_NAMES_SQL = "WITH " + _NAMES_CTE + (
    f" SELECT item_id, name FROM names WHERE item_id IN (SELECT item_id FROM user_plays WHERE user_id = {GUEST_USER})"
)

ITEM_POPULARITY_SQL = "WITH " + _CANONICAL_CTE + (
    " SELECT item_id, CAST(sum(plays) AS BIGINT) AS total_plays FROM canonical GROUP BY item_id"
)

DISTINCT_ITEMS_SQL = "WITH " + _CANONICAL_CTE + " SELECT DISTINCT item_id FROM canonical"

TAKE_USERS_SQL = "SELECT DISTINCT user_id FROM user_plays ORDER BY user_id LIMIT 100"

TOP_ITEMS_SQL = "WITH " + _NAMES_CTE + "," + _CANONICAL_CTE + """,
pop AS (SELECT item_id, CAST(sum(plays) AS BIGINT) AS total_plays FROM canonical GROUP BY item_id),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY total_plays DESC, item_id) AS INTEGER) AS rank FROM pop),
first_name AS (SELECT item_id, arg_min(name, line_no) AS name FROM names GROUP BY item_id)
SELECT t.rank, t.item_id, t.total_plays, f.name FROM top t LEFT JOIN first_name f USING (item_id)
WHERE t.rank <= 20 ORDER BY t.rank"""

SPLIT_INTERACTIONS_SQL = "WITH " + _CANONICAL_CTE + " SELECT user_id, raw_item_id, item_id, plays, part FROM split"

POPULARITY_SCORES_SQL = "WITH " + _CANONICAL_CTE + """,
totals AS (SELECT item_id, sum(plays) AS total FROM split WHERE part = 'train' GROUP BY item_id)
SELECT s.user_id, s.item_id, s.part, CAST(coalesce(t.total, 0) AS DOUBLE) AS score
FROM split s LEFT JOIN totals t USING (item_id)"""

_NEGATIVES_CTE = _CANONICAL_CTE + f""",
pos AS (SELECT DISTINCT user_id, item_id FROM split WHERE part = 'test'),
users AS (SELECT user_id, count(*) AS p FROM pos GROUP BY user_id),
cat AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS idx FROM (SELECT DISTINCT item_id FROM canonical)),
n AS (SELECT count(*) AS n FROM cat),
draws AS (
  SELECT user_id, p, draw,
    CAST('0x' || substr(md5(concat_ws(':', {SEED}, 'neg', user_id, draw)), 1, 15) AS BIGINT) % n AS idx
  FROM (SELECT u.user_id, u.p, n.n, unnest(range(n.n)) AS draw FROM users u, n)
),
accepted AS (
  SELECT d.user_id, d.p, d.draw, c.item_id FROM draws d JOIN cat c USING (idx)
  WHERE NOT EXISTS (SELECT 1 FROM pos q WHERE q.user_id = d.user_id AND q.item_id = c.item_id)
),
negatives AS (
  SELECT user_id, item_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY draw) AS k FROM accepted) WHERE k <= p
)"""

SAMPLE_NEGATIVES_SQL = "WITH " + _NEGATIVES_CTE + " SELECT user_id, item_id FROM negatives"

MEAN_AUC_POPULARITY_SQL = "WITH " + _NEGATIVES_CTE + """,
totals AS (SELECT item_id, sum(plays) AS total FROM split WHERE part = 'train' GROUP BY item_id),
pos_scored AS (SELECT s.user_id, CAST(coalesce(t.total, 0) AS DOUBLE) AS score
               FROM split s LEFT JOIN totals t USING (item_id) WHERE s.part = 'test'),
neg_scored AS (SELECT g.user_id, CAST(coalesce(t.total, 0) AS DOUBLE) AS score
               FROM negatives g LEFT JOIN totals t USING (item_id)),
auc AS (SELECT p.user_id, avg(CASE WHEN p.score > q.score THEN 1.0 ELSE 0.0 END) AS auc
        FROM pos_scored p JOIN neg_scored q USING (user_id) GROUP BY p.user_id)
SELECT avg(auc) AS mean_auc, CAST(count(*) AS BIGINT) AS users FROM auc"""

SIMILAR_ITEMS_SQL = f"""
WITH l AS (SELECT DISTINCT user_id, item_id FROM ({INGEST_INTERACTIONS_SQL})),
n AS (SELECT item_id, count(*) AS n FROM l GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, common / (n.n + m.n - common) AS similarity FROM p JOIN n USING (item_id) JOIN n m ON m.item_id = similar_item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS INTEGER) AS rank,
       similar_item_id, common, similarity
FROM s QUALIFY rank <= 10"""
