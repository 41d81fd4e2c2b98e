"""Named queries over a data folder holding reviews, users and businesses.

Each function takes a session and the folder and returns a DataFrame; they
compose the operators exactly as the jobs do.  Queries that must write
(ingestion, upserts, the jobs) put their tables in a fresh folder below the
shared checkpoint folder.  The ``*_SQL`` constants state, in DuckDB's SQL
over views named ``reviews``, ``users`` and ``businesses``, what the
deterministic queries return; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsrec.operators import backtest, encoding, enrich, metrics, scoring, similar, topk, training
from ratingsrec.plans import jobs
from ratingsrec.plans.layout import table_path
from ratingsrec.plans.stages import JOB_SPLIT, SEED, TUNED_JOB_SPLIT, dimensions, prepare, sampled_from, valid_from
from ratingsrec.session import work_dir
from ratingsrec.sources import ingest, readers
from ratingsrec.sources.writers import materialize


def _unit(tag: str) -> str:
    return f"CAST(concat('0x', substr(md5(concat('{tag}:{SEED}:', review_id)), 1, 8)) AS BIGINT) / 4294967296e0"


# Common table expressions shared by the SQL statements below.
VALID_CTE = "valid AS (SELECT * FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)"
SAMPLED_CTE = f"sampled AS (SELECT review_id, user_id, business_id, stars FROM valid WHERE {_unit('sample')} < 0.5)"
USER_DICT_CTE = (
    "user_dict AS (SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_no,"
    " count(*) AS n_reviews FROM sampled GROUP BY user_id)"
)
BUSINESS_DICT_CTE = (
    "business_dict AS (SELECT business_id,"
    " CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) - 1 AS INTEGER) AS business_no,"
    " count(*) AS n_reviews FROM sampled GROUP BY business_id)"
)
ENCODED_CTE = (
    "encoded AS (SELECT s.review_id, s.user_id, s.business_id, u.user_no, b.business_no, s.stars,"
    f" {_unit('split').replace('review_id', 's.review_id')} AS h"
    " FROM sampled s JOIN user_dict u ON s.user_id = u.user_id JOIN business_dict b ON s.business_id = b.business_id)"
)


def _split_ctes(f: float) -> str:
    return f"train AS (SELECT * FROM encoded WHERE h < {f}), test AS (SELECT * FROM encoded WHERE h >= {f})"


BASE_CTES = ", ".join([VALID_CTE, SAMPLED_CTE, USER_DICT_CTE, BUSINESS_DICT_CTE, ENCODED_CTE, _split_ctes(JOB_SPLIT)])
TUNED_BASE_CTES = ", ".join([VALID_CTE, SAMPLED_CTE, USER_DICT_CTE, BUSINESS_DICT_CTE, ENCODED_CTE, _split_ctes(TUNED_JOB_SPLIT)])

REVIEW_COLUMNS = "review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at"

SCAN_REVIEWS_SQL = "SELECT review_id, user_id, business_id, stars FROM reviews"
INGEST_REVIEWS_SQL = f"WITH {VALID_CTE} SELECT {REVIEW_COLUMNS} FROM valid"
PROJECT_RATINGS_SQL = "SELECT user_id, business_id, stars FROM reviews"
SAMPLE_REVIEWS_SQL = f"WITH {VALID_CTE}, {SAMPLED_CTE} SELECT * FROM sampled"
BUILD_USER_DICTIONARY_SQL = f"WITH {VALID_CTE}, {SAMPLED_CTE}, {USER_DICT_CTE} SELECT user_id, user_no, n_reviews FROM user_dict"
BUILD_BUSINESS_DICTIONARY_SQL = (
    f"WITH {VALID_CTE}, {SAMPLED_CTE}, {BUSINESS_DICT_CTE} SELECT business_id, business_no, n_reviews FROM business_dict"
)
ENCODE_RATINGS_SQL = f"WITH {BASE_CTES} SELECT review_id, user_id, business_id, user_no, business_no, stars FROM encoded"
SPLIT_REVIEWS_SQL = (
    f"WITH {BASE_CTES} SELECT review_id, user_no, business_no, stars,"
    f" CASE WHEN h < {JOB_SPLIT} THEN 'train' ELSE 'test' END AS subset FROM encoded"
)
FILTER_RELEVANT_SQL = f"WITH {VALID_CTE} SELECT review_id, user_id, business_id, stars FROM valid WHERE stars > 2"
DROP_COLD_START_SQL = (
    f"WITH {BASE_CTES} SELECT review_id, user_no, business_no, stars FROM test"
    " WHERE user_no IN (SELECT user_no FROM train) AND business_no IN (SELECT business_no FROM train)"
)
DISTINCT_USERS_SQL = f"WITH {BASE_CTES} SELECT DISTINCT user_no FROM encoded"
USER_SUBSET_SQL = f"WITH {BASE_CTES} SELECT DISTINCT user_no FROM train ORDER BY user_no LIMIT 3"
USER_NAME_LOOKUP_SQL = (
    f"WITH {VALID_CTE}, {SAMPLED_CTE}, {USER_DICT_CTE} SELECT d.user_no, u.name FROM user_dict d JOIN users u ON d.user_id = u.user_id"
)
BUSINESS_NAME_LOOKUP_SQL = (
    f"WITH {VALID_CTE}, {SAMPLED_CTE}, {BUSINESS_DICT_CTE}"
    " SELECT d.business_no, b.name FROM business_dict d JOIN businesses b ON d.business_id = b.business_id"
)
DISTINCT_NAME_PAIRS_SQL = (
    f"WITH {BASE_CTES} SELECT DISTINCT 'user' AS side, e.user_no AS no, u.name FROM encoded e JOIN users u ON e.user_id = u.user_id"
    " UNION SELECT DISTINCT 'business' AS side, e.business_no AS no, b.name FROM encoded e"
    " JOIN businesses b ON e.business_id = b.business_id"
)
SCAN_USERS_SQL = "SELECT user_id, name FROM users"
SCAN_BUSINESSES_SQL = "SELECT business_id, name FROM businesses"
INGEST_USERS_SQL = (
    "SELECT user_id, name, review_count, member_since, useful, fans, average_stars, elite, friends FROM users WHERE user_id IS NOT NULL"
)
INGEST_BUSINESSES_SQL = (
    "SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open,"
    " categories, hours FROM businesses WHERE business_id IS NOT NULL"
)
UPSERT_REVIEWS_SQL = (
    f"WITH {VALID_CTE}, latest AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM valid)"
    f" SELECT {REVIEW_COLUMNS} FROM latest WHERE rn = 1"
)
APPLY_DICTIONARIES_SQL = (
    f"WITH {VALID_CTE}, {SAMPLED_CTE}, {USER_DICT_CTE}, {BUSINESS_DICT_CTE}"
    " SELECT v.review_id, u.user_no, b.business_no, v.stars FROM valid v"
    " LEFT JOIN user_dict u ON v.user_id = u.user_id LEFT JOIN business_dict b ON v.business_id = b.business_id"
)


def _reviews_path(data_dir: str) -> str:
    return table_path(data_dir, "reviews")


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored review record as (review_id, user_id, business_id, stars)."""
    return readers.scan_reviews(spark, _reviews_path(data_dir))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean review table (quarantining invalid records) and return it."""
    out = work_dir(spark, "ingest_reviews")
    return ingest.ingest_reviews(spark, _reviews_path(data_dir), f"{out}/clean", f"{out}/quarantine")


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating triple of every stored record."""
    return readers.project_ratings(readers.read_reviews(spark, _reviews_path(data_dir)))


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible half sample of the valid records."""
    return sampled_from(valid_from(spark, data_dir))


def build_user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense user index, most active sampled users first."""
    return prepare(spark, data_dir).user_dict


def build_business_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense business index, most reviewed sampled businesses first."""
    return prepare(spark, data_dir).business_dict


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sampled row with both indices."""
    return prepare(spark, data_dir).encoded


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows labelled 'train' or 'test' (80/20)."""
    return prepare(spark, data_dir).labelled(JOB_SPLIT).select("review_id", "user_no", "business_no", "stars", "subset")


def filter_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with stars above 2."""
    valid = valid_from(spark, data_dir).select("review_id", "user_id", "business_id", "stars")
    return metrics.filter_relevant(valid)


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose user and business both occur in train."""
    train, test = prepare(spark, data_dir).split(JOB_SPLIT)
    return scoring.drop_cold_start(test, train).select("review_id", "user_no", "business_no", "stars")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct encoded users."""
    return encoding.distinct_indices(prepare(spark, data_dir).encoded, "user_no")


def user_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lowest trained user indices."""
    train, _ = prepare(spark, data_dir).split(JOB_SPLIT)
    return topk.user_subset(train)


def user_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_no to display name, for dictionary ids present in users."""
    users, _ = dimensions(spark, data_dir)
    return enrich.name_lookup(prepare(spark, data_dir).user_dict, users, "user_id", "user_no")


def business_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """business_no to listing name, for dictionary ids present in businesses."""
    _, businesses = dimensions(spark, data_dir)
    return enrich.name_lookup(prepare(spark, data_dir).business_dict, businesses, "business_id", "business_no")


def distinct_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, no, name) for both dictionaries."""
    prepared = prepare(spark, data_dir)
    users, businesses = dimensions(spark, data_dir)
    return enrich.distinct_name_pairs(
        enrich.name_lookup(prepared.user_dict, users, "user_id", "user_no"),
        enrich.name_lookup(prepared.business_dict, businesses, "business_id", "business_no"),
    )


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every users row as (user_id, name)."""
    return readers.scan_users(spark, table_path(data_dir, "users"))


def scan_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every businesses row as (business_id, name)."""
    return readers.scan_businesses(spark, table_path(data_dir, "businesses"))


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean user dimension."""
    out = work_dir(spark, "ingest_users")
    return ingest.ingest_users(spark, table_path(data_dir, "users"), f"{out}/clean", f"{out}/quarantine")


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean business dimension."""
    out = work_dir(spark, "ingest_businesses")
    return ingest.ingest_businesses(spark, table_path(data_dir, "businesses"), f"{out}/clean", f"{out}/quarantine")


def apply_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record encoded with the kept dictionaries; unknown ids get null."""
    prepared = prepare(spark, data_dir)
    return encoding.apply_dictionaries(prepared.valid, prepared.user_dict, prepared.business_dict)


def approx_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct user and business ids among the valid records (HyperLogLog++, 1% error)."""
    valid = valid_from(spark, data_dir)
    return valid.agg(
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("n_users"),
        F.approx_count_distinct("business_id", 0.01).cast("double").alias("n_businesses"),
    )


def _fixed_job_model(spark: SparkSession, data_dir: str):
    prepared = prepare(spark, data_dir)
    train, test = prepared.split(JOB_SPLIT)
    model = training.fit_als(train, **dict(training.FIXED_JOB_PARAMS, seed=SEED))
    return prepared, train, test, model


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of the fixed-parameter job's model: (side, id, features)."""
    _, _, _, model = _fixed_job_model(spark, data_dir)
    return training.factors_long(*training.factor_tables(model))


def recommend_for_users(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Named top 3 of the fixed-parameter model for ``user_ids`` (default: every user), ids it cannot serve included."""
    prepared, _, _, model = _fixed_job_model(spark, data_dir)
    users, businesses = dimensions(spark, data_dir)
    requested = users if user_ids is None else spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    return enrich.recommend_for_ids(
        requested, *training.factor_tables(model), prepared.user_dict, prepared.business_dict, users, businesses
    )


def _tuned_train_test(spark: SparkSession, data_dir: str):
    prepared = prepare(spark, data_dir)
    return prepared, *prepared.split(TUNED_JOB_SPLIT)


def _nonnegative_params() -> dict:
    return {"rank": 2, "reg_param": 0.01, "max_iter": 1, "nonnegative": True, "seed": SEED}


def als_fit_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative factors on the 70/30 split's train rows."""
    _, train, _ = _tuned_train_test(spark, data_dir)
    model = training.fit_als(train, **_nonnegative_params())
    return training.factors_long(*training.factor_tables(model))


def als_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the fixed-parameter job's model, cold rows dropped."""
    _, _, test, model = _fixed_job_model(spark, data_dir)
    uf, itf = training.factor_tables(model)
    return scoring.score_pairs(test, uf, itf, cold="drop").select("review_id", "user_no", "business_no", "stars", "prediction")


def als_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 businesses for the default user subset from the fixed-parameter job's model."""
    _, train, _, model = _fixed_job_model(spark, data_dir)
    uf, itf = training.factor_tables(model)
    subset = topk.user_subset(train).withColumnRenamed("user_no", "id")
    return topk.top_k_items(uf.join(subset, "id", "left_semi"), itf, 3)


def chained_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows of the 70/30 split scored by a one-stage non-negative ALS chain."""
    _, train, test = _tuned_train_test(spark, data_dir)
    chain = training.fit_chain(train, **_nonnegative_params())
    scored = chain.transform(test)
    return scored.select("review_id", "user_no", "business_no", "stars", "prediction")


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of every grid point on the 70/30 split's train rows."""
    _, train, _ = _tuned_train_test(spark, data_dir)
    _, table = training.tune_als(spark, train)
    return table


def best_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning grid point and the size of its refitted model."""
    _, train, _ = _tuned_train_test(spark, data_dir)
    model, table = training.tune_als(spark, train)
    n_users = model.userFactors.count()
    n_items = model.itemFactors.count()
    chosen = table.where(F.col("chosen")).select("rank", "reg_param", "alpha", "max_iter", "validation_rmse")
    return chosen.select(
        "*", F.lit(n_users).cast("bigint").alias("n_user_factors"), F.lit(n_items).cast("bigint").alias("n_business_factors")
    )


def _paths(data_dir: str) -> tuple[str, str, str]:
    return table_path(data_dir, "reviews"), table_path(data_dir, "users"), table_path(data_dir, "businesses")


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-parameter job's named report."""
    return jobs.recommend_job(spark, *_paths(data_dir), work_dir(spark, "recommend_job")).report


def recommend_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-parameter job's evaluation row."""
    result = jobs.recommend_job(spark, *_paths(data_dir), work_dir(spark, "recommend_job"))
    return result.metrics.select("n_train", "n_test", "n_scored", "n_dropped", "rmse", "map", "precision_at_3")


def tuned_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned job's named report."""
    return jobs.tuned_recommend_job(spark, *_paths(data_dir), work_dir(spark, "tuned_recommend_job")).report


def tuned_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned job's evaluation row."""
    result = jobs.tuned_recommend_job(spark, *_paths(data_dir), work_dir(spark, "tuned_recommend_job"))
    return result.metrics.select(
        "rank", "reg_param", "alpha", "n_train", "n_test", "n_scored", "n_dropped", "rmse", "map", "precision_at_3"
    )


def entry_top_reviewer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named top-3 recommendations of the fixed-parameter model for the three most active sampled users."""
    prepared, train, _, model = _fixed_job_model(spark, data_dir)
    uf, itf = training.factor_tables(model)
    subset = topk.user_subset(train, [0, 1, 2]).withColumnRenamed("user_no", "id")
    recs = materialize(topk.top_k_items(uf.join(subset, "id", "left_semi"), itf, 3), "recommendations")
    users, businesses = dimensions(spark, data_dir)
    named = enrich.named_recommendations(recs, prepared.user_dict, prepared.business_dict, users, businesses)
    ids = prepared.user_dict.select("user_no", "user_id").join(recs.select("user_no").distinct(), "user_no", "left_semi")
    return named.join(ids, "user_no", "inner").select(
        "user_no", "user_id", "user_name", "rank", "business_no", "business_name", "score"
    )


MEAN_BASELINE_RMSE_SQL = (
    f"WITH {BASE_CTES}, m AS (SELECT avg(stars) AS mean_rating FROM train)"
    " SELECT any_value(m.mean_rating) AS mean_rating, sqrt(avg((t.stars - m.mean_rating) ^ 2)) AS rmse, count(*) AS n_test"
    " FROM test t CROSS JOIN m"
)
COLD_START_COUNTS_SQL = (
    f"WITH {BASE_CTES}"
    " SELECT 'user' AS side, count(*) FILTER (WHERE user_no NOT IN (SELECT user_no FROM train)) AS cold_rows,"
    " count(DISTINCT user_no) FILTER (WHERE user_no NOT IN (SELECT user_no FROM train)) AS cold_ids,"
    " count(DISTINCT user_no) AS test_ids FROM test"
    " UNION ALL SELECT 'business', count(*) FILTER (WHERE business_no NOT IN (SELECT business_no FROM train)),"
    " count(DISTINCT business_no) FILTER (WHERE business_no NOT IN (SELECT business_no FROM train)),"
    " count(DISTINCT business_no) FROM test"
)


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on the test rows of predicting the mean training rating: the floor a model must beat."""
    train, test = prepare(spark, data_dir).split(JOB_SPLIT)
    mean = train.agg(F.avg("stars")).first()[0]
    err = F.pow(F.col("stars") - F.lit(mean), 2)
    return test.agg(
        F.lit(mean).cast("double").alias("mean_rating"), F.sqrt(F.avg(err)).alias("rmse"), F.count(F.lit(1)).alias("n_test")
    )


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side: test rows and distinct ids absent from train, and distinct test ids."""
    train, test = prepare(spark, data_dir).split(JOB_SPLIT)

    def side(name: str, col: str) -> DataFrame:
        trained = train.select(col).distinct().withColumn("_trained", F.lit(True))
        marked = encoding.lookup_by_index(test.select(col), trained, col, "left")
        cold = F.col("_trained").isNull()
        return marked.agg(
            F.count(F.when(cold, F.lit(1))).alias("cold_rows"),
            F.count_distinct(F.when(cold, F.col(col))).alias("cold_ids"),
            F.count_distinct(col).alias("test_ids"),
        ).select(F.lit(name).alias("side"), "cold_rows", "cold_ids", "test_ids")

    return side("user", "user_no").unionByName(side("business", "business_no"))


def default_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation row of ALS with 10 iterations and regParam 0.1 (rank 10) on the 80/20 split."""
    prepared = prepare(spark, data_dir)
    train, test = prepared.split(JOB_SPLIT)
    model = training.fit_als(train, **dict(training.DEFAULT_PARAMS, seed=SEED))
    uf, itf = training.factor_tables(model)
    return metrics.evaluate_predictions(spark, train, scoring.score_pairs(test, uf, itf, cold="nan"))


CURRENT_CTE = (
    f"{VALID_CTE}, current AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)"
)
SIMILAR_BUSINESSES_SQL = (
    f"WITH {CURRENT_CTE}, likes AS (SELECT DISTINCT user_id, business_id FROM current WHERE stars > 2),"
    " n AS (SELECT business_id, count(*) AS n FROM likes GROUP BY business_id),"
    " common AS (SELECT a.business_id AS a, b.business_id AS b, count(*) AS c FROM likes a JOIN likes b ON a.user_id = b.user_id"
    " AND a.business_id <> b.business_id GROUP BY a.business_id, b.business_id),"
    " scored AS (SELECT a, b, c, CAST(c AS DOUBLE) / (x.n + y.n - c) AS s FROM common JOIN n x ON a = x.business_id JOIN n y ON b = y.business_id),"
    " ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY s DESC, b) AS rank FROM scored)"
    " SELECT r.a, CAST(r.rank AS INTEGER), p.name, r.b, q.name, r.c, r.s FROM ranked r LEFT JOIN businesses p ON r.a = p.business_id"
    " LEFT JOIN businesses q ON r.b = q.business_id WHERE r.rank <= 3"
)


FRIEND_RECOMMENDATIONS_SQL = (
    f"WITH {CURRENT_CTE}, likes AS (SELECT DISTINCT user_id, business_id FROM current WHERE stars > 2),"
    " n AS (SELECT business_id, count(*) AS n_likes FROM likes GROUP BY business_id),"
    " named AS (SELECT DISTINCT user_id, friend FROM (SELECT user_id, unnest(friends) AS friend FROM users) WHERE friend <> user_id),"
    " found AS (SELECT f.user_id, l.business_id, count(*) AS n_friends FROM named f JOIN likes l ON f.friend = l.user_id GROUP BY ALL),"
    " ranked AS (SELECT f.user_id, row_number() OVER (PARTITION BY f.user_id ORDER BY n_friends DESC, n_likes DESC, business_id) AS rank,"
    " business_id, b.name, n_friends, n_likes FROM found f JOIN n USING (business_id) JOIN businesses b USING (business_id)"
    " WHERE b.is_open = 1 AND NOT EXISTS (SELECT 1 FROM current c WHERE c.user_id = f.user_id AND c.business_id = f.business_id))"
    " SELECT user_id, CAST(rank AS INTEGER), business_id, name, n_friends, n_likes FROM ranked WHERE rank <= 3"
)


def offset_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the job that fits factors to what user and business averages leave over."""
    return jobs.offset_recommend_job(spark, *_paths(data_dir), work_dir(spark, "offset_recommend_job"))[1]


def catalogue_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """How often the top 3 of the whole catalogue are held-out likes, for the fixed-parameter model and for the most reviewed."""
    _, train, test, model = _fixed_job_model(spark, data_dir)
    user_factors, business_factors = training.factor_tables(model)
    liked = metrics.filter_relevant(test).select("user_no", "business_no").distinct()
    liked = materialize(liked.join(user_factors.select(F.col("id").alias("user_no")), "user_no", "left_semi"), "liked")
    users = liked.select("user_no").distinct()
    wanted = user_factors.join(users.withColumnRenamed("user_no", "id"), "id", "left_semi")
    factor = materialize(topk.top_k_items(wanted, business_factors, k), "factor_lists")
    popular = train.groupBy("business_no").count().orderBy(F.desc("count"), "business_no").limit(k).collect()
    entries = F.array(*[F.struct(F.lit(n).alias("rank"), F.lit(r.business_no).alias("business_no")) for n, r in enumerate(popular, 1)])
    same = users.select("user_no", F.explode(entries).alias("entry")).select("user_no", "entry.*")

    def means(lists: DataFrame, name: str) -> DataFrame:
        return metrics.list_scores(lists, liked, k).agg(
            F.count("*").alias("n_users"),
            F.avg(f"precision_at_{k}").alias(f"{name}_precision_at_{k}"),
            F.avg("average_precision").alias(f"{name}_map"),
        )

    distinct = factor.agg(F.count_distinct("business_no").alias("factor_businesses"))
    return means(factor, "factor").join(means(same, "popular").drop("n_users"), F.lit(True)).join(distinct, F.lit(True))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year, the errors of predicting its ratings from all earlier ones: by means, and by the fixed-parameter model.

    Every version of a review counts, re-sent copies once.  Years are those of UTC.
    """
    ratings = valid_from(spark, data_dir).dropDuplicates(["review_id", "ingested_at"])
    year = F.year(F.to_utc_timestamp("date", F.current_timezone()))
    return backtest.yearly_backtest(ratings.select("user_id", "business_id", "stars", year.alias("year")), seed=SEED)
