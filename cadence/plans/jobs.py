"""Runnable jobs: each takes a session and the folder holding the shop tables and
returns the job's result as a DataFrame. Jobs that store tables write below the
session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.calendar import month_to_index
from ..operators import dataset as ds
from ..operators import day_odds as do
from ..operators import features as fe
from ..operators import folds as fo
from ..operators import labels as lb
from ..operators import metrics as me
from ..operators import purchases as pu
from ..operators import ranking as rk
from ..operators import reports as rp
from ..operators import shop as sh
from ..operators.cohorts import DEFAULT_COHORTS, CohortRange
from ..session import fresh_work_path
from ..sources import ingest
from ..sources import loaders as ld
from ..sources import submissions as sub
from ..sources import tables as src
from . import runs
from .model_table import write_model_table
from .models import assemble_arrays


def _shop(spark: SparkSession, base_dir: str) -> sh.ShopTables:
    return sh.ShopTables.read(spark, base_dir)


# ---------------------------------------------------------------- loading

def load_sku_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the catalogue with declared types and NaN prices as null; fail on a repeated sku_id."""
    return ld.load_sku_info(spark, base_dir, fresh_work_path(spark, "sku_info"))


def load_user_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one profile per user; identical re-deliveries collapse, conflicting profiles fail the load."""
    return ld.load_user_info(spark, base_dir, fresh_work_path(spark, "user_info"))


def load_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-run outputs, one row per (run, user), NaN scores as null."""
    return ld.load_model_scores(spark, base_dir).select("run_id", "user_id", "cohort_month", "preds", "pred_day",
                                                        "scored_at")


def validate_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse uploaded lists: keep valid lines in rank order; store rejected lines with their reason."""
    kept, rejected = sub.validate_submissions(src.read_submissions(spark, base_dir))
    rejected.write.mode("overwrite").parquet(fresh_work_path(spark, "submission_rejects"))
    return kept


# ---------------------------------------------------------------- enrichment and windows

def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with its sku's price and category, the buyer's profile and calendar parts."""
    return sh.enrich_orders(_shop(spark, base_dir))


def enrich_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every browse row with its sku's price and category and calendar parts."""
    return sh.enrich_actions(_shop(spark, base_dir))


def target_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines of the target categories with price and category."""
    return sh.target_orders(_shop(spark, base_dir)).select(
        "user_id", "sku_id", "o_id", "o_date", "o_area", "o_sku_num", "price", "cate")


def target_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Browse rows of the target categories."""
    return sh.target_actions(_shop(spark, base_dir)).select("user_id", "sku_id", "a_date", "a_num", "a_type", "cate")


def cohort_window_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target order lines, once per cohort whose three-month window holds them."""
    return fe.window_orders(_shop(spark, base_dir))


def cohort_window_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target browse rows, once per cohort whose three-month window holds them."""
    return fe.window_actions(_shop(spark, base_dir))


def cohort_window_month_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window lines under the month-of-year calendar: the same months of every year fall in."""
    return fe.window_orders(_shop(spark, base_dir), calendar="month_only")


def window_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The population of each cohort: users with a target order line in its window."""
    return fe.window_users(fe.window_orders(_shop(spark, base_dir)))


# ---------------------------------------------------------------- features and the model table

def order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency, quantity, price and area features of each window buyer."""
    return fe.order_features(_shop(spark, base_dir))


def lm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count, quantity, sku variety and price features of the window's last month."""
    return fe.lm_features_direct(fe.window_orders(_shop(spark, base_dir)))


def action_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look and attention features of each user browsing target products in the window."""
    return fe.action_features(fe.window_actions(_shop(spark, base_dir)))


def user_profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age band, sex and membership level of each window buyer."""
    shop = _shop(spark, base_dir)
    return fe.profile_features(fe.window_users(fe.window_orders(shop)), shop.users)


def label_first_buy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who buys a target product in each cohort's label month, and the day of the first purchase."""
    return lb.first_buy_labels(_shop(spark, base_dir))


def cohort_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27 features per (cohort, window buyer), not yet filled."""
    return fe.cohort_features(_shop(spark, base_dir))


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the model table for the default cohorts and store it partitioned by cohort."""
    path = fresh_work_path(spark, "training_set")
    return write_model_table(ds.training_set(_shop(spark, base_dir), DEFAULT_COHORTS), path, DEFAULT_COHORTS)


def training_set_month_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table under the month-of-year calendar of the original job."""
    return ds.training_set(_shop(spark, base_dir), DEFAULT_COHORTS, calendar="month_only")


def split_online(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model table tagged train / valid / score for the submission run; score rows carry no label."""
    return ds.split_online(_shop(spark, base_dir))


def split_offline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model table tagged train / valid / test for the offline check; labels kept."""
    return ds.split_offline(_shop(spark, base_dir))


def train_plus_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The submission run's fitting set: training and validation cohorts together."""
    return ds.train_plus_valid(_shop(spark, base_dir))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five folds balanced per purchase class, stable under repartitioning and reruns."""
    return fo.stratified_folds(ds.train_plus_valid(_shop(spark, base_dir)))


def hashed_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five folds from a hash of the row key, for fitting sets too large to order."""
    return fo.hashed_folds(ds.train_plus_valid(_shop(spark, base_dir)))


def bag_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three independent hold-out splits (a third held out) for the bagging layer."""
    return fo.bag_split(ds.train_plus_valid(_shop(spark, base_dir)))


# ---------------------------------------------------------------- ranked lists and grading

def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ld.load_model_scores(spark, base_dir)


def day_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored user's raw predicted day turned into a date of the label month."""
    return rk.predicted_dates(_scores(spark, base_dir))


def ranked_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's users ranked by purchase probability; each run's list written with a header."""
    ranked = rk.ranked_lists(_scores(spark, base_dir)).select("run_id", "rank", "user_id", "pred_date", "preds")
    rk.write_ranked_files(ranked, fresh_work_path(spark, "ranked_list"), ["user_id", "pred_date", "preds"])
    return ranked


def submission_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 50 000 users of each run's list with their dates; written as the upload file."""
    top = rk.top_n(rk.ranked_lists(_scores(spark, base_dir))).select("run_id", "rank", "user_id", "pred_date")
    rk.write_ranked_files(top, fresh_work_path(spark, "submission_topn"), ["user_id", "pred_date"])
    return top


def blend_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ranked list per cohort, averaged over all runs that scored it; the first 50 000 written as the upload file."""
    blended = rk.blended_lists(_scores(spark, base_dir))
    rk.write_ranked_files(rk.top_n(blended), fresh_work_path(spark, "blended"), ["user_id", "pred_date"], group_col="cohort_month")
    return blended


def rank_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ranked position of the first 50 000 with its weight 1 / (1 + ln rank)."""
    return rk.rank_discounts(rk.ranked_lists(_scores(spark, base_dir)))


def truth_first_buy(spark: SparkSession, base_dir: str) -> DataFrame:
    """August 2017's target buyers and the date of their first purchase: what lists are graded on."""
    return lb.truth_first_buy(_shop(spark, base_dir), "2017-08")


def score_s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competition score of each run's top 50 000 against its label month."""
    scores = _scores(spark, base_dir)
    return me.score_runs(_shop(spark, base_dir), scores, rk.ranked_lists(scores))


def auc_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of each run's purchase probabilities against who bought in the label month."""
    return me.exact_auc(me.labelled_scores(_shop(spark, base_dir), _scores(spark, base_dir), "preds"))


def auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC from quantile sketches of the scores, for lists too large to rank exactly."""
    return me.sketched_auc(me.labelled_scores(_shop(spark, base_dir), _scores(spark, base_dir), "preds"))


def mse_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared error of each run's raw predicted day, non-buyers counted as day 0."""
    return me.day_errors(me.labelled_scores(_shop(spark, base_dir), _scores(spark, base_dir), "pred_day"))


def score_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Competition score of each uploaded list against August 2017."""
    lines = src.read_submissions(spark, base_dir)
    kept, _ = sub.validate_submissions(lines)
    return me.score_submissions(_shop(spark, base_dir), kept, uploads=lines.select("sub_id"))


# ---------------------------------------------------------------- reports

def first_last_order_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and latest order day, latest order and order count per user over the whole log."""
    return rp.first_last_order_per_user(src.read_orders(spark, base_dir))


def looks_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """The looks at a product that led up to each purchase of it, and how far ahead they began."""
    return pu.looks_before_purchase(_shop(spark, base_dir))


def repurchase_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of buyers still away after so many days, by membership level, counting those who never returned."""
    return pu.repurchase_curve(_shop(spark, base_dir))


def monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target buyers, orders, lines, quantity, lookers and looks per calendar month."""
    return rp.monthly_activity(_shop(spark, base_dir))


def orphan_sku_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose sku is null or not in the catalogue, per source and month."""
    return rp.orphan_sku_report(_shop(spark, base_dir))


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late rows land per source and event month, to size how long cohort builds wait."""
    return rp.late_row_report(_shop(spark, base_dir))


def cohort_label_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort: population, buyers among it, buy rate, mean first day, buyers outside it."""
    return rp.cohort_label_rate(_shop(spark, base_dir))


def first_buy_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How first target purchases spread over the days of each month."""
    return rp.first_buy_day_profile(_shop(spark, base_dir))


def feature_summary_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, spread, range and zero share of every feature per cohort, to spot drift."""
    return rp.feature_summary(_shop(spark, base_dir))


def model_table_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, the Kolmogorov-Smirnov distance between training cohorts and the scored cohort."""
    return rp.model_table_drift(_shop(spark, base_dir))


def approx_price_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate window and last-month median prices per (cohort, user)."""
    return rp.approx_price_medians(fe.window_orders(_shop(spark, base_dir)))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price quartiles of ordered lines per category and month."""
    return rp.approx_price_quantiles(_shop(spark, base_dir))


def approx_window_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate counts of window buyers and browsers per cohort."""
    return rp.approx_window_users(_shop(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27-number feature vector of each submission-run row, level coded as a category."""
    return assemble_arrays(ds.split_online(_shop(spark, base_dir)))



# ---------------------------------------------------------------- models

def train_buy_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase model fitted on the offline training cohorts; probabilities for the validation cohort."""
    return runs.train_buy_classifier(_shop(spark, base_dir), fresh_work_path(spark, "buy_model"))


def train_day_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day model (non-buyers as day 0) fitted on offline training cohorts; days for validation rows."""
    return runs.train_day_regressor(_shop(spark, base_dir), fresh_work_path(spark, "day_model"))


def train_day_regressor_buyers_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day model fitted on buyers only; predicted days for every validation row."""
    return runs.train_day_regressor(_shop(spark, base_dir), fresh_work_path(spark, "day_model_buyers"),
                                    buyers_only=True)


def best_iteration_buy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation log loss per round of the purchase model and the round to stop at."""
    return runs.best_iteration(_shop(spark, base_dir), "buy", fresh_work_path(spark, "buy_model_best"))


def best_iteration_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation squared error per round of the day model and the round to stop at."""
    return runs.best_iteration(_shop(spark, base_dir), "day", fresh_work_path(spark, "day_model_best"))


def score_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both submission-run models applied to cohort 2017-06: probability and raw day per user."""
    return runs.score_cohort(_shop(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the purchase model's splits' gain per feature, ranked."""
    return runs.feature_importance(_shop(spark, base_dir))


def oof_stacking_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold purchase scores of the fitting rows; mean fold score of scored rows stored aside."""
    oof, _ = runs.oof_scores(_shop(spark, base_dir), side_path=fresh_work_path(spark, "oof_score_rows"))
    return oof


def bagged_ensemble_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stacked purchase scores: out-of-fold score as a feature, three early-stopped bags averaged."""
    return runs.bagged_scores(_shop(spark, base_dir))


def bagged_scores_without_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase scores of three early-stopped bags over the plain features, averaged."""
    return runs.bagged_scores_without_stack(_shop(spark, base_dir), fresh_work_path(spark, "bags"))


def parameter_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree depth and learning rate of both models, chosen on one cohort and confirmed on the next."""
    return runs.parameter_search(_shop(spark, base_dir), fresh_work_path(spark, "chosen_models"))


def monthly_run_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grades that the runs of July and August 2017 would really have got, from what had landed by then."""
    return runs.monthly_run_replay(_shop(spark, base_dir), fresh_work_path(spark, "monthly_runs"))


def online_single_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The submission run: fit, score 2017-06, rank for September 2017, write list and models."""
    return runs.online_single_model(_shop(spark, base_dir), fresh_work_path(spark, "online_single"))


def online_stacked_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stacked submission run: bagged scores, early-stopped day model, top 50 000 and full list."""
    return runs.online_stacked_model(_shop(spark, base_dir), fresh_work_path(spark, "online_stacked"))


def offline_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on 2016-11..2017-03, stop on 2017-04, score 2017-05 and grade against August 2017."""
    return runs.offline_evaluation(_shop(spark, base_dir), fresh_work_path(spark, "offline_models"))


def rolling_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offline check repeated for test cohorts 2017-03..2017-05, models stored per cohort."""
    return runs.rolling_backtest(_shop(spark, base_dir), model_dir=fresh_work_path(spark, "backtest_models"))


def stacked_model_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stacked purchase model, fitted once and kept, applied to two later cohorts."""
    return runs.scored_by_kept_model(_shop(spark, base_dir), fresh_work_path(spark, "stacked_model"))


def feature_split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the purchase and the day model split on each feature."""
    return runs.feature_split_counts(_shop(spark, base_dir), fresh_work_path(spark, "counted_models"))


def explain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the purchase model ranks a user high or low: what each feature adds to the score."""
    return runs.explain_scores(_shop(spark, base_dir), fresh_work_path(spark, "explained_model"))


def best_reward_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date to upload for each user so that the expected day reward is largest."""
    return runs.best_reward_day(_shop(spark, base_dir), fresh_work_path(spark, "day_rewards"))


def area_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers per delivery area and day of August 2017, as forecast from earlier months and as came."""
    return do.area_demand(_shop(spark, base_dir), month_to_index("2017-05"), CohortRange.of("2016-11", "2017-04"))


def training_history_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well both models do on the same month after training on one, three, five and nine cohorts."""
    return runs.training_history_curve(_shop(spark, base_dir))


# ---------------------------------------------------------------- landing raw facts

def ingest_user_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the browse log by month: distinct rows, bad rows quarantined, rerunnable."""
    return ingest.ingest_user_action(spark, base_dir, fresh_work_path(spark, "user_action"),
                                     fresh_work_path(spark, "user_action_rejected"))


def ingest_user_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land order lines by month: distinct lines, bad lines quarantined, rerunnable."""
    return ingest.ingest_user_order(spark, base_dir, fresh_work_path(spark, "user_order"),
                                    fresh_work_path(spark, "user_order_rejected"))


def habitual_order_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day of month each window buyer orders on most often: the baseline for the day model."""
    return fe.habitual_order_day(fe.window_orders(_shop(spark, base_dir)))
