"""Composed jobs: policy comparison across fitting schemes, writing results for later
jobs, and the whole campaign and pilot runs that write every table they produce."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promoscope.operators import features, models, pilot, policy, segments
from promoscope.plans import campaign as campaign_jobs
from promoscope.plans import modeling as model_jobs
from promoscope.plans.inputs import clean_customers, cost_table
from promoscope.session import checkpoint, fresh_dir


def policy_eval_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted profit per scenario of the policies chosen from a full-data outcome
    model, from out-of-fold scores (each customer scored by the model that did not see its
    fold) and from a model fitted on the training split and applied to the test split,
    with the full-versus-out-of-fold agreement."""
    clean = clean_customers(spark, data_dir)
    fm = model_jobs._features(spark, data_dir).join(clean.select("customer_id", "history"), "customer_id")
    fm = checkpoint(fm.join(features.stratified_folds(clean), "customer_id")
                      .join(features.stratified_split(clean), "customer_id"))
    scen = policy.load_scenarios(cost_table(spark, data_dir))
    full_fit = models.fit_logistic(fm, "outcome", "conversion", models.penalty_for(fm.count()))
    oof = None
    for f in range(5):
        train = fm.filter(F.col("fold") != f)
        fit = models.fit_logistic(train, "outcome", "conversion", models.penalty_for(train.count()))
        arr = models.outcome_counterfactuals("base", fit)
        oof = F.when(F.col("fold") == f, arr) if oof is None else oof.when(F.col("fold") == f, arr)
    train = fm.filter(F.col("split") == "train")
    hold_fit = models.fit_logistic(train, "outcome", "conversion", models.penalty_for(train.count()))
    wide = fm.select("customer_id", "history", "split",
                     models.outcome_counterfactuals("base", full_fit).alias("pf"), oof.alias("po"),
                     models.outcome_counterfactuals("base", hold_fit).alias("ph"))
    w = policy.with_best(policy.with_best(policy.with_best(wide, scen, "pf", "bf"), scen, "po", "bo"), scen, "ph", "bh")
    aggs, entries = [], []
    for k, sc in enumerate(scen):
        bf, bo, bh = F.col(f"bf_{k}"), F.col(f"bo_{k}"), F.col(f"bh_{k}")
        aggs += [F.avg(bf.getField("expected_profit")).alias(f"f{k}"),
                 F.avg(bo.getField("expected_profit")).alias(f"o{k}"),
                 F.avg(F.when(F.col("split") == "test", bh.getField("expected_profit"))).alias(f"h{k}"),
                 F.avg((bf.getField("t") == bo.getField("t")).cast("double")).alias(f"a{k}")]
        entries.append(f"'{sc.scenario_set}', '{sc.scenario}', f{k}, o{k}, h{k}, a{k}")
    return w.agg(*aggs).selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) as (scenario_set, scenario, mean_profit_full, "
        "mean_profit_oof, mean_profit_holdout, agreement_full_oof)")


def _written(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, format string, path string, rows_written bigint, "
                                       "rows_read bigint")


def _save(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None):
    spark = df.sparkSession
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
        back = spark.read.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
        back = spark.read.json(path)
    else:
        w.parquet(path)
        back = spark.read.parquet(path)
    return back


def _write_tables(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> list[tuple]:
    """Writes each table to its own folder under ``out``, those with one row per scenario and
    customer partitioned by scenario; returns a row of ``_written`` for each."""
    rows = []
    for name, table in tables.items():
        path = f"{out}/{name}"
        written = Observation()
        writer = table.observe(written, F.count(F.lit(1)).alias("n")).write
        if {"scenario_set", "scenario", "customer_id"} <= set(table.columns):
            writer = writer.partitionBy("scenario_set", "scenario")
        writer.parquet(path)
        rows.append((name, "parquet", path, written.get["n"], spark.read.parquet(path).count()))
    return rows


def _targeting_tables(spark: SparkSession, data_dir: str, model: model_jobs.ResponseModel) -> dict[str, DataFrame]:
    """What a targeting run hands on: its model, the most profitable treatment of every
    customer under each cost scenario, the profit summary, and the customers selected
    under the contact limit and budget at default mid_cost."""
    best = checkpoint(policy.best_treatment(model.scores, policy.load_scenarios(cost_table(spark, data_dir))))
    planned = best.filter((F.col("scenario_set") == "default") & (F.col("scenario") == "mid_cost"))
    planned = checkpoint(planned.drop("scenario_set", "scenario")
                                .join(model.scores.select("customer_id", "history"), "customer_id"))
    return {"response_model": spark.createDataFrame(model.terms, "term string, weight double"),
            "targets": best,
            "profit_summary": policy.profit_summary(policy.ranked_targets(best)),
            "selected_targets": policy.constrained_targets(planned).filter("selected").drop("selected")}


def campaign_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main targeting run. Fits a response model on all clean customers, prices the nine
    treatments for each of them and returns the most profitable one under every cost scenario.

    Writes to a new folder under the work root: ``response_model`` (in the form deployed
    models are stored in), ``targets`` partitioned by scenario, ``profit_summary`` and
    ``selected_targets``. An offer without a cost rate ends the run."""
    out = fresh_dir(spark, "campaign_targeting")
    model = model_jobs.fit_response_model(clean_customers(spark, data_dir))
    _write_tables(spark, out, _targeting_tables(spark, data_dir, model))
    return spark.read.parquet(f"{out}/targets").select(
        "scenario_set", "scenario", "customer_id", "recommend_offer", "recommend_channel", "p_conv",
        "expected_profit")


def _pilot_tables(clean: DataFrame, scores: DataFrame) -> dict[str, DataFrame]:
    """The pilot's arms and what its design rests on: the profile of everyone, the top tenth and
    the top twentieth, rates per past offer in the pilot, the Discount gap per score
    decile, and sample sizes from each cohort's own conversion rate."""
    enrolled = checkpoint(pilot.enrol_pilot(scores))
    cohorts = pilot.pilot_cohorts(scores, enrolled)
    profile = checkpoint(pilot.cohort_profile(cohorts, clean))
    return {"arms": enrolled,
            "cohort_profile": profile,
            "cohort_offer_rates": pilot.cohort_offer_rates(cohorts, clean),
            "decile_rate_gap": pilot.decile_rate_gap(pilot.score_deciles(scores), clean),
            "cohort_sample_size": pilot.cohort_sample_size(profile)}


def pilot_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits a purchase score, enrols the best-scored tenth of customers in the pilot and
    returns the arm each was drawn into. Writes the arms and the pilot's design tables
    to a new folder under the work root."""
    out = fresh_dir(spark, "pilot_enrolment")
    scores = checkpoint(model_jobs.base_scores(spark, data_dir))
    _write_tables(spark, out, _pilot_tables(clean_customers(spark, data_dir), scores))
    return spark.read.parquet(f"{out}/arms")


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the targets of a response model fitted here (Parquet, partitioned by scenario set
    and scenario), the profit summary (JSON and CSV) and the clean customers, reads each
    back, and lists them with the rows written and read."""
    out = fresh_dir(spark, "results")
    clean = clean_customers(spark, data_dir)
    scen = policy.load_scenarios(cost_table(spark, data_dir))
    best = checkpoint(policy.best_treatment(model_jobs.fit_response_model(clean).scores, scen))
    summary = checkpoint(policy.profit_summary(policy.ranked_targets(best)))
    rows = []
    for name, df, fmt, parts in (("targets", best, "parquet", ["scenario_set", "scenario"]),
                                 ("profit_summary", summary, "json", None),
                                 ("profit_summary_csv", summary, "csv", None),
                                 ("customers", clean, "parquet", None)):
        path = f"{out}/{name}"
        back = _save(df, path, fmt, parts)
        rows.append((name, fmt, path, df.count(), back.count()))
    return _written(spark, rows)


def campaign_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch analysis: load and profile the campaign file, describe and test it,
    fit and evaluate response models, segment, estimate treatment effects, choose and
    constrain the targeting policy by the model fitted here, size a pilot, and write
    every result table. Returns one row per table written."""
    out = fresh_dir(spark, "campaign_analysis_run")
    # All models of the run learn from the same features, so these are prepared once.
    fm = model_jobs._features(spark, data_dir)
    split = model_jobs._with_split(spark, data_dir, fm)
    analyses = {
        "clean_customers": campaign_jobs.load_campaign,
        "quality_profile": campaign_jobs.quality_profile,
        "rate_by_dimension": campaign_jobs.rate_by_dimension,
        "rate_pivot": campaign_jobs.rate_pivot,
        "chi2_tests": campaign_jobs.fdr_adjust,
        "correlations": campaign_jobs.correlation_matrix,
        "ols_coefficients": campaign_jobs.ols_robust,
        "ols_fit": campaign_jobs.ols_fit_stats,
        "logistic_scores": partial(model_jobs.logistic_scores, split=split),
        "kmeans_segments": partial(model_jobs.kmeans_segments, fm=fm),
        "pca": partial(model_jobs.pca_project, fm=fm),
        "dr_holdout": partial(model_jobs.dr_holdout, split=split),
    }
    rows = []
    for name, job in analyses.items():
        rows += _write_tables(spark, out, {name: job(spark, data_dir)})
    clean = clean_customers(spark, data_dir)
    model = model_jobs.fit_response_model(clean)
    targeting = _targeting_tables(spark, data_dir, model)
    mid_cost = targeting["targets"].filter((F.col("scenario_set") == "default") & (F.col("scenario") == "mid_cost"))
    rows += _write_tables(spark, out, targeting | {
        "policy_benchmarks": policy.policy_benchmarks(
            model.scores, policy.load_scenarios(cost_table(spark, data_dir)), policy.treatment_shares(clean)),
        "segment_summary": segments.segment_summary(segments.rule_segments(clean), mid_cost)})
    scores = checkpoint(model_jobs.base_scores(spark, data_dir, fm))
    rows += _write_tables(spark, out, _pilot_tables(clean, scores))
    return _written(spark, rows)


def pilot_design_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-alone pilot job: fits a purchase score, cuts nested cohorts, profiles them,
    compares offers by decile, sizes follow-up experiments and draws the arms. Returns
    one row per table written."""
    scores = checkpoint(model_jobs.base_scores(spark, data_dir))
    tables = {"scores": scores} | _pilot_tables(clean_customers(spark, data_dir), scores)
    return _written(spark, _write_tables(spark, fresh_dir(spark, "pilot_design_run"), tables))
