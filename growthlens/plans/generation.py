"""Jobs on generated text: ad copy for the best categories, app insights and the campaign reports.

Given a model factory, a job asks that model and saves its answers before they are read again, so task
retries never ask twice. Without one it uses the answers saved in `completions` and `creative_drafts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.numeric import strip_ws
from growthlens.functions.text import extract_bullets
from growthlens.operators import catalog as cat
from growthlens.operators import generation as gen
from growthlens.operators.campaigns import channel_opportunities
from growthlens.operators.documents import block_text, newest_copy, topic
from growthlens.operators.prompts import app_prompt, creative_prompt
from growthlens.operators.reports import campaign_report_row, campaign_report_rows
from growthlens.operators.shared import saved
from growthlens.plans import campaigns as camp
from growthlens.plans.catalog import _top_apps_with_description, catalog_rows
from growthlens.plans.documents import latest_app_completion
from growthlens.sources.tables import read_table

NO_COPY = "no saved copy meets the brief"


def creative_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-copy prompt of every SEO category."""
    return camp.seo_by_category(spark, data_dir).select("seo_category", creative_prompt().alias("prompt"))


def ad_copy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SEO category, best opportunity first, with the newest saved ad copy that meets the brief."""
    ranking = camp.seo_opportunity_ranking(spark, data_dir).withColumn("topic", topic(F.col("seo_category")))
    return ranking.join(newest_copy(read_table(spark, data_dir, "creative_drafts")), "topic", "left").select(
        "rank", "seo_category", "opportunity_score", F.coalesce("usable", F.lit(0)).cast("long").alias("usable"),
        "draft_id", "block_no", "headlines", "meta", "pdp",
    )


def _copy(spark: SparkSession, data_dir: str, categories: DataFrame, factory: gen.GeneratorFactory | None) -> DataFrame:
    """The given categories with their ad copy: raw_output, or the error that left them without."""
    if factory:
        prompts = categories.withColumn("prompt", creative_prompt())
        answered = saved(gen.generate(prompts, factory), "category_creatives").drop("prompt", "score")
    else:
        newest = newest_copy(read_table(spark, data_dir, "creative_drafts")).select("topic", F.col("body").alias("completion"))
        found = categories.withColumn("topic", topic(F.col("seo_category"))).join(newest, "topic", "left").drop("topic")
        answered = saved(found.withColumn("error", F.when(F.col("completion").isNull(), NO_COPY)), "category_creatives")
    raw = F.when(F.col("error").isNull(), F.col("completion"))
    block = F.when(raw.isNotNull(), block_text(F.col("seo_category"), strip_ws(raw)))
    return answered.select(*categories.columns, raw.alias("raw_output"), "error", block.alias("block"))


def category_creatives(spark: SparkSession, data_dir: str, factory: gen.GeneratorFactory | None = None) -> DataFrame:
    """Ad copy for the three best SEO categories, rendered as category blocks."""
    top = camp.top_category_recommendations(spark, data_dir).select("rank", "seo_category")
    return _copy(spark, data_dir, top, factory)


def app_insights(spark: SparkSession, data_dir: str, factory: gen.GeneratorFactory | None = None) -> DataFrame:
    """Bullet-point market insights for the top apps, one record per distinct app.

    When an app holds two places, the lower-ranked row's fields are used and the record
    keeps the better rank. Confidence is the model's own score (NULL when it gives none)
    and 0 where there is no answer.
    """
    top = _top_apps_with_description(spark, data_dir)
    fields = ["rank", "Category", "Rating", "Reviews", "Installs", "Price", "description", "source"]
    per_app = top.groupBy("App").agg(
        F.min("rank").alias("first_rank"),
        F.max_by(F.struct(*fields), F.col("rank")).alias("r"),
    )
    rows = per_app.select("App", "first_rank", "r.*")
    if factory:
        answers = saved(gen.generate(rows.withColumn("prompt", app_prompt()), factory), "app_insights")
        answers = answers.withColumn("bullets", F.when(F.col("error").isNull(), extract_bullets("completion")))
    else:
        latest = latest_app_completion(spark, data_dir).select(F.col("app").alias("App"), "bullets", "score")
        answers = rows.join(latest, "App", "left")
    answered = F.col("bullets").isNotNull()
    return answers.select(
        "App",
        F.col("first_rank").cast("int").alias("rank"),
        F.coalesce("bullets", F.array().cast("array<string>")).alias("insights"),
        F.when(answered, F.col("score")).otherwise(F.lit(0.0)).alias("confidence"),
        F.col("Category").alias("category"),
        F.col("Rating").alias("rating"),
        F.col("Reviews").alias("reviews"),
        F.col("Installs").alias("installs"),
        F.col("Price").alias("price"),
    )


def insights_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompts of the next run: every catalog app without a successful completion so far.

    An app in both stores is described by its Play Store row. Answered apps drop out, so a run that broke
    off goes on where it stopped.
    """
    completions = read_table(spark, data_dir, "completions")
    answered = completions.where("app IS NOT NULL AND error IS NULL AND completion IS NOT NULL").select(F.col("app").alias("App"))
    firsts = cat.first_per_app(catalog_rows(spark, data_dir)).join(answered, "App", "left_anti")
    play = firsts.where(F.col("source") == cat.PLAY)
    other = firsts.where(F.col("source") == cat.APPSTORE).join(play.select("App"), "App", "left_anti")
    tried = completions.groupBy(F.col("app").alias("App")).agg(
        F.count("*").alias("attempts"), F.max_by("error", F.struct("finished_at", "request_id")).alias("last_error")
    )
    return play.unionByName(other).join(tried, "App", "left").select(
        "App", "source", "src_id", "elem_pos", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_error", app_prompt().alias("prompt"),
    )


def batch_generate(
    spark: SparkSession, data_dir: str, factory: gen.GeneratorFactory, partitions: int | None = None
) -> DataFrame:
    """Market-insight completions for every app in the catalog (first row per store and name)."""
    apps = cat.first_per_app(catalog_rows(spark, data_dir))
    prompts = apps.select("source", "src_id", "elem_pos", "App", app_prompt().alias("prompt"))
    return gen.generate(prompts, factory, partitions=partitions)


def campaign_report(
    spark: SparkSession, data_dir: str, factory: gen.GeneratorFactory | None = None, creatives: DataFrame | None = None
) -> DataFrame:
    """Markdown executive report: rows processed, top opportunities, picks and generated copy.

    `creatives` is the result of `category_creatives` where it exists already; else it is made.
    """
    return campaign_report_row(
        camp.conformed(spark, data_dir),
        camp.top_seo_opportunities(spark, data_dir),
        camp.top_category_recommendations(spark, data_dir),
        creatives if creatives is not None else category_creatives(spark, data_dir, factory),
    )


def campaign_report_by_channel(spark: SparkSession, data_dir: str, factory: gen.GeneratorFactory | None = None) -> DataFrame:
    """The executive report of each traffic channel over its own rows; the copy is the same in all of them."""
    channels = saved(
        channel_opportunities(camp.scored(spark, data_dir), camp.TOP_OPPORTUNITIES, camp.TOP_RECOMMENDATIONS), "channel_opportunities"
    )
    recommended = channels.select(F.explode("recommendations.seo_category").alias("seo_category")).distinct()
    return campaign_report_rows(channels, _copy(spark, data_dir, recommended, factory))
